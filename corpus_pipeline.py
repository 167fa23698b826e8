"""From raw documents to training pieces, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result is
written as Parquet and read again as the next stage's ``docs``, so a lost
executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import personal_data, piece_encoding, quality_rules, similarity_join, source_mix
from canopy.llm.queries import SOURCE_WEIGHTS, documents, vocabulary
from canopy.plans.common import saved


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similarity_join.keep_one(docs)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts and correct their lengths."""
    cleaned = personal_data.redact(docs, personal_data.train_detector(docs))
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents once, more often or not at all, so that sources reach their weights."""
    return source_mix.repeat_mixed(docs, source_mix.mix_sources(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    return piece_encoding.encode_pieces(docs, vocabulary("piece_bpe_32k.model"), keep=("doc_id", "source")).select("doc_id", "source", "ids", "decoded")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("personal data", redact),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
