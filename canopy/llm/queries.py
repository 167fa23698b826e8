"""The corpus operators applied to the tables of a folder.

Every function takes ``(spark, folder)`` and returns one row per document (or
per query vector) of the whole table. Texts, spans and files stay with the
operators; these results hold counts and digests of them, so that runs are easy
to compare. Vocabulary files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import (lexical_search, permutation_index, personal_data, piece_encoding, quality_model, quality_rules, secret_scan, simhash,
                        similarity_join, source_mix, token_counts, token_files)
from canopy.plans.common import output_dir
from canopy.sources.tables import read_table

CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (5, 2, 1)
GOOD_SCORE = 0.7


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counted = token_counts.count_tokens(documents(spark, folder), vocabulary("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return permutation_index.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels are never learnt from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that aren't held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = quality_model.score_quality(documents(spark, folder), labels)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids, of their spans and of the text they decode to."""
    encoded = piece_encoding.encode_pieces(documents(spark, folder), vocabulary("piece_bpe_32k.model"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), F.crc32(F.concat("starts", "ends")).alias("spans_crc32"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from newly written token files."""
    target = output_dir(spark, "token-files")
    token_files.write_tokens(documents(spark, folder), vocabulary("byte_bpe_50k.json"), target)
    return token_files.read_tokens(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their five-word shingles."""
    return similarity_join.join_similar(documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and spans by kind."""
    docs = documents(spark, folder)
    found = secret_scan.find_secrets(docs, secret_scan.train_markov(secret_scan.labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secret_scan.PATTERNS), F.sha2(secret_scan.listed(F.col("base")), 256).alias("base_sha256"),
                        secret_scan.listed(F.sort_array(F.concat("base", "random"))).alias("spans"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and the cascade's verdict."""
    return quality_rules.measure_quality(documents(spark, folder))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and spans by kind."""
    docs = documents(spark, folder)
    found = personal_data.find_personal_data(docs, personal_data.train_detector(docs))
    order = F.array(*map(F.lit, (*personal_data.KINDS, "other")))
    ranked = F.transform(F.concat("base", "more"), lambda s: F.struct(s.start.alias("start"), F.array_position(order, s.kind).alias("rank"), s.end.alias("end"), s.kind.alias("kind")))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(secret_scan.listed(F.col("base")), 256).alias("base_sha256"),
                        secret_scan.listed(F.sort_array(ranked)).alias("spans"))


def source_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mixed = source_mix.mix_sources(documents(spark, folder), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash.link_near_copies(documents(spark, folder))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to judge whether the corpus gives it away."""
    return lexical_search.search(documents(spark, folder), read_table(spark, folder, "benchmark"), k=50)
