"""Secrets in texts: known formats by pattern, and random-looking strings by character Markov models.

Two character-pair models are trained from labelled samples, one from random
strings and one from ordinary words and identifiers. A candidate string is
reported when its log-likelihood under the random model exceeds the ordinary
one's by enough per character. How much is enough is calibrated for each length
on ordinary strings that the models haven't seen, so short strings need stronger
evidence. Everything runs as SQL expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.common import fixed_sample, let, running

VALUE = r"[A-Za-z0-9+/_.=-]"
ASSIGNED = rf"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?({VALUE}+)"""
# Kinds in the order in which spans with one start are listed: pattern, and the least length of a match.
PATTERNS = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
ASSIGNED_LENGTH = 12

CANDIDATE = r"[A-Za-z0-9+/_=-]{12,}"
"""Strings that the Markov models judge."""
LENGTHS = (12, 16, 20, 28)
"""Least lengths of the classes of candidates that have a threshold of their own."""

SYMBOLS = 128
HELD_OUT = 32


def located(text: Column, pattern: str, kind: str, rank: int, group: int | None = None, least: int = 0) -> Column:
    """Matches of a pattern as an array of (start, rank, end, kind, value), in code points.

    The pieces between matches and the matches themselves, laid end to end, give
    the positions. With ``group``, matches whose group is shorter than ``least``
    are dropped; the text they cover isn't searched again.
    """
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(parts: Column) -> Column:
        lengths = F.transform(parts.found, lambda match, i: F.char_length(F.get(parts.gaps, i)) + F.char_length(match))

        def spans(ends: Column) -> Column:
            return F.transform(parts.found, lambda match, i: F.struct(
                (F.get(ends, i) - F.char_length(match)).alias("start"), F.lit(rank).alias("rank"), F.get(ends, i).alias("end"),
                F.lit(kind).alias("kind"), (match if group is None else F.get(parts["values"], i)).alias("value")))

        return F.filter(let(running(lengths, lambda a, b: a + F.coalesce(b, F.lit(0))), spans), lambda s: F.char_length(s.value) >= least)

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), whole.alias("found"),
                     *([] if group is None else [F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("values")]))
    return F.when(text.rlike(pattern), let(parts, place)).otherwise(empty)


def labelled_strings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample_rows: int = 2000) -> DataFrame:
    """Labelled samples (value, random): words of ``sample_rows`` documents, and digests of those words as random strings."""
    words = fixed_sample(docs.select(doc_id, text), doc_id, sample_rows).select(
        F.explode(F.regexp_extract_all(F.col(text), F.lit(r"[A-Za-z][A-Za-z_-]{5,}"), F.lit(0))).alias("value")).distinct()
    digest = F.sha2("value", 256)
    strings = F.array(F.struct("value", F.lit(False).alias("random")), F.struct(F.lower("value").alias("value"), F.lit(False).alias("random")),
                      F.struct(F.upper("value").alias("value"), F.lit(False).alias("random")),
                      F.struct(F.substring(digest, 1, 24).alias("value"), F.lit(True).alias("random")),
                      F.struct(F.translate(F.substring(F.base64(F.unhex(digest)), 1, 32), "+/", "xY").alias("value"), F.lit(True).alias("random")))
    return words.select(F.explode(strings).alias("s")).select("s.*")


@dataclass(frozen=True)
class MarkovModel:
    """Log-likelihood ratios (random over ordinary) of each pair of ASCII characters, and the mean ratio to exceed in each class of ``LENGTHS``."""

    ratios: list[float]
    thresholds: list[float]


def train_markov(samples: DataFrame, least: float = 0.5, false_alarms: float = 0.001) -> MarkovModel:
    """The two models and their thresholds from ``samples`` with the columns ``value`` and ``random``.

    One string in ``HELD_OUT`` is held out. The others' pairs of characters are
    counted; the counts, at most two for each pair, make the ratios. Of the
    ordinary strings held out, repeated up to each class's length, at most the share
    ``false_alarms`` may exceed the class's threshold, which is never under ``least``.
    """
    plain = samples.where((F.char_length("value") > 1) & F.col("value").rlike("^[\\x00-\\x7F]+$")).withColumn("part", F.pmod(F.xxhash64(F.lower("value")), F.lit(HELD_OUT)))
    codes = F.transform(F.split(F.col("value"), ""), lambda c: F.ascii(c))
    pairs = let(codes, lambda c: F.transform(F.sequence(F.lit(1), F.size(c) - 1), lambda i: F.get(c, i - 1) * SYMBOLS + F.get(c, i)))
    counted = plain.where("part > 0").select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count()
    counts = {True: [0.5] * SYMBOLS**2, False: [0.5] * SYMBOLS**2}
    for row in counted.collect():  # bounded by the alphabet
        counts[row.random][row.pair] += row["count"]

    def logs(table: list[float]) -> list[float]:
        totals = [sum(table[a * SYMBOLS : (a + 1) * SYMBOLS]) for a in range(SYMBOLS)]
        return [math.log(x / totals[i // SYMBOLS]) for i, x in enumerate(table)]

    ratios = [a - b for a, b in zip(logs(counts[True]), logs(counts[False]), strict=True)]
    repeated = F.repeat(F.concat("value", F.lit("_")), max(LENGTHS))
    scores = [F.percentile(randomness(F.substring(repeated, 1, n), constants(ratios)), 1 - false_alarms) for n in LENGTHS]
    highest = plain.where("part = 0 and not random").agg(*scores).first()
    return MarkovModel(ratios, [max(least, x or 0.0) for x in highest])


def constants(values: list[float]) -> Column:
    """An array that Spark folds into one constant."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def randomness(value: Column, table: Column) -> Column:
    """Mean log-likelihood ratio of a string's character pairs."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    total = lambda c: F.aggregate(F.sequence(F.lit(1), F.size(c) - 1), F.lit(0.0), lambda s, i: s + F.get(table, F.get(c, i - 1) * SYMBOLS + F.get(c, i)))
    return let(codes, lambda c: total(c) / (F.size(c) - 1))


def apart(spans: Column, others: Column) -> Column:
    """Those ``spans`` that share no character with any of the ``others``, whose ranks are lower."""
    rank = len(PATTERNS)

    def chosen(x: Column) -> Column:
        ends = running(F.transform(x, lambda s: F.when(s["rank"] < rank, s.end)), F.greatest)
        starts = running(F.transform(F.reverse(x), lambda s: F.when(s["rank"] < rank, s.start)), F.least)
        free = lambda s, i, near: (F.coalesce(F.get(near.ends, i), s.start) <= s.start) & (F.coalesce(F.get(near.starts, F.size(x) - 1 - i), s.end) >= s.end)
        return let(F.struct(ends.alias("ends"), starts.alias("starts")), lambda near: F.filter(x, lambda s, i: (s["rank"] == rank) & free(s, i, near)))

    return let(F.sort_array(F.concat(spans, others)), chosen)


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def find_secrets(docs: DataFrame, model: MarkovModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``base`` and ``random`` spans, each an array of (start, rank, end, kind, value).

    ``random`` holds strings that no base span touches and whose mean
    log-likelihood ratio is above the threshold for their length. Positions are
    code points, ends exclusive. NULL counts as an empty text, which has no
    spans; repeated rows stay; other columns are dropped; an empty table gives
    an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = [located(body, p, kind, rank, *((2, ASSIGNED_LENGTH) if kind == "assign" else ())) for rank, (kind, p) in enumerate(PATTERNS.items())]
    classes = constants(model.thresholds)
    threshold = lambda s: F.get(classes, sum((F.char_length(s.value) >= n).cast("int") for n in LENGTHS[1:]))
    likely = F.filter(located(body, CANDIDATE, "random", len(PATTERNS)), lambda s: randomness(s.value, constants(model.ratios)) > threshold(s))
    spans = docs.select(doc_id, F.sort_array(F.concat(*found)).alias("base"), likely.alias("likely"))
    return spans.select(doc_id, "base", F.when((F.size("likely") > 0) & (F.size("base") > 0), apart(F.col("likely"), F.col("base"))).otherwise(F.col("likely")).alias("random"))
