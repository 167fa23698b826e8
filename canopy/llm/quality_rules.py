"""Quality rules over whole texts, run as a cascade in the order that rejects soonest.

Every rule is a condition on a text's measures, true where the text fails. On a sample, each
rule's cost (time) and selectivity (share rejected) are estimated; the cascade
then tries rules by rejections per cost and stops at a text's first failure.
The order changes the work done, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.common import SPACES, fixed_sample, let, word_count, words

WINDOW = 5
SYMBOLS = "#*$%&|<>"


def word_characters(text: Column) -> Column:
    """Code points that belong to words."""
    return (F.char_length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long")


def symbol_count(text: Column) -> Column:
    """Characters of ``SYMBOLS``."""
    return F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(text: Column) -> Column:
    """Words inside five-word windows that the text holds twice or more, the first one included.

    Windows are compared by 64-bit hash. Only texts that repeat a window sort them.
    """

    def covered(positions: Column) -> Column:
        steps = F.transform(positions, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(positions, i + 1), p + WINDOW) - p))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeats(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(x: Column) -> Column:
            same = lambda one, i: (one.h == F.get(x, i - 1).h) | (one.h == F.get(x, i + 1).h)
            return F.sort_array(F.transform(F.filter(x, lambda one, i: F.coalesce(same(one, i), F.lit(False))), lambda one: one.i))

        return let(let(ordered, positions), covered)

    def of_hashes(h: Column) -> Column:
        window = lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])
        windows = F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), window)
        return F.when(F.size(h) <= WINDOW, F.lit(0).cast("long")).otherwise(
            let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(repeats(w))))

    return let(F.transform(words(text), lambda w: F.xxhash64(w)), of_hashes)


MEASURES: Mapping[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": word_characters,
    "n_symbols": symbol_count,
    "n_dup_lines": repeated_lines,
    "n_repeat_words": repeated_words,
    "n_lines": lambda text: (1 + F.regexp_count(text, F.lit("\n"))).cast("long"),
}

Measure = Callable[[str], Column]
Rules = Mapping[str, Callable[[Measure], Column]]
"""Each rule says, from the measures it asks for, whether a text fails."""

BASE_RULES: Rules = {
    "few words": lambda m: m("n_words") < 10,
    "repeated words": lambda m: 100 * m("n_repeat_words") > 20 * m("n_words"),
}
MORE_RULES: Rules = {
    "symbols": lambda m: 10 * m("n_symbols") > m("n_words"),
    "long words": lambda m: m("word_chars") > 15 * m("n_words"),
    "short words": lambda m: m("word_chars") < 2 * m("n_words"),
    "repeated lines": lambda m: 2 * m("n_dup_lines") > m("n_lines"),
}


def of_text(text: Column) -> Measure:
    """Measures computed from a text where a rule asks for them."""
    return lambda name: MEASURES[name](F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class Estimate:
    """What a rule did on the sample: share of texts rejected, and seconds taken."""

    rule: str
    rejected: float
    seconds: float

    @property
    def worth(self) -> float:
        return self.rejected / self.seconds


def order_rules(docs: DataFrame, rules: Rules, doc_id: str = "doc_id", text: str = "text", sample_rows: int = 1000) -> list[Estimate]:
    """Rules by rejections per second on ``sample_rows`` documents, best first."""
    sample = fixed_sample(docs.select(doc_id, F.coalesce(F.col(text), F.lit("")).alias("text")), doc_id, sample_rows).select("text").persist()
    try:
        total = max(1, sample.count())
        found = []
        for name, rule in rules.items():
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule(of_text(F.col("text"))))).first()[0]
            found.append(Estimate(name, rejected / total, time.perf_counter() - began))
    finally:
        sample.unpersist()
    return sorted(found, key=lambda e: (-e.worth, e.seconds))


def first_failure(measure: Measure, rules: Rules, order: list[Estimate]) -> Column:
    """The first rule in the cascade that a text fails, NULL if it passes all. Later rules aren't run."""
    verdict = F.lit(None).cast("string")
    for estimate in reversed(order):
        verdict = F.when(rules[estimate.rule](measure), F.lit(estimate.rule)).otherwise(verdict)
    return verdict


def measure_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample_rows: int = 1000) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``failed_rule`` and ``kept``.

    The measures are listed for every document, so the cascade reads them here.
    NULL counts as an empty text, which fails for its few words. Repeated rows
    stay; other columns are dropped; an empty table gives an empty result.
    """
    order = order_rules(docs, MORE_RULES, doc_id, text, sample_rows)
    found = docs.select(F.col(doc_id), *[of_text(F.col(text))(name).alias(name) for name in MEASURES])
    base = BASE_RULES["few words"](F.col) | BASE_RULES["repeated words"](F.col)
    rated = found.withColumn("base_failed", base).withColumn(
        "failed_rule", F.when(F.col("base_failed"), F.lit("base")).otherwise(first_failure(F.col, MORE_RULES, order)))
    return rated.withColumn("kept", F.col("failed_rule").isNull()).drop("n_lines")


def keep_good(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample_rows: int = 1000) -> DataFrame:
    """Documents that pass every rule, with all their columns. Measures are only taken as far as the cascade gets."""
    rules = {**BASE_RULES, **MORE_RULES}
    return docs.where(first_failure(of_text(F.col(text)), rules, order_rules(docs, rules, doc_id, text, sample_rows)).isNull())
