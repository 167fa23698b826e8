"""Exact, repeatable, uniform samples of at most ``n`` rows.

Every row draws a number that depends only on the seed, the row's content and,
among equal rows, on a copy number. The sample is the ``n`` rows with the
smallest draws: a uniform draw without replacement that doesn't change when
files are split, rewritten or read in another order. Equal rows are counted
before they draw, so a row present ``k`` times can appear up to ``k`` times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

U = "_u"


def content(df: DataFrame) -> list[Column]:
    """What to hash of a row: its values, and which of them are NULL, since Spark's hash skips those."""
    return [F.array(*[F.col(c).isNull() for c in df.columns]), *map(F.col, df.columns)]


def with_draw(df: DataFrame, seed: int) -> DataFrame:
    """``df`` with a draw for each row; equal rows are combined before they are shuffled."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return numbered.select(*df.columns, F.xxhash64(F.lit(seed), *content(df), "_copy").alias(U))


def smallest_per_group(df: DataFrame, keys: Sequence[str], n: int, order: str = U) -> DataFrame:
    """Rows of ``df`` with the ``n`` smallest ``order`` values in each group of ``keys``.

    NULL is a key value like any other. Spark limits each group before the
    shuffle as well, so a hot group sends at most ``n`` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def bounded_sample(df: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df``, uniform without replacement.

    Only 64-bit digests of the rows are shuffled to count copies. The rows
    behind the ``n`` smallest draws are then fetched by their digests.
    """
    marked = df.withColumn("_digest", F.xxhash64(*content(df)))
    copies = marked.groupBy("_digest").agg(F.count(F.lit(1)).alias("_copies"))
    draws = copies.select("_digest", F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy"))
    drawn = draws.orderBy(F.xxhash64(F.lit(seed), "_digest", "_copy"), "_digest").limit(n)
    taken = drawn.groupBy("_digest").agg(F.count(F.lit(1)).alias("_taken"))
    found = marked.join(F.broadcast(taken), "_digest").dropDuplicates(["_digest"])  # at most n rows
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_taken"))).select(*df.columns)
