"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
"""Characters between words."""


def fixed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, the same ones however the table is split: the smallest hashes of ``key``.

    Only keys are sorted, so texts don't travel. Rows sharing the last key may add a few.
    """
    hashed = F.xxhash64(F.col(key).cast("string"))
    picked = df.select(hashed.alias("__hash")).distinct().orderBy("__hash").limit(rows)
    return df.withColumn("__hash", hashed).join(F.broadcast(picked), "__hash", "left_semi").drop("__hash")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running results of ``combine`` over an array: its first value, the first two combined, and so on.

    Each step combines values twice as far apart as the one before, so an array
    of n values takes about log n passes. Where nothing comes before a value,
    ``combine`` gets NULL as its second argument.
    """

    def passes(x: Column) -> Column:
        last = F.ceil(F.log2(F.greatest(F.size(x), F.lit(2)).cast("double"))).cast("int") - 1
        distances = F.transform(F.sequence(F.lit(0), last), lambda k: F.pow(F.lit(2.0), k).cast("int"))
        return F.aggregate(distances, x, lambda done, far: F.transform(done, lambda v, i: combine(v, F.get(done, i - far))))

    return let(values, passes)


def words(text: Column) -> Column:
    """Words of a text as an array: runs of anything but ASCII white space. NULL has none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def word_count(text: Column) -> Column:
    """Number of words of a text, as a long."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
