"""Load audits of raw export files and exact height statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def source_file_audit(raw: DataFrame) -> DataFrame:
    """Per export file: rows, missing ids, exact copies, load time and survey lateness.

    Copies are counted by grouping on every column (NULL equals NULL and NaN
    equals NaN in grouping keys); a group of copies, however large, is
    combined map-side before the shuffle.
    """
    lag_micros = F.expr("timestampdiff(MICROSECOND, surveyed_at, loaded_at)")
    lag_days = F.call_function("div", lag_micros, F.lit(MICROS_PER_DAY))
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_file = copies.groupBy("source_file").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("tree_id").isNull(), F.col("_n")).otherwise(0)).alias("null_ids"),
        (F.sum("_n") - F.count(F.lit(1))).alias("duplicate_rows"),
        F.max("loaded_at").alias("loaded_at"),
        F.min("surveyed_at").alias("first_surveyed_at"),
        F.max("surveyed_at").alias("last_surveyed_at"),
        F.max(lag_days).alias("max_lag_days"),
    )
    return per_file.select(
        "source_file",
        F.col("rows").cast("bigint"),
        F.col("null_ids").cast("bigint"),
        F.col("duplicate_rows").cast("bigint"),
        "loaded_at",
        "first_surveyed_at",
        "last_surveyed_at",
        F.col("max_lag_days").cast("bigint"),
    )


def nearest_rank_quantiles(c: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank quantiles per group: the value at 1-based rank ``ceil(q * n)``.

    Rows are first counted per (group, value), so the running counts run
    over distinct values only.
    """
    vals = c.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_k"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = vals.withColumns(
        {"_cum": F.sum("_k").over(upto), "_n": F.sum("_k").over(Window.partitionBy(group))}
    )
    aggs = [F.first("_n").alias("n"), F.max(value).alias(f"max_{value}")]
    for name, q in quantiles.items():
        rank = F.ceil(F.lit(q) * F.col("_n"))
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))
    return cum.groupBy(group).agg(*aggs)


def height_by_age_quantiles(c: DataFrame) -> DataFrame:
    q = nearest_rank_quantiles(c, "age_category", "height", {"median_height": 0.5, "p90_height": 0.9})
    return q.select("age_category", F.col("n").cast("bigint"), "median_height", "p90_height",
                    F.col("max_height"))
