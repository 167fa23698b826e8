"""Approximate statistics with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch (``percentile_approx``); both keep a small,
fixed-size state per group, merged across tasks, so their cost does not
depend on how many rows a group holds. Heavy hitters come from an exact
grouped count: with map-side combining its shuffle carries one row per
species per task, which is already as small as a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of HyperLogLog++; 1% keeps the estimate
# well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_species_richness(c: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return c.agg(F.approx_count_distinct("species_desc", rsd).cast("double").alias("species_richness_estimate"))


def approx_height_quantiles(c: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("height", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        c.where(F.col("height").isNotNull())
        .groupBy("species_desc")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("species_desc", "n", F.col("_q")[0].alias("median_height"), F.col("_q")[1].alias("p90_height"))
    )


def heavy_species(c: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Species holding at least ``min_share`` of all rows, with their row counts."""
    counts = c.groupBy("species_desc").agg(F.count(F.lit(1)).alias("estimated_count"))
    total = counts.agg(F.sum("estimated_count")).scalar()
    return counts.where(F.col("estimated_count") >= F.lit(min_share) * total)


def approx_distinct_trees_by_town(c: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return c.groupBy("town").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("tree_id", rsd).cast("double").alias("distinct_trees_estimate"),
    )
