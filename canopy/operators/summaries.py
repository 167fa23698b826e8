"""Summary reports over the processed inventory.

Every report is one grouped aggregate: Spark plans it as a map-side partial
aggregate, one hash shuffle of the partial rows and a final aggregate, so a
dominant key (one species holding a quarter of all trees) is combined on
the map side and never lands whole in one task. Totals that a report
divides by are scalar subqueries over the grouped rows, which reuse the
same shuffle instead of a join. Reports end with an explicit order whose
last keys are the group keys, so ties come out in a fixed order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.recode import is_healthy
from canopy.functions.stats import entropy_term, exact, ratio_half_up, share_of


def _rows() -> Column:
    return F.count(F.lit(1))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(_rows().alias(name))


def species_counts(c: DataFrame) -> DataFrame:
    return count_by(c, ["species_desc"])


def total_of(counts: DataFrame, col: str = "count") -> Column:
    """The sum of ``col`` as a scalar subquery (NULL over no rows)."""
    return counts.agg(F.sum(col)).scalar()


def species_distribution(c: DataFrame) -> DataFrame:
    """Rows per species, share of all rows and its Shannon component ``p ln p``."""
    return distribution_from_counts(species_counts(c))


def distribution_from_counts(counts: DataFrame) -> DataFrame:
    """The species distribution report from ``(species_desc, count)`` rows."""
    n = total_of(counts)
    return (
        counts.withColumn("proportion", share_of("count", n))
        .withColumn("shannon_component", entropy_term("proportion"))
        .orderBy(F.desc("count"), F.asc("species_desc"))
    )


def inventory_totals(c: DataFrame) -> DataFrame:
    """One row: total rows, distinct species and the Shannon index ``-sum p ln p``.

    The index is ``0.0 - sum``, so a single species gives 0.0 (not -0.0) and
    an empty inventory gives NULL. The terms are summed exactly, so the
    index does not depend on how species are partitioned.
    """
    counts = species_counts(c)
    n = total_of(counts)
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_trees"),
        _rows().alias("species_richness"),
        (F.lit(0.0) - F.sum(exact(entropy_term(share_of("count", n)))).cast("double")).alias("shannon_index"),
    )


def _score_summary(c: DataFrame, key: str) -> DataFrame:
    return c.groupBy(key).agg(_rows().alias("count"), F.sum("health_index").alias("_score"))


def health_by_condition(c: DataFrame) -> DataFrame:
    return (
        _score_summary(c, "condition")
        .select("condition", "count", ratio_half_up("_score", "count", 2).alias("avg_health_index"))
        .orderBy(F.desc("count"), F.asc("condition"))
    )


def health_by_town(c: DataFrame) -> DataFrame:
    return (
        _score_summary(c, "town")
        .select(
            "town",
            ratio_half_up("_score", "count", 2).alias("avg_health_index"),
            F.col("count").alias("tree_count"),
        )
        .orderBy(F.desc("avg_health_index"), F.asc_nulls_first("town"))
    )


def density_by_town(c: DataFrame) -> DataFrame:
    return count_by(c, ["town"], "tree_count").orderBy(F.desc("tree_count"), F.asc_nulls_first("town"))


def species_by_town(c: DataFrame) -> DataFrame:
    return count_by(c, ["town", "species_desc"]).orderBy(
        F.asc_nulls_first("town"), F.desc("count"), F.asc("species_desc")
    )


def age_distribution(c: DataFrame) -> DataFrame:
    return (
        _score_summary(c, "age_category")
        .select("age_category", "count", ratio_half_up("_score", "count", 2).alias("avg_health_index"))
        .orderBy("age_category")
    )


def age_by_species(c: DataFrame) -> DataFrame:
    return count_by(c, ["species_desc", "age_category"]).orderBy("species_desc", "age_category")


def condition_shares(c: DataFrame) -> DataFrame:
    """Rows and percentage of all rows per condition label, to one decimal place."""
    counts = count_by(c, ["condition"])
    n = total_of(counts)
    return counts.withColumn("percent", ratio_half_up(F.col("count") * F.lit(100), n, 1)).orderBy(
        F.desc("count"), F.asc("condition")
    )


def age_counts(c: DataFrame) -> DataFrame:
    return count_by(c, ["age_category"]).orderBy(F.desc("count"), F.asc("age_category"))


def top_species(c: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common species; ties go to the smaller name."""
    return species_counts(c).orderBy(F.desc("count"), F.asc("species_desc")).limit(k)


def town_mean_health(c: DataFrame) -> DataFrame:
    return c.groupBy("town").agg(
        (F.sum("health_index").cast("double") / _rows()).alias("avg_health_index")
    )


def top_towns_by_health(c: DataFrame, k: int = 10, named_only: bool = False) -> DataFrame:
    """Towns with the highest unrounded mean score; NULL town competes unless ``named_only``."""
    src = c.where(F.col("town").isNotNull()) if named_only else c
    return town_mean_health(src).orderBy(F.desc("avg_health_index"), F.asc_nulls_first("town")).limit(k)


def headline_metrics(c: DataFrame) -> DataFrame:
    return c.agg(
        _rows().alias("total_trees"),
        F.count_distinct("species_desc").alias("species_count"),
        F.count_if(is_healthy()).alias("healthy_trees"),
        F.avg("health_index").alias("avg_health"),
    )


def species_health(c: DataFrame) -> DataFrame:
    return c.groupBy("species_desc").agg(
        _rows().alias("tree_count"),
        F.count_if(is_healthy()).alias("healthy_trees"),
        (F.count_if(is_healthy()) / _rows()).alias("healthy_share"),
        (F.sum("health_index").cast("double") / _rows()).alias("avg_health_index"),
    )


# Condition labels counted in their own column of the town matrix; any
# other label is counted under 'other'.
CONDITION_COLUMNS = {
    "good": "Good",
    "fair_to_good": "Fair to Good",
    "fair": "Fair",
    "fair_poor": "Fair - Poor",
    "poor": "Poor",
    "dead": "Dead",
    "unknown": "Unknown",
}


def town_condition_matrix(c: DataFrame) -> DataFrame:
    cond = F.col("condition")
    aggs = [F.count_if(cond == F.lit(label)).alias(name) for name, label in CONDITION_COLUMNS.items()]
    aggs.append(F.count_if(~cond.isin(*CONDITION_COLUMNS.values()) | cond.isNull()).alias("other"))
    aggs.append(_rows().alias("total"))
    return c.groupBy("town").agg(*aggs)


def monthly_health_trend(c: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("surveyed_at"), "month").alias("month")
    return (
        c.groupBy(month)
        .agg(
            _rows().alias("surveys"),
            F.count_distinct("tree_id").alias("trees"),
            (F.sum("health_index").cast("double") / _rows()).alias("avg_health_index"),
            (F.count_if(is_healthy()) / _rows()).alias("healthy_share"),
        )
        .orderBy("month")
    )
