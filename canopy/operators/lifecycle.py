"""How the inventory changes over time: survival per species and the state at each month's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.recode import health_index, is_healthy
from canopy.operators.inspections import SCORED_CONDITIONS, distinct_inspections
from canopy.operators.trees import CONDITION_ORDER, pick_winner, tree_condition_candidates

DAY_US = 86_400_000_000
YEAR_US = 365 * DAY_US


def observed_lives(c: DataFrame, insp: DataFrame) -> DataFrame:
    """(tree_id, duration, died) per surveyed tree: microseconds from its first record to its death, or to its last record.

    Only records with a known condition count. Trees already dead at their first record are left out.
    """
    surveyed = c.select("tree_id", F.col("surveyed_at").alias("at"), "condition", F.lit(1).alias("surveys"))
    inspected = distinct_inspections(insp).select("tree_id", F.col("inspected_at").alias("at"), "condition", F.lit(0).alias("surveys"))
    known = F.col("condition").isin(*SCORED_CONDITIONS)
    lives = surveyed.unionByName(inspected).where(F.col("tree_id").isNotNull()).groupBy("tree_id").agg(
        F.sum("surveys").alias("surveys"), F.min(F.when(known, F.col("at"))).alias("first"), F.max(F.when(known, F.col("at"))).alias("last"),
        F.min(F.when(F.col("condition") == "Dead", F.col("at"))).alias("death"))
    alive = lives.where((F.col("surveys") > 0) & F.col("first").isNotNull() & F.coalesce(F.col("death") > F.col("first"), F.lit(True)))
    duration = F.expr("timestampdiff(MICROSECOND, first, coalesce(death, last))")
    return alive.select("tree_id", duration.alias("duration"), F.col("death").isNotNull().alias("died"))


def species_survival(current: DataFrame, c: DataFrame, insp: DataFrame) -> DataFrame:
    """Kaplan-Meier survival per species after 0, 1, 2, ... years of 365 days, while trees were followed that long.

    Trees are first counted per species and duration. The trees still followed at a duration are those of
    longer durations on the same day, plus all of later days, so no species' durations meet in one task.
    """
    lives = observed_lives(c, insp).join(current.select("tree_id", "species_desc"), "tree_id")
    day = F.floor(F.col("duration") / DAY_US)
    counts = lives.groupBy("species_desc", "duration").agg(F.count(F.lit(1)).alias("trees"), F.count_if("died").alias("deaths")).withColumn("day", day)

    on_day = Window.partitionBy("species_desc", "day").orderBy(F.desc("duration"))
    after = Window.partitionBy("species_desc").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    later = counts.groupBy("species_desc", "day").agg(F.sum("trees").alias("trees")).select("species_desc", "day", F.coalesce(F.sum("trees").over(after), F.lit(0)).alias("later"))
    at_risk = counts.withColumn("same_day", F.sum("trees").over(on_day)).join(later, ["species_desc", "day"])
    survived = 1 - F.col("deaths") / (F.col("same_day") + F.col("later"))
    steps = at_risk.where("deaths > 0").groupBy("species_desc", F.ceil(F.col("duration") / YEAR_US).alias("by_year")).agg(F.product(survived).alias("survived"))

    followed = lives.groupBy("species_desc", F.floor(F.col("duration") / YEAR_US).cast("int").alias("years")).agg(F.count(F.lit(1)).alias("trees"))
    years = followed.select("species_desc", "trees", F.explode(F.sequence(F.lit(0), "years")).alias("year")).groupBy("species_desc", "year").agg(F.sum("trees").alias("at_risk"))
    met = years.alias("y").join(steps.alias("s"), (F.col("y.species_desc") == F.col("s.species_desc")) & (F.col("by_year") <= F.col("year")), "left")
    return met.groupBy("y.species_desc", "year", "at_risk").agg(F.coalesce(F.product("survived"), F.lit(1.0)).alias("survival")).select("species_desc", "year", "at_risk", "survival")


def month_end_inventory(c: DataFrame, insp: DataFrame) -> DataFrame:
    """Known trees and their health at the end of every month with a survey, as last surveyed or inspected by then.

    Each tree's last record of a month is its state at that month's end. Months then add up the changes of
    state, so the history is read once, and not once for every month.
    """
    candidates = tree_condition_candidates(c, insp).withColumns({"month": F.trunc("as_of", "MM"), "surveyed": (F.col("_kind") == 0).cast("int")})
    states = pick_winner(candidates, ["tree_id", "month"], CONDITION_ORDER, ["condition"], {"surveys": F.sum("surveyed")})
    by_month = Window.partitionBy("tree_id").orderBy("month")
    known = states.withColumn("known", F.sum("surveys").over(by_month) > 0).where("known")  # inspections before a tree's first survey don't count yet
    scored = known.select("tree_id", "month", "surveys", health_index("condition").alias("health"), (F.col("condition") == "Dead").cast("int").alias("dead"))
    scored = scored.withColumn("healthy", is_healthy("health").cast("int"))
    measures = ("health", "healthy", "dead")
    before = scored.withColumns({"new": F.lag("month").over(by_month).isNull().cast("int")} | {f"old_{m}": F.coalesce(F.lag(m).over(by_month), F.lit(0)) for m in measures})
    changes = before.groupBy("month").agg(F.sum("surveys").alias("surveys"), F.sum("new").alias("new_trees"), *[F.sum(F.col(m) - F.col(f"old_{m}")).alias(m) for m in measures])
    so_far = Window.orderBy("month")  # one row a month
    totals = changes.select("month", "surveys", "new_trees", F.sum("new_trees").over(so_far).alias("trees"), *[F.sum(m).over(so_far).alias(m) for m in measures])
    return totals.where("surveys > 0").select("month", "trees", "new_trees", (F.col("health") / F.col("trees")).alias("avg_health_index"),
                                              (F.col("healthy") / F.col("trees")).alias("healthy_share"), "dead")
