"""The follow-up inspection feed: de-duplication, histories, alerts, sessions.

Copies of an inspection share its ``inspection_id`` and are identical, so
one row per id is kept with a grouped ``dropDuplicates`` (map-side
combined). Per-tree and per-inspector sequences use the sliced helpers in
:mod:`canopy.operators.sequences`, so a tree drawing a third of all
inspections is spread over its days instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.recode import health_index
from canopy.operators.sequences import with_neighbour, with_runs

ORDER = ["inspected_at", "inspection_id"]
# Condition labels with a defined score; inspections with other labels are skipped by alerts.
SCORED_CONDITIONS = ("Good", "Fair to Good", "Fair", "Fair - Poor", "Poor", "Dead")
# Conditions that count as dead or poor in the weekly counts.
DEAD_OR_POOR = ("Poor", "Fair - Poor", "Dead")
SESSION_GAP = "INTERVAL 30 MINUTES"


def by_day(col: str = "inspected_at"):
    return F.to_date(F.col(col))


def distinct_inspections(insp: DataFrame) -> DataFrame:
    """One row per ``inspection_id``; repeated deliveries are identical copies."""
    return insp.dropDuplicates(["inspection_id"])


def condition_history(insp: DataFrame) -> DataFrame:
    """Periods of unchanged condition per tree, from consecutive inspections."""
    d = distinct_inspections(insp).where(F.col("condition").isNotNull() & (F.col("condition") != ""))
    d = d.select("tree_id", "inspection_id", "inspected_at", "condition")
    tagged = with_runs(
        d, ["tree_id"], ORDER, by_day(), ["condition"],
        lambda prev, cur: prev["condition"] != cur["condition"],
        "inspection_id", "first_inspection_id",
    )
    periods = tagged.groupBy("tree_id", "first_inspection_id").agg(
        F.min_by("condition", F.struct(*ORDER)).alias("condition"),
        F.min("inspected_at").alias("valid_from"),
        F.count(F.lit(1)).alias("inspections"),
    )
    nxt = with_neighbour(
        periods, ["tree_id"], ["valid_from", "first_inspection_id"], ["valid_from"], by_day("valid_from"),
        direction="next",
    )
    return nxt.select(
        "tree_id",
        "first_inspection_id",
        "condition",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        "inspections",
    )


def condition_worsening_alerts(insp: DataFrame) -> DataFrame:
    """Inspections scoring lower than the tree's previous scored inspection."""
    d = (
        distinct_inspections(insp)
        .where(F.col("condition").isin(*SCORED_CONDITIONS))
        .select("tree_id", "inspection_id", "inspected_at", "condition")
        .withColumn("score", health_index("condition"))
    )
    prev = with_neighbour(d, ["tree_id"], ORDER, ["condition", "score"], by_day())
    return prev.where(F.col("score") < F.col("prev_score")).select(
        "tree_id",
        "inspection_id",
        "inspected_at",
        F.col("prev_condition").alias("previous_condition"),
        "condition",
        (F.col("prev_score") - F.col("score")).cast("int").alias("score_drop"),
    )


def inspector_sessions(insp: DataFrame) -> DataFrame:
    """Runs of an inspector's inspections with gaps under thirty minutes."""
    d = distinct_inspections(insp).select("inspector", "inspection_id", "inspected_at")
    tagged = with_runs(
        d, ["inspector"], ORDER, by_day(), ["inspected_at"],
        lambda prev, cur: cur["inspected_at"] >= prev["inspected_at"] + F.expr(SESSION_GAP),
        "inspected_at", "session_start",
    )
    return tagged.groupBy("inspector", "session_start").agg(
        (F.max("inspected_at") + F.expr(SESSION_GAP)).alias("session_end"),
        F.count(F.lit(1)).alias("inspections"),
    )


def sliding_dead_poor_counts(insp: DataFrame, length: str = "7 days", slide: str = "1 day") -> DataFrame:
    d = distinct_inspections(insp).where(F.col("condition").isin(*DEAD_OR_POOR))
    return (
        d.groupBy(F.window("inspected_at", length, slide).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("dead_or_poor"),
            F.count_if(F.col("condition") == "Dead").alias("dead"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "dead_or_poor",
            "dead",
        )
    )


def hourly_action_counts(insp: DataFrame) -> DataFrame:
    d = distinct_inspections(insp)
    return (
        d.groupBy(F.window("inspected_at", "1 hour").alias("w"), "action")
        .agg(F.count(F.lit(1)).alias("inspections"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "action",
                "inspections")
    )


def orphan_inspections(insp: DataFrame, c: DataFrame) -> DataFrame:
    """Inspections of trees that no cleaned survey record has."""
    known = c.select("tree_id")
    return (
        distinct_inspections(insp)
        .join(known, "tree_id", "left_anti")
        .select("inspection_id", "tree_id", "inspected_at", "inspector")
    )


def actions_by_town(insp: DataFrame, current: DataFrame) -> DataFrame:
    """Inspections and inspected trees per (town, action), joined to current trees."""
    d = distinct_inspections(insp).select("inspection_id", "tree_id", "action")
    return (
        d.join(current.select("tree_id", "town"), "tree_id", "inner")
        .groupBy("town", "action")
        .agg(F.count(F.lit(1)).alias("inspections"), F.count_distinct("tree_id").alias("trees"))
    )
