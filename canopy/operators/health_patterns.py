"""Where trees do worse than expected: on the map, and by town for its mix of trees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators.inspections import DEAD_OR_POOR, SCORED_CONDITIONS
from canopy.operators.spatial import with_cells


def poor_health_hotspots(current: DataFrame, zoom: int = 11, cell_px: int = 16) -> DataFrame:
    """Map cells with the trees and poor trees of their surroundings, and how far these are from chance.

    ``current`` has one row per tree; trees without a valid position or a known condition are left out.
    ``z_score`` compares the poor trees in a cell and its up to eight neighbours with the share of all trees that are poor, in
    standard deviations: above 0 means more than chance would give. It is NULL if no trees are poor, or all.
    """
    known = current.where(F.col("condition").isin(*SCORED_CONDITIONS))
    cells = with_cells(known, zoom, cell_px).groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("trees"), F.count_if(F.col("condition").isin(*DEAD_OR_POOR)).alias("poor"))
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)])
    own = (F.col("step.x") == 0) & (F.col("step.y") == 0)
    spread = cells.withColumn("step", F.explode(steps)).groupBy((F.col("cell_x") + F.col("step.x")).alias("cell_x"), (F.col("cell_y") + F.col("step.y")).alias("cell_y")).agg(
        F.sum(F.when(own, F.col("trees"))).alias("trees"), F.sum(F.when(own, F.col("poor"))).alias("poor_trees"), F.sum("trees").alias("area_trees"), F.sum("poor").alias("area_poor"))
    total = cells.agg(F.sum("trees").alias("trees"), F.sum("poor").alias("poor")).first()
    p = total.poor / total.trees if total.trees else 0.0
    z = (F.col("area_poor") - F.col("area_trees") * F.lit(p)) / F.sqrt(F.col("area_trees") * F.lit(p) * F.lit(1 - p))
    return spread.where("trees is not null").withColumn("z_score", F.round(z, 6) if 0 < p < 1 else F.lit(None).cast("double"))


def town_health_adjusted(c: DataFrame) -> DataFrame:
    """Each town's mean health score against the mean expected for its mix of species and age classes.

    A row is expected to score what all rows of its species and age class do on average, in any town.
    Rows are counted per town, species and age class first, so only these counts are joined.
    """
    mix = c.groupBy("town", "species_desc", "age_category").agg(F.count(F.lit(1)).alias("n"), F.sum("health_index").alias("health"))
    means = mix.groupBy("species_desc", "age_category").agg((F.sum("health") / F.sum("n")).cast("decimal(19,18)").alias("mean"))
    expected = F.sum(F.col("mean") * F.col("n").cast("decimal(18,0)")).cast("double") / F.sum("n")  # exact, whatever the order
    towns = mix.join(means, ["species_desc", "age_category"]).groupBy("town").agg(
        F.sum("n").alias("tree_count"), (F.sum("health") / F.sum("n")).alias("avg_health_index"), expected.alias("expected_health"))
    return towns.withColumn("difference", F.round(F.col("avg_health_index") - F.col("expected_health"), 6))
