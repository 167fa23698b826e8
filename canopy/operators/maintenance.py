"""Maintenance planning and environmental benefit estimates, per current tree.

Both start from the current state of each tree (its latest survey record,
with the latest known condition from surveys and inspections), so a tree
surveyed four times counts once.

Carbon estimates use published allometry with the wood density of each
tree's genus, the first word of its botanical name:

* above-ground biomass (kg) = 0.0673 * (rho * D^2 * H)^0.976, with trunk
  diameter D in cm, height H in m and wood density rho in g/cm^3
  (Chave et al. 2014, pantropical model);
* below-ground biomass = 0.26 * above-ground (a common root-to-shoot ratio);
* carbon = 0.47 of dry biomass (IPCC default carbon fraction);
* CO2 equivalent = carbon * 44 / 12.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.geo import cell_x, cell_y, valid_point
from canopy.functions.recode import HEALTH_SCORES
from canopy.functions.stats import exact
from canopy.operators.spatial import clamped_mean

# Allometry constants (see module docstring).
BIOMASS_COEFFICIENT = 0.0673
BIOMASS_EXPONENT = 0.976
# Basic wood density in g/cm^3 by genus (IPCC good practice guidance, temperate
# species), and a value near their mean for every other genus.
WOOD_DENSITY = {
    "Abies": 0.40,
    "Acer": 0.52,
    "Alnus": 0.45,
    "Betula": 0.51,
    "Carpinus": 0.63,
    "Castanea": 0.48,
    "Fagus": 0.58,
    "Fraxinus": 0.57,
    "Juglans": 0.53,
    "Larix": 0.46,
    "Picea": 0.40,
    "Pinus": 0.42,
    "Populus": 0.35,
    "Prunus": 0.49,
    "Pseudotsuga": 0.45,
    "Quercus": 0.58,
    "Salix": 0.45,
    "Thuja": 0.31,
    "Tilia": 0.43,
    "Tsuga": 0.42,
}
DEFAULT_WOOD_DENSITY = 0.5
ROOT_TO_SHOOT = 0.26
CARBON_FRACTION = 0.47
CO2_PER_CARBON = 44.0 / 12.0
BEST_SCORE = max(HEALTH_SCORES)


def tree_state(current: DataFrame, latest: DataFrame) -> DataFrame:
    """Current trees with their latest known condition and score."""
    cond = latest.select("tree_id", F.col("condition").alias("_cond"), F.col("health_index").alias("_score"))
    return current.join(cond, "tree_id", "left").withColumns(
        {
            "condition": F.coalesce("_cond", "condition"),
            "health_index": F.coalesce("_score", "health_index"),
        }
    ).drop("_cond", "_score")


def maintenance_priority(trees: DataFrame, zoom: int = 14, cell_px: int = 64) -> DataFrame:
    """Map cells ranked by maintenance need.

    Need is the health deficit of the cell's trees: the sum over trees of
    ``3 - health_index`` (a dead or unknown tree adds 3, a healthy one 0).
    Cells come most needy first, then by dead trees, then by position; take
    the first rows for a work list.
    """
    cells = trees.where(valid_point()).withColumns(
        {"cell_x": cell_x("long", zoom, cell_px), "cell_y": cell_y("lat", zoom, cell_px)}
    )
    per_cell = cells.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("trees"),
        F.count_if(F.col("condition") == "Dead").alias("dead"),
        F.count_if(F.col("health_index") <= 1).alias("poor_or_worse"),
        F.sum(F.lit(BEST_SCORE) - F.col("health_index")).alias("health_deficit"),
        F.sum(exact("lat")).alias("_ls"), F.sum(exact("long")).alias("_gs"),
        F.min("lat").alias("_l0"), F.max("lat").alias("_l1"),
        F.min("long").alias("_g0"), F.max("long").alias("_g1"),
    )
    # A distributed sort gives the priority order; no single task ranks all cells.
    return per_cell.select(
        F.lit(zoom).alias("zoom"),
        "cell_x",
        "cell_y",
        clamped_mean("_ls", "trees", "_l0", "_l1").alias("lat"),
        clamped_mean("_gs", "trees", "_g0", "_g1").alias("long"),
        "trees",
        "dead",
        "poor_or_worse",
        "health_deficit",
        (F.col("health_deficit") / F.col("trees")).alias("deficit_per_tree"),
    ).orderBy(F.desc("health_deficit"), F.desc("dead"), "cell_x", "cell_y")


def wood_density(species: str, default: float = DEFAULT_WOOD_DENSITY) -> Column:
    """Wood density of a botanical name's genus, in any letter case."""
    genus = F.initcap(F.regexp_extract(species, "[A-Za-z]+", 0))
    known = F.create_map(*[F.lit(x) for pair in WOOD_DENSITY.items() for x in pair])
    return F.coalesce(F.try_element_at(known, genus), F.lit(default))


def carbon_estimates(trees: DataFrame, default_density: float = DEFAULT_WOOD_DENSITY) -> DataFrame:
    """Per tree: wood density, biomass, stored carbon and CO2 equivalent (kg).

    Every tree has a row. Without a positive trunk and height ``estimated`` is
    false and the amounts are NULL.
    """
    d = F.col("trunk").cast("double")
    h = F.col("height")
    measured = F.coalesce((d > 0) & (h > 0), F.lit(False))
    rho = wood_density("species_desc", default_density)
    above = F.when(measured, F.lit(BIOMASS_COEFFICIENT) * F.pow(rho * d * d * h, F.lit(BIOMASS_EXPONENT)))
    total = above * F.lit(1.0 + ROOT_TO_SHOOT)
    carbon = total * F.lit(CARBON_FRACTION)
    return trees.select(
        "tree_id",
        "species_desc",
        "town",
        F.col("trunk").alias("trunk_cm"),
        F.col("height").alias("height_m"),
        rho.alias("wood_density"),
        measured.alias("estimated"),
        above.alias("above_ground_biomass_kg"),
        total.alias("total_biomass_kg"),
        carbon.alias("carbon_kg"),
        (carbon * F.lit(CO2_PER_CARBON)).alias("co2e_kg"),
    )


# Recommended actions that leave work to do; 'none' and 'monitor' do not.
WORK_ACTIONS = ("prune", "crown lift", "remove", "stake")


def latest_inspection(insp: DataFrame) -> DataFrame:
    """Per tree, its latest distinct inspection (by time, then id), as one aggregate."""
    from canopy.operators.inspections import distinct_inspections

    d = distinct_inspections(insp)
    last = F.max_by(
        F.struct("inspection_id", "inspected_at", "action", "condition"), F.struct("inspected_at", "inspection_id")
    )
    return d.groupBy("tree_id").agg(last.alias("_last")).select("tree_id", "_last.*")


def maintenance_backlog(current: DataFrame, insp: DataFrame) -> DataFrame:
    """Current trees whose latest inspection recommends work, per town and action."""
    last = latest_inspection(insp).where(F.col("action").isin(*WORK_ACTIONS))
    joined = last.join(current.select("tree_id", "town"), "tree_id", "inner")
    return joined.groupBy("town", "action").agg(
        F.count(F.lit(1)).alias("trees"),
        F.count_if(F.col("condition").isin("Poor", "Fair - Poor", "Dead")).alias("dead_or_poor"),
        F.min("inspected_at").alias("oldest_recommendation"),
        F.max("inspected_at").alias("newest_recommendation"),
    )


def inspection_coverage(current: DataFrame, insp: DataFrame, days: int = 365) -> DataFrame:
    """Per town: current trees, trees inspected within ``days`` of the feed's latest inspection, share."""
    from canopy.operators.inspections import distinct_inspections

    d = distinct_inspections(insp)
    as_of = d.agg(F.max("inspected_at")).scalar()
    last = d.groupBy("tree_id").agg(F.max("inspected_at").alias("_last"))
    recent = F.col("_last") >= as_of - F.expr(f"INTERVAL {int(days)} DAYS")
    joined = current.select("tree_id", "town").join(last, "tree_id", "left")
    return joined.groupBy("town").agg(
        F.count(F.lit(1)).alias("trees"),
        F.count_if(recent).alias("inspected_recently"),
        F.count_if(F.col("_last").isNull()).alias("never_inspected"),
        (F.count_if(recent) / F.count(F.lit(1))).alias("recent_share"),
    )
