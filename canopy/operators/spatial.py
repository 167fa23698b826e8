"""Map layers and position checks.

Markers, density cells and clusters are grouped aggregates keyed by map
cell, with map-side combining. Cluster positions are member means computed
from exact decimal sums - the same however rows are partitioned - and
clamped into the members' bounding box, so rounding can never place a
cluster outside its members.

Point-in-box lookups against the town area table use a coarse grid index:
each box is listed under every grid cell it overlaps and each point looks
up its own cell by equi-join, then tests the few boxes found there. No
point is compared with every box.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.geo import cell_x, cell_y, cells_across, inside_box, valid_point, x_fraction, y_fraction
from canopy.functions.stats import exact, exact_mean

LABEL_TEMPLATE = "Species: %s<br>Condition: %s"


def clamped_mean(total: str, count: str, low: str, high: str) -> Column:
    """Mean from an exact sum, clamped into the members' range against rounding."""
    mean = exact_mean(total, count)
    return F.least(F.greatest(mean, F.col(low)), F.col(high))


def valid_points(c: DataFrame) -> DataFrame:
    return c.where(valid_point("lat", "long"))


def map_markers(c: DataFrame, template: str = LABEL_TEMPLATE, cols=("species_desc", "condition")) -> DataFrame:
    """One labelled marker per row with a mappable position."""
    return valid_points(c).select("lat", "long", F.format_string(template, *cols).alias("label"))


def heat_points(c: DataFrame) -> DataFrame:
    return valid_points(c).select("lat", "long")


def with_cells(c: DataFrame, zoom: int, cell_px: int) -> DataFrame:
    return valid_points(c).withColumns(
        {"cell_x": cell_x("long", zoom, cell_px), "cell_y": cell_y("lat", zoom, cell_px)}
    )


def density_grid(c: DataFrame, zoom: int = 11, cell_px: int = 16) -> DataFrame:
    return with_cells(c, zoom, cell_px).groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("tree_count"))


def _cluster_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("tree_count"),
        F.sum(exact("lat")).alias("_lat_sum"),
        F.sum(exact("long")).alias("_long_sum"),
        F.min("lat").alias("_lat_min"),
        F.max("lat").alias("_lat_max"),
        F.min("long").alias("_long_min"),
        F.max("long").alias("_long_max"),
    ]


def _cluster_position() -> list[Column]:
    return [
        clamped_mean("_lat_sum", "tree_count", "_lat_min", "_lat_max").alias("lat"),
        clamped_mean("_long_sum", "tree_count", "_long_min", "_long_max").alias("long"),
    ]


def marker_clusters(c: DataFrame, zoom: int = 11, cell_px: int = 64) -> DataFrame:
    """Counted clusters per map cell, placed at the members' mean position."""
    return (
        with_cells(c, zoom, cell_px)
        .groupBy("cell_x", "cell_y")
        .agg(*_cluster_aggs())
        .select("cell_x", "cell_y", "tree_count", *_cluster_position())
    )


def marker_cluster_pyramid(c: DataFrame, min_zoom: int = 0, max_zoom: int = 18, cell_px: int = 64) -> DataFrame:
    """Cluster layers for every zoom, from one pass over the rows.

    Rows are first aggregated into cells at ``max_zoom`` (exact sums, one
    decimal conversion per row). Those cell rows are then exploded per zoom
    and rolled up: a coarser zoom's cell is the finest cell shifted right,
    which equals the direct formula exactly since the cell counts are powers
    of two. The roll-up works on cells, not trees.
    """
    m = float(cells_across(max_zoom, cell_px))
    fine = (
        valid_points(c)
        .groupBy(
            F.floor(x_fraction("long") * F.lit(m)).cast("bigint").alias("_fx"),
            F.floor(y_fraction("lat") * F.lit(m)).cast("bigint").alias("_fy"),
        )
        .agg(*_cluster_aggs())
    )
    shift = F.lit(max_zoom) - F.col("zoom")
    return (
        fine.select("*", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))).alias("zoom"))
        .select(
            F.col("zoom").cast("int").alias("zoom"),
            F.call_function("shiftright", F.col("_fx"), shift).alias("cell_x"),
            F.call_function("shiftright", F.col("_fy"), shift).alias("cell_y"),
            "tree_count", "_lat_sum", "_long_sum", "_lat_min", "_lat_max", "_long_min", "_long_max",
        )
        .groupBy("zoom", "cell_x", "cell_y")
        .agg(
            F.sum("tree_count").alias("tree_count"),
            F.sum("_lat_sum").alias("_lat_sum"),
            F.sum("_long_sum").alias("_long_sum"),
            F.min("_lat_min").alias("_lat_min"),
            F.max("_lat_max").alias("_lat_max"),
            F.min("_long_min").alias("_long_min"),
            F.max("_long_max").alias("_long_max"),
        )
        .select("zoom", "cell_x", "cell_y", "tree_count", *_cluster_position())
    )


def cell_health_summary(c: DataFrame, zoom: int = 11, cell_px: int = 64) -> DataFrame:
    return with_cells(c, zoom, cell_px).groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("tree_count"),
        (F.sum("health_index").cast("double") / F.count(F.lit(1))).alias("avg_health_index"),
        F.count_if(F.col("health_index") <= 1).alias("poor_or_worse"),
    )


def density_per_km2(c: DataFrame, areas: DataFrame) -> DataFrame:
    counts = c.groupBy("town").agg(F.count(F.lit(1)).alias("tree_count"))
    return counts.join(areas.select("town", "area_km2"), "town", "left").select(
        "town", "tree_count", "area_km2", (F.col("tree_count") / F.col("area_km2")).alias("trees_per_km2")
    )


def misplaced_points(c: DataFrame, areas: DataFrame) -> DataFrame:
    """Rows whose valid position lies outside the box of their recorded town."""
    boxes = areas.select("town", "min_lat", "max_lat", "min_long", "max_long")
    joined = valid_points(c).join(boxes, "town", "inner")
    inside = inside_box(F.col("lat"), F.col("long"), F.col("min_lat"), F.col("max_lat"),
                        F.col("min_long"), F.col("max_long"))
    return joined.where(~inside).select("tree_id", "town", "lat", "long")


def _grid(col: Column, size: float) -> Column:
    return F.floor(col / F.lit(size)).cast("bigint")


def box_index(areas: DataFrame, grid_deg: float) -> DataFrame:
    """Grid cell -> sorted array of the boxes overlapping it."""
    lat_cells = F.sequence(_grid(F.col("min_lat"), grid_deg), _grid(F.col("max_lat"), grid_deg))
    long_cells = F.sequence(_grid(F.col("min_long"), grid_deg), _grid(F.col("max_long"), grid_deg))
    box = F.struct("town", "min_lat", "max_lat", "min_long", "max_long")
    return (
        areas.select(box.alias("box"), F.explode(lat_cells).alias("gy"), long_cells.alias("_lx"))
        .select("box", "gy", F.explode("_lx").alias("gx"))
        .groupBy("gx", "gy")
        .agg(F.array_sort(F.collect_list("box")).alias("boxes"))
    )


def fill_missing_town(c: DataFrame, areas: DataFrame, grid_deg: float = 0.1) -> DataFrame:
    """Town for rows recorded without one, from the town box holding their position.

    Boxes are half-open (lower edges inside); when several hold a point the
    first town name wins. Rows in no box get NULL.
    """
    if not (grid_deg > 0 and math.isfinite(grid_deg)):
        raise ValueError("grid_deg must be a positive number")
    idx = box_index(areas, grid_deg)
    pts = valid_points(c).where(F.col("town").isNull()).select(
        "tree_id", "lat", "long", _grid(F.col("lat"), grid_deg).alias("gy"), _grid(F.col("long"), grid_deg).alias("gx")
    )
    hits = F.filter(
        "boxes",
        lambda b: inside_box(F.col("lat"), F.col("long"), b["min_lat"], b["max_lat"], b["min_long"], b["max_long"]),
    )
    return pts.join(idx, ["gx", "gy"], "left").select(
        "tree_id", "lat", "long", F.try_element_at(hits, F.lit(1))["town"].alias("town_filled")
    )
