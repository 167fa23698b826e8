"""Map layers and position checks over the processed inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import spatial
from canopy.plans.common import TOWN_AREAS, cleaned, over_cleaned
from canopy.sources.tables import read_table


def town_areas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TOWN_AREAS)


def map_markers(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.map_markers(cleaned(spark, folder))


def density_grid(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.density_grid(cleaned(spark, folder), 11, 16)


def marker_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.marker_clusters(cleaned(spark, folder), 11, 64)


def marker_cluster_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.marker_cluster_pyramid(cleaned(spark, folder), 0, 18, 64)


def cell_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.cell_health_summary(cleaned(spark, folder), 11, 64)


def density_per_km2(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.density_per_km2(cleaned(spark, folder), town_areas(spark, folder))


def fill_missing_town(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.fill_missing_town(cleaned(spark, folder), town_areas(spark, folder))


def misplaced_points(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.misplaced_points(cleaned(spark, folder), town_areas(spark, folder))


# --- SQL statements (DuckDB dialect) ---------------------------------------

_VALID = """
valid AS (
  SELECT * FROM c
  WHERE lat IS NOT NULL AND long IS NOT NULL AND NOT isnan(lat) AND NOT isnan(long)
    AND lat BETWEEN -85.05112878 AND 85.05112878 AND long BETWEEN -180 AND 180
)"""


def _cells(m: int) -> str:
    return (
        f"CAST(floor((long + 180) / 360 * {m}) AS BIGINT) AS cell_x, "
        f"CAST(floor((1 - ln(tan(pi() / 4 + lat * pi() / 360)) / pi()) / 2 * {m}) AS BIGINT) AS cell_y"
    )


MAP_MARKERS_SQL = over_cleaned(f""", {_VALID}
SELECT lat, long, 'Species: ' || species_desc || '<br>Condition: ' || condition AS label FROM valid
""")

DENSITY_GRID_SQL = over_cleaned(f""", {_VALID}
SELECT cell_x, cell_y, count(*) AS tree_count FROM (SELECT {_cells(32768)} FROM valid)
GROUP BY cell_x, cell_y
""")

MARKER_CLUSTERS_SQL = over_cleaned(f""", {_VALID}
SELECT cell_x, cell_y, count(*) AS tree_count,
       least(greatest(CAST(CAST(sum(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38, 18))) AS VARCHAR) AS DOUBLE) / count(*), min(lat)), max(lat)) AS lat,
       least(greatest(CAST(CAST(sum(CAST(CAST(long AS VARCHAR) AS DECIMAL(38, 18))) AS VARCHAR) AS DOUBLE) / count(*), min(long)), max(long)) AS long
FROM (SELECT lat, long, {_cells(8192)} FROM valid)
GROUP BY cell_x, cell_y
""")

CELL_HEALTH_SUMMARY_SQL = over_cleaned(f""", {_VALID}
SELECT cell_x, cell_y, count(*) AS tree_count,
       sum(health_index) / count(*) AS avg_health_index,
       count(*) FILTER (WHERE health_index <= 1) AS poor_or_worse
FROM (SELECT health_index, {_cells(8192)} FROM valid)
GROUP BY cell_x, cell_y
""")

DENSITY_PER_KM2_SQL = over_cleaned("""
SELECT t.town, t.tree_count, a.area_km2, t.tree_count / a.area_km2 AS trees_per_km2
FROM (SELECT town, count(*) AS tree_count FROM c GROUP BY town) t
LEFT JOIN town_areas a ON a.town = t.town
""")

MISPLACED_POINTS_SQL = over_cleaned(f""", {_VALID}
SELECT v.tree_id, v.town, v.lat, v.long
FROM valid v JOIN town_areas a ON a.town = v.town
WHERE NOT (v.lat >= a.min_lat AND v.lat < a.max_lat AND v.long >= a.min_long AND v.long < a.max_long)
""")

FILL_MISSING_TOWN_SQL = over_cleaned(f""", {_VALID}
SELECT v.tree_id, v.lat, v.long,
       (SELECT min(a.town) FROM town_areas a
        WHERE v.lat >= a.min_lat AND v.lat < a.max_lat
          AND v.long >= a.min_long AND v.long < a.max_long) AS town_filled
FROM valid v WHERE v.town IS NULL
""")

MARKER_CLUSTER_PYRAMID_SQL = over_cleaned(f""", {_VALID},
cells AS (
  SELECT CAST(z AS INTEGER) AS zoom, lat, long,
         CAST(floor((long + 180) / 360 * (2.0 ** (z + 2))) AS BIGINT) AS cell_x,
         CAST(floor((1 - ln(tan(pi() / 4 + lat * pi() / 360)) / pi()) / 2 * (2.0 ** (z + 2))) AS BIGINT) AS cell_y
  FROM valid, range(0, 19) t(z)
)
SELECT zoom, cell_x, cell_y, count(*) AS tree_count,
       least(greatest(CAST(CAST(sum(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38, 18))) AS VARCHAR) AS DOUBLE) / count(*), min(lat)), max(lat)) AS lat,
       least(greatest(CAST(CAST(sum(CAST(CAST(long AS VARCHAR) AS DECIMAL(38, 18))) AS VARCHAR) AS DOUBLE) / count(*), min(long)), max(long)) AS long
FROM cells GROUP BY zoom, cell_x, cell_y
""")
