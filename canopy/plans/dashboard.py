"""Dashboard back end: facets, opening view, samples and saved selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import explore, sampling
from canopy.plans.common import FILTERS, cleaned, over_cleaned
from canopy.sources.tables import read_table

SAMPLE_SIZE = 1000
SAMPLE_SEED = 42


def saved_filters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FILTERS)


def facet_options(spark: SparkSession, folder: str) -> DataFrame:
    return explore.facet_options(cleaned(spark, folder))


def default_selection(spark: SparkSession, folder: str) -> DataFrame:
    return explore.default_selection(cleaned(spark, folder), 5)


def bounded_sample(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.bounded_sample(cleaned(spark, folder), SAMPLE_SIZE, SAMPLE_SEED)


def facet_filter(spark: SparkSession, folder: str) -> DataFrame:
    return explore.facet_filter_counts(cleaned(spark, folder), saved_filters(spark, folder))


def filtered_top_species(spark: SparkSession, folder: str) -> DataFrame:
    return explore.filtered_top_species(cleaned(spark, folder), saved_filters(spark, folder), 10)


def filtered_condition_shares(spark: SparkSession, folder: str) -> DataFrame:
    return explore.filtered_condition_shares(cleaned(spark, folder), saved_filters(spark, folder))


def filtered_age_counts(spark: SparkSession, folder: str) -> DataFrame:
    return explore.filtered_age_counts(cleaned(spark, folder), saved_filters(spark, folder))


def filtered_top_named_towns(spark: SparkSession, folder: str) -> DataFrame:
    return explore.filtered_top_named_towns(cleaned(spark, folder), saved_filters(spark, folder), 10)


def filtered_marker_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return explore.filtered_marker_clusters(cleaned(spark, folder), saved_filters(spark, folder))


def filtered_map_sample(spark: SparkSession, folder: str) -> DataFrame:
    return explore.filtered_map_sample(
        cleaned(spark, folder), saved_filters(spark, folder), SAMPLE_SIZE, SAMPLE_SEED
    )


# --- SQL statements (DuckDB dialect) ---------------------------------------

FACET_OPTIONS_SQL = over_cleaned("""
SELECT DISTINCT 'species_desc' AS facet, species_desc AS value FROM c WHERE species_desc IS NOT NULL
UNION
SELECT DISTINCT 'condition', condition FROM c WHERE condition IS NOT NULL
ORDER BY facet, value
""")

DEFAULT_SELECTION_SQL = over_cleaned("""
SELECT * FROM c WHERE species_desc IN (
  SELECT species_desc FROM c GROUP BY species_desc ORDER BY count(*) DESC, species_desc LIMIT 5)
""")

# Rows of the inventory selected by each saved selection.
_SELECTED = """
selected AS (
  SELECT f.filter_id, c.*
  FROM dashboard_filters f JOIN c
    ON (len(f.species) = 0 OR list_contains(f.species, c.species_desc))
   AND (len(f.conditions) = 0 OR list_contains(f.conditions, c.condition))
)"""

FACET_FILTER_SQL = over_cleaned(f""", {_SELECTED}
SELECT f.filter_id,
       count(s.filter_id) AS matched_rows,
       count(s.filter_id) FILTER (WHERE s.health_index >= 2) AS healthy_rows
FROM dashboard_filters f LEFT JOIN selected s ON s.filter_id = f.filter_id
GROUP BY f.filter_id
""")

FILTERED_TOP_SPECIES_SQL = over_cleaned(f""", {_SELECTED}
SELECT filter_id, species_desc, n AS count FROM (
  SELECT filter_id, species_desc, count(*) AS n,
         row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, species_desc) AS r
  FROM selected GROUP BY filter_id, species_desc)
WHERE r <= 10
""")

FILTERED_CONDITION_SHARES_SQL = over_cleaned(f""", {_SELECTED}
SELECT filter_id, condition, n AS count,
       ((2000 * n + t) // (2 * t)) / 10.0 AS percent
FROM (SELECT filter_id, condition, count(*) AS n,
             sum(count(*)) OVER (PARTITION BY filter_id) AS t
      FROM selected GROUP BY filter_id, condition)
""")

FILTERED_AGE_COUNTS_SQL = over_cleaned(f""", {_SELECTED}
SELECT filter_id, age_category, count(*) AS count FROM selected GROUP BY filter_id, age_category
""")

FILTERED_TOP_NAMED_TOWNS_SQL = over_cleaned(f""", {_SELECTED}
SELECT filter_id, town, a AS avg_health_index FROM (
  SELECT filter_id, town, sum(health_index) / count(*) AS a,
         row_number() OVER (PARTITION BY filter_id ORDER BY sum(health_index) / count(*) DESC, town) AS r
  FROM selected WHERE town IS NOT NULL GROUP BY filter_id, town)
WHERE r <= 10
""")

HEADLINE_METRICS_SQL = over_cleaned("""
SELECT count(*) AS total_trees, count(DISTINCT species_desc) AS species_count,
       count(*) FILTER (WHERE health_index >= 2) AS healthy_trees, avg(health_index) AS avg_health
FROM c
""")


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Total trees, species, healthy trees and mean score of the unfiltered inventory."""
    from canopy.operators import summaries

    return summaries.headline_metrics(cleaned(spark, folder))

FILTERED_MARKER_CLUSTERS_SQL = over_cleaned(f""", {_SELECTED},
cells AS (
  SELECT filter_id, lat, long,
         CAST(floor((long + 180) / 360 * 8192) AS BIGINT) AS cell_x,
         CAST(floor((1 - ln(tan(pi() / 4 + lat * pi() / 360)) / pi()) / 2 * 8192) AS BIGINT) AS cell_y
  FROM selected
  WHERE lat IS NOT NULL AND long IS NOT NULL AND NOT isnan(lat) AND NOT isnan(long)
    AND lat BETWEEN -85.05112878 AND 85.05112878 AND long BETWEEN -180 AND 180
)
SELECT filter_id, cell_x, cell_y, count(*) AS tree_count,
       least(greatest(CAST(CAST(sum(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38, 18))) AS VARCHAR) AS DOUBLE) / count(*), min(lat)), max(lat)) AS lat,
       least(greatest(CAST(CAST(sum(CAST(CAST(long AS VARCHAR) AS DECIMAL(38, 18))) AS VARCHAR) AS DOUBLE) / count(*), min(long)), max(long)) AS long
FROM cells GROUP BY filter_id, cell_x, cell_y
""")
