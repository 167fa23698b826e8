"""Data-quality audits, height statistics, growth and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import audit, estimates, trees
from canopy.plans.common import cleaned, over_cleaned, raw_surveys


def source_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audit.source_file_audit(raw_surveys(spark, folder))


def height_by_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return audit.height_by_age_quantiles(cleaned(spark, folder))


def height_growth_by_species(spark: SparkSession, folder: str) -> DataFrame:
    return trees.height_growth_by_species(cleaned(spark, folder))


def approx_species_richness(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_species_richness(cleaned(spark, folder))


def approx_height_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_height_quantiles(cleaned(spark, folder))


def approx_heavy_species(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.heavy_species(cleaned(spark, folder), 0.01)


def approx_distinct_trees_by_town(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_distinct_trees_by_town(cleaned(spark, folder))


# --- SQL statements (DuckDB dialect) ---------------------------------------

SOURCE_FILE_AUDIT_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM tree_surveys GROUP BY ALL)
SELECT source_file, sum(n) AS rows, coalesce(sum(n) FILTER (WHERE tree_id IS NULL), 0) AS null_ids,
       sum(n) - count(*) AS duplicate_rows, max(loaded_at) AS loaded_at,
       min(surveyed_at) AS first_surveyed_at, max(surveyed_at) AS last_surveyed_at,
       max(CAST(trunc((epoch_us(loaded_at) - epoch_us(surveyed_at)) / 86400000000) AS BIGINT)) AS max_lag_days
FROM g GROUP BY source_file
"""

HEIGHT_BY_AGE_QUANTILES_SQL = over_cleaned("""
, h AS (
  SELECT age_category, height,
         row_number() OVER (PARTITION BY age_category ORDER BY height) AS r,
         count(*) OVER (PARTITION BY age_category) AS n
  FROM c WHERE height IS NOT NULL
)
SELECT age_category, n,
       min(height) FILTER (WHERE r = ceil(0.5 * n)) AS median_height,
       min(height) FILTER (WHERE r = ceil(0.9 * n)) AS p90_height,
       max(height) AS max_height
FROM h GROUP BY age_category, n
""")

HEIGHT_GROWTH_BY_SPECIES_SQL = over_cleaned("""
, one AS (
  SELECT tree_id, surveyed_at, height, species_desc FROM c WHERE tree_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tree_id, surveyed_at ORDER BY loaded_at DESC, source_file DESC,
      species_desc NULLS FIRST, common_name NULLS FIRST, age_desc NULLS FIRST, condition NULLS FIRST,
      height NULLS FIRST, spread NULLS FIRST, trunk NULLS FIRST, town NULLS FIRST, lat NULLS FIRST,
      long NULLS FIRST) = 1
),
p AS (
  SELECT *, lag(surveyed_at) OVER w AS ps, lag(height) OVER w AS ph, lag(species_desc) OVER w AS psp
  FROM one WINDOW w AS (PARTITION BY tree_id ORDER BY surveyed_at)
)
SELECT species_desc, count(*) AS pairs,
       CAST(CAST(sum(CAST(CAST((height - ph) / (((epoch_us(surveyed_at) - epoch_us(ps)) / 86400000000.0) / 365.25) AS VARCHAR) AS DECIMAL(38, 18))) AS VARCHAR) AS DOUBLE) / count(*)
         AS avg_growth_m_per_year
FROM p WHERE height IS NOT NULL AND ph IS NOT NULL AND species_desc = psp
GROUP BY species_desc
""")

APPROX_HEAVY_SPECIES_SQL = over_cleaned("""
SELECT species_desc, count(*) AS estimated_count FROM c GROUP BY species_desc
HAVING count(*) >= 0.01 * (SELECT count(*) FROM c)
""")
