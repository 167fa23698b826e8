"""Inventory reports: species, health, area and age summaries.

Each function reads the survey table from ``folder``, cleans it and returns
the report as a lazy, ordered DataFrame. The ``*_SQL`` constants state the
same reports in SQL over a ``tree_surveys`` view, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import cleaning, diversity, summaries
from canopy.plans.common import cleaned, over_cleaned, raw_surveys


def clean_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The processed inventory: cleaned and enriched survey records."""
    return cleaned(spark, folder)


def table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Schema of the processed inventory with its row count."""
    return cleaning.schema_summary(cleaned(spark, folder))


def species_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.species_distribution(cleaned(spark, folder))


def inventory_totals(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.inventory_totals(cleaned(spark, folder))


def health_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.health_by_condition(cleaned(spark, folder))


def health_by_town(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.health_by_town(cleaned(spark, folder))


def density_by_town(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.density_by_town(cleaned(spark, folder))


def species_by_town(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.species_by_town(cleaned(spark, folder))


def age_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.age_distribution(cleaned(spark, folder))


def age_by_species(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.age_by_species(cleaned(spark, folder))


def condition_shares(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.condition_shares(cleaned(spark, folder))


def age_counts(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.age_counts(cleaned(spark, folder))


def top_species(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.top_species(cleaned(spark, folder), 10)


def top_towns_by_health(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.top_towns_by_health(cleaned(spark, folder), 10)


def species_health(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.species_health(cleaned(spark, folder))


def town_condition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.town_condition_matrix(cleaned(spark, folder))


def monthly_health_trend(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.monthly_health_trend(cleaned(spark, folder))


def town_diversity(spark: SparkSession, folder: str) -> DataFrame:
    return diversity.town_diversity(cleaned(spark, folder))


def dominant_species_by_town(spark: SparkSession, folder: str) -> DataFrame:
    return diversity.dominant_species(cleaned(spark, folder))


def top_species_per_town(spark: SparkSession, folder: str) -> DataFrame:
    return diversity.top_species_per_group(cleaned(spark, folder), "town", 5)


def species_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return diversity.species_spelling_variants(cleaned(spark, folder))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw survey rows that cleaning drops, with the reason."""
    return cleaning.rejected_records(raw_surveys(spark, folder))


def measure_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.measure_parse_audit(raw_surveys(spark, folder))


# --- SQL statements of the same reports (DuckDB dialect) -------------------

CLEAN_INVENTORY_SQL = over_cleaned("SELECT * FROM c")

SPECIES_DISTRIBUTION_SQL = over_cleaned("""
SELECT species_desc, count(*) AS count,
       count(*) / (SELECT count(*) FROM c) AS proportion,
       (count(*) / (SELECT count(*) FROM c)) * ln(count(*) / (SELECT count(*) FROM c)) AS shannon_component
FROM c GROUP BY species_desc
ORDER BY count DESC, species_desc
""")

INVENTORY_TOTALS_SQL = over_cleaned("""
SELECT (SELECT count(*) FROM c) AS total_trees,
       count(*) AS species_richness,
       0.0 - CAST(CAST(sum(CAST(CAST((n / (SELECT count(*) FROM c)) * ln(n / (SELECT count(*) FROM c)) AS VARCHAR) AS DECIMAL(38, 18))) AS VARCHAR) AS DOUBLE) AS shannon_index
FROM (SELECT species_desc, count(*) AS n FROM c GROUP BY species_desc)
""")

HEALTH_BY_CONDITION_SQL = over_cleaned("""
SELECT condition, count(*) AS count,
       ((200 * sum(health_index) + count(*)) // (2 * count(*))) / 100.0 AS avg_health_index
FROM c GROUP BY condition
ORDER BY count DESC, condition
""")

HEALTH_BY_TOWN_SQL = over_cleaned("""
SELECT town,
       ((200 * sum(health_index) + count(*)) // (2 * count(*))) / 100.0 AS avg_health_index,
       count(*) AS tree_count
FROM c GROUP BY town
ORDER BY avg_health_index DESC, town ASC NULLS FIRST
""")

DENSITY_BY_TOWN_SQL = over_cleaned("""
SELECT town, count(*) AS tree_count FROM c GROUP BY town
ORDER BY tree_count DESC, town ASC NULLS FIRST
""")

SPECIES_BY_TOWN_SQL = over_cleaned("""
SELECT town, species_desc, count(*) AS count FROM c GROUP BY town, species_desc
ORDER BY town ASC NULLS FIRST, count DESC, species_desc
""")

AGE_DISTRIBUTION_SQL = over_cleaned("""
SELECT age_category, count(*) AS count,
       ((200 * sum(health_index) + count(*)) // (2 * count(*))) / 100.0 AS avg_health_index
FROM c GROUP BY age_category ORDER BY age_category
""")

AGE_BY_SPECIES_SQL = over_cleaned("""
SELECT species_desc, age_category, count(*) AS count FROM c
GROUP BY species_desc, age_category ORDER BY species_desc, age_category
""")

CONDITION_SHARES_SQL = over_cleaned("""
SELECT condition, count(*) AS count,
       ((2000 * count(*) + (SELECT count(*) FROM c)) // (2 * (SELECT count(*) FROM c))) / 10.0 AS percent
FROM c GROUP BY condition ORDER BY count DESC, condition
""")

AGE_COUNTS_SQL = over_cleaned("""
SELECT age_category, count(*) AS count FROM c GROUP BY age_category
ORDER BY count DESC, age_category
""")

TOP_SPECIES_SQL = over_cleaned("""
SELECT species_desc, count(*) AS count FROM c GROUP BY species_desc
ORDER BY count DESC, species_desc LIMIT 10
""")

TOP_TOWNS_BY_HEALTH_SQL = over_cleaned("""
SELECT town, sum(health_index) / count(*) AS avg_health_index FROM c GROUP BY town
ORDER BY avg_health_index DESC, town ASC NULLS FIRST LIMIT 10
""")

SPECIES_HEALTH_SQL = over_cleaned("""
SELECT species_desc, count(*) AS tree_count,
       count(*) FILTER (WHERE health_index >= 2) AS healthy_trees,
       count(*) FILTER (WHERE health_index >= 2) / count(*) AS healthy_share,
       sum(health_index) / count(*) AS avg_health_index
FROM c GROUP BY species_desc
""")

TOWN_CONDITION_MATRIX_SQL = over_cleaned("""
SELECT town,
       count(*) FILTER (WHERE condition = 'Good') AS good,
       count(*) FILTER (WHERE condition = 'Fair to Good') AS fair_to_good,
       count(*) FILTER (WHERE condition = 'Fair') AS fair,
       count(*) FILTER (WHERE condition = 'Fair - Poor') AS fair_poor,
       count(*) FILTER (WHERE condition = 'Poor') AS poor,
       count(*) FILTER (WHERE condition = 'Dead') AS dead,
       count(*) FILTER (WHERE condition = 'Unknown') AS unknown,
       count(*) FILTER (WHERE condition NOT IN ('Good', 'Fair to Good', 'Fair', 'Fair - Poor',
                                                'Poor', 'Dead', 'Unknown')) AS other,
       count(*) AS total
FROM c GROUP BY town
""")

MONTHLY_HEALTH_TREND_SQL = over_cleaned("""
SELECT CAST(date_trunc('month', surveyed_at) AS DATE) AS month,
       count(*) AS surveys, count(DISTINCT tree_id) AS trees,
       sum(health_index) / count(*) AS avg_health_index,
       count(*) FILTER (WHERE health_index >= 2) / count(*) AS healthy_share
FROM c GROUP BY 1 ORDER BY 1
""")

TOWN_DIVERSITY_SQL = over_cleaned("""
SELECT town, sum(n) AS tree_count, count(*) AS species_richness,
       0.0 - CAST(CAST(sum(CAST(CAST((n / t) * ln(n / t) AS VARCHAR) AS DECIMAL(38, 18))) AS VARCHAR) AS DOUBLE) AS shannon_index
FROM (SELECT town, species_desc, count(*) AS n,
             sum(count(*)) OVER (PARTITION BY town) AS t
      FROM c GROUP BY town, species_desc)
GROUP BY town
""")

DOMINANT_SPECIES_BY_TOWN_SQL = over_cleaned("""
SELECT town, species_desc, n AS species_count, t AS town_count, n / t AS share
FROM (SELECT town, species_desc, count(*) AS n,
             sum(count(*)) OVER (PARTITION BY town) AS t,
             row_number() OVER (PARTITION BY town ORDER BY count(*) DESC, species_desc) AS r
      FROM c GROUP BY town, species_desc)
WHERE r = 1
""")

TOP_SPECIES_PER_TOWN_SQL = over_cleaned("""
SELECT town, CAST(r AS INTEGER) AS rank, species_desc, n AS count
FROM (SELECT town, species_desc, count(*) AS n,
             row_number() OVER (PARTITION BY town ORDER BY count(*) DESC, species_desc) AS r
      FROM c GROUP BY town, species_desc)
WHERE r <= 5
""")

REJECTED_RECORDS_SQL = """
SELECT *, concat_ws(',',
         CASE WHEN tree_id IS NULL THEN 'tree_id' END,
         CASE WHEN nullif(species_desc, '') IS NULL THEN 'species_desc' END,
         CASE WHEN nullif(common_name, '') IS NULL THEN 'common_name' END) AS reason
FROM tree_surveys
WHERE tree_id IS NULL OR nullif(species_desc, '') IS NULL OR nullif(common_name, '') IS NULL
"""

# Columns of the processed inventory and their SQL type names, in order.
PROCESSED_COLUMNS = (
    ("tree_id", "bigint"), ("species_desc", "string"), ("common_name", "string"), ("age_desc", "string"),
    ("condition", "string"), ("height", "double"), ("spread", "double"), ("trunk", "int"),
    ("town", "string"), ("lat", "double"), ("long", "double"), ("surveyed_at", "timestamp_ntz"),
    ("loaded_at", "timestamp_ntz"), ("source_file", "string"), ("age_category", "string"),
    ("health_index", "int"), ("location", "struct<latitude:double,longitude:double>"),
)

TABLE_SUMMARY_SQL = over_cleaned(
    "SELECT s.column_name AS \"column\", CAST(s.position AS INTEGER) AS position, s.type, "
    "(SELECT count(*) FROM c) AS row_count FROM (VALUES "
    + ", ".join(f"('{n}', {i}, '{t}')" for i, (n, t) in enumerate(PROCESSED_COLUMNS, start=1))
    + ") s(column_name, position, type)"
)

MEASURE_PARSE_AUDIT_SQL = """
WITH kept AS (
  SELECT nullif(height, '') AS height, nullif(spread, '') AS spread, nullif(trunk, '') AS trunk
  FROM tree_surveys
  WHERE tree_id IS NOT NULL AND nullif(species_desc, '') IS NOT NULL AND nullif(common_name, '') IS NOT NULL
), parsed AS (
  SELECT height, spread, trunk,
         CASE WHEN regexp_matches(replace(height, 'metres', ''), '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*$')
              THEN TRY_CAST(trim(replace(height, 'metres', '')) AS DOUBLE) END AS h,
         CASE WHEN regexp_matches(replace(spread, 'metres', ''), '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*$')
              THEN TRY_CAST(trim(replace(spread, 'metres', '')) AS DOUBLE) END AS s,
         CASE WHEN regexp_matches(replace(trunk, 'cm', ''), '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*$')
              THEN TRY_CAST(trunc(TRY_CAST(trim(replace(trunk, 'cm', '')) AS DOUBLE)) AS INTEGER) END AS t
  FROM kept
)
SELECT 'height' AS measure, count(*) FILTER (WHERE height IS NULL) AS missing,
       count(h) AS parsed, count(*) FILTER (WHERE height IS NOT NULL AND h IS NULL) AS unparsed FROM parsed
UNION ALL
SELECT 'spread', count(*) FILTER (WHERE spread IS NULL), count(s),
       count(*) FILTER (WHERE spread IS NOT NULL AND s IS NULL) FROM parsed
UNION ALL
SELECT 'trunk', count(*) FILTER (WHERE trunk IS NULL), count(t),
       count(*) FILTER (WHERE trunk IS NOT NULL AND t IS NULL) FROM parsed
"""

SPECIES_SPELLING_VARIANTS_SQL = over_cleaned("""
, f AS (
  SELECT species_desc, count(*) AS n,
         trim(regexp_replace(lower(species_desc), '[\\s\\x0B\\x{0085}\\pZ]+', ' ', 'g'), ' ') AS normal_form
  FROM c GROUP BY species_desc
)
SELECT normal_form, species_desc, n AS count, v AS variants
FROM (SELECT *, count(*) OVER (PARTITION BY normal_form) AS v FROM f)
WHERE v >= 2
""")
