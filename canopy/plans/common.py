"""Inputs shared by the query functions, and their SQL counterparts.

``CLEANED_INVENTORY_SQL`` states the cleaning rules as one SQL query over a
``tree_surveys`` view. The tests run it in DuckDB as an independent
statement of what :func:`canopy.operators.cleaning.clean_inventory`
returns, and the report SQL in the other plan modules builds on it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from canopy.operators.cleaning import clean_inventory
from canopy.sources.tables import read_table

SURVEYS = "tree_surveys"
INSPECTIONS = "inspections"
TOWN_AREAS = "town_areas"
FILTERS = "dashboard_filters"
SURVEY_LINES = "survey_lines"


def raw_surveys(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SURVEYS)


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The processed inventory, C: ``tree_surveys`` after cleaning."""
    return clean_inventory(raw_surveys(spark, folder))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, ``spark.checkpoint.dir``.

    When a local session names none, a fresh local folder is made and
    registered as the checkpoint directory; on a cluster the setting is
    required, since executors cannot share a machine-local folder.
    """
    conf = spark.sparkContext.getConf()
    base = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        base = tempfile.mkdtemp(prefix="canopy-work-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's outputs under the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, which cuts its lineage."""
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Decimal number with optional sign and surrounding white space.
_DECIMAL = r"'^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$'"


def _measure_sql(col: str, unit: str, whole: bool) -> str:
    rest = f"replace({col}, '{unit}', '')"
    value = f"TRY_CAST(trim({rest}) AS DOUBLE)"
    if whole:
        value = f"TRY_CAST(trunc({value}) AS INTEGER)"
    return f"CASE WHEN regexp_matches({rest}, {_DECIMAL}) THEN {value} END AS {col}"


# Cleaning rules as SQL: '' -> NULL in string columns, defaults for age and
# condition, drop rows missing an id, species or common name, parse sizes,
# derive age class, health score and the location pair.
CLEANED_INVENTORY_SQL = f"""
WITH blanked AS (
  SELECT tree_id,
         nullif(species_desc, '') AS species_desc,
         nullif(common_name, '') AS common_name,
         coalesce(nullif(age_desc, ''), 'Unknown') AS age_desc,
         coalesce(nullif(condition, ''), 'Unknown') AS condition,
         nullif(height, '') AS height,
         nullif(spread, '') AS spread,
         nullif(trunk, '') AS trunk,
         nullif(town, '') AS town,
         lat, long, surveyed_at, loaded_at,
         nullif(source_file, '') AS source_file
  FROM tree_surveys
)
SELECT tree_id, species_desc, common_name, age_desc, condition,
       {_measure_sql('height', 'metres', False)},
       {_measure_sql('spread', 'metres', False)},
       {_measure_sql('trunk', 'cm', True)},
       town, lat, long, surveyed_at, loaded_at, source_file,
       CASE WHEN age_desc IN ('Young', 'Newly Planted') THEN 'Young'
            WHEN age_desc IN ('Semi-Mature', 'Mature') THEN 'Mature'
            ELSE 'Unknown' END AS age_category,
       CAST(CASE WHEN condition = 'Good' THEN 3
                 WHEN condition IN ('Fair', 'Fair to Good') THEN 2
                 WHEN condition IN ('Poor', 'Fair - Poor') THEN 1
                 ELSE 0 END AS INTEGER) AS health_index,
       struct_pack(latitude := lat, longitude := long) AS location
FROM blanked
WHERE tree_id IS NOT NULL AND species_desc IS NOT NULL AND common_name IS NOT NULL
"""


def over_cleaned(select_sql: str) -> str:
    """Prefix a query over ``c`` with the cleaning CTE."""
    return f"WITH c AS ({CLEANED_INVENTORY_SQL})\n{select_sql}"
