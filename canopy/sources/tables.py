"""Parquet tables of the inventory, addressed by folder and table name."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(table_path(folder, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def first_available(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the first of ``paths`` that exists.

    Only a missing path moves on to the next candidate; any other error
    (a corrupt file, a permission problem) is raised as it is.
    """
    missing = []
    for path in paths:
        try:
            return spark.read.parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            missing.append(path)
    raise FileNotFoundError(
        "no processed inventory found; looked in: " + ", ".join(missing or ["(no candidates)"])
    )


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace the table at ``path``; optionally partitioned for pruning."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish_version(df: DataFrame, path: str, version: int) -> str:
    """Write ``df`` as version ``version`` of a published table, then record it.

    Each attempt writes a new folder, and its record in the ``_published`` log
    is appended once its files are complete. Publishing a version again
    therefore leaves the files that readers may be using as they are.
    """
    root = path.rstrip("/")
    folder = f"v={version:012d}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{root}/{folder}")
    record = df.sparkSession.range(1).select(
        F.lit(version).cast("bigint").alias("version"), F.current_timestamp().alias("at"), F.lit(folder).alias("folder")
    )
    record.write.mode("append").json(f"{root}/_published")
    return f"{root}/{folder}"


def read_latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a table published with :func:`publish_version`."""
    root = path.rstrip("/")
    log = spark.read.schema("version bigint, at timestamp, folder string").json(f"{root}/_published")
    folder = log.agg(F.max_by("folder", F.struct("version", "at"))).first()[0]
    return spark.read.parquet(f"{root}/{folder}")
