"""Whole batch jobs: cleaning, analysis reports, chart tables and the dashboard.

Each job reads its input, writes its outputs (replacing earlier ones) and
returns its main result as a DataFrame over what it produced. Outputs go
to locations the caller passes; the ``*_for_folder`` helpers chain the
jobs over a folder of raw tables into a fresh folder under the session's
shared work directory.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from canopy.operators import explore, spatial, summaries
from canopy.operators.cleaning import clean_inventory, preview
from canopy.plans.common import FILTERS, output_dir, raw_surveys
from canopy.sources.reports import write_csv_report
from canopy.sources.tables import first_available, read_table, write_parquet

log = logging.getLogger(__name__)

# Report file names written by the analysis job.
ANALYSIS_REPORTS = ("species_distribution", "health_statistics", "spatial_distribution", "age_distribution")
# Chart tables written by the chart job.
CHART_TABLES = ("top_species", "condition_shares", "age_counts", "top_towns_by_health", "heat_points")
# Views written by the dashboard job for every saved selection.
FILTERED_VIEWS = (
    "filtered_top_species",
    "filtered_condition_shares",
    "filtered_age_counts",
    "filtered_map_sample",
    "filtered_top_named_towns",
)


def show_first(title: str, table: DataFrame) -> None:
    """Print a title and the first rows of a table."""
    print(title)
    preview(table).show(truncate=False)


def cleaning_job(spark: SparkSession, raw: DataFrame, out_path: str) -> dict:
    """Raw survey records -> processed inventory Parquet at ``out_path`` (replaced).

    Reports the processed schema and the raw row count, and prints the first
    processed rows. The count is observed while the table is written, so the
    input is read once.
    """
    obs = Observation("raw_rows")
    processed = clean_inventory(raw.observe(obs, F.count(F.lit(1)).alias("n")))
    write_parquet(processed, out_path)
    raw_rows = obs.get["n"]
    log.info("processed schema: %s", processed.schema.simpleString())
    log.info("raw rows: %d", raw_rows)
    show_first("Processed inventory", spark.read.parquet(out_path))
    return {"schema": processed.schema.simpleString(), "raw_rows": raw_rows, "output": out_path}


def analysis_job(spark: SparkSession, processed_path: str, report_dir: str) -> DataFrame:
    """Four summary reports as CSV, their first rows printed, plus total, richness and Shannon index."""
    c = spark.read.parquet(processed_path)
    reports = {
        "species_distribution": summaries.species_distribution(c),
        "health_statistics": summaries.health_by_condition(c),
        "spatial_distribution": summaries.density_by_town(c),
        "age_distribution": summaries.age_distribution(c),
    }
    for name, df in reports.items():
        report = df.persist()  # one row for each group, computed once for the file and the screen
        write_csv_report(report, os.path.join(report_dir, name))
        show_first(name.replace("_", " ").capitalize(), report)
        report.unpersist()
    totals = summaries.inventory_totals(c)
    row = totals.first()
    if row is not None and row["shannon_index"] is not None:
        log.info("species richness: %d", row["species_richness"])
        log.info("Shannon diversity index: %.2f", row["shannon_index"])
    return totals


def chart_job(spark: SparkSession, processed_path: str, out_dir: str) -> DataFrame:
    """Tables behind the charts and the heat layer; returns the map markers."""
    c = spark.read.parquet(processed_path)
    tables = {
        "top_species": summaries.top_species(c, 10),
        "condition_shares": summaries.condition_shares(c),
        "age_counts": summaries.age_counts(c),
        "top_towns_by_health": summaries.top_towns_by_health(c, 10),
        "heat_points": spatial.heat_points(c),
    }
    for name, df in tables.items():
        write_parquet(df, os.path.join(out_dir, name))
    return spatial.map_markers(c)


def dashboard_job(spark: SparkSession, candidates: Sequence[str], filters: DataFrame, out_dir: str) -> DataFrame:
    """Dashboard back end over the first processed table found among ``candidates``.

    Writes facet options, the default selection and, for every saved
    selection, its five filtered views; returns the headline metrics of the
    unfiltered inventory.
    """
    c = first_available(spark, candidates)
    views = {
        "facet_options": explore.facet_options(c),
        "default_selection": explore.default_selection(c, 5),
        "filtered_top_species": explore.filtered_top_species(c, filters, 10),
        "filtered_condition_shares": explore.filtered_condition_shares(c, filters),
        "filtered_age_counts": explore.filtered_age_counts(c, filters),
        "filtered_map_sample": explore.filtered_map_sample(c, filters, 1000, 42),
        "filtered_top_named_towns": explore.filtered_top_named_towns(c, filters, 10),
    }
    for name, df in views.items():
        write_parquet(df, os.path.join(out_dir, name))
    return summaries.headline_metrics(c)


def processed_for_folder(spark: SparkSession, folder: str) -> str:
    """Clean the folder's survey table into a new shared folder; return its path."""
    path = os.path.join(output_dir(spark, "processed"), "inventory")
    cleaning_job(spark, raw_surveys(spark, folder), path)
    return path


def analysis_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the folder's surveys, write the four reports and print richness and diversity."""
    processed = processed_for_folder(spark, folder)
    totals = analysis_job(spark, processed, output_dir(spark, "reports"))
    row = totals.first()
    if row is not None and row["shannon_index"] is not None:
        print(f"Species richness: {row['species_richness']}")
        print(f"Shannon diversity index: {row['shannon_index']:.2f}")
    return totals


def chart_data_job(spark: SparkSession, folder: str) -> DataFrame:
    processed = processed_for_folder(spark, folder)
    return chart_job(spark, processed, output_dir(spark, "charts"))


def dashboard_backend_job(spark: SparkSession, folder: str) -> DataFrame:
    processed = processed_for_folder(spark, folder)
    missing = os.path.join(output_dir(spark, "absent"), "inventory")
    return dashboard_job(spark, [missing, processed], read_table(spark, folder, FILTERS),
                         output_dir(spark, "dashboard"))


def clean_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job on the folder's survey table and return the written table."""
    return spark.read.parquet(processed_for_folder(spark, folder))


def quarantine_job(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Write the raw rows cleaning drops, with their reasons, to ``out_path``."""
    from canopy.operators.cleaning import rejected_records

    write_parquet(rejected_records(raw), out_path)
    return spark.read.parquet(out_path)


def rejected_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_job(spark, raw_surveys(spark, folder), os.path.join(output_dir(spark, "quarantine"), "rejected"))
