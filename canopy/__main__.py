"""Command line for the batch jobs: ``python -m canopy JOB [options]``.

Jobs:

* ``clean``     raw survey table -> processed inventory Parquet
* ``clean-csv`` CSV export files, or a table of their lines -> processed inventory, malformed lines quarantined
* ``analyse``   processed inventory -> four CSV reports, prints richness and Shannon index
* ``charts``    processed inventory -> chart tables and the heat layer
* ``dashboard`` first existing processed table -> headline metrics, facets, saved-selection views
* ``upsert``    raw survey table -> merge new source files into the current-tree store

The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="canopy", description="Street-tree inventory batch jobs on Spark.")
    sub = p.add_subparsers(dest="job", required=True)
    c = sub.add_parser("clean", help="clean a raw survey table")
    c.add_argument("--surveys", required=True, help="Parquet table of raw survey records")
    c.add_argument("--out", required=True, help="where to write the processed inventory")
    cc = sub.add_parser("clean-csv", help="parse and clean CSV export lines")
    source = cc.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="folder of CSV export files; headers may differ between files")
    source.add_argument("--lines", help="Parquet table of (file_name, line_no, line)")
    cc.add_argument("--out", required=True)
    cc.add_argument("--quarantine", required=True)
    a = sub.add_parser("analyse", help="write the four summary reports")
    a.add_argument("--processed", required=True)
    a.add_argument("--reports", required=True)
    ch = sub.add_parser("charts", help="write chart tables")
    ch.add_argument("--processed", required=True)
    ch.add_argument("--out", required=True)
    d = sub.add_parser("dashboard", help="write the dashboard back end's views")
    d.add_argument("--processed", required=True, nargs="+", help="candidate locations, first existing wins")
    d.add_argument("--filters", required=True, help="Parquet table of saved selections")
    d.add_argument("--out", required=True)
    u = sub.add_parser("upsert", help="merge new source files into the current-tree store")
    u.add_argument("--surveys", required=True)
    u.add_argument("--store", required=True)
    u.add_argument("--max-files", type=int, default=None)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"canopy-{args.job}").getOrCreate()
    from canopy.plans import ingest, jobs
    from canopy.plans import trees as tree_plans
    from canopy.plans.common import shared_dir
    from canopy.sources.survey_csv import read_export_lines

    if args.job == "clean":
        result = jobs.cleaning_job(spark, spark.read.parquet(args.surveys), args.out)
    elif args.job == "clean-csv":
        shared_dir(spark)  # reading files checkpoints their lines
        lines = read_export_lines(spark, args.files) if args.files else spark.read.parquet(args.lines)
        result = ingest.csv_cleaning_job(spark, lines, args.out, args.quarantine)
    elif args.job == "analyse":
        row = jobs.analysis_job(spark, args.processed, args.reports).first()
        result = row.asDict() if row is not None else {}
        if result.get("shannon_index") is not None:
            print(f"Species richness: {result['species_richness']}")
            print(f"Shannon diversity index: {result['shannon_index']:.2f}")
    elif args.job == "charts":
        jobs.chart_job(spark, args.processed, args.out).write.mode("overwrite").parquet(f"{args.out}/markers")
        result = {"output": args.out}
    elif args.job == "dashboard":
        metrics = jobs.dashboard_job(spark, args.processed, spark.read.parquet(args.filters), args.out).first()
        result = metrics.asDict() if metrics is not None else {}
    else:
        version = tree_plans.upsert_new_files(spark, spark.read.parquet(args.surveys), args.store, args.max_files)
        result = {"version": version}
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
