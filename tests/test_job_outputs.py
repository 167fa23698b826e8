"""Tables that the batch jobs write, against the same summaries computed directly."""

from __future__ import annotations

import pytest

from canopy.operators import explore, spatial, summaries
from canopy.operators.cleaning import clean_inventory, rejected_records
from canopy.plans import jobs
from canopy.plans.common import FILTERS, raw_surveys
from canopy.sources.tables import read_table
from table_checks import norm, same_rows


@pytest.fixture(scope="module")
def processed(spark, small, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("jobs") / "inventory")
    jobs.cleaning_job(spark, raw_surveys(spark, small), path)
    return path


def equal(written, computed) -> bool:
    return written.columns == computed.columns and same_rows(*[[norm(tuple(r)) for r in df.collect()] for df in (written, computed)])


def test_chart_tables(spark, processed, scratch):
    trees = spark.read.parquet(processed)
    markers = jobs.chart_job(spark, processed, scratch)
    want = {"top_species": summaries.top_species(trees, 10), "condition_shares": summaries.condition_shares(trees), "age_counts": summaries.age_counts(trees),
            "top_towns_by_health": summaries.top_towns_by_health(trees, 10), "heat_points": spatial.heat_points(trees)}
    assert set(want) == set(jobs.CHART_TABLES)
    assert all(equal(spark.read.parquet(f"{scratch}/{name}"), df) for name, df in want.items())
    assert equal(markers, spatial.map_markers(trees))


def test_dashboard_views(spark, small, processed, scratch):
    trees, filters = spark.read.parquet(processed), read_table(spark, small, FILTERS)
    metrics = jobs.dashboard_job(spark, [f"{scratch}/absent", processed], filters, scratch)
    assert equal(metrics, summaries.headline_metrics(trees))
    want = {"facet_options": explore.facet_options(trees), "default_selection": explore.default_selection(trees, 5),
            "filtered_top_species": explore.filtered_top_species(trees, filters, 10), "filtered_condition_shares": explore.filtered_condition_shares(trees, filters),
            "filtered_age_counts": explore.filtered_age_counts(trees, filters), "filtered_map_sample": explore.filtered_map_sample(trees, filters, 1000, 42),
            "filtered_top_named_towns": explore.filtered_top_named_towns(trees, filters, 10)}
    assert all(equal(spark.read.parquet(f"{scratch}/{name}"), df) for name, df in want.items())


def test_quarantine_holds_every_row_that_cleaning_drops(spark, small, scratch):
    raw = raw_surveys(spark, small)
    kept = jobs.quarantine_job(spark, raw, f"{scratch}/rejected")
    assert equal(kept, rejected_records(raw))
    assert kept.count() + clean_inventory(raw).count() == raw.count() > clean_inventory(raw).count()


def test_jobs_print_the_first_rows(spark, small, processed, scratch, capsys):
    jobs.analysis_job(spark, processed, scratch)
    shown = capsys.readouterr().out
    first = summaries.species_distribution(spark.read.parquet(processed)).first()
    assert "Species distribution" in shown and str(first[0]) in shown
    assert all(name.replace("_", " ").capitalize() in shown for name in jobs.ANALYSIS_REPORTS)
