"""Physical-plan shape and algebraic laws of the reports on random inventories."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import strategies as st
from canopy.plans import dashboard, maps, quality, reports

PLAN_QUERIES = [
    reports.clean_inventory, reports.species_distribution, reports.health_by_town, reports.town_diversity,
    reports.top_species_per_town, reports.measure_parse_audit, dashboard.facet_filter,
    dashboard.filtered_top_species, dashboard.bounded_sample, maps.marker_cluster_pyramid,
    maps.fill_missing_town,
    quality.source_file_audit, quality.height_growth_by_species,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", PLAN_QUERIES, ids=lambda f: f.__name__)
def test_no_python_or_pairwise_joins(spark, small, fn):
    plan = _plan(fn(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_cleaning_adds_no_shuffle(spark, small):
    plan = _plan(reports.clean_inventory(spark, small))
    assert "Exchange" not in plan


def test_reports_read_only_needed_columns(spark, small):
    text = reports.species_distribution(spark, small)._jdf.queryExecution().toString()
    assert "ReadSchema: struct<tree_id:bigint,species_desc:string,common_name:string>" in text


# Invented inventories: a few species and towns, random labels and sizes.
LABELS = ["Good", "Fair", "Fair to Good", "Poor", "Fair - Poor", "Dead", "good", "", None]
AGES = ["Young", "Newly Planted", "Mature", "Semi-Mature", "Veteran", "", None]
SPECIES = ["Acer", "Acer ", "acer", "Tilia", "Quercus robur", None, ""]
TOWNS = ["North", "South", "", None]

row = st.tuples(
    st.one_of(st.none(), st.integers(1, 40)),
    st.sampled_from(SPECIES),
    st.sampled_from(["Maple", "Lime", None, ""]),
    st.sampled_from(AGES),
    st.sampled_from(LABELS),
    st.sampled_from(["5 metres", "2.5metres", "5-10 metres", "", None, "7"]),
    st.sampled_from(["2 metres", "n/a", None]),
    st.sampled_from(["30cm", "12.7 cm", "1e2cm", None]),
    st.sampled_from(TOWNS),
    st.one_of(st.none(), st.floats(52.0, 53.0)),
    st.one_of(st.none(), st.floats(-8.5, -7.5)),
)
