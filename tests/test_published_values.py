"""Figures a city's published summary tables imply, rebuilt from their counts.

The inventory here is made up for the test: one row per tree with only
the published condition counts (and one species' count) kept.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from canopy.functions.recode import health_index
from canopy.operators import summaries

# Published trees per condition label.
CONDITION_COUNTS = {
    "Good": 20358, "Fair to Good": 5239, "Fair": 5139, "Poor": 1070,
    "Fair - Poor": 1051, "Unknown": 501, "Dead": 276,
}


@pytest.fixture(scope="module")
def inventory(spark):
    parts = [
        spark.range(n).select(F.lit(label).alias("condition"), (F.col("id") < 9157).alias("_dominant"))
        for label, n in CONDITION_COUNTS.items()
    ]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    # 9,157 trees of one species; the rest spread over others (made up).
    species = F.when(F.col("_dominant") & (F.col("condition") == "Good"), F.lit("Dominant")).otherwise(
        F.concat(F.lit("Other "), (F.abs(F.hash("condition", F.monotonically_increasing_id())) % 50).cast("string"))
    )
    return df.select(
        "condition", health_index("condition").alias("health_index"), species.alias("species_desc"),
        F.lit("Young").alias("age_category"), F.lit(None).cast("string").alias("town"),
    )


def test_scores_per_condition(inventory):
    got = {r.condition: (r["count"], r.avg_health_index) for r in summaries.health_by_condition(inventory).collect()}
    want_scores = {"Good": 3.0, "Fair to Good": 2.0, "Fair": 2.0, "Poor": 1.0, "Fair - Poor": 1.0,
                   "Unknown": 0.0, "Dead": 0.0}
    assert got == {k: (n, want_scores[k]) for k, n in CONDITION_COUNTS.items()}


def test_headline_and_shares(inventory):
    m = summaries.headline_metrics(inventory).first()
    assert m.total_trees == 33634
    assert m.healthy_trees == 30736
    assert m.avg_health == pytest.approx(2.496016, abs=1e-6)
    shares = {r.condition: r.percent for r in summaries.condition_shares(inventory).collect()}
    assert shares["Good"] == 60.5 and shares["Dead"] == 0.8


def test_dominant_species_component(inventory):
    row = [r for r in summaries.species_distribution(inventory).collect() if r.species_desc == "Dominant"][0]
    assert row["count"] == 9157
    assert row.proportion == pytest.approx(0.272254, abs=1e-6)
    assert row.shannon_component == pytest.approx(-0.354208, abs=1e-6)
