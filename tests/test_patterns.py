"""Neighbour groups, spacing, survival, month ends, hotspots and standard spellings on made-up trees."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from canopy.operators import health_patterns, lifecycle
from canopy.plans import reports

R = 6_371_000.0
METRE = 180 / math.pi / R
"""Degrees of latitude in a metre."""
TREE = "tree_id long, species_desc string, lat double, long double, condition string, town string"


def _metres(a, b) -> float:
    la, lb = math.radians(a[0]), math.radians(b[0])
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
    return 2 * R * math.asin(min(1, math.sqrt(h)))


def _groups(points: list[tuple[float, float]], link_m: float) -> list[int]:
    group = list(range(len(points)))
    for i, p in enumerate(points):
        for j in range(i):
            if group[i] != group[j] and _metres(p, points[j]) <= link_m:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_survival_with_tied_deaths_and_trees_dead_from_the_start(spark):
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    # (tree, day, condition): deaths after 100, 100 and 365 days; followed to 700, 400 and 800 days; one dead at first; one never known.
    records = [(1, 0, "Good"), (1, 100, "Dead"), (2, 5, "Fair"), (2, 105, "Dead"), (3, 0, "Good"), (3, 365, "Dead"), (3, 500, "Good"), (4, 0, "Good"), (4, 100, "Good"),
               (5, 0, "Good"), (5, 400, "Poor"), (6, 0, "Good"), (6, 800, "Good"), (7, 0, "Dead"), (7, 0, "Good"), (7, 50, "Good"), (8, 0, "Unknown")]
    c = spark.createDataFrame([(t, day(d), x) for t, d, x in records], "tree_id long, surveyed_at timestamp_ntz, condition string")
    seen = spark.createDataFrame([(1, 6, day(900), "fine"), (2, 99, day(0), "Good"), (3, 4, day(700), "Good"), (3, 4, day(700), "Good")], "inspection_id long, tree_id long, inspected_at timestamp_ntz, condition string")
    current = c.select("tree_id", F.lit("Acer").alias("species_desc")).distinct()
    found = {r.year: (r.at_risk, r.survival) for r in lifecycle.species_survival(current, c, seen).collect()}
    # At 100 days 6 trees are at risk and 2 die; at 365 days 4 are and 1 dies. Tree 4 was inspected after 700 days.
    assert found == {0: (6, 1.0), 1: (4, pytest.approx(4 / 6 * 3 / 4)), 2: (1, pytest.approx(4 / 6 * 3 / 4))}


@pytest.mark.parametrize(("conditions", "scored"), [(("Good", "Poor"), True), (("Dead",), False), (("Good",), False)])
def test_hotspots_at_map_edges_and_with_one_condition_only(spark, conditions, scored):
    edge = [(0.0, -180.0), (0.0, 179.999), (85.05, 0.0), (0.001, -179.999), (0.0, -179.98)]
    rows = [(i, "x", *p, conditions[i % len(conditions)], None) for i, p in enumerate(edge)]
    found = health_patterns.poor_health_hotspots(spark.createDataFrame(rows, TREE)).collect()
    assert sum(r.trees for r in found) == len(edge) and all((r.z_score is not None) == scored for r in found)
    west, east = (next(r for r in found if r.cell_x == x) for x in (0, 32767))
    assert east.area_trees == 1 and west.area_trees >= 2  # the map doesn't wrap
    assert health_patterns.poor_health_hotspots(spark.createDataFrame([], TREE)).count() == 0
