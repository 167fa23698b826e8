"""Map-layer laws and the error bounds of the approximate statistics."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from canopy.operators import estimates, spatial, summaries
from canopy.plans import quality
from canopy.plans.common import cleaned


def test_cluster_positions_inside_member_boxes(spark, odd):
    c = cleaned(spark, odd)
    cells = spatial.with_cells(c, 11, 64).groupBy("cell_x", "cell_y").agg(
        F.min("lat").alias("a0"), F.max("lat").alias("a1"), F.min("long").alias("b0"), F.max("long").alias("b1")
    )
    joined = spatial.marker_clusters(c).join(cells, ["cell_x", "cell_y"])
    bad = joined.where(~F.col("lat").between(F.col("a0"), F.col("a1")) | ~F.col("long").between(F.col("b0"), F.col("b1")))
    assert bad.count() == 0


def test_approximations_within_bounds(spark, small):
    c = cleaned(spark, small)
    exact = summaries.inventory_totals(c).first().species_richness
    est = quality.approx_species_richness(spark, small).first().species_richness_estimate
    assert abs(est - exact) <= 0.05 * exact
    towns = {r.town: r for r in c.groupBy("town").agg(F.count_distinct("tree_id").alias("d")).collect()}
    for r in quality.approx_distinct_trees_by_town(spark, small).collect():
        assert abs(r.distinct_trees_estimate - towns[r.town].d) <= 0.05 * towns[r.town].d


def test_heavy_species_bounds(spark, small):
    c = cleaned(spark, small)
    n = c.count()
    counts = {r.species_desc: r["count"] for r in summaries.species_counts(c).collect()}
    got = {r.species_desc: r.estimated_count for r in estimates.heavy_species(c).collect()}
    for sp, k in counts.items():
        if k >= 0.01 * n:
            assert sp in got
        if k < 0.009 * n:
            assert sp not in got
    for sp, est in got.items():
        assert abs(est - counts[sp]) <= 0.001 * n


def test_height_quantile_rank_error(spark, small):
    c = cleaned(spark, small).where(F.col("height").isNotNull())
    heights = {}
    for r in c.select("species_desc", "height").collect():
        heights.setdefault(r.species_desc, []).append(r.height)
    for r in quality.approx_height_quantiles(spark, small).collect():
        hs = sorted(heights[r.species_desc])
        n = len(hs)
        assert r.n == n
        e = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.median_height), (0.9, r.p90_height)):
            rank = math.ceil(q * n)
            below = sum(1 for h in hs if h < v)
            at_or_below = sum(1 for h in hs if h <= v)
            assert v in hs and below <= rank + e and at_or_below >= rank - e
