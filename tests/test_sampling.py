"""Samples: exact size, drawn from the input without replacement, repeatable."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from canopy.operators import explore, sampling
from canopy.plans import dashboard
from canopy.plans.common import cleaned
from table_checks import norm


def _multiset(df, cols):
    return Counter(norm(tuple(r)) for r in df.select(*cols).collect())


def test_bounded_sample_is_exact_sub_multiset(spark, small):
    c = cleaned(spark, small)
    s = sampling.bounded_sample(c, 1000, 42)
    assert s.count() == 1000
    assert s.columns == c.columns
    pool, got = _multiset(c, c.columns), _multiset(s, c.columns)
    assert all(pool[k] >= v for k, v in got.items())


def test_bounded_sample_small_input_returns_everything(spark, small):
    c = cleaned(spark, small).limit(37)
    assert sampling.bounded_sample(c, 1000, 1).count() == 37


def test_bounded_sample_repeatable_and_seed_dependent(spark, small):
    c = cleaned(spark, small)
    a = _multiset(sampling.bounded_sample(c, 200, 5), c.columns)
    b = _multiset(sampling.bounded_sample(c, 200, 5), c.columns)
    d = _multiset(sampling.bounded_sample(c, 200, 6), c.columns)
    assert a == b
    assert a != d


def test_samples_do_not_depend_on_how_rows_are_stored(spark, small, scratch):
    c = cleaned(spark, small)
    filters = dashboard.saved_filters(spark, small)
    path = f"{scratch}/rewritten"
    c.repartition(13, "town").sortWithinPartitions("height").write.parquet(path)
    again = spark.read.parquet(path)
    assert _multiset(sampling.bounded_sample(c, 200, 5), c.columns) == _multiset(sampling.bounded_sample(again, 200, 5), c.columns)
    one, two = (explore.filtered_map_sample(x, filters, 20, 5) for x in (c, again))
    assert _multiset(one, one.columns) == _multiset(two, one.columns)


def test_copies_are_drawn_independently(spark):
    # 300 identical rows and 300 distinct ones: a sample of 100 must be able
    # to hold some but not all copies.
    rows = [(1, "same")] * 300 + [(i, f"r{i}") for i in range(2, 302)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(4)
    got = Counter(r.v for r in sampling.bounded_sample(df, 100, 3).collect())
    assert sum(got.values()) == 100
    assert 0 < got["same"] < 100


def test_smallest_per_group_matches_brute_force(spark):
    # A hot group holding most rows, small groups and a NULL group.
    rows = [("hot", i) for i in range(5000)] + [("a", i) for i in range(30)] + [(None, i) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, i int").withColumn(sampling.U, F.rand(9))
    got = smallest_per_group(df)
    want = {}
    for r in df.collect():
        want.setdefault(r.g, []).append((r[sampling.U], r.i))
    expect = {g: sorted(v)[:25] for g, v in want.items()}
    assert got == {g: [i for _, i in v] for g, v in expect.items()}


def smallest_per_group(df):
    out = {}
    for r in sampling.smallest_per_group(df, ["g"], 25).collect():
        out.setdefault(r.g, []).append((r[sampling.U], r.i))
    return {g: [i for _, i in sorted(v)] for g, v in out.items()}


def test_filtered_map_sample_within_each_selection(spark, small):
    c = cleaned(spark, small)
    filters = dashboard.saved_filters(spark, small)
    sample = explore.filtered_map_sample(c, filters, 50, 4)
    counts = {r.filter_id: r.matched_rows for r in explore.facet_filter_counts(c, filters).collect()}
    per = Counter(r.filter_id for r in sample.collect())
    for fid, n in counts.items():
        assert per.get(fid, 0) == min(50, n)
    # Each drawn row belongs to its selection.
    f = {r.filter_id: r for r in filters.collect()}
    for r in sample.collect():
        sel = f[r.filter_id]
        assert not sel.species or r.species_desc in sel.species
        assert not sel.conditions or r.condition in sel.conditions


def test_rows_that_differ_in_which_value_is_missing_are_no_copies(spark):
    df = spark.createDataFrame([(5, None), (None, 5)], "height int, spread int")
    assert {tuple(r) for r in sampling.bounded_sample(df, 2).collect()} == {(5, None), (None, 5)}
    assert sampling.with_draw(df, 1).select(sampling.U).distinct().count() == 2


def test_equal_selections_are_worked_out_once(spark):
    rows = [("Acer", "Good"), ("Acer", "Poor"), ("Tilia", "Good"), ("Tilia", "Good"), ("Ulmus", "Dead")]
    c = spark.createDataFrame(rows, "species_desc string, condition string")
    lists = [([], ["Good", "Poor"]), ([], ["Poor", "Good", "Good"]), ([], []), (["Ulmus"], []), ([None], []), ([], ["Poor", "Good"])]
    filters = spark.createDataFrame([(i, *x) for i, x in enumerate(lists)], "filter_id long, species array<string>, conditions array<string>")
    asked = []

    @explore.once_per_selection
    def top(c, filters):
        asked.append(filters.count())
        return explore.filtered_top_species(c, filters, 1)

    found = {r.filter_id: (r.species_desc, r["count"]) for r in top(c, filters).collect()}
    assert asked == [4]
    assert found == {0: ("Acer", 2), 1: ("Acer", 2), 2: ("Acer", 2), 3: ("Ulmus", 1), 5: ("Acer", 2)}
