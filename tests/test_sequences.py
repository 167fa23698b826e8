"""Sliced neighbour and run helpers equal plain per-key windows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from canopy.operators.sequences import with_neighbour


def _events(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        # One hot key holds about a third of the rows; keys include NULL.
        key = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        t = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 20))
        val = rnd.choice([None, "x", "y", "z"])
        rows.append((key, t, i, val))
    return spark.createDataFrame(rows, "k string, t timestamp_ntz, id int, v string")


def test_previous_and_next_match_lag_and_lead(spark):
    df = _events(spark)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("id", F.lag("v").over(w).alias("pv"), F.lead("id").over(w).alias("nid"))
    prev = with_neighbour(df, ["k"], ["t", "id"], ["v"], F.to_date("t"))
    nxt = with_neighbour(df, ["k"], ["t", "id"], ["id"], F.to_date("t"), direction="next")
    got = prev.select("id", "prev_v").join(nxt.select("id", "next_id"), "id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_rows_are_not_shuffled_between_window_and_join(spark):
    df = _events(spark)
    with_previous = with_neighbour(df, ["k"], ["t", "id"], ["v"], F.to_date("t"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = with_previous._jdf.queryExecution().sparkPlan().toString()
        full = with_previous._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan
    # Rows once; their slice summaries by cell, by key and by cell again.
    assert full.count("Exchange hashpartitioning") == 4


def test_runs_match_plain_window_islands(spark):
    from canopy.operators.sequences import with_runs

    df = _events(spark).where(F.col("v").isNotNull())
    w = Window.partitionBy("k").orderBy("t", "id")
    flagged = df.withColumn(
        "s", F.when(F.lag("v").over(w).isNull() | (F.lag("v").over(w) != F.col("v")), F.col("id"))
    )
    want = flagged.select(
        "id", F.last("s", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("start")
    )
    got = with_runs(df, ["k"], ["t", "id"], F.to_date("t"), ["v"], lambda p, c: p["v"] != c["v"], "id", "start")
    assert sorted(map(tuple, got.select("id", "start").collect())) == sorted(map(tuple, want.collect()))
    starts = {r.id for r in got.where("run_start").collect()}
    assert starts == {r.start for r in want.collect()}
