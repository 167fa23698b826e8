"""The decline forecast: cases that know nothing of the future, and risks better than the mean."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from canopy.operators import forecast
from canopy.plans import models

FAIR = ("Good", "Fair to Good", "Fair")
POOR = ("Fair - Poor", "Poor", "Dead")


def test_forecast_beats_the_mean_and_saves_its_results(spark, data_root, scratch):
    risks = models.decline_forecast(spark, os.path.join(data_root, "sf0.01"), scratch).collect()
    assert all(0 <= r.risk <= 1 for r in risks)
    report = spark.read.parquet(f"{scratch}/errors").first()
    assert report.cases == len(risks) >= 300 and report.error < report.baseline_error
    assert abs(report.error - sum((r.risk - r.declined) ** 2 for r in risks) / len(risks)) < 1e-9
    current = spark.read.parquet(f"{scratch}/current_risk")
    assert current.count() == current.select("tree_id").distinct().count() > 0
    PipelineModel.load(f"{scratch}/model")


def test_forecast_runs_in_a_session_that_observed_rows(spark, small, scratch):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    risks = models.decline_forecast(spark, small, scratch).collect()
    assert os.path.isdir(f"{scratch}/model") and all(0 <= r.risk <= 1 for r in risks)
