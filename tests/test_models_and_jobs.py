"""Model quality laws, whole jobs' outputs and incremental stores."""

from __future__ import annotations

import glob
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from canopy.operators import learning, summaries
from canopy.plans import jobs, models
from canopy.plans.common import cleaned, raw_surveys
from canopy.sources.tables import first_available
from table_checks import rows_of, same_rows


@pytest.fixture(scope="module")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")


def test_settled_points_keep_their_zone_while_centres_move_little():
    rng = np.random.default_rng(5)
    points, centres, reach = rng.random((5000, 2)), rng.random((12, 2)), 0.01
    deal = lambda rows, at, *reach: pd.concat(learning._zone_sums(at, *reach)(iter([pd.DataFrame(rows, columns=["lat", "long"])])))
    split = deal(points, centres, reach)
    unsure, settled = split[split.zone < 0], split[split.zone >= 0]
    assert 0 < len(unsure) < 2000
    for _ in range(5):
        turn = rng.random(12) * 2 * np.pi
        moved = centres + reach * np.column_stack([np.cos(turn), np.sin(turn)])
        want = deal(points, moved)
        rest = deal(unsure[["lat", "long"]].to_numpy(), moved)
        assert (settled.members.to_numpy() + rest.members.to_numpy() == want.members.to_numpy()).all()


def test_fewer_distinct_points_than_zones(spark):
    trees_at = [(52.1, -8.1)] * 5 + [(52.2, -8.2)] * 3 + [(-8.3, 52.3)]
    c = spark.createDataFrame(trees_at, "lat double, long double")
    zones = learning.location_zones(c, k=5).collect()
    assert sorted((z.members, round(z.centre_lat, 9)) for z in zones) == [(1, -8.3), (3, 52.2), (5, 52.1)]
    assert learning.location_zones(c.limit(0), k=5).count() == 0


def test_health_classifier_beats_majority(spark, mid, scratch):
    preds = models.health_classifier(spark, mid, model_dir=os.path.join(scratch, "model"))
    c = cleaned(spark, mid)
    report = learning.accuracy_report(preds, c.where(~learning.is_holdout())).first()
    assert report.test_rows == c.where(learning.is_holdout()).count()
    assert report.accuracy > report.baseline_accuracy
    assert os.path.isdir(os.path.join(scratch, "model"))


def test_height_model_beats_median(spark, mid, scratch):
    out = os.path.join(scratch, "imputed")
    preds = models.height_imputation(spark, mid, out_path=out)
    c = cleaned(spark, mid)
    known = c.where(F.col("height").isNotNull())
    report = learning.mae_report(preds, known.where(~learning.is_holdout())).first()
    assert report.mae < report.baseline_mae
    filled = spark.read.parquet(out)
    assert filled.count() == c.count()
    assert filled.where(F.col("height").isNull()).count() == 0
    assert filled.where("height_imputed").count() == c.where(F.col("height").isNull()).count()


def test_analysis_job_writes_reports_in_order(spark, small, scratch):
    processed = os.path.join(scratch, "processed")
    jobs.cleaning_job(spark, raw_surveys(spark, small), processed)
    totals = jobs.analysis_job(spark, processed, os.path.join(scratch, "reports")).first()
    c = spark.read.parquet(processed)
    assert totals.total_trees == c.count()
    for name in jobs.ANALYSIS_REPORTS:
        assert glob.glob(os.path.join(scratch, "reports", name, "part-*.csv"))
    want = rows_of(summaries.species_distribution(c).select("species_desc"))
    back = spark.read.options(header="true", escape='"').csv(os.path.join(scratch, "reports", "species_distribution"))
    assert same_rows(rows_of(back.select("species_desc")), want)


def test_first_available_skips_missing_and_fails_clearly(spark, small, scratch):
    processed = os.path.join(scratch, "p")
    jobs.cleaning_job(spark, raw_surveys(spark, small), processed)
    df = first_available(spark, [os.path.join(scratch, "nope"), processed])
    assert df.count() == cleaned(spark, small).count()
    with pytest.raises(FileNotFoundError):
        first_available(spark, [os.path.join(scratch, "nope")])
