"""Model-backed queries: location zones, health prediction and height imputation."""

from __future__ import annotations

import logging
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import forecast, learning
from canopy.plans.common import cleaned, output_dir, saved
from canopy.plans.inspections import inspection_feed
from canopy.sources.tables import write_parquet

log = logging.getLogger(__name__)


def tree_location_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty compact zones of tree positions, e.g. for planning maintenance rounds."""
    return learning.location_zones(cleaned(spark, folder), k=50)


def health_classifier(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Predicted health score for every held-out row; the model is saved and its accuracy logged."""
    c = cleaned(spark, folder)
    train = c.where(~learning.is_holdout())
    test = c.where(learning.is_holdout())
    model = learning.fit_health_classifier(train)
    path = model_dir or os.path.join(output_dir(spark, "models"), "health_classifier")
    model.write().overwrite().save(path)
    predictions = learning.predict_health(model, test)
    report = learning.accuracy_report(predictions, train).first()
    log.info("health classifier accuracy %.4f, majority baseline %.4f on %d rows",
             report["accuracy"] or 0.0, report["baseline_accuracy"] or 0.0, report["test_rows"])
    return predictions


def height_imputation(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Predicted height for held-out rows with a known height.

    Also writes the whole inventory with missing heights filled by the
    model and flagged in ``height_imputed``.
    """
    c = cleaned(spark, folder)
    known = c.where(F.col("height").isNotNull())
    train = known.where(~learning.is_holdout())
    model = learning.fit_height_model(train)
    filled = learning.predict_height(model, c).select(
        *[F.coalesce("height", "predicted_height").alias("height") if x == "height" else F.col(x) for x in c.columns],
        F.col("height").isNull().alias("height_imputed"),
    )
    write_parquet(filled, out_path or os.path.join(output_dir(spark, "imputed"), "inventory"))
    held_out = known.where(learning.is_holdout())
    predictions = learning.predict_height(model, held_out).select(
        "tree_id", "surveyed_at", "height", "predicted_height"
    )
    report = learning.mae_report(predictions, train).first()
    log.info("height model MAE %.4f, median baseline %.4f on %d rows",
             report["mae"] or 0.0, report["baseline_mae"] or 0.0, report["test_rows"])
    return predictions


def decline_forecast(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Forecast risk of decline for the cases of the last year, next to what their next inspection found.

    Also saves the model, the test error next to that of always forecasting the mean, and the risk
    of every tree whose latest inspection found it in fair or better condition.
    """
    out = out_dir or output_dir(spark, "decline-forecast")
    feed = inspection_feed(spark, folder)
    cases = saved(forecast.inspection_cases(feed, cleaned(spark, folder)), "inspection-cases")
    train, test, latest = forecast.split_cases(cases, feed)
    model = forecast.fit_decline_model(train)
    if model is None:
        return forecast.mean_risk(test, train)
    model.write().overwrite().save(os.path.join(out, "model"))
    # A fitted model's training summary holds the session, which can't be sent to tasks once a write was observed. The saved model has none.
    model = PipelineModel.load(os.path.join(out, "model"))
    scored = saved(forecast.decline_risk(model, test).select("inspection_id", "tree_id", "inspected_at", "declined", "risk"), "decline-risk")
    errors = write_parquet(forecast.error_report(scored, train), os.path.join(out, "errors"))
    write_parquet(forecast.decline_risk(model, latest).select("tree_id", "inspected_at", "condition", "risk"), os.path.join(out, "current_risk"))
    report = spark.read.parquet(errors).first()
    log.info("decline forecast error %s, mean forecast %s on %d cases", report["error"], report["baseline_error"], report["cases"])
    return scored
