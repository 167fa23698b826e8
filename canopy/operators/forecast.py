"""Forecast of decline: will a tree in fair or good condition be poor or dead at its next inspection?

A case is an inspection that found a tree fair or better. It is described by that inspection, the one
before it and the tree's last survey up to then, never by anything later.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.stats import ntz_literal
from canopy.operators.inspections import DEAD_OR_POOR, ORDER, SCORED_CONDITIONS, by_day, distinct_inspections
from canopy.operators.neighbours import genus
from canopy.operators.sequences import with_neighbour, with_runs
from canopy.operators.trees import one_per_survey_time

TEST_DAYS = 365
HASH_SLOTS = 4096
"""Size of the model, whatever the number of genera and towns."""
LABELS = ["condition", "prev_condition", "action", "age_category", "survey_condition", "genus", "town", "step"]
NUMBERS = ["gap_years", "survey_years", "height", "trunk"]


def _years(start: str, end: str):
    return F.expr(f"timestampdiff(MINUTE, {start}, {end})") / F.lit(525_600.0)


def inspection_cases(insp: DataFrame, c: DataFrame) -> DataFrame:
    """One row per inspection that found a tree fair or better, with its features, ``next_at`` and ``declined`` (both NULL for a tree's latest)."""
    known = distinct_inspections(insp).where(F.col("condition").isin(*SCORED_CONDITIONS)).select("tree_id", "inspection_id", "inspected_at", "condition", "action")
    before = with_neighbour(known, ["tree_id"], ORDER, ["condition", "inspected_at"], by_day())
    both = with_neighbour(before, ["tree_id"], ORDER, ["condition", "inspected_at"], by_day(), direction="next")

    # Each survey starts a run of the tree's timeline, so an inspection's run start is the time of the last survey up to then,
    # or else of the tree's first inspection, when no survey was made.
    surveys = one_per_survey_time(c).select("tree_id", F.col("surveyed_at").alias("at"), "species_desc", "town", "age_category", "height", "trunk", F.col("condition").alias("survey_condition"), F.col("surveyed_at").alias("known_from"))
    timeline = surveys.select("tree_id", "at", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("inspection_id")).union(
        known.select("tree_id", "inspected_at", F.lit(1), "inspection_id"))
    runs = with_runs(timeline, ["tree_id"], ["at", "kind", "inspection_id"], by_day("at"), ["kind"], lambda _, row: row["kind"] == 0, "at", "surveyed_at")
    last_survey = runs.where("kind = 1").select("inspection_id", "surveyed_at")
    described = both.where(~F.col("condition").isin(*DEAD_OR_POOR)).join(last_survey, "inspection_id").join(surveys.withColumnRenamed("at", "surveyed_at"), ["tree_id", "surveyed_at"], "left")
    return described.select(
        "tree_id", "inspection_id", "inspected_at", "condition", "prev_condition", "action", "age_category", "survey_condition", "town", genus().alias("genus"), "height", "trunk",
        F.concat_ws(">", "prev_condition", "condition").alias("step"), _years("prev_inspected_at", "inspected_at").alias("gap_years"), _years("known_from", "inspected_at").alias("survey_years"),
        F.col("next_inspected_at").alias("next_at"), F.col("next_condition").isin(*DEAD_OR_POOR).cast("int").alias("declined"))


def split_cases(cases: DataFrame, insp: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(training cases, test cases, latest inspections without an outcome yet); tests have their outcome in the last year of the feed."""
    latest = insp.where(F.col("condition").isin(*SCORED_CONDITIONS)).agg(F.max("inspected_at")).first()[0]
    recent = F.lit(False) if latest is None else F.col("next_at") >= ntz_literal(latest - timedelta(days=TEST_DAYS))
    return cases.where(~recent & F.col("next_at").isNotNull()), cases.where(recent), cases.where("next_at is null")


def _filled(cases: DataFrame) -> DataFrame:
    labels = {f"_{x}": F.coalesce(x, F.lit("none")) for x in LABELS}
    return cases.withColumns(labels | {f"_{x}": F.coalesce(F.col(x).cast("double"), F.lit(0.0)) for x in NUMBERS} | {f"_has_{x}": F.col(x).isNotNull().cast("string") for x in NUMBERS})


def fit_decline_model(train: DataFrame) -> PipelineModel | None:
    """Logistic regression on hashed labels; None unless the cases hold both outcomes."""
    if train.select("declined").distinct().count() < 2:
        return None
    inputs = [f"_{x}" for x in (*LABELS, *NUMBERS)] + [f"_has_{x}" for x in NUMBERS]
    hasher = FeatureHasher(inputCols=inputs, outputCol="_features", numFeatures=HASH_SLOTS)
    model = LogisticRegression(labelCol="declined", featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction", maxIter=40, regParam=0.01)
    return Pipeline(stages=[hasher, model]).fit(_filled(train))


def decline_risk(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """``cases`` with ``risk``, the probability of decline."""
    return model.transform(_filled(cases)).select(*cases.columns, vector_to_array("_probability")[1].alias("risk"))


def mean_risk(test: DataFrame, train: DataFrame) -> DataFrame:
    """Test cases without a model: each gets the training cases' share of declines, or an even chance if there are none."""
    mean = train.agg(F.avg("declined")).first()[0]
    return test.select("inspection_id", "tree_id", "inspected_at", "declined", F.lit(0.5 if mean is None else mean).alias("risk"))


def error_report(scored: DataFrame, train: DataFrame) -> DataFrame:
    """Mean squared error of the risks, and that of always forecasting the training cases' mean."""
    mean = train.agg(F.avg("declined")).first()[0]
    return scored.agg(F.avg((F.col("risk") - F.col("declined")) ** 2).alias("error"), F.avg((F.lit(mean) - F.col("declined")) ** 2).alias("baseline_error"), F.count(F.lit(1)).alias("cases"))
