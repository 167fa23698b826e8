"""Learned models over the inventory: location zones, health scores, heights.

All fitting runs in Spark MLlib, so training data stays partitioned across
the cluster; only model parameters (k centres, tree ensembles) reach the
driver. Held-out rows are those whose ``tree_id`` is divisible by five,
which keeps every survey of a tree on the same side of the split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.geo import valid_point

HOLDOUT_MODULUS = 5
MISSING_LABEL = "(none)"
MISSING_NUMBER = -1.0
NAME_SLOTS = 512
"""Names are hashed into this many classes, so models don't grow with the number of names."""


def is_holdout(col: str = "tree_id") -> Column:
    return F.pmod(F.col(col), F.lit(HOLDOUT_MODULUS)) == 0


# --- k-means zones --------------------------------------------------------


ZONE_SUMS = "zone int, lat double, long double, members bigint"
CELLS_PER_SPREAD = 256
"""Summary cells across the middle half of the points, in each direction."""


def _zone_sums(centres: np.ndarray, reach: float | None = None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For ``mapInPandas``: per task and zone, the members and their summed offsets from the zone's centre.

    With ``reach``, points that could change their zone while no centre is further than that from
    where it is now are left out of the sums and returned as they are, with no zone.
    """
    def add_up(batches):
        sums = np.zeros((3, len(centres)))
        for batch in batches:
            points = batch[["lat", "long"]].to_numpy()
            away = (points[:, :1] - centres[:, 0]) ** 2 + (points[:, 1:] - centres[:, 1]) ** 2
            zone = away.argmin(axis=1)
            if reach is not None:
                rows = np.arange(len(points))
                nearest = np.sqrt(away[rows, zone])
                away[rows, zone] = np.inf
                unsure = np.sqrt(away.min(axis=1)) - nearest <= 2 * reach + 1e-9
                yield pd.DataFrame({"zone": -1, "lat": points[unsure, 0], "long": points[unsure, 1], "members": 1})
                points, zone = points[~unsure], zone[~unsure]
            offsets = points - centres[zone]
            sums += [np.bincount(zone, w, len(centres)) for w in (offsets[:, 0], offsets[:, 1], np.ones(len(zone)))]
        yield pd.DataFrame({"zone": np.arange(len(centres)), "lat": sums[0], "long": sums[1], "members": sums[2].astype("int64")})

    return add_up


def _collected(sums: DataFrame, k: int) -> np.ndarray:
    """Per zone: summed offsets and members, k rows."""
    total = np.zeros((k, 3))
    for r in sums.where("zone >= 0").groupBy("zone").agg(F.sum("lat"), F.sum("long"), F.sum("members")).collect():
        total[r[0]] = r[1:]
    return total


def _point_cells(pts: DataFrame, least: int) -> DataFrame:
    """All points summed up by small cells: mean position and ``members``. At least ``least`` cells, if there are so many distinct points.

    The cells' size follows the middle half of the points, so stray coordinates don't make them coarse.
    """
    quarters = pts.agg(*[F.percentile_approx(x, [0.25, 0.75], 1000) for x in ("lat", "long")]).first()
    steps = [max((q[1] - q[0]) / CELLS_PER_SPREAD, 1e-6) if q else 1.0 for q in quarters]
    while True:
        keys = [F.floor(F.col(x) / F.lit(step)) for x, step in zip(("lat", "long"), steps)]
        cells = pts.groupBy(*keys).agg(F.avg("lat").alias("lat"), F.avg("long").alias("long"), F.count(F.lit(1)).alias("members"))
        cells = cells.select("lat", "long", "members").persist()
        if cells.count() >= least or max(steps) < 1e-6:
            return cells
        cells.unpersist()
        steps = [step / 16 for step in steps]


def _farthest(pts: DataFrame, centres: Sequence[Sequence[float]]) -> tuple[float, float]:
    """The point farthest from all ``centres``."""
    away = [(F.col("lat") - F.lit(float(a))) ** 2 + (F.col("long") - F.lit(float(b))) ** 2 for a, b in centres]
    found = pts.agg(F.max(F.struct(F.array_min(F.array(*away)), "lat", "long"))).first()[0]
    return found[1], found[2]


def location_zones(c: DataFrame, k: int = 50, seed: int = 7, max_rounds: int = 1000) -> DataFrame:
    """K-means zones of valid tree positions: centre and member count per zone.

    MLlib's k-means over small cells of points finds the first centres. Exact Lloyd rounds over
    all points then recompute each centre as its members' mean and reassign until no centre moves, so
    every point is nearest to its own zone's centre and each centre is its members' mean. If centres
    still move after ``max_rounds``, an error is raised.

    Most points are so much nearer to one centre than to any other that the small moves of later
    rounds can't change their zone. They are summed up once, and the rounds read only
    the others, until a centre has moved too far for that. Only sums per zone travel to the driver.
    """
    pts = c.where(valid_point()).select("lat", "long").persist(StorageLevel.MEMORY_AND_DISK)
    held = [pts]
    try:
        cells = _point_cells(pts, 20 * k)
        held.append(cells)
        n_cells = cells.count()
        k = min(k, n_cells if n_cells >= k else pts.distinct().count())
        if k == 0:
            return _zone_table(pts.sparkSession, [])
        vec = VectorAssembler(inputCols=["lat", "long"], outputCol="_features").transform(cells)
        model = KMeans(k=max(k, 2), seed=seed, maxIter=1000, tol=1e-5, featuresCol="_features", weightCol="members").fit(vec)
        first = [tuple(map(float, v)) for v in model.clusterCenters()][:k]
        while len(first) < k:
            first.append(_farthest(pts, first))
        centres, moved, split = np.array(first), np.inf, None
        for _ in range(max_rounds):
            if split is None or np.hypot(*(centres - anchor).T).max() > reach:
                # The first round shows how far centres move; later ones add up to a few times that.
                anchor, reach = centres, (20 * moved if np.isfinite(moved) else None)
                split = pts.mapInPandas(_zone_sums(anchor, reach), ZONE_SUMS)
                if reach is not None:
                    held.append(split.persist(StorageLevel.MEMORY_AND_DISK))
                settled = _collected(split, k)
            sums = settled + np.column_stack([settled[:, 2:] * (anchor - centres), np.zeros(k)])
            if reach is not None:
                sums = sums + _collected(split.where("zone < 0").select("lat", "long").mapInPandas(_zone_sums(centres), ZONE_SUMS), k)
            members = sums[:, 2]
            new = centres + sums[:, :2] / np.maximum(members, 1)[:, None]
            for i in np.flatnonzero(members == 0):
                new[i] = _farthest(pts, new)
            moved = np.hypot(*(new - centres).T).max()
            centres = new
            if reach is None:
                split = None
            if moved <= 1e-12 and members.all():
                break
        else:
            raise RuntimeError(f"zone centres still move after {max_rounds} rounds")
        return _zone_table(pts.sparkSession, [(i, float(a), float(b), int(n)) for i, ((a, b), n) in enumerate(zip(centres, members))])
    finally:
        for rows in held:
            rows.unpersist()


def _zone_table(spark: SparkSession, zones: list[tuple]) -> DataFrame:
    return spark.createDataFrame(zones, "cluster_id int, centre_lat double, centre_long double, members bigint")


# --- shared feature preparation ------------------------------------------


def _prepared(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """Add filled copies of the features; the caller's columns stay as they are."""
    slot = lambda c: F.pmod(F.xxhash64(F.coalesce(F.col(c).cast("string"), F.lit(MISSING_LABEL))), F.lit(NAME_SLOTS))
    cols = {f"_f_{c}": slot(c).cast("string") for c in categorical}
    for n in numeric:
        cols[f"_k_{n}"] = F.col(n).isNotNull().cast("double")
        cols[f"_f_{n}"] = F.coalesce(F.col(n).cast("double"), F.lit(MISSING_NUMBER))
    return df.withColumns(cols)


def _feature_stages(categorical: Sequence[str], numeric: Sequence[str]):
    indexers = [StringIndexer(inputCol=f"_f_{c}", outputCol=f"_ix_{c}", handleInvalid="keep") for c in categorical]
    inputs = [f"_ix_{c}" for c in categorical] + [f"_f_{n}" for n in numeric] + [f"_k_{n}" for n in numeric]
    return indexers, VectorAssembler(inputCols=inputs, outputCol="_features")


def _max_bins(train: DataFrame, categorical: Sequence[str]) -> int:
    """Tree bins must cover the widest categorical feature's labels (plus one unseen)."""
    widest = train.agg(*[F.count_distinct(f"_f_{c}").alias(c) for c in categorical]).first()
    return max(32, max(int(widest[c]) for c in categorical) + 2)


# --- health classifier -----------------------------------------------------

HEALTH_CATEGORICAL = ("species_desc", "age_category", "town")
SIZE_FEATURES = ("height", "spread", "trunk")


def fit_health_classifier(train: DataFrame) -> PipelineModel:
    """Multinomial logistic regression on one-hot labels and filled sizes.

    One-hot coding gives every slot of species, age class and town its own
    coefficient; fitting is a few distributed gradient passes, whatever
    the number of labels.
    """
    data = _prepared(train, HEALTH_CATEGORICAL, SIZE_FEATURES)
    indexers, _ = _feature_stages(HEALTH_CATEGORICAL, SIZE_FEATURES)
    onehot = OneHotEncoder(
        inputCols=[f"_ix_{c}" for c in HEALTH_CATEGORICAL], outputCols=[f"_oh_{c}" for c in HEALTH_CATEGORICAL]
    )
    assembler = VectorAssembler(
        inputCols=[f"_oh_{c}" for c in HEALTH_CATEGORICAL] + [f"_f_{n}" for n in SIZE_FEATURES]
        + [f"_k_{n}" for n in SIZE_FEATURES],
        outputCol="_features",
    )
    model = LogisticRegression(
        labelCol="health_index", featuresCol="_features", family="multinomial", maxIter=50, regParam=0.001,
        predictionCol="_pred", probabilityCol="_prob", rawPredictionCol="_raw",
    )
    return Pipeline(stages=[*indexers, onehot, assembler, model]).fit(data)


def predict_health(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(_prepared(rows, HEALTH_CATEGORICAL, SIZE_FEATURES))
    return scored.select("tree_id", "surveyed_at", "health_index", F.col("_pred").cast("int").alias("predicted"))


def accuracy_report(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """Test accuracy next to always predicting the training rows' most common score."""
    majority = (
        train.groupBy("health_index").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("health_index")).limit(1)
        .select("health_index")
        .scalar()
    )
    return predictions.agg(
        F.avg((F.col("predicted") == F.col("health_index")).cast("double")).alias("accuracy"),
        F.avg((F.col("health_index") == majority).cast("double")).alias("baseline_accuracy"),
        F.count(F.lit(1)).alias("test_rows"),
    )


# --- height imputation -----------------------------------------------------

HEIGHT_CATEGORICAL = ("species_desc", "age_category", "town")
HEIGHT_NUMERIC = ("trunk", "spread")


def fit_height_model(train: DataFrame, seed: int = 13) -> PipelineModel:
    data = _prepared(train, HEIGHT_CATEGORICAL, HEIGHT_NUMERIC)
    indexers, assembler = _feature_stages(HEIGHT_CATEGORICAL, HEIGHT_NUMERIC)
    forest = RandomForestRegressor(
        labelCol="height", featuresCol="_features", numTrees=15, maxDepth=8, subsamplingRate=1.0,
        maxBins=_max_bins(data, HEIGHT_CATEGORICAL), seed=seed, predictionCol="predicted_height",
    )
    return Pipeline(stages=[*indexers, assembler, forest]).fit(data)


def predict_height(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with a ``predicted_height`` column added."""
    scored = model.transform(_prepared(rows, HEIGHT_CATEGORICAL, HEIGHT_NUMERIC))
    return scored.select(*rows.columns, "predicted_height")


def mae_report(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """Mean absolute error next to predicting the training rows' median height."""
    median = train.agg(F.percentile_approx("height", F.lit(0.5), 10_000)).scalar()
    return predictions.agg(
        F.avg(F.abs(F.col("predicted_height") - F.col("height"))).alias("mae"),
        F.avg(F.abs(F.col("height") - median)).alias("baseline_mae"),
        F.count(F.lit(1)).alias("test_rows"),
    )
