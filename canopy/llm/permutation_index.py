"""Approximate nearest neighbours from a permutation index.

A vector is represented by the order in which it sees all pivots, nearest
first. The table is cut into blocks, and each block posts its vectors in the
inverted files of their nearest pivots. A query reads the files of its own
nearest pivots, ranks what they list by footrule distance between the two
orders, and takes inner products only with the closest. Their number grows with
the square root of the table, so their share of it shrinks.

Vectors of one length are found by largest inner product. Shorter ones get an
extra coordinate that makes all lengths equal, which keeps that order.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.common import fixed_sample
from canopy.plans.common import saved

PIVOTS = 256
POSTED, PROBED = 24, 32
"""Files that list a vector, and files that a query reads."""
RERANKED = 6.0
"""Vectors compared with a query by inner product, as a multiple of the square root of the table's rows."""
BLOCK = 20_000
"""Vectors, and a quarter of it queries, that one task holds."""


def usable(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(id, v): vectors without NULL, infinite or only zero components."""
    v = F.col(vector).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(v, lambda x: x != 0)
    return df.where(F.col(vec_id).isNotNull()).select(F.col(vec_id).cast("long").alias("id"), v.alias("v")).where(fine)


def level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors with the extra coordinate."""
    x = vectors / longest
    return np.hstack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1, keepdims=True)))])


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of all pivots for each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable").astype(np.int16)


def nearest(queries: pd.DataFrame, listed: pd.DataFrame, pivots: np.ndarray, longest: float, k: int, share: float) -> pd.DataFrame:
    """The ``k`` best of one block for each query, from the share of it that is closest by footrule."""
    columns = ["query_id", "vec_id", "score"]
    if not len(queries) or not len(listed):
        return pd.DataFrame(columns=columns)
    ids, vectors = listed.id.to_numpy(), np.stack(listed.v)
    orders = pivot_orders(level(vectors, longest), pivots)
    places = np.argsort(orders, axis=1).astype(np.int16)
    files = [np.flatnonzero(places[:, pivot] < POSTED) for pivot in range(len(pivots))]
    asked = np.stack(queries.v)
    seen = pivot_orders(level(asked / np.linalg.norm(asked, axis=1, keepdims=True), 1), pivots)
    keep, repeated, found = max(3 * k, math.ceil(share * len(ids))), len(np.unique(ids)) < len(ids), []
    for own, vector, order, place in zip(queries.id, asked, seen, np.argsort(seen, axis=1).astype(np.int16), strict=True):
        read = np.zeros(len(ids), bool)
        for pivot in order[:PROBED]:
            read[files[pivot]] = True
        read[ids == own] = False
        near = np.flatnonzero(read)
        if keep < len(near):
            footrule = np.abs(places[near] - place).sum(axis=1, dtype=np.int32)
            near = near[footrule <= np.partition(footrule, keep - 1)[keep - 1]]
        scores = (vectors[near] * vector).sum(axis=1)  # the same for equal vectors, wherever they stand
        best = np.lexsort((ids[near], -scores))
        if repeated:
            best = best[np.sort(np.unique(ids[near[best]], return_index=True)[1])]
        best = best[:k]
        found.append(pd.DataFrame({"query_id": own, "vec_id": ids[near[best]], "score": scores[best]}))
    return pd.concat(found)[columns]


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding", reranked: float = RERANKED) -> DataFrame:
    """The ``k`` nearest vectors found for each query, nearest first: query_id, rank, vec_id, score.

    Nearness is the inner product in double precision; ties go to the smaller
    id. A query never finds its own id. NULL ids, and vectors that are NULL,
    zero, not finite or not of the most frequent number of components, take no
    part. A query is compared with ``reranked`` times the square root of the
    table's rows, ``3 * k`` in each block at least. Of equal vectors only the
    ``k + 1`` with the smallest ids are posted, since no other can be among the
    nearest ``k``. Repeated rows count once, and of several vectors with one id
    the best for a query counts.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, vec_id, vector)
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == common.n)
    longest = math.sqrt(rows.select(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()[0]) * (1 + 1e-12)
    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))  # Spark limits each task's copies before the shuffle
    posted = saved(rows.dropDuplicates(["id", "v"]).withColumn("copy", copy).where(F.col("copy") <= k + 1), "postings")
    asked = usable(queries, vec_id, vector).where(F.size("v") == common.n).dropDuplicates(["id"])
    sample = fixed_sample(posted.where("copy = 1"), "id", PIVOTS).orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = level(np.array([r.v for r in sample]), longest)

    count = posted.count()
    blocks, query_blocks = -(-count // BLOCK), max(1, -(-4 * asked.count() // BLOCK))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys, share = ["list_block", "query_block"], reranked / math.sqrt(count)
    found = (asked.select("id", "v", block(query_blocks).alias("query_block"), every(blocks).alias("list_block")).groupBy(*keys)
             .cogroup(posted.select("id", "v", block(blocks).alias("list_block"), every(query_blocks).alias("query_block")).groupBy(*keys))
             .applyInPandas(lambda q, v: nearest(q, v, pivots, longest, k, share), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
