"""Mix sources to target weights by fitting whole documents into each source's budget.

Sizes are counted once. From then on only document counts by exact size are
needed: each source takes an equal share of every size for most of its budget, and a
bounded-knapsack dynamic program over what is left fits the rest. Where that can't be met
exactly, less is shared out and more is left to the program, in a small source all
of it. Documents of each size are taken in a seeded order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.common import word_count
from canopy.plans.common import saved

MOST_PASSES = 3
BUCKETS = 256
LARGEST_REST = 1 << 22
"""Words of a source's budget that are fitted at most; the rest is shared out."""


def targets(sizes: dict[str | None, int], weights: Sequence[float], most: float = MOST_PASSES) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code-point order (NULL last) get ``weights`` in turn and share all
    words. A source gives at most ``most`` times its own words; what is above
    that goes to the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed, free = float(sum(sizes.values())), {}, list(order)
    while free:
        rest, share = total - sum(fixed.values()), sum(weight[s] for s in free)
        above = [s for s in free if rest * weight[s] / share > most * sizes[s]]
        if not above:
            return fixed | {s: rest * weight[s] / share for s in free}
        fixed |= {s: float(most * sizes[s]) for s in above}
        free = [s for s in free if s not in fixed]
    return fixed


def fit(counts: dict[int, int], budget: int, most: int = MOST_PASSES) -> dict[int, int]:
    """How many documents to take of each size, repeats counted, so that their sizes add up to the budget or as near to it as possible."""
    counts = {size: n for size, n in sorted(counts.items()) if size and n}
    if not counts:
        return {}
    rest, best = min(budget, 2 * max(counts)), None
    while True:
        taken = share_out(counts, budget - rest, most)
        missed = fill(counts, taken, budget, most)
        if best is None or missed < best[0]:
            best = missed, taken
        if not missed or rest >= min(budget, LARGEST_REST):
            return best[1]
        rest = min(budget, 4 * rest, max(rest, LARGEST_REST))


def share_out(counts: dict[int, int], budget: int, most: int) -> dict[int, int]:
    """An equal share of every size, worth at most the budget; rounding is made up for by the sizes that follow."""
    total, taken, spent, passed = sum(size * n for size, n in counts.items()), {}, 0, 0
    for size in reversed(counts):
        passed += size * counts[size]
        taken[size] = max(0, min(most * counts[size], (budget * passed // total - spent) // size))
        spent += taken[size] * size
    return taken


def fill(counts: dict[int, int], taken: dict[int, int], budget: int, most: int) -> int:
    """Add documents to ``taken`` by a bounded knapsack over those left; returns by how much the budget is missed.

    Reachable sums are bits of one integer for each batch of documents. Repeats beyond the even number of
    passes are used only if the budget can't be met without them.
    """
    unit = math.gcd(*counts)
    left = (budget - sum(size * n for size, n in taken.items())) / unit
    goal = math.floor(left)
    full, reached, layers = (1 << goal + max(counts) // unit + 1) - 1, 1, []
    even = min(most, -(-budget // sum(size * n for size, n in counts.items())))
    used = dict(taken)
    for passes in (even, most):
        for size, n in counts.items():
            batch, free, width = 1, passes * n - used[size], size // unit
            while free > 0 and width <= full.bit_length() and not reached >> round(left) & 1:
                add = min(batch, free)
                layers.append((size, add, reached))
                reached |= reached << width * add & full
                used[size], free, batch = used[size] + add, free - add, batch * 2
                if width * add > full.bit_length():
                    break
    below = (reached & (1 << goal + 1) - 1).bit_length() - 1
    above = reached >> goal + 1
    over = goal + (above & -above).bit_length() if above else None
    at = below if over is None or left - below <= over - left else over
    missed = abs(left - at) * unit
    for size, n, before in reversed(layers):
        if not before >> at & 1:
            taken[size] += n
            at -= size // unit * n
    return missed


def mix_sources(docs: DataFrame, weights: Sequence[float], doc_id: str = "doc_id", source: str = "source", text: str = "text",
                seed: int = 0) -> DataFrame:
    """One row per document: id, ``source``, ``size`` (words), ``source_size``, ``target`` and ``passes``.

    ``passes`` says how often the mix takes the document, 0 to 3 times. NULL and
    empty texts have size 0 and are never taken. Rows that share an id are
    separate documents. An empty table gives an empty result.
    """
    sized = saved(docs.select(F.col(doc_id), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size")), "mix-sizes")
    draw = F.xxhash64(F.lit(seed), F.col(doc_id), "size")
    sized = sized.withColumn("draw", draw).withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)).cast("int"))
    totals = {r.source: r.total for r in sized.groupBy("source").agg(F.sum("size").alias("total")).collect()}  # a row for each source
    wanted = targets(totals, weights)
    plan = docs.sparkSession.createDataFrame([(s, totals[s], wanted[s]) for s in totals], "source string, source_size long, target double")

    def choose(keys: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        taken = fit(dict(zip(rows["size"].tolist(), rows.n.tolist(), strict=True)), round(float(rows.target.iloc[0])))
        takes = rows["size"].map(taken).fillna(0).astype("int64")
        return pd.DataFrame({"source": rows.source, "size": rows["size"], "source_size": rows.source_size, "target": rows.target,
                             "full": takes // rows.n, "extra": takes % rows.n})

    same_source = F.col("h.source").eqNullSafe(F.col("p.source"))
    by_size = sized.groupBy("source", "size").agg(F.count("*").alias("n")).alias("h").join(plan.alias("p"), same_source)
    chosen = by_size.select("h.source", "size", "n", "source_size", "target").groupBy("source").applyInPandas(
        choose, "source string, size long, source_size long, target double, full int, extra long")
    # A size that very many documents share is ranked in buckets: rank in the bucket, after the documents of earlier buckets.
    before = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sized.groupBy("source", "size", "bucket").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    limits = offsets.alias("o").join(chosen.alias("c"), F.col("o.source").eqNullSafe(F.col("c.source")) & (F.col("o.size") == F.col("c.size"))).select(
        F.col("o.source").alias("s"), F.col("o.size").alias("z"), F.col("bucket").alias("b"), "source_size", "target", "full", (F.col("extra") - F.col("before")).alias("room"))
    ranked = sized.withColumn("rank", F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy("draw", doc_id)))
    joined = ranked.join(limits, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("bucket") == F.col("b")))
    passes = F.when(F.col("size") == 0, 0).otherwise(F.col("full") + (F.col("rank") <= F.col("room")).cast("int"))
    return joined.select(doc_id, "source", "size", "source_size", "target", passes.alias("passes"))


def repeat_mixed(docs: DataFrame, mixed: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` as the mix takes them: each document as many times as it has passes. Rows that share an id are taken alike."""
    passes = mixed.groupBy(F.col(doc_id).alias("__id")).agg(F.max("passes").alias("__passes")).where("__passes > 0")
    taken = docs.join(passes, F.col(doc_id).eqNullSafe(F.col("__id")))
    return taken.withColumn("__pass", F.explode(F.sequence(F.lit(1), "__passes"))).select(*docs.columns)
