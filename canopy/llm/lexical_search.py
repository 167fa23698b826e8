"""Ranked full-text search of a whole table of documents for a set of queries.

A document's score is the sum of its terms' impacts. The search is MaxScore with pair
bounds. Documents are indexed in slices; a slice's index holds, besides each
term's postings and largest impact, the intersection lists of term pairs that queries
use, reduced to the largest impact that both terms reach together in one document. Two
terms are then bounded by that joint maximum, or by the larger one alone, instead of the sum of
their maxima. For each query and slice, terms are taken in ascending order as long as their combined bound
stays below the score needed to enter the result. Documents that hold only such terms are never
scored, and a slice in which no document can reach that score isn't read at all.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from canopy.llm.batches import slices
from canopy.plans.common import output_dir, saved

SLICE_BYTES = 8_000_000
BLOCK_TERMS = 200_000
"""About how many query terms are searched at once; larger query sets are searched in blocks."""
FIRST_SLICES = 16
"""About how many slices are searched first, to find scores that other slices must beat."""

TERM_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
"""ASCII letters in lower case, digits and all bytes of other characters; anything else separates terms."""

Query = tuple[int | None, list[int]]
"""Number of a query, and its terms' numbers."""


def terms(text: str) -> list[bytes]:
    """All terms of a text in order."""
    return text.encode().translate(TERM_BYTES).split()


def arrays(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row that holds each column as an array."""
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns.values()], list(columns))


def query_terms(queries: DataFrame, query_id: str, text: str) -> DataFrame:
    """Distinct (query, term); rows that share an id are one query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, t) for i, text in zip(*(c.to_pylist() for c in batch.columns), strict=True) for t in set(terms(text or ""))]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int64()), pa.array([t for _, t in found], pa.binary())], ["query", "term"])

    return queries.select(F.col(query_id).cast("long"), F.col(text).cast("string")).mapInArrow(run, "query long, term binary").distinct()


def index_slices(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """One row per slice of documents, with the postings of the vocabulary's terms.

    ``ids`` and ``lengths`` (terms with repeats) describe the slice's documents; ``terms`` are the
    vocabulary numbers that occur, ``df`` how many documents hold each, and ``places`` and ``tf`` the
    postings, term after term. Documents without any term are left out.
    """
    numbers = {t: i for i, t in enumerate(vocabulary)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = numbers.get
        for batch in batches:
            for a, b in slices(batch.column(1), SLICE_BYTES):
                lengths, found, sizes = [], [], []
                for text in batch.column(1).slice(a, b - a).to_pylist():
                    all_terms = terms(text or "")
                    known = [n for n in map(get, all_terms) if n is not None]
                    lengths.append(len(all_terms))
                    sizes.append(len(known))
                    found.append(np.array(known, np.int64))
                lengths = np.array(lengths)
                used = np.flatnonzero(lengths)
                ids = batch.column(0).slice(a, b - a).take(pa.array(used))
                place = np.repeat(np.cumsum(lengths > 0) - 1, sizes)
                both, tf = np.unique(np.concatenate(found) * len(used) + place, return_counts=True)
                held, df = np.unique(both // max(1, len(used)), return_counts=True)
                yield arrays({"ids": ids, "lengths": lengths[used], "terms": held.astype(np.int32), "df": df.astype(np.int32),
                              "places": (both % max(1, len(used))).astype(np.int32), "tf": tf.astype(np.int32)})

    kept = docs.select("id", "text")
    return kept.mapInArrow(run, "ids array<long>, lengths array<long>, terms array<int>, df array<int>, places array<int>, tf array<int>")


def term_weights(index: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """(weight of each vocabulary term, documents with a term, all their terms)."""
    whole = index.agg(F.sum(F.size("ids")).alias("docs"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, x: s + x)).alias("terms")).first()
    docs = whole.docs or 0
    weights = np.zeros(size, np.int64)
    counts = index.select(F.explode(F.arrays_zip("terms", "df")).alias("t")).groupBy("t.terms").agg(F.sum("t.df").alias("df"))
    for row in counts.toLocalIterator():  # at most one row per vocabulary term
        weights[row.terms] = math.floor(1000 * math.log((2 * docs + 2) / (2 * row.df + 1)))
    return weights, docs, whole.terms or 0


def impacts(weights: np.ndarray, docs: int, all_terms: int, lengths: np.ndarray, term: np.ndarray, places: np.ndarray, tf: np.ndarray) -> np.ndarray:
    """What each posting adds to its document's score."""
    length = 50 + 50 * lengths * docs // max(1, all_terms)
    return weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[places]))


def paired(queries: list[Query], weights: np.ndarray) -> tuple[np.ndarray, list[dict[int, tuple[int, int]]]]:
    """(term pairs, and per query each paired term's partner and pair number).

    Neighbours by weight are paired: a joint maximum saves most where both terms matter alike.
    """
    numbers, partners = {}, []
    for _, own in queries:
        order, found = sorted(own, key=lambda t: (-weights[t], t)), {}
        for a, b in zip(order[::2], order[1::2], strict=False):
            n = numbers.setdefault((min(a, b), max(a, b)), len(numbers))
            found |= {a: (b, n), b: (a, n)}
        partners.append(found)
    return np.array(list(numbers), np.int64).reshape(-1, 2), partners


def with_bounds(index: DataFrame, weights: np.ndarray, docs: int, all_terms: int, pairs: np.ndarray) -> DataFrame:
    """The index with impacts instead of frequencies, each term's largest impact, and each pair's largest joint impact (0: never together)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lengths, held, df, places, tf = (batch.column(k)[row].values for k in range(6))
                lengths, held, df, places, tf = (x.to_numpy().astype(np.int64) for x in (lengths, held, df, places, tf))
                if not len(held):
                    continue
                impact = impacts(weights, docs, all_terms, lengths, np.repeat(held, df), places, tf)
                ends = np.cumsum(df)
                where = np.full(len(weights), -1)
                where[held] = np.arange(len(held))
                joint, other = np.zeros(len(pairs), np.int64), np.zeros(len(ids), np.int64)
                a, b = where[pairs].T
                for n in np.flatnonzero((a >= 0) & (b >= 0)).tolist():
                    one, two = (slice(ends[t] - df[t], ends[t]) for t in (a[n], b[n]))
                    other[places[one]] = impact[one]
                    met = other[places[two]]
                    joint[n] = np.where(met > 0, met + impact[two], 0).max()
                    other[places[one]] = 0
                yield arrays({"ids": ids, "terms": held, "ends": ends, "places": places.astype(np.int32), "impacts": impact, "largest": np.maximum.reduceat(impact, ends - df), "joint": joint})

    return index.mapInArrow(run, "ids array<long>, terms array<long>, ends array<long>, places array<int>, impacts array<long>, largest array<long>, joint array<long>")


def save_index(index: DataFrame, n_slices: int) -> DataFrame:
    """The index written and read back; a few slices are in a folder of their own, ``first``, so they can be read without the others."""
    path = output_dir(index.sparkSession, "lexical-index")
    first = F.pmod(F.xxhash64("ids"), F.lit(max(1, n_slices // FIRST_SLICES))) == 0
    index.withColumn("first", first).write.partitionBy("first").parquet(path)
    return index.sparkSession.read.schema(StructType([*index.schema, StructField("first", BooleanType())])).parquet(path)


def combined_bounds(own: list[int], partner: dict[int, tuple[int, int]], where: np.ndarray, largest: list[int], joint: np.ndarray) -> tuple[list[tuple[int, int, int]], list[int]]:
    """A query's terms in a slice, (largest impact, term, place in the index) in ascending order, and what a document can score with the first 1, 2, ... of them."""
    order = sorted((largest[at], t, at) for t in own if (at := where[t]) >= 0)
    bounds, total, taken = [], 0, {}
    for most, term, _ in order:
        mate, pair = partner.get(term, (None, 0))
        total += max(int(joint[pair]), taken[mate], most) - taken[mate] if mate in taken else most
        taken[term] = most
        bounds.append(total)
    return order, bounds


def best_in_slice(own: list[int], partner: dict[int, tuple[int, int]], floor: int, where: np.ndarray, ends: list[int], places: np.ndarray,
                  impact: np.ndarray, largest: list[int], joint: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of the slice's documents with at least ``floor``, which is above 0."""
    order, bounds = combined_bounds(own, partner, where, largest, joint)
    skipped = sum(b < floor for b in bounds)  # bounds never fall
    scores = np.zeros(size, np.int64)
    postings = lambda at: slice(ends[at - 1] if at else 0, ends[at])
    for _, _, at in order[skipped:]:
        scores[places[postings(at)]] += impact[postings(at)]
    left = np.flatnonzero(scores)
    for n in range(skipped - 1, -1, -1):
        left = left[scores[left] + bounds[n] >= floor]
        if not len(left):
            break
        part = postings(order[n][2])
        at = np.minimum(np.searchsorted(places[part], left), part.stop - part.start - 1)
        scores[left] += np.where(places[part][at] == left, impact[part][at], 0)
    left = left[scores[left] >= floor]
    return left, scores[left]


def search_slices(index: DataFrame, queries: list[Query], partners: list[dict], size: int, k: int, floors: dict) -> DataFrame:
    """(query, doc, score): every task's ``k`` best documents for each query that can be among the best of all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in queries]  # heaps of (score, -place in the order of ids, id), the worst first
        for batch in batches:
            for row in range(batch.num_rows):
                ids, held, ends, places, impact, largest, joint = (batch.column(c)[row].values for c in range(7))
                where = np.full(size, -1)
                where[held.to_numpy()] = np.arange(len(held))
                ends, places, impact, largest, joint = ends.to_pylist(), places.to_numpy(), impact.to_numpy(), largest.to_pylist(), joint.to_numpy()
                number = ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
                for (query, own), partner, heap in zip(queries, partners, best, strict=True):
                    floor = max(1, floors.get(query, 0), heap[0][0] if len(heap) == k else 0)
                    found, scores = best_in_slice(own, partner, floor, where, ends, places, impact, largest, joint, len(ids))
                    if len(found) > k:
                        top = np.lexsort((number[found], -scores))[:k]
                        found, scores = found[top], scores[top]
                    for item in zip(scores.tolist(), (~number[found]).tolist(), strict=True):  # ~ turns the order of ids round
                        heapq.heappush(heap, item) if len(heap) < k else heapq.heappushpop(heap, item)
        rows = [(query, None if doc == (1 << 63) - 1 else ~doc, score) for (query, _), heap in zip(queries, best, strict=True) for score, doc in heap]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else ([], [], []))], ["query", "doc", "score"])

    return index.mapInArrow(run, "query long, doc long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", query_id: str = "item_id", text: str = "text") -> DataFrame:
    """Each query's ``k`` highest-scoring documents: query id, ``rank`` from 1, document id and ``score``.

    Terms are runs of ASCII letters and digits and of all other non-ASCII characters; A-Z count as
    lower case. Scores are whole numbers above 0; equal ones are ranked by ascending document id, rows
    without one first. Each row is a document of its own. Rows of queries that share an id, or have none, are
    one query. NULL and empty texts match nothing, so a query may have no result. Other columns are ignored.
    """
    asked = saved(query_terms(queries, query_id, text), "query-terms")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    blocks, found = max(1, math.ceil(asked.count() / BLOCK_TERMS)), None
    for block in range(blocks):
        own: dict[int | None, list[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toLocalIterator():
            own.setdefault(row.query, []).append(bytes(row.term))
        vocabulary = sorted({t for ts in own.values() for t in ts})
        numbers = {t: i for i, t in enumerate(vocabulary)}
        block_queries = [(q, sorted(numbers[t] for t in ts)) for q, ts in own.items()]
        counted = saved(index_slices(texts, vocabulary), "term-counts")
        weights, n_docs, n_terms = term_weights(counted, len(vocabulary))
        pairs, partners = paired(block_queries, weights)
        index = save_index(with_bounds(counted, weights, n_docs, n_terms, pairs), counted.count())
        ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        first = search_slices(index.where("first"), block_queries, partners, len(vocabulary), k, {})
        floors = {r.query: r.score for r in first.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k).collect()}
        hits = search_slices(index, block_queries, partners, len(vocabulary), k, floors)
        best = hits.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        found = best if found is None else found.union(best)
    return found.select(F.col("query").alias(query_id), "rank", F.col("doc").alias(doc_id), "score")
