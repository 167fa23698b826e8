"""Text quality scores from random-indexing word vectors and a small neural network.

Random indexing gives every word a sparse random index vector; a word's own
vector is the sum of the index vectors of its neighbours over the whole corpus.
Words are hashed into a fixed number of slots, so the vectors form a table of
fixed size however large the corpus is. A document's pooled word vectors feed a
two-layer network, whose probabilities are calibrated by a temperature.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.batches import map_texts, slices
from canopy.llm.boosting import sigmoid
from canopy.plans.common import saved

SLOTS, WIDTH, NONZERO = 1 << 13, 32, 2
SLICE_BYTES = 2_000_000
FORMS = 1 << 9
"""Slots at the start that hold word forms (punctuation, case, digits) instead of letters."""

_random = np.random.default_rng(7)
PLACES = _random.integers(0, WIDTH, (SLOTS, NONZERO))
SIGNS = _random.choice([-1, 1], (SLOTS, NONZERO))


class WordSlots(dict):
    """Slot of a word's letters and slot of its form, as one number."""

    def __missing__(self, word: str) -> int:
        letters = "".join(filter(str.isalpha, word))
        form = "".join(c for c in word if not c.isalpha())[:3] + ("A" if letters.isupper() and len(letters) > 1 else "a" if letters else "") + str(min(len(letters), 24) // 8)
        made = (FORMS + zlib.crc32(letters.lower().encode()) % (SLOTS - FORMS)) << 16 | zlib.crc32(form.encode()) % FORMS
        if len(self) >= 500_000:
            self.clear()
        self[word] = made
        return made


def slots(known: WordSlots, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(letter slots, form slots, end of each text) of the words of all texts."""
    found = [t.split() for t in texts]
    ends = np.cumsum([len(w) for w in found])
    both = np.fromiter((known[w] for ws in found for w in ws), np.int64, int(ends[-1]) if len(ends) else 0)
    return both >> 16, both & 0xFFFF, ends


def neighbour_sums(docs: DataFrame, text: str = "text") -> np.ndarray:
    """For each slot, the summed index vectors of the words before and after it, over all texts.

    Each task adds up its own table; tables are summed by block of slots. The sums
    are whole numbers, so the result doesn't depend on how the corpus is split.
    """
    blocks = 32

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = WordSlots(), np.zeros(SLOTS * WIDTH)
        for batch in batches:
            for a, b in slices(batch.column(0), SLICE_BYTES):
                letters, forms, ends = slots(known, [t or "" for t in batch.column(0).slice(a, b - a).to_pylist()])
                inside = np.ones(max(0, len(letters) - 1), bool)
                inside[ends[(ends > 0) & (ends < len(letters))] - 1] = False
                left, right = np.flatnonzero(inside), np.flatnonzero(inside) + 1
                for one, other in ((left, right), (right, left)):
                    for k in range(NONZERO):
                        place, sign = PLACES[letters[other], k], SIGNS[letters[other], k]
                        for own in (letters, forms):
                            table += np.bincount(own[one] * WIDTH + place, sign, SLOTS * WIDTH)
        parts = table.astype("<i8").reshape(blocks, -1)
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(blocks), pa.int32()), "sums": pa.array([p.tobytes() for p in parts], pa.binary())})

    def total(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in rows:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(part, "<i8")
        yield pa.RecordBatch.from_pydict({"block": pa.array(sums, pa.int32()), "sums": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    schema = "block int, sums binary"
    added = docs.select(F.col(text).cast("string")).mapInArrow(add, schema).repartition(blocks, "block").mapInArrow(total, schema)
    table = np.zeros((blocks, SLOTS * WIDTH // blocks))
    for row in added.collect():  # one table of fixed size
        table[row.block] += np.frombuffer(row.sums, "<i8")
    return table.reshape(SLOTS, WIDTH)


def word_vectors(sums: np.ndarray) -> np.ndarray:
    """Unit vectors from neighbour sums, without the direction that all words share."""
    vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    vectors -= vectors.mean(axis=0)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(vectors: np.ndarray, letters: np.ndarray, forms: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per text: mean vector of its words and of their forms, likeness of near words, and length."""
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    sizes = np.maximum(ends - starts, 1)[:, None]

    def mean(rows: np.ndarray) -> np.ndarray:
        summed = np.add.reduceat(np.vstack([rows, np.zeros((1, rows.shape[1]), rows.dtype)]), starts, axis=0, dtype=np.float64)
        return np.where((ends > starts)[:, None], summed, 0) / sizes

    words = vectors[letters]
    near = np.zeros((len(letters), 2), np.float32)
    for k, distance in enumerate((1, 2)):
        near[distance:, k] = letters[distance:] == letters[:-distance]
    return np.hstack([mean(words), mean(vectors[forms]), mean(near) * 4, np.log1p(ends - starts)[:, None] / 4]).astype(np.float32)


@dataclass
class Network:
    """Two layers and the temperature that calibrates their output."""

    weights: list[np.ndarray]
    mean: np.ndarray
    scale: np.ndarray
    temperature: float = 1.0

    def raw(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return (np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.raw(x).astype(np.float64) / self.temperature)


def train(x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 60, seed: int = 1) -> Network:
    """Fit by Adam on four fifths of the rows; the rest set the temperature by their log-loss."""
    random = np.random.default_rng(seed)
    width, fold = x.shape[1], np.arange(len(x)) % 5 == 4
    shape = lambda *s: random.normal(0, np.sqrt(2 / s[0]), s)
    net = Network([shape(width, hidden), np.zeros(hidden), shape(hidden, 1), np.zeros(1)], x.mean(axis=0) if len(x) else np.zeros(width), x.std(axis=0) + 1e-3 if len(x) else np.ones(width))
    if len(np.unique(y)) < 2:  # nothing to tell apart: the share of good rows is the score
        share = (y.sum() + 1) / (len(y) + 2)
        net.weights[2][:], net.weights[3][:] = 0, np.log(share / (1 - share))
        return net
    a, b = x[~fold], y[~fold]
    moments, step = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights], 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(a)), max(1, len(a) // 128)):
            z = (a[rows] - net.mean) / net.scale
            h = np.maximum(z @ net.weights[0] + net.weights[1], 0)
            error = (sigmoid((h @ net.weights[2] + net.weights[3])[:, 0]) - b[rows])[:, None] / len(rows)
            back = error @ net.weights[2].T * (h > 0)
            slopes, step = [z.T @ back, back.sum(axis=0), h.T @ error, error.sum(axis=0)], step + 1
            for w, g, (m, v) in zip(net.weights, slopes, moments, strict=True):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    held, truth = net.raw(x[fold]).astype(np.float64), y[fold]
    loss = lambda t: -np.mean(np.log(np.where(truth > 0, sigmoid(held / t), sigmoid(-held / t)) + 1e-12))
    net.temperature = min(np.geomspace(0.5, 8, 30), key=loss)
    return net


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", train_rows: int = 20_000) -> DataFrame:
    """One row per document: id and ``score``, the probability of label 1.

    ``labels`` holds the ids and labels to learn from; at most ``train_rows`` of
    them are used, those with the smallest hash of the id. Word vectors and
    scores cover all documents. NULL counts as an empty text and gets a score
    like any other; rows sharing an id each get one; other columns are dropped.
    """
    vectors = word_vectors(neighbour_sums(docs, text))

    def start() -> Callable[[list[str]], list[pa.Array]]:
        known = WordSlots()
        return lambda texts: [pa.array([row.tobytes() for row in pooled(vectors, *slots(known, texts))], pa.binary())]

    found = saved(map_texts(docs, [doc_id], text, "pooled binary", start, SLICE_BYTES), "pooled-vectors")
    known = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("__id"), F.col(label).cast("double").alias("__label"))
    labelled = found.join(known, F.col(doc_id) == F.col("__id")).select("pooled", "__label", F.xxhash64("__id").alias("h"))
    # A histogram of the hashes tells up to where they are needed, so tasks don't each send that many rows.
    part, reached, last = F.shiftright("h", 50), 0, None
    for row in labelled.groupBy(part.alias("part")).count().orderBy("part").collect():  # at most 16,384
        reached, last = reached + row["count"], row.part
        if reached >= train_rows:
            break
    rows = labelled.where(part <= F.lit(last)).orderBy("h", "pooled").limit(train_rows).toPandas()
    width = 2 * WIDTH + 3
    matrix = lambda packed: np.frombuffer(b"".join(packed), np.float32).reshape(-1, width)
    network = train(matrix(rows.pooled), rows["__label"].to_numpy(np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network.score(matrix(batch.column(1).to_pylist())))], [doc_id, "score"])

    return found.mapInArrow(score, f"`{doc_id}` {found.schema[doc_id].dataType.simpleString()}, score double")
