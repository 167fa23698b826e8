"""Exact Jaccard join of word-shingle sets by partitioning the universe of shingles.

Two sets with a Jaccard similarity of at least t differ in at most
H = (1 - t) / (1 + t) * (|a| + |b|) shingles. All possible shingles are hashed into
segments, their number fixed by the sets' size band. By the pigeonhole
principle, similar sets agree on a segment if enough segments are compared, or
agree after one deletion from one of them. So each set is indexed under

* the subset it has in each segment, one credit each, until its credits exceed H;
* if segments run out, all one-deletion neighbours of further segments, which
  rule out a difference of one there too and so give another credit;
* if these run out as well (tiny sets), each single shingle.

Both sets of a pair walk the segments in the same order, so the one that stops
first has all it needs in common with the other. How many segments a band has is
chosen by expected cost. Subsets of one shingle only count in small bands: large
sets that share just a common passage then rarely meet.

Sets that share an index entry are compared exactly. In a large group first
every member with one pivot, and where some stay unconnected, with the group's
central set, judged by counts of shingles per hash bucket. Copies of one text
are connected then. Pairs of members that still lie in different components are
compared unless their counts rule a link out, so no link is lost. Larger groups are
cut into blocks for this, and each two blocks meet in a task of their own.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.batches import slices
from canopy.operators.components import components
from canopy.llm.shingles import mix, shingle_sets, sums
from canopy.plans.common import saved

SLICE_BYTES = 2_000_000
SMALLEST = 4
"""Smaller sets are similar to equal sets only (for thresholds of 0.8 and more)."""
SMALL_BAND = 64
NO_ID = -(1 << 63)
SKETCH = 64
FILTER_BITS = 1 << 23
BUCKET_BYTES = 4_000_000
"""About how much text has its index entries in one bucket; entries take less room than their text."""
SEGMENT, BAND, SINGLE = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def most_different(a, b, percent: int):
    """Largest symmetric difference of two sets of these sizes that are similar."""
    return (a + b) * (100 - percent) // (100 + percent)


@functools.cache
def bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(upper sizes, segments, least subset size) of each size band; a band's partners lie in it or the next."""
    uppers = [SMALLEST]
    while uppers[-1] < 1 << 40:
        uppers.append(max(uppers[-1] * 3 // 2, uppers[-1] * 100 // percent + 1))
    uppers = np.array(uppers[1:])
    least = np.where(uppers <= SMALL_BAND, 1, 2)
    return uppers, np.array([segments(int(u) - 1, int(q), percent) for u, q in zip(uppers, least, strict=True)]), least


def segments(size: int, least: int, percent: int) -> int:
    """Number of segments with the fewest expected index entries for sets of a size."""
    need = most_different(size, size * 100 // percent, percent) + 1
    best = (math.inf, need)
    for m in np.unique(np.geomspace(max(1, need // 3), 2 * need + 4, 400).astype(int)).tolist():
        each = size / m
        under = math.exp(-each) * (1 if least == 1 else 1 + each)
        exactly = math.exp(-each) * (each if least == 1 else each * each / 2)
        full, more = m * (1 - under), m * (1 - under - exactly)
        missing = need + 2 * math.sqrt(full * under) - full
        cost = need if missing <= 0 else full + missing * (each + 1) + (1e9 if missing > more else 0)
        best = min(best, (cost, m))
    return best[1]


def entries(shingles: np.ndarray, sizes: np.ndarray, band: np.ndarray, need: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, set numbers) of the index entries of sets in one band each."""
    _, parts, least = bands(percent)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    segment = (shingles >> np.uint64(32)) * parts[band].astype(np.uint64)[owner] >> np.uint64(32)
    new = np.ones(len(shingles), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (segment[1:] != segment[:-1])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(shingles))
    mixed = mix(shingles ^ SINGLE)
    whose = owner[starts]
    salt = segment[starts] * SEGMENT + band[whose].astype(np.uint64) * BAND
    subset = sums(mixed, starts, ends) + salt
    counts, q = ends - starts, least[band]
    credit = np.cumsum(counts >= q[whose])
    before = np.concatenate([[0], credit])[np.searchsorted(whose, np.arange(len(sizes)))]
    use = (counts >= q[whose]) & (credit - before[whose] <= need[whose])
    keys, sets = [subset[use]], [whose[use]]
    have = np.bincount(whose[use], minlength=len(sizes))
    for i in np.flatnonzero(have < need).tolist():
        a, b = np.searchsorted(whose, [i, i + 1])
        more = (a + np.flatnonzero(counts[a:b] > q[i]))[: need[i] - have[i]]
        for s in more:
            keys.append(subset[s] - mixed[starts[s] : ends[s]])
            sets.append(np.full(counts[s], i))
        if len(more) < need[i] - have[i]:
            keys.append(mixed[starts[a] : ends[b - 1]] * SINGLE + band[i].astype(np.uint64) * BAND)
            sets.append(np.full(sizes[i], i))
    return mix(np.concatenate(keys)), np.concatenate(sets)


def index(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, set numbers) of all index entries: in each set's own band, and in the band below if partners can lie there."""
    uppers = bands(percent)[0]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    band = np.searchsorted(uppers, sizes, "right")
    own = sizes >= SMALLEST
    below = own & (band > 0) & (-(-sizes * percent // 100) < uppers[np.maximum(band - 1, 0)])
    found = []
    for use, at, partner in ((own, band, sizes * 100 // percent), (below, band - 1, uppers[np.maximum(band - 1, 0)] - 1)):
        if use.any():
            keys, sets = entries(shingles[use[owner]], sizes[use], at[use], most_different(sizes, partner, percent)[use] + 1, percent)
            found.append((keys, np.flatnonzero(use)[sets]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def fingerprints(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; equal sets share it."""
    ends = np.cumsum(sizes)
    return mix(sums(mix(shingles + SEGMENT), ends - sizes, ends) + sizes.astype(np.uint64)).view(np.int64)


def dealt(rows: np.ndarray, by: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Rows packed by bucket, as given by the upper half of a hash."""
    bucket = ((by >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets), "right")
    for b, (a, z) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)):
        if z > a:
            yield b, rows[order[a:z]].tobytes()


def unpack(blobs) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), np.int64).reshape(-1, 2)


def distinct_rows(rows: np.ndarray) -> np.ndarray:
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    return rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])] if len(rows) else rows


def runs(rows: np.ndarray) -> list[np.ndarray]:
    """Sets that share a key, for rows sorted by (key, set), where there are two or more."""
    starts = np.flatnonzero(np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]])) if len(rows) else np.zeros(0, int)
    ends = np.append(starts[1:], len(rows))
    many = ends - starts > 1
    return [rows[a:b, 1] for a, b in zip(starts[many].tolist(), ends[many].tolist(), strict=True)]


def from_rows(rows: list[tuple], names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), schema, strict=True)], names) if rows else pa.RecordBatch.from_pylist([], schema)


PACKED = pa.schema([("bucket", pa.int32()), ("rows", pa.binary())])


def index_all(docs: DataFrame, percent: int, buckets: int) -> DataFrame:
    """(bucket, rows) of packed (key, set) entries; buckets under 0 hold (id, set, size) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(a, b - a)
                shingles, sizes = shingle_sets([t or "" for t in part.column(1).to_pylist()])
                names = fingerprints(shingles, sizes)
                keys, sets = index(shingles, sizes, percent)
                entry = distinct_rows(np.stack([keys.view(np.int64), names[sets]], axis=1))
                about = np.stack([part.column(0).fill_null(NO_ID).to_numpy(), names, sizes], axis=1)
                packed = [(-1 - int(names[0] % buckets), about.tobytes()), *dealt(entry, entry[:, 0].view(np.uint64), buckets)]
                yield from_rows(packed, PACKED.names, PACKED)

    return docs.mapInArrow(run, "bucket int, rows binary")


def meet(rows: pd.DataFrame) -> pd.DataFrame:
    """Groups of sets that share a key, packed as (number of the group, set); documents pass through."""
    if rows.bucket.iloc[0] < 0:
        return pd.DataFrame({"bucket": rows.bucket, "rows": rows.rows})
    groups = runs(distinct_rows(unpack(rows.rows)))
    if not groups:
        return pd.DataFrame({"bucket": [], "rows": []})
    number = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    return pd.DataFrame({"bucket": rows.bucket.iloc[:1], "rows": [np.stack([number, np.concatenate(groups)], axis=1).tobytes()]})


def bits(df: DataFrame, column: str) -> np.ndarray:
    """A filter of fixed size that holds the values of a column; it may hold others too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            held[places(batch.column(0).to_numpy())] = True
        words = np.packbits(held).view(np.int64)
        at = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(words[at])], ["at", "word"])

    held = np.zeros(FILTER_BITS // 64, np.int64)
    merged = df.select(column).mapInArrow(run, "at long, word long").groupBy("at").agg(F.bit_or("word").alias("word")).toPandas()
    held[merged["at"].to_numpy(np.int64)] = merged["word"].to_numpy(np.int64)
    return held.view(np.uint8)


def places(values: np.ndarray) -> np.ndarray:
    return (mix(values.view(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)


def inside(held: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = places(np.ascontiguousarray(values, np.int64))
    return (held[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set, size, counts, shingles) of the sets in ``wanted`` (id, set): five bytes of each shingle, and how many fall in each of 64 buckets."""
    held = bits(wanted, "id")
    schema = pa.schema([("id", pa.int64()), ("set", pa.int64()), ("size", pa.int64()), ("counts", pa.binary()), ("shingles", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(inside(held, batch.column(0).fill_null(NO_ID).to_numpy())))
            for a, b in slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(a, b - a)
                shingles, sizes = shingle_sets([t or "" for t in part.column(1).to_pylist()])
                found = zip(part.column(0).fill_null(NO_ID).to_pylist(), fingerprints(shingles, sizes).tolist(), sizes.tolist(), np.split(shingles, np.cumsum(sizes)[:-1]), strict=True)
                yield from_rows([(i, name, n, np.minimum(np.bincount((s & np.uint64(SKETCH - 1)).astype(np.int64), minlength=SKETCH), 255).astype(np.uint8).tobytes(),
                                  s.view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()) for i, name, n, s in found], schema.names, schema)

    found = docs.mapInArrow(run, "id long, set long, size long, counts binary, shingles binary")
    return found.join(wanted, ["id", "set"], "left_semi").drop("id")


def shared(a: bytes, b: bytes) -> int:
    """Size of the intersection of two packed sets."""
    wide = np.zeros(((len(a) + len(b)) // 5, 8), np.uint8)
    wide[:, 3:] = np.frombuffer(a + b, np.uint8).reshape(-1, 5)
    both = np.sort(wide.view(np.uint64)[:, 0])
    return int((both[1:] == both[:-1]).sum())


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with ``linked``: whether their sets are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                common = shared(one, other)
                linked.append(100 * common >= percent * ((len(one) + len(other)) // 5 - common))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    side = lambda name: sets.select(F.col("set").alias(name), F.col("shingles").alias(f"of_{name}"), F.col("size").alias(f"size_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    sized = both.where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
    return sized.select("a", "b", "of_a", "of_b").mapInArrow(run, "a long, b long, linked boolean")


def distinct_pairs(packed: DataFrame) -> DataFrame:
    """(a, b) rows of packed pairs, each once."""
    unique = lambda rows: pd.DataFrame(distinct_rows(unpack(rows.rows)), columns=["a", "b"])
    return packed.groupBy("bucket").applyInPandas(unique, "a long, b long")


def with_pivots(groups: DataFrame, buckets: int) -> DataFrame:
    """Packed pairs of every set of a group with the group's pivot, its smallest name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch.column(0).to_pylist():
                rows = unpack([blob])
                first = np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]])
                pairs = distinct_rows(np.stack([rows[first, 1][np.cumsum(first) - 1], rows[:, 1]], axis=1)[~first])
                yield from_rows(packed_pairs(pairs, buckets), PACKED.names, PACKED)

    return groups.select("rows").mapInArrow(run, "bucket int, rows binary")


def unsettled(groups: DataFrame, apart: np.ndarray, block_size: int) -> DataFrame:
    """(number, set, block, blocks) of the members of groups of three or more in which a member isn't connected to the pivot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, blob in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows = unpack([blob])
                first = np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]])
                group = np.cumsum(first) - 1
                open_ = np.bincount(group, inside(apart, rows[first, 1][group] ^ rows[:, 1] << 1) & ~first) > 0
                members = np.bincount(group)
                use = (open_ & (members > 2))[group]
                sets, blocks = rows[use, 1], (-(-members // block_size))[group][use]
                block = (mix(sets.view(np.uint64)) % blocks.astype(np.uint64)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in ((rows[use, 0] << 24) + bucket, sets, block, blocks)], ["number", "set", "block", "blocks"])

    return groups.mapInArrow(run, "number long, set long, block long, blocks long")


def comparing(percent: int, all_pairs: bool, buckets: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """:func:`compared` with its pairs packed by bucket, since many groups hold the same pair."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(packed_pairs(compared(rows, percent, all_pairs), buckets), columns=PACKED.names)

    return run


def packed_pairs(pairs: np.ndarray, buckets: int) -> list[tuple[int, bytes]]:
    return list(dealt(pairs, mix((pairs[:, 0] ^ pairs[:, 1] << 1).view(np.uint64)), buckets))


def compared(rows: pd.DataFrame, percent: int, all_pairs: bool) -> np.ndarray:
    """Pairs of members of two blocks of a group, in different components, whose sizes and bucket counts allow a link.

    Without ``all_pairs``, only those with the blocks' central member.
    """
    found = [np.zeros((0, 2), np.int64)]
    for (_, low, high), group in rows.groupby(["number", "low", "high"]):
        names, part, sizes, block = (group[c].to_numpy() for c in ("set", "component", "size", "block"))
        if (part == part[0]).all():
            continue
        counts = np.frombuffer(b"".join(group.counts), np.uint8).reshape(-1, SKETCH).astype(np.int16)
        centre = np.abs(counts - np.median(counts, axis=0)).sum(axis=1)
        for i in range(len(names) - 1) if all_pairs else [np.lexsort((names, centre))[0]]:
            j = np.flatnonzero((part != part[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
            if all_pairs:  # members of one block meet where it is paired with itself
                j = j[(j > i) & ((low == high) | (block[j] != block[i]))]
            j = j[np.abs(counts[j] - counts[i]).sum(axis=1) <= most_different(sizes[j], sizes[i], percent)]
            found.append(np.stack([np.minimum(names[j], names[i]), np.maximum(names[j], names[i])], axis=1))
    return distinct_rows(np.concatenate(found))


def join_similar(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text", block_size: int = 8192) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``.

    Documents are linked when the Jaccard similarity of their sets of five-word
    shingles is at least ``percent`` / 100 (80 or more). ``component_id`` is the
    smallest id reachable by links, the document's own included. Texts without
    words, and NULL, are linked with nothing. Rows without an id take part and
    get their component's smallest id. Repeated rows stay; other columns are
    dropped; an empty table gives an empty result. ``block_size`` is about how many
    members of a large group a task compares with as many others.
    """
    if percent < 80:
        raise ValueError("thresholds under 80 percent need other size bands")
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    met = saved(index_all(texts, percent, buckets).groupBy("bucket").applyInPandas(meet, "bucket int, rows binary"), "shared-entries")
    groups = met.where("bucket >= 0")

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, k].copy()) for k in range(3)], ["id", "set", "size"])

    known = met.where("bucket < 0").select("rows").mapInArrow(profiles, "id long, set long, size long")
    pairs = saved(distinct_pairs(with_pivots(groups, buckets)), "pivot-pairs")
    met_sets = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = saved(known.join(met_sets, "set").groupBy("set").agg(F.min("id").alias("id")), "met-sets")
    sets = saved(sets_of(texts, wanted), "shingle-sets")
    checked = saved(similar(pairs, sets, percent), "checked-pairs")
    links = checked.where("linked").select("a", "b")
    parts = saved(components(links), "components")

    # Pairs whose sizes rule a link out aren't in ``checked``, so all pivot pairs are looked up.
    part = lambda name: parts.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
    placed = pairs.join(part("a"), "a", "left").join(part("b"), "b", "left")
    apart = placed.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select(F.col("a").bitwiseXOR(F.shiftleft("b", 1)).alias("pair"))
    members = saved(unsettled(groups, bits(apart, "pair"), block_size).join(sets.select("set", "size", "counts"), "set"), "open-groups")
    for all_pairs in (False, True):
        placed = members.join(parts.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
        met_blocks = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
            "number", "set", "component", "size", "counts", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        dealt_out = met_blocks.groupBy(F.pmod(F.xxhash64("number", "low", "high"), F.lit(buckets)).alias("deal"))
        more = distinct_pairs(dealt_out.applyInPandas(comparing(percent, all_pairs, buckets), "bucket int, rows binary"))
        late = saved(similar(saved(more, "further-pairs"), sets, percent).where("linked").select("a", "b"), "further-links")
        if not late.isEmpty():
            links = links.union(late)
            parts = saved(components(links), "components")

    named = known.join(parts.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = known.join(parts.withColumnRenamed("node", "set"), "set", "left").groupBy(F.coalesce("component", "set").alias("component")).agg(
        F.min(F.when(F.col("id") != NO_ID, F.col("id"))).alias("smallest"))
    own = F.when(F.col("id") != NO_ID, F.col("id"))
    return named.join(smallest, "component").select(own.alias(doc_id), F.col("size").alias("n_shingles"),
                                                    F.when(F.col("size") == 0, own).otherwise(F.col("smallest")).alias("component_id"))


def keep_one(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of documents that are linked, directly or through others.

    The row with the smallest id stays; rows without an id come last. Rows are
    told apart by a key of their own, so of repeated rows one stays, and
    different texts that share an id don't drop each other. Texts without words
    are linked with nothing and all stay.
    """
    keyed = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "keyed-documents")
    number = F.col(doc_id).cast("long")
    order = keyed.select("__row", F.struct(number.isNull(), number, F.xxhash64(text), "__row").alias("order"))
    found = saved(join_similar(keyed, percent, "__row", text).select("__row", "component_id"), "groups")
    first = found.join(order, "__row").groupBy("component_id").agg(F.min("order").alias("order")).select("order.__row")
    copies = saved(found.select("__row").join(first, "__row", "left_anti"), "copies")
    return keyed.join(copies, "__row", "left_anti").drop("__row")
