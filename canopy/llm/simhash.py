"""Near copies by SimHash, found through deletion variants of fingerprint segments.

Fingerprints that differ in at most four of 64 bits are linked. Cut into three
segments, one of which then differs in at most one bit, such fingerprints agree on
that segment once the right bit is left out. So each fingerprint is indexed under every
segment with every single bit left out, 64 entries in all; fingerprints that share
an entry meet and are compared in full.

Equal fingerprints count once. Members of an entry's group are joined to the first one
they reach, so what a group returns grows with its members and not with their pairs. Where a
group outgrows a task's table, its members first meet only part of it; those left outside the group's
largest component are then compared with all others, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.batches import map_texts
from canopy.operators.components import components
from canopy.llm.shingles import LOWER
from canopy.plans.common import saved

WORDS = 4
SEED = 42
MOST_BITS = 4
SEGMENTS = ((0, 21), (21, 21), (42, 22))
"""(first bit, bits); one more segment than half of MOST_BITS leaves at most one differing bit in one of them."""
GROUP = 2048
"""Members of a group that a task compares with each other at once."""
CHUNK = 1 << 16


def fingerprint(text: str) -> int:
    """Each bit is 1 if it is set in over half of the hashes of the text's four-word shingles, repeats included.

    A-Z count as lower case; fewer words are one shingle; no words give 0.
    """
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = (ends - [len(w) + 1 for w in words]), ends - 1
    n = max(1, len(words) - WORDS + 1)
    ones = np.zeros(64, np.int64)
    for a in range(0, n, CHUNK):
        pairs = zip(starts[a : min(n, a + CHUNK)].tolist(), ends[WORDS - 1 :][a : a + CHUNK].tolist() or [len(joined)], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row."""
    return map_texts(docs, [doc_id], text, "fingerprint long", lambda: lambda texts: [pa.array([fingerprint(t) for t in texts], pa.int64())])


def entries(prints: DataFrame) -> DataFrame:
    """(entry, fingerprint): every segment of a fingerprint with each of its bits left out."""
    keys = []
    for first, size in SEGMENTS:
        segment = F.shiftrightunsigned("fingerprint", first)
        keys += [F.shiftleft(segment.bitwiseAND(F.lit((1 << size) - 1 & ~(1 << bit))), 6).bitwiseOR(F.lit(first + bit)) for bit in range(size)]
    return prints.select(F.explode(F.array(*keys)).alias("entry"), "fingerprint")


def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether fingerprints are linked, element by element."""
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MOST_BITS  # of signed numbers it would count the absolute value's bits


def reached(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint of a group, the place of the first one that links lead to."""
    linked, first = near(prints[:, None], prints), np.arange(len(prints))
    while True:
        lower = np.where(linked, first, len(prints)).min(axis=1)
        if (lower == first).all():
            return first
        first = lower


def small_groups(entry: np.ndarray, prints: np.ndarray, most: int) -> list[np.ndarray]:
    """Links within groups of up to ``most`` members, all groups at once: neighbours at distance 1, 2, ... in their group."""
    found, left = [], np.arange(len(entry))
    for step in range(1, most):
        left = left[left + step < len(entry)]
        left = left[entry[left] == entry[left + step]]
        hit = left[near(prints[left], prints[left + step])]
        found.append(np.stack([prints[hit], prints[hit + step]]))
    return found


def link_groups(sorted_entries: DataFrame, group: int) -> DataFrame:
    """(entry, a, b): links a-b found in groups, or members a (b is NULL) of groups with more than ``group`` members."""
    small = 8

    def one_batch(columns: list[np.ndarray | None]) -> pa.RecordBatch:
        entry, a, b = columns
        return pa.RecordBatch.from_arrays([pa.array(entry, pa.int64()), pa.array(a, pa.int64()), pa.nulls(len(a), pa.int64()) if b is None else pa.array(b, pa.int64())], ["entry", "a", "b"])

    def links(entry: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Links of whole groups of up to ``group`` members."""
        starts = np.flatnonzero(np.diff(entry, prepend=entry[0] - 1))
        sizes = np.diff(starts, append=len(entry))
        few = np.repeat(sizes <= small, sizes)
        found = small_groups(entry[few], prints[few], small)
        for at, n in zip(starts[sizes > small].tolist(), sizes[sizes > small].tolist(), strict=True):
            members = prints[at : at + n]
            first = reached(members)
            other = first != np.arange(n)
            found.append(np.stack([members[first[other]], members[other]]))
        both = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
        if both.size:
            yield one_batch([np.zeros(both.shape[1], np.int64), *both])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry = prints = np.zeros(0, np.int64)  # the last group so far, whose end hasn't been seen
        large = None  # its entry, once it has outgrown the table; ``prints`` then stay its first members
        for batch in batches:
            more, values = (batch.column(k).to_numpy() for k in range(2))
            if large is not None:
                rest = int(np.searchsorted(more, large, "right"))
                yield from outgrown(large, prints, values[:rest])
                more, values = more[rest:], values[rest:]
                if not len(more):
                    continue
                entry, prints, large = more[:0], values[:0], None
            entry, prints = np.concatenate([entry, more]), np.concatenate([prints, values])
            if not len(entry):
                continue
            starts = np.flatnonzero(np.diff(entry, prepend=entry[0] - 1))
            sizes = np.diff(starts, append=len(entry))
            for at, n in zip(starts[sizes > group].tolist(), sizes[sizes > group].tolist(), strict=True):
                yield from outgrown(entry[at], prints[at : at + group], prints[at : at + n])
            fits = np.repeat(sizes <= group, sizes)
            last = int(starts[-1])
            fits[last:] = False
            if fits.any():
                yield from links(entry[fits], prints[fits])
            large = entry[last] if sizes[-1] > group else None
            entry, prints = entry[last : last + group], prints[last : last + group]
        if large is None and len(entry):
            yield from links(entry, prints)

    def outgrown(entry: int, first: np.ndarray, members: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Members of a large group, each with a link to one of the group's first members if there is one."""
        for at in range(0, len(members), group):
            part = members[at : at + group]
            linked = near(part[:, None], first)
            linked &= part[:, None] != first[None, :]
            some = linked.any(axis=1)
            yield one_batch([np.full(len(part), entry), part, None])
            yield one_batch([np.full(some.sum(), 0), first[linked[some].argmax(axis=1)], part[some]])

    return sorted_entries.mapInArrow(run, "entry long, a long, b long")


def rest_of_large_groups(members: DataFrame, parts: DataFrame, group: int) -> DataFrame:
    """Links (a, b) between different components within large groups.

    Two members in different components aren't both in the group's largest one. So only members outside it
    are compared with all members, each block of ``group`` such members with each block of the group in a task.
    """
    placed = members.join(parts.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    sizes = placed.groupBy("entry", "component").agg(F.count("*").alias("n")).groupBy("entry").agg(F.sum("n").alias("members"), F.max(F.struct("n", "component")).alias("top"))
    open_groups = sizes.where(F.col("top.n") < F.col("members")).select(
        "entry", F.col("top.component").alias("top"), F.ceil(F.col("members") / group).alias("blocks"), F.ceil((F.col("members") - F.col("top.n")) / group).alias("rests"))
    dealt = placed.join(open_groups, "entry")
    block = lambda count: F.pmod(F.xxhash64("print"), F.col(count))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    rest = dealt.where("component != top").select("entry", "print", "component", block("rests").alias("rest"), each("blocks").alias("block"), F.lit(True).alias("outside"))
    all_members = dealt.select("entry", "print", "component", each("rests").alias("rest"), block("blocks").alias("block"), F.lit(False).alias("outside"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        one, other = rows[rows.outside], rows[~rows.outside]
        found = [np.zeros((2, 0), np.int64)]
        for at in range(0, len(one), group):
            part = one.iloc[at : at + group]
            i, j = np.nonzero(near(part["print"].to_numpy()[:, None], other["print"].to_numpy()) & (part.component.to_numpy()[:, None] != other.component.to_numpy()))
            pairs = pd.DataFrame({"a": part["print"].to_numpy()[i], "b": other["print"].to_numpy()[j], "one": part.component.to_numpy()[i], "other": other.component.to_numpy()[j]})
            found.append(pairs.drop_duplicates(["one", "other"])[["a", "b"]].to_numpy().T)
        return pd.DataFrame(np.concatenate(found, axis=1).T, columns=["a", "b"])

    return rest.union(all_members).groupBy("entry", "rest", "block").applyInPandas(compare, "a long, b long")


def link_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", group: int = GROUP) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most four bits are linked; ``component_id``
    is the smallest id reachable by links, the document's own included. Texts without words,
    and NULL, have fingerprint zero and are linked like any other. Repeated rows stay. Rows without an
    id take part and get their component's smallest id. Other columns are ignored; an empty table gives no rows.
    """
    marked = saved(fingerprints(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")), "id", "text"), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    met = saved(link_groups(entries(prints).repartition("entry").sortWithinPartitions("entry", "fingerprint"), group), "near-fingerprints")
    links = met.where("b is not null").select("a", "b").distinct()
    parts = components(links)
    members = met.where("b is null").select("entry", F.col("a").alias("print"))
    if not members.isEmpty():
        late = saved(rest_of_large_groups(members, saved(parts, "components"), group), "late-links")
        if not late.isEmpty():
            parts = components(links.union(late))
    placed = prints.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
