"""SimHash groups against brute force over all pairs of fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from canopy.llm import simhash


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def _components(prints: list[int]) -> list[int]:
    near = np.bitwise_count(np.array(prints, np.uint64)[:, None] ^ np.array(prints, np.uint64)) <= 4
    first = np.arange(len(prints))
    while (lower := np.where(near, first, len(prints)).min(axis=1)).tolist() != first.tolist():
        first = lower
    return first.tolist()


def test_fingerprints_of_whole_texts(monkeypatch):
    draw = random.Random(1)
    texts = ["", " ", "a", "a b", "É Ab c d", *(" ".join(draw.choice(["A", "b\n", "É", "😀x"]) for _ in range(draw.randint(0, 30))) for _ in range(300))]
    for chunk in (1 << 16, 3):
        monkeypatch.setattr(simhash, "CHUNK", chunk)
        assert [simhash.fingerprint(t) % (1 << 64) for t in texts] == list(map(_fingerprint, texts))


def test_documents_equal_brute_force(spark):
    draw, texts = random.Random(2), [None, "", " ", "one", "one", "Same text twice over", "same TEXT twice over"]
    for _ in range(40):
        base = [f"w{draw.randrange(500)}" for _ in range(draw.randint(20, 400))]
        for _ in range(draw.randint(1, 6)):
            texts.append(" ".join(base))
            base = [f"w{draw.randrange(500)}" if draw.random() < 0.01 else w for w in base]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.link_near_copies(docs).collect()}
    prints = list(map(_fingerprint, texts))
    assert found == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, _components(prints), strict=True))}
    assert len(set(_components(prints))) < len(set(prints))
    without = simhash.link_near_copies(spark.createDataFrame([(None, "one"), (7, "one"), (7, "one"), (None, "two")], "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.component_id or 0) for r in without) == [("7", 7), ("7", 7), ("None", 0), ("None", 7)]
    assert simhash.link_near_copies(docs.where("false")).count() == 0


@pytest.mark.parametrize("group", [2048, 40])
def test_large_groups_lose_no_link(spark, monkeypatch, group):
    draw, prints = np.random.default_rng(3), set()
    for _ in range(12):  # chains and clouds of close fingerprints
        base = int(draw.integers(0, 1 << 63))
        for _ in range(int(draw.integers(1, 160))):
            near = base
            for bit in draw.integers(0, 64, int(draw.integers(0, 7))):
                near ^= 1 << int(bit)
            base = near if draw.random() < 0.3 else base
            prints.add(near)
    prints = sorted(prints)
    rows = [(i, str(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)]
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, *_: docs.selectExpr("id", "cast(text as long) fingerprint"))
    found = simhash.link_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), group=group).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(_components(prints)))
