"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from canopy.llm import lexical_search


def _terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs: list[tuple], queries: dict, k: int) -> dict:
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    out = {}
    for query, text in queries.items():
        scored = []
        for i, c in counts:
            length = 50 + 50 * c.total() * n_docs // max(1, n_terms)
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in set(_terms(text)) if t in c)
            scored += [(-score, i is not None, i or 0, i)] if score > 0 else []
        if scored:
            out[query] = [(i, -s) for s, _, _, i in sorted(scored, key=lambda r: r[:3])[:k]]
    return out


def _found(docs, queries, k: int) -> dict:
    out: dict = {}
    for r in lexical_search.search(docs, queries, k).orderBy("item_id", "rank").collect():
        out.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(out[r.item_id])
    return out


@pytest.mark.parametrize(("slice_bytes", "block_terms"), [(8_000_000, 200_000), (2_000, 30)])
def test_results_equal_scoring_every_document(spark, monkeypatch, slice_bytes, block_terms):
    monkeypatch.setattr(lexical_search, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "FIRST_SLICES", 2)
    draw = random.Random(7)
    word = lambda: draw.choice(["The", "é", "x2"]) if draw.random() < 0.4 else f"w{int(draw.paretovariate(0.5)) % 400}"
    docs = [(i, " ".join(word() for _ in range(int(draw.paretovariate(0.7)) % 300))) for i in range(900)]
    docs += [(1000 + i, "tie, w1-w2; TIE") for i in range(30)] + [(None, "tie w1"), (None, None), (2000, ""), (2001, "?!"), (5, "w1 repeated id")]
    queries = {i: " ".join(word() for _ in range(draw.randint(1, 25))) for i in range(30)} | {50: "tie W1", 51: "", 52: None, 53: "unheard", None: "w2 w3"}
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(6)
    asked = spark.createDataFrame([*((i, t, 1) for i, t in queries.items()), (50, "w1", 1)], "item_id long, text string, rank int")
    assert _found(table, asked, 10) == _ranked(docs, queries, 10)
    assert not _found(table.where("false"), asked, 10) and not _found(table, asked.where("false"), 10)


def test_pairs_that_never_meet_are_bounded_by_their_larger_maximum():
    for joint, want in ((0, [60, 70, 170]), (90, [60, 90, 190]), (130, [60, 130, 230])):
        order, bounds = lexical_search.combined_bounds([0, 1, 2], {0: (1, 0), 1: (0, 0)}, np.arange(3), [60, 70, 100], np.array([joint]))
        assert [term for _, term, _ in order] == [0, 1, 2] and bounds == want
