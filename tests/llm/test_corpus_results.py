"""Corpus operators against libraries, brute force and exact round trips, on invented texts."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from canopy.llm import permutation_index, personal_data, piece_encoding, quality_rules, secret_scan, similarity_join, source_mix, token_counts, token_files
from canopy.operators.components import components

BITS = ["a", "s", "the", "re", "'", "'s", " ", "  ", "\n", "\t", "1", "é", "!", "<|endoftext|>", "中", "😀", "　", "'r", " of", "<s>", "▁"]


def _texts(n: int, parts: list[str], longest: int = 14, seed: int = 1) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, longest))) for _ in range(n)]


def test_token_counts_and_packed_ids_equal_the_library(tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    texts, library = [*_texts(3000, BITS), *_texts(20, BITS, 3000)], Tokenizer.from_file(path)
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert token_counts.token_counts(path, texts).tolist() == [len(w) for w in want]
    known = token_files.WordIds(path, np.dtype("<u2"))
    assert [np.frombuffer(token_files.packed_ids(known, t), "<u2").tolist() for t in texts] == want


def test_piece_ids_equal_the_library_and_spans_cover_the_text(tokenizers):
    own = piece_encoding.encoder(f"{tokenizers}/piece_bpe_32k.model")
    for text in _texts(3000, BITS):
        ids, starts, ends = own.encode(text)
        assert ids.tolist() == own.library.encode(text)
        if text:
            assert starts[0] == 0 and ends[-1] == len(text.encode()) and (starts[1:] == ends[:-1]).all()


def test_normalisation_follows_the_compiled_map():
    sentencepiece = pytest.importorskip("sentencepiece")
    from sentencepiece import sentencepiece_model_pb2

    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    own = piece_encoding.OffsetEncoder.__new__(piece_encoding.OffsetEncoder)
    own.rules = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    own.map = piece_encoding.CharacterMap(own.rules.precompiled_charsmap)
    for text in ("  ﬁne ①  x　y ", "Ａｂｃ é", "㍿ kg"):
        made, origin = own.normalise(text)
        assert made == library.normalize(text) and len(origin) == len(made.encode()) + 1


def _shingles(text: str) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_size", [8192, 2])
def test_similar_documents_equal_brute_force(spark, block_size):
    draw, texts = random.Random(4), []
    for _ in range(60):
        base = [f"w{draw.randrange(300)}" for _ in range(int(np.exp(draw.uniform(1, 5.5))))]
        for _ in range(draw.randint(1, 8)):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(copy) // 28))):
                copy[draw.randrange(len(copy))] = f"w{draw.randrange(300)}"
            base = copy if draw.random() < 0.3 else base
            texts.append(" ".join(copy))
    sets, smallest = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) and smallest[i] != smallest[j]:
                low, high = sorted((smallest[i], smallest[j]))
                smallest = [low if s == high else s for s in smallest]
    found = similarity_join.join_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), block_size=block_size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), smallest[i]) for i, s in enumerate(sets)}


def test_one_row_of_each_group_stays_for_repeated_and_missing_ids(spark):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(12)) for w in "abcd")
    rows = [(5, one), (5, one), (None, one), (None, two), (None, two), (9, three), (7, three), (9, four), (3, ""), (3, "")]
    kept = similarity_join.keep_one(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter(map(tuple, kept)) == Counter([(5, one), (None, two), (7, three), (9, four), (3, ""), (3, "")])


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_nearest_vectors_recall_ties_and_unusable_rows(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(40)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = permutation_index.search(table, table.where("vec_id % 20 = 0"), k=10).collect()
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 0), key=lambda r: r.rank)] == list(range(1000, 1010))
    ids, data = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    hits = []
    for query in {r.query_id for r in found}:
        scores = np.where(ids == query, -np.inf, (data * data[ids == query][0]).sum(axis=1))
        hits.append(len({r.vec_id for r in found if r.query_id == query} & set(ids[np.lexsort((ids, -scores))[:10]].tolist())) / 10)
    assert np.mean(hits) >= 0.9
    one, others = table.where("vec_id = 0"), table.where("vec_id between 1 and 599")
    often = one.union(one.withColumn("vec_id", F.lit(5000))).union(others)
    for _ in range(5):  # the same row 32 times
        one = one.union(one)
    assert [r.vec_id for r in permutation_index.search(often.union(one), one, k=10).orderBy("rank").collect()] == [r.vec_id for r in permutation_index.search(often, one, k=10).orderBy("rank").collect()]
    assert permutation_index.search(table.where("vec_id > 1999"), table, k=3).where("vec_id != 2004").count() == 0


@pytest.mark.parametrize("rows", [2000, 50_000])
def test_footrule_ranking_works_at_every_size_and_loses_few_neighbours(spark, rows):
    data = np.random.default_rng(3).normal(size=(rows, 64))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(rows), "embedding": list(data)}))
    asked = table.where(f"vec_id % {rows // 100} = 0")
    scores = data[:: rows // 100] @ data.T
    scores[np.arange(len(scores)), np.arange(0, rows, rows // 100)] = -np.inf
    best = {i * (rows // 100): set(row[:20].tolist()) for i, row in enumerate(np.argsort(-scores, axis=1))}

    def recall(**options) -> float:
        return np.mean([r.vec_id in best[r.query_id] for r in permutation_index.search(table, asked, k=20, **options).collect()])

    assert recall() >= 0.98
    assert rows > 2000 or recall(reranked=1.5) < 0.98  # ranking is at work in short lists too


def test_ties_of_many_different_vectors_go_to_the_smallest_ids():
    vectors = [[1.0, *map(float, f"{i:09b}")] for i in range(500)]
    ids = np.random.default_rng(5).permutation(500)
    listed = pd.DataFrame({"id": ids, "v": [np.array(v) for v in vectors]})
    query = pd.DataFrame({"id": [1000], "v": [np.array([1.0] + [0.0] * 9)]})
    pivots = permutation_index.level(np.array(vectors[::50]), 4.0)
    assert permutation_index.nearest(query, listed, pivots, 4.0, 20, 1.0).vec_id.tolist() == list(range(20))
    again = pd.concat([listed, listed.assign(v=[2 * v for v in listed.v])])  # two vectors for every id
    found = permutation_index.nearest(query, again, pivots, 8.0, 20, 1.0)
    assert found.vec_id.tolist() == list(range(20)) and set(found.score) == {2.0}


def test_quality_measures_equal_brute_force(spark):
    texts = _texts(400, ["a b c d e ", "x ", "\n", "the|the ", "#", "é", "a b c d e f\n", "\t"], 20)
    for row in quality_rules.measure_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_secret_spans_equal_brute_force_and_random_strings_are_found(spark):
    # Invented strings in the form of credentials.
    parts = ["password", "SECRET", '"', " ", ":", "=", "token", "api_key", "0123456789abcdef", "AKIA", "ABCDEF1234567890", "é", "😀", "\n", "zz/+", "x"]
    texts = [*_texts(500, parts, 25), "see kJ8sLq2ZxW9vB3nM5tY7uR1e here", "donaudampfschifffahrtsgesellschaft-und-so-weiter2"]
    words = spark.createDataFrame(list(enumerate(_texts(300, ["ing", "the", "er", "and", "tion", "land", "schaft", "gesell", "fahrt", "weiter", "und", " ", "_", "-"], 80))), "doc_id long, text string")
    model = secret_scan.train_markov(secret_scan.labelled_strings(words))
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = {r.doc_id: r for r in secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    for i, text in enumerate(texts):
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [(s.start, s.rank, s.end) for s in found[i].base] == sorted(want)
    assert [s.value for s in found[500].random] == ["kJ8sLq2ZxW9vB3nM5tY7uR1e"] and not found[501].random


def test_short_random_strings_are_judged_and_ordinary_ones_left(spark):
    # Made-up words and made-up random strings, some of them short or without a digit.
    draw = random.Random(8)
    syllables = ["ing", "ther", "and", "tion", "land", "mar", "ket", "ver", "sal", "con", "form", "per"]
    word = lambda n: "".join(draw.choice(syllables) for _ in range(n))
    docs = [(i, " ".join(word(draw.randint(2, 5)) for _ in range(40))) for i in range(200)]
    model = secret_scan.train_markov(secret_scan.labelled_strings(spark.createDataFrame(docs, "doc_id long, text string")))
    hidden = ["xq7Kz0vJ2wPb", "qzxvkjwqpzxhgqkv", "Zx9Qk2Vw7Jp4Hg8Xq1"]
    texts = [f"see {h} here" for h in hidden] + [f"see {word(5)} {word(6).upper()} here" for _ in range(200)]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).where("size(random) > 0").collect()
    assert {r.doc_id: r.random[0].value for r in found} == dict(enumerate(hidden))


def test_long_texts_full_of_secrets(spark):
    # Made-up credentials, each followed by a random string that touches no other span.
    one, model = "password=abcdefgh12345 kJ8sLq2ZxW9vB3nM5tY7 ", secret_scan.MarkovModel([1.0] * secret_scan.SYMBOLS**2, [0.5] * len(secret_scan.LENGTHS))
    row = secret_scan.find_secrets(spark.createDataFrame([(1, one * 50_000)], "doc_id long, text string"), model).first()
    assert [s.start for s in row.base] == list(range(0, 50_000 * len(one), len(one)))
    assert [s.start for s in row.random] == list(range(23, 50_000 * len(one), len(one)))


def test_personal_data_takes_linear_time_in_long_texts():
    detector = personal_data.Detector(type("Trees", (), {"probability": staticmethod(lambda x: np.ones(len(x)))})(), 0.5)
    texts = ["12.3.4.5 and 017 555-7713 so " * n for n in (2_000, 20_000)]  # made-up numbers
    took = []
    for text in texts:
        began = time.process_time()
        known = personal_data.known_formats(text)
        assert len(detector.more(text, known)) == len(known) == text.count("so")
        took.append(time.process_time() - began)
    assert took[1] < 25 * took[0]


def test_personal_data_equals_plain_patterns():
    parts = ["a", "b.c", "@", "x-y", ".", "com", "%", " ", "-", "+", "1", "22", "255", "300", "4111111111111111", "555", "(", "é", "0007"]
    for text in _texts(5000, parts, 25):
        digits = lambda s: re.sub("[^0-9]", "", s)
        want = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        want += [(*m.span(), "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
        want += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
        assert personal_data.known_formats(text) == sorted(want, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


@pytest.mark.parametrize("confirmed", [0, 30])
def test_frequent_numbers_in_looser_formats_are_redacted(spark, confirmed):
    # Numbers made up for the test: most documents hold a phone number without a plus sign.
    texts = [f"ask 0{17 + i % 60} 555-{1000 + 7 * i} for it" for i in range(300)] + [f"ask +1 (0{17 + i}) 555-{2000 + i} for it" for i in range(confirmed)]
    texts += ["pay DE89 3704 0044 0532 0130 00 now", "pay DE89370400440532013000 now", "call 017/5557713", "+1 (017) 555-7713 4918187128635270"]
    kept = ["on 2024-01-15 10:30", "on 15.01.2024 14:30", "build 10.0.19041.1234", "for $1,234,567,890", "pay DE88370400440532013000 now", "a 4918187128635270 b"]
    docs = spark.createDataFrame(list(enumerate(texts + kept)), "doc_id long, text string")
    cleaned = [r.text for r in personal_data.redact(docs, personal_data.train_detector(docs)).orderBy("doc_id").collect()]
    assert set(cleaned[:300]) == {"ask [OTHER] for it"}
    assert cleaned[300 + confirmed : -len(kept)] == ["pay [OTHER] now", "pay [OTHER] now", "call [OTHER]", "[OTHER] 4918187128635270"]
    assert cleaned[-len(kept) :] == kept


def test_knapsack_comes_as_close_to_a_budget_as_brute_force():
    draw = random.Random(9)
    for _ in range(1500):
        counts = {draw.randint(1, 60): draw.randint(1, 3) for _ in range(draw.randint(1, 5))}
        budget, sums = draw.randint(0, 3 * sum(s * n for s, n in counts.items())), {0}
        for size, n in counts.items():
            sums = {x + size * k for x in sums for k in range(3 * n + 1)}
        taken = source_mix.fit(dict(counts), budget)
        assert all(0 <= n <= 3 * counts[size] for size, n in taken.items())
        assert abs(budget - sum(s * n for s, n in taken.items())) == min(abs(budget - x) for x in sums)


def test_mix_meets_its_targets_and_repeats_itself(spark):
    draw = random.Random(6)
    rows = [(i, "w " * draw.randint(0, 60), draw.choice("abcd")) for i in range(900)] + [(900 + i, "same size", "e") for i in range(600)] + [(2000, "few", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    one, two = (sorted(map(str, source_mix.mix_sources(d, (5, 2, 1)).collect())) for d in (docs, docs.repartition(7)))
    assert one == two
    for r in source_mix.mix_sources(docs, (5, 2, 1)).groupBy("source", "source_size", "target").agg({"passes": "max"}).collect():
        assert r.target <= 3 * r.source_size and r["max(passes)"] <= 3
    taken = source_mix.mix_sources(docs, (5, 2, 1)).selectExpr("source", "target", "size * passes taken").groupBy("source", "target").sum("taken").collect()
    sizes = {}
    for _, text, source in rows:
        sizes.setdefault(source, []).append(len(text.split()))
    for r in taken:  # as close as any choice of documents gets
        sums = 1
        for size in sizes[r.source] * 3:
            sums |= sums << size
        goal = round(r.target)
        assert abs(r["sum(taken)"] - goal) == min(abs(goal - x) for x in range(max(0, goal - 99), goal + 99) if sums >> x & 1)
    assert source_mix.targets({"a": 10, "b": 100, None: 10}, (5, 2, 1)) == {"a": 30.0, "b": 60.0, None: 30.0}
