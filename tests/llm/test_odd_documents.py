"""Every corpus operator on odd rows: NULLs, empty and long texts, repeated rows, clashing columns, no rows."""

from __future__ import annotations

import random

import pytest

from canopy.llm import personal_data, piece_encoding, quality_model, quality_rules, secret_scan, similarity_join, source_mix, token_counts, token_files

# Invented rows; the extra columns have names that operators use for their results.
TEXTS = [None, "", "   ", "one", "a b c d e f", "word " * 30_000, "x" * 50_000, "tie tie", "tie tie", "a　b  😀 end", "call +1 (017) 555-7713 or a@b.com"]
SCHEMA = ("doc_id long, text string, source string, n_tokens int, size string, score string, kept int, spans int, target int, ids int, base int, passes int, "
          "rank int, component_id int, n_words int, id string, draw int, bucket int, pooled int, decoded int, start int, part int")


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i, t, None if i % 3 == 0 else "s", *[i] * 1, *[str(i)] * 2, *[i] * 9, str(i), *[i] * 6) for i, t in enumerate(TEXTS)]
    rows += [rows[4], rows[4], (None, *rows[4][1:]), (None, *rows[0][1:])]
    return spark.createDataFrame(rows, SCHEMA)


def _score(docs):
    return quality_model.score_quality(docs, docs.sparkSession.createDataFrame([(1, 0), (4, 1), (5, 1), (6, None), (None, 1)], "doc_id long, quality int"))


def test_quality_scores_are_right_on_documents_they_were_not_learnt_from(spark):
    # Made-up texts: good ones are sentences of one word list, bad ones mostly of another.
    draw = random.Random(1)
    good, bad = ([f"{p}{i}{''.join(draw.choices('aeioulnrst', k=5))}" for i in range(60)] for p in "gb")
    word = lambda label: draw.choice(good if (draw.random() < 0.8) == label else bad)
    rows = [(i, " ".join(word(i % 2 == 0) for _ in range(60)), int(i % 2 == 0)) for i in range(600)]
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string, quality int"), spark.createDataFrame([(i, q) for i, _, q in rows if i % 4 < 2], "doc_id long, quality int")
    for most in (20_000, 150):
        found = quality_model.score_quality(docs.drop("quality"), labels, train_rows=most).collect()
        held_out = [(r.score >= 0.5) == (r.doc_id % 2 == 0) for r in found if r.doc_id % 4 >= 2]
        assert sum(held_out) >= 0.95 * len(held_out) == 285


def _secrets(docs):
    return secret_scan.find_secrets(docs, secret_scan.train_markov(secret_scan.labelled_strings(docs)))


OPERATORS = {
    "rules": quality_rules.measure_quality,
    "secrets": _secrets,
    "quality": _score,
    "similar": similarity_join.join_similar,
    "personal": lambda docs: personal_data.find_personal_data(docs, personal_data.train_detector(docs)),
    "mix": lambda docs: source_mix.mix_sources(docs, (5, 2, 1)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(odd_documents, name):
    found = OPERATORS[name](odd_documents).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in odd_documents.select("doc_id").collect())
    assert OPERATORS[name](odd_documents.where("false")).count() == 0


def test_token_operators(odd_documents, tokenizers, scratch):
    empty = odd_documents.where("false")
    counts = token_counts.count_tokens(odd_documents, f"{tokenizers}/byte_bpe_50k.json")
    by_id = {r.doc_id: r.n_tokens for r in counts.collect()}
    assert counts.count() == odd_documents.count() and by_id[0] == by_id[1] == 0
    pieces = piece_encoding.encode_pieces(odd_documents, f"{tokenizers}/piece_bpe_32k.model")
    assert {len(r.ids) for r in pieces.where("doc_id < 2").collect()} == {8}  # begin and end
    assert piece_encoding.encode_pieces(empty, f"{tokenizers}/piece_bpe_32k.model").count() == 0
    for docs, folder in ((odd_documents, "some"), (empty, "none")):
        index = token_files.write_tokens(docs, f"{tokenizers}/byte_bpe_50k.json", f"{scratch}/{folder}")
        back = token_files.read_tokens(docs.sparkSession, f"{scratch}/{folder}").collect()
        assert len(back) == docs.count() == index["docs"]
        assert {r.doc_id: r.n_tokens - 1 for r in back if r.doc_id is not None}.items() <= by_id.items()


def test_filters_keep_columns_and_clean_documents(odd_documents):
    assert quality_rules.keep_good(odd_documents).columns == odd_documents.columns
    kept = similarity_join.keep_one(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {7, 8} & {r.doc_id for r in kept.select("doc_id").collect()} == {7}
    cleaned = personal_data.redact(odd_documents, personal_data.train_detector(odd_documents))
    assert cleaned.where("doc_id = 10").first().text == "call [PHONE] or [EMAIL]"
    mixed = source_mix.mix_sources(odd_documents.where("doc_id is not null"), (1,))
    assert source_mix.repeat_mixed(odd_documents, mixed).columns == odd_documents.columns
