"""Classifiers and the language model: held-out accuracy, odd rows and small worked cases."""

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import language_model
from marquee.llm.language_id import document_languages, identify_languages, labelled_samples, phrase_counts, parsing_table, symbols
from marquee.llm.language_model import document_scores, score_texts
from marquee.llm.quality import document_quality, first_by_hash, quality_scores


def test_quality_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good = [r for r in rows if r.quality == 1]
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)
    assert sum(r.predicted for r in good) >= 0.99 * len(good)


def test_quality_of_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(0, 0), (3, 1), (4, None)], "doc_id long, quality int")
    for table in (labels, labels.limit(0)):
        scores = [r.score for r in quality_scores(odd_documents, table).collect()]
        assert len(scores) == odd_documents.count() and all(0 <= s <= 1 for s in scores)
    assert quality_scores(odd_documents.limit(0), labels).count() == 0


def test_quality_that_shows_in_long_words_only(spark, documents):
    """Made-up texts of lower-case words that differ in nothing but which words they are."""
    rng = random.Random(6)
    words = [["research", "theorem", "historical", "experiment", "library"], ["casino", "jackpot", "worthless", "discount", "lottery"]]
    texts = [" ".join(rng.choice(words[k % 2] + ["which", "their", "about", "other"]) for _ in range(60)) for k in range(600)]
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(400)], "doc_id long, quality int")
    rows = quality_scores(documents(texts), labels).where("doc_id >= 400").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in rows) >= 0.98 * len(rows)


def brute_phrases(text, known):
    phrases, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in known:
            end += 1
        if end == len(text) and text[at:end] in known:
            return phrases
        phrases, at = phrases + 1, max(end, at + 1)
    return phrases


def test_chosen_labels_are_those_of_the_smallest_hashes(spark):
    rows = spark.range(20_000).selectExpr("id % 15000 AS id", "id % 2 AS label")
    ordered = rows.orderBy(F.xxhash64("id"), "id", "label").collect()
    for most in (1, 700, 19_999, 30_000):
        chosen = first_by_hash(rows, most)
        assert chosen.collect() == ordered[:most]
    sorted_rows = first_by_hash(rows, 700)._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in sorted_rows  # other rows are left out before sorting


def test_phrases_match_brute_force():
    rng = random.Random(2)
    known = "".join(rng.choice("abc") for _ in range(300))
    texts = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 200))) for _ in range(20)]
    codes, lengths = symbols(texts)
    got = phrase_counts(codes, lengths, [parsing_table(symbols([known])[0])])[:, 0]
    assert got.tolist() == [brute_phrases(t, known) for t in texts]


def test_languages_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    rows = document_languages(spark, folder).where("held_out").join(docs, "doc_id").where("lang is not null and length(text) > 50").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.98 * len(rows)


def test_languages_are_learned_from_all_parts_of_texts(spark):
    """One made-up text of numbered passages, repeated, and a short one in another language."""
    text = "".join(f"{k:06d} abc" for k in range(5000))
    table = spark.createDataFrame([("xx", text)] * 3 + [("yy", "a b"), ("yy", None), (None, "c")], "lang string, text string")
    found = labelled_samples(table, 50, 10)
    places = [int(line[:6]) for line in found["xx"].splitlines()]
    assert found["yy"] == "a b\n" and len(set(places)) == len(places) == 50
    assert min(places) < 1000 and max(places) >= 4000


def test_languages_of_odd_rows(odd_documents, documents):
    learned = documents(["the cat sat on the mat with a hat"] * 3)
    found = {r.doc_id: r.lang_pred for r in identify_languages(odd_documents, learned).collect()}
    assert found == {0: "und", 1: "und", 2: "und", 3: "en", 4: "en", 5: "en", None: "en"}
    assert {r.lang_pred for r in identify_languages(odd_documents, learned.limit(0)).collect()} == {"und"}


def test_base_scores_match_counts(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = {r.doc_id: [w for w in __import__("re").split("[\x20\x09-\x0d]+", (r.text or "").translate(lower)) if w] + [" "] for r in rows}
    got = {r.doc_id: r for r in document_scores(spark, small).collect()}
    counts = {}
    for doc, own in words.items():
        for w in own if not got[doc].held_out else ():
            counts[w] = counts.get(w, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    for doc, own in words.items():
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        r = got[doc]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_each_subword_is_scored_once_with_its_context():
    """Windows give what one pass over the whole stream gives."""
    rng, n = np.random.default_rng(1), language_model.CLASSES
    value = rng.random((n, n)).astype(np.float32)
    match = rng.random((n, n)).astype(np.float32)
    match[:, language_model.PAD] = 0
    model = language_model.Attention(
        np.arange(n), np.arange(n) % 2 == 0, np.ones(n), np.ones(n, np.float32), match,
        rng.random(language_model.CONTEXT).astype(np.float32), value / value.sum(1, keepdims=True),
    )
    pad = [-1] * (language_model.CONTEXT - 1) + [-2]
    ids = np.array(pad + rng.integers(3, n, 20_000).tolist())
    logs, _ = model.log_probability(ids)
    whole, _ = model.explained(model.class_stream(ids))
    assert np.allclose(logs[language_model.CONTEXT :], np.log10(whole), atol=1e-5)
    everything = [model.explained(np.append(model.class_stream(ids[:60]), k))[0][-1] for k in range(n)]
    assert math.isclose(sum(everything), 1, rel_tol=1e-4)


def test_scores_of_odd_rows(odd_documents):
    rows = score_texts(odd_documents, odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r.n_tokens for r in rows if r.doc_id in (0, 1, 2)} == {1}
    assert len(score_texts(odd_documents, odd_documents.limit(0)).collect()) == len(rows)


def test_every_subword_of_every_text_is_trained_on():
    rng, size = np.random.default_rng(4), language_model.CONTEXT
    lengths = [0, 1, 5, 300, language_model.STRETCH - 1, 3 * language_model.STRETCH + 7]
    texts = [np.concatenate([[-1] * (size - 1), [-2], rng.integers(0, 99, n), [99]]) for n in lengths]
    ids = np.concatenate(texts).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    stretches = language_model._stretches(language_model.Stream(ids, begins, None, None, None)).to_pylist()
    assert [i for s in stretches for i in s[size:]] == [i for t in texts for i in t[size:]]


def test_rounds_of_training_read_every_stretch(spark):
    rows = spark.range(0, language_model.DRAWS, 1_000_003).select(F.col("id").cast("int").alias("bucket"), F.array(F.col("id").cast("int")).alias("ids"))
    every = {r.bucket for r in rows.collect()}
    for turns, counts in ((9, (10**7, 20_000, 5)), (1, (10**7,))):
        parted = language_model.in_parts(rows, turns)
        for count in counts:
            parts = [{r.ids[0] for r in language_model.part_of_round(parted, turn, turns, count).collect()} for turn in range(turns)]
            assert set().union(*parts) == every
            assert count < 10**7 or sum(map(len, parts)) == len(every)  # of many, each is read once
    assert language_model.in_parts(rows.limit(0), 9).count() == 0


def test_words_are_encoded_in_one_call(monkeypatch):
    ranks = language_model.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    subwords = language_model.Subwords(ranks)
    # made-up words, some with white space other than ASCII in them
    odd = ["a\u00a0", "\u00a0b", "\u2003\u2003", "\u00a0\u00a0c", "it's", "'", "x1!?", "\u65e5\u672c", "\u0085", "\u3000"]
    plain = [f"word{i}" for i in range(500)]
    alone = lambda word: subwords.encoding.encode_ordinary(" " + word)
    for words in (plain, plain + odd, odd[::-1], ["\u00a0" * 5, "\u00a0" * 7], []):
        ids, begins, lengths = subwords.encode(np.array(words, object))
        assert [ids[b : b + n].tolist() for b, n in zip(begins, lengths)] == [alone(w) for w in words]
    monkeypatch.setattr(type(subwords.encoding), "encode_ordinary", lambda *_: pytest.fail("a call for a single word"))
    assert len(subwords.encode(np.array(plain, object))[1]) == 500
