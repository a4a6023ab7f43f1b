"""Measures of texts against plain Python, and rules weighed by their votes."""

import re

import numpy as np

from marquee.llm.quality_rules import RULES, estimate, judge, probability, rule_report, with_measures

WORD = r"[^\x20\x09-\x0D]+"


def measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    twice = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return {
        "n_words": len(words), "word_chars": len("".join(words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(twice), "n_lines": len(lines),
        "n_upper": len(re.findall("[A-Z]", text)), "n_distinct": len(set(words)),
    }


def test_measures_match_plain_python(spark, documents, small):
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(list("abc"), n)) for n in range(0, 40)]
    texts += [None, "", " \n\t\r", "a b", "A|b <c> é\x0bß 漢字\x0c#", "one two\none two\n\n one two\r\n", "x " * 500, "    no-break space"]
    texts += [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect() if len(r.text or "") < 4000]
    rows = with_measures(documents(texts, n_words=["clash"] * len(texts))).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        expected = measures(text)
        assert {k: row[k] for k in expected} == expected, text


def test_rules_are_weighed_without_labels():
    """Votes drawn at random: rules 0 to 2 tell good from bad, rule 3 votes at random."""
    rng = np.random.default_rng(8)
    good = rng.random(20_000) < 0.85
    rates = [(0.9, 0.02), (0.8, 0.05), (0.7, 0.02), (0.3, 0.3)]
    drops = np.stack([rng.random(len(good)) < np.where(good, g, b) for b, g in rates], 1)
    votes = np.where(rng.random(drops.shape) < 0.1, 0, np.where(drops, -1, 1))
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    found = estimate([(tuple(p), int(n)) for p, n in zip(patterns.tolist(), counts)], 4)
    assert abs(found.good - 0.85) < 0.02
    assert np.allclose(found.drops_bad[:3], [0.9, 0.8, 0.7], atol=0.05) and np.allclose(found.drops_good, [0.02, 0.05, 0.02, 0.3], atol=0.02)
    weights = found.weights()
    right = sum(n for p, n in zip(patterns.tolist(), counts) if (probability(weights, p) >= 0.5) == (np.mean(good[(votes == p).all(1)]) >= 0.5))
    assert right > 0.99 * len(good)


def test_verdicts_agree_with_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = rule_report(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed").collect()
    assert np.mean([r.kept for r in rows if r.quality == 1]) > 0.97
    assert np.mean([not r.kept for r in rows if r.quality == 0]) > 0.9


def test_odd_and_empty_tables(odd_documents):
    for docs in (odd_documents, odd_documents.limit(0)):
        rows = judge(with_measures(docs)).collect()
        assert len(rows) == docs.count()
        assert all(0 <= r.quality_probability <= 1 for r in rows)
    assert len(RULES) < 12
