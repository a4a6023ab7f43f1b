"""Runs of repeated words, against a search at every lag."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm.periodic_runs import collapse_runs, find_runs, run_report
from marquee.llm.words import split_words


def brute_runs(words, min_words=24, min_periods=3):
    found = {}
    for lag in range(1, len(words) // min_periods + 1):
        start = 0
        while start < len(words) - lag:
            end = start
            while end < len(words) - lag and words[end] == words[end + lag]:
                end += 1
            if end + lag - start >= max(min_words, min_periods * lag) and end > start:
                found.setdefault((start, end + lag - start), lag)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def runs_of(texts):
    text, *rest = find_runs(split_words(pa.array(texts, pa.string()), lower=False))
    found = [[] for _ in texts]
    for t, *run in zip(text, *rest):
        found[t].append(tuple(int(x) for x in run))
    return found


def periodic_text(rng, letters):
    parts = []
    for _ in range(rng.integers(1, 5)):
        parts += rng.choice(letters, rng.integers(0, 60)).tolist()
        period = rng.choice(letters, rng.integers(1, 90)).tolist()
        parts += (period * 6)[: int(len(period) * rng.uniform(2.5, 6))]
    return " ".join(parts)


@pytest.mark.parametrize("letters", [["a", "b"], list("abcdefghijklmnopqrstuvwxyz")])
def test_runs_match_a_search_at_every_lag(letters):
    rng = np.random.default_rng(len(letters))
    texts = [periodic_text(rng, letters) for _ in range(60)]
    assert runs_of(texts) == [brute_runs(t.split()) for t in texts]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.text("ab", min_size=1, max_size=40), st.integers(1, 7)), max_size=6))
def test_runs_of_any_repetition(parts):
    words = [w for letters, times in parts for w in letters * times]
    assert runs_of([" ".join(words), None, " ".join(words)]) == [brute_runs(words), [], brute_runs(words)]


def test_runs_end_with_their_text():
    texts = ["x y z " * 7, "x y z " * 9, "Word " * 30, "word Word " * 20]
    assert runs_of(texts) == [[], [(0, 27, 3)], [(0, 30, 1)], [(0, 40, 2)]]


def test_collapsed_text_keeps_one_period(documents):
    texts = ["start " + "one two three " * 10 + "end", "plain text", "", None, " \n\t"]
    rows = collapse_runs(documents(texts, runs=["clash"] * 5)).orderBy("doc_id").collect()
    assert [r.collapsed for r in rows] == ["start one two three end", "plain text", "", "", ""]
    assert [[tuple(x) for x in r.runs] for r in rows] == [[(1, 30, 3)], [], [], [], []]
    assert rows[0].source == "src0" and rows[0].text == texts[0]


def test_report_names_the_run_with_most_periods(documents):
    texts = [("a b c " * 10) + "x y " + ("d e " * 15) + " z " + ("f g " * 15), "no run", None]
    rows = run_report(documents(texts)).orderBy("doc_id").collect()
    assert tuple(rows[0])[1:6] == (3, 32, 30, 2, 15000)
    assert [tuple(r)[1:6] for r in rows[1:]] == [(0, None, None, None, None)] * 2
    assert rows[1].runs_sha256 == rows[2].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_odd_and_empty_tables(odd_documents):
    rows = collapse_runs(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {len(r.runs) for r in rows if r.doc_id == 5} == {1}
    assert run_report(odd_documents.limit(0)).count() == 0
