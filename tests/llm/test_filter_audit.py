"""Copies found with tries, and counts of filters in every order, against plain Python."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.llm.filter_audit import TextTrie, filter_report, flag_copies, text_ranges


@given(st.lists(st.text("abß漢", max_size=12)))
def test_trie_tells_texts_apart(texts):
    trie = TextTrie()
    for k, text in enumerate(texts):
        end = trie.end_of(text.encode())
        end[2] = (end[2] or []) + [k]
    expected = defaultdict(list)
    for k, text in enumerate(texts):
        expected[text].append(k)
    assert sorted(trie.ends()) == sorted(expected.values())


def copies(rows):
    """Ids whose text a smaller id has too."""
    least = {}
    for id_, text in rows:
        if id_ is not None:
            least[text or ""] = min(id_, least.get(text or "", id_))
    return Counter((id_, id_ is not None and least[text or ""] < id_) for id_, text in rows)


def test_copies_match_plain_python(spark):
    rng = np.random.default_rng(2)
    header = "the same long beginning " * 200
    texts = ["", None, "hot " * 50, *[header + str(k) for k in range(150)], *[str(k) for k in range(150)]]
    rows = [(int(k), texts[2] if rng.random() < 0.3 else texts[rng.integers(len(texts))]) for k in rng.permutation(3000)]
    rows += [(None, "1"), (None, "1"), rows[0], rows[0], rows[1]]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, is_copy string").repartition(5)
    for range_bytes in (1 << 12, 32 << 20):
        found = flag_copies(docs, range_bytes=range_bytes)
        assert found.columns == ["doc_id", "is_copy"]
        assert Counter(map(tuple, found.collect())) == copies(rows)


def test_ranges_hold_about_equally_many_texts(spark):
    texts = ["shared beginning " * 20 + f"{k:04}" for k in range(2000)] + ["copy " * 9] * 1000 + [f"{k:04}" for k in range(1000)]
    starts, frequent = text_ranges(spark.createDataFrame([(t,) for t in texts], "text string"), 40)
    assert len(frequent) == 1
    held = np.bincount(np.searchsorted(np.array(starts, object), np.array([t.encode() for t in texts if t != texts[2000]], object), "right"))
    assert held.max() <= 100 and len(starts) >= 30


def expected_report(docs, labels):
    docs = sorted(docs, key=lambda r: r.doc_id)
    seen, parts = set(), defaultdict(list)
    for r in docs:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen,
        }
        seen.add(text)
        parts[r.source or ""].append(({k for k, v in fails.items() if v}, *labels.get(r.doc_id, (0, 0))))
    out, shapley = {}, Counter()
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                shapley[part, name] += len(gone)
                failing = sum(name in r[0] for r in rows)
                out[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(r[0] == {name} for r in rows), sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)
                ]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_report_matches_applying_the_filters_one_by_one(spark, data_root):
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
        labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
        found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_report(spark, folder).collect()}
        assert found == expected_report(docs, labels)


def test_odd_and_empty_tables(odd_documents):
    assert flag_copies(odd_documents).where("is_copy").count() == 1  # the null text repeats as an empty one
    assert flag_copies(odd_documents.limit(0)).count() == 0
