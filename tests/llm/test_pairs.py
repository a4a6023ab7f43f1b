"""Near-duplicates, benchmark items and shared lines, against brute force."""

import hashlib
import itertools
import random

import pytest

from marquee.llm import near_duplicates
from marquee.llm.decontamination import find_benchmark_items
from marquee.llm.line_dedup import drop_shared_lines, line_dedup_digest
from marquee.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def similar(a, b):
    return len(a & b) >= 0.8 * len(a | b)


def brute_groups(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if similar(sets[a], sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def near_copies(count, edits, seed=1):
    """Made-up texts: originals and copies with some words changed."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = []
    for _ in range(count):
        words = [word() for _ in range(rng.randint(4, 120))]
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts


def test_groups_match_brute_force(documents):
    texts = near_copies(40, 4) + [None, "", "  "]
    found = {r.doc_id: r.group_id for r in near_duplicate_groups(documents(texts)).collect()}
    assert [found[k] for k in range(len(texts))] == brute_groups(texts)


@pytest.mark.parametrize("weighting", ["presence", "count"])
def test_many_texts_just_under_the_threshold(documents, monkeypatch, weighting):
    """One made-up text with many edited copies, most of them too different to link, dealt over several cells."""
    monkeypatch.setattr(near_duplicates, "CELL", 8000)
    rng = random.Random(7)
    words, texts = [f"w{k}" for k in range(150)], []
    for _ in range(120):
        copy = list(words)
        for at in rng.sample(range(150), rng.randint(1, 7)):
            copy[at] = f"x{rng.random()}"
        texts.append(" ".join(copy))
    groups = brute_groups(texts)
    found = {r.doc_id: r.group_id for r in near_duplicate_groups(documents(texts), weighting=weighting).collect()}
    assert 10 < len(set(groups)) < 110
    assert [found[k] for k in range(len(texts))] == groups


def test_weights_tell_repetition_apart(documents):
    texts = ["a b c d e " * 40, "a b c d e " * 4, "a b c d e " * 40]
    groups = lambda **o: [r.group_id for r in near_duplicate_groups(documents(texts), **o).orderBy("doc_id").collect()]
    assert groups() == [0, 0, 0]
    assert groups(weighting="count") == [0, 1, 0]


def test_groups_of_odd_rows(spark, odd_documents):
    found = sorted(((r.doc_id, r.group_id) for r in near_duplicate_groups(odd_documents).collect()), key=str)
    assert len(found) == odd_documents.count()
    assert (None, None) in found and (2, 0) in found and found.count((4, 4)) == 3
    assert near_duplicate_groups(odd_documents.limit(0)).count() == 0


def test_items_match_exact_containment(spark, documents):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [" ".join(word() for _ in range(rng.randint(5, 50))) for _ in range(30)]
    texts = []
    for k in range(60):
        filler = [word() for _ in range(rng.choice([10, 400, 3000]))]
        words = items[k % 30].split()
        if k % 3 == 1:
            words = words[: int(len(words) * rng.choice([0.5, 0.85]))]
        at = rng.randrange(len(filler))
        texts.append(" ".join(filler[:at] + words * (k % 4 > 0) + filler[at:]))
    texts.append(" ".join(items))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(documents(texts), table).collect()}
    held = lambda t, i: len(shingles(t) & shingles(i)) / len(shingles(i)) >= 0.8
    assert found == {(d, k) for d, t in enumerate(texts) for k, i in enumerate(items) if held(t, i)}


def test_short_items_inside_long_documents(spark, documents):
    filler = " ".join(f"w{k}" for k in range(500))
    items = spark.createDataFrame([(0, "four words in Row"), (1, "one two three"), (2, "w7 w8"), (3, " ".join(f"w{k}" for k in range(90, 99)))], "item_id long, text string")
    texts = [f"{filler} Four words in row {filler}", "four words row in", "one two three", f"{filler} one two\nthree", "w7 w8", "one two"]
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(documents(texts), items).collect()}
    assert found == {(0, 0), (0, 3), (2, 1), (3, 1), (3, 3), (4, 2)}


def test_items_of_odd_rows(spark, odd_documents):
    items = odd_documents.selectExpr("doc_id as item_id", "text")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(odd_documents, items).collect()}
    assert found == {(3, 3), (4, 4), (5, 5)}
    assert find_benchmark_items(odd_documents, items.limit(0)).count() == 0


def test_lines_match_brute_force(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    white = " \t\n\x0b\f\r"
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(white).translate(lower)
    holders = {}
    for r in rows:
        for line in (r.text or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(r.doc_id)
    got = {r.doc_id: r for r in line_dedup_digest(spark, small).collect()}
    assert len(got) == len(rows)
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == r.doc_id]
        expected = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
        assert (got[r.doc_id].n_lines, got[r.doc_id].n_dropped, got[r.doc_id].kept_sha256) == expected


def test_shared_lines_stay_once(documents, odd_documents):
    line = "This Line is long enough to count as shared text."
    texts = [f"{k}\n {line.upper() if k % 2 else line} \nend\nend" for k in range(6)]
    kept = {r.doc_id: r.text for r in drop_shared_lines(documents(texts)).collect()}
    assert kept == {**{k: f"{k}\nend\nend" for k in range(5)}, 5: texts[5]}
    assert drop_shared_lines(odd_documents).count() == odd_documents.count()
