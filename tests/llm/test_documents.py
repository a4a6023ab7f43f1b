"""Personal data, licences, fingerprints and the mix."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.fingerprints import as_text, compare_fingerprints, fingerprint, likeness
from marquee.llm.licenses import find_licenses, license_report
from marquee.llm.mixing import mix_documents, plan_mix, source_targets, split_quotas
from marquee.llm.personal_data import find_personal_data, further_spans, luhn, pattern_spans, train, training_examples

# Made-up personal data.
PERSONAL = [
    "mail a.b@c.de%x@y.z or @home.net, x@y",
    "1.2.3.4.5.6.7.8 and 256.1.1.1 or 010.0.0.255",
    "card 4111 1111 1111 1111 and 4111111111111112, +1 (314) 555-4198.",
    "+49 30 123456 12 4111-1111-1111-1111 " + "9" * 5000 + "." + "a" * 5000,
]


def patterns(text):
    """The usual forms, as plain patterns."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    found = [(m.start(), m.end(), k) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])]
    return sorted(found, key=lambda s: (s[0], list(rules).index(s[2])))


@pytest.mark.parametrize("text", PERSONAL)
def test_usual_forms_match_plain_patterns(text):
    assert pattern_spans(text) == patterns(text)


def test_random_field_on_new_examples():
    weights, right, examples = train(), 0, list(training_examples(200, seed=77))
    for text, spans in examples:
        usual = pattern_spans(text)
        right += sorted(usual + further_spans(text, weights, usual)) == sorted(spans)
    assert right >= 0.85 * len(examples)
    assert further_spans("version 4.0. of 2024-01-05 at 10:11:12, item 1234-5678", weights, []) == []


@pytest.mark.parametrize("address", [
    "john.smith @ example.com", "john.smith [at] example.com", "jane (at) mail.example.org", "john.smith@ example.com", "jane[at]example.com",
])
def test_spaced_addresses_without_digits(address):
    """The addresses are made up."""
    text = f"Please write to {address} or call the office at noon"
    start = text.index(address)
    assert further_spans(text, train(), pattern_spans(text)) == [(start, start + len(address), "email")]
    assert further_spans("we met @ home and (at) work, look [at] this", train(), []) == []


def test_personal_data_of_odd_rows(odd_documents):
    rows = find_personal_data(odd_documents).collect()
    assert len(rows) == odd_documents.count() and all(r.spans == [] for r in rows)


def brute_places(text, phrase):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    return [k for k in range(len(words)) if words[k : k + len(phrase)] == phrase]


def test_licence_names_match_brute_force(spark, documents, data_root):
    names = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
    texts = [
        "Licensed under CC BY-NC 4.0.", "MIT License MIT license, mit-License", "x Apache License, Version 2.0", "the GNU General Public License",
        "GNU general license", "", None, "cc cc by by", "Permission is hereby granted, free of charge, to any person obtaining a copy of this program",
    ]
    texts += [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    found = {(r.doc_id, r.label, r.start) for r in find_licenses(documents(texts)).where("plain").collect()}
    assert found == {(d, n, k) for d, t in enumerate(texts) for n, p in names.items() for k in brute_places(t, p.split())}
    labels = {r.label for r in find_licenses(documents(texts)).where("doc_id = 8").collect()}
    assert labels == {"mit-text"}


def test_versions_need_no_words_before_the_name(documents):
    texts = [
        "under the terms of the GNU General Public License version 3", "Apache License, Version 2.0", "CC BY-SA 4.0",
        "licensed under the GNU Lesser General Public License version 3",
    ]
    found = {(r.doc_id, r.label) for r in find_licenses(documents(texts)).where("not plain").collect()}
    assert found == {(0, "gpl-3.0"), (1, "apache-2.0"), (2, "cc-by-sa"), (3, "lgpl")}


def test_longer_and_shorter_forms_of_notices(documents):
    texts = [
        "the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or later",
        "GNU Affero General Public License version 3", "GNU GPL v3", "License: Apache-2.0", "// SPDX-License-Identifier: MIT", "version 3 of the rules",
    ]
    found = {(r.doc_id, r.label) for r in find_licenses(documents(texts)).collect()}
    assert found == {(0, "gpl"), (0, "gpl-3.0"), (1, "agpl-3.0"), (2, "gpl-3.0"), (3, "apache-2.0"), (4, "mit")}


def test_licences_of_odd_rows(spark, odd_documents, small):
    assert find_licenses(odd_documents).count() == 0
    assert license_report(spark, small).count() == spark.read.parquet(f"{small}/documents.parquet").count()


def test_fingerprints_follow_edits(spark, documents):
    rng = np.random.default_rng(3)
    text = "".join(rng.choice(list("abcdefgh "), 4000))
    other = "".join(rng.choice(list("abcdefgh "), 4000))
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert likeness(fingerprint(text), fingerprint(other)) < 0.05
    assert 0.2 < likeness(fingerprint(text), fingerprint(text[:2000] + other[:2000])) < 0.5
    assert likeness(fingerprint(text), fingerprint("inserted " + text)) > 0.9
    docs = documents([None, "", "a", text], edited=["", "b", "a", text[:3900]])
    rows = compare_fingerprints(docs, ["text", "edited"]).orderBy("doc_id").collect()
    assert [r.edited_likeness for r in rows][:3] == [1, 0, 1] and rows[3].edited_likeness > 0.9
    assert rows[3].source == "src0"


def test_fingerprints_of_long_texts_show_every_edit():
    rng = np.random.default_rng(5)
    long, other = ("".join(rng.choice(list("abcdefgh "), 60_000)) for _ in range(2))
    whole = fingerprint(long)
    assert as_text(whole) == " ".join(f"{h:08x}@{p:x}" for h, p in whole.tolist())
    for at in range(100, 60_000, 3_000):
        edited = fingerprint(long[:at] + "XYZ" + long[at + 3 :])
        assert as_text(edited) != as_text(whole) and 0.99 < likeness(whole, edited) < 1
    assert 0 < likeness(whole, fingerprint(other[:30_000] + long[30_000:30_300] + other[30_300:])) < 0.01
    assert likeness(fingerprint("same words " * 3000), fingerprint("same words " * 1500)) == pytest.approx(0.5, abs=0.02)


def test_inserted_passages_leave_texts_alike():
    rng = np.random.default_rng(9)
    text, other = ("".join(rng.choice(list("abcdefgh "), 6000)) for _ in range(2))
    assert likeness(fingerprint(text), fingerprint(text[:3000] + other[:400] + text[3000:])) > 0.9
    pieces = [text[:1500], other[:300], text[1500:3000], other[300:600], text[3000:4500], other[600:900], text[4500:]]
    assert likeness(fingerprint(text), fingerprint("".join(pieces))) > 0.8


def test_targets_share_what_is_over():
    assert source_targets([100, 100, 100], [5, 2, 1], 1.5, 2.0) == pytest.approx([200, 500 / 3, 250 / 3])
    assert source_targets([0, 10], [5, 2], 1.5, 2.0) == pytest.approx([0, 15])
    assert source_targets([], [], 1.5, 2.0) == []


def test_quotas_add_up():
    quotas = np.array([1000, 10, 0, 333])
    split = split_quotas(quotas, 7, np.random.default_rng(1))
    assert split.sum(0).tolist() == quotas.tolist()
    assert np.ptp(split.sum(1)) <= 7


def test_mix_is_near_its_targets_and_repeatable(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    plan = lambda d: {r.doc_id: r for r in plan_mix(d).drop("text").collect()}
    rows, again = plan(docs), plan(docs.repartition(7))
    assert rows == again
    for source in {r.source for r in rows.values()}:
        own = [r for r in rows.values() if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r["size"] * len(r.shards) for r in own) - own[0].target) <= 0.02 * own[0].target
    assert max(len(r.shards) for r in rows.values()) <= 2
    mixed = mix_documents(docs)
    assert mixed.count() == sum(len(r.shards) for r in rows.values())


def test_mix_replaces_clashing_columns_and_spreads_shards(spark, documents):
    docs = documents([f"text {k}" for k in range(400)], take=["x"] * 400, shard=["x"] * 400, __block=["x"] * 400)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 20)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        mixed = mix_documents(docs, shards=2)
        assert mixed.columns == ["doc_id", "text", "lang", "source", "take", "shard"]
        tasks = mixed.withColumn("task", F.spark_partition_id()).groupBy("shard").agg(F.count_distinct("task").alias("tasks")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert [r.tasks > 4 for r in tasks] == [True, True]


def test_mix_of_odd_rows(odd_documents):
    assert plan_mix(odd_documents).count() == odd_documents.count()
    assert mix_documents(odd_documents.limit(0)).count() == 0
