"""Sampled and approximate jobs, checked against brute-force counts."""

import math
import os
import re

from pyspark.sql import functions as F

from marquee.operators.sample import sample_by_key
from marquee.plans import analytics as A
from marquee.plans import pipeline, reports
from marquee.plans.cleaners import ALTERNATE_TITLES, RAW_TABLES
from marquee.sources.tables import raw_table


def test_sample_titles_reproducible_and_within_bounds(spark, sf001):
    titles = reports.clean_titles(spark, sf001)
    n = titles.count()
    a = reports.sample_titles(spark, sf001, 0.1, 42)
    b = sample_by_key(titles.repartition(3), "tconst", 0.1, 42)
    rows_a = sorted(r.tconst for r in a.collect())
    assert rows_a == sorted(r.tconst for r in b.collect())
    assert len(rows_a) == len(set(rows_a))
    assert abs(len(rows_a) - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    assert a.exceptAll(titles).count() == 0


def test_sampled_clean_count_within_bound(spark, sf001):
    f = 0.2
    raw = raw_table(spark, sf001, "title_akas")
    per_key = ALTERNATE_TITLES.validated(raw).groupBy(*ALTERNATE_TITLES.key_columns()).count()
    m = [r["count"] for r in per_key.collect()]
    q = [(1 - f) ** k for k in m]
    expected = sum(1 - x for x in q)
    var = sum(x * (1 - x) for x in q)
    got = pipeline.sampled_clean_count(spark, sf001, f).first().clean_rows
    assert abs(got - expected) <= 4 * math.sqrt(var) + 1
    full = pipeline.sampled_clean_count(spark, sf001, 1.0).first().clean_rows
    assert full == reports.clean_alternate_titles(spark, sf001).count()


def test_rating_quantiles_rank_error(spark, sf001):
    master = reports.movie_master(spark, sf001)
    got = {r.genre: r for r in A.approx_rating_quantiles(master).collect()}
    rated = master.where(F.col("rating").isNotNull()).select(F.explode(A.genre_items()).alias("genre"), "rating")
    values = {}
    for r in rated.collect():
        values.setdefault(r.genre, []).append(r.rating)
    assert set(values) == set(got)
    for g, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[g].n == n
        for q, est in ((0.25, got[g].p25), (0.5, got[g].p50), (0.75, got[g].p75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (g, q)


def test_top_people_bounds(spark, sf001):
    credits = reports.clean_credits(spark, sf001)
    n = credits.count()
    exact = {r.nconst: r["count"] for r in credits.groupBy("nconst").count().collect()}
    got = {r.nconst: r.credits_approx for r in A.approx_top_people(credits).collect()}
    assert len(got) <= 100
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n
    hundredth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    assert all(p in got for p, c in exact.items() if c > hundredth + 0.002 * n)


def test_distinct_profile_within_five_percent(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    got = {(r.table_name, r.column_name): r.distinct_approx for r in reports.approx_distinct_profile(spark, sf_dir).collect()}
    for t in RAW_TABLES:
        df = raw_table(spark, sf_dir, t)
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first().asDict()
        for c, e in exact.items():
            assert abs(got[(t, c)] - e) <= 0.05 * e, (t, c, got[(t, c)], e)


def test_bernoulli_sample_of_raw_rows_within_bound(spark, sf001):
    from marquee.plans import steps

    raw = raw_table(spark, sf001, "title_akas")
    n = raw.count()
    got = steps.sample_rows(spark, sf001, 0.1, 42)
    k = got.count()
    assert abs(k - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    assert got.exceptAll(raw).count() == 0


def test_runtime_outliers_against_brute_force(spark, data_root):
    import os

    from marquee.plans import analytics

    sf_dir = os.path.join(data_root, "odd")
    titles = reports.clean_titles(spark, sf_dir)
    got = {(r.tconst, r.genre) for r in analytics.runtime_outliers(titles, iqrs=1.5).collect()}
    rows = titles.select("tconst", F.explode(A.genre_items()).alias("genre"), "runtimeMinutes").collect()
    per_genre = {}
    for r in rows:
        m = None if r.runtimeMinutes is None else re.fullmatch(r" *([+-]?[0-9]+)(\.[0-9]*)? *", r.runtimeMinutes)
        if r.genre is None or m is None or not (-(2**31) <= int(m.group(1)) < 2**31):
            continue
        per_genre.setdefault(r.genre, []).append((r.tconst, int(m.group(1))))

    def quantile(values, q):
        # the smallest value with at least q of the values at or below it
        values = sorted(values)
        return values[max(0, math.ceil(q * len(values)) - 1)]

    expected = set()
    for g, items in per_genre.items():
        vals = [v for _, v in items]
        q1, q3 = quantile(vals, 0.25), quantile(vals, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        expected |= {(t, g) for t, v in items if v < lo or v > hi}
    assert got == expected
