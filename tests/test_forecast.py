"""Vote forecasts: a line through the earlier votes, better than repeating the newest ones."""

import math
import os
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.plans.rating_updates import delivered_ratings, forecast_votes
from marquee.sources.tables import raw_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecasts_follow_earlier_votes_only(spark, data_root, scale):
    ratings = delivered_ratings(raw_table(spark, os.path.join(data_root, scale), "rating_updates"))
    series = {}
    for r in ratings.orderBy("loaded_at").collect():
        series.setdefault(r.tconst, []).append((r.loaded_at, r.numVotes))
    last = max(s[-1][0] for s in series.values())
    found = {r.tconst: r for r in forecast_votes(ratings).collect()}
    errors, repeated = [], []
    for title, rows in series.items():
        before = [(t, v) for t, v in rows if t < last]
        if not before:
            assert title not in found
            continue
        r, votes = found.pop(title), dict(rows).get(last)
        weeks = [(t - last).total_seconds() / 604800 for t, _ in before]
        line = np.polyfit(weeks, [v for _, v in before], 1)[1] if len(before) > 1 else before[0][1]
        assert r.votes == votes and math.isclose(r.votes_forecast, max(line, 1), rel_tol=1e-6)
        if votes and len(before) >= 3:
            errors.append(abs(r.votes_forecast - votes) / votes)
            repeated.append(abs(before[-1][1] - votes) / votes)
    assert not found and len(errors) >= 20 and median(errors) <= median(repeated) / 2
    changed = ratings.withColumn("numVotes", F.when(F.col("loaded_at") == F.lit(last).cast("timestamp_ntz"), 7).otherwise(F.col("numVotes")))
    same = lambda df: sorted((r.tconst, round(r.votes_forecast, 6)) for r in df.collect())
    assert same(forecast_votes(changed)) == same(forecast_votes(ratings))


def test_no_deliveries_and_falling_votes(spark):
    schema = "tconst string, loaded_at timestamp_ntz, movieRating double, numVotes int"
    assert forecast_votes(spark.createDataFrame([], schema)).count() == 0
    rows = spark.sql("SELECT 'a' tconst, timestamp_ntz'2025-01-01' + make_interval(0, 0, k) loaded_at, 5.0D movieRating, int(30 - 14 * k) numVotes FROM (SELECT explode(sequence(0, 2)) k)")
    assert [tuple(r) for r in forecast_votes(rows).collect()] == [("a", 2.0, 2)]
