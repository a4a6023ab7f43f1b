"""Timed runs: records agree with independent counts and are appended to their logs."""

import math

from marquee.plans import pipeline, reports
from marquee.plans.cleaners import ALTERNATE_TITLES
from marquee.sources.tables import raw_table
from marquee.sources.workspace import fresh_folder


def test_publish_run_record_and_log(spark, sf001):
    log = fresh_folder(spark, "runs")
    first = pipeline.timed_publish_run(spark, sf001, "memory", "8g", "20250101_000000", run_log=log).first()
    assert first.success and first.table_name == "full_pipeline_memory_8g_20250101_000000"
    assert first.row_count == reports.movie_master(spark, sf001).count()
    assert first.execution_time > 0 and math.isclose(first.throughput, first.row_count / first.execution_time)
    pipeline.timed_publish_run(spark, sf001, "memory", "16g", "20250101_000000", run_log=log)
    stored = spark.read.parquet(log)
    assert stored.count() == 2 and sorted(r.value for r in stored.collect()) == ["16g", "8g"]


def test_failed_publish_is_recorded(spark, data_root):
    log = fresh_folder(spark, "runs_failed")
    # a raw location holding no tables makes the run fail
    rec = pipeline.timed_publish_run(spark, fresh_folder(spark, "nothing"), "cores", "4", "x", run_log=log).first()
    assert rec.success is False and rec.table_name is None and rec.row_count is None


def test_cleaning_run_record(spark, sf001):
    log = fresh_folder(spark, "cleaning_runs")
    rec = pipeline.timed_cleaning_run(spark, sf001, "cores", "8", "t1", fraction=1.0, run_log=log).first()
    assert rec.rows == ALTERNATE_TITLES.apply(raw_table(spark, sf001, "title_akas")).count()
    assert rec.sample_fraction == 1.0 and rec.execution_time > 0
    assert math.isclose(rec.throughput, rec.rows / rec.execution_time)
    assert spark.read.parquet(log).count() == 1


def test_query_suite_records(spark, sf001):
    log = fresh_folder(spark, "timings")
    out = pipeline.timed_query_suite(spark, sf001, iterations=2, storage_type="hdd", timing_log=log)
    rows = out.collect()
    assert len(rows) == 10 and {r.storage_type for r in rows} == {"hdd"}
    counts = {
        "title_count": 1,
        "high_ratings": reports.high_ratings(spark, sf001).count(),
        "popular_titles": reports.popular_titles(spark, sf001).count(),
        "titles_by_year_range": reports.titles_by_year_range(spark, sf001).count(),
        "top_genres": reports.top_genres(spark, sf001).count(),
    }
    for r in rows:
        assert r.returned_rows == counts[r.query] and r.seconds >= 0 and r.iteration in (1, 2)
    assert spark.read.parquet(log).count() == 10
