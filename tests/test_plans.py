"""Physical-plan shape: built-in expressions only, pushed-down scans, few shuffles."""

from marquee.plans import reports
from marquee.plans.cleaners import SPECS
from marquee.sources.tables import raw_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_anywhere(spark, sf001):
    for name in ["movie_master", "master_with_names", "director_stats", "title_cast_list", "genre_counts",
                 "approx_distinct_profile", "duplicate_key_report", "top_movies_per_year"]:
        text = plan(getattr(reports, name)(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_each_cleaner_shuffles_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for name, spec in SPECS.items():
            text = plan(spec.apply(raw_table(spark, sf001, name)))
            assert text.count("Exchange hashpartitioning") == 1, name
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_cleaning_credits_sorts_nothing_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(reports.clean_credits(spark, sf001))
        after, before = text.split("Exchange hashpartitioning")
        assert "Sort " in after and "Sort" not in before
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_cleaning_ratings_sorts_nothing_before_a_shuffle(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(reports.clean_ratings(spark, sf001)).split("Exchange hashpartitioning")
        after, (before, *rest) = text[0], text[1].split("Exchange SinglePartition")
        assert "Sort " in after and "Sort " not in before and len(rest) == 1 and "Sort " not in rest[0]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_master_scans_only_needed_columns(spark, sf001):
    text = plan(reports.popular_titles(spark, sf001))
    assert "ReadSchema: struct<tconst:string,averageRating:string,numVotes:string>" in text


def test_genre_reports_move_genres_only(spark, sf001):
    for report in (reports.top_genres, reports.genre_counts):
        text = plan(report(spark, sf001))
        assert "originalTitle" not in text and "runtimeMinutes" not in text


def test_master_joins_need_no_extra_shuffle_of_movies(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(reports.movie_master(spark, sf001))
        # one shuffle per cleaned side plus one per per-title pick; none re-shuffles the movies
        assert text.count("Exchange hashpartitioning") == 7
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_building_plans_runs_no_job(spark, sf001):
    from marquee.plans import analytics

    for name in ("title_count", "movie_master", "clean_credits", "director_stats", "top_movies_per_year"):
        getattr(reports, name)(spark, sf001).count()  # read the footers once, outside the measured group
    sc = spark.sparkContext
    sc.setJobGroup("plan-building", "building plans only")
    try:
        built = [
            reports.movie_master(spark, sf001),
            reports.clean_credits(spark, sf001),
            reports.director_stats(spark, sf001),
            analytics.top_movies_per_year(reports.movie_master(spark, sf001)),
        ]
        assert all(df.columns for df in built)
        assert list(sc.statusTracker().getJobIdsForGroup("plan-building")) == []
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_master_scans_credits_once(spark, sf001):
    text = plan(reports.movie_master(spark, sf001))
    assert text.count("title_principals.parquet") == 1
    assert text.count("title_basics.parquet") == 1
