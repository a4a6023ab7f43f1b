"""Streaming cleaners: final output equals the batch cleaner's keys, restart safe."""

from marquee.plans import reports
from marquee.plans.cleaners import SPECS
from marquee.sources.tables import raw_table
from marquee.sources.workspace import fresh_folder
from marquee.streaming import cleaning as S


def _keys(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_stream_titles_match_batch_keys(spark, sf001):
    out = S.stream_clean_titles(spark, sf001)
    batch = reports.clean_titles(spark, sf001)
    assert _keys(out, ["tconst"]) == _keys(batch, ["tconst"])
    spec = SPECS["title_basics"]
    assert out.exceptAll(spec.convert(spec.validated(raw_table(spark, sf001, "title_basics")))).count() == 0
    assert out.columns == batch.columns


def test_stream_ratings_null_key_once(spark, sf001):
    out = S.stream_clean_ratings(spark, sf001)
    batch = reports.clean_ratings(spark, sf001)
    assert _keys(out, ["tconst"]) == _keys(batch, ["tconst"])


def test_titles_and_ratings_resume_in_the_same_folders(spark, sf001):
    for job, table in ((S.stream_clean_titles, "title_basics"), (S.stream_clean_ratings, "title_ratings")):
        raw_dir, sink = fresh_folder(spark, "raw"), fresh_folder(spark, "sink")
        first, second = raw_table(spark, sf001, table).randomSplit([0.5, 0.5], seed=5)
        first.write.parquet(f"{raw_dir}/{table}.parquet")
        before = job(spark, raw_dir, sink, f"{sink}-progress").count()
        second.write.mode("append").parquet(f"{raw_dir}/{table}.parquet")
        out = job(spark, raw_dir, sink, f"{sink}-progress")
        assert 0 < before < out.count()
        assert _keys(out, ["tconst"]) == _keys(SPECS[table].apply(raw_table(spark, sf001, table)), ["tconst"])


def test_credits_stream_survives_restart(spark, sf001):
    raw = raw_table(spark, sf001, "title_principals")
    first, second = raw.randomSplit([0.4, 0.6], seed=3)
    source, sink = fresh_folder(spark, "src"), fresh_folder(spark, "sink")
    ckpt = f"{sink}_ckpt"
    spec = SPECS["title_principals"]
    first.repartition(2).write.parquet(source)
    q = S.start_clean_stream(S.raw_stream(spark, source, raw.columns), spec, sink, ckpt)
    q.awaitTermination()
    second.repartition(2).write.mode("append").parquet(source)
    q = S.start_clean_stream(S.raw_stream(spark, source, raw.columns), spec, sink, ckpt)
    q.awaitTermination()
    # a third run with nothing new must not repeat anything
    q = S.start_clean_stream(S.raw_stream(spark, source, raw.columns), spec, sink, ckpt)
    q.awaitTermination()
    out = spark.read.parquet(sink)
    batch = reports.clean_credits(spark, sf001)
    key = ["tconst", "nconst", "ordering"]
    assert out.count() == batch.count()
    assert _keys(out, key) == _keys(batch, key)


def test_stream_top_genres_counts_each_movie_once(spark, sf001):
    out = S.stream_top_genres(spark, sf001)
    batch = reports.top_genres(spark, sf001)
    assert out.count() == batch.count()
    assert [r["count"] for r in out.collect()] == [r["count"] for r in batch.collect()]


def test_stream_reads_a_table_stored_as_a_folder(spark, sf001):
    raw_dir = fresh_folder(spark, "raw_as_folders")
    raw_table(spark, sf001, "title_ratings").repartition(3).write.parquet(f"{raw_dir}/title_ratings.parquet")
    out = S.stream_clean_ratings(spark, raw_dir)
    batch = reports.clean_ratings(spark, sf001)
    assert _keys(out, ["tconst"]) == _keys(batch, ["tconst"])
