"""Later deliveries of titles and ratings: any order of arrival, any batches, and a restart."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from marquee.plans.cleaners import clean_titles
from marquee.sources.tables import raw_table
from marquee.sources.workspace import fresh_folder
from marquee.streaming.cleaning import raw_stream
from marquee.streaming.updates import MovieStore, matched_updates, merge_title_stream, stream_join_updates, stream_merge_title_updates
from oracle_compare import compare


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_streams_match_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    for job, sql in ((stream_merge_title_updates, "movies_after_updates"), (stream_join_updates, "matched_updates")):
        ok, message = compare(job(spark, folder), folder, sql)
        assert ok, message


def in_pieces(table, pieces, seed):
    """The table's rows in some other order, as files of ``pieces`` deliveries each."""
    place = F.pmod(F.xxhash64("update_id", F.lit(seed)), F.lit(pieces))
    return [table.where(place == k).coalesce(1) for k in range(pieces)]


@pytest.mark.parametrize("pieces, merge_every, seed", [(2, 16, 1), (7, 3, 2)])
def test_any_order_and_a_restart_give_the_same_movies(spark, sf001, pieces, merge_every, seed):
    updates = raw_table(spark, sf001, "title_updates")
    source, folder = fresh_folder(spark, "source"), fresh_folder(spark, "store")
    parts = in_pieces(updates, pieces, seed)
    for half in (parts[: pieces // 2], parts[pieces // 2 :]):
        for part in half:
            part.write.mode("append").parquet(source)
        store = MovieStore(spark, folder, merge_every)
        store.start(clean_titles(raw_table(spark, sf001, "title_basics")))
        found = merge_title_stream(store, raw_stream(spark, source, updates.schema, files_per_batch=1), f"{folder}-progress")
    ok, message = compare(found, sf001, "movies_after_updates")
    assert ok, message
    store.merge(parts[-1], pieces - 1)  # a batch that a failure repeats
    ok, message = compare(store.movies(), sf001, "movies_after_updates")
    assert ok, message


def test_joined_streams_forget_old_rows_and_resume(spark):
    """Made-up deliveries over ten years; the two sides take turns in being early."""
    start = datetime.datetime(2015, 1, 1, 2, 30)
    weeks = [start + datetime.timedelta(days=7 * k) for k in range(520)]
    titles = spark.createDataFrame([(k, w, f"tt{k % 5}") for k, w in enumerate(weeks)], "update_id long, loaded_at timestamp_ntz, tconst string")
    ratings = spark.createDataFrame(
        [(k, w, f"tt{k % 5}", "8.0", "10") for k, w in enumerate(weeks)], "update_id long, loaded_at timestamp_ntz, tconst string, averageRating string, numVotes string"
    )
    sources = [fresh_folder(spark, "source") for _ in range(2)]
    sink = fresh_folder(spark, "matched")
    remembered = []
    for year in range(0, 520, 130):
        for table, source in zip((titles, ratings), sources):
            for part in (0, 65):
                table.where(F.col("update_id").between(year + part, year + part + 64)).coalesce(1).write.mode("append").parquet(source)
        streams = [raw_stream(spark, s, t.schema, files_per_batch=1) for s, t in zip(sources, (titles, ratings))]
        query = matched_updates(*streams).writeStream.format("parquet").option("path", sink).option("checkpointLocation", f"{sink}-progress").trigger(availableNow=True).start()
        query.awaitTermination()
        remembered.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    found = [(r.update_id, r.rating_update_id) for r in spark.read.parquet(sink).collect()]
    assert sorted(found) == [(k, k) for k in range(520)]
    assert max(remembered) <= 2 * (130 + 20)
