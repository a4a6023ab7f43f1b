"""Streams of later deliveries: merged into the stored movies, and matched with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.text import not_blank
from marquee.plans.cleaners import RATINGS
from marquee.plans.title_updates import first_load, latest_deliveries
from marquee.sources.deliveries import DeliveryStore
from marquee.sources.tables import cleaned_table
from marquee.sources.workspace import fresh_folder
from marquee.streaming.cleaning import _run_to_end, prefer_disk_state, table_stream

# ---------------------------------------------------------------- merging titles


class MovieStore(DeliveryStore):
    """Stored movies that delivered titles are merged into; withdrawn ones are kept as such, so that no older row returns."""

    def start(self, movies: DataFrame) -> None:
        """Stores the cleaned first load, unless that has been done."""
        super().start(first_load(movies))

    def merge(self, updates: DataFrame, batch: int) -> None:
        """Adds delivered title rows as the stream's batch number ``batch``."""
        super().merge(latest_deliveries(updates), batch)

    def movies(self) -> DataFrame:
        """The cleaned movies after all batches, with the ``update_id`` each comes from (null: the first load)."""
        return self.newest(self.last_batch()).where("delivery.movie IS NOT NULL").select("delivery.movie.*", "delivery.update_id")


def merge_title_stream(store: MovieStore, updates: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Merges the stream ``updates`` into ``store`` until all that is there has been read; the movies after it.

    Progress is kept in ``checkpoint_dir``, so a later call goes on where this one ended.
    """
    query = updates.writeStream.foreachBatch(store.merge).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    _run_to_end(query)
    return store.movies()


def stream_merge_title_updates(
    spark: SparkSession, location: str, store_dir: str | None = None, checkpoint_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Keeps the stored cleaned movies current as titles are delivered again, late and withdrawn ones included."""
    store_dir = store_dir or fresh_folder(spark, "movies")
    store = MovieStore(spark, store_dir)
    store.start(cleaned_table(spark, location, "title_basics"))
    updates = table_stream(spark, location, "title_updates", typed=True, files_per_batch=files_per_batch)
    return merge_title_stream(store, updates, checkpoint_dir or f"{store_dir}-progress")


# ---------------------------------------------------------------- joining two streams

MATCH_DAYS = 14
LATE_DAYS = 120


def matched_updates(titles: DataFrame, ratings: DataFrame, match_days: int = MATCH_DAYS, late_days: int = LATE_DAYS) -> DataFrame:
    """Pairs of a delivered title and a valid rating of it from the ``match_days`` days after.

    Both sides are streams.  A row is remembered until no row that is at most ``late_days``
    days late can match it; rows later than that may be dropped.
    """
    # The match is decided on the delivered times as they are.  Those with a time zone only tell
    # what can be forgotten, with a day to spare for clock changes and for rows exactly as late as allowed.
    timed = lambda df, side: df.withColumn(f"{side}_time", F.col("loaded_at").cast("timestamp")).withWatermark(f"{side}_time", f"{late_days + 1} days")
    changed = timed(titles.where(not_blank("tconst")), "title").select("update_id", "tconst", F.col("loaded_at").alias("title_loaded_at"), "title_time")
    typed = dict(RATINGS.outputs)
    rated = timed(ratings.where(not_blank("tconst") & RATINGS.keep()), "rating").select(
        F.col("update_id").alias("rating_update_id"), F.col("tconst").alias("rated"), F.col("loaded_at").alias("rating_loaded_at"),
        typed["movieRating"]().alias("movieRating"), typed["numVotes"]().alias("numVotes"), "rating_time",
    )
    condition = f"""
        tconst = rated AND rating_loaded_at BETWEEN title_loaded_at AND title_loaded_at + INTERVAL {match_days} DAYS
        AND rating_time >= title_time - INTERVAL 1 DAY AND rating_time <= title_time + INTERVAL {match_days + 1} DAYS
    """
    return changed.join(rated, F.expr(condition)).select(
        "update_id", "rating_update_id", "tconst", "title_loaded_at", "rating_loaded_at", "movieRating", "numVotes"
    )


def start_update_join(titles: DataFrame, ratings: DataFrame, sink_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Starts matching both streams into the Parquet table ``sink_dir``, up to what is there now."""
    writer = matched_updates(titles, ratings).writeStream.format("parquet").outputMode("append")
    return writer.option("path", sink_dir).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def stream_join_updates(
    spark: SparkSession, location: str, sink_dir: str | None = None, checkpoint_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Matches title changes with the ratings of the two weeks after them while both stream in."""
    prefer_disk_state(spark)
    sink_dir = sink_dir or fresh_folder(spark, "matched-updates")
    streams = [table_stream(spark, location, t, typed=True, files_per_batch=files_per_batch) for t in ("title_updates", "rating_updates")]
    _run_to_end(start_update_join(*streams, sink_dir, checkpoint_dir or f"{sink_dir}-progress"))
    return spark.read.parquet(sink_dir)
