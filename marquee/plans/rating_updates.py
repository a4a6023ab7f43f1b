"""What weekly rating deliveries tell: histories, trends, and the rating at any moment.

Deliveries arrive late, repeated and with faults.  Every job first keeps one
valid row per title and load, so arrival order and repeats change nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import not_blank
from marquee.operators.asof import as_of_join
from marquee.plans.cleaners import RATINGS
from marquee.sources.tables import cleaned_columns, raw_table


def delivered_ratings(updates: DataFrame) -> DataFrame:
    """The valid ratings delivered, typed; of a title's rows in one load the one with the highest ``update_id``."""
    typed = dict(RATINGS.outputs)
    row = F.struct("update_id", *[typed[c]().alias(c) for c in ("movieRating", "numVotes")])
    latest = updates.where(not_blank("tconst") & RATINGS.keep()).groupBy("tconst", "loaded_at").agg(F.max(row).alias("row"))
    return latest.select("tconst", "loaded_at", "row.movieRating", "row.numVotes")


def rating_periods(ratings: DataFrame) -> DataFrame:
    """Joins a title's successive equal ratings into periods without gaps or overlaps.

    ``valid_to`` is null for the latest period; ``numVotes`` are the last ones delivered in the period.
    """
    loads = Window.partitionBy("tconst").orderBy("loaded_at")
    changed = F.coalesce(F.lag("movieRating").over(loads) != F.col("movieRating"), F.lit(True))
    numbered = ratings.withColumn("changed", changed).withColumn("period", F.sum(F.col("changed").cast("int")).over(loads))
    periods = numbered.groupBy("tconst", "period").agg(
        F.min("loaded_at").alias("valid_from"), F.first("movieRating").alias("movieRating"), F.max(F.struct("loaded_at", "numVotes"))["numVotes"].alias("numVotes")
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("tconst").orderBy("valid_from"))
    return periods.select("tconst", "movieRating", "valid_from", next_from.alias("valid_to"), "numVotes")


def rating_history(spark: SparkSession, location: str) -> DataFrame:
    """Which rating each title had at any time, from the weekly deliveries."""
    return rating_periods(delivered_ratings(raw_table(spark, location, "rating_updates")))


def largest_gains(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Per load, the ``movies`` that gained the most votes since their previous rating; ties at rank ``k`` all stay."""
    previous = F.lag("numVotes").over(Window.partitionBy("tconst").orderBy("loaded_at"))
    gains = ratings.withColumn("votes_gained", F.col("numVotes").cast("long") - previous).where("votes_gained > 0")
    ranked = gains.join(movies, "tconst").withColumn("rank", F.rank().over(Window.partitionBy("loaded_at").orderBy(F.desc("votes_gained"))))
    return ranked.where(F.col("rank") <= k).select("loaded_at", "tconst", F.col("primaryTitle").alias("title"), "votes_gained", "rank")


def trending_movies(spark: SparkSession, location: str) -> DataFrame:
    """The ten movies that gained the most votes in every weekly delivery."""
    return largest_gains(
        delivered_ratings(raw_table(spark, location, "rating_updates")),
        cleaned_columns(spark, location, "title_basics", ["tconst", "primaryTitle"]),
    )


def ratings_as_of_update(spark: SparkSession, location: str) -> DataFrame:
    """The rating in force when a title was delivered again; null where it had none yet."""
    ratings = delivered_ratings(raw_table(spark, location, "rating_updates")).withColumn("rated_at", F.col("loaded_at"))
    updates = raw_table(spark, location, "title_updates").select("update_id", "tconst", "loaded_at")
    return as_of_join(updates, ratings, "tconst", "loaded_at", {c: c for c in ("movieRating", "numVotes", "rated_at")})


def forecast_votes(ratings: DataFrame, load: datetime.datetime | None = None) -> DataFrame:
    """What each title's votes will be at ``load``, from its deliveries before it, with those delivered then (or null).

    A straight line is fitted through a title's earlier votes; a single one is repeated, and
    no forecast is below one vote.  ``load`` is the latest delivery by default.
    """
    load = load or ratings.agg(F.max("loaded_at")).first()[0]
    at = F.lit(load).cast("timestamp_ntz")
    earlier = F.when(F.col("loaded_at") < at, F.col("numVotes").cast("double"))
    # Time is counted from the forecast moment, so the line's value there is its intercept.
    line = F.regr_intercept(earlier, F.timestamp_diff("SECOND", at, F.col("loaded_at")) / 604800)
    titles = ratings.where(F.col("loaded_at") <= at).groupBy("tconst").agg(
        F.greatest(F.when(F.count(earlier) > 1, line).otherwise(F.avg(earlier)), F.lit(1.0)).alias("votes_forecast"),
        F.max(F.when(F.col("loaded_at") == at, F.col("numVotes"))).alias("votes"),
        F.count(earlier).alias("earlier"),
    )
    return titles.where("earlier > 0").drop("earlier")


def votes_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Every title's votes at the latest delivery as forecast from those before, to tell early which titles become popular."""
    return forecast_votes(delivered_ratings(raw_table(spark, location, "rating_updates")))
