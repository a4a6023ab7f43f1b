"""The movie master: one denormalised row per cleaned movie.

Every joined side is reduced to at most one row per title id by an aggregate
before it is joined, so no join can fan out and every side arrives hash
partitioned on the title id; the chain of left joins then needs no further
shuffle of the movie side.  No side is forced to broadcast: all of them grow
with the data, and Spark's own size estimate (with AQE at run time) decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import not_blank, title_case, trim_spaces
from marquee.operators.dedup import first_per_category, first_per_group
from marquee.operators.joins import lookup_join
from marquee.plans.cleaners import SPECS

MASTER_COLUMNS: tuple[str, ...] = (
    "movie_id", "title", "original_title", "year", "runtime", "genres",
    "alternate_title", "rating", "votes", "lead_actor", "lead_actress", "directors",
)

MASTER_SCHEMA = (
    "movie_id string, title string, original_title string, year string, runtime string, "
    "genres string, alternate_title string, rating double, votes int, lead_actor string, "
    "lead_actress string, directors string"
)

# What the master reads of each cleaned table that it joins to the titles.
MASTER_READS: dict[str, list[str]] = {
    "title_ratings": ["tconst", "movieRating", "numVotes"],
    "title_crew": ["tconst", "directors"],
    "title_principals": ["tconst", "ordering", "nconst", "category"],
    "title_akas": ["titleId", "ordering", "title", "region"],
}
MASTER_TABLES = ("title_basics", *MASTER_READS)

# Credit categories whose first-billed person becomes a lead, and their columns.
LEAD_CATEGORIES = {"actor": "lead_actor", "actress": "lead_actress"}

# Region whose first alternate title the master carries.
ALTERNATE_REGION = "US"


def lead_people(credits: DataFrame) -> DataFrame:
    """Per title, the first-billed actor and actress (null ordering first)."""
    return first_per_category(
        credits.select("tconst", "ordering", "nconst", "category"),
        key="tconst",
        category="category",
        categories=LEAD_CATEGORIES,
        order="ordering",
        value="nconst",
    )


def first_region_title(akas: DataFrame, region: str = ALTERNATE_REGION) -> DataFrame:
    """Per title id, the title of its lowest-ordering alternate in ``region``."""
    in_region = akas.where(F.col("region") == F.lit(region)).select(
        F.col("titleId").alias("tconst"), "ordering", "title"
    )
    return first_per_group(in_region, "tconst", "ordering", "title", "alternate_title")


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def build_master(
    titles: DataFrame,
    ratings: DataFrame | None = None,
    crew: DataFrame | None = None,
    credits: DataFrame | None = None,
    akas: DataFrame | None = None,
    alternate_title: str = "first_us",
) -> DataFrame:
    """Join the cleaned tables into the twelve-column movie master.

    ``titles`` is required; a missing other table counts as empty.  With
    ``alternate_title='primary'`` the alternate title repeats the cleaned
    primary title instead of naming the first US alternate.
    """
    spark = titles.sparkSession
    if ratings is None:
        ratings = _empty(spark, "tconst string, movieRating double, numVotes int")
    if crew is None:
        crew = _empty(spark, "tconst string, directors array<string>, writers array<string>")
    if credits is None:
        credits = _empty(spark, "tconst string, ordering int, nconst string, category string")
    if akas is None:
        akas = _empty(spark, "titleId string, ordering int, title string, region string")

    movies = titles.select("tconst", "primaryTitle", "originalTitle", "startYear", "runtimeMinutes", "genres")
    rated = ratings.where(F.col("tconst").isNotNull()).select("tconst", "movieRating", "numVotes")
    directed = crew.select("tconst", "directors")
    joined = (
        movies.join(rated, "tconst", "left")
        .join(directed, "tconst", "left")
        .join(lead_people(credits), "tconst", "left")
    )
    if alternate_title == "primary":
        alt = F.col("primaryTitle")
    else:
        joined = joined.join(first_region_title(akas), "tconst", "left")
        alt = F.col("alternate_title")
    return joined.select(
        F.col("tconst").alias("movie_id"),
        F.col("primaryTitle").alias("title"),
        F.col("originalTitle").alias("original_title"),
        F.col("startYear").alias("year"),
        F.col("runtimeMinutes").alias("runtime"),
        F.col("genres"),
        alt.alias("alternate_title"),
        F.col("movieRating").alias("rating"),
        F.col("numVotes").alias("votes"),
        F.col("lead_actor"),
        F.col("lead_actress"),
        F.concat_ws(",", F.col("directors")).alias("directors"),
    )


def master_from_raw(raw: dict[str, DataFrame]) -> DataFrame:
    """The master built from the raw ``MASTER_TABLES``.

    Each child table is cleaned only as far as the master reads it (see
    ``TableSpec.apply_columns``), so wide credit and alternate-title columns
    such as character lists are never scanned or shuffled.
    """
    children = [SPECS[t].apply_columns(raw[t], columns) for t, columns in MASTER_READS.items()]
    return build_master(SPECS["title_basics"].apply(raw["title_basics"]), *children)


def rows_of_titles(raw: DataFrame, titles: DataFrame) -> DataFrame:
    """The rows of a raw table that belong to ``titles``, a few title ids."""
    key = "titleId" if "titleId" in raw.columns else "tconst"
    return raw.join(F.broadcast(titles.select(F.col("tconst").alias(key))), key, "left_semi").select(*raw.columns)


def master_preview(master: DataFrame, n: int = 5) -> DataFrame:
    """Up to ``n`` whole master rows, the smallest movie ids (a stable preview)."""
    return master.orderBy("movie_id").limit(n)


def master_completeness(master: DataFrame) -> DataFrame:
    """One row: how many movies lack each joined attribute."""

    def missing(cond):
        return F.count_if(cond)

    return master.agg(
        F.count(F.lit(1)).alias("movies"),
        missing(F.col("rating").isNull()).alias("no_rating"),
        missing(F.col("directors") == F.lit("")).alias("no_directors"),
        missing(F.col("lead_actor").isNull()).alias("no_lead_actor"),
        missing(F.col("lead_actress").isNull()).alias("no_lead_actress"),
        missing(F.col("alternate_title").isNull()).alias("no_alternate_title"),
    )


def master_with_names(master: DataFrame, people: DataFrame, hot_source: DataFrame | None = None) -> DataFrame:
    """Replace the master's person ids with people's names.

    Every person reference of a movie (lead actor, lead actress, each director
    with its position) becomes a row, next to one row carrying the movie's
    title, so a single join on the person id resolves all names and a single
    aggregate per movie rebuilds the row: the master is read once and no
    movie can be lost.  Unknown ids and '' director items are dropped, and
    director names keep the original order.  A person who leads or directs a
    large share of all movies is spread over all reducers (``lookup_join``);
    ``hot_source`` (any table with an ``nconst`` column, such as the raw
    credits and directors) is where frequent people are counted.
    """
    names = people.select("nconst", "primaryName")
    ref = "struct<role:string,pos:int,nconst:string,title:string>"
    directors = F.transform(
        F.split(F.col("directors"), ",", -1),
        lambda d, i: F.struct(F.lit("director").alias("role"), i.cast("int").alias("pos"),
                              d.alias("nconst"), F.lit(None).cast("string").alias("title")),
    )
    refs = F.concat(
        F.array(
            F.struct(F.lit("movie").alias("role"), F.lit(0).alias("pos"),
                     F.lit(None).cast("string").alias("nconst"), F.col("title")).cast(ref),
            F.struct(F.lit("actor").alias("role"), F.lit(0).alias("pos"),
                     F.col("lead_actor").alias("nconst"), F.lit(None).cast("string").alias("title")).cast(ref),
            F.struct(F.lit("actress").alias("role"), F.lit(0).alias("pos"),
                     F.col("lead_actress").alias("nconst"), F.lit(None).cast("string").alias("title")).cast(ref),
        ),
        directors.cast(f"array<{ref}>"),
    )
    rows = (
        master.select("movie_id", F.explode(refs).alias("r"))
        .select("movie_id", "r.role", "r.pos", "r.nconst", "r.title")
        .where((F.col("role") == F.lit("movie")) | (F.col("nconst").isNotNull() & (F.col("nconst") != F.lit(""))))
    )
    named = lookup_join(rows, names, "nconst", "left", hot_source=hot_source)
    role = F.col("role")
    per_movie = named.groupBy("movie_id").agg(
        F.max(F.when(role == F.lit("movie"), F.col("title"))).alias("title"),
        F.max(F.when(role == F.lit("actor"), F.col("primaryName"))).alias("lead_actor_name"),
        F.max(F.when(role == F.lit("actress"), F.col("primaryName"))).alias("lead_actress_name"),
        F.array_sort(
            F.collect_list(F.when((role == F.lit("director")) & F.col("primaryName").isNotNull(),
                                  F.struct("pos", "primaryName")))
        ).alias("d"),
    )
    return per_movie.select(
        "movie_id", "title", "lead_actor_name", "lead_actress_name",
        F.array_join(F.col("d.primaryName"), ", ").alias("director_names"),
    )


def build_episode_master(episodes: DataFrame, raw_titles: DataFrame, ratings: DataFrame, hot_source: DataFrame | None = None) -> DataFrame:
    """One row per cleaned episode, with the titles of episode and series and the episode's rating.

    Titles come from raw rows of any type and year.  ``hot_source`` names the series
    of all episodes, to find those with so many that their rows have to be spread.
    """
    named = raw_titles.where(not_blank("tconst") & not_blank("primaryTitle")).groupBy("tconst").agg(F.min("primaryTitle").alias("name"))
    titles = named.select("tconst", title_case(trim_spaces("name")).alias("name"))
    rows = episodes.select(
        F.col("tconst").alias("episode_id"), F.col("parentTconst").alias("series_id"), F.col("seasonNumber").alias("season"), F.col("episodeNumber").alias("episode")
    )
    rows = rows.join(titles.toDF("episode_id", "episode_title"), "episode_id", "left").join(
        ratings.select(F.col("tconst").alias("episode_id"), F.col("movieRating").alias("rating"), F.col("numVotes").alias("votes")), "episode_id", "left"
    )
    return lookup_join(rows, titles.toDF("series_id", "series_title"), "series_id", hot_source=hot_source, hot_column="parentTconst" if hot_source else None).select(
        "episode_id", "series_id", "series_title", "season", "episode", "episode_title", "rating", "votes"
    )
