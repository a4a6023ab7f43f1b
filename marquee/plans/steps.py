"""Each building block of the cleaners and the master, run on its own.

Every function applies one operator, the way the cleaning pipeline uses it,
to the whole of a raw (or cleaned) catalogue table, so each step can be run,
timed and checked in isolation.  They take a session and the location of the
raw tables, like the report jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import text as T
from marquee.functions.encode import arrays_to_delimited as encode_delimited
from marquee.functions.encode import arrays_to_json as encode_json
from marquee.operators.dedup import keep_one_per_key
from marquee.operators.sample import sample_rows as bernoulli_sample
from marquee.plans import analytics as A
from marquee.plans import master as M
from marquee.plans.cleaners import RAW_TABLES, YEAR_MAX, YEAR_MIN
from marquee.sources.tables import cleaned_columns, cleaned_table, raw_table
from marquee.sources.workspace import fresh_folder


def _raw(spark: SparkSession, location: str, name: str) -> DataFrame:
    return raw_table(spark, location, name)


# ---------------------------------------------------------------- sinks


def sink_parquet(spark: SparkSession, location: str, out_dir: str | None = None) -> DataFrame:
    """Store the cleaned movies as an unpartitioned Parquet folder (replacing it), read back."""
    out_dir = out_dir or fresh_folder(spark, "clean_titles")
    cleaned_table(spark, location, "title_basics").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------- row filters


def filter_non_blank(spark: SparkSession, location: str) -> DataFrame:
    """Raw title rows whose id and primary title are neither null nor '' (spaces pass)."""
    return _raw(spark, location, "title_basics").where(T.not_blank("tconst") & T.not_blank("primaryTitle"))


def filter_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Raw episode rows whose season and episode text are not null."""
    return _raw(spark, location, "title_episode").where(
        F.col("seasonNumber").isNotNull() & F.col("episodeNumber").isNotNull()
    )


def filter_equals(spark: SparkSession, location: str) -> DataFrame:
    """Raw title rows whose type is exactly 'movie' (case and spaces matter)."""
    return _raw(spark, location, "title_basics").where(F.col("titleType") == F.lit("movie"))


def filter_castable(spark: SparkSession, location: str) -> DataFrame:
    """Raw title rows whose start year parses as an integer; the column stays text."""
    return _raw(spark, location, "title_basics").where(T.parse_int("startYear").isNotNull())


def filter_range(spark: SparkSession, location: str) -> DataFrame:
    """Raw title rows whose start year lies in the accepted release years, inclusive."""
    return _raw(spark, location, "title_basics").where(T.parse_int("startYear").between(YEAR_MIN, YEAR_MAX))


def filter_threshold(spark: SparkSession, location: str) -> DataFrame:
    """Raw rating rows with a positive vote count."""
    return _raw(spark, location, "title_ratings").where(T.parse_int("numVotes") > F.lit(0))


def drop_columns(spark: SparkSession, location: str) -> DataFrame:
    """Raw people without the mostly missing birth and death years."""
    return _raw(spark, location, "name_basics").drop("birthYear", "deathYear")


def project_rename(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned ratings as the analytic queries see them: movieRating named averageRating."""
    return cleaned_table(spark, location, "title_ratings").select(
        "tconst", F.col("movieRating").alias("averageRating"), "numVotes"
    )


def sample_rows(spark: SparkSession, location: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of the raw alternate titles."""
    return bernoulli_sample(_raw(spark, location, "title_akas"), fraction, seed)


# ---------------------------------------------------------------- joins


def join_left_enrich(spark: SparkSession, location: str) -> DataFrame:
    """Every cleaned movie with its rating and votes, when it has them."""
    titles = cleaned_columns(spark, location, "title_basics", ["tconst", "primaryTitle"])
    ratings = cleaned_table(spark, location, "title_ratings").where(F.col("tconst").isNotNull())
    return titles.join(ratings, "tconst", "left")


def join_left_first_child(spark: SparkSession, location: str) -> DataFrame:
    """Every cleaned movie with the title of its first US alternate, when it has one."""
    titles = cleaned_columns(spark, location, "title_basics", ["tconst", "primaryTitle"])
    akas = cleaned_columns(spark, location, "title_akas", ["titleId", "ordering", "title", "region"])
    return titles.join(M.first_region_title(akas), "tconst", "left")


def join_inner(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned movies that have a cleaned rating, with it."""
    titles = cleaned_columns(spark, location, "title_basics", ["tconst", "primaryTitle"])
    return titles.join(cleaned_table(spark, location, "title_ratings"), "tconst", "inner")


# ---------------------------------------------------------------- aggregates


def dedup_key(spark: SparkSession, location: str) -> DataFrame:
    """One raw crew row per title id (the smallest raw row wins)."""
    raw = _raw(spark, location, "title_crew")
    return keep_one_per_key(raw, ["tconst"]).select(*raw.columns)


def dedup_composite_key(spark: SparkSession, location: str) -> DataFrame:
    """One raw alternate-title row per (titleId, ordering text); null key parts group together."""
    raw = _raw(spark, location, "title_akas")
    return keep_one_per_key(raw, ["titleId", "ordering"]).select(*raw.columns)


def count_rows(spark: SparkSession, location: str) -> DataFrame:
    """Rows of each raw catalogue table."""
    frames = [
        _raw(spark, location, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in RAW_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def group_count(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned movies per whole genre string (null is a group)."""
    titles = cleaned_columns(spark, location, "title_basics", ["tconst", "genres"])
    return titles.groupBy("genres").agg(F.count(F.lit(1)).alias("count"))


def first_per_group(spark: SparkSession, location: str) -> DataFrame:
    """Per title id, the first US alternate title (lowest ordering, null first)."""
    akas = cleaned_columns(spark, location, "title_akas", ["titleId", "ordering", "title", "region"])
    return M.first_region_title(akas).withColumnRenamed("tconst", "titleId")


def first_per_category(spark: SparkSession, location: str) -> DataFrame:
    """Per credited title, the first-billed actor and actress."""
    credits = cleaned_columns(spark, location, "title_principals", ["tconst", "ordering", "nconst", "category"])
    return M.lead_people(credits)


# ---------------------------------------------------------------- order and limits


def sort_desc(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned movies, newest release year first (ties by title id)."""
    titles = cleaned_columns(spark, location, "title_basics", ["tconst", "primaryTitle", "startYear"])
    year = T.parse_int("startYear")
    return titles.orderBy(year.desc(), F.col("tconst")).select("tconst", "primaryTitle", "startYear")


def top_k(spark: SparkSession, location: str) -> DataFrame:
    """The ten commonest whole genre strings of cleaned movies."""
    return A.top_genres(cleaned_columns(spark, location, "title_basics", ["genres"]))


# ---------------------------------------------------------------- scalar functions


def trim_text(spark: SparkSession, location: str) -> DataFrame:
    """Raw people names without surrounding ASCII spaces."""
    return _raw(spark, location, "name_basics").select("nconst", T.trim_spaces("primaryName").alias("primaryName"))


def title_case(spark: SparkSession, location: str) -> DataFrame:
    """Raw primary titles trimmed and title-cased."""
    return _raw(spark, location, "title_basics").select(
        "tconst", T.title_case(T.trim_spaces("primaryTitle")).alias("primaryTitle")
    )


def cast_int(spark: SparkSession, location: str) -> DataFrame:
    """Raw credit billing positions as integers (junk and overflow null, fractions dropped)."""
    return _raw(spark, location, "title_principals").select(
        "tconst", "nconst", F.col("ordering").alias("ordering_text"), T.parse_int("ordering").alias("ordering")
    )


def cast_double(spark: SparkSession, location: str) -> DataFrame:
    """Raw average ratings as doubles (anything but a plain decimal number null)."""
    return _raw(spark, location, "title_ratings").select(
        "tconst", F.col("averageRating").alias("rating_text"), T.parse_decimal("averageRating").alias("rating")
    )


def fill_blank(spark: SparkSession, location: str) -> DataFrame:
    """Raw alternate-title regions with blank ones replaced by 'unknown'."""
    return _raw(spark, location, "title_akas").select(
        "titleId", "ordering", T.default_if_blank("region", "unknown").alias("region")
    )


def blank_to_null(spark: SparkSession, location: str) -> DataFrame:
    """Raw credit jobs: blank ones null, others without surrounding spaces."""
    return _raw(spark, location, "title_principals").select(
        "tconst", "nconst", "ordering", T.blank_to_null_trimmed("job").alias("job")
    )


def split_list(spark: SparkSession, location: str) -> DataFrame:
    """Raw director lists split at every comma, items kept exactly; blank gives []."""
    return _raw(spark, location, "title_crew").select(
        "tconst", T.split_list("directors", T.empty_list()).alias("directors")
    )


def parse_bracket_list(spark: SparkSession, location: str) -> DataFrame:
    """Raw character lists with brackets and quotes deleted, split at commas; blank gives null."""
    return _raw(spark, location, "title_principals").select(
        "tconst", "nconst", "ordering", T.parse_bracket_list("characters").alias("characters")
    )


def arrays_to_delimited(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned crew with both lists joined by commas ([] gives '')."""
    return encode_delimited(cleaned_table(spark, location, "title_crew"))


def arrays_to_json(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned people with both lists as JSON array text."""
    return encode_json(cleaned_table(spark, location, "name_basics"))
