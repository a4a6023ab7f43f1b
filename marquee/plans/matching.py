"""Finds catalogue entries that are probably the same movie or person.

Candidates meet on a key that both must share, never by comparing everything with everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import parse_int
from marquee.operators.dedup import keep_one_per_key
from marquee.operators.graph import connected_components
from marquee.plans.cleaners import ALTERNATE_TITLES, PEOPLE, TITLES
from marquee.plans.master import MASTER_READS, build_master
from marquee.sources.tables import cleaned_columns, cleaned_table, raw_table
from marquee.sources.workspace import fresh_folder

WHITE_SPACE = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"

# Up to this length a name is compared by what is left without one character, longer ones by halves.
SHORT_NAME = 40


def comparable_name(name: str) -> Column:
    """Unicode upper case without any white space; null when nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(name, f"{WHITE_SPACE}+", "")), F.lit(""))


def duplicate_movies(titles: DataFrame, akas: DataFrame, crew: DataFrame) -> DataFrame:
    """Pairs of movies that share a name, a year and a director, over the raw tables.

    Movies first meet on name and year.  Only names and years of several movies are
    then combined with directors, so a movie with many names and a long crew list
    costs no rows for each combination, and a common name is split by directors.
    """
    movies = TITLES.validated(titles)
    names = movies.select("tconst", F.explode(F.array("primaryTitle", "originalTitle")).alias("name")).union(
        ALTERNATE_TITLES.validated(akas).select("titleId", "title")
    ).select("tconst", comparable_name("name").alias("name")).where("name IS NOT NULL").distinct()
    years = movies.select("tconst", parse_int("startYear").alias("year")).distinct()
    named = names.join(years, "tconst")
    shared = named.groupBy("name", "year").agg(F.min("tconst").alias("first"), F.max("tconst").alias("last")).where("first < last").select("name", "year")
    directors = crew.select("tconst", F.explode(F.split("directors", ",", -1)).alias("director")).where("director <> ''").distinct()
    keyed = named.join(shared, ["name", "year"], "left_semi").join(directors, "tconst")
    return (
        keyed.withColumnRenamed("tconst", "movie_a").join(keyed.withColumnRenamed("tconst", "movie_b"), ["name", "year", "director"])
        .where("movie_a < movie_b").select("movie_a", "movie_b").distinct()
    )


def likely_duplicate_movies(spark: SparkSession, location: str) -> DataFrame:
    """Movies that are probably listed twice under different ids."""
    return duplicate_movies(*[raw_table(spark, location, t) for t in ("title_basics", "title_akas", "title_crew")])


def replaced_ids(pairs: DataFrame) -> DataFrame:
    """For each movie that pairs, or chains of pairs, join with one of a smaller id: ``id`` and the smallest as ``replacement``."""
    return connected_components(pairs.toDF("node", "other")).toDF("id", "replacement")


def with_ids_replaced(cleaned: DataFrame, replacements: DataFrame) -> DataFrame:
    """A cleaned table with the ids of merged movies, its first column, replaced.

    Rows of a title with very many of them are split by adaptive execution.
    """
    id_column = cleaned.columns[0]
    joined = cleaned.join(replacements, F.col(id_column) == F.col("id"), "left")
    return joined.select(F.coalesce("replacement", id_column).alias(id_column), *cleaned.columns[1:])


def deduplicated_master(spark: SparkSession, location: str, ids_dir: str | None = None) -> DataFrame:
    """The movie master with movies that are listed several times merged into one.

    Tables are cleaned before ids are replaced, so that a rating, lead or US title of any member is kept.
    Which id replaces each merged one is stored in ``ids_dir``.
    """
    ids_dir = ids_dir or fresh_folder(spark, "replaced-ids")
    replaced_ids(likely_duplicate_movies(spark, location)).write.mode("overwrite").parquet(ids_dir)
    replacements = spark.read.parquet(ids_dir)
    titles = with_ids_replaced(cleaned_table(spark, location, "title_basics"), replacements)
    ratings, crew, credits, akas = (with_ids_replaced(cleaned_columns(spark, location, t, c), replacements) for t, c in MASTER_READS.items())
    return build_master(*[keep_one_per_key(t, ["tconst"]) for t in (titles, ratings, crew)], credits, akas)


def slip_keys(name: Column) -> Column:
    """Keys of which names that differ by one slip share at least one.

    Leaving out the differing character makes two short names equal; a swap leaves
    one of the two characters.  Of long names the slip leaves one half as it is;
    those keys hold the length of the shorter name.
    """
    n = F.char_length(name)
    places = F.sequence(F.lit(1), F.least(n, F.lit(SHORT_NAME)))
    less = F.transform(places, lambda k: F.xxhash64(F.concat(F.substring(name, F.lit(1), k - 1), F.substring(name, k + 1, n))))
    short = F.when(n <= SHORT_NAME, F.concat(F.array(F.xxhash64(name)), F.array_distinct(less))).otherwise(F.array().cast("array<bigint>"))

    def halves(length: Column) -> Column:
        half = (F.floor(length / 2) - 1).cast("int")
        return F.array(F.xxhash64(F.lit("left"), length, F.substring(name, F.lit(1), half)), F.xxhash64(F.lit("right"), length, F.substring(name, n - half + 1, half)))

    return F.when(n < SHORT_NAME, short).otherwise(F.concat(short, halves(n), halves(n - 1)))


def swapped_neighbours(a: Column, b: Column) -> Column:
    """Whether two texts of one length differ by two neighbouring characters in exchanged order."""
    different = F.filter(F.arrays_zip(F.split(a, "").alias("a"), F.split(b, "").alias("b"), F.sequence(F.lit(1), F.char_length(a)).alias("at")), lambda c: c["a"] != c["b"])
    return F.transform(F.array(different), lambda d: (
        (F.size(d) == 2) & (F.get(d, F.lit(1))["at"] == F.get(d, F.lit(0))["at"] + 1)
        & (F.get(d, F.lit(0))["a"] == F.get(d, F.lit(1))["b"]) & (F.get(d, F.lit(1))["a"] == F.get(d, F.lit(0))["b"])
    ))[0]


def names_one_slip_apart(people: DataFrame) -> DataFrame:
    """Pairs of different names that one added, missing, replaced or swapped character turns into each other.

    ``people`` are raw rows.  Case and white space at the ends do not matter.  Each name
    comes with its number of people.  Each name has many keys, far more rows than Spark
    expects, so the join never sends them to the driver to broadcast them.
    """
    trimmed = F.upper(F.regexp_replace("primaryName", f"^{WHITE_SPACE}+|{WHITE_SPACE}+\\z", ""))
    names = PEOPLE.validated(people).select("nconst", trimmed.alias("name")).where("name <> ''").distinct().groupBy("name").agg(F.count(F.lit(1)).alias("people"))
    keyed = names.select("name", "people", F.explode(slip_keys(F.col("name"))).alias("key"))
    a, b = (keyed.select(F.col("name").alias(f"name_{x}"), F.col("people").alias(f"people_{x}"), "key") for x in "ab")
    steps = F.levenshtein("name_a", "name_b", 2)
    swapped = (steps == 2) & (F.char_length("name_a") == F.char_length("name_b")) & swapped_neighbours(F.col("name_a"), F.col("name_b"))
    return a.join(b.hint("merge"), "key").where("name_a < name_b").where((steps == 1) | swapped).select("name_a", "name_b", "people_a", "people_b").distinct()


def similar_person_names(spark: SparkSession, location: str) -> DataFrame:
    """People's names that are one typing slip apart."""
    return names_one_slip_apart(raw_table(spark, location, "name_basics"))
