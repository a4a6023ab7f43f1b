"""The seven film-catalogue cleaners, as table specs.

Each raw table arrives as all-text columns.  A cleaner keeps the rows that pass
its rules, keeps one row per key and converts the survivors.  Which of several
valid rows with the same key survives is deliberately unspecified by the rules;
here it is always the row with the smallest raw text (see ``TableSpec``), so
results are reproducible run to run and across partitionings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import (
    blank_to_null_trimmed,
    default_if_blank,
    empty_list,
    not_blank,
    parse_bracket_list,
    parse_decimal,
    parse_int,
    single_item_list,
    split_list,
    title_case,
    trim_spaces,
)
from marquee.plans.spec import TableSpec

# Release years a movie may have, and the title type the movie table keeps.
YEAR_MIN, YEAR_MAX = 1900, 2025
MOVIE_TYPE = "movie"


def _c(name: str):
    return lambda: F.col(name)


PEOPLE = TableSpec(
    name="name_basics",
    columns=("nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"),
    rules=(
        ("blank_id", lambda: not_blank("nconst")),
        ("blank_name", lambda: not_blank("primaryName")),
    ),
    key=(("nconst", None),),
    outputs=(
        ("nconst", _c("nconst")),
        ("primaryName", lambda: trim_spaces("primaryName")),
        ("primaryProfession", lambda: split_list("primaryProfession", single_item_list("Unknown"))),
        ("knownForTitles", lambda: split_list("knownForTitles", empty_list())),
    ),
    dropped=("birthYear", "deathYear"),
)

ALTERNATE_TITLES = TableSpec(
    name="title_akas",
    columns=("titleId", "ordering", "title", "region", "language", "types", "attributes", "isOriginalTitle"),
    rules=(
        ("blank_id", lambda: not_blank("titleId")),
        ("blank_title", lambda: not_blank("title")),
    ),
    key=(("titleId", None), ("ordering", lambda: parse_int("ordering"))),
    outputs=(
        ("titleId", _c("titleId")),
        ("ordering", lambda: parse_int("ordering")),
        ("title", lambda: trim_spaces("title")),
        ("region", lambda: default_if_blank("region", "unknown")),
        ("language", _c("language")),
        ("types", lambda: split_list("types", None)),
        ("isOriginalTitle", _c("isOriginalTitle")),
    ),
    dropped=("attributes",),
)


def _year_in_range():
    year = parse_int("startYear")
    return year.between(YEAR_MIN, YEAR_MAX)


TITLES = TableSpec(
    name="title_basics",
    columns=(
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
        "startYear", "endYear", "runtimeMinutes", "genres",
    ),
    rules=(
        ("not_movie", lambda: F.col("titleType") == F.lit(MOVIE_TYPE)),
        ("blank_id", lambda: not_blank("tconst")),
        ("blank_title", lambda: not_blank("primaryTitle")),
        ("bad_year", _year_in_range),
    ),
    key=(("tconst", None),),
    outputs=(
        ("tconst", _c("tconst")),
        ("titleType", _c("titleType")),
        ("primaryTitle", lambda: title_case(trim_spaces("primaryTitle"))),
        ("originalTitle", _c("originalTitle")),
        ("isAdult", _c("isAdult")),
        ("startYear", _c("startYear")),
        ("runtimeMinutes", _c("runtimeMinutes")),
        ("genres", _c("genres")),
    ),
    dropped=("endYear",),
    decisive=("genres",),
)

CREW = TableSpec(
    name="title_crew",
    columns=("tconst", "directors", "writers"),
    rules=(("blank_id", lambda: not_blank("tconst")),),
    key=(("tconst", None),),
    outputs=(
        ("tconst", _c("tconst")),
        ("directors", lambda: split_list("directors", empty_list())),
        ("writers", lambda: split_list("writers", empty_list())),
    ),
)

EPISODES = TableSpec(
    name="title_episode",
    columns=("tconst", "parentTconst", "seasonNumber", "episodeNumber"),
    rules=(
        ("blank_id", lambda: not_blank("tconst")),
        ("blank_parent", lambda: not_blank("parentTconst")),
        ("null_season", lambda: F.col("seasonNumber").isNotNull()),
        ("null_episode", lambda: F.col("episodeNumber").isNotNull()),
    ),
    key=(("tconst", None),),
    outputs=(
        ("tconst", _c("tconst")),
        ("parentTconst", _c("parentTconst")),
        ("seasonNumber", lambda: parse_int("seasonNumber")),
        ("episodeNumber", lambda: parse_int("episodeNumber")),
    ),
)

CREDITS = TableSpec(
    name="title_principals",
    columns=("tconst", "ordering", "nconst", "category", "job", "characters"),
    rules=(
        ("blank_id", lambda: not_blank("tconst")),
        ("blank_person", lambda: not_blank("nconst")),
        ("blank_category", lambda: not_blank("category")),
    ),
    key=(("tconst", None), ("nconst", None), ("ordering", lambda: parse_int("ordering"))),
    outputs=(
        ("tconst", _c("tconst")),
        ("ordering", lambda: parse_int("ordering")),
        ("nconst", _c("nconst")),
        ("category", lambda: trim_spaces("category")),
        ("job", lambda: blank_to_null_trimmed("job")),
        ("characters", lambda: parse_bracket_list("characters")),
    ),
)

RATINGS = TableSpec(
    name="title_ratings",
    columns=("tconst", "averageRating", "numVotes"),
    rules=(
        ("bad_rating", lambda: parse_decimal("averageRating").between(0.0, 10.0)),
        ("bad_votes", lambda: parse_int("numVotes") > F.lit(0)),
    ),
    key=(("tconst", None),),
    outputs=(
        ("tconst", _c("tconst")),
        ("movieRating", lambda: parse_decimal("averageRating")),
        ("numVotes", lambda: parse_int("numVotes")),
    ),
    inputs=(("movieRating", ("averageRating",)),),
    keyless=True,
)

# Raw table name -> its spec, in the order the cleaning job processes them.
SPECS: dict[str, TableSpec] = {
    "name_basics": PEOPLE,
    "title_akas": ALTERNATE_TITLES,
    "title_basics": TITLES,
    "title_crew": CREW,
    "title_episode": EPISODES,
    "title_principals": CREDITS,
    "title_ratings": RATINGS,
}

RAW_TABLES: tuple[str, ...] = tuple(SPECS)


def clean_people(raw: DataFrame) -> DataFrame:
    """People: non-blank id and name, trimmed name, split profession and known-for lists."""
    return PEOPLE.apply(raw)


def clean_alternate_titles(raw: DataFrame) -> DataFrame:
    """Alternate titles: typed ordering, trimmed title, 'unknown' region, split types."""
    return ALTERNATE_TITLES.apply(raw)


def clean_titles(raw: DataFrame) -> DataFrame:
    """Movies only, released 1900-2025, with a tidy title-cased display title."""
    return TITLES.apply(raw)


def clean_crew(raw: DataFrame) -> DataFrame:
    """Crew: director and writer id lists split at commas."""
    return CREW.apply(raw)


def clean_episodes(raw: DataFrame) -> DataFrame:
    """Episodes with a parent and typed season and episode numbers."""
    return EPISODES.apply(raw)


def clean_credits(raw: DataFrame) -> DataFrame:
    """Credits: typed billing order, trimmed category and job, split character lists."""
    return CREDITS.apply(raw)


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Ratings in 0-10 with a positive vote count, typed."""
    return RATINGS.apply(raw)


CLEANERS = {
    "name_basics": clean_people,
    "title_akas": clean_alternate_titles,
    "title_basics": clean_titles,
    "title_crew": clean_crew,
    "title_episode": clean_episodes,
    "title_principals": clean_credits,
    "title_ratings": clean_ratings,
}
