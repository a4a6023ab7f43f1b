"""Report jobs: each takes a session and the location of the raw tables.

These are the entry points a scheduler calls.  Each one reads the raw tables
it needs, cleans them with the catalogue cleaners and returns the lazy result;
nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import profile
from marquee.operators.sample import sample_by_key
from marquee.plans import analytics as A
from marquee.plans import master as M
from marquee.plans.cleaners import CLEANERS, RAW_TABLES
from marquee.sources.tables import cleaned_columns, cleaned_table, raw_table

# Raw key columns of each catalogue table, as the cleaners key them.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "title_basics": ("tconst",),
    "title_ratings": ("tconst",),
    "title_crew": ("tconst",),
    "title_episode": ("tconst",),
    "title_akas": ("titleId", "ordering"),
    "title_principals": ("tconst", "nconst", "ordering"),
    "name_basics": ("nconst",),
}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- cleaned tables


def clean_titles(spark: SparkSession, location: str) -> DataFrame:
    return cleaned_table(spark, location, "title_basics")


def clean_ratings(spark: SparkSession, location: str) -> DataFrame:
    return cleaned_table(spark, location, "title_ratings")


def clean_people(spark: SparkSession, location: str) -> DataFrame:
    return cleaned_table(spark, location, "name_basics")


def clean_alternate_titles(spark: SparkSession, location: str) -> DataFrame:
    return cleaned_table(spark, location, "title_akas")


def clean_crew(spark: SparkSession, location: str) -> DataFrame:
    return cleaned_table(spark, location, "title_crew")


def clean_episodes(spark: SparkSession, location: str) -> DataFrame:
    return cleaned_table(spark, location, "title_episode")


def clean_credits(spark: SparkSession, location: str) -> DataFrame:
    return cleaned_table(spark, location, "title_principals")


# ---------------------------------------------------------------- master


def movie_master(spark: SparkSession, location: str) -> DataFrame:
    """The movie master built from the five raw tables it joins."""
    return M.master_from_raw({t: raw_table(spark, location, t) for t in M.MASTER_TABLES})


def episode_master(spark: SparkSession, location: str) -> DataFrame:
    """One row per cleaned episode with its series, titles and rating."""
    return M.build_episode_master(
        clean_episodes(spark, location), raw_table(spark, location, "title_basics"), clean_ratings(spark, location),
        hot_source=raw_table(spark, location, "title_episode").select("parentTconst"),
    )


def master_preview(spark: SparkSession, location: str, n: int = 5) -> DataFrame:
    """Up to ``n`` master rows, those of the smallest movie ids.

    The movies are chosen first, and of the other tables only their rows are cleaned and joined.
    """
    chosen = cleaned_columns(spark, location, "title_basics", ["tconst"]).orderBy("tconst").limit(n)
    return M.master_from_raw({t: M.rows_of_titles(raw_table(spark, location, t), chosen) for t in M.MASTER_TABLES})


def master_completeness(spark: SparkSession, location: str) -> DataFrame:
    return M.master_completeness(movie_master(spark, location))


def master_with_names(spark: SparkSession, location: str) -> DataFrame:
    people = cleaned_columns(spark, location, "name_basics", ["nconst", "primaryName"])
    directors = raw_table(spark, location, "title_crew").select(F.explode(F.split("directors", ",")).alias("nconst"))
    hot = raw_table(spark, location, "title_principals").select("nconst").union(directors)
    return M.master_with_names(movie_master(spark, location), people, hot_source=hot)


# ---------------------------------------------------------------- the five reports


def title_count(spark: SparkSession, location: str) -> DataFrame:
    return A.title_count(cleaned_columns(spark, location, "title_basics", ["tconst"]))


def high_ratings(spark: SparkSession, location: str) -> DataFrame:
    return A.high_ratings(clean_ratings(spark, location))


def popular_titles(spark: SparkSession, location: str) -> DataFrame:
    titles = cleaned_columns(spark, location, "title_basics", ["tconst", "primaryTitle"])
    return A.popular_titles(titles, clean_ratings(spark, location))


def titles_by_year_range(spark: SparkSession, location: str) -> DataFrame:
    titles = cleaned_columns(spark, location, "title_basics", ["tconst", "primaryTitle", "startYear"])
    return A.titles_by_year_range(titles)


def top_genres(spark: SparkSession, location: str) -> DataFrame:
    return A.top_genres(cleaned_columns(spark, location, "title_basics", ["genres"]))


# ---------------------------------------------------------------- catalogue analytics


def sample_titles(spark: SparkSession, location: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable sample of the cleaned movies: each kept with probability ``fraction``."""
    return sample_by_key(clean_titles(spark, location), "tconst", fraction, seed)


def top_movies_per_year(spark: SparkSession, location: str) -> DataFrame:
    return A.top_movies_per_year(movie_master(spark, location))


def genre_counts(spark: SparkSession, location: str) -> DataFrame:
    return A.genre_counts(cleaned_columns(spark, location, "title_basics", ["genres"]))


def ratings_by_year(spark: SparkSession, location: str) -> DataFrame:
    return A.ratings_by_year(movie_master(spark, location))


def ratings_by_genre(spark: SparkSession, location: str) -> DataFrame:
    return A.ratings_by_genre(movie_master(spark, location))


def approx_rating_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return A.approx_rating_quantiles(movie_master(spark, location))


def _credit_roles(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned credits without the job and character columns."""
    return cleaned_columns(spark, location, "title_principals", ["tconst", "ordering", "nconst", "category"])


def series_episode_counts(spark: SparkSession, location: str) -> DataFrame:
    return A.series_episode_counts(clean_episodes(spark, location))


def season_episode_counts(spark: SparkSession, location: str) -> DataFrame:
    return A.season_episode_counts(clean_episodes(spark, location))


def dangling_episode_parents(spark: SparkSession, location: str) -> DataFrame:
    episodes = cleaned_columns(spark, location, "title_episode", ["tconst", "parentTconst"])
    hot = raw_table(spark, location, "title_episode").select("parentTconst")
    return A.dangling_episode_parents(episodes, raw_table(spark, location, "title_basics"), hot_source=hot)


def person_credit_counts(spark: SparkSession, location: str) -> DataFrame:
    return A.person_credit_counts(_credit_roles(spark, location))


def credit_category_counts(spark: SparkSession, location: str) -> DataFrame:
    return A.credit_category_counts(_credit_roles(spark, location))


def title_cast_list(spark: SparkSession, location: str) -> DataFrame:
    return A.title_cast_list(_credit_roles(spark, location))


def approx_top_people(spark: SparkSession, location: str) -> DataFrame:
    return A.approx_top_people(cleaned_columns(spark, location, "title_principals", ["tconst", "nconst", "ordering"]))


def person_filmography(spark: SparkSession, location: str) -> DataFrame:
    people = cleaned_columns(spark, location, "name_basics", ["nconst", "primaryName", "knownForTitles"])
    return A.person_filmography(people, cleaned_columns(spark, location, "title_basics", ["tconst", "primaryTitle", "startYear"]))


def profession_counts(spark: SparkSession, location: str) -> DataFrame:
    return A.profession_counts(cleaned_columns(spark, location, "name_basics", ["nconst", "primaryProfession"]))


def dangling_credit_refs(spark: SparkSession, location: str) -> DataFrame:
    credits = cleaned_columns(spark, location, "title_principals", ["tconst", "ordering", "nconst"])
    people = cleaned_columns(spark, location, "name_basics", ["nconst"])
    hot = raw_table(spark, location, "title_principals").select("tconst", "nconst")
    return A.dangling_credit_refs(credits, raw_table(spark, location, "title_basics"), people, hot_source=hot)


def director_stats(spark: SparkSession, location: str) -> DataFrame:
    return A.director_stats(
        cleaned_columns(spark, location, "title_basics", ["tconst"]),
        cleaned_columns(spark, location, "title_crew", ["tconst", "directors"]),
        clean_ratings(spark, location),
    )


def akas_per_title(spark: SparkSession, location: str) -> DataFrame:
    akas = cleaned_columns(spark, location, "title_akas", ["titleId", "region", "language"])
    return A.akas_per_title(cleaned_columns(spark, location, "title_basics", ["tconst"]), akas)


def region_title_counts(spark: SparkSession, location: str) -> DataFrame:
    return A.region_title_counts(cleaned_columns(spark, location, "title_akas", ["titleId", "region"]))


def title_type_counts(spark: SparkSession, location: str) -> DataFrame:
    return A.title_type_counts(raw_table(spark, location, "title_basics"))


# ---------------------------------------------------------------- profiles


def raw_null_profile(spark: SparkSession, location: str) -> DataFrame:
    """Missing values per column of the seven raw tables."""
    return _union_all([profile.null_profile(raw_table(spark, location, t), t) for t in RAW_TABLES])


def cleaned_null_profile(spark: SparkSession, location: str) -> DataFrame:
    """Missing values per column of the seven cleaned tables."""
    return _union_all(
        [profile.null_profile(CLEANERS[t](raw_table(spark, location, t)), t) for t in RAW_TABLES]
    )


def approx_distinct_profile(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct values per column of the seven raw tables."""
    return profile.approx_distinct_profile({t: raw_table(spark, location, t) for t in RAW_TABLES})


def duplicate_key_report(spark: SparkSession, location: str) -> DataFrame:
    """Key repetition and exact copies in each raw table."""
    return _union_all(
        [profile.duplicate_key_report(raw_table(spark, location, t), t, RAW_KEYS[t]) for t in RAW_TABLES]
    )


def title_rejects_of(spark: SparkSession, location: str) -> DataFrame:
    """Raw title rows the movie cleaner drops, with the first rule each breaks (lazy)."""
    return A.title_rejects(raw_table(spark, location, "title_basics"))



# ---------------------------------------------------------------- catalogue quality


def people_without_credits(spark: SparkSession, location: str) -> DataFrame:
    """Cleaned people that no cleaned credit or crew list names."""
    return A.people_without_credits(
        cleaned_columns(spark, location, "name_basics", ["nconst", "primaryName"]),
        cleaned_columns(spark, location, "title_principals", ["tconst", "nconst", "ordering"]),
        clean_crew(spark, location),
    )


def credits_by_decade(spark: SparkSession, location: str) -> DataFrame:
    """Credits and distinct people per category and release decade of the credited movie."""
    return A.credits_by_decade(
        _credit_roles(spark, location),
        cleaned_columns(spark, location, "title_basics", ["tconst", "startYear"]),
        hot_source=raw_table(spark, location, "title_principals").select("tconst"),
    )


def episode_number_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Series seasons whose episode numbers skip values."""
    return A.episode_number_gaps(clean_episodes(spark, location))


def rating_vote_bands(spark: SparkSession, location: str) -> DataFrame:
    """Rated movies per rating band and vote-count magnitude."""
    return A.rating_vote_bands(movie_master(spark, location))


def runtime_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Movies whose runtime lies far outside their genre's usual range."""
    titles = cleaned_columns(spark, location, "title_basics", ["tconst", "runtimeMinutes", "genres"])
    return A.runtime_outliers(titles)
