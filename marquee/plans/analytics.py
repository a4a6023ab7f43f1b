"""Analytic queries over the cleaned catalogue and the movie master.

Each function takes cleaned (or raw) DataFrames and returns a lazy DataFrame.
Aggregates are plain ``groupBy``s, so Spark combines them map-side before the
shuffle and a hot key (one series, one title, one person) is reduced per input
partition before it moves.  Top-k results use ``orderBy(...).limit(k)``, which
Spark plans as a distributed take-ordered, never a full sort on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import is_blank, not_blank, parse_int
from marquee.operators.joins import lookup_join
from marquee.plans.cleaners import TITLES

# Vote count a movie must exceed to count as popular, and the rating a high
# rating must exceed.
POPULAR_VOTES = 10000
HIGH_RATING = 8.0

# Credit categories that make up a title's acting cast.
CAST_CATEGORIES = ("actor", "actress", "self")

# Title types that may parent an episode.
SERIES_TYPES = ("tvSeries", "tvMiniSeries")


# ---------------------------------------------------------------- the five reports


def title_count(titles: DataFrame) -> DataFrame:
    """Number of cleaned movies."""
    return titles.agg(F.count(F.lit(1)).alias("title_count"))


def high_ratings(ratings: DataFrame, above: float = HIGH_RATING) -> DataFrame:
    """Cleaned ratings strictly above ``above``."""
    return ratings.where(F.col("movieRating") > F.lit(above)).select(
        "tconst", F.col("movieRating").alias("averageRating"), "numVotes"
    )


def popular_titles(titles: DataFrame, ratings: DataFrame, votes_over: int = POPULAR_VOTES) -> DataFrame:
    """Movies with more than ``votes_over`` votes, with their rating."""
    popular = ratings.where(F.col("numVotes") > F.lit(votes_over)).select("tconst", "movieRating")
    return titles.select("tconst", "primaryTitle").join(popular, "tconst", "inner").select(
        "primaryTitle", F.col("movieRating").alias("averageRating")
    )


def titles_by_year_range(titles: DataFrame, first: int = 2000, last: int = 2010) -> DataFrame:
    """Movies released ``first``..``last`` inclusive, newest first.

    The year text is returned as stored; the order uses its integer value
    (ties broken by title id so the order is reproducible).
    """
    year = parse_int("startYear")
    return (
        titles.where(year.between(first, last))
        .orderBy(year.desc(), F.col("tconst"))
        .select("primaryTitle", "startYear")
    )


def top_genres(titles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common whole genre strings (null is a group)."""
    return (
        titles.groupBy("genres")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("genres").asc_nulls_first())
        .limit(k)
    )


# ---------------------------------------------------------------- genre helpers


def genre_items(genres: str | Column = "genres") -> Column:
    """Distinct non-empty genre names of a movie; [null] when genres is blank."""
    g = F.col(genres) if isinstance(genres, str) else genres
    items = F.array_distinct(F.filter(F.split(g, ",", -1), lambda x: x != F.lit("")))
    return F.when(is_blank(g), F.array(F.lit(None).cast("string"))).otherwise(items)


def genre_counts(titles: DataFrame) -> DataFrame:
    """Movies per single genre; blank genre lists count under genre null."""
    return (
        titles.select(F.explode(genre_items()).alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movies"))
    )


def exact_mean(column: str) -> Column:
    """Mean of a decimal-valued double column, summed exactly.

    Ratings are short decimals, so their sum is exact as a decimal and the
    mean is the correctly rounded double whatever order the rows arrive in;
    a plain double average can differ in its last bits between runs.
    """
    return F.avg(F.col(column).cast("decimal(30,12)")).cast("double")


def _rating_summary(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("rating").alias("rated"),
        exact_mean("rating").alias("avg_rating"),
        F.coalesce(F.sum(F.when(F.col("rating").isNotNull(), F.col("votes").cast("bigint"))), F.lit(0))
        .cast("bigint")
        .alias("total_votes"),
    )


def ratings_by_year(master: DataFrame) -> DataFrame:
    """Movies, rated movies, mean rating and total votes per release year."""
    base = master.select(parse_int("year").alias("year"), "rating", "votes")
    return _rating_summary(base.groupBy("year"))


def ratings_by_genre(master: DataFrame) -> DataFrame:
    """Movies, rated movies, mean rating and total votes per single genre."""
    base = master.select(F.explode(genre_items()).alias("genre"), "rating", "votes")
    return _rating_summary(base.groupBy("genre"))


def top_movies_per_year(master: DataFrame, k: int = 10, votes_over: int = POPULAR_VOTES) -> DataFrame:
    """Per release year, popular movies ranked by rating; ranks 1..k, ties kept.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so even a year holding most movies ships at most k rows (plus
    ties) per input partition.
    """
    popular = master.where(F.col("votes") > F.lit(votes_over)).select(
        parse_int("year").alias("year"), "movie_id", "title", "rating", "votes"
    )
    w = Window.partitionBy("year").orderBy(F.col("rating").desc())
    return popular.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k).select(
        "year", "movie_id", "title", "rating", "votes", F.col("rank").cast("int").alias("rank")
    )


def approx_rating_quantiles(master: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of ratings per single genre (rated movies only).

    ``percentile_approx`` keeps a bounded sketch per genre and partition, so a
    genre holding most movies costs no more memory than a small one.
    """
    rated = master.where(F.col("rating").isNotNull()).select(
        F.explode(genre_items()).alias("genre"), "rating"
    )
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return rated.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "genre", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


# ---------------------------------------------------------------- episodes


def series_episode_counts(episodes: DataFrame) -> DataFrame:
    """Episodes, distinct seasons, last season and unnumbered episodes per series."""
    return episodes.groupBy("parentTconst").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_distinct("seasonNumber").alias("seasons"),
        F.max("seasonNumber").alias("max_season"),
        F.count_if(F.col("seasonNumber").isNull() | F.col("episodeNumber").isNull()).alias("unnumbered"),
    )


def season_episode_counts(episodes: DataFrame) -> DataFrame:
    """Episodes and the first and last episode number per series and season."""
    return episodes.groupBy("parentTconst", "seasonNumber").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.min("episodeNumber").alias("first_episode"),
        F.max("episodeNumber").alias("last_episode"),
    )


def dangling_episode_parents(
    episodes: DataFrame, raw_titles: DataFrame, hot_source: DataFrame | None = None
) -> DataFrame:
    """Episodes whose parent is missing from the raw titles, or is not a series.

    ``hot_source`` (any table with a ``parentTconst`` column, such as the raw
    episodes) is where series holding many episodes are counted.
    """
    parents = raw_titles.groupBy(F.col("tconst").alias("parentTconst")).agg(
        F.max(F.coalesce(F.col("titleType").isin(list(SERIES_TYPES)), F.lit(False))).alias("is_series")
    )
    joined = lookup_join(
        episodes.select("tconst", "parentTconst"), parents, "parentTconst", "left", hot_source=hot_source
    )
    problem = (
        F.when(F.col("is_series").isNull(), F.lit("missing"))
        .when(~F.col("is_series"), F.lit("not_series"))
    )
    return joined.select("tconst", "parentTconst", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


# ---------------------------------------------------------------- credits and people


def person_credit_counts(credits: DataFrame) -> DataFrame:
    """Credits and distinct titles per person and category."""
    return credits.groupBy("nconst", "category").agg(
        F.count(F.lit(1)).alias("credits"), F.count_distinct("tconst").alias("titles")
    )


def credit_category_counts(credits: DataFrame) -> DataFrame:
    """Credits, distinct titles and distinct people per category."""
    return credits.groupBy("category").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_distinct("tconst").alias("titles"),
        F.count_distinct("nconst").alias("people"),
    )


def title_cast_list(credits: DataFrame) -> DataFrame:
    """Every title's acting cast, in billing order (null ordering first)."""
    cast = credits.where(F.col("category").isin(list(CAST_CATEGORIES))).select(
        "tconst", F.struct("ordering", "nconst").alias("c")
    )
    return cast.groupBy("tconst").agg(
        F.array_sort(F.collect_list("c"))["nconst"].alias("cast")
    )


def approx_top_people(credits: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most credited people with their credit counts.

    The counts are exact: a per-person count is combined map-side, so it costs
    one small shuffle, and the top ``k`` are taken without a global sort.
    """
    return (
        credits.groupBy("nconst")
        .agg(F.count(F.lit(1)).alias("credits_approx"))
        .orderBy(F.col("credits_approx").desc(), F.col("nconst"))
        .limit(k)
    )


def person_filmography(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Each person's known-for items that name a cleaned movie."""
    items = people.select(
        "nconst", "primaryName", F.explode(F.array_distinct("knownForTitles")).alias("tconst")
    )
    movies = titles.select("tconst", F.col("primaryTitle").alias("title"), F.col("startYear").alias("year"))
    return lookup_join(items, movies, "tconst", "inner").select("nconst", "primaryName", "tconst", "title", "year")


def profession_counts(people: DataFrame) -> DataFrame:
    """People per listed profession (each distinct item counts a person once)."""
    return (
        people.select(F.explode(F.array_distinct("primaryProfession")).alias("profession"))
        .groupBy("profession")
        .agg(F.count(F.lit(1)).alias("people"))
    )


def dangling_credit_refs(
    credits: DataFrame, raw_titles: DataFrame, people: DataFrame, hot_source: DataFrame | None = None
) -> DataFrame:
    """Credits naming a title absent from the raw titles or a person absent from people.

    Both lookups are left joins against key-distinct sides, so a credit row is
    never repeated.  A title or person holding many credits is spread over all
    reducers instead of landing on one (``lookup_join``); ``hot_source`` (such
    as the raw credits) is where their frequencies are counted.
    """
    known_titles = (
        raw_titles.where(not_blank("tconst")).select("tconst").distinct()
        .withColumn("title_known", F.lit(True))
    )
    known_people = people.select("nconst").distinct().withColumn("person_known", F.lit(True))
    with_titles = lookup_join(
        credits.select("tconst", "ordering", "nconst"), known_titles, "tconst", "left", hot_source=hot_source
    )
    flagged = (
        lookup_join(with_titles, known_people, "nconst", "left", hot_source=hot_source)
        .select(
            "tconst", "ordering", "nconst",
            F.col("title_known").isNull().alias("missing_title"),
            F.col("person_known").isNull().alias("missing_person"),
        )
    )
    return flagged.where(F.col("missing_title") | F.col("missing_person"))


def director_stats(titles: DataFrame, crew: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies, rated movies, mean rating and total votes per director."""
    movies = titles.select("tconst")
    rated = ratings.where(F.col("tconst").isNotNull()).select("tconst", "movieRating", "numVotes")
    directed = crew.select(
        "tconst",
        F.array_distinct(F.filter("directors", lambda x: x != F.lit(""))).alias("ds"),
    )
    per_movie = movies.join(directed, "tconst", "inner").join(rated, "tconst", "left")
    return (
        per_movie.select(F.explode("ds").alias("director"), "movieRating", "numVotes")
        .groupBy("director")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.count("movieRating").alias("rated"),
            exact_mean("movieRating").alias("avg_rating"),
            F.coalesce(F.sum(F.col("numVotes").cast("bigint")), F.lit(0)).cast("bigint").alias("total_votes"),
        )
    )


# ---------------------------------------------------------------- alternate titles


def akas_per_title(titles: DataFrame, akas: DataFrame) -> DataFrame:
    """Per movie: alternate titles, distinct regions and distinct languages.

    A title's distinct regions and languages are bounded by those small
    vocabularies, so they are gathered as sets in one aggregate (merged
    map-side) instead of two distinct counts, which would triple the rows
    shuffled.
    """
    per_title = akas.groupBy(F.col("titleId").alias("tconst")).agg(
        F.count(F.lit(1)).alias("akas"),
        F.size(F.collect_set("region")).alias("regions"),
        F.size(F.collect_set("language")).alias("languages"),
    )
    return titles.select("tconst").join(per_title, "tconst", "left").select(
        "tconst",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("akas", "regions", "languages")],
    )


def region_title_counts(akas: DataFrame) -> DataFrame:
    """Alternate titles and distinct title ids per region text."""
    return akas.groupBy("region").agg(
        F.count(F.lit(1)).alias("akas"), F.count_distinct("titleId").alias("titles")
    )


# ---------------------------------------------------------------- raw-table reports


def title_type_counts(raw_titles: DataFrame) -> DataFrame:
    """Raw rows per title type and how many pass the movie cleaner's row rules."""
    return raw_titles.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(TITLES.keep()).alias("kept")
    )


def title_rejects(raw_titles: DataFrame) -> DataFrame:
    """Raw title rows the movie cleaner drops, each with the first rule it breaks."""
    reason = TITLES.first_failure()
    return raw_titles.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- catalogue quality


def people_without_credits(people: DataFrame, credits: DataFrame, crew: DataFrame) -> DataFrame:
    """Cleaned people named by no cleaned credit and no crew list (orphaned rows).

    Two anti joins against key-distinct sides; every person id of the crew
    lists is exploded once and deduplicated map-side.
    """
    credited = credits.select("nconst").distinct()
    crew_ids = (
        crew.select(F.explode(F.concat("directors", "writers")).alias("nconst"))
        .where(F.col("nconst") != F.lit(""))
        .distinct()
    )
    return (
        people.select("nconst", "primaryName")
        .join(credited, "nconst", "left_anti")
        .join(crew_ids, "nconst", "left_anti")
    )


def credits_by_decade(credits: DataFrame, titles: DataFrame, hot_source: DataFrame | None = None) -> DataFrame:
    """Credits and distinct people per category and release decade of the movie."""
    decades = titles.select(
        "tconst", (F.floor(parse_int("startYear") / F.lit(10)) * F.lit(10)).cast("int").alias("decade")
    )
    return (
        lookup_join(credits.select("tconst", "nconst", "category"), decades, "tconst", "inner", hot_source=hot_source)
        .groupBy("decade", "category")
        .agg(F.count(F.lit(1)).alias("credits"), F.count_distinct("nconst").alias("people"))
    )


def episode_number_gaps(episodes: DataFrame) -> DataFrame:
    """Seasons whose numbered episodes skip values between the first and the last."""
    numbered = episodes.where(F.col("seasonNumber").isNotNull() & F.col("episodeNumber").isNotNull())
    per_season = numbered.groupBy("parentTconst", "seasonNumber").agg(
        F.min("episodeNumber").alias("first_episode"),
        F.max("episodeNumber").alias("last_episode"),
        F.count_distinct("episodeNumber").alias("distinct_episodes"),
    )
    missing = (
        F.col("last_episode").cast("bigint") - F.col("first_episode").cast("bigint") + F.lit(1)
        - F.col("distinct_episodes")
    )
    return per_season.select("*", missing.alias("missing_episodes")).where(F.col("missing_episodes") > 0)


def rating_vote_bands(master: DataFrame) -> DataFrame:
    """Rated movies per whole-point rating band and order of magnitude of their votes.

    votes_magnitude is the number of decimal digits of the vote count minus
    one (0 for 1-9 votes, 1 for 10-99, ...), computed exactly from the digits.
    """
    rated = master.where(F.col("rating").isNotNull() & F.col("votes").isNotNull())
    return (
        rated.select(
            F.floor("rating").cast("int").alias("rating_band"),
            (F.length(F.col("votes").cast("string")) - F.lit(1)).cast("int").alias("votes_magnitude"),
            "rating",
        )
        .groupBy("rating_band", "votes_magnitude")
        .agg(F.count(F.lit(1)).alias("movies"), exact_mean("rating").alias("avg_rating"))
    )


# How many interquartile ranges beyond the quartiles a runtime must lie to be an outlier.
OUTLIER_IQRS = 3.0


def runtime_outliers(titles: DataFrame, iqrs: float = OUTLIER_IQRS, accuracy: int = 10000) -> DataFrame:
    """Movies whose runtime lies far outside their genre's usual range.

    Per single genre, the quartiles of the integer runtimes come from
    ``percentile_approx`` (one bounded sketch per genre); a movie is an
    outlier in a genre when its runtime is below Q1 - iqrs*IQR or above
    Q3 + iqrs*IQR.  The per-genre fences are joined back through
    ``lookup_join``, so a genre holding most movies does not land on one task.
    """
    movies = titles.select(
        "tconst", F.explode(genre_items()).alias("genre"), parse_int("runtimeMinutes").alias("runtime")
    ).where(F.col("runtime").isNotNull() & F.col("genre").isNotNull())
    q = F.percentile_approx("runtime", [0.25, 0.75], accuracy)
    fences = movies.groupBy("genre").agg(q.alias("q")).select(
        "genre",
        (F.col("q")[0] - F.lit(iqrs) * (F.col("q")[1] - F.col("q")[0])).cast("double").alias("low_fence"),
        (F.col("q")[1] + F.lit(iqrs) * (F.col("q")[1] - F.col("q")[0])).cast("double").alias("high_fence"),
    )
    flagged = lookup_join(movies, fences, "genre", "inner")
    return flagged.where(
        (F.col("runtime") < F.col("low_fence")) | (F.col("runtime") > F.col("high_fence"))
    ).select("tconst", "genre", "runtime", "low_fence", "high_fence")
