"""How far the catalogue reaches across languages and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import default_if_blank
from marquee.plans.cleaners import ALTERNATE_TITLES
from marquee.sources.tables import cleaned_columns, raw_table
from marquee.sources.workspace import stored


def regional_titles(akas: DataFrame) -> DataFrame:
    """Valid raw alternate titles with their ``region`` filled in."""
    return ALTERNATE_TITLES.validated(akas).withColumn("region", default_if_blank("region", "unknown"))


def language_coverage(movies: DataFrame, akas: DataFrame) -> DataFrame:
    """Per original language and region the share of ``movies`` with an alternate title there.

    Every language is listed with every region, also those without any such movie.
    A movie whose original language is unknown counts under null.
    """
    language = F.when((F.col("isOriginalTitle") == "1") & (F.col("language") != ""), F.col("language"))
    per_title = regional_titles(akas).groupBy(F.col("titleId").alias("tconst")).agg(
        F.collect_set("region").alias("regions"), F.collect_set(language).alias("languages")
    )
    # One row per movie and language, and one more for each region: with region null they count the movies.
    cells = movies.select("tconst").join(per_title, "tconst", "left").select(
        F.explode_outer("languages").alias("original_language"), F.concat(F.array(F.lit(None).cast("string")), F.coalesce("regions", F.array())).alias("regions")
    ).select("original_language", F.explode("regions").alias("region")).groupBy("original_language", "region").count()
    cells = stored(cells, "language-cells")  # as many rows as the result
    regions = cells.where("region IS NOT NULL").agg(F.collect_set("region"))
    found = F.map_from_entries(F.collect_list(F.when(F.col("region").isNotNull(), F.struct("region", "count"))))
    languages = cells.groupBy("original_language").agg(F.max(F.when(F.col("region").isNull(), F.col("count"))).alias("movies"), found.alias("found"))
    grid = languages.select("original_language", F.explode(regions.scalar()).alias("region"), "movies", "found")
    return grid.select("original_language", "region", "movies", F.coalesce(F.try_element_at("found", F.col("region")), F.lit(0)).alias("covered")).withColumn(
        "share", F.col("covered") / F.col("movies")
    )


def title_language_coverage(spark: SparkSession, location: str) -> DataFrame:
    """The share of movies of each original language that have a title in each region."""
    return language_coverage(cleaned_columns(spark, location, "title_basics", ["tconst"]), raw_table(spark, location, "title_akas"))


def shared_titles(akas: DataFrame, precision: int = 16) -> DataFrame:
    """For each pair of regions an estimate of the titles that both have.

    Each region's titles become one sketch of at most 2 ** ``precision`` hashes.  Its
    error grows with the titles that at least one of the two regions has, and has a standard
    deviation of at most 0.2% of them at the default; up to that many titles it is exact.
    """
    sketches = stored(regional_titles(akas).groupBy("region").agg(F.theta_sketch_agg("titleId", precision).alias("sketch")), "region-sketches")
    regions = sketches.agg(F.collect_set("region"))
    pairs = sketches.select(F.col("region").alias("region_a"), F.explode(regions.scalar()).alias("region_b")).where("region_a < region_b")
    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("region").alias(f"region_{side}"), F.col("sketch").alias(f"sketch_{side}")), f"region_{side}")
    return pairs.select("region_a", "region_b", F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).alias("shared_approx"))


def region_overlap(spark: SparkSession, location: str) -> DataFrame:
    """How many titles each pair of regions has in common, estimated."""
    return shared_titles(raw_table(spark, location, "title_akas"))
