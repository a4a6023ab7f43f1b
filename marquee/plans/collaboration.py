"""People connected through the titles they are credited on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.graph import distances, group_clusters
from marquee.plans.cleaners import CREDITS
from marquee.sources.tables import raw_table
from marquee.sources.workspace import stored


def credited_people(credits: DataFrame) -> DataFrame:
    """Each person and title of the valid raw ``credits`` once."""
    return stored(CREDITS.validated(credits).select("tconst", "nconst").distinct(), "credited-people")


def degrees_of_separation(spark: SparkSession, location: str, start: str | None = None) -> DataFrame:
    """How many shared titles lie between ``start`` and everyone connected with them.

    By default the search starts from the person with the most titles, among equals the one with the least id.
    """
    people = credited_people(raw_table(spark, location, "title_principals"))
    if start is None:
        busiest = people.groupBy("nconst").count().orderBy(F.desc("count"), "nconst").first()
        start = busiest.nconst if busiest else ""
    return distances(people, "nconst", "tconst", start)


def collaboration_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Everyone's group of people connected through shared titles, with its numbers of people and titles.

    Small groups far from the main one often come from wrong ids.
    """
    people = credited_people(raw_table(spark, location, "title_principals"))
    return group_clusters(people, "nconst", "tconst").select("nconst", "cluster", F.col("members").alias("people"), F.col("groups").alias("titles"))
