"""Searches through graphs whose links are shared groups, such as people credited on the same title.

Pairs of members are never made: a group of a million members costs a million
rows, not half a billion.  Every round is a few joins whose result is stored, so the
next round starts from files and a lost executor repeats one round at most.
Where one group or member holds a large share of the rows, its rows are always
on the side that adaptive execution can split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marquee.operators.joins import lookup_join
from marquee.sources.workspace import fresh_folder, stored


def distances(memberships: DataFrame, member: str, group: str, start: str) -> DataFrame:
    """Members that chains of shared groups connect with ``start``: ``member`` and ``distance``.

    The distance is the number of links in the shortest chain, 0 for ``start``
    itself.  ``memberships`` is read twice a round, one round for each distance;
    store it first if it is not a table.  An unknown ``start`` gives no rows.

    What a round finds is stored before it is joined, so Spark knows its size: unless it
    is large, it is sent to all tasks, and ``memberships`` is not shuffled.  Each group is followed once.
    """
    spark = memberships.sparkSession
    folder, schema = fresh_folder(spark, "distances"), f"`{member}` string, distance int"
    followed, group_schema = fresh_folder(spark, "followed"), memberships.select(group).schema
    reached = lambda: spark.read.schema(schema).parquet(folder)
    found = memberships.where(F.col(member) == start).select(member).limit(1)
    distance = 0
    while True:
        found.write.parquet(f"{folder}/distance={distance}")
        latest = spark.read.schema(f"`{member}` string").parquet(f"{folder}/distance={distance}")
        if latest.isEmpty():
            return reached()
        groups = memberships.join(latest, member, "left_semi").select(group).distinct()
        if distance:
            groups = groups.join(spark.read.schema(group_schema).parquet(f"{followed}/*"), group, "left_anti")
        groups.write.parquet(f"{followed}/{distance}")
        groups = spark.read.schema(group_schema).parquet(f"{followed}/{distance}")
        found = memberships.join(groups, group, "left_semi").select(member).distinct().join(reached(), member, "left_anti")
        distance += 1


def least_linked(links: DataFrame) -> DataFrame:
    """The least ``other`` of each ``node``."""
    return links.groupBy("node").agg(F.min("other").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each ``node`` is connected with, from links ``node``, ``other``.

    Each round links every node's neighbours with the least of them instead, first the
    larger ones, then the smaller ones.  Chains thereby shrink to about half, so the
    number of rounds grows with the logarithm of the longest chain.  The least node of
    a component and nodes without links to others are not listed.
    """
    ordered = lambda a, b: (F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    links = stored(links.where("node <> other").select(*ordered("node", "other")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("other", "node"))
        larger = (
            both.where("other > node").join(least_linked(both), "node")
            .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
        )
        least = least_linked(larger)
        smaller = larger.join(least, "node").where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        state = Observation()
        links = stored(
            smaller.union(least).distinct().observe(state, F.count(F.lit(1)).alias("links"), F.bit_xor(F.xxhash64("node", "other")).alias("hash")),
            "links",
        )
        if state.get == before:
            return links.select("node", F.col("other").alias("component"))
        before = state.get


def group_clusters(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Members split into clusters connected through shared groups.

    Returns ``member``, ``cluster`` (its least member), and the numbers of ``members`` and
    ``groups`` in the cluster.  ``memberships`` holds each pair once and is read several times.
    """
    leaders = stored(memberships.groupBy(group).agg(F.min(member).alias("leader")), "leaders")
    links = lookup_join(memberships, leaders, group, "inner").select(F.col(member).alias("node"), F.col("leader").alias("other"))
    components = connected_components(links)
    cluster = lambda name: F.coalesce("component", name).alias("cluster")
    members = memberships.select(member).distinct().join(components.withColumnRenamed("node", member), member, "left").select(member, cluster(member))
    led = lookup_join(leaders, components.withColumnRenamed("node", "leader"), "leader").select(cluster("leader"))
    counts = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("members")).join(led.groupBy("cluster").agg(F.count(F.lit(1)).alias("groups")), "cluster")
    return lookup_join(members, counts, "cluster", "inner").select(member, "cluster", "members", "groups")
