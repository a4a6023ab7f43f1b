"""Searches through shared titles, against a search in plain Python."""

import os
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from marquee.operators.graph import connected_components, distances, group_clusters
from marquee.plans.collaboration import collaboration_clusters, degrees_of_separation
from marquee.sources.tables import raw_table
from marquee.sources.workspace import stored


def links_of(spark, folder):
    people, titles = defaultdict(set), defaultdict(set)
    for r in raw_table(spark, folder, "title_principals").collect():
        if r.tconst and r.nconst and r.category:
            people[r.tconst].add(r.nconst)
            titles[r.nconst].add(r.tconst)
    return people, titles


def search(people, titles, start):
    distance, waiting, done = {start: 0}, deque([start]), set()
    while waiting:
        person = waiting.popleft()
        for title in titles[person] - done:
            done.add(title)
            for other in people[title]:
                if other not in distance:
                    distance[other] = distance[person] + 1
                    waiting.append(other)
    return distance


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distances_and_clusters_match_a_plain_search(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    people, titles = links_of(spark, folder)
    start = min(titles, key=lambda p: (-len(titles[p]), p))
    assert {r.nconst: r.distance for r in degrees_of_separation(spark, folder).collect()} == search(people, titles, start)

    cluster = {}
    for person in sorted(titles):
        if person not in cluster:
            cluster |= dict.fromkeys(search(people, titles, person), person)
    members, groups = Counter(cluster.values()), Counter(cluster[min(p)] for p in people.values())
    found = {r.nconst: (r.cluster, r.people, r.titles) for r in collaboration_clusters(spark, folder).collect()}
    assert found == {p: (c, members[c], groups[c]) for p, c in cluster.items()}


def test_unknown_and_lonely_people(spark):
    rows = spark.createDataFrame([("a", "t1"), ("b", "t1"), ("c", "t2")], "person string, title string")
    assert distances(rows, "person", "title", "nobody").collect() == []
    assert [tuple(r) for r in distances(rows, "person", "title", "c").collect()] == [("c", 0)]
    assert sorted(map(tuple, group_clusters(rows, "person", "title").collect())) == [("a", "a", 2, 1), ("b", "a", 2, 1), ("c", "c", 1, 1)]
    assert group_clusters(rows.limit(0), "person", "title").count() == 0


def test_search_does_not_shuffle_all_memberships_for_a_few_members(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    # 200,000 memberships, of which the search reaches five people
    apart = spark.range(200_000).select(F.concat(F.lit("p"), "id").alias("person"), F.concat(F.lit("t"), (F.col("id") / 2).cast("long")).alias("title"))
    chain = spark.createDataFrame([(f"c{k + d}", f"s{k}") for k in range(4) for d in (0, 1)], "person string, title string")
    rows, plans = stored(apart.union(chain), "memberships"), []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: plans.append(self._df._jdf.queryExecution().executedPlan().toString()) or write(self, *a, **b))
    assert {r.person: r.distance for r in distances(rows, "person", "title", "c0").collect()} == {f"c{k}": k for k in range(5)}
    assert len(plans) > 10 and not any("SortMergeJoin" in p.split("Initial Plan")[0] for p in plans)


def test_long_chains_take_few_rounds(spark, monkeypatch):
    from marquee.operators import graph

    rounds = []
    monkeypatch.setattr(graph, "stored", lambda df, purpose, store=graph.stored: rounds.append(purpose) or store(df, purpose))
    places = spark.range(2000).select(F.format_string("%05d", F.pmod(F.col("id") * 787, F.lit(2000))).alias("node"), "id")
    chain = places.join(places.select(F.col("node").alias("other"), (F.col("id") - 1).alias("id")), "id").select("node", "other")
    found = connected_components(chain).collect()
    assert len(found) == 1999 and {r.component for r in found} == {"00000"}
    assert len(rounds) <= 16
