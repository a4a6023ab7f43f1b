"""Movies and names that are probably the same."""

import os
import random
from collections import defaultdict

import pytest

from marquee.plans.localisation import region_overlap
from marquee.plans.matching import deduplicated_master, duplicate_movies, likely_duplicate_movies, names_one_slip_apart, similar_person_names
from marquee.plans.reports import movie_master
from marquee.sources.tables import raw_table
from marquee.sources.workspace import fresh_folder

TITLES = "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult string, startYear string, endYear string, runtimeMinutes string, genres string"


def test_movies_match_on_any_shared_name(spark):
    title = lambda k, name, original, year: (k, "movie", name, original, "0", year, None, None, None)
    titles = spark.createDataFrame([
        title("a", "Die Straße", None, "1999"), title("b", "x", "die  STRASSE ", " 1999.0"), title("c", "Other", "", "1999"), title("c", "Other", "", "2001"),
        title("d", "Die Strasse", None, "2000"), title("e", "Die Strasse", None, "1999"),
    ], TITLES)
    akas = spark.createDataFrame(
        [("c", "1", "diestrasse", None, None, None, None, "0"), ("c", "1", " ", None, None, None, None, "0"), ("d", "1", " ", None, None, None, None, "0")],
        "titleId string, ordering string, title string, region string, language string, types string, attributes string, isOriginalTitle string",
    )
    crew = spark.createDataFrame([("a", "p,,q", None), ("b", "q", None), ("b", "p", None), ("c", ",q", ""), ("d", "q", None), ("e", "z,", None)], "tconst string, directors string, writers string")
    assert sorted(map(tuple, duplicate_movies(titles, akas, crew).collect())) == [("a", "b"), ("a", "c"), ("b", "c")]


def one_slip(a, b):
    if len(a) > len(b):
        a, b = b, a
    start = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    if len(a) < len(b):
        return len(b) == len(a) + 1 and a[start:] == b[start + 1 :]
    return a[start + 1 :] == b[start + 1 :] or (a[start : start + 2] == b[start : start + 2][::-1] and a[start + 2 :] == b[start + 2 :])


def expected_pairs(rows):
    people = defaultdict(set)
    for nconst, name in rows:
        if nconst and name and name.strip():
            people[name.upper().strip()].add(nconst)
    names = sorted(people)
    near = defaultdict(list)
    for n in names:
        near[len(n)].append(n)
    return {
        (a, b, len(people[a]), len(people[b]))
        for a in names for size in (len(a) - 1, len(a), len(a) + 1) for b in near[size] if a < b and one_slip(a, b)
    }


def people_table(spark, rows):
    return spark.createDataFrame([(*r, None, None, None, None) for r in rows], "nconst string, primaryName string, birthYear string, deathYear string, primaryProfession string, knownForTitles string")


def test_slips_in_names_of_any_length(spark):
    """Made-up names with one or two slips at random places."""
    rng = random.Random(6)
    rows = []
    for length in [1, 2, 3, 5, 12, *range(36, 46), 90, 91, 3000]:
        for _ in range(12):
            name = [rng.choice("abcdé😀 ") for _ in range(length)]
            rows.append("".join(name))
            for _ in range(4):
                k = rng.randrange(length)
                slip = rng.choice(["add", "drop", "replace", "swap"])
                name[k : k + 2] = {"add": ["z", *name[k : k + 2]], "drop": name[k + 1 : k + 2], "replace": ["y", *name[k + 1 : k + 2]], "swap": name[k : k + 2][::-1]}[slip]
                rows.append("".join(name))
                if not name or rng.random() < 0.5:
                    break
                length = len(name)
    rows = [(f"nm{k % 400}", n) for k, n in enumerate(rows)] + [("nm1", None), ("", "ab"), ("nm2", "  ")]
    assert set(map(tuple, names_one_slip_apart(people_table(spark, rows)).collect())) == expected_pairs(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_names_of_the_catalogue(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = [tuple(r) for r in similar_person_names(spark, folder).collect()]
    rows = [(r.nconst, r.primaryName) for r in raw_table(spark, folder, "name_basics").collect()]
    assert len(found) == len(set(found)) and set(found) == expected_pairs(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_region_overlap_within_its_error(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    titles = defaultdict(set)
    for r in raw_table(spark, folder, "title_akas").collect():
        if r.titleId and r.title:
            titles[r.region or "unknown"].add(r.titleId)
    found = {(r.region_a, r.region_b): r.shared_approx for r in region_overlap(spark, folder).collect()}
    assert set(found) == {(a, b) for a in titles for b in titles if a < b}
    for (a, b), shared in found.items():
        assert abs(shared - len(titles[a] & titles[b])) <= max(1, 0.02 * len(titles[a] | titles[b]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merged_movies_keep_what_any_of_them_had(spark, data_root, scale):
    folder, ids = os.path.join(data_root, scale), fresh_folder(spark, "ids")
    merged = {r.movie_id: r for r in deduplicated_master(spark, folder, ids).collect()}
    replaced = {r.id: r.replacement for r in spark.read.parquet(ids).collect()}
    plain = {r.movie_id: r for r in movie_master(spark, folder).collect()}
    group = {k: k for k in plain}
    for a, b in sorted(map(tuple, likely_duplicate_movies(spark, folder).collect())):
        low, high = sorted((group[a], group[b]))
        group = {k: low if g == high else g for k, g in group.items()}
    assert replaced and replaced == {k: g for k, g in group.items() if k != g}
    assert set(merged) == set(group.values())
    for movie, row in plain.items():
        for column in ("rating", "lead_actor", "lead_actress", "alternate_title"):
            assert row[column] is None or merged[group[movie]][column] is not None
        if movie not in replaced and movie not in replaced.values():
            assert merged[movie] == row


def test_keys_of_names_are_never_broadcast(spark):
    people = people_table(spark, [("nm1", "Ann Lee"), ("nm2", "Anne Lee")])
    plan = names_one_slip_apart(people)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
