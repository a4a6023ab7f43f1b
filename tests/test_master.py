"""The movie master on hand-built cleaned tables (rows made up for the tests)."""

from marquee.plans.master import MASTER_COLUMNS, build_master, master_with_names

TITLES = "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult string, " \
         "startYear string, runtimeMinutes string, genres string"
CREDITS = "tconst string, ordering int, nconst string, category string, job string, characters array<string>"
AKAS = "titleId string, ordering int, title string, region string, language string, types array<string>, " \
       "isOriginalTitle string"


def titles(spark, ids):
    return spark.createDataFrame([(i, "movie", f"T{i}", f"o{i}", "0", "2000", "90", "Drama") for i in ids], TITLES)


def test_movie_without_children(spark):
    out = build_master(titles(spark, ["tt1"])).collect()
    assert len(out) == 1
    r = out[0].asDict()
    assert list(r) == list(MASTER_COLUMNS)
    assert r["directors"] == "" and r["rating"] is None and r["votes"] is None
    assert r["lead_actor"] is None and r["lead_actress"] is None and r["alternate_title"] is None


def test_lead_actor_lowest_ordering_null_first(spark):
    cred = [("tt1", 2, "nm9", "actor", None, None), ("tt1", 2, "nm3", "actor", None, None),
            ("tt1", 10, "nm1", "actor", None, None), ("tt1", 1, "nm5", "Actor", None, None)]
    t = titles(spark, ["tt1"])
    out = build_master(t, credits=spark.createDataFrame(cred, CREDITS)).first()
    assert out.lead_actor == "nm3" and out.lead_actress is None
    cred.append(("tt1", None, "nm7", "actor", None, None))
    out = build_master(t, credits=spark.createDataFrame(cred, CREDITS)).first()
    assert out.lead_actor == "nm7"


def test_first_us_alternate_title_and_primary_mode(spark):
    akas = [("tt1", 1, "F", "FR", None, None, "0"), ("tt1", 3, "C", "US", None, None, "0"),
            ("tt1", 2, "B", "US", None, None, "0"), ("tt1", 0, "X", "us", None, None, "0")]
    t = titles(spark, ["tt1"])
    a = spark.createDataFrame(akas, AKAS)
    assert build_master(t, akas=a).first().alternate_title == "B"
    assert build_master(t, akas=a, alternate_title="primary").first().alternate_title == "Ttt1"


def test_one_row_per_movie_with_children(spark):
    ratings = spark.createDataFrame([("tt1", 7.0, 20), (None, 5.0, 3)], "tconst string, movieRating double, numVotes int")
    crew = spark.createDataFrame([("tt1", ["nm1", "", "nm2"], []), ("tt2", [], [])],
                                 "tconst string, directors array<string>, writers array<string>")
    out = {r.movie_id: r for r in build_master(titles(spark, ["tt1", "tt2", "tt3"]), ratings, crew).collect()}
    assert set(out) == {"tt1", "tt2", "tt3"}
    assert out["tt1"].directors == "nm1,,nm2" and out["tt1"].votes == 20
    assert out["tt2"].directors == "" and out["tt3"].directors == ""


def test_names_resolution(spark):
    master = spark.createDataFrame(
        [("tt1", "A", "nm1", None, "nm2,,nm9, nm1,nm1"), ("tt2", "B", "nm9", "nm2", "")],
        "movie_id string, title string, lead_actor string, lead_actress string, directors string",
    )
    people = spark.createDataFrame(
        [("nm1", "Ann", ["actor"], []), ("nm2", "Bo", ["actor"], [])],
        "nconst string, primaryName string, primaryProfession array<string>, knownForTitles array<string>",
    )
    out = {r.movie_id: r for r in master_with_names(master, people).collect()}
    assert out["tt1"].lead_actor_name == "Ann" and out["tt1"].director_names == "Bo, Ann"
    assert out["tt2"].lead_actor_name is None and out["tt2"].lead_actress_name == "Bo"
    assert out["tt2"].director_names == ""


def test_master_ignores_row_order_and_partitioning(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from marquee.plans.cleaners import CLEANERS
    from marquee.sources.tables import raw_table

    sf_dir = os.path.join(data_root, "odd")
    names = ["title_basics", "title_ratings", "title_crew", "title_principals", "title_akas"]
    raw = {n: raw_table(spark, sf_dir, n) for n in names}
    shuffled = {n: df.repartition(7).sortWithinPartitions(F.rand(5)) for n, df in raw.items()}
    a = build_master(*(CLEANERS[n](raw[n]) for n in names))
    b = build_master(*(CLEANERS[n](shuffled[n]) for n in names))
    assert a.count() == a.select("movie_id").distinct().count() == CLEANERS["title_basics"](raw["title_basics"]).count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
