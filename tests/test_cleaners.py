"""Edge cases of the seven cleaners on small hand-built raw rows.

All rows here are made up for the tests; they mimic the dirt of real dumps.
"""

from pyspark.sql import functions as F

from marquee.plans import cleaners as C
from marquee.plans.spec import TableSpec


def raw(spark, spec: TableSpec, rows):
    cols = list(spec.columns)
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"`{c}` string" for c in cols))


def movie(**kw):
    base = dict(tconst="tt1", titleType="movie", primaryTitle="t", originalTitle="o", isAdult="0",
                startYear="2000", endYear=None, runtimeMinutes="90", genres="Drama")
    base.update(kw)
    return base


def test_titles_year_bounds_and_types(spark):
    rows = [movie(tconst=f"tt{i}", startYear=y) for i, y in enumerate(
        ["1900", "2025", "1899", "2026", "n/a", None, " 1999", "1999.0", "\\N", "+2001"])]
    rows += [movie(tconst="tt50", titleType="Movie"), movie(tconst="tt51", titleType=" movie"),
             movie(tconst="tt52", titleType="short"), movie(tconst="tt53", titleType=None)]
    out = {r.tconst: r.startYear for r in C.clean_titles(raw(spark, C.TITLES, rows)).collect()}
    assert out == {"tt0": "1900", "tt1": "2025", "tt6": " 1999", "tt7": "1999.0", "tt9": "+2001"}


def test_titles_blank_rules_and_title_case(spark):
    rows = [
        movie(tconst="tt1", primaryTitle=" sPIDER-man II "),
        movie(tconst="tt2", primaryTitle="   "),
        movie(tconst="tt3", primaryTitle=""),
        movie(tconst="tt4", primaryTitle=None),
        movie(tconst="", primaryTitle="x"),
        movie(tconst=None, primaryTitle="x"),
    ]
    out = {r.tconst: r.primaryTitle for r in C.clean_titles(raw(spark, C.TITLES, rows)).collect()}
    assert out == {"tt1": "Spider-man Ii", "tt2": ""}
    assert C.clean_titles(raw(spark, C.TITLES, rows)).columns == [
        "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "runtimeMinutes", "genres"]


def test_titles_one_row_per_key_smallest_raw_row(spark):
    rows = [movie(tconst="tt1", primaryTitle="b"), movie(tconst="tt1", primaryTitle="a"),
            movie(tconst="tt1", primaryTitle="a", startYear="1800")]
    out = C.clean_titles(raw(spark, C.TITLES, rows)).collect()
    assert [(r.tconst, r.primaryTitle) for r in out] == [("tt1", "A")]


def test_ratings_rules(spark):
    vals = [("tt1", "0", "5"), ("tt2", "10.0", "5"), ("tt3", "10.5", "5"), ("tt4", "-0.5", "5"),
            ("tt5", "x", "5"), ("tt6", "NaN", "5"), ("tt7", " 7.5", "5"), ("tt8", "8", "0"),
            ("tt9", "8", None), ("tt10", "8", "1,250"), ("tt11", "8", "3000000000"), ("tt12", "8", "-4"),
            (None, "5.0", "3"), (None, "6.0", "4"), ("tt13", "Infinity", "5"), ("tt14", "1e1", "5")]
    df = raw(spark, C.RATINGS, [dict(tconst=a, averageRating=b, numVotes=c) for a, b, c in vals])
    out = {r.tconst: (r.movieRating, r.numVotes) for r in C.clean_ratings(df).collect()}
    assert out == {"tt1": (0.0, 5), "tt2": (10.0, 5), "tt7": (7.5, 5), None: (5.0, 3)}


def test_people_lists(spark):
    rows = [
        dict(nconst="nm1", primaryName=" Ada Vale ", primaryProfession=None, knownForTitles=None),
        dict(nconst="nm2", primaryName="  ", primaryProfession="a,,b,", knownForTitles="tt1, tt2"),
        dict(nconst="nm3", primaryName="", primaryProfession="x", knownForTitles="y"),
        dict(nconst=None, primaryName="z", primaryProfession="x", knownForTitles="y"),
        dict(nconst="nm4", primaryName="p", primaryProfession="", knownForTitles=""),
    ]
    out = {r.nconst: (r.primaryName, r.primaryProfession, r.knownForTitles)
           for r in C.clean_people(raw(spark, C.PEOPLE, rows)).collect()}
    assert out == {
        "nm1": ("Ada Vale", ["Unknown"], []),
        "nm2": ("", ["a", "", "b", ""], ["tt1", " tt2"]),
        "nm4": ("p", ["Unknown"], []),
    }


def test_alternate_titles_ordering_collision_and_defaults(spark):
    rows = [
        dict(titleId="tt1", ordering="1", title="B", region="", types=""),
        dict(titleId="tt1", ordering="01", title="A", region="us", types="tv,"),
        dict(titleId="tt1", ordering="x", title=" C ", region=None, types=None),
        dict(titleId="tt1", ordering="12.7", title="D", region="US", types="dvd,tv"),
        dict(titleId="tt1", ordering="3000000000", title="E", region="FR", types="a"),
    ]
    out = sorted(
        ((r.ordering if r.ordering is not None else -1), r.title, r.region, r.types)
        for r in C.clean_alternate_titles(raw(spark, C.ALTERNATE_TITLES, rows)).collect()
    )
    # The raw ordering text is compared first: '01' sorts before '1', so the
    # '01' row wins the (tt1, 1) key; 'x' and the 32-bit overflow share the null
    # ordering, and '3000000000' sorts before 'x'.
    assert out == [(-1, "E", "FR", ["a"]), (1, "A", "us", ["tv", ""]), (12, "D", "US", ["dvd", "tv"])]


def test_crew_lists(spark):
    rows = [dict(tconst="tt1", directors="a,, b,", writers=None), dict(tconst="", directors="x", writers="y")]
    out = [(r.tconst, r.directors, r.writers) for r in C.clean_crew(raw(spark, C.CREW, rows)).collect()]
    assert out == [("tt1", ["a", "", " b", ""], [])]


def test_episodes_null_test_on_raw_text(spark):
    rows = [
        dict(tconst="tt1", parentTconst="tt9", seasonNumber=None, episodeNumber="1"),
        dict(tconst="tt2", parentTconst="tt9", seasonNumber="x", episodeNumber="n/a"),
        dict(tconst="tt3", parentTconst="tt9", seasonNumber="12.7", episodeNumber="01"),
        dict(tconst="tt4", parentTconst="tt9", seasonNumber="3000000000", episodeNumber=" 3"),
        dict(tconst="tt5", parentTconst="", seasonNumber="1", episodeNumber="1"),
        dict(tconst="tt6", parentTconst="tt9", seasonNumber="", episodeNumber="1"),
    ]
    out = {r.tconst: (r.seasonNumber, r.episodeNumber) for r in C.clean_episodes(raw(spark, C.EPISODES, rows)).collect()}
    assert out == {"tt2": (None, None), "tt3": (12, 1), "tt4": (None, 3), "tt6": (None, 1)}


def test_credits_conversions(spark):
    rows = [
        dict(tconst="tt1", ordering="1", nconst="nm1", category=" actor ", job="", characters='["A","B"]'),
        dict(tconst="tt1", ordering="2", nconst="nm1", category="Actor", job=" j ", characters='["Doe, Jo"]'),
        dict(tconst="tt1", ordering="3", nconst="nm1", category="self", job=None, characters="[]"),
        dict(tconst="tt1", ordering="4", nconst="nm1", category="x", job="\\N", characters=None),
        dict(tconst="tt1", ordering="5", nconst="nm1", category="", job=None, characters=None),
        dict(tconst="tt1", ordering="5", nconst=None, category="x", job=None, characters=None),
        dict(tconst="tt1", ordering="6", nconst="nm1", category="x", job=None, characters='["a\\"b"]'),
    ]
    out = {r.ordering: (r.category, r.job, r.characters) for r in C.clean_credits(raw(spark, C.CREDITS, rows)).collect()}
    assert out == {
        1: ("actor", None, ["A", "B"]),
        2: ("Actor", "j", ["Doe", " Jo"]),
        3: ("self", None, [""]),
        4: ("x", "\\N", None),
        6: ("x", None, ["a\\b"]),
    }


def test_keys_unique_and_partitioning_independent(spark, sf001):
    from marquee.sources.tables import raw_table

    for name, spec in C.SPECS.items():
        rawdf = raw_table(spark, sf001, name)
        a = spec.apply(rawdf)
        b = spec.apply(rawdf.repartition(5).sortWithinPartitions(F.rand(3)))
        keys = [k for k, _ in spec.key]
        assert a.groupBy(*keys).count().where("count > 1").count() == 0, name
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_pruned_cleaning_equals_full_cleaning(spark, data_root):
    import os

    from marquee.sources.tables import raw_table

    sf_dir = os.path.join(data_root, "odd")
    cases = {
        "title_principals": ["tconst", "ordering", "nconst", "category"],
        "title_akas": ["titleId", "ordering", "title", "region"],
        "title_basics": ["tconst", "primaryTitle"],
        "title_crew": ["tconst", "directors"],
        "name_basics": ["nconst"],
        "title_ratings": ["tconst", "movieRating"],
    }
    for name, cols in cases.items():
        rawdf = raw_table(spark, sf_dir, name)
        full = C.SPECS[name].apply(rawdf).select(*cols)
        pruned = C.SPECS[name].apply_columns(rawdf, cols)
        assert full.exceptAll(pruned).count() == 0 and pruned.exceptAll(full).count() == 0, name
