"""Round trips through the file, catalog and database sources.

Each test works in a fresh folder under the session's checkpoint folder.
The odd values below are made up for the tests.
"""

import os

from pyspark.sql import functions as F

from marquee.plans import pipeline, reports
from marquee.plans.cleaners import CLEANERS, RAW_TABLES
from marquee.sources import catalog
from marquee.sources.tables import raw_table
from marquee.sources.text_files import read_tsv, write_tsv
from marquee.sources.workspace import fresh_folder

ODD_VALUES = [
    ("a\tb", ' lead', 'say "hi"', "line\nbreak", "", None),
    ("\\N", "trail ", "back\\slash", "ünï 字 ع", "  ", "x,y"),
    ('"', '""', "\\", "\r\n", "tab\t", " nbsp "),
]
COLS = ["tconst", "ordering", "nconst", "category", "job", "characters"]


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_tsv_round_trip_keeps_odd_text(spark):
    df = spark.createDataFrame(ODD_VALUES, ", ".join(f"{c} string" for c in COLS))
    out = fresh_folder(spark, "tsv")
    write_tsv(df, out)
    back = read_tsv(spark, out, columns=COLS, multi_line=True)
    expected = [tuple(None if v == "\\N" else v for v in row) for row in ODD_VALUES]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(expected, key=repr)


def test_tsv_round_trip_of_raw_credits(spark, data_root):
    sf_dir = os.path.join(data_root, "odd")
    back = pipeline.raw_tsv_round_trip(spark, sf_dir)
    src = raw_table(spark, sf_dir, "title_principals").select(
        *[F.when(F.col(c) == F.lit("\\N"), F.lit(None)).otherwise(F.col(c)).alias(c) for c in COLS])
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_unquoted_reading_keeps_stray_quote(spark):
    folder = _local(fresh_folder(spark, "rawtsv"))
    os.makedirs(folder)
    with open(os.path.join(folder, "t.tsv"), "w") as fh:
        fh.write("a\tb\tc\n3\t\"open\tz\n")
    quoted = read_tsv(spark, folder, columns=["a", "b", "c"]).first()
    plain = read_tsv(spark, folder, columns=["a", "b", "c"], quote="").first()
    assert quoted.c is None
    assert tuple(plain) == ("3", '"open', "z")


def test_completeness_marker_only_and_missing(spark, sf001):
    folder = fresh_folder(spark, "complete")
    assert catalog.catalog_completeness(spark, folder).where("present").count() == 0
    raw = {n: raw_table(spark, sf001, n) for n in ["title_basics", "title_crew"]}
    pipeline.clean_catalog(spark, raw, folder)
    marker = os.path.join(_local(folder), "title_akas")
    os.makedirs(marker)
    open(os.path.join(marker, "_SUCCESS"), "w").close()
    out = {r.table_name: r.present for r in catalog.catalog_completeness(spark, folder).collect()}
    assert out == {n: n in ("title_basics", "title_crew") for n in RAW_TABLES}


def test_catalog_scan_skips_unreadable(spark, sf001):
    folder = fresh_folder(spark, "scan")
    raw = {n: raw_table(spark, sf001, n) for n in ["title_ratings", "name_basics"]}
    result = pipeline.clean_catalog(spark, raw, folder)
    bad = os.path.join(_local(folder), "garbage")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.parquet"), "wb") as fh:
        fh.write(b"not parquet at all")
    out = {r.table_name: r.rows for r in catalog.cleaned_catalog_scan(spark, folder).collect()}
    assert out == {name: clean for name, _, clean in result.counts}


def test_clean_all_replaces_and_load_or_clean_resumes(spark, sf001):
    folder = fresh_folder(spark, "resume")
    spark.range(5).write.parquet(f"{folder}/title_basics")
    expected = {r.table_name: r.clean_rows for r in pipeline.clean_all(spark, sf001, folder).collect()}
    assert spark.read.parquet(f"{folder}/title_basics").count() == expected["title_basics"]
    # a later run that stopped before committing one table leaves only pending output
    other = fresh_folder(spark, "resume2")
    pipeline.clean_catalog(spark, {"title_basics": raw_table(spark, sf001, "title_basics")}, other)
    pending = os.path.join(_local(other), "title_ratings", "_temporary", "0")
    os.makedirs(pending)
    open(os.path.join(pending, "part-0.parquet"), "wb").close()
    got = {r.table_name: r.rows for r in pipeline.load_or_clean(spark, sf001, other).collect()}
    assert got == expected
    again = {r.table_name: r.rows for r in pipeline.load_or_clean(spark, sf001, other).collect()}
    assert again == expected


def test_partitioned_export_prunes_by_year(spark, sf001):
    out = fresh_folder(spark, "by_year")
    back = pipeline.master_partitioned_export(spark, sf001, out)
    year = back.where("release_year is not null").first().release_year
    one = spark.read.parquet(f"{out}/release_year={year}")
    assert one.count() == back.where(F.col("release_year") == year).count()


def test_tsv_dumps_give_the_same_master_as_parquet(spark, data_root):
    from marquee.plans.cleaners import CLEANERS
    from marquee.plans.master import build_master
    from marquee.sources.tables import stored_table

    sf_dir = os.path.join(data_root, "odd")
    dumps = fresh_folder(spark, "dumps")
    raw = {}
    for name in RAW_TABLES:
        df = raw_table(spark, sf_dir, name)
        write_tsv(df, f"{dumps}/{name}.tsv")
        # a dump's \N means null, so the expected input reads it that way too
        raw[name] = df.select(*[F.when(F.col(c) == F.lit("\\N"), F.lit(None)).otherwise(F.col(c)).alias(c)
                                for c in df.columns])
    cleaned = fresh_folder(spark, "cleaned_from_tsv")
    counts = {r.table_name: r.clean_rows for r in pipeline.clean_all(spark, dumps, cleaned, fmt="tsv", multi_line=True).collect()}
    stored = {n: stored_table(spark, cleaned, n) for n in RAW_TABLES}
    got = pipeline.master_from_tables(stored)
    expected = build_master(*(CLEANERS[n](raw[n]) for n in
                              ["title_basics", "title_ratings", "title_crew", "title_principals", "title_akas"]))
    assert counts["title_basics"] == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_clean_all_stores_the_raw_null_profile(spark, sf001):
    from marquee.plans import reports

    out, prof = fresh_folder(spark, "cleaned_profiled"), fresh_folder(spark, "profile")
    pipeline.clean_all(spark, sf001, out, profile=True, profile_dir=prof).collect()
    stored = spark.read.parquet(prof)
    expected = reports.raw_null_profile(spark, sf001)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_load_or_clean_rebuilds_an_uncommitted_table(spark, sf001):
    folder = fresh_folder(spark, "half_written")
    expected = {r.table_name: r.clean_rows for r in pipeline.clean_all(spark, sf001, folder).collect()}
    # imitate a write stopped mid-commit: some data files in place, no success marker
    table = os.path.join(_local(folder), "title_principals")
    parts = sorted(f for f in os.listdir(table) if f.startswith("part-"))
    os.remove(os.path.join(table, "_SUCCESS"))
    if len(parts) > 1:
        os.remove(os.path.join(table, parts[0]))
    assert catalog.incomplete_tables(spark, folder) == ["title_principals"]
    got = {r.table_name: r.rows for r in pipeline.load_or_clean(spark, sf001, folder).collect()}
    assert got == expected
    assert catalog.incomplete_tables(spark, folder) == []


def test_upsert_equals_master_of_all_rows_for_any_split(spark, data_root):
    from marquee.plans import reports

    sf_dir = os.path.join(data_root, "odd")
    names = list(pipeline.MASTER_INPUTS)
    raw = {n: raw_table(spark, sf_dir, n) for n in names}
    # rows are split at random, so one title's rows land in several batches
    parts = {n: raw[n].randomSplit([0.5, 0.3, 0.2], seed=11) for n in names}
    state = fresh_folder(spark, "upsert_state")
    pipeline.store_master(spark, {n: parts[n][0] for n in names}, state)
    state2 = fresh_folder(spark, "upsert_state")
    pipeline.upsert_master(spark, state, {n: parts[n][1] for n in names}, state2)
    state3 = fresh_folder(spark, "upsert_state")
    # the last batch carries only credits and ratings
    got = pipeline.upsert_master(spark, state2, {n: parts[n][2] for n in ["title_principals", "title_ratings"]}, state3)
    partial = {n: parts[n][0].unionByName(parts[n][1]) for n in names}
    for n in ["title_principals", "title_ratings"]:
        partial[n] = partial[n].unionByName(parts[n][2])
    from marquee.plans.cleaners import CLEANERS

    expected = pipeline.master_from_tables({n: CLEANERS[n](df) for n, df in partial.items()})
    assert got.count() == got.select("movie_id").distinct().count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    full = pipeline.upsert_master(spark, state3, {n: parts[n][2] for n in ["title_basics", "title_crew", "title_akas"]},
                                  fresh_folder(spark, "upsert_state"))
    master = reports.movie_master(spark, sf_dir)
    assert full.exceptAll(master).count() == 0 and master.exceptAll(full).count() == 0


def test_upsert_state_holds_no_columns_that_the_master_ignores(spark, data_root):
    raw = {n: raw_table(spark, os.path.join(data_root, "sf0.001"), n) for n in pipeline.MASTER_INPUTS}
    first, second = fresh_folder(spark, "upsert_state"), fresh_folder(spark, "upsert_state")
    pipeline.store_master(spark, raw, first)
    pipeline.upsert_master(spark, first, {"title_ratings": raw["title_ratings"].limit(5)}, second)
    for state in (first, second):
        columns = {n: set(spark.read.parquet(f"{state}/survivors/{n}").columns) - {"part"} for n in raw}
        assert columns["title_principals"] == {"tconst", "ordering", "nconst", "category"}
        assert columns["title_akas"] == {"titleId", "ordering", "title", "region"}
        assert columns["title_crew"] == {"tconst", "directors"}


def test_completeness_is_the_same_for_any_spelling_of_the_folder(spark, sf001):
    folder = fresh_folder(spark, "spellings")
    pipeline.clean_catalog(spark, {"title_crew": raw_table(spark, sf001, "title_crew")}, folder)
    local = _local(folder)
    results = []
    for spelling in (folder, local, "file://" + local, local + "/"):
        results.append(sorted(tuple(r) for r in catalog.catalog_completeness(spark, spelling).collect()))
    assert all(r == results[0] for r in results)
    assert dict(results[0])["title_crew"] is True


def test_dump_without_quoting_keeps_titles_with_stray_quotes(spark, data_root):
    dump, wanted = fresh_folder(spark, "dump"), None
    for name in RAW_TABLES:
        raw = raw_table(spark, f"{data_root}/sf0.001", name)
        if name == "title_basics":
            # made up for the test: every title starts with a quote that nothing closes
            raw = raw.withColumn("primaryTitle", F.concat(F.lit('"'), "primaryTitle"))
            wanted = CLEANERS[name](raw)
        raw.write.options(sep="\t", header=True, nullValue="\\N", quote="", emptyValue="",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{dump}/{name}.tsv")
    got = pipeline.load_or_clean_tables(spark, dump, fresh_folder(spark, "cleaned"), fmt="tsv", quote="")["title_basics"]
    titles = lambda df: sorted(tuple(r) for r in df.select("tconst", "primaryTitle").collect())
    assert titles(got) == titles(wanted) and len(titles(got)) > 10
