"""Batch pipelines: clean and store the catalogue, build and publish the master.

Row counts that a pipeline reports are gathered with ``DataFrame.observe`` in
the final stage of the write, so counting costs no second pass and stays
exact when tasks are retried.  Tables are
cleaned and written by concurrent Spark jobs, so a small table does not leave
the cluster idle while a large one runs.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import parse_int
from marquee.operators.profile import null_profile
from marquee.operators.sample import sample_rows
from marquee.plans import analytics as A
from marquee.plans.cleaners import ALTERNATE_TITLES, CLEANERS, RAW_TABLES, SPECS
from marquee.plans.master import MASTER_COLUMNS, MASTER_READS, MASTER_TABLES, build_master, master_from_raw
from marquee.plans.metrics import run_averages
from marquee.plans.reports import movie_master
from marquee.sources import jdbc
from marquee.sources.catalog import incomplete_tables
from marquee.sources.tables import raw_table, stored_table, table_path
from marquee.sources.text_files import read_csv_typed, read_tsv, write_csv, write_tsv
from marquee.sources.workspace import fresh_folder, stored

log = logging.getLogger(__name__)

CLEAN_REPORT_SCHEMA = "table_name string, raw_rows bigint, clean_rows bigint"
PIPELINE_RUN_SCHEMA = (
    "test_id string, parameter string, value string, execution_time double, row_count bigint, "
    "throughput double, success boolean, table_name string"
)
CLEANING_RUN_SCHEMA = (
    "test_id string, parameter string, value string, execution_time double, rows bigint, "
    "throughput double, sample_fraction double"
)
QUERY_TIMING_SCHEMA = "query string, storage_type string, iteration int, seconds double, returned_rows bigint"


def _count_metric(name: str) -> tuple[Observation, F.Column]:
    return Observation(name), F.count(F.lit(1)).alias("rows")


# ---------------------------------------------------------------- clean and store


@dataclass
class CleanResult:
    """Outcome of cleaning the catalogue: counts per table and failures."""

    counts: list[tuple[str, int, int]] = field(default_factory=list)
    failures: dict[str, str] = field(default_factory=dict)
    profiles: dict[str, DataFrame] = field(default_factory=dict)


def _clean_one(spark: SparkSession, raw: DataFrame, name: str, out_dir: str) -> tuple[str, int, int]:
    """Clean and store one table; its raw and cleaned row counts.

    The cleaned count is observed in the final stage of the write, where each
    task's update is applied once even when tasks are retried.  The raw count
    is its own action (answered from file footers for Parquet): observed before
    the shuffle it could count twice if a lost executor forced that stage to rerun.
    """
    clean_obs, clean_metric = _count_metric(f"clean_{name}")
    cleaned = CLEANERS[name](raw).observe(clean_obs, clean_metric)
    cleaned.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
    return name, raw.count(), int(clean_obs.get["rows"])


def clean_catalog(
    spark: SparkSession,
    raw_tables: dict[str, DataFrame],
    out_dir: str,
    profile: bool = False,
    parallelism: int = 7,
) -> CleanResult:
    """Clean every given raw table and store it as ``<out_dir>/<table>``.

    Each folder is replaced.  A table that fails is recorded in ``failures``
    and the others still finish.  The tables are cleaned by up to
    ``parallelism`` concurrent Spark jobs.  With ``profile`` the null profile
    of every raw table is returned as well (lazy).
    """
    result = CleanResult()
    if profile:
        result.profiles = {n: null_profile(df, n) for n, df in raw_tables.items()}

    def run(name: str):
        try:
            return _clean_one(spark, raw_tables[name], name, out_dir)
        except Exception as err:  # report and skip the failing table
            log.error("cleaning %s failed: %s", name, err)
            return name, err

    names = [n for n in RAW_TABLES if n in raw_tables]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        outcomes = list(pool.map(run, names))
    for outcome in outcomes:
        if len(outcome) == 3:
            result.counts.append(outcome)
        else:
            result.failures[outcome[0]] = str(outcome[1])
    return result


def read_raw_catalog(
    spark: SparkSession, raw_dir: str, fmt: str = "parquet", multi_line: bool = False, quote: str = '"'
) -> dict[str, DataFrame]:
    """The seven raw tables from ``raw_dir``, as Parquet or as ``<table>.tsv`` dumps.

    Dumps are read with every column as nullable text and ``\\N`` as null;
    ``multi_line`` allows quoted values that span lines, and ``quote=''`` reads
    dumps that quote nothing (see ``read_tsv``).
    """
    if fmt == "tsv":
        return {n: read_tsv(spark, f"{raw_dir.rstrip('/')}/{n}.tsv", quote=quote, multi_line=multi_line) for n in RAW_TABLES}
    return {n: raw_table(spark, raw_dir, n) for n in RAW_TABLES}


def master_from_dump_files(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The movie master straight from published dumps: ``<table>.tsv``, tab-separated and without quoting."""
    return master_from_raw({t: read_tsv(spark, table_path(dump_dir, t, ".tsv"), SPECS[t].columns, quote="") for t in MASTER_TABLES})


def clean_all(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    profile: bool = False,
    fmt: str = "parquet",
    profile_dir: str | None = None,
    multi_line: bool = False,
    quote: str = '"',
) -> DataFrame:
    """Clean and store all seven raw tables; one row of counts per stored table.

    With ``profile`` the raw tables' null profile is produced first: stored as
    Parquet at ``profile_dir`` when given, otherwise printed.  Tables that fail
    to clean are logged and left out of the returned counts.  ``fmt='tsv'``
    reads ``<table>.tsv`` dumps; ``multi_line`` is needed only when quoted
    values span lines, and costs splitting each dump file across tasks;
    ``quote=''`` is for dumps that quote nothing.
    """
    out_dir = out_dir or fresh_folder(spark, "cleaned")
    raw = read_raw_catalog(spark, raw_dir, fmt, multi_line, quote)
    if profile:
        profiles = [null_profile(df, name) for name, df in raw.items()]
        combined = profiles[0]
        for p in profiles[1:]:
            combined = combined.unionByName(p)
        if profile_dir:
            combined.write.mode("overwrite").parquet(profile_dir)
        else:
            combined.orderBy("table_name", "column_name").show(sum(len(df.columns) for df in raw.values()), truncate=False)
    result = clean_catalog(spark, raw, out_dir)
    return spark.createDataFrame(sorted(result.counts), CLEAN_REPORT_SCHEMA)


def load_or_clean_tables(
    spark: SparkSession, raw_dir: str, cleaned_dir: str, fmt: str = "parquet", quote: str = '"'
) -> dict[str, DataFrame]:
    """The stored cleaned tables, rebuilding all seven first when any is missing.

    A table counts as stored when its folder holds Parquet data and its write
    committed, so a run stopped midway is rebuilt instead of read half-written.
    """
    missing = incomplete_tables(spark, cleaned_dir)
    if missing:
        log.info("cleaned tables missing (%s): rebuilding the catalogue", ", ".join(missing))
        result = clean_catalog(spark, read_raw_catalog(spark, raw_dir, fmt, quote=quote), cleaned_dir)
        if result.failures:
            raise RuntimeError(f"cleaning failed for: {sorted(result.failures)}")
    return {n: stored_table(spark, cleaned_dir, n) for n in RAW_TABLES}


def load_or_clean(
    spark: SparkSession, raw_dir: str, cleaned_dir: str | None = None, fmt: str = "parquet", quote: str = '"'
) -> DataFrame:
    """``(table_name, rows)`` of the cleaned catalogue, reused or rebuilt."""
    cleaned_dir = cleaned_dir or fresh_folder(spark, "cleaned")
    tables = load_or_clean_tables(spark, raw_dir, cleaned_dir, fmt, quote)
    counts = [(n, tables[n].count()) for n in RAW_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def master_from_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return build_master(
        tables["title_basics"],
        tables.get("title_ratings"),
        tables.get("title_crew"),
        tables.get("title_principals"),
        tables.get("title_akas"),
    )


# ---------------------------------------------------------------- publish


@dataclass
class PublishResult:
    table: str
    rows: int
    seconds: float
    read_back: DataFrame


def publish_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    connections: int = 32,
) -> PublishResult:
    """Build the master, replace database ``table`` with it and read it back.

    The master is first stored by all tasks; ``connections`` tasks then write it to
    the database, so few connections do not slow the joins down, and a lost one
    does not repeat them.  ``seconds`` times build, count and write together.
    Reading back uses as many connections, up to one for each core.
    """
    obs, metric = _count_metric("published")
    start = time.perf_counter()
    master = stored(master_from_tables(tables).observe(obs, metric), "published")
    jdbc.write_table(master, url, table, properties, num_partitions=connections)
    rows = int(obs.get["rows"])
    seconds = time.perf_counter() - start
    log.info("published %d rows to %s in %.1f s", rows, table, seconds)
    slices = min(connections, spark.sparkContext.defaultParallelism)
    back = jdbc.read_table_balanced(spark, url, table, "votes", slices, properties, spread="title")
    back = jdbc.normalise_names(back, list(MASTER_COLUMNS))
    return PublishResult(table, rows, seconds, back)


def publish_master(
    spark: SparkSession,
    raw_dir: str,
    cleaned_dir: str | None = None,
    url: str | None = None,
    table: str = "movie_master",
    properties: dict[str, str] | None = None,
    fmt: str = "parquet",
    quote: str = '"',
) -> DataFrame:
    """Reuse or rebuild the cleaned tables, publish the master, return it read back."""
    if url is None:
        url, properties = jdbc.default_connection(spark)
    cleaned_dir = cleaned_dir or fresh_folder(spark, "cleaned")
    tables = load_or_clean_tables(spark, raw_dir, cleaned_dir, fmt, quote)
    return publish_tables(spark, tables, url, table, properties).read_back


def jdbc_partitioned_read(
    spark: SparkSession,
    raw_dir: str,
    url: str | None = None,
    table: str = "movie_master",
    column: str = "votes",
    slices: int = 8,
    properties: dict[str, str] | None = None,
    lower: int | None = None,
    upper: int | None = None,
) -> DataFrame:
    """Publish the master, then read it back in parallel slices of ``column``.

    The slices hold about equally many rows.  ``lower`` and ``upper``, if given,
    ask for slices of equal width between them instead; one left out is the
    database's own MIN or MAX of the column.  Rows outside them are read as well.
    """
    if url is None:
        url, properties = jdbc.default_connection(spark)
    publish_master(spark, raw_dir, url=url, table=table, properties=properties)
    if lower is None and upper is None:
        return jdbc.normalise_names(jdbc.read_table_balanced(spark, url, table, column, slices, properties, spread="title"), list(MASTER_COLUMNS))
    if lower is None or upper is None:
        lowest, highest = jdbc.column_bounds(spark, url, table, column, properties)
        lower, upper = lowest if lower is None else lower, highest if upper is None else upper
    sliced = jdbc.read_table_sliced(spark, url, table, column, lower, upper, slices, properties)
    return jdbc.normalise_names(sliced, list(MASTER_COLUMNS))


def jdbc_export_people(
    spark: SparkSession,
    raw_dir: str,
    url: str | None = None,
    table: str = "people",
    properties: dict[str, str] | None = None,
    connections: int = 32,
) -> DataFrame:
    """Store the cleaned people (lists as JSON text) in a database table, read back."""
    if url is None:
        url, properties = jdbc.default_connection(spark)
    people = CLEANERS["name_basics"](raw_table(spark, raw_dir, "name_basics"))
    jdbc.write_table(people, url, table, properties, num_partitions=connections)
    back = jdbc.read_table(spark, url, table, properties)
    return jdbc.normalise_names(back, ["nconst", "primaryName", "primaryProfession", "knownForTitles"])


# ---------------------------------------------------------------- cleaning entry point


def clean_and_build_master(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None, preview_rows: int = 5, fmt: str = "parquet", quote: str = '"'
) -> DataFrame:
    """Clean and store all tables, then build the master from the stored tables.

    Prints the master's schema and a preview.  Fails when the titles could not
    be cleaned; any other table that failed counts as empty.
    """
    out_dir = out_dir or fresh_folder(spark, "cleaned")
    result = clean_catalog(spark, read_raw_catalog(spark, raw_dir, fmt, quote=quote), out_dir)
    if "title_basics" in result.failures:
        raise RuntimeError(f"titles could not be cleaned: {result.failures['title_basics']}")
    tables = {n: stored_table(spark, out_dir, n) for n, _, _ in result.counts}
    master = master_from_tables(tables)
    master.printSchema()
    master.orderBy("movie_id").show(preview_rows, truncate=False)
    return master


# ---------------------------------------------------------------- partitioned export


def export_master_by_year(master: DataFrame, out_dir: str) -> None:
    """Write the master with ``release_year``, one folder per year, replacing ``out_dir``.

    A rebalance on the year sends each year's rows to few tasks, so each task
    writes few files, and adaptive execution splits a year that holds most of
    the movies into advisory-size pieces instead of giving it to one task.
    Unlike range partitioning, this needs no sampling pass over the master.
    """
    with_year = master.withColumn("release_year", parse_int("year"))
    (
        with_year.hint("rebalance", "release_year")
        .write.mode("overwrite")
        .partitionBy("release_year")
        .parquet(out_dir)
    )


def master_partitioned_export(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the master split by release year and return the stored rows."""
    out_dir = out_dir or fresh_folder(spark, "master_by_year")
    export_master_by_year(movie_master(spark, raw_dir), out_dir)
    return spark.read.parquet(out_dir).select(*MASTER_COLUMNS, "release_year")


# ---------------------------------------------------------------- upsert

# Raw tables the master reads, and each one's title id column.
MASTER_INPUTS: dict[str, str] = {
    "title_basics": "tconst",
    "title_ratings": "tconst",
    "title_crew": "tconst",
    "title_principals": "tconst",
    "title_akas": "titleId",
}


def merge_master(current: DataFrame, updates: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """The stored master with ``updates`` merged in by movie id.

    Movies in ``touched`` (default: those in ``updates``) are replaced by their
    rows in ``updates``, or dropped if they have none there; others stay.  One
    shuffle on movie_id (an anti join) and a union.
    """
    cols = list(MASTER_COLUMNS)
    touched = touched if touched is not None else updates.select("movie_id")
    kept = current.join(touched.select("movie_id").distinct(), "movie_id", "left_anti").select(*cols)
    return kept.unionByName(updates.select(*cols))


def _master_reads(name: str) -> list[str]:
    """The columns of the cleaned table ``name`` that the master is built from."""
    return MASTER_READS.get(name) or [column for column, _ in SPECS[name].outputs]


def _surviving(name: str, raw: DataFrame) -> DataFrame:
    """One raw row per key, with only the columns that decide what the master reads."""
    return SPECS[name].dedup_raw(raw.select(*SPECS[name].raw_columns(raw, _master_reads(name))))


def _master_of_survivors(survivors: dict[str, DataFrame]) -> DataFrame:
    return master_from_tables({n: SPECS[n].convert_columns(df, _master_reads(n)) for n, df in survivors.items()})


def store_master(spark: SparkSession, raw_tables: dict[str, DataFrame], state_dir: str) -> None:
    """Build the master from raw tables and store it with its upsert state.

    ``<state_dir>/master`` holds the master; ``<state_dir>/survivors/<table>``
    holds each input table's surviving raw row per key (all parts but ``stale``), without columns
    that the master does not depend on, such as character lists.  Keeping the smallest
    raw row is associative, so a later batch only needs these survivors, not
    the whole raw history, to give exactly the result of cleaning everything.
    """
    for name in MASTER_INPUTS:
        _surviving(name, raw_tables[name]).write.mode("overwrite").parquet(f"{state_dir}/survivors/{name}/part=changed")
    stored = {n: spark.read.parquet(f"{state_dir}/survivors/{n}/part=changed") for n in MASTER_INPUTS}
    _master_of_survivors(stored).write.mode("overwrite").parquet(f"{state_dir}/master")


def upsert_master(spark: SparkSession, state_dir: str, batch: dict[str, DataFrame], new_state_dir: str) -> DataFrame:
    """Merge a batch of raw rows into the master stored at ``state_dir``.

    Only titles the batch touches are recomputed: their old survivors and the
    batch's rows are deduplicated together, and their master rows rebuilt and
    swapped into the stored master.  One join (null ids compared null-safely) parts the old
    survivors into those that are kept and ``stale`` ones, which the recomputed ones replace.
    Each part and the touched ids are written once under ``new_state_dir`` and read back by every
    later step, so nothing is computed twice and lineage stays short.  The new state is a new version
    (a folder cannot be rewritten while it is read); the merged master is
    returned as read back.  The result equals the master of all rows ever
    merged, whatever titles a batch touches.
    """
    ids = [batch[n].select(F.col(c).alias("__id")) for n, c in MASTER_INPUTS.items() if n in batch]
    touched_ids = ids[0]
    for more in ids[1:]:
        touched_ids = touched_ids.unionByName(more)
    touched_ids.distinct().write.mode("overwrite").parquet(f"{new_state_dir}/touched")
    touched = spark.read.parquet(f"{new_state_dir}/touched")

    stale = touched.withColumn("part", F.lit("stale"))

    changed = {}
    for name, column in MASTER_INPUTS.items():
        old = spark.read.parquet(f"{state_dir}/survivors/{name}").where("part <> 'stale'").drop("part")
        folder = f"{new_state_dir}/survivors/{name}"
        parted = old.join(stale, old[column].eqNullSafe(stale["__id"]), "left").select(*old.columns, F.coalesce("part", F.lit("kept")).alias("part"))
        parted.write.mode("overwrite").partitionBy("part").parquet(folder)
        candidates = spark.read.schema(parted.schema).parquet(folder).where("part = 'stale'").drop("part")
        if name in batch:
            candidates = candidates.unionByName(batch[name].select(*old.columns))
        _surviving(name, candidates).write.mode("overwrite").parquet(f"{folder}/part=changed")
        changed[name] = spark.read.parquet(f"{folder}/part=changed")
    updates = _master_of_survivors(changed)
    current = spark.read.parquet(f"{state_dir}/master")
    touched_movies = touched.where(F.col("__id").isNotNull()).select(F.col("__id").alias("movie_id"))
    merge_master(current, updates, touched_movies).write.mode("overwrite").parquet(f"{new_state_dir}/master")
    return spark.read.parquet(f"{new_state_dir}/master")


# ---------------------------------------------------------------- sampled cleaning


def sampled_clean_count_of(raw_akas: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Clean a Bernoulli sample of the raw alternate titles; one row, clean_rows."""
    sampled = sample_rows(raw_akas, fraction, seed)
    return ALTERNATE_TITLES.apply(sampled).agg(F.count(F.lit(1)).alias("clean_rows"))


def sampled_clean_count(spark: SparkSession, raw_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return sampled_clean_count_of(raw_table(spark, raw_dir, "title_akas"), fraction, seed)


# ---------------------------------------------------------------- timed runs


def _append(spark: SparkSession, rows: list[tuple], schema: str, log_dir: str | None) -> DataFrame:
    record = spark.createDataFrame(rows, schema)
    if log_dir:
        record.write.mode("append").parquet(log_dir)
    return record


def timed_publish_run(
    spark: SparkSession,
    raw_dir: str,
    parameter: str = "cores",
    value: str = "8",
    test_id: str | None = None,
    run_log: str | None = None,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    fmt: str = "parquet",
    quote: str = '"',
) -> DataFrame:
    """Time one build-count-publish run and append its record to ``run_log``."""
    test_id = test_id or time.strftime("%Y%m%d_%H%M%S")
    if url is None:
        url, properties = jdbc.default_connection(spark)
    table = f"full_pipeline_{parameter}_{value}_{test_id}"
    run_log = run_log or fresh_folder(spark, "pipeline_runs")
    try:
        tables = load_or_clean_tables(spark, raw_dir, fresh_folder(spark, "cleaned"), fmt, quote)
        result = publish_tables(spark, tables, url, jdbc.quoted(spark, url, table), properties)
        secs = result.seconds
        row = (test_id, parameter, value, secs, result.rows,
               result.rows / secs if secs > 0 else 0.0, True, table)
    except Exception as err:  # a failed run is recorded, not raised
        log.error("publish run failed: %s", err)
        row = (test_id, parameter, value, None, None, 0.0, False, None)
    return _append(spark, [row], PIPELINE_RUN_SCHEMA, run_log)


def timed_cleaning_run(
    spark: SparkSession,
    raw_dir: str,
    parameter: str = "cores",
    value: str = "8",
    test_id: str | None = None,
    fraction: float = 0.2,
    run_log: str | None = None,
    fmt: str = "parquet",
    quote: str = '"',
) -> DataFrame:
    """Time one sample-and-clean run of the alternate titles and log it."""
    test_id = test_id or time.strftime("%Y%m%d_%H%M%S")
    run_log = run_log or fresh_folder(spark, "cleaning_runs")
    start = time.perf_counter()
    akas = read_raw_catalog(spark, raw_dir, fmt, quote=quote)["title_akas"]
    rows = int(sampled_clean_count_of(akas, fraction).first()["clean_rows"])
    secs = time.perf_counter() - start
    row = (test_id, parameter, value, secs, rows, rows / secs if secs > 0 else 0.0, float(fraction))
    return _append(spark, [row], CLEANING_RUN_SCHEMA, run_log)


def report_queries(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five analytic reports over stored cleaned tables."""
    titles, ratings = tables["title_basics"], tables["title_ratings"]
    return {
        "title_count": A.title_count(titles),
        "high_ratings": A.high_ratings(ratings),
        "popular_titles": A.popular_titles(titles, ratings),
        "titles_by_year_range": A.titles_by_year_range(titles),
        "top_genres": A.top_genres(titles),
    }


def run_fully(df: DataFrame) -> int:
    """Execute ``df`` to the end without shipping rows to the driver; its row count."""
    obs, metric = _count_metric("fetched")
    df.observe(obs, metric).write.format("noop").mode("overwrite").save()
    return int(obs.get["rows"])


def timed_query_suite(
    spark: SparkSession,
    raw_dir: str,
    iterations: int = 3,
    storage_type: str = "ssd",
    cleaned_dir: str | None = None,
    timing_log: str | None = None,
) -> DataFrame:
    """Run each report ``iterations`` times over stored cleaned tables and log timings.

    Each execution runs the whole query to its last row (a no-op sink, with
    the row count observed), so a large result never travels to the driver.
    """
    cleaned_dir = cleaned_dir or fresh_folder(spark, "cleaned")
    timing_log = timing_log or fresh_folder(spark, "query_timings")
    tables = load_or_clean_tables(spark, raw_dir, cleaned_dir)
    records = []
    for name, df in report_queries(tables).items():
        for i in range(1, iterations + 1):
            start = time.perf_counter()
            rows = run_fully(df)
            records.append((name, storage_type, i, time.perf_counter() - start, rows))
    return _append(spark, records, QUERY_TIMING_SCHEMA, timing_log)


# ---------------------------------------------------------------- exports and round trips


def raw_tsv_round_trip(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export raw credits as a tab-separated dump and read it back as all text."""
    out_dir = out_dir or fresh_folder(spark, "principals_tsv")
    credits = raw_table(spark, raw_dir, "title_principals")
    write_tsv(credits, out_dir)
    return read_tsv(spark, out_dir, columns=credits.columns, multi_line=True)


def title_rejects(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw title rows the movie cleaner drops, with reasons; return them."""
    out_dir = out_dir or fresh_folder(spark, "title_rejects")
    A.title_rejects(raw_table(spark, raw_dir, "title_basics")).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


AVERAGES_TYPES = {
    "parameter": "string",
    "value": "string",
    "runs": "bigint",
    "execution_time": "double",
    "throughput": "double",
}


def export_run_summary_csv(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-setting run averages as CSV with a header; return them read back."""
    out_dir = out_dir or fresh_folder(spark, "run_averages_csv")
    runs = spark.read.parquet(f"{raw_dir.rstrip('/')}/pipeline_runs.parquet")
    write_csv(run_averages(runs), out_dir)
    return read_csv_typed(spark, out_dir, AVERAGES_TYPES)


def load_average_results(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Read per-setting averages from header-bearing CSV folders, one per source.

    ``files`` maps a source label to a folder.  A file without a throughput
    column reads back with null throughput.
    """
    wanted = {"parameter": "string", "value": "string", "execution_time": "double", "throughput": "double"}
    frames = [
        read_csv_typed(spark, path, wanted).select(F.lit(source).alias("source"), *wanted)
        for source, path in files.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

