"""Continuous cleaning of raw dump rows with Structured Streaming.

New raw files dropped into a source folder are cleaned as they arrive: each
row gets its table's row rules and conversions, and a key already emitted is
never emitted again (streaming deduplication keeps the seen keys in the state
store).  Progress and state live in the checkpoint folder, so a stopped job
restarts where it left off without losing or repeating rows, and the Parquet
sink's commit log makes the output exactly-once.

Deduplication state holds every key ever emitted, so the jobs below switch
a session that still uses the default in-memory state store to the RocksDB
provider (``prefer_disk_state``), which keeps state on local disk with only a
cache in memory.  A provider the caller chose is left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marquee.plans.cleaners import SPECS, TITLES
from marquee.plans.spec import TableSpec
from marquee.sources.text_files import text_schema
from marquee.sources.workspace import fresh_folder


IN_MEMORY_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, IN_MEMORY_STATE) == IN_MEMORY_STATE:
        spark.conf.set(key, DISK_STATE)


def raw_stream(
    spark: SparkSession,
    source_dir: str,
    columns: list[str] | StructType,
    file_glob: str | None = None,
    batch_bytes: int = 16 << 30,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Raw rows of the Parquet files arriving in ``source_dir``: all text, or as the schema given for ``columns``.

    A micro-batch takes about ``batch_bytes`` of files, or ``files_per_batch`` files if that is given.
    """
    schema = columns if isinstance(columns, StructType) else text_schema(columns)
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": batch_bytes}
    reader = spark.readStream.schema(schema).options(**limit)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


def cleaned_stream(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """The spec's rules, first-seen deduplication on its key, then its conversions."""
    kept = raw.where(spec.keep())
    ident = spec.identity_keys()
    keyed = kept
    key_names = []
    for name, expr in spec.key:
        if expr is None:
            key_names.append(name)
        else:
            keyed = keyed.withColumn(f"__key_{name}", expr())
            key_names.append(f"__key_{name}")
    deduped = keyed.dropDuplicates(key_names).drop(*[k for k in key_names if k not in ident])
    return spec.convert(deduped)


def start_clean_stream(
    raw: DataFrame,
    spec: TableSpec,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start cleaning ``raw`` into the Parquet table at ``sink_dir`` (append only)."""
    writer = (
        cleaned_stream(raw, spec)
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def genre_count_stream(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Running movie counts per whole genre string, each movie counted once."""
    movies = cleaned_stream(raw, spec)
    return movies.groupBy("genres").agg(F.count(F.lit(1)).alias("count"))


def start_genre_counts(
    raw: DataFrame, spec: TableSpec, sink_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Keep ``sink_dir`` holding the current per-genre counts.

    Each micro-batch replaces the folder with the complete counts, so
    re-running a batch after a restart rewrites the same result.
    """

    def replace(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(sink_dir)

    return (
        genre_count_stream(raw, spec)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(replace)
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- jobs over a raw location


def table_stream(
    spark: SparkSession, raw_dir: str, table: str, typed: bool = False, files_per_batch: int | None = None
) -> DataFrame:
    """The raw table ``<raw_dir>/<table>.parquet`` as a stream, all text or ``typed`` as it is stored.

    A table stored as one file is picked out of its folder by name; a table
    stored as a folder of part files is streamed from that folder, so files
    added to it later arrive as new batches.
    """
    path = f"{raw_dir.rstrip('/')}/{table}.parquet"
    stored = spark.read.parquet(path)
    columns = stored.schema if typed else stored.columns
    single_file = any(f.rstrip("/").endswith(f"/{table}.parquet") for f in stored.inputFiles())
    if single_file:
        return raw_stream(spark, raw_dir, columns, file_glob=f"{table}.parquet", files_per_batch=files_per_batch)
    return raw_stream(spark, path, columns, files_per_batch=files_per_batch)


def _run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def clean_table_stream(
    spark: SparkSession,
    raw_dir: str,
    table: str,
    sink_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Stream the raw table ``<raw_dir>/<table>.parquet`` through its cleaner.

    Runs until every file present has been processed, then returns the
    cleaned rows stored in ``sink_dir``.  Rerunning with the same folders
    resumes from the saved progress.
    """
    prefer_disk_state(spark)
    spec = SPECS[table]
    sink_dir = sink_dir or fresh_folder(spark, f"stream_{table}")
    checkpoint_dir = checkpoint_dir or f"{sink_dir}_checkpoint"
    raw = table_stream(spark, raw_dir, table)
    _run_to_end(start_clean_stream(raw, spec, sink_dir, checkpoint_dir))
    return spark.read.parquet(sink_dir)


def stream_clean_titles(
    spark: SparkSession, raw_dir: str, sink_dir: str | None = None, checkpoint_dir: str | None = None
) -> DataFrame:
    return clean_table_stream(spark, raw_dir, "title_basics", sink_dir, checkpoint_dir)


def stream_clean_ratings(
    spark: SparkSession, raw_dir: str, sink_dir: str | None = None, checkpoint_dir: str | None = None
) -> DataFrame:
    return clean_table_stream(spark, raw_dir, "title_ratings", sink_dir, checkpoint_dir)


def stream_top_genres(
    spark: SparkSession, raw_dir: str, k: int = 10, sink_dir: str | None = None
) -> DataFrame:
    """Stream raw titles into running genre counts, then report the top ``k``."""
    prefer_disk_state(spark)
    sink_dir = sink_dir or fresh_folder(spark, "stream_genre_counts")
    raw = table_stream(spark, raw_dir, "title_basics")
    _run_to_end(start_genre_counts(raw, TITLES, sink_dir, f"{sink_dir}_checkpoint"))
    counts = spark.read.parquet(sink_dir)
    return counts.orderBy(F.col("count").desc(), F.col("genres").asc_nulls_first()).limit(k)
