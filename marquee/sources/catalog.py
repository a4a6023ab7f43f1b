"""A folder of stored tables: one Parquet folder per table, named after it.

Listing uses Spark's own file index (the ``binaryFile`` source with only the
``path`` column selected, so no file content is read), which works the same
on a local disk, HDFS or an object store and lists in parallel when a catalog
holds many files.
"""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.cleaners import RAW_TABLES

log = logging.getLogger(__name__)


# A URI's scheme and authority ("hdfs://namenode:8020", "s3a://bucket", "file:").
SCHEME_AND_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _path_part(folder: str) -> str:
    """The folder's path without scheme and authority, as listed paths will show it."""
    folder = folder.rstrip("/")
    if not re.match(SCHEME_AND_AUTHORITY, folder):
        folder = os.path.abspath(folder)
    return re.sub(SCHEME_AND_AUTHORITY, "", folder) or "/"


def listed_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """``(table_name, path)`` of every data file below ``folder``.

    ``table_name`` is the first folder level under ``folder``.  Paths are
    compared without scheme and authority, so however Spark qualifies the
    folder (``hdfs:///x`` listed as ``hdfs://namenode:8020/x``) the levels line
    up.  Hidden and marker files (names starting with '_' or '.') are never
    listed, so a folder holding only a success marker holds no data file.  A
    missing folder gives no rows.
    """
    root = _path_part(folder).rstrip("/") + "/"
    try:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true")
            .load(folder)
            .select("path")
        )
    except AnalysisException:
        return spark.createDataFrame([], "table_name string, path string")
    local = F.regexp_replace(F.col("path"), SCHEME_AND_AUTHORITY, "")
    rest = F.substr(local, F.lit(len(root) + 1))
    return files.where(F.startswith(local, F.lit(root)) & (F.instr(rest, "/") > 0)).select(
        F.substring_index(rest, "/", 1).alias("table_name"), "path"
    )


def catalog_completeness(
    spark: SparkSession, folder: str, required: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """``(table_name, present)`` for each required table.

    A table is present when its subfolder holds at least one Parquet data file;
    extra subfolders are ignored and a missing ``folder`` makes all absent.
    """
    found = listed_files(spark, folder, "*.parquet").select("table_name").distinct().withColumn(
        "present", F.lit(True)
    )
    names = spark.createDataFrame([(n,) for n in required], "table_name string")
    return names.join(found, "table_name", "left").select(
        "table_name", F.coalesce(F.col("present"), F.lit(False)).alias("present")
    )


def missing_tables(spark: SparkSession, folder: str, required: Sequence[str] = RAW_TABLES) -> list[str]:
    """Names of required tables that are not stored in ``folder``."""
    rows = catalog_completeness(spark, folder, required).where(~F.col("present")).collect()
    return sorted(r.table_name for r in rows)


# Hadoop setting that makes a committed write leave a success marker.
MARKER_SETTING = "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs"


def committed(spark: SparkSession, table_dir: str) -> bool:
    """Whether a stored table's write was committed (its success marker exists).

    A write stopped before its commit leaves no marker, even if some data files
    were already moved into place.  Sessions that turn markers off count every
    table with data as committed.
    """
    if spark.conf.get(MARKER_SETTING, "true").lower() == "false":
        return True
    try:
        spark.read.format("binaryFile").load(f"{table_dir.rstrip('/')}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def incomplete_tables(spark: SparkSession, folder: str, required: Sequence[str] = RAW_TABLES) -> list[str]:
    """Required tables that are missing, or stored by a write that never committed."""
    missing = set(missing_tables(spark, folder, required))
    for name in required:
        if name not in missing and not committed(spark, f"{folder.rstrip('/')}/{name}"):
            missing.add(name)
    return sorted(missing)


def load_catalog(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Load every readable subfolder of ``folder`` as a table named after it.

    Returns the loaded tables and, separately, the subfolders that could not
    be read with the reason; an unreadable subfolder never stops the others.
    """
    names = [r.table_name for r in listed_files(spark, folder).select("table_name").distinct().collect()]
    tables: dict[str, DataFrame] = {}
    failures: dict[str, str] = {}
    for name in sorted(names):
        try:
            df = spark.read.parquet(f"{folder.rstrip('/')}/{name}")
            df.limit(1).count()
            tables[name] = df
        except Exception as err:  # unreadable folder: report and go on
            failures[name] = str(err)
            log.warning("skipping unreadable table folder %s: %s", name, failures[name])
    return tables, failures


def cleaned_catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """``(table_name, rows)`` for every table that loads from ``folder``.

    Each count is its own Spark job (Parquet answers it from file footers); a
    table whose data turns out unreadable while counting is skipped as well.
    """
    tables, _ = load_catalog(spark, folder)
    counted = []
    for name, df in tables.items():
        try:
            counted.append((name, df.count()))
        except Exception as err:  # corrupt data file found while counting
            log.warning("skipping table %s: %s", name, err)
    return spark.createDataFrame(counted, "table_name string, rows bigint")
