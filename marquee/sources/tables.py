"""Reading the raw and cleaned catalogue tables from a location.

A location holds one Parquet table per raw table, named ``<table>.parquet``
(a file or a folder), or, for tab-separated dumps, ``<table>.tsv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.cleaners import CLEANERS, SPECS
from marquee.sources.text_files import text_schema


def table_path(location: str, name: str, suffix: str = ".parquet") -> str:
    return f"{location.rstrip('/')}/{name}{suffix}"


def raw_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A raw catalogue table stored as Parquet (every column nullable text).

    The catalogue tables are read with their known all-text layout, so
    building a plan launches no job to infer a schema from file footers.
    Other tables are read with their stored schema.
    """
    path = table_path(location, name)
    if name in SPECS:
        return spark.read.schema(text_schema(SPECS[name].columns)).parquet(path)
    return spark.read.parquet(path)


def cleaned_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The cleaned form of raw table ``name`` read from ``location`` (a lazy plan)."""
    return CLEANERS[name](raw_table(spark, location, name))


def cleaned_columns(spark: SparkSession, location: str, name: str, columns: list[str]) -> DataFrame:
    """Only ``columns`` of the cleaned table ``name``; the same rows as the full cleaner."""
    return SPECS[name].apply_columns(raw_table(spark, location, name), columns)


def stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored cleaned table: the Parquet folder ``<folder>/<name>``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}")
