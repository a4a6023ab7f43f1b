"""Column and key profiles of whole tables.

Each profile is a single aggregate pass per table (one ``agg`` holding an
expression per column), unpivoted afterwards, so a wide table costs one scan
rather than one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The two-character text a dump uses for a missing value.
NULL_MARKER = "\\N"


def _missing(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, StringType):
        return c.isNull() | (c == F.lit(NULL_MARKER))
    return c.isNull()


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: null_count (null, or the text \\N in text columns), total_rows, null_pct.

    '' and spaces are values, not missing.  null_pct is rounded to 2 decimals
    and is 0 for an empty table.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(_missing(df, c)).alias(f"c{i}") for i, c in enumerate(cols)],
    )
    stacked = counts.select(
        F.col("__total").alias("total_rows"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
                      for i, c in enumerate(cols)])
        ).alias("p"),
    )
    pct = F.when(
        F.col("total_rows") > 0, F.round(F.lit(100.0) * F.col("p.null_count") / F.col("total_rows"), 2)
    ).otherwise(F.lit(0.0))
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("p.column_name").alias("column_name"),
        F.col("p.null_count").cast("bigint").alias("null_count"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        pct.cast("double").alias("null_pct"),
    )


def column_values(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, v)``: every cell of ``df`` as text, unpivoted in-task."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v"))
                      for c in df.columns])
        ).alias("p")
    ).select(F.lit(table_name).alias("table_name"), "p.column_name", "p.v")


def approx_distinct_profile(tables: dict[str, DataFrame], log_size: int = 15) -> DataFrame:
    """Per table and column, the approximate number of distinct non-null values.

    Every table is unpivoted to ``(table, column, value)`` inside its tasks and
    one HyperLogLog sketch of ``2 ** log_size`` registers is kept per column, in a
    single lazy aggregate over all tables; sketches merge map-side, so memory
    per task is fixed however many values a column holds.  A letter before each
    value makes '' count too.  A column with no value gives 0.
    """
    spark = next(iter(tables.values())).sparkSession
    frames = [column_values(df, name) for name, df in tables.items()]
    pairs = frames[0]
    for f in frames[1:]:
        pairs = pairs.unionByName(f)
    sketched = pairs.groupBy("table_name", "column_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), "v"), log_size)).alias("found")
    )
    names = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns], "table_name string, column_name string")
    return names.join(sketched, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("found", F.lit(0)).cast("bigint").alias("distinct_approx")
    )


def duplicate_key_report(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Key repetition in a table, before any cleaning.

    One row: total_rows, distinct_keys, repeated_keys (key values held by more
    than one row) and exact_copies (rows minus distinct whole rows).  Nulls are
    one value.  Two aggregates: whole rows are counted first (exact copies
    collapse map-side), then those counts are rolled up per key.
    """
    whole = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    per_key = whole.groupBy(*[F.col(f"`{k}`") for k in key]).agg(
        F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__whole")
    )
    return per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("__rows") > 1).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum(F.col("__rows") - F.col("__whole")), F.lit(0)).cast("bigint").alias("exact_copies"),
    ).select(F.lit(table_name).alias("table_name"), "*")
