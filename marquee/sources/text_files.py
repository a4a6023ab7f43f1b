"""Delimited text sources and sinks: tab-separated dumps and CSV summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The text a dump writes for a missing value.
DUMP_NULL = "\\N"


def text_schema(columns: Sequence[str]) -> StructType:
    """Every column nullable text, as a raw dump arrives."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_tsv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    quote: str = '"',
    multi_line: bool = False,
) -> DataFrame:
    """Read a tab-separated dump with a header line; ``\\N`` reads as null.

    With ``columns`` the schema is fixed (all text) and no job is spent reading
    the header to infer it; the header is still checked against the names.
    Values keep their spaces.  ``quote=''`` turns quoting off, so a stray
    leading quote cannot swallow the following fields.  ``multi_line`` lets a
    quoted value span lines; it makes each file a single split, so leave it off
    for large single-file dumps that hold no line breaks.
    """
    reader = spark.read.options(
        sep="\t",
        header=True,
        nullValue=DUMP_NULL,
        quote=quote,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        multiLine=multi_line,
        mode="PERMISSIVE",
    )
    if columns is not None:
        reader = reader.schema(text_schema(columns)).option("enforceSchema", False)
    return reader.csv(path)


def write_tsv(df: DataFrame, path: str) -> None:
    """Write a tab-separated dump with a header, null as ``\\N``, replacing ``path``.

    Values holding tabs, quotes or line breaks are quoted (quotes doubled), and
    surrounding spaces are kept, so ``read_tsv(..., multi_line=True)`` gives
    the rows back.
    """
    (
        df.write.mode("overwrite")
        .options(
            sep="\t",
            header=True,
            nullValue=DUMP_NULL,
            quote='"',
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        .csv(path)
    )


EXACT_TEXT = {
    "escape": '"',
    "nullValue": DUMP_NULL,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write comma-separated text with one header line per file, replacing ``path``.

    Text is kept exactly: outer spaces, empty text (written ``""``), quotes and
    line breaks.  A null is an unquoted ``\\N``.
    """
    df.write.mode("overwrite").options(header=True, **EXACT_TEXT).csv(path)


def read_csv_typed(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read header-bearing CSV as text, then type the named columns that exist.

    Columns missing from the file are added as typed nulls, so files written
    with and without an optional column read back with one shape.  Typing uses
    ``try_cast``: a value that does not parse becomes null instead of failing.
    """
    raw = spark.read.options(header=True, multiLine=True, **EXACT_TEXT).csv(path)
    present = set(raw.columns)
    cols = []
    for name, dtype in types.items():
        if name in present:
            cols.append(F.col(f"`{name}`").try_cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return raw.select(*cols)
