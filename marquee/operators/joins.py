"""Joins that stay balanced when one key holds a large share of the rows.

``lookup_join`` joins a large table to a lookup side that holds at most one
row per key (titles, people, series).  The ``hot`` most frequent keys are
found with one map-side-combined count and a top-k, nothing collected to the
driver.  There are as many of them as salts, so every key that holds more than
one partition's share of the rows is among them.  Rows with a hot key, or with
a null key (which matches nothing), get a salt, a hash of the row spread over
every shuffle partition, and only the hot keys' lookup rows are repeated once
per salt: at most ``hot`` x partitions extra lookup rows.  It is a
single shuffle join, so the large side is read once, and a key holding a
third of all rows is split evenly over all reducers instead of landing on one.

Key counts can come from a cheaper table than the join input (``hot_source``),
for instance one column of the raw table the input was cleaned from: any key
frequent in the input is at least as frequent there.  A key the count misses
only costs balance, never correctness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_keys(df: DataFrame, key: str, hot: int, column: str | None = None) -> DataFrame:
    """The ``hot`` most frequent non-null values of ``column`` (default ``key``), named ``key``."""
    c = F.col(column or key)
    return (
        df.where(c.isNotNull())
        .groupBy(c.alias(key))
        .agg(F.count(F.lit(1)).alias("__rows"))
        .orderBy(F.col("__rows").desc(), F.col(key))
        .limit(hot)
        .select(key)
    )


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    hot_source: DataFrame | None = None,
    hot_column: str | None = None,
    hot: int | None = None,
    spread: int | None = None,
) -> DataFrame:
    """``big.join(lookup, key, how)`` with the most frequent keys salted.

    ``lookup`` must hold at most one row per ``key``; ``how`` is 'inner' or
    'left'.  ``hot_source``/``hot_column`` name where key frequencies are
    counted (default: ``big`` itself).  ``spread`` is the number of salts
    (default: the session's shuffle partitions), ``hot`` the number of keys to
    salt (default: ``spread``).  With ``hot=0`` this is the plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    if hot is not None and hot <= 0:
        return big.join(lookup, key, how)
    spark = big.sparkSession
    if not spread:
        setting = str(spark.conf.get("spark.sql.shuffle.partitions"))
        spread = int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism
    source = hot_source if hot_source is not None else big
    hot_keys = F.broadcast(top_keys(source, key, hot or spread, hot_column).withColumn("__hot", F.lit(True)))
    is_hot = F.coalesce(F.col("__hot"), F.lit(False))
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in big.columns])
    salted_big = (
        big.join(hot_keys, key, "left")
        .withColumn("__salt", F.when(is_hot | F.col(key).isNull(), F.pmod(row_hash, F.lit(spread))).otherwise(F.lit(0)).cast("int"))
        .drop("__hot")
    )
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    salted_lookup = lookup.join(hot_keys, key, "left").select(
        *[F.col(f"`{c}`") for c in lookup.columns], F.explode(salts).alias("__salt")
    )
    return salted_big.join(salted_lookup, [key, "__salt"], how).drop("__salt")
