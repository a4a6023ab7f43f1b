"""Looks up what was in force at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, key: str, time: str, values: dict[str, str]) -> DataFrame:
    """``left`` with columns of the latest ``right`` row of the same ``key`` that is not after its ``time``.

    ``values`` maps columns of ``right`` to their names in the result, null where
    there is no such row.  ``right`` holds one row per key and time.  No rows are paired up
    to be compared: the different moments of a key are put in order once, however
    many rows of ``left`` share them.
    """
    asked = left.where(F.col(key).isNotNull()).select(key, time, F.lit(True).alias("asked"), *[F.lit(None).cast(right.schema[v].dataType).alias(n) for v, n in values.items()], F.lit(False).alias("known"))
    known = right.select(key, time, F.lit(False).alias("asked"), *[F.col(v).alias(n) for v, n in values.items()], F.lit(True).alias("known"))
    moments = asked.union(known).groupBy(key, time).agg(
        F.max("asked").alias("asked"), F.max(F.when(F.col("known"), F.struct(*values.values()))).alias("value")
    )
    so_far = Window.partitionBy(key).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = moments.withColumn("value", F.last("value", ignorenulls=True).over(so_far)).where("asked").select(key, time, "value")
    return left.join(found, [key, time], "left").select(*[f"`{c}`" for c in left.columns], *[F.col("value")[n].alias(n) for n in values.values()])
