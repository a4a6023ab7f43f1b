"""Adds up numeric tables of fixed size that many tasks have each filled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import as_lists

TABLE_PART = "chunk int, sums array<float>"
CHUNK = 2048


def table_parts(table: np.ndarray) -> pa.RecordBatch:
    """A task's table as rows of ``TABLE_PART``, without the parts that are all zero."""
    padded = np.zeros(-(-table.size // CHUNK) * CHUNK, np.float32)
    padded[: table.size] = table.ravel()
    rows = padded.reshape(-1, CHUNK)
    some = np.flatnonzero(rows.any(1))
    lists = as_lists(rows[some].ravel(), np.full(len(some), CHUNK), pa.float32())
    return pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), lists], names=["chunk", "sums"])


def _add(key, table):
    sums = np.sum([x.values.to_numpy(zero_copy_only=False) for x in table["sums"]], axis=0, dtype=np.float64)
    return pa.table({"chunk": pa.array([key[0].as_py()], pa.int32()), "sums": pa.array([sums.astype(np.float32)], pa.list_(pa.float32()))})


def summed_tables(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' tables, ``size`` numbers.

    Parts are added in two steps, so that no group holds a row of every task.
    """
    some = parts.withColumn("group", F.pmod(F.spark_partition_id(), F.lit(64))).groupBy("chunk", "group").applyInArrow(_add, TABLE_PART)
    out = np.zeros(-(-size // CHUNK) * CHUNK)
    for row in some.groupBy("chunk").applyInArrow(_add, TABLE_PART).toLocalIterator():
        out[row["chunk"] * CHUNK : (row["chunk"] + 1) * CHUNK] = row["sums"]
    return out[:size]
