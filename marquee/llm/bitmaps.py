"""Bitmaps of fixed size that tell which values can be in a set.

A bitmap lets tasks pass over rows that cannot match before anything is
shuffled.  It never misses a member.  Its size does not depend on the set; the
larger the set, the more other values pass, so an exact join follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """The bitmap of 64-bit hashes, the only column of ``hashes``."""
    hash_, shift = hashes.columns[0], 64 - BITS
    rows = (
        hashes.groupBy(F.shiftrightunsigned(hash_, shift + 3).cast("int").alias("byte"))
        .agg(F.bit_or(F.expr(f"shiftleft(1, cast(shiftrightunsigned(`{hash_}`, {shift}) & 7 as int))")).alias("bits"))
        .toPandas()  # at most 2 ** (BITS - 3) rows
    )
    bitmap = np.zeros(1 << (BITS - 3), np.uint8)
    bitmap[rows["byte"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).astype(np.uint8)
    return bitmap


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each unsigned hash whether the set can hold it."""
    bit = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
