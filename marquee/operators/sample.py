"""Row sampling.

``sample_by_key`` decides each row from a hash of the seed and the row's key,
so the same seed on the same data gives the same rows however the data is
partitioned or ordered, and no extra pass or shuffle is needed.
``sample_rows`` is Spark's Bernoulli sampler, for rows without a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hash values are mapped onto [0, 1) through their low 53 bits.
_UNIT = float(1 << 53)


def key_uniform(key: str, seed: int) -> F.Column:
    """A pseudo-random number in [0, 1) fixed by ``seed`` and the key value."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.col(key))
    return F.pmod(h, F.lit(1 << 53).cast("bigint")).cast("double") / F.lit(_UNIT)


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return df.where(key_uniform(key, seed) < F.lit(fraction))


def sample_rows(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement (repeatable for a fixed partitioning)."""
    if fraction >= 1.0:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
