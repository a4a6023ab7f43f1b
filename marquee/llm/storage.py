"""How the operators hand work to Python tasks and store intermediate tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import marquee
from marquee.sources.workspace import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` under the session's shared checkpoint folder and reads it
    back, which cuts its lineage and survives lost executors."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def in_batches(df: DataFrame, function, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow``, with this library importable by workers on this machine
    even when it is not installed.  On a cluster, ship it with ``--py-files``."""
    paths = df.sparkSession.sparkContext.environment
    root = os.path.dirname(os.path.dirname(os.path.abspath(marquee.__file__)))
    known = paths.get("PYTHONPATH", "").split(os.pathsep)
    if root not in known:
        paths["PYTHONPATH"] = os.pathsep.join([root, *filter(None, known)])
    return df.mapInArrow(function, schema)
