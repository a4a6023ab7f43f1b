"""Mixes sources to target weights by a multivariate-hypergeometric splitting tree.

Each source's documents fall into many small blocks by a keyed hash of their
id.  A source's target says how many passes over its blocks the mix takes and
how far into a further, permuted pass it goes.  These exact block quotas are
then split among the output shards: each node of a binary tree draws how many
blocks of every source its left half gets, which is what a full shuffle of all
blocks would give, without shuffling.  Every shard takes its own run of the
permuted blocks and orders its documents by itself.

Only sums per source and block reach Spark's driver: ``blocks`` rows for each
source at most, whatever the number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words to take from each source: ``share`` of all sizes by weight.

    No target exceeds ``most`` times its source's size; what is over goes to
    the other sources by weight, until none is above.
    """
    caps = [most * x for x in sizes]
    targets, open_, left = [0.0] * len(sizes), list(range(len(sizes))), share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= caps[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = caps[i]
            left -= caps[i]
        open_ = [i for i in open_ if i not in set(full)]
        left = max(left, 0.0)
    return targets


def draw_blocks(words: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """Places of the blocks to take, in random order within each pass.

    Whole passes come first.  The last pass takes permuted blocks that still
    fit, and one more if that ends nearer to the target; of a few permutations
    the one that ends nearest counts, which matters for sources of few documents.
    """
    total = int(words.sum())
    if not total:
        return np.zeros(0, np.int64)
    passes = int(target / total + 1e-9)
    part, nearest = [], float("inf")
    for _ in range(16):
        left, taken, skipped = target - passes * total, [], []
        for i in rng.permutation(len(words)):
            if words[i] <= left:
                taken.append(i)
                left -= words[i]
            else:
                skipped.append(i)
        if skipped and (last := min(skipped, key=lambda i: words[i])) is not None and words[last] - left < left:
            taken.append(last)
            left -= words[last]
        if abs(left) < nearest:
            part, nearest = taken, abs(left)
    return np.concatenate([*(rng.permutation(len(words)) for _ in range(passes)), np.array(part, np.int64)]).astype(np.int64)


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of every source (columns) for every shard (rows); columns add up to ``quotas``."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    shards: int = 64,
    blocks: int = 1024,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``shards``.

    ``size`` counts the text's words (null: 0) and ``shards`` lists the output
    shards that take the document, once for each time it is taken (empty: not
    taken).  ``weights`` repeat over the sources in code-point order, a null
    source last.  The result depends on the documents and ``seed``, not on
    partitioning.  Documents without words go with their block.  Columns of
    ``docs`` with the added names are replaced.
    """
    named = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "shards", "__block", "__source", "__place")],
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(blocks)).cast("int").alias("__block"),
    )
    sums = named.groupBy(source_col, "__block").agg(F.sum("size").alias("words")).toPandas()
    names = sorted({x for x in sums[source_col] if isinstance(x, str)}) + [None] * bool(sums[source_col].isna().any())
    parts = {n: sums[sums[source_col].isna() if n is None else sums[source_col] == n].sort_values("__block") for n in names}
    sizes = [int(parts[n]["words"].sum()) for n in names]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share, most)
    drawn = [
        draw_blocks(parts[n]["words"].to_numpy(np.int64), t, np.random.default_rng([seed, zlib.crc32((n or "").encode()), n is None]))
        for n, t in zip(names, targets)
    ]
    quotas = split_quotas(np.array([len(x) for x in drawn], np.int64), shards, np.random.default_rng(seed)) if names else []
    rows = []
    for k, name in enumerate(names):
        places: list[list[int]] = [[] for _ in range(len(parts[name]))]
        for block, shard in zip(drawn[k], np.repeat(np.arange(shards), quotas[:, k])):
            places[block].append(int(shard))
        rows += [(name, int(b), sizes[k], float(targets[k]), p) for b, p in zip(parts[name]["__block"], places)]
    plan = docs.sparkSession.createDataFrame(
        rows,
        T.StructType([
            T.StructField("__source", T.StringType()), T.StructField("__place", T.IntegerType()),
            T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType()),
            T.StructField("shards", T.ArrayType(T.IntegerType())),
        ]),
    )
    return named.join(
        plan, named[source_col].eqNullSafe(plan["__source"]) & (named["__block"] == plan["__place"]), "left"
    ).drop("__block", "__source", "__place")


def mix_documents(docs: DataFrame, seed: int = 17, id_col: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each taken document once per take, with its ``take`` and ``shard``.

    Documents are shuffled within each shard by a keyed hash.  A shard is dealt over
    several tasks, by ranges of that hash, where the session has more shuffle partitions
    than there are shards.  Columns of ``docs`` with the added names are replaced.
    """
    docs = docs.drop("take", "shard", "__block", "__order", "__part")
    taken = plan_mix(docs, seed=seed, id_col=id_col, **options).select(*[f"`{c}`" for c in docs.columns], F.posexplode("shards").alias("take", "shard"))
    parts = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // options.get("shards", 64))
    return (
        taken.withColumn("__order", F.xxhash64(F.lit(seed), "shard", "take", id_col))
        .withColumn("__part", F.floor((F.col("__order") / 2.0**64 + 0.5) * parts))
        .repartition("shard", "__part").sortWithinPartitions("shard", "__order").drop("__order", "__part")
    )


def mixture_report(spark, sf_dir: str) -> DataFrame:
    """Per document: its words and how many of them the mix takes, beside its source's size and target."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))
