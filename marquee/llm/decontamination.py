"""Finds benchmark items inside documents by size-partitioned MinHash containment search.

A long document shares only a sliver of its shingles with a short test item, so
plain MinHash similarity cannot see the item.  Documents are therefore first
reduced to the shingles that occur in some item at all, by a bitmap of fixed
size.  That leaves containment as it was and makes the remaining sets about as
large as the items.  These sets are partitioned by size; the larger a
partition's sets, the more MinHash coordinates they get, so that an item held
to the wanted share meets them in at least one coordinate.  Partitions that
would need more coordinates than a set limit offer their shingles themselves,
which misses nothing.  Every candidate is verified on the exact shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.bitmaps import bitmap_of, may_hold
from marquee.llm.storage import in_batches, stored
from marquee.llm.words import as_lists, distinct_pairs, mix, shingles, slices, split_words

MOST_COORDINATES = 256


def _item_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            hashes, owner = shingles(words, size)
            owner, hashes, _ = distinct_pairs(owner, hashes)
            counts = np.bincount(owner, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), as_lists(hashes.view(np.int64), counts, pa.int64()), pa.array(np.minimum(words.lengths, size), pa.int32())],
                names=["id", "shingles", "shingle_words"],
            )

    return run


def _known_shingles(sizes: list[int], bitmap):
    """The shingles of each of ``sizes`` words that the bitmap may hold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = bitmap.value
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            hashes, owner = map(np.concatenate, zip(*[shingles(words, size) for size in sizes]))
            hit = may_hold(known, hashes)
            owner, hashes, _ = distinct_pairs(owner[hit], hashes[hit])
            counts = np.bincount(owner, minlength=batch.num_rows)
            some = counts > 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").filter(pa.array(some)), as_lists(hashes.view(np.int64), counts[some], pa.int64())],
                names=["id", "shingles"],
            )

    return run


def coordinates_needed(set_size: int, item_size: int, containment: float, miss: float) -> int:
    """MinHash coordinates by which an item held to ``containment`` in a set of
    ``set_size`` shingles meets it at least once, but for a chance of ``miss``."""
    similarity = min(1.0, containment * item_size / (set_size + (1 - containment) * item_size))
    return 1 if similarity == 1 else math.ceil(math.log(miss) / math.log(1 - similarity))


def _keys(smallest_item: int | None, containment: float, miss: float):
    """Search keys of each shingle set.

    An item (``smallest_item`` None) offers all coordinates and its shingles.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = mix(np.arange(1, MOST_COORDINATES + 1, dtype=np.uint64))
        for batch in batches:
            keys, counts = [np.zeros(0, np.uint64)], []
            lists = batch.column("shingles")
            for i in range(batch.num_rows):
                own = lists[i].values.to_numpy(zero_copy_only=False).view(np.uint64)
                if smallest_item is None:
                    wanted = MOST_COORDINATES
                else:
                    upper = 1 << (len(own) - 1).bit_length()
                    wanted = coordinates_needed(upper, smallest_item, containment, miss)
                found = [own] if smallest_item is None or wanted > MOST_COORDINATES else []
                if wanted <= MOST_COORDINATES:
                    found.append(np.array([mix(own ^ t).min() for t in turns[:wanted]], np.uint64) + turns[:wanted])
                keys += found
                counts.append(sum(map(len, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), as_lists(np.concatenate(keys).view(np.int64), np.array(counts, np.int64), pa.int64())],
                names=["id", "keys"],
            )

    return run


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    least_words: int = 3,
    containment: float = 0.8,
    miss: float = 1e-5,
) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``containment``.

    Returns the two ids (as ``doc_id`` and ``item_id`` by default) and
    ``containment``, the exact share of the item's distinct word shingles that
    the document holds.  Words are split at white space, A-Z in lower case.  An
    item with fewer words than a shingle is one shingle and is found wherever
    its words stand in a row.  Below ``least_words`` words, which clean texts repeat by chance, it is
    found only in documents of exactly these words.  Null, empty and blank texts and rows with
    null ids match nothing; repeated rows count once.
    """
    named = lambda df, i, t: df.select(F.col(i).cast("long").alias("id"), F.col(t).cast("string").alias("text")).where("id is not null and text is not null")
    item_sets = stored(
        in_batches(named(items, item_id_col, item_text_col), _item_sets(shingle_words), "id long, shingles array<long>, shingle_words int")
        .where("size(shingles) > 0"),
        "item-shingles",
    )
    bitmap = bitmap_of(item_sets.select(F.explode("shingles")))
    smallest, sizes = item_sets.agg(F.min(F.size("shingles")), F.collect_set("shingle_words")).first()
    sizes = sorted({shingle_words, *(n for n in sizes if n >= least_words)})
    spark = docs.sparkSession
    doc_sets = stored(
        in_batches(
            named(docs, id_col, text_col),
            _known_shingles(sizes, spark.sparkContext.broadcast(bitmap)),
            "id long, shingles array<long>",
        ),
        "known-shingles",
    )
    keyed = lambda sets, least, name: (
        in_batches(sets, _keys(least, containment, miss), "id long, keys array<long>").select(F.col("id").alias(name), F.explode("keys").alias("key"))
    )
    pairs = keyed(doc_sets, smallest or 1, "doc").join(keyed(item_sets, None, "item"), "key").select("doc", "item").distinct()
    held = F.size(F.array_intersect("held", "shingles")) / F.size("shingles")
    return (
        pairs.join(doc_sets.select(F.col("id").alias("doc"), F.col("shingles").alias("held")), "doc")
        .join(item_sets.select(F.col("id").alias("item"), "shingles"), "item")
        .select(F.col("doc").alias(id_col), F.col("item").alias(item_id_col), held.alias("containment"))
        .where(F.col("containment") >= containment)
        .groupBy(id_col, item_id_col).agg(F.max("containment").alias("containment"))
    )


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_benchmark_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
