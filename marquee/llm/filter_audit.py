"""Shows how text filters overlap: what each one removes, wasted or alone, in every order of applying them.

Filters on one text are plain conditions.  The one that needs the whole table
drops texts identical to that of a smaller id.  Those are found with compressed
tries: texts are dealt into ranges, and each range's texts are inserted whole
into a trie whose ends hold the smallest id.  The ranges start at text prefixes
taken from a sample, longer ones where many texts begin alike, so that they hold about
equally many texts.  A text that fills a range by itself travels as a number.

The documents then shrink to counts per combination of failed filters, from
which every order of the filters follows without reading a document again.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.quality_rules import with_measures
from marquee.llm.storage import in_batches, stored
from marquee.llm.words import slices

MAX_RANGES = 1 << 16
SAMPLES = 8  # texts sampled per range


class TextTrie:
    """A compressed trie: a node is [the bytes that lead to it, its children by first byte, what ends there]."""

    def __init__(self):
        self.root = [b"", {}, None]

    def end_of(self, text: bytes) -> list:
        """The node at which ``text`` ends, added if need be."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, None]
                return child
            label = child[0]
            if not text.startswith(label, at):
                same, most = 1, min(len(label), len(text) - at)
                while same < most:
                    half = (same + most + 1) // 2
                    same, most = (half, most) if text.startswith(label[same:half], at + same) else (same, half - 1)
                child[0] = label[same:]
                child = node[1][text[at]] = [label[:same], {label[same]: child}, None]
            at += len(child[0])
            node = child
        return node

    def ends(self) -> Iterator:
        """What the nodes at the ends of texts hold."""
        nodes = [self.root]
        while nodes:
            _, children, held = nodes.pop()
            nodes.extend(children.values())
            if held is not None:
                yield held


def text_ranges(sample: DataFrame, ranges: int) -> tuple[list[bytes], dict[bytes, int]]:
    """Where the ranges begin, and a number for each text that alone fills one (by its SHA-256).

    ``sample`` holds the column ``text``.  A prefix shared by more texts than a range
    should hold is looked at again with four times its length.
    """
    share = max(2.0, sample.count() / ranges)
    leaves, frequent, length, opened = [], [], 16, None
    while opened is None or opened:
        some = sample if opened is None else sample.where(F.substring("text", 1, length // 4).isin(opened))
        groups = some.groupBy(F.substring("text", 1, length).alias("prefix")).agg(
            F.count(F.lit(1)).alias("texts"), (F.min("text") == F.max("text")).alias("alike"), F.sha2(F.min("text"), 256).alias("digest")
        ).collect()  # at most SAMPLES * ranges rows
        opened = [g.prefix for g in groups if g.texts > share and not g.alike]
        frequent += [bytes.fromhex(g.digest) for g in groups if g.texts > share and g.alike]
        leaves += [(g.prefix.encode(), g.texts) for g in groups if g.texts <= share]
        length *= 4
    starts, held = [b""], 0
    for prefix, texts in sorted(leaves):
        if held + texts > share:
            starts.append(prefix)
            held = 0
        held += texts
    return starts, {digest: k for k, digest in enumerate(frequent)}


def flag_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", range_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` without its texts, plus ``is_copy``: whether a smaller id has the same text.

    A null text equals an empty one.  Rows that repeat an id do not make each
    other copies; a row with a null id is no copy and makes none.  A column already named
    ``is_copy`` is replaced.  A task holds the texts of one range, about ``range_bytes``, at a time.
    """
    spark = docs.sparkSession
    kept = [f for f in docs.schema.fields if f.name not in (text_col, "is_copy")]
    plain = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows, size = plain.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    ranges = min(MAX_RANGES, max(size // range_bytes + 1, 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    chance = min(1.0, SAMPLES * ranges / max(rows, 1))
    sample = plain.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(chance * (1 << 30))).select("text")
    starts, frequent = text_ranges(stored(sample, "sampled-texts"), ranges)
    # Beyond MAX_RANGES a range is dealt out further, by a hash of the text.
    parts = size // (range_bytes * MAX_RANGES) + 1
    schema = StructType([*kept, *StructType.fromDDL("is_copy boolean, __range bigint, __text binary").fields])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Settles copies of texts met in the same task, and finds the range of the other texts."""
        seen, count = {}, 0
        for batch in slices(batches, text_col):
            copies, places, texts = [], [], []
            for id_, text in zip(batch.column(id_col).to_pylist(), batch.column(text_col).cast(pa.binary()).to_pylist()):
                text, count = text or b"", count + 1
                digest = hashlib.sha256(text).digest()
                copy = False if id_ is None else True if digest in seen and seen[digest] < id_ else None
                if copy is None:
                    seen[digest] = id_
                copies.append(copy)
                if copy is not None:
                    places.append(-1 - count % ranges)
                elif digest in frequent:
                    places.append(len(starts) * parts + frequent[digest])
                else:
                    places.append((bisect_right(starts, text) - 1) * parts + digest[0] * 256 % parts)
                texts.append(None if copy is not None or digest in frequent else text)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(copies, pa.bool_()), pa.array(places, pa.int64()), pa.array(texts, pa.binary())],
                names=schema.names,
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One range after another: inserts its texts into a trie, whose ends hold the rows with the smallest id so far."""
        trie, current, out_schema = TextTrie(), None, None
        for batch in slices(batches, "__text"):
            out, out_schema = [], pa.schema([f for f in batch.schema if not f.name.startswith("__")])
            for row in batch.to_pylist():
                text, range_ = row.pop("__text"), row.pop("__range")
                if row["is_copy"] is not None:
                    out.append(row)
                    continue
                if range_ != current:
                    out += [r | {"is_copy": False} for held in trie.ends() for r in held]
                    trie, current = TextTrie(), range_
                end = trie.end_of(text or b"")
                if end[2] and row[id_col] > end[2][0][id_col]:
                    out.append(row | {"is_copy": True})
                elif end[2] and row[id_col] == end[2][0][id_col]:
                    end[2].append(row)
                else:
                    out += [r | {"is_copy": True} for r in end[2] or []]
                    end[2] = [row]
            yield pa.RecordBatch.from_pylist(out, out_schema)
        if out_schema:
            yield pa.RecordBatch.from_pylist([r | {"is_copy": False} for held in trie.ends() for r in held], out_schema)

    placed = in_batches(docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{text_col}`")), place, schema)
    return in_batches(placed.repartition("__range").sortWithinPartitions("__range"), compare, StructType(schema.fields[:-2]))


def filter_interactions(docs: DataFrame, filters: dict[str, Column], part: Column, lost: dict[str, Column]) -> DataFrame:
    """What every filter does at its place in every order of ``filters``, per ``part`` of the documents.

    ``filters`` maps a one-letter name to the condition for failing (null: passes).
    Each row is one part, order and step, with counts of documents: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing it, but removed earlier),
    ``unique_fails`` (failing no other filter), one column for each condition in ``lost``,
    counting those among the removed, and ``shapley``, what the filter removes summed over all orders.
    """
    names = list(filters)
    true = lambda c: F.coalesce(c, F.lit(False)).cast("int")
    failed = sum((true(c) * (1 << k) for k, c in enumerate(filters.values())), F.lit(0))
    counts = docs.select(part.alias("part"), failed.alias("failed"), *[true(c).alias(name) for name, c in lost.items()]).groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("docs"), *[F.sum(name).alias(name) for name in lost]
    )
    places = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))).alias("earlier")).select(
        "*", F.explode(F.array(*[F.lit(1 << k) for k in range(len(names))])).alias("filter")
    ).where(F.col("earlier").bitwiseAND(F.col("filter")) == 0)
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0
    before = F.col("failed").bitwiseAND(F.col("earlier")) != 0
    total = lambda condition, value="docs": F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")
    results = places.groupBy("part", "earlier", "filter").agg(
        total(~fails & ~before).alias("kept"), total(fails & ~before).alias("removed"), total(fails & before).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        *[total(fails & ~before, name).alias(name) for name in lost],
        F.sum(F.when(fails, F.expr(f"docs * {math.factorial(len(names))} div bit_count(failed)")).otherwise(0)).cast("long").alias("shapley"),
    )
    steps = [
        ("".join(order), k + 1, sum(1 << names.index(n) for n in order[:k]), 1 << names.index(name))
        for order in permutations(names) for k, name in enumerate(order)
    ]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, earlier int, filter int")
    return results.join(F.broadcast(orders), ["earlier", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"
    )


def filter_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five common filters on ``documents`` by source: too short (A), repetitive (B), many capitals (C), odd signs (D), copies (E)."""
    docs = with_measures(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")).select(
        "doc_id", "source", "text", (F.col("n_words") < 50).alias("short"), (100 * F.col("n_distinct") < 65 * F.col("n_words")).alias("repetitive"),
        (100 * F.col("n_upper") > 5 * F.char_length("text")).alias("capitals"), F.col("text").rlike("[#$%&*|]").alias("signs"),
    )
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return filter_interactions(
        flag_copies(docs).join(labels, "doc_id", "left"),
        {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("capitals"), "D": F.col("signs"), "E": F.col("is_copy")},
        F.coalesce("source", F.lit("")),
        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )
