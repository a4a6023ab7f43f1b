"""Drops lines that many documents share, with DataFrame functions only.

Lines are exploded with their position and reduced to a 128-bit hash of their
normalised form.  Counting documents per hash combines on the map side, so a
line shared by a third of all documents is one small sum.  Documents are then
put together again without the lines to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored

WHITE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, other letters as they are; fast where a text is all ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def lines_to_drop(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int) -> DataFrame:
    """For each document that loses lines: ``drops``, their positions from 0."""
    lines = (
        docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n", -1)).alias("pos", "line"))
        .select("id", "pos", F.btrim("line", F.lit(WHITE)).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "pos", ascii_lower(F.col("key")).alias("key"))
        .select("id", "pos", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit("second"), "key").alias("hash_b"))
    )
    key = ["hash_a", "hash_b"]
    frequent = (
        lines.groupBy(*key, "id").agg(F.lit(1).alias("one"))
        .groupBy(*key).agg(F.count("one").alias("docs"), F.max("id").alias("keeper"))
        .where(F.col("docs") >= min_docs).select(*key, "keeper")
    )
    # Stored, so that Spark knows its size: it is sent to all tasks if small, and else a line's rows can be split.
    frequent = stored(frequent, "frequent-lines")
    return lines.join(frequent, key).where("id <> keeper").groupBy("id").agg(F.collect_set("pos").alias("drops"))


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """``docs`` with ``text_col`` freed of shared lines, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without white space at its ends, A-Z in lower case.
    Keys of at least ``min_chars`` characters found in at least ``min_docs``
    documents are dropped everywhere but in the document with the largest id,
    which keeps all its copies.  A null text counts as one empty line and
    becomes an empty text.  Rows with a null id are kept whole and count for no
    key; rows that repeat an id count as one document.
    """
    taken = [c for c in docs.columns if c not in (id_col, text_col)]
    drops = lines_to_drop(docs, id_col, text_col, min_chars, min_docs)
    renamed = docs.select(
        F.col(id_col).alias("__id"), F.coalesce(text_col, F.lit("")).alias("__text"), F.struct(*taken or [F.lit(0).alias("none")]).alias("__rest")
    )
    joined = renamed.join(drops.withColumnRenamed("id", "__drop_id"), F.col("__id") == F.col("__drop_id"), "left")
    # The outer one-element array binds the split lines once, not once per kept line.
    kept = F.transform(
        F.array(F.struct(F.split("__text", "\n", -1).alias("lines"), F.col("drops").alias("drops"))),
        lambda doc: F.array_join(
            F.transform(
                F.array_except(F.sequence(F.lit(0), F.size(doc["lines"]) - 1), doc["drops"]), lambda i: doc["lines"][i]
            ),
            "\n",
        ),
    )[0]
    parts = {id_col: F.col("__id"), text_col: F.when(F.col("drops").isNull(), F.col("__text")).otherwise(kept)}
    return joined.select(
        *[parts.get(c, F.col("__rest")[c]).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        (F.char_length("__text") - F.char_length(F.replace("__text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def line_dedup_digest(spark, sf_dir: str) -> DataFrame:
    """Per document: its lines, how many went, and the hash of the text that stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
