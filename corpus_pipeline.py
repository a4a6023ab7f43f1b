"""Turns raw documents into a training mix, stage by stage.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` holds the tables
``labels`` and ``benchmark``, and works on all that the stage before kept.  All but
the last return the columns of ``docs``.  ``run`` stores every stage's result
as Parquet and hands it to the next, so a failed stage can start from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontamination import find_benchmark_items
from marquee.llm.line_dedup import drop_shared_lines
from marquee.llm.mixing import mix_documents
from marquee.llm.near_duplicates import near_duplicate_groups
from marquee.llm.quality import quality_scores, training_labels
from marquee.llm.storage import stored


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` but for the ids in ``dropped``; rows with a null id stay."""
    return docs.join(dropped.select(id_col).distinct(), id_col, "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text the quality classifier rejects (a score under one half)."""
    labels = training_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without(docs, quality_scores(docs, labels).where("score < 0.5"))


def unshared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that many documents share; ``n_chars`` follows the text."""
    kept = drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates, once if its row is repeated."""
    # Ids are stored before they are used, so that they are found once and Spark knows how many there are.
    kept = without(docs, stored(near_duplicate_groups(docs).where("doc_id <> group_id").select("doc_id"), "near-duplicates"))
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated-documents")
    return without(kept, repeated).union(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return without(docs, find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the proportions to train on, each once per take, in shards."""
    return mix_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("line_dedup", unshared_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark_items),
    ("mixing", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
