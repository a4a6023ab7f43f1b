"""Finds licence notices with a positional rare-token index, in DataFrame functions only.

Each notice has a template of words.  The index holds, for each template, only
its two rarest words with their positions; which words are rare is counted over
all documents.  A document's words are looked up in that index, each hit says
where the template would have to start, and hits that agree on the start are
put together.  At such a start the template is compared word by word: its key
phrase must be there in full, and most of the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.line_dedup import ascii_lower

BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # the same words, before A-Z become lower case


@dataclass(frozen=True)
class Notice:
    """A licence label, its notice in lower-case words, and the phrase of it that must be there.

    ``plain`` notices are bare names of licences, all of which is the key phrase.
    """

    label: str
    words: str
    key: str = ""

    @property
    def plain(self) -> bool:
        return not self.key


#: Common licence notices: names that licences go by, and opening sentences of their texts.
NOTICES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
    Notice("apache-2.0", "apache license version 2 0", "apache license version 2"),
    Notice("gpl-3.0", "gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-2.0", "gnu general public license version 2", "gnu general public license version 2"),
    Notice(
        "gpl-3.0", "gnu general public license as published by the free software foundation either version 3 of the license",
        "either version 3 of the license",
    ),
    Notice(
        "gpl-2.0", "gnu general public license as published by the free software foundation either version 2 of the license",
        "either version 2 of the license",
    ),
    Notice("gpl-3.0", "gpl v3", "gpl v3"),
    Notice("gpl-3.0", "gplv3", "gplv3"),
    Notice("gpl-2.0", "gpl v2", "gpl v2"),
    Notice("gpl-2.0", "gplv2", "gplv2"),
    Notice("agpl-3.0", "gnu affero general public license version 3", "affero general public license version 3"),
    Notice("apache-2.0", "apache 2 0", "apache 2 0"),
    Notice("mit", "spdx license identifier mit", "spdx license identifier mit"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("mpl-2.0", "mozilla public license version 2 0", "mozilla public license"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
    Notice("cc-by-sa", "cc by sa", "cc by sa"),
    Notice("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", "and or distribute this software"),
)


def rare_words(words: DataFrame, notices: tuple[Notice, ...], per_notice: int) -> dict[Notice, list[tuple[str, int]]]:
    """Each notice's rarest words over all documents, with their first positions.

    ``words`` has one row per document and word of interest.
    """
    vocabulary = sorted({w for n in notices for w in n.words.split()})
    counts = words.where(F.col("word").isin(vocabulary)).groupBy("word").count()
    documents = {r["word"]: r["count"] for r in counts.collect()}  # at most one row per word of the notices
    out = {}
    for notice in notices:
        parts = notice.words.split()
        own = sorted({w for w in (notice.key or notice.words).split()}, key=lambda w: (documents.get(w, 0), w))
        out[notice] = [(w, k) for w in own[:per_notice] for k, x in enumerate(parts) if x == w]
    return out


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    notices: tuple[Notice, ...] = NOTICES,
    least_share: float = 0.8,
) -> DataFrame:
    """One row per document and place of a licence notice.

    Returns the id, ``label``, ``start`` (word number from 0), ``plain``, and
    ``share``, the part of the notice's words found in place (at least
    ``least_share``, and 1 for plain notices).  Words are runs of ASCII letters,
    digits and non-ASCII characters, A-Z in lower case.  Null and empty texts
    and rows with null ids have no places; rows that repeat an id count as one.
    """
    text = F.concat(F.lit("- "), ascii_lower(F.coalesce(text_col, F.lit(""))))
    split = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.split(text, BREAK, -1).alias("words"))
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for n in notices for w in n.words.split()})])
    index = rare_words(split.select(F.explode(F.array_intersect("words", vocabulary)).alias("word")), notices, 2)
    postings = docs.sparkSession.createDataFrame(
        [(w, k, n.label, n.words.split(), n.key.split() or n.words.split(), n.plain, len({x for x, _ in index[n]})) for n in notices for w, k in index[n]],
        "rare string, offset int, label string, template array<string>, key array<string>, plain boolean, needed int",
    )
    looked_up = sorted({w for hits in index.values() for w, _ in hits})
    longest = max(len(n.words.split()) for n in notices)
    # The text begins with a break, so words[0] is empty and word k stands at k + 1.
    hits = (
        split.select("id", "words", F.posexplode("words").alias("pos", "rare")).where(F.col("rare").isin(looked_up))
        .select("id", "pos", "rare", F.greatest(F.lit(1), F.col("pos") - longest + 2).alias("from"), "words")
        .select("id", "pos", "rare", "from", F.slice("words", F.col("from"), F.lit(2 * longest)).alias("near"))
        .join(F.broadcast(postings), "rare")  # the notices themselves: a fixed list
    )
    starts = (
        hits.withColumn("start", F.col("pos") - F.col("offset")).where("start >= 1")
        .groupBy("id", "label", "start", "template", "key", "plain", "needed")
        .agg(F.count_distinct("rare").alias("agree"), F.min_by(F.struct("from", "near"), "pos").alias("around"))
        .where("agree >= needed")
        .withColumn("found", F.expr("slice(around.near, start - around.from + 2, size(template))"))
    )
    joined = lambda c: F.concat(F.lit(" "), F.array_join(c, " "), F.lit(" "))
    matched = F.size(F.filter(F.zip_with("found", "template", lambda a, b: a == b), lambda same: same))
    return (
        starts.where(F.contains(joined("found"), joined("key")))
        .select(F.col("id").alias(id_col), "label", (F.col("start") - 1).cast("long").alias("start"), "plain", (matched / F.size("template")).alias("share"))
        .where((F.col("share") >= least_share) & (~F.col("plain") | (F.col("share") == 1)))
    )


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def license_report(spark, sf_dir: str) -> DataFrame:
    """Per document: its words, where licences are named, and the labels found."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    names = lambda labels: F.array_join(F.array_sort(labels), ",")
    plain = F.when(F.col("plain"), F.col("start"))
    found = find_licenses(docs).groupBy(F.col("doc_id").alias("id")).agg(
        F.count(plain).alias("n_base"), F.min(plain).alias("first_word"), F.max(plain).alias("last_word"),
        names(F.collect_set(F.when(F.col("plain"), F.col("label")))).alias("base_labels"),
        names(F.collect_set("label")).alias("labels"), F.max("share").alias("score"),
    )
    counted = docs.select("doc_id", word_count(F.col("text")).alias("n_words"))
    return counted.join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
