"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built from labelled text.  A document
is parsed against it into the fewest phrases that each occur in that text: every
phrase is the longest match, and then the automaton starts again.  The language
that needs the fewest phrases per letter explains the document best.

The automatons are dense tables, so that thousands of text pieces take each
step together in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import in_batches
from marquee.llm.words import slices

SYMBOLS = 64  # 0: filler at the end of a piece, 1: anything but a letter, others: letters
PIECE = 256


@lru_cache(maxsize=1)
def letter_symbols() -> np.ndarray:
    """The symbol of every code point: a-z have their own, other letters share the rest by their number."""
    table = np.ones(0x110000, np.uint8)
    for code in range(0x110000):
        if not 0xD800 <= code < 0xE000 and chr(code).isalpha():
            table[code] = 28 + code % (SYMBOLS - 28)
    table[ord("a") : ord("z") + 1] = np.arange(2, 28)
    return table


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' symbols one after another, and each text's length."""
    texts = [(x or "").lower() for x in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return letter_symbols()[codes], np.array([len(x) for x in texts], np.int64)


def suffix_automaton(text: np.ndarray) -> np.ndarray:
    """Transitions of the suffix automaton of ``text``: a row of ``SYMBOLS`` next states per state, -1 for none."""
    step, link, length, last = [{}], [-1], [0], 0
    for c in text.tolist():
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p != -1:
            q = step[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.full((len(step), SYMBOLS), -1, np.int32)
    for state, steps in enumerate(step):
        for c, target in steps.items():
            table[state, c] = target
    return table


def parsing_table(text: np.ndarray) -> np.ndarray:
    """The automaton as one flat table for cross-parsing.

    An entry is twice the next state's place, plus one where a phrase ends.
    """
    steps = suffix_automaton(text)
    start = np.where(steps[0] < 0, 0, steps[0])
    ends = steps < 0
    table = (np.where(ends, start, steps) * SYMBOLS) * 2 + ends
    table[:, 0] = np.arange(len(steps)) * SYMBOLS * 2
    return table.astype(np.int32).ravel()


def phrase_counts(codes: np.ndarray, lengths: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """Phrases that each text (row) needs with each table (column).

    Texts are parsed in pieces of ``PIECE`` symbols, all pieces at once.
    """
    pieces = -(-lengths // PIECE)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    grid = np.zeros(int(pieces.sum()) * PIECE, np.uint8)
    begin = (np.cumsum(pieces) - pieces) * PIECE
    at = np.arange(len(codes)) + np.repeat(begin - (np.cumsum(lengths) - lengths), lengths)
    grid[at] = codes
    steps = np.ascontiguousarray(grid.reshape(-1, PIECE).T)
    out = np.zeros((len(lengths), len(tables)), np.int64)
    for k, table in enumerate(tables):
        place, phrases = np.zeros(steps.shape[1], np.int32), np.zeros(steps.shape[1], np.int32)
        for column in steps:
            entry = table[place + column]
            phrases += entry & 1
            place = entry >> 1
        out[:, k] = np.bincount(owner, phrases, len(lengths))
    return out


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, tables, cost = model.value
        for batch in slices(batches, max_bytes=2 << 20):
            codes, lengths = symbols(batch.column("text").to_pylist())
            letters = np.bincount(np.repeat(np.arange(len(lengths)), lengths), codes > 1, len(lengths))
            if names:
                counts = phrase_counts(codes, lengths, tables)
                best = counts.argmin(1)
                gap = np.exp(-np.minimum(cost * (counts - counts.min(1, keepdims=True)), 700))
                found, score = np.array(names, object)[best], 1 / gap.sum(1)
            else:
                found, score = np.full(len(lengths), "und", object), np.zeros(len(lengths))
            found[letters == 0], score[letters == 0] = "und", 0.0
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found, pa.string()), pa.array(score)], names=["id", "lang_pred", "score"]
            )

    return run


def labelled_samples(labelled: DataFrame, pieces: int, piece_chars: int) -> dict[str, str]:
    """For each language, up to ``pieces`` passages of ``piece_chars`` characters.

    Whole texts are divided into passages, and every different passage has the same chance:
    hashes deal them into ``pieces`` buckets, and the smallest hash of each bucket is taken.
    """
    passages = labelled.where("lang is not null").select(
        "lang", F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{piece_chars}}}"), F.lit(0))).alias("piece")
    )
    hashed = passages.where("piece rlike '[^\\\\x00-\\\\x40]'").withColumn("order", F.xxhash64("piece"))
    # Only hashes are grouped; the texts of the few chosen ones are then looked up.
    chosen = hashed.groupBy("lang", F.pmod("order", F.lit(pieces)).alias("bucket")).agg(F.min("order").alias("order"))
    rows = hashed.join(F.broadcast(chosen.select("lang", "order")), ["lang", "order"], "left_semi").distinct().collect()
    out: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["order"], r["piece"])):
        out[row["lang"]] = out.get(row["lang"], "") + row["piece"] + "\n"
    return out


def identify_languages(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    pieces: int = 100,
    piece_chars: int = 160,
) -> DataFrame:
    """Each document's id, ``lang_pred`` and ``score``, the chosen language's share (0 to 1).

    ``labelled`` holds texts and their language; up to ``pieces`` passages of ``piece_chars``
    characters per language are learned, from anywhere in the texts.  ``lang_pred`` is one of those
    languages, of equals the first by name, or ``und`` with score 0 when the text is
    null or has no letter, or when nothing was learned.  Every row gets a result.
    """
    samples = labelled_samples(labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")), pieces, piece_chars)
    names = sorted(samples)
    tables = [parsing_table(symbols([samples[n]])[0]) for n in names]
    cost = np.log(max([2, *map(len, samples.values())]))  # of naming a phrase, in nats
    model = docs.sparkSession.sparkContext.broadcast((names, tables, cost))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return in_batches(texts, _predict(model), "id long, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark, sf_dir: str) -> DataFrame:
    """Every document's predicted language; two thirds of the documents, by a
    checksum of the id, may be learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return identify_languages(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
