"""Quality scores from random-indexing word vectors and a small numpy network.

Every word has a sparse random index vector of its own, made from its hash, so
the vocabulary has no bound and needs no table.  A document's first features
are the mean of its words' vectors.

Further features describe how its words are written.  Words longer than four
characters have a form, with runs of upper-case letters, lower-case letters and
digits written A, a and 9; shorter ones are their own form.  A form's context
vector is the sum of the index vectors of its neighbours over the whole corpus,
which one pass collects into a table of fixed size.  The mean and the spread of
these vectors tell something about words never seen in training, too.

A two-layer network with temperature-calibrated probabilities turns the
features into a score.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import in_batches, stored
from marquee.llm.tables import TABLE_PART, summed_tables, table_parts
from marquee.llm.words import Words, as_lists, mix, slices, split_words

BUCKETS, DIMENSIONS = 1 << 14, 32
OWN = 128  # dimensions of the words' own vectors
FORMS = 2 * DIMENSIONS + 1  # mean and spread of the forms' vectors, and whether there are no words
FEATURES = FORMS + OWN + 1  # the last is how far the own vectors' mean can be trusted
OWN_SCALE, FEW_WORDS = 0.3, 100  # weight of each own feature; a text of so many words has half the trust


def word_forms(words: Words) -> np.ndarray:
    """Each word's form, as one of ``BUCKETS`` hash buckets."""
    if not len(words.distinct):
        return np.zeros(0, np.int64)
    distinct = pa.array(words.distinct, pa.string())
    forms = distinct
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), (r"\p{N}+", "9")):
        forms = pc.replace_substring_regex(forms, pattern, sign)
    forms = pc.if_else(pc.greater(pc.utf8_length(distinct), 4), forms, distinct)
    hashes = pd.util.hash_array(forms.to_numpy(zero_copy_only=False), categorize=False)
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)[words.codes]


def own_vectors(words: Words) -> np.ndarray:
    """Per text, the mean of its words' own vectors: two places that are not zero, with their signs.

    Case and the punctuation around a word don't matter.
    """
    n = len(words.lengths)
    out = np.zeros(n * OWN)
    if len(words.distinct):
        plain = pc.utf8_trim(pc.utf8_lower(pa.array(words.distinct, pa.string())), characters=string.punctuation)
        draw = mix(pd.util.hash_array(plain.to_numpy(zero_copy_only=False), categorize=False))
        owner = np.repeat(np.arange(n) * OWN, words.lengths)
        for _ in range(2):
            place, sign = (draw % np.uint64(OWN)).astype(np.int64), np.where(draw >> np.uint64(63), 1.0, -1.0)
            out += np.bincount(owner + place[words.codes], sign[words.codes], n * OWN)
            draw = mix(draw + np.uint64(1))
    return out.reshape(n, OWN) / np.maximum(words.lengths, 1)[:, None]


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Per bucket of forms, the two places of its index vector that are not zero, and their signs."""
    draw = mix(np.arange(1, 2 * BUCKETS + 1, dtype=np.uint64)).reshape(BUCKETS, 2)
    return (draw % np.uint64(DIMENSIONS)).astype(np.int64), np.where(draw >> np.uint64(63), 1.0, -1.0)


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = index_vectors()
    table = np.zeros(BUCKETS * DIMENSIONS)
    for batch in slices(batches):
        words = split_words(batch.column("text"), lower=False)
        forms = word_forms(words)
        owner = np.repeat(np.arange(batch.num_rows), words.lengths)
        same = owner[1:] == owner[:-1]
        for word, near in ((forms[1:][same], forms[:-1][same]), (forms[:-1][same], forms[1:][same])):
            for k in range(2):
                table += np.bincount(word * DIMENSIONS + places[near, k], signs[near, k], len(table))
    yield table_parts(table)


def form_vectors(docs: DataFrame) -> np.ndarray:
    """The context vector of every bucket, centred and of unit length."""
    table = summed_tables(in_batches(docs.select("text"), _neighbour_sums, TABLE_PART), BUCKETS * DIMENSIONS)
    table = table.reshape(BUCKETS, DIMENSIONS)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)
    used = np.abs(table).sum(1) > 0
    table[used] -= table[used].mean(0) if used.any() else 0
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pool(vectors):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = vectors.value
        for batch in slices(batches, max_bytes=1 << 20):
            words = split_words(batch.column("text"), lower=False)
            own = table[word_forms(words)]
            out = np.zeros((batch.num_rows, FEATURES), np.float32)
            some = words.lengths > 0
            if some.any():
                at, n = words.starts[:-1][some], words.lengths[some, None]
                mean = np.add.reduceat(own, at, dtype=np.float64) / n
                out[some, :DIMENSIONS] = mean
                spread = np.add.reduceat(own * own, at, dtype=np.float64) / n - mean**2
                out[some, DIMENSIONS : FORMS - 1] = np.sqrt(np.maximum(spread, 0))
            out[~some, FORMS - 1] = 1
            out[:, FORMS:-1] = own_vectors(words)
            out[:, -1] = words.lengths / (words.lengths + FEW_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), as_lists(out.ravel(), np.full(batch.num_rows, FEATURES), pa.float32())], names=["id", "features"]
            )

    return run


class Network:
    """Two layers, trained with Adam; ``temperature`` scales its logits."""

    def __init__(self, hidden: int = 32, seed: int = 5):
        rng = np.random.default_rng(seed)
        first = np.vstack([rng.normal(0, 0.2, (FORMS, hidden)), np.zeros((OWN + 1, hidden))])
        self.weights = [first, np.zeros(hidden), rng.normal(0, 0.2, hidden), np.zeros(1)]
        self.mean, self.scale, self.temperature, self.rng = np.zeros(FEATURES), np.ones(FEATURES), 1.0, rng

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        """Features in comparable size; the own vectors' mean says little in a short text, so there it moves to the usual one."""
        out = (x - self.mean) / self.scale
        out[:, FORMS:-1] *= OWN_SCALE * x[:, -1:]
        out[:, -1] = 0
        return out

    def _layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        inner = np.tanh(self._inputs(x) @ w1 + b1)
        return inner, inner @ w2 + b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._layers(x)[1] / self.temperature, -30, 30)))

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 3e-3) -> "Network":
        """Fits on four fifths of the rows and the temperature on the rest."""
        if not len(x):
            return self
        order = self.rng.permutation(len(x))
        held, fit = order[: len(x) // 5], order[len(x) // 5 :]
        self.mean, self.scale = x[fit].mean(0), x[fit].std(0) + 1e-3
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        step = 0
        for _ in range(epochs):
            self.rng.shuffle(fit)
            for rows in np.array_split(fit, max(1, len(fit) // batch)):
                step += 1
                inner, logit = self._layers(x[rows])
                error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[rows]) / len(rows)
                back = np.outer(error, self.weights[2]) * (1 - inner**2)
                slopes = [self._inputs(x[rows]).T @ back, back.sum(0), inner.T @ error, error.sum(keepdims=True)]
                for w, slope, (m, v) in zip(self.weights, slopes, moments):
                    m += 0.1 * (slope + 1e-5 * w - m)
                    v += 0.001 * (slope**2 - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if len(held):
            logit = self._layers(x[held])[1]
            loss = lambda t: np.logaddexp(0, np.where(y[held] > 0.5, -logit, logit) / t).mean()
            self.temperature = min(np.geomspace(0.3, 10, 60), key=loss)
        return self


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.value
        for batch in batches:
            x = batch.column("features").values.slice(
                batch.column("features").offset * FEATURES, batch.num_rows * FEATURES
            ).to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(network.probability(x))], names=["id", "score"])

    return run


def first_by_hash(rows: DataFrame, most: int) -> DataFrame:
    """The ``most`` rows of ``rows`` (``id``, ``label`` and others) whose ids have the smallest hashes, in that order.

    Counts by range of hashes tell first which ranges hold them, so that few other rows are sorted and sent to the driver.
    """
    place = F.shiftright(F.xxhash64("id"), 52)
    held = 0
    for row in rows.groupBy(place.alias("place")).count().orderBy("place").collect():  # 4,096 ranges at most
        held += row["count"]
        if held >= most:
            rows = rows.where(place <= row["place"])
            break
    return rows.orderBy(F.xxhash64("id"), "id", "label").limit(most)


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_labels: int = 20_000,
) -> DataFrame:
    """Each document's id and ``score``, the probability that its label is 1.

    ``labels`` holds ``id_col`` and a 0/1 ``label_col``; the network learns from
    at most ``most_labels`` of its labelled documents, picked by a hash of the
    id.  Form vectors come from all of ``docs``.  Null, empty and blank texts
    have no words and share one score.  Rows with null ids are scored too, and
    repeated rows are scored each.  Without labels every score is near 0.5.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    context = docs.sparkSession.sparkContext
    vectors = context.broadcast(form_vectors(texts))
    pooled = stored(in_batches(texts, _pool(vectors), "id long, features array<float>"), "document-vectors")
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("double").alias("label")).where("label in (0, 1)")
    sample = first_by_hash(pooled.join(known, "id"), most_labels).toArrow()
    features = sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    network = Network().fit(features.astype(np.float64), sample["label"].to_numpy())
    return in_batches(pooled, _score(context.broadcast(network)), "id long, score double").withColumnRenamed("id", id_col)


def training_labels(labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The two thirds of the labels that are used for learning, by a checksum of the id."""
    return labels.where(F.crc32(F.col(id_col).cast("string")) % 3 != 1)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out."""
    labels = training_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
