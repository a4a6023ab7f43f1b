"""Scores texts with a small causal self-attention model over subword ids.

Subwords fall into classes by the company they keep.  The model predicts the
class of the next subword: its query is the class before, its keys are the
classes of the subwords before that, and each key's value is a distribution
over classes; attention weights mix them.  Given its class, a subword has its
share of the class's occurrences.  Because query and key matter by class only,
all products of queries and keys fit in one small table.

Training maximises likelihood by expectation-maximisation: tasks add up, over
stretches of the training texts, how much each key explained, and the sums give
the next weights and values.  Each round reads another part of the stretches, and together they read
every stretch of every training text.  Values keep what earlier rounds found, at half its weight for each round since.
Word and subword counts cover every training text in full, too.

Every word begins with a subword of its own kind, so the model also knows how
likely a word ends here.  After the class of its first subword, a word is either
drawn whole, by its count, or spelled subword by subword; the probability of a
word adds both ways.  How often words are drawn whole follows from how many of them
occur only once.  Counts of the most frequent words are sent to all tasks, and those of all others are joined.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import in_batches, stored
from marquee.llm.tables import TABLE_PART, summed_tables, table_parts
from marquee.llm.words import Words, as_lists, hashed, mix, slices, split_words
from marquee.sources.workspace import fresh_folder

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTEXT, STRETCH = 24, 512  # subwords looked back on; length of training stretches
PART_LEAST = 4096  # each round of training reads at least so many stretches, if there are as many
DRAWS = 1 << 30
CLASSES, ALONE, PAD, START, END = 128, 60, 0, 1, 2
COMPANY = 16
FREQUENT = 1 << 22  # words with at least this share of all tokens (one in so many) are sent to all tasks

_WORKERS: dict[int, "Subwords"] = {}


class Subwords:
    """Splits words into subwords, given by their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.size = max(ranks.values()) + 1
        self.spaced = np.zeros(self.size, bool)
        self.spaced[[i for piece, i in ranks.items() if piece.startswith(b" ")]] = True

    @classmethod
    def of(cls, shared) -> "Subwords":
        """The worker's own instance for the broadcast ranks, kept between tasks."""
        key = len(shared.value)
        if key not in _WORKERS:
            _WORKERS.clear()
            _WORKERS[key] = cls(shared.value)
        return _WORKERS[key]

    def encode(self, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word the begin and length of its ids in the returned array.

        All words are encoded in one call, each led by a space.  Words hold no spaces, so the
        subwords that begin with one tell the words apart.  Only where a word ends in white space of another
        kind can a subword reach into the next word; then each word is encoded by itself.
        """
        if not len(distinct):
            return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        ids = self.encoding.encode_to_numpy(" " + " ".join(distinct), disallowed_special=()).astype(np.int32)
        begins = np.flatnonzero(self.spaced[ids])
        if len(begins) == len(distinct):
            return ids, begins, np.diff(np.append(begins, len(ids)))
        each = [self.encoding.encode_ordinary(" " + word) for word in distinct]
        lengths = np.array([len(x) for x in each], np.int64)
        return np.concatenate(each).astype(np.int32), np.cumsum(lengths) - lengths, lengths


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path) as lines:
        return {base64.b64decode(a): int(b) for a, b in map(str.split, lines)}


@dataclass
class Stream:
    """Texts' subword ids one after another, each text led by ``CONTEXT`` places
    of padding (the last of them the start sign) and closed by the end sign.

    ``words`` are the texts' words; ``at`` says where each one's ids begin, and ``owner`` which text it belongs to.
    """

    ids: np.ndarray
    begins: np.ndarray
    at: np.ndarray
    words: Words
    owner: np.ndarray


def stream(texts: pa.Array, subwords: Subwords) -> Stream:
    words = split_words(texts)
    ids, begin, length = subwords.encode(words.distinct)
    begin, length, n = begin[words.codes], length[words.codes], len(texts)
    owner = np.repeat(np.arange(n), words.lengths)
    sizes = np.bincount(owner, length, n).astype(np.int64) + CONTEXT + 1
    begins = np.concatenate([[0], np.cumsum(sizes)])
    before = np.cumsum(length) - length
    at = before + (owner + 1) * CONTEXT + owner
    out = np.full(begins[-1], -1, np.int64)
    out[np.repeat(at - before, length) + np.arange(length.sum())] = ids[np.repeat(begin - before, length) + np.arange(length.sum())]
    out[begins[1:] - 1] = subwords.size
    out[begins[:-1] + CONTEXT - 1] = -2
    return Stream(out, begins, at, words, owner)


def _merge(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different hashes and the sums of their counts."""
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, counts = np.concatenate(hashes), np.concatenate(counts)
    order = np.argsort(hashes, kind="stable")
    hashes, counts = hashes[order], counts[order]
    new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
    return hashes[new], np.add.reduceat(counts, new) if len(new) else counts


def _by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts each bucket's hashes together, and the buckets' sizes."""
    own = (hashes % np.uint64(buckets)).astype(np.int64)
    return np.argsort(own, kind="stable"), np.bincount(own, minlength=buckets)


COUNTS = "kind string, bucket int, hashes array<long>, counts array<long>, sums array<float>, ids array<int>"


def _counts(ranks, buckets: int):
    """Of a task's texts: word counts by bucket, the company of subwords, and stretches to train on."""
    def batch(kind: str, **columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        types = {"bucket": pa.int32(), "hashes": pa.list_(pa.int64()), "counts": pa.list_(pa.int64()), "sums": pa.list_(pa.float32()), "ids": pa.list_(pa.int32())}
        return pa.RecordBatch.from_arrays(
            [pa.array([kind] * n, pa.string()), *(columns.get(c, pa.nulls(n, t)) for c, t in types.items())], names=["kind", *types]
        )

    def packed(hashes: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        found, sums = _merge(hashes, counts)
        order, sizes = _by_bucket(found, buckets)
        some = np.flatnonzero(sizes)
        return batch(
            "words", bucket=pa.array(some.astype(np.int32)),
            hashes=as_lists(found[order].view(np.int64), sizes[some], pa.int64()), counts=as_lists(sums[order], sizes[some], pa.int64()),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords.of(ranks)
        company = np.zeros((subwords.size + 1) * COMPANY)
        hashes, counts, held, docs = [], [], 0, 0
        for part in slices(batches):
            s = stream(part.column("text"), subwords)
            docs += part.num_rows
            hashes.append(hashed(s.words.distinct))
            counts.append(np.bincount(s.words.codes, minlength=len(s.words.distinct)))
            held += len(s.words.distinct)
            if held > 3_000_000:
                yield packed(hashes, counts)
                hashes, counts, held = [], [], 0
            real = s.ids >= 0
            both = real[1:] & real[:-1]
            left, right = s.ids[:-1][both], s.ids[1:][both]
            company += np.bincount(right * COMPANY + _sign(left), minlength=len(company))
            company += np.bincount(left * COMPANY + COMPANY // 2 + _sign(right), minlength=len(company))
            stretches = _stretches(s)
            yield batch("stretches", bucket=_draw(stretches), ids=stretches)
        yield packed(hashes, counts)
        yield batch("documents", counts=pa.array([[docs]], pa.list_(pa.int64())))
        parts = table_parts(company)
        yield batch("company", bucket=parts.column("chunk"), sums=parts.column("sums"))

    return run


def _sign(ids: np.ndarray) -> np.ndarray:
    return (ids * 2654435761 >> 15) % (COMPANY // 2)


def _stretches(s: Stream) -> pa.ListArray:
    """All stretches of each text, each with its context before it."""
    sizes = np.diff(s.begins) - CONTEXT
    taken = -(-sizes // STRETCH)
    owner = np.repeat(np.arange(len(sizes)), taken)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(taken) - taken, taken)
    start = s.begins[:-1][owner] + turn * STRETCH
    length = np.minimum(STRETCH + CONTEXT, s.begins[1:][owner] - start)
    at = np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())
    return as_lists(s.ids[at].astype(np.int32), length, pa.int32())


def _draw(stretches: pa.ListArray) -> pa.Array:
    """A number below ``DRAWS`` for each stretch, by its content."""
    ids, ends = stretches.values.to_numpy().astype(np.uint64), stretches.offsets.to_numpy()
    sums = np.add.reduceat(mix(ids + np.arange(len(ids), dtype=np.uint64) - np.repeat(ends[:-1], np.diff(ends)).astype(np.uint64)), ends[:-1]) if len(ends) > 1 else ids
    return pa.array((mix(sums) >> np.uint64(34)).astype(np.int32))


def _merge_bucket(key, table):
    view = lambda c: [x.values.to_numpy(zero_copy_only=False) for x in table[c]]
    hashes, counts = _merge([x.view(np.uint64) for x in view("hashes")], view("counts"))
    return pa.table({
        "bucket": pa.array([key[0].as_py()], pa.int32()),
        "hashes": pa.array([hashes.view(np.int64)], pa.list_(pa.int64())), "counts": pa.array([counts], pa.list_(pa.int64())),
    })


def subword_classes(company: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A class for each subword, and whether each class begins a word or ends a text.

    The most frequent subwords stand alone; others join those with like
    neighbours, apart for those that begin words (``begins``) and the rest.
    """
    counts = company[:, : COMPANY // 2].sum(1)
    order = np.argsort(-counts[:-1], kind="stable")
    classes = np.full(len(counts), END, np.int64)
    classes[order[:ALONE]] = END + 1 + np.arange(ALONE)
    opening = np.zeros(CLASSES, bool)
    opening[END] = True
    opening[END + 1 : END + 1 + ALONE] = begins[order[:ALONE]]
    first = END + 1 + ALONE
    middle = (first + CLASSES) // 2
    for own, low, high in ((begins, first, middle), (~begins, middle, CLASSES)):
        rest = order[ALONE:][own[order[ALONE:]]]
        classes[rest] = low + _clusters(company[rest], counts[rest], high - low)
        opening[low:high] = own is begins
    return classes, opening


def _clusters(company: np.ndarray, counts: np.ndarray, k: int, seed: int = 7) -> np.ndarray:
    profile = np.sqrt((company + 0.05) / (company.sum(1, keepdims=True) + 0.05 * COMPANY))
    weight = counts + 1e-3
    rng = np.random.default_rng(seed)
    centres = profile[np.sort(rng.choice(len(profile), k, replace=False, p=weight / weight.sum()))]
    for _ in range(12):
        near = (profile @ centres.T - 0.5 * (centres**2).sum(1)).argmax(1)
        total = np.bincount(near, weight, k)
        for d in range(COMPANY):
            centres[:, d] = np.where(total > 0, np.bincount(near, weight * profile[:, d], k) / np.maximum(total, 1e-9), centres[:, d])
    return near


@dataclass
class Attention:
    """``match[query, key]`` and ``place[distance]`` multiply to attention weights;
    ``value[key]`` is the key's distribution over the next class."""

    classes: np.ndarray
    opening: np.ndarray
    counts: np.ndarray
    share: np.ndarray
    match: np.ndarray
    place: np.ndarray
    value: np.ndarray

    def class_stream(self, ids: np.ndarray) -> np.ndarray:
        """Classes of a stream; -1 is padding and -2 the start sign."""
        return np.where(ids >= 0, self.classes[ids], np.where(ids == -2, START, PAD))

    def explained(
        self, stream: np.ndarray, sums: tuple[np.ndarray, ...] | None = None, targets: np.ndarray | None = None, by_match: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each class after the first ``CONTEXT``, given the
        ones before, and that of any class that may follow a whole word.

        ``sums`` are totals to which the expected uses of values, and of matches (``by_match``)
        or places, are added, for the places where ``targets`` holds.
        """
        n = len(stream) - CONTEXT
        target, scaled = stream[CONTEXT:], stream * CLASSES
        query = scaled[CONTEXT - 1 : -1]
        match, value, ended = self.match.ravel(), self.value.ravel(), self.value[:, self.opening].sum(1)[stream]
        total, good, open_ = (np.zeros(n, np.float32) for _ in range(3))
        pair, follows, weight, part = np.empty(n, np.int64), np.empty(n, np.int64), np.empty(n, np.float32), np.empty(n, np.float32)
        parts = []
        for k in range(CONTEXT):
            keys = slice(CONTEXT - 1 - k, len(stream) - 1 - k)
            if sums:  # kept for the second pass
                pair, follows, weight, part = np.empty_like(pair), np.empty_like(follows), np.empty_like(weight), np.empty_like(part)
                parts.append((pair, follows, weight, part))
            np.add(query, stream[keys], out=pair)
            np.add(scaled[keys], target, out=follows)
            match.take(pair, out=weight, mode="clip")
            weight *= self.place[k]
            value.take(follows, out=part, mode="clip")
            part *= weight
            total += weight
            good += part
            open_ += weight * ended[keys]
        if sums:
            real = targets & (target != PAD) & (target != START) & (good > 0)
            over_total, over_good = (np.where(real, 1 / np.where(real, x, 1), 0).astype(np.float32) for x in (total, good))
            matched, expected, placed, valued = sums
            for k, (pair, follows, weight, part) in enumerate(parts):
                weight *= over_total
                part *= over_good
                valued += np.bincount(follows, part, CLASSES**2)
                if by_match:
                    matched += np.bincount(pair, part, CLASSES**2)
                    expected += np.bincount(pair, weight, CLASSES**2)
                else:
                    placed[k] += part.sum()
                    placed[CONTEXT + k] += weight.sum()
        total = np.maximum(total, 1e-30)
        return good / total, open_ / total

    def log_probability(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of the probability of each subword's class, and of a word's end before it; 0 for padding.

        The stream is read in windows that overlap by the context, so that each
        subword is scored once, with all its context.
        """
        stream, out = self.class_stream(ids), np.ones((2, len(ids)), np.float32)
        for start in range(CONTEXT, len(ids), 1 << 13):
            end = min(start + (1 << 13), len(ids))
            out[:, start:end] = self.explained(stream[start - CONTEXT : end])
        out[:, ids < 0] = 1
        return tuple(np.log10(np.maximum(out, 1e-30)))


def _expected_uses(model, by_match: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Attention = model.value
        sums = np.zeros(CLASSES**2), np.zeros(CLASSES**2), np.zeros(2 * CONTEXT), np.zeros(CLASSES**2)
        for batch in batches:
            for start in range(0, batch.num_rows, 16):
                lists = batch.column("ids").slice(start, 16)
                ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
                place = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                own.explained(own.class_stream(ids), sums, place[CONTEXT:] >= CONTEXT, by_match)
        yield table_parts(np.concatenate(sums))

    return run


def in_parts(stretches: DataFrame, parts: int) -> DataFrame:
    """``stretches`` (``bucket``, their draw, and ``ids``) stored in folders, one for each ``part``, so that a round reads only its own."""
    folder = fresh_folder(stretches.sparkSession, "stretches")
    part = F.shiftright(F.col("bucket").cast("long") * parts, DRAWS.bit_length() - 1).cast("int")
    stretches.select("ids", part.alias("part")).write.partitionBy("part").parquet(folder)
    return stretches.sparkSession.read.schema("ids array<int>, part int").parquet(folder)


def part_of_round(stretches: DataFrame, turn: int, turns: int, count: int) -> DataFrame:
    """The stretches (see ``in_parts``), of ``count``, that round ``turn`` of ``turns`` reads.

    All rounds together read every stretch.  If there are few, their parts overlap, so that each has enough to learn from.
    """
    wanted = min(turns, -(-turns * PART_LEAST // max(count, 1)))
    return stretches.where(F.col("part").isin([(turn + k) % turns for k in range(wanted)]))


def train(stretches: DataFrame, company: np.ndarray, begins: np.ndarray, turns: int) -> Attention:
    """The model after ``turns`` rounds of expectation-maximisation over ``stretches`` (``bucket``, their draw, and ``ids``)."""
    stretches = in_parts(stretches, turns)
    count = stretches.count()
    counts = company[:, : COMPANY // 2].sum(1) + 0.5
    classes, opening = subword_classes(company, begins)
    share = (counts / np.bincount(classes, counts, CLASSES)[classes]).astype(np.float32)
    match = np.ones((CLASSES, CLASSES), np.float32)
    match[:, PAD] = 0
    usual = np.bincount(classes, counts, CLASSES)
    value = np.tile(usual / usual.sum(), (CLASSES, 1)) * np.random.default_rng(1).uniform(0.9, 1.1, (CLASSES, CLASSES))
    place = (1 / np.arange(1, CONTEXT + 1)).astype(np.float32)
    model = Attention(classes, opening, counts, share, match, place, (value / value.sum(1, keepdims=True)).astype(np.float32))
    size, valued = CLASSES**2, 0
    for turn in range(turns):
        shared = stretches.sparkSession.sparkContext.broadcast(model)
        read = part_of_round(stretches, turn, turns, count).select("ids")
        by_match = turn % 3 != 1  # Matches and places take turns, so that a full step never lowers the likelihood.
        sums = summed_tables(in_batches(read, _expected_uses(shared, by_match), TABLE_PART), 3 * size + 2 * CONTEXT)
        matched, expected, placed = sums[:size], sums[size : 2 * size], sums[2 * size : 2 * size + 2 * CONTEXT]
        valued = valued / 2 + sums[2 * size + 2 * CONTEXT :].reshape(CLASSES, CLASSES)
        # What a round leaves alone has no uses counted, and so stays as it is.
        match = model.match * ((matched + 1) / (expected + 1)).reshape(CLASSES, CLASSES)
        place = model.place * ((placed[:CONTEXT] + 1) / (placed[CONTEXT:] + 1))
        value = valued + 5 * usual / usual.sum()
        model = Attention(
            classes, opening, counts, share, match.astype(np.float32), place.astype(np.float32), (value / value.sum(1, keepdims=True)).astype(np.float32)
        )
    return model


def _frequent(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("hashes", "counts"))
            some = counts >= least
            yield pa.RecordBatch.from_arrays([pa.array(hashes[some], pa.int64()), pa.array(counts[some], pa.int64())], names=["hash", "count"])

    return run


SCORED = "key long, id long, n_tokens long, n_known long, base_score double, score double, rare array<long>, drawn array<float>, spelled array<float>"


def _word_scores(drawn: np.ndarray, counts: np.ndarray, spelled: np.ndarray) -> np.ndarray:
    """log10 of words' probabilities: drawn whole (``drawn`` is that of a word with one occurrence) or spelled."""
    drawn, spelled = (10.0 ** np.maximum(x.astype(np.float64), -290) for x in (drawn, spelled))
    return np.log10(counts * drawn + spelled)


def _score(ranks, shared, whole: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords.of(ranks)
        model, known, counts, tokens, distinct, documents = shared.value
        spread = tokens + 0.5 * (distinct + 1)
        base = np.log10((np.append(counts, 0) + 0.5) / spread)
        total = np.bincount(model.classes, model.counts, CLASSES)
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches, max_bytes=2 << 20):
            s = stream(batch.column("text"), subwords)
            n = batch.num_rows
            words = np.bincount(s.owner, minlength=n)
            logs, ended = model.log_probability(s.ids)
            ends = logs[s.begins[1:] - 1] - ended[s.begins[1:] - 1]
            spelling = logs + np.where(s.ids >= 0, np.log10(model.share)[s.ids], 0)
            sums = np.concatenate([[0], np.cumsum(spelling, dtype=np.float64)])
            close = np.append(s.at[1:], 0)
            last = np.flatnonzero(np.append(s.owner[1:] != s.owner[:-1], True)) if len(s.at) else np.zeros(0, np.int64)
            close[last] = s.begins[s.owner[last] + 1] - 1
            close = close[: len(s.at)]
            spelled = sums[close] - sums[s.at] + ended[close] - ended[s.at]
            codes, hashes = s.words.codes, hashed(s.words.distinct)
            place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            found = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
            place, found = np.where(found, place, len(known))[codes], found[codes]
            first = model.classes[s.ids[s.at]]
            drawn = np.log10(whole / np.maximum(total[first], 1)) + logs[s.at] - ended[s.at]
            spelled += np.log10(1 - whole)
            score = np.where(found, _word_scores(drawn, np.append(counts, 0)[place], spelled), 0)
            rare = np.bincount(s.owner, ~found, n).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + np.arange(n)), batch.column("id"), pa.array(words + 1),
                    pa.array((words - rare + (documents > 0)).astype(np.int64)),
                    pa.array(np.bincount(s.owner, np.where(found, base[place], 0), n) + np.log10((documents + 0.5) / spread), pa.float64()),
                    pa.array(np.bincount(s.owner, score, n) + ends, pa.float64()),
                    as_lists(hashes[codes[~found]].view(np.int64), rare, pa.int64()),
                    *(as_lists(x[~found].astype(np.float32), rare, pa.float32()) for x in (drawn, spelled)),
                ],
                names=["key", "id", "n_tokens", "n_known", "base_score", "score", "rare", "drawn", "spelled"],
            )
            row += n

    return run


def _rare_by_bucket(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, drawn, spelled = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("rare", "drawn", "spelled"))
            keys = np.repeat(batch.column("key").to_numpy(), batch.column("rare").value_lengths().to_numpy(zero_copy_only=False))
            order, sizes = _by_bucket(hashes.view(np.uint64), buckets)
            some = np.flatnonzero(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(some.astype(np.int32)), *(as_lists(x[order], sizes[some], pa.int64()) for x in (keys, hashes)),
                 *(as_lists(x[order], sizes[some], pa.float32()) for x in (drawn, spelled))],
                names=["bucket", "keys", "hashes", "drawn", "spelled"],
            )

    return run


def _rare_scores(spread: float):
    def run(left, right):
        flat = lambda t, c, kind=np.int64: np.concatenate([np.zeros(0, kind), *(x.values.to_numpy(zero_copy_only=False) for x in t[c])])
        keys, hashes = flat(left, "keys"), flat(left, "hashes").view(np.uint64)
        known, counts = flat(right, "hashes").view(np.uint64), np.append(flat(right, "counts"), 0)
        place = np.searchsorted(known, hashes)
        place[place == len(known)] = 0
        count = np.where(known[place] == hashes, counts[place], 0) if len(known) else np.zeros(len(hashes), np.int64)
        found, own = np.unique(keys, return_inverse=True)
        return pa.table({
            "key": found, "known": np.bincount(own, count > 0, len(found)).astype(np.int64),
            "base": np.bincount(own, np.log10((count + 0.5) / spread), len(found)).astype(np.float64),
            "words": np.bincount(own, _word_scores(flat(left, "drawn", np.float32), count, flat(left, "spelled", np.float32)), len(found)).astype(np.float64),
        })

    return run


def score_texts(
    docs: DataFrame,
    training: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    ranks_path: str | None = None,
    turns: int = 9,
) -> DataFrame:
    """Scores each text of ``docs`` with a model of ``training``'s texts.

    Tokens are words split at white space (A-Z in lower case) and one end per
    text.  Returns the id, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed token
    counts) and ``score`` (log10 probability under the attention model).
    ``ranks_path`` is a byte-pair rank file of 50,000 subwords or so; by
    default ``byte_bpe_50k.tiktoken`` in the folder that the environment variable
    TOKENIZER_DIR names.  Null and empty texts are just their end.  Every row
    gets a result, repeated rows and null ids included.
    """
    spark = docs.sparkSession
    context, buckets = spark.sparkContext, int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranks = context.broadcast(read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    size = max(ranks.value.values()) + 2
    texts = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    counted = stored(in_batches(texts(training).select("text"), _counts(ranks, buckets), COUNTS), "language-counts")
    of_kind = lambda kind: counted.where(F.col("kind") == kind)
    vocabulary = stored(
        of_kind("words").groupBy("bucket").applyInArrow(_merge_bucket, "bucket int, hashes array<long>, counts array<long>"), "word-counts"
    )
    total = vocabulary.agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)), F.sum(F.size("hashes")), F.sum(F.size(F.filter("counts", lambda n: n == 1)))
    ).first()
    documents = of_kind("documents").agg(F.sum(F.col("counts")[0])).first()[0] or 0
    tokens, distinct = (total[0] or 0) + documents, (total[1] or 0) + (documents > 0)
    whole = 1 - ((total[2] or 0) + 1) / ((total[0] or 0) + 2)  # the share of words that are not new
    begins = np.zeros(size, bool)
    begins[[i for piece, i in ranks.value.items() if piece.startswith(b" ")]] = True
    company = summed_tables(of_kind("company").select(F.col("bucket").alias("chunk"), "sums"), size * COMPANY).reshape(size, COMPANY)
    model = train(of_kind("stretches").select("bucket", "ids"), company, begins, turns)

    frequent = in_batches(vocabulary.select("hashes", "counts"), _frequent(max(2, tokens / FREQUENT)), "hash long, count long").toPandas()  # FREQUENT rows at most
    known = frequent["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    shared = context.broadcast((model, known[order], frequent["count"].to_numpy(np.int64)[order], tokens, distinct, documents))
    scored = stored(in_batches(texts(docs), _score(ranks, shared, whole), SCORED), "language-scores")

    rare = in_batches(scored.select("key", "rare", "drawn", "spelled").where("size(rare) > 0"), _rare_by_bucket(buckets), "bucket int, keys array<long>, hashes array<long>, drawn array<float>, spelled array<float>")
    rest = (
        rare.groupBy("bucket").cogroup(vocabulary.groupBy("bucket"))
        .applyInArrow(_rare_scores(tokens + 0.5 * (distinct + 1)), "key long, known long, base double, words double")
        .groupBy("key").agg(*[F.sum(c).alias(c) for c in ("known", "base", "words")])
    )
    return scored.drop("rare", "drawn", "spelled").join(rest, "key", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("words", F.lit(0.0))).alias("score"),
    )


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Every document's scores; a fifth of the documents, by a checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
