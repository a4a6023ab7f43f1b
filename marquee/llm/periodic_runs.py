"""Finds stretches of words that repeat with a fixed period, and collapses them.

A run is a stretch of words in which words ``period`` apart are equal, with the
smallest such period, that no neighbouring word extends.  It holds at least
``min_periods`` periods and ``min_words`` words, as left by a stuck generator or
a page that repeats its menu.

Periods of up to ``SHORT`` words are found by comparing a text with itself at each such lag.
Longer ones go by scale.  For periods from ``low + 1`` to ``high`` every stretch
of ``high`` words is hashed and the least hash of each window of places is kept.
Inside a run the windows repeat, so their minima lie exactly one period apart.
Two neighbouring places with the same minimal hash are therefore the seed of a
run, which is then extended on both sides.  A stretch of at least one period
occurs only once per period, so nothing comes between the two places, and the
windows are short enough for two of them to fit into the shortest run: no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.llm.storage import in_batches
from marquee.llm.words import Words, mix, slices, split_words

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
SHORT = 8
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class StretchHashes:
    """64-bit hashes of any stretch of symbols, from running sums."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        powers = np.cumprod(np.full(self.size, BASE, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * powers)])
        self.unscale = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(self.size, INVERSE, np.uint64))])

    def at(self, places: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[places + length] - self.sums[places]) * self.unscale[places]

    def extended(self, places: np.ndarray, lags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretch around each place in which symbols ``lags`` apart are equal."""
        start, end = places.copy(), places.copy()
        for bit in reversed(range(self.size.bit_length())):
            step = 1 << bit
            inside = np.flatnonzero(end + lags + step <= self.size)
            same = self.at(end[inside], step) == self.at(end[inside] + lags[inside], step)
            end[inside[same]] += step
            inside = np.flatnonzero(start >= step)
            same = self.at(start[inside] - step, step) == self.at(start[inside] - step + lags[inside], step)
            start[inside[same]] -= step
        return start, end + lags


def over_windows(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every window of ``width`` values."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def minima(values: np.ndarray, width: int) -> np.ndarray:
    """Places whose value is the least of some window of ``width`` places."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    none = np.zeros(width - 1, values.dtype)
    return np.flatnonzero(over_windows(np.concatenate([none, over_windows(values, width, np.minimum), none]), width, np.maximum) == values)


def lag_stretches(symbols: np.ndarray, lag: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretches of ``min_words`` or more whose symbols ``lag`` apart are equal."""
    breaks = np.concatenate([[-1], np.flatnonzero(symbols[lag:] != symbols[:-lag]), [max(len(symbols) - lag, 0)]])
    found = np.flatnonzero(np.diff(breaks) - 1 + lag >= min_words)
    return breaks[found] + 1, breaks[found + 1] + lag


def find_runs(words: Words, min_words: int = 24, min_periods: int = 3) -> tuple[np.ndarray, ...]:
    """All runs of many texts: text, start, length and period, in that order of sorting."""
    lengths, texts = words.lengths, len(words.starts) - 1
    owner = np.repeat(np.arange(texts), lengths)
    places = np.arange(len(owner)) + owner
    first = words.starts[:-1] + np.arange(texts)
    # A symbol that occurs nowhere else ends each text, so that no run leads into the next.
    symbols = np.empty(len(owner) + texts, np.uint64)
    symbols[places] = mix(words.codes.astype(np.uint64) + np.uint64(1))
    symbols[first + lengths] = mix(np.arange(texts).astype(np.uint64) + np.uint64(len(words.distinct) + 1))
    found = []
    for lag in range(1, SHORT + 1):
        start, end = lag_stretches(symbols, lag, max(min_words, min_periods * lag))
        found.append((start, end, np.full(len(start), lag)))
    low, room = SHORT, lengths[owner]
    hashes = None
    while True:
        long = room >= min_periods * (low + 1)
        places, room = places[long], room[long]
        if not len(places):
            break
        hashes = hashes or StretchHashes(symbols)
        high = low * 3 // 2
        whole = places[places + high <= len(symbols)]
        values = mix(hashes.at(whole, high))
        chosen = minima(values, (min_periods - 1) * (low + 1) - high + 1)
        order = chosen[np.argsort(values[chosen], kind="stable")]
        lags = whole[order[1:]] - whole[order[:-1]]
        seeds = np.flatnonzero((values[order[1:]] == values[order[:-1]]) & (lags > low) & (lags <= high))
        start, end = hashes.extended(whole[order[seeds]], lags[seeds])
        found.append((start, end, lags[seeds]))
        low = high
    start, end, period = (np.concatenate(x) for x in zip(*found))
    enough = end - start >= np.maximum(min_words, min_periods * period)
    start, end, period = start[enough], end[enough], period[enough]
    # A stretch found at several lags has the smallest as its period.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    text = np.searchsorted(first, start, side="right") - 1
    order = np.lexsort((period, start, text))
    return text[order], (start - first[text])[order], (end - start)[order], period[order]


def repeated_words(words: Words, text: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """For each word whether a run holds it after the run's first period."""
    edges = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(edges, words.starts[text] + start + period, 1)
    np.add.at(edges, words.starts[text] + start + length, -1)
    return np.cumsum(edges)[:-1] > 0


def collapse_runs(docs: DataFrame, text_col: str = "text", min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """``docs`` with ``runs``, all runs of the text, and ``collapsed``, the text with each run cut to one period.

    Words are parted by ASCII white space and compared as they are; a run's
    ``start`` counts words from 0.  The words of ``collapsed`` are joined by one
    space.  A null or blank text has no run and an empty ``collapsed``.  Each row
    is treated on its own, so ids may repeat or be null.  Columns that are
    already named ``runs`` or ``collapsed`` are replaced.  Needs at least three periods.
    """
    if min_periods < 3:
        raise ValueError("runs of fewer than three periods are not found")
    kept = [f for f in docs.schema.fields if f.name not in ("runs", "collapsed") or f.name == text_col]
    schema = StructType([*kept, *StructType.fromDDL(f"runs {RUNS}, collapsed string").fields])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            words = split_words(batch.column(text_col), lower=False)
            text, start, length, period = found = find_runs(words, min_words, min_periods)
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], names=["start", "length", "period"])
            counts = np.bincount(text, minlength=batch.num_rows)
            keep = ~repeated_words(words, *found)
            flat = pa.array(words.distinct, pa.string()).take(pa.array(words.codes[keep]))
            ends = np.concatenate([[0], np.cumsum(keep)])[words.starts]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), runs),
                 pc.binary_join(lists, " ")],
                names=schema.names,
            )

    return in_batches(docs.select(*[F.col(f"`{f.name}`") for f in kept]), collapse, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per ``doc_id``: the number of runs, the one with the most periods, and hashes of all runs and of the collapsed text."""
    best = F.aggregate(
        "runs", F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs.select("doc_id", "text")).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
