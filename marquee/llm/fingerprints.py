"""Document fingerprints from closed syncmers.

A k-mer of characters is chosen when the smallest of its inner s-mers lies at
either of its ends.  That depends on the k-mer alone, not on its neighbours, so
an edit changes only the anchors that it touches.  All anchors are kept, each
with its position.  Together they cover the whole text, so the fingerprint grows
with it and shows every edit.

Two fingerprints are compared by position: shared anchors count when they sit
at about the shift that the shared anchors around them have.  The shift may change along
the text, so an inserted passage does not hide what follows it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.storage import in_batches
from marquee.llm.words import mix, slices

K, S, SHIFT = 12, 4, 256
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _runs(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` (a power of two) code points."""
    out, width = mix(codes.astype(np.uint64)), 1
    while width < size:
        out = out[:-width] * np.uint64(0x9E3779B97F4A7C15) + mix(out[width:])
        width *= 2
    return out


def closed_syncmers(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the chosen k-mers; a shorter text is one anchor."""
    if len(codes) < K:
        return np.array([mix(codes.astype(np.uint64) + np.arange(1, len(codes) + 1, dtype=np.uint64) * np.uint64(0x10FFFF)).sum(dtype=np.uint64)], np.uint64), np.zeros(1, np.int64)
    inner = _runs(codes, S)
    window, width = K - S + 1, 1
    least = inner
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = window - width
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    at = np.flatnonzero((inner[: len(least)] == least) | (inner[window - 1 :] == least))
    whole = sum(inner[at + k] * np.uint64(2 * k + 1) for k in range(0, K, S))
    return mix(whole), at


def fingerprint(text: str | None) -> np.ndarray:
    """All anchors in order of position: rows of a 32-bit hash and the position.

    An empty or null text has none.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros((0, 2), np.int64)
    hashes, at = closed_syncmers(codes)
    return np.stack([(hashes >> np.uint64(32)).astype(np.int64), at], axis=1)


def _places(anchors: np.ndarray) -> np.ndarray:
    """Sorted numbers that hold an anchor's hash above its position."""
    return np.sort(anchors[:, 0] << 31 | anchors[:, 1])


def _firsts(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes among ``places``, and where each comes first."""
    hashes = places >> 31
    new = np.append(True, hashes[1:] != hashes[:-1])
    return hashes[new], places[new] & 0x7FFFFFFF


def _in_place(a: np.ndarray, b: np.ndarray, at: np.ndarray, shifts: np.ndarray) -> int:
    """How many of ``a`` have an equal anchor in ``b`` at about the right place.

    From each place in ``at`` on, texts are moved against each other by the number in ``shifts``.
    """
    hashes, places = a >> 31 << 31, a & 0x7FFFFFFF
    wanted = places - shifts[np.maximum(np.searchsorted(at, places, side="right") - 1, 0)]
    low = hashes + np.clip(wanted - SHIFT, 0, 0x7FFFFFFF)
    at = np.searchsorted(b, low)
    near = np.append(b, -1)[at]
    return int(((near >= low) & (near <= hashes + wanted + SHIFT) & (wanted + SHIFT >= 0)).sum())


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share (0 to 1) of the anchors of both texts that they share in place.

    How far the texts are moved against each other is read, all along the text, from anchors
    whose neighbours agree, by the first place of each.  Two empty texts are alike.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if np.array_equal(a, b):
        return 1.0
    a, b = _places(a), _places(b)
    (ours, at), (theirs, there) = _firsts(a), _firsts(b)
    _, i, j = np.intersect1d(ours, theirs, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    order = np.argsort(at[i])
    at, there = at[i][order], there[j][order]
    shifts = at - there
    close = np.abs(np.diff(shifts)) <= SHIFT
    agree = np.append(close, False) | np.append(False, close)
    if agree.any():
        at, there, shifts = at[agree], there[agree], shifts[agree]
    back = np.argsort(there)
    shared = min(_in_place(a, b, at, shifts), _in_place(b, a, there[back], -shifts[back]))
    return shared / (len(a) + len(b) - shared)


def as_text(anchors: np.ndarray) -> str:
    """Anchors as ``hash@position`` in hexadecimal, joined by blanks."""
    if not len(anchors):
        return ""
    digits = max(1, (int(anchors[:, 1].max()).bit_length() + 3) // 4)
    out = np.full((len(anchors), 10 + digits), ord(" "), np.uint8)
    out[:, 8] = ord("@")
    for k in range(8):
        out[:, k] = _HEX[anchors[:, 0] >> 4 * (7 - k) & 15]
    shown = np.ones(out.shape, bool)
    for k in range(digits):
        left = anchors[:, 1] >> 4 * (digits - 1 - k)
        out[:, 9 + k] = _HEX[left & 15]
        shown[:, 9 + k] = (left > 0) | (k == digits - 1)
    return out[shown].tobytes()[:-1].decode("ascii")


def _compare(columns: list[str], others: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(iter([whole]), columns[0]):
                prints = [[fingerprint(x) for x in batch.column(c).to_pylist()] for c in columns]
                arrays = [pa.array([as_text(x) for x in p], pa.string()) for p in prints]
                arrays += [pa.array([likeness(a, b) for a, b in zip(prints[0], p)], pa.float64()) for p in prints[1:]]
                yield pa.RecordBatch.from_arrays([*map(batch.column, others), *arrays], names=[*others, *_names(columns)])

    return run


def _names(columns: list[str]) -> list[str]:
    return [*(f"{c}_fingerprint" for c in columns), *(f"{c}_likeness" for c in columns[1:])]


def compare_fingerprints(docs: DataFrame, text_cols: list[str]) -> DataFrame:
    """Fingerprints of several texts per row, and how like the first text the others are.

    Returns the other columns of ``docs``, ``<column>_fingerprint`` for each
    text column and ``<column>_likeness`` (0 to 1) for each but the first;
    these replace columns of the same names.  Equal texts have
    equal fingerprints and likeness 1.  Null and empty texts have an empty
    fingerprint; they are like each other and unlike all others.
    """
    names = _names(text_cols)
    others = [c for c in docs.columns if c not in (*text_cols, *names)]
    schema = T.StructType([
        *(docs.schema[c] for c in others),
        *(T.StructField(n, T.DoubleType() if n.endswith("_likeness") else T.StringType()) for n in names),
    ])
    texts = docs.select(*others, *(F.col(c).cast("string").alias(c) for c in text_cols))
    return in_batches(texts, _compare(text_cols, others), schema)
