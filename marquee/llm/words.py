"""Words and word shingles of many texts at once, as numpy arrays.

The operators that run Python inside Spark tasks share these helpers.  A batch
of texts becomes one array of word codes plus the list of different words, so
that per-word work is done once per different word and the rest is vectorised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text (one text at
    least), which bounds a task's memory whatever the length of the texts."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def hashed(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each word, the same in every process."""
    return pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)


@dataclass
class Words:
    """``codes[starts[i]:starts[i + 1]]`` are text i's words, as places in ``distinct``."""

    codes: np.ndarray
    distinct: np.ndarray
    starts: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word, the same in every process."""
        return hashed(self.distinct)[self.codes]


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Splits at ASCII white space; A-Z become lower case. A null text has no words."""
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    lengths[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
    flat = lists.flatten()
    if lengths.sum() != len(flat):
        flat = flat.filter(pc.not_equal(flat, ""))
    coded = pc.dictionary_encode(flat)
    return Words(
        coded.indices.to_numpy(zero_copy_only=False).astype(np.int64),
        coded.dictionary.to_numpy(zero_copy_only=False),
        np.concatenate([[0], np.cumsum(lengths)]),
    )


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the text each belongs to.

    A text with fewer words gives one shingle of all its words; a text without
    words gives none.
    """
    hashes, lengths = words.hashes(), words.lengths
    owner = np.repeat(np.arange(len(lengths)), lengths)
    left = np.repeat(words.starts[1:], lengths) - np.arange(len(hashes))
    total = hashes * _STEP
    for k in range(1, size):
        ahead = np.zeros_like(hashes)
        ahead[:-k] = hashes[k:]
        total = np.where(left > k, (total ^ ahead) * _STEP + np.uint64(k), total)
    first = np.zeros(len(hashes), bool)
    first[words.starts[:-1][lengths > 0]] = True
    whole = (left >= size) | (first & (left < size))
    return mix(total[whole]), owner[whole]


def distinct_pairs(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different (owner, value) pairs in that order, and how often each occurs."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    at = np.flatnonzero(new)
    return owner[at], values[at], np.diff(np.append(at, len(values)))


def as_lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column whose row i holds the next ``counts[i]`` values."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
