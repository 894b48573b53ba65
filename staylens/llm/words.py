"""Vectorised words and hashes of whole Arrow text columns.

The operators that work on Arrow batches share these helpers: a text column is
seen as one byte array, words are runs of word bytes inside one text, and each
word gets a 64-bit hash, all without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit changes every output bit."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
        return x ^ (x >> _U(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end at white space (space and U+0009 to U+000D).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of words of digits, a-z and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null is empty."""
    column = pa.concat_arrays([column.fill_null("").cast(pa.large_string())])
    data = column.buffers()[2]
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``most`` bytes of text; a longer text is a run of its own."""
    lengths = pc.binary_length(batch.column(column)).fill_null(0)
    start, total = 0, 0
    for i, n in enumerate(lengths.to_pylist()):
        if i > start and total + n > most:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < batch.num_rows:
        yield batch.slice(start)


_POWERS = [np.zeros((2, 0), np.uint64)]


def _powers(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse, kept for the next slice."""
    if _POWERS[0].shape[1] < n:
        with np.errstate(over="ignore"):
            _POWERS[0] = np.cumprod(np.repeat([[_BASE], [_INVERSE]], n, axis=1), axis=1)
    return _POWERS[0][:, :n]


@dataclass
class Words:
    """Words of several texts: byte ranges, the row of each, and their hashes."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # of each row, the index of its first word; one more at the end

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``width`` words inside one text."""
        n = len(self.rows) - width + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        with np.errstate(over="ignore"):
            total = np.full(n, _U(width))
            for j in range(width):
                total = total * _BASE + self.hashes[j:j + n]
        at = np.flatnonzero(self.rows[:n] == self.rows[width - 1:])
        return at, mix(total[at])


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes in each range, the same wherever they stand."""
    with np.errstate(over="ignore"):
        powers, inverse = _powers(len(data) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * powers[:len(data)])))
        return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Words of lower-cased (A-Z) texts given as bytes and row offsets."""
    inside = word_bytes[data]
    size = len(data)
    begins = np.zeros(size + 1, bool)
    begins[offsets] = True
    starts = np.flatnonzero(inside & (begins[:size] | ~np.concatenate(([False], inside[:-1]))[:size]))
    ends = np.flatnonzero(inside & (begins[1:] | ~np.concatenate((inside[1:], [False]))[:size])) + 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    hashes = range_hashes(LOWER[data], starts, ends)
    first = np.searchsorted(rows, np.arange(len(offsets)))
    return Words(starts, ends, rows, hashes, first)


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each row's range, ``first`` being the ranges' bounds."""
    sums = np.concatenate((np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)))
    return sums[first[1:]] - sums[first[:-1]]
