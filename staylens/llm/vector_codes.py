"""Compressed vectors: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on integers, so every run and every cluster finds the same codes.
Parts and entries are padded with zeros to a power of two and go through an integer
Walsh-Hadamard transform. It multiplies all squared distances by the padded length, and
it gathers most of a difference in the first coefficients. The squared differences are
summed in order of sequency, and an entry drops out as soon as its sum exceeds the
distance of an entry already known.

The codebooks are a few thousand numbers at any size of the table. Each round sends
every task's sums for them through one small shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.tables import join_totals, keep
from staylens.llm.vectors import longest, matrix, whole

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
_ROWS = 4096


def sequency_transform(values: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the last axis, the slowest changing functions first."""
    out, n = values, values.shape[-1]
    order = np.zeros(1, np.int64)
    while len(order) < n:
        pairs = out.reshape(*values.shape[:-1], -1, 2, len(order))
        out = np.concatenate((pairs[..., :1, :] + pairs[..., 1:, :], pairs[..., :1, :] - pairs[..., 1:, :]), axis=-2)
        # A function's number of sign changes, from that of its half and whether the halves meet with one.
        changes = 2 * order
        order = np.concatenate((changes + (order & 1), changes + 1 - (order & 1)))
    return out.reshape(values.shape)[..., np.argsort(order)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and its squared distance."""
    width = 1 << max(parts.shape[1] - 1, 0).bit_length()
    x, c = (sequency_transform(np.pad(a, ((0, 0), (0, width - a.shape[1])))) for a in (parts, entries))
    sums = (x[:, :1] - c[:, 0]) ** 2
    bound = ((x - c[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    rows, left = np.nonzero(sums <= bound[:, None])
    sums = sums[rows, left]
    for j in range(1, width):
        sums = sums + (x[rows, j] - c[left, j]) ** 2
        near = sums <= bound[rows]
        rows, left, sums = rows[near], left[near], sums[near]
    best = np.minimum.reduceat(sums, np.searchsorted(rows, np.arange(len(x)))) if len(x) else sums
    found = np.flatnonzero(sums == best[rows])
    found = found[np.append(True, rows[found][1:] != rows[found][:-1])[:len(found)]]
    return left[found], best // width


@dataclass
class Codebooks:
    """Integer entries by part, entry and position."""

    entries: np.ndarray

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes and squared distances, by vector and part."""
        found = [nearest(vectors[:, k], own) for k, own in enumerate(self.entries)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The vectors that codes stand for."""
        return np.concatenate([own[codes[:, k]] for k, own in enumerate(self.entries)], axis=1) / SCALE


def as_parts(column: pa.ListArray, width: int) -> np.ndarray:
    """Scaled integer vectors, cut into parts of ``width``."""
    scaled = np.floor(matrix(column, PARTS * width) * SCALE)
    if np.abs(scaled).max(initial=0) >= math.isqrt((1 << 60) // (width * width)):
        raise ValueError("vector components are too large for exact sums in 64 bits")
    return scaled.astype(np.int64).reshape(-1, PARTS, width)


def fit_codebooks(vectors: DataFrame, width: int) -> Codebooks:
    """Codebooks of (key, vector) rows: the first keys' parts, moved to their members' means."""
    first = vectors.orderBy(F.asc_nulls_last("key"), "vector").limit(ENTRIES).toArrow().column("vector").combine_chunks()
    books = Codebooks(as_parts(first, width).transpose(1, 0, 2))

    def add_up(batches):
        n, size = np.zeros(PARTS * ENTRIES, np.int64), PARTS * ENTRIES
        sums = np.zeros((size, width), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                parts = as_parts(batch.column(0).slice(start, _ROWS), width)
                places = (books.assign(parts)[0] + np.arange(PARTS) * ENTRIES).ravel()
                n += np.bincount(places, minlength=size)
                np.add.at(sums, places, parts.reshape(-1, width))
        used = np.flatnonzero(n)
        at = np.repeat(used, width), np.tile(np.arange(width), len(used))
        yield pa.RecordBatch.from_arrays([*map(pa.array, (*at, np.repeat(n[used], width), sums[at]))], ["entry", "position", "n", "total"])

    for _ in range(ROUNDS):
        sums = (vectors.select("vector").mapInArrow(add_up, "entry long, position long, n long, total long")
                .groupBy("entry", "position").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
        entries = books.entries.copy()
        for row in sums:
            entries[row.entry // ENTRIES, row.entry % ENTRIES, row.position] = row.total // row.n
        books = Codebooks(entries)
    return books


def compress(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks to decode them.

    The rows are the key; ``codes``, an entry number for each part; ``error``, the
    squared distance between the scaled vector and its entries; ``label_error``, the
    sum of errors over all rows with an equal label, nulls together.

    Vectors that are null or hold null or non-finite components are left out. Shorter
    vectors count as ending in zeros. Repeated rows each get a row. With fewer vectors
    than entries the codebooks are smaller, and an empty table has no codes. Further
    columns play no part. Components beyond about a million raise an error, as their
    squares would not fit."""
    good = df.where(whole(F.col(vector))).select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    width = max(-(-longest(good, "vector") // PARTS), 1)
    books = fit_codebooks(good.select("key", "vector"), width)

    def encode(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                codes, errors = books.assign(as_parts(part.column(1), width))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * PARTS, pa.int32()), pa.array(codes.ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), lists, pa.array(errors.sum(axis=1))],
                                                 ["key", "label", "codes", "error"])

    kinds = {c: good.schema[c].dataType.simpleString() for c in ("key", "label")}
    coded = keep(good.mapInArrow(encode, f"key {kinds['key']}, label {kinds['label']}, codes array<int>, error long")
                 .withColumn("same", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))), "codes")
    totals = keep(coded.groupBy("same").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "label-errors")
    return join_totals(coded, totals, "same").select(F.col("key").alias(key), "codes", "error", "label_error"), books
