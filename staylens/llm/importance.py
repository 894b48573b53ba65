"""Importance resampling: draw the documents that look most like a target corpus.

Every run of one to three words falls into a bucket by the crc32 of its spelling. A
bucket's gain says how much more common it is in the target than in the documents, and
a document's weight is the sum of its runs' gains. Gumbel noise turns the highest
scores into a weighted draw without replacement.

The runs are never spelled out. The distinct words of a stretch of text form an
Aho-Corasick dictionary, bounded by spaces, in which each word carries its crc32 and
its length. One scan yields these payloads in text order, and the crc32 of a run is put
together from those of its neighbouring words. Only bucket counts leave a task.
"""

from __future__ import annotations

import math
import zlib
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.tables import keep
from staylens.llm.words import ALPHANUMERIC, LOWER, row_sums, slices, text_bytes
from staylens.operators.ranking import global_ordinal

BUCKETS = 10_000
LONGEST_RUN = 3
#: Longer words stay out of the dictionary and are hashed where they stand.
LONGEST_WORD = 64
SLICE_BYTES = 8 << 20
_SPACED = np.where(ALPHANUMERIC, LOWER, 32).astype(np.uint8)


def _after_zeros() -> np.ndarray:
    """What a crc32 becomes when 2^k zero bytes follow, by k, byte of the crc32 and that byte's value."""
    crcs = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crcs = np.where(crcs & 1, (crcs >> 1) ^ np.uint32(0xEDB88320), crcs >> 1)
    places = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    tables = [(places >> 8) ^ crcs[places & 255]]
    for _ in range(31):
        tables.append(_moved(tables[-1], tables[-1]))
    return np.array(tables)


def _moved(crcs: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


_ZEROS = _after_zeros()


def joined_crcs(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """crc32 of two byte strings in a row, from the crc32 of each and the second's length."""
    out = first.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        longer = np.flatnonzero(lengths >> k & 1)
        out[longer] = _moved(out[longer], _ZEROS[k])
    return out ^ second


def word_payloads(spaced: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word of a text: crc32 of the word, crc32 of it after a space, and the latter's length.

    ``spaced`` holds words with single-byte spaces around each of them."""
    found = np.zeros((len(starts), 3), np.int64)

    def payload(word: bytes) -> tuple[int, int, int]:
        return zlib.crc32(word), zlib.crc32(b" " + word), len(word) + 1

    known = [w for w in set(spaced.split()) if len(w) <= LONGEST_WORD]
    if known:
        payloads = np.array([payload(w) for w in known], np.int64)
        dictionary = ahocorasick.Automaton()
        for i, word in enumerate(known):
            dictionary.add_word(f" {word.decode('latin-1')} ", i)
        dictionary.make_automaton()
        matches = np.fromiter(map(itemgetter(1), dictionary.iter(spaced.decode("latin-1"))), np.int64)
        found[ends - starts <= LONGEST_WORD] = payloads[matches]
    for i in np.flatnonzero(ends - starts > LONGEST_WORD).tolist():
        found[i] = payload(spaced[starts[i]:ends[i]])
    return found


def run_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of words, the row of each, and the number of words per row."""
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    texts = pc.binary_join_element_wise(nothing, texts.fill_null("").cast(pa.large_string()), nothing, space)
    data, offsets = text_bytes(texts)
    data = _SPACED[data]
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    rows = np.searchsorted(offsets, starts, "right") - 1
    words = word_payloads(data.tobytes(), starts, ends)
    crcs, own = words[:, 0].astype(np.uint32), words[:, 1].astype(np.uint32)
    buckets, owners = [crcs % BUCKETS], [rows]
    for width in range(2, LONGEST_RUN + 1):
        crcs = joined_crcs(crcs[:-1], own[width - 1:], words[width - 1:, 2])
        whole = rows[width - 1:] == rows[:max(len(rows) - width + 1, 0)]
        buckets.append(crcs[whole] % BUCKETS)
        owners.append(rows[width - 1:][whole])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners), np.bincount(rows, minlength=len(texts))


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                total += np.bincount(run_buckets(part.column(0))[0], minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    found = texts.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between both corpora's smoothed shares, rounded down."""
    most, aim = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * most / ((s + 1) * aim)))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Rank the ``percent`` of the documents that are drawn as most like the target.

    Returns a row for every row of ``docs``: the key, ``n_features`` (runs of one to
    three words, repeats counted), ``weight``, ``score`` and ``rank``. Only documents
    with ``least_words`` words take part in the draw; all others, and those not drawn,
    have no rank. Ties go to the smaller key.

    A null or empty text has no runs and weight 0. Repeated rows are ranked one after
    the other. An empty target has no counts, so that rare runs weigh most; without
    documents there is no result row. Further columns play no part."""
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def weigh(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                buckets, rows, sizes = run_buckets(part.column(1))
                order = np.argsort(rows, kind="stable")
                first = np.searchsorted(rows[order], np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), pa.array(np.diff(first)), pa.array(row_sums(gains[buckets[order]], first))],
                    ["key", "n_words", "n_features", "weight"])

    kind = texts.schema["key"].dataType.simpleString()
    weighed = texts.mapInArrow(weigh, f"key {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = keep(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scores")
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    ranked = global_ordinal(scored.withColumn("_late", ~eligible), ["_late", F.desc("score"), F.asc_nulls_last("key")])
    return ranked.select(F.col("key").alias(key), "n_features", "weight", F.col("score").cast("long").alias("score"),
                         F.when(F.col("ordinal") <= drawn, F.col("ordinal")).alias("rank"))
