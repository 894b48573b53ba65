"""Language-model scores by online logistic mixing of context predictors.

Texts are predicted bit by bit. Each predictor looks up the bits seen so far of
the current half byte under a hashed context: the last three bytes, the last
five, or the word so far. Their log odds are combined by weights that are gated
by the bit's position, start from a fit on training texts, and are refined with
every bit of the text being scored. The sum of the code lengths is the text's
total; no probability is spent outside the alphabet, so scores are comparable.

The context tables have a fixed size and are what each task holds. What fills
them, and the word counts of the plain unigram baseline, is gathered from all
training texts by distributed sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.tables import keep
from staylens.llm.words import LOWER, NOT_SPACE, find_words, mix, row_sums, slices, text_bytes

ORDERS = (3, 5, 0)  # bytes of context; 0: the word so far
TABLE_BITS = 20  # lines of 16 nodes in each predictor's table
BLOCK = 1 << 16
SEGMENT = 512
STEP = 4  # bytes between two refinements of the weights
RATE = 0.02
_SCALE = 12  # steps of stored log odds in one unit
_PRIOR = 0.02
_U = np.uint64
_M = _U(0x9E3779B97F4A7C15)

_HALF_CODES = mix(np.arange(1, 17, dtype=np.uint64))
#: For each half byte: the tree nodes on its way, and the bits taken there.
_HALVES = np.arange(16)[:, None]
_NODES = (16 | _HALVES) >> np.arange(4, 0, -1)
#: The same for whole bytes, a row for each bit from the highest; and each byte's bits.
NODES = np.concatenate((np.repeat(_NODES, 16, axis=0), np.tile(_NODES, (16, 1))), axis=1).T.copy()
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0).astype(np.float32)


def with_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased (A-Z) texts, each followed by a zero byte as its end."""
    out = np.zeros(len(data) + len(offsets) - 1, np.uint8)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    out[np.arange(len(data)) + rows] = LOWER[data]
    return out, offsets + np.arange(len(offsets))


def _word_so_far(symbols: np.ndarray) -> np.ndarray:
    """A hash of the bytes between the last white space or end and each symbol."""
    n = len(symbols)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(n + 1, _M))
        inverse = np.cumprod(np.full(n + 1, _U(pow(int(_M), -1, 1 << 64))))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(symbols.astype(np.uint64) + _U(7)) * powers[:n])))
        starts = np.maximum.accumulate(np.where(symbols <= 32, np.arange(1, n + 1), 0))
        starts = np.concatenate(([0], starts[:-1]))
        return (sums[:n] - sums[starts]) * inverse[starts] + _U(12345)


def context_lines(symbols: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Table lines of the high and the low half of each symbol in its context.

    A context ends where its text starts, so no text depends on its neighbours."""
    if order:
        padded = np.concatenate((np.zeros(8, np.uint8), symbols))
        context = np.ndarray(len(symbols), ">u8", padded, strides=(1,)).astype(np.uint64)  # the 8 bytes before each
        context &= _U((1 << 8 * order) - 1)
        for seen in range(order):
            at = offsets[:-1] + seen
            context[at[at < offsets[1:]]] &= _U((1 << 8 * seen) - 1)
        context += _U(1)
    else:
        context = _word_so_far(symbols)
    shift = _U(64 - TABLE_BITS)
    with np.errstate(over="ignore"):
        context *= _M
        context ^= context >> _U(29)
        high = (context * _M) >> shift
        context += _HALF_CODES[symbols >> 4]
        context *= _M
        context >>= shift
    return high.astype(np.int32), context.astype(np.int32)


def log_odds(counts: np.ndarray) -> np.ndarray:
    """Quantised log odds of a set bit at each node, from counts of half bytes."""
    level = counts.reshape(-1, 16).astype(np.float32)
    out = np.zeros(level.shape, np.int8)
    for depth in range(3, -1, -1):
        pairs = level.reshape(len(level), 1 << depth, 2)
        odds = np.log((pairs[:, :, 1] + _PRIOR) / (pairs[:, :, 0] + _PRIOR))
        out[:, 1 << depth:2 << depth] = np.clip(np.round(odds * _SCALE), -127, 127)
        level = pairs.sum(axis=2)
    return out.ravel()


def code_lengths(symbols: np.ndarray, offsets: np.ndarray, tables: list[np.ndarray],
                 weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bits that each text costs, and the mean of the refined weights.

    Texts are cut into segments that are coded side by side. A segment sees the
    true bytes before it as context; its weights start from ``weights``."""
    pieces = -(-np.diff(offsets) // SEGMENT)
    rows = np.repeat(np.arange(len(pieces)), pieces)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = offsets[rows] + nth * SEGMENT
    lengths = np.minimum(offsets[rows + 1] - starts, SEGMENT)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, rows = starts[order], lengths[order], rows[order]
    lines = [context_lines(symbols, offsets, k) for k in ORDERS]
    tables = [t.reshape(-1, 16) for t in tables]
    own = np.repeat(weights.astype(np.float32)[:, :, None], len(starts), axis=2) / _SCALE
    total = np.zeros(len(starts))
    rate = np.float32(RATE / _SCALE ** 2)
    for j in range(0, int(lengths[0]) if len(lengths) else 0, STEP):
        n = np.searchsorted(-lengths, -j, "left")
        steps = np.arange(j, j + STEP)[:, None]
        inside = steps < lengths[:n]
        at = np.minimum(starts[:n] + steps, len(symbols) - 1).ravel()
        byte = symbols[at]
        nodes = NODES.take(byte, axis=1) + np.arange(0, 16 * len(at), 16)
        odds = np.empty((len(ORDERS), 8, STEP, n), np.float32)
        for out, table, halves in zip(odds, tables, lines, strict=True):
            for k, half in enumerate(halves):
                found = table.take(half[at], axis=0).ravel()
                out[4 * k:4 * k + 4] = found.take(nodes[4 * k:4 * k + 4]).reshape(4, STEP, n)
        mixed = (own[:, :, None, :n] * odds).sum(axis=0)
        np.clip(mixed, -9, 9, out=mixed)
        error = BITS.take(byte, axis=1).reshape(8, STEP, n) - 1 / (1 + np.exp(-mixed))
        total[:n] -= (np.log2((1 - np.abs(error)).prod(axis=0)) * inside).sum(axis=0)
        error *= inside * rate
        odds *= error
        own[:, :, :n] += odds.sum(axis=2)
    return np.bincount(rows, total, len(offsets) - 1), own.mean(axis=2) * _SCALE if len(starts) else weights


def learn_tables(train: DataFrame, text: str = "text") -> list[np.ndarray]:
    """Fill the context tables from all training texts.

    Every task sums half-byte counts over its rows and sends only the filled
    slots, block by block. The blocks are then summed one after the other,
    so that a task holds one block however many tasks there were."""
    def count(batches):
        counts = [np.zeros(16 << TABLE_BITS, np.uint32) for _ in ORDERS]
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                symbols, offsets = with_ends(*text_bytes(part.column(0)))
                for own, order in zip(counts, ORDERS, strict=True):
                    for line, value in zip(context_lines(symbols, offsets, order), (symbols >> 4, symbols & 15), strict=True):
                        slots = np.sort(line << 4 | value)
                        last = np.flatnonzero(np.append(slots[1:] != slots[:-1], True))
                        own[slots[last]] += np.diff(last, prepend=-1).astype(np.uint32)
        for k, own in enumerate(counts):
            rows = [(b, np.flatnonzero(own[b * BLOCK:(b + 1) * BLOCK])) for b in range(len(own) // BLOCK)]
            rows = [(b, at) for b, at in rows if len(at)]
            yield pa.RecordBatch.from_arrays([
                pa.array([k * len(own) // BLOCK + b for b, _ in rows], pa.int32()),
                pa.array([at.astype(np.uint16).tobytes() for _, at in rows], pa.binary()),
                pa.array([own[b * BLOCK + at].tobytes() for b, at in rows], pa.binary())], ["block", "slots", "counts"])

    def summed(block, own):
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array(
            [log_odds(own).tobytes()], pa.binary())], ["block", "odds"])

    def add(batches):
        block, own = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                found, slots, counts = (column[row].as_py() for column in batch.columns)
                if found != block:
                    if own is not None:
                        yield summed(block, own)
                    block, own = found, np.zeros(BLOCK, np.int64)
                own[np.frombuffer(slots, np.uint16)] += np.frombuffer(counts, np.uint32)
        if own is not None:
            yield summed(block, own)

    parts = (train.select(F.col(text).cast("string").alias("text"))
             .mapInArrow(count, "block int, slots binary, counts binary").repartition("block").sortWithinPartitions("block")
             .mapInArrow(add, "block int, odds binary"))
    odds = np.zeros(len(ORDERS) * (16 << TABLE_BITS), np.int8)
    for row in parts.toLocalIterator():  # as many bytes as the tables have, whatever the corpus
        odds[row.block * BLOCK:(row.block + 1) * BLOCK] = np.frombuffer(row.odds, np.int8)
    return np.split(odds, len(ORDERS))


def learn_weights(train: DataFrame, shared, text: str = "text") -> np.ndarray:
    """First weights of the mixer, fitted on all training texts."""
    first = np.full((len(ORDERS), 8), 1.4 / len(ORDERS))

    def fit(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                symbols, offsets = with_ends(*text_bytes(part.column(0)))
                weights = code_lengths(symbols, offsets, shared.value, first)[1]
                yield pa.RecordBatch.from_arrays([pa.array([len(symbols)], pa.int64()), pa.array(
                    [weights.ravel().astype(float).tolist()], pa.list_(pa.float64()))], ["n", "weights"])

    fits = train.select(F.col(text).cast("string").alias("text")).mapInArrow(fit, "n long, weights array<double>")
    means = fits.select("n", F.posexplode("weights").alias("at", "weight")).groupBy("at").agg(
        (F.sum(F.col("n") * F.col("weight")) / F.sum("n")).alias("weight")).orderBy("at").collect()  # a row for each weight
    return np.array([r.weight for r in means]).reshape(first.shape) if means else first


def token_counts(train: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each lower-cased word, by its hash; the text's end is word 0."""
    def count(batches):
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                words, n = np.unique(find_words(*text_bytes(part.column(0)), NOT_SPACE).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(words, _U(0)).view(np.int64)), pa.array(
                    np.append(n, part.num_rows).astype(np.int64))], ["word", "n"])

    return (train.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text",
                frequent: int = 1 << 18) -> DataFrame:
    """Score every text with a model of the texts that are not held out.

    Returns a row per document: the key, ``held_out``, ``n_tokens`` (words and
    one end), ``n_known`` of them seen in training, ``train_tokens``,
    ``base_score`` and ``score`` (log10 probability of the text under the
    add-one unigram baseline and under the model) and ``bits_per_byte``. A null
    text counts as empty, which has an end only. Repeated rows are scored each.

    The ``frequent`` most frequent words are looked up in each task; the counts
    of all others are joined."""
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train = rows.where(~F.col("held_out"))
    shared = spark.sparkContext.broadcast(learn_tables(train))
    weights = learn_weights(train, shared)
    counts = keep(token_counts(train), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    spread = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    least, taken = 1, 0
    for row in spread.toLocalIterator():  # a row per distinct count: few, and read only as far as needed
        taken += row.words
        if taken > frequent:
            least = row.n + 1
            break
    known = counts.where(F.col("n") >= least).toPandas().sort_values("word")
    lookup = spark.sparkContext.broadcast((known["word"].to_numpy(), known["n"].to_numpy()))

    def score(batches):
        words, seen = lookup.value
        words, logs = np.append(words, np.iinfo(np.int64).max), np.append(np.log10(seen + 1.0), 0.0)
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column(1))
                found = find_words(data, offsets, NOT_SPACE)
                own, at = np.unique(found.hashes.view(np.int64), return_inverse=True)
                place = np.searchsorted(words[:-1], own)
                hit = words[place] == own
                each, rare = np.where(hit, logs[place], 0.0)[at], np.flatnonzero(~hit[at])
                bits = code_lengths(*with_ends(data, offsets), shared.value, weights)[0]
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, found.first), pa.int32()), pa.array(
                    found.hashes.view(np.int64)[rare]))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(2), pa.array(np.diff(found.first) + 1, pa.int64()),
                    pa.array(row_sums(hit[at], found.first), pa.int64()), pa.array(row_sums(each, found.first)),
                    pa.array(bits), pa.array(np.diff(offsets) + 1, pa.int64()), lists],
                    ["key", "held_out", "n_tokens", "n_known", "logs", "bits", "n_bytes", "rare"])

    schema = (f"key {rows.schema['key'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
              "logs double, bits double, n_bytes long, rare array<long>")
    scored = rows.mapInArrow(score, schema)
    if least > 1:
        scored = keep(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
        others = (scored.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") < least), "word")
                  .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs")))
        scored = (scored.drop("rare").join(others, "row", "left")
                  .withColumn("n_known", F.col("n_known") + F.coalesce("more", F.lit(0)))
                  .withColumn("logs", F.col("logs") + F.coalesce("more_logs", F.lit(0.0))))
    end = float(np.log10(counts.where("word = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + 1.0))
    return scored.select(
        F.col("key").alias(key), "held_out", "n_tokens", (F.col("n_known") + int(total > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + end - F.col("n_tokens") * float(np.log10(total + distinct + 1.0))).alias("base_score"),
        (-F.col("bits") * float(np.log10(2.0))).alias("score"), (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"))
