"""Benchmark decontamination: find and remove benchmark passages in documents.

The benchmark's windows of ten words form a hash set that every task holds. The
benchmark is taken in blocks of bounded size, so the set never outgrows a task,
however large the benchmark is. Documents stream past the set once per block and
are never shuffled. Each hash that matches is verified on the words themselves.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.tables import keep
from staylens.llm.words import ALPHANUMERIC, LOWER, Words, find_words, slices, text_bytes

WINDOW = 10
BLOCK_BYTES = 32 << 20


def _spelled(data: np.ndarray, words: Words, at: int, width: int) -> bytes:
    return b" ".join(data[words.starts[i]:words.ends[i]].tobytes() for i in range(at, at + width))


class PassageSet:
    """Windows of benchmark items: a hash set, their spelling and their items."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.ids = [i for i, _ in items]
        found: dict[int, dict[int, dict[bytes, set[int]]]] = defaultdict(dict)
        data, offsets = text_bytes(pa.array([t for _, t in items], pa.string()))
        data = LOWER[data]
        words = find_words(data, offsets, ALPHANUMERIC)
        sizes = np.diff(words.first)
        for width in {min(int(n), window) for n in sizes if n}:
            for at, code in zip(*(x.tolist() for x in words.windows(width)), strict=True):
                row = int(words.rows[at])
                if min(int(sizes[row]), window) == width:
                    spelled = found[width].setdefault(code, {})
                    spelled.setdefault(_spelled(data, words, at, width), set()).add(row)
        self.found = dict(found)
        self.codes = {w: np.sort(np.fromiter(x, np.uint64, len(x))) for w, x in found.items()}
        self.seen = {w: np.zeros(1 << 20, bool) for w in found}
        for w, codes in self.codes.items():
            self.seen[w][codes >> np.uint64(44)] = True

    def hits(self, data: np.ndarray, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Whether each word lies in an occurring window, and the items of each row."""
        covered = np.zeros(len(words.rows) + 1, np.int64)
        items: dict[int, set[str]] = defaultdict(set)
        for width, codes in self.codes.items():
            at, hashes = words.windows(width)
            likely = np.flatnonzero(self.seen[width][hashes >> np.uint64(44)])
            near = np.minimum(np.searchsorted(codes, hashes[likely]), len(codes) - 1)
            for i in likely[codes[near] == hashes[likely]].tolist():
                first = int(at[i])
                rows = self.found[width][int(hashes[i])].get(_spelled(data, words, first, width))
                if rows:
                    covered[first] += 1
                    covered[first + width] -= 1
                    items[int(words.rows[first])].update(self.ids[r] for r in rows)
        return np.cumsum(covered[:-1]) > 0, items


def _char_ranges(data: np.ndarray, words: Words, hit: np.ndarray, row: int, offset: int) -> list[int]:
    """Start and end, in code points of the text, of each run of hit words, flattened."""
    own = np.concatenate(([0], hit[words.first[row]:words.first[row + 1]].astype(np.int8), [0]))
    edges = np.flatnonzero(np.diff(own)) + words.first[row]
    points = np.cumsum((data[offset:int(words.ends[words.first[row + 1] - 1])] & 0xC0) != 0x80)
    before = lambda byte: int(points[byte - offset - 1]) if byte > offset else 0
    return [x for a, b in zip(edges[::2], edges[1::2], strict=True)
            for x in (before(int(words.starts[a])), before(int(words.ends[b - 1])))]


def _merged(ranges: list[int]) -> list[int]:
    out: list[int] = []
    for a, b in sorted(zip(ranges[::2], ranges[1::2], strict=True)):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def mark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    Words are lower-cased runs of digits, letters and characters beyond ASCII. A
    passage is ``window`` consecutive words of an item, or all words of a shorter
    one. New columns: ``n_words``; ``n_hit``, the words inside any occurring
    passage; ``hit_ranges``, their stretches of text as code points (start, end,
    start, end ...); ``hit_items``, the sorted ids of the items.

    A null or empty text has no words and no hits, items without words match
    nothing, repeated rows are marked alike, and an empty benchmark marks
    nothing. Existing columns with the new names are replaced."""
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                             F.coalesce(F.col(item_text).cast("string"), F.lit("")).alias("words")).distinct()
    size = items.agg(F.sum(F.octet_length("words") + F.octet_length("item"))).first()[0] or 0
    blocks = size // block_bytes + 1
    marked = (docs.drop("n_words", "n_hit", "hit_ranges", "hit_items")
              .withColumns({"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"),
                            "hit_ranges": F.array().cast("array<int>"), "hit_items": F.array().cast("array<string>")}))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block) if blocks > 1 else items
        passages = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in own.sort("item", "words").collect()])
        marked = _mark_block(marked, passages, text, window)
        if block < blocks - 1:
            marked = keep(marked, "passages")
    return marked


def _mark_block(docs: DataFrame, items, text: str, window: int) -> DataFrame:
    names = docs.columns

    def mark(batches):
        passages = PassageSet(items.value, window)
        for batch in batches:
            for part in slices(batch, text):
                data, offsets = text_bytes(part.column(names.index(text)))
                data = LOWER[data]
                words = find_words(data, offsets, ALPHANUMERIC)
                hit, found = passages.hits(data, words)
                columns = dict(zip(names, part.columns, strict=True))
                ranges, ids = columns["hit_ranges"].to_pylist(), columns["hit_items"].to_pylist()
                counts = columns["n_hit"].to_pylist()
                for row, more in found.items():
                    new = _char_ranges(data, words, hit, row, int(offsets[row]))
                    if ranges[row]:
                        ranges[row] = _merged(ranges[row] + new)
                        counts[row] = _words_within(part.column(names.index(text))[row].as_py(), ranges[row])
                    else:
                        ranges[row] = new
                        counts[row] = int(hit[words.first[row]:words.first[row + 1]].sum())
                    ids[row] = sorted({*ids[row], *more})
                columns |= {"n_words": pa.array(np.diff(words.first), pa.int64()), "n_hit": pa.array(counts, pa.int64()),
                            "hit_ranges": pa.array(ranges, pa.list_(pa.int32())),
                            "hit_items": pa.array(ids, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays([columns[n] for n in names], names)

    return docs.mapInArrow(mark, docs.schema)


def _words_within(text: str, ranges: list[int]) -> int:
    parts = pa.array([text[a:b] for a, b in zip(ranges[::2], ranges[1::2], strict=True)], pa.string())
    return len(find_words(*text_bytes(parts), ALPHANUMERIC).rows)


def drop_contaminated(marked: DataFrame) -> DataFrame:
    """Only the documents without a benchmark passage."""
    return marked.where(F.col("n_hit") == 0)


def cut_passages(marked: DataFrame, text: str = "text") -> DataFrame:
    """Remove the marked stretches from the texts and keep every document."""
    bounds = F.concat(F.array(F.lit(0)), F.col("hit_ranges"), F.array(F.length(text)))
    kept = F.transform(F.sequence(F.lit(0), F.shiftright(F.size("hit_ranges"), 1)), lambda i: F.substring(
        F.col(text), F.get(bounds, (2 * i).cast("int")) + 1,
        F.get(bounds, (2 * i + 1).cast("int")) - F.get(bounds, (2 * i).cast("int"))))
    return marked.withColumn(text, F.when(F.size("hit_ranges") > 0, F.concat_ws("", kept)).otherwise(F.col(text)))
