"""Documents as token ids, packed into the rows of training matrices.

Best-fit decreasing: the longest pieces go first, each into the fullest row that
still has room for it. A segment tree over the free room finds that row in a few
steps. Texts longer than a row are split without losing a token.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROW = 2048
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The path of a vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class FreeRoom:
    """Open rows by free room, with a segment tree over all possible amounts."""

    def __init__(self, room: int):
        self.leaves = 1 << room.bit_length()
        self.tree = [0] * (2 * self.leaves)  # open rows below each node
        self.rows: list[list[int]] = [[] for _ in range(room + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least ``least``."""
        node = least + self.leaves
        while not self.tree[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.tree[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.rows[room].pop()


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Rows of piece numbers, no row longer than ``room``."""
    free, rows = FreeRoom(room), []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = free.take(lengths[piece])
        left, row = found or (room, len(rows))
        if found is None:
            rows.append([])
        rows[row].append(piece)
        if left > lengths[piece]:
            free.put(left - lengths[piece], row)
    return rows


def pack(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text", room: int = ROW,
         end_id: int = 50256, pad_id: int = 50256, window: int = 4_000_000) -> DataFrame:
    """Pack the tokens of all texts, each with an end token, into rows of ``room`` ids.

    Returns a row per packed line: ``token_ids``, filled up with ``pad_id``;
    ``lengths``, the cumulative segment lengths from 0 on; ``positions``, which
    restart at 0 in each segment and in the filling; ``keys`` and ``offsets``,
    the document of each segment and its place among that document's tokens. All
    tokens appear once. A null text counts as empty, so it has its end token
    only; repeated rows are packed each. Tasks pack about ``window`` tokens at a
    time, which bounds their memory."""
    with open(ranks, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[key].dataType.simpleString()

    def lines(keys: list, tokens: list[np.ndarray], key_type: pa.DataType) -> pa.RecordBatch:
        pieces = [(i, at) for i, t in enumerate(tokens) for at in range(0, len(t), room)]
        rows = best_fit([min(room, len(tokens[i]) - at) for i, at in pieces], room)
        ids = np.full((len(rows), room), pad_id, np.int32)
        positions = np.zeros((len(rows), room), np.int32)
        lengths, owners, offsets, segments = [], [], [], []
        for r, row in enumerate(rows):
            used = 0
            lengths.append(0)
            for i, at in (pieces[p] for p in row):
                part = tokens[i][at:at + room]
                ids[r, used:used + len(part)] = part
                positions[r, used:used + len(part)] = np.arange(len(part))
                used += len(part)
                lengths.append(used)
                owners.append(keys[i])
                offsets.append(at)
            positions[r, used:] = np.arange(room - used)
            segments.append(len(row))
        bounds = np.concatenate(([0], np.cumsum(segments))).astype(np.int32)
        each = np.arange(len(rows) + 1, dtype=np.int32)
        lists = [(each * room, ids.ravel(), pa.int32()), (bounds + each, lengths, pa.int32()),
                 (each * room, positions.ravel(), pa.int32()), (bounds, owners, key_type), (bounds, offsets, pa.int32())]
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(b), pa.array(v, t)) for b, v, t in lists],
                                          ["token_ids", "lengths", "positions", "keys", "offsets"])

    def encode(batches):
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.value.splitlines())}
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        keys, tokens, size, key_type = [], [], 0, None
        for batch in batches:
            key_type = batch.schema.field(0).type
            for name, own in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*coder.encode_ordinary(own.as_py() or ""), end_id], np.int32)
                keys.append(name)
                tokens.append(ids)
                size += len(ids)
                if size >= window:
                    yield lines(keys, tokens, key_type)
                    keys, tokens, size = [], [], 0
        if keys:
            yield lines(keys, tokens, key_type)

    return docs.select(docs[key], docs[text].cast("string")).mapInArrow(
        encode, f"token_ids array<int>, lengths array<int>, positions array<int>, keys array<{kind}>, offsets array<int>")
