"""SentencePiece encoding and decoding of whole text columns by suffix matching.

The distinct words of a batch are laid end to end and indexed by a suffix array.
A binary search finds every place where a piece occurs, which gives the edges of
one large graph: from a piece's first byte to its end. The edges are sorted by
position and relaxed from left to right. For byte-pair pieces an edge is accepted
when merging would leave its piece and the one before it side by side; exactly one
edge into each position is, so the path is the very encoding that merging gives.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.words import range_hashes, slices, spread, text_bytes

_U = np.uint64
_SPACE = 32
_NEVER = 1 << 40


def model_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """The path of a piece model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _short_hash(codes: np.ndarray) -> np.ndarray:
    return (codes.astype(np.uint64) * _U(0x9E3779B97F4A7C15)) >> _U(42)


@dataclass
class Pieces:
    """A byte-pair vocabulary: spellings with plain spaces, merge ranks and how pieces split."""

    spelled: list[bytes]  # of every id; b"" for control pieces
    rank: np.ndarray  # lower merges first; -1 for pieces that no merge makes
    left: np.ndarray  # the two pieces that a merged piece is made of
    right: np.ndarray
    pairs: np.ndarray  # sorted codes of the pairs that merge, and the rank of what they make
    pair_rank: np.ndarray
    likely: np.ndarray  # whether a pair with this hash may merge; most pairs end here
    byte_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> Pieces:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        spelled, byte_ids, ids = [b""] * n, np.full(256, -1), {}
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                spelled[i] = bytes([int(piece[3:5], 16)])
                byte_ids[spelled[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                if "▁" in piece.lstrip("▁"):
                    raise ValueError("pieces that reach over a space are not supported")
                ids[piece] = i
                spelled[i] = piece.replace("▁", " ").encode()
        if (byte_ids < 0).any():
            raise ValueError("the model has no byte pieces, so it cannot encode every text")
        names = {i: piece for piece, i in ids.items()}
        rank, left, right, pairs = np.full(n, -1, np.int64), np.full(n, -1), np.full(n, -1), {}
        for piece, i in ids.items():
            for k in range(1, len(piece)):
                a, b = ids.get(piece[:k]), ids.get(piece[k:])
                if a is not None and b is not None:
                    rank[i] = pairs[a * n + b] = int(-model.get_score(i))

        def merged(symbols: list[int]) -> list[int]:
            """The two pieces that are left before the last merge."""
            while len(symbols) > 2:
                at = min(range(len(symbols) - 1), key=lambda i: pairs.get(symbols[i] * n + symbols[i + 1], _NEVER))
                symbols[at:at + 2] = [ids[names[symbols[at]] + names[symbols[at + 1]]]]
            return symbols

        for piece, i in ids.items():
            if rank[i] >= 0:
                left[i], right[i] = merged([ids[c] for c in piece])
        codes = np.array(sorted(pairs))
        likely = np.zeros(1 << 22, bool)
        likely[_short_hash(codes)] = True
        return cls(spelled, rank, left, right, codes, np.array([pairs[c] for c in codes.tolist()]), likely, byte_ids)

    def merges(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the piece that each pair merges to, or one beyond all ranks."""
        codes = a * len(self.spelled) + b
        ranks = np.full(len(codes), _NEVER)
        some = np.flatnonzero(self.likely[_short_hash(codes)])
        at = np.minimum(np.searchsorted(self.pairs, codes[some]), len(self.pairs) - 1)
        found = self.pairs[at] == codes[some]
        ranks[some[found]] = self.pair_rank[at[found]]
        return ranks

    def side_by_side(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of two pieces gives these two again.

        Both pieces are taken apart in reverse order of merging. They stay apart
        if, at no time, the symbols at their border would have merged first."""
        good, open_ = np.ones(len(a), bool), np.arange(len(a))
        a, b, limit = a.copy(), b.copy(), np.full(len(a), _NEVER)
        while len(open_):
            stopped = self.merges(a, b) < limit
            good[open_[stopped]] = False
            from_left = self.rank[a] > self.rank[b]
            last = np.where(from_left, self.rank[a], self.rank[b])
            go = ~stopped & (last >= 0)
            open_, a, b, last, from_left = open_[go], a[go], b[go], last[go], from_left[go]
            limit = np.where(from_left, last, last + 1)  # of equal ranks the left one merges first
            a, b = np.where(from_left, self.right[a], a), np.where(from_left, b, self.left[b])
        return good


class SuffixIndex:
    """Suffixes of a byte array in order of their first ``depth`` bytes or more."""

    def __init__(self, data: np.ndarray, depth: int):
        padded = np.concatenate((data, np.zeros(depth + 16, np.uint8))).astype(np.uint64)
        self.words = sum(padded[j:len(data) + depth + j] << _U(8 * (7 - j)) for j in range(8))
        self.depth, n, reach = depth, len(data), 8
        self.order = np.argsort(self.words[:n])
        ranks = self._ranks(self.words[:n])
        while reach < depth:
            beyond = np.concatenate((ranks[reach:], np.zeros(min(reach, n), np.uint64)))[:n]
            keys = ranks << _U(32) | beyond
            self.order = np.argsort(keys)
            ranks, reach = self._ranks(keys), 2 * reach

    def _ranks(self, keys: np.ndarray) -> np.ndarray:
        own = keys[self.order]
        ranks = np.empty(len(own), np.uint64)
        ranks[self.order] = np.cumsum(np.append(True, own[1:] != own[:-1])[:len(own)])
        return ranks

    def smaller(self, queries: np.ndarray) -> np.ndarray:
        """How many suffixes sort before each query, given as rows of packed words."""
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(self.order))
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(self.order) - 1)
            less, equal = np.zeros(len(queries), bool), np.ones(len(queries), bool)
            for k in range(queries.shape[1]):
                own = self.words[self.order[middle] + 8 * k]
                less |= equal & (own < queries[:, k])
                equal &= own == queries[:, k]
                if not equal.any():
                    break
            searching = low < high
            low, high = np.where(searching & less, middle + 1, low), np.where(searching & ~less, middle, high)
        return low


class Encoder:
    """Encodes batches of words with one vocabulary."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.ids = np.array([i for i, s in enumerate(pieces.spelled) if s and not (len(s) == 1 and pieces.byte_ids[s[0]] == i)])
        spelled = [pieces.spelled[i] for i in self.ids]
        self.lengths = np.array([len(s) for s in spelled])
        self.single = np.array([len(s.decode()) == 1 for s in spelled])
        self.depth = -(-int(self.lengths.max()) // 8) * 8
        # A byte beyond any in UTF-8 closes the range of suffixes that start with the piece.
        first, last = (np.frombuffer(b"".join(s.ljust(self.depth, fill) for s in spelled), ">u8").reshape(len(spelled), -1)
                       .astype(np.uint64) for fill in (b"\0", b"\xff"))
        self.queries = np.concatenate((first, last))
        self.long = np.flatnonzero(np.tile(self.lengths >= 8, 2))

    def edges(self, data: np.ndarray) -> np.ndarray:
        """All occurrences of pieces, packed as (end, 64 - length, id) and sorted."""
        index = SuffixIndex(data, self.depth)
        found = np.searchsorted(index.words[index.order], self.queries[:, 0])  # settles pieces of under 8 bytes
        found[self.long] = index.smaller(self.queries[self.long])
        low, high = np.split(found, 2)
        counts = high - low
        lengths = np.repeat(self.lengths, counts)
        ends = index.order[spread(low, counts)] + lengths
        found = ends << 32 | (64 - lengths) << 24 | np.repeat(self.ids, counts)
        # Bytes of characters that have no piece are pieces of their own.
        covered = np.zeros(len(data) + 1, np.int64)
        single = np.repeat(self.single, counts)
        np.add.at(covered, (ends - lengths)[single], 1)
        np.add.at(covered, ends[single], -1)
        lone = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
        return np.sort(np.concatenate((found, (lone + 1) << 32 | 63 << 24 | self.pieces.byte_ids[data[lone]])))

    def words(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the words that begin at ``starts``, and the bounds of each word's."""
        edges = self.edges(data)
        ends, lengths, ids = edges >> 32, 64 - (edges >> 24 & 255), edges & 0xFFFFFF
        sizes = np.diff(np.append(starts, len(data)))
        word = np.repeat(np.arange(len(starts)), sizes)
        offset = np.arange(len(data)) - starts[word] + 1  # of each byte's end in its word
        first = np.searchsorted(ends, np.arange(1, len(data) + 2))
        best = np.full(len(data) + 1, -1)  # the last piece of the encoding up to each position
        taken = np.zeros(len(data) + 1, np.int64)
        order = np.argsort(offset, kind="stable")
        for positions in np.split(order, np.flatnonzero(np.diff(offset[order])) + 1):
            edge, stop = first[positions], first[positions + 1]
            while len(positions):
                some = edge < stop
                positions, edge, stop = positions[some], edge[some], stop[some]
                if not len(positions):
                    break
                begin = positions + 1 - lengths[edge]
                origin = begin == starts[word[positions]]
                before = best[begin]
                good = origin.copy()
                test = np.flatnonzero(~origin & (before >= 0) & (begin > starts[word[positions]]))
                good[test] = self.pieces.side_by_side(before[test], ids[edge[test]])
                best[positions[good] + 1], taken[positions[good] + 1] = ids[edge[good]], lengths[edge[good]]
                positions, edge, stop = positions[~good], edge[~good] + 1, stop[~good]
        # From the end of each word back to its start.
        last, at, at_start = np.zeros(len(data) + 1, bool), starts + sizes, starts
        while len(at):
            last[at] = True
            at = at - taken[at]
            at, at_start = at[at > at_start], at_start[at > at_start]
        path = np.flatnonzero(last)
        return best[path], np.searchsorted(path, np.append(starts, len(data)), "right")


def encode_batch(encoder: Encoder, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of a text column, one text after the other, and the bounds of each."""
    column = pc.replace_substring(column.fill_null("").cast(pa.large_string()), "▁", " ")
    empty = pa.scalar("", pa.large_string())
    column = pc.if_else(pc.equal(column, empty), column, pc.binary_join_element_wise(empty, column, pa.scalar(" ", empty.type)))
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    space = data == _SPACE
    begins = space & ~np.append(False, space[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.append(starts, len(data)))
    _, some, word = np.unique(range_hashes(data, starts, starts + sizes), return_index=True, return_inverse=True)
    ids, bounds = encoder.words(data[spread(starts[some], sizes[some])], np.cumsum(sizes[some]) - sizes[some])
    counts = np.diff(bounds)[word]
    before = np.append(0, np.cumsum(counts))
    return ids[spread(bounds[:-1][word], counts)], before[np.searchsorted(starts, offsets)]


def decode_batch(pieces: Pieces, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The texts of piece ids; bytes that are no valid text become U+FFFD."""
    lengths = np.array([len(s) for s in pieces.spelled])
    spelled = np.frombuffer(b"".join(pieces.spelled), np.uint8)
    own = lengths[ids]
    data = spelled[spread((np.cumsum(lengths) - lengths)[ids], own)].tobytes()
    ends = np.append(0, np.cumsum(own))[bounds]
    return [data[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def encode(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``, the pieces of each text, with the ids the model's own library gives.

    Null and empty texts have no ids. An existing column of that name is replaced."""
    docs = docs.drop("token_ids")
    shared, names = docs.sparkSession.sparkContext.broadcast(vars(Pieces.load(model))), docs.columns

    def run(batches):
        encoder = Encoder(Pieces(**shared.value))
        for batch in batches:
            for part in slices(batch, text):
                ids, bounds = encode_batch(encoder, part.column(names.index(text)))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*names, "token_ids"])

    return docs.mapInArrow(run, docs.withColumn("token_ids", F.array().cast("array<int>")).schema)


def decode(docs: DataFrame, model: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of each row's piece ids; null ids give an empty text.

    Decoding gives the encoded text again, except that U+2581, the model's sign for
    a space, comes back as a space."""
    docs = docs.drop("decoded")
    shared, names = docs.sparkSession.sparkContext.broadcast(vars(Pieces.load(model))), docs.columns

    def run(batches):
        pieces = Pieces(**shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                column = part.column(names.index(ids))
                bounds = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)))
                texts = decode_batch(pieces, column.flatten().to_numpy(zero_copy_only=False), bounds.astype(np.int64))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*names, "decoded"])

    return docs.mapInArrow(run, docs.withColumn("decoded", F.lit("").cast("string")).schema)
