"""N-gram Jaccard join: documents whose five-word shingles overlap by 0.8 or more.

Candidates come from a forest of MinHash signatures. In each of its trees a document has
a key of several levels, so that sorted keys form a trie: documents that share a prefix
lie under one node. Prefixes start one level too long for the wanted recall. Tree by tree
they are then shortened, first where the corpus gains the fewest pairs to compare, until a
pair at the threshold meets in some tree with the wanted probability.

All members of a node are compared with each other, exactly. Large nodes are dealt
into blocks, and each pair of blocks is a piece of work of its own. Pairs are never
written out: a piece yields the number of matches of each document and one link to
the group it belongs to. A pair that meets under several nodes counts under the
first of them, and nodes with the same members are compared once. Documents with
equal shingles count as one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.components import components
from staylens.llm.tables import join_totals, keep
from staylens.llm.words import ALPHANUMERIC, Words, find_words, mix, row_sums, slices, text_bytes

SHINGLE = 5
THRESHOLD = 0.8
TREES = 16
LEVELS = 6
LEVEL_BITS = 10  # a key holds its tree's number in 4 bits, and 6 levels
RECALL = 0.9995
BLOCK = 2048
_COLUMNS = 4096


def recall_at(length: int, shortened: int, threshold: float = THRESHOLD) -> float:
    """How likely a pair at the threshold meets if ``shortened`` trees have prefixes one level shorter than ``length``."""
    return 1 - (1 - threshold ** length) ** (TREES - shortened) * (1 - threshold ** (length - 1)) ** shortened


def first_length(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The longest prefix that reaches the wanted recall once all trees are shortened by one level."""
    return next((length for length in range(LEVELS, 2, -1) if recall_at(length, TREES, threshold) >= recall), 2)


def prefix(key: Column, length: int) -> Column:
    """The node at a level of the trie, on the way to a key."""
    return key.bitwiseAND(F.lit(-1 << LEVEL_BITS * (LEVELS - length)))


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes per row, sorted, and each row's bounds.

    A text of fewer than five words is one shingle; one without words has none."""
    at, codes = words.windows(SHINGLE)
    rows = words.rows[at]
    sizes = np.diff(words.first)
    for width in range(1, SHINGLE):
        if (sizes == width).any():
            at, more = words.windows(width)
            short = sizes[words.rows[at]] == width
            codes, rows = np.append(codes, more[short]), np.append(rows, words.rows[at[short]])
    order = np.lexsort((codes, rows))
    codes, rows = codes[order], rows[order]
    new = np.append(True, (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1]))[:len(codes)]
    codes, rows = codes[new], rows[new]
    return codes, np.searchsorted(rows, np.arange(len(sizes) + 1))


def tree_keys(codes: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """For each row with shingles, the first ``length`` levels of its key in every tree.

    A level is a few bits of the least hash among the row's shingles."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    low = codes.astype(np.uint32)
    found = np.zeros((len(starts), TREES), np.uint64)
    seeds = mix(np.arange(2 * TREES * LEVELS, dtype=np.uint64) + np.uint64(1)).astype(np.uint32).reshape(2, TREES, LEVELS)
    with np.errstate(over="ignore"):
        for tree in range(TREES if len(starts) else 0):
            found[:, tree] = tree << LEVEL_BITS * LEVELS
            for level in range(length):
                hashed = (low ^ seeds[1, tree, level]) * (seeds[0, tree, level] | np.uint32(1))
                hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
                least = mix(np.minimum.reduceat(hashed, starts).astype(np.uint64)) >> np.uint64(64 - LEVEL_BITS)
                found[:, tree] |= least << np.uint64(LEVEL_BITS * (LEVELS - 1 - level))
    return found


@dataclass
class Sets:
    """Sets of numbers: all their values, and the row of each value."""

    values: np.ndarray
    rows: np.ndarray
    n: int

    @classmethod
    def of(cls, lists: pa.ListArray) -> Sets:
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        return cls(lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(sizes)), sizes), len(sizes))

    def below(self, value: int) -> Sets:
        less = self.values < value
        return Sets(self.values[less], self.rows[less], self.n)

    def shared(self, other: Sets) -> np.ndarray:
        """How many values each set has in common with each of the others."""
        total = np.zeros((self.n, other.n), np.float32)
        common = np.intersect1d(self.values, other.values)
        if not len(common):
            return total
        sides = []
        for own in (self, other):
            at = np.minimum(np.searchsorted(common, own.values), len(common) - 1)
            held = common[at] == own.values
            order = np.argsort(at[held], kind="stable")
            sides.append((at[held][order], own.rows[held][order], own.n))
        for start in range(0, len(common), _COLUMNS):
            width = min(_COLUMNS, len(common) - start)
            parts = []
            for at, rows, n in sides:
                a, b = np.searchsorted(at, [start, start + width])
                parts.append(np.zeros((n, width), np.float32))
                parts[-1][rows[a:b], at[a:b] - start] = 1
            total += parts[0] @ parts[1].T
        return total


def groups(matched: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column, the first row of the group that matches join it to; -1 for none."""
    rows, columns = np.full(matched.shape[0], -1), np.full(matched.shape[1], -1)
    for first in np.flatnonzero(matched.any(axis=1)).tolist():
        new = np.array([first] if rows[first] < 0 else [], np.int64)
        while len(new):
            rows[new] = first
            reached = np.flatnonzero(matched[new].any(axis=0) & (columns < 0))
            columns[reached] = first
            new = np.flatnonzero(matched[:, reached].any(axis=1) & (rows < 0))
    return rows, columns


def compare(node: int, sides: list[pa.StructArray], threshold: float) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray]]:
    """Match the members of a block with each other, or those of two blocks.

    Yields (key, first key of its group, matching documents) of those that match any."""
    own, other = sides[0].flatten(), sides[-1].flatten()
    earlier = Sets.of(own[2]).below(node).shared(Sets.of(other[2]).below(node))
    matched = earlier == 0
    if len(sides) == 1:
        np.fill_diagonal(matched, False)
    if not matched.any():
        return
    both = Sets.of(own[3]).shared(Sets.of(other[3])).astype(np.float64)
    sizes = [pc.list_value_length(x[3]).to_numpy(zero_copy_only=False) for x in (own, other)]
    matched &= both >= threshold * (sizes[0][:, None] + sizes[1] - both)
    weights = [x[1].to_numpy(zero_copy_only=False) for x in (own, other)]
    counts = matched @ weights[1], weights[0] @ matched
    if len(sides) == 1:
        np.fill_diagonal(matched, matched.any(axis=1))  # row and column are one document here
    found = zip((own, other), groups(matched), counts, strict=True)
    for side, first, n in list(found)[:len(sides)]:
        at = np.flatnonzero(first >= 0)
        yield side[0].take(pa.array(at)), own[0].take(pa.array(first[at])), n[at]


def shared_nodes(placed: DataFrame, length: int, threshold: float, recall: float) -> tuple[DataFrame, Column]:
    """Shorten the prefixes of the forest until it reaches the wanted recall.

    ``placed`` has a row for each document (key) and tree, with the document's node of ``length``
    levels. Returns (node, size) of all nodes where documents meet, of those with the same
    members only one; and the node of a row of ``placed``. Below a node one level up there are at
    most 1,024 others, however many documents it has."""
    members = [F.bit_xor(F.xxhash64("key", F.lit(k))).alias(f"same_{k}") for k in range(2)]
    leaves = placed.groupBy("tree", "leaf").agg(F.count("*").alias("size"), *members)
    tries = keep(leaves.groupBy("tree", prefix(F.col("leaf"), length - 1).alias("node")).agg(
        F.sum("size").alias("size"), *[F.bit_xor(f"same_{k}").alias(f"same_{k}") for k in range(2)],
        F.collect_list(F.struct(F.col("leaf").alias("node"), "size", "same_0", "same_1")).alias("below")).where("size > 1"), "tries")
    pairs = F.col("size").cast("double") * (F.col("size") - 1)
    longer = F.aggregate("below", F.lit(0.0), lambda total, leaf: total + leaf["size"].cast("double") * (leaf["size"] - 1))
    gained = {r.tree: r.gained for r in tries.groupBy("tree").agg(F.sum(pairs - longer).alias("gained")).collect()}
    shortened: list[int] = []
    for tree in sorted(range(TREES), key=lambda t: gained.get(t, 0.0)):
        if recall_at(length, len(shortened), threshold) >= recall:
            break
        shortened.append(tree)
    short = F.col("tree").isin(shortened)
    met = tries.where(short).select("node", "size", "same_0", "same_1").union(
        tries.where(~short).select(F.explode("below").alias("leaf")).select("leaf.*").where("size > 1"))
    nodes = met.groupBy("size", "same_0", "same_1").agg(F.min("node").alias("node")).select("node", "size")
    return nodes, F.when(short, prefix(F.col("leaf"), length - 1)).otherwise(F.col("leaf"))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                      recall: float = RECALL) -> DataFrame:
    """Group documents that are linked by a shingle overlap of ``threshold`` or more.

    Returns a row per distinct key: the key; ``class_id``, the least key among all
    documents that links join to it, directly or by way of others; ``n_links``, the
    number of other documents that match it directly; ``n_copies``, how many
    documents have the same shingles, itself included. A document without words
    is a class of its own. Words are lower-cased runs of letters and digits."""
    length = first_length(threshold, recall)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = texts.schema["key"].dataType.simpleString()

    def sign(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                codes, bounds = shingle_sets(find_words(*text_bytes(part.column(1)), ALPHANUMERIC))
                filled = np.diff(bounds) > 0
                keys = tree_keys(codes, bounds, length)
                with np.errstate(over="ignore"):
                    sums = [row_sums(x.view(np.int64), bounds)[filled] for x in (codes, mix(codes))]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * TREES),
                                                 pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0).filter(pa.array(filled)), *map(pa.array, sums), lists],
                                                 ["key", "one", "two", "leaves"])

    def collect(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                codes, bounds = shingle_sets(find_words(*text_bytes(part.column(1)), ALPHANUMERIC))
                short = (codes >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.array(short))], ["key", "shingles"])

    def match(batches):
        for batch in batches:
            for node, sides in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for found in compare(node, [side["members"].values for side in sides], threshold):
                    yield pa.RecordBatch.from_arrays([*found[:2], pa.array(found[2], pa.int64())], ["a", "b", "n"])

    signed = texts.mapInArrow(sign, f"key {kind}, one long, two long, leaves array<long>").dropDuplicates(["key"])
    signed = keep(signed.select("key", F.struct("one", "two").alias("same"), "leaves"), "signatures")
    copies = keep(signed.groupBy("same").agg(F.min("key").alias("rep"), F.count("*").alias("n")), "copies")
    members = keep(join_totals(signed.select("key", "same"), copies, "same").select("key", "rep", F.col("n").alias("n_copies")), "copies")

    # Whoever shares no node has no candidates and leaves here.
    placed = signed.join(members.where("key = rep").select("key", "n_copies"), "key").select(
        "key", "n_copies", F.posexplode("leaves").alias("tree", "leaf"))
    nodes, node = shared_nodes(placed, length, threshold, recall)
    met = keep(placed.select("key", "n_copies", node.alias("node")).join(nodes, "node").groupBy("key", "n_copies")
               .agg(F.collect_list(F.struct("node", "size")).alias("places")), "places")
    # Half of each hash is enough to compare two sets: they hold far fewer shingles than it has values.
    sets = (texts.join(met.select("key"), "key", "left_semi").dropDuplicates(["key"])
            .mapInArrow(collect, f"key {kind}, shingles array<int>").withColumn("shingles", F.array_distinct("shingles")))
    member = F.struct("key", "n_copies", F.col("places.node").alias("nodes"), "shingles").alias("member")
    rows = keep(met.join(sets, "key").select(member, "places"), "members").select("member", F.explode("places").alias("place")).select(
        "member", "place.node", F.ceil(F.col("place.size") / BLOCK).alias("parts"))
    small = rows.where("parts = 1").groupBy("node").agg(F.collect_list("member").alias("members")).select(
        "node", F.array(F.struct(F.lit(0).cast("long").alias("block"), "members")).alias("sides"))
    blocks = (rows.where("parts > 1").groupBy("node", "parts", F.pmod(F.xxhash64("member.key"), "parts").alias("block"))
              .agg(F.collect_list("member").alias("members")))
    large = (blocks.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .groupBy("node", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
             .agg(F.collect_list(F.struct("block", "members")).alias("sides")).where("low = high or size(sides) = 2").select("node", "sides"))
    found = keep(small.union(large).mapInArrow(match, f"a {kind}, b {kind}, n long"), "matches")

    labels = components(found.select("a", "b")).toDF("key", "class_id")
    partners = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("others"))
    classes = labels.withColumnRenamed("key", "rep").join(partners, "rep", "left")
    known = members.join(classes, "rep", "left").select(
        "key", F.coalesce("class_id", "rep").alias("class_id"), (F.coalesce("others", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
        "n_copies")
    return texts.select("key").distinct().join(known, "key", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group of similar ones, the one with the least key."""
    others = similar_documents(docs, key, text).where(F.col(key) != F.col("class_id")).select(key)
    return docs.join(others, key, "left_anti").select(*docs.columns)
