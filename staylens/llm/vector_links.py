"""Near-duplicate vectors: links between all pairs with a cosine of 0.9 or more.

Every vector gets a short binary code after a random rotation: four bits for each
coordinate, and a factor that makes the inner product of a decoded vector and any other
one right on average. Vectors meet in the cells of several tables; a cell is named by the
largest of some random projections. There only the codes are compared. Where the
confidence bounds of an estimate are on one side of the threshold, it decides. All other
pairs are computed again from the vectors.

What is linked in this way, directly or through others, forms a class. Inside a class all
pairs are then counted from the vectors, so a pair that never met in a cell still counts.
Classes can be huge. Vectors near a class's centre are similar to each other by the
triangle inequality and need no comparison; only the few at its rim are compared with
all others, block by block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.components import components
from staylens.llm.similarity_join import groups
from staylens.llm.tables import join_totals, keep
from staylens.llm.vectors import longest, matrix, whole
from staylens.llm.words import mix

THRESHOLD = 0.9
TABLES = 20
PROJECTIONS = 3  # for each table
DIRECTIONS = 32  # for each projection
CONFIDENCE = 4.0  # standard deviations
BLOCK = 1024
_ROWS = 4096


def unit_rows(column: pa.ListArray, width: int) -> np.ndarray:
    values = matrix(column, width)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def random_directions(width: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """A rotation for the codes, and the projections that name cells."""
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(width, width)))[0]
    return rotation.astype(np.float32), random.normal(size=(width, TABLES * PROJECTIONS * DIRECTIONS)).astype(np.float32)


def cells(units: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The cell of each vector in every table."""
    lengths = (units.astype(np.float32) @ directions).reshape(len(units), TABLES, PROJECTIONS, DIRECTIONS)
    at = np.abs(lengths).argmax(axis=-1)
    signed = (2 * at + (np.take_along_axis(lengths, at[..., None], -1)[..., 0] > 0)).astype(np.uint64)
    names = np.tile(np.arange(1, TABLES + 1, dtype=np.uint64), (len(units), 1))
    for k in range(PROJECTIONS):
        names = mix(names + signed[:, :, k])
    return names.view(np.int64)


def encode(units: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four bits a coordinate, two coordinates in a byte, and each vector's correction factor."""
    turned = units.astype(np.float32) @ rotation
    levels = np.clip(np.floor(turned * (8 / np.abs(turned).max(axis=1, keepdims=True))), -8, 7)
    factors = 1 / ((levels + np.float32(0.5)) * turned).sum(axis=1)
    halves = (levels + 8).astype(np.uint8)
    return halves[:, ::2] << 4 | halves[:, 1::2], factors


def decode(codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Rotated vectors whose inner product with any other vector is right on average."""
    levels = np.stack((codes >> 4, codes & 15), axis=-1).reshape(len(codes), -1)
    return (levels.astype(np.float32) - np.float32(7.5)) * factors[:, None].astype(np.float32)


def estimate(decoded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of all pairs, and how far each may be off."""
    found = decoded @ decoded.T
    lost = np.maximum(np.diag(found) - 1, 0)  # squared length of what rounding added at right angles
    return found, CONFIDENCE * np.sqrt((lost[:, None] + lost) / max(decoded.shape[1] - 1, 1)) + np.sqrt(lost[:, None] * lost)


def first_of_group(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row that links join it to, at most itself."""
    np.fill_diagonal(linked, linked.any(axis=1))
    first = groups(linked)[0]
    return np.where(first < 0, np.arange(len(first)), first)


def _compare_codes(batches):
    """In each cell, the links that are sure, and the members whose vectors must decide."""
    for batch in batches:
        for cell, members in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            keys, codes, factors = members.values.flatten()
            packed = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
            found, off = estimate(decode(packed, factors.to_numpy()))
            near = found + off >= THRESHOLD
            np.fill_diagonal(near, False)
            if near.any():
                first = first_of_group(near & (found - off >= THRESHOLD))
                unsure = (near & (first[:, None] != first)).any(axis=1)
                at = np.flatnonzero(unsure | (first != np.arange(len(first))))
                yield pa.RecordBatch.from_arrays([pa.array([cell] * len(at), pa.int64()), keys.take(pa.array(at)), keys.take(
                    pa.array(first[at])), pa.array(unsure[at])], ["cell", "a", "b", "unsure"])


def _compare_vectors(batches):
    """Of each group of members: their number of links inside it, and the first member that links join them to."""
    for batch in batches:
        for members in batch.column(0):
            keys, vectors = members.values.flatten()
            units = unit_rows(vectors, int(pc.max(pc.list_value_length(vectors)).as_py()))
            linked = units @ units.T >= THRESHOLD
            np.fill_diagonal(linked, False)
            n = linked.sum(axis=1)
            yield pa.RecordBatch.from_arrays([keys, keys.take(pa.array(first_of_group(linked))), pa.array(n)], ["a", "b", "n"])


def _compare_rims(batches):
    """Links of a block of rim members to a block of all members.

    Members of the core get their links to the rim here. Those of the rim are among
    all members too and get their links as part of the rim alone."""
    for batch in batches:
        for sides in zip(batch.column(0), batch.column(1), strict=True):
            (own, vectors, _), (others, other_vectors, core) = (side.values.flatten() for side in sides)
            width = max(int(pc.max(pc.list_value_length(v)).as_py()) for v in (vectors, other_vectors))
            linked = unit_rows(vectors, width) @ unit_rows(other_vectors, width).T >= THRESHOLD
            linked &= own.to_numpy(zero_copy_only=False)[:, None] != others.to_numpy(zero_copy_only=False)
            rows, columns = groups(linked)
            for keys, first, n in ((own, rows, linked.sum(axis=1)), (others, columns, np.where(core, linked.sum(axis=0), 0))):
                at = np.flatnonzero(first >= 0)
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(at)), own.take(pa.array(first[at])), pa.array(n[at])], ["a", "b", "n"])


def _dealt(key: str, parts: Column) -> Column:
    return F.pmod(F.xxhash64(key), parts)


def _candidates(vectors: DataFrame, width: int, kind: str) -> DataFrame:
    """Links (a, b) that join all vectors found to be similar, not one for each pair."""
    shared = vectors.sparkSession.sparkContext.broadcast(random_directions(width))

    def sign(batches):
        rotation, directions = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                units = unit_rows(part.column(1), width)
                codes, factors = encode(units, rotation)
                places = cells(units, directions)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * TABLES, pa.int32()), pa.array(places.ravel()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([c.tobytes() for c in codes], pa.binary()),
                                                  pa.array(factors, pa.float32()), lists], ["key", "code", "factor", "cells"])

    signed = keep(vectors.mapInArrow(sign, f"key {kind}, code binary, factor float, cells array<long>"), "vector-codes")
    sizes = keep(signed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("n")).where("n > 1"), "cells")
    met = join_totals(signed.select("key", "code", "factor", F.explode("cells").alias("cell")), keep(sizes.where(F.col("n") <= BLOCK), "small-cells"), "cell")
    found = keep(met.groupBy("cell").agg(F.collect_list(F.struct("key", "code", "factor")).alias("members"))
                 .mapInArrow(_compare_codes, f"cell long, a {kind}, b {kind}, unsure boolean"), "code-links")
    unsure = (found.where("unsure").select("cell", F.col("a").alias("key")).join(vectors, "key")
              .groupBy("cell").agg(F.collect_list(F.struct("key", "vector")).alias("members")).select("members"))
    links = found.select("a", "b").union(unsure.mapInArrow(_compare_vectors, f"a {kind}, b {kind}, n long").select("a", "b"))
    large = keep(sizes.where(F.col("n") > BLOCK), "large-cells")
    if large.isEmpty():
        return links
    # Cells too large for one task are compared as wholly as classes of that size.
    crowded = join_totals(signed.select("key", F.explode("cells").alias("cell")), large, "cell").join(vectors, "key")
    return links.union(_large_classes(crowded.select(F.col("cell").alias("component"), F.col("n").alias("size"), "key", "vector"), kind).select("a", "b"))


def _large_classes(members: DataFrame, kind: str) -> DataFrame:
    """Links (a, b, n) of classes or cells too large for one task; members are (component, size, key, vector).

    Two vectors within half the threshold's angle of a centre are similar, so the
    links inside the core are known without looking at its pairs."""
    centres = keep(members.groupBy("component").agg(
        vector_to_array(Summarizer.mean(array_to_vector(F.col("vector").cast("array<double>")))).alias("centre"), F.count("*").alias("n")), "centres")

    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + F.coalesce(v, F.lit(0.0)))

    cosine = dot("vector", "centre") / F.sqrt(dot("vector", "vector") * dot("centre", "centre"))
    placed = keep(join_totals(members, centres, "component").select(
        "component", "key", "vector", "n", F.coalesce(cosine > math.sqrt((1 + THRESHOLD) / 2) + 1e-9, F.lit(False)).alias("core")), "placed")
    cores = placed.where("core").groupBy("component").agg(F.min("key").alias("b"), F.count("*").alias("n"))
    inside = join_totals(placed.where("core").select("component", "key"), keep(cores, "cores"), "component").select(
        F.col("key").alias("a"), "b", (F.col("n") - 1).alias("n"))
    rims = keep(placed.where("not core").groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("rims"), F.count("*").alias("n")), "rims")
    blocks, own = F.ceil(F.col("size") / BLOCK), F.struct("key", "vector", "core")
    sized = join_totals(placed.withColumnRenamed("n", "size"), rims, "component")
    rim = sized.where("not core").select("component", _dealt("key", F.col("rims")).alias("rim"), F.explode(F.sequence(
        F.lit(0).cast("long"), blocks - 1)).alias("block"), own.alias("own"))
    every = sized.select("component", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rims") - 1)).alias("rim"),
                         _dealt("key", blocks).alias("block"), own.alias("other"))
    by = ["component", "rim", "block"]
    sides = (rim.groupBy(by).agg(F.collect_list("own").alias("own")).join(every.groupBy(by).agg(F.collect_list("other").alias("other")), by)
             .select("own", "other"))
    return inside.union(sides.mapInArrow(_compare_rims, f"a {kind}, b {kind}, n long"))


def link(df: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Link all vectors with a cosine of 0.9 or more, and keep one of each group.

    Returns a row per distinct key: the key; ``n_links``, the number of other vectors
    linked directly; ``component_id``, the least key that links lead to, itself
    included; ``kept``, whether that is its own.

    Vectors that are null, zero or hold null or non-finite components, and those
    without a key, link with nothing. A shorter vector counts as ending in zeros. Of
    rows with equal keys one vector counts. An empty table gives an empty result, and
    further columns play no part."""
    rows = df.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    kind = rows.schema["key"].dataType.simpleString()
    good = rows.where(F.col("key").isNotNull() & whole(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    vectors = keep(good.groupBy("key").agg(F.min("vector").alias("vector")), "vectors")
    width = max(longest(vectors, "vector"), 1)
    classes = components(_candidates(vectors, width + width % 2, kind))

    sizes = keep(classes.groupBy("component").agg(F.count("*").alias("n")), "class-sizes")
    members = keep(join_totals(classes, sizes, "component").join(vectors.withColumnRenamed("key", "node"), "node")
                   .select("component", F.col("n").alias("size"), F.col("node").alias("key"), "vector"), "members")
    small = (members.where(F.col("size") <= BLOCK).groupBy("component")
             .agg(F.sort_array(F.collect_list(F.struct("key", "vector"))).alias("members")).select("members"))
    counted = small.mapInArrow(_compare_vectors, f"a {kind}, b {kind}, n long")
    large = keep(_large_classes(members.where(F.col("size") > BLOCK), kind), "large-classes")
    joined = components(large.select("a", "b"))
    found = counted.select(F.col("a").alias("key"), F.col("b").alias("component_id"), "n").union(
        large.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n")).join(joined, "node").select("node", "component", "n"))
    return rows.select("key").distinct().join(found, "key", "left").select(
        F.col("key").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"), F.coalesce(F.col("component_id") == F.col("key"), F.lit(True)).alias("kept"))
