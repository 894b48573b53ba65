"""Exact nearest neighbours of many queries among many points.

Space is cut into cells by medians, so that cells hold about equally many points. A
query first meets the points of its own cell. Its k-th distance there bounds the search:
it then visits only those other cells whose bounding box is at most that far away. The
result equals that of comparing everything with everything, ties included.

Points with equal coordinates are one point that keeps its ``k`` smallest ids, because
no other of its ids can be among the ``k`` nearest. So a value that a third of all rows
share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.ranking import top_k_per_group
from staylens.session import ensure_checkpoint_dir

#: Points in a cell, and the number of sampled points for each cell that place the cuts.
CELL_POINTS = 4096
SAMPLED_PER_CELL = 64
MOST_CELLS = 1 << 14
DECIMALS = 9
_PAIRS = 1 << 21


class Cells:
    """A complete tree of median cuts; its leaves are the cells."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth = depth
        self.axis = np.zeros((1 << depth) - 1, np.int64)
        self.cut = np.zeros((1 << depth) - 1)
        held = np.zeros(len(sample), np.int64)
        for node in range(len(self.axis)):
            own = sample[held == node]
            if len(own):
                self.axis[node] = np.ptp(own, axis=0).argmax()
                self.cut[node] = np.median(own[:, self.axis[node]])
            at = np.flatnonzero(held == node)
            held[at] = 2 * node + 1 + (sample[at, self.axis[node]] >= self.cut[node])

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] >= self.cut[node])
        return node


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of all pairs, to nine decimals: scaled features carry rounding errors that would part equal distances."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T, strict=True):
        total += (x[:, None] - y) ** 2
    return np.round(total, DECIMALS)


def _nearest_in_cell(queries: pd.DataFrame, points: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest (distance, id) of each query among a cell's points, equally near ones by id."""
    found = []
    x, y = (np.stack(side["at"].to_numpy()) for side in (queries, points))
    step = max(_PAIRS // len(y), 1)
    for start in range(0, len(x), step):
        distances = squared_distances(x[start:start + step], y)
        far = np.partition(distances, min(k, len(y)) - 1, axis=1)[:, min(k, len(y)) - 1]
        rows, columns = np.nonzero(distances <= far[:, None])
        near = pd.DataFrame({"query": queries["query"].to_numpy()[start + rows], "distance": distances[rows, columns],
                             "id": points["ids"].to_numpy()[columns]}).explode("id")
        found.append(near.sort_values(["query", "distance", "id"]).groupby("query").head(k))
    return pd.concat(found).astype({"id": "int64"})


def nearest_neighbours(queries: DataFrame, points: DataFrame, features: list[str], k: int, key: str = "id") -> DataFrame:
    """(key, neighbours) of every query: its ``k`` nearest points as (distance, id), nearest first.

    ``distance`` is the squared Euclidean distance over ``features`` to nine decimals. No
    feature may be NULL; equally near points are ordered by id. ``key`` names the bigint id column of
    both tables. With fewer than ``k`` points all of them are neighbours, and without any
    the result is empty."""
    at = F.array(*[F.col(c).cast("double") + 0.0 for c in features])
    ensure_checkpoint_dir(queries.sparkSession)
    known = top_k_per_group(points.select(F.col(key).alias("id"), at.alias("at")), ["at"], ["id"], k, salt_key=["id"])
    known = known.groupBy("at").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    asked = queries.select(F.col(key).alias("asked"), at.alias("at")).checkpoint()
    places = asked.groupBy("at").agg(F.min("asked").alias("query")).checkpoint()

    n = known.count()
    depth = max(int(np.ceil(np.log2(min(max(n / CELL_POINTS, 1), MOST_CELLS)))), 0)
    share = min((SAMPLED_PER_CELL << depth) / max(n, 1), 1.0)
    sample = known.where(F.pmod(F.xxhash64("at"), F.lit(1 << 30)) <= share * (1 << 30)).select("at").toPandas()["at"]
    cells = Cells(np.array(sample.tolist()).reshape(-1, len(features)), depth)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(cell=cells.of(np.stack(frame["at"].to_numpy())))

    placed = known.mapInPandas(place, "at array<double>, ids array<bigint>, cell long").checkpoint()
    own = places.mapInPandas(place, "at array<double>, query long, cell long").checkpoint()
    sides = range(len(features))
    boxes = placed.groupBy("cell").agg(*[F.min(F.get("at", F.lit(i))).alias(f"low_{i}") for i in sides],
                                       *[F.max(F.get("at", F.lit(i))).alias(f"high_{i}") for i in sides]).toPandas()
    low, high = (boxes[[f"{side}_{i}" for i in sides]].to_numpy() for side in ("low", "high"))

    def search(asked_here: DataFrame) -> DataFrame:
        return (asked_here.groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(
            lambda a, b: _nearest_in_cell(a, b, k) if len(a) and len(b) else pd.DataFrame({"query": [], "distance": [], "id": []}),
            "query long, distance double, id long"))

    def visits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 1024):
                part = frame.iloc[start:start + 1024]
                x = np.stack(part["at"].to_numpy())[:, None]
                gaps = (np.maximum(np.maximum(low - x, x - high), 0) ** 2).sum(axis=-1)
                near = (gaps <= part["reach"].to_numpy()[:, None] * (1 + 1e-9) + 10.0 ** -DECIMALS) & (boxes["cell"].to_numpy() != part["cell"].to_numpy()[:, None])
                rows, columns = np.nonzero(near)
                yield part.iloc[rows][["at", "query"]].assign(cell=boxes["cell"].to_numpy()[columns])

    first = search(own).checkpoint()
    reach = first.groupBy("query").agg(F.when(F.count("*") >= k, F.max("distance")).alias("reach"))
    others = own.join(reach, "query", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
    second = search(others.mapInPandas(visits, "at array<double>, query long, cell long"))
    best = first.union(second).groupBy("query").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("distance", "id"))), 1, k).alias("neighbours"))
    return asked.join(places.join(best, "query").select("at", "neighbours"), "at").select(F.col("asked").alias(key), "neighbours")
