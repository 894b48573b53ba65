"""Exact nearest neighbours and the room types they vote for, against comparing all pairs."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.operators import neighbours
from staylens.plans.neighbours import majority, room_type_knn


@pytest.mark.parametrize("cell_points", [4096, 40])
def test_neighbours_equal_those_of_all_pairs(spark, monkeypatch, cell_points):
    monkeypatch.setattr(neighbours, "CELL_POINTS", cell_points)
    random = np.random.default_rng(1)
    # Whole numbers give many ties; a third of the points share one place.
    points = random.integers(0, 9, (1500, 3))
    points[::3] = 4
    asked = np.concatenate((random.integers(-2, 12, (200, 3)), points[:50]))
    table = lambda x, first: spark.createDataFrame([(first + i, *map(float, row)) for i, row in enumerate(x)], "id long, a double, b double, c double")
    got = neighbours.nearest_neighbours(table(asked, 10_000), table(points, 0).repartition(5), ["a", "b", "c"], 5)
    expected = {}
    for i, x in enumerate(asked):
        distances = ((points - x) ** 2).sum(axis=1)
        order = np.lexsort((np.arange(len(points)), distances))[:5]
        expected[10_000 + i] = [(float(distances[j]), int(j)) for j in order]
    assert {r.id: [tuple(n) for n in r.neighbours] for r in got.collect()} == expected


def test_few_or_no_points(spark):
    rows = spark.createDataFrame([(1, 0.0), (2, 5.0)], "id long, a double")
    got = neighbours.nearest_neighbours(rows, rows, ["a"], 5).collect()
    assert {r.id: [n.id for n in r.neighbours] for r in got} == {1: [1, 2], 2: [2, 1]}
    assert neighbours.nearest_neighbours(rows, rows.where("false"), ["a"], 5).count() == 0


def test_ties_go_to_the_nearest_label(spark):
    row = spark.sql("select array('b', 'a', 'a', 'b', 'c') labels").select(majority(F.col("labels")).alias("tied"))
    assert row.first().tied == "b"


def test_room_types_equal_those_of_all_pairs(spark):
    random = np.random.default_rng(2)
    rows = [(i, ["Entire home/apt", "Private room", "Shared room"][int(random.integers(3))], int(random.integers(1, 6)),
             int(random.integers(0, 3)) if i % 9 else None, 1.0, int(random.integers(1, 4)), float(random.integers(3, 8)),
             ["train", "train", "test", "validation"][i % 4]) for i in range(400)]
    data = spark.createDataFrame(rows, "id long, room_type string, accommodates long, bedrooms long, bathrooms double, beds long, log_price double, split string")
    got = {r.id: r.predicted_room_type for r in room_type_knn(data).collect()}
    x = np.array([[np.nan if v is None else v for v in r[2:7]] for r in rows], float)
    train = np.array([r[7] == "train" for r in rows])
    x = np.where(np.isnan(x), np.nanmean(x[train], axis=0), x)
    spread = x[train].std(axis=0)
    x = np.where(spread > 0, (x - x[train].mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
    known = np.flatnonzero(train)
    wrong = 0
    for i in (r[0] for r in rows if r[7] == "test"):
        distances = np.round(((x[known] - x[i]) ** 2).sum(axis=1), 9)
        labels = [rows[j][1] for j in known[np.lexsort((known, distances))[:5]]]
        most = max(Counter(labels).values())
        wrong += got.pop(i) != next(v for v in labels if labels.count(v) == most)
    assert not got and wrong == 0
