"""Distributed ranking helpers against brute-force Python on small made-up rows."""

import random

from pyspark.sql import functions as F

from staylens.operators.ranking import global_ordinal, ordinal_within, top_k_per_group
from staylens.session import dealt


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One hot group holds about a third of the rows; scores repeat to force ties.
        g = "hot" if i % 3 == 0 else f"g{rnd.randint(0, 9)}"
        out.append((i, g, rnd.randint(0, 20), rnd.randrange(2 ** 32)))
    return out


def test_top_k_per_group_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, grp string, score int, h long")
    got = top_k_per_group(df, ["grp"], [F.col("score").desc(), F.col("id")], 7, salt_key=["id"], salts=5)
    got = {(r["grp"], r["rank"]): r["id"] for r in got.collect()}
    want = {}
    for g in {r[1] for r in rows}:
        members = sorted([r for r in rows if r[1] == g], key=lambda r: (-r[2], r[0]))[:7]
        for i, r in enumerate(members, start=1):
            want[(g, i)] = r[0]
    assert got == want


def test_ordinal_within_matches_row_number(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, grp string, score int, h long")
    got = ordinal_within(df, ["grp"], "h", ["h", "id"], out="pos", buckets=16)
    got = {r["id"]: (r["pos"], r["_group_size"]) for r in got.collect()}
    want = {}
    for g in {r[1] for r in rows}:
        members = sorted([r for r in rows if r[1] == g], key=lambda r: (r[3], r[0]))
        for i, r in enumerate(members):
            want[r[0]] = (i, len(members))
    assert got == want


def test_global_ordinal_is_a_dense_total_order(spark):
    rows = _rows(300)
    df = spark.createDataFrame(rows, "id long, grp string, score int, h long")
    got = global_ordinal(df, [F.col("score"), F.col("id")], out="n", partitions=4).collect()
    order = sorted(rows, key=lambda r: (r[2], r[0]))
    assert {r["id"]: r["n"] for r in got} == {r[0]: i for i, r in enumerate(order, start=1)}


def test_repetitive_rows_stay_dealt_out(spark):
    rows = dealt(spark.range(1000).selectExpr("id", "repeat('same ', 50) text"), "id")
    assert rows.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_dealt_parts_keep_their_size_as_a_table_grows(spark):
    parts = [dealt(spark.range(n), "id", rows=100).rdd.getNumPartitions() for n in (500, 2000, 4000)]
    assert parts == [8, 20, 40]
