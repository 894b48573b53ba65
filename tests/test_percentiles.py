"""Exact percentiles against Spark's own, on made-up groups with gaps, ties and a hot value."""

import pytest
from pyspark.sql import functions as F

from staylens.operators.percentiles import exact_percentiles

SHARES = [0.0, 0.01, 0.25, 1 / 3, 0.5, 0.75, 0.999, 1.0]


@pytest.mark.parametrize("accuracy", [500, 50_000])
def test_equal_to_percentile(spark, accuracy):
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 5 > 0, F.concat(F.lit("m"), F.floor(F.sqrt(F.col("id") / 100)).cast("string"))).alias("city"),
        F.when(F.col("id") % 3 > 0, F.floor(F.pow(F.rand(3) * 9, 4))).otherwise(150).alias("price"),
        F.when(F.col("id") % 7 > 0, F.randn(4) * 1e6).alias("revenue"), F.lit(None).cast("double").alias("empty")).repartition(6).cache()
    for by in (["city"], []):
        expected = rows.groupBy(by).agg(*[F.percentile(F.col(c).cast("double"), F.array(*map(F.lit, own))).alias(c) for c, own in [
            ("price", SHARES), ("revenue", [0.9, 0.5])]])
        got = exact_percentiles(rows, by, {"price": SHARES, "revenue": [0.9, 0.5], "empty": [0.5]}, accuracy)
        found = {r[:len(by)]: r for r in got.collect()}
        assert len(found) == (21 if by else 1)
        for row in expected.collect():
            own = found[row[:len(by)]]
            assert (own.price, own.revenue, own.empty) == (row.price, row.revenue, None)
