"""Portfolio pairs, master rules and the calendar stream on small tables made up for the tests."""

import os

from pyspark.sql import functions as F

from frames import assert_same_rows, data_dir
from staylens import queries as Q
from staylens.plans import cleaning as C
from staylens.plans import investment as I
from staylens.sources import tables as T


def test_every_pair_of_segments_is_scored_even_with_equal_labels(spark):
    groups = ["North", "South", None]
    segments = spark.createDataFrame(
        [("Hawaii", "Hilo", g, "Condo", 2, 30, 4.8, 20000.0 + 1000 * i, 30000.0, 41000.0, 21000.0 - 1000 * i)
         for i, g in enumerate(groups)] + [("New York", None, None, "Loft", 1, 30, 4.9, 15000.0, 25000.0, 35000.0, 20000.0)],
        "city string, neighbourhood string, neighbourhood_group string, property_type string, bedrooms long, comp_count long, "
        "rating_median double, rev_p25 double, rev_p50 double, rev_p75 double, revenue_iqr double")
    correlation = spark.createDataFrame([("Hawaii", "New York", 0.3), ("New York", "Hawaii", 0.3)], "city_a string, city_b string, corr double")
    risk = spark.createDataFrame([("Hawaii", 0.2), ("New York", 0.6)], "city string, market_risk double")
    facts = spark.createDataFrame([("Hawaii", 0.9), ("New York", 0.8)], "city string, regulatory_score double")
    pairs = I.portfolio_scores(I.portfolio_pool(segments), correlation, risk, facts).collect()
    assert len(pairs) == 6
    assert sum(p["segment_a"] == p["segment_b"] for p in pairs) == 3
    assert sorted(p["revenue"] for p in pairs) == [55000.0] * 3 + [60000.0] * 3


def test_master_rules_count_all_violations_and_name_the_ten_least_ids(spark):
    master = spark.range(40).select(
        F.when(F.col("id") < 38, F.col("id")).otherwise(F.lit(5)).alias("id"),
        F.when(F.col("id") >= 25, F.lit(80.0)).alias("price"), F.lit("Atlantis").alias("city"),
        F.lit(1.5).alias("occupancy_rate_proxy"), F.lit(None).cast("double").alias("review_scores_rating"))
    found = {r["constraint_name"]: r for r in C.validate_master(master, ["Hawaii"]).collect()}
    assert {k: v["violations"] for k, v in found.items() if k != "required_columns"} == {
        "id_unique": 3, "id_not_null": 0, "price_not_null": 25, "city_allowed": 40, "occupancy_in_range": 40, "rating_in_range": 0}
    assert found["id_unique"]["examples"] == [5]
    assert found["price_not_null"]["examples"] == found["city_allowed"]["examples"] == list(range(10))
    assert found["rating_in_range"]["passed"] and found["required_columns"]["violations"] > 0


def test_stream_reads_a_calendar_stored_as_parts(spark, scratch_dir):
    root, parts = data_dir("sf0.001"), os.path.join(scratch_dir, "parts")
    T.raw_calendar(spark, root).repartition(3).write.parquet(T.table_path(parts, T.CALENDAR))
    one, many = Q.calendar_stream_rollup(spark, root), Q.calendar_stream_rollup(spark, parts)
    assert_same_rows([r.asDict() for r in many.collect()], [r.asDict() for r in one.collect()], one.columns)
