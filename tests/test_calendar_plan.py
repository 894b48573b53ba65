"""How the calendar is cleaned and summed up, on made-up rows."""

from frames import assert_same_rows
from pyspark.sql import functions as F

from staylens import session
from staylens.plans import cleaning as C
from staylens.plans import market as M


def test_rejects_are_told_after_copies_are_merged(spark):
    rows = [(1, " 2025-01-01\u00a0", "t", "$5.00", None, 1, 9, "A")] * 2 + [
        (1, "2025-01-01", "t", "$5.00", None, 1, 9, "A"), (1, "2025-02-30", "t", None, None, 1, 9, "A"), (2, "nan", "f", "", None, 1, 9, "A")]
    raw = spark.createDataFrame(rows, "listing_id long, date string, available string, price string, adjusted_price string, minimum_nights long, maximum_nights long, city string")
    clean = C.clean_calendar(raw)
    assert [(r.listing_id, str(r.date), r.available, r.price) for r in clean.collect()] == [(1, "2025-01-01", True, 5.0)]
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" not in plan[plan.index("Aggregate"):]


CALENDAR = "listing_id long, date string, available string, price string, adjusted_price string, minimum_nights long, maximum_nights long, city string"


def _nights(spark):
    rows = [(i % 9 or None, f"2025-{1 + i % 5:02d}-{1 + i % 28:02d}", "tf"[i % 2], f"${i % 70}.00" if i % 3 else None, None, 1 + i % 4, 9, "A") for i in range(900)]
    rows += [(50, "2025-03-03", "t", f"${i}.00", None, 1, 9, "B") for i in range(3000)] * 2
    return spark.createDataFrame(rows, CALENDAR)


def test_nights_of_a_listing_stay_together_unless_they_are_very_many(spark, monkeypatch):
    monkeypatch.setitem(session.dealt_by.__kwdefaults__, "rows", 4000)
    tagged = C.calendar_tagged(_nights(spark))
    parts = {r.listing_id: r.n for r in tagged.select("listing_id", F.spark_partition_id().alias("part")).groupBy("listing_id").agg(F.count_distinct("part").alias("n")).collect()}
    assert parts.pop(50) > 3 and set(parts.values()) == {1}
    assert tagged.where("listing_id = 50").agg(F.count("*"), F.min("n_copies"), F.max("n_copies")).first()[:] == (3000, 2, 2)


def test_months_of_listings_give_the_same_occupancy_as_single_nights(spark):
    calendar = C.clean_calendar(_nights(spark))
    listings = spark.createDataFrame([(i, f"${i}0.00") for i in range(1, 60)], "id long, price string")
    months = C.nights_by_month(calendar)
    for found, expected in [(C.occupancy_from_months(months, listings), C.occupancy_rollup(calendar, listings)),
                            (M.monthly_occupancy_from_months(months), M.monthly_occupancy(calendar))]:
        assert found.dtypes == expected.dtypes
        assert_same_rows(found.collect(), expected.collect(), expected.columns)
