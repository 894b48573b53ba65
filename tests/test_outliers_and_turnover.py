"""Outlier removal, turnover between scrapes and occupancy from reviews, on made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest

from staylens import jobs
from staylens.plans import market

MASTER = "id long, city string, price double, minimum_nights long, occupancy_rate_proxy double"


def test_outliers_are_those_beyond_the_limits_of_all_listings(spark, scratch_dir):
    random.seed(3)
    rows = [(i, random.choice(["Oslo", "Rome", None]), random.choice([None, *map(float, range(40, 90)), 400.0]), random.choice([1, 2, 3, 30, None]),
             random.choice([None, 0.0, 0.5, 1.0])) for i in range(400)]
    kept = jobs.outlier_removal_run(spark.createDataFrame(rows, MASTER), f"{scratch_dir}/outliers")
    revenue = {i: None if None in (p, o) else p * 365 * o for i, _, p, _, o in rows}

    def fences(values):
        low, high = np.percentile([v for v in values if v is not None], [25, 75])
        return low - 1.5 * (high - low), high + 1.5 * (high - low)

    limits = {"price": fences([r[2] for r in rows]), "minimum_nights": fences([r[3] for r in rows]),
              "revenue": (float("-inf"), np.percentile([v for v in revenue.values() if v is not None], 99))}
    expected = {}
    for i, _, price, nights, _ in rows:
        values = {"price": price, "minimum_nights": nights, "revenue": revenue[i]}
        expected[i] = [c for c, v in values.items() if v is not None and not limits[c][0] <= v <= limits[c][1]]
    removed = {r.id: r.removed_by for r in spark.read.parquet(f"{scratch_dir}/outliers/removed").collect()}
    assert removed == {i: rules for i, rules in expected.items() if rules} and removed
    assert {(r.id, r.city, r.revenue) for r in kept.collect()} == {(r[0], r[1], revenue[r[0]]) for r in rows if not expected[r[0]]}
    written = {r.column_name: r.upper_limit for r in spark.read.parquet(f"{scratch_dir}/outliers/limits").collect()}
    assert written == pytest.approx({c: high for c, (_, high) in limits.items()})


def test_no_listings_leave_no_listings(spark, scratch_dir):
    assert jobs.outlier_removal_run(spark.createDataFrame([], MASTER), f"{scratch_dir}/no_outliers").isEmpty()


def test_turnover_counts_and_price_change(spark):
    schema = "city string, id long, price string"
    before = spark.createDataFrame([("Oslo", 1, "$10"), ("Oslo", 2, "$20"), ("Oslo", 3, None), ("Oslo", 4, "$5"), ("Rome", 1, "$7"), ("Bonn", 9, "$1")], schema)
    now = spark.createDataFrame([("Oslo", 1, "$15"), ("Oslo", 2, "$1,020"), ("Oslo", 3, "$9"), ("Oslo", 5, "x"), ("Rome", 1, "$7"), ("Kiel", 9, "$2")], schema)
    got = {r.city: tuple(r)[1:] for r in market.market_turnover(before, now).collect()}
    assert got == {"Oslo": (4, 4, 3, 1, 1, 0.25, 0.25, 2, pytest.approx((0.5 + 50) / 2)), "Rome": (1, 1, 1, 0, 0, 0.0, 0.0, 0, None),
                   "Bonn": (1, 0, 0, 1, 0, 1.0, None, 0, None), "Kiel": (0, 1, 0, 0, 1, None, 1.0, 0, None)}


def test_reviews_of_the_year_before_the_scrape_count(spark):
    day = dt.date(2025, 3, 1)
    listings = spark.createDataFrame([(1, "Oslo", 10.0, 0.5, day), (2, "Oslo", 10.0, None, day), (3, "Oslo", 10.0, 0.5, None), (4, "Oslo", 10.0, 1.0, day)],
                                     "id long, city string, price double, occupancy_rate_proxy double, last_scraped date")
    dates = [(1, day - dt.timedelta(n)) for n in (0, 364, *range(1, 10), *[50] * 9)] + [(1, day - dt.timedelta(365)), (1, day + dt.timedelta(1)), (1, None)]
    reviews = spark.createDataFrame(dates + [(3, day)] + [(4, day)] * 100, "listing_id long, date date")
    got = {r.id: tuple(r)[2:] for r in market.review_based_occupancy(listings, reviews).collect()}
    assert got == {1: (20, 120, 120 / 365, 1200.0, 0.5, pytest.approx(0.5 - 120 / 365)), 2: (0, 0, 0.0, 0.0, None, None),
                   3: (None, None, None, None, 0.5, None), 4: (100, 365, 1.0, 3650.0, 1.0, 0.0)}
