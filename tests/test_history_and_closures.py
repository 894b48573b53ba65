"""Listing versions over several scrapes, and closures without host blocks, on made-up rows."""

import datetime as dt
import random

import pytest

from staylens import jobs
from staylens.plans import closures
from staylens.sources.versioned import VersionedTable

DAY = dt.date(2025, 1, 1)


def scrape(spark, rows):
    return spark.createDataFrame([(i, "Oslo" if i < 90 else "Rome", 7, "Private room", price, 2, "t", day) for i, price, day in rows],
                                 "id long, city string, host_id long, room_type string, price string, minimum_nights long, instant_bookable string, last_scraped string")


@pytest.fixture
def markets(spark):
    return spark.createDataFrame([("Oslo", dt.date(2025, 4, 1))], "city string, scrape_date date")


def versions(table):
    return sorted((r.id, r.status, r.price, str(r.valid_from), r.valid_to and str(r.valid_to)) for r in table.read().collect())


def test_versions_follow_the_scrapes(spark, markets, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/versions")
    assert table.read() is None
    jobs.scrape_refresh_run(table, scrape(spark, [(1, "$10", "2025-01-01"), (2, None, "2025-01-01"), (3, "$5", "2025-01-01"), (4, "$8", "2025-01-01"),
                                                  (95, "$9", "2025-01-01")]), markets)
    newer = scrape(spark, [(1, "$12", "2025-04-01"), (2, None, "2025-04-01"), (4, "$9", "2025-01-01"), (5, "$1", "2025-04-01")])
    jobs.scrape_refresh_run(table, newer, markets)
    expected = [(1, "current", 12.0, "2025-04-01", None), (1, "replaced", 10.0, "2025-01-01", "2025-04-01"), (2, "current", None, "2025-01-01", None),
                (3, "gone", 5.0, "2025-01-01", "2025-04-01"), (4, "current", 8.0, "2025-01-01", None), (5, "current", 1.0, "2025-04-01", None),
                (95, "gone", 9.0, "2025-01-01", None)]
    assert versions(table) == expected
    jobs.scrape_refresh_run(table, newer, markets)
    assert versions(table) == expected
    # A listing that had gone comes back.
    jobs.scrape_refresh_run(table, newer.union(scrape(spark, [(3, "$5", "2025-07-01")])), markets)
    assert [v for v in versions(table) if v[0] == 3] == [(3, "current", 5.0, "2025-07-01", None), (3, "replaced", 5.0, "2025-01-01", "2025-04-01")]


def test_a_stopped_load_leaves_the_table_whole(spark, markets, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/stopped")
    first = scrape(spark, [(i, "$10", "2025-01-01") for i in range(50)])
    jobs.scrape_refresh_run(table, first, markets)
    before = versions(table)
    with pytest.raises(Exception, match="stopped here"):
        table.replace(table.read().selectExpr("*", "if(id = 40, raise_error('stopped here'), 1) extra").repartition(4, "id"))
    assert versions(table) == before
    jobs.scrape_refresh_run(table, first, markets)
    assert versions(table) == before


def calendar(spark, nights):
    return spark.createDataFrame([("Oslo", i, DAY + dt.timedelta(n), open_) for i, n, open_ in nights], "city string, listing_id long, date date, available boolean")


def test_a_year_with_one_long_closure(spark):
    closed = {*range(20, 120)} | {n for n in range(150, 364, 4)}
    closed = {*range(20, 120), *sorted(closed - {*range(20, 120)})[:53]}
    row = closures.adjusted_occupancy(closures.night_runs(calendar(spark, [(1, n, n not in closed) for n in range(365)]))).first()
    assert (row.nights, row.closed_nights, row.longest_run, row.blocked_nights) == (365, 153, 100, 100)
    assert (row.raw_occupancy, row.adjusted_occupancy) == (153 / 365, 53 / 265)


def test_runs_equal_those_of_a_walk_through_the_nights(spark):
    random.seed(4)
    nights = [(i, n, random.random() < i / 12) for i in range(12) for n in range(300) if random.random() < 0.98]
    nights += random.choices(nights, k=200) + [(3, 5, True), (3, 5, False), (50, 1, False)]
    runs = closures.night_runs(calendar(spark, nights))
    got = {r.listing_id: tuple(r)[2:6] for r in closures.adjusted_occupancy(runs, 20).collect()}
    for listing in {i for i, *_ in nights}:
        opened = {}
        for i, n, open_ in nights:
            if i == listing:
                opened[n] = opened.get(n, False) or open_
        lengths, last = [], None
        for n in sorted(opened):
            if not opened[n]:
                lengths = lengths[:-1] + [lengths[-1] + 1] if last == n - 1 else [*lengths, 1]
                last = n
        assert got[listing] == (len(opened), sum(lengths), max(lengths, default=0), sum(x for x in lengths if x >= 20))
    assert all((r.last_night - r.first_night).days + 1 == r.nights for r in runs.collect())
