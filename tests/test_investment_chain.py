"""The investment study on made-up listings, stage by stage against pandas, and reruns of the cleaning job."""

import numpy as np
import pandas as pd
import pytest
from frames import data_dir

from staylens import jobs
from staylens.plans import investment as I
from staylens.plans.cleaning import DuplicateKeyError


@pytest.fixture(scope="module")
def frame():
    random = np.random.default_rng(3)
    n = 1200
    rows = pd.DataFrame({
        "id": np.arange(n), "city": random.choice(["Hawaii", "Nashville"], n, p=[0.7, 0.3]), "neighbourhood_cleansed": random.choice(["n1", "n2"], n),
        "neighbourhood_group_cleansed": "g", "property_type": random.choice(["Entire loft", "Entire condo", "Castle"], n, p=[0.6, 0.3, 0.1]),
        "room_type": random.choice(["Entire home/apt", "Private room"], n, p=[0.9, 0.1]), "price": random.integers(40, 400, n).astype(float),
        "availability_365": random.integers(0, 366, n), "estimated_occupancy_l365d": random.integers(0, 400, n),
        "occupancy_rate_proxy": random.random(n).round(3), "bathrooms": random.choice([1.0, 2.0], n), "beds": random.integers(1, 4, n),
        "review_scores_rating": random.uniform(4.3, 5, n).round(2), "reviews_per_month": random.random(n).round(2)})
    rows["bedrooms"] = np.where(rows["city"] == "Hawaii", random.integers(0, 3, n), random.integers(2, 4, n))
    rows["estimated_revenue_l365d"] = np.where(random.random(n) < 0.5, 0.0, rows["price"] * 150)
    return rows


@pytest.fixture(scope="module")
def stages(spark, frame):
    feasible = I.feasible_listings(I.listing_economics(spark.createDataFrame(frame))).cache()
    segments = I.candidate_segments(feasible).cache()
    return feasible, segments, I.segment_shortlist(segments).cache()


@pytest.fixture(scope="module")
def expected(frame):
    own = frame.copy()
    booked = own["estimated_occupancy_l365d"].clip(0, 365)
    earned = own["estimated_revenue_l365d"]
    own["occupancy"] = own["occupancy_rate_proxy"]
    own["nightly_price"] = np.where((earned > 0) & (booked > 0), earned / booked.where(booked > 0, 1), own["price"])
    own["annual_revenue"] = np.where(earned > 0, earned, own["price"] * own["occupancy"] * 365)
    rooms = np.where(own["city"] == "Hawaii", own["bedrooms"].between(0, 1), own["bedrooms"].between(2, 4))
    return own[(own["room_type"] == "Entire home/apt") & (own["property_type"] != "Castle") & own["nightly_price"].between(50, 1500)
               & own["annual_revenue"].between(1000, 250000) & rooms]


KEYS = ["city", "neighbourhood_cleansed", "property_type", "bedrooms"]


def test_screen_and_shortlist(stages, expected):
    feasible, segments, shortlist = stages
    for column in ("nightly_price", "annual_revenue"):
        assert {r.id: r[column] for r in feasible.collect()} == pytest.approx(expected.set_index("id")[column].to_dict())
    groups = expected.groupby(KEYS)
    assert segments.count() == len(groups)
    best = groups.agg(n=("id", "count"), rating=("review_scores_rating", "median"), revenue=("annual_revenue", "median"))
    best = best[(best["n"] >= 25) & (best["rating"] >= 4.5)].sort_values("revenue", ascending=False)
    got = shortlist.orderBy("rank").collect()
    assert len(got) >= 3 and [(r.city, r.neighbourhood, r.property_type, r.bedrooms) for r in got] == list(best.index)
    assert [r.rev_p50 for r in got] == pytest.approx(list(best["revenue"]))


def test_comparables_scenarios_and_stress(stages, expected):
    feasible, _, shortlist = stages
    chosen = {r.rank: r for r in shortlist.collect()}
    knn = I.knn_comparables(feasible, shortlist).cache()
    near = knn.toPandas()
    for rank, segment in chosen.items():
        pool = expected[(expected["city"] == segment.city) & (expected["bedrooms"] == segment.bedrooms)]
        own = pool[(pool["neighbourhood_cleansed"] == segment.neighbourhood) & (pool["property_type"] == segment.property_type)]
        aims = {"nightly_price": segment.price_p50, "occupancy": segment.occ_p50, "review_scores_rating": segment.rating_median,
                "reviews_per_month": segment.rpm_median}
        total = 0
        for c in I.KNN_FEATURES:
            spread = pool[c].quantile(0.75) - pool[c].quantile(0.25) or pool[c].std() or 1.0
            total = total + ((own[c] - aims.get(c, pool[c].median())) / spread) ** 2
        order = own.assign(distance=np.sqrt(total)).sort_values(["distance", "annual_revenue", "id"], ascending=[True, False, True]).head(15)
        found = near[near["segment_rank"] == rank].sort_values("neighbour_rank")
        assert list(found["id"]) == list(order["id"]) and list(found["distance"]) == pytest.approx(list(order["distance"]))
        assert set(found["scope"]) == {"neighbourhood_and_type"}
    checked = {r.segment_rank: r for r in I.comparable_validation(knn, shortlist).collect()}
    middle = near.groupby("segment_rank")["annual_revenue"].median()
    assert {k: r.comp_rev_p50 for k, r in checked.items()} == pytest.approx(middle.to_dict())
    assert all(r.supported == (r.comp_rev_p50 >= 0.9 * chosen[k].rev_p50) for k, r in checked.items())
    cases = {(r.segment_rank, r.scenario): r.annual_revenue for r in I.revenue_scenarios(feasible, shortlist).collect()}
    assert {k: v for (k, name), v in cases.items() if name == "moderate"} == pytest.approx({k: r.rev_p50 for k, r in chosen.items()})
    assert I.stress_cases(shortlist).count() == 5 * len(chosen)
    intervals = I.bootstrap_median(feasible, shortlist).collect()
    assert len(intervals) == len(chosen) and all(r.boot_p5 <= chosen[r.segment_rank].rev_p50 <= r.boot_p95 for r in intervals)


def test_reruns_replace_outputs_and_repeated_keys_leave_them(spark, scratch_dir):
    out = f"{scratch_dir}/cleaning"
    first = sorted(map(tuple, jobs.cleaning_run(spark, data_dir("sf0.001"), out).collect()))
    assert sorted(map(tuple, jobs.cleaning_run(spark, data_dir("sf0.001"), out).collect())) == first
    assert spark.read.parquet(f"{out}/master").count() == dict(first)["master"]
    with pytest.raises(DuplicateKeyError):
        jobs.cleaning_run(spark, data_dir("odd"), out)
    assert spark.read.parquet(f"{out}/master").count() == dict(first)["master"]
