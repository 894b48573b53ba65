"""Price models that stop by themselves and that are saved, on made-up listings."""

import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from staylens import jobs
from staylens.plans import expected_price


@pytest.fixture(scope="module")
def listings(spark):
    random.seed(2)
    rows = []
    for i in range(400):
        city, size = random.choice(["Oslo", "Rome"]), random.randint(1, 8)
        price = 40 * size * (1.5 if city == "Oslo" else 1) * math.exp(random.gauss(0, 0.1))
        rows.append((i, city, "Private room", "Loft", f"n{i % 7}", size, size // 2, 1.0, size, 2, price if i % 11 else None, None, 12, 5,
                     i % 2 > 0, False, True, False, False, ["train", "train", "train", "validation", "test"][i % 5]))
    return spark.createDataFrame(rows, "id long, city string, room_type string, property_type string, neighbourhood_cleansed string, accommodates long, "
                                 "bedrooms long, bathrooms double, beds long, minimum_nights long, price double, host_tenure_years double, name_length int, "
                                 "amenity_count int, pool boolean, parking boolean, wifi boolean, hot_tub boolean, superhost boolean, split string"
                                 ).withColumn("log_price", F.log("price")).cache()


def test_boosting_stops_after_its_best_round(spark, listings, scratch_dir, monkeypatch):
    monkeypatch.setattr(expected_price, "RATE", 0.5)
    data = listings.where("price is not null")
    rounds = sorted(jobs.price_boosting_run(data, f"{scratch_dir}/boosting").collect())
    best = min(rounds, key=lambda r: r.validation_rmse)
    assert [r.round for r in rounds if r.chosen] == [best.round] and len(rounds) == best.round + expected_price.PATIENCE
    # The saved model is that of the chosen round.
    scored = PipelineModel.load(f"{scratch_dir}/boosting/model").transform(data)
    for split, rmse in (("train", best.train_rmse), ("validation", best.validation_rmse)):
        found = scored.where(F.col("split") == split).agg(F.sqrt(F.avg((F.col("log_price") - F.col("prediction")) ** 2))).first()[0]
        assert found == pytest.approx(rmse)
    assert spark.read.parquet(f"{scratch_dir}/boosting/test_metrics").first().r2 > 0.5


def test_every_listing_gets_an_expected_price(listings, scratch_dir):
    found = jobs.price_benchmark_run(listings.where("price is not null"), listings.drop("split"), f"{scratch_dir}/benchmark").collect()
    assert len(found) == 400 and all(0 < r.expected_price < math.inf and (r.gap is None) == (r.price is None) for r in found)
    assert all(r.gap == pytest.approx(r.price / r.expected_price - 1) for r in found if r.price)
