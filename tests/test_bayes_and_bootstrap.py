"""The review classifier against a direct calculation, and bootstrap medians against real resamples."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from staylens.plans.investment import SEGMENT_KEYS, bootstrap_median, median_ranks

WORDS = "clean quiet noisy dirty lovely view parking beach smell broken".split()


def in_train(key):
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) < 0.8 * 16 ** 8


@pytest.mark.parametrize("n", [1, 2, 3, 10, 25])
def test_median_ranks_follow_those_of_resamples(n):
    random_ = np.random.default_rng(1)
    drawn = median_ranks(n, 40_000, random_).mean(axis=1)
    real = np.median(random_.integers(1, n + 1, (40_000, n)), axis=1)
    assert drawn.mean() == pytest.approx(real.mean(), abs=0.02 * n) and drawn.std() == pytest.approx(real.std(), abs=0.02 * n)
    assert np.quantile(drawn, [0.05, 0.95]) == pytest.approx(np.quantile(real, [0.05, 0.95]), abs=1)


def test_bootstrap_of_segments(spark):
    random.seed(5)
    keys = {"city": "Oslo", "neighbourhood_cleansed": "n", "neighbourhood_group_cleansed": None, "property_type": "Loft"}
    values = {2: [random.gauss(1000, 200) for _ in range(101)], 3: [700.0] * 30}
    rows = [(10_000 * beds + i, beds, v) for beds, own in values.items() for i, v in enumerate(own)]
    feasible = spark.createDataFrame(rows, "id long, bedrooms long, annual_revenue double").select("*", *[
        F.lit(v).cast("string").alias(k) for k, v in keys.items()])
    shortlist = spark.createDataFrame([(1, 2), (2, 3)], "rank int, bedrooms long").select("*", *[
        F.lit(v).cast("string").alias(k.removesuffix("_cleansed")) for k, v in keys.items()])
    assert set(SEGMENT_KEYS) <= set(shortlist.columns)
    mixed, constant = sorted(bootstrap_median(feasible, shortlist).collect())
    assert mixed.n == 101 and mixed.boot_p5 <= np.median(values[2]) <= mixed.boot_p95 and mixed.boot_mean == pytest.approx(np.median(values[2]), rel=0.05)
    resampled = np.median(np.random.default_rng(1).choice(values[2], (5000, 101)), axis=1)
    assert mixed.width == pytest.approx(np.diff(np.quantile(resampled, [0.05, 0.95]))[0], rel=0.25)
    assert (constant.n, constant.boot_mean, constant.width) == (30, 700.0, 0.0)
