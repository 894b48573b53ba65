"""Exact percentiles of few but huge groups, such as markets or the columns of a table.

Spark's ``percentile`` keeps all distinct values of a group in one task. Here a sketch
first finds narrow bounds around each wanted percentile. Values below the bounds are only
counted, and those within them, a few in ten thousand, are put in order. The results are
those of ``percentile`` to the last digit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranks per group that the sketch tells apart. Smaller groups than a fifth of it are put in order as a whole.
ACCURACY = 50_000


def _value_at(place: Column, below: Column, inside: Column) -> Column:
    """The value at a zero-based place, given how many lie below the sorted (value, n) pairs ``inside``."""
    start = F.struct(below.alias("seen"), F.lit(None).cast("double").alias("value"))

    def step(at: Column, pair: Column) -> Column:
        seen = at["seen"] + pair["n"]
        return F.struct(seen.alias("seen"), F.coalesce(at["value"], F.when(seen > place, pair["value"])).alias("value"))

    return F.aggregate(inside, start, step, lambda at: at["value"])


def exact_percentiles(rows: DataFrame, by: list[str], wanted: dict[str, list[float]], accuracy: int = ACCURACY) -> DataFrame:
    """One row per group of ``by``, with an array of percentiles for each column in ``wanted``.

    Values between two ranks are interpolated, NULLs are left out, and a group without
    values gets a NULL array. ``rows`` is read twice, so costly ones should be stored
    before. The groups' bounds are broadcast: there must be thousands of groups at most."""
    shares = sorted({p for own in wanted.values() for p in own})
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in wanted]))
    long = rows.select(*by, values.alias("_v")).select(*by, "_v.*").where("value is not null")
    keys = [*by, "name"]
    margin = 20 / accuracy
    edges = [min(max(p + side, 0.0), 1.0) for p in shares for side in (-margin, margin)]
    bounds = long.groupBy(keys).agg(F.count("*").alias("_n"), F.percentile_approx("value", edges, accuracy).alias("_edges"))
    bounds = bounds.select(*(F.col(k).alias(f"_{k}") for k in keys), "_n", "_edges")
    placed = long.groupBy(*keys, "value").agg(F.count("*").alias("n")).join(
        F.broadcast(bounds), reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]))
    parts = []
    for i in range(len(shares)):
        whole = F.col("_n") <= accuracy // 5
        low = ~whole & (F.col("value") < F.col("_edges")[2 * i])
        within = ~low & (whole | (F.col("value") <= F.col("_edges")[2 * i + 1]))
        parts += [F.sum(F.when(low, F.col("n")).otherwise(0)).alias(f"_below_{i}"),
                  F.sort_array(F.collect_list(F.when(within, F.struct("value", "n")))).alias(f"_inside_{i}")]
    found = placed.groupBy(keys).agg(F.first("_n").alias("_n"), *parts)

    def percentile(i: int, p: float) -> Column:
        place = (F.col("_n") - 1) * F.lit(p)
        first, last = (_value_at(end, F.col(f"_below_{i}"), F.col(f"_inside_{i}")) for end in (F.floor(place), F.ceil(place)))
        return F.when(first == last, first).otherwise((F.ceil(place) - place) * first + (place - F.floor(place)) * last)

    at = {p: percentile(i, p) for i, p in enumerate(shares)}
    by_name = found.select(*keys, F.array(*at.values()).alias("_all"))
    chosen = [F.first(F.when(F.col("name") == c, F.array(*[F.col("_all")[shares.index(p)] for p in own])), ignorenulls=True).alias(c)
              for c, own in wanted.items()]
    return by_name.groupBy(by).agg(*chosen)
