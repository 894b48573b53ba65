"""Room types guessed from the listings most like a given one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.neighbours import nearest_neighbours

FEATURES = ["accommodates", "bedrooms", "bathrooms", "beds", "log_price"]
NEIGHBOURS = 5


def standardised(data: DataFrame, train: DataFrame, features: list[str]) -> DataFrame:
    """Features with gaps filled by the training mean, as z-scores of the training rows; constants become 0."""
    means = train.agg(*[F.avg(c).alias(c) for c in features]).first()
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(means[c]), F.lit(0.0)) for c in features}
    spread = train.agg(*[F.stddev_pop(x).alias(c) for c, x in filled.items()]).first()
    return data.withColumns({c: (x - (means[c] or 0.0)) / F.lit(spread[c]) if spread[c] else F.lit(0.0) for c, x in filled.items()})


def majority(labels: Column) -> Column:
    """The most frequent label of an array; of equally frequent ones, the one that comes first."""
    votes = F.transform(labels, lambda x, i: F.struct(F.size(F.filter(labels, lambda y: y == x)).alias("n"), (-i).alias("first"), x.alias("label")))
    return F.array_max(votes)["label"]


def room_type_knn(data: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Each test listing's room type, and the one most of its ``k`` nearest training listings have.

    Near means alike in capacity, rooms and log price. A tie goes to the type of the
    nearest neighbour among those tied. ``data`` is the pricing table with its splits."""
    train = data.where(F.col("split") == "train")
    rows = standardised(data, train, FEATURES)
    test = rows.where(F.col("split") == "test")
    near = nearest_neighbours(test, rows.where(F.col("split") == "train"), FEATURES, k)
    votes = (near.select("id", F.posexplode("neighbours").alias("place", "near")).select("id", "place", F.col("near.id").alias("other"))
             .join(train.select(F.col("id").alias("other"), F.col("room_type").alias("label")), "other")
             .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "label")))["label"].alias("labels")))
    return test.select("id", "room_type").join(votes, "id").select("id", "room_type", majority(F.col("labels")).alias("predicted_room_type"))
