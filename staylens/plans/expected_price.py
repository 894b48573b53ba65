"""Expected nightly prices: boosted trees that stop by themselves, and a saved model that scores any listing.

Both models are MLlib pipelines that start from the columns of ``pricing_features``, so a
saved one scores new listings without the data it was fitted on.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.plans.pricing import CATEGORICAL, NUMERIC, feature_stages, numeric_medians, regression_metrics
from staylens.session import stored

RATE, DEPTH, MOST_ROUNDS, PATIENCE = 0.06, 8, 300, 10
#: Rounds after which the residuals are written out, so that no plan holds more trees than this.
_STORED_ROUNDS = 10


def feature_model(train: DataFrame) -> PipelineModel:
    """From modelling columns to a vector: training medians for gaps, and indicators of the categories."""
    medians = numeric_medians(train, NUMERIC)
    columns = [*(f"coalesce({c}, '(missing)') AS {c}" for c in CATEGORICAL),
               *(f"coalesce(CAST({c} AS double), {float(medians[c])!r}D) AS {c}" for c in NUMERIC)]
    stages = [SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(CATEGORICAL + NUMERIC)}), {', '.join(columns)} FROM __THIS__")]
    for stage in feature_stages():
        rows = PipelineModel(stages).transform(train)
        stages.append(stage.fit(rows) if hasattr(stage, "fit") else stage)
    return PipelineModel(stages)


def _ensemble(trees: list, train: DataFrame) -> GBTRegressionModel:
    """Trees that were fitted one by one, as a model that MLlib can save."""
    context = train.sparkSession.sparkContext
    jvm, gateway = context._jvm, context._gateway
    models = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    for i, tree in enumerate(trees):
        models[i], weights[i] = tree._java_obj, RATE
    java = jvm.org.apache.spark.ml.regression.GBTRegressionModel(f"boosted_{uuid.uuid4().hex[:12]}", models, weights)
    return GBTRegressionModel(java)


def boost_prices(data: DataFrame, most_rounds: int = MOST_ROUNDS, patience: int = PATIENCE) -> tuple[list[tuple], PipelineModel]:
    """Boosted regression trees of log price, and their errors by round.

    Every round fits a tree to what the rounds before left over. Fitting ends when the
    validation error has had no new low for ``patience`` rounds; test rows are never
    looked at. Returns (round, train_rmse, validation_rmse, chosen) rows and the model of
    the chosen round. ``data`` is the pricing table with its splits."""
    train = data.where("split = 'train'")
    features = feature_model(train)
    mean = train.agg(F.avg("log_price")).first()[0]
    rest = stored(features.transform(data.where("split <> 'test'")).select("split", "features", (F.col("log_price") - mean).alias("rest"))).persist()
    tree = DecisionTreeRegressor(labelCol="rest", maxDepth=DEPTH, seed=42)
    trees, errors, best = [], [], 0
    while len(trees) < most_rounds and (len(trees) - best < patience or not trees):
        trees.append(tree.fit(rest.where("split = 'train'")))
        before, rest = rest, trees[-1].transform(rest).select("split", "features", (F.col("rest") - RATE * F.col("prediction")).alias("rest"))
        rest = (rest if len(trees) % _STORED_ROUNDS else stored(rest)).persist()
        rmse = {r.split: r.rmse for r in rest.groupBy("split").agg(F.sqrt(F.avg(F.col("rest") ** 2)).alias("rmse")).collect()}
        before.unpersist()
        errors.append((rmse["train"], rmse.get("validation", float("inf"))))
        if errors[-1][1] < min((e[1] for e in errors[:-1]), default=float("inf")):
            best = len(trees)
    rest.unpersist()
    add_mean = SQLTransformer(statement=f"SELECT * EXCEPT (prediction), prediction + {mean!r}D AS prediction FROM __THIS__")
    chosen = max(best, 1)
    model = PipelineModel([*features.stages, _ensemble(trees[:chosen], train), add_mean])
    return [(i + 1, *e, i + 1 == chosen) for i, e in enumerate(errors)], model


def held_out_metrics(model: PipelineModel, data: DataFrame) -> DataFrame:
    """R2, RMSE and MAE of a saved model on the test rows."""
    return regression_metrics(model.transform(data.where("split = 'test'")), ["split"]).select("r2", "rmse", "mae")


def fit_expected_price(data: DataFrame) -> PipelineModel:
    """A forest of log price, fitted on the training rows."""
    train = data.where("split = 'train'")
    features = feature_model(train)
    forest = RandomForestRegressor(labelCol="log_price", numTrees=60, maxDepth=8, seed=42).fit(features.transform(train))
    return PipelineModel([*features.stages, forest])


def price_gaps(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Each listing's price, the one expected for what it offers, and how far the price lies above it."""
    scored = model.transform(listings).select("id", "price", F.exp("prediction").alias("expected_price"))
    return scored.withColumn("gap", F.col("price") / F.col("expected_price") - 1)
