"""Gradient-boosted trees that stop when a validation set no longer gains.

Boosting goes round by round: every row's score so far is a column, the slope
of the loss at that score is the label of the next tree, and MLlib fits the
tree. The validation rows are scored in the same pass, so the best round is
known without a second fit. The trees are then put together as MLlib's own
boosted model, which can be saved, applied and asked for importances like any
other.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.session import cut_lineage, store_spread

#: Rounds after which the scores are written out, so that plans stay short and lost executors cost little.
CHECKPOINT_ROUNDS = 20


@dataclass
class Boosting:
    """The model of the best round, and the validation loss of every round that was run."""

    model: GBTClassificationModel | GBTRegressionModel
    losses: list[float]

    @property
    def best_round(self) -> int:
        return self.losses.index(min(self.losses)) + 1


def _logistic(y: Column, score: Column) -> tuple[Column, Column]:
    """Loss and downward slope for a label of 0 or 1, whose probability is 1 / (1 + exp(-2 score))."""
    margin = 2 * F.when(y > 0, score).otherwise(-score)
    # ln(1 + exp(-m)) without overflow
    loss = F.log1p(F.exp(-F.abs(margin))) + F.greatest(-margin, F.lit(0.0))
    return loss, F.when(y > 0, 2.0).otherwise(-2.0) / (1 + F.exp(F.least(margin, F.lit(700.0))))


def _squared(y: Column, score: Column) -> tuple[Column, Column]:
    return F.pow(y - score, 2), y - score


def fit_until_no_gain(df: DataFrame, label: str, validation: str, classify: bool = True,
                      max_rounds: int = 15_000, patience: int = 100, step: float = 0.1, depth: int = 5,
                      subsample: float = 1.0, seed: int = 42) -> Boosting:
    """Boost trees on the rows where ``validation`` is false until the others had no lower loss for ``patience`` rounds.

    ``df`` has its features in the vector ``features``. Rows without a label are left out. ``subsample`` is the share of rows that a
    tree sees. Without validation rows all rounds are run, and the last is kept.
    """
    slopes = _logistic if classify else _squared
    data = df.where(F.col(label).isNotNull()).select("features", F.col(label).cast("double").alias("y"), F.col(validation).alias("out"))
    mean = data.where(~F.col("out")).agg(F.avg("y")).first()[0] or 0.0
    share = min(max(mean, 1e-6), 1 - 1e-6)
    start = math.log(share / (1 - share)) / 2 if classify else mean
    data = store_spread(data.withColumn("score", F.lit(start)))
    # a tree without splits says the same for every row
    trees = [DecisionTreeRegressor(labelCol="score", maxDepth=0).fit(data)]
    losses, best, since = [], float("inf"), 0
    for number in range(1, max_rounds + 1):
        learner = DecisionTreeRegressor(labelCol="slope", predictionCol="change", maxDepth=depth, seed=seed + number)
        rows = data.where(~F.col("out")).withColumn("slope", slopes(F.col("y"), F.col("score"))[1])
        tree = learner.fit(rows.sample(subsample, seed + number) if subsample < 1 else rows)
        previous, data = data, tree.transform(data).withColumn("score", F.col("score") + step * F.col("change")).drop("change")
        data = cut_lineage(data) if number % CHECKPOINT_ROUNDS == 0 else data.persist()
        loss = data.where("out").agg(F.avg(slopes(F.col("y"), F.col("score"))[0])).first()[0]
        previous.unpersist()
        trees.append(tree)
        losses.append(0.0 - number if loss is None else loss)
        best, since = (losses[-1], 0) if losses[-1] < best else (best, since + 1)
        if since >= patience:
            break
    data.unpersist()
    return Boosting(_together(trees[:len(trees) - since], step, classify, df.sparkSession), losses)


def _together(trees: list, step: float, classify: bool, spark: SparkSession) -> GBTClassificationModel | GBTRegressionModel:
    """MLlib's boosted model made of fitted trees: the first one whole, the others with weight ``step``."""
    context = spark.sparkContext
    ml = context._jvm.org.apache.spark.ml
    members = context._gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(trees))
    weights = context._gateway.new_array(context._jvm.double, len(trees))
    for i, tree in enumerate(trees):
        members[i], weights[i] = tree._java_obj, step if i else 1.0
    made, kind = (ml.classification.GBTClassificationModel, GBTClassificationModel) if classify else \
        (ml.regression.GBTRegressionModel, GBTRegressionModel)
    return kind(made(f"boosted_{uuid.uuid4().hex[:12]}", members, weights))
