"""Adaptive boosting: weighted votes of small classification trees.

Each round fits an MLlib tree to weighted rows and then raises the weights of
the rows it got wrong. The weights are a column of the training table, so
every step is a Spark job over the rows; only the trees' single splits and
their votes meet on the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.scalar import double_array
from tabloom.operators.fitted import Fitted
from tabloom.session import cut_lineage, store_spread

CHECKPOINT_ROUNDS = 10


def _split(tree) -> list[float]:
    """``[feature, threshold, class at or below it, class above it]`` of a one-split tree."""
    root = tree._call_java("rootNode")
    if root.subtreeDepth() == 0:
        return [0, 0.0, root.prediction(), root.prediction()]
    return [root.split().featureIndex(), root.split().threshold(), root.leftChild().prediction(),
            root.rightChild().prediction()]


def _vote(values: Column, split: Column) -> Column:
    return F.when(F.get(values, split[0].cast("int")) <= split[1], split[2]).otherwise(split[3])


class BoostedVotes(Fitted):
    """State: ``splits`` (one per round), ``votes`` (their weights) and ``errors`` (their weighted errors)."""

    def transform(self, df: DataFrame, features: str = "features", name: str = "p") -> DataFrame:
        """``df`` plus the share of the votes for class 1."""
        votes, values = self.state["votes"], vector_to_array(F.col(features))
        rounds = F.array(*[double_array([*split, vote]) for split, vote in zip(self.state["splits"], votes)])
        total = F.aggregate(rounds, F.lit(0.0), lambda held, r: held + r[4] * _vote(F.col("_values"), r))
        # the rounding of long sums may pass the ends
        share = F.least(F.greatest(total / F.lit(math.fsum(votes)), F.lit(0.0)), F.lit(1.0))
        return df.withColumn("_values", values).withColumn(name, share).drop("_values")

    def rounds(self, spark: SparkSession) -> DataFrame:
        rows = [(i, e, v) for i, (e, v) in enumerate(zip(self.state["errors"], self.state["votes"]), start=1)]
        return spark.createDataFrame(rows, "round int, weighted_error double, vote double")


def fit_boosted_votes(df: DataFrame, label: str, features: str = "features", rounds: int = 100,
                      seed: int = 42) -> BoostedVotes:
    """Up to ``rounds`` one-split trees; fewer only when a tree makes no error or is no better than chance.

    A tree of weighted error ``e`` votes with ``ln((1 - e) / e)``, and the
    rows it got wrong gain weight by the factor ``(1 - e) / e``.
    """
    data = store_spread(df.select(F.col(features).alias("features"), F.col(label).cast("double").alias("label"),
                                  F.lit(1.0).alias("weight")))
    tree = DecisionTreeClassifier(maxDepth=1, weightCol="weight", seed=seed)
    splits, votes, errors = [], [], []
    for number in range(1, rounds + 1):
        split = _split(tree.fit(data))
        wrong = _vote(vector_to_array("features"), double_array(split)) != F.col("label")
        sums = data.agg(F.sum("weight"), F.sum(F.when(wrong, F.col("weight")).otherwise(0.0))).first()
        error = sums[1] / sums[0] if sums[0] else 0.0
        if error >= 0.5 and splits:
            break
        # a faultless tree outvotes all others together; a first tree no better than chance still gives a score
        vote = math.log((1 - error) / error) if 0 < error < 0.5 else 1.0 + math.fsum(votes)
        splits.append(split)
        votes.append(vote)
        errors.append(error)
        if error == 0 or error >= 0.5:
            break
        # dividing keeps the mean weight at 1
        weight = F.col("weight") * F.when(wrong, 0.5 / error).otherwise(0.5 / (1 - error))
        previous, data = data, data.withColumn("weight", weight)
        data = cut_lineage(data) if number % CHECKPOINT_ROUNDS == 0 else data.persist()
        data.count()
        previous.unpersist()
    data.unpersist()
    return BoostedVotes({"splits": splits, "votes": votes, "errors": errors})
