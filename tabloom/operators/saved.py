"""A model saved together with its preparation, and runs that score a table with a whole folder of them."""

from __future__ import annotations

import importlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators import learn
from tabloom.operators.fitted import Fitted, load_fitted
from tabloom.operators.prepare import Preparation
from tabloom.sources.stores import list_names


@dataclass
class PreparedModel:
    """A classifier with the preparation and the features that it was fitted on."""

    preparation: Preparation
    features: list[str]
    model: object

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """The ``keep`` columns of raw rows and ``p``, the probability of class 1; each row is scored by itself."""
        prepared = self.preparation.transform(df)
        missing = [c for c in self.features if c not in prepared.columns]
        if missing:
            raise ValueError(f"the table lacks {', '.join(missing)}")
        vectors = learn.with_features(prepared, self.features, keep)
        scored = self.model.transform(vectors, name="p") if isinstance(self.model, Fitted) else learn.score(self.model, vectors)
        return scored.select(*keep, "p")

    def save(self, path: str) -> str:
        """Write all parts to ``path``; what they are is written last, so a half-written model isn't taken for one."""
        self.preparation.save(f"{path}/preparation")
        self.model.save(f"{path}/model")
        kind = f"{type(self.model).__module__}:{type(self.model).__qualname__}"
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(kind, self.features)], "kind string, features array<string>").coalesce(1).write.parquet(f"{path}/about")
        return path


def load_model(spark: SparkSession, path: str) -> PreparedModel:
    about = spark.read.parquet(f"{path}/about").first()
    module, name = about["kind"].split(":")
    kind = getattr(importlib.import_module(module), name)
    model = load_fitted(spark, f"{path}/model") if issubclass(kind, Fitted) else kind.load(f"{path}/model")
    return PreparedModel(load_fitted(spark, f"{path}/preparation"), about["features"], model)


def score_with_all(df: DataFrame, keep: Sequence[str], models: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Score ``df`` with every model in the folder ``models``; returns all scores and ``(model, reason)`` of those that failed.

    Each model's scores are written to a folder of their own below ``out``
    before the next one is tried, so one that can't be loaded or used leaves
    the others alone. A failed model has no rows.
    """
    spark, written, failed = df.sparkSession, None, []
    for name in list_names(spark, models):
        try:
            load_model(spark, f"{models}/{name}").score(df, keep).write.parquet(f"{out}/{name}")
        except Exception as error:  # whatever is wrong with one saved model goes to the report
            failed.append((name, f"{type(error).__name__}: {str(error).splitlines()[0] if str(error) else ''}"))
            continue
        scores = spark.read.parquet(f"{out}/{name}").withColumn("model", F.lit(name))
        written = scores if written is None else written.unionByName(scores)
    if written is None:
        written = df.select(*keep, F.lit(0.0).alias("p"), F.lit("").alias("model")).limit(0)
    return written, spark.createDataFrame(failed, "model string, reason string")
