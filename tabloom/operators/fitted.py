"""Base of fitted transforms: model-sized state that is saved, reloaded and applied.

``fit`` runs Spark aggregations and keeps only their small result (a few
numbers per column). ``transform`` is a lazy projection. ``save`` writes the
state as a one-row Parquet table beside the model's class name, so a scoring
run can reload it with ``load_fitted`` and get the same columns and values.
"""

from __future__ import annotations

import importlib
import json

from pyspark.sql import DataFrame, SparkSession


class Fitted:
    """A fitted transform whose whole state is ``self.state`` (JSON-serialisable)."""

    def __init__(self, state: dict):
        self.state = state

    def transform(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def store_tables(self, path: str) -> None:
        """Write what is too large for the state to ``path``, and note in the state where it is."""

    def save(self, path: str) -> str:
        self.store_tables(f"{path}_tables")
        spark = SparkSession.getActiveSession()
        kind = f"{type(self).__module__}:{type(self).__qualname__}"
        spark.createDataFrame([(kind, json.dumps(self.state))], "kind string, state string") \
            .coalesce(1).write.mode("errorifexists").parquet(path)
        return path


def load_fitted(spark: SparkSession, path: str) -> Fitted:
    row = spark.read.parquet(path).first()
    module, name = row["kind"].split(":")
    cls = getattr(importlib.import_module(module), name)
    return cls(json.loads(row["state"]))
