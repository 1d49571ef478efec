import os
import threading

from pyspark.ml.classification import MultilayerPerceptronClassifier

from tabloom.plans import models
from tabloom.plans.common import Job


def test_churn_train_then_score_round_trip(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    report = models.churn_train_compare_models(spark, base).toPandas()
    assert sorted(report["model"]) == sorted(models.CHURN_REGRESSORS)
    assert report["auc"].between(0, 1).all() and (report["brier"] >= 0).all()

    ranked = models.churn_score_accounts(spark, base).toPandas()
    accounts = spark.read.parquet(os.path.join(base, "churn_accounts.parquet")).select("id").toPandas()
    assert sorted(ranked["id"]) == sorted(accounts["id"])
    assert sorted(ranked["rank"]) == list(range(len(ranked)))
    probs = ranked["Churn_probability"].dropna()
    assert probs.between(0, 1).all()
    ordered = ranked.sort_values("rank")["Churn_probability"].fillna(-1).tolist()
    assert ordered == sorted(ordered, reverse=True)

    job = Job(spark, base, "churn")
    runs = f"{job.folder.rsplit('/v', 1)[0]}/runs"
    by_model = spark.read.parquet(f"{runs}/*/scores_by_model")
    assert sorted(r["model"] for r in by_model.select("model").distinct().collect()) == sorted(models.CHURN_REGRESSORS)
    residuals = models.churn_train_residuals(spark, base).toPandas()
    assert sorted(residuals["model"].unique()) == sorted(models.CHURN_REGRESSORS)
    per_model = residuals.groupby("model")["id"].agg(["count", "nunique"])
    assert (per_model["count"] == per_model["nunique"]).all()
    assert per_model["count"].nunique() == 1


def test_ranked_template_joins_scores_without_a_broadcast(spark, monkeypatch):
    from tabloom.plans import churn
    accounts = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    scores = spark.createDataFrame([("a", 0.2), ("b", 0.9)], "id string, score double")
    joined = []
    monkeypatch.setattr(churn, "global_rank", lambda df, order: joined.append(df) or df)
    churn.ranked_template(accounts, scores)
    assert "SortMergeJoin [id" in joined[0]._jdf.queryExecution().executedPlan().toString()
    assert {r["id"]: r["Churn_prediction"] for r in joined[0].collect()} == {"a": 0, "b": 1, "c": None}


def test_churn_vectors_are_stored_once_for_all_models(spark, monkeypatch):
    from types import SimpleNamespace
    table = spark.createDataFrame([("a", 1, 0.5), ("b", 0, 1.5), ("c", 0, 2.5)], "id string, churn int, x double")
    job = SimpleNamespace(tables=SimpleNamespace(churn_labels=table.where("id != 'c'").select("id", "churn")))
    monkeypatch.setattr(models, "Job", lambda *args: job)
    monkeypatch.setattr(models.ch, "predictor_table", lambda job: (table, {}))
    _, data, cols, _ = models._churn_predictors(spark, "/made-up/accounts")
    assert "Join" not in data._jdf.queryExecution().executedPlan().toString()
    assert cols == ["x"] and {r["id"]: r["label"] for r in data.collect()} == {"a": 1.0, "b": 0.0}


def test_network_layouts_are_fitted_side_by_side(spark, sf001, monkeypatch):
    """Two fits have to be under way at once for either to go on; each keeps the layout and number it was asked for."""
    both, fit = threading.Barrier(2, timeout=60), MultilayerPerceptronClassifier.fit

    def wait_and_fit(self, *args):
        both.wait()
        return fit(self, *args)

    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", wait_and_fit)
    found = {r.layout: r for r in models.network_size_search(spark, sf001, layouts=[[2], [3, 2]], repeats=2).collect()}
    assert {k: r.fits for k, r in found.items()} == {"2": 2, "3-2": 2}
    assert sum(r.best for r in found.values()) == 1 and all(0 <= r.auc_p10 <= r.auc_p90 <= 1 for r in found.values())
