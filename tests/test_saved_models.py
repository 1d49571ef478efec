import os

import pytest
from pyspark.sql import functions as F

from tabloom.operators.evaluate import exact_auc
from tabloom.operators.saved import load_model, score_with_all
from tabloom.plans import saved_models


@pytest.fixture(scope="module")
def applicants(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    test = spark.read.parquet(f"{folder}/application_test.parquet")
    train = spark.read.parquet(f"{folder}/application_train.parquet").select(*test.columns, "target")
    held_out = F.md5(F.concat(F.lit("7:"), F.col("sk_id_curr").cast("string"))).rlike("^[012]")
    return train.where(~held_out), train.where(held_out), test


@pytest.fixture(scope="module")
def folder(applicants, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models"))
    for name, model in saved_models.fit_credit_models(applicants[0], adaboost_rounds=20).items():
        model.save(f"{folder}/{name}")
    return folder


def test_saved_models_find_defaults_of_other_applicants(spark, applicants, folder):
    aucs = {name: exact_auc(load_model(spark, f"{folder}/{name}").score(applicants[1], ["target"]), "p", "target").first()["auc"]
            for name in ("decision_tree", "random_forest", "adaboost", "network", "linear")}
    assert max(aucs.values()) >= 0.6, aucs


def test_a_broken_model_is_reported_and_stops_no_other(spark, applicants, folder, tmp_path):
    model = load_model(spark, f"{folder}/linear")
    broken = str(tmp_path / "models")
    for name in ("decision_tree", "random_forest", "adaboost", "linear"):
        load_model(spark, f"{folder}/{name}").save(f"{broken}/{name}")
    model.features = [*model.features[:-1], "column_of_another_table"]
    model.save(f"{broken}/network")
    (tmp_path / "models" / "unfinished").mkdir()
    odd = applicants[2].limit(1).withColumn("name_income_type", F.lit("made-up level")).withColumn("ext_source_2", F.lit(None).cast("double"))
    test = applicants[2].unionByName(odd.withColumn("sk_id_curr", F.lit(-1).cast("long")))
    scores, failed = score_with_all(test, ["sk_id_curr"], broken, str(tmp_path / "scores"))
    reasons = {r["model"]: r["reason"] for r in failed.collect()}
    assert set(reasons) == {"network", "unfinished"} and "column_of_another_table" in reasons["network"]
    n = test.count()
    found = scores.groupBy("model").agg(F.count("p").alias("n"), F.min("p").alias("low"), F.max("p").alias("high")).collect()
    assert {(r["model"], r["n"]) for r in found} == {(m, n) for m in ("decision_tree", "random_forest", "adaboost", "linear")}
    assert all(0 <= r["low"] <= r["high"] <= 1 for r in found)
    # a row's score doesn't depend on the others
    alone, _ = score_with_all(test.where("sk_id_curr = -1"), ["sk_id_curr"], broken, str(tmp_path / "alone"))
    key = lambda df: {(r["model"], round(r["p"], 12)) for r in df.where("sk_id_curr = -1").collect()}
    assert key(alone) == key(scores)


def test_every_test_applicant_is_scored_by_five_models(spark, sf001):
    found = saved_models.credit_score_saved_models(spark, sf001)
    n = spark.read.parquet(os.path.join(sf001, "application_test.parquet")).count()
    assert found.columns == ["sk_id_curr", "model", "p_default"]
    assert {(r["model"], r["count"]) for r in found.where("p_default BETWEEN 0 AND 1").groupBy("model").count().collect()} == \
        {(m, n) for m in ("decision_tree", "random_forest", "adaboost", "network", "linear")}


def test_models_are_fitted_on_all_cores(spark, applicants, monkeypatch):
    tasks = []

    def seen(vectors, *_, **__):
        tasks.append(vectors.rdd.getNumPartitions())
        raise InterruptedError

    monkeypatch.setattr(saved_models, "TREES", {"first": lambda width: type("Seen", (), {"fit": staticmethod(seen)})})
    with pytest.raises(InterruptedError):
        # a file of one row group is read by one task
        saved_models.fit_credit_models(applicants[0].coalesce(1))
    assert tasks == [spark.sparkContext.defaultParallelism] and tasks[0] > 1
