"""Credit models of five kinds: fitted with their own preparation, saved, and used again by a later run."""

from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.scalar import clip
from tabloom.operators import learn
from tabloom.operators.aggregate import string_columns
from tabloom.operators.boost import fit_boosted_votes
from tabloom.operators.encode import TargetRankEncoder
from tabloom.operators.evaluate import auc_and_brier
from tabloom.operators.prepare import fit_preparation
from tabloom.operators.saved import PreparedModel, score_with_all
from tabloom.operators.scale import StandardScaler
from tabloom.operators.split import holdout_flag
from tabloom.plans.common import Job
from tabloom.plans.credit import KEY
from tabloom.session import store_spread
from tabloom.sources.stores import write_predictions

LABEL = "target"
COMMON = dict(featuresCol=learn.FEATURES, labelCol=LABEL)
TREES = {
    "decision_tree": lambda width: DecisionTreeClassifier(**COMMON, maxDepth=15, seed=42),
    "random_forest": lambda width: RandomForestClassifier(**COMMON, numTrees=100, maxDepth=10, seed=42),
}
#: These need features of one scale.
SCALED = {
    "network": lambda width: MultilayerPerceptronClassifier(**COMMON, layers=[width, 100, 2], maxIter=200, seed=42),
    "linear": lambda width: LogisticRegression(**COMMON, regParam=0.01),
}


def fit_credit_models(train: DataFrame, adaboost_rounds: int = 100) -> dict[str, PreparedModel]:
    """A decision tree, random forest, AdaBoost, network and linear model of default, each with its preparation.

    Texts become the rank of their default rate; a level that wasn't seen in
    training comes before all others, and so does a null.
    """
    columns = [c for c in train.columns if c not in (KEY, LABEL)]
    encoder = TargetRankEncoder([c for c in string_columns(train) if c in columns], LABEL)
    fitted = {}
    for steps, models in (([encoder], TREES), ([encoder, StandardScaler(columns)], SCALED)):
        preparation = fit_preparation(train, steps)
        vectors = store_spread(learn.with_features(preparation.transform(train), columns, [LABEL]).withColumn(LABEL, F.col(LABEL).cast("double")))
        for name, make in models.items():
            fitted[name] = PreparedModel(preparation, columns, make(len(columns)).fit(vectors))
        if models is TREES:
            fitted["adaboost"] = PreparedModel(preparation, columns, fit_boosted_votes(vectors, LABEL, rounds=adaboost_rounds))
    return fitted


def _train_rows(job: Job) -> DataFrame:
    return job.tables.application_train.select(*job.tables.application_test.columns, LABEL).where(F.col(LABEL).isNotNull())


def train_single_models(spark: SparkSession, base: str) -> DataFrame:
    """Each kind of model fitted on 70% of the training applicants; AUC and Brier score on the other 30%."""
    job = Job(spark, base, "credit")
    rows = holdout_flag(_train_rows(job), KEY)
    valid, scored = rows.where("is_test").drop("is_test"), None
    for name, model in fit_credit_models(rows.where("NOT is_test").drop("is_test")).items():
        p = model.score(valid, [KEY, LABEL]).withColumn("model", F.lit(name))
        scored = p if scored is None else scored.unionByName(p)
    return auc_and_brier(scored, "p", LABEL, ["model"]).select("model", "auc", "brier", "rows")


def save_credit_models(job: Job) -> DataFrame:
    """First run: fit all models on the training applicants and save them; returns the folder."""
    folder = job.output("models")
    for name, model in fit_credit_models(_train_rows(job)).items():
        model.save(f"{folder}/{name}")
    return job.spark.createDataFrame([(folder,)], "folder string")


def credit_score_saved_models(spark: SparkSession, base: str) -> DataFrame:
    """Second run: default probability of every test applicant by each saved model.

    Writes a CSV file of predictions for each model, and a report of models that
    couldn't be used. Models are fitted only if there are none for these inputs.
    """
    job = Job(spark, base, "credit")
    models = job.materialize("saved_models", lambda: save_credit_models(job)).first()["folder"]
    scores, failed = score_with_all(job.tables.application_test, [KEY], models, job.output("scores"))
    job.write_side(failed, "unusable_models")
    scores = scores.select(KEY, "model", clip(F.col("p"), 0.0, 1.0).alias("p_default"))
    for row in scores.select("model").distinct().collect():
        own = scores.where(F.col("model") == row["model"])
        write_predictions(own, job.output(f"predictions_{row['model']}"), KEY, "p_default", "SK_ID_CURR", "TARGET")
    return scores
