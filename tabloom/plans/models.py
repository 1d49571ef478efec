"""Training jobs: fold models, early stopping, model comparisons, layout search, scoring and clustering.

All estimators are MLlib's, but for adaptive boosting, which weighs rounds of
MLlib trees. Gradient-boosted trees and the multilayer perceptron stand in
for the other boosting libraries and network models. Predictions,
out-of-fold scores and blends stay DataFrames; only fitted models, fold
scores and importances (model-sized) reach the driver.
"""

from __future__ import annotations

import warnings

from pyspark.ml.classification import GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler as VectorScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, GBTRegressionModel, LinearRegression,
                                   LinearRegressionModel, RandomForestRegressor, DecisionTreeRegressionModel,
                                   RandomForestRegressionModel)
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.scalar import clip
from tabloom.operators import cluster, learn
from tabloom.operators.aggregate import string_columns
from tabloom.operators.boost import BoostedVotes, fit_boosted_votes
from tabloom.operators.encode import TargetRankEncoder
from tabloom.operators.evaluate import auc_and_brier, blend_long, rmse
from tabloom.operators.fitted import load_fitted
from tabloom.operators.gradient import fit_until_no_gain
from tabloom.operators.prepare import Preparation, fit_preparation
from tabloom.operators.rowstats import array_stats, consecutive_gaps, row_array
from tabloom.operators.quantiles import global_rank
from tabloom.operators.scale import QuantileTransformer
from tabloom.operators.split import greedy_group_folds, holdout_flag, stratified_folds
from tabloom.plans import churn as ch
from tabloom.plans import value as val
from tabloom.plans.common import Job
from tabloom.plans.credit import KEY, _stacked, encode_scale_model, engineer_features, feature_table
from tabloom.plans.evaluation import hex_fold
from tabloom.plans.features import quantile_transform_sql
from tabloom.session import cut_lineage
from tabloom.sources.stores import write_csv, write_predictions
from tabloom.sources.tables import VALUE_COLUMNS

FOLDS = list(range(10))
LABEL = "target"
ID_COLUMNS = [KEY, LABEL, "is_train"]

# The two boosted-tree families of the credit job: deeper trees, and shallower
# trees on row and feature subsamples.
CREDIT_FAMILIES = {
    "gbt_deep": dict(maxIter=40, maxDepth=5, stepSize=0.1, seed=42),
    "gbt_sampled": dict(maxIter=40, maxDepth=3, stepSize=0.1, subsamplingRate=0.8, featureSubsetStrategy="sqrt",
                        seed=7),
}
ADABOOST_ROUNDS = 100
PATIENCE = 100
EARLY_STOP_ROUNDS = 250
NETWORK_LAYOUTS = [[8], [16], [16, 8]]
NETWORK_REPEATS = 5


def _classifier(params: dict):
    return lambda: GBTClassifier(featuresCol=learn.FEATURES, labelCol=LABEL, **params)


# ---------------------------------------------------------------- credit

def with_stored_folds(train: DataFrame) -> DataFrame:
    """``train`` plus ``fold``, stored once: every fold model reads it, and none repeats the join behind it.

    Spark takes feature vectors for much smaller than they are and would
    send them all through the driver as a broadcast, so it is told to sort and merge.
    """
    folds = stratified_folds(train.select(KEY, LABEL), KEY, LABEL).select(KEY, "fold")
    return cut_lineage(train.join(folds.hint("merge"), KEY))


def credit_model_table(job: Job, with_children: bool = True) -> DataFrame:
    """Engineered applications (with the child roll-ups when asked), label-coded and robust-scaled; stored."""
    name = "model_table" if with_children else "application_model_table"

    def build():
        source = feature_table(job) if with_children else _stacked(job)
        engineered = engineer_features(source)
        encoder, scaler = encode_scale_model(engineered)
        encoder.save(job.output(f"{name}_label_codes"))
        scaler.save(job.output(f"{name}_robust_scaling"))
        return scaler.transform(encoder.transform(engineered))
    return job.materialize(name, build)


def credit_vectors(job: Job, with_children: bool = True) -> tuple[DataFrame, list[str]]:
    table = credit_model_table(job, with_children)
    cols = learn.feature_columns(table, ID_COLUMNS)
    return learn.with_features(table, cols, ID_COLUMNS), cols


def fold_training(job: Job, train: DataFrame, test: DataFrame, columns: list[str], families: dict = CREDIT_FAMILIES,
                  write: bool = True) -> DataFrame:
    """Ten stratified fold models per family; returns ``(sk_id_curr, p_default)`` for ``test``.

    Within a family the fold models' test predictions are averaged with
    weights equal to each fold's squared validation AUC; the families are
    then blended with weights equal to their mean fold AUC. The weights are
    fold-sized tables, joined by broadcast. Writes per-fold AUC, per-fold
    importances and one prediction file per family and for the blend.
    """
    train, test = with_stored_folds(train), cut_lineage(test)
    family_predictions = []
    for name, params in families.items():
        models = learn.fit_fold_models(_classifier(params), train, "fold", LABEL, FOLDS)
        oof, tst = learn.fold_predictions(models, train, test, KEY, "fold")
        scores = job.spark.createDataFrame(
            [(r["fold"], r["auc"]) for r in learn.fold_scores(oof, train, KEY, LABEL).collect()],
            "fold int, auc double")
        weights = scores.select("fold", (F.col("auc") * F.col("auc")).alias("w"))
        blended = blend_long(tst.join(F.broadcast(weights), "fold"), KEY, "p", "w")
        # stored, so that the files and the blend don't score the rows with all fold models again
        pred = cut_lineage(blended.select(KEY, F.col("weighted_blend").alias("p"), F.lit(name).alias("family")))
        family_auc = scores.agg(F.avg("auc")).first()[0]
        family_predictions.append(pred.withColumn("w", F.lit(family_auc if family_auc is not None else 1.0)))
        if write:
            job.write_side(scores.withColumnRenamed("auc", "fold_auc").withColumn("family", F.lit(name)),
                           f"fold_auc_{name}")
            imp = job.spark.createDataFrame(learn.importances(models, columns), "feature string, fold int, importance double")
            job.write_side(imp, f"importance_{name}")
            write_predictions(pred, job.output(f"predictions_{name}"), KEY, "p", "SK_ID_CURR", "TARGET")
    both = family_predictions[0]
    for p in family_predictions[1:]:
        both = both.unionByName(p)
    blend = blend_long(both, KEY, "p", "w").select(KEY, clip(F.col("weighted_blend"), 0.0, 1.0).alias("p_default"))
    if write:
        write_predictions(blend, job.output("predictions_blend"), KEY, "p_default", "SK_ID_CURR", "TARGET")
    return blend


def credit_fold_training(spark: SparkSession, base: str) -> DataFrame:
    job = Job(spark, base, "credit")
    vectors, cols = credit_vectors(job)
    return fold_training(job, vectors.where("is_train"), vectors.where("NOT is_train"), cols)


def _application_split(spark: SparkSession, base: str):
    job = Job(spark, base, "credit")
    vectors, cols = credit_vectors(job, with_children=False)
    train = holdout_flag(vectors.where("is_train"), KEY)
    return job, train.where("NOT is_test"), train.where("is_test"), cols


def adaboost_preparation(train: DataFrame) -> tuple[Preparation, list[str]]:
    """Texts coded by the rank of their default rate, which gives single splits an order to cut; and the feature list."""
    shared = [c for c in train.columns if c not in ID_COLUMNS]
    text = [c for c in string_columns(train) if c in shared]
    return fit_preparation(train, [TargetRankEncoder(text, LABEL)]), shared


def fit_adaboost(train: DataFrame, rounds: int = ADABOOST_ROUNDS) -> tuple[Preparation, list[str], BoostedVotes]:
    prepare, cols = adaboost_preparation(train)
    vectors = learn.with_features(prepare.transform(train), cols, [LABEL])
    return prepare, cols, fit_boosted_votes(vectors.where(F.col(LABEL).isNotNull()), LABEL, rounds=rounds)


def train_adaboost(spark: SparkSession, base: str) -> DataFrame:
    """Adaptive boosting of credit default; scores the test applicants with the saved and reloaded model."""
    job = Job(spark, base, "credit")
    test = job.tables.application_test
    train = job.tables.application_train.select(*test.columns, LABEL)
    prepare, cols, model = fit_adaboost(train)
    job.write_side(model.rounds(spark), "adaboost_rounds")
    prepare = load_fitted(spark, prepare.save(job.output("adaboost_preparation")))
    model = load_fitted(spark, model.save(job.output("adaboost_model")))
    vectors = learn.with_features(prepare.transform(test), cols, [KEY])
    return model.transform(vectors, name="p_default").select(KEY, "p_default")


def train_early_stopping(spark: SparkSession, base: str, rounds: int = EARLY_STOP_ROUNDS, patience: int = PATIENCE) -> DataFrame:
    """Boost on 70% of the training applicants until the others had no gain for ``patience`` rounds; or for ``rounds`` rounds; the best one judges them."""
    job, fit_rows, valid, _ = _application_split(spark, base)
    found = fit_until_no_gain(fit_rows.unionByName(valid), LABEL, "is_test", depth=3, max_rounds=rounds, patience=patience)
    found.model.save(job.output("early_stopped_model"))
    auc = auc_and_brier(learn.score(found.model, valid), "p", LABEL, []).first()
    return spark.createDataFrame([(len(found.losses), found.best_round, min(found.losses), auc["auc"], auc["brier"])],
                                 "rounds_run int, best_round int, best_loss double, auc double, brier double")


def cross_validate_predictions(spark: SparkSession, base: str) -> DataFrame:
    """One logistic model per stratified fold: out-of-fold predictions for training rows, fold means for test rows."""
    job = Job(spark, base, "credit")
    vectors, _ = credit_vectors(job, with_children=False)
    train, test = with_stored_folds(vectors.where("is_train")), cut_lineage(vectors.where("NOT is_train"))

    def make():
        return LogisticRegression(featuresCol=learn.FEATURES, labelCol=LABEL, maxIter=50)

    models = learn.fit_fold_models(make, train, "fold", LABEL, FOLDS)
    oof, tst = learn.fold_predictions(models, train, test, KEY, "fold")
    job.write_side(learn.fold_scores(oof, train, KEY, LABEL), "fold_scores")
    test_mean = learn.mean_over_folds(tst, KEY, "prediction").select(
        KEY, F.lit(False).alias("is_train"), F.lit(None).cast("int").alias("fold"), "prediction")
    return oof.select(KEY, F.lit(True).alias("is_train"), F.col("fold").cast("int"), F.col("p").alias("prediction")) \
        .unionByName(test_mean)


def importance_across_folds(spark: SparkSession, base: str) -> DataFrame:
    """``(feature, fold, log_importance, mean_log_importance)`` from ten boosted fold models."""
    job = Job(spark, base, "credit")
    vectors, cols = credit_vectors(job, with_children=False)
    train = with_stored_folds(vectors.where("is_train"))
    models = learn.fit_fold_models(_classifier(dict(maxIter=10, maxDepth=4, seed=42)), train, "fold", LABEL, FOLDS)
    long = spark.createDataFrame(learn.importances(models, cols), "feature string, fold int, importance double")
    long = long.withColumn("log_importance", F.log1p("importance"))
    means = long.groupBy("feature").agg(F.avg("log_importance").alias("mean_log_importance"))
    return long.join(means, "feature").select("feature", "fold", "log_importance", "mean_log_importance")


# ---------------------------------------------------------------- churn

def _churn_predictors(spark: SparkSession, base: str):
    job = Job(spark, base, "churn")
    table, paths = ch.predictor_table(job)
    # cleaning fills missing labels too, but only known ones may teach or judge a model
    table = table.join(job.tables.churn_labels.select(ch.KEY), ch.KEY, "left_semi")
    cols = learn.feature_columns(table, [ch.KEY, "churn"])
    labelled = table.withColumn("label", F.when(F.col("churn") >= 0.5, 1.0).otherwise(0.0))
    vectors = learn.with_features(labelled, cols, [ch.KEY, "label"])
    # stored, as every fit and every score reads it
    return job, cut_lineage(holdout_flag(vectors, ch.KEY)), cols, paths


def network_size_search(spark: SparkSession, base: str, layouts=NETWORK_LAYOUTS,
                        repeats: int = NETWORK_REPEATS) -> DataFrame:
    """Each hidden layout refitted ``repeats`` times on one 70/30 split of standardised predictors.

    Returns the mean and percentiles of AUC and Brier score per layout; best by median AUC.
    """
    job, data, cols, _ = _churn_predictors(spark, base)
    raw = data.withColumnRenamed(learn.FEATURES, "_raw")
    scaler = VectorScaler(inputCol="_raw", outputCol=learn.FEATURES, withMean=True).fit(raw.where("NOT is_test"))
    data = cut_lineage(scaler.transform(raw).drop("_raw"))  # read by every fit
    fit_rows, valid = data.where("NOT is_test"), data.where("is_test")

    def fit(hidden: list[int], seed: int):
        return MultilayerPerceptronClassifier(featuresCol=learn.FEATURES, labelCol="label", layers=[len(cols), *hidden, 2],
                                              maxIter=100, seed=seed).fit(fit_rows)

    wanted = [(hidden, r) for hidden in layouts for r in range(repeats)]
    results = None
    for (hidden, r), model in zip(wanted, learn.fit_at_once(fit, wanted)):
        name = "-".join(str(h) for h in hidden)
        pred = learn.score(model, valid).select("p", "label")
        s = auc_and_brier(pred, "p", "label", []).select(F.lit(name).alias("layout"), F.lit(r).alias("fit"), "auc", "brier")
        results = s if results is None else results.unionByName(s)
    fits = job.write_side(results, "network_fits")
    table = spark.read.parquet(fits)
    summary = table.groupBy("layout").agg(
        F.count(F.lit(1)).alias("fits"),
        *[e for m in ("auc", "brier") for e in (F.avg(m).alias(f"{m}_mean"), *[
            F.percentile(F.col(m), p).alias(f"{m}_p{int(p * 100):02d}") for p in (0.1, 0.25, 0.5, 0.75, 0.9)])])
    best = summary.orderBy(F.col("auc_p50").desc_nulls_last(), "layout").first()["layout"]
    return summary.withColumn("best", F.col("layout") == F.lit(best))


CHURN_REGRESSORS = {
    "linear": (lambda: LinearRegression(featuresCol=learn.FEATURES, labelCol="label"), LinearRegressionModel),
    "decision_tree": (lambda: DecisionTreeRegressor(featuresCol=learn.FEATURES, labelCol="label", seed=42),
                      DecisionTreeRegressionModel),
    "random_forest": (lambda: RandomForestRegressor(featuresCol=learn.FEATURES, labelCol="label", numTrees=100,
                                                    seed=42), RandomForestRegressionModel),
    "boosted_trees": (lambda: GBTRegressor(featuresCol=learn.FEATURES, labelCol="label", maxIter=50, seed=42),
                      GBTRegressionModel),
}


def churn_train_compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Four regressors on a 30% hold-out (AUC, Brier of clipped scores, RMSE); refit on all rows and save.

    The best model by hold-out AUC, the fitted transforms and the feature
    list are recorded as the scoring bundle of this input.
    """
    job, data, cols, paths = _churn_predictors(spark, base)
    fit_rows, valid = data.where("NOT is_test"), data.where("is_test")
    reports = None
    for name, (make, _) in CHURN_REGRESSORS.items():
        pred = learn.score(make().fit(fit_rows), valid, regression=True).select("p", "label")
        pred = pred.withColumn("p_clip", clip("p", 0.0, 1.0))
        pred = pred.withColumn("_k", F.lit(name))
        r = auc_and_brier(pred, "p_clip", "label", ["_k"]).join(rmse(pred, "p", "label", ["_k"]).drop("rows"), "_k")
        reports = r if reports is None else reports.unionByName(r)
    report = spark.read.parquet(job.write_side(reports.withColumnRenamed("_k", "model"), "model_report"))
    best = report.orderBy(F.col("auc").desc_nulls_last(), "model").first()["model"]
    saved, residuals = {}, None
    for name, (make, _) in CHURN_REGRESSORS.items():
        path = job.output(f"model_{name}")
        model = make().fit(data)
        model.write().save(path)
        saved[name] = path
        # residuals are prediction minus truth on the rows the refit saw
        r = learn.score(model, data, regression=True).select(
            ch.KEY, F.lit(name).alias("model"), (F.col("p") - F.col("label")).alias("residual"))
        residuals = r if residuals is None else residuals.unionByName(r)
    residuals.write.partitionBy("model").parquet(job.output("residuals"))
    bundle = [("model", saved[best]), ("model_kind", best), ("features", ",".join(cols)), *paths.items(),
              *[(f"saved:{name}", path) for name, path in saved.items()], ("residuals", job.output("residuals"))]
    job.stage("scoring_bundle").write(spark.createDataFrame(bundle, "item string, value string"))
    return report.select("model", "auc", "brier", "rmse", "rows")


def churn_train_residuals(spark: SparkSession, base: str) -> DataFrame:
    """Prediction minus truth of every compared churn model on the rows its final refit saw."""
    job = Job(spark, base, "churn")
    stage = job.stage("scoring_bundle")
    bundle = {r["item"]: r["value"] for r in stage.read().collect()} if stage.exists() else {}
    if "residuals" not in bundle:
        churn_train_compare_models(spark, base)
        bundle = {r["item"]: r["value"] for r in stage.read().collect()}
    return spark.read.parquet(bundle["residuals"]).select(ch.KEY, "model", "residual")


def churn_feature_importance(spark: SparkSession, base: str, model: str = "boosted_trees") -> DataFrame:
    """Churn predictors ranked by total gain of the saved boosted-tree model, with split counts and gain shares."""
    job = Job(spark, base, "churn")
    stage = job.stage("scoring_bundle")
    if not stage.exists():
        churn_train_compare_models(spark, base)
    bundle = {r["item"]: r["value"] for r in stage.read().collect()}
    table = learn.split_importance(spark, bundle[f"saved:{model}"], bundle["features"].split(","))
    return global_rank(table, [F.col("total_gain").desc(), F.col("splits").desc(), F.col("feature").asc()])


def score_saved_models(bundle: dict[str, str], vectors: DataFrame, path: str) -> list[str]:
    """Score ``vectors`` with every saved model of the bundle, one partition of ``path`` per model.

    A model fitted on another number of features is skipped with a warning,
    any other failure stops the run; the names of the models written are returned.
    """
    written, width = [], len(bundle["features"].split(","))
    for item, model_path in sorted(bundle.items()):
        if not item.startswith("saved:"):
            continue
        name = item.split(":", 1)[1]
        model = CHURN_REGRESSORS[name][1].load(model_path)
        if model.numFeatures != width:
            warnings.warn(f"{name} takes {model.numFeatures} features, not {width}; it is left out", stacklevel=2)
            continue
        scored = learn.score(model, vectors, regression=True)
        scored.select(ch.KEY, F.col("p").alias("score")).write.parquet(f"{path}/model={name}")
        written.append(name)
    return written


def churn_score_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Scores the accounts with the saved transforms and model; writes the ranked template."""
    job = Job(spark, base, "churn")
    stage = job.stage("scoring_bundle")
    if not stage.exists():
        churn_train_compare_models(spark, base)
    bundle = {r["item"]: r["value"] for r in stage.read().collect()}
    model = CHURN_REGRESSORS[bundle["model_kind"]][1].load(bundle["model"])
    recency, codes = load_fitted(spark, bundle["recency"]), load_fitted(spark, bundle["codes"])
    clean_rules = load_fitted(spark, bundle["clean_rules"])
    t = job.tables
    typed = ch.ingest_accounts(t.churn_accounts)
    unlabelled = t.churn_accounts.select(ch.KEY).withColumn("churn", F.lit(None).cast("int")).where(F.lit(False))
    sample = ch.training_sample(typed, ch.price_means(t.price_history), unlabelled)
    predictors = ch.build_predictors(clean_rules.transform(sample), recency, codes)
    # stored before scoring: the prepared table is reused and the scoring plan stays short
    predictors = job.stage("scoring_predictors").write(predictors)
    vectors = learn.with_features(predictors, bundle["features"].split(","), [ch.KEY])
    scores = learn.score(model, vectors, regression=True).select(ch.KEY, F.col("p").alias("score"))
    score_saved_models(bundle, vectors, job.output("scores_by_model"))
    ranked = ch.ranked_template(t.churn_accounts, scores)
    write_csv(ranked, job.output("scored_template"))
    return ranked


# ---------------------------------------------------------------- value

def value_features(values: DataFrame) -> DataFrame:
    """``id``, ``log_target`` and the 77 raw features of each row, none of them null.

    ``row_*`` and ``gap_*`` are statistics of the positive log values and of
    their consecutive gaps, ``epd_1`` to ``epd_19`` histogram shares over the
    range of the training targets (all 0 where no row has a target), and
    ``match_*`` summarise the values that other rows leak. All but the matches
    come from the row itself, so they are one projection without a join.
    """
    span = values.agg(F.min("target").alias("lo"), F.max("target").alias("hi")).first()
    shares = (F.array_repeat(F.lit(0.0), val.BINS) if span["lo"] is None
              else val.histogram_shares(span["lo"], span["hi"]))
    kept = [val.KEY, "log_target", "_logs", "_shares"]
    base = values.select(val.KEY, F.when(F.col("target").isNotNull(), F.log1p("target")).alias("log_target"),
                         val.positive_logs().alias("_logs"), shares.alias("_shares"))

    def prefixed(stats: DataFrame, prefix: str, keep: list[str]) -> tuple[DataFrame, list[str]]:
        names = {c: f"{prefix}{c}" for c in stats.columns if c not in keep}
        return stats.withColumnsRenamed(names), list(names.values())

    rows, row_names = prefixed(array_stats(base, F.col("_logs"), kept), "row_", kept)
    kept += row_names
    gaps, gap_names = prefixed(array_stats(rows, consecutive_gaps(F.col("_logs")), kept, with_count=False), "gap_", kept)
    own = gaps.select(val.KEY, "log_target", *[F.col(c).cast("double").alias(c) for c in row_names + gap_names],
                      *[F.col("_shares")[k].alias(f"epd_{k + 1}") for k in range(val.BINS)])
    matched = val.match_summary(val.matches(values), val.KEY)
    return own.join(matched.withColumn("match_count", F.col("match_count").cast("double")), val.KEY)


CLUSTER_LEAVES = 128
N_CLUSTERS = 12
HEIGHT_CURVE_KS = list(range(1, 101))


def _leaf_assignments(values: DataFrame, leaves: int, seed: int):
    """Rows with their leaf under two representations, and Ward trees over those leaves.

    Sorted raw values (null as 0, ascending) are clustered with Euclidean
    distance; non-zero masks carry the four boolean measures. The two
    bisecting k-means fits and the two leaf aggregations are the only passes
    over the rows; everything after is leaf-sized.
    """
    arr = row_array(VALUE_COLUMNS)
    inputs = cut_lineage(cluster.deal_rows(values).select(
        val.KEY,
        array_to_vector(F.array_sort(arr)).alias("sorted_values"),
        array_to_vector(F.transform(arr, lambda x: F.when(x != 0, 1.0).otherwise(0.0))).alias("mask")))
    by_values = cluster.leaf_model(inputs, "sorted_values", leaves, seed, "leaf_values")
    by_mask = cluster.leaf_model(inputs, "mask", leaves, seed, "leaf_mask")
    assigned = by_mask.transform(by_values.transform(inputs))
    trees = {"euclidean": cluster.WardTree(*cluster.leaf_summaries(assigned, "sorted_values", "leaf_values"),
                                           "euclidean")}
    mask_leaves = cluster.leaf_summaries(assigned, "mask", "leaf_mask")
    for measure in cluster.BOOLEAN_MEASURES:
        trees[measure] = cluster.WardTree(*mask_leaves, measure)
    return assigned, trees


def row_clusters(values: DataFrame, k: int = N_CLUSTERS, leaves: int = CLUSTER_LEAVES, seed: int = 42) -> DataFrame:
    """``id`` and ``cluster_<measure>`` for Euclidean on sorted rows and four boolean measures on masks.

    Each Ward tree is cut at the greatest merge height left inside ``k``
    clusters, keeping every merge up to that height (ties can give fewer).
    """
    assigned, trees = _leaf_assignments(values, leaves, seed)
    labels = []
    for measure, tree in trees.items():
        leaf = F.col("leaf_values") if measure == "euclidean" else F.col("leaf_mask")
        labels.append(tree.label_column(leaf, k).alias(f"cluster_{measure}"))
    return assigned.select(val.KEY, *labels)


def value_row_clusters(spark: SparkSession, base: str) -> DataFrame:
    return row_clusters(Job(spark, base, "value").tables.value_rows)


def value_cluster_height_curve(spark: SparkSession, base: str, ks=HEIGHT_CURVE_KS,
                               leaves: int = CLUSTER_LEAVES, seed: int = 42) -> DataFrame:
    """Height curve of the Euclidean Ward tree: for each k, the greatest merge height left inside k clusters.

    Each row also carries the merge that going from k to k + 1 clusters
    undoes, so the rows read top-down are the top of the merge table; the
    whole merge table is written beside the job's other outputs.
    """
    job = Job(spark, base, "value")
    _, trees = _leaf_assignments(job.tables.value_rows, leaves, seed)
    tree = trees["euclidean"]
    merges = tree.merge_rows()
    merge_schema = "step int, left_node long, right_node long, height double, size long"
    job.write_side(spark.createDataFrame(merges, merge_schema), "euclidean_merge_table")
    rows = []
    for k, height, clusters in tree.height_curve(ks):
        step = len(merges) - k + 1
        m = merges[step - 1] if 1 <= step <= len(merges) else (None,) * 5
        rows.append((k, height, clusters, *m))
    return spark.createDataFrame(rows, "k int, height double, clusters int, merge_step int, merge_left long, "
                                       "merge_right long, merge_height double, merge_size long")


def spread_values(job: Job) -> DataFrame:
    """The value rows, stored in even parts if they are many: a delivered file of one row group would keep every step to one task."""
    values = job.tables.value_rows
    dealt = cluster.deal_rows(values)
    return values if dealt is values else job.materialize("spread_values", lambda: dealt)


def stored_row_clusters(job: Job) -> DataFrame:
    return job.materialize("row_clusters", lambda: row_clusters(job.tables.value_rows))


def stored_feature_table(job: Job) -> DataFrame:
    """The complete feature table, rebuilt when the value rows change.

    The 77 features are mapped to [0, 1] by landmarks that one fit finds over
    all rows, training and test. Beside them stand one 0/1 indicator per
    cluster of each distance (``cluster_jaccard_3``) and the embedding
    coordinates ``embed_1`` and ``embed_2`` as they are.
    """
    def build() -> DataFrame:
        values = spread_values(job)
        raw = job.materialize("raw_features", lambda: value_features(values))
        names = [c for c in raw.columns if c not in (val.KEY, "log_target")]
        mapped = QuantileTransformer(names).fit(raw).transform_batches(raw)
        clusters = stored_row_clusters(job)
        indicators = [(F.col(c) == k).cast("int").alias(f"{c}_{k}")
                      for c in clusters.columns if c != val.KEY for k in range(1, N_CLUSTERS + 1)]
        return mapped.join(clusters.select(val.KEY, *indicators), val.KEY).join(val.embedding(values), val.KEY)
    return job.materialize("feature_table", build)


def value_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The value model's feature table: stored whole, returned with its leading columns."""
    return stored_feature_table(Job(spark, base, "value")).select(
        val.KEY, "log_target", "match_count", "match_median", "row_n", "row_max", "gap_max", "epd_10")


def _value_vectors(job: Job) -> tuple[DataFrame, list[str]]:
    feats = stored_feature_table(job)
    cols = learn.feature_columns(feats, [val.KEY, "log_target"])
    return learn.with_features(feats, cols, [val.KEY, "log_target"]), cols


def value_group_fold_training(spark: SparkSession, base: str) -> DataFrame:
    """Boosted regressors on ten folds grouped by cluster; mean fold prediction, undone log, overrides, CSV."""
    job = Job(spark, base, "value")
    vectors, _ = _value_vectors(job)
    clusters = stored_row_clusters(job).select(val.KEY, F.col("cluster_euclidean").alias("cluster"))
    train = vectors.where(F.col("log_target").isNotNull()).join(clusters, val.KEY)
    # stored, as every fold model reads them
    train = cut_lineage(cluster.deal_rows(greedy_group_folds(train, "cluster")))
    test = cut_lineage(cluster.deal_rows(vectors.where(F.col("log_target").isNull())))
    folds = sorted(r["fold"] for r in train.select("fold").distinct().collect())

    def make():
        return GBTRegressor(featuresCol=learn.FEATURES, labelCol="log_target", maxIter=30, maxDepth=4, seed=42)

    models = learn.fit_fold_models(make, train, "fold", "log_target", folds)
    oof, tst = learn.fold_predictions(models, train, test, val.KEY, "fold", regression=True)
    job.write_side(rmse(oof.join(train.select(val.KEY, "log_target"), val.KEY), "p", "log_target", ["fold"]),
                   "fold_rmse")
    mean = learn.mean_over_folds(tst, val.KEY, "p").select(val.KEY, F.expm1("p").alias("prediction"))
    out = cut_lineage(val.override_predictions(test.select(val.KEY), val.matches(spread_values(job)), mean))
    write_predictions(out, job.output("predictions"), val.KEY, "prediction", "ID", "target")
    return out


def value_grid_search(spark: SparkSession, base: str) -> DataFrame:
    """Best booster setting by ten-fold RMSE on the log target, refitted on all training rows; test predictions."""
    job = Job(spark, base, "value")
    vectors, _ = _value_vectors(job)
    train = vectors.where(F.col("log_target").isNotNull()).withColumn("fold", hex_fold(val.KEY))
    test = vectors.where(F.col("log_target").isNull())
    gbt = GBTRegressor(featuresCol=learn.FEATURES, labelCol="log_target", seed=42)
    grid = (ParamGridBuilder().addGrid(gbt.maxDepth, [3, 5]).addGrid(gbt.stepSize, [0.05, 0.1])
            .addGrid(gbt.maxIter, [20]).build())
    cv = CrossValidator(estimator=gbt, estimatorParamMaps=grid, numFolds=10, foldCol="fold", parallelism=4,
                        evaluator=RegressionEvaluator(labelCol="log_target", metricName="rmse"))
    fitted = cv.fit(train)
    rows = [(str({p.name: v for p, v in m.items()}), float(e)) for m, e in zip(grid, fitted.avgMetrics)]
    job.write_side(spark.createDataFrame(rows, "setting string, mean_rmse double"), "grid")
    pred = fitted.bestModel.transform(test).select(val.KEY, F.expm1("prediction").alias("prediction"))
    write_predictions(pred, job.output("grid_predictions"), val.KEY, "prediction", "ID", "target")
    return pred


# ---------------------------------------------------------------- SQL statement of the feature table (DuckDB), for tests

_TABLE_FEATURES = {
    "match_count": ("matched", val.VALUE_MATCH_FEATURES_SQL, "match_count", ""),
    "match_median": ("matched", val.VALUE_MATCH_FEATURES_SQL, "match_median", ""),
    "row_n": ("own", val.VALUE_ROW_STATS_SQL, "n", ""),
    "row_max": ("own", val.VALUE_ROW_STATS_SQL, "max", ""),
    "gap_max": ("gaps", val.VALUE_ROW_GAP_STATS_SQL, "max", ""),
    "epd_10": ("bins", val.VALUE_ROW_HISTOGRAM_SQL, "share", "WHERE bin = 10"),
}


def _feature_table_sql() -> str:
    sources = {name: f"{name} AS MATERIALIZED ({sql})" for name, sql, _, _ in _TABLE_FEATURES.values()}
    mapped = []
    for feature, (name, _, column, rows) in _TABLE_FEATURES.items():
        found = f'SELECT id, "{column}" AS {feature} FROM {name} {rows}'
        mapped.append(quantile_transform_sql(found, found, "id", feature))
    joins = " ".join(f"JOIN qt_{f} USING (id)" for f in _TABLE_FEATURES)
    return (f"WITH {', '.join(sources.values())}, {', '.join(mapped)} "
            f"SELECT id, ln(1 + target) AS log_target, {', '.join(_TABLE_FEATURES)} FROM value_rows {joins}")


VALUE_FEATURE_TABLE_SQL = _feature_table_sql()
