"""Model evaluation as aggregations: exact AUC, Brier, class reports, ROC, regression scores, blends.

Nothing here collects predictions. AUC is the Mann-Whitney statistic over
``(score, positives, negatives)`` counts per distinct score: the negatives
below each score come from ``cumulative_positions``, which spreads one group's
scores over many tasks, so a single fold or class holding most rows is still
split. ROC counts are histogrammed on the threshold index, so the work per
row is constant whatever the number of thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.operators.quantiles import FINE_BUCKETS, cumulative_positions


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def exact_auc(df: DataFrame, score: str, label: str, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., auc)``: share of (positive, negative) pairs ordered correctly, ties worth one half.

    Null when a key lacks either class. Rows with a null score or label are skipped.
    """
    keys = list(keys) or []
    ks = keys or ["_all"]
    base = df if keys else df.withColumn("_all", F.lit(0))
    counts = (base.where(F.col(score).isNotNull() & F.col(label).isNotNull())
              .groupBy(*ks, F.col(score).cast("double").alias("_s"))
              .agg(F.count_if(F.col(label) == 1).cast("long").alias("_pos"),
                   F.count_if(F.col(label) == 0).cast("long").alias("_neg")))
    pos = cumulative_positions(counts, ks, "_s", ["_neg", "_pos"], FINE_BUCKETS)
    wins = F.col("_pos") * (F.col("_neg_below") + F.lit(0.5) * F.col("_neg"))
    out = pos.groupBy(*ks).agg(F.sum(wins).alias("_w"), F.first("_pos_total").alias("_p"),
                               F.first("_neg_total").alias("_n"))
    out = out.select(*ks, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                 F.col("_w") / (F.col("_p").cast("double") * F.col("_n"))).alias("auc"))
    return out if keys else out.drop("_all")


def brier(df: DataFrame, score: str, label: str, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., brier, rows)``: mean squared difference of score and label."""
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    return rows.groupBy(*keys).agg(F.avg((F.col(score) - F.col(label)) ** 2).alias("brier"),
                                   F.count(F.lit(1)).alias("rows"))


def auc_and_brier(df: DataFrame, score: str, label: str, keys: Sequence[str]) -> DataFrame:
    """``(keys..., auc, brier, rows)``; one row when ``keys`` is empty."""
    if not keys:
        keyed = df.withColumn("_all", F.lit(0))
        return auc_and_brier(keyed, score, label, ["_all"]).drop("_all")
    return exact_auc(df, score, label, keys).join(brier(df, score, label, keys), list(keys), "inner")


def confusion_counts(df: DataFrame, predicted: Column, label: str, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., tp, fp, fn, tn)`` for the binary prediction ``predicted``."""
    y = F.col(label) == 1
    return df.groupBy(*keys).agg(
        F.count_if(predicted & y).alias("tp"), F.count_if(predicted & ~y).alias("fp"),
        F.count_if(~predicted & y).alias("fn"), F.count_if(~predicted & ~y).alias("tn"))


def _prf(tp: Column, predicted: Column, support: Column) -> tuple[Column, Column, Column]:
    precision = F.coalesce(_ratio(tp, predicted), F.lit(0.0))
    recall = F.coalesce(_ratio(tp, support), F.lit(0.0))
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    return precision, recall, f1


def classification_report(df: DataFrame, score: str, label: str, threshold: float = 0.5) -> DataFrame:
    """Rows '0', '1' and 'weighted': precision, recall, F1, support, and the predicted and true rates."""
    c = confusion_counts(df, F.col(score) > F.lit(threshold), label)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    p1, r1, f1 = _prf(tp, tp + fp, tp + fn)
    p0, r0, f0 = _prf(tn, tn + fn, tn + fp)
    s1, s0 = tp + fn, tn + fp

    def weighted(a, b):
        return F.coalesce(_ratio(a * s0 + b * s1, total), F.lit(0.0))

    rows = F.array(
        F.struct(F.lit("0").alias("cls"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"),
                 s0.alias("support")),
        F.struct(F.lit("1").alias("cls"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"),
                 s1.alias("support")),
        F.struct(F.lit("weighted").alias("cls"), weighted(p0, p1).alias("precision"),
                 weighted(r0, r1).alias("recall"), weighted(f0, f1).alias("f1"), total.alias("support")))
    return c.select(F.explode(rows).alias("_r"), _ratio(tp + fp, total).alias("pred_rate"),
                    _ratio(tp + fn, total).alias("true_rate")).select(
        "_r.cls", "_r.precision", "_r.recall", "_r.f1", F.col("_r.support").cast("bigint").alias("support"),
        "pred_rate", "true_rate")


def positive_class_report(df: DataFrame, score: str, label: str, thresholds: Sequence[float],
                          keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., t, recall_1, precision_1)`` for every threshold, in one pass over the rows."""
    y = F.col(label) == 1
    aggs = []
    for i, t in enumerate(thresholds):
        hit = F.col(score) > F.lit(float(t))
        aggs += [F.count_if(hit & y).alias(f"tp{i}"), F.count_if(hit).alias(f"pp{i}")]
    c = df.groupBy(*keys).agg(F.count_if(y).alias("_p"), *aggs)
    per_t = F.array(*[F.struct(F.lit(float(t)).alias("t"),
                               _prf(F.col(f"tp{i}"), F.col(f"pp{i}"), F.col("_p"))[1].alias("recall_1"),
                               _prf(F.col(f"tp{i}"), F.col(f"pp{i}"), F.col("_p"))[0].alias("precision_1"))
                      for i, t in enumerate(thresholds)])
    return c.select(*keys, F.explode(per_t).alias("_r")).select(*keys, "_r.t", "_r.recall_1", "_r.precision_1")


def roc_points(df: DataFrame, score: str, label: str, start: float = 0.5, step_den: int = 1000,
               steps: int = 500) -> DataFrame:
    """``(k, t, tpr, tnr, fpr)`` at ``t_k = start + k / step_den``, ``k = 0..steps``.

    tpr counts positives with score >= t, tnr negatives with score < t. Each row
    is placed at the index of the largest threshold not above its score (found
    by arithmetic and corrected against the exact thresholds), so one
    histogram and a running sum over ``steps`` rows give every point.
    """
    spark = df.sparkSession
    s = F.col(score).cast("double")

    def t(k: Column) -> Column:
        return F.lit(start) + k.cast("double") / F.lit(float(step_den))

    j0 = F.floor((s - F.lit(start)) * F.lit(float(step_den))).cast("long")
    j = (F.when(t(j0 + 1) <= s, j0 + 1).when(t(j0) <= s, j0).otherwise(j0 - 1))
    j = F.least(F.greatest(j, F.lit(-1)), F.lit(steps))
    rows = df.where(s.isNotNull() & F.col(label).isNotNull())
    hist = rows.groupBy(j.alias("j")).agg(F.count_if(F.col(label) == 1).alias("_pos"),
                                          F.count_if(F.col(label) == 0).alias("_neg"))
    grid = spark.range(-1, steps + 1).select(F.col("id").alias("j"))
    upto = Window.orderBy("j").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy("j").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pos, neg = F.coalesce("_pos", F.lit(0)), F.coalesce("_neg", F.lit(0))
    # the grid has steps + 2 rows, so these windows run over a tiny table
    out = (grid.join(hist, "j", "left")
           .select("j", F.sum(pos).over(upto).alias("_pos_le"), F.sum(neg).over(upto).alias("_neg_le"),
                   F.sum(pos).over(whole).alias("_P"), F.sum(neg).over(whole).alias("_N"))
           .where(F.col("j") < steps))
    k = (F.col("j") + 1).cast("int")
    tnr = _ratio(F.col("_neg_le"), F.col("_N"))
    return out.select(k.alias("k"), t(k).alias("t"), _ratio(F.col("_P") - F.col("_pos_le"), F.col("_P")).alias("tpr"),
                      tnr.alias("tnr"), (F.lit(1.0) - tnr).alias("fpr"))


def regression_report(df: DataFrame, prediction: str, actual: str) -> DataFrame:
    """One row: prediction range, Pearson correlation, MSE, explained variance and R squared."""
    p, y = F.col(prediction), F.col(actual)
    rows = df.where(p.isNotNull() & y.isNotNull())
    return rows.agg(
        F.min(p).alias("p_min"), F.max(p).alias("p_max"), F.corr(p, y).alias("corr"),
        F.avg((p - y) ** 2).alias("mse"),
        (F.lit(1.0) - _ratio(F.var_pop(y - p), F.var_pop(y))).alias("explained"),
        (F.lit(1.0) - _ratio(F.sum((y - p) ** 2), F.count(F.lit(1)) * F.var_pop(y))).alias("r2"))


def rmse(df: DataFrame, prediction: str, actual: str, keys: Sequence[str] = ()) -> DataFrame:
    rows = df.where(F.col(prediction).isNotNull() & F.col(actual).isNotNull())
    return rows.groupBy(*keys).agg(F.sqrt(F.avg((F.col(prediction) - F.col(actual)) ** 2)).alias("rmse"),
                                   F.count(F.lit(1)).alias("rows"))


def least_squares_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row ``(a, b)`` minimising the squared residuals of ``y = a x + b``."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = rows.agg(_ratio(F.covar_pop(x, y), F.var_pop(x)).alias("a"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    return agg.select("a", (F.col("_my") - F.col("a") * F.col("_mx")).alias("b"))


def blend_long(predictions: DataFrame, key: str, prediction: str, weight: str) -> DataFrame:
    """Per key: plain mean and ``weight``-weighted mean of the model predictions (long input)."""
    p, w = F.col(prediction), F.col(weight)
    return predictions.groupBy(key).agg(F.avg(p).alias("mean_blend"),
                                        (F.sum(w * p) / F.sum(w)).alias("weighted_blend"))


def log_mean(columns: Sequence[str | Column]) -> Column:
    """``exp(mean(ln(1 + p))) - 1``: blends predictions equally in log space."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    logs = F.log1p(cols[0])
    for c in cols[1:]:
        logs = logs + F.log1p(c)
    return F.expm1(logs / F.lit(float(len(cols))))


def weighted_mean(columns: Sequence[str | Column], weights: Sequence[float]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    out = cols[0] * F.lit(float(weights[0]))
    for c, w in zip(cols[1:], weights[1:]):
        out = out + c * F.lit(float(w))
    return out / F.lit(float(sum(weights)))

