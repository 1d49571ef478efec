"""Value job over the wide sparse table: stacking, shifted-sequence matches and row statistics.

The table has 40 time-ordered columns ``s00..s39`` and 160 more ``f000..f159``.
Training rows carry a target; test rows do not. The job

- stacks both with a log target and a non-zero count (stored stage);
- finds, per row and lag, the unique row whose sequence continues this one
  and reads the value it leaks (``operators.sequence``), summarises the
  matches and uses them to override predictions;
- computes per-row statistics of log values, of their gaps and a log-spaced
  histogram (``operators.rowstats``), all row-local array expressions;
- measures how much variance the leading principal components explain and
  appends two projection coordinates per row (MLlib PCA: the covariance is a
  distributed aggregation, only the 200 x 200 matrix meets on the driver).
"""

from __future__ import annotations

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators.rowstats import PERCENTILES, array_stats, bin_shares, consecutive_gaps, percentile_name, row_array
from tabloom.operators.sequence import match_summary, shifted_matches, wide_matches
from tabloom.operators.split import greedy_group_folds
from tabloom.plans.common import Job
from tabloom.sources.tables import SEQUENCE_COLUMNS, VALUE_COLUMNS

KEY = "id"
LAGS = 25
BINS = 19
GAP_COLUMNS = ["mean", "mean_sq", "sd", "max", "min", "skew", "kurt", "p05", "p25", "p50", "p75", "p95"]


def _job(spark: SparkSession, base: str) -> Job:
    return Job(spark, base, "value")


def stack(values: DataFrame) -> DataFrame:
    """Rows with ``is_train``, ``log_target`` and ``nonzero``, plus every value column."""
    nonzero = F.size(F.filter(row_array(VALUE_COLUMNS, null_as_zero=False), lambda x: x.isNotNull() & (x != 0)))
    return values.select(KEY, F.col("target").isNotNull().alias("is_train"),
                         F.when(F.col("target").isNotNull(), F.log1p("target")).alias("log_target"),
                         nonzero.cast("int").alias("nonzero"), "target", *VALUE_COLUMNS)


def stacked(job: Job) -> DataFrame:
    return job.stage("stacked").write(stack(job.tables.value_rows))


def value_load_and_stack(spark: SparkSession, base: str) -> DataFrame:
    return stacked(_job(spark, base)).select(KEY, "is_train", "log_target", "nonzero")


def matches(values: DataFrame) -> DataFrame:
    return shifted_matches(values, KEY, SEQUENCE_COLUMNS, LAGS)


def value_shifted_matches(spark: SparkSession, base: str) -> DataFrame:
    job = _job(spark, base)
    long = job.stage("shifted_matches").write(matches(job.tables.value_rows))
    job.stage("leaked_wide").write(wide_matches(long, KEY, LAGS))
    return long


def value_match_features(spark: SparkSession, base: str) -> DataFrame:
    return match_summary(matches(_job(spark, base).tables.value_rows), KEY)


def unmatched_rows(values: DataFrame, listed: DataFrame) -> DataFrame:
    """Ids of ``listed`` whose matched values, over every lag and with null as 0, sum to zero.

    Matches are computed over all of ``values``; the listed ids only select
    which rows are reported.
    """
    sums = matches(values).groupBy(KEY).agg(F.sum(F.coalesce("leaked", F.lit(0.0))).alias("_s"))
    return listed.select(KEY).distinct().join(sums, KEY).where(F.col("_s") == 0).select(KEY)


def override_predictions(test_ids: DataFrame, match_table: DataFrame, fallback: DataFrame) -> DataFrame:
    """Prediction = median of a row's non-null matches when it has one, else its fallback prediction."""
    summary = match_summary(match_table, KEY).select(KEY, "match_count", "match_median")
    out = test_ids.join(fallback, KEY, "left").join(summary, KEY, "left")
    hit = F.coalesce(F.col("match_count"), F.lit(0)) > 0
    return out.select(KEY, F.when(hit, F.col("match_median")).otherwise(F.col("prediction")).alias("prediction"),
                      hit.alias("overridden"))


def positive_logs(columns=VALUE_COLUMNS):
    """The row's ``ln(1 + x)`` values (null as 0) that are above 0, in column order."""
    return F.filter(F.transform(row_array(columns), F.log1p), lambda x: x > 0)


def row_stats(values: DataFrame) -> DataFrame:
    return array_stats(values, positive_logs(), [KEY])


def value_row_stats(spark: SparkSession, base: str) -> DataFrame:
    return row_stats(_job(spark, base).tables.value_rows)


def value_row_gap_stats(spark: SparkSession, base: str) -> DataFrame:
    values = _job(spark, base).tables.value_rows
    logs = values.select(KEY, positive_logs().alias("_logs"))
    return array_stats(logs, consecutive_gaps(F.col("_logs")), [KEY], with_count=False).select(KEY, *GAP_COLUMNS)


def log_edges(lo: float, hi: float, bins: int = BINS) -> list[float]:
    """``bins + 1`` edges evenly spaced in log scale: ``lo * (hi / lo) ** (k / bins)``."""
    return [lo * (hi / lo) ** (k / bins) for k in range(bins + 1)]


def histogram_shares(lo: float, hi: float, bins: int = BINS) -> Column:
    """Shares of the row's positive raw values in ``bins`` log-spaced bins from ``lo`` to ``hi``, as an array."""
    edges = log_edges(lo, hi, bins)
    raw = F.filter(row_array(VALUE_COLUMNS, null_as_zero=False), lambda x: x.isNotNull() & (x > 0))
    return bin_shares(raw, edges[1:-1], edges[0], edges[-1])


def row_histogram(values: DataFrame, lo: float, hi: float, bins: int = BINS) -> DataFrame:
    return values.select(KEY, F.posexplode(histogram_shares(lo, hi, bins)).alias("_k", "share")).select(
        KEY, (F.col("_k") + 1).cast("int").alias("bin"), "share")


def value_row_histogram(spark: SparkSession, base: str) -> DataFrame:
    values = _job(spark, base).tables.value_rows
    r = values.where(F.col("target").isNotNull()).agg(F.min("target").alias("lo"), F.max("target").alias("hi")).first()
    return row_histogram(values, r["lo"], r["hi"])


def group_folds(spark: SparkSession, base: str) -> DataFrame:
    values = _job(spark, base).tables.value_rows
    train = values.where(F.col("target").isNotNull())
    groups = match_summary(matches(values), KEY).select(KEY, "match_count")
    return greedy_group_folds(train.select(KEY).join(groups, KEY), "match_count").select(KEY, "fold")


def log_vectors(values: DataFrame) -> DataFrame:
    assembler = VectorAssembler(inputCols=[f"_l{i}" for i in range(len(VALUE_COLUMNS))], outputCol="features")
    logs = values.selectExpr(KEY, *[f"ln(1 + coalesce(CAST(`{c}` AS DOUBLE), 0D)) AS _l{i}"
                                    for i, c in enumerate(VALUE_COLUMNS)])
    return assembler.transform(logs).select(KEY, "features")


def value_pca_variance(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    vectors = log_vectors(_job(spark, base).tables.value_rows)
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(vectors)
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    return spark.createDataFrame([(i + 1, r) for i, r in enumerate(ratios)], "k int, ratio double")


def embedding(values: DataFrame) -> DataFrame:
    """``id`` with two coordinates on the leading principal axes of the row's centred log values."""
    vectors = log_vectors(values)
    model = PCA(k=2, inputCol="features", outputCol="_pc").fit(vectors)
    # PCA projects without centring, so the mean projection is removed to centre the coordinates
    from pyspark.ml.functions import vector_to_array
    proj = model.transform(vectors).select(KEY, vector_to_array("_pc").alias("_pc"))
    means = proj.agg(F.avg(F.col("_pc")[0]).alias("m0"), F.avg(F.col("_pc")[1]).alias("m1")).first()
    return proj.select(KEY, (F.col("_pc")[0] - F.lit(means["m0"])).alias("embed_1"),
                       (F.col("_pc")[1] - F.lit(means["m1"])).alias("embed_2"))


def value_embedding_features(spark: SparkSession, base: str) -> DataFrame:
    """Every row with its two embedding coordinates."""
    values = _job(spark, base).tables.value_rows
    return values.join(embedding(values), KEY)


# ---------------------------------------------------------------- SQL statement of each query (DuckDB), for tests

_SEQ = "[" + ", ".join(f"coalesce({c}, 0)" for c in SEQUENCE_COLUMNS) + "]"
_LOGS = "[" + ", ".join(f"ln(1 + coalesce({c}, 0))" for c in VALUE_COLUMNS) + "]"
_RAW = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in VALUE_COLUMNS) + "]"

VALUE_LOAD_AND_STACK_SQL = (
    "SELECT id, target IS NOT NULL AS is_train, CASE WHEN target IS NOT NULL THEN ln(1 + target) END AS log_target, "
    "CAST(" + " + ".join(f"CASE WHEN {c} <> 0 THEN 1 ELSE 0 END" for c in VALUE_COLUMNS) + " AS INTEGER) AS nonzero "
    "FROM value_rows")

_MATCHES_CTE = f"""
r AS (SELECT id, target, c, list_transform(c, lambda x: round_even(x, 2)) AS r FROM (SELECT id, target, {_SEQ} AS c FROM value_rows)),
l AS (SELECT unnest(range({LAGS})) AS lag),
u AS (SELECT lag, k, any_value(v) AS v FROM (SELECT lag, r[lag + 3:40] AS k, c[lag + 1] AS v FROM r, l)
      GROUP BY lag, k HAVING count(*) = 1),
m AS (SELECT h.id, CAST(h.lag AS INTEGER) AS lag, u.v AS leaked
      FROM (SELECT id, lag, r[1:38 - lag] AS k FROM r, l) h LEFT JOIN u ON h.lag = u.lag AND h.k = u.k)"""

VALUE_SHIFTED_MATCHES_SQL = f"WITH {_MATCHES_CTE} SELECT id, lag, leaked FROM m"

VALUE_MATCH_FEATURES_SQL = f"""
WITH {_MATCHES_CTE}
SELECT id, CAST(count(leaked) AS INTEGER) AS match_count, coalesce(avg(leaked), 0) AS match_mean,
       coalesce(median(leaked), 0) AS match_median, coalesce(max(leaked), 0) AS match_max,
       coalesce(min(leaked), 0) AS match_min FROM m GROUP BY id
"""

def _stats_sql(values_cte: str, with_count: bool, columns: list[str]) -> str:
    qs = ", ".join(str(p) for p in PERCENTILES)
    pcols = ", ".join(f"coalesce(q.qs[{i + 1}], 0) AS {percentile_name(p)}" for i, p in enumerate(PERCENTILES))
    count = "CAST(coalesce(s1.n, 0) AS INTEGER) AS n, " if with_count else ""
    full = f"""
WITH {values_cte},
s1 AS (SELECT id, count(x) AS n, avg(x) AS mean, avg(x * x) AS msq, max(x) AS mx, min(x) AS mn FROM k GROUP BY id),
s2 AS (SELECT k.id, avg((x - mean) ^ 2) AS m2, avg((x - mean) ^ 3) AS m3, avg((x - mean) ^ 4) AS m4
       FROM k JOIN s1 ON k.id = s1.id GROUP BY k.id),
q AS (SELECT id, quantile_cont(x, [{qs}]) AS qs FROM k GROUP BY id),
stats AS (
SELECT a.id, {count}coalesce(s1.mean, 0) AS mean, coalesce(s1.msq, 0) AS mean_sq,
  CASE WHEN s1.n >= 2 THEN sqrt(m2 * s1.n / (s1.n - 1)) ELSE 0 END AS sd,
  coalesce(s1.mx, 0) AS max, coalesce(s1.mn, 0) AS min,
  CASE WHEN s1.n >= 3 AND s1.mx <> s1.mn THEN m3 / pow(m2, 1.5) * sqrt(s1.n * (s1.n - 1.0)) / (s1.n - 2) ELSE 0 END AS skew,
  CASE WHEN s1.n >= 4 AND s1.mx <> s1.mn THEN ((s1.n + 1) * (m4 / (m2 * m2) - 3) + 6) * (s1.n - 1) / ((s1.n - 2) * (s1.n - 3))
       ELSE 0 END AS kurt, {pcols}
FROM value_rows a LEFT JOIN s1 ON a.id = s1.id LEFT JOIN s2 ON a.id = s2.id LEFT JOIN q ON a.id = q.id)"""
    return full + f" SELECT {', '.join(['id'] + columns)} FROM stats"


VALUE_ROW_STATS_SQL = _stats_sql(
    f"k AS (SELECT id, x FROM (SELECT id, unnest({_LOGS}) AS x FROM value_rows) WHERE x > 0)", True,
    ["n", "mean", "mean_sq", "sd", "max", "min", "skew", "kurt"] + [percentile_name(p) for p in PERCENTILES])

VALUE_ROW_GAP_STATS_SQL = _stats_sql(
    f"k AS (SELECT id, unnest(list_transform(range(1, len(v)), lambda i: abs(v[i + 1] - v[i]))) AS x "
    f"FROM (SELECT id, list_filter({_LOGS}, lambda x: x > 0) AS v FROM value_rows))", False, GAP_COLUMNS)

VALUE_ROW_HISTOGRAM_SQL = f"""
WITH rg AS (SELECT min(target) AS lo, max(target) AS hi FROM value_rows WHERE target IS NOT NULL),
e AS (SELECT list_transform(range(1, {BINS}), lambda k: lo * pow(hi / lo, k / {float(BINS)})) AS inner_edges,
             lo AS e0, lo * pow(hi / lo, 1.0) AS e19 FROM rg),
x AS (SELECT id, unnest({_RAW}) AS x FROM value_rows),
b AS (SELECT id, 1 + len(list_filter(inner_edges, lambda ed: ed <= x)) AS bin FROM x, e WHERE x > 0 AND x >= e0 AND x <= e19),
c AS (SELECT id, bin, count(*) AS n FROM b GROUP BY id, bin),
t AS (SELECT id, sum(n) AS total FROM c GROUP BY id),
g AS (SELECT v.id, CAST(k AS INTEGER) AS bin FROM value_rows v, (SELECT unnest(range(1, {BINS + 1})) AS k))
SELECT g.id, g.bin, coalesce(c.n / t.total, 0) AS share FROM g LEFT JOIN c ON g.id = c.id AND g.bin = c.bin
LEFT JOIN t ON g.id = t.id
"""
