"""Profiling jobs over the credit and churn tables.

Each returns the long table behind one kind of chart. ``profile_all_columns``
and ``profile_all_pairs`` run the single-column and pair profiles over every
feature by role and write each report to the run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators import profile as P
from tabloom.operators.aggregate import numeric_columns, string_columns
from tabloom.plans.churn import ingest_accounts
from tabloom.plans.common import Job
from tabloom.plans.credit import KEY, _stacked
from tabloom.sources.tables import declared_columns

HISTOGRAM_COLUMNS = ["ext_source_2", "ext_source_3", "amt_credit", "days_birth"]
NUMERIC_PAIRS = [("ext_source_2", "ext_source_3"), ("amt_credit", "amt_annuity")]
CHURN_DATE_COLUMNS = ["date_activ", "date_end", "date_first_activ", "date_modif_prod", "date_renewal"]


def _train(spark: SparkSession, base: str) -> DataFrame:
    return Job(spark, base, "credit").tables.application_train


def _train_text(df: DataFrame) -> list[str]:
    return string_columns(df)


def _train_numeric(df: DataFrame) -> list[str]:
    return numeric_columns(df, exclude=(KEY, "target"))


def profile_missing(spark: SparkSession, base: str) -> DataFrame:
    """Null count and percentage per column of the stacked applications, most nulls first."""
    return P.missing_report(_stacked(Job(spark, base, "credit"))).orderBy(F.col("null_count").desc(), "column")


def profile_category_target(spark: SparkSession, base: str) -> DataFrame:
    train = _train(spark, base)
    return P.category_target(train, _train_text(train), "target")


def profile_class_counts(spark: SparkSession, base: str) -> DataFrame:
    train = _train(spark, base)
    return P.class_counts(train, _train_text(train), "target")


def profile_box_stats(spark: SparkSession, base: str) -> DataFrame:
    train = _train(spark, base)
    return P.box_stats(train, _train_numeric(train), "target")


def profile_class_histogram(spark: SparkSession, base: str) -> DataFrame:
    return P.class_histogram(_train(spark, base), HISTOGRAM_COLUMNS, "target", 40)


def profile_group_density(spark: SparkSession, base: str) -> DataFrame:
    return P.group_density(_train(spark, base), "ext_source_2", "target", 100)


def profile_target_correlation(spark: SparkSession, base: str) -> DataFrame:
    train = _train(spark, base)
    return P.target_correlation(train, _train_numeric(train), "target")


def profile_numeric_pair(spark: SparkSession, base: str) -> DataFrame:
    return P.numeric_pair_counts(_train(spark, base), NUMERIC_PAIRS, 100)


def profile_category_numeric_pair(spark: SparkSession, base: str) -> DataFrame:
    return P.category_numeric_counts(_train(spark, base), "name_income_type", "amt_credit", 100)


def profile_category_pair(spark: SparkSession, base: str) -> DataFrame:
    return P.category_pair_counts(_train(spark, base), "name_education_type", "name_family_status")


def profile_pivot(spark: SparkSession, base: str) -> DataFrame:
    return P.pivot_profile(_train(spark, base), "name_income_type", "occupation_type", "target")


def profile_distributions(spark: SparkSession, base: str) -> DataFrame:
    """Level counts of every text column of the churn accounts except the id and date texts."""
    accounts = Job(spark, base, "churn").tables.churn_accounts
    cols = [c for c in string_columns(accounts) if c != "id" and c not in CHURN_DATE_COLUMNS]
    return P.level_counts(accounts, cols)


def _dated_accounts(job: Job) -> DataFrame:
    """Labelled churn accounts with their date texts as timestamps."""
    return ingest_accounts(job.tables.churn_accounts).join(job.tables.churn_labels.select("id", "churn"), "id")


def profile_date_columns(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of each churn account date per class, with bins named by year and month."""
    return P.date_histogram(_dated_accounts(Job(spark, base, "churn")), CHURN_DATE_COLUMNS, "churn")


def _single_column_reports(job: Job, df: DataFrame, target: str, text: list[str], numeric: list[str],
                           prefix: str) -> list[tuple[str, str, str]]:
    written = [(prefix, "missing", job.write_side(P.missing_report(df), f"{prefix}/missing"))]
    if text:
        for name, rep in [("category_target", P.category_target(df, text, target)),
                          ("class_counts", P.class_counts(df, text, target))]:
            written.append((prefix, name, job.write_side(rep, f"{prefix}/{name}")))
    if numeric:
        for name, rep in [("box_stats", P.box_stats(df, numeric, target)),
                          ("class_histogram", P.class_histogram(df, numeric, target, 40)),
                          ("group_density", P.group_densities(df, numeric, target)),
                          ("target_correlation", P.target_correlation(df, numeric, target))]:
            written.append((prefix, name, job.write_side(rep, f"{prefix}/{name}")))
    return written


def profile_all_columns(spark: SparkSession, base: str) -> DataFrame:
    """Every single-column report for each non-id column by role, for the credit and churn samples.

    All columns get a report of missing values; text columns level shares per
    class and class counts; numeric columns box statistics, class histograms,
    densities and target correlations; date columns histograms by month. Returns one row per written report with its row count.
    """
    job = Job(spark, base, "profiles")
    t = job.tables
    train = t.application_train
    written = _single_column_reports(job, train, "target", _train_text(train), _train_numeric(train), "credit")
    churn = t.churn_accounts.join(t.churn_labels, "id", "inner")
    churn_text = [c for c in string_columns(churn) if c != "id" and c not in CHURN_DATE_COLUMNS]
    churn_numeric = numeric_columns(churn, exclude=("churn",))
    written += _single_column_reports(job, churn, "churn", churn_text, churn_numeric, "churn")
    dates = P.date_histogram(_dated_accounts(job), CHURN_DATE_COLUMNS, "churn")
    written.append(("churn", "date_histogram", job.write_side(dates, "churn/date_histogram")))
    reports = None
    for sample, name, path in written:
        part = spark.read.parquet(path).groupBy().count().select(
            F.lit(sample).alias("sample"), F.lit(name).alias("report"), F.lit(path).alias("path"),
            F.col("count").alias("rows"))
        reports = part if reports is None else reports.unionByName(part)
    return reports


def profile_all_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Counts and mean target for every unordered pair of applicant features."""
    train = _train(spark, base)
    return P.pair_profile(train, _train_text(train), _train_numeric(train), "target", 100)


# ---------------------------------------------------------------- SQL statement of each query (DuckDB), for tests

_TEXT = [c for c, t in declared_columns("application_train") if t == "string"]
_NUMERIC = [c for c, t in declared_columns("application_train") if t != "string" and c not in (KEY, "target")]

PROFILE_MISSING_SQL = "WITH s AS (SELECT *, true AS is_train FROM application_train UNION ALL BY NAME " \
    "SELECT *, false AS is_train FROM application_test)\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column, count(*) FILTER ({c} IS NULL) AS null_count, "
        f"100.0 * count(*) FILTER ({c} IS NULL) / count(*) AS null_pct FROM s "
        f"HAVING count(*) FILTER ({c} IS NULL) > 0"
        for c, _ in declared_columns("application_train") + [("is_train", "boolean")])

_TEXT_LONG = "\nUNION ALL\n".join(f"SELECT '{c}' AS column, {c} AS level, target FROM application_train" for c in _TEXT)

PROFILE_CATEGORY_TARGET_SQL = f"""
WITH l AS ({_TEXT_LONG}),
t AS (SELECT count(*) AS t, count(*) FILTER (target = 0) AS t0, count(*) FILTER (target = 1) AS t1
      FROM application_train)
SELECT "column", level, count(*) / max(t.t) AS share_all,
       CASE WHEN max(t.t0) > 0 THEN count(*) FILTER (target = 0) / max(t.t0) END AS share_0,
       CASE WHEN max(t.t1) > 0 THEN count(*) FILTER (target = 1) / max(t.t1) END AS share_1,
       avg(target) AS rate
FROM l, t GROUP BY "column", level
"""

PROFILE_CLASS_COUNTS_SQL = f"""
WITH l AS ({_TEXT_LONG})
SELECT "column", level, target, count(*) AS rows FROM l WHERE level IS NOT NULL GROUP BY "column", level, target
"""

_NUM_LONG = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST({c} AS DOUBLE) AS x, target FROM application_train" for c in _NUMERIC)

PROFILE_BOX_STATS_SQL = f"""
WITH l0 AS ({_NUM_LONG}),
l AS (SELECT "column", x, 'all' AS grp FROM l0 WHERE x IS NOT NULL
      UNION ALL SELECT "column", x, CAST(target AS VARCHAR) FROM l0 WHERE x IS NOT NULL AND target IS NOT NULL),
q AS (SELECT "column", grp, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM l GROUP BY "column", grp)
SELECT q."column", q.grp, q.q1, q.median, q.q3,
       min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)) AS low,
       max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)) AS high,
       count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM l JOIN q USING ("column", grp) GROUP BY q."column", q.grp, q.q1, q.median, q.q3
"""


def _bin_sql(x: str, lo: str, hi: str, n: int) -> str:
    return (f"CASE WHEN {hi} = {lo} THEN 1 WHEN {x} >= {hi} THEN {n} "
            f"ELSE CAST(floor(({x} - {lo}) / ({hi} - {lo}) * {n}) AS INTEGER) + 1 END")


_HIST_LONG = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST({c} AS DOUBLE) AS x, target FROM application_train WHERE {c} IS NOT NULL"
    for c in HISTOGRAM_COLUMNS)

PROFILE_CLASS_HISTOGRAM_SQL = f"""
WITH l AS ({_HIST_LONG}),
r AS (SELECT "column", min(x) AS lo, max(x) AS hi FROM l WHERE target = 0 GROUP BY "column"),
b AS (SELECT l."column", l.target, {_bin_sql('l.x', 'r.lo', 'r.hi', 40)} AS bin
      FROM l JOIN r USING ("column") WHERE l.x >= r.lo AND l.x <= r.hi),
t AS (SELECT "column", count(*) FILTER (target = 0) AS t0, count(*) FILTER (target = 1) AS t1 FROM b GROUP BY "column"),
c AS (SELECT "column", bin, count(*) FILTER (target = 0) AS c0, count(*) FILTER (target = 1) AS c1
      FROM b GROUP BY "column", bin),
g AS (SELECT "column", CAST(unnest(range(1, 41)) AS INTEGER) AS bin FROM r),
p AS (SELECT g."column", g.bin,
             coalesce(CASE WHEN t.t0 > 0 THEN 100.0 * coalesce(c.c0, 0) / t.t0 END, 0.0) AS pct_0,
             coalesce(CASE WHEN t.t1 > 0 THEN 100.0 * coalesce(c.c1, 0) / t.t1 END, 0.0) AS pct_1
      FROM g LEFT JOIN c USING ("column", bin) LEFT JOIN t USING ("column"))
SELECT "column", bin, pct_0, pct_1, CASE WHEN pct_0 + pct_1 > 0 THEN pct_1 / (pct_0 + pct_1) END AS rate FROM p
"""

PROFILE_GROUP_DENSITY_SQL = """
WITH v AS (SELECT target, ext_source_2 AS v FROM application_train WHERE ext_source_2 IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
s AS (SELECT target, stddev_samp(v) * pow(count(*), -0.2) AS h FROM v GROUP BY target HAVING count(*) >= 2),
g AS (SELECT CAST(unnest(range(100)) AS INTEGER) AS point),
gx AS (SELECT point, b.lo + point * ((b.hi - b.lo) / 99) AS x FROM g, b)
SELECT s.target, gx.point, gx.x, avg(exp(-pow((gx.x - v.v) / s.h, 2) / 2) / (s.h * sqrt(2 * pi()))) AS density
FROM s JOIN v USING (target), gx GROUP BY s.target, gx.point, gx.x
"""

PROFILE_TARGET_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CASE WHEN stddev_samp({c}) FILTER ({c} IS NOT NULL) > 0 "
    f"AND stddev_samp(target) FILTER ({c} IS NOT NULL) > 0 THEN covar_samp({c}, target) FILTER ({c} IS NOT NULL) / "
    f"(stddev_samp({c}) FILTER ({c} IS NOT NULL) * stddev_samp(target) FILTER ({c} IS NOT NULL)) END AS corr, "
    f"count(*) FILTER ({c} IS NULL) AS nulls FROM application_train" for c in _NUMERIC)

PROFILE_NUMERIC_PAIR_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (WITH p AS (SELECT CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM application_train
                          WHERE {a} IS NOT NULL AND {b} IS NOT NULL),
                    r AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM p)
               SELECT '{a}:{b}' AS pair, {_bin_sql('x', 'xl', 'xh', 100)} AS bx, {_bin_sql('y', 'yl', 'yh', 100)} AS by,
                      count(*) AS rows FROM p, r GROUP BY ALL)""" for a, b in NUMERIC_PAIRS)

PROFILE_CATEGORY_NUMERIC_PAIR_SQL = f"""
WITH p AS (SELECT name_income_type AS level, CAST(amt_credit AS DOUBLE) AS x FROM application_train
           WHERE name_income_type IS NOT NULL AND amt_credit IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM p)
SELECT level, {_bin_sql('x', 'lo', 'hi', 100)} AS bin, count(*) AS rows FROM p, r GROUP BY ALL
"""

PROFILE_CATEGORY_PAIR_SQL = """
SELECT name_education_type AS level_x, name_family_status AS level_y, count(*) AS rows FROM application_train
WHERE name_education_type IS NOT NULL AND name_family_status IS NOT NULL GROUP BY ALL
"""

PROFILE_PIVOT_SQL = """
SELECT coalesce(name_income_type, 'Na') AS row_key, coalesce(occupation_type, 'Na') AS col_key,
       avg(target) AS mean_target, ln(count(*) + 1) AS log_count
FROM application_train GROUP BY ALL
"""

_CHURN_TEXT = [c for c, t in declared_columns("churn_accounts")
               if t == "string" and c != "id" and c not in CHURN_DATE_COLUMNS]

PROFILE_DISTRIBUTIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, {c} AS level, count(*) AS rows FROM churn_accounts GROUP BY {c}" for c in _CHURN_TEXT)

PROFILE_DATE_COLUMNS_SQL = "WITH d AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS col, TRY_CAST({c} AS DATE) AS d, churn FROM churn_accounts JOIN churn_labels USING (id) "
    f"WHERE regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')" for c in CHURN_DATE_COLUMNS) + """),
r AS (SELECT col, min(d) AS lo, max(d) - min(d) AS days FROM d WHERE churn = 0 GROUP BY col HAVING max(d) > min(d)),
n AS (SELECT col, least(40, 1 + ((d - lo) * 40) // days) AS bin, churn FROM d JOIN r USING (col)
      WHERE d BETWEEN lo AND lo + CAST(days AS INTEGER)),
g AS (SELECT col, lo, days, unnest(range(1, 41)) AS bin FROM r),
c AS (SELECT g.col, g.bin, strftime(lo + CAST(((g.bin - 1) * days) // 40 AS INTEGER), '%Y%m') AS month,
             count(*) FILTER (WHERE churn = 0) AS c0, count(*) FILTER (WHERE churn = 1) AS c1
      FROM g LEFT JOIN n ON n.col = g.col AND n.bin = g.bin GROUP BY ALL),
p AS (SELECT col, bin, month, coalesce(c0 * 100.0 / nullif(sum(c0) OVER (PARTITION BY col), 0), 0) AS pct_0,
             coalesce(c1 * 100.0 / nullif(sum(c1) OVER (PARTITION BY col), 0), 0) AS pct_1 FROM c)
SELECT col AS "column", CAST(bin AS INTEGER) AS bin, month, pct_0, pct_1, pct_1 / nullif(pct_0 + pct_1, 0) AS rate FROM p
"""
