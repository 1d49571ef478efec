"""Churn job: typed accounts, price means, the stored sample, cleaning and predictors.

The stages follow one another and each is stored, so a later step (or a
scoring run weeks later) starts from a committed table instead of recomputing
its inputs:

1. ``ingest_accounts`` types the raw account text (dates, the gas flag) and
   counts unparsable dates per row;
2. ``price_means`` reduces the monthly price history to one row per id with a
   single partial aggregation (hot ids are combined map-side);
3. ``training_sample`` left-joins both and the labels on the account id;
4. ``clean_sample`` fills dates and medians, marks unknown levels and drops
   invalid rows;
5. ``build_predictors`` turns dates into periods and recencies, logs skewed
   amounts and codes the text columns by churn rank.

Fitted state (medians, date maxima, category codes) is small and saved with
the stage so a scoring run applies exactly the same transforms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.scalar import clip, clipped_log, days_between, days_since, flag_true, parse_date, unparsable_date
from tabloom.operators.encode import TargetRankEncoder
from tabloom.operators.fitted import Fitted, load_fitted
from tabloom.operators.impute import fill_median
from tabloom.operators.quantiles import global_rank
from tabloom.plans.common import Job
from tabloom.sources.stores import write_csv

KEY = "id"
DATE_COLUMNS = ["date_activ", "date_end", "date_first_activ", "date_modif_prod", "date_renewal"]
PRICE_COLUMNS = ["price_p1_var", "price_p2_var", "price_p3_var", "price_p1_fix", "price_p2_fix", "price_p3_fix"]
TEXT_COLUMNS = ["activity_new", "campaign_disc_ele", "channel_sales", "origin_up"]
UNKNOWN_LEVEL_COLUMNS = ["activity_new", "channel_sales", "origin_up"]
FALLBACK_DATES = ["date_modif_prod", "date_renewal", "date_first_activ"]
REQUIRED_BEFORE_FILL = ["date_end", "margin_gross_pow_ele", "margin_net_pow_ele", "net_margin", "pow_max"]
EARLIEST_END = "2016-01-01"

# Periods between account dates: name -> (from date, to date), value = to - from in days.
PERIODS = {
    "end_renewal": ("date_renewal", "date_end"),
    "end_activ": ("date_activ", "date_end"),
    "end_modif_prod": ("date_modif_prod", "date_end"),
    "renewal_activ": ("date_activ", "date_renewal"),
    "renewal_first_activ": ("date_first_activ", "date_renewal"),
    "renewal_modif_prod": ("date_modif_prod", "date_renewal"),
    "modif_prod_activ": ("date_activ", "date_modif_prod"),
    "modif_prod_first_activ": ("date_first_activ", "date_modif_prod"),
}
LOG_COLUMNS = ["cons_12m", "pow_max", "margin_gross_pow_ele", "margin_net_pow_ele", "net_margin",
               "forecast_meter_rent_12m", "forecast_cons_12m", "forecast_cons_year"]
RANKED_COLUMNS = ["activity_new", "channel_sales", "origin_up"]
DROPPED_PREDICTORS = ["cons_gas_12m", "cons_last_month", "forecast_base_bill_ele", "forecast_base_bill_year",
                      "forecast_bill_12m", "forecast_cons", "forecast_discount_energy", "imp_cons",
                      "missing_campaign_disc_ele"]


# ---------------------------------------------------------------- transforms

def ingest_accounts(raw: DataFrame) -> DataFrame:
    """Typed accounts: dates as ``timestamp_ntz``, ``has_gas`` boolean, ``bad_dates`` per row."""
    bad = sum((unparsable_date(c) for c in DATE_COLUMNS), F.lit(0))
    out = []
    for c in raw.columns:
        if c in DATE_COLUMNS:
            out.append(parse_date(c).alias(c))
        elif c == "has_gas":
            out.append(flag_true(c).alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out, bad.cast("int").alias("bad_dates"))


def price_means(prices: DataFrame) -> DataFrame:
    """One row per id: row count and the mean of each price column's non-null values."""
    return prices.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows"),
                                   *[F.avg(c).alias(f"mean_{c}") for c in PRICE_COLUMNS])


def training_sample(typed: DataFrame, means: DataFrame, labels: DataFrame) -> DataFrame:
    """Every typed account with its mean prices and its label (nulls when absent)."""
    return (typed.join(means.drop("rows"), KEY, "left")
            .join(labels.select(KEY, "churn"), KEY, "left"))


def numeric_sample_columns(df: DataFrame) -> list[str]:
    skip = set([KEY, "has_gas"] + DATE_COLUMNS + TEXT_COLUMNS)
    return [f.name for f in df.schema.fields
            if f.name not in skip and f.dataType.typeName() in ("integer", "long", "double", "float", "short")]


class CleanRules(Fitted):
    """Median fills, date fall-backs, unknown levels and the validity filter of the churn sample."""

    def transform(self, df: DataFrame) -> DataFrame:
        medians = self.state["medians"]
        keep = F.lit(True)
        for c in REQUIRED_BEFORE_FILL:
            keep = keep & F.col(c).isNotNull()
        keep = keep & (F.col("date_end") >= F.lit(EARLIEST_END).cast("timestamp_ntz"))
        out = []
        for c in df.columns:
            if c == "campaign_disc_ele":
                continue
            if c in FALLBACK_DATES:
                out.append(F.coalesce(F.col(c), F.col("date_activ")).alias(c))
            elif c in medians:
                value = F.col(c).cast("double")
                if medians[c] is not None:
                    value = F.coalesce(value, F.lit(float(medians[c])))
                out.append(value.alias(c))
            elif c in UNKNOWN_LEVEL_COLUMNS:
                out.append(F.coalesce(F.col(c), F.lit("unknown")).alias(c))
                out.append(F.col(c).isNull().alias(f"missing_{c}"))
            else:
                out.append(F.col(c))
        return df.where(F.coalesce(keep, F.lit(False))).select(*out)


def fit_clean_rules(sample: DataFrame) -> CleanRules:
    """Exact medians of every numeric column over all sample rows (before any row is removed)."""
    return CleanRules({"medians": fill_median(sample, numeric_sample_columns(sample)).state["medians"]})


class DateRecency(Fitted):
    """Periods between dates, then each date as ``ln(max_d - d + 1)`` with the fitted maxima; a later date counts as the maximum."""

    def transform(self, df: DataFrame) -> DataFrame:
        maxima = self.state["maxima"]
        periods = [days_between(a, b).alias(name) for name, (a, b) in PERIODS.items()]
        out = []
        for c in df.columns:
            if c in maxima:
                d = days_since(c)
                out.append(F.log1p(F.greatest(F.lit(maxima[c]) - d, F.when(d.isNotNull(), 0.0))).alias(c))
            elif c in LOG_COLUMNS:
                out.append(clipped_log(c).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out, *periods)


def fit_date_recency(df: DataFrame) -> DateRecency:
    row = df.agg(*[F.max(days_since(c)).alias(c) for c in DATE_COLUMNS]).first()
    return DateRecency({"maxima": {c: row[c] for c in DATE_COLUMNS}})


def build_predictors(cleaned: DataFrame, recency: DateRecency, codes) -> DataFrame:
    """Numeric predictor table: recencies, periods, logs, ranked codes; rows with a null dropped."""
    out = codes.transform(recency.transform(cleaned))
    out = out.drop(*[c for c in DROPPED_PREDICTORS if c in out.columns])
    return out.dropna(how="any")


def top_risk_segment(accounts: DataFrame, labels: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Labelled accounts of the sales channel with the highest churn rate among channels
    holding at least ``min_share`` of rows (null is a channel of its own).

    The level table has one row per channel, so ranking it is tiny; the chosen
    level is joined back null-safely, so the rows themselves never leave the
    executors.
    """
    rows = accounts.select(KEY, "channel_sales").join(labels.select(KEY, "churn"), KEY, "inner")
    levels = rows.groupBy("channel_sales").agg(F.count(F.lit(1)).alias("_n"), F.avg("churn").alias("_rate"))
    total = rows.count()
    chosen = (levels.where(F.col("_n") >= F.lit(min_share * total))
              .orderBy(F.col("_rate").desc(), F.col("_n").desc(), F.col("channel_sales").asc_nulls_last())
              .limit(1).select(F.col("channel_sales").alias("_level")))
    return (rows.join(F.broadcast(chosen), rows["channel_sales"].eqNullSafe(chosen["_level"]), "inner")
            .select(KEY, "churn"))


def history_coverage(accounts: DataFrame, prices: DataFrame) -> DataFrame:
    counts = prices.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    out = accounts.select(KEY).join(counts, KEY, "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return out.select(KEY, n.alias("price_rows"), (n == 0).alias("no_history"))


def ranked_template(template: DataFrame, scores: DataFrame, score_col: str = "score") -> DataFrame:
    """Every template id with clipped probability, class at 0.5 and rank (highest first, nulls last)."""
    # scores have a row for each account, too many to broadcast
    joined = template.select(KEY).join(scores.select(KEY, score_col).hint("merge"), KEY, "left")
    prob = clip(F.col(score_col).cast("double"), 0.0, 1.0)
    filled = joined.select(KEY, F.when(prob.isNull(), F.lit(None)).otherwise((prob > 0.5).cast("int"))
                           .alias("Churn_prediction"), prob.alias("Churn_probability"))
    return global_rank(filled, [F.col("Churn_probability").desc_nulls_last(), F.col(KEY).asc()])


# ---------------------------------------------------------------- jobs

def _job(spark: SparkSession, base: str) -> Job:
    return Job(spark, base, "churn")


def typed_accounts(job: Job) -> DataFrame:
    """Writes the typed account table (all source columns) and reports rows with bad dates."""
    stage = job.stage("typed_accounts")
    stored = stage.write(ingest_accounts(job.tables.churn_accounts))
    bad = stored.where("bad_dates > 0").agg(F.count(F.lit(1)).alias("rows_with_bad_dates"))
    job.write_side(bad, "ingest_report")
    return stored


def churn_ingest_accounts(spark: SparkSession, base: str) -> DataFrame:
    stored = typed_accounts(_job(spark, base))
    return stored.select(KEY, *DATE_COLUMNS, "has_gas", "bad_dates")


def churn_price_means(spark: SparkSession, base: str) -> DataFrame:
    return price_means(_job(spark, base).tables.price_history)


def stored_sample(job: Job, force: bool = False) -> DataFrame:
    """The training sample as a stored stage: reused on a rerun unless ``force``."""
    def build():
        t = job.tables
        return training_sample(ingest_accounts(t.churn_accounts), price_means(t.price_history), t.churn_labels)
    return job.materialize("training_sample", build, force)


def churn_training_sample(spark: SparkSession, base: str, force: bool = False) -> DataFrame:
    sample = stored_sample(_job(spark, base), force)
    return sample.select(KEY, "churn", "has_gas", "date_end", *[f"mean_{c}" for c in PRICE_COLUMNS])


def cleaned_sample(job: Job, force: bool = False) -> DataFrame:
    return clean_stage(job, force)[0]


def clean_stage(job: Job, force: bool = False) -> tuple[DataFrame, str]:
    """Stores the cleaned sample and the fitted cleaning rules; returns the table and the rules path."""
    sample = stored_sample(job, force)
    rules = fit_clean_rules(sample)
    rules_path = job.output("clean_rules")
    rules.save(rules_path)
    cleaned = job.stage("clean_sample").write(rules.transform(sample))
    removed = sample.count() - cleaned.count()
    job.write_side(job.spark.createDataFrame([(removed,)], "rows_removed bigint"), "clean_report")
    return cleaned, rules_path


def churn_clean_sample(spark: SparkSession, base: str) -> DataFrame:
    cleaned = cleaned_sample(_job(spark, base))
    return cleaned.select(KEY, "churn", "date_first_activ", "date_modif_prod", "date_renewal", "cons_12m",
                          "forecast_cons", "imp_cons", "channel_sales", "missing_channel_sales",
                          "activity_new", "missing_activity_new", "origin_up", "missing_origin_up")


def predictor_table(job: Job) -> tuple[DataFrame, dict]:
    """Stores the predictor table and the fitted transforms; returns both (paths in the dict)."""
    cleaned, rules_path = clean_stage(job)
    recency = fit_date_recency(cleaned)
    codes = TargetRankEncoder(RANKED_COLUMNS, "churn").fit(cleaned)
    paths = {"clean_rules": rules_path, "recency": recency.save(job.output("date_recency")),
             "codes": codes.save(job.output("category_codes"))}
    table = job.stage("predictors").write(build_predictors(cleaned, recency, codes))
    return table, paths


def churn_build_predictors(spark: SparkSession, base: str) -> DataFrame:
    table, _ = predictor_table(_job(spark, base))
    return table.select(KEY, "churn", "end_renewal", "end_activ", "modif_prod_first_activ", "date_activ",
                        "date_renewal", "cons_12m", "net_margin", "channel_sales", "origin_up")


PCA_COMPONENTS = 6


def churn_pca_project(spark: SparkSession, base: str, k: int = PCA_COMPONENTS) -> DataFrame:
    """Scores of every account on the first ``k`` centred principal axes of the numeric predictors.

    The churn label is left out of the axes and kept beside the scores; the
    loadings and the explained variance ratios are written beside the job's
    other outputs.
    """
    from tabloom.operators.decompose import complete_rows, fit_projection

    job = _job(spark, base)
    table, _ = predictor_table(job)
    columns = [f.name for f in table.schema.fields
               if f.name not in (KEY, "churn") and f.dataType.typeName() in ("integer", "long", "double", "float")]
    rows = complete_rows(table, columns)
    projection = fit_projection(rows, columns, k)
    job.write_side(spark.createDataFrame(projection.loading_rows(), "column string, axis int, loading double"),
                   "pca_loadings")
    job.write_side(spark.createDataFrame(projection.explained_rows(), "axis int, ratio double"), "pca_explained")
    return projection.scores(rows, [KEY, "churn"])


def churn_top_risk_segment(spark: SparkSession, base: str) -> DataFrame:
    t = _job(spark, base).tables
    return top_risk_segment(t.churn_accounts, t.churn_labels)


def churn_history_coverage(spark: SparkSession, base: str) -> DataFrame:
    t = _job(spark, base).tables
    return history_coverage(t.churn_accounts, t.price_history)


def stand_in_scores(accounts: DataFrame) -> DataFrame:
    """Net power margin / 100 for gas accounts; the other accounts stay unscored."""
    return accounts.where(F.col("has_gas").eqNullSafe("t")).select(
        KEY, (F.col("margin_net_pow_ele") / F.lit(100.0)).alias("score"))


def churn_write_ranked_template(spark: SparkSession, base: str) -> DataFrame:
    job = _job(spark, base)
    accounts = job.tables.churn_accounts
    ranked = ranked_template(accounts, stand_in_scores(accounts))
    write_csv(ranked, job.output("ranked_template"))
    return ranked


def load_transforms(spark: SparkSession, paths: dict) -> dict:
    return {name: load_fitted(spark, path) for name, path in paths.items()}


# ---------------------------------------------------------------- SQL statement of each query (DuckDB), for tests

def _parse_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({c}, '%Y-%m-%d') END")


def _typed_sql() -> str:
    from tabloom.sources.tables import declared_columns
    cols = []
    for c, _ in declared_columns("churn_accounts"):
        if c in DATE_COLUMNS:
            cols.append(f"{_parse_sql(c)} AS {c}")
        elif c == "has_gas":
            cols.append("coalesce(has_gas = 't', false) AS has_gas")
        else:
            cols.append(c)
    bad = " + ".join(f"CASE WHEN {c} IS NOT NULL AND trim({c}) <> '' AND {_parse_sql(c)} IS NULL THEN 1 ELSE 0 END"
                     for c in DATE_COLUMNS)
    return f"SELECT {', '.join(cols)}, CAST({bad} AS INTEGER) AS bad_dates FROM churn_accounts"


_MEANS_SQL = ("SELECT id, count(*) AS rows, " + ", ".join(f"avg({c}) AS mean_{c}" for c in PRICE_COLUMNS)
              + " FROM price_history GROUP BY id")

CHURN_INGEST_ACCOUNTS_SQL = (f"SELECT id, {', '.join(DATE_COLUMNS)}, has_gas, bad_dates FROM ({_typed_sql()})")

CHURN_PRICE_MEANS_SQL = _MEANS_SQL

_SAMPLE_CTE = (f"typed AS ({_typed_sql()}), means AS ({_MEANS_SQL}), "
               "sample AS (SELECT t.*, " + ", ".join(f"m.mean_{c}" for c in PRICE_COLUMNS)
               + ", l.churn FROM typed t LEFT JOIN means m ON t.id = m.id LEFT JOIN churn_labels l ON t.id = l.id)")

CHURN_TRAINING_SAMPLE_SQL = (f"WITH {_SAMPLE_CTE} SELECT id, churn, has_gas, date_end, "
                             + ", ".join(f"mean_{c}" for c in PRICE_COLUMNS) + " FROM sample")


def _numeric_sql_columns() -> list[str]:
    from tabloom.sources.tables import declared_columns
    skip = set([KEY, "has_gas"] + DATE_COLUMNS + TEXT_COLUMNS)
    cols = [c for c, t in declared_columns("churn_accounts") if c not in skip]
    return cols + ["bad_dates"] + [f"mean_{c}" for c in PRICE_COLUMNS] + ["churn"]


def _clean_cte() -> str:
    from tabloom.sources.tables import declared_columns
    numeric = _numeric_sql_columns()
    medians = ", ".join(f"median(CAST({c} AS DOUBLE)) AS {c}" for c in numeric)
    cols = []
    for c in [c for c, _ in declared_columns("churn_accounts")] + ["bad_dates"] + \
            [f"mean_{c}" for c in PRICE_COLUMNS] + ["churn"]:
        if c == "campaign_disc_ele":
            continue
        if c in FALLBACK_DATES:
            cols.append(f"coalesce(s.{c}, s.date_activ) AS {c}")
        elif c in numeric:
            cols.append(f"coalesce(CAST(s.{c} AS DOUBLE), md.{c}) AS {c}")
        elif c in UNKNOWN_LEVEL_COLUMNS:
            cols.append(f"coalesce(s.{c}, 'unknown') AS {c}, s.{c} IS NULL AS missing_{c}")
        else:
            cols.append(f"s.{c}")
    keep = " AND ".join(f"s.{c} IS NOT NULL" for c in REQUIRED_BEFORE_FILL)
    return (f"{_SAMPLE_CTE}, md AS (SELECT {medians} FROM sample), "
            f"cleaned AS (SELECT {', '.join(cols)} FROM sample s, md "
            f"WHERE {keep} AND s.date_end >= TIMESTAMP '{EARLIEST_END}')")


CHURN_CLEAN_SAMPLE_SQL = (f"WITH {_clean_cte()} SELECT id, churn, date_first_activ, date_modif_prod, date_renewal, "
                          "cons_12m, forecast_cons, imp_cons, channel_sales, missing_channel_sales, activity_new, "
                          "missing_activity_new, origin_up, missing_origin_up FROM cleaned")


def _predictors_sql() -> str:
    from tabloom.sources.tables import declared_columns
    days = "(epoch({c}) / 86400.0)"
    maxima = ", ".join(f"max({days.format(c=c)}) AS {c}" for c in DATE_COLUMNS)
    codes = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS col, level, row_number() OVER (ORDER BY mean, level) - 1 AS code FROM "
        f"(SELECT {c} AS level, avg(churn) AS mean FROM cleaned GROUP BY {c})" for c in RANKED_COLUMNS)
    cleaned_cols = [c for c, _ in declared_columns("churn_accounts") if c != "campaign_disc_ele"]
    cleaned_cols += [f"missing_{c}" for c in UNKNOWN_LEVEL_COLUMNS] + ["bad_dates"]
    cleaned_cols += [f"mean_{c}" for c in PRICE_COLUMNS] + ["churn"]
    out = []
    for c in cleaned_cols:
        if c in DROPPED_PREDICTORS:
            continue
        if c in DATE_COLUMNS:
            out.append(f"ln(mx.{c} - {days.format(c='x.' + c)} + 1) AS {c}")
        elif c in LOG_COLUMNS:
            out.append(f"ln(CASE WHEN x.{c} < 0 THEN 0 ELSE x.{c} END + 1) AS {c}")
        elif c in RANKED_COLUMNS:
            out.append(f"(SELECT code FROM codes WHERE col = '{c}' AND level = x.{c}) AS {c}")
        else:
            out.append(f"x.{c}")
    for name, (a, b) in PERIODS.items():
        out.append(f"(epoch(x.{b}) - epoch(x.{a})) / 86400.0 AS {name}")
    names = [e.rsplit(" AS ", 1)[1] if " AS " in e else e.split(".", 1)[1] for e in out]
    full = f"SELECT {', '.join(out)} FROM cleaned x, mx"
    not_null = " AND ".join(f"{n} IS NOT NULL" for n in names)
    return (f"WITH {_clean_cte()}, mx AS (SELECT {maxima} FROM cleaned), codes AS ({codes}), "
            f"full_table AS ({full}) SELECT id, churn, end_renewal, end_activ, modif_prod_first_activ, date_activ, "
            f"date_renewal, cons_12m, net_margin, CAST(channel_sales AS INTEGER) AS channel_sales, "
            f"CAST(origin_up AS INTEGER) AS origin_up FROM full_table WHERE {not_null}")


CHURN_BUILD_PREDICTORS_SQL = _predictors_sql()

CHURN_TOP_RISK_SEGMENT_SQL = """
WITH r AS (SELECT a.id, a.channel_sales, l.churn FROM churn_accounts a JOIN churn_labels l ON a.id = l.id),
lv AS (SELECT channel_sales, count(*) AS n, avg(churn) AS rate FROM r GROUP BY channel_sales),
pick AS (SELECT channel_sales FROM lv WHERE n >= 0.1 * (SELECT count(*) FROM r)
         ORDER BY rate DESC, n DESC, channel_sales ASC NULLS LAST LIMIT 1)
SELECT r.id, r.churn FROM r JOIN pick p ON r.channel_sales IS NOT DISTINCT FROM p.channel_sales
"""

CHURN_HISTORY_COVERAGE_SQL = """
SELECT a.id, coalesce(n, 0) AS price_rows, coalesce(n, 0) = 0 AS no_history
FROM churn_accounts a LEFT JOIN (SELECT id, count(*) AS n FROM price_history GROUP BY id) p ON a.id = p.id
"""

CHURN_WRITE_RANKED_TEMPLATE_SQL = """
WITH s AS (SELECT id, CASE WHEN has_gas = 't' THEN margin_net_pow_ele / 100.0 END AS score FROM churn_accounts),
p AS (SELECT id, CASE WHEN score IS NULL THEN NULL WHEN score < 0 THEN 0.0 WHEN score > 1 THEN 1.0
             ELSE score END AS prob FROM s)
SELECT id, CASE WHEN prob IS NULL THEN NULL ELSE CAST(prob > 0.5 AS INTEGER) END AS Churn_prediction,
       prob AS Churn_probability, row_number() OVER (ORDER BY prob DESC NULLS LAST, id ASC) - 1 AS rank FROM p
"""
