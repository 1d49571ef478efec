"""Credit-default job: child-table roll-ups and the applicant feature table.

Applications are stacked (train and test in one table with ``is_train``), and
each child table is reduced to one block of columns per applicant:

- bureau credits, with their monthly balances rolled up per credit first,
  aggregated for all, active and closed credits in one pass;
- point-of-sale monthly balances;
- installment payments, with derived payment ratio, shortfall and days late
  or early;
- card balances, every numeric column.

The blocks are stored stages, so a stopped run resumes from the blocks it
already wrote. Every aggregation is algebraic and partially aggregated before
its shuffle, which keeps a parent with a large share of the child rows (one
applicant holds about a tenth of all installments) from becoming a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.scalar import iterated_log, positive_flag, positive_part, safe_ratio, sum_skip_nulls
from tabloom.operators.aggregate import (agg_expr, aggregate_by_spec, aggregate_long, approx_distinct, gather_parents,
                                         level_shares, numeric_columns, string_columns)
from tabloom.plans.common import Job

KEY = "sk_id_curr"

# Bureau aggregates per applicant: column -> functions.
BUREAU_SPEC = {
    "days_credit": ["min", "max", "mean", "var"],
    "days_credit_enddate": ["min", "max", "mean"],
    "days_credit_update": ["mean"],
    "credit_day_overdue": ["max", "mean"],
    "amt_credit_max_overdue": ["mean"],
    "amt_credit_sum": ["max", "mean", "sum"],
    "amt_credit_sum_debt": ["max", "mean", "sum"],
    "amt_credit_sum_overdue": ["mean"],
    "amt_credit_sum_limit": ["mean", "sum"],
    "amt_annuity": ["max", "mean"],
    "cnt_credit_prolong": ["sum"],
    "months_balance_min": ["min"],
    "months_balance_max": ["max"],
    "months_balance_size": ["mean", "sum"],
}
# Subsets of bureau credits by their exact status text.
BUREAU_SUBSET_STATUS = {"all": None, "active": "Active", "closed": "Closed"}
BUREAU_PREFIXES = {"all": "buro_", "active": "active_", "closed": "closed_"}

POS_SPEC = {"months_balance": ["max", "mean", "size"], "sk_dpd": ["max", "mean"], "sk_dpd_def": ["max", "mean"]}

INSTALLMENT_SPEC = {
    "dpd": ["max", "mean", "sum"],
    "dbd": ["max", "mean", "sum"],
    "perc": ["max", "mean", "sum", "var"],
    "diff": ["max", "mean", "sum", "var"],
    "amt_instalment": ["max", "mean", "sum"],
    "amt_payment": ["min", "max", "mean", "sum"],
    "days_entry_payment": ["max", "mean", "sum"],
}

CARD_FUNCS = ["min", "max", "mean", "sum", "var"]

# Iterated-log depth per column group of the applications.
LOG_DEPTHS = [
    (("amt_annuity", "amt_credit", "amt_goods_price", "amt_req_credit_bureau_year"), 1),
    (("amt_income_total",), 4),
    (("apartments_", "basementarea_"), 15),
    (("obs_", "def_"), 40),
    (("totalarea_mode",), 1),
]
POSITIVE_FLAG_PREFIXES = ("amt_", "apartments_", "basementarea_", "def_", "obs_")
RARE_DOCUMENTS = ["flag_document_2", "flag_document_4", "flag_document_7", "flag_document_10",
                  "flag_document_12", "flag_document_17"]
DAYS_SENTINEL = 365243


# ---------------------------------------------------------------- operators

def stack_applications(train: DataFrame, test: DataFrame, key: str = KEY, check_overlap: bool = True) -> DataFrame:
    """Union by name with ``is_train``; a column present on one side only is null on the other."""
    if check_overlap:
        both = train.select(key).join(test.select(key), key, "left_semi").limit(1).count()
        if both:
            raise ValueError(f"{key} values occur in both the training and the test table")
    return (train.withColumn("is_train", F.lit(True))
            .unionByName(test.withColumn("is_train", F.lit(False)), allowMissingColumns=True))


def bureau_subsets() -> dict:
    return {name: (None if status is None else F.col("credit_active") == status)
            for name, status in BUREAU_SUBSET_STATUS.items()}


def bureau_balance_rollup(bureau_balance: DataFrame) -> DataFrame:
    """Per bureau credit: first and last month and number of monthly rows."""
    return bureau_balance.groupBy("sk_id_bureau").agg(
        F.min("months_balance").alias("months_balance_min"),
        F.max("months_balance").alias("months_balance_max"),
        F.count(F.lit(1)).alias("months_balance_size"))


def bureau_with_balance(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Bureau credits with their balance roll-up; balances of unknown credits are ignored."""
    return bureau.join(bureau_balance_rollup(bureau_balance), "sk_id_bureau", "left")


def bureau_rollup_wide(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """One row per applicant: ``buro_*``, ``active_*`` and ``closed_*`` blocks, one aggregation."""
    joined = bureau_with_balance(bureau, bureau_balance)
    subsets = {BUREAU_PREFIXES[k]: v for k, v in bureau_subsets().items() if v is not None}
    return aggregate_by_spec(joined, KEY, BUREAU_SPEC, prefix=BUREAU_PREFIXES["all"], subsets=subsets)


def bureau_rollup_long(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """``(sk_id_curr, subset, feature, value)`` for subsets all, active and closed."""
    return aggregate_long(bureau_with_balance(bureau, bureau_balance), KEY, BUREAU_SPEC, bureau_subsets())


def pos_rollup(pos: DataFrame) -> DataFrame:
    agg = aggregate_by_spec(pos, KEY, POS_SPEC, prefix="pos_", extra=[F.count(F.lit(1)).alias("pos_count")])
    return agg.select(KEY, *[F.col(c).cast("double").alias(c) if not c.endswith("_size") and c != "pos_count"
                             else F.col(c) for c in agg.columns if c != KEY])


def installment_measures(installments: DataFrame) -> DataFrame:
    """Per payment: paid ratio, shortfall, days past due and days before due."""
    return installments.select(
        KEY, "sk_id_prev", "num_instalment_version", "amt_instalment", "amt_payment", "days_entry_payment",
        safe_ratio("amt_payment", "amt_instalment").alias("perc"),
        (F.col("amt_instalment") - F.col("amt_payment")).alias("diff"),
        positive_part(F.col("days_entry_payment") - F.col("days_instalment")).cast("double").alias("dpd"),
        positive_part(F.col("days_instalment") - F.col("days_entry_payment")).cast("double").alias("dbd"))


def installments_rollup(installments: DataFrame) -> DataFrame:
    measures = installment_measures(installments)
    return aggregate_by_spec(
        measures, KEY, INSTALLMENT_SPEC, prefix="instal_",
        extra=[F.count_distinct("num_instalment_version").alias("instal_version_nunique"),
               F.count(F.lit(1)).alias("instal_count")])


def card_rollup_long(card: DataFrame) -> DataFrame:
    """``(sk_id_curr, column, func, value)`` for every numeric column, plus ``(count, size)``."""
    cols = numeric_columns(card, exclude=("sk_id_prev", KEY))
    exprs = [F.count(F.lit(1)).cast("double").alias("_count")]
    labels = [("count", "size", "_count")]
    for c in cols:
        for func in CARD_FUNCS:
            alias = f"_a{len(labels)}"
            exprs.append(agg_expr(c, func).cast("double").alias(alias))
            labels.append((c, func, alias))
    wide = card.groupBy(KEY).agg(*exprs)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.lit(f).alias("func"), F.col(a).alias("value"))
                                for c, f, a in labels]))
    return wide.select(KEY, stack.alias("_s")).select(KEY, "_s.*")


def card_rollup_wide(card: DataFrame) -> DataFrame:
    cols = numeric_columns(card, exclude=("sk_id_prev", KEY))
    return aggregate_by_spec(card, KEY, {c: CARD_FUNCS for c in cols}, prefix="cc_",
                             extra=[F.count(F.lit(1)).alias("cc_count")])


def child_level_shares(t) -> DataFrame:
    """Level shares of the child tables' status and type columns, one long table."""
    parts = [("pos_cash_balance", t.pos_cash_balance, KEY, "name_contract_status"),
             ("card_balance", t.card_balance, KEY, "name_contract_status"),
             ("bureau", t.bureau, KEY, "credit_type"),
             ("bureau_balance", t.bureau_balance, "sk_id_bureau", "status")]
    out = None
    for source, df, key, column in parts:
        shares = level_shares(df, key, column).select(
            F.lit(source).alias("source"), F.col(key).alias("parent"), "level", "share")
        out = shares if out is None else out.unionByName(shares)
    return out


def two_level_rollup(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Statuses to credits to applicants; the mean of shares is not weighted by size."""
    per_credit = bureau_balance.groupBy("sk_id_bureau").agg(
        F.min("months_balance").alias("_min"), F.max("months_balance").alias("_max"),
        F.count(F.lit(1)).alias("_size"),
        F.avg(F.col("status").eqNullSafe("X").cast("double")).alias("_x"))
    joined = bureau.select(KEY, "sk_id_bureau").join(per_credit, "sk_id_bureau", "left")
    return joined.groupBy(KEY).agg(
        F.min("_min").alias("mb_min"), F.max("_max").alias("mb_max"),
        F.avg("_size").alias("size_mean"), F.coalesce(F.sum("_size"), F.lit(0)).cast("bigint").alias("size_sum"),
        F.avg("_x").alias("x_share"))


def distinct_counts(installments: DataFrame) -> DataFrame:
    return installments.groupBy(KEY).agg(F.count_distinct("sk_id_prev").alias("loans"),
                                         F.count_distinct("num_instalment_version").alias("versions"))


def approx_distinct_loans(installments: DataFrame) -> DataFrame:
    return installments.groupBy(KEY).agg(approx_distinct("sk_id_prev").alias("loans_approx"))


def engineer_features(stacked: DataFrame) -> DataFrame:
    """Positive flags, rare-document sum, iterated logs and the days-employed sentinel."""
    cols = stacked.columns
    flags = [c for c in cols if c.startswith(POSITIVE_FLAG_PREFIXES) or c == "days_last_phone_change"]
    rare = [c for c in RARE_DOCUMENTS if c in cols]
    depth = {}
    for names, k in LOG_DEPTHS:
        for c in cols:
            if c in names or any(c.startswith(n) for n in names if n.endswith("_")):
                depth[c] = k
    out = []
    for c in cols:
        if c == "flag_mobil" or c in rare:
            continue
        if c in depth:
            out.append(iterated_log(c, depth[c]).alias(c))
        elif c == "days_employed":
            out.append(F.when(F.col(c) != DAYS_SENTINEL, F.col(c)).alias(c))
            out.append(F.col(c).eqNullSafe(DAYS_SENTINEL).cast("int").alias("days_employed_anom"))
        else:
            out.append(F.col(c))
    out += [positive_flag(c).alias(f"{c}_nz") for c in flags]
    out.append(sum_skip_nulls(rare).cast("int").alias("flag_document_rare"))
    return stacked.select(*out)


def is_flag_column(name: str) -> bool:
    return name.startswith("flag_") or name.endswith("_nz") or name.endswith("_anom")


def previous_rollup(previous: DataFrame) -> DataFrame:
    """Previous applications: sentinels to null, medians filled, then per-applicant aggregates.

    Sentinels: 365243 in the ``days_*`` columns and -1 in ``sellerplace_area``.
    Numeric columns are filled with their exact median over all rows, then
    aggregated with min, max, mean, sum and sample sd; text columns give level
    shares (long table, returned second).
    """
    from tabloom.operators.impute import fill_median

    cleaned = previous.select(*[
        (F.when(F.col(c) != DAYS_SENTINEL, F.col(c)).alias(c) if c.startswith("days_") else
         F.when(F.col(c) != -1, F.col(c)).alias(c) if c == "sellerplace_area" else F.col(c))
        for c in previous.columns])
    cols = numeric_columns(cleaned, exclude=(KEY, "sk_id_prev"))
    filled = fill_median(cleaned, cols).transform(cleaned)
    spec = {c: ["min", "max", "mean", "sum", "std"] for c in cols}
    wide = aggregate_by_spec(gather_parents(filled, KEY), KEY, spec, prefix="prev_", extra=[F.count(F.lit(1)).alias("prev_count")])
    levels = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in string_columns(cleaned)]))
    long = gather_parents(cleaned, KEY).select(KEY, levels.alias("_l")).select(KEY, "_l.*")
    shares = level_shares(long, [KEY, "column"], "level").select(KEY, "column", "level", "share")
    return wide, shares


# ---------------------------------------------------------------- jobs

def _stacked(job: Job) -> DataFrame:
    t = job.tables
    return job.materialize("stacked", lambda: stack_applications(t.application_train, t.application_test))


def credit_stack_applications(spark: SparkSession, base: str) -> DataFrame:
    """Train and test applications in one stored table with ``is_train``."""
    job = Job(spark, base, "credit")
    return _stacked(job).select(KEY, "is_train", "target", "amt_credit", "ext_source_1")


def credit_bureau_balance_rollup(spark: SparkSession, base: str) -> DataFrame:
    job = Job(spark, base, "credit")
    bb = job.tables.bureau_balance
    job.write_side(level_shares(bb, "sk_id_bureau", "status"), "bureau_balance_status_shares")
    return bureau_balance_rollup(bb)


def credit_bureau_rollup(spark: SparkSession, base: str) -> DataFrame:
    """27 bureau aggregates per applicant for all, active and closed credits (long form).

    Also stores the wide block and writes level shares of the bureau text
    columns and of balance status.
    """
    job = Job(spark, base, "credit")
    t = job.tables
    job.materialize("bureau_block", lambda: bureau_rollup_wide(t.bureau, t.bureau_balance))
    shares = None
    for c in ("credit_active", "credit_currency", "credit_type"):
        s = level_shares(t.bureau, KEY, c).select(KEY, F.lit(c).alias("column"), "level", "share")
        shares = s if shares is None else shares.unionByName(s)
    job.write_side(shares, "bureau_level_shares")
    job.write_side(level_shares(t.bureau_balance, "sk_id_bureau", "status"), "bureau_balance_status_shares")
    return bureau_rollup_long(t.bureau, t.bureau_balance)


def credit_pos_rollup(spark: SparkSession, base: str) -> DataFrame:
    job = Job(spark, base, "credit")
    pos = job.tables.pos_cash_balance
    job.write_side(level_shares(pos, KEY, "name_contract_status"), "pos_status_shares")
    return pos_rollup(pos)


def credit_installments_rollup(spark: SparkSession, base: str) -> DataFrame:
    job = Job(spark, base, "credit")
    wide = installments_rollup(job.tables.installments)
    order = ["instal_version_nunique"] + [f"instal_{c}_{f}" for c, fs in INSTALLMENT_SPEC.items() for f in fs]
    return wide.select(KEY, *order, "instal_count")


def credit_card_rollup(spark: SparkSession, base: str) -> DataFrame:
    job = Job(spark, base, "credit")
    card = job.tables.card_balance
    job.materialize("card_block", lambda: card_rollup_wide(card))
    return card_rollup_long(card)


def credit_child_level_shares(spark: SparkSession, base: str) -> DataFrame:
    return child_level_shares(Job(spark, base, "credit").tables)


def aggregate_two_level(spark: SparkSession, base: str) -> DataFrame:
    t = Job(spark, base, "credit").tables
    return two_level_rollup(t.bureau, t.bureau_balance)


def aggregate_distinct_count(spark: SparkSession, base: str) -> DataFrame:
    return distinct_counts(Job(spark, base, "credit").tables.installments)


def credit_approx_distinct_loans(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_loans(Job(spark, base, "credit").tables.installments)


def feature_blocks(job: Job) -> dict[str, DataFrame]:
    """The four stored roll-up blocks; each is reused when already stored."""
    t = job.tables
    return {
        "bureau": job.materialize("bureau_block", lambda: bureau_rollup_wide(t.bureau, t.bureau_balance)),
        "pos": job.materialize("pos_block", lambda: pos_rollup(t.pos_cash_balance)),
        "installments": job.materialize("installments_block", lambda: installments_rollup(t.installments)),
        "card": job.materialize("card_block", lambda: card_rollup_wide(t.card_balance)),
    }


def feature_table(job: Job, force: bool = False) -> DataFrame:
    def build() -> DataFrame:
        out = _stacked(job)
        for block in feature_blocks(job).values():
            out = out.join(block, KEY, "left")
        return out
    return job.materialize("feature_table", build, force)


def credit_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Stacked applications with every roll-up block left-joined by applicant."""
    job = Job(spark, base, "credit")
    return feature_table(job).select(KEY, "is_train", "target", "buro_days_credit_mean",
                                     "active_amt_credit_sum_debt_sum", "pos_count", "instal_count",
                                     "instal_dpd_mean", "cc_count")


def credit_engineer_features(spark: SparkSession, base: str) -> DataFrame:
    job = Job(spark, base, "credit")
    out = engineer_features(_stacked(job))
    return out.select(KEY, "amt_credit_nz", "def_30_cnt_social_circle_nz", "flag_document_rare", "amt_income_total",
                      "apartments_avg", "obs_30_cnt_social_circle", "days_employed", "days_employed_anom")


def encode_scale_model(engineered: DataFrame):
    """Label codes for text columns and null-keeping robust scaling for numeric ones."""
    from tabloom.operators.encode import LabelEncoder
    from tabloom.operators.scale import MedianFilledRobustScaler

    text = string_columns(engineered)
    numeric = [c for c in numeric_columns(engineered, exclude=(KEY, "target")) if not is_flag_column(c)]
    encoder = LabelEncoder(text, null_level="nan").fit(engineered)
    scaler = MedianFilledRobustScaler(numeric).fit(engineered)
    return encoder, scaler


def credit_encode_scale(spark: SparkSession, base: str) -> DataFrame:
    """Model-ready applicant table; the fitted codes and scaling are stored for reuse."""
    job = Job(spark, base, "credit")
    engineered = engineer_features(_stacked(job))
    encoder, scaler = encode_scale_model(engineered)
    encoder.save(job.output("label_codes"))
    scaler.save(job.output("robust_scaling"))
    out = scaler.transform(encoder.transform(engineered))
    return out.select(KEY, "code_gender", "occupation_type", "organization_type", "amt_credit", "ext_source_1",
                      "days_birth")


def credit_previous_rollup(spark: SparkSession, base: str) -> DataFrame:
    job = Job(spark, base, "credit")
    wide, shares = previous_rollup(job.tables.previous_applications)
    job.write_side(shares, "previous_level_shares")
    return wide


# ---------------------------------------------------------------- SQL statement of each query (DuckDB), for tests

CREDIT_STACK_APPLICATIONS_SQL = """
SELECT sk_id_curr, true AS is_train, target, amt_credit, ext_source_1 FROM application_train
UNION ALL
SELECT sk_id_curr, false AS is_train, NULL::INTEGER AS target, amt_credit, ext_source_1 FROM application_test
"""

CREDIT_BUREAU_BALANCE_ROLLUP_SQL = """
SELECT sk_id_bureau, min(months_balance) AS months_balance_min, max(months_balance) AS months_balance_max,
       count(*) AS months_balance_size
FROM bureau_balance GROUP BY sk_id_bureau
"""


def _bureau_rollup_sql() -> str:
    fn = {"min": "min({x})", "max": "max({x})", "mean": "avg({x})", "var": "var_samp({x})",
          "sum": "coalesce(sum({x}), 0)"}
    subsets = [("all", "TRUE"), ("active", "credit_active = 'Active'"), ("closed", "credit_active = 'Closed'")]
    parts = []
    for name, cond in subsets:
        for column, funcs in BUREAU_SPEC.items():
            for func in funcs:
                x = f"CASE WHEN {cond} THEN {column} END"
                expr = fn[func].format(x=x)
                if func == "sum" and name != "all":
                    expr = f"CASE WHEN count(CASE WHEN {cond} THEN 1 END) > 0 THEN {expr} END"
                parts.append(f"SELECT sk_id_curr, '{name}' AS subset, '{column}_{func}' AS feature, "
                             f"CAST({expr} AS DOUBLE) AS value FROM j GROUP BY sk_id_curr")
    return ("WITH bb AS (SELECT sk_id_bureau, min(months_balance) AS months_balance_min, "
            "max(months_balance) AS months_balance_max, count(*) AS months_balance_size "
            "FROM bureau_balance GROUP BY sk_id_bureau), "
            "j AS (SELECT b.*, bb.months_balance_min, bb.months_balance_max, bb.months_balance_size "
            "FROM bureau b LEFT JOIN bb USING (sk_id_bureau))\n" + "\nUNION ALL\n".join(parts))


CREDIT_BUREAU_ROLLUP_SQL = _bureau_rollup_sql()

CREDIT_POS_ROLLUP_SQL = """
SELECT sk_id_curr,
       CAST(max(months_balance) AS DOUBLE) AS pos_months_balance_max, avg(months_balance) AS pos_months_balance_mean,
       count(*) AS pos_months_balance_size,
       CAST(max(sk_dpd) AS DOUBLE) AS pos_sk_dpd_max, avg(sk_dpd) AS pos_sk_dpd_mean,
       CAST(max(sk_dpd_def) AS DOUBLE) AS pos_sk_dpd_def_max, avg(sk_dpd_def) AS pos_sk_dpd_def_mean,
       count(*) AS pos_count
FROM pos_cash_balance GROUP BY sk_id_curr
"""

CREDIT_INSTALLMENTS_ROLLUP_SQL = """
WITH m AS (
  SELECT sk_id_curr, num_instalment_version, amt_instalment, amt_payment, days_entry_payment,
         CASE WHEN amt_instalment IS NULL OR amt_payment IS NULL OR amt_instalment = 0 THEN 0.0
              WHEN isfinite(amt_payment / amt_instalment) THEN amt_payment / amt_instalment ELSE 0.0 END AS perc,
         amt_instalment - amt_payment AS diff,
         CAST(coalesce(greatest(days_entry_payment - days_instalment, 0), 0) AS DOUBLE) AS dpd,
         CAST(coalesce(greatest(days_instalment - days_entry_payment, 0), 0) AS DOUBLE) AS dbd
  FROM installments)
SELECT sk_id_curr, count(DISTINCT num_instalment_version) AS instal_version_nunique,
  max(dpd) AS instal_dpd_max, avg(dpd) AS instal_dpd_mean, coalesce(sum(dpd), 0) AS instal_dpd_sum,
  max(dbd) AS instal_dbd_max, avg(dbd) AS instal_dbd_mean, coalesce(sum(dbd), 0) AS instal_dbd_sum,
  max(perc) AS instal_perc_max, avg(perc) AS instal_perc_mean, coalesce(sum(perc), 0) AS instal_perc_sum,
  var_samp(perc) AS instal_perc_var,
  max(diff) AS instal_diff_max, avg(diff) AS instal_diff_mean, coalesce(sum(diff), 0) AS instal_diff_sum,
  var_samp(diff) AS instal_diff_var,
  max(amt_instalment) AS instal_amt_instalment_max, avg(amt_instalment) AS instal_amt_instalment_mean,
  coalesce(sum(amt_instalment), 0) AS instal_amt_instalment_sum,
  min(amt_payment) AS instal_amt_payment_min, max(amt_payment) AS instal_amt_payment_max,
  avg(amt_payment) AS instal_amt_payment_mean, coalesce(sum(amt_payment), 0) AS instal_amt_payment_sum,
  max(days_entry_payment) AS instal_days_entry_payment_max, avg(days_entry_payment) AS instal_days_entry_payment_mean,
  coalesce(sum(days_entry_payment), 0) AS instal_days_entry_payment_sum,
  count(*) AS instal_count
FROM m GROUP BY sk_id_curr
"""

_CARD_NUMERIC = ["months_balance", "amt_balance", "amt_credit_limit_actual", "amt_drawings_atm_current",
                 "amt_drawings_current", "amt_inst_min_regularity", "amt_payment_current",
                 "amt_payment_total_current", "amt_receivable_principal", "amt_total_receivable",
                 "cnt_drawings_atm_current", "cnt_drawings_current", "cnt_instalment_mature_cum", "sk_dpd",
                 "sk_dpd_def"]


def _card_rollup_sql() -> str:
    fn = {"min": "min({x})", "max": "max({x})", "mean": "avg({x})", "var": "var_samp({x})",
          "sum": "coalesce(sum({x}), 0)"}
    parts = ["SELECT sk_id_curr, 'count' AS column, 'size' AS func, CAST(count(*) AS DOUBLE) AS value "
             "FROM card_balance GROUP BY sk_id_curr"]
    for c in _CARD_NUMERIC:
        for f in CARD_FUNCS:
            parts.append(f"SELECT sk_id_curr, '{c}' AS column, '{f}' AS func, "
                         f"CAST({fn[f].format(x=c)} AS DOUBLE) AS value FROM card_balance GROUP BY sk_id_curr")
    return "\nUNION ALL\n".join(parts)


CREDIT_CARD_ROLLUP_SQL = _card_rollup_sql()

CREDIT_CHILD_LEVEL_SHARES_SQL = """
WITH src AS (
  SELECT 'pos_cash_balance' AS source, sk_id_curr AS parent, name_contract_status AS level FROM pos_cash_balance
  UNION ALL SELECT 'card_balance', sk_id_curr, name_contract_status FROM card_balance
  UNION ALL SELECT 'bureau', sk_id_curr, credit_type FROM bureau
  UNION ALL SELECT 'bureau_balance', sk_id_bureau, status FROM bureau_balance)
SELECT source, parent, level,
       count(*) / sum(count(*)) OVER (PARTITION BY source, parent) AS share
FROM src GROUP BY source, parent, level
"""

AGGREGATE_TWO_LEVEL_SQL = """
WITH c AS (SELECT sk_id_bureau, min(months_balance) AS mn, max(months_balance) AS mx, count(*) AS sz,
                  avg(CASE WHEN status = 'X' THEN 1.0 ELSE 0.0 END) AS xs
           FROM bureau_balance GROUP BY sk_id_bureau)
SELECT b.sk_id_curr, min(c.mn) AS mb_min, max(c.mx) AS mb_max, avg(c.sz) AS size_mean,
       CAST(coalesce(sum(c.sz), 0) AS BIGINT) AS size_sum, avg(c.xs) AS x_share
FROM bureau b LEFT JOIN c USING (sk_id_bureau) GROUP BY b.sk_id_curr
"""

AGGREGATE_DISTINCT_COUNT_SQL = """
SELECT sk_id_curr, count(DISTINCT sk_id_prev) AS loans, count(DISTINCT num_instalment_version) AS versions
FROM installments GROUP BY sk_id_curr
"""

CREDIT_FEATURE_TABLE_SQL = """
WITH s AS (SELECT sk_id_curr, true AS is_train, target FROM application_train
           UNION ALL SELECT sk_id_curr, false, NULL::INTEGER FROM application_test),
bu AS (SELECT sk_id_curr, avg(days_credit) AS buro_days_credit_mean,
              CASE WHEN count(CASE WHEN credit_active = 'Active' THEN 1 END) > 0
                   THEN coalesce(sum(CASE WHEN credit_active = 'Active' THEN amt_credit_sum_debt END), 0) END
                AS active_amt_credit_sum_debt_sum
       FROM bureau GROUP BY sk_id_curr),
po AS (SELECT sk_id_curr, count(*) AS pos_count FROM pos_cash_balance GROUP BY sk_id_curr),
ins AS (SELECT sk_id_curr, count(*) AS instal_count,
               avg(CAST(coalesce(greatest(days_entry_payment - days_instalment, 0), 0) AS DOUBLE)) AS instal_dpd_mean
        FROM installments GROUP BY sk_id_curr),
cc AS (SELECT sk_id_curr, count(*) AS cc_count FROM card_balance GROUP BY sk_id_curr)
SELECT s.sk_id_curr, s.is_train, s.target, bu.buro_days_credit_mean, bu.active_amt_credit_sum_debt_sum,
       po.pos_count, ins.instal_count, ins.instal_dpd_mean, cc.cc_count
FROM s LEFT JOIN bu USING (sk_id_curr) LEFT JOIN po USING (sk_id_curr)
       LEFT JOIN ins USING (sk_id_curr) LEFT JOIN cc USING (sk_id_curr)
"""


def _iterated_log_sql(x: str, k: int) -> str:
    zeros = ", ".join(["0"] * k)
    return f"list_reduce([CAST({x} AS DOUBLE), {zeros}], lambda acc, y: CASE WHEN acc > -1 THEN ln(1 + acc) END)"


CREDIT_ENGINEER_FEATURES_SQL = f"""
WITH s AS (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)
SELECT sk_id_curr,
       CASE WHEN amt_credit > 0 THEN 1 ELSE 0 END AS amt_credit_nz,
       CASE WHEN def_30_cnt_social_circle > 0 THEN 1 ELSE 0 END AS def_30_cnt_social_circle_nz,
       CAST(coalesce(flag_document_2, 0) AS INTEGER) AS flag_document_rare,
       {_iterated_log_sql('amt_income_total', 4)} AS amt_income_total,
       {_iterated_log_sql('apartments_avg', 15)} AS apartments_avg,
       {_iterated_log_sql('obs_30_cnt_social_circle', 40)} AS obs_30_cnt_social_circle,
       CASE WHEN days_employed <> 365243 THEN days_employed END AS days_employed,
       CASE WHEN days_employed = 365243 THEN 1 ELSE 0 END AS days_employed_anom
FROM s
"""
