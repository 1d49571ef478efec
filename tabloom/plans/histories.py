"""Histories reduced to one row per account, applicant or loan: price moves, months in arrears and amounts owed.

All first collapse repeated rows to one row per key and date, which also
combines hot keys before the shuffle. The windows that follow then hold a
key's distinct dates, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.functions.scalar import nan_to_null
from tabloom.plans.common import Job

PRICES = ["price_p1_var", "price_p1_fix"]
LATE_STATUS = ["1", "2", "3", "4", "5"]
#: An amount owed up to this counts as nothing: sums of doubles rarely come out at exactly 0.
NOTHING_OWED = 0.0005


def price_changes(prices: DataFrame, columns: list[str], key: str = "id", date: str = "price_date") -> DataFrame:
    """Per key: number of dates, and for each price its change from first to last date and its largest rise.

    The highest price counts where a date has several. A rise is measured
    between neighbouring dates that have a price, 0 when the price never
    rises; change and rise are null with fewer than two such dates.
    """
    daily = prices.groupBy(key, date).agg(*[F.max(nan_to_null(c)).alias(c) for c in columns])
    earlier = Window.partitionBy(key).orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    steps = daily.select(key, date, *columns,
                         *[(F.col(c) - F.last(c, ignorenulls=True).over(earlier)).alias(f"_step_{c}") for c in columns])
    out = [F.count(date).cast("int").alias("dates")]
    for c in columns:
        seen = F.when(F.col(c).isNotNull(), F.col(date))
        several = F.count(f"_step_{c}") > 0
        out += [F.when(several, F.max_by(c, seen) - F.min_by(c, seen)).alias(f"change_{c}"),
                F.when(several, F.greatest(F.max(f"_step_{c}"), F.lit(0.0))).alias(f"rise_{c}")]
    return steps.groupBy(key).agg(*out)


def churn_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """How far each account's energy and power prices moved, beside its churn label."""
    t = Job(spark, base, "churn").tables
    labels = t.churn_labels.groupBy("id").agg(F.max("churn").alias("churn"))
    moved = price_changes(t.price_history, PRICES)
    return moved.join(labels, "id", "left").select("id", "churn", *[c for c in moved.columns if c != "id"])


def _months(rows: DataFrame, key: str, late: Column) -> DataFrame:
    return (rows.where(F.col("months_balance").isNotNull())
            .groupBy(key, "months_balance").agg(F.max(F.coalesce(late, F.lit(False))).alias("late")))


def late_months(months: DataFrame, key: str) -> DataFrame:
    """From ``(key, months_balance, late)``: months seen, months late, longest unbroken late run, last late month."""
    by_month = Window.partitionBy(key, "late").orderBy("months_balance")
    # successive late months share the difference between the month and its number among the late ones
    runs = (months.withColumn("_run", F.col("months_balance") - F.row_number().over(by_month))
            .groupBy(key, "late", "_run")
            .agg(F.count(F.lit(1)).alias("_n"), F.max("months_balance").alias("_last")))
    return runs.groupBy(key).agg(
        F.sum("_n").cast("int").alias("months"),
        F.sum(F.when(F.col("late"), F.col("_n"))).cast("int").alias("late_months"),
        F.max(F.when(F.col("late"), F.col("_n"))).cast("int").alias("longest_run"),
        F.max(F.when(F.col("late"), F.col("_last"))).alias("last_late"))


def credit_delinquency_timeline(spark: SparkSession, base: str) -> DataFrame:
    """One timeline per applicant from the bureau, point-of-sale and card months: how long and how recently late."""
    t = Job(spark, base, "credit").tables
    key = "sk_id_curr"
    owners = t.bureau.select("sk_id_bureau", key).distinct()
    bureau = _months(t.bureau_balance, "sk_id_bureau", F.col("status").isin(LATE_STATUS)).join(owners, "sk_id_bureau")
    overdue = F.col("sk_dpd") > 0
    months = bureau.select(key, "months_balance", "late")
    for balances in (t.pos_cash_balance, t.card_balance):
        months = months.unionByName(_months(balances, key, overdue))
    timeline = late_months(_months(months, key, F.col("late")), key)
    applicants = t.application_train.select(key).union(t.application_test.select(key)).distinct()
    return applicants.join(timeline, key, "left").fillna(0, ["months", "late_months", "longest_run"])


def arrears(installments: DataFrame, key: str = "sk_id_prev") -> DataFrame:
    """Per loan: the greatest amount owed at the end of a day, and the days before day 0 that ended with a debt.

    Due amounts and payments run through one account, so money paid early or
    in excess covers later demands. Halves of a row without a day or an
    amount, and those after day 0, don't count; a loan left with none owes 0.
    """
    def entry(day: str, amount: str, sign: int) -> Column:
        d, a = nan_to_null(day), nan_to_null(amount)
        counts = (d <= 0) & a.isNotNull()
        return F.struct(F.when(counts, F.floor(d)).alias("day"), F.when(counts, a * sign).alias("amount"))

    entries = installments.select(key, F.explode(F.array(entry("days_instalment", "amt_instalment", 1),
                                                         entry("days_entry_payment", "amt_payment", -1))).alias("_e"))
    days = entries.groupBy(key, F.col("_e.day").alias("day")).agg(F.sum("_e.amount").alias("change"))
    by_day = Window.partitionBy(key).orderBy("day")
    ends = days.select(key, F.sum("change").over(by_day).alias("owed"),
                       (F.lead("day", 1, 0).over(by_day) - F.col("day")).alias("lasts"))
    in_debt = F.col("owed") > NOTHING_OWED
    return ends.groupBy(key).agg(
        F.coalesce(F.max(F.when(in_debt, F.col("owed"))), F.lit(0.0)).alias("peak_owed"),
        F.coalesce(F.sum(F.when(in_debt, F.col("lasts"))), F.lit(0)).cast("long").alias("late_days"))


def credit_arrears_history(spark: SparkSession, base: str) -> DataFrame:
    """How deep and how long each previous loan was in arrears before the application."""
    return arrears(Job(spark, base, "credit").tables.installments)


# ---------------------------------------------------------------- SQL statement of each query (DuckDB), for tests

def _price_sql(c: str) -> str:
    return f"""
p_{c} AS (SELECT id, price_date AS d, max({c}) AS p FROM price_history
          WHERE {c} IS NOT NULL AND NOT isnan({c}) GROUP BY ALL),
s_{c} AS (SELECT *, p - lag(p) OVER (PARTITION BY id ORDER BY d) AS step FROM p_{c}),
m_{c} AS (SELECT id, arg_max(p, d) - arg_min(p, d) AS change, greatest(max(step), 0) AS rise FROM s_{c}
          GROUP BY id HAVING count(*) > 1)"""


CHURN_PRICE_CHANGES_SQL = f"""
WITH {", ".join(_price_sql(c) for c in PRICES)},
ids AS (SELECT id, CAST(count(DISTINCT price_date) AS INTEGER) AS dates FROM price_history GROUP BY id)
SELECT i.id, l.churn, i.dates, v.change AS change_price_p1_var, v.rise AS rise_price_p1_var,
       f.change AS change_price_p1_fix, f.rise AS rise_price_p1_fix
FROM ids i LEFT JOIN (SELECT id, max(churn) AS churn FROM churn_labels GROUP BY id) l USING (id)
LEFT JOIN m_price_p1_var v USING (id) LEFT JOIN m_price_p1_fix f USING (id)
"""

CREDIT_DELINQUENCY_TIMELINE_SQL = """
WITH seen AS (
  SELECT b.sk_id_curr, m.months_balance AS m, m.status IN ('1', '2', '3', '4', '5') AS late
  FROM bureau_balance m JOIN bureau b USING (sk_id_bureau)
  UNION ALL SELECT sk_id_curr, months_balance, coalesce(sk_dpd > 0, false) FROM pos_cash_balance
  UNION ALL SELECT sk_id_curr, months_balance, coalesce(sk_dpd > 0, false) FROM card_balance),
months AS (SELECT sk_id_curr, m, bool_or(late) AS late FROM seen GROUP BY ALL),
starts AS (SELECT a.sk_id_curr, a.m FROM months a
           LEFT JOIN months b ON b.sk_id_curr = a.sk_id_curr AND b.m = a.m - 1 AND b.late
           WHERE a.late AND b.m IS NULL),
runs AS (SELECT l.sk_id_curr, max(s.m) AS start, l.m FROM months l JOIN starts s
         ON s.sk_id_curr = l.sk_id_curr AND s.m <= l.m WHERE l.late GROUP BY l.sk_id_curr, l.m),
longest AS (SELECT sk_id_curr, max(m - start + 1) AS run FROM runs GROUP BY sk_id_curr),
totals AS (SELECT sk_id_curr, count(*) AS n, count(*) FILTER (WHERE late) AS k, max(m) FILTER (WHERE late) AS last
           FROM months GROUP BY sk_id_curr),
ids AS (SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test)
SELECT i.sk_id_curr, CAST(coalesce(n, 0) AS INTEGER) AS months, CAST(coalesce(k, 0) AS INTEGER) AS late_months,
       CAST(coalesce(run, 0) AS INTEGER) AS longest_run, last AS last_late
FROM ids i LEFT JOIN totals USING (sk_id_curr) LEFT JOIN longest USING (sk_id_curr)
"""

# every day of every loan in a row of its own
CREDIT_ARREARS_HISTORY_SQL = """
WITH entries AS (
  SELECT sk_id_prev, days_instalment AS d, amt_instalment AS a FROM installments
  UNION ALL SELECT sk_id_prev, days_entry_payment, -amt_payment FROM installments),
changes AS (SELECT sk_id_prev, CAST(d AS BIGINT) AS d, sum(a) AS a FROM entries
            WHERE d <= 0 AND a IS NOT NULL AND NOT isnan(a) GROUP BY ALL),
days AS (SELECT sk_id_prev, unnest(range(min(d), 1)) AS d FROM changes GROUP BY sk_id_prev),
ends AS (SELECT sk_id_prev, d, sum(coalesce(a, 0)) OVER (PARTITION BY sk_id_prev ORDER BY d) AS owed
         FROM days LEFT JOIN changes USING (sk_id_prev, d)),
debts AS (SELECT sk_id_prev, max(owed) AS peak, count(*) FILTER (WHERE d < 0) AS n FROM ends
          WHERE owed > 0.0005 GROUP BY sk_id_prev)
SELECT sk_id_prev, coalesce(peak, 0) AS peak_owed, coalesce(n, 0) AS late_days
FROM (SELECT DISTINCT sk_id_prev FROM installments) LEFT JOIN debts USING (sk_id_prev)
"""
