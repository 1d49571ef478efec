"""Data-quality jobs: repeated rows, orphan rows, value rules, incremental merges and row samples.

Each job reads the raw tables with their declared schemas (a missing or
mistyped column stops the run), writes what it finds to the job's folder and
returns a small report. Splitting a table into kept and quarantined rows is
one pass: the rows are marked by a join with the parent keys and written once,
partitioned by the mark, and the report counts the written partitions.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.plans.common import Job
from tabloom.plans.credit import KEY, bureau_rollup_long, stack_applications
from tabloom.sources.stores import Stage, content_tag, list_names

DEDUPE_TABLES = ["installments", "pos_cash_balance", "bureau_balance", "price_history"]

# Parent-key checks: name -> (child table, child key, parent tables, parent key)
ORPHAN_CHECKS = {
    "bureau_applicant": ("bureau", "sk_id_curr", ["application_train", "application_test"], "sk_id_curr"),
    "bureau_balance_credit": ("bureau_balance", "sk_id_bureau", ["bureau"], "sk_id_bureau"),
    "installments_previous": ("installments", "sk_id_prev", ["previous_applications"], "sk_id_prev"),
    "churn_labels_account": ("churn_labels", "id", ["churn_accounts"], "id"),
    "price_history_account": ("price_history", "id", ["churn_accounts"], "id"),
}

DAYS_SENTINEL = 365243
INCOME_LIMIT = 10_000_000
VALIDATION_RULES = ["days_employed_sentinel", "gender_unknown", "annuity_missing", "goods_above_credit",
                    "income_extreme"]


def validation_rules() -> dict:
    """Validation rules over the stacked applications: name -> condition of a breaking row."""
    return {
        "days_employed_sentinel": F.col("days_employed") == DAYS_SENTINEL,
        "gender_unknown": ~F.coalesce(F.col("code_gender").isin("F", "M"), F.lit(False)),
        "annuity_missing": F.col("amt_annuity").isNull(),
        "goods_above_credit": F.col("amt_goods_price") > F.col("amt_credit"),
        "income_extreme": F.col("amt_income_total") > INCOME_LIMIT,
    }


def _job(spark: SparkSession, base: str) -> Job:
    return Job(spark, base, "quality")


def dedupe_report(job: Job, tables=DEDUPE_TABLES) -> DataFrame:
    """Writes a de-duplicated copy of each table; one report row per table."""
    spark = job.spark
    rows = []
    for name in tables:
        df = job.tables[name]
        copy = job.stage(f"dedup_{name}").write(df.dropDuplicates())
        total, distinct = df.count(), copy.count()
        rows.append((name, total, distinct, total - distinct))
    return spark.createDataFrame(rows, "table_name string, rows bigint, distinct_rows bigint, repeated bigint")


def child_rows_dedupe_report(spark: SparkSession, base: str) -> DataFrame:
    return dedupe_report(_job(spark, base))


def mark_orphans(child: DataFrame, key: str, parents: list[DataFrame], parent_key: str) -> DataFrame:
    """``child`` plus boolean ``orphan``: its key (null included) is in no parent table."""
    keys = None
    for p in parents:
        k = p.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull())
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.distinct().withColumn("_found", F.lit(True))
    return child.join(keys, key, "left").withColumn("orphan", F.col("_found").isNull()).drop("_found")


def orphan_quarantine(job: Job, checks=ORPHAN_CHECKS) -> DataFrame:
    """Writes each child table once, partitioned into quarantined and kept rows; counts both."""
    rows = []
    for name, (child, key, parents, parent_key) in checks.items():
        t = job.tables
        marked = mark_orphans(t[child], key, [t[p] for p in parents], parent_key).withColumn("check_name", F.lit(name))
        stored = job.stage(f"checked_{name}").write(marked, partition_by=["orphan"])
        # partition values read back as text, so the mark is compared as text
        flag = F.lower(F.col("orphan").cast("string")).alias("orphan")
        counts = {r["orphan"]: r["n"] for r in stored.groupBy(flag).agg(F.count(F.lit(1)).alias("n")).collect()}
        rows.append((name, counts.get("true", 0), counts.get("false", 0)))
    return job.spark.createDataFrame(rows, "check_name string, orphans bigint, kept bigint")


def orphan_rows_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return orphan_quarantine(_job(spark, base))


def validate(stacked: DataFrame, rules: dict | None = None) -> DataFrame:
    """``stacked`` plus ``broken``: the names of the rules the row breaks."""
    rules = rules or validation_rules()
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return stacked.withColumn("broken", F.array_compact(names))


def application_validation(spark: SparkSession, base: str) -> DataFrame:
    job = _job(spark, base)
    t = job.tables
    checked = validate(stack_applications(t.application_train, t.application_test))
    job.write_side(checked.where(F.size("broken") > 0), "review")
    counts = checked.agg(*[F.count_if(F.array_contains("broken", name)).alias(name) for name in VALIDATION_RULES])
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("rows")) for n in VALIDATION_RULES]))
    return counts.select(pairs.alias("_r")).select("_r.rule", F.col("_r.rows").cast("bigint").alias("rows"))


class BureauBlock:
    """Stored per-applicant bureau roll-up, kept current as deliveries of credits and monthly balances arrive.

    Each delivery is stored under its name. The applicants that a new one
    touches, by a credit or by a balance of theirs, are recomputed from all
    stored deliveries; others keep their rows. The same delivery again changes
    nothing. If one comes again with other rows, it replaces its earlier rows,
    and as those may have touched anyone, the block is built anew.
    """

    def __init__(self, job: Job):
        self.job = job
        self.block = job.stage("bureau_block_merged")

    def _stored(self, kind: str, name: str) -> Stage:
        return self.job.stage(f"bureau_block_{kind}/{name}")

    def _all(self, kind: str, like: DataFrame) -> DataFrame:
        names = list_names(self.job.spark, self.job.stage(f"bureau_block_{kind}").folder)
        stages = [s for s in (self._stored(kind, n) for n in names) if s.exists()]
        return reduce(DataFrame.unionByName, [s.read() for s in stages], like.limit(0))

    def deliver(self, name: str, bureau: DataFrame, balance: DataFrame | None = None) -> DataFrame:
        balance = self.job.tables.bureau_balance.limit(0) if balance is None else balance
        tag = f"{name}.{content_tag(bureau)}{content_tag(balance)}"
        merged = [m.split("-", 1)[1].rsplit(".", 1)[0] for m in self.block.versions()]
        earlier = [m for m in merged if m.startswith(f"{name}.")]
        if earlier and earlier[-1] == tag:
            return self.block.read()
        for kind, rows in (("credits", bureau), ("balances", balance)):
            self._stored(kind, name).write(rows)
        credits, balances = self._all("credits", bureau), self._all("balances", balance)
        kept = None
        if self.block.exists() and not earlier:
            touched = bureau.select(KEY).union(credits.join(balance.select("sk_id_bureau"), "sk_id_bureau", "left_semi").select(KEY)).distinct()
            credits = credits.join(touched, KEY, "left_semi")
            kept = self.block.read().join(touched, KEY, "left_anti")
        rollup = bureau_rollup_long(credits, balances)
        rollup = rollup if kept is None else kept.unionByName(rollup.select(*kept.columns))
        return self.block.write(rollup, version=f"{tag}.{uuid.uuid4().hex[:8]}")


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Up to ``n`` rows without replacement: the rows with the ``n`` smallest seeded hashes.

    Each row's draw is a 64-bit hash of the seed and its values, so the
    sample is the same whatever the partitioning and after any task retry;
    ties go by the row's values. Spark keeps only the ``n`` best rows per
    partition before merging, so the work is one pass and memory is bounded
    by ``n``.
    """
    cols = df.columns
    return (df.withColumn("_u", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
            .orderBy("_u", *[F.col(c).asc_nulls_first() for c in cols]).limit(n).drop("_u"))


def sample_installments(spark: SparkSession, base: str) -> DataFrame:
    rows = _job(spark, base).tables.installments.select("sk_id_prev", "sk_id_curr", "amt_payment")
    return sample_rows(rows, 1000)


# ---------------------------------------------------------------- SQL statement of each query (DuckDB), for tests

CHILD_ROWS_DEDUPE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS distinct_rows, (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated"
    for t in DEDUPE_TABLES)


def _orphan_sql(name: str, child: str, key: str, parents: list[str], parent_key: str) -> str:
    found = " OR ".join(f"EXISTS (SELECT 1 FROM {p} WHERE {p}.{parent_key} = c.{key})" for p in parents)
    return (f"SELECT '{name}' AS check_name, count(*) FILTER (WHERE NOT ({found})) AS orphans, "
            f"count(*) FILTER (WHERE {found}) AS kept FROM {child} c")


ORPHAN_ROWS_QUARANTINE_SQL = "\nUNION ALL\n".join(_orphan_sql(n, *spec) for n, spec in ORPHAN_CHECKS.items())

APPLICATION_VALIDATION_SQL = """
WITH s AS (SELECT * FROM application_train UNION ALL BY NAME SELECT * FROM application_test)
SELECT 'days_employed_sentinel' AS rule, count(*) FILTER (WHERE days_employed = 365243) AS rows FROM s
UNION ALL SELECT 'gender_unknown', count(*) FILTER (WHERE code_gender IS NULL OR code_gender NOT IN ('F', 'M')) FROM s
UNION ALL SELECT 'annuity_missing', count(*) FILTER (WHERE amt_annuity IS NULL) FROM s
UNION ALL SELECT 'goods_above_credit', count(*) FILTER (WHERE amt_goods_price > amt_credit) FROM s
UNION ALL SELECT 'income_extreme', count(*) FILTER (WHERE amt_income_total > 10000000) FROM s
"""
