import os

import pytest

from tabloom.plans import credit, quality as q
from tests.oracle import check_against_sql, duck, frames_equal

CASES = [
    (q.child_rows_dedupe_report, q.CHILD_ROWS_DEDUPE_REPORT_SQL, ["table_name"]),
    (q.orphan_rows_quarantine, q.ORPHAN_ROWS_QUARANTINE_SQL, ["check_name"]),
    (q.application_validation, q.APPLICATION_VALIDATION_SQL, ["rule"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql, key):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    check_against_sql(query(spark, base), base, sql, key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bureau_block_deliveries_add_up_to_the_whole_rollup(spark, folder):
    from pyspark.sql import functions as F

    from tabloom.plans.common import Job
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = Job(spark, base, "bureau_block_test")
    t = job.tables
    block = q.BureauBlock(job)
    # the test cuts the table into two deliveries by the parity of the credit id
    first = F.col("sk_id_bureau") % 2 == 1
    block.deliver("part_1", t.bureau.where(first), t.bureau_balance)
    out = block.deliver("part_2", t.bureau.where(~first))
    check_against_sql(out, base, credit.CREDIT_BUREAU_ROLLUP_SQL, ["sk_id_curr", "subset", "feature"])
    again = block.deliver("part_2", t.bureau.where(~first))
    frames_equal(again, out.toPandas(), ["sk_id_curr", "subset", "feature"])


def test_bureau_block_follows_changed_deliveries_and_later_balances(spark, sf001):
    from pyspark.sql import functions as F

    from tabloom.plans.common import Job
    job = Job(spark, sf001, "bureau_block_changes")
    bureau, balance = job.tables.bureau, job.tables.bureau_balance
    block, key = q.BureauBlock(job), ["sk_id_curr", "subset", "feature"]
    some, other = F.col("sk_id_curr") % 3 == 0, F.col("sk_id_curr") % 3 == 1
    half = F.col("sk_id_bureau") % 2 == 0
    steps = [("a", bureau.where(some), balance.where(half), bureau.where(some), balance.where(half)),
             ("b", bureau.where(other), balance.where(~half), bureau.where(some | other), balance),  # balances of credits of "a" too
             ("a", bureau.where(some & half), balance.where(half), bureau.where(some & half | other), balance),  # fewer credits than before
             ("b", bureau.where(other).limit(0), balance.where(~half), bureau.where(some & half), balance)]
    for name, credits, balances, all_credits, all_balances in steps:
        found = block.deliver(name, credits, balances)
        frames_equal(found, credit.bureau_rollup_long(all_credits, all_balances).toPandas(), key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_rows_draws_distinct_input_rows(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = q.sample_installments(spark, base).toPandas()
    again = q.sample_installments(spark, base).toPandas()
    total = duck(base).execute("SELECT count(*) FROM installments").fetchone()[0]
    assert len(got) == min(1000, total)
    key = ["sk_id_prev", "sk_id_curr", "amt_payment"]
    src = duck(base).execute("SELECT sk_id_prev, sk_id_curr, amt_payment, count(*) AS n FROM installments "
                             "GROUP BY ALL").df()
    drawn = got.groupby(key, dropna=False).size().reset_index(name="k")
    merged = drawn.merge(src, on=key, how="left")
    assert (merged["k"] <= merged["n"]).all()
    assert sorted(map(tuple, got.fillna(-1).values.tolist())) == sorted(map(tuple, again.fillna(-1).values.tolist()))


def test_sample_rows_returns_all_when_fewer(spark):
    # made-up rows, with one row repeated
    df = spark.createDataFrame([(1, 1, 2.0), (1, 1, 2.0), (2, 1, None)], "sk_id_prev bigint, sk_id_curr bigint, amt_payment double")
    assert q.sample_rows(df, 1000).count() == 3


def test_sample_rows_do_not_depend_on_partitioning(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "installments.parquet")).select("sk_id_prev", "sk_id_curr",
                                                                                 "amt_payment")
    a = q.sample_rows(rows, 50).toPandas().fillna(-1).values.tolist()
    b = q.sample_rows(rows.repartition(7, "sk_id_curr"), 50).toPandas().fillna(-1).values.tolist()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
