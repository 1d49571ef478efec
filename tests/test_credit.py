import pytest

from tabloom.plans import credit
from tests.oracle import check_against_sql

CASES = [
    (credit.credit_stack_applications, credit.CREDIT_STACK_APPLICATIONS_SQL, ["sk_id_curr"]),
    (credit.credit_bureau_balance_rollup, credit.CREDIT_BUREAU_BALANCE_ROLLUP_SQL, ["sk_id_bureau"]),
    (credit.credit_bureau_rollup, credit.CREDIT_BUREAU_ROLLUP_SQL, ["sk_id_curr", "subset", "feature"]),
    (credit.credit_pos_rollup, credit.CREDIT_POS_ROLLUP_SQL, ["sk_id_curr"]),
    (credit.credit_installments_rollup, credit.CREDIT_INSTALLMENTS_ROLLUP_SQL, ["sk_id_curr"]),
    (credit.credit_card_rollup, credit.CREDIT_CARD_ROLLUP_SQL, ["sk_id_curr", "column", "func"]),
    (credit.credit_child_level_shares, credit.CREDIT_CHILD_LEVEL_SHARES_SQL, ["source", "parent", "level"]),
    (credit.aggregate_two_level, credit.AGGREGATE_TWO_LEVEL_SQL, ["sk_id_curr"]),
    (credit.aggregate_distinct_count, credit.AGGREGATE_DISTINCT_COUNT_SQL, ["sk_id_curr"]),
    (credit.credit_feature_table, credit.CREDIT_FEATURE_TABLE_SQL, ["sk_id_curr"]),
    (credit.credit_engineer_features, credit.CREDIT_ENGINEER_FEATURES_SQL, ["sk_id_curr"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql, key):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    check_against_sql(query(spark, base), base, sql, key)


def test_stack_rejects_shared_ids(spark):
    train = spark.createDataFrame([(1, 0), (2, 1)], "sk_id_curr bigint, target int")
    test = spark.createDataFrame([(2,)], "sk_id_curr bigint")
    with pytest.raises(ValueError):
        credit.stack_applications(train, test)


def test_conditional_sum_is_null_for_absent_subset(spark):
    bureau = spark.createDataFrame(
        [(1, 10, "Closed", None), (1, 11, "Closed", None), (2, 12, "Active", 5.0)],
        "sk_id_curr bigint, sk_id_bureau bigint, credit_active string, amt_credit_sum_debt double")
    from tabloom.operators.aggregate import aggregate_by_spec
    from pyspark.sql import functions as F
    out = aggregate_by_spec(bureau, "sk_id_curr", {"amt_credit_sum_debt": ["sum", "mean", "size"]}, prefix="b_",
                            subsets={"a_": F.col("credit_active") == "Active"})
    rows = {r["sk_id_curr"]: r for r in out.collect()}
    assert rows[1]["b_amt_credit_sum_debt_sum"] == 0
    assert rows[1]["b_amt_credit_sum_debt_size"] == 2
    assert rows[1]["b_amt_credit_sum_debt_mean"] is None
    assert rows[1]["a_amt_credit_sum_debt_sum"] is None
    assert rows[2]["a_amt_credit_sum_debt_sum"] == 5.0


def test_two_level_mean_is_unweighted(spark):
    bureau = spark.createDataFrame([(1, 10), (1, 11)], "sk_id_curr bigint, sk_id_bureau bigint")
    bb = spark.createDataFrame([(10, -1, "X"), (11, -1, "0"), (11, -2, "0"), (11, -3, "0")],
                               "sk_id_bureau bigint, months_balance int, status string")
    row = credit.two_level_rollup(bureau, bb).first()
    assert row["x_share"] == 0.5
    assert row["size_sum"] == 4


def test_previous_rollup_sums_up_each_applicant_in_one_task(spark):
    """Both results are put together from an applicant's own rows, not from a pass for each column that all meet in one task."""
    rows = [(i, i % 40, float(i), "a" if i < 200 else None, "b") for i in range(400)]
    previous = spark.createDataFrame(rows, "sk_id_prev bigint, sk_id_curr bigint, amt_credit double, channel_type string, name_portfolio string")
    wide, shares = credit.previous_rollup(previous)
    assert {r.sk_id_curr: (r.prev_count, r.prev_amt_credit_sum) for r in wide.collect()} == {k: (10, sum(range(k, 400, 40))) for k in range(40)}
    assert sorted(map(tuple, shares.collect()), key=repr) == sorted(
        [(k, *found) for k in range(40) for found in (("channel_type", "a", 0.5), ("channel_type", None, 0.5), ("name_portfolio", "b", 1.0))], key=repr)
    for found in wide, shares:
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 1
