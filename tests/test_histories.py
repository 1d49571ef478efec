import os

import numpy as np
import pandas as pd
import pytest

from tabloom.plans import feed, histories
from tests.oracle import check_against_sql


def test_deliveries_in_any_order_and_twice(spark, tmp_path):
    # made-up feed: credit 1 moves to applicant 20, credit 2 is withdrawn and comes back
    from tabloom.sources.stores import Stage
    schema = ("sk_id_bureau long, entry_id long, withdrawn boolean, sk_id_curr long, credit_active string, "
              "days_credit int, amt_credit_sum_debt double")
    parts = {"a": [(1, 1, False, 10, "Active", -5, 7.0), (2, 2, False, 10, "Active", -9, None)],
             "b": [(2, 4, True, 10, "Active", -9, 1.0)],
             "c": [(1, 5, False, 20, "Closed", -5, 3.0), (2, 6, False, 10, "Active", -9, 2.0)]}
    results = []
    for order in ("abc", "cba", "bcacb"):
        stage = Stage(spark, str(tmp_path / order))
        for name in order:
            feed.apply_delivery(stage, spark.createDataFrame(parts[name], schema), name)
        results.append(sorted(tuple(r) for r in feed.applicant_credits(stage.read()).collect()))
    assert results == [[(10, 1, 1, 2.0, -9), (20, 1, 0, 3.0, -5)]] * 3


def test_a_changed_or_missing_delivery_builds_the_credits_anew(spark, tmp_path):
    """The feed of one folder is cut, changed back and emptied of one delivery between runs."""
    from tests.oracle import check_against_sql
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    whole = pd.read_parquet(os.path.join(base, "bureau_deliveries.parquet"))
    for part in (whole, whole[whole["sk_id_curr"] % 2 == 0], whole, whole[whole["delivery"] != "load_3"]):
        part.to_parquet(tmp_path / "bureau_deliveries.parquet", index=False)
        spark.catalog.clearCache()
        check_against_sql(feed.bureau_deliveries_apply(spark, str(tmp_path)), str(tmp_path), feed.BUREAU_DELIVERIES_APPLY_SQL, ["sk_id_curr"])


def test_arrears_of_single_loans(spark):
    nan = float("nan")
    # made-up loans: paid late, paid ahead, never paid, partly paid on the day of the application, nothing usable
    rows = [(1, -10.0, 5.0, -7.0, 5.0), (2, -10.0, 5.0, -20.0, 9.0), (2, -5.0, 5.0, None, None),
            (3, -4.0, 2.5, None, 3.0), (3, -4.0, 2.5, 3.0, 2.5), (4, -2.0, 8.0, 0.0, 3.0), (4, 0.0, 9.0, None, None),
            (5, nan, 8.0, -3.0, nan), (5, 2.0, 8.0, None, None)]
    df = spark.createDataFrame(rows, "sk_id_prev long, days_instalment double, amt_instalment double, "
                                     "days_entry_payment double, amt_payment double")
    got = {r[0]: (r["peak_owed"], r["late_days"]) for r in histories.arrears(df).collect()}
    assert got == {1: (5.0, 3), 2: (1.0, 5), 3: (5.0, 4), 4: (14.0, 2), 5: (0.0, 0)}
