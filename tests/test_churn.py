import os

import pytest

from tabloom.plans import churn
from tests.oracle import check_against_sql

CASES = [
    (churn.churn_ingest_accounts, churn.CHURN_INGEST_ACCOUNTS_SQL, ["id"]),
    (churn.churn_price_means, churn.CHURN_PRICE_MEANS_SQL, ["id"]),
    (churn.churn_training_sample, churn.CHURN_TRAINING_SAMPLE_SQL, ["id"]),
    (churn.churn_clean_sample, churn.CHURN_CLEAN_SAMPLE_SQL, ["id"]),
    (churn.churn_build_predictors, churn.CHURN_BUILD_PREDICTORS_SQL, ["id"]),
    (churn.churn_top_risk_segment, churn.CHURN_TOP_RISK_SEGMENT_SQL, ["id"]),
    (churn.churn_history_coverage, churn.CHURN_HISTORY_COVERAGE_SQL, ["id"]),
    (churn.churn_write_ranked_template, churn.CHURN_WRITE_RANKED_TEMPLATE_SQL, ["id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql, key):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    check_against_sql(query(spark, base), base, sql, key)


def test_sample_stage_is_reused_unless_forced(spark, sf001):
    from tabloom.plans.common import Job
    job = Job(spark, sf001, "churn")
    first = churn.stored_sample(job)
    versions = job.stage("training_sample").versions()
    again = churn.stored_sample(job)
    assert job.stage("training_sample").versions() == versions
    assert again.count() == first.count()
    churn.stored_sample(job, force=True)
    assert len(job.stage("training_sample").versions()) == len(versions) + 1


def test_date_parsing_is_strict(spark):
    # made-up account rows covering valid, invalid, blank and padded dates
    from pyspark.sql import functions as F
    from tabloom.functions.scalar import parse_date, unparsable_date
    rows = [("2016-02-29",), ("2015-02-29",), ("",), ("   ",), (None,), (" 2016-01-01",), ("2016-1-05",)]
    df = spark.createDataFrame(rows, "d string").select(parse_date("d").alias("p"), unparsable_date("d").alias("bad"))
    got = [(r["p"] is not None, r["bad"]) for r in df.collect()]
    assert got == [(True, 0), (False, 1), (False, 0), (False, 0), (False, 0), (False, 1), (False, 1)]


def test_dates_are_read_without_a_time_zone(spark):
    from tabloom.functions.scalar import parse_date
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")  # no midnight on this day
    try:
        got = spark.createDataFrame([("2015-10-18",)], "d string").select(parse_date("d").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == "2015-10-18 00:00:00"
