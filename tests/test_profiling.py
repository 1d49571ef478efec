import os

import pytest

from tabloom.plans import profiling as pr
from tests.oracle import check_against_sql

CASES = [
    (pr.profile_missing, pr.PROFILE_MISSING_SQL, ["column"]),
    (pr.profile_category_target, pr.PROFILE_CATEGORY_TARGET_SQL, ["column", "level"]),
    (pr.profile_class_counts, pr.PROFILE_CLASS_COUNTS_SQL, ["column", "level", "target"]),
    (pr.profile_box_stats, pr.PROFILE_BOX_STATS_SQL, ["column", "grp"]),
    (pr.profile_class_histogram, pr.PROFILE_CLASS_HISTOGRAM_SQL, ["column", "bin"]),
    (pr.profile_group_density, pr.PROFILE_GROUP_DENSITY_SQL, ["target", "point"]),
    (pr.profile_target_correlation, pr.PROFILE_TARGET_CORRELATION_SQL, ["column"]),
    (pr.profile_numeric_pair, pr.PROFILE_NUMERIC_PAIR_SQL, ["pair", "bx", "by"]),
    (pr.profile_category_numeric_pair, pr.PROFILE_CATEGORY_NUMERIC_PAIR_SQL, ["level", "bin"]),
    (pr.profile_category_pair, pr.PROFILE_CATEGORY_PAIR_SQL, ["level_x", "level_y"]),
    (pr.profile_pivot, pr.PROFILE_PIVOT_SQL, ["row_key", "col_key"]),
    (pr.profile_distributions, pr.PROFILE_DISTRIBUTIONS_SQL, ["column", "level"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql, key):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    check_against_sql(query(spark, base), base, sql, key)


def test_all_pairs_counts_match_single_pair(spark, sf001):
    pairs = pr.profile_all_pairs(spark, sf001)
    one = pairs.where("x_col = 'name_education_type' AND y_col = 'name_family_status'")
    direct = pr.profile_category_pair(spark, sf001)
    got = {(r["x"], r["y"]): r["rows"] for r in one.collect()}
    want = {(r["level_x"], r["level_y"]): r["rows"] for r in direct.collect()}
    assert got == want


def test_all_columns_writes_every_report(spark, sf001):
    reports = pr.profile_all_columns(spark, sf001).collect()
    names = {(r["sample"], r["report"]) for r in reports}
    assert ("credit", "box_stats") in names and ("churn", "category_target") in names
    assert {(s, r) for s in ("credit", "churn") for r in ("missing", "group_density")} <= names
    assert all(r["rows"] > 0 for r in reports)


def test_densities_agree_with_exact_ones_and_a_constant_class_has_none(spark, sf001):
    from pyspark.sql import functions as F

    from tabloom.operators import profile
    train = spark.read.parquet(os.path.join(sf001, "application_train.parquet"))
    many = profile.group_densities(train, ["ext_source_2", "amt_credit"], "target").where("column = 'ext_source_2'")
    want = {(r["target"], r["point"]): r["density"] for r in profile.group_density(train, "ext_source_2", "target").collect()}
    got = {(r["target"], r["point"]): r["density"] for r in many.collect()}
    assert got == pytest.approx(want, abs=1e-3 * max(want.values()))

    flat = train.withColumn("v", F.when(F.col("target") == 1, 0.5).otherwise(F.col("ext_source_2")))
    for found in (profile.group_density(flat, "v", "target"), profile.group_densities(flat, ["v"], "target")):
        by_class = found.groupBy("target").agg(F.count("*").alias("rows"), F.count("density").alias("known")).collect()
        assert {(r["target"], r["rows"], r["known"]) for r in by_class} == {(0, 100, 100), (1, 100, 0)}
