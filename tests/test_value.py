import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabloom.plans import models
from tabloom.plans import value as v
from tabloom.plans.common import Job
from tabloom.sources.tables import VALUE_COLUMNS
from tests.oracle import check_against_sql, duck

CASES = [
    (v.value_load_and_stack, v.VALUE_LOAD_AND_STACK_SQL, ["id"]),
    (v.value_shifted_matches, v.VALUE_SHIFTED_MATCHES_SQL, ["id", "lag"]),
    (v.value_match_features, v.VALUE_MATCH_FEATURES_SQL, ["id"]),
    (v.value_row_stats, v.VALUE_ROW_STATS_SQL, ["id"]),
    (v.value_row_gap_stats, v.VALUE_ROW_GAP_STATS_SQL, ["id"]),
    (v.value_row_histogram, v.VALUE_ROW_HISTOGRAM_SQL, ["id", "bin"]),
    (models.value_feature_table, models.VALUE_FEATURE_TABLE_SQL, ["id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql, key):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    check_against_sql(query(spark, base), base, sql, key, rel=1e-6)


def test_group_folds_keep_groups_whole(spark, sf001):
    folds = v.group_folds(spark, sf001).toPandas()
    feats = v.value_match_features(spark, sf001).toPandas()
    merged = folds.merge(feats, on="id")
    assert (merged.groupby("match_count")["fold"].nunique() == 1).all()
    from tests.oracle import greedy_fold_sizes
    want = greedy_fold_sizes(merged.groupby("match_count").size().tolist())
    got = [int((merged["fold"] == f).sum()) for f in range(10)]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pca_variance_matches_numpy(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = v.value_pca_variance(spark, base).orderBy("k").toPandas()["ratio"].to_numpy()
    cols = ", ".join(f"ln(1 + coalesce({c}, 0))" for c in v.VALUE_COLUMNS)
    m = duck(base).execute(f"SELECT {cols} FROM value_rows").fetchnumpy()
    x = np.column_stack([m[k] for k in m])
    eig = np.sort(np.linalg.eigvalsh(np.cov(x - x.mean(axis=0), rowvar=False)))[::-1]
    np.testing.assert_allclose(got, eig[:5] / eig.sum(), rtol=1e-6)


def test_embedding_keeps_every_row(spark, sf001):
    out = v.value_embedding_features(spark, sf001)
    n = spark.read.parquet(os.path.join(sf001, "value_rows.parquet")).count()
    assert out.count() == n
    assert {"embed_1", "embed_2"} <= set(out.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unmatched_rows_of_a_list(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    values = spark.read.parquet(os.path.join(base, "value_rows.parquet"))
    # the list is every test row, given twice to check that repeats are reported once
    listed = values.where("target IS NULL").select("id")
    got = sorted(r["id"] for r in v.unmatched_rows(values, listed.unionByName(listed)).collect())
    sql = (f"WITH {v._MATCHES_CTE} SELECT m.id FROM m JOIN value_rows r ON m.id = r.id WHERE r.target IS NULL "
           "GROUP BY m.id HAVING sum(coalesce(leaked, 0)) = 0")
    want = sorted(r[0] for r in duck(base).execute(sql).fetchall())
    assert got == want


def test_stored_feature_table_is_whole(spark, sf001):
    from tabloom.plans.common import Job
    table = models.stored_feature_table(Job(spark, sf001, "value")).toPandas().set_index("id")
    mapped = [c for c in table if c.startswith(("match_", "row_", "gap_", "epd_"))]
    assert len(mapped) == 77 and not table.drop(columns="log_target").isna().any().any()
    assert table[mapped].min().min() >= 0 and table[mapped].max().max() <= 1
    clusters = models.value_row_clusters(spark, sf001).toPandas().set_index("id")
    for measure in clusters:
        flags = table[[c for c in table if c.rsplit("_", 1)[0] == measure]]
        assert (flags.sum(axis=1) == 1).all()
        assert (flags.idxmax(axis=1).str.rsplit("_", n=1).str[-1].astype(int) == clusters[measure].loc[flags.index]).all()
    assert table[["embed_1", "embed_2"]].std().min() > 0


def test_quantile_mapping_by_batches_equals_the_expression(spark):
    from tabloom.operators.scale import QuantileTransformer
    # made-up columns: ties, a constant, nulls only, and a single outlier
    rows = [(i, float(i % 7), 3.0, None, None if i % 5 == 0 else float(i) ** 3) for i in range(60)]
    df = spark.createDataFrame(rows, "k int, ties double, same double, nothing double, far double")
    model = QuantileTransformer(["ties", "same", "nothing", "far"], 50).fit(df.where("k % 2 = 0"))
    want = {r.k: r for r in model.transform(df).collect()}
    got = model.transform_batches(df).collect()
    assert len(got) == 60
    for r in got:
        assert [x if x is None else round(x, 12) for x in r] == [x if x is None else round(x, 12) for x in want[r.k]]


def test_value_rows_of_one_row_group_are_spread(spark, tmp_path):
    zeros = [f"0D AS {c}" for c in VALUE_COLUMNS]
    spark.range(20_000).coalesce(1).selectExpr("CAST(id AS string) AS id", "1D AS target", *zeros) \
        .write.parquet(f"{tmp_path}/value_rows.parquet")
    stored = models.spread_values(Job(spark, str(tmp_path), "value"))
    per_file = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert len(per_file) == 4 and sum(per_file) == 20_000 and max(per_file) <= 5_500
