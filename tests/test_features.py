import os

import pytest

from tabloom.plans import features
from tests.oracle import check_against_sql, frames_equal

CASES = [
    (features.impute_group_median, features.IMPUTE_GROUP_MEDIAN_SQL, ["sk_id_curr"]),
    (features.impute_group_mode, features.IMPUTE_GROUP_MODE_SQL, ["sk_id_curr"]),
    (features.target_rank_encode, features.TARGET_RANK_ENCODE_SQL, ["sk_id_curr"]),
    (features.one_hot_indexed, features.ONE_HOT_INDEXED_SQL, ["sk_id_curr", "column", "i"]),
    (features.missing_indicators, features.MISSING_INDICATORS_SQL, ["sk_id_curr", "column"]),
    (features.quantile_transform, features.QUANTILE_TRANSFORM_SQL, ["sk_id_curr"]),
    (features.robust_scale, features.ROBUST_SCALE_SQL, ["sk_id_curr"]),
    (features.standard_scale, features.STANDARD_SCALE_SQL, ["sk_id_curr"]),
    (features.polynomial_features, features.POLYNOMIAL_FEATURES_SQL, ["sk_id_curr", "i"]),
    (features.deskew_columns, features.DESKEW_COLUMNS_SQL, ["sk_id_curr"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql, key):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    check_against_sql(query(spark, base), base, sql, key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encode_by_cardinality_brute_force(spark, folder):
    import pandas as pd

    from tabloom.operators.encode import indicator_name
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    stacked = pd.concat([pd.read_parquet(os.path.join(base, "application_train.parquet")),
                         pd.read_parquet(os.path.join(base, "application_test.parquet"))], ignore_index=True)
    got = features.encode_by_cardinality(spark, base).toPandas().sort_values("sk_id_curr").reset_index(drop=True)
    stacked = stacked.sort_values("sk_id_curr").reset_index(drop=True)
    text = [c for c in stacked.columns if stacked[c].dtype == object]
    expected_cols = ["sk_id_curr"]
    for c in text:
        as_text = stacked[c].where(stacked[c].notna(), "nan").astype(str)
        levels = sorted(set(as_text))
        if stacked[c].nunique(dropna=True) <= 2:
            expected_cols.append(c)
            assert got[c].tolist() == [levels.index(v) for v in as_text], c
        else:
            for lv in levels:
                name = indicator_name(c, lv)
                expected_cols.append(name)
                assert got[name].tolist() == [int(v == lv) for v in as_text], (c, lv)
    assert list(got.columns) == expected_cols


def test_fitted_stages_reload_to_the_same_output(spark, sf001, tmp_path):
    from tabloom.operators.encode import CardinalityEncoder, LabelEncoder
    from tabloom.operators.fitted import load_fitted
    from tabloom.operators.scale import Deskewer, MedianFilledRobustScaler, QuantileTransformer
    train = spark.read.parquet(os.path.join(sf001, "application_train.parquet"))
    cols = ["amt_credit", "ext_source_1", "days_birth"]
    text = ["code_gender", "name_contract_type", "occupation_type"]
    fitted = {
        "scale": MedianFilledRobustScaler(cols).fit(train),
        "quantile": QuantileTransformer(cols, 50).fit(train),
        "deskew": Deskewer(["amt_credit"], ["days_birth"]).fit(train),
        "labels": LabelEncoder(text).fit(train),
        "cardinality": CardinalityEncoder(text).fit(train),
    }
    rows = train.select("sk_id_curr", *cols, *text)
    for name, model in fitted.items():
        path = model.save(str(tmp_path / name))
        again = load_fitted(spark, path)
        assert type(again) is type(model)
        frames_equal(again.transform(rows), model.transform(rows).toPandas(), ["sk_id_curr"])


def test_encoders_take_any_number_of_levels(spark, tmp_path):
    # made-up column with 150,000 levels beside one with two
    from pyspark.sql import functions as F

    from tabloom.operators.encode import CardinalityEncoder, LabelEncoder, OneHotIndexed, TargetRankEncoder
    from tabloom.operators.fitted import load_fitted
    n = 150_000
    rows = spark.range(n).select("id", F.format_string("%06d", "id").alias("many"),
                                 F.when(F.col("id") % 2 == 0, "a").alias("few"), (-F.col("id")).alias("y"))
    labels = LabelEncoder(["many", "few"]).fit(rows)
    labels = load_fitted(spark, labels.save(str(tmp_path / "labels")))
    coded = labels.transform(rows)
    assert coded.columns == rows.columns
    assert coded.where("many = id AND few = id % 2").count() == n
    back = labels.inverse(coded)
    assert back.join(rows.withColumnRenamed("few", "was"), ["id", "many"]).where("few <=> was").count() == n
    ranked = TargetRankEncoder(["many"], "y").fit(rows).transform(rows)
    assert ranked.where(F.col("many") == n - 1 - F.col("id")).count() == n
    hot = OneHotIndexed(["many", "few"]).fit(rows)
    assert hot.transform(rows).where("many_i = id + 1 AND few_1 = 1 - id % 2").count() == n
    assert hot.long(rows, "id").where("column = 'many' AND flag = 1 AND i = id + 1").count() == n
    by_size = CardinalityEncoder(["many", "few"]).fit(rows).transform(rows)
    assert by_size.where("many = id AND few = id % 2").count() == n
