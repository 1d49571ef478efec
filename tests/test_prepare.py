import math
import os
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from tabloom.operators.boost import fit_boosted_votes
from tabloom.operators.evaluate import exact_auc
from tabloom.operators.fitted import load_fitted
from tabloom.operators.prepare import normal_quantile
from tabloom.plans import features


def test_normal_quantile(spark):
    shares = [0.0, 1e-7, 1e-4, 0.02, 0.0749, 0.0751, 0.3, 0.5, 0.77, 0.93, 0.9999, 1.0]
    got = spark.createDataFrame([(p,) for p in shares + [None]], "p double").select("p", normal_quantile("p").alias("z"))
    for r in got.collect():
        want = None if r["p"] is None else statistics.NormalDist().inv_cdf(min(max(r["p"], 1e-7), 1 - 1e-7))
        assert r["z"] == (None if want is None else pytest.approx(want, abs=1e-12)), r


def _shares(fit: pd.Series, x: pd.Series) -> pd.Series:
    marks, grid = np.quantile(fit.dropna(), np.linspace(0, 1, 1000)), np.linspace(0, 1, 1000)
    up = np.interp(x, marks, grid)
    down = -np.interp(-x, -marks[::-1], -grid[::-1])
    out = pd.Series((up + down) / 2, x.index).where(x > marks[0], 0.0).where(x < marks[-1], 1.0).where(x > marks[0], 0.0)
    return out.where(x.notna())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_preparation_brute_force(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    a, b = (pd.read_parquet(os.path.join(base, f"application_{t}.parquet")) for t in ("train", "test"))
    rows = pd.concat([a, b], ignore_index=True).set_index("sk_id_curr").sort_index()
    train = a.set_index("sk_id_curr").sort_index()
    got = features.fit_and_apply_features(spark, base).toPandas().set_index("sk_id_curr").sort_index()
    normal = statistics.NormalDist().inv_cdf

    def prepared(x: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame(index=x.index)
        for i, level in enumerate(sorted(train["name_contract_type"].dropna().unique()), start=1):
            out[f"name_contract_type_{i}"] = (x["name_contract_type"] == level).astype(int)
        score, fit = _shares(train["ext_source_2"], x["ext_source_2"]), _shares(train["ext_source_2"], train["ext_source_2"])
        out["ext_source_2"] = (score - fit.mean()) / fit.std(ddof=0)
        income = _shares(train["amt_income_total"], x["amt_income_total"]).clip(1e-7, 1 - 1e-7)
        out["amt_income_total"] = income.map(lambda p: normal(p) if p == p else math.nan)
        q1, q2, q3 = np.quantile(train["amt_credit"].dropna(), [0.25, 0.5, 0.75])
        out["amt_credit"] = (x["amt_credit"] - q2) / (q3 - q1)
        out["amt_credit_amt_income_total_2_5"] = out["amt_credit"] * out["amt_income_total"]
        out["amt_annuity"] = np.log((x["amt_annuity"] - train["amt_annuity"].min() + 1).where(lambda v: v > 0))
        out["days_id_publish"] = np.log((train["days_id_publish"].max() - x["days_id_publish"] + 1).where(lambda v: v > 0))
        return out
    want, product = prepared(rows), "amt_credit_amt_income_total_2_5"
    want[product] = _shares(prepared(train)[product], want[product])
    assert list(got.columns) == list(want.columns)
    for c in want:
        # a product within rounding of a landmark may fall on either side of it
        np.testing.assert_allclose(got[c].astype(float), want[c].astype(float), atol=2e-3 if c == product else 1e-8, err_msg=c)


def test_boosting_matches_plain_rounds(spark, tmp_path):
    # made-up rows: class 1 lies between two cuts, which no single split can tell
    x = list(range(20))
    y = [int(6 <= v < 13) for v in x]
    df = spark.createDataFrame([(Vectors.dense([float(v)]), t) for v, t in zip(x, y)], ["features", "y"])
    model = fit_boosted_votes(df, "y", rounds=12)
    weights = np.ones(len(x))
    for (_, cut, low, high), vote, error in zip(model.state["splits"], model.state["votes"], model.state["errors"]):
        wrong = np.array([(low if v <= cut else high) != t for v, t in zip(x, y)])
        assert error == pytest.approx(weights[wrong].sum() / weights.sum())
        assert vote == pytest.approx(math.log((1 - error) / error))
        weights[wrong] *= (1 - error) / error
    again = load_fitted(spark, model.save(str(tmp_path / "votes")))
    scored = again.transform(df).collect()
    assert [int(r["p"] > 0.5) for r in scored] == [r["y"] for r in scored]
    assert [r["p"] for r in scored] == [r["p"] for r in model.transform(df).collect()]
