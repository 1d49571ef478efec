import numpy as np
import pytest

from tabloom.operators import quantiles
from tabloom.operators.quantiles import exact_quantile_grid, exact_quantiles, wide_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


def test_quantiles_of_many_sizes_and_ties(spark):
    # one group a size, from one value upwards; values repeat, and some are null or NaN
    rng = np.random.default_rng(3)
    groups = {n: np.round(rng.normal(size=n), 1 + n % 3) for n in [*range(1, 14), 100, 5_000]}
    groups[99] = np.array([7.0] * 60 + [8.0] * 2)
    rows = [(n, float(v)) for n, values in groups.items() for v in values]
    rows += [(1, None), (5, float("nan")), (-1, None)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, "x", PROBS, ["g"]).collect()}
    assert {g for g, _ in got} == set(groups)
    for n, values in groups.items():
        for q, p in enumerate(PROBS):
            assert got[n, q] == pytest.approx(np.quantile(values, p), abs=1e-12), (n, p)


def test_quantiles_of_a_table_larger_than_the_sketch(spark):
    df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "sin(id) * pow(id % 1000, 3) AS a", "CASE WHEN id % 3 = 0 THEN 0D ELSE cos(id) END AS b", "CAST(NULL AS DOUBLE) AS c")
    got = {(r["column"], r["q"]): r["value"] for r in wide_quantiles(df, ["a", "b", "c"], PROBS).collect()}
    table = df.toPandas()
    want = {(c, q): np.quantile(table[c], p) for c in ("a", "b") for q, p in enumerate(PROBS)}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12, abs=1e-12), k


@pytest.mark.parametrize("per_bucket", [quantiles.VALUES_PER_BUCKET, 20])
def test_grid_is_the_same_in_few_and_in_many_buckets(spark, monkeypatch, per_bucket):
    monkeypatch.setattr(quantiles, "VALUES_PER_BUCKET", per_bucket)
    df = spark.range(40_000).selectExpr("CAST(id % 5 = 0 AS INT) AS g", "round(exp(sin(id) * 9), 2) AS x")
    got = {(r["g"], r["k"]): r["value"] for r in exact_quantile_grid(df, "x", 101, ["g"]).collect()}
    table = df.toPandas()
    want = {(g, k): v for g, rows in table.groupby("g")["x"] for k, v in enumerate(np.quantile(rows, np.linspace(0, 1, 101)))}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9), k


def test_count_below_at_every_place(spark):
    from pyspark.sql import functions as F
    marks = [1.0, 2.0, 2.0, 5.0, 9.0]
    df = spark.createDataFrame([(float(x),) for x in range(12)], "x double")
    found = df.select("x", quantiles.count_below(F.array(*map(F.lit, marks)), F.col("x"), 6).alias("n")).collect()
    assert [r["n"] for r in found] == [sum(m < r["x"] for m in marks) for r in found]


def test_positions_come_from_one_sketch(spark):
    # a sketch computed again may merge its parts in another order and give other marks, so none may be left in the plan
    df = spark.range(3_000).selectExpr("CAST(id % 2 AS INT) AS g", "CAST(id AS DOUBLE) AS x", "1L AS n")
    found = quantiles.cumulative_positions(df, ["g"], "x", ["n"], quantiles.FINE_BUCKETS)
    assert "percentile_approx" not in found._jdf.queryExecution().toString()
    assert all(r["n_below"] == int(r["x"]) // 2 and r["n_total"] == 1_500 for r in found.collect())
