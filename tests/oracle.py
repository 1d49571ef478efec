"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def frames_equal(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-7) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    key = key or cols
    got = got.astype(object).where(got.notna(), None)
    expected = expected.astype(object).where(expected.notna(), None)

    def sort(df):
        return sorted((tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False)),
                      key=lambda r: tuple((x is None, str(x)) for x in (r[cols.index(k)] for k in key)))

    a, b = sort(got), sort(expected)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, ra, rb)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)


def check_against_sql(spark_df, base: str, sql: str, key: list[str] | None = None, rel: float = 1e-7) -> None:
    expected = duck(base).execute(sql).df()
    frames_equal(spark_df, expected, key, rel)


def greedy_fold_sizes(group_sizes: list[int], folds: int = 10) -> list[int]:
    """Fold sizes when groups, largest first, each go to the fold with the fewest rows."""
    load = [0] * folds
    for n in sorted(group_sizes, reverse=True):
        load[load.index(min(load))] += n
    return load
