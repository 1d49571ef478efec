"""Scalers and the quantile transform.

Fits are one Spark aggregation over all listed columns (unpivoted to
``(column, value)`` so the job count does not grow with the column count);
the fitted state is a few numbers, or up to ``n_quantiles`` landmarks, per
column. Quantiles are exact (see ``quantiles``) unless an approximate fit is
asked for, which uses the mergeable ``percentile_approx`` sketch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.scalar import double_array
from tabloom.operators.fitted import Fitted
from tabloom.operators.impute import column_medians
from tabloom.operators.quantiles import exact_quantile_grid, wide_quantiles


def _scaled(x: Column, centre: float | None, scale: float | None) -> Column:
    if centre is None:
        return F.lit(None).cast("double")
    return (x.cast("double") - F.lit(centre)) / F.lit(scale if scale else 1.0)


class AffineScale(Fitted):
    """``(x - centre) / scale`` per column; nulls stay null. State: ``{column: [centre, scale]}``."""

    def transform(self, df: DataFrame) -> DataFrame:
        params = self.state["params"]
        return df.select(*[_scaled(F.col(c), *params[c]).alias(c) if c in params else F.col(c) for c in df.columns])


def _robust_params(rows, columns) -> dict[str, list]:
    q = {(r["column"], r["q"]): r["value"] for r in rows}
    out = {}
    for c in columns:
        q1, med, q3 = q.get((c, 0)), q.get((c, 1)), q.get((c, 2))
        iqr = None if q1 is None else q3 - q1
        out[c] = [med, iqr if iqr else 1.0]
    return out


class RobustScaler:
    """Centre on the median, divide by the interquartile range (0 counts as 1)."""

    def __init__(self, columns: Sequence[str], relative_error: float | None = None):
        self.columns = list(columns)
        self.relative_error = relative_error

    def fit(self, df: DataFrame) -> AffineScale:
        if self.relative_error is None:
            rows = wide_quantiles(df, self.columns, [0.25, 0.5, 0.75]).collect()
        else:
            rows = approx_quartiles(df, self.columns, self.relative_error)
        return AffineScale({"params": _robust_params(rows, self.columns)})


def approx_quartiles(df: DataFrame, columns: Sequence[str], relative_error: float) -> list[dict]:
    """Quartiles whose rank is within ``relative_error`` of the exact rank share."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(c)
                   for c in columns]).first()
    out = []
    for c in columns:
        values = row[c] or [None, None, None]
        out += [{"column": c, "q": i, "value": v} for i, v in enumerate(values)]
    return out


class StandardScaler:
    """Centre on the mean, divide by the population standard deviation (0 counts as 1)."""

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)

    def fit(self, df: DataFrame) -> AffineScale:
        exprs = []
        for c in self.columns:
            x = F.col(c).cast("double")
            exprs += [F.avg(x).alias(f"{c}__m"), F.stddev_pop(x).alias(f"{c}__s")]
        row = df.agg(*exprs).first()
        return AffineScale({"params": {c: [row[f"{c}__m"], row[f"{c}__s"] or 1.0] for c in self.columns}})


class DeskewModel(Fitted):
    """``ln(x - min + 1)`` on right-skewed columns and ``ln(max - x + 1)`` on left-skewed ones.

    State: ``{"right": {column: min}, "left": {column: max}}``. The left form
    reverses the order of values. Nulls stay null, and so does a value past
    the fitted extreme by one or more, whose logarithm is undefined.
    """

    def transform(self, df: DataFrame) -> DataFrame:
        right, left = self.state["right"], self.state["left"]
        out = []
        for c in df.columns:
            x = F.col(c).cast("double")
            if c in right:
                out.append(F.ln(x - F.lit(right[c]) + F.lit(1.0)).alias(c))
            elif c in left:
                out.append(F.ln(F.lit(left[c]) - x + F.lit(1.0)).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)


class Deskewer:
    """Fits the minimum of right-skewed and the maximum of left-skewed columns in one aggregation.

    A column in both lists is treated as right-skewed.
    """

    def __init__(self, right: Sequence[str], left: Sequence[str] = ()):
        self.right = list(right)
        self.left = [c for c in left if c not in set(self.right)]

    def fit(self, df: DataFrame) -> DeskewModel:
        aggs = ([F.min(F.col(c).cast("double")).alias(f"r{i}") for i, c in enumerate(self.right)]
                + [F.max(F.col(c).cast("double")).alias(f"l{i}") for i, c in enumerate(self.left)])
        row = df.agg(*aggs).first() if aggs else None
        return DeskewModel({"right": {c: row[f"r{i}"] for i, c in enumerate(self.right)},
                            "left": {c: row[f"l{i}"] for i, c in enumerate(self.left)}})


class MedianFilledRobustScale(Fitted):
    """Robust scaling fitted on median-filled columns; output is null where the input was."""

    def transform(self, df: DataFrame) -> DataFrame:
        params = self.state["params"]
        medians = self.state["medians"]
        out = []
        for c in df.columns:
            if c in params:
                filled = F.coalesce(F.col(c).cast("double"), F.lit(medians[c]))
                out.append(F.when(F.col(c).isNotNull(), _scaled(filled, *params[c])).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)


class MedianFilledRobustScaler:
    """Fill with the exact median, fit median and IQR on the filled column, scale, restore nulls."""

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)

    def fit(self, df: DataFrame) -> MedianFilledRobustScale:
        medians = column_medians(df, self.columns)
        filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(medians[c])).alias(c) for c in self.columns])
        rows = wide_quantiles(filled, self.columns, [0.25, 0.5, 0.75]).collect()
        return MedianFilledRobustScale({"params": _robust_params(rows, self.columns), "medians": medians})


class QuantileModel(Fitted):
    """Maps values to [0, 1] through fitted landmarks.

    State per column: distinct landmark values ``u`` (ascending) with the
    lowest and highest grid share ``lo``/``hi`` at which each occurs. A value
    at or below the first landmark gives 0, at or above the last 1; a value
    equal to a landmark gets the middle of its run of shares; between two
    landmarks the share is interpolated linearly.
    """

    def transform(self, df: DataFrame) -> DataFrame:
        fitted = self.state["columns"]
        return df.select(*[quantile_expr(F.col(c), **fitted[c]).alias(c) if c in fitted else F.col(c)
                           for c in df.columns])

    def transform_batches(self, df: DataFrame) -> DataFrame:
        """The same mapping, worked out by numpy on Arrow batches.

        For dozens of columns: their landmarks would be some hundred thousand
        constants in the plan of ``transform``.
        """
        fitted = {c: tuple(np.array(f[k], dtype=float) for k in ("u", "lo", "hi"))
                  for c, f in self.state["columns"].items() if c in df.columns}
        schema = ", ".join(f"`{c}` {'double' if c in fitted else t}" for c, t in df.dtypes)

        def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(**{c: quantile_shares(batch[c].to_numpy(dtype=float, na_value=np.nan), *marks)
                                      for c, marks in fitted.items()})

        return df.mapInPandas(shares, schema)


def quantile_expr(x: Column, u: list, lo: list, hi: list) -> Column:
    if not u:
        return F.lit(None).cast("double")
    v = x.cast("double")
    if len(u) == 1:
        return F.when(v.isNotNull(), F.when(v <= u[0], F.lit(0.0)).otherwise(F.lit(1.0)))
    ua, loa, hia = double_array(u), double_array(lo), double_array(hi)
    # landmarks at or below v (1-based index of the last one), by halving steps
    steps = F.array(*[F.lit(2 ** i) for i in reversed(range(len(u).bit_length()))])
    j = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.try_element_at(ua, at + step) <= v, at + step).otherwise(at))
    u_j, u_next = F.element_at(ua, j), F.element_at(ua, j + 1)
    exact = (F.element_at(loa, j) + F.element_at(hia, j)) / 2
    between = F.element_at(hia, j) + (v - u_j) / (u_next - u_j) * (F.element_at(loa, j + 1) - F.element_at(hia, j))
    return (F.when(v.isNull(), F.lit(None).cast("double"))
            .when(v <= F.lit(float(u[0])), F.lit(0.0))
            .when(v >= F.lit(float(u[-1])), F.lit(1.0))
            .when(v == u_j, exact)
            .otherwise(between))


def quantile_shares(x: np.ndarray, u: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """``quantile_expr`` on an array; NaN stands for null and stays NaN."""
    if not len(u):
        return np.full(len(x), np.nan)
    out = np.where(x <= u[0], 0.0, 1.0)
    inner = (x > u[0]) & (x < u[-1])
    v = x[inner]
    j = np.searchsorted(u, v, side="right") - 1
    between = hi[j] + (v - u[j]) / (u[j + 1] - u[j]) * (lo[j + 1] - hi[j])
    out[inner] = np.where(v == u[j], (lo[j] + hi[j]) / 2, between)
    out[np.isnan(x)] = np.nan
    return out


class QuantileTransformer:
    """Fits ``n_quantiles`` exact landmarks per column at shares ``k / (n_quantiles - 1)``."""

    def __init__(self, columns: Sequence[str], n_quantiles: int = 1000):
        self.columns = list(columns)
        self.n_quantiles = n_quantiles

    def fit(self, df: DataFrame) -> QuantileModel:
        long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x"))
                                             for c in self.columns])).alias("_kv")).select("_kv.*")
        grid = exact_quantile_grid(long, "x", self.n_quantiles, ["column"])
        runs = (grid.groupBy("column", "value").agg(F.min("q").alias("lo"), F.max("q").alias("hi"))
                .orderBy("column", "value").collect())
        fitted = {c: {"u": [], "lo": [], "hi": []} for c in self.columns}
        for r in runs:
            f = fitted[r["column"]]
            f["u"].append(r["value"])
            f["lo"].append(r["lo"])
            f["hi"].append(r["hi"])
        return QuantileModel({"columns": fitted})


def monomials(columns: Sequence[str], degree: int = 2) -> list[tuple[str, ...]]:
    """All monomials up to ``degree`` in graded order: (), (a,), (b,), (a, a), (a, b), (b, b) ..."""
    out: list[tuple[str, ...]] = [()]
    frontier: list[tuple[int, ...]] = [()]
    for _ in range(degree):
        nxt = []
        for m in frontier:
            start = m[-1] if m else 0
            for i in range(start, len(columns)):
                nxt.append(m + (i,))
        out += [tuple(columns[i] for i in m) for m in nxt]
        frontier = nxt
    return out


def monomial_expr(terms: tuple[str, ...]) -> Column:
    e = F.lit(1.0)
    for t in terms:
        e = e * F.col(t).cast("double")
    return e
