"""One declared feature preparation: transforms fitted in order, saved and reloaded as one."""

from __future__ import annotations

import importlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.scalar import clip, double_array
from tabloom.operators.fitted import Fitted
from tabloom.session import cut_lineage

# Coefficients of Wichura's algorithm AS241 for the normal quantile, highest power first: (numerator, denominator)
# near the middle, |p - 0.5| <= 0.425, and towards the tails, down to p = 1.4e-11.
MIDDLE = ([2509.0809287301226727, 33430.575583588128105, 67265.770927008700853, 45921.953931549871457,
           13731.693765509461125, 1971.5909503065514427, 133.14166789178437745, 3.387132872796366608],
          [5226.495278852854561, 28729.085735721942674, 39307.89580009271061, 21213.794301586595867,
           5394.1960214247511077, 687.1870074920579083, 42.313330701600911252, 1.0])
TAIL = ([7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177, 1.27045825245236838258,
         3.64784832476320460504, 5.7694972214606914055, 4.6303378461565452959, 1.42343711074968357734],
        [1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966, 0.14810397642748007459,
         0.68976733498510000455, 1.6763848301838038494, 2.05319162663775882187, 1.0])


def _ratio(x: Column, coefficients: tuple[list[float], list[float]]) -> Column:
    def polynomial(cs: list[float]) -> Column:
        return F.aggregate(double_array(cs), F.lit(0.0), lambda total, c: total * x + c)
    return polynomial(coefficients[0]) / polynomial(coefficients[1])


def normal_quantile(p: str | Column, margin: float = 1e-7) -> Column:
    """Standard normal quantile of ``p`` clipped to ``[margin, 1 - margin]``; null stays null."""
    p = clip(F.col(p) if isinstance(p, str) else p, margin, 1 - margin)
    q = p - 0.5
    depth = F.sqrt(-F.ln(F.least(p, 1 - p)))
    return F.when(F.abs(q) <= 0.425, q * _ratio(0.180625 - q * q, MIDDLE)).otherwise(
        F.signum(q) * _ratio(depth - 1.6, TAIL))


class NormalScores(Fitted):
    """Shares in [0, 1] turned into standard normal values. State: ``{"columns": [...]}``; nothing to learn."""

    def fit(self, df: DataFrame) -> NormalScores:
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: normal_quantile(c) for c in self.state["columns"]})


class Products(Fitted):
    """New columns that are products of others. State: ``{"products": {name: [columns]}}``; nothing to learn."""

    def fit(self, df: DataFrame) -> Products:
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for name, (first, *rest) in self.state["products"].items():
            out[name] = F.col(first).cast("double")
            for c in rest:
                out[name] = out[name] * F.col(c)
        return df.withColumns(out)


class Preparation(Fitted):
    """Fitted stages applied in order. State: ``{"stages": [[module, class, state], ...]}``."""

    @classmethod
    def of(cls, stages: Sequence[Fitted]) -> Preparation:
        out = cls({"stages": [[type(s).__module__, type(s).__qualname__, s.state] for s in stages]})
        out._fitted = list(stages)
        return out

    def stages(self) -> list[Fitted]:
        if not hasattr(self, "_fitted"):
            self._fitted = [getattr(importlib.import_module(module), name)(state)
                            for module, name, state in self.state["stages"]]
        return self._fitted

    def store_tables(self, path: str) -> None:
        for i, stage in enumerate(self.stages()):
            stage.store_tables(f"{path}_stage{i}")

    def transform(self, df: DataFrame) -> DataFrame:
        for stage in self.stages():
            df = stage.transform(df)
        return df


def fit_preparation(df: DataFrame, stages: Sequence) -> Preparation:
    """Fit each stage (anything with ``fit``) on what the ones before it make of ``df``.

    A fit may scan its input several times. So the result of the stages
    before it is stored once, and not computed again in every scan.
    """
    fitted: list[Fitted] = []
    changed = False
    for stage in stages:
        learns = not isinstance(stage, Fitted)
        if learns and changed:
            df, changed = cut_lineage(df), False
        fitted.append(stage.fit(df))
        df, changed = fitted[-1].transform(df), True
    return Preparation.of(fitted)
