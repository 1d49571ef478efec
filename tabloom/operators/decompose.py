"""Principal components of numeric columns: centred, unscaled, computed by MLlib.

MLlib's PCA takes its axes from the covariance matrix (a ``d x d`` Gramian
aggregated across partitions) but projects the vectors as given, so the
vectors are centred first with a mean-only ``StandardScaler``. Each axis is
given the sign that makes its largest-magnitude loading positive, so reruns
and different partitionings give the same scores.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Projection:
    """Fitted axes: ``loadings`` (columns x k), ``explained`` (variance ratio per axis) and the column means."""

    def __init__(self, columns: Sequence[str], loadings: np.ndarray, explained: np.ndarray, means: np.ndarray):
        self.columns = list(columns)
        self.loadings = loadings
        self.explained = explained
        self.means = means

    def scores(self, df: DataFrame, keep: Sequence[str], prefix: str = "pc") -> DataFrame:
        """``keep`` columns plus ``<prefix>1..k``: centred values times the loadings, as one projection."""
        centred = [F.col(c).cast("double") - F.lit(float(m)) for c, m in zip(self.columns, self.means)]
        out = []
        for j in range(self.loadings.shape[1]):
            terms = [x * F.lit(float(w)) for x, w in zip(centred, self.loadings[:, j])]
            total = terms[0]
            for t in terms[1:]:
                total = total + t
            out.append(total.alias(f"{prefix}{j + 1}"))
        return df.select(*keep, *out)

    def loading_rows(self) -> list[tuple]:
        return [(c, j + 1, float(self.loadings[i, j]))
                for i, c in enumerate(self.columns) for j in range(self.loadings.shape[1])]

    def explained_rows(self) -> list[tuple]:
        return [(j + 1, float(r)) for j, r in enumerate(self.explained)]


def fit_projection(df: DataFrame, columns: Sequence[str], k: int = 6) -> Projection:
    """Centred PCA of ``columns`` over the rows of ``df`` (rows with a null must be removed by the caller)."""
    columns = list(columns)
    k = min(k, len(columns))
    vectors = VectorAssembler(inputCols=columns, outputCol="_x").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in columns]))
    centring = StandardScaler(withMean=True, withStd=False, inputCol="_x", outputCol="_c").fit(vectors)
    model = PCA(k=k, inputCol="_c", outputCol="_pc").fit(centring.transform(vectors))
    loadings = np.array(model.pc.toArray(), dtype=float)
    for j in range(loadings.shape[1]):
        if loadings[np.argmax(np.abs(loadings[:, j])), j] < 0:
            loadings[:, j] = -loadings[:, j]
    return Projection(columns, loadings, model.explainedVariance.toArray(), centring.mean.toArray())


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null or NaN in ``columns``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.where(cond)
