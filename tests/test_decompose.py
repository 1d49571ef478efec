import numpy as np
import pandas as pd

from tabloom.operators.decompose import complete_rows, fit_projection


def test_projection_matches_eigen_decomposition(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(60, 2))
    x = np.column_stack([base[:, 0] * 3 + 10, base[:, 0] + base[:, 1], base[:, 1] * 0.5 - 4,
                         rng.normal(size=60) * 0.1, base[:, 0] - base[:, 1] * 2])
    cols = [f"c{i}" for i in range(x.shape[1])]
    pdf = pd.DataFrame(x, columns=cols)
    pdf.insert(0, "k", range(len(pdf)))
    df = spark.createDataFrame(pdf)
    proj = fit_projection(df, cols, k=3)

    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(centred, rowvar=False))
    order = np.argsort(values)[::-1][:3]
    want = vectors[:, order]
    for j in range(3):
        if want[np.argmax(np.abs(want[:, j])), j] < 0:
            want[:, j] = -want[:, j]
    np.testing.assert_allclose(proj.loadings, want, atol=1e-8)
    np.testing.assert_allclose(proj.explained, values[order] / values.sum(), atol=1e-10)

    got = proj.scores(df, ["k"]).toPandas().sort_values("k")
    np.testing.assert_allclose(got[["pc1", "pc2", "pc3"]].to_numpy(), centred @ want, atol=1e-8)


def test_complete_rows_drop_null_and_nan(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, None, 1.0), (3, float("nan"), 1.0), (4, 0.0, 0.0)],
                               "k int, a double, b double")
    assert sorted(r["k"] for r in complete_rows(df, ["a", "b"]).collect()) == [1, 4]
