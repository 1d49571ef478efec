import os

import pytest

from tabloom.operators import evaluate as ev
from tabloom.operators.split import deal_equal_groups, greedy_group_folds
from tests.oracle import greedy_fold_sizes


def test_auc_counts_ties_as_half(spark):
    # made-up scores: one tie between a positive and a negative
    rows = [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (0.3, 0)]
    df = spark.createDataFrame(rows, "s double, y int")
    auc = ev.exact_auc(df, "s", "y").first()["auc"]
    pairs = [(a, b) for a, ya in rows for b, yb in rows if ya == 1 and yb == 0]
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in pairs) / len(pairs)
    assert auc == pytest.approx(brute)


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([(0.2, 1), (0.4, 1)], "s double, y int")
    assert ev.exact_auc(df, "s", "y").first()["auc"] is None


def test_group_folds_follow_greedy_sizes(spark):
    # made-up groups with repeated sizes and a dominant group
    groups = [0] * 40 + [1] * 7 + [2] * 7 + [3] * 5 + list(range(10, 30))
    df = spark.createDataFrame([(f"r{i}", g) for i, g in enumerate(groups)], "id string, g int")
    out = greedy_group_folds(df, "g").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], set()).add(r["fold"])
    assert all(len(f) == 1 for f in by_group.values())
    sizes = [0] * 10
    for r in out:
        sizes[r["fold"]] += 1
    from collections import Counter
    want = greedy_fold_sizes(list(Counter(groups).values()))
    assert sorted(sizes) == sorted(want)
    assert len(out) == len(groups)


@pytest.mark.parametrize("load", [[0] * 10, [1000, 3, 3, 0, 7], [5, 5], [0]])
def test_equal_groups_are_dealt_as_one_by_one(load):
    for size in (1, 3, 7):
        for groups in (1, 2, 9, 500):
            one_by_one, counts = list(load), [0] * len(load)
            for _ in range(groups):
                f = one_by_one.index(min(one_by_one))
                one_by_one[f] += size
                counts[f] += 1
            assert deal_equal_groups(load, size, groups) == counts, (size, groups)


def test_roc_thresholds_on_exact_boundaries(spark):
    # made-up scores placed exactly on thresholds
    rows = [(0.5, 1), (0.501, 1), (0.7, 0), (1.0, 1), (0.2, 0), (0.75, 0)]
    df = spark.createDataFrame(rows, "p double, y int")
    got = {r["k"]: (r["tpr"], r["tnr"]) for r in ev.roc_points(df, "p", "y").collect()}
    for k in (0, 1, 2, 200, 250, 500):
        t = 0.5 + k / 1000
        pos = [p for p, y in rows if y == 1]
        neg = [p for p, y in rows if y == 0]
        assert got[k][0] == pytest.approx(sum(p >= t for p in pos) / len(pos))
        assert got[k][1] == pytest.approx(sum(p < t for p in neg) / len(neg))


@pytest.mark.parametrize("n", [3, 10, 23])
def test_plain_folds_sizes(spark, n):
    from tabloom.operators.split import plain_folds
    df = spark.range(n).withColumnRenamed("id", "k")
    got = sorted((r["k"], r["fold"]) for r in plain_folds(df, "k", 10).collect())
    size, extra = divmod(n, 10)
    expected, k = [], 0
    for f in range(10):
        for _ in range(size + (1 if f < extra else 0)):
            expected.append((k, f))
            k += 1
    assert got == expected
