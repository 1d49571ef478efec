"""Reproducible splits: seeded hold-out, stratified folds and group folds.

Every assignment is a function of the row's key and a seed, so a rerun (or a
retried task after an executor loss) gives the same split whatever the
partitioning. Stratified folds number the rows of each class in one global
order (range-partitioned, see ``global_rank``), then deal them round-robin:
any run of consecutive numbers covers the ten folds evenly, so each class
lands floor(n/10) or ceil(n/10) times in every fold without a per-class window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.scalar import seeded_unit
from tabloom.operators.quantiles import global_rank


def holdout_flag(df: DataFrame, key: str, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """Adds ``is_test``: md5-based uniform number of ``'<seed>:<key>'`` below ``test_share``."""
    return df.withColumn("is_test", seeded_unit(seed, key) < F.lit(test_share))


def stratified_folds(df: DataFrame, key: str, label: str, folds: int = 10, seed: int = 42) -> DataFrame:
    """``df`` plus ``fold`` in ``0..folds-1``, balanced within every class of ``label``."""
    shuffled = df.withColumn("_u", seeded_unit(seed, key))
    ranked = global_rank(shuffled, [F.col(label).asc_nulls_last(), F.col("_u"), F.col(key)], "_r")
    return ranked.withColumn("fold", (F.col("_r") % F.lit(folds)).cast("int")).drop("_u", "_r")


def plain_folds(df: DataFrame, key: str, folds: int = 10) -> DataFrame:
    """``df`` plus ``fold``: contiguous blocks of the key order, the first ``n % folds`` one row longer.

    Rows are numbered with ``global_rank`` (range-partitioned, no
    single-partition window) and the fold follows from the number by
    arithmetic on the row count.
    """
    n = df.count()
    size, extra = divmod(n, folds)
    cut = extra * (size + 1)
    r = F.col("_r")
    after = F.lit(extra) + (r - F.lit(cut)) / F.lit(size) if size else F.lit(None)
    fold = F.when(r < F.lit(cut), r / F.lit(size + 1)).otherwise(after)
    ranked = global_rank(df, [F.col(key).asc_nulls_last()], "_r")
    return ranked.withColumn("fold", F.floor(fold).cast("int")).drop("_r")


def deal_equal_groups(load: list[int], size: int, groups: int) -> list[int]:
    """How many of ``groups`` groups of one size each fold gets when every group goes to the least loaded fold.

    Fold ``f`` can take its groups at loads ``load[f]``, ``load[f] + size``
    and so on, and the fill takes the ``groups`` lowest of these, ties to the
    lowest fold. So the counts follow from the level that the loads reach.
    """
    def below(level: int) -> list[int]:
        return [max(0, -((held - level) // size)) for held in load]
    low, high = min(load), max(load) + size * groups + 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if sum(below(middle)) <= groups else (low, middle)
    counts, upto = below(low), below(low + 1)
    for f in range(len(load)):
        if upto[f] > counts[f] and sum(counts) < groups:
            counts[f] += 1
    return counts


def greedy_group_folds(df: DataFrame, group: str, folds: int = 10) -> DataFrame:
    """``df`` plus ``fold``: groups, largest first, each go to the fold with the fewest rows so far.

    Groups of equal size are dealt together, so the fill needs only how many
    groups have each size: ``n`` rows have fewer than ``sqrt(2 n)`` different
    group sizes. Numbering the groups by size then tells each one's fold.
    """
    spark = df.sparkSession
    sizes = df.groupBy(F.col(group).alias("_g")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_rank(sizes, [F.col("_n").desc(), F.col("_g").asc_nulls_last()], "_r")
    load, dealt, start = [0] * folds, [], 0
    for row in sorted(ranked.groupBy("_n").count().collect(), key=lambda r: -r["_n"]):
        counts = deal_equal_groups(load, row["_n"], row["count"])
        load = [held + row["_n"] * k for held, k in zip(load, counts)]
        ends = [start + sum(counts[:f + 1]) for f in range(folds)]
        dealt.append((row["_n"], ends))
        start = ends[-1]
    ends = spark.createDataFrame(dealt, "_n long, _ends array<long>")
    fold = F.size(F.filter("_ends", lambda end: end <= F.col("_r"))).alias("fold")
    table = ranked.join(ends, "_n").select("_g", fold)
    return df.join(table, df[group].eqNullSafe(table["_g"]), "inner").drop("_g")
