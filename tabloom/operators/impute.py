"""Imputation: medians, group medians and modes, unknown levels, null flags.

Group statistics are joined back as tables (one row per group), never through
a window over the whole group, and medians are exact (see ``quantiles``).
A null group key matches no group, so such rows take the global value.
Because the group table has one row per key, a key holding a large share of
the rows never multiplies them; with adaptive execution its rows are split
across tasks (skew join) or the group table is broadcast when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.operators.fitted import Fitted
from tabloom.operators.quantiles import exact_median, wide_quantiles


class MedianFill(Fitted):
    """Fills nulls of each column with its exact median from the fitting rows."""

    def transform(self, df: DataFrame) -> DataFrame:
        medians = self.state["medians"]
        return df.select(*[F.coalesce(F.col(c), F.lit(medians[c])).alias(c) if c in medians and medians[c] is not None
                           else F.col(c) for c in df.columns])


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact medians of many columns in one job (model-sized result)."""
    if not columns:
        return {}
    rows = wide_quantiles(df, columns, [0.5]).select("column", "value").collect()
    found = {r["column"]: r["value"] for r in rows}
    return {c: found.get(c) for c in columns}


def fill_median(df: DataFrame, columns: Sequence[str]) -> MedianFill:
    return MedianFill({"medians": column_medians(df, columns)})


def _keys_present(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def impute_group_median(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Null -> median of rows with equal non-null keys, else the global median."""
    keys = list(keys)
    global_median = exact_median(df, column).first()
    g = global_median["value"] if global_median else None
    groups = exact_median(df.where(_keys_present(keys)), column, keys)
    groups = groups.withColumnRenamed("value", "_group_median")
    out = df.join(groups, keys, "left")
    return out.withColumn(column, F.coalesce(F.col(column), F.col("_group_median"), F.lit(g))).drop("_group_median")


def _modes(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Most frequent non-null value per key; ties go to the smallest value.

    The pick is ``min(struct(-count, value))``, an aggregate that combines
    partially before the shuffle, so a key with many distinct values is
    never sorted inside one task.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(column).alias("_v"))).alias("_best")
    picked = counts.groupBy(*keys).agg(best) if keys else counts.agg(best)
    return picked.select(*keys, F.col("_best._v").alias(column)).where(F.col(column).isNotNull())


def impute_group_mode(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Null -> mode of rows with the same non-null keys, else the global mode.

    The per-key tables hold one row per (key, level) pair, so their size is
    bounded by the number of distinct pairs, not by rows.
    """
    keys = list(keys)
    top = _modes(df, column, []).first()
    g = top[column] if top else None
    keyed = df.where(_keys_present(keys))
    groups = _modes(keyed, column, keys).withColumnRenamed(column, "_group_mode")
    out = df.join(groups, keys, "left")
    return out.withColumn(column, F.coalesce(F.col(column), F.col("_group_mode"), F.lit(g))).drop("_group_mode")


def impute_unknown(df: DataFrame, columns: Sequence[str], fill: str = "unknown") -> DataFrame:
    """Null text -> ``fill``, plus boolean ``missing_<col>``."""
    out = []
    for c in df.columns:
        if c in columns:
            out.append(F.coalesce(F.col(c), F.lit(fill)).alias(c))
            out.append(F.col(c).isNull().alias(f"missing_{c}"))
        else:
            out.append(F.col(c))
    return df.select(*out)


class MissingIndicators(Fitted):
    """Adds integer ``<col><suffix>`` for the columns that had nulls when fitted."""

    def transform(self, df: DataFrame) -> DataFrame:
        suffix = self.state.get("suffix", "_nan")
        return df.select("*", *[F.col(c).isNull().cast("int").alias(f"{c}{suffix}") for c in self.state["columns"]])

    def long(self, df: DataFrame, key: str) -> DataFrame:
        """``(key, column, flag)``, one row per row and flagged column."""
        cols = self.state["columns"]
        if not cols:
            return df.select(F.col(key), F.lit(None).cast("string").alias("column"),
                             F.lit(None).cast("int").alias("flag")).where(F.lit(False))
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).isNull().cast("int").alias("flag"))
                                    for c in cols]))
        return df.select(key, pairs.alias("_p")).select(key, "_p.column", "_p.flag")


def fit_missing_indicators(df: DataFrame, columns: Sequence[str], suffix: str = "_nan") -> MissingIndicators:
    """Finds the columns with at least one null in one aggregation."""
    if not columns:
        return MissingIndicators({"columns": [], "suffix": suffix})
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return MissingIndicators({"columns": [c for c in columns if row[c] > 0], "suffix": suffix})
