"""Roll-ups of child tables into one row per parent.

All statistics of one roll-up are computed in a single ``groupBy().agg()``,
subsets included: a subset statistic aggregates ``when(condition, x)``, so
'all', 'active' and 'closed' cost one shuffle instead of three passes and two
joins. Every aggregate used here is algebraic (partial aggregation before the
shuffle), so a parent holding a large share of the rows costs a few partial
rows per task, not a hot task.

Semantics (chosen to match a pandas roll-up):

- ``min``/``max``/``mean`` skip nulls and are null with no value;
- ``sum`` skips nulls and is 0 over only nulls, but null when a subset has no
  row for the parent;
- ``var`` is the sample variance, null under two values;
- ``size`` counts rows, nulls and repeated rows included;
- ``nunique`` counts distinct non-null values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FUNCS = ("min", "max", "mean", "sum", "var", "size", "nunique", "std")

#: Child rows that a task sums up in a roll-up of many columns.
ROWS_PER_TASK = 100_000

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def agg_expr(column: str | Column, func: str, condition: Column | None = None) -> Column:
    """One aggregate of ``column``, optionally restricted to rows meeting ``condition``."""
    x = F.col(column) if isinstance(column, str) else column
    if condition is not None:
        x = F.when(condition, x)
    if func == "min":
        return F.min(x)
    if func == "max":
        return F.max(x)
    if func == "mean":
        return F.avg(x)
    if func == "sum":
        total = F.coalesce(F.sum(x), F.lit(0))
        if condition is None:
            return total
        return F.when(F.count_if(condition) > 0, total)
    if func == "var":
        return F.var_samp(x)
    if func == "std":
        return F.stddev_samp(x)
    if func == "size":
        return F.count(F.lit(1)) if condition is None else F.count_if(condition)
    if func == "nunique":
        return F.count_distinct(x)
    raise ValueError(f"unknown aggregate {func!r}; expected one of {FUNCS}")


def spec_exprs(spec: Mapping[str, Sequence[str]], prefix: str = "", condition: Column | None = None,
               cast_double: bool = False) -> list[Column]:
    """Aliased aggregates named ``<prefix><column>_<func>``."""
    out = []
    for column, funcs in spec.items():
        for func in funcs:
            e = agg_expr(column, func, condition)
            if cast_double and func not in ("size", "nunique"):
                e = e.cast("double")
            out.append(e.alias(f"{prefix}{column}_{func}"))
    return out


def aggregate_by_spec(df: DataFrame, keys: str | Sequence[str], spec: Mapping[str, Sequence[str]],
                      prefix: str = "", subsets: Mapping[str, Column] | None = None,
                      extra: Sequence[Column] = ()) -> DataFrame:
    """Wide roll-up: ``spec`` for all rows under ``prefix``, and for each named subset
    under that subset's prefix, all in one aggregation."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    exprs = spec_exprs(spec, prefix)
    for sub_prefix, cond in (subsets or {}).items():
        exprs += spec_exprs(spec, sub_prefix, cond)
    return df.groupBy(*keys).agg(*exprs, *extra)


def gather_parents(df: DataFrame, keys: str | Sequence[str], rows: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` with all rows of a parent in one task, about ``rows`` rows in each.

    For roll-ups of dozens of columns, whose results are far larger than the
    rows they sum up: a task then holds the results of its own parents only,
    and their number doesn't grow with the table. A large parent takes its
    task longer, but no more memory.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.repartition(df.count() // rows + 1, *keys)


def aggregate_long(df: DataFrame, keys: str | Sequence[str], spec: Mapping[str, Sequence[str]],
                   subsets: Mapping[str, Column | None] | None = None,
                   subset_col: str = "subset", feature_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Long roll-up ``(keys, subset, feature, value)`` with ``feature = <column>_<func>``.

    The wide aggregation runs once; the result is unpivoted with ``stack``,
    so the plan has one shuffle however many features there are.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    subsets = subsets or {"all": None}
    exprs, labels = [], []
    for i, (name, cond) in enumerate(subsets.items()):
        for column, funcs in spec.items():
            for func in funcs:
                alias = f"_a{len(exprs)}"
                exprs.append(agg_expr(column, func, cond).cast("double").alias(alias))
                labels.append((name, f"{column}_{func}", alias))
    wide = df.groupBy(*keys).agg(*exprs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(s).alias(subset_col), F.lit(f).alias(feature_col), F.col(a).alias(value_col))
        for s, f, a in labels]))
    return wide.select(*keys, stack.alias("_s")).select(*keys, "_s.*")


def level_shares(df: DataFrame, key: str | Sequence[str], column: str, level_col: str = "level", share_col: str = "share",
                 nan_as_category: bool = True) -> DataFrame:
    """Long ``(key, level, share)``: share of each parent's rows at each level.

    Null is its own level when ``nan_as_category``; otherwise rows with a null
    level still count in the parent's total but get no level row. Shares sum
    to 1 per parent when nulls are a level. Rows without a parent are left out.
    The totals are summed from the levels' counts, so the rows are read once.
    """
    keys = [key] if isinstance(key, str) else list(key)
    per_level = df.dropna(subset=keys).groupBy(*keys, F.col(column).alias(level_col)).agg(F.count(F.lit(1)).alias("_n"))
    shares = per_level.withColumn(share_col, F.col("_n") / F.sum("_n").over(Window.partitionBy(*keys))).drop("_n")
    return shares if nan_as_category else shares.where(F.col(level_col).isNotNull())


def wide_level_shares(df: DataFrame, key: str, column: str, levels: Sequence[str | None], prefix: str = "") -> DataFrame:
    """Wide shares ``<prefix><column>_<level>_mean`` for fitted ``levels`` (None is the null level)."""
    exprs = []
    for level in levels:
        hit = F.col(column).isNull() if level is None else F.col(column).eqNullSafe(F.lit(level))
        name = "nan" if level is None else str(level)
        exprs.append(F.avg(hit.cast("double")).alias(f"{prefix}{column}_{name}_mean"))
    return df.groupBy(key).agg(*exprs)


def approx_distinct(column: str, lg_config_k: int = 14) -> Column:
    """Distinct count from a mergeable HLL sketch (exact while the sketch is still a
    short list of coupons, about 0.8% relative error with ``lg_config_k = 14``)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_config_k))
