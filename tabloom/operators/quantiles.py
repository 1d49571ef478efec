"""Exact order statistics without holding a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a window ordered inside a group puts the whole group
into one task. Both break when one key holds a third of all rows. The
operators here work in three bounded steps instead:

1. collapse rows to ``(keys, value, count)`` with a partial (map-side)
   aggregation, so repeated values cost one row;
2. cut each key's value range into buckets at approximate quantiles
   (``percentile_approx`` is a mergeable sketch of bounded size), sum the
   counts per ``(key, bucket)`` and turn those sums into offsets over a table
   of at most ``keys x buckets`` rows;
3. add the running count inside each ``(key, bucket)`` to its offset, which
   gives every distinct value its exact position among the key's values.

The positions are exact whatever the buckets are; the approximate sketch only
decides how evenly work is spread. A sketch computed again may differ, as it
depends on the order in which its parts are merged. So rows are stored with
their bucket, and what a sketch decided is never worked out twice.

A few quantiles need less than that. ``exact_quantiles`` first brackets each
wanted rank between two marks of the sketch, then counts the values below the
bracket and keeps only those inside it, so nearly all values are summed up
where they are read and only the few near the wanted ranks are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.scalar import double_array
from tabloom.session import cut_lineage

DEFAULT_BUCKETS = 64
#: Where few keys hold many values each, buckets grow in number with the values: one for each so many, up to the limit.
FINE_BUCKETS = 4096
VALUES_PER_BUCKET = 250_000
#: The sketch's ranks are off by at most ``1 / SKETCH_ACCURACY`` of the rows; brackets reach ``BRACKET`` to each side.
SKETCH_ACCURACY = 10_000
BRACKET = 4 / SKETCH_ACCURACY
#: Brackets of up to so many keys (some 100 bytes each) are broadcast; those of more keys are joined by key.
BROADCAST_KEYS = 100_000


def _const_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def count_below(ascending: Column, value: Column, most: int) -> Column:
    """Number of elements below ``value`` in an ascending array of fewer than ``most`` elements, by halving steps."""
    steps = F.array(*[F.lit(2 ** i) for i in reversed(range(most.bit_length()))])
    return F.aggregate(steps, F.lit(0),
                       lambda at, step: F.when(F.try_element_at(ascending, at + step) < value, at + step).otherwise(at))


def cumulative_positions(df: DataFrame, keys: Sequence[str], value: str, weights: Sequence[str],
                         buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """For rows unique per ``(keys, value)``: add ``<w>_below``, the sum of ``w`` over
    rows of the same key with a smaller value, and ``<w>_total`` per key.

    A key's values are spread over ``buckets`` tasks, or over ``DEFAULT_BUCKETS``
    while they are too few to need more. Many buckets suit a few keys, as each
    key's sketch is read once for every bucket.
    """
    keys = list(keys)
    probs = [i / buckets for i in range(1, buckets)]
    marks = df.groupBy(*keys).agg(F.percentile_approx(F.col(value), double_array(probs), SKETCH_ACCURACY).alias("_marks"),
                                  F.count(value).alias("_n"))
    needed = F.least(F.greatest(F.ceil(F.col("_n") / VALUES_PER_BUCKET), F.lit(DEFAULT_BUCKETS)), F.lit(buckets))
    bounds = marks.select(*keys, F.floor(F.lit(buckets) / needed).cast("int").alias("_step"), "_marks").select(
        *keys, F.filter("_marks", lambda _, i: (i + 1) % F.col("_step") == 0).alias("_bounds"))
    # few keys hold many values each, so joining by key would send each key's rows to one task
    with_bucket = (df.join(F.broadcast(bounds) if buckets > DEFAULT_BUCKETS else bounds, keys, "left")
                   .withColumn("_b", count_below(F.col("_bounds"), F.col(value), buckets))
                   .drop("_bounds"))
    with_bucket = cut_lineage(with_bucket)
    per_bucket = with_bucket.groupBy(*keys, "_b").agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    key_win = Window.partitionBy(*keys)
    before = key_win.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, "_b",
        *[F.coalesce(F.sum(f"_t_{w}").over(before), F.lit(0)).alias(f"_o_{w}") for w in weights],
        *[F.sum(f"_t_{w}").over(key_win).alias(f"{w}_total") for w in weights])
    inner = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = with_bucket.join(offsets, keys + ["_b"], "inner")
    return out.select(
        *[c for c in with_bucket.columns if c != "_b"],
        *[(F.col(f"_o_{w}") + F.coalesce(F.sum(w).over(inner), F.lit(0))).alias(f"{w}_below") for w in weights],
        *[F.col(f"{w}_total") for w in weights])


def value_counts(df: DataFrame, value: str | Column, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys, _v, _c)``: non-null, non-NaN values with their multiplicity."""
    v = F.col(value) if isinstance(value, str) else value
    return (df.select(*keys, v.cast("double").alias("_v"))
            .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
            .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))


def _interpolate(hits: DataFrame, keys: list[str], extra: list[str]) -> DataFrame:
    return (hits.groupBy(*keys, *extra)
            .agg(F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_lo"),
                 F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_hi"),
                 F.first("_frac").alias("_frac"))
            .withColumn("value", F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo")))
            .drop("_lo", "_hi", "_frac"))


def _values_near_ranks(df: DataFrame, value: str | Column, probs: Sequence[float], keys: list[str],
                       few_keys: bool) -> DataFrame:
    """``(keys, q, _side, _v, _c)``: values with their counts inside the bracket of each wanted rank (side 0), and one
    row for all values below it (side -1, with the greatest of them) and one for all above (side 1, with the smallest)."""
    v = F.col(value) if isinstance(value, str) else value
    rows = df.select(*keys, v.cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    shares = [s for p in probs for s in (max(0.0, p - BRACKET), min(1.0, p + BRACKET))]
    marks = rows.groupBy(*keys).agg(F.percentile_approx("_v", shares, SKETCH_ACCURACY).alias("_marks"))
    if not few_keys:
        marks = cut_lineage(marks)
        few_keys = marks.count() <= BROADCAST_KEYS
    brackets = F.array(*[F.struct(F.lit(q).alias("q"), F.col("_marks")[2 * q].alias("lo"), F.col("_marks")[2 * q + 1].alias("hi"))
                         for q in range(len(probs))])
    near = rows.join(F.broadcast(marks) if few_keys else marks, keys).select(*keys, "_v", F.explode(brackets).alias("_b"))
    side = F.when(F.col("_v") < F.col("_b.lo"), -1).when(F.col("_v") > F.col("_b.hi"), 1).otherwise(0)
    near = near.select(*keys, F.col("_b.q").alias("q"), side.alias("_side"), "_v")
    inside = F.when(F.col("_side") == 0, F.col("_v")).alias("_inside")
    return (near.groupBy(*keys, "q", "_side", inside)
            .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
            .select(*keys, "q", "_side", F.when(F.col("_side") < 0, F.col("_max")).otherwise(F.col("_min")).alias("_v"), "_c"))


def exact_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float], keys: Sequence[str] = (),
                    buckets: int = DEFAULT_BUCKETS, few_keys: bool = False) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Returns ``(keys..., q, value)`` with ``q`` the index into ``probs``; nulls
    and NaN are skipped and keys without values are absent. Meant for a
    handful of probabilities; use ``exact_quantile_grid`` for many. With
    ``few_keys`` the caller vouches that the number of keys does not grow with
    the rows (column names, say), which saves counting them.
    """
    df, ks = _const_key(df, keys)
    near = cut_lineage(_values_near_ranks(df, value, probs, ks, few_keys or not keys))
    pos = cumulative_positions(near, [*ks, "q"], "_v", ["_c"], buckets)
    h = (F.col("_c_total") - 1) * F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("q") + 1)
    first, last = F.col("_c_below"), F.col("_c_below") + F.col("_c") - 1

    def holds(i: Column) -> Column:
        # of the values outside the bracket only the nearest is known
        return F.when(F.col("_side") < 0, i == last).when(F.col("_side") > 0, i == first).otherwise(i.between(first, last))

    i0 = F.floor(h)
    sides = F.array(F.when(holds(i0), F.lit(0)), F.when(holds(F.least(i0 + 1, F.col("_c_total") - 1)), F.lit(1)))
    hits = pos.select(*ks, "q", "_v", (h - i0).alias("_frac"), F.explode(F.array_compact(sides)).alias("_side"))
    out = _interpolate(hits, ks, ["q"])
    return out if keys else out.drop("_all")


def exact_quantile_grid(df: DataFrame, value: str | Column, points: int, keys: Sequence[str] = (),
                        buckets: int = FINE_BUCKETS) -> DataFrame:
    """Exact quantiles at ``q_k = k / (points - 1)``, ``k = 0..points-1``.

    Each distinct value emits only the grid points whose order statistics it
    holds, found by integer arithmetic, so the cost does not grow with
    ``points`` per row. Returns ``(keys..., k, q, value)``.
    """
    counts, ks = _const_key(value_counts(df, value, keys), keys)
    pos = cumulative_positions(counts, ks, "_v", ["_c"], buckets)
    m = points - 1
    n1 = F.col("_c_total") - 1
    start, end = F.col("_c_below"), F.col("_c_below") + F.col("_c")

    def k_range(first_index: Column, last_index_excl: Column) -> Column:
        # k with floor(n1 * k / m) in [first_index, last_index_excl): contiguous range.
        lo = F.when(n1 == 0, F.lit(0)).otherwise(F.ceil(first_index * m / n1))
        hi = F.when(n1 == 0, F.lit(m)).otherwise(F.ceil(last_index_excl * m / n1) - 1)
        lo = F.greatest(lo, F.lit(0)).cast("int")
        hi = F.least(hi, F.lit(m)).cast("int")
        return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))

    side0 = pos.select(*ks, "_v", n1.alias("_n1"), F.explode(k_range(start, end)).alias("k"), F.lit(0).alias("_side"))
    # the upper neighbour of k sits at floor(n1 k / m) + 1, capped at n1
    side1 = pos.select(*ks, "_v", n1.alias("_n1"), F.explode(k_range(start - 1, end - 1)).alias("k"),
                       F.lit(1).alias("_side"))
    last = pos.where(end - 1 == n1).select(*ks, "_v", n1.alias("_n1"), F.explode(k_range(end - 1, end)).alias("k"),
                                           F.lit(1).alias("_side"))
    hits = side0.unionByName(side1).unionByName(last)
    h = F.col("_n1") * F.col("k") / F.lit(float(m))
    hits = hits.withColumn("_frac", h - F.floor(h))
    out = _interpolate(hits, ks, ["k"]).withColumn("q", F.col("k") / F.lit(float(m)))
    return out if keys else out.drop("_all")


def exact_median(df: DataFrame, value: str | Column, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., value)``: exact median, the mean of the two middle values when even."""
    return exact_quantiles(df, value, [0.5], keys).drop("q")


def wide_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                   keys: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of many numeric columns in one pass: ``(keys..., column, q, value)``."""
    long = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns])).alias("_kv"))
    long = long.select(*keys, "_kv.column", "_kv.x")
    return exact_quantiles(long, "x", probs, list(keys) + ["column"], few_keys=not keys)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number rows 0.. in a total order without a single-partition window.

    The sort is range-partitioned (the sample includes every order column, so
    ties on the first column still split), stored with a reliable checkpoint so
    partition numbers stay fixed, and each row's rank is its partition's
    offset plus its position inside the partition. The offset table has one
    row per partition.
    """
    mask = (1 << 33) - 1
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered)
    sizes = ordered.groupBy(F.shiftright(F.col("_mid"), 33).alias("_pid")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid", F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("_off"))
    return (ordered.join(F.broadcast(offsets), F.shiftright(F.col("_mid"), 33) == F.col("_pid"))
            .withColumn(rank_col, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(mask)))
            .drop("_mid", "_pid", "_off"))
