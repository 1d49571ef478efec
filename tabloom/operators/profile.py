"""Profiles of columns against a target, as long-form tables.

Each profile is the table behind a chart: level shares per class, box-plot
statistics, class histograms, kernel densities, correlations and binned
pair counts. Many columns are profiled in one job by unpivoting them into
``(column, value)`` rows first, so the number of jobs does not grow with the
number of columns. Bins use one fixed formula, ``floor((x - lo) / (hi - lo) * n) + 1``
with the maximum moved into bin ``n``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.operators.quantiles import exact_quantiles


def unpivot(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), value_type: str | None = None,
            name: str = "column", value: str = "value") -> DataFrame:
    """``(keep..., column, value)``: one row per input row and listed column."""
    items = []
    for c in columns:
        v = F.col(c) if value_type is None else F.col(c).cast(value_type)
        items.append(F.struct(F.lit(c).alias(name), v.alias(value)))
    return df.select(*keep, F.explode(F.array(*items)).alias("_kv")).select(*keep, f"_kv.{name}", f"_kv.{value}")


def bin_index(x: Column, lo: Column, hi: Column, n: int) -> Column:
    """Equal-width bin 1..n of ``x`` over ``[lo, hi]``; ``hi`` itself lands in bin ``n``."""
    raw = F.floor((x - lo) / (hi - lo) * F.lit(n)).cast("int") + 1
    return F.when(hi == lo, F.lit(1)).when(x >= hi, F.lit(n)).otherwise(raw)


def missing_report(df: DataFrame) -> DataFrame:
    """``(column, null_count, null_pct)`` for columns with at least one null, one aggregation."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    long = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(df.columns)]))
        .alias("_m")).select("_rows", "_m.*")
    return (long.where(F.col("null_count") > 0)
            .select("column", "null_count", (F.lit(100.0) * F.col("null_count") / F.col("_rows")).alias("null_pct")))


def category_target(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Per level (null included): share of all rows, of class 0 and class 1, and the target rate."""
    long = unpivot(df, columns, keep=[target], value_type="string", value="level")
    y = F.col(target)
    per_level = long.groupBy("column", "level").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(y == 0).alias("_n0"), F.count_if(y == 1).alias("_n1"),
        F.avg(y.cast("double")).alias("rate"))
    t = df.agg(F.count(F.lit(1)).alias("t"), F.count_if(y == 0).alias("t0"), F.count_if(y == 1).alias("t1")).first()
    return per_level.select(
        "column", "level",
        F.try_divide(F.col("_n"), F.lit(t["t"])).cast("double").alias("share_all"),
        F.try_divide(F.col("_n0"), F.lit(t["t0"])).cast("double").alias("share_0"),
        F.try_divide(F.col("_n1"), F.lit(t["t1"])).cast("double").alias("share_1"),
        "rate")


def class_counts(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    long = unpivot(df, columns, keep=[target], value_type="string", value="level")
    return (long.where(F.col("level").isNotNull())
            .groupBy("column", "level", target).agg(F.count(F.lit(1)).alias("rows")))


def box_stats(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per column, overall ('all') and per class."""
    long = unpivot(df, columns, keep=[target], value_type="double", value="x").where(F.col("x").isNotNull())
    long = long.select("column", "x", F.explode(F.array(F.lit("all"), F.col(target).cast("string"))).alias("grp"))
    long = long.where(F.col("grp").isNotNull())
    q = exact_quantiles(long, "x", [0.25, 0.5, 0.75], ["column", "grp"])
    quart = q.groupBy("column", "grp").agg(
        F.max(F.when(F.col("q") == 0, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 1, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 2, F.col("value"))).alias("q3"))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    # one row per (column, group): bounded by the number of columns, so it can be broadcast
    whisk = long.join(F.broadcast(quart), ["column", "grp"]).groupBy("column", "grp", "q1", "median", "q3").agg(
        F.min(F.when(F.col("x") >= lo_fence, F.col("x"))).alias("low"),
        F.max(F.when(F.col("x") <= hi_fence, F.col("x"))).alias("high"),
        F.count_if(F.col("x") < lo_fence).alias("_below"),
        F.count_if(F.col("x") > hi_fence).alias("_above"))
    return whisk.select("column", "grp", "q1", "median", "q3", "low", "high",
                        (F.col("_below") + F.col("_above")).alias("outliers"))


def class_histogram(df: DataFrame, columns: Sequence[str], target: str, bins: int = 40) -> DataFrame:
    """Per column and bin: percent of each class's in-range values; the range is class 0's."""
    long = unpivot(df, columns, keep=[target], value_type="double", value="x").where(F.col("x").isNotNull())
    ranges = (long.where(F.col(target) == 0).groupBy("column")
              .agg(F.min("x").alias("_lo"), F.max("x").alias("_hi")))
    inrange = (long.join(F.broadcast(ranges), "column")
               .where((F.col("x") >= F.col("_lo")) & (F.col("x") <= F.col("_hi")))
               .withColumn("bin", bin_index(F.col("x"), F.col("_lo"), F.col("_hi"), bins)))
    counts = inrange.groupBy("column", "bin").agg(F.count_if(F.col(target) == 0).alias("_c0"),
                                                  F.count_if(F.col(target) == 1).alias("_c1"))
    totals = inrange.groupBy("column").agg(F.count_if(F.col(target) == 0).alias("_t0"),
                                           F.count_if(F.col(target) == 1).alias("_t1"))
    grid = ranges.select("column", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = grid.join(counts, ["column", "bin"], "left").join(totals, "column", "left")
    pct0 = F.coalesce(F.try_divide(F.coalesce(F.col("_c0"), F.lit(0)) * 100.0, F.col("_t0")), F.lit(0.0))
    pct1 = F.coalesce(F.try_divide(F.coalesce(F.col("_c1"), F.lit(0)) * 100.0, F.col("_t1")), F.lit(0.0))
    return full.select("column", "bin", pct0.alias("pct_0"), pct1.alias("pct_1")).withColumn(
        "rate", F.try_divide(F.col("pct_1"), F.col("pct_0") + F.col("pct_1")))


def group_density(df: DataFrame, column: str, group: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on a fixed grid; Scott's bandwidth ``s * n^(-1/5)``.

    A group whose values are all the same has no density: null at every point.

    Every value adds its kernel at the grid points inside its own task; the
    partial aggregation leaves one row per (group, point) per task, so the
    shuffle carries ``groups x points`` rows whatever the input size.
    """
    x = F.col(column).cast("double")
    vals = df.select(F.col(group).alias("_g"), x.alias("_v")).where(F.col("_v").isNotNull())
    bounds = vals.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    if bounds["lo"] is None:
        return vals.select(F.col("_g").alias(group), F.lit(0).alias("point"), F.lit(0.0).alias("x"),
                           F.lit(0.0).alias("density")).where(F.lit(False))
    lo, hi = bounds["lo"], bounds["hi"]
    # one row per group with at least two values; joined back by key
    params = (vals.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_s"))
              .where(F.col("_n") >= 2)
              .select("_g", (F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).alias("_h")))
    gx = F.lit(lo) + F.col("point").cast("double") * F.lit((hi - lo) / (points - 1))
    contrib = (vals.join(params, "_g")
               .select("_g", "_v", "_h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
               .withColumn("x", gx)
               .withColumn("_k", F.try_divide(
                   F.exp(-F.pow(F.try_divide(F.col("x") - F.col("_v"), F.col("_h")), 2) / 2),
                   F.col("_h") * F.lit(math.sqrt(2 * math.pi)))))
    return (contrib.groupBy("_g", "point", "x").agg(F.avg("_k").alias("density"))
            .select(F.col("_g").alias(group), "point", "x", "density"))


def group_densities(df: DataFrame, columns: Sequence[str], group: str, points: int = 100, bins: int = 4096) -> DataFrame:
    """Kernel density of every listed column per group, as ``group_density`` has it, from counts in narrow bins.

    One pass over the table leaves at most ``bins`` counts for each column and
    group, and the kernels are added up over those. Values count as the middle
    of their bin, which is far narrower than a kernel.
    """
    long = unpivot(df, columns, keep=[group], value_type="double").where(F.col("value").isNotNull())
    spans = long.groupBy("column").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    # one row for each column, and one for each column and group
    counts = (long.join(F.broadcast(spans), "column")
              .groupBy("column", group, "_lo", "_hi", bin_index(F.col("value"), F.col("_lo"), F.col("_hi"), bins).alias("_bin"))
              .agg(F.count(F.lit(1)).alias("_c")))
    spread = (long.groupBy("column", group).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("value").alias("_s")).where("_n >= 2")
              .select("column", F.col(group).alias("_g"), "_n", (F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))).alias("_h")))
    middle = F.col("_lo") + (F.col("_bin") - 0.5) * (F.col("_hi") - F.col("_lo")) / bins
    x = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / (points - 1)
    kernel = F.exp(-F.pow(F.try_divide(x - middle, F.col("_h")), 2) / 2)
    found = (counts.join(F.broadcast(spread), (counts["column"] == spread["column"]) & counts[group].eqNullSafe(spread["_g"])).drop(spread["column"])
             .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn("x", x))
    return (found.groupBy("column", group, "point", "x")
            .agg(F.sum(F.try_divide(F.col("_c") * kernel, F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))).alias("density")))


def target_correlation(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Pearson correlation with the target on complete pairs, and the null count, per column."""
    long = unpivot(df, columns, keep=[target], value_type="double", value="x")
    y = F.col(target).cast("double")
    ok = F.col("x").isNotNull() & y.isNotNull()
    xs, ys = F.when(ok, F.col("x")), F.when(ok, y)
    agg = long.groupBy("column").agg(
        F.covar_samp(xs, ys).alias("_cov"), F.stddev_samp(xs).alias("_sx"), F.stddev_samp(ys).alias("_sy"),
        F.count_if(F.col("x").isNull()).alias("nulls"))
    corr = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    return agg.select("column", F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), corr).alias("corr"), "nulls")


def numeric_pair_counts(df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = 100) -> DataFrame:
    """Counts on a ``bins x bins`` grid per pair of numeric columns, complete pairs only."""
    items = [F.struct(F.lit(f"{a}:{b}").alias("pair"), F.col(a).cast("double").alias("_x"),
                      F.col(b).cast("double").alias("_y")) for a, b in pairs]
    long = (df.select(F.explode(F.array(*items)).alias("_p")).select("_p.*")
            .where(F.col("_x").isNotNull() & F.col("_y").isNotNull()))
    ranges = long.groupBy("pair").agg(F.min("_x").alias("_xl"), F.max("_x").alias("_xh"),
                                      F.min("_y").alias("_yl"), F.max("_y").alias("_yh"))
    binned = long.join(F.broadcast(ranges), "pair").select(
        "pair", bin_index(F.col("_x"), F.col("_xl"), F.col("_xh"), bins).alias("bx"),
        bin_index(F.col("_y"), F.col("_yl"), F.col("_yh"), bins).alias("by"))
    return binned.groupBy("pair", "bx", "by").agg(F.count(F.lit(1)).alias("rows"))


def category_numeric_counts(df: DataFrame, level: str, numeric: str, bins: int = 100) -> DataFrame:
    rows = df.select(F.col(level).alias("level"), F.col(numeric).cast("double").alias("_x")).where(
        F.col("level").isNotNull() & F.col("_x").isNotNull())
    rng = rows.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi")).first()
    binned = rows.select("level", bin_index(F.col("_x"), F.lit(rng["lo"]), F.lit(rng["hi"]), bins).alias("bin"))
    return binned.groupBy("level", "bin").agg(F.count(F.lit(1)).alias("rows"))


def category_pair_counts(df: DataFrame, x: str, y: str) -> DataFrame:
    return (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
            .groupBy(F.col(x).alias("level_x"), F.col(y).alias("level_y")).agg(F.count(F.lit(1)).alias("rows")))


def pivot_profile(df: DataFrame, row_key: str, col_key: str, target: str, null_text: str = "Na") -> DataFrame:
    """Mean target and ``ln(rows + 1)`` per occurring key pair; null keys become ``null_text``."""
    return (df.groupBy(F.coalesce(F.col(row_key), F.lit(null_text)).alias("row_key"),
                       F.coalesce(F.col(col_key), F.lit(null_text)).alias("col_key"))
            .agg(F.avg(F.col(target).cast("double")).alias("mean_target"),
                 F.log1p(F.count(F.lit(1)).cast("double")).alias("log_count")))


def date_histogram(df: DataFrame, columns: Sequence[str], target: str, bins: int = 40) -> DataFrame:
    """``class_histogram`` of date columns by whole days, each bin also named by the year and month it starts in.

    A date on an inner edge belongs to the later bin. A column whose class-0
    rows don't hold two different dates has no bins.
    """
    long = unpivot(df, columns, keep=[target], value_type="date", value="d").where(F.col("d").isNotNull())
    ranges = (long.where(F.col(target) == 0).groupBy("column").agg(F.min("d").alias("_lo"), F.max("d").alias("_hi"))
              .withColumn("_days", F.datediff("_hi", "_lo")).where("_days > 0"))
    # whole numbers keep dates on an edge exact; the ranges have one row per column
    number = F.least(F.floor(F.datediff("d", "_lo") * F.lit(bins) / F.col("_days")) + 1, F.lit(bins)).cast("int")
    counts = (long.join(F.broadcast(ranges), "column").where(F.col("d").between(F.col("_lo"), F.col("_hi")))
              .groupBy("column", number.alias("bin"))
              .agg(F.count_if(F.col(target) == 0).alias("_c0"), F.count_if(F.col(target) == 1).alias("_c1")))
    start = F.date_add("_lo", F.floor((F.col("bin") - 1) * F.col("_days") / F.lit(bins)).cast("int"))
    grid = (ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
            .select("column", "bin", F.date_format(start, "yyyyMM").alias("month")))
    whole = Window.partitionBy("column")  # ``bins`` rows per column

    def percent(c: str) -> Column:
        n = F.coalesce(F.col(c), F.lit(0))
        return F.coalesce(F.try_divide(n * 100.0, F.sum(n).over(whole)), F.lit(0.0))
    return (grid.join(counts, ["column", "bin"], "left")
            .select("column", "bin", "month", percent("_c0").alias("pct_0"), percent("_c1").alias("pct_1"))
            .withColumn("rate", F.try_divide(F.col("pct_1"), F.col("pct_0") + F.col("pct_1"))))


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per level of each column, null being a level."""
    long = unpivot(df, columns, value_type="string", value="level")
    return long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("rows"))


def pair_profile(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], target: str | None = None,
                 bins: int = 100) -> DataFrame:
    """Counts for every unordered pair of features: ``(x_col, y_col, x, y, rows[, mean_target])``.

    Numeric columns are binned once (100 equal-width bins over their range);
    text columns keep their levels, and in a mixed pair the text column is on
    x. Each row emits one cell per pair inside its task and the partial
    aggregation collapses them there, so the shuffle carries cells, not rows
    times pairs.
    """
    feats = list(categorical) + list(numeric)
    ranges = df.agg(*[F.min(F.col(c).cast("double")).alias(f"{c}__lo") for c in numeric],
                    *[F.max(F.col(c).cast("double")).alias(f"{c}__hi") for c in numeric])
    r = ranges.first() if numeric else None
    coded = {}
    for c in categorical:
        coded[c] = F.col(c).cast("string")
    for c in numeric:
        lo, hi = r[f"{c}__lo"], r[f"{c}__hi"]
        if lo is None:
            coded[c] = F.lit(None).cast("string")
        else:
            coded[c] = bin_index(F.col(c).cast("double"), F.lit(lo), F.lit(hi), bins).cast("string")
    # Pairs are generated from one constant array of pair numbers ``i * width + j``
    # (columns 1-based), so the plan stays small however many features there
    # are. The explode of a literal array and the element_at lookups after it
    # are compiled by whole-stage codegen; a lambda per pair would not be.
    width = len(feats) + 1
    codes = F.array(*[coded[c] for c in feats])
    names = F.array(*[F.lit(c) for c in feats])
    pairs = F.array(*[F.lit(i * width + j) for i in range(1, len(feats) + 1) for j in range(i + 1, len(feats) + 1)])
    first = (F.col("_ij") / width).cast("int")
    second = (F.col("_ij") % width).cast("int")
    keep = [F.col(target).cast("double").alias("_t")] if target else []
    cells = (df.select(*keep, codes.alias("_codes"))
             .select(*(["_t"] if target else []), "_codes", F.explode(pairs).alias("_ij"))
             .select(*(["_t"] if target else []), "_ij", F.element_at("_codes", first).alias("x"),
                     F.element_at("_codes", second).alias("y")))
    cells = cells.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    aggs = [F.count(F.lit(1)).alias("rows")]
    if target:
        aggs.append(F.avg("_t").alias("mean_target"))
    return (cells.groupBy("_ij", "x", "y").agg(*aggs)
            .select(F.element_at(names, first).alias("x_col"), F.element_at(names, second).alias("y_col"),
                    "x", "y", *[a for a in ["rows", "mean_target"] if a == "rows" or target]))

