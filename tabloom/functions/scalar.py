"""Scalar Column expressions used by the feature jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Nulls follow the rules stated per function; division never raises under ANSI
mode because every ratio goes through ``try_divide``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN is not null in Spark (and ``NaN > 0`` is true); turn it into null on entry."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def parse_date(c: str | Column) -> Column:
    """Text date to midnight ``timestamp_ntz``; empty, blank or invalid text gives null.

    The text is read without any time zone, also where the session's zone has
    no midnight on that day. '2016-02-30' and '2016-1-5' do not parse.
    """
    x = col(c)
    return F.when(x.rlike(r"^\d{4}-\d{2}-\d{2}$"), x.try_cast("timestamp_ntz"))


def unparsable_date(c: str | Column) -> Column:
    """1 when the text is non-blank but does not parse as a date, else 0."""
    x = col(c)
    present = x.isNotNull() & (F.trim(x) != "")
    return (present & parse_date(x).isNull()).cast("int")


def flag_true(c: str | Column, true_text: str = "t") -> Column:
    """Boolean that is true exactly when the value equals ``true_text``; null is false."""
    return col(c).eqNullSafe(F.lit(true_text))


def days_between(from_: str | Column, to: str | Column) -> Column:
    """Signed fractional days ``to - from``."""
    return F.timestamp_diff("MICROSECOND", col(from_), col(to)) / F.lit(MICROS_PER_DAY)


def days_since(c: str | Column, origin: str = "1970-01-01") -> Column:
    """Signed fractional days from ``origin`` to the value."""
    return days_between(F.lit(origin).cast("timestamp_ntz"), col(c))


def safe_ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b``, 0 when missing or not finite."""
    r = F.try_divide(col(a).cast("double"), col(b).cast("double"))
    finite = r.isNotNull() & ~F.isnan(r) & (F.abs(r) != F.lit(float("inf")))
    return F.when(finite, r).otherwise(F.lit(0.0))


def positive_part(x: str | Column) -> Column:
    """``x`` when positive, else 0; null gives 0."""
    return F.coalesce(F.greatest(col(x), F.lit(0)), F.lit(0))


def positive_flag(x: str | Column) -> Column:
    """1 when ``x > 0``; negative, zero and null give 0."""
    return F.when(col(x) > 0, F.lit(1)).otherwise(F.lit(0))


def sentinel_to_null(x: str | Column, sentinel) -> Column:
    return F.when(col(x) != F.lit(sentinel), col(x))


def sum_skip_nulls(cols: Iterable[str | Column]) -> Column:
    """Row sum treating nulls as 0 (0 when every value is null)."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(col(c), F.lit(0))
    return total


def threshold_count(x: str | Column, thresholds: Sequence[float]) -> Column:
    """Number of thresholds strictly below ``x``; null counts as 0."""
    v = F.coalesce(col(x).cast("double"), F.lit(0.0))
    total = F.lit(0)
    for t in thresholds:
        total = total + (v > F.lit(float(t))).cast("int")
    return total


def iterated_log(x: str | Column, k: int) -> Column:
    """``log1p`` applied ``k`` times; null stays null and so does any value at or below -1."""
    if k <= 0:
        return col(x).cast("double")
    # one higher-order expression, so the plan does not grow with k
    return F.aggregate(F.array_repeat(F.lit(0), k), col(x).cast("double"),
                       lambda acc, _: F.when(acc > -1, F.log1p(acc)))


def clipped_log(x: str | Column) -> Column:
    """Negatives become 0, then ``ln(x + 1)``; null stays null."""
    v = col(x).cast("double")
    return F.log1p(F.when(v < 0, F.lit(0.0)).otherwise(v))


def clip(x: str | Column, lo: float, hi: float) -> Column:
    """Clip to ``[lo, hi]`` keeping nulls (``greatest`` alone would turn null into ``lo``)."""
    v = col(x)
    return F.when(v.isNull(), F.lit(None)).when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)


def seeded_unit(seed: int | str, key: str | Column) -> Column:
    """Reproducible number in [0, 1) from a seed and a key: first 8 hex digits of md5('<seed>:<key>')."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string"))), 1, 8), 16, 10)
    return h.cast("double") / F.lit(float(2**32))


def double_array(values: Iterable[float]) -> Column:
    """A constant array, built in one step however long it is."""
    return F.expr("CAST(array(" + ", ".join(f"{float(v)!r}D" for v in values) + ") AS array<double>)")
