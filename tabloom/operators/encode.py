"""Categorical encoders: label codes, target-ranked codes and one-hot indicators.

Fitting builds a level table with Spark, one row per column and level,
numbered in one range-partitioned sort. The levels of a column with at most
``INLINE_LEVELS`` are written into the plan, where the lookup needs no join
and stays inside whole-stage codegen. The level table of any other column is
joined to the rows, so the number of levels has no limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators.fitted import Fitted
from tabloom.operators.quantiles import global_rank

INLINE_LEVELS = 1_000


def _levels_long(df: DataFrame, columns: Sequence[str], null_level: str | None, keep: Sequence[Column] = ()) -> DataFrame:
    pairs = []
    for c in columns:
        v = F.col(c).cast("string")
        if null_level is not None:
            v = F.coalesce(v, F.lit(null_level))
        pairs.append(F.struct(F.lit(c).alias("column"), v.alias("level")))
    long = df.select(*keep, F.explode(F.array(*pairs)).alias("_p")).where(F.col("_p.level").isNotNull())
    return long.select("_p.column", "_p.level", *[c for c in long.columns if c != "_p"])


def number_levels(levels: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``(column, level, code)``: the levels of each column numbered from 0 in ``order``."""
    ranked = global_rank(levels, [F.col("column"), *order], "_r")
    first = ranked.groupBy("column").agg(F.min("_r").alias("_first"))
    # ``first`` has one row per encoded column
    return ranked.join(F.broadcast(first), "column").select(
        "column", "level", (F.col("_r") - F.col("_first")).cast("int").alias("code"))


def _lookup(x: Column, pairs: list[tuple]) -> Column:
    if not pairs:
        return F.lit(None)
    return F.try_element_at(F.create_map(*[F.lit(v) for pair in pairs for v in pair]), x)


class CodeTable(Fitted):
    """State: ``codes = {column: {level: code}}`` of the columns with few levels, ``joined`` (the other columns,
    whose codes are in the stored table at ``levels_path``), ``default`` and ``null_level``."""

    def __init__(self, state: dict, levels: DataFrame | None = None):
        super().__init__(state)
        self._levels = levels

    @classmethod
    def of(cls, numbered: DataFrame, columns: Sequence[str], **state) -> CodeTable:
        sizes = {r["column"]: r["count"] for r in numbered.groupBy("column").count().collect()}
        joined = [c for c in columns if sizes.get(c, 0) > INLINE_LEVELS]
        few = numbered.where(~F.col("column").isin(joined)) if joined else numbered
        codes: dict[str, dict[str, int]] = {c: {} for c in columns if c not in joined}
        for r in sorted(few.collect(), key=lambda r: r["code"]):
            codes[r["column"]][r["level"]] = r["code"]
        return cls({"codes": codes, "joined": joined, **state}, numbered)

    def store_tables(self, path: str) -> None:
        if self.state["joined"]:
            self.levels().write.mode("errorifexists").parquet(path)
            self.state["levels_path"] = path

    def levels(self) -> DataFrame:
        """Codes of the joined columns (and, before the first reload, of all columns)."""
        if self._levels is None:
            self._levels = SparkSession.getActiveSession().read.parquet(self.state["levels_path"])
        return self._levels

    def _value(self, c: str) -> Column:
        v = F.col(c).cast("string")
        null_level = self.state.get("null_level")
        return F.coalesce(v, F.lit(null_level)) if null_level is not None else v

    def _join(self, df: DataFrame, c: str, value: Column, given: str, wanted: str) -> DataFrame:
        table = self.levels().where(F.col("column") == c).select(F.col(given).alias("_given"), F.col(wanted).alias("_wanted"))
        found = df.withColumn("_given", value).join(table, "_given", "left")
        return found.withColumn(c, F.col("_wanted")).drop("_given", "_wanted")

    def transform(self, df: DataFrame) -> DataFrame:
        codes, default = self.state["codes"], self.state.get("default")
        columns = df.columns
        joined = [c for c in self.state["joined"] if c in columns]
        for c in joined:
            df = self._join(df, c, self._value(c), "level", "code")
        out = []
        for c in columns:
            if c in codes or c in joined:
                code = F.col(c) if c in joined else _lookup(self._value(c), list(codes[c].items()))
                out.append((code if default is None else F.coalesce(code, F.lit(default))).cast("int").alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    def inverse(self, df: DataFrame) -> DataFrame:
        """Codes turned back into the texts of their levels; unknown codes and the null level give null."""
        codes, null_level = self.state["codes"], self.state.get("null_level")
        columns = df.columns
        joined = [c for c in self.state["joined"] if c in columns]
        for c in joined:
            df = self._join(df, c, F.col(c), "code", "level")
        out = []
        for c in columns:
            if c in codes or c in joined:
                level = F.col(c) if c in joined else _lookup(F.col(c), [(i, v) for v, i in codes[c].items()])
                level = level.cast("string")
                out.append((level if null_level is None else F.nullif(level, F.lit(null_level))).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)


class LabelEncoder:
    """Codes ``0..k-1`` in ascending text order; null is the level ``null_level``."""

    def __init__(self, columns: Sequence[str], null_level: str | None = "nan"):
        self.columns = list(columns)
        self.null_level = null_level

    def fit(self, df: DataFrame, kind: type[CodeTable] = CodeTable) -> CodeTable:
        state = {"default": None, "null_level": self.null_level}
        if not self.columns:
            return kind({"codes": {}, "joined": [], **state})
        levels = _levels_long(df, self.columns, self.null_level).distinct()
        return kind.of(number_levels(levels, [F.col("level")]), self.columns, **state)


class TargetRankEncoder:
    """Code = 0-based rank of the level's mean target (ties by level text); unseen and null give -1."""

    def __init__(self, columns: Sequence[str], target: str):
        self.columns = list(columns)
        self.target = target

    def fit(self, df: DataFrame) -> CodeTable:
        state = {"default": -1, "null_level": None}
        if not self.columns:
            return CodeTable({"codes": {}, "joined": [], **state})
        long = _levels_long(df, self.columns, None, [F.col(self.target).cast("double").alias("_y")])
        means = long.groupBy("column", "level").agg(F.avg("_y").alias("mean"))
        return CodeTable.of(number_levels(means, [F.col("mean").asc_nulls_last(), F.col("level")]), self.columns, **state)


class OneHotModel(CodeTable):
    """Indicator ``i`` (from 1) of a column is its level of code ``i - 1``.

    A table can't have one column for each of very many levels. A column with
    more than ``INLINE_LEVELS`` becomes ``<column>_i`` instead, the number of
    the indicator that is 1 (null when none is).
    """

    def transform(self, df: DataFrame) -> DataFrame:
        codes, joined = self.state["codes"], self.state["joined"]
        for c in joined:
            df = self._join(df, c, self._value(c), "level", "code")
        out = [F.col(c) for c in df.columns if c not in codes and c not in joined]
        for c, levels in codes.items():
            out += [F.col(c).eqNullSafe(F.lit(v)).cast("int").alias(f"{c}_{i + 1}") for v, i in levels.items()]
        return df.select(*out, *[(F.col(c) + 1).alias(f"{c}_i") for c in joined])

    def long(self, df: DataFrame, key: str) -> DataFrame:
        """``(key, column, i, flag)``: one row per row, column and level number.

        Of a column with more than ``INLINE_LEVELS`` only the indicators that are 1 are listed.
        """
        wide = self.transform(df)
        items = [F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("i"), F.col(f"{c}_{i + 1}").alias("flag"))
                 for c, levels in self.state["codes"].items() for i in levels.values()]
        items += [F.when(F.col(f"{c}_i").isNotNull(), F.struct(F.lit(c).alias("column"), F.col(f"{c}_i").alias("i"),
                                                               F.lit(1).alias("flag"))) for c in self.state["joined"]]
        return wide.select(key, F.explode(F.array_compact(F.array(*items))).alias("_p")).select(key, "_p.*")


class OneHotIndexed:
    """One indicator per non-null level, levels in sorted text order, none dropped."""

    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)

    def fit(self, df: DataFrame) -> OneHotModel:
        return LabelEncoder(self.columns, null_level=None).fit(df, OneHotModel)


# characters that are turned into '-' in indicator names; spaces are removed
NAME_UNSAFE = "/#*()+="


def indicator_name(column: str, level: str) -> str:
    """``<column>_<level>`` with each of ``/#*()+=`` turned into ``-`` and spaces removed."""
    name = f"{column}_{level}"
    for ch in NAME_UNSAFE:
        name = name.replace(ch, "-")
    return name.replace(" ", "")


class CardinalityModel(CodeTable):
    """Label codes, and ``indicators = {column: [[level, name], ...]}`` for one-hot columns (each replaced by its indicators)."""

    def transform(self, df: DataFrame) -> DataFrame:
        indicators = self.state.get("indicators", {})
        out = []
        for c in df.columns:
            out += [(self._value(c) == F.lit(level)).cast("int").alias(name) for level, name in indicators.get(c, [])] \
                if c in indicators else [F.col(c)]
        return super().transform(df).select(*out)


class CardinalityEncoder:
    """Label codes for text columns with at most ``max_label_levels`` non-null levels, one-hot for the rest.

    Levels are the text values with null as ``null_level``; codes and
    indicators follow ascending level order. A column with more than
    ``INLINE_LEVELS`` is too wide for indicators and gets label codes.
    """

    def __init__(self, columns: Sequence[str], max_label_levels: int = 2, null_level: str = "nan"):
        self.columns = list(columns)
        self.max_label_levels = max_label_levels
        self.null_level = null_level

    def fit(self, df: DataFrame) -> CardinalityModel:
        model = LabelEncoder(self.columns, self.null_level).fit(df, CardinalityModel)
        codes = model.state["codes"]
        # the null level counts only where it also stands in the column as a text
        named = df.agg(F.lit(0), *[F.max(F.col(c).cast("string").eqNullSafe(self.null_level)).alias(c) for c in codes]).first()
        present = {c: len(levels) - (self.null_level in levels and not named[c]) for c, levels in codes.items()}
        wide = [c for c in codes if present[c] > self.max_label_levels]
        model.state["indicators"] = {c: [[level, indicator_name(c, level)] for level in codes.pop(c)] for c in wide}
        return model
