"""Predict the language of a text: its family first, then the language within the family.

Features are shares of hashed runs of one to four bytes, so any script works.
Every decision is between two groups by a linear support vector machine; the
machines of a family are trained on its own languages only, which leaves them
free to weigh what tells those apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.llm.words import LETTER, mixed, slices, utf8

#: Families of languages by ISO 639-1 code. Another language is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg sr hr bs sl mk",
    "uralic": "fi et hu",
    "baltic": "lt lv",
    "turkic": "tr az kk uz ky tk",
    "semitic": "ar he mt am",
    "indo-aryan": "hi bn ur mr gu pa ne si",
}
FEATURES = 4096
RUNS = (1, 2, 3, 4)
#: Labelled texts per language that the machines are trained on, about.
PER_LANGUAGE = 600


def family(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def _features(data: np.ndarray, length: int) -> np.ndarray:
    """The feature of each run of ``length`` bytes; it is filed at the run's first byte."""
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    key = np.full(max(0, len(data) - length + 1), length, np.uint64)
    for i in range(length):
        key = key * np.uint64(0x9E3779B97F4A7C15) + LETTER[data[i:i + len(key)]]
    return (mixed(key) >> np.uint64(52)).astype(np.int64)


def _sums(column: pa.Array, tables: np.ndarray) -> np.ndarray:
    """For every text the mean of ``tables[feature]`` over all its runs; 0 if it has none."""
    data, at = utf8(column)
    total, runs = np.zeros((len(at) - 1, tables.shape[1])), np.zeros(len(at) - 1)
    for length in RUNS:
        features = _features(data, length)
        ends = np.maximum(at[1:] - length + 1, at[:-1])
        for k in range(tables.shape[1]):
            sums = np.concatenate([[0], np.cumsum(tables[features, k], dtype=np.float64)])
            total[:, k] += sums[np.minimum(ends, len(features))] - sums[np.minimum(at[:-1], len(features))]
        runs += ends - at[:-1]
    return total / np.maximum(runs, 1)[:, None]


def shares(text: bytes) -> np.ndarray:
    """Square roots of the features' shares: a vector of length one."""
    data = np.frombuffer(text, np.uint8)
    counts = sum(np.bincount(_features(data, n), minlength=FEATURES) for n in RUNS)
    return (counts / max(1, counts.sum())).astype(np.float32)


def train_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and offset that minimise the squared hinge loss for labels -1 and 1, both classes weighing the same."""
    x = np.hstack([x, np.full((len(x), 1), 0.05, np.float32)])
    weight = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(30):  # the largest eigenvalue bounds the step
        v = x.T @ (weight * (x @ v))
        top = float(np.linalg.norm(v))
        v /= top
    rate, momentum = 1 / (2 * top + penalty), 1.0
    for _ in range(steps):
        gap = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead + rate * (2 * x.T @ (weight * y * gap) - penalty * ahead)
        faster = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        ahead, w, momentum = new + (momentum - 1) / faster * (new - w), new, faster
    return w[:-1], float(w[-1] * 0.05)


@dataclass
class LanguageModel:
    """``duels[i]``: the two groups that column i of ``weights`` tells apart, the first for positive values."""

    groups: dict[str, list[str]]
    duels: list[tuple[str, str]]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of every text; without a known language ``und`` and 0."""
        if not self.groups:
            return np.full(len(column), "und", object), np.zeros(len(column))
        chance = 1 / (1 + np.exp(-3 * (_sums(column, self.weights) + self.offsets))) if self.duels else None

        def best(members: list[str]) -> tuple[np.ndarray, np.ndarray]:
            votes = np.zeros((len(column), len(members)))
            for i, a in enumerate(members):
                for j, b in enumerate(members[i + 1:], i + 1):
                    p = chance[:, self.duels.index((a, b))]
                    votes[:, i] += p
                    votes[:, j] += 1 - p
            return votes.argmax(axis=1), votes.max(axis=1) / max(1, len(members) - 1) if len(members) > 1 else np.ones(len(column))

        families = list(self.groups)
        chosen, score = best(families)
        language = np.full(len(column), "", object)
        for i, name in enumerate(families):
            inner, inner_score = best(self.groups[name])
            at = chosen == i
            language[at] = np.array(self.groups[name], object)[inner[at]]
            score = np.where(at, score * inner_score, score)
        return language, score


def train_languages(df: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Train on about ``per_language`` texts of each language, drawn by a hash of text and row, so that copies count like other rows.

    Rows with a null are left out. The rows drawn are bounded, so the machines
    are trained where this is called. Without any, the model knows no language.
    """
    df = df.where(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = {r["lang"]: r["count"] for r in df.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel({}, [], np.zeros((FEATURES, 0)), np.zeros(0))
    draw = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1 << 30)) / (1 << 30)
    picked = F.lit(False)
    for lang, n in counts.items():
        picked = picked | ((F.col("lang") == lang) & (draw < per_language / n))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shares(t.encode()).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("lang"), pa.array(found, pa.binary())], ["lang", "x"])

    rows = df.where(picked).mapInArrow(vectors, "lang string, x binary").collect()
    x, lang = np.stack([np.frombuffer(r["x"], np.float32) for r in rows]), np.array([r["lang"] for r in rows])
    x = x * FEATURES ** 0.5
    groups: dict[str, list[str]] = {}
    for name in sorted(set(lang.tolist())):
        groups.setdefault(family(name), []).append(name)
    kin = np.array([family(name) for name in lang])
    duels, found = [], []
    for label, members in [(kin, list(groups)), *((lang, m) for m in groups.values())]:
        for a, b in combinations(members, 2):
            at = (label == a) | (label == b)
            duels.append((a, b))
            found.append(train_svm(x[at], np.where(label[at] == a, 1, -1).astype(np.float32)))
    weights = np.stack([w for w, _ in found], axis=1) * FEATURES ** 0.5 if found else np.zeros((FEATURES, 0))
    return LanguageModel(groups, duels, weights, np.array([b for _, b in found]))


def identify_language(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row; only the text is looked at.

    A null text and one without a letter get ``und`` and 0. Columns with the
    names of the new ones are replaced; repeated rows stay.
    """
    df = df.drop("lang_pred", "score")
    shared = df.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, 1 << 20):
                lang, score = shared.value.predict(part.column(text_col))
                yield pa.record_batch([*part.columns, pa.array(lang, pa.string()), pa.array(score)], [*part.schema.names, "lang_pred", "score"])

    found = df.mapInArrow(add, T.StructType([*df.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    known = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({"lang_pred": F.when(known, F.col("lang_pred")).otherwise("und"),
                              "score": F.when(known, F.col("score")).otherwise(0.0)})
