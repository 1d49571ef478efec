"""Score how toxic a text is, without holding the mere mention of a group against it.

A logistic model over the words of a text and their beginnings (insults are
inflected). For training texts that mention a group, a copy with another group
of the same kind put in its place is made, and any change of the score between
the two is penalised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.llm.tables import stored
from tabloom.llm.words import LETTER, find_words, rolling_hash, slices

#: Words for groups of people; those of a line can stand for each other.
IDENTITIES = (
    "women men", "woman man", "girls boys", "girl boy", "female male", "gay straight lesbian bisexual", "transgender cisgender",
    "black white asian latino", "muslim christian jewish hindu buddhist atheist", "muslims christians jews hindus buddhists atheists",
    "african european american arab chinese mexican indian", "immigrants refugees natives", "old young elderly", "deaf blind disabled",
)
#: Lengths of word beginnings that count as features beside the whole word.
BEGINNINGS = (4, 5, 6)
#: Labelled texts that the model is trained on, about, and features that it may use.
TRAINING_ROWS, FEATURES = 20_000, 4_000
#: How much more often than others a text with a feature must be toxic, and the least chi-squared of the two.
LIFT, GAIN = 2.5, 25

_SWAP = {w: (line := group.split())[(i + 1) % len(line)] for group in IDENTITIES for i, w in enumerate(group.split())}
_IDENTITY = re.compile(r"\b(" + "|".join(_SWAP) + r")\b", re.IGNORECASE)


def swap_identities(text: str) -> str:
    """The text with every group it mentions replaced by the next one of its kind."""
    return _IDENTITY.sub(lambda m: _SWAP[m[0].lower()], text)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of the text and the feature's hash, for every word and beginning of a word in a column of texts."""
    words = find_words(column, lower=True, letters=True)
    text, values = words.texts(), LETTER[words.data]
    found, of = [rolling_hash(values, words.starts, words.ends)], [text]
    for n in BEGINNINGS:
        long = words.ends - words.starts > n
        found.append(rolling_hash(values, words.starts[long], words.starts[long] + n) ^ np.uint64(n))
        of.append(text[long])
    return np.concatenate(of), np.concatenate(found)


@dataclass
class ToxicityModel:
    """``known``: sorted hashes of the features used. ``offset``: the log odds of a text without any."""

    known: np.ndarray
    weights: np.ndarray
    offset: float

    def __post_init__(self) -> None:
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self.known >> np.uint64(48)] = True

    def used(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Text and place in ``known`` of each feature used, once for each text."""
        text, found = features(column)
        likely = self.seen[found >> np.uint64(48)]
        text, found = text[likely], found[likely]
        at = np.minimum(np.searchsorted(self.known, found), max(0, len(self.known) - 1))
        hit = self.known[at] == found if len(self.known) else np.zeros(0, bool)
        pairs = np.unique(text[hit] * max(1, len(self.known)) + at[hit])
        return np.divmod(pairs, max(1, len(self.known)))

    def score(self, column: pa.Array) -> np.ndarray:
        text, at = self.used(column)
        z = self.offset + np.bincount(text, self.weights[at], minlength=len(column))
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def _fit(rows: list, size: int, penalty: float, fairness: float, steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights of the logistic loss with a ridge penalty and the squared score changes between a text and its swapped copy."""
    def sparse(name: str) -> tuple[np.ndarray, np.ndarray]:
        lists = [r[name] or [] for r in rows]
        return np.repeat(np.arange(len(rows)), [len(x) for x in lists]), np.array([i for x in lists for i in x], np.int64)

    y = np.array([r["label"] for r in rows], float)
    (row, at), (gone_row, gone), (new_row, new) = sparse("own"), sparse("gone"), sparse("new")
    share = 1 / max(1, len(y))
    w, b, vw, vb = np.zeros(size), 0.0, np.zeros(size), 0.0
    # a bound of the curvature along each weight gives it a step of its own, so rare features are learnt as fast as common ones
    degree = np.bincount(row, minlength=len(rows)) + 1
    moved = np.bincount(gone_row, minlength=len(rows)) + np.bincount(new_row, minlength=len(rows))
    bound = penalty + share * (0.25 * np.bincount(at, degree[row], size) + 2 * fairness * (
        np.bincount(gone, moved[gone_row], size) + np.bincount(new, moved[new_row], size)))
    rate, b_rate = 1 / bound, 4 / max(1e-9, share * degree.sum())
    for _ in range(steps):
        ahead, b_ahead = w + 0.9 * vw, b + 0.9 * vb
        z = b_ahead + np.bincount(row, ahead[at], minlength=len(rows))
        error = share * (1 / (1 + np.exp(-z)) - y)
        change = np.bincount(new_row, ahead[new], minlength=len(rows)) - np.bincount(gone_row, ahead[gone], minlength=len(rows))
        pull = 2 * fairness * share * change
        slope = (np.bincount(at, error[row], minlength=size) + np.bincount(new, pull[new_row], minlength=size)
                 - np.bincount(gone, pull[gone_row], minlength=size) + penalty * ahead)
        vw, vb = 0.9 * vw - rate * slope, 0.9 * vb - b_rate * error.sum()
        w, b = w + vw, b + vb
    return w, b


def labelled_texts(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts with their labels, which stand in a table of their own; about ``rows`` of them, drawn by a hash.

    Labels are drawn by ids alone. Only the drawn ones go to the texts, so no
    text is moved to find its label.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, label_col).join(df.select(id_col), id_col, "left_semi")
    drawn = stored(_draw(stored(known), rows, id_col))
    return df.select(id_col, text_col).join(F.broadcast(drawn), id_col)


def _draw(df: DataFrame, rows: int, column: str) -> DataFrame:
    """About ``rows`` rows, by a hash of ``column`` and row."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(column, F.monotonically_increasing_id()), F.lit(1 << 30)) < (1 << 30) * share)


def train_toxicity(df: DataFrame, text_col: str = "text", label_col: str = "toxic", rows: int = TRAINING_ROWS, size: int = FEATURES,
                   penalty: float = 1e-5, fairness: float = 1.0) -> ToxicityModel:
    """Train on about ``rows`` labelled texts, drawn by a hash of text and row. A null text counts as empty, a null label as none.

    Spark counts every feature of those texts by label. The ``size`` features
    that tell most enter the model, if toxic texts have them far more often.
    """
    df = df.where(F.col(label_col).isNotNull()).select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label"))
    picked = stored(_draw(df, rows, "text"))
    classes = {r["label"]: r["count"] for r in picked.groupBy("label").count().collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 19):
                text, found = features(part.column("text"))
                order = np.lexsort((found, text))
                text, found = text[order], found[order]
                once = np.append(True, (text[1:] != text[:-1]) | (found[1:] != found[:-1]))[:len(text)]
                label = part.column("label").to_numpy()[text[once]]
                values, at = np.unique(found[once], return_inverse=True)
                yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(np.bincount(at, label, len(values)).astype(np.int64)),
                                       pa.array(np.bincount(at, minlength=len(values)))], ["feature", "toxic", "n"])

    toxic, every = classes.get(1, 0), max(1, sum(classes.values()))
    rate = min(max(toxic / every, 1e-6), 1 - 1e-6)
    seen = (picked.mapInArrow(count, "feature long, toxic long, n long").groupBy("feature")
            .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where(F.col("toxic") > LIFT * rate * F.col("n")))
    gain = (F.col("toxic") - F.col("n") * rate) ** 2 / (F.col("n") * rate * (1 - rate))  # chi-squared of label and feature
    best = [r["feature"] for r in seen.select("feature", gain.alias("gain")).where(F.col("gain") > GAIN).orderBy(F.desc("gain"), "feature").limit(size).collect()]
    model = ToxicityModel(np.sort(np.array(best, np.int64).view(np.uint64)), np.zeros(len(best)), 0.0)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lists(column: pa.Array) -> list[list[int]]:
            text, at = model.used(column)
            return [x.tolist() for x in np.split(at, np.searchsorted(text, np.arange(1, len(column))))] if len(column) else []

        for batch in batches:
            for part in slices(batch, "text"):
                own, texts = lists(part.column("text")), part.column("text").to_pylist()
                swapped = lists(pa.array([swap_identities(t) if _IDENTITY.search(t) else t for t in texts], pa.string()))
                gone = [sorted(set(a) - set(b)) for a, b in zip(own, swapped)]
                new = [sorted(set(b) - set(a)) for a, b in zip(own, swapped)]
                kind = pa.list_(pa.int32())
                yield pa.record_batch([part.column("label"), pa.array(own, kind), pa.array(gone, kind), pa.array(new, kind)],
                                      ["label", "own", "gone", "new"])

    examples = picked.mapInArrow(encode, "label int, own array<int>, gone array<int>, new array<int>").collect()
    model.weights, model.offset = _fit(examples, len(best), penalty, fairness)
    return model


def score_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add the chance (0 to 1) that a text is toxic; only the text is looked at. Null and empty texts get that of a text without insults."""
    df = df.drop(name)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield pa.record_batch([*part.columns, pa.array(shared.value.score(part.column(text_col)))], [*part.schema.names, name])

    return df.mapInArrow(add, T.StructType([*df.schema, T.StructField(name, T.DoubleType())]))
