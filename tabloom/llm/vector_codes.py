"""Short codes for vectors: every part of a vector is replaced by the nearest entry of that part's codebook.

The nearest entry is found by equal-average search. Entries are in order of the
sum of their components; the search starts at the sum of the part and goes
outwards, and a side ends where the squared gap between the sums, divided by
the number of components, exceeds the best distance: no entry beyond can be
nearer. All arithmetic is in whole numbers, so codes don't depend on how the
table is split into tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.llm.tables import broadcast_if_small, stored

#: Components beyond this whole number take it, so that no sum of squares overflows.
LARGEST = 1 << 26
#: Vectors that are searched for together.
BATCH_ROWS = 16_384


@dataclass(frozen=True)
class Codebooks:
    """Whole-number entries by part, entry and component, and what a vector's components are multiplied by."""

    entries: np.ndarray
    scale: int
    length: int

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first one of equals, and its squared distance."""
    n, width = parts.shape
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums, own = entries.sum(axis=1)[order], parts.sum(axis=1)
    best, found = np.full(n, np.iinfo(np.int64).max), np.full(n, len(entries))
    start = np.searchsorted(sums, own)
    sides = [(start, 1, np.arange(n)), (start - 1, -1, np.arange(n))]  # next place in the order, direction, parts still searching
    while sides:
        going = []
        for place, step, rows in sides:
            inside = (place >= 0) & (place < len(sums))
            place, rows = place[inside], rows[inside]
            near = (sums[place] - own[rows]) ** 2 / width <= best[rows]
            place, rows = place[near], rows[near]
            if len(rows):
                entry = order[place]
                distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
                better = (distance < best[rows]) | (distance == best[rows]) & (entry < found[rows])
                best[rows[better]], found[rows[better]] = distance[better], entry[better]
                going.append((place + step, step, rows))
        sides = going
    return found, best


def _whole_vectors(df: DataFrame, vector: str, scale: int) -> DataFrame:
    """Only rows with a usable vector, its components as whole numbers."""
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return df.where(F.col(vector).isNotNull() & usable).withColumn(vector, whole)


def _parts(column: pa.Array, books: Codebooks) -> Iterator[np.ndarray]:
    """The vectors of a column, cut into parts; zeros fill up the last part."""
    rows = column.flatten().to_numpy().astype(np.int64).reshape(len(column), books.length)
    n, _, width = books.entries.shape
    rows = np.pad(rows, ((0, 0), (0, n * width - books.length)))
    return (rows[:, p * width:(p + 1) * width] for p in range(n))


def _refined(vectors: DataFrame, vector: str, books: Codebooks) -> Codebooks:
    """Every entry moved to the mean, rounded down, of the parts that it is nearest to; one without parts stays."""
    n, k, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((n * k, width), np.int64), np.zeros(n * k, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                for p, parts in enumerate(_parts(batch.column(0).slice(start, BATCH_ROWS), books)):
                    entry = p * k + nearest_entries(parts, books.entries[p])[0]
                    np.add.at(total, entry, parts)
                    count += np.bincount(entry, minlength=n * k)
        used = np.flatnonzero(count)
        yield pa.record_batch([pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                              ["entry", "n", "total"])

    sums = vectors.select(vector).mapInArrow(add_up, "entry long, n long, total array<long>")
    entries = books.entries.reshape(n * k, width).copy()
    for row in sums.groupBy("entry").agg(F.sum("n"), *(F.sum(F.col("total")[i]) for i in range(width))).collect():
        entries[row[0]] = [x // row[1] for x in row[2:]]
    return Codebooks(entries.reshape(n, k, width), books.scale, books.length)


def compress_vectors(df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 8,
                     entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """Add ``code`` (a byte for each part), ``error`` and ``label_error`` to every vector, and return the codebooks too.

    Components are multiplied by ``scale`` and rounded down. Codebooks start
    from the vectors of smallest id (equal ids: the smaller vector) and are
    refined ``rounds`` times over all vectors; at most 256 entries. ``error`` is
    the squared distance between a vector and what its code stands for,
    ``label_error`` its sum over rows of the same label, nulls being one label.

    Vectors that are null or hold a null, NaN or infinity are left out, and so
    are those of another length than the first one. No usable vectors give no
    rows and empty codebooks. Other columns stay, but those named like new ones.
    """
    df = df.drop("code", "error", "label_error")
    vectors = stored(_whole_vectors(df, vector, scale))
    first = [r[0] for r in vectors.orderBy(id_col, vector).select(vector).limit(1).collect()]
    length = len(first[0]) if first else 0
    vectors = vectors.where(F.size(vector) == length)
    start = [r[0] for r in vectors.orderBy(id_col, vector).select(vector).limit(entries).collect()]
    width = -(-length // parts)
    start = np.pad(np.array(start, np.int64).reshape(len(start), length), ((0, 0), (0, parts * width - length)))
    books = Codebooks(np.ascontiguousarray(start.reshape(len(start), parts, width).swapaxes(0, 1)), scale, length)
    if len(start):
        for _ in range(rounds):
            books = _refined(vectors, vector, books)
    coded = stored(_encode(vectors, vector, books))
    by_label = stored(coded.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error")))
    coded = coded.join(broadcast_if_small(by_label), F.col(label).eqNullSafe(F.col("_label"))).drop("_label")
    return coded, books


def _encode(vectors: DataFrame, vector: str, books: Codebooks) -> DataFrame:
    others = [c for c in vectors.columns if c != vector]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(start, BATCH_ROWS)
                found = [nearest_entries(p, books.entries[i]) for i, p in enumerate(_parts(some.column(vector), books))]
                codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
                yield pa.record_batch([*(some.column(c) for c in others), pa.array(list(map(bytes, codes)), pa.binary()),
                                       pa.array(sum(f[1] for f in found))], [*others, "code", "error"])

    new = [T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]
    return vectors.mapInArrow(add, T.StructType([*vectors.select(*others).schema, *new]))


def restore_vectors(df: DataFrame, books: Codebooks, name: str = "embedding") -> DataFrame:
    """Add the vector that each ``code`` stands for; the codebooks are small and travel with the job."""
    n, k, width = books.entries.shape
    whole = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(n)), lambda p: F.element_at(
        F.lit((books.entries / books.scale).reshape(n * k, width).tolist()),
        ((p - 1) * k + F.conv(F.hex(F.substring("code", p, F.lit(1))), 16, 10).cast("int") + 1).cast("int"))))
    return df.withColumn(name, F.slice(whole, 1, books.length))
