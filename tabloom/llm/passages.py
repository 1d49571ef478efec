"""Remove passages that repeat anywhere in a corpus.

Every window of ``window`` consecutive words of one document is hashed. The
rows are dealt into blocks of a few MB of text; a block sends each of its
window hashes once (twice if the block itself repeats it) to the bucket of
that hash. A bucket counts them and tells every block which of its windows
occur again, and the block cuts the words under those windows. A passage that
stands in a third of all documents thus reaches a bucket once per block, not
once per document, and neither blocks nor buckets grow with the corpus: their
number does.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.llm.words import find_words, rolling_hash, slices

#: Bytes of text in a block, and of text whose window hashes meet in a bucket.
BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20

BLOCK, BUCKET, HASHES = "_block", "_bucket", "_hashes"


def _window_hashes(words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of every window that lies inside one text."""
    starts = np.arange(max(0, len(words.starts) - window + 1))
    last = words.first[1:][words.texts()[starts]] if len(starts) else starts
    starts = starts[starts + window <= last]
    return starts, rolling_hash(words.hashes(), starts, starts + window)


def _at_most_twice(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    keep = np.ones(len(hashes), bool)
    keep[2:] = hashes[2:] != hashes[:-2]
    return hashes[keep]


def _known(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Those of ``hashes`` that the sorted array ``known`` holds."""
    return hashes[np.searchsorted(known, hashes, side="right") > np.searchsorted(known, hashes)]


def remove_repeated_passages(df: DataFrame, text_col: str = "text", id_col: str = "doc_id", window: int = 35,
                             block_bytes: int = BLOCK_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed`` and ``kept_text`` to every row of ``df``.

    A word goes if any window over it starts somewhere else as well, in the
    same text or another; the first copy goes too. Windows are judged on the
    given texts, not on what is left of them. ``removed`` lists the maximal
    intervals as (first word, number of words); ``kept_text`` joins the
    remaining words by one space.

    A null or empty text has no words and an empty ``kept_text``. Repeated
    rows count as further occurrences. Ids may be null or repeat. Columns of
    ``df`` with the names of the new ones are replaced; all others stay.
    """
    new = ("n_words", "n_removed", "removed", "kept_text")
    df = df.drop(*new)
    size = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks, buckets = math.ceil(size / block_bytes) or 1, math.ceil(size / bucket_bytes) or 1
    dealt = df.withColumn(BLOCK, F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).cast("int"))

    def count_in_block(table: pa.Table) -> pa.Table:
        block = table.column(BLOCK)[0].as_py()
        hashes = _at_most_twice(np.concatenate(
            [_window_hashes(find_words(part.column(text_col)), window)[1] for part in slices(table, text_col)]))
        bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)  # rises with the hash
        edges = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        full = np.flatnonzero(np.diff(edges))
        return pa.table({BUCKET: pa.array(full, pa.int32()), BLOCK: pa.array(np.full(len(full), block), pa.int32()),
                         HASHES: pa.array([hashes[edges[b]:edges[b + 1]].tobytes() for b in full], pa.binary())})

    def find_repeated(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column(HASHES)]
        every = np.sort(np.concatenate(sent))
        repeated = np.unique(every[1:][every[1:] == every[:-1]])
        back = [_known(np.unique(x), repeated).tobytes() for x in sent]
        keep = [i for i, x in enumerate(back) if x]
        return pa.table({BLOCK: table.column(BLOCK).take(keep).cast(pa.int32()),
                         HASHES: pa.array([back[i] for i in keep], pa.binary())})

    kept_columns = [f.name for f in df.schema]
    schema = T.StructType([*df.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                                                              T.StructField("length", T.IntegerType())]))),
                           T.StructField("kept_text", T.StringType())])
    interval = pa.struct([("start", pa.int32()), ("length", pa.int32())])

    def cut(rows: pa.Table, found: pa.Table) -> pa.Table:
        repeated = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in found.column(HASHES)]
                                          or [np.zeros(0, np.uint64)]))
        out = []
        for part in slices(rows, text_col):
            words = find_words(part.column(text_col))
            starts, hashes = _window_hashes(words, window)
            at = np.searchsorted(repeated, hashes)
            hit = starts[(at < len(repeated)) & (repeated[np.minimum(at, len(repeated) - 1)] == hashes)] if len(repeated) else starts[:0]
            edge = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(edge, hit, 1)
            np.add.at(edge, hit + window, -1)
            gone = np.cumsum(edge[:-1]) > 0
            texts, removed = [], []
            for i in range(part.num_rows):
                a, b = int(words.first[i]), int(words.first[i + 1])
                own = gone[a:b]
                turns = np.flatnonzero(np.diff(own, prepend=False, append=False))
                removed.append([{"start": int(s), "length": int(e - s)} for s, e in zip(turns[::2], turns[1::2])])
                data = words.data[words.starts[a]:words.ends[b - 1]].tobytes().split() if a < b else []
                left = [w for w, g in zip(data, own.tolist()) if not g] if len(turns) else data
                texts.append(b" ".join(left).decode())
            total = np.concatenate([[0], np.cumsum(gone)])
            part = part.select(kept_columns)
            columns = [*part.columns, pa.array(words.counts, pa.int64()),
                       pa.array(total[words.first[1:]] - total[words.first[:-1]], pa.int64()),
                       pa.array(removed, pa.list_(interval)), pa.array(texts, pa.string())]
            out.append(pa.table(columns, names=[*kept_columns, *new]))
        return pa.concat_tables(out) if out else None

    counted = dealt.groupBy(BLOCK).applyInArrow(count_in_block, f"{BUCKET} int, {BLOCK} int, {HASHES} binary")
    repeated = counted.groupBy(BUCKET).applyInArrow(find_repeated, f"{BLOCK} int, {HASHES} binary")
    return dealt.groupBy(BLOCK).cogroup(repeated.groupBy(BLOCK)).applyInArrow(cut, schema)
