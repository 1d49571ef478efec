"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree in whole blocks of bits, so only
those that share two of four blocks are compared. They are compared bit-sliced:
bit plane k holds bit k of many fingerprints side by side, one word operation
works on 64 pairs, carry-save counters add up the differing bits, and a run of
pairs is given up once all of them differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.llm.components import connected_components
from tabloom.llm.tables import stored
from tabloom.llm.words import slices, utf8

BITS = 64
#: Fingerprints that may share two blocks before the other half of their bits is split into blocks as well.
GROUP = 4096
#: Fingerprints whose bit planes are held at a time, at least; a group is never cut.
LANES = 1 << 15


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash over runs of ``shingle`` words (XXH64, seed 42); A-Z count as a-z; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    text, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    n = max(1, len(words) - shingle + 1)
    bounds = zip((ends - lengths)[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(text[a:b], 42) for a, b in bounds), np.dtype("<u8"), n)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, n, 1 << 16):  # bits are counted on runs that stay small in memory
        ones += np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view("<u8")[0])


def add_fingerprints(df: DataFrame, text_col: str = "text", shingle: int = 3, name: str = "fingerprint") -> DataFrame:
    """Add the SimHash of every text as a signed 64-bit number; a null or empty text has 0."""
    df = df.drop(name)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                data, at = utf8(part.column(text_col))
                found = [fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(at[:-1], at[1:])]
                yield pa.record_batch([*part.columns, pa.array(np.array(found, np.uint64).view(np.int64))], [*part.schema.names, name])

    return df.mapInArrow(add, T.StructType([*df.schema, T.StructField(name, T.LongType())]))


def _agreeing_blocks(value: Column, bits: int, radius: int) -> Column:
    """Keys of which any two ``bits``-bit values within ``radius`` bits share one: two blocks of bits, or one if need be."""
    blocks = radius + 2
    width = bits // blocks
    edges = [width * i for i in range(blocks)] + [bits]
    block = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(*[F.struct(F.lit(i).cast("int").alias("pair"), (F.shiftleft(block[a], 32) + block[b]).alias("value"))
                     for i, (a, b) in enumerate(combinations(range(blocks), 2))])


def close_lanes(values: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places, in the same group, whose values differ in at most ``radius`` bits. Groups lie together."""
    n = len(values)
    size = (n + 63) // 64 * 64

    def packed(bits: np.ndarray) -> np.ndarray:
        out = np.zeros((*bits.shape[:-1], size + 64), np.uint8)
        out[..., :bits.shape[-1]] = bits
        return np.packbits(out, axis=-1, bitorder="little").view("<u8")

    planes = packed(np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T)
    counters = int(radius + 1).bit_length()
    for shift in range(1, n):
        same = group[shift:] == group[:-shift]
        if not same.any():
            return
        word, bit = divmod(shift, 64)
        open_ = packed(same)[:size // 64 - word]
        lanes = len(open_)
        count = [np.zeros(lanes, np.uint64) for _ in range(counters)]
        for k, plane in enumerate(planes):
            other = plane[word:word + lanes] >> np.uint64(bit)
            if bit:
                other = other | plane[word + 1:word + 1 + lanes] << np.uint64(64 - bit)
            carry = plane[:lanes] ^ other
            for j in range(counters):
                count[j], carry = count[j] ^ carry, count[j] & carry
            over = np.full(lanes, ~np.uint64(0))
            for j in range(counters):
                over &= count[j] if radius + 1 >> j & 1 else ~count[j]
            open_ = open_ & ~over
            if k % 4 == 3 and not open_.any():
                break
        else:
            left = np.flatnonzero(np.unpackbits(open_.view(np.uint8), bitorder="little"))
            yield left, left + shift


def _links_of_groups(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within the groups of rows ``(group, value)`` that come sorted by group."""
    held: list[pa.RecordBatch] = []

    def link(rows: pa.Table) -> pa.RecordBatch:
        values = rows.column("value").to_numpy().view(np.uint64)
        group = rows.column("group").to_numpy()
        new = np.concatenate([[True], group[1:] != group[:-1]])
        alone = new & np.concatenate([new[1:], [True]])
        values, group = values[~alone], group[~alone]
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        root = np.arange(len(values))
        for x, y in close_lanes(values, group, radius):
            fresh = root[x] != root[y]  # a link inside a star of this group adds nothing
            x, y = x[fresh], y[fresh]
            a.append(x), b.append(y)
            np.minimum.at(root, y, root[x])
        x, y = np.concatenate(a), np.concatenate(b)
        return pa.record_batch([pa.array(values[x].view(np.int64)), pa.array(values[y].view(np.int64))], ["a", "b"])

    for batch in batches:
        held.append(batch)
        rows = pa.Table.from_batches(held)
        if rows.num_rows < LANES:
            continue
        group = rows.column("group").to_numpy()
        whole = int(np.searchsorted(group, group[-1]))  # the last group may go on
        if whole:
            yield link(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
    if held and sum(x.num_rows for x in held):
        yield link(pa.Table.from_batches(held))


def link_fingerprints(values: DataFrame, radius: int = 2, group: int = GROUP) -> DataFrame:
    """Links ``(a, b)`` between distinct 64-bit ``value`` rows that differ in at most ``radius`` bits.

    They join all that are within the radius of each other, directly or through
    others; a link between two values that share others may be left out. In a
    group of more than ``group`` values that share two blocks of bits, the
    remaining bits are split into blocks too. Values are distinct and share
    three quarters of their bits then, so no group is larger than the remaining
    bits allow (65,536 for a radius of 2).
    """
    keyed = values.select("value", F.inline(_agreeing_blocks(F.col("value"), BITS, radius)).alias("pair", "key"))
    full = keyed.groupBy("pair", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keyed.join(full, ["pair", "key"]))
    blocks = list(combinations(range(radius + 2), 2))
    width = BITS // (radius + 2)
    rest = F.lit(None).cast("long")
    for i, pair in enumerate(blocks):
        packed = F.lit(0).cast("long")
        for k in (k for k in range(radius + 2) if k not in pair):
            top = BITS - width * k if k == radius + 1 else width
            packed = F.shiftleft(packed, width) + F.shiftrightunsigned("value", width * k).bitwiseAND(F.lit((1 << top) - 1))
        rest = F.when(F.col("pair") == i, packed).otherwise(rest)
    small = shared.where(F.col("n") <= group).select(F.xxhash64("pair", "key").alias("group"), "value")
    large = (shared.where(F.col("n") > group).withColumn("rest", rest)
             .select("pair", "key", "value", F.inline(_agreeing_blocks(F.col("rest"), BITS - 2 * width, radius)).alias("pair2", "key2"))
             .select(F.xxhash64("pair", "key", "pair2", "key2").alias("group"), "value"))
    return (small.unionAll(large).repartition("group").sortWithinPartitions("group")
            .mapInArrow(lambda batches: _links_of_groups(batches, radius), "a long, b long"))


def near_duplicates(df: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle: int = 3, radius: int = 2) -> DataFrame:
    """``id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``df``.

    Texts whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that can be reached over links, the
    row's own included. Texts without words (null, empty) have fingerprint 0
    and are linked like any other. Rows without an id get the component of
    their text, which is null if no row of it has an id. Repeated rows stay.
    """
    docs = stored(add_fingerprints(df.select(id_col, text_col), text_col, shingle, "_value").select(id_col, "_value"))
    values = stored(docs.groupBy(F.col("_value").alias("value")).agg(F.min(id_col).alias("first")))
    roots = connected_components(link_fingerprints(values.select("value"), radius))
    rooted = stored(values.join(roots.withColumnRenamed("node", "value"), "value", "left").withColumn("root", F.coalesce("root", "value")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select(F.col("value").alias("_value"), "component_id")
    return docs.join(named, "_value").select(id_col, F.lower(F.lpad(F.hex("_value"), 16, "0")).alias("fingerprint"), "component_id")
