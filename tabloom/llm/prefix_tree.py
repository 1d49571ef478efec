"""Turns that conversations begin with in common, as a tree with a node for every distinct beginning.

Every conversation becomes a path: one digest a turn, joined in order. Equal
paths are counted first, then all distinct paths are put in order and cut into
shards. A shard packs its part of the tree into a double array and walks its
paths through it. Only nodes on the edge of a shard can go on in the next one;
their counts are merged over all shards. One beginning that a third of all
conversations share is therefore spread over shards like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.tables import broadcast_if_small, stored

#: Characters of a turn in a path: the MD5 of role and text, then the bytes of the text as a hexadecimal number.
DIGEST, SIZE = 32, 8
ENTRY = DIGEST + SIZE
#: Characters of paths in one shard.
SHARD_BYTES = 32 << 20
#: Conversation ids that are joined to one text before it is shuffled: those that agree but for so many last bits.
ID_BITS = 16
NOTHING = hashlib.sha256(b"").hexdigest()

_FREE = -1
_WINDOW = 4096


class DoubleArray:
    """A trie over dense ids in two arrays: state ``s`` has a child by id ``c`` at ``base[s] + c`` if ``check`` there is ``s``."""

    def __init__(self):
        self.base, self.check = np.zeros(_WINDOW, np.int64), np.full(_WINDOW, _FREE, np.int64)
        self.check[0] = 0  # the root
        self.low, self.end = 1, 1  # no slot before low is free, all from end on are

    def _room(self, end: int) -> None:
        if end > len(self.check):
            more = max(end, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, _FREE))

    def _free(self, most: int) -> np.ndarray:
        """The first free slots; fewer than asked for if the next ones lie at the end."""
        found, n, start = [], 0, self.low
        while n < most and start < self.end:
            stop = min(start + max(_WINDOW, most), self.end)
            found.append(start + np.flatnonzero(self.check[start:stop] == _FREE)[:most - n])
            n, start = n + len(found[-1]), stop
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def _take(self, parents: np.ndarray, slots: np.ndarray) -> None:
        self.check[slots] = parents
        self.end = max(self.end, int(slots.max()) + 1)
        while self.low < self.end:
            free = np.flatnonzero(self.check[self.low:min(self.low + _WINDOW, self.end)] == _FREE)
            self.low += int(free[0]) if len(free) else min(_WINDOW, self.end - self.low)
            if len(free):
                break

    def add(self, parents: np.ndarray, ids: np.ndarray) -> None:
        """Give states without children so far their children; pairs come in order and once each."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(first, append=len(parents))
        for a, n in zip(first[counts > 1].tolist(), counts[counts > 1].tolist()):
            apart = ids[a:a + n] - ids[a]
            self._room(self.end + int(apart[-1]) + 1)
            starts = self._free(min(64, 1 + (1 << 20) // n))
            starts = starts[starts + apart[-1] < len(self.check)]
            fits = np.flatnonzero((self.check[starts[:, None] + apart] == _FREE).all(axis=1))
            start = int(starts[fits[0]]) if len(fits) else self.end
            self.base[parents[a]] = start - ids[a]
            self._take(parents[a], start + apart)
        only = first[counts == 1]
        if len(only):
            slots = self._free(len(only))
            slots = np.append(slots, self.end + np.arange(len(only) - len(slots)))
            self._room(int(slots[-1]) + 1)
            self.base[parents[only]] = slots - ids[only]
            self._take(parents[only], slots)

    def child(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The child of each state by an id, or -1."""
        slots = self.base[states] + ids
        known = (slots > 0) & (slots < self.end)
        return np.where(known & (self.check[np.where(known, slots, 0)] == states), slots, -1)


def pack(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[DoubleArray, np.ndarray]:
    """The trie of all rows ``ids[start:start + length]``, and the state that each id leads to."""
    trie, reached = DoubleArray(), np.zeros(len(ids), np.int64)
    rows, state, depth = np.flatnonzero(lengths > 0), np.zeros(len(lengths), np.int64), 0
    while len(rows):
        at = starts[rows] + depth
        edges = np.unique(state[rows] << 32 | ids[at])
        trie.add(edges >> 32, edges & 0xFFFFFFFF)
        state[rows] = reached[at] = trie.child(state[rows], ids[at])
        depth += 1
        rows = rows[lengths[rows] > depth]
    return trie, reached


def _prefix_keys(path: str) -> list[bytes]:
    """A key for each beginning of a path, the empty one included; shards recognise a node by it."""
    digest, keys = hashlib.blake2b(digest_size=16), [b""]
    for at in range(0, len(path), ENTRY):
        digest.update(path[at:at + ENTRY].encode())
        keys.append(digest.digest())
    return keys


PARTS = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")


def count_shard(table: pa.Table, before: str | None) -> pa.Table:
    """What a shard's paths add to each node. ``before`` is the last path of the shards before it.

    That path is walked too: nodes on it were counted as children, leaves and
    texts there, so that each of these counts once over all shards.
    """
    table = table.sort_by("path")
    paths = [*([] if before is None else [before]), *table.column("path").to_pylist()]
    own = len(paths) - table.num_rows
    lengths = np.fromiter(map(len, paths), np.int64, len(paths)) // ENTRY
    starts = np.cumsum(lengths) - lengths
    turns = pa.FixedSizeBinaryArray.from_buffers(pa.binary(ENTRY), int(lengths.sum()), [None, pa.py_buffer("".join(paths).encode())])
    turns = turns.dictionary_encode()
    ids = turns.indices.to_numpy().astype(np.int64)
    sizes = np.array([int(t[DIGEST:], 16) for t in turns.dictionary.to_pylist()], np.int64)[ids]
    trie, node = pack(ids, starts, lengths)

    # all arrays below have a value for every turn of every path; the node above a path's first turn is the root
    row = np.repeat(np.arange(len(paths)), lengths)
    depth = np.arange(len(ids)) - starts[row] + 1
    above = np.where(depth == 1, 0, np.append(0, node[:-1])[:len(node)])
    new = np.zeros(len(ids), bool)
    new[np.unique(node, return_index=True)[1]] = True
    new &= row >= own

    def to_end(values: np.ndarray) -> np.ndarray:
        """Sum of the values from each turn to the end of its path."""
        total = np.append(0, np.cumsum(values))
        return total[(starts + lengths)[row]] - total[:-1]

    weight = np.concatenate([np.zeros(own, np.int64), table.column("n_convs").to_numpy()])
    least = np.concatenate([np.full(own, np.iinfo(np.int64).max), table.column("conv_id").to_numpy()])
    last = np.where(lengths > 0, np.append(node, 0)[np.maximum(starts + lengths - 1, 0)], 0)
    has_child = np.zeros(trie.end, bool)
    has_child[above] = True
    leaf = np.where(np.arange(len(paths)) >= own, ~has_child[last], -has_child[last].astype(np.int64)).astype(np.int64)

    def per_node(per_turn: np.ndarray, for_root: int) -> np.ndarray:
        total = np.zeros(trie.end, np.int64)
        np.add.at(total, node, per_turn)
        total[0] = for_root
        return total

    n_convs = per_node(weight[row], weight.sum())
    saved = weight[row] * to_end(sizes) - to_end(sizes * new)
    saved = per_node(saved, saved[depth == 1].sum())
    n_leaves = per_node(leaf[row], leaf.sum())
    n_children, conv_id = np.zeros(trie.end, np.int64), np.full(trie.end, np.iinfo(np.int64).max)
    np.add.at(n_children, above, new)
    np.minimum.at(conv_id, node, least[row])
    conv_id[0] = least.min()
    depths, parents = np.zeros(trie.end, np.int64), np.zeros(trie.end, np.int64)
    depths[node], parents[node] = depth, above

    edge = np.full(trie.end, None, object)
    for i in {0, len(paths) - 1}:
        edge[[0, *node[starts[i]:starts[i] + lengths[i]]]] = _prefix_keys(paths[i])
    ends = np.full(trie.end, None, object)
    ends[last[own:]] = table.column("ends_sha256").to_pylist()
    used = np.flatnonzero(n_convs)
    of = parents[used]
    return pa.table({"key": pa.array(edge[used], pa.binary()),
                     "parent_key": pa.array(np.where(used > 0, edge[of], None), pa.binary()),
                     "conv_id": conv_id[used], "depth": depths[used],
                     "parent_conv_id": pa.array(conv_id[of], mask=used == 0), "n_convs": n_convs[used],
                     "n_children": n_children[used], "n_leaves": n_leaves[used], "saved_tokens": saved[used],
                     "ends_sha256": pa.array(ends[used], pa.string())})


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path from sorted pieces of its conversation ids, hashed as they pass by."""
    path, digest, n, least = None, None, 0, 0
    for batch in batches:
        done = []
        for next_path, ids, count, smallest in zip(*(batch.column(c).to_pylist() for c in ("path", "ids", "n_convs", "conv_id"))):
            if next_path != path:
                if path is not None:
                    done.append((path, n, least, digest.hexdigest()))
                path, digest, n, least = next_path, hashlib.sha256(ids.encode()), 0, smallest
            else:
                digest.update(b"," + ids.encode())
            n += count
        yield _path_rows(done)
    if path is not None:
        yield _path_rows([(path, n, least, digest.hexdigest())])


def _path_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [], [])
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["path", "n_convs", "conv_id", "ends_sha256"])


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct sequence of turns with its number of conversations, their smallest id, and a digest of all their ids."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    size = F.octet_length(text)
    entry = F.concat(F.md5(F.concat_ws(":", F.octet_length(role), role, text).cast("binary")), F.lpad(F.hex(size), SIZE, "0"))
    entries = turns.select("conv_id", F.struct("turn", entry.alias("entry")).alias("turn"))
    none = conversations.select("conv_id", F.lit(None).cast(entries.schema["turn"].dataType).alias("turn"))
    paths = (entries.unionAll(none).where("conv_id IS NOT NULL").groupBy("conv_id")
             .agg(F.array_join(F.sort_array(F.collect_list("turn"))["entry"], "").alias("path")))
    pieces = (paths.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
                   F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")))
    return (pieces.repartition("path").sortWithinPartitions("path", "piece")
            .mapInArrow(_digest_ends, "path string, n_convs long, conv_id long, ends_sha256 string"))


def build_prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    Turns are in order of ``turn``, null first, equal ones by a digest of their
    content; a null role or text is an empty one. ``conversations(conv_id)`` adds
    conversations without turns, which belong to the root only. Rows without a
    conversation id are left out; other columns don't matter. No conversations
    give no rows.

    Returns ``conv_id`` (the smallest of a node's conversations), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children at or below it), ``saved_tokens`` (bytes of text at or below it that
    needn't be stored, or computed, again) and ``ends_sha256`` (digest of the
    ids, joined by commas, of conversations that end there).
    """
    spark = turns.sparkSession
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id")
    paths = stored(conversation_paths(turns, ids.distinct()))
    size = paths.agg(F.sum(F.length("path") + 100)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-size // SHARD_BYTES))
    paths = stored(paths.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id()))
    last, before = None, {}  # one path for each shard
    for shard, path in paths.groupBy("shard").agg(F.max("path")).orderBy("shard").collect():
        before[shard], last = last, path

    def count(key: tuple, table: pa.Table) -> pa.Table:
        return count_shard(table, before[key[0].as_py()])

    parts = stored(paths.groupBy("shard").applyInArrow(count, PARTS))
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    edges = stored(parts.where("key IS NOT NULL").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.min("parent_conv_id").alias("parent_conv_id"), *(F.sum(c).alias(c) for c in sums), F.max("ends_sha256").alias("ends_sha256")))
    nodes = parts.where("key IS NULL").unionByName(edges).drop("key")
    parents = broadcast_if_small(edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("of_all")))
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("of_all", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
