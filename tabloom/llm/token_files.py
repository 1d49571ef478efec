"""Token ids of a corpus in compressed files, readable from any document on.

Documents are written in order of their ids, in blocks. Each block is shortened
by a grammar (Re-Pair): pairs of ids that stand together often are replaced by
a new symbol, round after round, and a new symbol may be part of later pairs. A
block keeps the rules and how many ids each symbol stands for, so one
document's symbols are found and expanded without the rest of the block.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.bpe import byte_letters
from tabloom.llm.words import runs, slices

#: Ids in a block; a longer document has a block of its own.
BLOCK_IDS = 1 << 20
#: Times that a pair has to be replaced in a block to be worth a rule.
LEAST = 8
#: A round that shortens a block by less than one symbol in so many is the last one.
GAIN = 32
#: Bits of the table in which pairs are counted.
TABLE_BITS = 16
#: Words whose ids a worker remembers, and bytes of text that are encoded together.
REMEMBERED = 1_000_000
BATCH_BYTES = 4 << 20
#: Words of small Latin letters only.
PLAIN = re.compile("[a-zß-öø-ÿ]+").fullmatch
#: The id after each document.
END = 1

_ODD = 0x9E3779B97F4A7C15


@dataclass
class Grammar:
    """Symbols that stand for a row of ids. Those from ``first`` on stand for the pairs of symbols in ``rules``."""

    symbols: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    first: int

    def expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every rule in a row, and where each begins."""
        starts = np.cumsum(self.lengths) - self.lengths
        flat = np.zeros(int(self.lengths.sum()), np.uint32)
        done, size = 0, lambda s: np.where(s < self.first, 1, self.lengths[np.maximum(s - self.first, 0)])
        while done < len(self.rules):
            # rules of later rounds hold symbols of earlier ones: take all up to the first that needs one not yet expanded
            waits = np.flatnonzero(self.rules[done:].max(axis=1) >= self.first + done)
            stop = done + int(waits[0]) if len(waits) else len(self.rules)
            at = starts[done:stop]
            for symbols in self.rules[done:stop].T:
                plain = symbols < self.first
                flat[at[plain]] = symbols[plain]
                made = symbols[~plain] - self.first
                flat[runs(at[~plain], self.lengths[made])] = flat[runs(starts[made], self.lengths[made])]
                at = at + size(symbols)
            done = stop
        return flat, starts

    def ids_between(self, start: int, stop: int) -> np.ndarray:
        """The ids from one place to another; only symbols that reach into it are expanded."""
        sizes = np.append(1, self.lengths)[np.maximum(self.symbols - self.first + 1, 0)]
        ends = np.cumsum(sizes)
        a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        symbols, sizes = self.symbols[a:b], sizes[a:b]
        flat, starts = self.expansions()
        at, out = np.cumsum(sizes) - sizes, np.zeros(int(sizes.sum()), np.uint32)
        plain = symbols < self.first
        out[at[plain]] = symbols[plain]
        out[runs(at[~plain], sizes[~plain])] = flat[runs(starts[symbols[~plain] - self.first], sizes[~plain])]
        skipped = start - int(ends[a - 1] if a else 0)
        return out[skipped:skipped + stop - start]


def compress_ids(ids: np.ndarray, least: int = LEAST) -> Grammar:
    """Replace pairs of neighbours that stand in at least ``least`` places, the more frequent ones first."""
    first = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules, sizes = ids.astype(np.int64), [], np.ones(first, np.int64)
    table, slots, factor = np.zeros(1 << TABLE_BITS, np.int64), np.arange(1 << TABLE_BITS), _ODD
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        slot = ((pairs.view(np.uint64) * np.uint64(factor)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        factor = (factor + 2 * _ODD) % (1 << 64)
        table[slot] = pairs  # one pair of each slot is counted; the next round deals them out anew
        mine = table[slot] == pairs
        counts = np.bincount(slot[mine], minlength=len(table))
        rank = np.where(counts >= least, counts << TABLE_BITS | slots, 0)[slot]
        rank[~mine] = 0
        # of overlapping pairs the more frequent one is replaced, in a run of one pair every other
        chosen = rank > 0
        chosen[1:] &= rank[1:] >= rank[:-1]
        chosen[:-1] &= rank[:-1] >= rank[1:]
        chosen = np.flatnonzero(chosen)
        i = np.arange(len(chosen))
        chosen = chosen[(i - np.maximum.accumulate(np.where(np.diff(chosen, prepend=-2) > 1, i, 0))) % 2 == 0]
        times = np.bincount(slot[chosen], minlength=len(table))
        chosen = chosen[times[slot[chosen]] >= least]
        if not len(chosen):
            break
        used = np.flatnonzero(times >= least)
        number = np.zeros(len(table), np.int64)
        number[used] = len(sizes) + np.arange(len(used))
        rules.append(np.stack([table[used] >> 32, table[used] & 0xFFFFFFFF], axis=1))
        sizes = np.append(sizes, sizes[rules[-1]].sum(axis=1))
        symbols[chosen] = number[slot[chosen]]
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols = symbols[keep]
        if len(chosen) * GAIN < len(symbols):
            break
    return Grammar(symbols, np.concatenate(rules) if rules else np.zeros((0, 2), np.int64), sizes[first:], first)


class WordTokens:
    """Token ids of texts by the tokenizers library; each word is encoded once and remembered.

    That gives the ids of the whole text, as long as the tokenizer lower-cases
    and never joins characters across white space. Texts with special tokens,
    or with accents written as characters of their own, are encoded as they are.
    """

    def __init__(self, told: str):
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_str(told)
        special = [re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()]
        self.whole = "|".join([*special, r"[\x{0300}-\x{036F}]"])
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {"": 0}
        self.ids, self.counts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encode new words and return their numbers."""
        is_plain = np.fromiter(map(bool, map(PLAIN, words)), bool, len(words))
        plain, others = ([words[i] for i in np.flatnonzero(x).tolist()] for x in (is_plain, ~is_plain))
        # plain words need no preparation and go straight to the library's model
        tokenize, letters = self.library.model.tokenize, self.letters
        found = [[t.id for t in tokenize(w if w.isascii() else w.encode().decode("latin-1").translate(letters))] for w in plain]
        rest = self.library.encode(others, is_pretokenized=True, add_special_tokens=False)
        first = len(self.numbers)
        self.numbers.update(zip(plain + others, range(first, first + len(words))))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32), np.array(rest.ids, np.uint32)])
        self.counts = np.concatenate([self.counts, np.fromiter(map(len, found), np.int64, len(plain)),
                                      np.bincount(np.array(rest.word_ids, np.int64), minlength=len(others))])
        return first + np.where(is_plain, np.cumsum(is_plain) - 1, len(plain) + np.cumsum(~is_plain) - 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text followed by the end id, and how many each has with it."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        texts = texts.fill_null("")
        as_is = pc.match_substring_regex(texts, self.whole)
        # a full stop or comma after a letter and at the end of a word is a word of its own
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(
            pc.ascii_lower(pc.if_else(as_is, "", texts)), r"([a-z0-9])([.,])(\s|$)", r"\1 \2\3"))
        last_word = np.cumsum(pc.list_value_length(words).to_numpy())
        words = words.flatten().dictionary_encode()
        known = words.dictionary.to_pylist()
        number = np.fromiter(map(self.numbers.get, known, repeat(-1)), np.int64, len(known))
        new = np.flatnonzero(number < 0)
        if len(new):
            number[new] = self._learn([known[i] for i in new.tolist()])
        number = number[words.indices.to_numpy()]
        starts, per_word = np.cumsum(self.counts) - self.counts, self.counts[number]
        ids = self.ids[runs(starts[number], per_word)]
        ends = np.append(0, np.cumsum(per_word))[last_word]
        counts = np.diff(ends, prepend=0)
        rest = np.flatnonzero(as_is.to_numpy(zero_copy_only=False))
        if len(rest):
            found = [np.array(self.library.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32) for i in rest.tolist()]
            sizes = np.array(list(map(len, found)))
            ids = np.insert(ids, np.repeat(ends[rest], sizes), np.concatenate(found))
            counts[rest] = sizes
        return np.insert(ids, np.cumsum(counts), END), counts + 1


@lru_cache(maxsize=1)
def _tokenizer(told: str) -> WordTokens:
    """This worker's tokenizer; it lives on between tasks, with the words that it remembers."""
    return WordTokens(told)


def _bytes(values: np.ndarray) -> bytes:
    return values.astype("<u4").tobytes()


def _numbers(column: pa.Array, row: int) -> np.ndarray:
    return np.frombuffer(column[row].as_buffer(), "<u4").astype(np.int64)


BLOCKS = ("part int, first_doc long, last_doc long, start long, n_tokens long, docs array<long>, counts array<int>, "
          "first_symbol long, symbols binary, rules binary, rule_lengths binary")


def _block(waiting: list[tuple], part: int, start: int) -> pa.RecordBatch:
    docs = pa.concat_arrays([w[0] for w in waiting]).to_pylist()
    ids, counts = np.concatenate([w[1] for w in waiting]), np.concatenate([w[2] for w in waiting])
    grammar = compress_ids(ids)
    row = {"part": part, "first_doc": docs[0], "last_doc": docs[-1], "start": start, "n_tokens": len(ids), "docs": docs,
           "counts": counts.tolist(), "first_symbol": grammar.first, "symbols": _bytes(grammar.symbols),
           "rules": _bytes(grammar.rules.ravel()), "rule_lengths": _bytes(grammar.lengths)}
    kinds = {"part": pa.int32(), "docs": pa.list_(pa.int64()), "counts": pa.list_(pa.int32())}
    kinds |= {c: pa.binary() for c in ("symbols", "rules", "rule_lengths")}
    return pa.record_batch([pa.array([v], kinds.get(c, pa.int64())) for c, v in row.items()], list(row))


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every text, each followed by the end id, to ``folder`` in ascending order of the documents' ids.

    Null and empty texts have the end id only. Documents without an id come
    first; those of equal id stay apart, in order of their texts. Other columns
    are not written, and an empty table gives files without blocks. The
    tokenizer file is read once, where this is called.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        told = docs.sparkSession.sparkContext.broadcast(f.read())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, start, waiting, size = _tokenizer(told.value), 0, 0, [], 0
        for batch in batches:
            for some in slices(batch, "text", BATCH_BYTES):
                ids, counts = tokens.encode(some.column("text"))
                part = some.column("part")[0].as_py()
                waiting.append((some.column("doc_id"), ids, counts))
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield _block(waiting, part, start)
                    start, waiting, size = start + size, [], 0
        if waiting:
            yield _block(waiting, part, start)

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.withColumn("part", F.spark_partition_id()).mapInArrow(blocks, BLOCKS)
     .write.option("compression", "zstd").parquet(folder))


def read_tokens(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of the documents in ``folder``; the ids as unsigned 32-bit numbers, lowest byte first.

    ``start`` counts the ids of all documents before it. With ``first`` and
    ``last``, only documents with ids from one to the other are read: other
    blocks are skipped, and so are other symbols within a block.
    """
    blocks = spark.read.parquet(folder)
    totals = blocks.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect()  # one number for each written file
    before = dict(zip([t[0] for t in totals], np.cumsum([0, *(t[1] for t in totals)]).tolist()))
    low, high = (-(1 << 63) if first is None else first), ((1 << 63) - 1 if last is None else last)
    if (first, last) != (None, None):
        blocks = blocks.where((F.col("last_doc") >= low) & (F.coalesce("first_doc", F.lit(low)) <= high))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = dict(zip(batch.schema.names, batch.columns))
            for i in range(batch.num_rows):
                docs, counts = column["docs"][i].values, column["counts"][i].values.to_numpy()
                wanted = np.arange(len(docs))
                if (first, last) != (None, None):
                    wanted = np.flatnonzero(pc.fill_null(pc.and_(pc.greater_equal(docs, low), pc.less_equal(docs, high)), False)
                                            .to_numpy(zero_copy_only=False))
                if not len(wanted):
                    continue
                a, b = int(wanted[0]), int(wanted[-1]) + 1
                ends = np.append(0, np.cumsum(counts.astype(np.int64)))[a:b + 1]
                grammar = Grammar(_numbers(column["symbols"], i), _numbers(column["rules"], i).reshape(-1, 2),
                                  _numbers(column["rule_lengths"], i), column["first_symbol"][i].as_py())
                ids = grammar.ids_between(int(ends[0]), int(ends[-1])).astype("<u4")
                offsets = pa.py_buffer((4 * (ends - ends[0])).astype(np.int64))
                ids = pa.Array.from_buffers(pa.large_binary(), b - a, [None, offsets, pa.py_buffer(ids)]).cast(pa.binary())
                start = before[column["part"][i].as_py()] + column["start"][i].as_py()
                yield pa.record_batch([docs.slice(a, b - a), pa.array(start + ends[:-1]), ids], ["doc_id", "start", "ids"])

    return blocks.mapInArrow(documents, "doc_id long, start long, ids binary")


def default_tokenizer() -> str:
    """The lower-casing tokenizer of 49,000 tokens in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
