"""Byte-level BPE: texts to token ids and back, with the files of public tokenizers.

The distinct words of a batch are merged together. An index maps each pair of
neighbouring tokens to all places where it stands; the pair that was learnt
first is merged at all its places at once, and only the pairs beside those
places are filed anew.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabloom.llm.words import runs, slices

#: How a text is cut into words before pairs are merged.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                     r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Bytes of text whose words are merged together, and words that a worker remembers.
BATCH_BYTES = 1 << 20
REMEMBERED = 200_000


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: visible ones for themselves, then those from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens and merges of a tokenizer file in JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            told = json.load(f)
        letter, ids = byte_letters(), told["model"]["vocab"]
        self.added = {x["content"]: x["id"] for x in told["added_tokens"]}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for token, i in ids.items():
            self.tokens[i] = bytes(letter[c] for c in token)
        for token, i in self.added.items():
            self.tokens[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for c, b in letter.items():
            self.byte_ids[b] = ids[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in told["model"]["merges"]]
        self.left, self.right, self.made = (np.array([ids[t] for t in x], np.int64) for x in
                                            ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges]))
        pairs = self.left << 32 | self.right
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, or -1."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (left >= 0), self.order[at], -1)

    @cached_property
    def bytes_of(self) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(b"".join(self.tokens), np.uint8), np.cumsum([0, *map(len, self.tokens)])

    def texts(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that aren't UTF-8 become U+FFFD."""
        data, at = self.bytes_of
        lengths = (at[1:] - at[:-1])[ids]
        text = data[runs(at[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [text[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in a row, and how many each word has."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    n = int(ends[-1]) if len(words) else 0
    # place n stands for "none": no token is there
    token = np.append(vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)], -1)
    after, before = np.append(np.arange(1, n + 1), n), np.append(np.arange(-1, n - 1), n)
    after[ends[lengths > 0] - 1], before[(ends - lengths)[lengths > 0]] = n, n
    places_of: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def file(places: np.ndarray) -> None:
        ranks = vocabulary.ranks(token[places], token[after[places]])
        places, ranks = places[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        edges = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, a, b in zip(ranks[edges].tolist(), edges, [*edges[1:], len(ranks)]):
            if rank not in places_of:
                places_of[rank] = []
                heapq.heappush(waiting, rank)
            places_of[rank].append(places[a:b])

    file(np.arange(n))
    while waiting:
        rank = heapq.heappop(waiting)
        places = np.unique(np.concatenate(places_of.pop(rank)))
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        places = places[(token[places] == left) & (token[after[places]] == right)]  # others have changed since
        if left == right and len(places) > 1:  # of overlapping pairs in a run, every other one is merged
            i = np.arange(len(places))
            begins = np.append(True, after[places[:-1]] != places[1:])
            places = places[(i - np.maximum.accumulate(np.where(begins, i, 0))) % 2 == 0]
        if len(places):
            gone = after[places]
            token[places], token[gone] = vocabulary.made[rank], -1
            after[places] = after[gone]
            before[after[places]] = places
            file(np.concatenate([before[places], places]))
    token = token[:n]
    counts = np.add.reduceat(np.append(token >= 0, False).astype(np.int64), np.minimum(ends - lengths, n)) * (lengths > 0) \
        if len(words) else lengths
    return token[token >= 0].astype(np.int32), counts


class _Numbers(dict):
    """Gives each new word the next number."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes texts batch by batch and remembers words between batches."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.cut = regex.compile("|".join(map(regex.escape, sorted(vocabulary.added, key=len, reverse=True))) or r"(?!)")
        self.forget()

    def forget(self) -> None:
        self.numbers, self.ids, self.counts = _Numbers(), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _words(self, text: str) -> list[int]:
        number, out, start = self.numbers, [], 0
        if any(t in text for t in self.vocabulary.added):  # those stand for themselves and end the text before them
            for m in self.cut.finditer(text):
                out += [number[w] for w in WORD.findall(text[start:m.start()])]
                out.append(number[m[0]])
                start = m.end()
        return out + [number[w] for w in WORD.findall(text[start:])]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and how many each has."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        words = [np.array(self._words(t or ""), np.int64) for t in texts]
        new = list(self.numbers)[len(self.counts):]
        ids, counts = merge_words([b"" if w in self.vocabulary.added else w.encode() for w in new], self.vocabulary)
        added = [(i, self.vocabulary.added[w]) for i, w in enumerate(new) if w in self.vocabulary.added]
        if added:
            ids = np.insert(ids, [int(counts[:i].sum()) for i, _ in added], [x for _, x in added])
            counts[[i for i, _ in added]] = 1
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        starts = np.cumsum(self.counts) - self.counts
        every = np.concatenate(words) if words else np.zeros(0, np.int64)
        per_word = self.counts[every]
        total = np.concatenate([[0], np.cumsum(per_word)])
        ends = np.cumsum([0, *map(len, words)])
        return self.ids[runs(starts[every], per_word)], np.diff(total[ends])


def encode(df: DataFrame, vocabulary_path: str, text_col: str = "text", name: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add the token ids of every text; a null or empty text has none. The file is read once, where this is called.

    ``decoded`` names a column for the text that the ids stand for, in place of
    an earlier column of that name; so the texts themselves needn't come back
    from the Python workers.
    """
    df = df.drop(*({name, decoded} - {text_col, None}))
    others = [c for c in df.columns if c != decoded]
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for part in slices(batch, text_col, BATCH_BYTES):
                ids, counts = encoder.encode(part.column(text_col).to_pylist())
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                new = {name: pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))}
                if decoded:
                    new[decoded] = pa.array(shared.value.texts(ids, counts), pa.string())
                yield pa.record_batch([*(part.column(c) for c in others), *new.values()], [*others, *new])

    new = [T.StructField(name, T.ArrayType(T.IntegerType()))] + ([T.StructField(decoded, T.StringType())] if decoded else [])
    return df.mapInArrow(add, T.StructType([*df.select(*others).schema, *new]))


def decode(df: DataFrame, vocabulary_path: str, ids_col: str = "token_ids", name: str = "decoded_text") -> DataFrame:
    """Add the text of every list of token ids; bytes that aren't UTF-8 become U+FFFD, null and empty lists an empty text."""
    df = df.drop(name)
    shared = df.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                lists = part.column(ids_col)
                texts = shared.value.texts(lists.flatten().to_numpy(), np.array(lists.value_lengths().fill_null(0)))
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, name])

    return df.mapInArrow(add, T.StructType([*df.schema, T.StructField(name, T.StringType())]))


def default_vocabulary() -> str:
    """The 50,000-token byte-level file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
