"""Score texts by a gated recurrent language model and by plain word counts.

Counts of all training words are gathered by Spark. The most frequent words
are predicted one by one, through their class (a factored softmax); every
other word through a class of words with the same ending and then by its share
of that class's counts, so each text has a probability. Training runs where
the texts are: each task learns from all of its own texts by truncated
backpropagation, and the models are averaged in a tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.llm.tables import stored
from tabloom.llm.words import Words, find_words, mixed, slices

#: Word classes and words in each that the network tells apart; classes of other words, by their ending.
CLASSES, CLASS_WORDS, ENDINGS = 32, 32, 32
WORDS = CLASSES * CLASS_WORDS
#: Words whose counts every task gets at once; the counts of rarer ones are joined.
FREQUENT = 100_000
HIDDEN = 24
#: Steps after which backpropagation is cut, texts side by side, rounds of averaging, and one text in so many a round learns from.
WINDOW, SIDE_BY_SIDE, ROUNDS, SHARE = 16, 256, 2, 2
#: Stands for the end of a text, which always is the first of the single words.
END, END_SYMBOL = np.uint64(0x454E44), 0


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of every token, the end of each text included, and the number of tokens of each text."""
    last, second = words.data[words.ends - 1].astype(np.uint64), words.data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64)
    ending = (mixed(last << np.uint64(8) | second) % np.uint64(ENDINGS)).astype(np.int64)
    ends = words.first[1:]
    return np.insert(words.hashes(), ends, END), np.insert(ending, ends, 0), words.counts + 1


def _batch_tokens(batch: pa.RecordBatch, text_col: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``_tokens`` of a larger batch, hashed slice by slice."""
    parts = [_tokens(find_words(part.column(text_col), lower=True)) for part in slices(batch, text_col)]
    tokens, endings, counts = (np.concatenate(x) for x in zip(*parts))
    return tokens, endings, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _choose(x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, Callable[[], np.ndarray]]:
    """Log probability of column ``at`` of each row under a softmax, and a way to get all probabilities. ``x`` is used up."""
    np.minimum(x, 80, out=x)  # keeps the sum finite
    chosen = x[np.arange(len(x)), at]
    np.exp(x, out=x)
    total = x.sum(axis=1)
    return chosen - np.log(total), lambda: x / total[:, None]


class Network:
    """A gated recurrent unit over symbols: the ``WORDS`` single words, then the ending classes."""

    def __init__(self) -> None:
        rng, n = np.random.default_rng(7), WORDS + ENDINGS
        draw = lambda *shape: rng.normal(0, 0.08, shape).astype(np.float32)
        self.input, self.state, self.bias = draw(n, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN), np.zeros(3 * HIDDEN, np.float32)
        self.to_class, self.class_bias = draw(HIDDEN, CLASSES + ENDINGS), np.zeros(CLASSES + ENDINGS, np.float32)
        self.to_word, self.word_bias = draw(CLASSES, HIDDEN, CLASS_WORDS), np.zeros((CLASSES, CLASS_WORDS), np.float32)

    def start_from(self, frequent: Frequent) -> Network:
        """Set the offsets so that an untrained network predicts words by their counts."""
        counts, single = np.full(WORDS, 0.1), frequent.ranks < WORDS
        counts[frequent.ranks[single]] += frequent.counts[single]
        groups = counts.reshape(CLASSES, CLASS_WORDS)
        self.word_bias[...] = np.log(groups / groups.sum(axis=1, keepdims=True))
        every = np.concatenate([groups.sum(axis=1), frequent.shares])
        self.class_bias[...] = np.log(every / every.sum())
        return self

    def parts(self) -> list[np.ndarray]:
        return [self.input, self.state, self.bias, self.to_class, self.class_bias, self.to_word, self.word_bias]

    def packed(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    def unpack(self, values: np.ndarray) -> Network:
        for p in self.parts():
            p[...], values = values[:p.size].reshape(p.shape), values[p.size:]
        return self

    def step(self, symbols: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        x, u = self.input[symbols] + self.bias, h @ self.state
        gates = _sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + reset * u[:, 2 * HIDDEN:])
        return new + keep * (h - new), keep, reset, new, u[:, 2 * HIDDEN:]

    def predict(self, h: np.ndarray, symbols: np.ndarray, slopes: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each symbol after state ``h``; with ``slopes``, adds the loss's and returns those of ``h``.

        A symbol of -1 is none: it has no part in the slopes.
        """
        single, none = (symbols < WORDS) & (symbols >= 0), symbols < 0
        group = np.where(none, 0, np.where(single, symbols // CLASS_WORDS, symbols - WORDS + CLASSES))
        rows, back = np.arange(len(h)), None
        out, chance = _choose(h @ self.to_class + self.class_bias, group)
        if slopes is not None:
            error = chance()
            error[rows, group] -= 1
            error[none] = 0
            slopes[2] += h.T @ error
            slopes[3] += error.sum(axis=0)
            back = error @ self.to_class.T
        order = np.flatnonzero(single)
        order = order[np.argsort(group[order], kind="stable")]
        edges = np.searchsorted(group[order], np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(edges)):
            at = order[edges[c]:edges[c + 1]]
            word = symbols[at] % CLASS_WORDS
            log_word, chance = _choose(h[at] @ self.to_word[c] + self.word_bias[c], word)
            out[at] += log_word
            if slopes is not None:
                error = chance()
                error[np.arange(len(at)), word] -= 1
                slopes[4][c] += h[at].T @ error
                slopes[5][c] += error.sum(axis=0)
                back[at] += error @ self.to_word[c].T
        return out, back

    def score(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log probability of each text's symbols, the state running from the first to the last."""
        total, starts = np.zeros(len(counts)), np.cumsum(counts) - counts
        order = np.argsort(-counts, kind="stable")
        for i in range(0, len(order), 1024):
            texts = order[i:i + 1024]
            h, begin, length = np.zeros((len(texts), HIDDEN), np.float32), starts[texts], counts[texts]
            for t in range(0, int(length[0]) if len(length) else 0, WINDOW):
                states, seen, of = [], [], []
                for k in range(t, t + WINDOW):
                    n = int(np.searchsorted(-length, -k))  # texts longer than k come first
                    if not n:
                        break
                    now = symbols[begin[:n] + k]
                    states.append(h[:n]), seen.append(now), of.append(texts[:n])
                    h = self.step(now, h[:n])[0]
                total += np.bincount(np.concatenate(of), self.predict(np.concatenate(states), np.concatenate(seen))[0], len(counts))
        return total

    def learn(self, symbols: np.ndarray, rate: float, memory: list[np.ndarray]) -> None:
        """One pass over texts laid end to end in up to ``SIDE_BY_SIDE`` rows, the state carried from window to window."""
        side = min(max(len(symbols) // (4 * WINDOW), 1), SIDE_BY_SIDE)
        width = -(-len(symbols) // side)
        rows = np.full(side * width, -1)  # what is missing at the end of the last rows isn't learnt from
        rows[:len(symbols)] = symbols
        rows, h = np.ascontiguousarray(rows.reshape(side, width).T), np.zeros((side, HIDDEN), np.float32)
        for t in range(0, width, WINDOW):
            window, past, states = rows[t:t + WINDOW], [], []
            goes_on = (window != END_SYMBOL).astype(np.float32)[:, :, None]  # after its end the next text starts afresh
            for now, same in zip(window, goes_on):
                states.append(h)
                new = self.step(now, h)
                past.append(new[1:])
                h = new[0] * same
            slopes = [np.zeros_like(p) for p in self.parts()[1:]]
            back = self.predict(np.concatenate(states), window.ravel(), slopes)[1].reshape(len(window), side, HIDDEN)
            carried, n = np.zeros_like(h), 2 * HIDDEN
            inner, outer = (np.empty((*window.shape, 3 * HIDDEN), np.float32) for _ in range(2))
            for k in range(len(window) - 1, -1, -1):
                keep, reset, new, u = past[k]
                carried = carried * goes_on[k]
                d_new = carried * (1 - keep) * (1 - new * new)
                outer[k, :, :HIDDEN] = carried * (states[k] - new) * keep * (1 - keep)
                outer[k, :, HIDDEN:n] = d_new * u * reset * (1 - reset)
                outer[k, :, n:] = d_new
                inner[k, :, :n], inner[k, :, n:] = outer[k, :, :n], d_new * reset
                carried = carried * keep + inner[k] @ self.state.T + back[k]
            inner, outer = inner.reshape(-1, 3 * HIDDEN), outer.reshape(-1, 3 * HIDDEN)
            slopes[0] += np.concatenate(states).T @ inner
            slopes[1] += outer.sum(axis=0)
            order = np.argsort(window.ravel(), kind="stable")
            seen, first = np.unique(window.ravel()[order], return_index=True)
            rate_of = lambda g, m: rate * g / (np.sqrt(m) + 1e-6)
            known = slice(int(seen[0] < 0), None)
            g = np.add.reduceat(outer[order], first)[known] / window.size
            memory[0][seen[known]] += g * g
            self.input[seen[known]] -= rate_of(g, memory[0][seen[known]])  # only words of the window change theirs
            for p, g, m in zip(self.parts()[1:], slopes, memory[1:]):
                g /= window.size
                m += g * g
                p -= rate_of(g, m)


@dataclass
class Frequent:
    """Sorted hashes of the most frequent words, with their counts and ranks; ``shares``: all counts of each ending class."""

    hashes: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    shares: np.ndarray

    def look_up(self, tokens: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol of every token, and its count (0 if it isn't frequent)."""
        if not len(self.hashes):
            return WORDS + endings, np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        hit = self.hashes[at] == tokens
        return np.where(hit & (self.ranks[at] < WORDS), self.ranks[at], WORDS + endings), np.where(hit, self.counts[at], 0)


def count_words(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``token`` (hash), ``ending`` class and ``n`` of every distinct token of all texts; added up in each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, 8 << 20):
                tokens, endings, _ = _batch_tokens(part, text_col)
                values, first, n = np.unique(tokens, return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(endings[first]), pa.array(n)], ["token", "ending", "n"])

    return df.select(text_col).mapInArrow(count, "token long, ending long, n long").groupBy("token", "ending").agg(F.sum("n").alias("n"))


def train_network(df: DataFrame, frequent: Frequent, text_col: str = "text", rounds: int = ROUNDS, share: int = SHARE) -> Network:
    """Average the networks that all tasks train on one in ``share`` of their texts, ``rounds`` times over."""
    context, network = df.sparkSession.sparkContext, Network().start_from(frequent)
    for turn in range(rounds):
        start = context.broadcast((network.packed(), frequent))

        def learn(batches: Iterator[pa.RecordBatch], rate: float = 0.2 / (1 + turn)) -> Iterator[pa.RecordBatch]:
            values, known = start.value
            own, memory, seen = Network().unpack(values), [np.full_like(p, 1e-4) for p in Network().parts()], 0
            for batch in batches:
                for part in slices(batch, text_col):
                    tokens, endings, _ = _tokens(find_words(part.column(text_col), lower=True))
                    own.learn(known.look_up(tokens, endings)[0], rate, memory)
                    seen += len(tokens)
            if seen:
                yield pa.record_batch([pa.array([seen]), pa.array([(own.packed() * np.float64(seen)).tobytes()], pa.binary())], ["n", "total"])

        picked = df.select(text_col).where(F.pmod(F.xxhash64(text_col), F.lit(share)) == turn % share)
        models = picked.mapInArrow(learn, "n long, total binary").rdd.map(lambda r: (r["n"], np.frombuffer(r["total"])))
        n, total = models.treeAggregate((0, 0.0), lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda a, b: (a[0] + b[0], a[1] + b[1]))
        if n:
            network.unpack((total / n).astype(np.float32))
    return network


def score_texts(df: DataFrame, training: DataFrame, text_col: str = "text", rounds: int = ROUNDS, share: int = SHARE) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to every row of ``df``.

    Tokens are the words of a text, A-Z lower-cased, and its end; a null text
    is an empty one and has its end only. ``n_known`` counts tokens that the
    ``training`` texts have. ``base_score`` adds up log10((c + 0.1) / (N + 0.1
    (V + 1))) over the tokens, ``score`` is the model's log10 probability of
    the text. Without training texts every count is 0. Repeated rows stay;
    columns with the names of the new ones are replaced.
    """
    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    df, spark = df.drop(*new), df.sparkSession
    counts = stored(count_words(training, text_col))
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.col("token") != int(END), F.desc("n"), "token").limit(FREQUENT).toArrow()
    tokens, n = top.column("token").to_numpy().view(np.uint64), top.column("n").to_numpy()
    shares = np.full(ENDINGS, 0.1)
    for r in counts.groupBy("ending").agg(F.sum(F.col("n") + 0.1).alias("n")).collect():
        shares[r["ending"]] += r["n"]
    np.subtract.at(shares, top.column("ending").to_numpy()[:WORDS], n[:WORDS] + 0.1)  # those are predicted one by one
    order = np.argsort(tokens)
    frequent = Frequent(tokens[order], n[order], order, np.maximum(shares, 0.1))
    shared = spark.sparkContext.broadcast((train_network(training, frequent, text_col, rounds, share).packed(), frequent))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, known = Network().unpack(shared.value[0]), shared.value[1]
        for batch in batches:
            for part in slices(batch, text_col, 8 << 20):
                tokens, endings, per_text = _batch_tokens(part, text_col)
                symbols, count = known.look_up(tokens, endings)
                text = np.repeat(np.arange(len(per_text)), per_text)
                weight = np.where(count > 0, np.log10(count + 0.1), 0.0)
                add = lambda x: np.bincount(text, x, len(per_text))
                by_count = symbols >= WORDS  # their share of the class is a matter of counts
                model = network.score(symbols, per_text) / np.log(10) + add(by_count * (weight - np.log10(known.shares[np.maximum(symbols - WORDS, 0)])))
                rare = np.flatnonzero(count == 0)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[rare], np.arange(len(per_text) + 1)), pa.int32()),
                                                 pa.array(tokens[rare].view(np.int64)))
                yield pa.record_batch([*part.drop_columns([text_col]).columns, pa.array(per_text), pa.array(add(count > 0).astype(np.int64)),
                                       pa.array(add(weight)), pa.array(model), lists],
                                      [*(c for c in part.schema.names if c != text_col), "_n", "_known", "_base", "_score", "_rare"])

    others = [f for f in df.schema if f.name != text_col]
    schema = T.StructType([*others, T.StructField("_n", T.LongType()), T.StructField("_known", T.LongType()), T.StructField("_base", T.DoubleType()),
                           T.StructField("_score", T.DoubleType()), T.StructField("_rare", T.ArrayType(T.LongType()))])
    scored = stored(df.mapInArrow(score, schema).withColumn("_row", F.monotonically_increasing_id()))
    rare = (scored.select("_row", F.explode("_rare").alias("token")).join(counts.select("token", "n"), "token", "left")
            .groupBy("_row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("_weight"), F.count("n").alias("_seen")))
    floor = float(np.log10(size[0] + 0.1 * (size[1] + 1)))
    weight = F.coalesce("_weight", F.lit(0.0))
    return scored.drop("_rare").join(rare, "_row", "left").select(
        *[f.name for f in others], F.col("_n").alias("n_tokens"), (F.col("_known") + F.coalesce("_seen", F.lit(0))).alias("n_known"),
        F.lit(size[0]).cast("long").alias("train_tokens"), (F.col("_base") + weight - F.col("_n") * floor).alias("base_score"),
        (F.col("_score") + weight).alias("score"))
