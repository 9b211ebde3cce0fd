"""Log-likelihood of whole documents under a gated recurrent language model.

A small recurrent network reads a text word by word. Its output is factored:
it predicts the class of the next word, then the word within the class. The
most frequent words have classes of their own, small ones for the commonest, and
their number grows with the square root of the vocabulary, so that the weights
fit one task; all rarer words share one class, in which a word's probability follows from its count in the
training texts, and one more share is left for words never seen. So every word
of every text has a probability, and these add up to one.

Counts and network learn from all training texts. Every task takes its part of
them through back-propagation truncated to short windows, from the same weights;
after each round the tasks' weights are averaged. The state is carried from
window to window, in training and in scoring, so that a text of any length is
scored as a whole.

Words are separated by ASCII white space, with A-Z in lower case; every text ends
with an end token. A null text is scored like an empty one: its end token alone.
"""

from __future__ import annotations

import copy
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.llm.bpe import bound_batches
from scrutin.session import scratch_path

HIDDEN = 24
# Words told apart: so many at least, and so many times the square root of the vocabulary.
KNOWN, GROWTH = 2048, 64
# Training: parallel lanes at most, updates of each lane in one go through a piece, steps between updates.
LANES, UPDATES, WINDOW = 1024, 64, 24
PIECE = LANES * UPDATES * WINDOW
# Words that each task reads before the first averaging; every round is twice as long as the one before.
FIRST_ROUND = 300_000
# Rows of weights averaged together.
BLOCK = 512
# Words whose counts every task holds; the counts of all others are joined.
FREQUENT = 200_000
# Texts scored side by side, and the bytes after which no more are added.
TOGETHER, TOGETHER_BYTES = 4000, 32 << 20


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_prob(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The log probability of entry ``at`` of each row of scores; ``x`` is used up."""
    x -= x.max(axis=1, keepdims=True)
    chosen = x[np.arange(len(x)), at]
    np.exp(x, out=x)
    return chosen - np.log(x.sum(axis=1))


def _slope(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Probabilities in place of the scores ``x``, less one at entry ``at`` of each row."""
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    x[np.arange(len(x)), at] -= 1
    return x


def _with_one(h: np.ndarray) -> np.ndarray:
    return np.concatenate([h, np.ones((len(h), 1), dtype=h.dtype)], axis=1)


class Gru:
    """The network: gated state, class output, and word output within each class.

    It tells ``known`` words apart, most frequent first. The size of their classes
    grows with the square root of a word's rank, which for words of natural
    frequency needs the fewest scores a token. Two more tokens follow the words:
    any rarer word, and the end of a text.
    """

    def __init__(self, known: int = KNOWN, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape, dtype=np.float32) * np.float32(0.1))
        self.known, self.rare, self.end = known, known, known + 1
        self.classes = min(known, math.ceil(2 * math.sqrt(known / math.log(known + 2))))
        shares = np.linspace(0, 1, self.classes + 1) ** 2
        self.starts = np.maximum(np.arange(self.classes + 1), np.ceil(known * shares)).astype(np.int64) if known else np.zeros(1, dtype=np.int64)
        self.class_of = np.append(np.repeat(np.arange(self.classes), np.diff(self.starts)), [self.classes, self.classes + 1])
        self.room = np.empty(0, dtype=np.float32)
        self.weights = {
            "read": draw(known + 2, 3 * HIDDEN),
            "state": draw(HIDDEN, 2 * HIDDEN),
            "new": draw(HIDDEN, HIDDEN),
            "class": draw(self.classes + 2, HIDDEN + 1),  # the last column is the bias
            "word": draw(known, HIDDEN + 1),
        }
        self.squares = {k: np.zeros(len(w), dtype=np.float32) for k, w in self.weights.items()}
        self.updates = {k: np.zeros(len(w), dtype=np.float32) for k, w in self.weights.items()}

    def step(self, token: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """New state, and what the backward pass needs of this step."""
        w = self.weights
        read = w["read"][token]
        gates = _sigmoid(read[:, : 2 * HIDDEN] + h @ w["state"])
        keep, use = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(read[:, 2 * HIDDEN :] + (use * h) @ w["new"])
        return new + keep * (h - new), keep, use, new

    def _groups(self, target: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, np.ndarray, np.ndarray]]]:
        """The class of each target; for each class of words its rows, and which targets are which of its words."""
        group = self.class_of[target]
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(self.classes + 1)).tolist()
        starts = self.starts.tolist()
        members = [(slice(starts[c], starts[c + 1]), order[a:b]) for c, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
        return group, [(rows, at, target[at] - rows.start) for rows, at in members]

    def _scores(self, h: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of all outputs in each state. They share one piece of memory, so only the latest are valid."""
        size = len(h) * len(weights)
        if len(self.room) < size:
            self.room = np.empty(size, dtype=np.float32)
        return np.matmul(h, weights.T, out=self.room[:size].reshape(len(h), len(weights)))

    def log_prob(self, h: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log probability of each target (a known word, a rare one or the end) given the state before it."""
        h, (group, members) = _with_one(h), self._groups(target)
        out = _log_prob(self._scores(h, self.weights["class"]), group)
        for rows, at, word in members:
            out[at] += _log_prob(self._scores(h[at], self.weights["word"][rows]), word)
        return out

    def _update(self, name: str, rows: np.ndarray | slice, slope: np.ndarray, rate: float) -> None:
        """One step down the slope, shorter for rows that have moved much already."""
        self.squares[name][rows] += np.einsum("ij,ij->i", slope, slope) / slope.shape[1]
        self.updates[name][rows] += 1
        self.weights[name][rows] -= slope * (rate / (np.sqrt(self.squares[name][rows]) + 1e-10))[:, None]

    def learn(self, tokens: np.ndarray, target: np.ndarray, h: np.ndarray, rate: float) -> np.ndarray:
        """Learn from one window (steps x lanes) that begins in state ``h``; returns the state after it."""
        w = self.weights
        before, states, kept = [], [], []
        for t in range(len(tokens)):
            before.append(np.where((tokens[t] == self.end)[:, None], np.float32(0), h))  # a new text
            h, *rest = self.step(tokens[t], before[-1])
            kept.append(rest)
            states.append(h)
        flat, goal = _with_one(np.concatenate(states)), target.ravel()
        group, members = self._groups(goal)
        slope = _slope(self._scores(flat, w["class"]), group)
        d_flat = slope @ w["class"]
        self._update("class", slice(None), slope.T @ flat / len(flat), rate)
        for rows, at, word in members:
            given = flat[at]
            slope = _slope(self._scores(given, w["word"][rows]), word)
            d_flat[at] += slope @ w["word"][rows]
            self._update("word", rows, slope.T @ given / len(flat), rate)
        d_out, d_next = d_flat[:, :HIDDEN].reshape(len(tokens), -1, HIDDEN), np.zeros_like(h)
        d_read = np.empty((*tokens.shape, 3 * HIDDEN), dtype=np.float32)
        for t in range(len(tokens) - 1, -1, -1):
            keep, use, new = kept[t]
            d = d_out[t] + d_next
            d_new = d * (1 - keep) * (1 - new**2)
            d_used = d_new @ w["new"].T
            d_read[t, :, :HIDDEN] = d * (before[t] - new) * keep * (1 - keep)
            d_read[t, :, HIDDEN : 2 * HIDDEN] = d_used * before[t] * use * (1 - use)
            d_read[t, :, 2 * HIDDEN :] = d_new
            d_next = d * keep + d_used * use + d_read[t, :, : 2 * HIDDEN] @ w["state"].T
            d_next[tokens[t] == self.end] = 0
        d_read = d_read.reshape(-1, 3 * HIDDEN) / len(flat)
        given, used = np.concatenate(before), np.concatenate([use for _, use, _ in kept])
        every = slice(None)
        self._update("state", every, given.T @ d_read[:, : 2 * HIDDEN], rate)
        self._update("new", every, (used * given).T @ d_read[:, 2 * HIDDEN :], rate)
        order = np.argsort(tokens, axis=None, kind="stable")
        words, starts = np.unique(tokens.ravel()[order], return_index=True)
        self._update("read", words, np.add.reduceat(d_read[order], starts), rate)
        return h

    def fit(self, texts: list[np.ndarray], passes: int = 2, rate: float = 0.2) -> Gru:
        """Learn from token arrays, laid end to end in parallel lanes."""
        stream = np.concatenate([np.append(t, self.end) for t in texts]) if texts else np.zeros(0, dtype=np.int64)
        lanes = min(LANES, max(1, len(stream) // (WINDOW * UPDATES)))
        # The last lane is filled up from the start.
        steps = -(-len(stream) // lanes)
        goal = np.resize(stream, steps * lanes).reshape(lanes, steps).T
        given = np.concatenate([np.full((1, lanes), self.end), goal[:-1]])
        for _ in range(passes):
            h = np.zeros((lanes, HIDDEN), dtype=np.float32)
            for at in range(0, steps, WINDOW):
                h = self.learn(given[at : at + WINDOW], goal[at : at + WINDOW], h, rate)
        return self

    def score(self, texts: list[np.ndarray], together: int = 16_384) -> np.ndarray:
        """Natural log probability of each text with its end token.

        Texts run side by side, longest first, and leave when they end.
        """
        lengths = np.array([len(t) + 1 for t in texts], dtype=np.int64)
        stream = np.concatenate([part for t in texts for part in (t, [self.end])]).astype(np.int64)
        order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)[order]
        begins = ends - lengths[order]
        total, h = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), dtype=np.float32)
        last = np.full(len(texts), self.end)
        going, at, window = len(texts), 0, 0
        while going := int((lengths[order[:going]] > (at := at + window)).sum()):
            window = min(1024, max(4, together // going))  # the fewer texts are left, the longer
            places = begins[:going] + at + np.arange(window)[:, None]
            real = np.flatnonzero(places < ends[:going])
            goal = stream[np.minimum(places, len(stream) - 1)]
            h, states = h[:going], []
            for t in range(window):
                h = self.step(last[:going], h)[0]
                states.append(h)
                last = goal[t]
            found = self.log_prob(np.concatenate(states)[real], goal.ravel()[real])
            total[order[:going]] += np.bincount(real % going, found, minlength=going)
        return total


def _pack(weights: np.ndarray, squares: np.ndarray, updates: np.ndarray) -> bytes:
    """What a task sends of some rows; half precision is enough for weights that are averaged."""
    return np.concatenate([squares, updates]).astype(np.float32).tobytes() + weights.astype(np.float16).tobytes()


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """The sum over tasks of weights and squares, times the number of updates, and of that number."""
    total = 0
    for data, count in zip(rows["total"], rows["count"]):
        squares, n = np.frombuffer(data, dtype=np.float32, count=2 * count).reshape(2, count, 1)
        weights = np.frombuffer(data, dtype=np.float16, offset=8 * count).reshape(count, -1)
        total = total + np.concatenate([weights * n, squares * n, n], axis=1)
    return rows.iloc[:1].assign(total=[total.tobytes()])


def _round(network: Gru, tokens: DataFrame) -> None:
    """Let every task learn from its texts, and average what they learned, row by row, by the number of updates."""
    holder = tokens.sparkSession.sparkContext.broadcast(network)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, texts, size = None, [], 0
        for batch in batches:
            own = own or copy.deepcopy(holder.value)
            for text in batch.column(0):
                texts.append(np.frombuffer(text.as_buffer(), dtype=np.int32))
                size += len(texts[-1]) + 1
                if size >= PIECE:
                    own.fit(texts, passes=1)
                    texts, size = [], 0
        if texts:
            own.fit(texts, passes=1)
        for name, weights in own.weights.items() if own else ():
            for at in range(0, len(weights), BLOCK):
                rows = slice(at, at + BLOCK)
                if own.updates[name][rows].any():
                    data = _pack(weights[rows], own.squares[name][rows], own.updates[name][rows])
                    yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([at], pa.int32()), pa.array([len(weights[rows])], pa.int32()), pa.array([data])], ["name", "block", "count", "total"])

    kinds = "name string, block int, count int, total binary"
    found = tokens.select("tokens").mapInArrow(learn, kinds).groupBy("name", "block").applyInPandas(_add_up, kinds).toArrow()
    for name, at, total in zip(*[found[c].to_pylist() for c in ("name", "block", "total")]):
        weights = network.weights[name]
        total = np.frombuffer(total, dtype=np.float32).reshape(-1, weights.shape[1] + 2)
        moved = np.flatnonzero(total[:, -1])
        mean = total[moved, :-1] / total[moved, -1:]
        weights[at + moved], network.squares[name][at + moved] = mean[:, :-1], mean[:, -1]
    holder.destroy()


def train(training: DataFrame, words: list[bytes], size: int) -> Gru:
    """A network that tells ``words`` apart, from all texts of ``training`` (``id, text``), ``size`` words in all."""
    spark = training.sparkSession
    network = Gru(len(words))
    tasks = spark.sparkContext.defaultParallelism
    rounds = max(1, math.ceil(math.log2(1 + size / (tasks * FIRST_ROUND))))
    place = spark.sparkContext.broadcast({w: i for i, w in enumerate(words)})
    rare = network.rare

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = place.value.get
        for batch in batches:
            tokens = [np.array([find(w, rare) for w in words_of(t)], dtype=np.int32).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.binary())], ["round", "tokens"])

    # Round r holds 2^r of 2^rounds - 1 parts of the texts.
    part = F.pmod(F.xxhash64(F.lit("round"), "id"), F.lit(2**rounds - 1)) + 1
    texts = training.select(F.floor(F.log2(part + 0.5)).cast("int").alias("round"), "text")
    path = scratch_path(spark, "training-tokens")
    texts.mapInArrow(encode, "round int, tokens binary").write.partitionBy("round").parquet(path)
    tokens = spark.read.schema("tokens binary, round int").parquet(path)
    for r in range(rounds):
        _round(network, tokens.where(F.col("round") == r))
    # Only the weights are needed from here on.
    network.squares, network.updates = {}, {}
    return network


class Scorer:
    """The network with the frequent words' counts and the totals of all counts."""

    def __init__(self, network: Gru, words: list[bytes], counts: np.ndarray, texts: int, tokens: int, distinct: int):
        self.network, self.texts, self.tokens, self.distinct = network, texts, tokens, distinct
        self.place = {w: i for i, w in enumerate(words)}
        self.log_count = np.log10(np.append(counts, 0) + 1.0)
        known = counts[: network.known].sum()
        # Rare words share what is not among the known words, and one unseen word.
        self.rare_total = np.log10(tokens - texts - known + max(0, distinct - 1 - len(counts[: network.known])) + 1)

    def score(self, texts: list[str | None]) -> dict[str, list]:
        split = [words_of(t) for t in texts]
        none = len(self.place)
        places = [np.fromiter((self.place.get(w, none) for w in ws), dtype=np.int64, count=len(ws)) for ws in split]
        log_prob = self.network.score([np.minimum(p, self.network.rare) for p in places]) / np.log(10)
        end = np.log10(self.texts + 1.0)
        rows = zip(split, places, log_prob)
        out: dict[str, list] = {"n_tokens": [], "n_known": [], "base": [], "score": [], "rare": []}
        for ws, p, score in rows:
            logs = self.log_count[p]
            rare = p >= self.network.rare
            out["n_tokens"].append(len(p) + 1)
            out["n_known"].append(int((p < none).sum()) + (self.texts > 0))
            out["base"].append(float(logs.sum() + end))
            out["score"].append(float(score + logs[rare].sum() - rare.sum() * self.rare_total))
            out["rare"].append([ws[i] for i in np.flatnonzero(p == none)])
        return out


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over a table with the one column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(words_of(text))
            if len(counts) > FREQUENT:
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(df: DataFrame, training: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score the texts of ``df`` with a model learned from ``training`` (both with ``id`` and ``text``).

    Returns, one row per row of ``df``: ``<id>, n_tokens, n_known, train_tokens,
    base_score, score``. ``base_score`` is the log10 probability under word
    counts with one added to each; ``score`` is the network's.
    """
    spark = df.sparkSession
    bound_batches(spark)
    path = scratch_path(spark, "word-counts")
    word_counts(training.select(F.col(text).cast("string").alias("text"))).write.parquet(path)
    counts = spark.read.parquet(path)
    texts = training.count()
    distinct, seen = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, distinct = seen + texts, distinct + (texts > 0)
    known = min(distinct - (texts > 0), max(KNOWN, GROWTH * math.isqrt(distinct)))
    frequent = counts.orderBy(F.desc("n"), "word").limit(max(FREQUENT, known)).toArrow()
    words, numbers = frequent["word"].to_pylist(), frequent["n"].to_numpy().astype(np.float64)
    network = train(training.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")), words[:known], tokens)
    model = spark.sparkContext.broadcast(Scorer(network, words, numbers, texts, tokens, distinct))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def scored() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            found = model.value.score(rows["text"].to_pylist())
            columns = [rows["id"].combine_chunks(), *[pa.array(found[k], kind) for k, kind in kinds.items()]]
            return pa.RecordBatch.from_arrays(columns, ["id", *kinds])

        kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "score": pa.float64(), "rare": pa.list_(pa.binary())}
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= TOGETHER or sum(b.nbytes for b in waiting) >= TOGETHER_BYTES:
                yield scored()
                waiting.clear()
        if waiting:
            yield scored()

    rows = df.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"id {kind}, n_tokens bigint, n_known bigint, base double, score double, rare array<binary>")
    path = scratch_path(spark, "scored-texts")
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    scored = spark.read.parquet(path)

    # Words outside the shared table: the join finds those seen in training.
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy(F.col("row").alias("_row")).agg(F.count(F.lit(1)).alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_logs"))
    joined = scored.drop("rare").join(rare, F.col("row") == F.col("_row"), "left")
    more = F.coalesce("_logs", F.lit(0.0))
    return joined.select(
        F.col("id").alias(id),
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
