"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; a forward pass adds up the
probability of every cut, so no single segmentation has to be chosen. The
piece probabilities are learned from labelled texts by expectation
maximisation over the same sums.

A text is scored on all its letters, in lower case. A null text or one without
letters gets the language ``und`` and score 0.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrutin.llm.bpe import MEMO_PIECES, bound_batches, texts_of
from scrutin.llm.vocabulary import byte_symbols, read_spec

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_PIECE = 8
# Longer runs of letters are scored in blocks of this many, so sums stay in range.
LONGEST_WORD = 40
UNKNOWN = "und"
# Hash values that texts are chosen by.
HASHES = 1 << 62


def public_pieces(spec: str) -> list[str]:
    """Lower-case letter pieces of a byte-level BPE tokenizer file."""
    symbols, found = byte_symbols(), set()
    for token in json.loads(spec)["model"]["vocab"]:
        piece = bytes(symbols[c] for c in token if c in symbols).decode("utf-8", "ignore").strip()
        if piece.isalpha() and piece == piece.lower() and len(piece) <= LONGEST_PIECE:
            found.add(piece)
    return sorted(found)


class PieceModel:
    """Piece probabilities of several languages; index 0 stands for any other character."""

    def __init__(self, languages: list[str], pieces: list[str]):
        self.languages = languages
        self.index = {p: i + 1 for i, p in enumerate(pieces)}
        self.prob = np.full((len(pieces) + 1, len(languages)), 1.0 / (len(pieces) + 1))
        self.key = uuid.uuid4().hex

    def _cuts(self, words: list[str]) -> dict[tuple[int, int], np.ndarray]:
        """For words of one length: the piece between every two positions, -1 if it is none."""
        n, find = len(words[0]), self.index.get
        return {
            (a, b): np.array([find(w[a:b], -1 if b - a > 1 else 0) for w in words])
            for a in range(n)
            for b in range(a + 1, min(n, a + LONGEST_PIECE) + 1)
        }

    def _forward(self, cuts: dict, n: int, prob: np.ndarray) -> list[np.ndarray]:
        """Probability of each beginning of the words, summed over its segmentations."""
        count = len(cuts[0, 1])
        sums = [np.ones((count, prob.shape[1]))] + [np.zeros((count, prob.shape[1])) for _ in range(n)]
        for b in range(1, n + 1):
            for a in range(max(0, b - LONGEST_PIECE), b):
                has = np.flatnonzero(cuts[a, b] >= 0)
                sums[b][has] += sums[a][has] * prob[cuts[a, b][has]]
        return sums

    def fit(self, words: pd.DataFrame, rounds: int = 4, smoothing: float = 0.05) -> PieceModel:
        """Learn from ``language, word, n`` rows by expectation maximisation."""
        weight = defaultdict(lambda: np.zeros(len(self.languages)))
        place = {name: i for i, name in enumerate(self.languages)}
        for language, word, n in words.itertuples(index=False):
            for at in range(0, len(word), LONGEST_WORD):
                weight[word[at : at + LONGEST_WORD]][place[language]] += n
        groups = defaultdict(list)
        for word in sorted(weight):
            groups[len(word)].append(word)
        work = [(n, self._cuts(ws), np.array([weight[w] for w in ws])) for n, ws in groups.items()]
        for _ in range(rounds):
            expected = np.zeros_like(self.prob)
            for n, cuts, counts in work:
                ahead = self._forward(cuts, n, self.prob)
                behind = [np.zeros_like(counts) for _ in range(n)] + [counts / np.maximum(ahead[n], 1e-300)]
                for a in range(n - 1, -1, -1):
                    for b in range(a + 1, min(n, a + LONGEST_PIECE) + 1):
                        has = np.flatnonzero(cuts[a, b] >= 0)
                        used = self.prob[cuts[a, b][has]] * behind[b][has]
                        behind[a][has] += used
                        np.add.at(expected, cuts[a, b][has], ahead[a][has] * used)
            used = expected.sum(axis=1) > 0
            used[0] = True
            expected[used] += smoothing
            expected[~used] = smoothing / 100
            self.prob = expected / expected.sum(axis=0)
        return self

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word (letters only) in each language."""
        blocks = [(i, w[at : at + LONGEST_WORD]) for i, w in enumerate(words) for at in range(0, len(w), LONGEST_WORD)]
        groups = defaultdict(list)
        for i, block in blocks:
            groups[len(block)].append((i, block))
        scores = np.zeros((len(words), len(self.languages)))
        for n, members in groups.items():
            sums = self._forward(self._cuts([b for _, b in members]), n, self.prob)[n]
            np.add.at(scores, [i for i, _ in members], np.log(np.maximum(sums, 1e-300)))
        return scores


class Identifier:
    """Scores texts with one model; every distinct word is scored once per process."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.place: dict[str, int] = {}
        self.table = np.zeros((0, len(model.languages) + 1))

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        split = [LETTERS.findall(t.lower()) for t in texts]
        words = set().union(*split)
        new = words.difference(self.place)
        if len(self.place) + len(new) > MEMO_PIECES and self.place:
            self.place, self.table, new = {}, self.table[:0], words
        if new:
            new = list(new)
            # Numerals such as fractions pass for letters in the pattern above.
            letters = [w if w.isalpha() else "".join(c for c in w if c.isalpha()) for w in new]
            rows = np.column_stack([self.model.word_scores(letters), [len(w) > 0 for w in letters]])
            self.place.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.concatenate([self.table, rows])
        languages, scores = [], []
        for ws in split:
            found = self.table[np.fromiter(map(self.place.__getitem__, ws), dtype=np.int64, count=len(ws))].sum(axis=0)
            if found[-1] == 0 or not self.model.languages:
                languages.append(UNKNOWN)
                scores.append(0.0)
            else:
                share = np.exp(found[:-1] - found[:-1].max())
                best = int(share.argmax())
                languages.append(self.model.languages[best])
                scores.append(float(share[best] / share.sum()))
        return languages, scores


_latest: dict[str, Identifier] = {}


def _identifier(key: str, holder) -> Identifier:
    """This process's identifier for a broadcast model, kept until another model comes."""
    if key not in _latest:
        _latest.clear()
        _latest[key] = Identifier(holder.value)
    return _latest[key]


def hash_limit(texts: int, wanted: int) -> int:
    """The hash value below which about ``wanted`` of ``texts`` evenly spread ones lie."""
    return HASHES if texts <= wanted else HASHES * wanted // texts


def train(labelled: DataFrame, text: str = "text", language: str = "lang", id: str = "doc_id", tokenizer: str = "byte_bpe_50k.json", folder: str | None = None, texts_per_language: int = 1000, words_per_language: int = 20_000) -> PieceModel:
    """Learn a model from labelled texts; rows without a language are ignored.

    About ``texts_per_language`` texts, chosen by a hash of their id, and their
    ``words_per_language`` most frequent words are used for each language.
    Without any labelled text every prediction is ``und``.
    """
    known = labelled.where(F.col(language).isNotNull()).select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(language).alias("language"))
    sizes = {r["language"]: r["count"] for r in known.groupBy("language").count().collect()}
    if not sizes:
        return PieceModel([], [])
    share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(hash_limit(n, texts_per_language)).cast("bigint"))])
    chosen = known.where(F.pmod(F.xxhash64(F.lit("language"), "id"), F.lit(HASHES)) < F.element_at(share, F.col("language")))
    words = chosen.select("language", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word"))
    counts = words.groupBy("language", "word").agg(F.count(F.lit(1)).alias("n"))
    frequent = Window.partitionBy("language").orderBy(F.desc("n"), "word")
    counts = counts.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= words_per_language)
    return PieceModel(sorted(sizes), public_pieces(read_spec(folder, tokenizer))).fit(counts.select("language", "word", "n").toPandas())


def identify(df: DataFrame, model: PieceModel, text: str = "text", out: str = "language") -> DataFrame:
    """Add ``out``: a struct of the predicted ``language`` and its ``score``, the probability among those learned."""
    bound_batches(df.sparkSession)
    holder = df.sparkSession.sparkContext.broadcast(model)
    key = model.key

    @F.arrow_udf("language string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = _identifier(key, holder)
        for batch in batches:
            texts = texts_of(batch)
            found = [own.predict(texts[i : i + 500]) for i in range(0, len(texts), 500)]
            languages, scores = [x for f in found for x in f[0]], [x for f in found for x in f[1]]
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return df.withColumn(out, predict(F.col(text).cast("string")))
