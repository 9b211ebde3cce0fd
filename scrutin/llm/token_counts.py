"""Exact token counts at every prefix of a text.

``counts[i - 1]`` is the number of tokens of the first ``i`` characters, as if
the text ended there. The table answers length, truncation and budget
questions by lookup, without encoding anything again.

Within a word the counts come from dynamic programming over its bytes: of all
vocabulary tokens that end at a position exactly one is compatible with the
last token of the text before it, so its count is that prefix's count plus
one. Words are counted once per process.

A null text counts like an empty one: no prefixes and no tokens. The strings of
special tokens inside a text count as one token once complete.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.llm.bpe import bound_batches, list_array, texts_of
from scrutin.llm.vocabulary import PIECE, WORD, Vocabulary, make_room, read_spec, vocabulary

# Distinct words, and pieces of text, kept counted in each Python process (about 200 MB each).
MEMO_WORDS = 800_000
# Pairs of tokens whose compatibility is remembered in each Python process.
MEMO_PAIRS = 1_000_000
BLANKS = "".join(c for c in map(chr, range(0x3001)) if not PIECE.fullmatch("x" + c))
CONTRACTIONS = {"'re", "'ve", "'ll"}


class PrefixCounter:
    """Counts tokens at every prefix with one vocabulary."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, list[int]] = {}
        self.fits: dict[int, bool] = {}
        self.rank, self.left, self.right = vocab.rank.tolist(), vocab.left.tolist(), vocab.right.tolist()

    def _fits(self, left: int, right: int) -> bool:
        """Compatibility of two tokens: the vocabulary's test, for one pair not seen before."""
        merges, rank = self.vocab.merges, self.rank
        x, y, until_x, until_y, known = left, right, 1 << 31, 1 << 31, True
        while True:
            if (merge := merges.get((x, y))) and merge[0] < until_x and merge[0] <= until_y:
                known = False
                break
            rank_x, rank_y = rank[x], rank[y]
            if rank_x < 0 and rank_y < 0:
                break
            if rank_x > rank_y:
                x, until_x = self.right[x], rank_x
            else:
                y, until_y = self.left[y], rank_y
        make_room(self.fits, 1, MEMO_PAIRS)
        self.fits[left << 32 | right] = known
        return known

    def word(self, text: str) -> list[int]:
        """Counts after each character of one word of the split pattern."""
        if (known := self.words.get(text)) is not None:
            return known
        data, token_of, longest, fits = text.encode(), self.vocab.ids.get, self.vocab.longest_to.get, self.fits.get
        last, count = [token_of(data[:1])], [0, 1]
        for end in range(2, len(data) + 1):
            start = end - longest(data[end - 2 : end], 1)
            if start <= 0:
                if (token := token_of(data[:end])) is not None:
                    last.append(token)
                    count.append(1)
                    continue
                start = 1
            while True:
                if (token := token_of(data[start:end])) is not None:
                    before = last[start - 1]
                    if (known := fits(before << 32 | token)) is None:
                        known = self._fits(before, token)
                    if known:
                        break
                start += 1
            last.append(token)
            count.append(count[start] + 1)
        if len(data) > len(text):
            ends = np.cumsum([len(c.encode()) for c in text])
            counts = [count[e] for e in ends]
        else:
            counts = count[1:]
        make_room(self.words, 1, MEMO_WORDS)
        self.words[text] = counts
        return counts

    def piece(self, text: str) -> list[int]:
        """Counts after each character of a run of white space and what follows it.

        Cutting a text can change how its end splits into words: white space at
        the end is one word, and half a contraction is a quote and a letter.
        """
        spaces = len(text) - len(text.lstrip(BLANKS))
        words = WORD.findall(text)
        if spaces < 2 and len(words) == 1 and text not in CONTRACTIONS:
            return self.word(text)
        counts = list(self.word(text[:spaces])) if spaces else []
        at = total = 0
        for word in words:
            own = [1, 2, *self.word(word)[2:]] if word in CONTRACTIONS else self.word(word)
            counts += [total + c for c in own[max(0, spaces - at) :]]
            at, total = at + len(word), total + own[-1]
        return counts

    def _plain(self, text: str) -> np.ndarray:
        """Counts of a text without special tokens."""
        parts = PIECE.findall(text)
        new = set(parts).difference(self.pieces)
        if make_room(self.pieces, len(new), MEMO_WORDS):
            new = set(parts)
        for p in new:
            counts = self.piece(p)
            self.pieces[p] = struct.pack(f"{len(counts)}i", *counts)
        found = list(map(self.pieces.__getitem__, parts))
        counts = np.frombuffer(b"".join(found), dtype=np.int32)
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        ends = np.cumsum(lengths)
        before = np.cumsum(counts[ends - 1]) - counts[ends - 1] if len(parts) else ends
        return counts + np.repeat(before, lengths).astype(np.int32)

    def counts(self, text: str) -> np.ndarray:
        """Token count after each character of ``text``."""
        special = next((s for s in self.vocab.special if s in text), None)
        if special is None:
            return self._plain(text)
        out, total = [], 0
        parts = text.split(special)
        for i, part in enumerate(parts):
            own = self.counts(part)
            out.append(own + total)
            end = int(own[-1]) if len(own) else 0
            if i + 1 < len(parts):
                # An unfinished special token is ordinary text after the last piece.
                tail = PIECE.findall(part)[-1:]
                tail = tail[0] if tail else ""
                start = int(own[-len(tail) - 1]) if len(own) > len(tail) else 0
                joined = self._plain(tail + special[:-1])[len(tail) :]
                out.append(np.append(joined + start + total, np.int32(end + total + 1)))
                total += end + 1
        return np.concatenate(out).astype(np.int32)


@functools.lru_cache(maxsize=2)
def counter(spec: str) -> PrefixCounter:
    return PrefixCounter(vocabulary(spec))


def prefix_token_counts(df: DataFrame, text: str = "text", out: str = "token_counts", tokenizer: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """Add ``out``: for each text the token counts (array of int) of all its prefixes.

    Every row is kept with all its columns; a column named ``out`` is replaced.
    """
    bound_batches(df.sparkSession)
    spec = df.sparkSession.sparkContext.broadcast(read_spec(folder, tokenizer))

    @F.arrow_udf("array<int>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = counter(spec.value)
        for batch in batches:
            yield list_array([own.counts(t) for t in texts_of(batch)])

    return df.withColumn(out, count(F.col(text).cast("string")))


def total_tokens(counts: Column | str) -> Column:
    """Tokens of the whole text."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    return F.coalesce(F.try_element_at(counts, F.lit(-1)), F.lit(0)).cast("bigint")


def longest_prefix(counts: Column | str, budget: Column | int) -> Column:
    """Characters of the longest prefix of at most ``budget`` tokens."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    budget = F.lit(budget) if isinstance(budget, int) else budget
    fitting = F.transform(counts, lambda c, i: F.when(c <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fitting), F.lit(0))
