"""BPE encoding and decoding of text columns.

Encoding speculates and verifies. Greedy longest match proposes the tokens of
every word not seen before; one vectorised compatibility test over all
adjacent pairs of the batch tells which proposals are the true encoding; only
the words that fail are merged step by step. Distinct pieces of text are
encoded once per process, so repeated words cost a dictionary lookup.

A null text encodes like an empty one: no tokens, and decodes to the empty
string. The strings of special tokens inside a text become those tokens.
"""

from __future__ import annotations

import functools
import heapq
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.llm.vocabulary import PIECE, WORD, Vocabulary, make_room, read_spec, vocabulary

# Distinct pieces of text kept encoded in each Python process (about 100 MB).
MEMO_PIECES = 400_000
# Characters of text whose new pieces are encoded together.
CHUNK_CHARS = 1_000_000
# Rows handed to Python at a time: whole texts can be long.
TEXTS_PER_BATCH = 1000


class Encoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.memo: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def propose(self, word: bytes) -> list[int]:
        """Tokens of ``word`` by greedy longest match."""
        ids, longest = self.vocab.ids, self.vocab.longest_from
        out, at, end = [], 0, len(word)
        while at < end:
            stop = min(end, at + longest.get(word[at : at + 2], 1))
            while (token := ids.get(word[at:stop])) is None:
                stop -= 1
            out.append(token)
            at = stop
        return out

    def merge(self, word: bytes) -> list[int]:
        """Tokens of ``word`` by merging its bytes, earliest-learned pair first."""
        merges = self.vocab.merges
        part: list[int | None] = [self.vocab.bytes[b] for b in word]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        queue = [(*merges[p], i, *p) for i, p in enumerate(zip(part, part[1:])) if p in merges]
        heapq.heapify(queue)
        # Entries are (rank, merged token, position, left, right); equal ranks
        # share the merged token, so the leftmost position comes first.
        while queue:
            _, whole, i, a, b = heapq.heappop(queue)
            j = after[i]
            if part[i] != a or j == len(part) or part[j] != b:
                continue
            part[i], part[j] = whole, None
            after[i] = after[j]
            if after[i] < len(part):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(part) and (pair := (part[left], part[right])) in merges:
                    heapq.heappush(queue, (*merges[pair], left, *pair))
        return [t for t in part if t is not None]

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Tokens of each word: proposed, verified together, merged where the proposal fails."""
        proposed = [self.propose(w) for w in words]
        flat = np.fromiter((t for p in proposed for t in p), dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), [len(p) for p in proposed])
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, at = np.unique(flat[inside] * len(self.vocab.content) + flat[inside + 1], return_inverse=True)
        fits = self.vocab.compatible(*np.divmod(pairs, len(self.vocab.content)))
        wrong = inside[~fits[at]]
        for i in np.unique(owner[wrong]).tolist():
            proposed[i] = self.merge(words[i])
        return proposed

    def _learn(self, pieces: set[str]) -> None:
        """Encode the pieces that the memo lacks."""
        new = pieces.difference(self.memo)
        if make_room(self.memo, len(new), MEMO_PIECES):
            new = pieces
        new = list(new)
        words = [WORD.findall(p) for p in new]
        unknown = set().union(*words).difference(self.words)
        if make_room(self.words, len(unknown), MEMO_PIECES):
            unknown = set().union(*words)
        unknown = list(unknown)
        for word, tokens in zip(unknown, self.encode_words([w.encode() for w in unknown])):
            self.words[word] = struct.pack(f"{len(tokens)}i", *tokens)
        find = self.words.__getitem__
        self.memo.update(zip(new, [b"".join(map(find, ws)) for ws in words]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        parts = [self._split(t) for t in texts]
        self._learn({p for part in parts for p in part if isinstance(p, str)} if self._marked(texts) else set().union(*parts))
        find = self.memo.__getitem__
        if self._marked(texts):
            found = [b"".join(p if isinstance(p, bytes) else find(p) for p in part) for part in parts]
        else:
            found = [b"".join(map(find, part)) for part in parts]
        return [np.frombuffer(f, dtype=np.int32) for f in found]

    def _marked(self, texts: list[str]) -> bool:
        return any(s in t for s in self.vocab.special for t in texts)

    def _split(self, text: str) -> list:
        """Pieces of a text; special tokens stand among them as the bytes of their id."""
        for content, token in self.vocab.special.items():
            if content in text:
                first, *rest = text.split(content)
                out = self._split(first)
                for r in rest:
                    out += [np.int32(token).tobytes(), *self._split(r)]
                return out
        return PIECE.findall(text)

    def decode(self, ids: np.ndarray) -> str:
        """Text of a sequence of token ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.vocab.content.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    return Encoder(vocabulary(spec))


def chunks(texts: list[str], size: int) -> Iterator[list[str]]:
    """Consecutive texts, cut where their total length passes ``size``."""
    start = total = 0
    for i, t in enumerate(texts):
        total += len(t)
        if total >= size:
            yield texts[start : i + 1]
            start, total = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def bound_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python in small batches, unless the session sets its own batch size."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":  # Spark's default
        spark.conf.set(key, str(TEXTS_PER_BATCH))


def texts_of(column: pa.Array) -> list[str]:
    return ["" if t is None else t for t in column.to_pylist()]


def list_array(rows: list[np.ndarray]) -> pa.Array:
    """An Arrow list column of int32 rows."""
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    flat = np.concatenate(rows) if rows else np.zeros(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=pa.int32()))


def encode_texts(df: DataFrame, text: str = "text", out: str = "ids", tokenizer: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """Add ``out``: the token ids (array of int) of column ``text``.

    Every row is kept with all its columns; a column named ``out`` is
    replaced. The tokenizer file is read where the plan is made, from
    ``folder`` or the folder in ``TOKENIZER_DIR``.
    """
    bound_batches(df.sparkSession)
    spec = df.sparkSession.sparkContext.broadcast(read_spec(folder, tokenizer))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(spec.value)
        for batch in batches:
            yield list_array([ids for chunk in chunks(texts_of(batch), CHUNK_CHARS) for ids in own.encode(chunk)])

    return df.withColumn(out, encode(F.col(text).cast("string")))


def decode_ids(df: DataFrame, ids: str = "ids", out: str = "decoded", tokenizer: str = "byte_bpe_50k.json", folder: str | None = None) -> DataFrame:
    """Add ``out``: the text of the token ids in column ``ids`` (null: empty text)."""
    bound_batches(df.sparkSession)
    spec = df.sparkSession.sparkContext.broadcast(read_spec(folder, tokenizer))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(spec.value)
        for batch in batches:
            flat, ends = batch.flatten().to_numpy(zero_copy_only=False), np.cumsum(batch.value_lengths().fill_null(0).to_numpy())
            yield pa.array([own.decode(flat[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())], type=pa.string())

    return df.withColumn(out, decode(F.col(ids).cast("array<int>")))
