"""SentencePiece encoding and decoding of text columns with a BPE piece vocabulary.

The vocabulary marks white space: every space is part of a piece, and no piece
goes on after the word that follows its spaces. A text therefore falls into
*chunks*, each a run of spaces with the word after it, that are segmented
independently. Of every Arrow batch a table of the distinct chunks is built;
each of them is segmented once, and the ids are joined back to the texts by
the chunks' positions. Splitting, the table and the join run on whole arrays.
A Python process keeps the chunks it has segmented, up to a bound.

A null text encodes like an empty one: no pieces, only the end id if asked for,
and null ids decode to the empty string. Strings like ``</s>`` inside a text
are ordinary text. Characters without a piece become one piece for each byte.
"""

from __future__ import annotations

import functools
import heapq
import math
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.llm.bpe import bound_batches
from scrutin.llm.vocabulary import make_room

# The character that stands for a space in piece vocabularies.
MARK = "▁"
SPACE = ord(" ")

# Segmented chunks kept in each Python process (about 100 MB).
MEMO_CHUNKS = 400_000
# Longest chunk whose pairs are simply searched for the best one; longer ones keep them in a heap.
SHORT_CHUNK = 48


@dataclass(frozen=True)
class Pieces:
    """A piece vocabulary: each piece with spaces for marks, its score, and the byte and end ids."""

    text: list[str]
    score: list[float]
    byte_ids: list[int]
    hidden: frozenset[int]
    end: int


def read_pieces(path: str) -> Pieces:
    """Vocabulary of a SentencePiece BPE model file that leaves its input as it is.

    Raises ``ValueError`` where chunks could not be segmented on their own: a
    piece holds a mark after another character, or the model rewrites texts.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    text = [model.id_to_piece(i).replace(MARK, " ") for i in ids]
    if any(" " in t.lstrip(" ") for t in text):
        raise ValueError("pieces of this vocabulary cross the start of a word")
    sample = " ﬁ  ① A "
    if model.decode(model.encode(sample)) != sample or model.encode("a")[:1] == model.encode(" a")[:1]:
        raise ValueError("this vocabulary rewrites its input")
    byte_ids = [i for i in ids if model.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError("this vocabulary has no pieces for single bytes")
    special = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)]
    return Pieces(text, [model.get_score(i) for i in ids], byte_ids, frozenset(special), model.eos_id())


class Segmenter:
    """Encodes and decodes arrays of texts with one vocabulary."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        left_out = pieces.hidden.union(pieces.byte_ids)
        self.ids = {t: i for i, t in enumerate(pieces.text) if i not in left_out}
        self.cost = {t: -pieces.score[i] for t, i in self.ids.items()}
        content = [b"" if i in pieces.hidden else t.encode() for i, t in enumerate(pieces.text)]
        # At the start of a text, a piece loses the space that encoding put there.
        opening = [c.removeprefix(b" ") for c in content]
        for byte, i in enumerate(pieces.byte_ids):
            content[i] = opening[i] = bytes([byte])
        self.content = pa.array(content + opening, type=pa.large_binary())
        self.memo: dict[str, bytes] = {}

    def segment(self, chunk: str) -> list[int]:
        """Ids of one chunk: neighbours whose joined text is the best-scored piece merge first, leftmost on ties."""
        parts = self._merge_short(chunk) if len(chunk) <= SHORT_CHUNK else self._merge_long(chunk)
        out: list[int] = []
        for p in parts:
            if (found := self.ids.get(p)) is not None:
                out.append(found)
            else:
                out += [self.pieces.byte_ids[b] for b in p.encode()]
        return out

    def _merge_short(self, chunk: str) -> list[str]:
        parts, find = list(chunk), self.cost.get
        costs = [find(chunk[i : i + 2], math.inf) for i in range(len(chunk) - 1)]
        while costs and (best := min(costs)) < math.inf:
            i = costs.index(best)
            parts[i] += parts.pop(i + 1)
            del costs[i]
            if i < len(costs):
                costs[i] = find(parts[i] + parts[i + 1], math.inf)
            if i:
                costs[i - 1] = find(parts[i - 1] + parts[i], math.inf)
        return parts

    def _merge_long(self, chunk: str) -> list[str]:
        part: list[str | None] = list(chunk)
        end = len(part)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue: list[tuple[float, int, str, int]] = []

        def offer(i: int, j: int) -> None:
            whole = part[i] + part[j]
            if whole in self.cost:
                heapq.heappush(queue, (self.cost[whole], i, whole, j))

        for i in range(end - 1):
            offer(i, i + 1)
        while queue:
            _, i, whole, j = heapq.heappop(queue)
            if part[i] is None or part[j] is None or after[i] != j or len(part[i]) + len(part[j]) != len(whole):
                continue
            part[i], part[j] = whole, None
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
        return [p for p in part if p is not None]

    def _table(self, chunks: list[str]) -> pa.ListArray:
        """The ids of every distinct chunk, as rows of an Arrow list array."""
        new = [c for c in chunks if c not in self.memo]
        if make_room(self.memo, len(new), MEMO_CHUNKS):
            new = chunks
        for c in new:
            self.memo[c] = struct.pack(f"{len(ids := self.segment(c))}i", *ids)
        return rows_array([self.memo[c] for c in chunks])

    def encode(self, texts: pa.Array, end: bool) -> pa.Array:
        """Token ids of every text, with the end id after them if ``end``."""
        marked = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), MARK, " ")
        # A word at the start of a text is marked like any other.
        empty = pa.scalar("", pa.large_string())
        marked = pc.if_else(pc.equal(marked, empty), marked, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), marked, empty))
        if isinstance(marked, pa.ChunkedArray):
            marked = marked.combine_chunks()
        starts, data = offsets_of(marked), marked.buffers()[2]
        raw = np.frombuffer(data, dtype=np.uint8)[: starts[-1]] if data else np.zeros(0, dtype=np.uint8)
        # A chunk begins at each text and at each space that follows another character.
        first = raw == SPACE
        first[1:] &= raw[:-1] != SPACE
        first[starts[:-1][starts[:-1] < len(raw)]] = True
        cuts = np.append(np.flatnonzero(first), len(raw)).astype(np.int64)
        chunks = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data or pa.py_buffer(b"")).dictionary_encode()
        found = self._table(chunks.dictionary.to_pylist()).take(chunks.indices)
        ids, ends = found.flatten().to_numpy(), np.append(0, np.cumsum(found.value_lengths().to_numpy(), dtype=np.int64))
        bounds = ends[np.searchsorted(cuts, starts)]
        if end:
            ids, bounds = np.insert(ids, bounds[1:], self.pieces.end), bounds + np.arange(len(bounds))
        return pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(ids, type=pa.int32())).cast(pa.list_(pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Text of every row of ids; control ids add nothing, bytes that are not UTF-8 become U+FFFD each."""
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        rows = np.append(0, np.cumsum(lengths, dtype=np.int64))
        flat = ids.flatten().to_numpy(zero_copy_only=False).copy()
        flat[rows[:-1][lengths > 0]] += len(self.pieces.text)
        taken = self.content.take(pa.array(flat, type=pa.int32()))
        bounds = offsets_of(taken)[rows]
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), taken.buffers()[2]])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([repaired(t) for t in texts.to_pylist()], type=pa.string())


def offsets_of(texts: pa.Array) -> np.ndarray:
    """Byte offsets of a large string or binary array."""
    if not len(texts):
        return np.zeros(1, dtype=np.int64)
    return np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]


def rows_array(rows: list[bytes]) -> pa.ListArray:
    """Rows of packed ids as an Arrow list array."""
    offsets = np.zeros(len(rows) + 1, dtype=np.int32)
    np.cumsum([len(r) // 4 for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), dtype=np.int32)))


def repaired(raw: bytes) -> str:
    """The text of ``raw`` with U+FFFD for every byte that belongs to no character."""
    return "".join("�" if 0xDC80 <= ord(c) <= 0xDCFF else c for c in raw.decode("utf-8", "surrogateescape"))


@functools.lru_cache(maxsize=2)
def segmenter(holder) -> Segmenter:
    """The segmenter of a broadcast vocabulary, built once in each Python process."""
    return Segmenter(holder.value)


def encode_pieces(df: DataFrame, text: str = "text", out: str = "ids", end: bool = True, model: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """Add ``out``: the piece ids (array of int) of column ``text``, closed by the end id if ``end``.

    Every row is kept with all its columns; a column named ``out`` is
    replaced. The model file is read where the plan is made, from ``folder``
    or the folder in ``TOKENIZER_DIR``.
    """
    bound_batches(df.sparkSession)
    pieces = broadcast_pieces(df, model, folder)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = segmenter(pieces)
        for batch in batches:
            yield own.encode(batch, end)

    return df.withColumn(out, encode(F.col(text).cast("string")))


def decode_pieces(df: DataFrame, ids: str = "ids", out: str = "decoded", model: str = "piece_bpe_32k.model", folder: str | None = None) -> DataFrame:
    """Add ``out``: the text of the piece ids in column ``ids`` (null: empty text)."""
    bound_batches(df.sparkSession)
    pieces = broadcast_pieces(df, model, folder)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = segmenter(pieces)
        for batch in batches:
            yield own.decode(batch)

    return df.withColumn(out, decode(F.col(ids).cast("array<int>")))


def broadcast_pieces(df: DataFrame, model: str, folder: str | None):
    return df.sparkSession.sparkContext.broadcast(read_pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], model)))
