"""Byte-level BPE vocabulary: its tokens, its merges, and which tokens can stand side by side.

Merging always joins the pair learned earliest, leftmost first. Two facts
follow and are used by the encoder and by the token counter:

* a sequence of tokens is the encoding of its text exactly when every two
  neighbours are *compatible*: encoding their joined text keeps the boundary
  between them;
* compatibility can be read off the two tokens' own merge trees, so it is
  tested for whole arrays of pairs at once.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import regex

NEVER = np.iinfo(np.int32).max

# White space as the split pattern below understands it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# A piece is a run of white space with the run of other characters after it.
# No token reaches across the end of a piece, so pieces are encoded separately.
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

# The published split pattern of byte-level BPE vocabularies.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_symbols() -> dict[str, int]:
    """Printable stand-ins of the 256 bytes in tokenizer files.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer file (its JSON text)."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        symbols = byte_symbols()
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        vocab = {t: i for t, i in model["model"]["vocab"].items() if t not in self.special}
        size = 1 + max([*vocab.values(), *self.special.values()])
        self.content: list[bytes] = [b""] * size
        for token, i in vocab.items():
            self.content[i] = as_bytes(token)
        for token, i in self.special.items():
            self.content[i] = token.encode()
        ids = {self.content[i]: i for i in vocab.values()}

        self.rank = np.full(size, -1, dtype=np.int32)
        self.left = np.arange(size, dtype=np.int64)
        self.right = np.arange(size, dtype=np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            a, b = ids[as_bytes(a)], ids[as_bytes(b)]
            whole = ids[self.content[a] + self.content[b]]
            self.merges.setdefault((a, b), (rank, whole))
            if self.rank[whole] < 0:
                self.rank[whole], self.left[whole], self.right[whole] = rank, a, b
        keys = np.array([a * size + b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(np.array([r for r, _ in self.merges.values()], dtype=np.int32)[order], NEVER)
        self._size = size

        # A token that its own text does not encode to can never be output.
        made = np.flatnonzero(self.rank >= 0)
        kept = self._boundary_holds(self.left[made], self.right[made], skip_first=True)
        lost = set(made[~kept].tolist())
        self.ids = {t: i for t, i in ids.items() if i not in lost and (len(t) == 1 or self.rank[i] >= 0)}
        self.bytes = [self.ids[bytes([b])] for b in range(256)]
        self.longest_from: dict[bytes, int] = {}
        self.longest_to: dict[bytes, int] = {}
        for token in self.ids:
            for table, key in ((self.longest_from, token[:2]), (self.longest_to, token[-2:])):
                table[key] = max(table.get(key, 1), len(token))

    def _merge_rank(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        keys = x * self._size + y
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._ranks[at], NEVER)

    def _boundary_holds(self, left: np.ndarray, right: np.ndarray, skip_first: bool) -> np.ndarray:
        """True where no merge ever crosses the boundary while both tokens form.

        Runs time backwards: the later-made of the two edge parts is taken
        apart until both are single bytes. A merge of the two parts present
        together crosses the boundary if it comes before the merges that used
        them up; on equal rank the leftmost merge goes first.
        """
        holds = np.ones(len(left), dtype=bool)
        at = np.arange(len(left))
        x, y = left.astype(np.int64), right.astype(np.int64)
        until_x = np.full(len(left), NEVER, dtype=np.int32)
        until_y = until_x.copy()
        while len(at):
            if not skip_first:
                merge = self._merge_rank(x, y)
                crossed = (merge < until_x) & (merge <= until_y)
                holds[at[crossed]] = False
            else:
                crossed, skip_first = np.zeros(len(at), dtype=bool), False
            rank_x, rank_y = self.rank[x], self.rank[y]
            go = ~crossed & ((rank_x >= 0) | (rank_y >= 0))
            at, x, y, rank_x, rank_y = at[go], x[go], y[go], rank_x[go], rank_y[go]
            later_x = rank_x > rank_y
            until_x = np.where(later_x, rank_x, until_x[go])
            until_y = np.where(later_x, until_y[go], rank_y)
            x, y = np.where(later_x, self.right[x], x), np.where(later_x, y, self.left[y])
        return holds

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each token of ``left`` may be followed by the one of ``right`` within a word."""
        return self._boundary_holds(left, right, skip_first=False)


def read_spec(path: str | None, name: str) -> str:
    """JSON text of tokenizer file ``name`` in folder ``path`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(path or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def vocabulary(spec: str) -> Vocabulary:
    """The vocabulary of a tokenizer file, built once in each Python process."""
    return Vocabulary(spec)


def make_room(memo: dict, coming: int, limit: int) -> bool:
    """Empty ``memo`` if ``coming`` more entries would pass ``limit``, so that its memory stays bounded."""
    full = len(memo) > 0 and len(memo) + coming > limit
    if full:
        memo.clear()
    return full
