"""Ranked lexical search against scoring every document."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from scrutin.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
# Made-up words; the first ones are far more frequent.
WORDS = ["the", "of", "É", "é", "and-so", "x", "Y", "zz", "漢字", "n0", "a_b", "rare", "Rarer"]


def terms(text):
    return TERM.findall((text or "").translate(SMALL))


def best_by_scoring_all(docs, queries, k):
    held = [(i, collections.Counter(terms(t))) for i, t in docs if terms(t)]
    count, total = len(held), sum(sum(c.values()) for _, c in held)
    df = collections.Counter(t for _, c in held for t in c)
    found = []
    for q, text in queries:
        scores = []
        for i, c in held:
            m = 50 + (50 * sum(c.values()) * count) // total
            scores.append((sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c), i))
        ranked = sorted((-s, i) for s, i in scores if s > 0)[:k]
        found += [(q, r + 1, i, -s) for r, (s, i) in enumerate(ranked)]
    return sorted(found)


@pytest.mark.parametrize("postings", [1_000_000, 40])
def test_equals_scoring_every_document(spark, monkeypatch, postings):
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", postings)
    draw = random.Random(3)
    text = lambda: " ".join(draw.choices(WORDS, weights=range(len(WORDS), 0, -1), k=draw.randrange(0, 30)))
    docs = [(i, text()) for i in range(150)] + [(200, None), (201, ""), (202, "the " * 5000), (203, "of of"), (203, "of of")]
    queries = [(i, text()) for i in range(12)] + [(20, None), (21, "unknown"), (22, "the the the")]
    docs_df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    found = lexical_search.search(docs_df, spark.createDataFrame(queries, "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == best_by_scoring_all(docs, queries, 7)


def test_pair_limits_never_fall_below_a_real_score():
    import numpy as np

    draw = np.random.default_rng(5)
    rows, codes = np.nonzero(draw.random((60, 8)) < 0.5)
    impacts = draw.integers(1, 100, len(rows))
    shard = lexical_search.Shard(rows, rows * 10, codes, impacts, 5)
    alone = shard._limits(list(range(8)))
    shard.intersect(list(range(8)))
    paired = shard._limits(list(range(8)))
    table = np.zeros((60, 8), dtype=int)
    table[rows, codes] = impacts
    real = np.append(table[:, ::-1].cumsum(axis=1)[:, ::-1].max(axis=0), 0)
    assert (real <= paired).all() and (paired <= alone).all() and paired[0] < alone[0]


def test_no_documents_or_no_queries(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a")], "doc_id long, item_id long, text string")
    for docs, queries in [(none, some), (some, none), (none, none)]:
        assert lexical_search.search(docs, queries).count() == 0
