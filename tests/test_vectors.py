"""Vector search and memory: brute-force checks, approximate recall, stream equals batch."""

from __future__ import annotations

import datetime
import functools
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from scrutin.sources.tables import read_table

EX_SCHEMA = (
    "exchange_id bigint, ts timestamp, session_id bigint, intent string, question string, response string, "
    "probe_vec array<float>, stored_vec array<float>"
)


def _d(a, b):
    a = np.asarray(a, dtype=np.float32).astype(np.float64)
    b = np.asarray(b, dtype=np.float32).astype(np.float64)
    return float(((a - b) ** 2).sum())


def _greedy_py(rows, threshold=0.30):
    kept = []
    for r in sorted(rows, key=lambda r: (r["ts"], r["exchange_id"])):
        if all(_d(r["probe_vec"], m["stored_vec"]) >= threshold for m in kept):
            kept.append(r)
    return kept


def _clustered(n, seed, width=8):
    """Made-up vectors in tight groups of about forty; more vectors mean more groups."""
    draw = np.random.default_rng(seed)
    centres = np.random.default_rng(1).normal(size=(n // 40, width))
    return centres[draw.integers(0, len(centres), n)] + draw.normal(size=(n, width)) * 0.01


def _write_chunks(spark, ex, folder, n):
    rows = ex.orderBy("exchange_id").collect()
    size = (len(rows) + n - 1) // n
    for i in range(n):
        chunk = rows[i * size : (i + 1) * size]
        spark.createDataFrame(chunk, ex.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_blocked_stream_emits_each_question_once(spark, odd_dir):
    from scrutin.plans import streams
    from scrutin.operators import routing as RT
    from scrutin.sources.rules import word_list

    out = streams.stream_blocked_questions(spark, odd_dir, location=tempfile.mkdtemp(prefix="blocked-"))
    rows = out.collect()
    assert len(rows) == len({r.question_id for r in rows})
    terms = word_list(read_table(spark, odd_dir, "word_rules"), "blocked")
    want = {r.question_id: r.matched_term for r in RT.flag_blocked(read_table(spark, odd_dir, "question_log"), terms).filter(F.col("blocked")).collect()}
    assert {r.question_id: r.matched_term for r in rows} == want
