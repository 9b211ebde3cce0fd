"""Near-duplicate documents by SimHash fingerprints, linked through a vantage-point tree.

A fingerprint has one bit for each bit of the shingle hashes: set if over half
of the document's shingles have it set. Two documents are linked if their
fingerprints differ in few bits, and groups are the connected documents.

Linked pairs are found exactly. A vantage-point tree splits the fingerprints by
their Hamming distance to chosen points, into shards. By the triangle
inequality a fingerprint can only have links in shards whose boundary it is
within the allowed distance of, and it is compared with those alone. A shard
returns a tree of links rather than all pairs, so large groups of near copies
stay small.

Words are separated by ASCII white space and compared with A-Z in lower case.
A text with fewer words than a shingle is one shingle; a null text or one
without words has fingerprint 0 and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrutin.llm.bpe import bound_batches, texts_of
from scrutin.llm.components import connected_components
from scrutin.session import ensure_checkpoint_dir

SEED = 42
# Fingerprints the tree is planned on, and how many a shard should hold.
SAMPLE = 50_000
SHARD = 8192
# A split is given up when more than this share of points would go to both sides.
MOST_SHARED = 0.8


def fingerprint_text(text: str, shingle: int) -> int:
    """The fingerprint of one text, as a signed 64-bit number."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    width, digest = min(shingle, len(words)), xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip([0, *[e + 1 for e in ends]], ends[width - 1 :])], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """SimHash of a text column over shingles of ``shingle`` words (bigint)."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(t, shingle) for t in texts_of(texts)], type=pa.int64())

    return simhash(F.col(text) if isinstance(text, str) else text)


def plan_tree(sample: np.ndarray, shards: int, bits: int) -> list[tuple[int, int, int, int]]:
    """A vantage-point tree over sampled fingerprints: (point, radius, inner, outer) per node.

    ``inner`` and ``outer`` are node numbers, or ``-1 - shard`` for a shard.
    Points within the radius lie inside. Of a few candidate points the one
    whose median radius puts the fewest others near the boundary is taken.
    """
    nodes: list[tuple[int, int, int, int]] = []
    leaf = max(2.0, len(sample) / max(1, shards))
    count = 0

    def grow(points: np.ndarray) -> int:
        nonlocal count
        best = None
        if len(points) > leaf:
            for i in np.linspace(0, len(points) - 1, 16).astype(int):
                far = np.bitwise_count(points ^ points[i])
                radius = int(np.median(far))
                if far.max() == radius:
                    radius -= 1
                shared = float(np.mean((far > radius - bits) & (far <= radius + bits)))
                if best is None or shared < best[0]:
                    best = shared, int(points[i]), radius, far <= radius
        if best is None or best[0] > MOST_SHARED or best[3].all() or not best[3].any():
            count += 1
            return -count
        at = len(nodes)
        nodes.append((0, 0, 0, 0))
        nodes[at] = (best[1], best[2], grow(points[best[3]]), grow(points[~best[3]]))
        return at

    grow(sample)
    return nodes


def shards_of(prints: np.ndarray, nodes: list[tuple[int, int, int, int]], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, shard, at home) of every fingerprint in its own shard and those it must visit.

    Of two linked fingerprints on both sides of a boundary, the outer one
    visits the inner side; a visitor goes wherever a link can be.
    """
    out = []
    todo = [(0 if nodes else -1, np.arange(len(prints)), np.ones(len(prints), dtype=bool))]
    while todo:
        node, at, home = todo.pop()
        if node < 0:
            out.append((at, np.full(len(at), -1 - node), home))
            continue
        point, radius, inner, outer = nodes[node]
        far = np.bitwise_count(prints[at] ^ np.uint64(point)).astype(np.int16)
        inside = far <= radius
        goes_in = inside | (far <= radius + bits)
        goes_out = np.where(home, ~inside, far > radius - bits)
        todo.append((inner, at[goes_in], (home & inside)[goes_in]))
        todo.append((outer, at[goes_out], home[goes_out]))
    return tuple(np.concatenate(x) for x in zip(*out))


def link_shard(prints: np.ndarray, home: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a shard that chains of near ones connect.

    Compares every resident with the residents after it and with all visitors.
    Each linked fingerprint is returned once, with the first of its group.
    """
    order = np.argsort(~home, kind="stable")
    prints, residents = prints[order], int(home.sum())
    group = np.arange(len(prints))
    for i in range(residents):
        near = np.flatnonzero(np.bitwise_count(prints[i + 1 :] ^ prints[i]) <= bits)
        if len(near):
            met = np.unique(np.append(group[near + i + 1], group[i]))
            if len(met) > 1:
                group[np.isin(group, met[1:])] = met[0]
    linked = np.flatnonzero(group != np.arange(len(prints)))
    return prints[linked], prints[group[linked]]


def link_fingerprints(prints: DataFrame, bits: int = 2, sample: int = SAMPLE, shard: int = SHARD) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of column ``print`` differing in at most ``bits`` bits."""
    total = prints.count()
    picked = prints.orderBy(F.xxhash64(F.lit("sample"), "print")).limit(sample) if total > sample else prints
    points = np.array([r[0] for r in picked.collect()], dtype=np.int64).view(np.uint64)
    nodes = plan_tree(np.sort(points), -(-total // shard), bits)

    @F.arrow_udf("array<struct<shard:int,home:boolean>>")
    def visits(column: pa.Array) -> pa.Array:
        at, number, home = shards_of(column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), nodes, bits)
        order = np.argsort(at, kind="stable")
        offsets = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(column)))]).astype(np.int32)
        items = pa.StructArray.from_arrays([pa.array(number[order].astype(np.int32)), pa.array(home[order])], ["shard", "home"])
        return pa.ListArray.from_arrays(pa.array(offsets), items)

    sent = prints.select("print", F.inline(visits("print")))
    # A shard that cannot be split further is dealt out in blocks, each pair of blocks once.
    blocks = sent.where("home").groupBy(F.col("shard").alias("_shard")).agg(F.ceil(F.count(F.lit(1)) / F.lit(4 * shard)).cast("int").alias("_blocks"))
    sent = sent.join(blocks, sent["shard"] == blocks["_shard"])
    own = F.pmod(F.xxhash64("print"), F.col("_blocks")).cast("int")
    first = F.when(F.col("home"), own).otherwise(F.lit(0))
    sent = sent.select("print", "shard", "home", own.alias("_own"), F.explode(F.sequence(first, F.col("_blocks") - 1)).alias("block"))
    sent = sent.select("print", "shard", "block", (F.col("home") & (F.col("_own") == F.col("block"))).alias("home"))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = link_shard(rows["print"].to_numpy(np.int64).view(np.uint64), rows["home"].to_numpy(bool), bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return sent.groupBy("shard", "block").applyInPandas(links, "a bigint, b bigint")


def _grouped(df: DataFrame, id: str, text: str, shingle: int, bits: int) -> DataFrame:
    """``id, text_hash, print, root`` per row; rows of one ``root`` are near copies."""
    ensure_checkpoint_dir(df.sparkSession)
    bound_batches(df.sparkSession)
    rows = df.select(F.col(id).alias("id"), F.xxhash64(F.lit(0), text).alias("text_hash"), fingerprint(text, shingle).alias("print")).checkpoint()
    roots = connected_components(link_fingerprints(rows.select("print").distinct(), bits))
    return rows.join(roots, rows["print"] == roots["node"], "left").select("id", "text_hash", "print", F.coalesce("root", "print").alias("root"))


def near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 2) -> DataFrame:
    """``<id>, fingerprint, component_id``, one row per input row.

    ``fingerprint`` is written as 16 hexadecimal digits; ``component_id`` is the
    smallest id of the group, null only if all its ids are null.
    """
    rows = _grouped(df, id, text, shingle, bits)
    first = rows.groupBy(F.col("root").alias("_root")).agg(F.min("id").alias("component_id"))
    joined = rows.join(first, rows["root"] == first["_root"])
    return joined.select(F.col("id").alias(id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(df: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 2) -> DataFrame:
    """``df`` with one row of each group of near copies: the one with the smallest id."""
    rows = _grouped(df, id, text, shingle, bits)
    kept = rows.groupBy("root").agg(F.min(F.struct("id", "text_hash")).alias("_kept")).select("_kept.*")
    own = df.withColumn("_text_hash", F.xxhash64(F.lit(0), text))
    found = own.join(kept, own[id].eqNullSafe(kept["id"]) & (own["_text_hash"] == kept["text_hash"]), "left_semi")
    # Rows repeated exactly share id and text; one of them stays.
    again = Window.partitionBy(id, "_text_hash").orderBy(F.lit(0))
    return found.withColumn("_again", F.row_number().over(again)).where("_again = 1").select(*df.columns)
