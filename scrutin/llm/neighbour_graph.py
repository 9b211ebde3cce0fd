"""Approximate nearest neighbours: a graph built by NN-descent, searched greedily.

A neighbour of a neighbour is likely a neighbour. Starting from rough guesses,
every round joins each vector's neighbours, in both directions, with their
vectors, compares them with one another, and keeps each one's nearest. Rounds
end when few links change. A query walks the graph from a few entries: it
follows the links of the nearest vectors found so far until none of them leads
anywhere nearer.

All distances are Euclidean, measured on the original vectors in double
precision, with ties to smaller ids. Equal vectors are one vertex, whatever number of rows shares them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrutin.llm.vector_rows import distinct_vectors
from scrutin.session import scratch_path

# Links kept per vertex, and how many a vertex is offered by one neighbour.
LINKS, OFFERED = 24, 8
# Vertices whose neighbourhoods are compared in one task; random groupings at the start, and their size.
TOGETHER, GROUPINGS, GUESSED = 2048, 4, 1024
# Rounds end when at most this share of the links is new.
ROUNDS, SETTLED = 8, 0.1
# Search: nearest vertices remembered, those followed in one round, and where strangers start.
BEAM, FOLLOWED, ENTRIES = 256, 64, 8

EDGES = "node bigint, near bigint, distance double"


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _codes(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.float32).reshape(len(column), -1)


def _nearest(edges: DataFrame) -> DataFrame:
    """The nearest LINKS of each node."""
    best = edges.groupBy("node", "near").agg(F.min("distance").alias("distance"))
    order = Window.partitionBy("node").orderBy("distance", "near")
    return best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= LINKS).drop("place")


def _edges(node: list, near: list, distance: list) -> pd.DataFrame:
    join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
    return pd.DataFrame({"node": join(node, np.int64), "near": join(near, np.int64), "distance": join(distance, np.float64)})


def _squares(x: np.ndarray) -> np.ndarray:
    """Squared distances between all rows, infinite from each to itself."""
    x = x.astype(np.float64)
    x -= np.median(x, axis=0)  # small differences far from zero keep their digits
    own = (x * x).sum(axis=1)
    far = np.maximum(own[:, None] + own[None, :] - 2 * (x @ x.T), 0)
    np.fill_diagonal(far, np.inf)
    return far


def _guess(rows: pd.DataFrame) -> pd.DataFrame:
    """The nearest vertices within a random group."""
    far, ids = _squares(_codes(rows["code"])), rows["node"].to_numpy()
    take = min(LINKS // 2, len(ids) - 1)
    if take < 1:
        return _edges([], [], [])
    top = np.argpartition(far, take - 1, axis=1)[:, :take]
    return _edges([np.repeat(ids, take)], [ids[top].ravel()], [np.take_along_axis(far, top, 1).ravel()])


def _introduce(rows: pd.DataFrame) -> pd.DataFrame:
    """For each centre, its neighbours' nearest fellow neighbours."""
    rows = rows.sort_values("centre", kind="stable")
    codes, ids, limits = _codes(rows["code"]), rows["node"].to_numpy(), rows["farthest"].to_numpy()
    starts = np.flatnonzero(np.append(True, np.diff(rows["centre"].to_numpy()) != 0)).tolist()
    node, near, distance = [], [], []
    for a, b in zip(starts, [*starts[1:], len(rows)]):
        take = min(OFFERED, b - a - 1)
        if take < 1:
            continue
        far = _squares(codes[a:b])
        top = np.argpartition(far, take - 1, axis=1)[:, :take]
        found = np.take_along_axis(far, top, 1)
        closer = found < limits[a:b, None]
        node.append(np.repeat(ids[a:b], closer.sum(axis=1)))
        near.append(ids[a:b][top[closer]])
        distance.append(found[closer])
    return _edges(node, near, distance).drop_duplicates(["node", "near"])


def build_graph(nodes: DataFrame) -> DataFrame:
    """``node, near, distance``: about the LINKS nearest vertices of each in ``node, code``."""
    count = nodes.count()
    groups = max(1, -(-count // TOGETHER))
    # Random groups link every part of the data with every other.
    random = nodes.withColumn("grouping", F.explode(F.sequence(F.lit(1), F.lit(GROUPINGS))))
    random = random.withColumn("group", F.pmod(F.xxhash64("grouping", "node"), F.lit(max(1, -(-count // GUESSED)))))
    graph = _stored(_nearest(random.groupBy("grouping", "group").applyInPandas(_guess, EDGES)), "graph")
    for _ in range(ROUNDS):
        forward = graph.select(F.col("node").alias("centre"), F.col("near").alias("node"), "distance")
        back = graph.select(F.col("near").alias("centre"), "node", "distance")
        # A vertex near to very many others meets its nearest ones; the rest still meet it.
        order = Window.partitionBy("centre").orderBy("distance", "node")
        back = back.withColumn("place", F.row_number().over(order)).where(F.col("place") <= LINKS).drop("place")
        around = forward.unionByName(back).select("centre", "node").distinct().join(nodes, "node")
        # Only a link shorter than a vertex's longest is worth offering.
        farthest = graph.groupBy("node").agg(F.when(F.count(F.lit(1)) == LINKS, F.max("distance")).otherwise(float("inf")).alias("farthest"))
        around = around.join(farthest, "node")
        around = around.withColumn("group", F.pmod(F.xxhash64("centre"), F.lit(groups)))
        offered = around.groupBy("group").applyInPandas(_introduce, EDGES)
        new = _stored(_nearest(graph.unionByName(offered)), "graph")
        changed = new.join(graph, ["node", "near"], "left_anti").count()
        graph = new
        if changed <= SETTLED * count * LINKS:
            break
    return graph


def euclidean(a: Column | str, b: Column | str) -> Column:
    """Euclidean distance of two arrays of floats, in double precision."""
    squares = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def nearest_vectors(queries: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` nearest items of each query.

    Both tables have ``id`` (bigint) and ``vec`` (array of float, all of one
    length, without nulls). An item with the query's id is never its result.
    """

    @F.pandas_udf("binary")
    def code(vecs: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(v, dtype=np.float32).tobytes() for v in vecs])

    stored = distinct_vectors(items, k + 1).select(F.element_at("ids", 1).alias("node"), "ids", "vec", code("vec").alias("code"))
    stored = _stored(stored, "vertices")
    graph = build_graph(stored.select("node", "code"))
    links = _stored(graph.select("node", "near").union(graph.select("near", "node")).distinct(), "links")

    asked = queries.select(F.col("id").alias("query_id"), F.col("vec").alias("asked")).distinct()
    asked = _stored(asked.withColumn("asked_code", code("asked")), "queries")
    entries = stored.orderBy(F.xxhash64("node")).limit(ENTRIES).select("node")
    # A query that is itself stored starts at its own vertex, any other at the entries.
    own = asked.join(stored.select("node", "vec"), F.col("asked") == F.col("vec"), "left").select("query_id", "node")
    starts = [r[0] for r in entries.collect()]
    begin = own.withColumn("node", F.explode(F.array_compact(F.array_append(F.array(*[F.lit(s) for s in starts]).cast("array<bigint>"), F.col("node"))))).distinct()

    @F.pandas_udf("double")
    def apart(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(((_codes(a).astype(np.float64) - _codes(b)) ** 2).sum(axis=1) if len(a) else np.zeros(0))

    def measured(pairs: DataFrame) -> DataFrame:
        met = pairs.join(stored.select("node", "code"), "node").join(asked.select("query_id", "asked_code"), "query_id")
        return met.select("query_id", "node", apart("asked_code", "code").alias("score"), F.lit(False).alias("followed"))

    order = Window.partitionBy("query_id").orderBy("score", "node")
    state = _stored(measured(begin), "walk")
    while True:
        open_place = F.row_number().over(Window.partitionBy("query_id", "followed").orderBy("score", "node"))
        marked = state.withColumn("now", ~F.col("followed") & (open_place <= FOLLOWED))
        found = marked.where("now").select("query_id", "node").join(links, "node").select("query_id", F.col("near").alias("node")).distinct()
        found = found.join(state.select("query_id", "node"), ["query_id", "node"], "left_anti")
        known = marked.select("query_id", "node", "score", (F.col("followed") | F.col("now")).alias("followed"))
        kept = known.unionByName(measured(found)).withColumn("place", F.row_number().over(order)).where(F.col("place") <= BEAM)
        state = _stored(kept.drop("place"), "walk")
        if state.where(~F.col("followed")).isEmpty():
            break
    rows = state.select("query_id", "node").join(stored.select("node", "ids", "vec"), "node").join(asked, "query_id")
    rows = rows.select("query_id", euclidean("asked", "vec").alias("score"), F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
