"""Exact search for the highest inner products through an M-tree.

One more coordinate makes all vectors equally long; the highest inner product is
then the smallest distance, and the triangle inequality holds. Vectors are
routed to shards around chosen centres, and each shard keeps its vectors in
pages: a page stores its centre, its covering radius and its distance to the
shard's centre, and every vector its distance to the page's centre.

A query first searches the shard it is closest to. The score it reaches there
rules out every shard, page and vector whose stored distances prove that it
cannot do better; what remains is searched, most promising page first.

Scores are integers and exact. Ties go to smaller ids. Equal vectors are stored
once, whatever number of rows shares them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrutin.llm.vector_rows import distinct_vectors
from scrutin.session import scratch_path

# Vectors a shard and a page should hold, and shard centres at most.
SHARD, PAGE, CENTRES = 8192, 256, 1024
# Queries searched side by side in a shard.
TOGETHER = 512
# Queries that meet a shard in one task at most.
QUERIES = 65_536

PAGES = "shard int, block int, centre array<double>, radius double, from_shard double, ids array<array<bigint>>, vecs array<bigint>, from_page array<double>"


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in column]) if len(column) else np.zeros((0, 1))


def lengthen(vecs: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the coordinate that gives each the squared length ``longest``."""
    return np.column_stack([vecs, np.sqrt(np.maximum(longest - (vecs * vecs).sum(axis=1), 0))])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def build_pages(points: np.ndarray, size: int, seed: int = 0) -> list[np.ndarray]:
    """Positions of points in pages of at most ``size``, near ones together."""
    rng, todo, done = np.random.default_rng(seed), [np.arange(len(points))], []
    while todo:
        at = todo.pop()
        if len(at) <= size:
            done.append(at)
            continue
        # Split between two far-apart points, at the median.
        a = points[at[distances(points[at], points[rng.choice(at)][None])[:, 0].argmax()]]
        far = distances(points[at], a[None])[:, 0]
        b = points[at[far.argmax()]]
        order = at[np.argsort(far - distances(points[at], b[None])[:, 0], kind="stable")]
        todo += [order[: len(at) // 2], order[len(at) // 2 :]]
    return done


def search_pages(queries: np.ndarray, own_ids: np.ndarray, floor: np.ndarray, pages: pd.DataFrame, to_shard: np.ndarray, longest: float, k: int) -> list[tuple]:
    """(query id, item id, score) of the ``k`` best items in these pages for each query, if they reach its ``floor``.

    One more vector than ``k`` is kept while searching, since the query's own row does not count.
    """
    size, most = queries.shape[1], k + 1
    probe = np.column_stack([queries, np.zeros(len(queries))])
    squares = (queries * queries).sum(axis=1)
    # The farthest a vector may be and still reach a score, with room for rounding.
    reach = lambda score: np.sqrt(np.maximum(squares + longest - 2 * score, 0)) * (1 + 1e-9) + 1e-6
    best = np.full((len(queries), most), -np.inf)
    first = np.full((len(queries), most), np.iinfo(np.int64).max)
    where = np.zeros((len(queries), most, 2), dtype=np.int64)
    centres, radius = _matrix(pages["centre"]), pages["radius"].to_numpy()
    # Stored distances first: no page centre is compared that they rule out.
    near = np.abs(to_shard[:, None] - pages["from_shard"].to_numpy()[None, :]) - radius[None, :] <= reach(floor)[:, None]
    to_page = np.full(near.shape, np.inf)
    for j in range(len(pages)):
        at = np.flatnonzero(near[:, j])
        to_page[at, j] = distances(probe[at], centres[j][None])[:, 0]
    for j in np.argsort((to_page - radius).min(axis=0), kind="stable"):
        limit = reach(np.maximum(floor, best[:, -1]))
        at = np.flatnonzero(to_page[:, j] - radius[j] <= limit)
        if not len(at):
            continue
        # Entries lie by distance to the page's centre: only a band can be near enough.
        stored = np.asarray(pages["from_page"].iloc[j])
        low = np.searchsorted(stored, (to_page[at, j] - limit[at]).min(), side="left")
        high = np.searchsorted(stored, (to_page[at, j] + limit[at]).max(), side="right")
        if low >= high:
            continue
        vecs = np.asarray(pages["vecs"].iloc[j], dtype=np.float64).reshape(-1, size)[low:high]
        ids = np.array([x[0] for x in pages["ids"].iloc[j][low:high]], dtype=np.int64)
        by_id = np.argsort(ids, kind="stable")
        scores = queries[at] @ vecs[by_id].T
        top = np.argsort(-scores, axis=1, kind="stable")[:, :most]
        both = np.concatenate([best[at], np.take_along_axis(scores, top, axis=1)], axis=1)
        names = np.concatenate([first[at], ids[by_id][top]], axis=1)
        places = np.concatenate([where[at], np.stack([np.full_like(top, j), by_id[top] + low], axis=2)], axis=1)
        order = np.lexsort((names, -both), axis=-1)[:, :most]
        best[at], first[at] = np.take_along_axis(both, order, axis=1), np.take_along_axis(names, order, axis=1)
        where[at] = np.take_along_axis(places, order[:, :, None], axis=1)
    found = []
    for q in range(len(queries)):
        rows = [
            (-int(score), int(i))
            for score, (page, entry) in zip(best[q], where[q])
            if np.isfinite(score) and score >= floor[q]
            for i in pages["ids"].iloc[page][entry]
            if i != own_ids[q]
        ]
        found += [(int(own_ids[q]), i, -score) for score, i in sorted(rows)[:k]]
    return found


def top_inner_products(queries: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` items with the highest inner product for each query.

    Both tables have ``id`` (bigint) and ``vec`` (array of bigint, all of one
    length, without nulls). An item with the query's id is never its result. A
    query with fewer candidates gets them all; without items the result is empty.
    """
    spark = items.sparkSession
    path = scratch_path(spark, "distinct-vectors")
    distinct_vectors(items, k + 1).write.parquet(path)
    stored = spark.read.parquet(path)
    square = F.aggregate("vec", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, longest = stored.agg(F.count(F.lit(1)), F.coalesce(F.max(square), F.lit(0.0))).first()
    number = max(1, min(CENTRES, -(-count // SHARD)))
    chosen = stored.orderBy(F.xxhash64("vec")).limit(number).select("vec").collect()
    if not chosen:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    centres = lengthen(np.array([r[0] for r in chosen], dtype=np.float64), longest)

    @F.pandas_udf("shard int, distance double")
    def nearest(vecs: pd.Series) -> pd.DataFrame:
        far = distances(lengthen(_matrix(vecs), longest), centres)
        return pd.DataFrame({"shard": far.argmin(axis=1).astype(np.int32), "distance": far.min(axis=1)})

    placed = stored.withColumn("near", nearest("vec")).select("ids", "vec", "near.*")
    # At most CENTRES rows: how far each shard reaches, and in how many blocks it is stored.
    shards = placed.groupBy("shard").agg(F.max("distance").alias("radius"), F.ceil(F.count(F.lit(1)) / (4 * SHARD)).cast("int").alias("blocks")).toPandas()
    radius, blocks = np.full(len(centres), -np.inf), np.ones(len(centres), dtype=int)
    radius[shards["shard"]], blocks[shards["shard"]] = shards["radius"], shards["blocks"]
    split = F.element_at(F.array(*[F.lit(int(b)) for b in blocks]), F.col("shard") + 1)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        shard, block = int(rows["shard"].iloc[0]), int(rows["block"].iloc[0])
        vecs = _matrix(rows["vec"])
        points, out = lengthen(vecs, longest), []
        for at in build_pages(points, PAGE):
            centre = points[at].mean(axis=0)
            far = distances(points[at], centre[None])[:, 0]
            order = np.argsort(far, kind="stable")
            at, far = at[order], far[order]
            from_shard = distances(centre[None], centres[shard][None])[0, 0]
            out.append((shard, block, centre, far[-1], from_shard, rows["ids"].iloc[at].tolist(), vecs[at].astype(np.int64).ravel(), far))
        return pd.DataFrame(out, columns=["shard", "block", "centre", "radius", "from_shard", "ids", "vecs", "from_page"])

    path = scratch_path(spark, "vector-pages")
    placed.withColumn("block", F.pmod(F.xxhash64("vec"), split).cast("int")).groupBy("shard", "block").applyInPandas(build, PAGES).write.parquet(path)
    pages = spark.read.parquet(path)

    path = scratch_path(spark, "vector-queries")
    queries.select("id", "vec").distinct().write.parquet(path)
    asked = spark.read.parquet(path)
    parts = max(1, -(-asked.count() // QUERIES))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    pages = pages.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    @F.pandas_udf("array<struct<shard:int,block:int,to_shard:double>>")
    def visits(vecs: pd.Series, floor: pd.Series) -> pd.Series:
        """The nearest shard's first block for a query without a floor, else all others that can reach it."""
        raw = _matrix(vecs)
        far = distances(np.column_stack([raw, np.zeros(len(raw))]), centres)
        score = floor.fillna(-np.inf).to_numpy(dtype=np.float64)
        reach = np.sqrt(np.maximum((raw * raw).sum(axis=1) + longest - 2 * score, 0)) * (1 + 1e-9) + 1e-6
        home, out = far.argmin(axis=1), []
        for i in range(len(raw)):
            if floor.isna().iloc[i]:
                out.append([(int(home[i]), 0, far[i, home[i]])])
            else:
                near = np.flatnonzero(far[i] - radius <= reach[i])
                out.append([(int(s), b, far[i, s]) for s in near for b in range(blocks[s]) if (s, b) != (home[i], 0)])
        return pd.Series(out)

    def search(asking: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(stored):
            for at in range(0, len(asking), TOGETHER):
                now = asking.iloc[at : at + TOGETHER]
                floor = now["floor"].fillna(-np.inf).to_numpy(dtype=np.float64)
                found += search_pages(_matrix(now["vec"]), now["id"].to_numpy(), floor, stored, now["to_shard"].to_numpy(), longest, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    def visit(asking: DataFrame) -> DataFrame:
        sent = asking.select("id", "vec", "part", "floor", F.inline(visits("vec", "floor")))
        keys = ["shard", "block", "part"]
        return sent.groupBy(*keys).cogroup(pages.groupBy(*keys)).applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")

    path = scratch_path(spark, "first-found")
    visit(asked.withColumn("floor", F.lit(None).cast("double"))).write.parquet(path)
    early = spark.read.parquet(path)
    # Fewer than k found so far: everything may still count.
    floors = early.groupBy(F.col("query_id").alias("_id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score").cast("double")).alias("_floor"))
    later = visit(asked.join(floors, F.col("id") == F.col("_id"), "left").withColumn("floor", F.coalesce("_floor", F.lit(float("-inf")))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = early.unionByName(later).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
