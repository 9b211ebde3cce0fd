"""Ranked lexical search: exact top-k documents for many queries by pair-bound MaxScore.

An index is built for the terms of the queries: every posting carries its
*impact*, the whole-number score its term adds to the document. Documents are
dealt into shards of bounded size, and every query is run against every shard.

Within a shard, terms are read from the highest impact down. MaxScore stops
taking in new documents once the terms still unread cannot lift one over the
k-th best score so far. The sum of their highest impacts is a loose limit,
since one document rarely has all of them; so the shard first intersects the
postings of terms that queries use together and stores the highest joint impacts of
each pair. Disjoint pairs replace their terms' own limits by the joint one, and
the k-th joint impact of a pair is a first limit to beat.

A document's score sums, over the distinct query terms it holds,
``w * ((10^9 tf) div (1000 tf + 20 m))`` with ``w = floor(1000 ln((2N+2)/(2df+1)))``
and ``m = 50 + (50 n N) div L``: tf occurrences in a document of n terms, N
documents with L terms in all, df of them holding the term. Terms are runs of
ASCII letters, digits and other characters beyond ASCII, with A-Z in lower case.

Null and empty texts hold no term: such documents are never found, such queries
find nothing. Every row is a document of its own, also where ids repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrutin.llm.bpe import bound_batches
from scrutin.session import scratch_path

# Postings of one shard and queries of one block: what a task holds at a time.
SHARD_POSTINGS = 1_000_000
BLOCK_QUERIES = 2_000
# Terms used by most queries of a block whose pairs are intersected.
PAIRED_TERMS = 32

# Bytes of terms (anything but ASCII punctuation, white space and controls), and A-Z in lower case.
BYTES = np.arange(256, dtype=np.uint8)
CAPITAL = (BYTES >= ord("A")) & (BYTES <= ord("Z"))
IS_TERM = CAPITAL | ((BYTES >= ord("a")) & (BYTES <= ord("z"))) | ((BYTES >= ord("0")) & (BYTES <= ord("9"))) | (BYTES >= 0x80)
LOWER = np.where(CAPITAL, BYTES + 32, BYTES).astype(np.uint8)


def count_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Occurrences of every term in every text, and the terms of each text.

    Returns the row of each (text, term) pair, its term, its count, and the
    number of terms of every row. Works on the bytes of all texts at once.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = IS_TERM[raw]
    # A term also ends where its text does.
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(raw))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(LOWER[raw[inside]])).dictionary_encode()
    sizes = np.diff(np.searchsorted(starts, bounds))
    width = max(1, len(terms.dictionary))
    keys = np.repeat(np.arange(len(texts)), sizes) * width + terms.indices.to_numpy()
    keys, counts = np.unique(keys, return_counts=True)
    return keys // width, terms.dictionary.take(pa.array(keys % width)), counts, sizes


def term_table(df: DataFrame, id: str, text: str) -> DataFrame:
    """``row, id, term, tf, n``: a row for each term of each text, and one with an empty term for the text itself."""
    bound_batches(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, terms, counts, sizes = count_terms(batch.column(2))
            some = np.flatnonzero(sizes)
            at, counts = np.append(at, some), np.append(counts, sizes[some])
            terms = pa.concat_arrays([terms.cast(pa.string()), pa.array([""] * len(some), type=pa.string())])
            take = pa.array(at)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(take), batch.column(1).take(take), terms, pa.array(counts.astype(np.int64)), pa.array(sizes[at].astype(np.int64))],
                ["row", "id", "term", "tf", "n"],
            )

    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(id).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(count, "row bigint, id bigint, term string, tf bigint, n bigint")


class Shard:
    """Postings of some documents, ready for search."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, terms: np.ndarray, impacts: np.ndarray, k: int):
        self.k = k
        _, first, local = np.unique(rows, return_index=True, return_inverse=True)
        self.ids = ids[first]
        order = np.lexsort((local, terms))
        local, impacts = local[order], impacts[order]
        known, starts = np.unique(terms[order], return_index=True)
        ends = np.append(starts[1:], len(order))
        self.lists = {t: (local[a:b], impacts[a:b]) for t, a, b in zip(known.tolist(), starts.tolist(), ends.tolist())}
        self.top = {t: self._highest(w) for t, (_, w) in self.lists.items()}
        self.joint: dict[tuple[int, int], np.ndarray] = {}

    def _highest(self, impacts: np.ndarray) -> np.ndarray:
        """The k highest impacts, highest first."""
        if len(impacts) > self.k:
            impacts = np.partition(impacts, len(impacts) - self.k)[-self.k :]
        return np.sort(impacts)[::-1]

    def intersect(self, terms: list[int]) -> None:
        """Store the highest joint impacts of every pair of ``terms``."""
        terms = sorted(t for t in terms if t in self.lists)
        table = np.zeros((len(terms), len(self.ids)), dtype=np.int64)
        for row, t in zip(table, terms):
            docs, impacts = self.lists[t]
            row[docs] = impacts
        for a, b in combinations(range(len(terms)), 2):
            both = (table[a] > 0) & (table[b] > 0)
            self.joint[terms[a], terms[b]] = self._highest(table[a][both] + table[b][both])

    def _limits(self, terms: list[int]) -> np.ndarray:
        """Highest score that the terms from each position on can add to one document."""
        own = [int(self.top[t][0]) for t in terms]
        savings = []
        for i, j in combinations(range(len(terms)), 2):
            joint = self.joint.get((min(terms[i], terms[j]), max(terms[i], terms[j])))
            if joint is not None:
                together = max(own[i], own[j], int(joint[0]) if len(joint) else 0)
                savings.append((own[i] + own[j] - together, i, j))
        paired: set[int] = set()
        limit = np.array([*own, 0], dtype=np.int64)
        for saved, i, j in sorted(savings, reverse=True):
            if not paired & {i, j}:
                paired |= {i, j}
                limit[i] -= saved
        return np.cumsum(limit[::-1])[::-1]

    def _kth(self, scores: np.ndarray) -> int:
        return int(np.partition(scores, len(scores) - self.k)[-self.k]) if len(scores) >= self.k else 0

    def search(self, terms: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Documents (positions in ``ids``) and scores of the k best, equal scores by id."""
        terms = sorted((t for t in terms if t in self.lists), key=lambda t: -int(self.top[t][0]))
        limits = self._limits(terms)
        pairs = (self.joint.get((a, b)) for a, b in combinations(sorted(terms), 2))
        lists = [self.top[t] for t in terms] + [p for p in pairs if p is not None]
        beat = max([int(h[-1]) for h in lists if len(h) == self.k], default=0)

        scores, best, at = np.zeros(len(self.ids), dtype=np.int64), 0, 0
        while at < len(terms) and limits[at] >= beat:
            docs, impacts = self.lists[terms[at]]
            scores[docs] += impacts
            best, at = max(best, int(scores[docs].max())), at + 1
            if limits[at] < best:
                beat = max(beat, self._kth(scores))
        found = np.flatnonzero((scores > 0) & (scores + limits[at] >= beat))
        scores = scores[found]
        # No new document can get in: the other terms only add to those found.
        for i in range(at, len(terms)):
            docs, impacts = self.lists[terms[i]]
            place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            scores += np.where(docs[place] == found, impacts[place], 0)
            beat = max(beat, self._kth(scores))
            stay = scores + limits[i + 1] >= beat
            found, scores = found[stay], scores[stay]
        order = np.lexsort((self.ids[found], -scores))[: self.k]
        return found[order], scores[order]


def search_shard(table: pa.Table, k: int) -> pa.Table:
    """Best documents of one shard for one block of queries.

    Rows with a query are that query's terms; the others are postings.
    """
    is_query = pc.is_valid(table["query"])
    asked, postings = table.filter(is_query), table.filter(pc.invert(is_query))
    column = lambda t, c: t[c].to_numpy()
    shard = Shard(*(column(postings, c) for c in ("row", "id", "term", "impact")), k) if len(postings) else None
    found = []
    if shard and len(asked):
        queries, terms = column(asked, "query"), column(asked, "term")
        used, times = np.unique(terms, return_counts=True)
        shard.intersect(used[np.lexsort((used, -times))][:PAIRED_TERMS].tolist())
        order = np.argsort(queries, kind="stable")
        names, starts = np.unique(queries[order], return_index=True)
        for q, own in zip(names.tolist(), np.split(terms[order], starts[1:])):
            docs, scores = shard.search(own.tolist())
            found.append((np.full(len(docs), q), shard.ids[docs], scores))
    parts = [np.concatenate(p) if found else np.zeros(0, dtype=np.int64) for p in (zip(*found) if found else [(), (), ()])]
    return pa.table(dict(zip(("query", "id", "score"), parts)), schema=pa.schema([(c, pa.int64()) for c in ("query", "id", "score")]))


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id: str = "doc_id", text: str = "text", query: str = "item_id", query_text: str = "text") -> DataFrame:
    """``<query>, rank, <id>, score``: the ``k`` highest-scoring documents of every query, equal scores by id.

    Ids are whole numbers; documents without one are counted but never
    returned, nor are documents with a score of 0. Queries that repeat an id
    are taken as one.
    """
    spark = docs.sparkSession
    asked = term_table(queries, query, query_text).where("term <> '' AND id IS NOT NULL").select("id", "term").distinct()
    # Terms are numbered where they are written; the empty one keeps each document's length.
    terms_path, index_path = scratch_path(spark, "query-terms"), scratch_path(spark, "postings")
    own = spark.range(1).select(F.lit("").alias("term"))
    asked.select("term").distinct().union(own).select("term", F.monotonically_increasing_id().alias("number")).write.parquet(terms_path)
    terms = spark.read.parquet(terms_path)
    term_table(docs, id, text).join(terms, "term").write.parquet(index_path)
    index = spark.read.parquet(index_path)

    count, total = index.where("term = ''").agg(F.count(F.lit(1)), F.coalesce(F.sum("tf"), F.lit(0))).first()
    postings = index.where("term <> '' AND id IS NOT NULL")
    shards = max(1, -(-index.count() // SHARD_POSTINGS))
    weights = index.where("term <> ''").groupBy("number").agg(F.count(F.lit(1)).alias("df"))
    weights = weights.select("number", F.floor(1000 * F.log((2.0 * count + 2) / (2 * F.col("df") + 1))).alias("weight"))
    length = F.expr(f"50L + (50L * n * {count}L) div {max(total, 1)}L")
    impact = F.col("weight") * F.expr("(1000000000L * tf) div (1000L * tf + 20L * length)")

    numbered = asked.join(terms, "term").select("id", "number", F.pmod(F.xxhash64("id"), F.lit(1 << 30)).alias("_hash"))
    blocks = max(1, -(-asked.select("id").distinct().count() // BLOCK_QUERIES))
    numbered = numbered.withColumn("block", (F.col("_hash") % blocks).cast("int"))
    wanted = numbered.select("number", "block").distinct()
    held = postings.withColumn("length", length).join(weights, "number").withColumn("impact", impact).where("impact > 0").join(wanted, "number")
    held = held.select("block", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), F.lit(None).cast("bigint").alias("query"), "row", "id", F.col("number").alias("term"), "impact")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    none = F.lit(None).cast("bigint")
    sent = numbered.select("block", everywhere, F.col("id").alias("query"), none.alias("row"), none.alias("id"), F.col("number").alias("term"), none.alias("impact"))

    found = held.unionByName(sent).groupBy("block", "shard").applyInArrow(lambda t: search_shard(t, k), "query bigint, id bigint, score bigint")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query), "rank", F.col("id").alias(id), "score")
