"""Maintaining the memory store from the exchange stream.

Similarity has no grouping key and memories never expire, so keyed state and
watermarks do not fit; the store tables *are* the state, with an index that
every batch extends. Each micro-batch deals its candidates into cells of near
vectors and writes

* ``candidates/batch=<n>/place=<n>_<cell>``: the answers worth remembering;
* ``cells/batch=<n>``: one row per cell with its centre, how far its questions
  and answers reach from it, and its time span;
* ``deltas/batch=<n>/place=...``: the decisions that the batch made or changed,
  beside the place of the candidate they are about.

To decide a batch, only places are read whose distances allow a near copy of one
of its own questions. A row that arrives late can change the decision about later rows near
it, and these about rows near them; the search follows such links through the
index, and what it finds is decided again together, with the memories around it
fixed. So the store equals a batch run over the whole table, however the stream
was cut.

The store is, per exchange id, its latest decision when that is "kept".
Batch ``n`` reads only batches below ``n`` and writes only its own folders,
so replaying a batch after a restart rewrites the same rows and leaves the
store unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scrutin.operators import metric_index
from scrutin.operators.memory import DUPLICATE_THRESHOLD, admit_memories, as_candidates, keep_first_of_near, order_keys
from scrutin.session import ensure_checkpoint_dir

CANDIDATES = "exchange_id bigint, ts timestamp, question string, reponse string, probe_vec array<float>, stored_vec array<float>"
CELLS = "place string, centre array<double>, stored_far double, probe_far double, earliest bigint, latest bigint"
DECISIONS = "exchange_id bigint, ts timestamp, question string, reponse string, kept boolean"
COLUMNS = [c.split()[0] for c in CANDIDATES.split(", ")]


def _table(spark: SparkSession, path: str, schema: str, below: int | None = None) -> DataFrame:
    """A store table, restricted to earlier batches; empty if nothing was written yet."""
    from pyspark.errors import AnalysisException

    schema += ", batch int"
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        # Any other failure must stop the batch.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = spark.createDataFrame([], schema)
    return df if below is None else df.filter(F.col("batch") < below)


def read_store(spark: SparkSession, store: str, below: int | None = None) -> DataFrame:
    """Current memories: per exchange id, the latest decision when it is "kept"."""
    deltas = _table(spark, f"{store}/deltas", DECISIONS + ", place string", below)
    return _latest(deltas).filter("kept").drop("kept", "batch", "place")


def _latest(deltas: DataFrame) -> DataFrame:
    rest = F.struct(*[c for c in deltas.columns if c != "exchange_id"])
    return deltas.groupBy("exchange_id").agg(F.max_by(rest, "batch").alias("d")).select("exchange_id", "d.*")


def summarise_cells(rows: DataFrame, batch_id: int) -> tuple[DataFrame, list[Row]]:
    """Deal candidates into cells: the rows with their ``place``, and one summary row per cell."""
    vecs = rows.select("*", F.col("exchange_id").alias("id"), F.col("stored_vec").alias("vec"))
    centres = metric_index.choose_centres(vecs)
    if not len(centres):
        return rows.withColumn("place", F.lit("")), []
    placed, _ = metric_index.place_items(vecs, centres)

    @F.pandas_udf("double")
    def far(vec: pd.Series, cell: pd.Series) -> pd.Series:
        difference = metric_index.matrix(vec, centres.shape[1]) - centres[cell]
        return pd.Series(np.sqrt((difference * difference).sum(axis=1)))

    placed = placed.select("*", far("stored_vec", "cell").alias("_s"), far("probe_vec", "cell").alias("_p"))
    found = placed.groupBy("cell").agg(F.max("_s"), F.max("_p"), F.min("o1"), F.max("o1")).collect()
    names = [c.split()[0] for c in CELLS.split(", ")]
    summary = [Row(**dict(zip(names, (f"{batch_id}_{cell}", centres[cell].tolist(), *rest)))) for cell, *rest in found]
    return placed.select(*rows.columns, F.format_string(f"{batch_id}_%d", "cell").alias("place")), summary


def places_in_reach(cells: DataFrame, around: list[Row], threshold: float) -> list[str]:
    """Places that can hold a near copy, earlier or later, or a second delivery of a row in the cells ``around``."""
    if not around:
        return []
    column = lambda name: np.array([r[name] for r in around], dtype=np.float64)
    centres, stored, probe, earliest = column("centre"), column("stored_far"), column("probe_far"), column("earliest")
    reach = np.sqrt(threshold) + metric_index.SLACK

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for old in batches:
            far = np.sqrt(metric_index.squares(metric_index.matrix(old["centre"], centres.shape[1]), centres)) - metric_index.SLACK
            own_stored, own_probe = old["stored_far"].to_numpy()[:, None], old["probe_far"].to_numpy()[:, None]
            before = far <= reach + own_stored + probe
            after = (far <= reach + own_probe + stored) & (old["latest"].to_numpy()[:, None] >= earliest)
            again = far <= own_probe + probe
            yield old.loc[(before | after | again).any(axis=1), ["place"]]

    return [r["place"] for r in cells.mapInPandas(near, "place string").collect()]


def _read_places(spark: SparkSession, store: str, batch_id: int, places: list[str]) -> DataFrame:
    """Earlier candidates of some places with whether they are ``kept`` now; no other folder is read."""
    chosen = F.col("place").isin(places)
    rows = _table(spark, f"{store}/candidates", CANDIDATES + ", place string", batch_id).filter(chosen)
    deltas = _table(spark, f"{store}/deltas", DECISIONS + ", place string", batch_id).filter(chosen)
    kept = _latest(deltas.select("exchange_id", "kept", "batch")).filter("kept").select("exchange_id", F.lit(True).alias("kept"))
    rows = order_keys(rows.drop("batch")).join(kept, "exchange_id", "left")
    return rows.withColumn("kept", F.coalesce("kept", F.lit(False)))


def process_batch(batch: DataFrame, batch_id: int, store: str, threshold: float = DUPLICATE_THRESHOLD) -> None:
    """Fold one micro-batch of exchanges into the store (idempotent per batch id)."""
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    cells = _table(spark, f"{store}/cells", CELLS, batch_id)
    fresh = order_keys(admit_memories(batch).select(*COLUMNS)).checkpoint()
    fresh, own_cells = summarise_cells(fresh, batch_id)
    around = own_cells

    old = _read_places(spark, store, batch_id, places_in_reach(cells, around, threshold)).checkpoint()
    fresh = fresh.join(old.select("exchange_id"), "exchange_id", "left_anti").withColumn("kept", F.lit(False)).checkpoint()
    undecided = newest = fresh
    while True:
        # Later rows near the newest undecided ones are open again.
        start = newest.agg(F.min("o1")).first()[0]
        later = old.filter(F.col("o1") >= start).join(undecided.select("exchange_id"), "exchange_id", "left_anti")
        if start is None or later.isEmpty():
            break
        asking = later.select(F.col("exchange_id").alias("qid"), F.col("probe_vec").alias("vec"), "o1", "o2")
        items = newest.select(F.col("exchange_id").alias("iid"), F.col("stored_vec").alias("vec"), "o1", "o2")
        touched = metric_index.nearest_items(asking, items, 1, radius=threshold, earlier=True).select(F.col("qid").alias("exchange_id"))
        newest = later.join(touched, "exchange_id", "left_semi").select(*fresh.columns).checkpoint()
        if newest.isEmpty():
            break
        undecided = undecided.unionByName(newest)
        _, more = summarise_cells(newest.drop("place", "kept"), batch_id)
        around = around + more
        old = _read_places(spark, store, batch_id, places_in_reach(cells, around, threshold)).checkpoint()

    standing = old.filter("kept").join(undecided.select("exchange_id"), "exchange_id", "left_anti")
    keep = keep_first_of_near(as_candidates(undecided), threshold, as_candidates(standing))
    now = undecided.join(keep.select(F.col("id").alias("exchange_id"), F.lit(True).alias("_now")), "exchange_id", "left")
    now = now.withColumn("_now", F.coalesce("_now", F.lit(False))).filter("_now <> kept").withColumn("kept", F.col("_now"))

    spark.createDataFrame(own_cells, CELLS).write.mode("overwrite").parquet(f"{store}/cells/batch={batch_id}")
    fresh.select(*COLUMNS, "place").write.mode("overwrite").partitionBy("place").parquet(f"{store}/candidates/batch={batch_id}")
    now.select("exchange_id", "ts", "question", "reponse", "kept", "place").write.mode("overwrite").partitionBy("place").parquet(f"{store}/deltas/batch={batch_id}")


def maintain_memory(
    stream: DataFrame, store: str, checkpoint: str, available_now: bool = True, threshold: float = DUPLICATE_THRESHOLD
) -> StreamingQuery:
    """Start the streaming job that folds ``stream`` (exchanges) into the store at ``store``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: process_batch(df, bid, store, threshold)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def store_snapshot(spark: SparkSession, store: str) -> DataFrame:
    """The store as a table: exchange_id, ts, question, reponse and the store size on every row."""
    current = read_store(spark, store)
    size = current.count()
    return current.select("exchange_id", "ts", "question", "reponse", F.lit(size).cast("bigint").alias("store_size"))
