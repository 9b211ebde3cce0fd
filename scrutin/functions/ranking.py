"""Row numbers and neighbouring rows without putting a whole key group in one task.

``row_number()`` over a window partitioned by a key sends every row of that
key to one task, and an unpartitioned window sends the whole table there.
Both break down when one key holds a large share of the rows. The operators
here range-partition the rows by (key, order), so a large key is split
across many tasks, and repair the numbering with a small table of per-
partition counts (one row per partition and key it touches):

* :func:`global_rank` - position of each row in a total order;
* :func:`rank_within` - position of each row within its key;
* :func:`running_count` - rows of a kind up to each row of its key;
* :func:`previous_rows` - values of the n previous rows of the same key,
  found by equi-joins on (key, rank - i), so each row meets exactly n others.

The tagged rows are checkpointed once so that partition ids and in-partition
positions stay fixed even if a task is re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrutin.session import ensure_checkpoint_dir

_MASK = 33  # monotonically_increasing_id puts the partition id above bit 33


def _order_exprs(order: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _tagged(df: DataFrame, sort: list[Column]) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    return ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _MASK)).alias("_local"),
    ).checkpoint()


def global_rank(df: DataFrame, order_cols: list[Column | str], out: str = "position") -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order_cols`` order."""
    tagged = _tagged(df, _order_exprs(order_cols))
    # One row per partition, so the offsets table is broadcast.
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_off") + F.col("_local") + 1).cast("bigint"))
        .drop("_pid", "_local", "_off")
    )


def rank_within(df: DataFrame, key_cols: list[str], order_cols: list[Column | str], out: str = "rn") -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key, in ``order_cols`` order.

    Ties in ``order_cols`` get distinct consecutive numbers (like row_number).
    """
    sort = [F.col(k) for k in key_cols] + _order_exprs(order_cols)
    tagged = _tagged(df, sort)
    # Per (partition, key): rows and first in-partition position. One row per
    # key per partition, so a key split over many partitions adds few rows.
    spans = tagged.groupBy("_pid", *key_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*key_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        F.col("_pid").alias("_spid"), *[F.col(k).alias(f"_s_{k}") for k in key_cols], "_first", "_before"
    )
    cond = [F.col("_pid") == F.col("_spid")] + [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in key_cols]
    joined = tagged.join(spans, cond)
    return joined.withColumn(out, (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("bigint")).drop(
        "_pid", "_local", "_spid", "_first", "_before", *[f"_s_{k}" for k in key_cols]
    )


def running_count(df: DataFrame, key_cols: list[str], order_cols: list[Column | str], counted: Column, out: str, block: int = 10_000) -> DataFrame:
    """Add ``out``: how many rows of the same key, up to and with this one, are ``counted``.

    Rows are counted within blocks of bounded size, and the blocks of a key,
    far fewer than its rows, among themselves.
    """
    ranked = rank_within(df.withColumn("_one", counted.cast("bigint")), key_cols, order_cols, "_rn")
    ranked = ranked.withColumn("_block", F.floor(F.col("_rn") / block))
    totals = ranked.groupBy(*key_cols, "_block").agg(F.sum("_one").alias("_total"))
    earlier = Window.partitionBy(*key_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(k).alias(f"_k_{k}") for k in key_cols], F.col("_block").alias("_b"), F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*key_cols, "_block").orderBy("_rn")
    cond = [F.col("_block") == F.col("_b")] + [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in key_cols]
    found = ranked.join(totals, cond).withColumn(out, F.col("_before") + F.sum("_one").over(inside))
    return found.select(*df.columns, out)


def previous_rows(
    df: DataFrame, key_cols: list[str], order_cols: list[Column | str], value: Column | str, n: int, out: str = "previous"
) -> DataFrame:
    """Add ``out``: array of ``value`` for the up to ``n`` previous rows of the same key, oldest first.

    Each row is sent to the n rows ranked after it, by equality on (key,
    rank), so a large key costs n joined rows per row and no more.
    """
    val = F.col(value) if isinstance(value, str) else value
    ranked = rank_within(df.withColumn("_val", val), key_cols, order_cols, "_rn")
    src = ranked.select(*[F.col(k).alias(f"_k_{k}") for k in key_cols], F.col("_rn").alias("_src"), "_val")
    src = src.select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_lag")).withColumn("_dst", F.col("_src") + F.col("_lag"))
    prev = src.groupBy(*[f"_k_{k}" for k in key_cols], "_dst").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("_lag")).alias("o"), F.col("_val").alias("v")))).alias("_p")
    )
    cond = [F.col("_rn") == F.col("_dst")] + [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in key_cols]
    joined = ranked.join(prev, cond, "left")
    result = joined.withColumn(out, F.coalesce(F.transform("_p", lambda s: s["v"]), F.array()))
    return result.drop("_p", "_dst", "_val", *[f"_k_{k}" for k in key_cols])
