"""Watching the question log as a stream for blocked instructions.

Each micro-batch keeps the questions containing a blocked phrase, drops ids
already emitted by earlier batches (repeated and redelivered log rows), and
writes the rest to ``flagged/batch=<n>``. Batch ``n`` reads only batches
below ``n``, so a replay after restart rewrites the same rows: no question is
emitted twice. Late rows are simply processed when they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scrutin.operators.routing import first_matching_term

OUTPUT_SCHEMA = "question_id bigint, ts timestamp, session_id bigint, question string, matched_term string"


def _emitted(spark: SparkSession, out: str, below: int) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(f"{out}/flagged").filter(F.col("batch") < below)
    except AnalysisException as error:
        # No batch was written yet. Any other failure must stop this one.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def flag_batch(batch: DataFrame, batch_id: int, out: str, blocked_terms: list[str]) -> None:
    spark = batch.sparkSession
    flagged = (
        batch.dropDuplicates(["question_id"])
        .select("question_id", "ts", "session_id", "question", first_matching_term(F.lower("question"), blocked_terms).alias("matched_term"))
        .filter(F.col("matched_term").isNotNull())
    )
    before = _emitted(spark, out, batch_id)
    if before is not None:
        flagged = flagged.join(before.select("question_id"), "question_id", "left_anti")
    flagged.write.mode("overwrite").parquet(f"{out}/flagged/batch={batch_id}")


def watch_blocked(stream: DataFrame, out: str, checkpoint: str, blocked_terms: list[str], available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: flag_batch(df, bid, out, blocked_terms)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def flagged_questions(spark: SparkSession, out: str) -> DataFrame:
    """Everything emitted so far, one row per question."""
    try:
        df = spark.read.parquet(f"{out}/flagged")
    except Exception:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return df.select("question_id", "ts", "session_id", "question", "matched_term")
