"""Evaluation jobs: read the evaluation items and word lists from a folder and score them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrutin.operators import evaluation as EV
from scrutin.session import scratch_path
from scrutin.sources.rules import word_lists
from scrutin.sources.tables import read_table


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "eval_items")


def normalize_answers(spark: SparkSession, folder: str) -> DataFrame:
    return EV.normalize_answers(_items(spark, folder))


def match_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return EV.match_numbers(_items(spark, folder))


def score_answers(spark: SparkSession, folder: str) -> DataFrame:
    words = word_lists(read_table(spark, folder, "word_rules"))
    return EV.score_answers(_items(spark, folder), words).select(
        "run", "item_id", "question", "expected", "response", "intent", "score", "rule"
    )


def latency_scores(spark: SparkSession, folder: str) -> DataFrame:
    return EV.latency_scores(_items(spark, folder))


def evaluation_report(spark: SparkSession, folder: str, impossible: int = 20) -> DataFrame:
    words = word_lists(read_table(spark, folder, "word_rules"))
    return EV.evaluation_report(EV.score_answers(_items(spark, folder), words), impossible)


def compare_evaluation_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Questions of every run beside their results in the run before."""
    words = word_lists(read_table(spark, folder, "word_rules"))
    return EV.compare_runs(EV.score_answers(_items(spark, folder), words))


def evaluation_run(spark: SparkSession, folder: str, output: str | None = None, impossible: int = 20) -> DataFrame:
    """Score every run, write per-item scores (with latency and guardrail scores) and the run report.

    Both are written as Parquet under ``output`` (a fresh folder under the
    session's shared output root by default); the report is read back from
    the written files and returned.
    """
    output = output or scratch_path(spark, "evaluation")
    words = word_lists(read_table(spark, folder, "word_rules"))
    items = _items(spark, folder)
    scored = EV.score_answers(items, words)
    lat = EV.latency_scores(items).select("item_id", "latency_score", "guardrail_score")
    per_item = scored.join(lat, "item_id", "left").withColumn("status", EV.item_status(scored["score"]))
    per_item.select(
        "run", "item_id", "intent", "score", "rule", "status", "latency_score", "guardrail_score"
    ).write.mode("errorifexists").partitionBy("run").parquet(f"{output}/item_scores")
    item_scores = spark.read.parquet(f"{output}/item_scores")
    report = EV.evaluation_report(
        item_scores.select("run", "item_id", "score", (item_scores["status"] == "error").alias("_err")).selectExpr(
            "run", "item_id", "score", "CASE WHEN _err THEN 'error' END AS error"
        ),
        impossible,
    )
    report.write.mode("errorifexists").parquet(f"{output}/report")
    return spark.read.parquet(f"{output}/report")
