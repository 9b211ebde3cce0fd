"""Data-quality jobs over ``results_flat``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrutin.operators import quality as Q
from scrutin.sources.tables import read_table


def _flat(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "results_flat")


def extraction_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.extraction_profile(_flat(spark, folder))


def constituencies_without_winner(spark: SparkSession, folder: str) -> DataFrame:
    return Q.constituencies_without_winner(_flat(spark, folder))


def constituencies_with_many_winners(spark: SparkSession, folder: str) -> DataFrame:
    return Q.constituencies_with_many_winners(_flat(spark, folder))


def validation_verdict(spark: SparkSession, folder: str, expected_seats: int | None = None) -> DataFrame:
    return Q.validation_verdict(_flat(spark, folder), expected_seats)


def elected_flag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return Q.elected_flag_distribution(_flat(spark, folder))


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return Q.headline_metrics(_flat(spark, folder))


def winner_flag_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return Q.winner_flag_mismatches(_flat(spark, folder))


def overflow_winners(spark: SparkSession, folder: str) -> DataFrame:
    return Q.overflow_winners(_flat(spark, folder))
