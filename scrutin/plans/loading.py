"""Loading jobs: conform legacy rows, publish the star schema, build the entity dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrutin.session import output_root, scratch_path
from scrutin.sources import dictionary as D
from scrutin.sources import results_io as IO
from scrutin.sources.tables import read_table


def conform_legacy_results(spark: SparkSession, folder: str) -> DataFrame:
    return IO.conform_legacy_results(read_table(spark, folder, "legacy_results"))


def load_star_schema(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Publish the tables from ``results_flat`` and then from ``legacy_results``; one audit row each.

    Each load replaces the published ``circonscriptions`` and ``resultats``;
    after the call they hold the legacy load. Without ``location`` the
    tables go to ``star-schema`` under the session's shared output root.
    """
    location = location or f"{output_root(spark)}/star-schema"
    audits = []
    for name in ("results_flat", "legacy_results"):
        audit = IO.load_star_schema(spark, read_table(spark, folder, name), location)
        audits.append(spark.createDataFrame(audit.collect(), audit.schema))
    return audits[0].unionByName(audits[1])


def build_entity_dictionary(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Dictionary entries of ``results_flat``, also written as one JSON object to ``output``.

    Without ``output`` the file goes under the session's shared output root.
    """
    entries = D.entity_dictionary(read_table(spark, folder, "results_flat"))
    D.write_dictionary_json(entries, output or scratch_path(spark, "entity-dictionary"))
    return entries
