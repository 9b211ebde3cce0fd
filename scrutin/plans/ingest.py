"""Report ingest jobs: read report rows, rule maps and corrections from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrutin.operators import report_cells as R
from scrutin.session import ensure_checkpoint_dir, scratch_path
from scrutin.sources.results_io import write_results_csv
from scrutin.sources.rules import rule_map
from scrutin.sources.tables import read_table


def classify_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.classify_report_rows(read_table(spark, folder, "report_cells"))


def parse_report_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return R.parse_report_numbers(read_table(spark, folder, "report_cells"))


def decode_region_labels(spark: SparkSession, folder: str) -> DataFrame:
    rules = rule_map(read_table(spark, folder, "rule_maps"), "region")
    return R.decode_region_labels(read_table(spark, folder, "report_cells"), rules)


def ingest_report_cells(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Assemble, correct and repair the flat records; write them as CSV to ``output``.

    Without ``output`` the file goes under the session's shared output root.
    """
    ensure_checkpoint_dir(spark)
    rules = rule_map(read_table(spark, folder, "rule_maps"), "region")
    flat = R.ingest_report_cells(
        read_table(spark, folder, "report_cells"), rules, read_table(spark, folder, "corrections")
    )
    flat = flat.checkpoint()
    write_results_csv(flat, output or scratch_path(spark, "results-csv"))
    return flat


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Seat audit per report, before and after corrections and repair."""
    rules = rule_map(read_table(spark, folder, "rule_maps"), "region")
    cells = read_table(spark, folder, "report_cells")
    ensure_checkpoint_dir(spark)
    before = R.assemble_records(cells, rules).checkpoint()
    after = R.repair_records(before, read_table(spark, folder, "corrections"))
    return R.seat_audit(before, "extracted").unionByName(R.seat_audit(after, "repaired"))
