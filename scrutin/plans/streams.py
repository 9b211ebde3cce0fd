"""Streaming jobs run to completion over a folder's tables (available-now trigger).

The input table is read as a file stream (every Parquet file of the table
path is a unit of arrival); state and output live under a fresh folder of the
session's shared output root unless a location is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrutin.session import scratch_path
from scrutin.sources.rules import word_list
from scrutin.sources.tables import read_table, table_path
from scrutin.sources.vector_store import read_vector_store, stored_folders, write_vector_store
from scrutin.streaming import blocked_stream as BS
from scrutin.streaming import memory_stream as MS
from scrutin.streaming.passage_stream import extend_index


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a table as a stream of its Parquet files.

    A table stored as a folder streams the folder; a table stored as a single
    file streams its parent folder filtered to that file name.
    """
    schema = read_table(spark, folder, name).schema
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def maintain_memory_stream(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    location = location or scratch_path(spark, "memory-stream")
    q = MS.maintain_memory(table_stream(spark, folder, "exchanges"), f"{location}/store", f"{location}/checkpoint")
    q.awaitTermination()
    return MS.store_snapshot(spark, f"{location}/store")


def stream_blocked_questions(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    location = location or scratch_path(spark, "blocked-stream")
    terms = word_list(read_table(spark, folder, "word_rules"), "blocked")
    q = BS.watch_blocked(table_stream(spark, folder, "question_log"), f"{location}/out", f"{location}/checkpoint", terms)
    q.awaitTermination()
    return BS.flagged_questions(spark, f"{location}/out")


def extend_passage_index(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Start a search index from the stored passages, add the results that arrive, and read it back.

    An index that ``location`` holds already is added to.
    """
    location = location or scratch_path(spark, "growing-index")
    if stored_folders(spark, f"{location}/index") is None:
        write_vector_store(read_table(spark, folder, "passages"), f"{location}/index")
    extend_index(table_stream(spark, folder, "results_flat"), f"{location}/index", f"{location}/checkpoint").awaitTermination()
    return read_vector_store(spark, f"{location}/index")
