"""Adding new results to the passage search index as they arrive.

Every micro-batch turns its results into passages, leaves out those that the
index holds already, and appends the rest. Since nothing is stored twice, a
batch that runs again after a stop, or results that are delivered again, add
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scrutin.operators.passages import build_passages
from scrutin.operators.vectors import embed_texts
from scrutin.sources.vector_store import append_to_vector_store, new_passages, read_vector_store

DEFAULT_WIDTH = 32


def add_results(flat: DataFrame, location: str, embedder=None) -> None:
    """Append the passages of some flat results that the index at ``location`` lacks."""
    stored = read_vector_store(flat.sparkSession, location)
    width = stored.select(F.size("embedding")).filter("embedding IS NOT NULL").first()
    fresh = new_passages(build_passages(flat), stored)
    embedded = embed_texts(fresh, "text", "embedding", embedder, width[0] if width else DEFAULT_WIDTH)
    append_to_vector_store(embedded, location)


def extend_index(stream: DataFrame, location: str, checkpoint: str, embedder=None) -> StreamingQuery:
    """Start the job that adds a stream of flat results to the index at ``location``, up to what has arrived."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda flat, _: add_results(flat, location, embedder))
    return writer.trigger(availableNow=True).start()
