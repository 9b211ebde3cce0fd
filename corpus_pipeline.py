"""From raw documents to token ids: the stages a training corpus goes through.

Every stage takes the documents that the one before it kept and returns a table
with the same columns; the last adds the token ids. Between stages the table is
written and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.llm import bpe, language_id, mixing, simhash
from scrutin.session import scratch_path
from scrutin.sources.tables import read_table

# Least probability of the predicted language for a document to stay.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are clearly in one of the languages of the labelled ones."""
    found = language_id.identify(docs, language_id.train(docs), out="_language")
    known = (F.col("_language.language") != language_id.UNKNOWN) & (F.col("_language.score") >= LEAST_SCORE)
    return found.where(known).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that every source has its share of words."""
    return mixing.repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids and how many these are."""
    return bpe.encode_texts(docs).withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
