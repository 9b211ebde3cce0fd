"""Corpus queries over the tables of a folder.

Each function takes a session and the folder of the Parquet tables, applies one
operator to a whole table, and returns a row per document, page, query or
conversation. Long results (token ids, decoded texts) are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.llm import bpe, chat, conversation_repair, gru, html_text, language_id, lexical_search, mixing, mtree, neighbour_graph, sentence_pieces, simhash, token_counts
from scrutin.llm.vector_rows import is_finite
from scrutin.sources.tables import read_table


def held_out(id: Column | str, folds: int) -> Column:
    """True for the documents that no model learns from: fold 2 of a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id).cast("string") if isinstance(id, str) else id), F.lit(folds)) == 2, F.lit(False))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded text of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = bpe.decode_ids(bpe.encode_texts(docs))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    text = html_text.main_text("html", html_text.train())
    pages = read_table(spark, folder, "pages").select("page_id", "url", text.alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = language_id.train(docs.where(~held_out("doc_id", 4)))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id", 4).alias("held_out"), F.col("language.language").alias("lang_pred"), "language.score")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).drop("_key")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes 512 tokens."""
    docs = token_counts.prefix_token_counts(read_table(spark, folder, "documents").select("doc_id", "text"))
    docs = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), token_counts.total_tokens("token_counts").alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > 512)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Turns and trained text of every formatted conversation, read back from the formatted string."""
    done = chat.format_conversations(conversations).withColumns({"turns": chat.read_turns("formatted"), "loss": chat.trained_text("segments")})
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by word counts and by the language model."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = gru.score_texts(docs, docs.where(~held_out("doc_id", 7)))
    return scored.select("doc_id", held_out("doc_id", 7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products for every fiftieth vector, against all vectors."""
    table = read_table(spark, folder, "embeddings").where(is_finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.where("vec_id IS NOT NULL").select(F.col("vec_id").alias("id"), whole.alias("vec"))
    return mtree.top_inner_products(vectors.where("id % 50 = 0"), vectors)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the ten nearest vectors of every hundredth vector, among all that are not zero."""
    table = read_table(spark, folder, "embeddings").where(is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    vectors = table.where("vec_id IS NOT NULL").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec"))
    return neighbour_graph.nearest_vectors(vectors.where("id % 100 = 0"), vectors)


def encode_documents_as_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece count, digest of the piece ids and digest of the decoded text of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(docs))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every one of ``conversations``.

    A conversation without turns has no faults and an empty repair.
    """
    repairs, repaired = conversation_repair.find_repairs(turns)
    found = conversations.select("conv_id").distinct().join(repairs, "conv_id", "left")
    found = found.join(conversation_repair.conversation_digests(repaired), "conv_id", "left")
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in figures],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by its terms."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
