"""Corpus jobs over the tables of a folder (``documents``, ``embeddings``, ``conversations``).

Each job takes ``(spark, base)``, reads ``<table>.parquet`` in ``base`` as a
whole and returns ids with the figures that describe the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.llm import (conversations, credentials, language, mixing, near_duplicates, nearest_vectors, packing, passages,
                        positional_index, quality_rules, ranked_search, shards, target_resampling)


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Eight shards with equal row counts and the same mixture of sources."""
    rows = shards.interleaved_shards(_table(spark, base, "documents"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "source")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    return quality_rules.judged_documents(_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed", "policy")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    rows = passages.without_repeated_passages(_table(spark, base, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identified_documents(_table(spark, base, "documents"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets and linked credential parts in every document."""
    return credentials.secret_report(_table(spark, base, "documents"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, base, "embeddings").select("vec_id", nearest_vectors.whole_numbers(F.col("embedding")).alias("vector"))
    return nearest_vectors.top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def training_conversations(spark: SparkSession, base: str) -> DataFrame:
    """Conversations without their shorter snapshots, rendered as training text."""
    return conversations.rendered_conversations(_table(spark, base, "conversations"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document lies in the packed token sequences."""
    pieces = packing.packed_documents(_table(spark, base, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mix takes of every document, with the target of its source."""
    return mixing.mix_report(_table(spark, base, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def target_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed like those of the benchmark."""
    scores = target_resampling.importance_scores(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return scores.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    found = positional_index.contamination_report(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.ranked_documents(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
