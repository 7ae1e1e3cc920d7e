"""Queries that run each operator with production parameters on a full table in a data directory.

Where an operator returns texts or token ids, these queries return a digest instead, so that
two runs can be compared without storing the corpus twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.de_bruijn import remove_repeated_words
from rollbook.llm.jaccard import find_near_duplicate_components
from rollbook.llm.mixing import interleave_sources, compute_temperature_quotas
from rollbook.llm.neighbours import find_nearest_neighbours
from rollbook.llm.packing import pack_documents
from rollbook.llm.quality import METRIC_COLUMNS, apply_quality_rules
from rollbook.llm.suffix_dedup import remove_repeated_bytes
from rollbook.llm.token_counts import count_tokens
from rollbook.sources.store import ParquetStore

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
SEPARATOR_ID = 1
CONTEXT_TOKENS = 2048


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetStore(spark, data_dir).read("documents")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal stats for 50-byte substrings found in an earlier document."""
    return remove_repeated_bytes(
        documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal stats for 20-word windows that also occur earlier."""
    deduped_df = remove_repeated_words(
        documents(spark, data_dir).select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (5-word shingles, Jaccard similarity >= 0.75)."""
    return find_near_duplicate_components(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    docs = documents(spark, data_dir)
    chunks = pack_documents(docs, PACKING_TOKENIZER, SEPARATOR_ID, CONTEXT_TOKENS)
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base and boilerplate rules."""
    quality_df = apply_quality_rules(documents(spark, data_dir))
    return quality_df.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "n_removed_lines"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest other embeddings for each embedding whose id is divisible by 20."""
    embeddings = ParquetStore(spark, data_dir).read("embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot in a mix that weights sources by the square root of their size."""
    docs = documents(spark, data_dir)
    return interleave_sources(docs, compute_temperature_quotas(docs)).select(
        "doc_id", "source", "weight", "block", "release", "deadline", "slot", "in_mix"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(documents(spark, data_dir), COUNTING_TOKENIZER).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
