"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes (spark, docs, sf_dir), and its output is materialized as Parquet before the next
stage reads it. All stages but the last preserve the input columns and keep `n_chars` in sync with
the text. Extra columns pass through unchanged, regardless of name. Texts are never truncated, null
text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.columns import column
from rollbook.llm.jaccard import find_near_duplicate_components
from rollbook.llm.mixing import interleave_sources, compute_temperature_quotas
from rollbook.llm.packing import pack_documents
from rollbook.llm.quality import WORD_PATTERN, apply_quality_rules
from rollbook.llm.queries import (
    CONTEXT_TOKENS,
    PACKING_TOKENIZER,
    SEPARATOR_ID,
    documents,
)
from rollbook.llm.stored_order import arrange_by_position, stored_position
from rollbook.llm.suffix_dedup import remove_repeated_bytes
from rollbook.runtime import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and strip boilerplate lines from the rest.

    Empty texts fail. Duplicate rows get the same result, and null sources count as a single host.
    """
    evaluated_df = apply_quality_rules(_pack_passthrough_columns(docs))
    return _restore_columns(evaluated_df.filter("kept"), docs, F.col("clean_text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Rows with no words or a null id are not clustered. Rows with the same id and text are
    deduplicated; that step compares text only for rows whose id is not unique.
    """
    duplicate_ids_df = materialize(
        find_near_duplicate_components(docs)
        .groupBy("doc_id", F.expr("NOT doc_id <=> component_id").alias("is_copy"))
        .count()
        .filter("is_copy OR count > 1")
    )
    join_condition = docs["doc_id"].eqNullSafe(duplicate_ids_df["doc_id"])
    unique_df = docs.join(duplicate_ids_df, join_condition, "left_anti")
    shared_id_df = docs.join(
        duplicate_ids_df.filter("NOT is_copy"), join_condition, "left_semi"
    )
    return unique_df.union(shared_id_df.dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 or more bytes that appear in an earlier document.

    Removal respects character boundaries, and documents left with no words are dropped. Rows with
    the same id are not deduplicated against each other, and null ids sort last.
    """
    deduped_df = remove_repeated_bytes(
        _pack_passthrough_columns(docs), whole_characters=True
    )
    text = F.col("kept").cast("string")
    return _restore_columns(deduped_df.filter(text.rlike(WORD_PATTERN)), docs, text)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select the largest mixture that weights each source by the square root of its size.

    Rows are returned in interleaved order, so every prefix of the table preserves the weights.
    Every row counts as a document, even if empty or duplicated. Null sources count as one source.
    """
    interleaved_df = interleave_sources(
        _pack_passthrough_columns(docs), compute_temperature_quotas(docs)
    )
    return _restore_columns(
        arrange_by_position(interleaved_df.filter("in_mix"), "slot"),
        docs,
        F.col("text"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning sequence segments with their token ids.

    All rows are packed in stored order, so the sequences follow the mixture. Rows that don't come
    from a materialized stage are ordered by id, nulls last. An empty text yields one separator.
    """
    positioned_df = docs.select(
        "doc_id", "text", F.coalesce(stored_position(docs), "doc_id").alias("place")
    )
    return pack_documents(
        positioned_df,
        PACKING_TOKENIZER,
        SEPARATOR_ID,
        CONTEXT_TOKENS,
        order_column="place",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each in the shared directory."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest non-text columns in a struct that outputs can't overwrite."""
    passthrough = F.struct(*map(column, docs.drop("text").columns))
    return docs.select("doc_id", "source", "text", passthrough.alias("carried"))


def _restore_columns(packed_df: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """Unpack the passthrough struct into the columns of `docs`, updating `text` and `n_chars`."""
    overrides = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return packed_df.select(
        *(overrides.get(c, F.col("carried")[c]).alias(c) for c in docs.columns)
    )
