"""Build a crawl's derivative archives: metadata (WAT) and plain text (WET) for each response."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm import warc
from rollbook.llm.columns import column


def derive_records(
    archives: DataFrame, key_column: str = "path", content_column: str = "content"
) -> DataFrame:
    """Return a `metadata` record for each response, plus a `conversion` record if it is text.

    The output columns are the archive key, record_type, record_id, refers_to, target_uri,
    source_payload_digest, digests_match, block_digest, `record` (for `warc.write_archives`) and
    `problem`. Both records reference the response's id and keep its URI, date and payload digest.
    The conversion also references its metadata record, whose JSON has all source headers in order.

    Ids are deterministic, so duplicate responses and reruns produce identical records. If a
    response has no id, URI or date, that header is omitted. An empty page yields an empty
    conversion. A null, empty or corrupt archive adds one row that only reports a `problem`. Pages
    are never truncated. Other columns are ignored, and empty input yields empty output.
    """
    keyed = archives.select(column(key_column), column(content_column)).toDF(
        "key", "content"
    )
    responses = warc.read_responses(keyed, "key").withColumnsRenamed(
        {"record_id": "refers_to", "block_digest": "source_block_digest"}
    )
    is_response = F.isnotnull("source_block_digest")
    records = F.array(
        F.when(
            is_response,
            _build_derived_record("metadata", "application/json", _metadata()),
        ),
        F.when(
            F.isnotnull("text"),
            _build_derived_record("conversion", "text/plain", F.col("text")),
        ),
    )
    derived = responses.select(
        "*", F.inline_outer(F.array_compact(records))
    ).withColumns(
        {
            "record_id": _derived_record_id(F.col("record_type")),
            "block_digest": warc.digest(F.col("block")),
        }
    )
    is_conversion = F.col("record_type") == "conversion"
    headers = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Concurrent-To": F.when(
            is_conversion, _derived_record_id(F.lit("metadata"))
        ),
        "WARC-Source-Payload-Digest": F.col("payload_digest"),
        "WARC-Block-Digest": F.col("block_digest"),
        "Content-Type": F.col("content_type"),
    }
    return derived.select(
        F.col("key").alias(key_column),
        "record_type",
        "record_id",
        "refers_to",
        "target_uri",
        F.col("payload_digest").alias("source_payload_digest"),
        "digests_match",
        "block_digest",
        F.when(is_response, warc.record(headers, F.col("block"))).alias("record"),
        "problem",
    )


def _build_derived_record(record_type: str, content_type: str, block: Column) -> Column:
    return F.struct(
        F.lit(record_type).alias("record_type"),
        F.lit(f"{content_type}; charset=utf-8").alias("content_type"),
        block.alias("block"),
    )


def _derived_record_id(record_type: Column) -> Column:
    source_key = F.concat_ws(
        " ", "refers_to", "target_uri", "date", "source_block_digest"
    )
    return F.when(
        record_type.isNotNull(),
        warc.record_id(F.concat_ws(" ", record_type, source_key)),
    )


def _metadata() -> Column:
    def to_struct(fields: dict[str, Column]) -> Column:
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    html_metadata = to_struct({"Title": F.col("title"), "Links": F.col("links")})
    http_metadata = {
        "Status": F.col("status"),
        "Headers": F.col("http_headers"),
        "Entity-Length": F.col("payload_bytes"),
        "Entity-Digest": F.col("payload_digest"),
        "HTML-Metadata": F.when(F.isnotnull("links"), html_metadata),
    }
    envelope = {
        "WARC-Header-Metadata": F.col("warc_headers"),
        "Block-Digest": F.col("source_block_digest"),
        "Digests-Match": F.col("digests_match"),
        "HTTP-Response-Metadata": to_struct(http_metadata),
    }
    return F.to_json(
        to_struct({"Envelope": to_struct(envelope)}), {"ignoreNullFields": "true"}
    )
