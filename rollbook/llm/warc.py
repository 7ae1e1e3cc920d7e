"""Read responses from WARC archives (ISO 28500) and write WARC records."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from codecs import BOM_UTF8, BOM_UTF16_BE, BOM_UTF16_LE
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.columns import column, let
from rollbook.llm.pages import parse_html
from rollbook.llm.tasks import with_library_shipped

CRLF = "\r\n"
RECORD_END = CRLF * 2
GZIP_MAGIC = b"\x1f\x8b"
HTML_TYPES = ("text/html", "application/xhtml+xml")
CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE | re.ASCII)
BYTE_ORDER_MARKS = {
    BOM_UTF8: "utf-8-sig",
    BOM_UTF16_LE: "utf-16",
    BOM_UTF16_BE: "utf-16",
}
READ_ERRORS = (ValueError, OSError, EOFError, zlib.error)

# The base32 alphabet produced by `conv`, and the RFC 4648 alphabet used in digests.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

BATCH_BYTES = 8 << 20

# Larger records or decompressed payloads don't fit in one Spark value and are reported as errors.
MAX_VALUE_BYTES = 1 << 30

HEADERS_TYPE = "array<struct<name: string, value: string>>"
RESPONSES_SCHEMA = (
    "record_id string, target_uri string, date string, "
    f"warc_headers {HEADERS_TYPE}, status int, http_headers {HEADERS_TYPE}, "
    "block_digest string, payload_digest string, payload_bytes bigint, digests_match boolean, "
    "title string, text string, links array<string>, problem string"
)

Headers = list[tuple[str, str]]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as a (path, content) row. Each file, as stored, must fit in executor memory."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read_responses(
    archives_df: DataFrame, key_column: str = "path", content_column: str = "content"
) -> DataFrame:
    """Return one row per response record, with the archive key and the RESPONSES_SCHEMA columns.

    Archives may be plain or gzipped and hold any number of records. Other record types are
    skipped. Digests are computed, and `digests_match` compares them with any declared digests.
    HTML and other text payloads are decoded in full; `text` is null for other payloads.

    Errors are reported in `problem` rather than raised, including payloads that can't be decoded.
    A null, empty or corrupt archive yields the records read before the failure, then one row with
    only the key and `problem` set. Keys may be null or duplicated. Does not shuffle.
    """
    input_df = with_library_shipped(archives_df).select(
        column(key_column).alias("key"), column(content_column).cast("binary")
    )
    schema = StructType([input_df.schema["key"], *StructType.fromDDL(RESPONSES_SCHEMA)])

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        estimated_bytes = 0
        arrow_schema = to_arrow_schema(schema)
        for key, content in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            for response in _iter_responses(content.as_py() or b""):
                buffer.append({"key": key.as_py(), **response})
                estimated_bytes += 1024 + len(response.get("text") or "")
                if estimated_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, estimated_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return input_df.mapInArrow(parse_partition, schema).withColumnRenamed(
        "key", key_column
    )


def record(headers: Mapping[str, Column], block: Column) -> Column:
    """Build a WARC record with a UTF-8 block, excluding RECORD_END. Null headers are omitted."""
    fields = {**headers, "Content-Length": F.octet_length(block).cast("string")}
    lines = (
        F.concat(F.lit(f"{name}: "), F.translate(fields[name], CRLF, "  "))
        for name in fields
    )
    return F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines, F.lit(""), block)


def write_archives(
    records_df: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write the `record` column to a new directory, as one archive per partition."""
    records_df.select("record").write.text(
        output_dir, compression=compression, lineSep=RECORD_END
    )


def digest(block: Column) -> Column:
    """Return the base32-encoded SHA-1 digest, prefixed with `sha1:`.

    Each group of ten hex digits is converted to eight base32 digits.
    """

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = (
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in range(1, 40, 10)
        )
        joined = F.concat(*(F.lpad(part, 8, "0") for part in parts))
        return F.translate(joined, CONV_DIGITS, BASE32_DIGITS)

    return F.concat(F.lit("sha1:"), let(F.sha1(block), hex_to_base32))


def record_id(name: Column) -> Column:
    """Return a deterministic UUIDv5 record ID, so retried tasks write the same IDs."""

    def format_urn(hex_digest: Column) -> Column:
        variant = F.translate(
            F.substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4
        )
        spans = ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        parts = [F.substring(hex_digest, start, length) for start, length in spans]
        return F.format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
        )

    return let(
        F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary"))),
        format_urn,
    )


def _iter_responses(archive: bytes) -> Iterator[dict]:
    if not archive:
        yield {"problem": "the archive is empty"}
    stream = io.BytesIO(archive)
    try:
        for headers, block in _iter_records(
            gzip.open(stream) if archive[:2] == GZIP_MAGIC else stream
        ):
            if _get_header(headers, "WARC-Type").lower() == "response":
                yield _parse_response(headers, block)
    except READ_ERRORS as error:
        yield {"problem": f"broken archive: {error}"}


def _iter_records(stream: BinaryIO) -> Iterator[tuple[Headers, bytes]]:
    for line in filter(bytes.strip, stream):
        if not line.startswith(b"WARC/"):
            raise ValueError("a record has no version line")
        headers = _read_headers(stream)
        length = _get_header(headers, "Content-Length")
        if not length.isdecimal() or int(length) > MAX_VALUE_BYTES:
            raise ValueError("a record has no usable length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError("a record is cut off")
        yield headers, block


def _read_headers(stream: BinaryIO) -> Headers:
    """Read headers up to the next blank line. An indented line continues the previous header."""
    headers = []
    while line := stream.readline().decode(errors="replace").rstrip(CRLF):
        if line[0] in " \t" and headers:
            name, value = headers.pop()
            headers.append((name, f"{value} {line.strip()}"))
        else:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers


def _get_header(headers: Headers, header_name: str) -> str:
    return next(
        (value for name, value in headers if name.lower() == header_name.lower()), ""
    )


def _parse_response(headers: Headers, block: bytes) -> dict:
    status_match = re.match(rb"HTTP/\S+ +(\d{3}).*\n", block)
    message = io.BytesIO(block[status_match.end() :] if status_match else block)
    http_headers = _read_headers(message) if status_match else []
    payload = message.read()
    digest_inputs = (("WARC-Block-Digest", block), ("WARC-Payload-Digest", payload))
    digest_checks = {
        _verify_digest(_get_header(headers, name), content)
        for name, content in digest_inputs
    } - {None}
    response = {
        "record_id": _get_header(headers, "WARC-Record-ID") or None,
        "target_uri": _get_header(headers, "WARC-Target-URI") or None,
        "date": _get_header(headers, "WARC-Date") or None,
        "warc_headers": headers,
        "status": int(status_match[1]) if status_match else None,
        "http_headers": http_headers,
        "block_digest": _sha1(block),
        "payload_digest": _sha1(payload),
        "payload_bytes": len(payload),
        "digests_match": all(digest_checks) if digest_checks else None,
    }
    try:
        return response | _extract_content(http_headers, payload)
    except READ_ERRORS as error:
        return response | {"problem": f"unreadable payload: {error}"}


def _sha1(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _verify_digest(declared_digest: str, content: bytes) -> bool | None:
    """Check a hex or base32 digest against the content. Return None for an unknown algorithm."""
    algorithm, _, value = declared_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return value.rstrip("=") in (actual.hex(), actual_base32.rstrip("="))


def _extract_content(headers: Headers, payload: bytes) -> dict:
    content_type = _get_header(headers, "Content-Type").lower()
    if not content_type.startswith(("text/", *HTML_TYPES)):
        return {}
    if "chunked" in _get_header(headers, "Transfer-Encoding").lower():
        payload = b"".join(_iter_chunks(io.BytesIO(payload)))
    content_encoding = _get_header(headers, "Content-Encoding").lower()
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        payload = _decompress(payload)
    elif content_encoding not in ("", "identity"):
        raise ValueError(f"unknown content encoding {content_encoding}")
    text = _decode_payload(payload, content_type)
    return parse_html(text) if content_type.startswith(HTML_TYPES) else {"text": text}


def _decompress(payload: bytes) -> bytes:
    """Decompress a gzip (including multi-member), zlib or raw deflate payload.

    Some servers send raw deflate in place of zlib.
    """
    if payload.startswith(GZIP_MAGIC):
        gzip_stream = gzip.open(io.BytesIO(payload))
        content = bytearray()
        while len(content) <= MAX_VALUE_BYTES and (chunk := gzip_stream.read1()):
            content += chunk
        is_complete = len(content) <= MAX_VALUE_BYTES
    else:
        header = int.from_bytes(payload[:2])
        is_zlib = header >> 8 & 0x0F == zlib.DEFLATED and header % 31 == 0
        decompressor = zlib.decompressobj(
            zlib.MAX_WBITS if is_zlib else -zlib.MAX_WBITS
        )
        content = decompressor.decompress(payload, MAX_VALUE_BYTES)
        is_complete = decompressor.eof or not payload
    if not is_complete:
        raise ValueError("it is cut off or too large")
    return bytes(content)


def _decode_payload(payload: bytes, content_type: str) -> str:
    """Decode using the BOM, then the header or HTML head charset, falling back to UTF-8."""
    html_head = (
        payload[:1024].decode("latin-1") if content_type.startswith(HTML_TYPES) else ""
    )
    bom_codecs = (
        codec for bom, codec in BYTE_ORDER_MARKS.items() if payload.startswith(bom)
    )
    for codec in (*bom_codecs, *CHARSET.findall(f"{content_type} {html_head}")):
        with suppress(LookupError, UnicodeError):
            # Some codecs emit lone surrogates, which can't be encoded as UTF-8.
            return payload.decode(codec, "replace").encode(errors="replace").decode()
    return payload.decode(errors="replace")


def _iter_chunks(body: BinaryIO) -> Iterator[bytes]:
    while 0 < (size := int(body.readline().partition(b";")[0], 16)) <= MAX_VALUE_BYTES:
        yield body.read(size)
        body.readline()
