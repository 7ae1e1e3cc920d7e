"""Tests for WARC processing. All archives, including deliberately corrupted ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import uuid
import zlib

import pytest
from pyspark.sql import functions as F

from rollbook.llm import warc
from rollbook.llm.derivatives import derive_records
from rollbook.llm.pages import parse_html
from rollbook.runtime import create_small_df
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_rows, get_physical_plan

PAGE = (
    "<title>Caf&eacute;</title><script>x='</p>'</script><!-- ad --><p>One <b>é</b>tage<br>two"
    "<a class=x href='/a?b&amp;c' title=\"1>0\">link</a>"
)


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    number,
    payload,
    http_headers="Content-Type: text/html",
    kind="response",
    declared=None,
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\n"
        f"WARC-Date: 2024-01-0{number}T00:00:00Z\r\nWARC-Target-URI: http://site.test/{number}\r\n"
        f"X-Note: folded\r\n over\r\nWARC-Payload-Digest: {declared or sha1(payload)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def split_records(archive):
    """Strictly parse WARC records into (headers, block) pairs, without using the library's reader."""
    while archive:
        raw_header, _, rest = archive.partition(b"\r\n\r\n")
        version, *lines = raw_header.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers["Content-Length"])
        assert version == "WARC/1.1" and rest[length : length + 4] == b"\r\n\r\n"
        assert headers["WARC-Block-Digest"] == sha1(rest[:length])
        yield headers, rest[:length].decode()
        archive = rest[length + 4 :]


def run_derive_records(spark, *archives):
    df = create_small_df(
        spark, [(None, archive) for archive in archives], "path string, bytes binary"
    )
    return derive_records(with_clashing_columns(df), content_column="bytes")


def test_derived_records_are_linked_and_round_trip(spark, tmp_path):
    embedded_header = b"WARC/1.0\r\n\r\n"
    (tmp_path / "in").mkdir()
    members = [response(1, PAGE.encode()), response(2, b"", kind="request")]
    (tmp_path / "in" / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    (tmp_path / "in" / "b.warc").write_bytes(
        response(3, embedded_header, "Content-Type: image/png")
    )
    result_df = derive_records(warc.read_archives(spark, str(tmp_path / "in")))
    assert "Exchange" not in get_physical_plan(result_df)
    warc.write_archives(result_df, str(tmp_path / "out"))

    output = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/part-*")
    )
    records = {
        (headers["WARC-Refers-To"], headers["WARC-Type"]): (headers, block)
        for headers, block in split_records(output)
    }
    assert len(records) == 3 and ("<urn:test:3>", "metadata") in records
    metadata_headers, metadata = records["<urn:test:1>", "metadata"]
    text_headers, text = records["<urn:test:1>", "conversion"]
    assert text == "Café\nOne étage\ntwolink"
    assert (
        text_headers["WARC-Concurrent-To"]
        == metadata_headers["WARC-Record-ID"]
        != text_headers["WARC-Record-ID"]
    )
    for headers in (metadata_headers, text_headers):
        assert headers["WARC-Target-URI"] == "http://site.test/1"
        assert headers["WARC-Date"] == "2024-01-01T00:00:00Z"
        assert headers["WARC-Source-Payload-Digest"] == sha1(PAGE.encode())

    envelope = json.loads(metadata)["Envelope"]
    assert len(envelope["WARC-Header-Metadata"]) == 7
    assert envelope["WARC-Header-Metadata"][4] == {
        "name": "X-Note",
        "value": "folded over",
    }
    assert envelope["HTTP-Response-Metadata"] == {
        "Status": 200,
        "Headers": [{"name": "Content-Type", "value": "text/html"}],
        "Entity-Length": len(PAGE.encode()),
        "Entity-Digest": sha1(PAGE.encode()),
        "HTML-Metadata": {"Title": "Café", "Links": ["/a?b&c"]},
    }


def test_decompresses_and_decodes_payloads_without_truncation(spark):
    gzipped = gzip.compress("<p>é".encode("latin-1"))
    chunked = b"3;x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:3],
        len(gzipped) - 3,
        gzipped[3:],
    )
    http_headers = (
        "Content-Type: text/html; charset=ISO-8859-1\r\nTransfer-Encoding: chunked"
    )
    records = [
        response(1, chunked, f"{http_headers}\r\nContent-Encoding: gzip"),
        response(2, b"<p>\xff", "Content-Type: text/plain; charset=unheard-of"),
        response(3, b"<p>long" * 200_000),
        response(4, b""),
    ]
    rows = (
        run_derive_records(spark, b"".join(records))
        .filter("record_type = 'conversion'")
        .collect()
    )
    texts = [row.record.partition("\r\n\r\n")[2] for row in rows]
    assert texts == ["é", "<p>�", "\n".join(["long"] * 200_000), ""]


def test_handles_content_encodings_and_detects_charsets(spark):
    plain_headers = "Content-Type: text/plain"
    text = "é charset=koi8-r"
    gzip_headers, deflate_headers = (
        f"{plain_headers}\r\nContent-Encoding: {name}" for name in ("gzip", "deflate")
    )
    cases = [
        (
            gzip.compress(text.encode()[:1]) + gzip.compress(text.encode()[1:]),
            gzip_headers,
            text,
        ),
        (zlib.compress(text.encode()), deflate_headers, text),
        (zlib.compress(text.encode(), wbits=-zlib.MAX_WBITS), deflate_headers, text),
        (b"", gzip_headers, ""),
        (gzip.compress(text.encode())[:-9], gzip_headers, None),
        (zlib.compress(text.encode())[:-5], deflate_headers, None),
        (text.encode("utf-16"), plain_headers, text),
        (text.encode("utf-8-sig"), f"{plain_headers}; charset=latin-1", text),
        (text.encode(), f"{plain_headers}; charset=idna", text),
        (
            b"<meta charset=latin-1>\xe9",
            "Content-Type: text/html; charset=unheard-of",
            "é",
        ),
    ]
    rows = [(index, response(1, *case[:2])) for index, case in enumerate(cases)]
    responses_df = warc.read_responses(
        create_small_df(spark, rows, "path int, content binary")
    )
    assert_rows(
        responses_df.select("path", "text", F.isnotnull("problem")),
        [(index, case[2], case[2] is None) for index, case in enumerate(cases)],
    )


def test_reports_errors_without_dropping_valid_records(spark):
    valid_record = response(1, b"x")
    result_df = run_derive_records(
        spark,
        None,
        b"",
        b"junk",
        valid_record + valid_record[:-9],
        valid_record,
        b"WARC/1.1\nWARC-Type: response\nContent-Length: 1\n\nx",
        response(2, b"x", declared=sha1(b"y")),
        response(3, b"x", "Content-Type: text/html\r\nContent-Encoding: br"),
    )
    assert result_df.select("record_id").dropna().distinct().count() == 6
    assert_rows(
        result_df.select("record_type", "refers_to", "digests_match", "problem"),
        [
            *[(None, None, None, "the archive is empty")] * 2,
            (None, None, None, "broken archive: a record has no version line"),
            (None, None, None, "broken archive: a record is cut off"),
            *[(kind, "<urn:test:1>", True, None) for kind in ("metadata", "conversion")]
            * 2,
            ("metadata", None, None, None),
            *[
                (kind, "<urn:test:2>", False, None)
                for kind in ("metadata", "conversion")
            ],
            (
                "metadata",
                "<urn:test:3>",
                True,
                "unreadable payload: unknown content encoding br",
            ),
        ],
    )


def test_digests_and_record_ids_match_standard_library(spark):
    names = [f"é{index}" for index in range(300)]
    df = create_small_df(spark, [(name,) for name in names], "name string")
    assert_rows(
        df.select(warc.digest(F.col("name")), warc.record_id(F.col("name"))),
        [
            (sha1(name.encode()), f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>")
            for name in names
        ],
    )


@pytest.mark.parametrize(
    "piece", ["<a ", "<a href='", "<!--", "<script", '<p x="', "< ", "&"]
)
def test_parses_malformed_html_in_linear_time(piece):
    assert parse_html("start<p>" + piece * 100_000)["text"].startswith("start")


def test_handles_empty_input(spark):
    assert_rows(run_derive_records(spark), [])
