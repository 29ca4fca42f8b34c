"""Test WARC I/O and derivative records on synthetic pages, both valid and corrupted."""

import gzip
import json
from collections import Counter

import pytest

from hailstat.llm.warc import (
    Message,
    build_record,
    digest,
    digest_matches,
    parse_record,
    read_warc,
    write_warc,
)
from hailstat.llm.warc_derivatives import build_derivatives
from hailstat.llm.web_pages import parse_page
from hailstat.session import create_literal_df
from tests.llm.samples import generate_unique_text, with_conflicting_columns

PAGE = (
    "<!DOCTYPE html><title>Caf&eacute;</title><style>p{}</style><script>var t='</p>';</script>"
    "<!-- <a href=/hidden> --><p>One <b>bold</b>\n word &amp; 1 < 2<br>😀"
    "<A class=x HREF='/a?b=1&amp;c'>link</A><img src=logo.png>"
).encode()


def http(body: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body


def response(name: str, block: bytes, **fields: str) -> bytes:
    header = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2025-03-03T00:00:00Z",
        "WARC-Target-URI": f"https://example.org/{name}",
    }
    return build_record(
        header | {key.replace("_", "-"): value for key, value in fields.items()}, block
    )


def table(spark, records):
    return create_literal_df(
        spark, {"record": "binary"}, [(record,) for record in records]
    )


def run_build_derivatives(spark, *records: bytes | None) -> list[dict]:
    return (
        build_derivatives(with_conflicting_columns(table(spark, records)))
        .toArrow()
        .to_pylist()
    )


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark):
    block = http(
        PAGE, "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b,\r\n c"
    )
    record = response("page", block, WARC_Payload_Digest=digest(PAGE))
    rows = run_build_derivatives(spark, record)
    metadata, conversion = (parse_record(row["record"]) for row in rows)
    for row, derived in zip(rows, (metadata, conversion)):
        assert row["refers_to"] == derived.get("WARC-Refers-To") == "<urn:test:page>"
        assert (
            row["target_uri"]
            == derived.get("WARC-Target-URI")
            == "https://example.org/page"
        )
        assert (row["warc_type"], row["record_id"]) == (
            derived.fields[0][1],
            derived.fields[1][1],
        )
        assert row["digests_match"] and digest_matches(
            derived.get("WARC-Block-Digest"), derived.body
        )
    assert metadata.get("WARC-Concurrent-To") == conversion.get("WARC-Record-ID")
    assert conversion.body.decode() == "Café\nOne bold word & 1 < 2\n😀link"

    payload = json.loads(metadata.body)
    assert list(map(tuple, payload["warc"]["fields"])) == parse_record(record).fields
    assert payload["http"]["fields"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert payload["page"] == {
        "title": "Café",
        "links": [
            {"element": "a", "url": "/a?b=1&c"},
            {"element": "img", "url": "logo.png"},
        ],
    }


def test_empty_payload_digest_matches_known_sha1():
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@pytest.mark.parametrize(
    "block",
    [
        http(b"caf\xe9", "Content-Type: text/plain; charset=ISO-8859-1"),
        http(b"<meta charset='cp1252'>caf\xe9"),
        http("café".encode(), "Content-Type: text/html; charset=nonsense"),
        http(b"2\r\nca\r\n3;x\r\nf\xc3\xa9\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
        http(gzip.compress("café".encode(), mtime=0), "Content-Encoding: gzip"),
        http("café<script>never closed".encode() + b"<a <!-- " * 100_000),
    ],
    ids=[
        "header charset",
        "page charset",
        "unknown charset",
        "chunked",
        "gzip",
        "broken markup",
    ],
)
def test_decodes_http_bodies(block):
    assert parse_page(Message.parse(block)).text == "café"


def test_handles_malformed_and_edge_case_records(spark):
    text = " ".join([generate_unique_text("long", 1000)] * 900).encode()
    long_record = response("long", http(text))
    rows = run_build_derivatives(
        spark,
        *(None, b"", b"noise\r\n\r\n", long_record[:-100], long_record, long_record),
        response("request", b"GET / HTTP/1.1\r\n\r\n", WARC_Type="request"),
        response("image", http(b"\x89PNG", "Content-Type: image/png")),
        response("empty", http(b"")),
        response("no http", b"no header"),
        response("damaged", http(b"no gzip", "Content-Encoding: gzip")),
        response("altered", http(b"before")).replace(b"before", b"after!"),
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 19\r\n\r\n" + http(b""),
    )
    outcome_counts = Counter(
        (
            row["refers_to"] and row["refers_to"][10:-1],
            row["digests_match"],
            bool(row["problem"]),
        )
        for row in rows
    )
    assert outcome_counts == {
        (None, None, True): 4,
        ("long", True, False): 4,
        ("image", True, False): 1,
        ("empty", True, False): 2,
        ("no http", True, True): 1,
        ("damaged", True, True): 1,
        ("altered", False, False): 2,
        (None, None, False): 2,
    }
    assert sum(text in (row["record"] or b"") for row in rows[4:8]) == 2


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_byte_for_byte(spark, tmp_path, compression):
    inner = response("inner", http(PAGE))
    records = [
        inner,
        response("nested", http(inner)),
        response("bytes", http(bytes(range(256)))),
    ]
    write_warc(
        table(spark, [*records, None]).repartition(2),
        str(tmp_path / "out"),
        compression,
    )
    actual = read_warc(spark, str(tmp_path / "out")).toArrow()["record"].to_pylist()
    assert sorted(actual) == sorted(records)


def test_truncated_file_returns_complete_records_and_one_null(spark, tmp_path):
    records = [
        response(name, http(generate_unique_text(name, 5000).encode()))
        for name in "abc"
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))[:-500]
    )
    assert read_warc(spark, str(tmp_path)).toArrow()["record"].to_pylist() == [
        *records[:2],
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_build_derivatives(spark) == []
