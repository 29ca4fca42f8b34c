"""Derive WAT-style metadata and WET-style plain-text records from crawl responses.

The conversion is map-only, so it needs no shuffle. IDs and dates are derived from the source
record, so a retried task writes identical bytes.
"""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from hailstat.llm.corpus import limit_arrow_batches
from hailstat.llm.warc import (
    Message,
    build_record,
    digest,
    digest_matches,
    parse_record,
    to_record_batches,
)
from hailstat.llm.web_pages import Page, extract_payload, parse_page

_DERIVATIVES_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "source_digest": pa.string(),
        "digests_match": pa.bool_(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a metadata and a conversion record for each response in the binary `record` column.

    Both reference the response by ID, target URI and date, and the metadata links to the
    conversion. The metadata JSON preserves all WARC and HTTP headers, including digests, and adds
    the page's title and links. The conversion contains the full page as plain text.

    Returns the new `record` with its `warc_type`, `record_id`, `refers_to` and `target_uri`, the
    `source_digest` of the response's block, and `digests_match`, which is false if any declared
    digest is wrong and null if none is declared. Other input columns are ignored.

    Non-response records are skipped. Non-text responses produce only metadata, as do unreadable
    HTTP messages, which report the error in `problem`. A null, empty or malformed record produces
    one row with only `problem` set. Fields missing from a response stay null. Records are not
    deduplicated, and empty input produces empty output.
    """

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = (record.as_py() for batch in batches for record in batch["record"])
        return to_record_batches(
            (row for source in sources for row in _derive_records(source or b"")),
            _DERIVATIVES_SCHEMA,
        )

    limit_arrow_batches(records.sparkSession)
    return records.select("record").mapInArrow(
        convert_batches, from_arrow_schema(_DERIVATIVES_SCHEMA)
    )


def _derive_records(record: bytes) -> Iterator[dict]:
    try:
        source = parse_record(record)
    except ValueError as error:
        yield {"problem": f"not a WARC record: {error}"}
        return
    if source.get("WARC-Type") != "response":
        return

    response = page = problem = None
    digest_checks = [digest_matches(source.get("WARC-Block-Digest"), source.body)]
    try:
        response = Message.parse(source.body)
        digest_checks.append(
            digest_matches(source.get("WARC-Payload-Digest"), extract_payload(response))
        )
        page = parse_page(response)
    except ValueError as error:
        problem = f"unreadable response: {error}"

    source_info = {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "source_digest": digest(source.body),
        "digests_match": min(
            (check for check in digest_checks if check is not None), default=None
        ),
        "problem": problem,
    }
    date = source.get("WARC-Date")
    metadata_json = json.dumps(
        _metadata(source, response, page, source_info), ensure_ascii=False
    )
    link = {"WARC-Concurrent-To": page and _record_id("conversion", source_info)}
    yield _build_row(
        "metadata",
        source_info,
        date,
        link | {"Content-Type": "application/json"},
        metadata_json,
    )
    if page:
        fields = {
            "WARC-Truncated": source.get("WARC-Truncated"),
            "Content-Type": "text/plain",
        }
        yield _build_row("conversion", source_info, date, fields, page.text)


def _metadata(
    source: Message, response: Message | None, page: Page | None, source_info: dict
) -> dict:
    return {
        "warc": {
            "version": source.first_line,
            "fields": source.fields,
            "block_digest": source_info["source_digest"],
            "digests_match": source_info["digests_match"],
        },
        "http": response
        and {"status_line": response.first_line, "fields": response.fields},
        "page": page and {"title": page.title, "links": page.links},
    }


def _build_row(
    warc_type: str, source_info: dict, date: str | None, extra_fields: dict, block: str
) -> dict:
    record_id = _record_id(warc_type, source_info)
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": source_info["target_uri"],
        "WARC-Refers-To": source_info["refers_to"],
    }
    record = build_record(fields | extra_fields, block.encode(errors="replace"))
    return source_info | {
        "warc_type": warc_type,
        "record_id": record_id,
        "record": record,
    }


def _record_id(warc_type: str, source_info: dict) -> str:
    name = f"{warc_type} {source_info['refers_to']} {source_info['target_uri']} {source_info['source_digest']}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
