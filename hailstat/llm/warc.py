"""Parse, build, read and write WARC records (ISO 28500), stored in a binary `record` column."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hailstat.llm.arrays import CHUNK_BYTES

BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP message, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Parse a message, joining folded lines. Raises ValueError on an unterminated header."""
        header, separator, body = data.partition(BLANK_LINE)
        if not separator:
            raise ValueError("the header has no end")
        unfolded = (
            header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
        )
        first_line, *lines = unfolded.split("\r\n")
        fields = (line.partition(":") for line in lines)
        return cls(
            first_line,
            [(name.strip(), value.strip()) for name, _, value in fields],
            body,
        )

    def get(self, name: str) -> str | None:
        """Return the value of the first header field matching `name`, ignoring case."""
        lower_name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == lower_name), None
        )


def parse_record(record: bytes) -> Message:
    """Parse a record, with its content block as `body`. Raises ValueError if invalid or truncated."""
    message = Message.parse(record)
    length = _block_length(message)
    if len(message.body) < length:
        raise ValueError("the block is cut off")
    return Message(message.first_line, message.fields, message.body[:length])


def build_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a record with its content length and block digest, omitting fields set to None."""
    fields = fields | {
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = (
        f"{name}: {' '.join(val.split())}"
        for name, val in fields.items()
        if val is not None
    )
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def digest(data: bytes) -> str:
    """Return the digest of `data` in the `sha1:<base32>` format used by crawlers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(labelled_digest: str | None, data: bytes) -> bool | None:
    """Verify a base32 or hex digest. Returns None if it is missing or its algorithm is unknown."""
    algorithm, _, expected = (labelled_digest or "").upper().partition(":")
    if algorithm not in ("MD5", "SHA1", "SHA256", "SHA512"):
        return None
    actual = hashlib.new(algorithm.lower(), data).digest()
    return expected == actual.hex().upper() or (
        expected.rstrip("=") == base64.b32encode(actual).decode().rstrip("=")
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read plain or gzipped WARC files under `path` into `file` and `record` columns.

    A task holds one file's raw bytes in memory and decompresses them record by record. If a file is
    corrupt, a final row with a null `record` represents the unreadable remainder.
    """
    schema = pa.schema({"file": pa.string(), "record": pa.binary()})

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"file": file_path, "record": record}
            for batch in batches
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"])
            for record in _iter_records(content.as_py())
        )
        return to_record_batches(rows, schema)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", "content").mapInArrow(
        split_records, "file string, record binary"
    )


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write non-null `record` values to a new directory, one WARC file per partition.

    Spark's text writer preserves the raw bytes and commits a retried task only once.
    """
    unterminated = expr(
        f"substring(record, 1, length(record) - {len(BLANK_LINE)})"
    ).cast("string")
    writer = records.filter("record IS NOT NULL").select(unterminated).write
    writer.text(path, compression=compression, lineSep=BLANK_LINE.decode())


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches bounded by the total size of their `record` values."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("record") or b"") + 256
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _block_length(header: Message) -> int:
    length = header.get("Content-Length") or ""
    if not (header.first_line.startswith("WARC/") and length.isdecimal()):
        raise ValueError("the version or the length is missing")
    return int(length)


def _iter_records(content: bytes) -> Iterator[bytes | None]:
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while header := _read_next_header(stream):
            length = _block_length(Message.parse(header))
            block = stream.read(length)
            yield header + block + BLANK_LINE if len(block) == length else None
    except (ValueError, OverflowError, EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _read_next_header(stream: BinaryIO) -> bytes:
    lines = []
    for line in stream:
        if lines or line.strip():
            lines.append(line)
            if line == b"\r\n":
                break
    return b"".join(lines)
