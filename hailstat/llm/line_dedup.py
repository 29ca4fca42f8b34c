"""Remove lines that repeat across documents, such as menus, cookie notices and licences.

Each line is reduced to the SHA-256 of its normalized key. Two Bloom filters (seen once and seen
twice) rule out most lines before the shuffle. Only the remaining candidates are shuffled to compute
exact counts and find their first occurrence.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from hailstat.llm.arrays import (
    list_lengths,
    segment_ids,
    concat_ranges,
    chunk_text_batches,
)
from hailstat.llm.bloom import build_duplicate_filter
from hailstat.llm.corpus import (
    KEY,
    KEY_DDL,
    add_doc_keys,
    limit_arrow_batches,
    restore_columns,
)
from hailstat.operators.skew import lookup_join
from hailstat.session import checkpointed


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    max_filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Drop lines whose key occurs in at least `min_docs` documents.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased; keys shorter than `min_chars` code points are ignored. With `keep_first`, the first
    occurrence of each repeated key is kept in the document with the minimum ID. Adds `n_lines`
    (before dropping), `n_dropped` and `clean_text`.

    A null or empty text is treated as one empty line. Rows with the same ID count as one document,
    as do all rows with a null ID, which sort last. Duplicate rows get the same result. Texts are
    never truncated, and empty input produces empty output.

    `max_filter_bytes` caps the size of the broadcast Bloom filter. Allow two bytes per repeated
    key; a smaller filter shuffles more lines but does not change the result.
    """
    if min_docs < 2:
        raise ValueError("a repeated line occurs in at least two documents")
    limit_arrow_batches(docs.sparkSession)
    rows = add_doc_keys(docs)
    lines = checkpointed(_line_digests(rows, min_chars))
    candidates = checkpointed(_find_candidate_lines(lines, max_filter_bytes))
    lines_to_drop = _confirm_repeated_lines(candidates, min_docs, keep_first)
    drops_per_doc = lines_to_drop.groupBy(*KEY).agg(
        collect_set("line").alias("dropped")
    )

    annotated = lookup_join(
        rows, drops_per_doc, KEY, spread_by="text", how="left"
    ).withColumns(
        {
            "lines": split(coalesce("text", lit("")), "\n"),
            "dropped": coalesce("dropped", array()),
        }
    )
    keep_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return restore_columns(
        annotated,
        docs,
        n_lines=size("lines").cast("bigint"),
        n_dropped=size("dropped").cast("bigint"),
        clean_text=concat_ws("\n", transform(keep_indices, lambda i: col("lines")[i])),
    )


def _line_digests(rows: DataFrame, min_chars: int) -> DataFrame:
    """Return the document key, line number and `digest` of each line whose key is long enough."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            lines = pc.split_pattern(chunk["text"].fill_null(""), "\n")
            counts = list_lengths(lines)
            keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
            eligible = pc.utf8_length(keys).to_numpy() >= min_chars
            encoded = (
                keys.filter(eligible)
                .cast(pa.large_binary())
                .to_numpy(zero_copy_only=False)
            )
            digests = pa.array(
                [hashlib.sha256(key).digest() for key in encoded], pa.binary()
            )
            indices = pa.array(
                concat_ranges(np.zeros_like(counts), counts)[eligible], pa.int32()
            )
            doc_keys = chunk.select(KEY).take(segment_ids(counts)[eligible])
            yield doc_keys.append_column("line", indices).append_column(
                "digest", digests
            )

    return rows.select(*KEY, "text").mapInArrow(
        hash_lines, f"{KEY_DDL}, line int, digest binary"
    )


def _find_candidate_lines(lines: DataFrame, max_filter_bytes: int) -> DataFrame:
    hashed = lines.withColumn("hash", xxhash64("digest"))
    duplicate_filter = build_duplicate_filter(hashed, lines.count(), max_filter_bytes)
    broadcast_filter = lines.sparkSession.sparkContext.broadcast(duplicate_filter)

    @arrow_udf("boolean")
    def is_candidate(hashes: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_filter.value.may_hold(hashes.to_numpy().view(np.uint64))
        )

    return hashed.filter(is_candidate("hash")).drop("hash")


def _confirm_repeated_lines(
    candidates: DataFrame, min_docs: int, keep_first: bool
) -> DataFrame:
    """Return the candidate lines to drop, based on exact document counts.

    Aggregating by key and document first mitigates skew from hot keys.
    """
    position = struct(*KEY, "line")
    repeated = (
        candidates.groupBy("digest")
        .agg(count_distinct("doc").alias("n_docs"), F.min(position).alias("first"))
        .filter(col("n_docs") >= min_docs)
        .select("digest", "first")
    )
    confirmed = lookup_join(candidates, repeated, ["digest"], spread_by="doc")
    return confirmed.filter(position != col("first")) if keep_first else confirmed
