"""Pack documents into fixed-capacity training sequences, splitting only those that are too long.

    build_sequences(pack_pieces(tokenize_into_pieces(docs)))

Only piece counts are collected to the driver. `packing_plan` turns the length histogram into slots,
and each piece is assigned the slot that matches its rank by length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    floor,
    from_json,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from hailstat.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    chunk_text_batches,
)
from hailstat.llm.corpus import limit_arrow_batches
from hailstat.llm.packing_plan import Layout, plan_layouts
from hailstat.llm.tokens import encoder, vocabulary_path
from hailstat.session import checkpointed, get_shuffle_partitions

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
_PIECES_DDL = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
_COUNTS_DDL = "number bigint, count bigint"
# Rank ranges are hash-partitioned, so each task needs several to balance the load.
_RANGES_PER_TASK = 16
# Every non-empty task allocates whole memory pages, and creates a file if the result is written.
_MIN_RANGE_ROWS = 1024


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `token_ids` (little-endian uint32). Other input columns are dropped. A null or empty text yields
    one piece containing only `end_id`. Null IDs and duplicate rows are preserved. The tokenizer
    file must be available at the same path on every executor.
    """
    limit_arrow_batches(docs.sparkSession)
    path = tokenizer_path or vocabulary_path(TOKENIZER_FILE)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            offsets, ids = encoder(path).encode(chunk["text"])
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            row = segment_ids(n_pieces)
            piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(doc_lengths[row] - piece * capacity, capacity)
            tokens = to_binary_array(
                lengths_to_offsets(lengths), np.insert(ids, offsets[1:], end_id)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": piece * capacity,
                    "length": lengths,
                    "token_ids": tokens.cast(pa.binary()),
                }
            )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize, _PIECES_DDL
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bin-pack pieces by `length`, adding a `sequence_id` and an `offset` to each row.

    Sequences are numbered from 0 and filled contiguously from offset 0. Ties and duplicate rows
    each get their own slot, and empty input produces empty output. Other columns pass through.
    Raises ValueError if a length is null or outside [1, `capacity`]; `tokenize_into_pieces` never
    produces such lengths.
    """
    length = col("length").cast("bigint")
    rows = checkpointed(pieces.select(struct("*").alias("row"), length.alias("length")))
    histogram = _length_histogram(rows, capacity)
    slots = _Slots(plan_layouts(histogram))

    @arrow_udf("sequence_id bigint, offset bigint")
    def find_slot(ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            slots.find(ranks.to_numpy()), ["sequence_id", "offset"]
        )

    passthrough = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    assigned = _add_global_rank(rows, histogram).select(
        "row", find_slot("rank").alias("place")
    )
    return assigned.select(
        *(col("row")[name].alias(name) for name in passthrough), "place.*"
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and its pieces' `doc_ids` and `lengths`."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select(
        "sequence_id",
        aggregate("parts.token_ids", lit(b""), lambda a, b: concat(a, b)).alias(
            "token_ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def _length_histogram(df: DataFrame, capacity: int) -> np.ndarray:
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = _count_by_value(df, length_bin, capacity + 1)
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _add_global_rank(df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based global rank by length, salt and digest, using one shuffle and one sort.

    Salt and digest are uniformly distributed, so together with the histogram they give an
    approximate rank. This splits the rows into ranges of similar size, even within a frequent
    length, and per-range row counts give each range's exact starting rank. Ranks depend only on
    row content, so they are deterministic across task retries.
    """
    n_tasks = get_shuffle_partitions(df.sparkSession)
    length = col("length")
    salt = pmod(F.hash("row"), lit(n_tasks))
    digest = xxhash64("row")
    offsets = _offsets_column(histogram)
    quantile = (salt + (digest / 2.0**64 + 0.5)) / n_tasks
    approx_rank = offsets[length] + (offsets[length + 1] - offsets[length]) * quantile
    n_ranges = n_tasks * _RANGES_PER_TASK
    range_size = max(int(histogram.sum()) // n_ranges + 1, _MIN_RANGE_ROWS)
    df = df.withColumn("stretch", floor(approx_rank / range_size))
    range_id = col("stretch")
    first_rank = _offsets_column(_count_by_value(df, range_id, n_ranges))[range_id]
    row_number = F.row_number().over(
        Window.partitionBy(range_id).orderBy(length, salt, digest)
    )
    return df.withColumn("rank", first_rank + row_number - 1)


def _count_by_value(df: DataFrame, value_col: Column, n_bins: int) -> np.ndarray:
    """Count the rows for each value of `value_col` in [0, `n_bins`).

    Each core accumulates partial counts in a small array, and a single task merges them. `groupBy`
    would allocate a multi-megabyte memory page per task on both sides of the shuffle, inflating
    executor heap usage.
    """

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_bins, np.int64)
        for batch in batches:
            np.add.at(sums, batch["number"].to_numpy(), batch["count"].to_numpy())
        seen = np.flatnonzero(sums)
        yield pa.record_batch({"number": seen, "count": sums[seen]})

    n_cores = df.sparkSession.sparkContext.defaultParallelism
    unit_counts = df.select(
        value_col.alias("number"), lit(1).cast("bigint").alias("count")
    )
    partial_counts = unit_counts.coalesce(n_cores).mapInArrow(sum_counts, _COUNTS_DDL)
    counts = np.zeros(n_bins, np.int64)
    for value, count in (
        partial_counts.repartition(1).mapInArrow(sum_counts, _COUNTS_DDL).collect()
    ):
        counts[value] = count
    return counts


def _offsets_column(counts: np.ndarray) -> Column:
    """Return `lengths_to_offsets(counts)` as a constant array column.

    The array is serialized as JSON so that it can be sent to Spark in a single call.
    """
    return from_json(lit(str(lengths_to_offsets(counts).tolist())), "array<bigint>")


class _Slots:
    """Index of a packing plan's slots, numbered consecutively in order of length."""

    def __init__(self, layouts: list[Layout]):
        runs, first_sequence = [], 0
        for layout in layouts:
            offset = 0
            for length, count in layout.runs:
                runs.append(
                    (length, first_sequence, offset, count, count * layout.repeats)
                )
                offset += length * count
            first_sequence += layout.repeats
        table = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self._length, self._sequence, self._offset, self._each, slot_counts = table.T
        self._first_slot = lengths_to_offsets(slot_counts)

    def find(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence ID and offset for each piece rank."""
        run = np.searchsorted(self._first_slot, ranks, "right") - 1
        repeat, position = np.divmod(ranks - self._first_slot[run], self._each[run])
        return (
            self._sequence[run] + repeat,
            self._offset[run] + position * self._length[run],
        )
