"""Distributed construction of Bloom filters for hashes seen at least once and at least twice.

The filters are blocked: a hash selects one 64-bit block and one bit in each 16-bit lane. Two filter
pairs merge into `once = a.once | b.once` and `twice = a.twice | b.twice | (a.once & b.once)`, so
each task builds partial filters and downstream tasks merge them slice by slice. No process ever
holds the entire seen-once filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col

from hailstat.llm.arrays import to_list_array, run_start_mask, mix64
from hailstat.session import checkpointed, get_shuffle_partitions

_HASHES_PER_BLOCK = 2
_BLOCKS_PER_SLICE = 1 << 19
_LANE_OFFSETS = (0, 16, 32, 48)
_FILTER_COLUMNS = ("block", "once", "twice")


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """A Bloom filter of all hashes seen at least twice. False positives are possible."""

    blocks: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test unsigned `hashes` for membership; False means definitely not a duplicate."""
        masks = _bit_masks(hashes)
        return self.blocks[hashes % len(self.blocks)] & masks == masks


def build_duplicate_filter(
    hashes_df: DataFrame, expected_rows: int, max_bytes: int
) -> DuplicateBloomFilter:
    """Build a duplicate filter from the bigint `hash` column of `hashes_df`.

    The filters are initially sized for `expected_rows`. The seen-twice filter is then folded to fit
    its contents, capped at `max_bytes`. Folding adds false positives but no false negatives.
    """
    n_blocks = _next_power_of_two(expected_rows // _HASHES_PER_BLOCK)
    n_slices = max(
        4 * get_shuffle_partitions(hashes_df.sparkSession),
        n_blocks // _BLOCKS_PER_SLICE,
    )

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["hash"].to_numpy().view(np.uint64)
            filters = _merged(
                hashes % n_blocks, _bit_masks(hashes), np.zeros_like(hashes)
            )
            yield _slice_filters(filters, n_slices)

    filter_ddl = ", ".join(f"{name} array<bigint>" for name in _FILTER_COLUMNS)
    partial_filters = hashes_df.select("hash").mapInArrow(
        build_partial_filters, f"slice bigint, {filter_ddl}"
    )
    duplicate_blocks = checkpointed(
        partial_filters.groupBy("slice").applyInArrow(
            _merge_duplicate_blocks, "block bigint, bits bigint"
        )
    )

    blocks = np.zeros(
        min(
            _next_power_of_two(duplicate_blocks.count()),
            n_blocks,
            _max_blocks(max_bytes),
        ),
        np.int64,
    )
    folded = duplicate_blocks.groupBy((col("block") % len(blocks)).alias("block")).agg(
        bit_or("bits")
    )
    block_ids, bits = (column.to_numpy() for column in folded.toArrow().columns)
    blocks[block_ids] = bits
    return DuplicateBloomFilter(blocks.view(np.uint64))


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    mixed = mix64(hashes)
    return np.bitwise_or.reduce(
        [1 << (offset + (mixed >> offset & 15)) for offset in _LANE_OFFSETS]
    )


def _merged(
    block_ids: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> list[np.ndarray]:
    """Merge entries with the same block id pairwise until one entry per block remains."""
    order = np.argsort(block_ids)
    block_ids, once, twice = block_ids[order], once[order], twice[order]
    while not (is_run_start := run_start_mask(block_ids)).all():
        indices = np.arange(len(block_ids))
        right = np.flatnonzero(
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2
        )
        twice[right - 1] |= twice[right] | (once[right - 1] & once[right])
        once[right - 1] |= once[right]
        block_ids, once, twice = (
            np.delete(column, right) for column in (block_ids, once, twice)
        )
    return [block_ids, once, twice]


def _slice_filters(filters: list[np.ndarray], n_slices: int) -> pa.RecordBatch:
    slice_ids = (filters[0] % n_slices).view(np.int64)
    order = np.argsort(slice_ids)
    starts = np.flatnonzero(run_start_mask(slice_ids[order]))
    list_arrays = [
        to_list_array(np.append(starts, len(order)), column[order].view(np.int64))
        for column in filters
    ]
    return pa.record_batch(
        [slice_ids[order][starts], *list_arrays], ["slice", *_FILTER_COLUMNS]
    )


def _merge_duplicate_blocks(parts: pa.Table) -> pa.Table:
    """Merge a slice's seen-twice blocks, dropping those with an empty lane as they cannot match."""
    columns = (
        parts[name].combine_chunks().flatten().to_numpy() for name in _FILTER_COLUMNS
    )
    block_ids, _, twice = _merged(*columns)
    can_match = np.logical_and.reduce(
        [(twice >> offset) & 0xFFFF != 0 for offset in _LANE_OFFSETS]
    )
    return pa.table({"block": block_ids[can_match], "bits": twice[can_match]})


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _max_blocks(max_bytes: int) -> int:
    return 1 << (max(max_bytes // 8, 1).bit_length() - 1)
