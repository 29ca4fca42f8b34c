"""Cross-document substring deduplication using difference-cover anchors.

A difference cover modulo v is a set of residues whose pairwise differences include every residue.
For any two positions, there is thus a shift below v that moves both into the cover. If two
documents share a window of w words, they also share an *anchor* of w - v + 1 words that starts at
a cover position in both, at the same offset within the window.

1. Hash and shuffle only the anchors: three for every seven words, by default.
2. Extend repeated anchors left and right into the candidate windows that contain them.
3. Group those windows and remove all occurrences outside the document with the smallest id.

Occurrences are never compared pairwise. Windows are matched on a 64-bit hash plus a bucket derived
from a second hash, so the effective hash width grows with the corpus.
"""

from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, octet_length

from hailstat.llm.arrays import (
    chunk_slices,
    range_mask,
    list_lengths,
    segment_ids,
    mix64,
)
from hailstat.llm.corpus import KEY, add_doc_keys, limit_arrow_batches, restore_columns
from hailstat.llm.occurrences import OCCURRENCE, resolve_occurrences
from hailstat.llm.words import SPANS_DDL, Words, phrase_hashes
from hailstat.session import get_shuffle_partitions

# A task loads one bucket at a time; each bucket holds the phrases from about this much text.
TEXT_BYTES_PER_BUCKET = 8 << 20
# The low bits of a mark store the window's position. If the window inherits its removal decision
# from an identical window in the same text, the high bits store that window's position plus 1.
_POSITION_BITS = 32
_REMOVAL_RESULT_DDL = (
    f"n_words bigint, n_removed bigint, spans {SPANS_DDL}, clean_text string"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove every run of `window` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace, and all windows are evaluated against the original input.
    Adds `n_words`, `n_removed`, `spans` (the merged removed ranges) and `clean_text`. `period` only
    affects performance: a larger value gives fewer but shorter anchors, with more chance matches.

    Null and empty texts have no words. Rows with the same id are never deduplicated against each
    other, so duplicate rows get the same result; null ids sort last. Texts are never truncated,
    and empty input produces empty output.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must lie between 1 and the window")
    limit_arrow_batches(docs.sparkSession)
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(docs.sparkSession), n_bytes // TEXT_BYTES_PER_BUCKET
    )
    find_anchors = partial(
        _find_anchors, length=window - period + 1, period=period, n_buckets=n_buckets
    )
    find_windows = partial(
        _find_candidate_windows, length=window, period=period, n_buckets=n_buckets
    )

    @arrow_udf(_REMOVAL_RESULT_DDL)
    def remove_spans(texts: pa.Array, marks: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_marked_spans(texts[chunk], marks[chunk], window)
                for chunk in chunk_slices(texts)
            ]
        )

    # Shuffle the texts once and reuse the result in all three passes.
    keyed_docs = add_doc_keys(docs).repartition(*KEY)
    repeated_anchors = resolve_occurrences(
        keyed_docs.sortWithinPartitions(*KEY),
        find_anchors,
        _filter_repeated_anchors,
        n_buckets,
    )
    docs_with_anchors = keyed_docs.join(
        repeated_anchors, KEY, "left"
    ).sortWithinPartitions(*KEY)
    duplicates = resolve_occurrences(
        docs_with_anchors, find_windows, _filter_duplicate_windows, n_buckets
    )
    return restore_columns(
        keyed_docs.join(duplicates, KEY, "left").withColumn(
            "cut", remove_spans("text", "marks")
        ),
        docs,
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
        spans=col("cut.spans"),
        clean_text=coalesce("cut.clean_text", "text"),
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a small difference cover modulo `period`, minimal for periods up to 21."""
    if period > 21:
        root = int(np.ceil(np.sqrt(period)))
        return tuple(
            sorted({*range(root), *(root * step % period for step in range(root + 1))})
        )
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


def _find_anchors(
    chunk: pa.RecordBatch, length: int, period: int, n_buckets: int
) -> np.ndarray:
    words = Words(chunk["text"])
    positions = np.arange(len(words)) - words.bounds[words.text_of]
    in_cover = np.isin(np.arange(period), difference_cover(period))
    records = _build_occurrences(
        chunk, words, in_cover[positions % period], length, n_buckets
    )
    # A 32-bit key is enough here, because a hash collision only costs an unnecessary extension.
    records["key"] &= 0xFFFFFFFF
    return records


def _find_candidate_windows(
    chunk: pa.RecordBatch, length: int, period: int, n_buckets: int
) -> np.ndarray:
    chunk = chunk.filter(chunk["marks"].is_valid())
    words = Words(chunk["text"])
    text_start = words.bounds[segment_ids(list_lengths(chunk["marks"]))]
    anchor = text_start + chunk["marks"].flatten().to_numpy()
    start_mask = range_mask(
        len(words), np.maximum(anchor - period + 1, text_start), anchor + 1
    )
    return _build_occurrences(chunk, words, start_mask, length, n_buckets)


def _build_occurrences(
    chunk: pa.RecordBatch,
    words: Words,
    start_mask: np.ndarray,
    length: int,
    n_buckets: int,
) -> np.ndarray:
    """Build a record for each `length`-word phrase that starts in the mask and fits in its text."""
    starts = np.flatnonzero(start_mask)
    starts = starts[starts + length <= words.bounds[words.text_of[starts] + 1]]
    text_idx = words.text_of[starts]
    hashes = words.hashes()
    records = np.zeros(len(starts), OCCURRENCE)
    records["key"] = phrase_hashes(hashes, starts, length)
    records["bucket"] = phrase_hashes(mix64(hashes), starts, length) % n_buckets
    records["mark"] = starts - words.bounds[text_idx]
    for name in KEY:
        records[name] = chunk[name].to_numpy()[text_idx]
    return records


def _filter_repeated_anchors(
    anchors: np.ndarray, heads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_singleton = heads & np.roll(heads, -1)
    return anchors.compress(~is_singleton), anchors.compress(heads)


def _filter_duplicate_windows(
    windows: np.ndarray, heads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split windows into resolved duplicates and unresolved occurrences.

    The smallest document id in each group stays unresolved, as a smaller one may exist elsewhere.
    """
    group_ids = np.cumsum(heads) - 1
    is_first = np.ones(len(windows), bool)
    for name in (*KEY, "mark"):
        values = np.where(is_first, windows[name], np.iinfo(windows[name].dtype).max)
        is_first &= (
            values == np.minimum.reduceat(values, np.flatnonzero(heads))[group_ids]
        )
    first_idx = np.flatnonzero(is_first)
    canonical = first_idx[np.searchsorted(group_ids[first_idx], group_ids)]

    in_later_doc = windows["doc"] > windows["doc"][canonical]
    in_same_text = ~in_later_doc & (windows["tag"] == windows["tag"][canonical])
    is_self_dup = in_same_text & ~is_first
    windows["mark"][is_self_dup] |= (
        windows["mark"][canonical[is_self_dup]] + 1
    ) << _POSITION_BITS
    is_unresolved = (canonical == np.arange(len(windows))) | ~(
        in_later_doc | in_same_text
    )
    return windows.compress(in_later_doc | is_self_dup), windows.compress(is_unresolved)


def _remove_marked_spans(
    texts: pa.Array, marks: pa.Array, window: int
) -> pa.StructArray:
    words = Words(texts)
    text_start = words.bounds[segment_ids(list_lengths(marks))]
    parent_ref, position = np.divmod(marks.flatten().to_numpy(), 1 << _POSITION_BITS)

    # Each window points to the parent whose removal decision it inherits, or to a sentinel past
    # the end if it is a confirmed duplicate. Pointer jumping resolves the chains.
    sentinel = len(words)
    parents = np.arange(sentinel + 1)
    parents[text_start + position] = text_start + parent_ref - 1
    parents[(text_start + position)[parent_ref == 0]] = sentinel
    while ((grandparents := parents[parents]) != parents).any():
        parents = grandparents
    starts = np.flatnonzero(parents[:sentinel] == sentinel)

    removed = range_mask(len(words), starts, starts + window)
    fields = [
        words.counts,
        words.count(removed),
        words.spans(removed),
        words.without(removed),
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_words", "n_removed", "spans", "clean_text"]
    )
