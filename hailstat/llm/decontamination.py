"""Benchmark contamination detection in training documents, using one FM-index per shard.

A shard is a few megabytes of consecutive documents. The task that reads a shard indexes it,
searches it for every benchmark phrase and discards the index, so documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    arrow_udf,
    coalesce,
    col,
    lit,
    sort_array,
)

from hailstat.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    chunk_slices,
    range_mask,
    distinct,
    list_lengths,
    segment_ids,
    concat_ranges,
)
from hailstat.llm.corpus import add_doc_keys, limit_arrow_batches, restore_columns
from hailstat.llm.fm_index import FMIndex
from hailstat.llm.words import LOWERCASE_PUNCTUATION_SPLIT_TABLE, SPANS_DDL, Words
from hailstat.session import checkpointed

_MATCHES_DDL = (
    f"struct<n_words: bigint, n_hit: bigint, spans: {SPANS_DDL}, item_ids: array<string>,"
    " clean_text: string>"
)
# FM-index symbols: the separator appended to each document, and the first symbol used for words.
_SEPARATOR, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag words in `docs` covered by any `ngram_size`-word sequence from a benchmark item.

    `benchmark` has `item_id` and `text`; shorter items are matched in full. Words are runs of ASCII
    letters, digits and non-ASCII characters, and matching is ASCII case-insensitive. Adds
    `n_words`, `n_hit`, `contaminated`, `item_ids` (as sorted strings), `spans` (the merged ranges
    to remove) and `clean_text` (the text with those ranges removed).

    Null or empty text on either side has no words and never matches. Items with a null id are
    searched but not listed, and duplicate items are listed once. Each document row is evaluated in
    full and independently, even if long or duplicated. An empty benchmark matches nothing.

    The benchmark is broadcast in blocks of `block_bytes` of text, each costing a pass over `docs`.
    """
    limit_arrow_batches(docs.sparkSession)
    df = add_doc_keys(docs).withColumn("found", lit(None).cast(_MATCHES_DDL))
    for block_index, items in enumerate(_blocks(benchmark, block_bytes)):
        df = _add_phrase_matches(
            checkpointed(df) if block_index else df, _Phrases.of(items, ngram_size)
        )
    return restore_columns(
        df,
        docs,
        n_words=col("found.n_words"),
        n_hit=col("found.n_hit"),
        contaminated=col("found.n_hit") > 0,
        item_ids=col("found.item_ids"),
        spans=col("found.spans"),
        clean_text=coalesce("found.clean_text", "text"),
    )


def _blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield the items in at least one block; only an oversized item can exceed `block_bytes`."""
    items = benchmark.filter(col("text") != "").select(
        col("item_id").cast("string"), "text"
    )
    block, total_bytes = [], 0
    for item_id, text in items.toLocalIterator():
        item_bytes = len(text.encode())
        if block and total_bytes + item_bytes > block_bytes:
            yield block
            block, total_bytes = [], 0
        block.append((item_id, text))
        total_bytes += item_bytes
    yield block


@dataclass(frozen=True)
class _Phrases:
    """Benchmark n-grams, each stored as a start offset in `word_ids`, length and item index."""

    item_ids: pa.Array
    vocabulary: pa.Array
    word_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str | None, str]], ngram_size: int) -> "_Phrases":
        item_ids, texts = (
            pa.array([item[field] for item in items], pa.string()) for field in (0, 1)
        )
        words = Words(texts, LOWERCASE_PUNCTUATION_SPLIT_TABLE)
        ngram_counts = np.maximum(words.counts - ngram_size + 1, words.counts > 0)
        item_indices = segment_ids(ngram_counts)
        starts = concat_ranges(words.bounds[:-1], ngram_counts)
        lengths = np.minimum(words.counts, ngram_size)
        columns = (
            column.astype(np.int32)
            for column in (starts, lengths[item_indices], item_indices)
        )
        return cls(item_ids, words.vocabulary, words.ids, *columns)


def _add_phrase_matches(df: DataFrame, phrases: _Phrases) -> DataFrame:
    """Merge the matches for `phrases` into the `found` column."""
    broadcast_phrases = df.sparkSession.sparkContext.broadcast(phrases)

    @arrow_udf(_MATCHES_DDL)
    def search(texts: pa.Array, spans: pa.Array) -> pa.Array:
        matches = [
            _search_shard(texts[shard], spans[shard], broadcast_phrases.value)
            for shard in chunk_slices(texts)
        ]
        return pa.concat_arrays(matches)

    item_ids = array_union("more.item_ids", coalesce("found.item_ids", array()))
    merged = col("more").withField("item_ids", sort_array(array_compact(item_ids)))
    with_matches = df.withColumn("more", search("text", "found.spans"))
    return with_matches.withColumn("found", merged).drop("more")


def _search_shard(
    texts: pa.Array, previous_spans: pa.Array, phrases: _Phrases
) -> pa.StructArray:
    words = Words(texts, LOWERCASE_PUNCTUATION_SPLIT_TABLE)
    index = FMIndex(np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _SEPARATOR))
    symbol_lookup = pc.add(
        pc.index_in(phrases.vocabulary, words.vocabulary), _FIRST_WORD
    )
    symbols = symbol_lookup.fill_null(-1).to_numpy()[phrases.word_ids]
    first_rows, counts = index.search(symbols, phrases.starts, phrases.lengths)

    # Deduplicate matches so that a phrase shared by several items is located only once.
    matches = np.stack([first_rows, counts, phrases.lengths])[:, counts > 0]
    (first_rows, match_counts, lengths), phrase_match_ids = np.unique(
        matches, axis=1, return_inverse=True
    )
    match_ids = segment_ids(match_counts)
    positions = index.locate(concat_ranges(first_rows, match_counts))
    text_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    starts = positions - text_indices
    hit_mask = range_mask(
        len(words), starts, starts + lengths[match_ids]
    ) | _span_word_mask(previous_spans, words)

    matched_texts, matched_items = _join_text_items(
        (match_ids, text_indices), (phrase_match_ids, phrases.item[counts > 0])
    )
    item_offsets = lengths_to_offsets(np.bincount(matched_texts, minlength=len(texts)))
    fields = {
        "n_words": words.counts,
        "n_hit": words.count(hit_mask),
        "spans": words.spans(hit_mask),
        "item_ids": to_list_array(item_offsets, phrases.item_ids.take(matched_items)),
        "clean_text": words.without(hit_mask),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _span_word_mask(spans: pa.Array, words: Words) -> np.ndarray:
    flat_spans = spans.flatten()
    starts = (
        words.bounds[segment_ids(list_lengths(spans))]
        + flat_spans.field("first_word").to_numpy()
    )
    return range_mask(
        len(words), starts, starts + flat_spans.field("n_words").to_numpy()
    )


def _join_text_items(
    text_pairs: tuple[np.ndarray, np.ndarray], item_pairs: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Join (match, text) and (match, item) on match; return sorted distinct (text, item) pairs."""
    (text_match_ids, text_indices), (item_match_ids, item_indices) = _distinct_pairs(
        *text_pairs
    ), _distinct_pairs(*item_pairs)
    starts, ends = (
        np.searchsorted(item_match_ids, text_match_ids, side)
        for side in ("left", "right")
    )
    return _distinct_pairs(
        np.repeat(text_indices, ends - starts),
        item_indices[concat_ranges(starts, ends - starts)],
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(left.astype(np.int64) << 32 | right), 1 << 32)
