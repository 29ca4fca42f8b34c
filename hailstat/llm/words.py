"""Vectorized tokenization of a chunk of texts into flat arrays, avoiding per-word loops."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hailstat.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    segment_ids,
    concat_ranges,
    run_start_mask,
    mix64,
)

# Text spans, each given as a code point range (end exclusive) and as a word range.
SPANS_DDL = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>"
)
_SPACE_BYTE = ord(" ")
ODD_MULTIPLIER = 0x9E3779B97F4A7C15

# Tokenization modes: `bytes.translate` tables that map every separator to a space.
WHITESPACE_SPLIT_TABLE = re.sub(rb"[\x09-\x0D]", b" ", bytes(range(256)))
LOWERCASE_PUNCTUATION_SPLIT_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)


class Words:
    """The words of several texts, indexed consecutively across texts. A null text has no words.

    The words of text `i` have indices from `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array, split_table: bytes = WHITESPACE_SPLIT_TABLE):
        # Append a space to each text so that words don't merge across text boundaries.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self._text_bounds, self._bytes = from_binary_array(padded)
        self._folded = np.frombuffer(
            self._bytes.tobytes().translate(split_table), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self._folded != _SPACE_BYTE, prepend=False))
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return segment_ids(self.counts)

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        word_bytes = self._folded[self._folded != _SPACE_BYTE]
        words = to_binary_array(
            lengths_to_offsets(self._ends - self._starts), word_bytes
        )
        return words.view(pa.large_string()).dictionary_encode()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        vocab_bytes = self.vocabulary.view(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.ids
        ]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(lengths_to_offsets(mask)[self.bounds])

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's contiguous runs of words selected by `mask`, typed as `SPANS_DDL`."""
        first, last = self._runs(mask)
        text_ids = self.text_of[first]
        continuation_offsets = np.flatnonzero(self._bytes & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self._text_bounds[text_ids],
                self._starts[first],
                self._ends[last],
            )
        )
        fields = [
            start - text_start,
            end - text_start,
            first - self.bounds[text_ids],
            last - first + 1,
        ]
        spans = pa.StructArray.from_arrays(
            fields, ["start", "end", "first_word", "n_words"]
        )
        return to_list_array(np.searchsorted(first, self.bounds), spans)

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return each text with its `spans` removed, or null if unchanged to reduce data transfer."""
        first, last = self._runs(mask)
        changed = self.count(mask) > 0
        keep_mask = np.repeat(changed, np.diff(self._text_bounds))
        keep_mask[self._text_bounds[1:] - 1] = False
        keep_mask[
            concat_ranges(self._starts[first], self._ends[last] - self._starts[first])
        ] = False
        sizes = np.add.reduceat(keep_mask, self._text_bounds[:-1], dtype=np.int64)
        texts = to_binary_array(lengths_to_offsets(sizes), self._bytes[keep_mask]).view(
            pa.large_string()
        )
        return pc.if_else(changed, texts.cast(pa.string()), None)

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.flatnonzero(mask)
        is_run_start = run_start_mask(
            indices - np.arange(len(indices)), self.text_of[indices]
        )
        return indices[is_run_start], indices[np.roll(is_run_start, -1)]


def phrase_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a 64-bit hash of the n-gram of `length` words at each index in `starts`."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes *= ODD_MULTIPLIER
        hashes += word_hashes[offset:][starts]
    return mix64(hashes)
