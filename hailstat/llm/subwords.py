"""Character n-gram features for a chunk of texts. Each distinct word is hashed only once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hailstat.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    segment_ids,
    concat_ranges,
    mix64,
)
from hailstat.llm.words import LOWERCASE_PUNCTUATION_SPLIT_TABLE, ODD_MULTIPLIER, Words

# N-gram lengths in characters, including the boundary marker at each end of the word.
NGRAM_LENGTHS = range(3, 9)
# An n-gram id stores the hash in this many low bits and the n-gram length in the high bits.
_HASH_BITS = 40
_PREFILTER_MASK = (1 << 20) - 1


class Subwords:
    """Hashed character n-grams of lowercased texts."""

    def __init__(self, texts: pa.Array):
        self._words = Words(pc.utf8_lower(texts), LOWERCASE_PUNCTUATION_SPLIT_TABLE)
        padded = pc.binary_join_element_wise(
            "<", self._words.vocabulary.cast("string"), ">", ""
        )
        utf32_bytes = (
            from_binary_array(padded)[1].tobytes().decode().encode("utf-32-le")
        )
        code_points = np.frombuffer(utf32_bytes, "<u4").astype(np.uint64)
        word_ids = segment_ids(pc.utf8_length(padded).to_numpy()).astype(np.int32)

        rolling_hash = code_points
        word_id_parts = []
        hash_parts = []
        for length in range(2, NGRAM_LENGTHS.stop):
            rolling_hash = (
                rolling_hash[:-1] * ODD_MULTIPLIER + code_points[length - 1 :]
            )
            if length in NGRAM_LENGTHS:
                within_word = word_ids[: len(rolling_hash)] == word_ids[length - 1 :]
                word_id_parts.append(word_ids[: len(rolling_hash)][within_word])
                hashes = mix64(rolling_hash[within_word]) >> (64 - _HASH_BITS)
                hash_parts.append(hashes | (length << _HASH_BITS))
        self._in_word = np.concatenate(word_id_parts)
        self._hashes = np.concatenate(hash_parts).view(np.int64)

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of n-gram hash, text index and count, sorted by n-gram."""
        words = self._words
        n_texts = len(self._words.counts)
        n_ngrams, hashes = _gather_word_values(words.ids, self._in_word, self._hashes)
        pairs, counts = np.unique(
            hashes * n_texts + np.repeat(words.text_of, n_ngrams), return_counts=True
        )
        return *np.divmod(pairs, n_texts), counts

    def bags(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each text's counts of the sorted `ngrams`, normalized by its word count."""
        words = self._words
        # A lookup table on the low bits rejects most hashes much faster than a search would.
        prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
        prefilter[ngrams & _PREFILTER_MASK] = True
        match_idx = np.flatnonzero(prefilter[self._hashes & _PREFILTER_MASK])
        match_idx = match_idx[np.isin(self._hashes[match_idx], ngrams)]
        feature_ids = np.searchsorted(ngrams, self._hashes[match_idx])
        n_matches, col_idx = _gather_word_values(
            words.ids, self._in_word[match_idx], feature_ids
        )
        bags = np.zeros((len(words.counts), len(ngrams)), np.float32)
        flat_idx = np.repeat(words.text_of, n_matches) * len(ngrams) + col_idx
        np.add.at(bags.reshape(-1), flat_idx, np.float32(1))
        return bags / np.maximum(words.counts, 1).astype(np.float32)[:, None]


def ngram_lengths(ngrams: np.ndarray) -> np.ndarray:
    """Return the length in characters of each hashed n-gram."""
    return ngrams >> _HASH_BITS


def _gather_word_values(
    word_ids: np.ndarray, value_word_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of `values` for each of `word_ids`, and those values concatenated."""
    counts = np.bincount(value_word_ids, minlength=word_ids.max(initial=0) + 1)
    indices = concat_ranges(lengths_to_offsets(counts)[word_ids], counts[word_ids])
    return counts[word_ids], values[np.argsort(value_word_ids, kind="stable")][indices]
