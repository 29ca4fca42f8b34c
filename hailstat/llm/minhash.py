"""Word n-gram hashing, MinHash LSH banding and exact Jaccard similarity for a chunk of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hailstat.llm.arrays import (
    lengths_to_offsets,
    distinct,
    segment_ids,
    concat_ranges,
    mix64,
)
from hailstat.llm.words import Words, phrase_hashes

_COLUMNS_PER_BATCH = 2048


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets (plus the end offset) and the 64-bit n-gram hashes, in order.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than `n` words, including
    an empty one, is padded to produce one n-gram.
    """
    words = Words(pc.utf8_lower(texts))
    padded_counts = np.maximum(words.counts, n)
    hashes = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], padded_counts - words.counts), 0
    )
    n_ngrams = padded_counts - n + 1
    return lengths_to_offsets(n_ngrams), phrase_hashes(
        hashes, concat_ranges(lengths_to_offsets(padded_counts)[:-1], n_ngrams), n
    )


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two sets are candidates if all `rows` MinHashes match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves `recall` for pairs at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't give a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return one row per set from `ngram_hashes`, with one 64-bit hash per band."""
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        # Odd multipliers permute the 32-bit integers, which suffices as the hashes are well mixed.
        multipliers = (seeds.astype(np.uint32) | 1).reshape(self.bands, self.rows)
        hashes32 = hashes.astype(np.uint32)
        permuted = np.empty_like(hashes32)
        result = np.empty((len(offsets) - 1, self.bands), np.uint64)
        for band in range(self.bands):
            combined = np.full(len(result), seeds[band])
            for multiplier in multipliers[band]:
                np.multiply(hashes32, multiplier, out=permuted)
                combined = mix64(combined + np.minimum.reduceat(permuted, offsets[:-1]))
            result[:, band] = combined
        return result.view(np.int64)


def jaccard_matrix(
    offsets: np.ndarray, hashes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity between the sets indexed by `left` and `right`."""
    n_sets = len(offsets) - 1
    codes = np.unique(hashes, return_inverse=True)[1]
    ngrams, set_ids = np.divmod(
        distinct(codes * n_sets + segment_ids(np.diff(offsets))), n_sets
    )
    sizes = np.bincount(set_ids, minlength=n_sets)

    # Only n-grams in multiple sets affect intersections. They form the columns of a binary matrix.
    is_shared = np.bincount(ngrams) > 1
    col_ids = (np.cumsum(is_shared) - 1)[ngrams[is_shared[ngrams]]]
    set_ids = set_ids[is_shared[ngrams]]
    n_columns = int(is_shared.sum())
    intersection = np.zeros((len(left), len(right)))
    for start in range(0, n_columns, _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(col_ids, [start, start + _COLUMNS_PER_BATCH]))
        matrix = np.zeros(
            (n_sets, min(_COLUMNS_PER_BATCH, n_columns - start)), np.float32
        )
        matrix[set_ids[batch], col_ids[batch] - start] = 1
        intersection += matrix[left] @ matrix[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)
