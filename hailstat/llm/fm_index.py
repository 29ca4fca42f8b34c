"""An FM-index (Ferragina and Manzini, 2000) with vectorized batch search."""

import numpy as np

from hailstat.llm.arrays import lengths_to_offsets, run_start_mask


class FMIndex:
    """An FM-index over a sequence of positive integers.

    A *row* is an index into the suffix array. The suffix array is sampled: only entries for every
    `sample_every`-th sequence position are stored.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(terminated)
        is_sampled = suffixes % sample_every == 0
        self._size = len(terminated)
        self._preceding = _WaveletTree(terminated[suffixes - 1])
        self._is_sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each phrase in `symbols`.

        Uses backward search. A negative symbol denotes one that is not in the indexed sequence.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        unknown_prefix_counts = lengths_to_offsets(symbols < 0)
        high[
            unknown_prefix_counts[starts + lengths] > unknown_prefix_counts[starts]
        ] = 0
        active = np.arange(len(starts))
        for step in range(lengths.max(initial=0)):
            active = active[(low[active] < high[active]) & (step < lengths[active])]
            symbol = symbols[starts[active] + lengths[active] - 1 - step]
            low[active] = self._preceding.sorted_place(low[active], symbol)
            high[active] = self._preceding.sorted_place(high[active], symbol)
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix position by following the LF mapping to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] += self._samples[
                self._is_sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_place(rows[~is_sampled])
            positions[pending] += 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `symbols`, which must end with a unique 0 sentinel.

    Uses prefix doubling; each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    suffixes, tied = np.arange(size), np.arange(size)
    rank = symbols.astype(np.int64)
    base = max(size, int(symbols.max()) + 1)
    prefix_length = 1
    while len(tied):
        positions = suffixes[tied]
        keys = (
            rank[positions] * base
            + rank[np.minimum(positions + prefix_length, size - 1)]
        )
        order = np.argsort(keys)
        positions = positions[order]
        is_run_start = run_start_mask(keys[order])
        suffixes[tied] = positions
        rank[positions] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_length *= 2
    return suffixes


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_mask
        )


class _WaveletTree:
    """A wavelet tree stored level by level (as a wavelet matrix), least significant bit first.

    The levels correspond to the passes of a stable radix sort. A rank query therefore returns the
    number of smaller symbols plus the symbol's own rank, which is the FM-index's LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_one = symbols & (1 << bit) != 0
            self._levels.append(_RankBitVector(is_one))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping for `symbols` at `positions`, defaulting to the stored symbols."""
        for bit, level in enumerate(self._levels):
            is_one = (
                level.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            n_ones = level.rank(positions)
            positions = np.where(is_one, level.zeros + n_ones, positions - n_ones)
        return positions
