"""Plan sequence packing using only a histogram of piece lengths.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021): enumerate the
patterns in which a few pieces fill a sequence, solve for their repeat counts with non-negative
least squares (NNLS), round, and pack the remainder. Time and memory depend on the sequence
capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np

from hailstat.llm.arrays import distinct

# Maximum number of lengths used to seed patterns; the most frequent lengths are chosen.
PATTERN_LENGTHS = 2048
_PRICING_ROUNDS = 40
_SWEEPS = 3


@dataclass(frozen=True)
class Layout:
    """A layout shared by `repeats` sequences, with `runs` given as (length, count) pairs."""

    repeats: int
    runs: tuple[tuple[int, int], ...]


def plan_layouts(histogram: np.ndarray) -> list[Layout]:
    """Pack exactly `histogram[n]` pieces of each length n; the last index is the capacity."""
    unpacked = histogram.astype(np.int64)
    patterns = full_patterns(unpacked)
    repeats = np.rint(fit_repeats(patterns, unpacked)).astype(np.int64)
    layouts = []
    for index in sorted(np.flatnonzero(repeats), key=lambda index: -patterns[index, 0]):
        runs = Counter(int(length) for length in patterns[index] if length)
        # Both fitting and rounding can allocate more pieces than are available.
        n_repeats = int(
            min(repeats[index], *(unpacked[length] // n for length, n in runs.items()))
        )
        if n_repeats:
            layouts.append(Layout(n_repeats, tuple(runs.items())))
            unpacked[list(runs)] -= [n_repeats * n for n in runs.values()]
    return layouts + best_fit_decreasing(unpacked)


def full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return triples of observed lengths that exactly fill a sequence.

    Each triple is in descending order, with 0 marking an unused slot.
    """
    capacity = len(histogram) - 1
    usable = histogram > 0
    most_common = np.argsort(-histogram, kind="stable")[
        : min(PATTERN_LENGTHS, usable.sum())
    ]
    lengths = np.append(most_common, 0).astype(np.int32)
    usable[0] = True
    patterns = [np.empty((0, 3), np.int32)]
    for longest in lengths:
        shortest = capacity - longest - lengths
        fits = np.flatnonzero(
            (shortest >= 0) & (shortest <= lengths) & (lengths <= longest)
        )
        fits = fits[usable[shortest[fits]]]
        patterns.append(
            np.stack(np.broadcast_arrays(longest, lengths[fits], shortest[fits]), 1)
        )
    return np.concatenate(patterns)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative pattern repeat counts that minimize squared error against the histogram.

    Coordinate descent runs over an active set, and each pricing round adds the steepest pattern for
    each length. This keeps the solution sparse, which limits rounding error.
    """
    repeats = np.zeros(len(patterns))
    residual = histogram.astype(float)
    residual[0] = 0
    for _ in range(_PRICING_ROUNDS):
        slopes = (
            residual[patterns[:, 0]]
            + residual[patterns[:, 1]]
            + residual[patterns[:, 2]]
        )
        candidates = np.flatnonzero(slopes > 0.1)
        if not len(candidates):
            break
        candidates = candidates[np.argsort(slopes[candidates], kind="stable")]
        steepest = np.full(len(histogram), candidates[-1])
        steepest[patterns[candidates].ravel()] = np.repeat(candidates, 3)
        active = distinct(np.append(np.flatnonzero(repeats), steepest))
        repeats[active], residual = _coordinate_descent(
            patterns[active], repeats[active], residual
        )
    return repeats


def _coordinate_descent(
    patterns: np.ndarray, repeats: np.ndarray, residual: np.ndarray
) -> tuple[list[float], np.ndarray]:
    """Optimize each repeat count in turn while holding the others fixed."""
    same_length = (patterns[:, :, None] == patterns[:, None, :]) & (
        patterns[:, :, None] > 0
    )
    columns = list(zip(*patterns.T.tolist(), same_length.sum(axis=(1, 2)).tolist()))
    counts = repeats.tolist()
    resid = residual.tolist()
    for _ in range(_SWEEPS):
        for index, (first, second, third, squared_norm) in enumerate(columns):
            step = max(
                (resid[first] + resid[second] + resid[third]) / squared_norm,
                -counts[index],
            )
            counts[index] += step
            resid[first] -= step
            resid[second] -= step
            resid[third] -= step
            resid[0] = 0.0
    return counts, np.array(resid)


def best_fit_decreasing(histogram: np.ndarray) -> list[Layout]:
    """Pack pieces longest first into the tightest fit, updating identical sequences in bulk."""
    capacity = len(histogram) - 1
    # Sorted by free space per sequence. Starts with enough empty sequences for any plan.
    groups = [(capacity, int(histogram.sum()), ())]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, repeats, runs = groups.pop(bisect_left(groups, (length,)))
            count = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // count)
            insort(
                groups,
                (free_space - count * length, n_filled, (*runs, (length, count))),
            )
            if n_filled < repeats:
                insort(groups, (free_space, repeats - n_filled, runs))
            remaining -= n_filled * count
    return [Layout(repeats, runs) for _, repeats, runs in groups if runs]
