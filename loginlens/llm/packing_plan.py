"""Bin packing on a histogram of lengths.

Pieces of equal length are interchangeable, and so are sequences with equal contents. The plan
handles both in bulk, so its size and cost depend on the capacity and not on the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout of (length, piece count) ``runs`` shared by ``copies`` sequences."""

    runs: tuple[tuple[int, int], ...]
    copies: int


class Slot(NamedTuple):
    """The placement of pieces of one length with ranks in ``[first_rank, end_rank)``.

    The pieces fill consecutive sequences starting at ``first_sequence``. Each sequence holds
    ``per_sequence`` contiguous pieces starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Apply dominance reduction, then pack the remaining pieces with best-fit decreasing."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Piece lengths must be from 1 to {capacity}.")
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns, remaining_counts = reduce_by_dominance(counts)
    return fixed_patterns + best_fit_decreasing(remaining_counts)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Apply the Martello-Toth reduction and return the fixed patterns and remaining counts.

    The fixed patterns belong to some optimal packing. ``counts`` holds the number of pieces of
    each length from 0 to the capacity. Removing pieces only removes alternatives, so a dominant
    set stays dominant for all its copies.
    """
    counts, patterns, prev_n_patterns = counts.copy(), [], None
    while prev_n_patterns != len(patterns):
        prev_n_patterns = len(patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (dominant := _find_dominant_set(length, counts)):
                runs = Counter(dominant)
                copies = int(
                    min(counts[size] // n_pieces for size, n_pieces in runs.items())
                )
                counts[list(runs)] -= copies * np.array(list(runs.values()))
                patterns.append(PackingPattern(tuple(runs.items()), copies))
    return patterns, counts


def _find_dominant_set(length: int, counts: np.ndarray) -> tuple[int, ...]:
    """Find up to three lengths, ``length`` first, that dominate all other feasible sets with it.

    A set dominates another if the other can be partitioned into subsets that each fit in place of
    one of its pieces. Returns an empty tuple if no such set is found.
    """
    residual = len(counts) - 1 - length
    other_counts = counts[: residual + 1] - (np.arange(residual + 1) == length)
    if other_counts[residual]:
        return length, residual
    feasible = np.repeat(np.arange(residual + 1), np.minimum(other_counts, 3))
    if not len(feasible):
        return (length,)
    if len(feasible) > 2 and feasible[:3].sum() <= residual:
        return ()

    # No three pieces fit, so the alternatives are single pieces and pairs.
    longest = int(feasible[-1])
    n_pairs = np.minimum(
        np.searchsorted(feasible, residual - feasible, "right"), range(len(feasible))
    )
    longer = feasible[n_pairs > 0]
    shorter = feasible[n_pairs[n_pairs > 0] - 1]
    if np.all(longer + shorter <= longest):
        return length, longest
    if longest + shorter.max() <= residual:
        return length, longest, int(shorter.max())
    return ()


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence with enough residual capacity."""
    capacity = len(counts) - 1
    bins: list[tuple[int, PackingPattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_pending = int(counts[length])
        while n_pending:
            best_index = bisect_left(bins, (length,))
            is_new = best_index == len(bins)
            residual, pattern = (
                (capacity, PackingPattern((), n_pending))
                if is_new
                else bins.pop(best_index)
            )
            # The selected sequence remains the best fit until it cannot hold another piece.
            per_sequence = min(residual // length, n_pending)
            n_filled = min(pattern.copies, n_pending // per_sequence)
            n_pending -= n_filled * per_sequence
            runs = (*pattern.runs, (length, per_sequence))
            insort(
                bins, (residual - per_sequence * length, PackingPattern(runs, n_filled))
            )
            if n_filled < pattern.copies and not is_new:
                insort(
                    bins,
                    (residual, PackingPattern(pattern.runs, pattern.copies - n_filled)),
                )
    return [pattern for _, pattern in bins]


def assign_slots(patterns: list[PackingPattern]) -> Iterator[Slot]:
    """Yield slots that map each length's rank ranges to zero-based sequence ids."""
    next_rank, sequence_id = Counter(), 0
    for runs, copies in patterns:
        offset = 0
        for length, per_sequence in runs:
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * copies
            yield Slot(
                length, first_rank, next_rank[length], sequence_id, per_sequence, offset
            )
            offset += per_sequence * length
        sequence_id += copies
