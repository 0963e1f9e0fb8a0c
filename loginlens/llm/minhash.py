"""Compute word shingle sets and their b-bit MinHash signatures."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loginlens.llm.batches import lengths_to_offsets
from loginlens.llm.words import Words

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def compute_shingle_sets(texts: pa.StringArray, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``shingle_size`` words.

    Only ASCII letters are lowercased. A text shorter than ``shingle_size`` produces one shingle
    containing all its words, and a text with no words produces none.
    """
    words = Words(pc.ascii_lower(texts))
    # Zero-pad after each text so that its shingles do not extend into the next text.
    starts = lengths_to_offsets(words.counts + shingle_size - 1)
    hashes = np.zeros(starts[-1] + shingle_size, np.uint64)
    hashes[np.arange(len(words.codes)) + words.owners * (shingle_size - 1)] = (
        words.hashes()
    )
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        shingles = _mix64(shingles + hashes[offset : offset + starts[-1]])

    shingle_sets = []
    n_shingles = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    for start, count in zip(starts.tolist(), n_shingles.tolist()):
        sorted_hashes = np.sort(shingles[start : start + count])
        shingle_sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return shingle_sets


def compute_signatures(
    shingle_sets: list[np.ndarray], n_permutations: int, dtype: np.dtype = np.uint8
) -> np.ndarray:
    """Compute each set's b-bit MinHash signature, with one ``dtype`` value per permutation."""
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = (np.concatenate(shingle_sets) | np.uint64(1)).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    multipliers = _mix64(np.arange(n_permutations, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    min_hashes = np.zeros((len(shingle_sets), n_permutations), np.uint64)
    minima = [
        np.minimum.reduceat(shingles * multiplier, starts) for multiplier in multipliers
    ]
    min_hashes[sizes > 0] = np.transpose(minima)
    return _mix64(min_hashes).astype(dtype)


def intersection_sizes(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return intersection sizes for pairs of non-empty sets, batching runs of equal ``left``."""
    sizes = np.empty(len(left), np.int64)
    for start, end in pairwise(np.flatnonzero(np.diff(left, prepend=-1, append=-1))):
        left_set, right_sets = shingle_sets[left[start]], [
            shingle_sets[row] for row in right[start:end]
        ]
        right_shingles = np.concatenate(right_sets)
        is_shared = (
            left_set.take(np.searchsorted(left_set, right_shingles), mode="clip")
            == right_shingles
        )
        offsets = lengths_to_offsets([len(right_set) for right_set in right_sets])[:-1]
        sizes[start:end] = np.add.reduceat(is_shared, offsets, dtype=np.int64)
    return sizes


def _mix64(values: np.ndarray) -> np.ndarray:
    values = values + _GOLDEN_GAMMA
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31
