"""Text segmentation and caching, so that each distinct word is tokenised once.

Common tokenizers never merge the end of a word with the following whitespace, comma or full stop.
Splitting at these boundaries produces segments whose tokens do not depend on their context.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from loginlens.llm.batches import (
    TextFunction,
    iter_text_chunks,
    array_from_buffer,
    to_utf8_buffer,
)

# Use larger chunks than the default, since the fraction of distinct segments falls with chunk size.
SEGMENT_CHUNK_BYTES = 4 << 20

_MAX_CACHE_BYTES = 32 << 20
_BYTES_PER_CALL = 128 << 10
_SPACE, _LINE_FEED, _COMMA, _FULL_STOP, _SMALL_A, _SMALL_Z = b" \n,.az"


def split_segments(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return the segments of all texts and the offsets at which each text's segments start.

    Splits before a space or line feed unless the preceding character might also be whitespace.
    Non-ASCII whitespace has UTF-8 lead byte C2 or E1 to E3. Also splits between a lower-case ASCII
    letter and a comma or full stop.
    """
    data, offsets = to_utf8_buffer(texts)
    spaces = np.flatnonzero((data == _SPACE) | (data == _LINE_FEED))
    last, second_last, third_last = (
        data.take(spaces - lag, mode="clip") for lag in (1, 2, 3)
    )
    follows_word = (last > _SPACE) & (second_last != 0xC2)
    follows_word &= (third_last < 0xE1) | (third_last > 0xE3)
    punct = np.flatnonzero((data == _COMMA) | (data == _FULL_STOP))
    follows_letter = (data[punct - 1] >= _SMALL_A) & (data[punct - 1] <= _SMALL_Z)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[spaces[follows_word]] = is_split[punct[follows_letter]] = is_split[
        offsets
    ] = True
    boundaries = np.flatnonzero(is_split)
    return array_from_buffer(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


class SegmentCache:
    """A memory-bounded, per-task cache of ``compute`` results, keyed by segment."""

    def __init__(self, compute: TextFunction):
        self._compute = compute
        self._forget()

    def lookup(self, segments: pa.StringArray) -> pa.Array:
        """Return the value for each segment, computing it on a cache miss."""
        if self._known.nbytes + self._values.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Dictionary indices follow order of first appearance, so cached segments keep theirs.
        n_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, segments]).dictionary_encode()
        self._known = encoded.dictionary
        new_values = map(
            self._compute, iter_text_chunks(self._known[n_cached:], _BYTES_PER_CALL)
        )
        self._values = pa.concat_arrays([self._values, *new_values])
        return self._values.take(encoded.indices[n_cached:])

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._values = self._compute(self._known)
