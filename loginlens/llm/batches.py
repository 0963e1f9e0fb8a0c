"""Utilities for processing Arrow batches in bounded-size chunks within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TextFunction = Callable[[pa.StringArray], pa.Array]

CHUNK_BYTES = 1 << 20

# Several copies of a batch are held off-heap, and by default a batch can reach 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20


def text_udf(
    factory: Callable[[], TextFunction],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF over untruncated texts, treating nulls as empty strings.

    Each task calls ``factory`` once and applies the returned function to chunks of about
    ``chunk_bytes``. Also lowers the Arrow batch size, unless the session already configures it.
    """
    conf = SparkSession.active().conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, str(_BATCH_BYTES)))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_fn = None
        for batch in batches:
            text_fn = text_fn or factory()
            yield from map(text_fn, iter_text_chunks(batch, chunk_bytes))
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, return_type)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.StringArray]:
    """Yield ordered chunks that exceed ``chunk_bytes`` by at most one text. Nulls become empty."""
    texts = texts.cast(pa.string()).fill_null("")
    _, offsets = to_utf8_buffer(texts)
    for start, end in pairwise(
        [*find_run_starts(offsets[:-1] // chunk_bytes), len(texts)]
    ):
        yield texts[start:end]


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from ``data`` and byte ``offsets`` without copying data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each row of a matrix as one binary value."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return array_from_buffer(np.ascontiguousarray(matrix).ravel(), offsets, pa.binary())


def binary_to_matrix(rows: pa.Array, dtype: type = np.uint8) -> np.ndarray:
    """Decode the output of :func:`matrix_to_binary`. Requires at least one row."""
    return to_utf8_buffer(rows)[0].view(dtype).reshape(len(rows), -1)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align batches sorted by numeric ``keys`` to group boundaries; yield (batch, group starts)."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = find_run_starts(*(rows[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield rows[: starts[-1]], starts[:-1]
        pending = [rows[starts[-1] :]]
    if pending:
        yield pending[0], np.zeros(1, np.int64)
