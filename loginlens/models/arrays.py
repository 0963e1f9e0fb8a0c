"""The bridge between columns of equal-length arrays and NumPy matrices inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from loginlens.runtime import ship_module_with_tasks

ship_module_with_tasks(__name__)

_BATCHES_PER_BLOCK = 6


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of arrays as a matrix with one row per entry."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def to_arrow_array(values: np.ndarray) -> pa.Array:
    """A vector as an Arrow column of numbers, or a matrix as one of arrays."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def apply_per_batch(
    function: Callable[[np.ndarray], np.ndarray], points: Column, result: str
) -> Column:
    """Apply a function of a matrix of points to whole Arrow batches; ``result`` is its SQL type."""
    udf = F.arrow_udf(lambda batch: to_arrow_array(function(to_matrix(batch))), result)
    return udf(points)


def apply_per_block(
    function: Callable[[np.ndarray], np.ndarray], points: Column, result: str
) -> Column:
    """:func:`per_batch` on several batches at once, for a function with a high cost per call."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in batched(batches, _BATCHES_PER_BLOCK):
            yield to_arrow_array(function(np.concatenate([*map(to_matrix, block)])))

    return F.arrow_udf(apply, result)(points)
