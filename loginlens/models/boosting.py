"""Gradient-boosted trees for log loss, trained on the full dataset using distributed histograms.

Spark ML's booster has no multiclass loss and runs one job per tree level, 1,500 for a model of
this size. This implementation pipelines training so that each pass over the data grows several
trees at different levels: it starts one tree, deepens the previous ones and finishes the oldest.
Upper splits therefore use gradients that are a few iterations stale, while the last split and the
leaf values are exact Newton steps. Training takes one pass per iteration, and only the selected
splits are collected to the driver. With ``exact_splits``, trees are grown sequentially instead,
at one pass per level.
"""

from __future__ import annotations

import gc
import logging
import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import batched, product
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loginlens.models.arrays import to_matrix
from loginlens.models.binning import compute_bin_edges
from loginlens.models.histograms import (
    Block,
    best_splits,
    gradient_histograms,
    update_margins,
)
from loginlens.models.inputs import count_training_rows
from loginlens.models.trees import NO_SPLIT, Trees, level_slice
from loginlens.runtime import ship_module_with_tasks, staged

ship_module_with_tasks(__name__)
_log = logging.getLogger(__name__)

# Below this many gradients per task, startup overhead exceeds the aggregation time.
_MIN_TASK_GRADIENTS = 400_000
_MAX_TASK_ROWS = 4_000_000
_BATCHES_PER_SORT = 200
_BLOCK_ROWS = 65_536
_HISTOGRAMS_PER_SUM = 64

# Iterations between applying finished trees to the cached margins, and between truncating lineage.
_REFRESH_INTERVAL = 10
_CHECKPOINT_INTERVAL = 100


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient boosting.

    ``exact_splits`` selects every split from current gradients, but takes ``depth`` times as many
    passes.
    """

    iterations: int = 300
    depth: int = 5
    rate: float = 0.08
    l2_penalty: float = 1.0
    min_leaf_weight: float = 1.0
    max_bins: int = 64
    exact_splits: bool = False


def fit_boosted_trees(
    train_df: DataFrame, outputs: int, settings: BoostingConfig
) -> Trees:
    """Fit ``outputs`` trees per iteration on the ``point``, ``target`` and ``weight`` columns.

    The target is 0 or 1 for a single output, and the class index for multiple outputs.
    """
    train_df = staged(
        train_df.select("point", "target", F.col("weight").cast("double"))
    )
    count_training_rows(train_df)
    edges = compute_bin_edges(train_df, settings.max_bins)
    widths = [len(feature_edges) + 1 for feature_edges in edges]
    trees = Trees.unsplit(settings.iterations * outputs, settings.depth)

    def slice_iterations(start: int, stop: int) -> Trees:
        return trees[start * outputs : stop * outputs]

    blocks = _build_binned_blocks(train_df, edges, outputs).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    cached_rdds, num_applied = [blocks], 0
    try:
        for levels in _schedule_passes(settings):
            num_finished = min(levels)
            if num_finished - num_applied == _REFRESH_INTERVAL:
                blocks = blocks.map(
                    partial(
                        _update_counted_block,
                        trees=slice_iterations(num_applied, num_finished),
                    )
                )
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                num_applied = num_finished
                if num_applied % _CHECKPOINT_INTERVAL == 0:
                    _log.info(
                        "Boosted %d of %d iterations", num_applied, settings.iterations
                    )
                    blocks.checkpoint()
            growing = {
                level: slice_iterations(iteration, iteration + 1)
                for iteration, level in levels.items()
            }
            histograms = _summed_histograms(
                blocks, slice_iterations(num_applied, num_finished), growing, widths
            )
            for level, splits in _select_splits(
                histograms, list(growing), widths, settings
            ):
                _grow_level(growing[level], level, splits, settings)
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return _bins_to_thresholds(trees, edges)


def _schedule_passes(settings: BoostingConfig) -> list[dict[int, int]]:
    """Return one mapping per pass, from each active iteration to the tree level to split."""
    stride = settings.depth if settings.exact_splits else 1
    passes = [{} for _ in range((settings.iterations - 1) * stride + settings.depth)]
    for iteration, level in product(range(settings.iterations), range(settings.depth)):
        passes[iteration * stride + level][iteration] = level
    return passes


def _build_binned_blocks(
    train_df: DataFrame, edges: list[np.ndarray], outputs: int
) -> RDD:
    """Bin the training rows into compact blocks, using an RDD to avoid query planning on each pass.

    Rows with the same target, weight and bins always have the same gradients, so they are
    deduplicated. Each block is paired with the occurrence counts of its rows.
    """
    bin_type = np.min_scalar_type(max(map(len, edges)))
    row_type = pa.binary(len(edges) * bin_type.itemsize)

    def to_bins(points: pa.Array) -> pa.Array:
        bins = np.array([*map(np.searchsorted, edges, to_matrix(points).T)], bin_type)
        buffers = [None, pa.py_buffer(bins.T.tobytes())]
        return pa.Array.from_buffers(row_type, len(points), buffers).cast(pa.binary())

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_SORT)):
            _, bin_buffer = table["bins"].combine_chunks().cast(row_type).buffers()
            bins = np.frombuffer(bin_buffer, bin_type, len(table) * len(edges)).reshape(
                len(table), -1
            )
            arrays = {
                "bins": np.ascontiguousarray(bins.T),
                "targets": table["target"].to_numpy().astype(np.int16),
                "weights": table["weight"].to_numpy(),
                "copies": table["count"].to_numpy(),
            }
            order = _similarity_sort_order(arrays["bins"], arrays["targets"])
            for row_indices in np.array_split(
                order, math.ceil(len(table) / _BLOCK_ROWS)
            ):
                yield pa.record_batch(
                    {
                        name: [array.take(row_indices, axis=-1).tobytes()]
                        for name, array in arrays.items()
                    }
                )

    def deserialize_block(row: Row) -> tuple[Block, np.ndarray]:
        bins = np.frombuffer(row.bins, bin_type).reshape(len(edges), -1)
        targets = np.frombuffer(row.targets, np.int16)
        weights = np.frombuffer(row.weights)
        counts = np.frombuffer(row.copies, np.int64)
        block = (
            bins,
            _compress_constant(targets),
            _compress_constant(weights),
            np.zeros((outputs, len(targets))),
        )
        return block, counts.astype(np.min_scalar_type(counts.max()))

    binned_df = train_df.withColumn("bins", F.arrow_udf(to_bins, "binary")("point"))
    distinct_df = staged(binned_df.groupBy("bins", "target", "weight").count())
    num_rows = distinct_df.count()
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(
        num_cores, math.ceil(num_rows * outputs / _MIN_TASK_GRADIENTS)
    )
    num_partitions = max(target_parallelism, math.ceil(num_rows / _MAX_TASK_ROWS))
    serialized_df = distinct_df.repartition(num_partitions).mapInArrow(
        serialize_blocks, "bins binary, targets binary, weights binary, copies binary"
    )
    return serialized_df.rdd.map(deserialize_block)


def _similarity_sort_order(bins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return a row order that makes skewed features constant, and thus cheap, in most blocks."""
    return np.lexsort(
        [*sorted(bins, key=lambda feature: np.bincount(feature).max()), targets]
    )


def _compress_constant(values: np.ndarray) -> np.ndarray:
    return values[:1] if (values == values[0]).all() else values


def _update_counted_block(
    counted: tuple[Block, np.ndarray], trees: Trees
) -> tuple[Block, np.ndarray]:
    block, counts = counted
    return update_margins(block, trees), counts


def _summed_histograms(
    blocks: RDD, recent: Trees, growing: dict[int, Trees], widths: list[int]
) -> RDD:
    """Compute gradient histograms in one pass over the blocks.

    ``recent`` holds the finished trees not yet applied to the cached margins. Returns a
    single-element RDD with the per-partition histograms summed on the executors.
    """
    serialized_func, finished = _serialize_task_function(_partition_histograms), vars(
        recent
    )
    unfinished = {level: vars(trees) for level, trees in growing.items()}
    partial_sums = blocks.mapPartitionsWithIndex(
        lambda index, partition: [
            (
                index,
                pickle.loads(serialized_func)(partition, finished, unfinished, widths),
            )
        ]
    )
    num_partitions = blocks.getNumPartitions()
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _HISTOGRAMS_PER_SUM)
        grouped = partial_sums.map(lambda kv: (kv[0] // _HISTOGRAMS_PER_SUM, kv[1]))
        partial_sums = grouped.reduceByKey(add, num_partitions)
    return partial_sums.values()


def _select_splits(
    histograms: RDD, levels: list[int], widths: list[int], settings: BoostingConfig
) -> list[tuple[int, tuple[np.ndarray, ...]]]:
    """Run :func:`best_splits` per level on the executors to avoid collecting large histograms."""
    serialized_func = _serialize_task_function(best_splits)
    split_args = (widths, settings.l2_penalty, settings.min_leaf_weight)

    def select_level_splits(
        summed: np.ndarray,
    ) -> list[tuple[int, tuple[np.ndarray, ...]]]:
        find_splits = pickle.loads(serialized_func)
        return [
            (level, find_splits(summed[:, level_slice(level)], *split_args))
            for level in levels
        ]

    return histograms.flatMap(select_level_splits).collect()


@cache
def _serialize_task_function(function: Callable) -> bytes:
    """Serialize a function once for all passes, since pickling it takes as long as a small task."""
    return cloudpickle.dumps(function)


def _partition_histograms(
    partition: Iterator[tuple[Block, np.ndarray]],
    finished: dict,
    unfinished: dict[int, dict],
    widths: list[int],
) -> np.ndarray:
    """Sum the gradient histograms for one partition. Trees are passed as dicts of their fields."""
    # Workers run garbage collection after every task. Freezing excludes loaded libraries from it.
    if not gc.get_freeze_count():
        gc.freeze()
    growing = {level: Trees(**fields) for level, fields in unfinished.items()}
    updated_blocks = (
        _update_counted_block(counted, Trees(**finished)) for counted in partition
    )
    return sum(
        gradient_histograms(block, growing, widths, counts)
        for block, counts in updated_blocks
    )


def _grow_level(
    trees: Trees, level: int, splits: tuple[np.ndarray, ...], settings: BoostingConfig
) -> None:
    """Assign splits to a level's nodes in place, and set leaf values and weights at the last level."""
    feature, last_left_bin, child_stats = splits
    trees.feature[:, level_slice(level)] = feature
    trees.threshold[:, level_slice(level)] = last_left_bin
    if level == settings.depth - 1:
        trees.value[:] = (
            -settings.rate * child_stats.real / (child_stats.imag + settings.l2_penalty)
        )
        trees.weight[:] = child_stats.imag


def _bins_to_thresholds(trees: Trees, edges: list[np.ndarray]) -> Trees:
    """Replace each split's bin index with the upper edge of that bin."""
    thresholds = trees.threshold.copy()
    for feature, feature_edges in enumerate(edges):
        node_mask = (trees.feature == feature) & (trees.threshold != NO_SPLIT)
        thresholds[node_mask] = feature_edges[trees.threshold[node_mask].astype(int)]
    return replace(trees, threshold=thresholds)
