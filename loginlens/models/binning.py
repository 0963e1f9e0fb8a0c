"""Compute candidate split thresholds (bin edges) for trees from the full dataset."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginlens.models.arrays import to_matrix
from loginlens.operators.sequences import unbounded_frame, cumulative_frame
from loginlens.runtime import ship_module_with_tasks, staged

ship_module_with_tasks(__name__)

# Weights are summed as integer multiples of this unit, so bin edges do not depend on row order.
_WEIGHT_UNIT = 2.0**-16

# A sort key is the feature index followed by an order-preserving 32-bit encoding of the value.
# Keys that differ only in their low 16 bits form a run, which bounds both the size and the number
# of runs regardless of the row count.
_VALUE_BITS, _RUN_BITS = 32, 16
_SIGN_BIT = np.uint32(2**31)
_RUNS = "run long, size long, total long, keys array<long>, units array<long>"
_BATCHES_PER_TALLY = 25


def compute_bin_edges(examples: DataFrame, max_bins: int) -> list[np.ndarray]:
    """Return the bin edges for each feature of ``point``, as midpoints between adjacent values.

    A feature with at most ``max_bins`` distinct values gets one bin per value. Otherwise values are
    binned by the average of their distinct-value quantile and their ``weight`` quantile, so a few
    high-weight rows get the same resolution as many low-weight ones. Values are ranked in parallel,
    and only each bin's minimum and maximum are collected to the driver.
    """
    units = F.ceil(F.col("weight") / _WEIGHT_UNIT).alias("units")
    runs = staged(
        examples.select(F.col("point").cast("array<float>"), units)
        .mapInArrow(_build_partial_runs, _RUNS)
        .repartition("run")
        .sortWithinPartitions("run")
        .mapInArrow(_merge_runs, f"{_RUNS}, units_below array<long>")
    )
    ranked = runs.join(F.broadcast(_run_offsets(runs)), "run").select(
        "*", F.posexplode_outer("keys").alias("place", "key")
    )
    position = F.col("place")
    n_values = F.col("n_values")
    total_units = F.col("all_units")
    ranked = ranked.withColumns(
        {
            "rank": F.col("first_rank") + position,
            "units": F.col("units")[position],
            "units_below": F.col("units_ahead") + F.col("units_below")[position],
        }
    )
    weight_quantile = (F.col("units_below") + F.col("units") / 2) / total_units
    quantile_bin = F.floor(max_bins * (F.col("rank") / n_values + weight_quantile) / 2)
    bins = (
        ranked.groupBy(
            "feature",
            F.when(n_values <= max_bins, F.col("rank")).otherwise(quantile_bin),
        )
        .agg(F.min("key").alias("low"), F.max("key").alias("high"))
        .collect()
    )
    return [
        np.array(
            [
                (_value(lower.high) + _value(upper.low)) / 2
                for lower, upper in pairwise(group)
            ]
        )
        for _, group in groupby(sorted(bins), lambda row: row.feature)
    ]


def _run_offsets(runs: DataFrame) -> DataFrame:
    """Return each run's rank and weight offsets within its feature, plus the feature's totals."""
    window = Window.partitionBy("feature").orderBy("run")
    return runs.withColumn(
        "feature", F.shiftright("run", _VALUE_BITS - _RUN_BITS)
    ).select(
        "run",
        "feature",
        (F.sum("size").over(cumulative_frame(window)) - F.col("size")).alias(
            "first_rank"
        ),
        (F.sum("total").over(cumulative_frame(window)) - F.col("total")).alias(
            "units_ahead"
        ),
        F.sum("size").over(unbounded_frame(window)).alias("n_values"),
        F.greatest(F.sum("total").over(unbounded_frame(window)), F.lit(1)).alias(
            "all_units"
        ),
    )


def _build_partial_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_TALLY)):
        units = table["units"].to_numpy()
        for feature, values in enumerate(to_matrix(table["point"]).T):
            yield _to_run_batch(
                *_sum_by_key(_encode_sort_keys(feature, values), units)
            ).drop_columns("units_below")


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted partial runs, buffering the last run because the next batch may continue it."""
    keys = units = np.empty(0, np.int64)
    for batch in batches:
        keys, units = _sum_by_key(
            np.append(keys, batch["keys"].flatten()),
            np.append(units, batch["units"].flatten()),
        )
        if last_run_start := keys.searchsorted(keys[-1] >> _RUN_BITS << _RUN_BITS):
            yield _to_run_batch(keys[:last_run_start], units[:last_run_start])
        keys = keys[last_run_start:]
        units = units[last_run_start:]
    if len(keys):
        yield _to_run_batch(keys, units)


def _sum_by_key(keys: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of ``units`` for each."""
    grouped = pa.table({"key": keys, "units": units}).group_by("key", use_threads=False)
    sums = grouped.aggregate([("units", "sum")])
    keys = sums["key"].to_numpy()
    units = sums["units_sum"].to_numpy()
    order = keys.argsort()
    return keys[order], units[order]


def _to_run_batch(keys: np.ndarray, units: np.ndarray) -> pa.RecordBatch:
    starts = np.flatnonzero(np.diff(keys >> _RUN_BITS, prepend=-1))
    offsets = np.append(starts, len(keys))
    prefix_sums = units.cumsum() - units
    sizes = np.diff(offsets)
    list_cols = {
        "keys": keys,
        "units": units,
        "units_below": prefix_sums - prefix_sums[starts].repeat(sizes),
    }
    return pa.record_batch(
        {
            "run": keys[starts] >> _RUN_BITS,
            "size": sizes,
            "total": np.add.reduceat(units, starts),
        }
        | {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in list_cols.items()
        }
    )


def _encode_sort_keys(feature: int, values: np.ndarray) -> np.ndarray:
    """Encode sort keys using Spark's ordering: -0.0 equals 0.0, and NaNs are equal and sort last."""
    bits = np.where(np.isnan(values), np.nan, values + 0).view(np.uint32)
    encoded = np.where(bits & _SIGN_BIT, ~bits, bits | _SIGN_BIT)
    return encoded.astype(np.int64) + (feature << _VALUE_BITS)


def _value(key: int) -> float:
    encoded = np.uint32(key % 2**_VALUE_BITS)
    return float(
        (encoded ^ _SIGN_BIT if encoded & _SIGN_BIT else ~encoded).view(np.float32)
    )
