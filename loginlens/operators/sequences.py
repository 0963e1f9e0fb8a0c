"""Skew-tolerant running aggregates over ordered rows.

A plain window sends all rows of a key to one task. :class:`Sequences` first range-partitions
hot keys into slices at sampled quantiles of the sort order, as a distributed sort does.
Windows then run per slice and are merged with one partial aggregate from each other slice.
Slice boundaries only affect load balancing, never the results.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loginlens.functions.numbers import seeded_uniform
from loginlens.runtime import get_max_task_rows, estimate_sort_tasks

_log = logging.getLogger(__name__)

SLICE_COLUMN = "slice_no"

# A sequence shorter than this is cheaper to sort in one task than to split.
MIN_SLICE_ROWS_SETTING = "spark.loginlens.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 30_000

# Slice size grows to keep the boundary count at or below roughly this limit, which bounds every
# collected or broadcast table in this module.
MAX_SLICE_BOUNDARIES = 50_000

_SLICES_PER_PARTITION = 16
_SLICES_PER_TASK = 3
# Rows sampled per slice to detect hot keys and to choose slice boundaries. The boundary sample
# of each key is sorted in a single task, and uneven slices average out within a partition.
_SAMPLE_FOR_LENGTHS = 64
_SAMPLE_FOR_BOUNDARIES = 8
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def before(window: WindowSpec) -> WindowSpec:
    """Return a window frame of all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame of all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame of the whole partition, preserving the window's order."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding rows, or the following rows if ``later``.

    Nulls and the current row are excluded. 'nearest' returns the value from the closest row.
    When there are no values, 'sum' returns 0 and the others return null.
    """

    kind: Literal["sum", "max", "nearest"]
    value: Column
    later: bool = False

    def over(
        self, value: Column, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Build the window expression that aggregates ``value``."""
        direction = F.desc if self.later else F.asc
        frame = before(
            Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
        )
        if self.kind == "nearest":
            return F.last(value, ignorenulls=True).over(frame)
        return (F.sum if self.kind == "sum" else F.max)(value).over(frame)

    def of_slice(self, order: Sequence[str]) -> Column:
        """Build the partial aggregate of a whole slice."""
        if self.kind == "nearest":
            sort_key = F.when(self.value.isNotNull(), F.struct(*order))
            return (F.min_by if self.later else F.max_by)(self.value, sort_key)
        return (F.sum if self.kind == "sum" else F.max)(self.value)

    def merge(self, within_slice: Column, cross_slice: Column) -> Column:
        """Combine the aggregate within a slice with that of the other slices."""
        if self.kind == "sum":
            return F.coalesce(within_slice, F.lit(0)) + F.coalesce(
                cross_slice, F.lit(0)
            )
        return (F.greatest if self.kind == "max" else F.coalesce)(
            within_slice, cross_slice
        )


class Sequences:
    """The rows of ``df``, partitioned by an optional ``key`` and sorted by ``order`` ascending.

    Key and order columns must not be null, and the order must be total within a key.
    Creating an instance scans those columns to detect hot keys. The minimum slice size is
    roughly ``min_slice_rows``, unless overridden in the Spark session config.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str | None,
        order: Sequence[str],
        min_slice_rows: int = DEFAULT_MIN_SLICE_ROWS,
    ):
        self.rows = df
        self.keys = [key] if key else []
        self.order = list(order)
        self._size, self._cuts = self._size_and_cuts(min_slice_rows)
        _log.debug(
            "%d cuts in the sequences by %s", len(self._cuts), [*self.keys, *self.order]
        )

    @property
    def has_cuts(self) -> bool:
        """Whether any sequence was long enough to be split into slices."""
        return bool(self._cuts)

    @property
    def is_cut(self) -> Column:
        """Whether a row's key was split into slices."""
        if not (self.keys and self.has_cuts):
            return F.lit(self.has_cuts)
        (key,) = self.keys
        return F.col(key).isin(sorted({boundary[key] for boundary in self._cuts}))

    def sliced(self, df: DataFrame | None = None) -> DataFrame:
        """Add :data:`SLICE_COLUMN`, which is non-decreasing within a key and 0 for unsplit keys.

        It counts the slice boundaries below the row, by binary search with one projection per bit.
        """
        df = (self.rows if df is None else df).withColumn(SLICE_COLUMN, F.lit(0))
        if not self.has_cuts:
            return df
        sort_cols = [*self.keys, *self.order]
        boundaries_type = ArrayType(self.rows.select(*sort_cols).schema)
        df = df.withColumn("sort_key", F.when(self.is_cut, F.struct(*sort_cols)))
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = ",".join(
                row.json for row in self._cuts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            boundary = F.get(
                F.from_json(F.lit(f"[{midpoints}]"), boundaries_type, _JSON_OPTIONS),
                SLICE_COLUMN,
            )
            is_above = F.when(F.col("sort_key") > boundary, 1).otherwise(0)
            df = df.withColumn(SLICE_COLUMN, 2 * F.col(SLICE_COLUMN) + is_above)
        return df.drop("sort_key")

    def spread(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition :meth:`sliced` output so that task count, not size, scales with the data."""
        num_partitions = estimate_sort_tasks(sliced_df.sparkSession, self._size)
        # Spark drops a constant slice from windows, and would then shuffle again by the key alone.
        partition_cols = [*self.keys, SLICE_COLUMN] if self.has_cuts else self.keys
        return (
            sliced_df.repartition(num_partitions, *partition_cols)
            if num_partitions and partition_cols
            else sliced_df
        )

    def with_running(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column for each named running aggregate."""
        partition_cols = [*self.keys, SLICE_COLUMN]
        result = self.spread(self.sliced()).withColumns(
            {
                name: agg.over(agg.value, partition_cols, self.order)
                for name, agg in aggregates.items()
            }
        )
        cross_slice = dict.fromkeys(aggregates, F.lit(None))
        if self.has_cuts:
            result = result.join(
                F.broadcast(self._carried(aggregates)), partition_cols, "left"
            )
            cross_slice = {name: F.col("carried")[name] for name in aggregates}
        merged = {
            name: agg.merge(F.col(name), cross_slice[name])
            for name, agg in aggregates.items()
        }
        return result.withColumns(merged).select(*self.rows.columns, *merged)

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute cross-slice aggregates per slice of a hot key (at most two rows per boundary)."""
        partial_aggregates = (
            self.sliced(self.rows.where(self.is_cut))
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                *(
                    agg.of_slice(self.order).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        cross_slice = [
            agg.over(F.col(name), self.keys, [SLICE_COLUMN]).alias(name)
            for name, agg in aggregates.items()
        ]
        return partial_aggregates.select(
            *self.keys, SLICE_COLUMN, F.struct(*cross_slice).alias("carried")
        )

    def _size_and_cuts(self, min_slice_rows: int) -> tuple[float, list[Row]]:
        """Estimate the row count and choose boundaries that keep slices well below the task size.

        Sampling hashes the last order column, usually an id. Spark pushes that predicate down
        below deduplication and joins on the id, so sampling shuffles almost nothing.
        """
        conf = self.rows.sparkSession.conf
        min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(min_slice_rows)))
        num_partitions = int(
            conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
            or conf.get("spark.sql.shuffle.partitions")
        )
        sample_hash = seeded_uniform("cuts", 0, self.order[-1])

        fraction = min(1.0, _SAMPLE_FOR_LENGTHS / min_rows)
        key_counts = self.rows.where(sample_hash < fraction).groupBy(*self.keys).count()
        total_rows, max_key_rows = key_counts.agg(
            F.sum("count") / fraction, F.max("count") / fraction
        ).first()
        row_count = total_rows or 0
        max_task_rows = get_max_task_rows(self.rows.sparkSession)
        target_rows = min(
            row_count / (num_partitions * _SLICES_PER_PARTITION),
            max_task_rows / _SLICES_PER_TASK,
        )
        slice_rows = max(min_rows, target_rows, row_count / MAX_SLICE_BOUNDARIES)
        if (max_key_rows or 0) <= slice_rows:
            return row_count, []

        fraction = min(1.0, _SAMPLE_FOR_BOUNDARIES / slice_rows)
        sort_cols = [*self.keys, *self.order]
        sample_no = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*self.order)
        )
        return row_count, (
            self.rows.where(sample_hash < fraction)
            .select(*sort_cols, sample_no.alias("sample_no"))
            .where(F.col("sample_no") % round(fraction * slice_rows) == 0)
            .orderBy(*sort_cols)
            .select(
                *self.keys, F.to_json(F.struct(*sort_cols), _JSON_OPTIONS).alias("json")
            )
            .collect()
        )


def with_position(
    df: DataFrame, key: str | None, order: Sequence[str], name: str, first: int = 0
) -> DataFrame:
    """Add consecutive row numbers per key, sorted by ``order`` and starting at ``first``."""
    numbered = Sequences(df, key, order).with_running(
        **{name: RunningAggregate("sum", F.lit(1))}
    )
    return numbered.withColumn(name, F.col(name) + first)


def with_trailing_count(
    df: DataFrame, key: str, condition: Column, lookback: Column
) -> DataFrame:
    """Count earlier sessions with the same ``key`` that match ``condition`` within ``lookback``.

    Adds ``trailing_count`` (including sessions exactly ``lookback`` old) and ``trailing_since``,
    the timestamp of the oldest counted session. Rows with a null key get a count of 0 and are
    never counted.

    Each matching session increments a running sum at its timestamp and expires ``lookback``
    later, so the cost per row is constant regardless of how many sessions fall in the window.
    """
    condition = condition & F.col(key).isNotNull()
    is_expiry = F.col("is_expiry")
    expiry_flags = F.when(condition, F.lit([False, True])).otherwise(F.lit([False]))
    events = df.withColumn("is_expiry", F.explode(expiry_flags)).withColumns(
        {
            "event_key": F.coalesce(key, F.lit("")),
            "event_time": F.when(is_expiry, F.col("ts") + lookback).otherwise(
                F.col("ts")
            ),
        }
    )
    running_counts = Sequences(
        events, "event_key", ("event_time", "is_expiry", "session_id")
    ).with_running(
        in_span=RunningAggregate("sum", F.when(is_expiry, -1).when(condition, 1)),
        next_to_expire=RunningAggregate(
            "nearest", F.when(is_expiry, F.col("ts")), later=True
        ),
    )
    count = F.when(F.col(key).isNull(), 0).otherwise(F.col("in_span"))
    return running_counts.where(~is_expiry).select(
        *df.columns,
        count.alias("trailing_count"),
        F.when(count > 0, F.col("next_to_expire")).alias("trailing_since"),
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so this is safe for skewed groups.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(F.col("position") <= n)
