"""Distributed k-nearest-neighbour search by Euclidean distance, without comparing all pairs.

A k-d tree partitions the points into cells with similar row counts. Each point first searches its
own cell to bound its search radius, then searches only the other cells within that radius.
Identical points are deduplicated before the search, so its cost does not grow with duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.functions.numbers import seeded_uniform
from loginlens.models.arrays import apply_per_batch, to_matrix
from loginlens.models.cells import KDTree, find_nearest_sites
from loginlens.operators.sequences import top_n_per_group
from loginlens.runtime import (
    broadcast_if_small,
    materialize,
    prepare_lookup_table,
    ship_module_with_tasks,
    staged,
)

ship_module_with_tasks(__name__)

NEIGHBOURS = 5

# Cells near the edge of the search radius account for most probes but rarely improve the result.
APPROXIMATE_REACH = 0.5

_MIN_CELL_POINTS = 2_000
_MAX_CELLS = 2**15
_SAMPLE_PER_CELL = 32
_VISITS_PER_SHARD = 100_000
_NEIGHBOURS_SCHEMA = (
    "point array<double>, found array<struct<distance: double, neighbour_id: string>>"
)


def nearest_neighbours(
    points: DataFrame,
    k: int = NEIGHBOURS,
    reach: float = 1.0,
    cell_points: int = _MIN_CELL_POINTS,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``session_id`` by ``point``, excluding itself.

    Neighbours are ranked by a 1-based ``position``. The search is exact when ``reach`` is 1. Lower
    values probe only the cells within that fraction of the search radius: distances are still
    exact, but a nearer neighbour may be missed.
    """
    k_with_self = k + 1
    points = materialize(points.select("session_id", "point"))
    candidates = materialize(
        top_n_per_group(points, ["point"], ["session_id"], k_with_self)
    )
    n_candidates = candidates.count()
    cells = _build_kd_tree(candidates, n_candidates, cell_points)
    cell_id = apply_per_batch(cells.home, F.col("point"), "long")
    indexed_points = materialize(candidates.withColumn("cell", cell_id))

    distinct_points = indexed_points.where(F.col("position") == 1).select(
        "cell", "point"
    )
    full_scan_cols = {"shard": F.lit(0), "radius": F.lit(np.inf)}
    results = _search_cells(
        distinct_points.withColumns(full_scan_cols),
        indexed_points.withColumns(full_scan_cols),
        k_with_self,
    )
    if cells.is_split:
        results = materialize(results)
        radius = F.coalesce(F.get("found", k_with_self - 1)["distance"], F.lit(np.inf))
        probes = results.select("point", radius.alias("radius")).mapInArrow(
            partial(
                _route_queries_to_cells,
                cells=_with_bounding_boxes(cells, indexed_points),
                reach=reach,
            ),
            "point array<double>, radius double, cell long",
        )
        nearest = F.slice(
            F.sort_array(F.flatten(F.collect_list("found"))), 1, k_with_self
        )
        results = results.union(
            _search_cells(
                *_salt_skewed_cells(staged(probes), indexed_points), k_with_self
            )
        )
        results = staged(results.groupBy("point").agg(nearest.alias("found")))

    neighbours = F.filter(
        "found", lambda other: other["neighbour_id"] != F.col("session_id")
    )
    return (
        points.join(broadcast_if_small(results, n_candidates), "point")
        .select(
            "session_id",
            F.posexplode(F.slice(neighbours, 1, k)).alias("index", "other"),
        )
        .select(
            "session_id",
            (F.col("index") + 1).alias("position"),
            "other.neighbour_id",
            "other.distance",
        )
    )


def _build_kd_tree(
    candidates: DataFrame, n_candidates: int, cell_points: int
) -> KDTree:
    """Build a k-d tree from a sample whose size is bounded by the maximum number of cells."""
    if n_candidates <= cell_points:
        return KDTree.over(np.empty((0, 0)), 0)
    cell_points = max(cell_points, n_candidates // _MAX_CELLS)
    fraction = min(1.0, _SAMPLE_PER_CELL / cell_points)
    sample = candidates.where(
        seeded_uniform("cells", 0, "session_id") < fraction
    ).toArrow()
    return KDTree.over(
        to_matrix(sample.sort_by("session_id")["point"]), round(fraction * cell_points)
    )


def _with_bounding_boxes(cells: KDTree, indexed_points: DataFrame) -> KDTree:
    axes = [F.col("point")[axis] for axis in range(len(indexed_points.first().point))]
    bounds = (
        indexed_points.groupBy("cell")
        .agg(
            F.array(*map(F.min, axes)).alias("low"),
            F.array(*map(F.max, axes)).alias("high"),
        )
        .toArrow()
    )
    return cells.boxed(
        bounds["cell"].to_numpy(), to_matrix(bounds["low"]), to_matrix(bounds["high"])
    )


def _route_queries_to_cells(
    batches: Iterator[pa.RecordBatch], cells: KDTree, reach: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        radii = reach * batch["radius"].to_numpy()
        rows, nearby_cells = cells.others_within(to_matrix(batch["point"]), radii)
        yield batch.take(rows).append_column("cell", pa.array(nearby_cells))


def _salt_skewed_cells(
    probes: DataFrame, indexed_points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the probes of each skewed cell into shards, replicating its points to every shard."""
    n_shards = F.ceil(F.count("*") / _VISITS_PER_SHARD).alias("shards")
    shard_counts = prepare_lookup_table(probes.groupBy("cell").agg(n_shards))
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    return (
        probes.join(shard_counts, "cell").withColumn(
            "shard", F.pmod(F.xxhash64("point"), "shards")
        ),
        indexed_points.join(shard_counts, "cell").withColumn("shard", shard_ids),
    )


def _search_cells(queries: DataFrame, indexed_points: DataFrame, k: int) -> DataFrame:
    """Find up to ``k`` nearest points in each query's ``cell`` and within its ``radius``."""
    sites = indexed_points.select("cell", "shard", "session_id", "point")
    sites = sites.toDF("site_cell", "site_shard", "session_id", "site")
    return (
        queries.groupBy("cell", "shard")
        .cogroup(sites.groupBy("site_cell", "site_shard"))
        .applyInArrow(
            lambda left, right: _search_cell(left, right, k), _NEIGHBOURS_SCHEMA
        )
    )


def _search_cell(queries: pa.Table, sites: pa.Table, k: int) -> pa.Table:
    if queries.num_rows == 0:
        return pa.table({})
    sites = sites.sort_by("session_id")
    radii = queries["radius"].to_numpy()
    distances, indices = find_nearest_sites(
        to_matrix(queries["point"]), radii, to_matrix(sites["site"]), k
    )
    in_radius = distances < radii[:, None]
    matches = pa.StructArray.from_arrays(
        [
            distances[in_radius],
            sites["session_id"].combine_chunks().take(indices[in_radius]),
        ],
        ["distance", "neighbour_id"],
    )
    offsets = np.append(0, in_radius.sum(axis=1).cumsum()).astype(np.int32)
    table = pa.table(
        {"point": queries["point"], "found": pa.ListArray.from_arrays(offsets, matches)}
    )
    return table.filter(in_radius.any(axis=1))
