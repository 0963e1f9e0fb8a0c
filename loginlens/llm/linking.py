"""Find connected components under a pairwise predicate within groups, without materializing pairs.

A linear-cost first pass connects most similar members. A second pass then tests every pair that
could still merge components. Only edges that merge two components are kept, and no task holds
more than two blocks of a group, regardless of group size.

Members have long ``group`` and ``id`` columns and a ``load``: the fraction of a block they occupy.
Components use the format returned by :func:`~loginlens.llm.components.connected_components`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm.batches import find_run_starts, rebatch_by_group
from loginlens.llm.components import EDGE_SCHEMA, connected_components
from loginlens.runtime import staged

# A LinkPredicate tests row pairs by index. A LinkPredicateFactory builds one per batch of members.
LinkPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
LinkPredicateFactory = Callable[[pa.RecordBatch], LinkPredicate]

_TILE_KEYS = ("group", "tile_row", "tile_column")


def count_blocks_per_group(members: DataFrame) -> DataFrame:
    """Return the number of blocks (``n_blocks``) required for each ``group``."""
    return staged(members.groupBy("group").agg(F.ceil(F.sum("load")).alias("n_blocks")))


def connect_within_blocks(
    members: DataFrame, block_counts_df: DataFrame, test: LinkPredicateFactory
) -> DataFrame:
    """Run the first pass, which fully resolves every group that fits in one block.

    Larger groups are hash-partitioned into blocks twice with different salts, so that components
    can span blocks. ``members`` must also contain the columns that ``test`` reads.
    """
    salts = F.when(F.col("n_blocks") > 1, F.lit([0, 1])).otherwise(F.lit([0]))
    blocks_df = (
        members.join(block_counts_df, "group")
        .withColumn("tile_row", F.explode(salts))
        .withColumn("tile_column", F.pmod(F.xxhash64("id", "tile_row"), "n_blocks"))
        .withColumns({"root": F.col("id"), "is_passive": F.lit(False)})
    )
    return connected_components(_find_new_links(blocks_df, test))


def compute_group_layout(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``core`` and the core and outer block counts of each multi-component ``group``."""
    return staged(
        _with_roots(members, components)
        .groupBy("group", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("group")
        .agg(
            F.max_by("root", "load").alias("core"),
            F.ceil(F.max("load")).alias("n_core"),
            F.ceil(F.sum("load") - F.max("load")).alias("n_outer"),
        )
        .where(F.col("n_outer") > 0)
    )


def connect_the_rest(
    members: DataFrame,
    contents: DataFrame,
    components: DataFrame,
    test: LinkPredicateFactory,
) -> DataFrame:
    """Run the second pass: extend ``components`` with all same-group pairs that pass ``test``.

    A group's largest component is its core; only pairs with an outer (non-core) member are tested.
    Outer blocks are numbered first, and each tile holds the two blocks indexed by its row and
    column. ``contents`` holds the columns that ``test`` reads, with one row per ``id``.
    """
    layout_df = compute_group_layout(members, components)
    if layout_df.isEmpty():
        return components

    in_core = F.col("root") == F.col("core")
    block = F.col("block")
    partner = F.col("partner")
    n_outer = F.col("n_outer")
    n_core = F.col("n_core")
    id_hash = F.xxhash64("id")
    assigned_block = F.when(in_core, n_outer + F.pmod(id_hash, n_core)).otherwise(
        F.pmod(id_hash, n_outer)
    )
    n_partners = F.when(in_core, n_outer).otherwise(n_outer + n_core)
    tiles_df = (
        _with_roots(members, components)
        .join(layout_df, "group")
        .join(contents, "id")
        .withColumn("block", assigned_block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .where(partner != block)
        .select(
            "group",
            F.least(block, partner).alias("tile_row"),
            F.greatest(block, partner).alias("tile_column"),
            # Pairs within the column block are either in the core or tested where it is the row.
            (block > partner).alias("is_passive"),
            "root",
            *contents.columns,
        )
    )
    return connected_components(components.union(_find_new_links(tiles_df, test)))


def _with_roots(members: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = members.select("group", "id", "load").join(components, "id", "left")
    return joined_df.withColumn("root", F.coalesce("root", "id"))


def _find_new_links(tiles_df: DataFrame, test: LinkPredicateFactory) -> DataFrame:
    """Return edges between the roots of the components merged within each tile."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_starts in rebatch_by_group(batches, _TILE_KEYS):
            roots = batch["root"].to_numpy()
            is_passive = batch["is_passive"].to_numpy(zero_copy_only=False)
            component_starts = np.union1d(tile_starts, find_run_starts(roots))
            representatives = merge_tile_components(
                tile_starts, component_starts, is_passive, test(batch)
            )
            endpoints = np.sort(
                roots[np.stack([component_starts, component_starts[representatives]])],
                axis=0,
            )
            smaller, larger = np.unique(
                endpoints[:, endpoints[0] != endpoints[1]], axis=1
            )
            yield pa.record_batch({"id": larger, "root": smaller})

    sorted_df = tiles_df.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "is_passive", "root", "id"
    )
    return sorted_df.mapInArrow(generate_edges, EDGE_SCHEMA)


def merge_tile_components(
    tile_starts: np.ndarray,
    component_starts: np.ndarray,
    is_passive: np.ndarray,
    are_linked: LinkPredicate,
) -> np.ndarray:
    """Merge linked components (runs of already connected rows) and return each one's representative.

    Vectorized across tiles. Each step tests a tile's next row against the later rows that it is
    not yet connected to. A tile is done when its remaining rows are all connected or all passive.
    """
    pending = np.arange(len(is_passive))
    tile_ids = np.searchsorted(tile_starts, pending, "right")
    labels = np.searchsorted(component_starts, pending, "right") - 1
    parents = np.arange(len(component_starts))
    while len(pending):
        run_starts = find_run_starts(tile_ids[pending])
        run_lengths = np.diff(run_starts, append=len(pending))
        pivots = np.repeat(pending[run_starts], run_lengths)
        is_candidate = (labels[pending] != labels[pivots]) & ~is_passive[pivots]
        left = pivots[is_candidate]
        right = pending[is_candidate]
        is_match = are_linked(left, right)
        parents[labels[right[is_match]]] = labels[left[is_match]]
        labels[pending] = parents[labels[pending]]
        is_unfinished = np.repeat(
            np.logical_or.reduceat(is_candidate, run_starts), run_lengths
        )
        pending = pending[is_unfinished & (pending != pivots)]
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents
