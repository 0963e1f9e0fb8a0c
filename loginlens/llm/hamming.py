"""A multi-index Hamming join on signatures of 8 or 16 bits per position."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginlens.llm.batches import binary_to_matrix
from loginlens.llm.linking import (
    LinkPredicate,
    count_blocks_per_group,
    connect_the_rest,
    connect_within_blocks,
)
from loginlens.operators.sequences import SLICE_COLUMN, Sequences, top_n_per_group
from loginlens.runtime import staged

_FIRST_PASS_KEYS = 4


@dataclass(frozen=True)
class MultiIndex:
    """Index that splits signatures into ``n_chunks`` chunks of ``chunk_length`` positions.

    If two signatures differ in at most :attr:`radius` positions, then by the pigeonhole principle
    some chunk differs in at most ``chunk_errors``. Each chunk is indexed once for every way of
    masking that many positions, so any two such signatures are guaranteed to share a key.
    Unrelated signatures collide unless keys have considerably more than log2(signature count) bits.
    """

    n_chunks: int = 20
    chunk_length: int = 6
    chunk_errors: int = 1
    bits: int = 8

    @property
    def position_type(self) -> np.dtype:
        """The NumPy dtype of a signature position."""
        return np.dtype(f"<u{self.bits // 8}")

    @property
    def length(self) -> int:
        """The number of positions in a signature."""
        return self.n_chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which all pairs are guaranteed to be found."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def keys(self, signatures: DataFrame) -> DataFrame:
        """Explode each ``signature`` into one (``group``, ``id``) row per index key."""
        width = self.position_type.itemsize
        starts = F.lit(
            list(range(1, self.length * width + 1, self.chunk_length * width))
        )
        chunk = F.substring(
            "signature", F.col("start"), F.lit(self.chunk_length * width)
        )
        masks = combinations(range(self.chunk_length), self.chunk_errors)
        variants = [
            F.xxhash64(
                "start", F.lit(mask_id), _mask_positions(chunk, positions, width)
            )
            for mask_id, positions in enumerate(masks)
        ]
        chunks = signatures.select("id", "signature", F.explode(starts).alias("start"))
        return chunks.select(F.explode(F.array(*variants)).alias("group"), "id")

    def within_radius(self, batch: pa.RecordBatch) -> LinkPredicate:
        """Return a predicate that checks if row pairs' full signatures are within the radius."""
        signatures = binary_to_matrix(batch["signature"], self.position_type)
        radius = self.radius
        return (
            lambda left, right: (signatures[left] != signatures[right]).sum(axis=1)
            <= radius
        )


def hamming_components(
    signatures: DataFrame, index: MultiIndex, block_rows: int
) -> DataFrame:
    """Find connected components, linking all signature pairs within the index's Hamming radius.

    ``signatures`` has a unique long ``id`` and a binary ``signature``. The result maps each
    non-root ``id`` to its ``root``, the smallest id in its component.
    """
    # Nearly all keys belong to a single signature, so filter them out before any joins.
    keys = Sequences(index.keys(signatures), "group", ["id"])
    shared_keys = staged(
        keys.sliced()
        .withColumn(
            "size", F.count("*").over(Window.partitionBy("group", SLICE_COLUMN))
        )
        .where((F.col("size") > 1) | keys.is_cut)
        .select("group", "id", "size")
    ).withColumn("load", F.lit(1 / block_rows))

    # Similar signatures share many keys. After a first pass over each signature's largest groups,
    # most remaining groups contain only members that are already connected.
    signatures = signatures.select("id", "signature")
    top_keys = top_n_per_group(
        shared_keys, ["id"], [F.desc("size"), "group"], _FIRST_PASS_KEYS
    )
    first_pass = staged(top_keys.select("group", "id", "load").join(signatures, "id"))
    components = connect_within_blocks(
        first_pass, count_blocks_per_group(first_pass), index.within_radius
    )
    return connect_the_rest(shared_keys, signatures, components, index.within_radius)


def _mask_positions(chunk: Column, positions: tuple[int, ...], width: int) -> Column:
    for position in positions:
        chunk = F.overlay(chunk, F.lit(bytes(width)), position * width + 1)
    return chunk
