"""Near-duplicate detection using the Jaccard similarity of word shingles.

1. Compute a MinHash signature per text and keep one representative per distinct shingle set.
2. Cluster the representatives into candidate groups with a Hamming join. Any two whose signatures
   are within the radius end up in the same group.
3. Reread only the candidate texts, verify pairs within the radius on their full shingle sets, and
   build connected components from the verified edges. Large, sparsely connected groups are first
   split by their rare shingles, which preserves every edge.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm.batches import (
    matrix_to_binary,
    iter_text_chunks,
    to_struct_array,
    text_udf,
)
from loginlens.llm.hamming import MultiIndex, hamming_components
from loginlens.llm.linking import (
    LinkPredicate,
    count_blocks_per_group,
    connect_the_rest,
    connect_within_blocks,
    compute_group_layout,
)
from loginlens.llm.minhash import (
    intersection_sizes,
    compute_shingle_sets,
    compute_signatures,
)
from loginlens.llm.rare_shingles import rare_shingle_components
from loginlens.runtime import new_scratch_path, staged, temporary_staging
from loginlens.sources.sinks import write_table

# Broadcast up to this many ids. Larger id tables use a shuffle join, which shuffles the texts.
MAX_BROADCAST_IDS = 4_000_000

_BLOCK_BYTES = 4 << 20
_MAX_MISS_PROBABILITY = 1e-3
# A group's texts are replicated once per block outside its core. Above this, splitting is cheaper.
_MAX_OUTER_BLOCKS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle Jaccard similarity is at least ``min_percent``.

    ``block_rows`` is the number of rows per block in a large group. It does not affect results.
    """

    min_percent: int = 80
    shingle_words: int = 5
    index: MultiIndex = MultiIndex(n_chunks=24, chunk_length=5, bits=16)
    block_rows: int = 512

    def __post_init__(self):
        if self.miss_probability > _MAX_MISS_PROBABILITY:
            raise ValueError(
                f"{self.index} is too strict for {self.min_percent} percent."
            )

    @property
    def miss_probability(self) -> float:
        """The probability that a pair exactly at the threshold falls outside the Hamming radius."""
        n = self.index.length
        p_diff = (1 - self.min_percent / 100) * (1 - 0.5**self.index.bits)
        distances = range(self.index.radius + 1, n + 1)
        return sum(
            math.comb(n, k) * p_diff**k * (1 - p_diff) ** (n - k) for k in distances
        )

    def fingerprints(self, texts: pa.StringArray) -> pa.Array:
        """Return each text's shingle count, 128-bit shingle set digest and MinHash signature."""
        sets = compute_shingle_sets(texts, self.shingle_words)
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            signature=matrix_to_binary(
                compute_signatures(sets, self.index.length, self.index.position_type)
            ),
        )

    def confirms(self, batch: pa.RecordBatch) -> LinkPredicate:
        """Build a predicate that checks row pairs by Hamming distance, then by exact Jaccard."""
        within_radius = self.index.within_radius(batch)
        chunks = iter_text_chunks(batch["text"])
        sets = [
            s
            for texts in chunks
            for s in compute_shingle_sets(texts, self.shingle_words)
        ]
        sizes = np.array([len(s) for s in sets])

        def are_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = within_radius(left, right)
            left, right = left[is_match], right[is_match]
            intersection = intersection_sizes(sets, left, right)
            union = sizes[left] + sizes[right] - intersection
            is_match[np.flatnonzero(is_match)] = (
                100 * intersection >= self.min_percent * union
            )
            return is_match

        return are_linked


def near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``.

    ``component_id`` is the smallest id in the document's connected component. Texts are compared
    in full and the threshold is inclusive. Null, empty and blank texts never match. Rows sharing
    an id count as one document; if their texts differ, the one with the smallest hash is used.
    Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    return _cluster_documents(documents, similarity).select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document kept by :func:`near_duplicates`, with its columns unchanged.

    Rows with a null id cannot be identified, so they are all retained.
    """
    is_kept = F.col("id") == F.col("component_id")
    duplicates = staged(
        _cluster_documents(documents, similarity).where(
            ~is_kept | (F.col("n_rows") > 1)
        )
    )
    unique_rows = _filter_by_ids(documents, duplicates, "left_anti")
    repeated_ids = duplicates.where(is_kept)
    if repeated_ids.isEmpty():
        return unique_rows
    representatives = _join_representative_rows(
        documents, repeated_ids.select("id", "version")
    )
    return unique_rows.union(representatives.select("row.*"))


def _cluster_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``n_rows``, ``version`` (text hash), ``n_shingles`` and ``component_id`` per id."""
    schema = "n_shingles long, digest binary, signature binary"
    fingerprint = text_udf(lambda: similarity.fingerprints, schema)("text")
    fingerprints = staged(
        documents.where(F.col("doc_id").isNotNull())
        .select(
            F.col("doc_id").cast("long").alias("id"),
            F.xxhash64("text").alias("version"),
            fingerprint.alias("print"),
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(F.struct("version", "print.*")).alias("first"),
        )
        .select("id", "n_rows", "first.*")
    )
    with temporary_staging(documents.sparkSession):
        distinct_sets = staged(
            fingerprints.where(F.col("n_shingles") > 0)
            .groupBy("digest", "signature")
            .agg(F.min("id").alias("id"), F.min_by("version", "id").alias("version"))
        )
        components = _verify_candidate_components(documents, distinct_sets, similarity)
        roots = distinct_sets.join(components, "id", "left")
        roots_by_digest = write_table(
            roots.select("digest", F.coalesce("root", "id").alias("root")),
            new_scratch_path(documents.sparkSession, "classes"),
        )
    return fingerprints.join(roots_by_digest, "digest", "left").select(
        "id",
        "n_rows",
        "version",
        "n_shingles",
        F.coalesce("root", "id").alias("component_id"),
    )


def _verify_candidate_components(
    documents: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    clusters = hamming_components(
        distinct_sets, similarity.index, similarity.block_rows
    )
    candidates = staged(
        _components_to_groups(clusters).join(distinct_sets.drop("digest"), "id")
    )
    load = F.greatest(
        F.lit(1 / similarity.block_rows), F.octet_length("row.text") / _BLOCK_BYTES
    )
    texts = _join_representative_rows(documents.select("doc_id", "text"), candidates)
    members = staged(
        texts.select("group", "id", "signature", "row.text", load.alias("load"))
    )

    block_counts = count_blocks_per_group(members)
    components = connect_within_blocks(members, block_counts, similarity.confirms)
    unresolved = members.join(
        block_counts.where(F.col("n_blocks") > 1), "group", "left_semi"
    )
    unresolved = _split_fragmented_groups(unresolved, components, similarity)
    payloads = members.select("id", "signature", "text")
    return connect_the_rest(unresolved, payloads, components, similarity.confirms)


def _split_fragmented_groups(
    members: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Use rare shingles to split groups that are still fragmented across many ``components``."""
    fragmented = compute_group_layout(members, components).where(
        F.col("n_outer") > _MAX_OUTER_BLOCKS
    )
    if fragmented.isEmpty():
        return members
    subgroups = rare_shingle_components(
        members.join(fragmented, "group", "left_semi"),
        similarity.shingle_words,
        similarity.min_percent,
    )
    loads = members.select("group", "id", "load")
    regrouped = _components_to_groups(subgroups).join(loads.drop("group"), "id")
    return staged(loads.join(fragmented, "group", "left_anti").unionByName(regrouped))


def _components_to_groups(components: DataFrame) -> DataFrame:
    """Map every ``id``, including the roots, to its component root as ``group``."""
    return components.union(components.select("root", "root").distinct()).toDF(
        "id", "group"
    )


def _join_representative_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Join each id in ``keys`` to one full document ``row`` whose text hash matches ``version``."""
    rows = _filter_by_ids(documents, keys, "left_semi").select(
        F.col("doc_id").cast("long").alias("row_id"),
        F.xxhash64("text").alias("row_version"),
        F.struct("*").alias("row"),
    )
    # XOR keeps the version out of the join key, so the join and deduplication share one shuffle.
    join_condition = (rows.row_id == keys.id) & (
        rows.row_version.bitwiseXOR(keys.version) == 0
    )
    return keys.join(rows, join_condition).dropDuplicates(["id"])


def _filter_by_ids(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents with the ids of a materialised table."""
    ids = keys.select("id")
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return documents.join(ids, documents["doc_id"] == ids["id"], how)
