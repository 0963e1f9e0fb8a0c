"""Exact search for the greatest inner products, through a vector-approximation file.

Each dimension is divided into cells, and a vector is approximated by the cells that it lies in.
The cells bound its distance (the negated inner product) to any query. A search scans the cells,
then reads exact vectors in the order of their lower bounds until no other can reach the top k.

1. Blocks of queries meet shards of the cells alone, which take an eighth of the vectors' bytes.
   That gives each query a page of the rows with the smallest lower bounds in the whole file.
2. The exact vectors of that page are fetched by id. A query is done if its k-th distance lies
   below the page's last bound.
3. The other queries lie in a crowd of rows that the cells cannot tell apart, such as copies.
   Listing those would pair up the whole crowd, so these queries read on within each shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from loginlens.llm.batches import matrix_to_binary, binary_to_matrix
from loginlens.operators.salting import salted_left_join
from loginlens.operators.sequences import top_n_per_group
from loginlens.runtime import staged

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 8192

_PAGE_ROWS_PER_RESULT = 8
_QUERIES_PER_SCAN = 64
_QUANTILE_ACCURACY = 500
# Widens the bounds by far more than rounding can move them.
_ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class ApproximationFile:
    """``rows`` holds each ``id`` with its exact ``vector`` and its ``cells``, a byte each.

    In dimension ``d``, cell ``c`` reaches from ``marks[d, c]`` to ``marks[d, c + 1]``.
    """

    rows: DataFrame
    marks: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, bits: int = 8) -> ApproximationFile:
        """Index every ``vec_id`` and ``embedding``, with ``2 ** bits`` evenly filled cells.

        Rows without an id take no part, nor do vectors that are null or hold a null or non-finite
        component. Short vectors are filled up with zeros. Of several vectors with one id, the
        greatest in lexical order counts. Other columns are ignored.
        """
        if not 0 < bits <= 8:
            raise ValueError("A cell number takes 1 to 8 bits.")
        usable = staged(_clean_vectors(vectors))
        width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
        padded = usable.withColumn("vector", _pad_or_truncate(width))

        shares = (np.arange(1, 2**bits) / 2**bits).tolist()
        inner = F.percentile_approx("col", shares, _QUANTILE_ACCURACY)
        by_dimension = (
            padded.select(F.posexplode("vector"))
            .groupBy("pos")
            .agg(F.concat(F.array(F.min("col")), inner, F.array(F.max("col"))))
        )
        marks = np.zeros((width, 2**bits + 1))
        for dimension, its_marks in by_dimension.collect():
            marks[dimension] = its_marks

        def approximate(batch: pa.Array) -> pa.Array:
            return matrix_to_binary(
                quantize_vectors(_vectors_to_matrix(batch, width), marks)
            )

        cells = F.arrow_udf(approximate, "binary")("vector")
        return cls(staged(padded.withColumn("cells", cells)), marks)

    def search(
        self,
        queries: DataFrame,
        k: int,
        shard_rows: int = SHARD_ROWS,
        query_block_rows: int = QUERY_BLOCK_ROWS,
    ) -> DataFrame:
        """Each query's ``k`` best rows: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

        Queries are read like the indexed vectors, and never find the row with their own id. Ties
        go to the smaller id, and with fewer than ``k`` rows all are returned. Scores of
        whole-number vectors are exact up to 2 ** 53. Every block of queries meets every shard of
        the file in a task of bounded size, so neither side has to fit anywhere as a whole. Without
        queries or without indexed rows, the result is empty.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        sizes = shard_rows, query_block_rows
        queries = staged(
            _clean_vectors(queries).withColumn(
                "vector", _pad_or_truncate(len(self.marks))
            )
        )
        read = staged(self.read_first_pages(queries, k, *sizes))
        certain = read.where("is_certain").select("query_id", F.posexplode("best"))
        found = certain.select(
            "query_id",
            (F.col("pos") + 1).alias("rank"),
            F.col("col.id").alias("vec_id"),
            (0.0 - F.col("col.distance")).alias("score"),
        )
        crowded = read.where(~F.col("is_certain")).select(F.col("query_id").alias("id"))
        if crowded.isEmpty():
            return found
        unfinished = staged(queries.join(crowded, "id", "left_semi"))
        return found.union(self._read_within_shards(unfinished, k, *sizes))

    def read_first_pages(
        self, queries: DataFrame, k: int, shard_rows: int, query_block_rows: int
    ) -> DataFrame:
        """Per ``query_id``: the ``best`` (distance, id) of its page, and if that ``is_certain``.

        ``queries`` has a unique ``id`` and a ``vector`` of the file's width.
        """
        marks = self.marks
        page_rows = _PAGE_ROWS_PER_RESULT * k
        tiles = _cogroup_tiles(
            self.rows.select("id", "cells"), queries, shard_rows, query_block_rows
        )
        promising = tiles.applyInArrow(
            lambda shard, block: _scan_tile(shard, block, marks, k, page_rows),
            "query_id long, id long, lower double",
        )
        pages = staged(
            top_n_per_group(promising, ["query_id"], ["lower", "id"], page_rows)
        )
        # A long vector can be on the page of every query.
        fetched = salted_left_join(
            pages, self.rows.select("id", "vector"), "id", "query_id"
        )
        products = F.zip_with("query", "vector", lambda left, right: left * right)
        distance = F.aggregate(
            products, F.lit(0.0), lambda total, product: total - product
        )
        in_order = F.array_sort(
            F.collect_list(F.struct(distance.alias("distance"), "id"))
        )
        is_beyond_reach = F.col("last_bound") > F.get("best", k - 1)["distance"]
        is_certain = (F.col("n_read") < page_rows) | is_beyond_reach
        return (
            fetched.join(
                queries.select("id", "vector").toDF("query_id", "query"), "query_id"
            )
            .groupBy("query_id")
            .agg(
                F.slice(in_order, 1, k).alias("best"),
                F.count("*").alias("n_read"),
                F.max("lower").alias("last_bound"),
            )
            .select("query_id", "best", is_certain.alias("is_certain"))
        )

    def _read_within_shards(
        self, queries: DataFrame, k: int, shard_rows: int, query_block_rows: int
    ) -> DataFrame:
        marks = self.marks
        found = _cogroup_tiles(
            self.rows, queries, shard_rows, query_block_rows
        ).applyInArrow(
            lambda shard, block: _search_tile(shard, block, marks, k),
            "query_id long, vec_id long, score double",
        )
        best = top_n_per_group(found, ["query_id"], [F.desc("score"), "vec_id"], k)
        return best.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )


def _scan_tile(
    shard: pa.Table, block: pa.Table, marks: np.ndarray, k: int, page_rows: int
) -> pa.Table:
    """For each query of a block, the shard's first contenders and their lower bounds."""
    query_ids = block["id"].to_numpy()
    ids = shard["id"].to_numpy()
    found = [(ids[:0], ids[:0], np.empty(0))]
    if len(ids):
        queries = _vectors_to_matrix(block["vector"].combine_chunks(), len(marks))
        scan = distance_bounds(
            queries, binary_to_matrix(shard["cells"].combine_chunks()), marks
        )
        for own_id, (lower, upper) in zip(query_ids, scan):
            rows = select_candidates(ids != own_id, lower, upper, k)[:page_rows]
            found.append((np.full(len(rows), own_id), ids[rows], lower[rows]))
    return pa.table([*map(np.concatenate, zip(*found))], ["query_id", "id", "lower"])


def _search_tile(
    shard: pa.Table, block: pa.Table, marks: np.ndarray, k: int
) -> pa.Table:
    query_ids = block["id"].to_numpy()
    ids = shard["id"].to_numpy()
    found = [(ids[:0], ids[:0], np.empty(0))]
    if len(ids):
        exact = _vectors_to_matrix(shard["vector"].combine_chunks(), len(marks))
        queries = _vectors_to_matrix(block["vector"].combine_chunks(), len(marks))
        scan = distance_bounds(
            queries, binary_to_matrix(shard["cells"].combine_chunks()), marks
        )
        for own_id, query, bounds in zip(query_ids, queries, scan):
            rows, distances, _ = nearest(query, exact, ids, ids != own_id, *bounds, k)
            found.append((np.full(len(rows), own_id), ids[rows], 0.0 - distances))
    return pa.table(
        [*map(np.concatenate, zip(*found))], ["query_id", "vec_id", "score"]
    )


def quantize_vectors(vectors: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The cell of each component."""
    columns = [
        np.searchsorted(own[1:-1], column) for own, column in zip(marks, vectors.T)
    ]
    return np.transpose(columns).astype(np.uint8)


def distance_bounds(
    queries: np.ndarray, cells: np.ndarray, marks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the least and the greatest distance that each row's cells allow."""
    dimensions = np.arange(len(marks))
    low = marks[:, :-1][dimensions, cells]
    high = marks[:, 1:][dimensions, cells]
    centres = (low + high) / 2
    reaches = (high - low) / 2 + _ROUNDING_MARGIN * (np.abs(low) + np.abs(high))
    for first in range(0, len(queries), _QUERIES_PER_SCAN):
        some = queries[first : first + _QUERIES_PER_SCAN]
        middle = -some @ centres.T
        spread = np.abs(some) @ reaches.T
        yield from zip(middle - spread, middle + spread)


def select_candidates(
    is_allowed: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
) -> np.ndarray:
    """The allowed rows that ``k`` others are not certain to beat, by rising lower bound."""
    rows = np.flatnonzero(is_allowed)
    if len(rows) > k:
        rows = rows[lower[rows] <= np.partition(upper[rows], k - 1)[k - 1]]
    return rows[np.argsort(lower[rows])]


def nearest(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    is_allowed: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``k`` nearest allowed rows, their distances, and how many exact vectors were read."""
    waiting = select_candidates(is_allowed, lower, upper, k)
    rows = waiting[:0]
    distances = np.empty(0)
    n_read = 0
    while len(waiting):
        # Pages double, so at most twice the necessary vectors are read, in few steps.
        page, waiting = np.split(waiting, [max(k, n_read)])
        n_read += len(page)
        rows = np.append(rows, page)
        distances = np.append(distances, -(vectors[page] * query).sum(axis=1))
        best = np.lexsort((ids[rows], distances))[:k]
        rows, distances = rows[best], distances[best]
        waiting = waiting[: np.searchsorted(lower[waiting], distances[-1], "right")]
    return rows, distances, n_read


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    # NaN sorts above infinity, and a null component makes the test null.
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return (
        vectors.where(F.col("vec_id").isNotNull() & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.max(vector).alias("vector"))
    )


def _pad_or_truncate(width: int) -> Column:
    return F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), width)), 1, width)


def _cogroup_tiles(
    rows: DataFrame, queries: DataFrame, shard_rows: int, query_block_rows: int
) -> PandasCogroupedOps:
    """Every shard of some stored rows together with every block of some stored queries."""
    n_shards = rows.count() // shard_rows + 1
    n_blocks = queries.count() // query_block_rows + 1
    shards = _partition_and_replicate(
        rows, own=("shard", n_shards), every=("block", n_blocks)
    )
    blocks = _partition_and_replicate(
        queries, own=("block", n_blocks), every=("shard", n_shards)
    )
    return shards.cogroup(blocks)


def _partition_and_replicate(
    rows: DataFrame, own: tuple[str, int], every: tuple[str, int]
) -> GroupedData:
    """Give each row one part by a hash of its id, and copy it to every part of the other side."""
    return (
        rows.withColumn(own[0], F.pmod(F.hash("id"), F.lit(own[1])))
        .withColumn(every[0], F.explode(F.sequence(F.lit(0), F.lit(every[1] - 1))))
        .groupBy("shard", "block")
    )


def _vectors_to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)
