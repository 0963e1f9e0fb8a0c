"""Compare vector approximation file (VA-file) search with brute force."""

import numpy as np
import pytest

from loginlens.llm.vector_search import (
    ApproximationFile,
    quantize_vectors,
    distance_bounds,
    nearest,
)
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = [
            (-np.dot(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        rows += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("bits", [1, 6, 8])
def test_results_are_exact_across_shards_with_duplicate_vectors_and_ties(spark, bits):
    vectors = np.random.default_rng(17).integers(-4, 5, (600, 8)).astype(float)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame([*enumerate(vectors.tolist())], SCHEMA)
    result_df = ApproximationFile.build(vectors_df, bits).search(
        vectors_df.where("vec_id % 10 = 0"), 5, shard_rows=150, query_block_rows=25
    )
    assert sorted(result_df.collect()) == brute_force(
        dict(enumerate(vectors)), range(0, 600, 10), 5
    )


def test_only_queries_with_many_duplicates_need_more_than_first_page(spark):
    vectors = np.random.default_rng(19).integers(-99, 100, (900, 24)).astype(float)
    vectors[:300] = np.eye(24)[0] * 500
    vectors[300:, 0] = 0
    vectors_df = spark.createDataFrame([*enumerate(vectors.tolist())], SCHEMA)
    index = ApproximationFile.build(vectors_df)
    queries_df = vectors_df.where("vec_id % 30 = 0")
    pages_df = index.read_first_pages(queries_df.toDF("id", "vector"), 5, 200, 12)
    unresolved_query_ids = [
        row.query_id for row in pages_df.collect() if not row.is_certain
    ]
    assert sorted(unresolved_query_ids) == list(range(0, 300, 30))
    expected = brute_force(dict(enumerate(vectors)), range(0, 900, 30), 5)
    assert sorted(index.search(queries_df, 5, 200, 12).collect()) == expected


def test_shared_nearest_neighbour_is_fetched_for_every_query(spark, short_slices):
    vectors = np.random.default_rng(20).integers(1, 100, (120, 6)).astype(float)
    vectors[7] = 1000
    vectors_df = spark.createDataFrame([*enumerate(vectors.tolist())], SCHEMA)
    result_df = ApproximationFile.build(vectors_df).search(vectors_df, 2)
    assert sorted(result_df.collect()) == brute_force(
        dict(enumerate(vectors)), range(120), 2
    )


def test_distance_bounds_hold_and_prune_most_exact_reads():
    vectors = np.random.default_rng(18).normal(size=(5000, 32))
    bin_edges = np.quantile(vectors, np.linspace(0, 1, 65), axis=0).T
    ids = np.arange(len(vectors))
    for query, bounds in zip(
        vectors,
        distance_bounds(vectors[:20], quantize_vectors(vectors, bin_edges), bin_edges),
    ):
        distances = -vectors @ query
        assert np.all(bounds[0] <= distances) and np.all(distances <= bounds[1])
        nearest_indices, _, n_read = nearest(query, vectors, ids, ids >= 0, *bounds, 5)
        assert nearest_indices.tolist() == np.argsort(distances)[:5].tolist()
        assert n_read < 0.05 * len(vectors)


def test_handles_edge_case_vectors_duplicates_and_fewer_than_k_rows(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, []),
        (3, [-1e30, 1.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [np.nan, 1.0]),
        (7, [np.inf]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_clashing_columns(
        spark.createDataFrame(valid_rows + invalid_rows, SCHEMA)
    )
    vectors = {0: [1, 2], 1: [3, 0], 2: [0, 0], 3: [-1e30, 1]}
    result_df = ApproximationFile.build(vectors_df).search(vectors_df, 5)
    assert sorted(result_df.collect()) == brute_force(vectors, vectors, 5)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_rows(spark, rows):
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    assert ApproximationFile.build(vectors_df).search(vectors_df, 5).collect() == []
