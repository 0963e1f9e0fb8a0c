"""Tests for splits, scaling, k-NN search and oversampling, checked against brute-force NumPy."""

import math
from collections import Counter

import numpy as np
import pytest

from loginlens.models.neighbours import APPROXIMATE_REACH, nearest_neighbours
from loginlens.models.oversampling import union_synthetic_rows, synthetic_anomalies
from loginlens.plans import training_sets
from loginlens.plans.features_sql import DEVIATION_FEATURES_SQL
from loginlens.sources.schemas import ENTITY_TYPES, FEATURE_SCHEMA
from tests.support import awkward_tables
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.rows import write_tables


def create_points_df(spark, points, anomalies=0):
    rows = [
        (f"p{n:04}", int(n < anomalies), point)
        for n, point in enumerate(points.tolist())
    ]
    return spark.createDataFrame(
        rows, "session_id string, is_anomaly int, point array<double>"
    )


def assign_point_ids(points):
    return {f"p{i:04}": point for i, point in enumerate(points)}


def check_distances_and_measure_recall(neighbours, points, k=5):
    """Verify all reported distances and return the exact-rank match rate and recall at k."""
    neighbours, matrix = collect_rows(neighbours), np.array(list(points.values()))
    pairs = {(row["session_id"], row["neighbour_id"]) for row in neighbours}
    assert len(neighbours) == len(pairs) == len(points) * min(k, len(points) - 1)
    n_exact = n_in_top_k = 0
    for row in neighbours:
        query = points[row["session_id"]]
        neighbour = points[row["neighbour_id"]]
        assert row["session_id"] != row["neighbour_id"]
        assert math.isclose(
            row["distance"], np.linalg.norm(query - neighbour), abs_tol=1e-9
        )
        top_k_distances = np.sort(np.linalg.norm(matrix - query, axis=1))[1 : k + 1]
        n_exact += math.isclose(
            row["distance"], top_k_distances[row["position"] - 1], abs_tol=1e-9
        )
        n_in_top_k += row["distance"] <= top_k_distances[-1] + 1e-9
    return n_exact / len(neighbours), n_in_top_k / len(neighbours)


@pytest.fixture(scope="module")
def lumpy_points():
    """Return clusters, a grid with tied distances, an extreme outlier, and one-third duplicates."""
    rng = np.random.default_rng(4)
    clusters = rng.normal(size=(500, 5)) + rng.choice([0, 6], (500, 1))
    return np.vstack(
        [clusters, rng.integers(0, 3, (299, 5)), [[1e6] * 5], np.ones((400, 5))]
    )


@pytest.fixture(scope="module")
def model_inputs(awkward):
    """Return each labelled session's label and 13 unscaled features, computed with DuckDB."""
    return {
        row["session_id"]: (
            row["label"],
            [float(row[name] or 0) for name in FEATURE_SCHEMA.names]
            + [
                float(row["entity_type"] == entity_type) for entity_type in ENTITY_TYPES
            ],
        )
        for row in run_sql(awkward, DEVIATION_FEATURES_SQL)
    }


@pytest.fixture(scope="module")
def attack_points(model_inputs):
    matrix = np.array([values for _, values in model_inputs.values()])
    return {
        session_id: (values - matrix.mean(axis=0)) / matrix.std(axis=0)
        for session_id, (label, values) in model_inputs.items()
        if label != "normal"
    }


@pytest.mark.parametrize("cell_points", [3, 100, 5000])
def test_neighbours_are_exact_for_any_cell_size(spark, lumpy_points, cell_points):
    neighbours_df = nearest_neighbours(
        create_points_df(spark, lumpy_points), cell_points=cell_points
    )
    assert check_distances_and_measure_recall(
        neighbours_df, assign_point_ids(lumpy_points)
    ) == (1, 1)


def test_neighbours_are_exact_when_hot_cells_are_sharded(
    spark, lumpy_points, monkeypatch
):
    monkeypatch.setattr("loginlens.models.neighbours._VISITS_PER_SHARD", 20)
    neighbours_df = nearest_neighbours(
        create_points_df(spark, lumpy_points), cell_points=100
    )
    assert check_distances_and_measure_recall(
        neighbours_df, assign_point_ids(lumpy_points)
    ) == (1, 1)


def test_approximate_neighbours_have_high_recall(spark):
    points = np.random.default_rng(5).normal(size=(1500, 8))
    neighbours_df = nearest_neighbours(
        create_points_df(spark, points), reach=APPROXIMATE_REACH, cell_points=100
    )
    assert (
        check_distances_and_measure_recall(neighbours_df, assign_point_ids(points))[1]
        >= 0.9
    )


def test_neighbours_include_all_other_points_when_fewer_than_k(spark):
    points = np.array([[0.0], [0.0], [3.0]])
    neighbours_df = nearest_neighbours(create_points_df(spark, points))
    assert check_distances_and_measure_recall(
        neighbours_df, assign_point_ids(points)
    ) == (1, 1)


@pytest.mark.parametrize(
    "job", [training_sets.minority_neighbours, training_sets.approx_minority_neighbours]
)
def test_neighbour_jobs_search_standardized_attack_features(
    spark, awkward, attack_points, job
):
    assert check_distances_and_measure_recall(job(spark, awkward), attack_points) == (
        1,
        1,
    )


def test_smote_interpolates_between_neighbours(
    spark, awkward, model_inputs, attack_points
):
    synthetic_rows = training_sets.smote_oversample(spark, awkward).collect()
    assert len(synthetic_rows) == len(model_inputs) - 2 * len(attack_points)
    matrix = np.array(list(attack_points.values()))
    for row in synthetic_rows:
        source = attack_points[row.source_id]
        neighbour = attack_points[row.neighbour_id]
        fifth_nearest_distance = np.sort(np.linalg.norm(matrix - source, axis=1))[5]
        assert np.linalg.norm(neighbour - source) <= fifth_nearest_distance + 1e-9
        assert np.allclose(row.feature_values, source + row.mix * (neighbour - source))
    samples_per_source = Counter(row.source_id for row in synthetic_rows).values()
    assert max(samples_per_source) - min(samples_per_source) <= 1
    assert np.mean([row.mix for row in synthetic_rows]) == pytest.approx(0.5, abs=0.06)


def test_oversampling_balances_classes_and_is_deterministic(spark, lumpy_points):
    points_df = create_points_df(spark, lumpy_points[:100], anomalies=3)
    synthetic_df = synthetic_anomalies(points_df)
    class_counts_df = (
        union_synthetic_rows(points_df, synthetic_df).groupBy("is_anomaly").count()
    )
    assert sorted(class_counts_df.collect()) == [(0, 97), (1, 97)]
    assert_same_rows(synthetic_df, synthetic_anomalies(points_df.repartition(5)))


@pytest.mark.parametrize("anomalies", [0, 1, 7])
def test_no_oversampling_when_anomalies_are_fewer_than_two_or_majority(
    spark, lumpy_points, anomalies
):
    assert synthetic_anomalies(
        create_points_df(spark, lumpy_points[:10], anomalies)
    ).isEmpty()


def test_stratified_split_has_exact_test_fractions_and_is_deterministic(
    spark, awkward, tmp_path, request
):
    split_rows = training_sets.stratified_split(spark, awkward).collect()
    for split_col, stratum_col, divisor, rows in (
        ("detector_split", "is_anomaly", 5, split_rows),
        ("classifier_split", "label", 4, [row for row in split_rows if row.is_anomaly]),
    ):
        stratum_sizes = Counter(row[stratum_col] for row in rows)
        test_sizes = Counter(
            row[stratum_col] for row in rows if row[split_col] == "test"
        )
        assert test_sizes == {
            value: math.ceil(size / divisor) for value, size in stratum_sizes.items()
        }
    assert {row.classifier_split for row in split_rows if not row.is_anomaly} == {None}

    request.getfixturevalue("short_slices")
    tables = awkward_tables.build()
    reordered_dir = write_tables(
        tmp_path, **tables | {"access_logs": tables["access_logs"][::-1] * 2}
    )
    assert sorted(
        training_sets.stratified_split(spark, reordered_dir).collect()
    ) == sorted(split_rows)


def test_scaler_is_fitted_on_training_rows_only(spark, awkward, model_inputs):
    rows = training_sets.standardized_features(spark, awkward).collect()
    raw_values = np.array([model_inputs[row.session_id][1] for row in rows])
    train_values = raw_values[[row.split == "train" for row in rows]]
    assert len(rows) == len(model_inputs)
    assert np.allclose([row.raw_values for row in rows], raw_values)
    expected = (raw_values - train_values.mean(axis=0)) / train_values.std(axis=0)
    assert np.allclose([row.scaled_values for row in rows], expected)
