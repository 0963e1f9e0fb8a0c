"""Tests for the tree models: holdout accuracy, exact Shapley values, and persistence."""

import json
import math
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loginlens.models import boosting
from loginlens.models.binning import compute_bin_edges
from loginlens.models.boosting import BoostingConfig, fit_boosted_trees
from loginlens.models.detectors import BoostedDetector, ForestDetector
from loginlens.models.histograms import gradient_histograms, update_margins
from loginlens.models.inputs import MODEL_FEATURES, Scaler, with_raw_values
from loginlens.models.trees import Trees, level_slice
from loginlens.sources.schemas import SchemaError

FAST_BOOSTING_SETTINGS = BoostingConfig(iterations=25)


def create_training_df(spark, points, targets):
    rows = zip(points.tolist(), map(int, targets), [1.0] * len(points))
    return spark.createDataFrame(
        list(rows), "point array<double>, target int, weight double"
    )


def sessions(spark, n_sessions, seed):
    """Generate synthetic model inputs with 2% outliers, split between two anomaly classes."""
    points = np.random.default_rng(seed).normal(size=(n_sessions, len(MODEL_FEATURES)))
    points[:, -1] = 0
    rows = []
    for i, point in enumerate(points):
        label = {0: "left", 1: "right"}.get(i % 100, "normal")
        if label != "normal":
            point[i % 100 :: 3] += 6
        rows.append((f"s{i}", label, int(label != "normal"), point.tolist()))
    schema = "session_id string, label string, is_anomaly int, raw_values array<double>"
    return spark.createDataFrame(rows, schema)


def compute_expected_margin(trees, point, known_features):
    """Return the ensemble's expected margin given only ``known_features``.

    Splits on any other feature take the weighted average of both branches.
    """

    def visit(tree, node, leaves):
        if len(leaves) == 1:
            return trees.value[tree, leaves[0]]
        halves = np.split(leaves, 2)
        values = [visit(tree, 2 * node + 1 + side, halves[side]) for side in (0, 1)]
        if trees.feature[tree, node] in known_features:
            return values[
                int(point[trees.feature[tree, node]] > trees.threshold[tree, node])
            ]
        return np.average(
            values, weights=[trees.weight[tree, half].sum() for half in halves]
        )

    return sum(visit(tree, 0, np.arange(2**trees.depth)) for tree in range(len(trees)))


@settings(deadline=None, max_examples=40)
@given(
    seed=st.integers(0, 2**32),
    levels=st.sets(st.integers(0, 9), min_size=1, max_size=3),
    outputs=st.sampled_from([1, 3]),
    n_bins=st.sampled_from([2, 64, 300]),
)
def test_histogram_subtraction_matches_per_node_histograms(
    seed, levels, outputs, n_bins
):
    rng = np.random.default_rng(seed)
    widths = [n_bins] * 2
    n_rows = 40
    trees = Trees.unsplit(outputs, max(levels) + 1)
    trees.feature[:] = rng.integers(len(widths), size=trees.feature.shape)
    split_mask = rng.random(trees.threshold.shape) < 0.8
    trees.threshold[split_mask] = rng.integers(n_bins - 1, size=split_mask.sum())
    trees.value[:] = rng.normal(size=trees.value.shape)
    bins = rng.integers(n_bins, size=(len(widths), n_rows)).astype(
        np.min_scalar_type(n_bins - 1)
    )
    targets = rng.integers(max(outputs, 2), size=n_rows)
    weights = rng.uniform(0.1, 9, n_rows)

    *_, margins = update_margins(
        (bins, targets, weights, np.zeros((outputs, n_rows))), trees
    )
    assert np.array_equal(margins, trees.totals(bins, outputs))
    trees_by_level = dict.fromkeys(levels, trees)
    histograms = gradient_histograms(
        (bins, targets, weights, margins), trees_by_level, widths
    )

    expected = np.zeros_like(histograms)
    for output, level in product(range(outputs), levels):
        nodes = level_slice(level).start + trees.descend(output, bins, level)
        for node in np.unique(nodes):
            block = tuple(
                array[..., nodes == node] for array in (bins, targets, weights, margins)
            )
            expected[output, node] = gradient_histograms(block, {0: trees}, widths)[
                output, 0
            ]
    assert np.array_equal(histograms, expected)


def test_boosting_takes_newton_steps_generalizes_and_is_partition_invariant(spark):
    points = np.random.default_rng(6).uniform(-1, 1, (45_000, 3))
    targets = np.hypot(points[:, 0], points[:, 1]) < 0.8
    train_df = create_training_df(spark, points[:40_000], targets[:40_000])
    trees = fit_boosted_trees(train_df, 1, FAST_BOOSTING_SETTINGS)
    assert np.mean((trees.predict(points[40_000:])[0] > 0) == targets[40_000:]) > 0.96

    last_tree = len(trees) - 1
    probability = 1 / (1 + np.exp(-trees[:last_tree].predict(points[:40_000])[0]))
    leaf_ids = trees.descend(
        last_tree, np.ascontiguousarray(points[:40_000].T), FAST_BOOSTING_SETTINGS.depth
    )
    gradient = np.bincount(leaf_ids, probability - targets[:40_000], 32)
    hessian = np.bincount(leaf_ids, probability * (1 - probability), 32)
    newton_step = (
        -FAST_BOOSTING_SETTINGS.rate
        * gradient
        / (hessian + FAST_BOOSTING_SETTINGS.l2_penalty)
    )
    assert trees.value[last_tree] == pytest.approx(newton_step, abs=1e-6)

    refitted_trees = fit_boosted_trees(
        train_df.repartition(3), 1, FAST_BOOSTING_SETTINGS
    )
    assert refitted_trees.to_document() == trees.to_document()


def test_boosting_is_deterministic_after_cache_eviction(spark, monkeypatch):
    points = np.random.default_rng(8).normal(size=(500, 2))
    train_df = create_training_df(spark, points, points[:, 0] > points[:, 1])
    expected = fit_boosted_trees(train_df, 1, FAST_BOOSTING_SETTINGS)
    original_sum_histograms = boosting._summed_histograms

    def sum_histograms_uncached(blocks, *args):
        return original_sum_histograms(blocks.unpersist(blocking=True), *args)

    monkeypatch.setattr(boosting, "_summed_histograms", sum_histograms_uncached)
    monkeypatch.setattr(boosting, "_CHECKPOINT_INTERVAL", 20)
    assert (
        fit_boosted_trees(train_df, 1, FAST_BOOSTING_SETTINGS).to_document()
        == expected.to_document()
    )


def compute_reference_margins(points, targets, config):
    """Return margins from exact greedy boosting, which tries every threshold at every node."""

    def compute_leaf_values(mask, depth):
        def score_node(node_mask):
            return gradient[node_mask].sum() ** 2 / (
                hessian[node_mask].sum() + config.l2_penalty
            )

        splits = [
            (mask & (c <= v), mask & (c > v)) for c in points.T for v in np.unique(c)
        ]
        valid_splits = [
            s for s in splits if min(hessian[child].sum() for child in s) >= 1 and depth
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(score_node, split)), default=None
        )
        if (
            best_split is None
            or sum(map(score_node, best_split)) - score_node(mask) <= 1e-6
        ):
            return (
                mask * -gradient[mask].sum() / (hessian[mask].sum() + config.l2_penalty)
            )
        return sum(compute_leaf_values(child, depth - 1) for child in best_split)

    margins = np.zeros(len(points))
    for _ in range(config.iterations):
        probability = 1 / (1 + np.exp(-margins))
        gradient, hessian = probability - targets, probability * (1 - probability)
        margins += config.rate * compute_leaf_values(
            np.ones(len(points), bool), config.depth
        )
    return margins


def test_exact_splits_match_reference_implementation(spark):
    rng = np.random.default_rng(9)
    points = rng.integers(12, size=(600, 3)).astype(float)
    targets = points[:, 0] * points[:, 1] + rng.normal(0, 20, 600) > 4 * points[:, 2]
    config = BoostingConfig(iterations=12, depth=3, rate=0.3, exact_splits=True)
    trees = fit_boosted_trees(create_training_df(spark, points, targets), 1, config)
    expected = compute_reference_margins(points, targets, config)
    assert trees.predict(points)[0] == pytest.approx(expected, abs=1e-6)


def test_rare_high_weight_rows_get_separate_bins_and_are_learned(spark):
    train_df = spark.range(1_000_000).selectExpr(
        "array(double(id < 10), if(id < 10, 2000.5d, id % 5000)) AS point",
        "int(id < 10) AS target",
        "if(id < 10, 1e5, 1d) AS weight",
    )
    flag_edges, amount_edges = compute_bin_edges(train_df, 64)
    assert flag_edges.tolist() == [0.5]
    assert len(amount_edges) < 64 and {2000.25, 2000.75} <= set(amount_edges)
    trees = fit_boosted_trees(train_df, 1, BoostingConfig(iterations=10, depth=1))
    common_margin, rare_margin = trees.predict(np.array([[0, 7], [1, 2000.5]]))[0]
    assert common_margin < -1 and rare_margin > 1


def test_constant_feature_scales_to_exactly_zero(spark):
    df = spark.range(999).selectExpr(
        f"array_repeat(0.1d, {len(MODEL_FEATURES)}) AS raw_values"
    )
    assert set(df.select(Scaler.fit(df).scaled()).first()[0]) == {0}


def test_fit_raises_on_empty_input(spark):
    with pytest.raises(ValueError, match="no sessions"):
        ForestDetector.fit(sessions(spark, 0, seed=0))


def test_boosted_detector_finds_unseen_attacks_after_save_and_load(spark, tmp_path):
    path = tmp_path / "model.json"
    fitted = BoostedDetector.fit(sessions(spark, 2000, seed=1), FAST_BOOSTING_SETTINGS)
    fitted.save(spark, str(path))
    loaded = BoostedDetector.load(spark, str(path))
    scored_df = sessions(spark, 1000, seed=2).select(
        "is_anomaly",
        fitted.risk(),
        loaded.risk(),
        loaded.log_odds(),
        loaded.contributions(),
    )
    is_anomaly, risk, loaded_risk, log_odds, contributions = map(
        np.array, zip(*scored_df.collect())
    )
    assert is_anomaly[np.argsort(-risk)[:20]].mean() >= 0.9
    assert np.array_equal(risk, loaded_risk)
    assert np.allclose(loaded.base_log_odds + contributions.sum(axis=1), log_odds)

    document = json.loads(path.read_text())
    document["scaler"]["features"].reverse()
    (tmp_path / "foreign.json").write_text(json.dumps(document))
    with pytest.raises(SchemaError):
        BoostedDetector.load(spark, str(tmp_path / "foreign.json"))


def test_isolation_forest_ranks_outliers_first_without_labels(spark):
    sessions_df = sessions(spark, 3000, seed=3)
    forest = ForestDetector.fit(sessions_df.drop("label", "is_anomaly"))
    assert len(forest.trees) == 300
    assert set(forest.trees.weight.sum(axis=1)) == {256}
    scored_df = sessions_df.select(
        "is_anomaly", forest.isolation(), forest.anomaly_score()
    )
    is_anomaly, isolation, score = map(np.array, zip(*scored_df.collect()))
    assert 0 < isolation.min() and isolation.max() <= 1
    assert np.mean(score > 0) == pytest.approx(0.02, abs=0.002)
    assert is_anomaly[score > 0].mean() >= 0.9


def test_isolation_forest_fits_single_row(spark):
    df = sessions(spark, 1, seed=4)
    assert df.select(ForestDetector.fit(df, trees=3).isolation()).first() == (1.0,)


def test_missing_feature_columns_raise_schema_error(spark):
    with pytest.raises(SchemaError, match="geo_velocity_kmh"):
        with_raw_values(spark.range(1))
