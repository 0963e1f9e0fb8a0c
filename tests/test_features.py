"""Tests for deviation feature boundaries and sentinel values, using small hand-checkable inputs."""

import pytest

from loginlens.operators.features import build_features
from loginlens.operators.history import History
from loginlens.operators.population import compute_type_baselines
from loginlens.plans.features import deviation_features
from loginlens.sources.schemas import LABELLED_FEATURE_TABLE_SCHEMA
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import at, make_df, session, write_tables


def make_revisit_sessions(entity_id, sessions_between):
    resources = ["/rare", *["/other"] * sessions_between, "/rare"]
    return [
        session(
            f"{entity_id}{i}", 10 * i, entity_id=entity_id, resource_accessed=resource
        )
        for i, resource in enumerate(resources)
    ]


@pytest.fixture(scope="module")
def features(spark):
    attacker = {"source_ip": "203.0.113.9"}
    rows = [
        session("first", 0),
        session("just_under_two_minutes", 1.99, lat=51.0),
        session("two_minutes", 3.99, lat=52.0, device_fingerprint="other"),
        session("no_position", 60, lat=float("nan"), device_fingerprint=None),
        session("after_no_position", 120),
        session("fail_a", 0, entity_id="x", auth_success=False, **attacker),
        session("fail_b", 0, entity_id="y", auth_success=False, **attacker),
        session("five_minutes", 5, entity_id="z", **attacker),
        session("just_over_five_minutes", 5.001, entity_id="z", **attacker),
        *make_revisit_sessions("soon", 16),
        *make_revisit_sessions("late", 17),
    ]
    sessions = make_df(spark, rows)
    features_df = build_features(History(sessions, compute_type_baselines(sessions)))
    return {row["session_id"]: row for row in collect_rows(features_df)}


@pytest.mark.parametrize(
    ("session_id", "feature", "value"),
    [
        ("first", "time_since_last_hr", -1),
        ("first", "geo_velocity_kmh", 0),
        ("first", "resource_novelty", 1),
        ("first", "fingerprint_mismatch", 0),
        ("first", "transition_novelty", 0.5),
        ("first", "profile_confidence", 0),
        ("just_under_two_minutes", "geo_velocity_kmh", 0),
        ("just_under_two_minutes", "transition_novelty", 1),
        ("two_minutes", "geo_velocity_kmh", 111.19493 * 30),
        ("two_minutes", "transition_novelty", 0),
        ("two_minutes", "fingerprint_mismatch", 1),
        ("no_position", "geo_velocity_kmh", 0),
        ("no_position", "fingerprint_mismatch", 1),
        ("after_no_position", "geo_velocity_kmh", 0),
        ("after_no_position", "fingerprint_mismatch", 0),
        ("fail_a", "trailing_auth_failures", 0),
        ("fail_b", "trailing_auth_failures", 1),
        ("five_minutes", "trailing_auth_failures", 2),
        ("just_over_five_minutes", "trailing_auth_failures", 0),
        ("soon17", "resource_novelty", 0),
        ("late18", "resource_novelty", 1),
        ("late18", "profile_confidence", 1),
    ],
)
def test_feature_boundary_values(features, session_id, feature, value):
    assert features[session_id][feature] == pytest.approx(value)


def test_population_cutoff_prevents_leakage_from_later_sessions(spark, tmp_path):
    def run_job(num_sessions):
        rows = [session(f"s{i}", 200 * i) for i in range(num_sessions)]
        labels = [{"session_id": row["session_id"], "label": "normal"} for row in rows]
        data_dir = write_tables(
            tmp_path / "data", access_logs=rows, session_labels=labels
        )
        return deviation_features(spark, data_dir, str(tmp_path / "out"), str(at(500)))

    initial_rows = collect_rows(run_job(5))
    extended_df = run_job(9)
    assert extended_df.schema == LABELLED_FEATURE_TABLE_SCHEMA
    assert extended_df.count() == 9
    assert_same_rows(extended_df.where("session_id < 's5'"), initial_rows)
