"""Tests comparing entity histories with a sequential reference implementation."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from loginlens.operators.decay import LearningConfig
from loginlens.operators.history import History
from loginlens.operators.population import POPULATION_SCHEMA
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_df, session

START_MEAN, START_STD = 30.0, 4.0
STATE_COLUMNS = (
    "n_obs",
    "duration_mean",
    "duration_var",
    "resource_weight",
    "steps_from",
    "same_steps",
)


@pytest.fixture
def population(spark):
    return spark.createDataFrame(
        [("user", 9, 12.0, 2.0, START_MEAN, START_STD)], POPULATION_SCHEMA
    )


def generate_random_sessions(num_sessions, duration_fn):
    rng = random.Random(num_sessions)
    return [
        session(
            f"s{i:05}",
            i // 2,
            resource_accessed=rng.choices("abcd", [60, 30, 9, 1])[0],
            session_duration=duration_fn(i, rng),
            auth_success=i > 0 and not 60 < i < 120 and rng.random() < 0.8,
        )
        for i in range(num_sessions)
    ]


def compute_expected_states(rows, should_update=lambda row: True, decay=0.15):
    """Yield the expected state before each session of a single entity."""

    def update_moments(moments, row):
        if row["session_duration"] is None or not should_update(row):
            return moments
        delta = row["session_duration"] - moments[0]
        return moments[0] + decay * delta, (1 - decay) * (moments[1] + decay * delta**2)

    visited, transitions, weights = [], Counter(), Counter()
    for row, moments in zip(
        rows, accumulate(rows, update_moments, initial=(START_MEAN, START_STD**2))
    ):
        current, previous = row["resource_accessed"], visited[-1] if visited else None
        outgoing_count = sum(
            count for (source, _), count in transitions.items() if source == previous
        )
        values = (
            len(visited),
            *moments,
            weights[current],
            outgoing_count,
            transitions[previous, current],
        )
        yield {"session_id": row["session_id"], **dict(zip(STATE_COLUMNS, values))}
        if should_update(row):
            transitions[previous, current] += previous is not None
            visited.append(current)
            weights = Counter(
                {resource: w * (1 - decay) for resource, w in weights.items()}
            )
            weights[current] += decay


def get_state_before_each_session(history):
    return history.before_each(["duration"]).select("session_id", *STATE_COLUMNS)


def test_long_history_avoids_overflow_and_preserves_state_across_nulls(
    spark, population, either_way
):
    rows = generate_random_sessions(
        9000, lambda n, rng: None if 500 < n < 3500 else rng.uniform(0, 500)
    )
    assert_same_rows(
        get_state_before_each_session(History(make_df(spark, rows), population)),
        compute_expected_states(rows),
    )


@pytest.mark.parametrize("decay", [0.002, 0.9])
def test_extreme_decay_rates_do_not_truncate_history_or_overflow(
    spark, population, decay
):
    rows = generate_random_sessions(3000, lambda n, rng: rng.uniform(0, 500))
    history = History(make_df(spark, rows), population, learning=LearningConfig(decay))
    assert_same_rows(
        get_state_before_each_session(history),
        compute_expected_states(rows, decay=decay),
    )


def test_small_variance_is_numerically_stable_with_large_mean(
    spark, population, short_slices
):
    rows = generate_random_sessions(1200, lambda n, rng: 1e5 + rng.choice([0.0, 0.01]))
    assert_same_rows(
        get_state_before_each_session(History(make_df(spark, rows), population)),
        compute_expected_states(rows),
    )


def test_excluded_sessions_do_not_update_state(spark, population, either_way):
    rows = generate_random_sessions(
        300, lambda n, rng: rng.choice([None, rng.uniform(0, 50)])
    )
    history = History(make_df(spark, rows), population, learns=F.col("auth_success"))
    assert_same_rows(
        get_state_before_each_session(history),
        compute_expected_states(rows, lambda row: row["auth_success"]),
    )


def test_resuming_from_saved_state_matches_full_history(spark, population, either_way):
    rows = generate_random_sessions(
        300, lambda n, rng: rng.choice([None, rng.uniform(0, 50)])
    )
    first_state = History(make_df(spark, rows[:3]), population).final_state()
    second_state = History(
        make_df(spark, rows[3:200]), population, first_state
    ).final_state()
    resumed = History(make_df(spark, rows[200:]), population, second_state)
    assert_same_rows(
        get_state_before_each_session(resumed),
        list(compute_expected_states(rows))[200:],
    )


def test_update_preserves_idle_entity_state_and_original_entity_type(spark, population):
    initial_rows = [session("a"), session("b", entity_id="idle")]
    saved_state = History(make_df(spark, initial_rows), population).final_state()
    new_sessions = make_df(spark, [session("c", 9, entity_type="edge_device")])
    state = History(new_sessions, population, saved_state).final_state()

    is_idle = F.col("entity_id") == "idle"
    assert collect_rows(state.where(is_idle).entities) == collect_rows(
        saved_state.where(is_idle).entities
    )
    assert_same_rows(
        state.where(is_idle).transitions, saved_state.where(is_idle).transitions
    )
    updated_entity = state.entities.where(~is_idle).first()
    assert (updated_entity.entity_type, updated_entity.n_obs) == ("user", 2)
