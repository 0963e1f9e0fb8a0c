"""Tests for physical plan properties that matter only at scale."""

import re

import pytest

from loginlens.operators.features import FEATURE_INPUTS, build_features
from loginlens.operators.history import History
from loginlens.operators.population import compute_type_baselines
from loginlens.plans import exploration, features, signatures
from loginlens.runtime import staged
from loginlens.sources.tables import TableReader

FORBIDDEN_OPERATORS_PATTERN = (
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def feature_plan(spark, awkward, plan_of):
    def build_plan():
        sessions_df = staged(TableReader(spark, awkward).sessions(*FEATURE_INPUTS))
        return plan_of(
            build_features(History(sessions_df, compute_type_baselines(sessions_df)))
        )

    return build_plan


def test_all_ten_features_use_two_shuffles_and_no_python_udfs(feature_plan):
    plan = feature_plan()
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["event_key", "entity_id"]
    assert not re.search(FORBIDDEN_OPERATORS_PATTERN, plan)


def test_hot_keys_are_partitioned_by_slice_without_single_partition_shuffle(
    feature_plan, short_slices
):
    plan = feature_plan()
    for key in ("event_key", "entity_id"):
        assert re.search(rf"hashpartitioning\({key}#\d+, slice_no", plan)
    assert not re.search(f"SinglePartition|{FORBIDDEN_OPERATORS_PATTERN}", plan)


def test_burst_filters_are_pushed_down(spark, awkward, plan_of):
    plan = plan_of(signatures.brute_force_bursts(spark, awkward))
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert "EqualTo(auth_method,password)" in pushed_filters
    assert "auth_success" in pushed_filters


def test_single_feature_query_prunes_unused_columns(spark, awkward, plan_of):
    plan = plan_of(features.resource_novelty(spark, awkward))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    columns = set(re.findall(r"(\w+):", schema))
    assert columns == {"session_id", "entity_id", "ts", "resource_accessed"}


def test_top_resources_are_limited_before_shuffle(spark, awkward, plan_of):
    plan = plan_of(exploration.entity_top_resources(spark, awkward))
    assert "row_number(), 8, Partial" in plan


def test_settings_sweep_averages_variants_without_expand_operator(
    spark, awkward, plan_of
):
    assert "Expand" not in plan_of(
        features.profile_settings_sweep(spark, awkward, (0.15,))
    )
