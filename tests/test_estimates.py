"""Tests for sampling and for the accuracy of sketch estimates against exact results."""

import pytest

from loginlens.plans import exploration
from tests.support import awkward_tables
from tests.support.compare import collect_rows, run_sql
from tests.support.rows import session, write_tables


def assert_near_exact(estimates, exact_rows, key_columns):
    exact_by_key = {tuple(map(row.pop, key_columns)): row for row in exact_rows}
    estimates = collect_rows(estimates)
    assert len(estimates) == len(exact_by_key)
    for row in estimates:
        key = tuple(map(row.pop, key_columns))
        assert row == pytest.approx(exact_by_key[key], rel=0.05)


@pytest.fixture(scope="module")
def with_a_scan(tmp_path_factory):
    """Write the edge-case log with added cardinalities too high for a sketch to count exactly."""
    log = awkward_tables.build()["access_logs"]
    log += [
        session(f"p{n}", entity_id="scan", resource_accessed=f"tcp/{n}")
        for n in range(30_000)
    ]
    log += [
        session(f"q{n}", entity_id=f"u{n}", auth_success=n % 2 == 0)
        for n in range(20_000)
    ]
    return write_tables(tmp_path_factory.mktemp("scan"), access_logs=log)


def test_entity_cardinalities(spark, with_a_scan):
    sql = """SELECT entity_id, count(DISTINCT resource_accessed) AS resources,
        count(DISTINCT device_fingerprint) AS fingerprints, count(DISTINCT source_ip) AS addresses
    FROM access_logs GROUP BY ALL"""
    estimates = exploration.approx_entity_cardinalities(spark, with_a_scan)
    assert_near_exact(estimates, run_sql(with_a_scan, sql), ["entity_id"])


def test_ip_fanout(spark, with_a_scan):
    sql = """SELECT source_ip, date_trunc('hour', ts)::TEXT AS hour_start,
        count(DISTINCT entity_id) AS entities,
        count(DISTINCT entity_id) FILTER (NOT auth_success) AS failed_entities
    FROM access_logs WHERE source_ip IS NOT NULL GROUP BY ALL HAVING failed_entities > 0"""
    estimates = exploration.approx_ip_fanout(spark, with_a_scan)
    estimates = estimates.withColumn("hour_start", estimates.hour_start.cast("string"))
    assert_near_exact(estimates, run_sql(with_a_scan, sql), ["source_ip", "hour_start"])


def test_duration_quartiles_are_within_rank_error(spark, medium_sample):
    sql = """SELECT label, list(session_duration) AS durations
    FROM (SELECT DISTINCT * FROM access_logs JOIN session_labels USING (session_id))
    WHERE session_duration IS NOT NULL GROUP BY label"""
    durations = {row["label"]: row["durations"] for row in run_sql(medium_sample, sql)}
    quartiles = exploration.approx_duration_quantiles(spark, medium_sample).collect()
    assert len(quartiles) == 3 * len(durations)
    for row in quartiles:
        values = durations[row.label]
        rank = len(values) * row.quantile_pct / 100
        rank_error = len(values) / 1000 + 1
        assert row.n == len(values) and row.duration_min in values
        assert sum(value < row.duration_min for value in values) <= rank + rank_error
        assert sum(value <= row.duration_min for value in values) >= rank - rank_error


def test_entity_sample_depends_on_seed_not_row_order_or_duplicates(
    spark, awkward, tmp_path
):
    tables = awkward_tables.build()
    reordered_dir = write_tables(
        tmp_path, **tables | {"access_logs": tables["access_logs"][::-1] * 2}
    )
    sample = sorted(exploration.sample_entities(spark, awkward).collect())
    assert [row.pick for row in sample] == [1, 2, 3]
    assert sorted(exploration.sample_entities(spark, reordered_dir).collect()) == sample
    assert (
        sorted(exploration.sample_entities(spark, awkward, seed=2).collect()) != sample
    )
