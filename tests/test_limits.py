"""Boundary tests for detection rules and statistics, with rows on both sides of each threshold."""

import math
from datetime import date

import pytest

from loginlens.operators import exploration, population, profiles, signatures
from loginlens.plans.features import profile_settings_sweep
from loginlens.sources.schemas import RESOURCE_CATALOG_SCHEMA
from tests.support.compare import collect_by_key
from tests.support.rows import at, make_df, session, write_tables

MINUTES_PER_DAY = 24 * 60
MICROSECOND_IN_MINUTES = 1 / 60e6
DEGREES_PER_KM = 180 / (math.pi * 6371)


def flagged(spark, rule, cases, **rule_kwargs):
    """Return the sorted entity IDs flagged by ``rule``.

    ``cases`` maps each entity ID to its sessions, given as (minute, column overrides) pairs.
    """
    rows = [
        session(f"{entity_id} {i:02}", minute, entity_id=entity_id, **columns)
        for entity_id, sessions in cases.items()
        for i, (minute, columns) in enumerate(sessions)
    ]
    return sorted(
        row.entity_id for row in rule(make_df(spark, rows), **rule_kwargs).collect()
    )


def test_password_burst_requires_15_failures_at_most_5_minutes_apart(spark):
    def make_failures(count, last_gap=5, **columns):
        minutes = [*range(count - 1), count - 2 + last_gap]
        return [(minute, {"auth_success": False, **columns}) for minute in minutes]

    cases = {
        "burst": make_failures(15),
        "short": make_failures(14),
        "broken": make_failures(15, 5 + MICROSECOND_IN_MINUTES),
        "tokens": make_failures(15, auth_method="token"),
    }
    assert flagged(spark, signatures.password_bursts, cases) == ["burst"]


def test_credential_stuffing_requires_20_accounts_in_10_minutes_and_at_most_25_pct_success(
    spark,
):
    cases = {
        "spray": (20, 5, 10 - MICROSECOND_IN_MINUTES),
        "few": (19, 0, 9),
        "lucky": (23, 6, 9),
        "slow": (20, 0, 10),
    }
    rows = [
        session(
            f"{ip}{n}",
            n % 2 * last_minute,
            entity_id=f"e{n}",
            source_ip=ip,
            auth_success=n < num_successes,
        )
        for ip, (num_accounts, num_successes, last_minute) in cases.items()
        for n in range(num_accounts)
    ]
    assert signatures.detect_credential_stuffing(make_df(spark, rows)).collect() == [
        ("spray", at(0), 20, 20, 5)
    ]


def test_impossible_travel_requires_over_1000_km_within_90_minutes(spark):
    def make_journey(km, minutes):
        return [(0, {"lat": 0.0}), (minutes, {"lat": km * DEGREES_PER_KM})]

    cases = {
        "far": make_journey(1000.1, 90),
        "at once": make_journey(1000.1, 0),
        "near": make_journey(999.9, 90),
        "slow": make_journey(1000.1, 90 + MICROSECOND_IN_MINUTES),
        "date line": [(0, {"lon": 179.9}), (1, {"lon": -179.9})],
        "unknown between": [
            (0, {"lat": 0.0}),
            (1, {"lat": math.nan}),
            (2, {"lat": 80.0}),
        ],
    }
    assert flagged(spark, signatures.impossible_journeys, cases) == ["at once", "far"]


def test_device_spoofing_requires_success_different_fingerprint_and_unknown_location(
    spark,
):
    spoofed = {"device_fingerprint": "", "lon": math.nan}
    overrides = {
        "spoofed": {},
        "failed": {"auth_success": False},
        "placed": {"lon": 1.0},
        "same device": {"device_fingerprint": "os|02:00|tls"},
        "no device": {"device_fingerprint": None},
    }
    cases = {
        name: [(0, {}), (1, spoofed | override)] for name, override in overrides.items()
    }
    cases["first session"] = [(0, spoofed)]
    assert flagged(spark, signatures.spoofed_devices, cases) == ["spoofed"]


def test_resource_sweep_requires_6_new_resources_within_1_hour(spark):
    def make_accesses(resources, last_minute):
        return [
            (m, {"resource_accessed": r})
            for m, r in zip([*range(5), last_minute], resources)
        ]

    cases = {
        "sweep": make_accesses("abcdef", 60),
        "slow": make_accesses("abcdef", 60 + MICROSECOND_IN_MINUTES),
        "revisit": make_accesses("abcdea", 5),
    }
    assert flagged(spark, signatures.resource_sweeps, cases) == ["sweep"]


def test_data_harvesting_requires_3_of_10_days_at_least_6_hours_from_usual_time(spark):
    def make_accesses(days, hour_offset, resource="/pay"):
        off_hours = [
            (day * MINUTES_PER_DAY + hour_offset * 60, {"resource_accessed": resource})
            for day in days
        ]
        return [(minute, {}) for minute in range(5)] + off_hours

    cases = {
        "harvest": make_accesses([0, 4, 9], 6),
        "round the clock": make_accesses([0, 4, 9], 18),
        "near": make_accesses([0, 4, 9], 5.99),
        "near round the clock": make_accesses([0, 4, 9], 19),
        "spread out": make_accesses([0, 4, 10], 6),
        "two days": make_accesses([0, 4, 4], 6),
        "harmless": make_accesses([0, 4, 9], 6, "/menu"),
    }
    resources = [("/pay", "api", True), ("/menu", "api", False)]
    catalog = spark.createDataFrame(resources, RESOURCE_CATALOG_SCHEMA)
    flagged_ids = flagged(spark, signatures.odd_hour_harvests, cases, catalog=catalog)
    assert flagged_ids == ["harvest", "round the clock"]


def test_drift_requires_15_sessions_then_3_successful_daytime_accesses_3_to_5_days_apart(
    spark,
):
    def make_drift(days=(1, 4, 9), hour=9.0, prior_sessions=15, **columns):
        minute_offset = (hour - 9) * 60
        accesses = [
            (
                day * MINUTES_PER_DAY + minute_offset,
                {"resource_accessed": f"/{day}", **columns},
            )
            for day in days
        ]
        return [(minute, {}) for minute in range(prior_sessions)] + accesses

    cases = {
        "at dawn": make_drift(hour=6),
        "at dusk": make_drift(hour=21.99),
        "too early": make_drift(hour=5.99),
        "too late": make_drift(hour=22),
        "hasty": make_drift((1, 3, 8)),
        "leisurely": make_drift((1, 4, 10)),
        "newcomer": make_drift(prior_sessions=14),
        "failing": make_drift(auth_success=False),
    }
    assert flagged(spark, signatures.quiet_expansions, cases) == ["at dawn", "at dusk"]


def test_hour_bins_include_lower_edge_and_last_bin_includes_upper_edge(spark):
    rows = [session(f"s{minute}", minute) for minute in (0, 6.99, 7, 160, 161, 168)]
    bins = exploration.compute_hour_histograms(
        make_df(spark, [*rows, session("only", entity_id="bo")])
    )
    non_empty_bins = (
        bins.where("sessions > 0").select("entity_id", "bin", "sessions").collect()
    )
    expected = [
        ("ada", 0, 2),
        ("ada", 1, 1),
        ("ada", 22, 1),
        ("ada", 23, 2),
        ("bo", 12, 1),
    ]
    assert sorted(non_empty_bins) == expected
    assert bins.count() == 48


def test_duration_bins_have_equal_width_on_log_scale(spark):
    rows = [
        session(f"s{x}", session_duration=math.expm1(x)) for x in (0, 0.099, 0.101, 3)
    ]
    bins = exploration.compute_duration_histograms(
        make_df(spark, rows).selectExpr("*", "'normal' AS label")
    )
    densities = collect_by_key(bins.where("sessions > 0"), "bin", "density")
    assert densities == pytest.approx({0: 5, 1: 2.5, 29: 2.5})


def test_daily_baseline_uses_only_prior_days(spark):
    rows = [
        session("a", 0),
        session("b", MINUTES_PER_DAY + 240, session_duration=14.0),
        session("c", 3 * MINUTES_PER_DAY),
    ]
    baselines = sorted(
        population.compute_daily_type_baselines(make_df(spark, rows))
        .drop("entity_type")
        .collect()
    )
    assert baselines == [
        (date(2025, 3, 3), 0, None, 0.5, None, 0.1),
        (date(2025, 3, 4), 1, 9, 0.5, 10, 0.1),
        (date(2025, 3, 6), 2, 11, pytest.approx(8**0.5), 12, pytest.approx(8**0.5)),
    ]


def test_expected_resources_blend_type_baseline_on_cold_start_and_drop_decayed_entries(
    spark,
):
    rows = [
        session(f"s{n:02}", n, resource_accessed="/home" if n else "/once")
        for n in range(18)
    ]
    rows += [
        session(f"b{n}", n, entity_id="bo", resource_accessed="/own") for n in range(2)
    ]
    resource_weights = profiles.get_expected_resources(make_df(spark, rows)).collect()
    assert {row[:2]: row.weight for row in resource_weights} == pytest.approx(
        {
            ("ada", "/home"): 1 - 0.85**17,
            ("bo", "/home"): 13 / 15 * 17 / 20,
            ("bo", "/once"): 13 / 15 * 1 / 20,
            ("bo", "/own"): 2 / 15 * 0.2775 + 13 / 15 * 2 / 20,
        }
    )


def test_parameter_sweep_reports_anomalous_mean_and_auc_per_setting(spark, tmp_path):
    # The attack occurs three hours later than usual, on a resource last accessed 11 sessions ago.
    log = [session("first", resource_accessed="/rare")]
    log += [session(f"s{day}", day * MINUTES_PER_DAY) for day in range(1, 11)]
    labels = [{"session_id": row["session_id"], "label": "normal"} for row in log]
    log.append(session("attack", 11 * MINUTES_PER_DAY + 180, resource_accessed="/rare"))
    labels.append({"session_id": "attack", "label": "exfiltration"})
    data_dir = write_tables(tmp_path, access_logs=log, session_labels=labels)
    rows = profile_settings_sweep(spark, data_dir, (0.02, 0.4), (5, 22)).collect()

    assert len(rows) == 12
    for row in rows:
        mean = 9.25
        variance = 0.75
        confidence = min(11 / row.cold_start, 1)
        for _ in range(11):
            delta = 9 - mean
            mean += row.alpha * delta
            variance = (1 - row.alpha) * (variance + row.alpha * delta**2)
        blended_std = max(
            confidence * variance**0.5 + (1 - confidence) * 0.75**0.5, 0.3
        )
        expected = {
            "hour_zscore": (
                (12 - confidence * mean - (1 - confidence) * 9.25) / blended_std,
                1,
            ),
            "resource_novelty": (1, 10 / 11) if row.alpha == 0.4 else (0, 4.5 / 11),
            "profile_confidence": (confidence, 8 / 11 if row.cold_start == 5 else 1),
        }
        assert (row.anomalous_mean, row.auc) == pytest.approx(expected[row.feature])
