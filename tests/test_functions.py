"""Tests for time, distance, numeric and display column expressions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loginlens.functions import clock, display, phrases
from loginlens.functions.geo import great_circle_km
from loginlens.functions.numbers import (
    clip_lower,
    safe_divide,
    fast_round,
    seeded_uniform,
)


@pytest.fixture
def value_of(spark):
    return lambda column: spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("score", "grade"),
    [
        (0.8996, "Critical"),
        (0.8994, "High"),
        (0.75, "High"),
        (0.55, "Medium"),
        (0.0, "Low"),
    ],
)
def test_severity_uses_rounded_score(value_of, score, grade):
    assert value_of(display.severity(display.round_risk_score(F.lit(score)))) == grade


@pytest.mark.parametrize(
    ("feature", "value", "text"),
    [
        ("geo_velocity_kmh", 12344.5, "implausible travel speed (12,344 km/h)"),
        ("time_since_last_hr", 1234.56, "unusual gap since last session (1234.6h)"),
        (
            "trailing_auth_failures",
            7.0,
            "7 failed logins from this source in the last 5 min",
        ),
        ("session_duration", 0.125, "unusually short session (0.12 min)"),
        ("session_duration", 1.0, None),
        ("profile_confidence", 0.3, None),
        ("auth_success", 0.0, "authentication failed"),
        ("auth_success", 1.0, None),
        ("etype_user", 1.0, None),
        ("custom", 2.0, "custom=2.00"),
    ],
)
def test_explain_feature(value_of, feature, value, text):
    assert value_of(phrases.explain_feature(feature, F.lit(value))) == text


def test_describe_feature_falls_back_to_feature_name(value_of):
    feature_value = F.lit(1.0)
    assert (
        value_of(phrases.describe_feature("auth_success", feature_value))
        == "auth success"
    )
    description = phrases.describe_feature("etype_edge_device", feature_value)
    assert value_of(description) == "entity type profile: edge device"


def test_technique_lookup_normalises_names_and_accepts_custom_mapping(value_of):
    def get_technique_id(attack, **kwargs):
        return value_of(
            display.technique_columns(F.lit(attack), **kwargs)["technique_id"]
        )

    assert get_technique_id(" Brute Force ") == "T1110"
    assert get_technique_id("exfiltration") == "T1078"
    assert (
        get_technique_id("exfiltration", techniques={"exfiltration": ("T1041", "Leak")})
        == "T1041"
    )


@pytest.mark.parametrize(
    ("positions", "kilometres"),
    [
        ((0.0, 179.5, 0.0, -179.5), 111.19493),
        ((50.0, 10.0, -50.0, -170.0), 20015.087),
        ((50.0, 10.0, 50.0, 10.0), 0),
        ((50.0, None, 50.0, 10.0), None),
        ((50.0, 10.0, float("nan"), 10.0), None),
    ],
)
def test_great_circle_distance(value_of, positions, kilometres):
    coordinates = [F.lit(degrees).cast("double") for degrees in positions]
    assert value_of(great_circle_km(*coordinates)) == pytest.approx(kilometres)


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 37, 59, 123456)
    ts = F.col("ts")
    df = spark.range(1).select(clock.timestamp_literal(dst_gap_time).alias("ts"))
    assert df.select(
        clock.login_hour(),
        clock.floor_to_minutes(5),
        clock.seconds_between(clock.timestamp_literal("2025-03-09 01:37:59"), ts),
        clock.utc_to_ntz(clock.ntz_to_utc(ts)),
        display.format_timestamp(),
    ).first() == (
        2 + 37 / 60,
        datetime(2025, 3, 9, 2, 35),
        3600.123456,
        dst_gap_time,
        "09 Mar · 02:37",
    )


def test_numeric_helpers_handle_zero_division_and_null(value_of):
    assert value_of(safe_divide(1, 0)) == 0
    assert value_of(clip_lower(F.lit(None).cast("double"), 0.3)) is None


def test_seeded_values_are_uniform_and_uncorrelated_across_salts(spark):
    first = seeded_uniform("first", 1, "id")
    second = seeded_uniform("second", 1, "id")
    mean, correlation = (
        spark.range(100_000).agg(F.avg(first), F.corr(first, second)).first()
    )
    assert (mean, correlation) == pytest.approx((0.5, 0), abs=0.01)


def test_fast_round_matches_builtin_round(spark):
    signed_id = F.col("id") - 25_000
    random_value = seeded_uniform("rounding", 0, "id") - 0.5
    edge_cases = map(F.lit, [float("nan"), float("inf"), -0.0, 1e300, None])
    near_ties = ((signed_id + 0.5) / 1e9 + offset for offset in (0, 1, 8000))
    values = F.array(
        random_value * F.pow(F.lit(10), F.col("id") % 24 - 12), *near_ties, *edge_cases
    )
    df = spark.range(50_000).select(F.explode(values).alias("value"))
    value = F.col("value")
    assert df.where(~fast_round(value, 9).eqNullSafe(F.round(value, 9))).isEmpty()
