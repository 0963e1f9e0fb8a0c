"""Severity levels and analyst-facing formatting for scores, timestamps and attack types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from loginlens.functions.clock import to_calendar_date

# Minimum displayed risk score for each severity level, most severe first.
SEVERITY_THRESHOLDS = {
    "Critical": 0.90,
    "High": 0.75,
    "Medium": 0.55,
    "Low": float("-inf"),
}

# MITRE ATT&CK technique id and name by attack type, with a default for unmapped types.
TECHNIQUES = {
    "brute_force": ("T1110", "Brute Force"),
    "impossible_travel": ("T1078", "Valid Accounts"),
    "data_exfiltration": ("T1041", "Exfiltration Over C2 Channel"),
    "credential_stuffing": ("T1110.004", "Credential Stuffing"),
    "lateral_movement": ("T1021", "Remote Services"),
    "privilege_escalation": ("T1068", "Exploitation for Privilege Escalation"),
}
DEFAULT_TECHNIQUE = ("T1078", "Behavioral anomaly / account activity")


def fixed_point(value: Column, decimals: int) -> Column:
    """Format a number with exactly ``decimals`` decimal places, rounding half to even."""
    return F.translate(F.format_number(value, decimals), ",", "")


def round_risk_score(score: Column) -> Column:
    """Round a risk score to three decimal places for display."""
    return F.bround(score, 3)


def severity(risk_score: Column) -> Column:
    """Map a displayed risk score to its severity level."""
    return F.coalesce(
        *(
            F.when(risk_score >= threshold, name)
            for name, threshold in SEVERITY_THRESHOLDS.items()
        )
    )


def format_percent(risk_score: Column) -> Column:
    """Format a score as a percentage, e.g. '97.5%'."""
    return F.concat(fixed_point(risk_score * 100, 1), F.lit("%"))


def format_timestamp(ts: str = "ts") -> Column:
    """Format a timestamp for display, e.g. '07 Mar · 14:05'."""
    day = F.date_format(to_calendar_date(ts), "dd MMM")
    return F.concat(day, F.format_string(" · %02d:%02d", F.hour(ts), F.minute(ts)))


def attack_title(attack_type: Column) -> Column:
    """Convert an attack type to title case: 'brute_force' becomes 'Brute Force'."""
    return F.initcap(F.translate(attack_type, "_", " "))


def technique_columns(
    attack_type: Column, techniques: Mapping[str, tuple[str, str]] = TECHNIQUES
) -> dict[str, Column]:
    """Look up ``technique_id`` and ``technique_name``, normalizing the type's case and spacing."""
    key = F.translate(F.lower(F.trim(attack_type)), " ", "_")
    return {
        column: F.coalesce(
            *(
                F.when(key == name, technique[index])
                for name, technique in techniques.items()
            ),
            F.lit(DEFAULT_TECHNIQUE[index]),
        )
        for index, column in enumerate(("technique_id", "technique_name"))
    }
