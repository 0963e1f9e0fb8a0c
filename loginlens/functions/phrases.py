"""Human-readable explanations of model feature values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loginlens.functions.display import fixed_point

TYPE_FLAG_PREFIX = "etype_"

# Analyst-facing phrase templates by feature; %s is the placeholder for the feature value.
PHRASE_TEMPLATES = {
    "geo_velocity_kmh": "implausible travel speed (%s km/h)",
    "time_since_last_hr": "unusual gap since last session (%sh)",
    "hour_zscore": "login time %sσ from usual pattern",
    "resource_novelty": "accessed a resource never touched before",
    "fingerprint_mismatch": "device fingerprint mismatch vs known history",
    "trailing_auth_failures": "%s failed logins from this source in the last 5 min",
    "transition_novelty": "unexpected action sequence for this entity",
    "profile_confidence": "limited history for this entity (cold-start)",
    "auth_success": "authentication failed",
    "session_duration": "unusually short session (%s min)",
}
EXPLANATION_PREFIX = "flagged due to "
FALLBACK_EXPLANATION = "flagged by combined weak signals across several features"
TYPE_FLAG_PHRASE_PREFIX = "entity type profile: "

# Decimal places for each feature's value, and the features formatted with thousands separators.
DECIMALS = {
    "geo_velocity_kmh": 0,
    "time_since_last_hr": 1,
    "hour_zscore": 1,
    "trailing_auth_failures": 0,
    "session_duration": 2,
}
THOUSANDS_SEPARATOR_FEATURES = {"geo_velocity_kmh"}

# These phrases apply only when the value is strictly below the bound.
PHRASE_UPPER_BOUNDS = {
    "profile_confidence": 0.3,
    "auth_success": 1,
    "session_duration": 1,
}


def explain_feature(feature: str, value: Column) -> Column:
    """Return the explanation phrase for an unscaled feature ``value``, or null if none applies."""
    if feature.startswith(TYPE_FLAG_PREFIX):
        return F.lit(None).cast("string")
    formatter = (
        F.format_number if feature in THOUSANDS_SEPARATOR_FEATURES else fixed_point
    )
    template = PHRASE_TEMPLATES.get(feature, f"{feature}=%s")
    text = F.format_string(template, formatter(value, DECIMALS.get(feature, 2)))
    return (
        F.when(value < PHRASE_UPPER_BOUNDS[feature], text)
        if feature in PHRASE_UPPER_BOUNDS
        else text
    )


def describe_feature(feature: str, value: Column) -> Column:
    """Return a feature's display label for a breakdown: its phrase, falling back to its name."""
    name = feature.removeprefix(TYPE_FLAG_PREFIX).replace("_", " ")
    if feature.startswith(TYPE_FLAG_PREFIX):
        return F.lit(TYPE_FLAG_PHRASE_PREFIX + name)
    return F.coalesce(explain_feature(feature, value), F.lit(name))
