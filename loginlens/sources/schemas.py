"""Input table schemas and constants for their column values."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
TIMESTAMP = TimestampNTZType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the columns of ``base_schemas`` followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


NORMAL_LABEL = "normal"
ENTITY_TYPES = ("edge_device", "service_account", "user")

# Break timestamp ties by session ID so that history order is deterministic.
SESSION_ORDER = ("ts", "session_id")
ARRIVAL_ORDER = ("received_at", "delivery_id")

SESSION_KEY_SCHEMA = record(
    session_id=STRING, entity_id=STRING, entity_type=STRING, ts=TIMESTAMP
)
SESSION_SCHEMA = record(
    SESSION_KEY_SCHEMA,
    source_ip=STRING,
    geo_location=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    resource_accessed=STRING,
    auth_method=STRING,
    auth_success=BOOLEAN,
    session_duration=DOUBLE,
    command_sequence=ArrayType(STRING),
    device_fingerprint=STRING,
)
LABEL_SCHEMA = record(session_id=STRING, label=STRING)
DELIVERY_SCHEMA = record(
    record(delivery_id=LONG, received_at=TIMESTAMP), SESSION_SCHEMA
)
CSV_LINE_SCHEMA = record(line_id=LONG, file_name=STRING, line_no=LONG, line_text=STRING)
RESOURCE_CATALOG_SCHEMA = record(
    resource_name=STRING, resource_kind=STRING, is_sensitive=BOOLEAN
)
ANALYST_VIEW_SCHEMA = record(
    view_id=LONG,
    budget_pct=DOUBLE,
    search_text=STRING,
    severities=ArrayType(STRING),
    sort_by=STRING,
    selected_session=STRING,
)

FEATURE_SCHEMA = record(
    geo_velocity_kmh=DOUBLE,
    time_since_last_hr=DOUBLE,
    hour_zscore=DOUBLE,
    resource_novelty=INT,
    fingerprint_mismatch=INT,
    trailing_auth_failures=LONG,
    transition_novelty=DOUBLE,
    profile_confidence=DOUBLE,
    auth_success=INT,
    session_duration=DOUBLE,
)
FEATURE_TABLE_SCHEMA = record(SESSION_KEY_SCHEMA, FEATURE_SCHEMA)
LABELLED_FEATURE_TABLE_SCHEMA = record(FEATURE_TABLE_SCHEMA, label=STRING)

INPUT_TABLE_SCHEMAS = {
    "access_logs": SESSION_SCHEMA,
    "session_labels": LABEL_SCHEMA,
    "session_feed": DELIVERY_SCHEMA,
    "feed_labels": LABEL_SCHEMA,
    "access_log_lines": CSV_LINE_SCHEMA,
    "resource_catalog": RESOURCE_CATALOG_SCHEMA,
    "analyst_views": ANALYST_VIEW_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a table or model is missing columns that a job requires."""


def require_columns(actual: StructType, expected: StructType, source: str) -> None:
    """Raise if an expected column is missing; Spark would silently read it as nulls."""
    missing = [name for name in expected.names if name not in actual.names]
    if missing:
        raise SchemaError(f"{source} lacks the columns {', '.join(missing)}")
