"""Builders for input rows. All accounts, addresses and devices are synthetic test data."""

import csv
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loginlens.sources.schemas import INPUT_TABLE_SCHEMAS, SESSION_SCHEMA

START_TIME = datetime(2025, 3, 3, 9)

_DEFAULT_SESSION = {
    "entity_id": "ada",
    "entity_type": "user",
    "source_ip": "192.0.2.1",
    "geo_location": "Testville",
    "lat": 50.0,
    "lon": 10.0,
    "resource_accessed": "/home",
    "auth_method": "password",
    "auth_success": True,
    "session_duration": 10.0,
    "command_sequence": [],
    "device_fingerprint": "os|02:00|tls",
}


def at(minute):
    """Return the timestamp ``minute`` minutes after :data:`START_TIME`."""
    return START_TIME + timedelta(minutes=minute)


def session(session_id, minute=0, **columns):
    """Build a session row from the defaults, overriding the given columns."""
    return {"session_id": session_id, "ts": at(minute), **_DEFAULT_SESSION, **columns}


def make_delivery(delivery_id, received_minute, delivered_session):
    """Build a feed row by adding delivery metadata to a session."""
    return {
        "delivery_id": delivery_id,
        "received_at": at(received_minute),
        **delivered_session,
    }


def make_df(spark, rows, schema=SESSION_SCHEMA):
    """Create a DataFrame from a list of dicts."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet(path, rows, schema):
    """Write a list of dicts to a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_collector_file(path, rows):
    """Write a list of dicts to a CSV file in the collector format."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow("timestamp" if name == "ts" else name for name in rows[0])
        writer.writerows(row.values() for row in rows)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)
