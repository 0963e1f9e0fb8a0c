"""Tests that streaming matches batch results regardless of micro-batch boundaries and restarts."""

import random
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from loginlens.operators.history import History
from loginlens.operators.population import compute_type_baselines
from loginlens.plans.features_sql import TRAILING_AUTH_FAILURES_SQL
from loginlens.plans.signatures_sql import BRUTE_FORCE_BURSTS_SQL
from loginlens.runtime import get_shared_dir
from loginlens.sources.schemas import DELIVERY_SCHEMA, SESSION_SCHEMA
from loginlens.sources.tables import TableReader
from loginlens.streaming.deliveries import ReorderStream
from loginlens.streaming.failures import IpFailureStream, BruteForceStream
from tests.support import awkward_tables
from tests.support.compare import collect_by_key
from tests.support.rows import at, make_delivery, session, write_parquet

TABLES = awkward_tables.build()
LOG = TABLES["access_logs"]
FEED = TABLES["session_feed"]

# The first batch boundary falls in the middle of a brute-force burst.
LOG_BATCHES = [
    [row for row in LOG if row["ts"] <= at(15)],
    [row for row in LOG if at(15) < row["ts"] <= at(9000)],
    [row for row in LOG if at(9000) < row["ts"]],
]


@pytest.fixture
def folders(tmp_path):
    return {"inbox": str(tmp_path / "inbox"), "output_dir": str(tmp_path / "out")}


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes rows to a new Parquet file in the stream's input directory."""
    paths = (tmp_path / f"inbox/{i}.parquet" for i in count())
    return lambda rows, schema=SESSION_SCHEMA: write_parquet(next(paths), rows, schema)


@pytest.fixture
def replay(spark, folders, deliver):
    """Return a function that restarts a job for each batch and returns the final result."""

    def run_batches(job, batches, schema=SESSION_SCHEMA):
        for rows in batches:
            deliver(rows, schema)
            result = job(spark, **folders)
        return result

    return run_batches


@pytest.fixture
def history(spark, awkward):
    sessions_df = TableReader(spark, awkward).sessions()
    return History(sessions_df, compute_type_baselines(sessions_df))


def test_burst_is_reported_while_open_and_evicted_from_state_once_closed(
    spark, folders, deliver
):
    job = BruteForceStream(spark, **folders)
    deliver([session(f"s{i}", i, auth_success=False) for i in range(15)])
    assert (job.run().first().failures, job.open_bursts().count()) == (15, 1)
    deliver([session("edge", 19, auth_success=False), session("later", 60)])
    assert [row.failures for row in job.run().collect()] == [16]
    for minute in (61, 62):
        deliver([session(f"later{minute}", minute)])
        job.run()
    assert job.open_bursts().isEmpty()


def test_late_rows_are_quarantined_and_staging_is_cleaned_up(spark, folders, deliver):
    job = IpFailureStream(spark, **folders)
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    staged_before = set(shared_dir.glob("stag*"))
    deliver([session("failure", 10, auth_success=False)])
    job.run()
    deliver(
        [
            session("overdue", 9, auth_success=False),
            session("next", 11),
            session("idle", 60),
        ]
    )
    counts = collect_by_key(job.run(), "session_id", "trailing_auth_failures")
    assert counts == {"failure": 0, "next": 1, "idle": 0}
    assert [row.session_id for row in job.set_aside().collect()] == ["overdue"]
    for minute in (61, 62):
        deliver([session(f"idle{minute}", minute)])
        job.run()
    assert job.state.recent_failures.read(job.step).isEmpty()
    assert set(shared_dir.glob("stag*")) == staged_before


@pytest.mark.parametrize("job_type", [IpFailureStream, BruteForceStream])
def test_future_timestamp_does_not_affect_failure_counts_for_same_ip(
    spark, folders, deliver, job_type
):
    job = job_type(spark, **folders)
    failures = [session(f"s{i:02}", i / 9, auth_success=False) for i in range(16)]
    future_row = session(
        "future", 5_000_000, entity_id="broken_clock", auth_success=False
    )
    for rows in (failures[:8], [future_row], failures[7:]):
        deliver(rows)
        result_df = job.run()
    counts = sorted(row[-1] for row in result_df.collect())
    assert counts == ([16] if job_type is BruteForceStream else [0, *range(16)])
    assert [row.session_id for row in job.set_aside().collect()] == ["s07"]


def test_sessions_are_buffered_until_watermark_passes(spark, folders, deliver):
    def process_batch(first_delivery_id, *sessions):
        deliver(
            [
                make_delivery(n, n, row)
                for n, row in enumerate(sessions, first_delivery_id)
            ],
            DELIVERY_SCHEMA,
        )
        job.run()
        return collect_by_key(job.released(), "session_id", "position")

    job = ReorderStream(spark, **folders)
    assert process_batch(
        0, session("a", 0), session("c", 30), session("x", 0, entity_id="bo")
    ) == {"a": 1}
    out_of_order_rows = [
        session("b", 20),
        session("late", 19.9),
        session("c", 99),
        session("d", 31),
    ]
    assert process_batch(3, *out_of_order_rows) == {"a": 1, "b": 2}
    job.drain()
    assert sorted(job.result().drop("entity_id").collect()) == [
        (0, "a", "accepted", 1, -1),
        (1, "c", "accepted", 3, 10 / 60),
        (2, "x", "accepted", 1, -1),
        (3, "b", "accepted", 2, 20 / 60),
        (4, "late", "late", None, None),
        (5, "c", "repeat", None, None),
        (6, "d", "accepted", 4, 1 / 60),
    ]
    assert (job.late_count, job.late().first().session_id) == (1, "late")
