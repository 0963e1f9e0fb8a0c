"""Tests for gated baseline updates during bursts of many sessions per minute."""

import random

from loginlens.plans.profiles import gated_profile_update
from loginlens.plans.profiles_sql import GATED_PROFILE_UPDATE_SQL
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.rows import session, write_tables

MINUTES_PER_DAY = 24 * 60


def test_off_hours_bursts_do_not_update_baseline(spark, tmp_path, either_way):
    rng = random.Random(9)

    def make_burst(prefix, start_minute):
        return [
            session(
                f"{prefix}_{i:02}",
                start_minute + i / 30,
                entity_type=rng.choice(["user", "user", "service_account"]),
                auth_success=rng.random() < 0.8,
            )
            for i in range(40)
        ]

    log = [
        row
        for day in range(8)
        for row in make_burst(f"usual{day}", day * MINUTES_PER_DAY + 5 * day)
    ]
    log += make_burst("night", 6 * MINUTES_PER_DAY - 400)
    data_dir = write_tables(tmp_path, access_logs=log)

    decisions = collect_rows(gated_profile_update(spark, data_dir))
    assert_same_rows(decisions, run_sql(data_dir, GATED_PROFILE_UPDATE_SQL))
    applied_bursts = {
        row["session_id"].split("_")[0] for row in decisions if row["applied"]
    }
    assert applied_bursts == {f"usual{day}" for day in range(8)}


def test_entity_state_is_preserved_across_arrow_batches(spark, awkward):
    small_batch_spark = spark.newSession()
    small_batch_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    expected = run_sql(awkward, GATED_PROFILE_UPDATE_SQL)
    assert_same_rows(gated_profile_update(small_batch_spark, awkward), expected)
