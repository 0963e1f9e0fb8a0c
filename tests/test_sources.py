"""Tests for input reads, idempotent writes, and recovery from interrupted writes."""

import csv

import pytest
from pyspark.sql.types import StructType
from loginlens.sources.increments import (
    NOT_STARTED,
    AppendTable,
    ProgressCheckpoint,
    UpsertTable,
)
from loginlens.sources.schemas import LONG, SESSION_SCHEMA, STRING, SchemaError, record
from loginlens.sources.sinks import DatePartitionedTable, write_csv
from loginlens.sources.tables import TableReader
from tests.support.compare import assert_same_rows, collect_by_key, list_data_files
from tests.support.joins import spy_on_anti_joins
from tests.support.rows import make_df, session, write_parquet

MINUTES_PER_DAY = 24 * 60
COUNTERS_SCHEMA = record(name=STRING, value=LONG)


@pytest.fixture
def three_days(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "sessions"), SESSION_SCHEMA)
    table.replace(
        make_df(spark, [session(f"s{day}", day * MINUTES_PER_DAY) for day in range(3)])
    )
    return table


def test_missing_column_raises_schema_error(spark, tmp_path):
    schema_without_ip = StructType(
        [field for field in SESSION_SCHEMA if field.name != "source_ip"]
    )
    write_parquet(tmp_path / "access_logs.parquet", [session("a")], schema_without_ip)
    with pytest.raises(SchemaError, match="source_ip"):
        TableReader(spark, str(tmp_path)).sessions()


def test_csv_export_is_lossless_sorted_and_overwrites_previous_output(spark, tmp_path):
    texts = ['a,"b"', " padded ", "σ · 😀", "two\nlines", "", "#hash", "back\\slash"]
    rows = [{"name": text, "value": i} for i, text in enumerate(texts)]
    write_csv(make_df(spark, rows * 2, COUNTERS_SCHEMA), str(tmp_path), ["value"])
    assert_same_rows(
        write_csv(
            make_df(spark, rows[::-1], COUNTERS_SCHEMA), str(tmp_path), ["value"]
        ),
        rows,
    )
    exported = []
    for path in sorted(tmp_path.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            exported += [row["name"] for row in csv.DictReader(file)]
    assert exported == texts


def test_upsert_rewrites_only_changed_partitions(spark, three_days):
    unchanged_files = list_data_files(f"{three_days.path}/session_date=2025-03-03")
    incoming = [
        session("s0"),
        session("s1", 2 * MINUTES_PER_DAY + 1),
        session("new", 3 * MINUTES_PER_DAY),
    ]

    three_days.upsert(make_df(spark, incoming))
    assert_same_rows(three_days.read(), [*incoming, session("s2", 2 * MINUTES_PER_DAY)])
    files = list_data_files(three_days.path)
    assert unchanged_files < files
    three_days.upsert(make_df(spark, incoming))
    assert list_data_files(three_days.path) == files


def test_upsert_recovers_from_interrupted_partition_swap(
    spark, three_days, monkeypatch
):
    incoming = [session("new", MINUTES_PER_DAY + 1)]
    with monkeypatch.context() as patch:
        patch.setattr(DatePartitionedTable, "recover", lambda table: None)
        three_days.upsert(make_df(spark, incoming))
    for data_file in list_data_files(f"{three_days.path}/session_date=2025-03-04"):
        data_file.unlink()

    three_days.upsert(make_df(spark, incoming))
    assert sorted(collect_by_key(three_days.read(), "session_id", "ts")) == [
        "new",
        "s0",
        "s1",
        "s2",
    ]


def test_upsert_table_is_consistent_across_multiple_merges(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COUNTERS_SCHEMA, ["name"])
    expected = {}
    for step, name in enumerate(["a", None, "b", "b", None, "c", "b"]):
        updates = [{"name": name, "value": step}]
        assert_same_rows(
            table.write(step, make_df(spark, updates, COUNTERS_SCHEMA)), updates
        )
        assert collect_by_key(table.read(step - 1), "name", "value") == expected
        expected[name] = step
        assert_same_rows(
            table.read(step), [{"name": n, "value": v} for n, v in expected.items()]
        )
    assert len(list(tmp_path.iterdir())) == 4


@pytest.mark.parametrize("n_wanted", [0, 3, 200])
def test_lookup_returns_matching_rows_and_pushes_down_key_filter(
    spark, tmp_path, capsys, n_wanted
):
    rows = [{"name": f"key{i:04}", "value": i} for i in range(1000)]
    table = UpsertTable(spark, str(tmp_path), COUNTERS_SCHEMA, ["name"])
    table.write(0, make_df(spark, rows, COUNTERS_SCHEMA))
    matched_df = table.look_up(0, make_df(spark, rows[::4][:n_wanted], COUNTERS_SCHEMA))
    matched_df.explain("formatted")
    assert n_wanted == 0 or "(name,key0000)" in capsys.readouterr().out
    assert_same_rows(matched_df, rows[::4][:n_wanted])


def test_append_table_is_idempotent_and_reads_as_of_step(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COUNTERS_SCHEMA)
    for step in (0, 1, 1):
        table.write(
            step, make_df(spark, [{"name": "a", "value": step}], COUNTERS_SCHEMA)
        )
    assert [table.read(step).count() for step in (NOT_STARTED, 0, 1)] == [0, 1, 2]


def test_partial_commit_falls_back_to_previous_checkpoint(spark, tmp_path):
    checkpoint = ProgressCheckpoint(spark, str(tmp_path))
    checkpoint.commit(0, until="noon")
    (tmp_path / "1.json").write_text('{"step": 1, "unt')
    assert checkpoint.latest() == {"step": 0, "until": "noon"}
    checkpoint.restart()
    assert checkpoint.step == NOT_STARTED


def test_upsert_anti_joins_only_on_stale_ids(spark, three_days, monkeypatch):
    incoming = [session("s0", 1), *(session(f"new{n}") for n in range(20))]
    anti_join_sizes = spy_on_anti_joins(monkeypatch, "command_sequence")
    three_days.upsert(make_df(spark, incoming))
    assert anti_join_sizes == [1]
    assert_same_rows(
        three_days.read(),
        [*incoming, session("s1", MINUTES_PER_DAY), session("s2", 2 * MINUTES_PER_DAY)],
    )
