"""Tests for stage completion tracking and invalidation."""

import pytest
from loginlens.plans.project import LABELLED_LOG, Project, Stage
from tests.support.rows import session, write_tables


def test_failed_or_stale_stage_is_not_marked_complete(spark, empty, tmp_path):
    project = Project.open(spark, empty, str(tmp_path))
    upstream = Stage("first", lambda _: spark.range(2))
    downstream = Stage("second", lambda _: spark.range(3), (upstream,))
    project.ensure(downstream)
    assert project.record(downstream)["rows_written"] == 3
    project.run(upstream)
    assert project.record(downstream) is None
    with pytest.raises(ZeroDivisionError):
        project.run(Stage("first", lambda _: 1 / 0))
    assert project.record(upstream) is None


def test_input_or_config_change_rebuilds_stage_and_downstream_stages(spark, tmp_path):
    upstream = Stage("first", lambda _, size=1: spark.range(size), inputs=LABELLED_LOG)
    downstream = Stage("second", lambda _: spark.range(3), (upstream,))
    run_ids = set()

    def is_rebuilt(data_dir, stage=upstream, open_project=Project.open):
        project = open_project(spark, data_dir, str(tmp_path / "out"))
        project.ensure(stage)
        project.ensure(downstream)
        n_previous_runs = len(run_ids)
        run_ids.add(project.record(downstream)["run_id"])
        return len(run_ids) > n_previous_runs

    data_dir = write_tables(tmp_path / "data", access_logs=[session("a")])
    assert is_rebuilt(data_dir) and not is_rebuilt(data_dir)
    assert is_rebuilt(data_dir, upstream.using(size=5)) and not is_rebuilt(data_dir)
    write_tables(tmp_path / "data", access_logs=[session("a"), session("b")])
    assert not is_rebuilt(data_dir, open_project=Project.serving)
    assert is_rebuilt(data_dir)
    assert (
        Project.open(spark, data_dir, str(tmp_path / "out")).record(upstream)[
            "rows_written"
        ]
        == 5
    )
    assert is_rebuilt(write_tables(tmp_path / "other"))
