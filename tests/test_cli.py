"""Tests for the command-line interface."""

import pytest

from loginlens import cli
from loginlens.catalog import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_report_applies_options_and_writes_output(spark, awkward, tmp_path, capsys):
    cli.main(
        [
            "top_entities",
            "--data-dir",
            awkward,
            "--count",
            "2",
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert "busy" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "top_entities")).count() == 2


def test_options_are_parsed_as_job_parameter_types():
    args = cli.build_parser().parse_args(
        [
            "search_alerts",
            "--data-dir",
            "in",
            "--budget-pct",
            "2",
            "--severities",
            "High",
            "Low",
        ]
    )
    assert (args.budget_pct, args.severities) == (2.0, ["High", "Low"])
