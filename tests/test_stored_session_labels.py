"""Tests that a full run joins labels to stored sessions on the executors, without a broadcast."""

from dataclasses import replace

from loginlens.plans import project as projects
from loginlens.sources.schemas import SESSION_SCHEMA
from tests.support.compare import assert_same_rows


def test_stored_sessions_are_labelled_without_broadcast(
    spark, awkward, monkeypatch, capsys
):
    project = replace(projects.Project.open(spark, awkward), from_stored_sessions=True)
    project.dated("sessions", SESSION_SCHEMA).replace(project.tables.sessions())
    monkeypatch.setattr(projects, "staged", lambda df: df)
    labelled_df = project.labelled("entity_id")
    assert_same_rows(labelled_df, project.tables.labelled("entity_id"))
    labelled_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
