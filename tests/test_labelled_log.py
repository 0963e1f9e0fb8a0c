"""Tests that building the labelled log sorts only potential duplicate rows."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from loginlens.plans.project import Project
from loginlens.sources import tables
from loginlens.sources.schemas import INPUT_TABLE_SCHEMAS
from tests.support.compare import assert_same_rows


@pytest.fixture
def project(spark, tmp_path):
    """Create a project with 500 synthetic labelled sessions, three of which are duplicated."""
    df = spark.range(503).selectExpr(
        "string(id % 500) AS session_id",
        "string(id % 10) AS entity_id",
        "'normal' AS label",
    )
    for name in ("access_logs", "session_labels"):
        df.to(INPUT_TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return Project.open(spark, str(tmp_path))


def test_only_rows_with_duplicate_ids_are_deduplicated(project, monkeypatch):
    expected = project.tables.labelled("entity_id")
    row_counts = []
    drop_duplicates = DataFrame.dropDuplicates

    def drop_duplicates_spy(df, subset):
        if "entity_id" in df.columns:
            row_counts.append(df.count())
        return drop_duplicates(df, subset)

    monkeypatch.setattr(DataFrame, "dropDuplicates", drop_duplicates_spy)
    assert_same_rows(project.labelled("entity_id"), expected)
    assert row_counts == [6]


def test_result_is_unchanged_when_duplicate_ids_exceed_broadcast_limit(
    project, monkeypatch
):
    monkeypatch.setattr(tables, "_MAX_REPEATED_IDS", 2)
    assert_same_rows(
        project.labelled("entity_id"), project.tables.labelled("entity_id")
    )
