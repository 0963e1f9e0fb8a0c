"""Test spy for inspecting joins against large tables."""

from pyspark.sql.classic.dataframe import DataFrame


def spy_on_anti_joins(monkeypatch, column):
    """Return a list that records right-side row counts of anti-joins with ``column`` on the left."""
    row_counts, original_join = [], DataFrame.join

    def join_spy(left, right, on=None, how=None):
        if how == "left_anti" and column in left.columns:
            row_counts.append(right.count())
        return original_join(left, right, on, how)

    monkeypatch.setattr(DataFrame, "join", join_spy)
    return row_counts
