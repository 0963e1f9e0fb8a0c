"""Predicate pushdown for point lookups in large Parquet tables whose files are sorted by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_LISTED_KEYS = 64


def build_pushdown_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate that matches every ``key`` in ``keys_df`` and lets Parquet skip pages.

    Small key sets use equality checks, and larger ones a min/max range. A range skips older pages
    if keys increase over time, but skips nothing if they are random.
    """
    key_values = [
        value for (value,) in keys_df.select(key).limit(_MAX_LISTED_KEYS + 1).collect()
    ]
    if len(key_values) <= _MAX_LISTED_KEYS:
        return _is_any_of(key, key_values)
    return F.col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())


def _is_any_of(key: str, values: list[str]) -> Column:
    """Build a balanced OR tree, since a long ``isin`` is pushed down to Parquet only as a range."""
    if len(values) <= 1:
        return F.col(key).isin(values)
    return _is_any_of(key, values[::2]) | _is_any_of(key, values[1::2])
