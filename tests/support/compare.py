"""Result comparison helpers that ignore row order and floating-point rounding errors."""

import math
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from loginlens.sources.schemas import INPUT_TABLE_SCHEMAS

_TOLERANCE = 1e-9


def collect_rows(table):
    """Collect a DataFrame as a list of dicts, or convert any other iterable to a list."""
    return table.toArrow().to_pylist() if isinstance(table, DataFrame) else list(table)


def collect_by_key(table, key, column):
    """Return a dict mapping each row's ``key`` value to its ``column`` value."""
    return {row[key]: row[column] for row in collect_rows(table)}


def run_sql(data_dir, sql):
    """Run a DuckDB query on the input tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLE_SCHEMAS:
            # Parquet statistics exclude NaN, so DuckDB would otherwise assume there are no NaNs.
            view_sql = (
                f"FROM read_parquet('{data_dir}/{name}.parquet', can_have_nan = true)"
            )
            connection.sql(view_sql).create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def list_data_files(directory):
    """List Parquet files recursively. Spark never reuses file names, so rewrites are detectable."""
    return set(Path(directory).rglob("*.parquet"))


def assert_same_rows(actual, expected):
    """Assert that both results have the same columns and rows, ignoring order."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert (
        actual[0].keys() == expected[0].keys()
    ), f"{[*actual[0]]} instead of {[*expected[0]]}"
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=lambda name: name in float_columns)

    def row_key(row):
        return [_sort_key(row[name]) for name in columns]

    for got, wanted in zip(sorted(actual, key=row_key), sorted(expected, key=row_key)):
        mismatched = {
            name for name in columns if not _values_match(got[name], wanted[name])
        }
        assert not mismatched, f"{mismatched} differ:\n{got}\n{wanted}"


def _sort_key(value):
    if isinstance(value, float | Decimal):
        value = None if math.isnan(value) else round(float(value), 6)
    return (0,) if value is None else (1, value)


def _values_match(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=_TOLERANCE, abs_tol=_TOLERANCE
        )
    return got == wanted
