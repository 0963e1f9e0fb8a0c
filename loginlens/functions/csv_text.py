"""Field splitting and type parsing for the log collectors' CSV dialect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    TimestampNTZType,
)

# Spark CSV reader and writer options: quotes are escaped by doubling and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_STRICT_TYPE_PATTERNS = {
    TimestampNTZType: r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?",
    DoubleType: r"-?\d++(\.\d++)?",
    BooleanType: r"True|False",
    ArrayType: r"\[(?:'[^']*+'(?:, '[^']*+')*+)?\]",
}


def header_name(column: str) -> str:
    """Return the CSV header name for a session column."""
    return "timestamp" if column == "ts" else column


def has_valid_quoting(line: Column) -> Column:
    """Return whether every quote in the line delimits a quoted field or is escaped within one."""
    return _matches(line, rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null on failure."""
    if isinstance(data_type, ArrayType):
        items = F.regexp_extract_all(text, F.lit("'([^']*+)'"), 1)
        return F.when(_matches(text, _STRICT_TYPE_PATTERNS[ArrayType]), items)
    return text.try_cast(data_type)


def parse_value_strict(text: Column, data_type: DataType) -> Column:
    """Like :func:`parse_value`, but return null unless the text is in the canonical format."""
    pattern = _STRICT_TYPE_PATTERNS.get(type(data_type))
    value = parse_value(text, data_type)
    return F.when(_matches(text, pattern), value) if pattern else value


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
