"""Schema validation and parsing for CSV records.

Spark's CSV reader supports only one null token, accepts ``Infinity`` or ``1d`` as numbers and does
not report why a line is malformed, so trace lines are parsed with string functions instead.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    find_in_set,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, StructType

# Tokens that represent a missing value in trace files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

# Quotes inside a quoted field are escaped by doubling. Backslash is not an escape character.
_ANY_FIELD = r'(?>"(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_DECIMAL = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
_DECIMAL_OR_MISSING = "|".join([_DECIMAL, *map(re.escape, MISSING_TOKENS)])
_NUMBER_FIELD = f'(?:{_DECIMAL_OR_MISSING}|"(?:{_DECIMAL_OR_MISSING})")'


def matches_schema(line: Column, schema: StructType) -> Column:
    """Check in a single pass that a record has the schema's field count and no invalid numbers."""
    field_patterns = [
        _NUMBER_FIELD if column.dataType == DoubleType() else _ANY_FIELD
        for column in schema
    ]
    return line.rlike(rf"\A{','.join(field_patterns)}\z")


def split_fields(line: Column) -> Column:
    """Split a record into raw fields, preserving quotes and trailing empty fields."""
    return _split_csv_line(line, lambda fields: fields)


def unquoted_fields(line: Column) -> Column:
    """Split a record like ``split_fields`` and unquote each field.

    Unquoting happens once here, and only for records that contain quotes. Doing it per column on a
    wide trace would make Spark generate a method too large for the JVM to compile.
    """
    return _split_csv_line(line, lambda fields: transform(fields, _unquote))


def _split_csv_line(
    line: Column, transform_quoted: Callable[[Column], Column]
) -> Column:
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_ANY_FIELD}),"))
    return when(line.contains('"'), transform_quoted(raw_fields)).otherwise(
        split(line, ",", -1)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, unquoted).otherwise(field)


def null_if_missing(field: Column) -> Column:
    """Return a field from ``unquoted_fields``, or null if it is a missing-value token."""
    return when(find_in_set(field, lit(",".join(MISSING_TOKENS))) == 0, field)


def is_bad_number(field: Column) -> Column:
    """Check whether a field from ``split_fields`` is neither missing nor an ASCII decimal."""
    return ~field.rlike(rf"\A{_NUMBER_FIELD}\z")
