"""CSV line splitting and strict field parsing.

Spark's CSV parser pads short records and tolerates unclosed quotes. Uploads must be rejected in
those cases, so their lines are split here instead. Whitespace is not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

# Matches a quoted field (inner quotes doubled) or an unquoted field, plus its trailing comma.
# Possessive quantifiers prevent backtracking, so matching is linear in the line length.
_CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'


def split_csv_fields(line: Column) -> Column:
    """Split a line into raw fields, keeping quotes; return null if a quoted field is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        array_join(fields, ",") == line, fields
    )


def unquote(cell: Column) -> Column:
    """Strip outer quotes and unescape inner quotes in a field from :func:`split_csv_fields`."""
    unescaped = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unescaped).otherwise(cell)


def parse_date(cell: Column) -> Column:
    """Parse a yyyy-MM-dd date; return null for any other format or an invalid date."""
    return when(
        cell.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), cell.try_cast("date")
    )


def parse_int(cell: Column) -> Column:
    """Parse digits with an optional sign as an int; return null if invalid or out of range."""
    return when(cell.rlike(r"\A[+-]?[0-9]+\z"), cell.try_cast("int"))


def parse_decimal(cell: Column, data_type: str) -> Column:
    """Parse digits with an optional sign and fraction; return null if invalid or out of range."""
    return when(cell.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), cell.try_cast(data_type))
