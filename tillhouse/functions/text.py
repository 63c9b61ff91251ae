"""String helpers that handle all Unicode whitespace, not just the ASCII space."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    substring,
    when,
)

WHITE_SPACE = r"\p{IsWhite_Space}"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def words(text: Column) -> Column:
    """Split text on runs of whitespace; return an empty array for blank text."""
    return regexp_extract_all(text, lit(f"[^{WHITE_SPACE}]+"), 0)


def extract_digits(text: Column) -> Column:
    """Remove all characters except the digits 0 to 9."""
    return regexp_replace(text, "[^0-9]+", "")


def is_null_or_empty(text: Column) -> Column:
    """Return true for null or the empty string; whitespace-only strings are not empty."""
    return text.isNull() | (text == "")


def truncate_with_ellipsis(text: Column, max_length: int) -> Column:
    """Truncate a dashboard label to ``max_length`` characters, appending '...' if it was longer."""
    truncated = concat(substring(text, 1, max_length), lit("..."))
    return when(length(text) > max_length, truncated).otherwise(text)
