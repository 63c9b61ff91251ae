"""Build the one-line summary that accompanies an answer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, when
from pyspark.sql.types import NumericType

from tillhouse.functions.money import rounded_ratio, round_to_cents

NO_RESULTS = "No results found"


def insight(value_col: str | None) -> Column:
    """Return an aggregate expression describing the range and mean of a numeric column.

    Reports only the row count if no column is given or if it contains values such as NaN.
    """
    row_count = count("*")
    summary = format_string("Retrieved %s rows", row_count)
    if value_col:
        value = col(value_col).try_cast("decimal(26,6)")
        valid_count = count(value)
        mean = rounded_ratio(F.sum(value), valid_count)
        stats = (
            round_to_cents(F.min(value)),
            round_to_cents(F.max(value)),
            mean,
            row_count,
        )
        stats_text = format_string(
            "Values range: %s to %s, avg: %s. Total rows: %s", *stats
        )
        summary = when(
            (valid_count > 0) & (valid_count == count(value_col)), stats_text
        ).otherwise(summary)
    return when(row_count > 0, summary).otherwise(NO_RESULTS).alias("insight")


def summarize(df: DataFrame) -> DataFrame:
    """Return one row with the ``row_count`` and the ``insight`` for the first numeric column."""
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    first_numeric_col = next((f"`{name}`" for name in numeric_cols), None)
    return df.agg(count("*").alias("row_count"), insight(first_numeric_col))
