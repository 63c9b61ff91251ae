"""Shared column expressions for the document operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split the text into words without normalizing them."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def index_range(stop: Column, step: Column | int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array. Plain ``sequence`` descends for empty ranges."""
    indices = sequence(lit(0), stop.cast("int") - 1, lit(step).cast("int"))
    return when(stop > 0, indices).otherwise(array())


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def row_key() -> Column:
    """Build a non-null document join key that distinguishes texts sharing an id."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text"))


def semi_join_by_key(docs_df: DataFrame, included_df: DataFrame) -> DataFrame:
    """Return documents whose :func:`row_key` is in the ``key`` column of ``included_df``."""
    keys_df = included_df.select("key")
    return docs_df.join(keys_df, row_key() == keys_df["key"], "left_semi")


def anti_join_by_key(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return documents whose :func:`row_key` is not in the ``key`` column of ``excluded_df``."""
    keys_df = excluded_df.select("key")
    return docs_df.join(keys_df, row_key() == keys_df["key"], "left_anti")
