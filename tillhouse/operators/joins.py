"""Joins for large tables with skewed keys (e.g. a best seller) or against a much smaller batch."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    count,
    expr,
    lit,
)

_KEY_HASH = "_key_hash"

# Batches up to this size are joined directly; larger ones first build a Bloom filter of their keys.
FEW_KEYS = 1000
# Bloom filter sizing in 64-bit words. Saturation passes more false positives to the exact join.
KEYS_PER_WORD = 8
MAX_WORDS = 2**20


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large ``rows`` DataFrame to a lookup ``table`` with one or a few rows per key.

    No broadcast is forced: Spark broadcasts the table if it is small enough, and otherwise adaptive
    query execution (AQE) splits skewed partitions across tasks. AQE only does so if the join's
    shuffles are not shared with an adjacent operator, such as an aggregation or a second join on
    the same key. Adding the key's hash to the join keys prevents that sharing.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left_df, right_df = (
        df.withColumn(_KEY_HASH, F.hash(*join_keys)) for df in (rows, table)
    )
    return left_df.join(right_df, [_KEY_HASH, *join_keys], how).drop(_KEY_HASH)


def found_in(rows: DataFrame, table: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in the table (left semi join)."""
    return lookup(rows, table, on, "left_semi")


def anti_join(rows: DataFrame, table: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key is null or not in the table."""
    return lookup(rows, table, on, "left_anti")


def with_match_flag(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add boolean ``flag_col``, true if the row's key is in the table (keys must be unique)."""
    keys_df = table.select(on if isinstance(on, str) else list(on)).withColumn(
        flag_col, lit(True)
    )
    return lookup(rows, keys_df, on, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def shuffled(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is collected on the driver for a broadcast."""
    return table.hint("merge")


def candidates(table: DataFrame, batch: DataFrame, key_col: str) -> DataFrame:
    """Prefilter the table to rows whose ``key_col`` may be in the batch, ahead of an exact join.

    The result can include false positives. Other rows are dropped without a shuffle. The batch is
    read more than once, so materialize it if it is expensive to compute.
    """
    if bloom_filter := _build_bloom_filter(batch, key_col):
        return table.join(*bloom_filter, "left_semi")
    return found_in(table, batch, key_col)


def picked(table: DataFrame, batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Like :func:`found_in`, but shuffle only the :func:`candidates` for the first join key."""
    if bloom_filter := _build_bloom_filter(batch, on[0]):
        table = table.join(*bloom_filter, "left_semi")
        batch = shuffled(batch)
    return found_in(table, batch, on)


def without(table: DataFrame, batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Like :func:`anti_join`, but shuffle only the :func:`candidates` for the first join key."""
    if bloom_filter := _build_bloom_filter(batch, on[0]):
        unmatched_candidates_df = anti_join(
            table.join(*bloom_filter, "left_semi"), shuffled(batch), on
        )
        return table.join(*bloom_filter, "left_anti").unionByName(
            unmatched_candidates_df
        )
    return table.join(batch, list(on), "left_anti").select(table.columns)


def _build_bloom_filter(
    batch: DataFrame, key_col: str
) -> tuple[DataFrame, Column] | None:
    """Return a size-bounded Bloom filter table and its join condition, or None for small batches."""
    n_rows, n_keys = batch.agg(count("*"), approx_count_distinct(key_col)).first()
    if n_rows <= FEW_KEYS:
        return None
    hash_sql = f"xxhash64(`{key_col}`)"
    word_index = expr(
        f"pmod(shiftright({hash_sql}, 18), {min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)})"
    )
    bits = (
        expr(f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))")
        for shift in (0, 6, 12)
    )
    mask = reduce(Column.bitwiseOR, bits)
    filter_df = batch.groupBy(word_index.alias("_word")).agg(
        bitwise_not(bit_or(mask)).alias("_unset")
    )
    return broadcast(filter_df), (word_index == col("_word")) & (
        mask.bitwiseAND(col("_unset")) == 0
    )
