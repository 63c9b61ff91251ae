"""Helpers for building and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, inline, lit, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregate_dfs: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row, so that their scans run concurrently."""
    union_df = union_by_name(aggregate_dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Build a ``select`` expression that explodes each input row into one row per variant.

    Each variant maps the same output column names to columns or literal values.
    """
    structs = (
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return inline(array(*structs))


def explode_literals(rows: Iterable[Mapping], schema: str) -> Column:
    """Like :func:`explode_variants`, but for constant rows, serialized as a single JSON literal."""
    json_literal = lit(json.dumps(list(rows)))
    return inline(
        from_json(json_literal, f"array<struct<{schema}>>", {"mode": "FAILFAST"})
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small constant DataFrame. Unlike ``createDataFrame``, starts no Python worker."""
    return spark.range(1, numPartitions=1).select(explode_literals(rows, schema))
