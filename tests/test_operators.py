"""Tests for sequential IDs, rounding, skewed joins and ranking."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, md5, when, xxhash64

from tests.support import (
    LARGE_SCALE_CONF,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)
from tillhouse.functions.money import rounded_ratio
from tillhouse.operators.joins import lookup
from tillhouse.operators.numbering import assign_sequential_ids
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.sources.scratch import Scratch


@pytest.mark.parametrize("order", [(), ("name",)])
def test_assigns_contiguous_ids_and_preserves_existing_keys(spark, order):
    existing_key = when(col("id") % 3 == 0, -col("id"))
    name = md5(col("id").cast("string"))
    df = spark.range(3000, numPartitions=7).select(
        name.alias("name"), existing_key.alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df, last_id = assign_sequential_ids(
            df, "key", Scratch(spark), after=10, order=order
        )

    new_keys = [key for _, key in collect_sorted_rows(result_df) if key > 0]
    assert (new_keys if order else sorted(new_keys)) == list(
        range(11, 2011)
    ) and last_id == 2010
    assert collect_sorted_rows(result_df.filter("key <= 0")) == collect_sorted_rows(
        df.dropna()
    )


@pytest.mark.parametrize(
    ("dividend", "divisor"),
    [
        ("0.01", "2"),
        ("-0.01", "2"),
        ("0.01", "-3"),
        ("4999999999999999.99", "1000000000000000000"),
    ],
)
def test_rounded_ratio_avoids_double_rounding(spark, dividend, divisor):
    numerator, denominator = (
        lit(text).cast("decimal(22,2)") for text in (dividend, divisor)
    )
    expected = (Decimal(dividend) / Decimal(divisor)).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    ratios_df = spark.range(1).select(
        rounded_ratio(numerator, denominator), rounded_ratio(numerator, lit(0))
    )
    assert tuple(ratios_df.first()) == (expected, None)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_splits_skewed_partitions_unlike_plain_join(spark, how):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(30000, numPartitions=8).select(
        skewed_key.alias("key"), xxhash64("id").alias("v")
    )
    lookup_df = spark.range(60000).groupBy((col("id") % 30000).alias("key")).count()
    with settings(spark, LARGE_SCALE_CONF):
        plain_join_df, skew_join_df = (
            joined_df.groupBy("key").agg(F.max(xxhash64(*joined_df.columns)))
            for joined_df in (
                skewed_df.join(lookup_df, "key", how),
                lookup(skewed_df, lookup_df, "key", how),
            )
        )
        assert "skew=true" in get_executed_plan(
            skew_join_df
        ) and "skew=true" not in get_executed_plan(plain_join_df)
        assert collect_sorted_rows(skew_join_df) == collect_sorted_rows(plain_join_df)


def test_top_n_per_group_applies_partial_limit_before_ranking(spark):
    df = spark.range(1000, numPartitions=4).withColumn("group", col("id") % 2)
    top_df = top_n_per_group(df, "group", 1, desc("id"))
    assert "Partial" in get_executed_plan(top_df) and collect_sorted_rows(top_df) == [
        (998, 0, 1),
        (999, 1, 1),
    ]
