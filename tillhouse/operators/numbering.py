"""Gapless sequential ids without a global window, which would move all rows to one partition."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tillhouse.sources.scratch import Scratch


class NumberingResult(NamedTuple):
    """The rows with all ids populated, and the highest id assigned so far."""

    rows: DataFrame
    last: int


def assign_sequential_ids(
    df: DataFrame,
    id_col: str,
    scratch: Scratch,
    after: int = 0,
    order: Sequence[str] = (),
    codec: str | None = None,
) -> NumberingResult:
    """Assign the ids ``after + 1``, ``after + 2``, ... to rows with no value in ``id_col``.

    Each partition is numbered independently and the result is materialized, so task retries cannot
    change the ids. Per-partition counts then give the offsets that produce a single sequence. If
    ``order`` defines a total order, ids increase in that order regardless of input partitioning.
    Without ``order``, rows are numbered in their existing partitions, with no shuffle or sort.
    """
    if id_col not in df.columns:
        df = df.withColumn(id_col, lit(None).cast("bigint"))
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The counter increments only when evaluated, so rows that already have an id leave no gap.
    serial = when(col(id_col).isNull(), monotonically_increasing_id())
    indexed_df = df.withColumns({"_task": spark_partition_id(), "_serial": serial})
    staged_df = scratch.save(indexed_df, codec=codec)
    partition_stats_df = (
        staged_df.filter(col(id_col).isNull())
        .groupBy("_task")
        .agg(F.min("_serial"), count("*"))
    )

    offsets, last_id = {}, after
    for partition_id, first_serial, row_count in sorted(partition_stats_df.collect()):
        offsets[partition_id] = last_id + 1 - first_serial
        last_id += row_count
    offset_list = [
        offsets.get(partition_id) for partition_id in range(max(offsets, default=0) + 1)
    ]
    offset = get(from_json(lit(json.dumps(offset_list)), "array<bigint>"), col("_task"))

    numbered_df = staged_df.withColumn(
        id_col, coalesce(id_col, col("_serial") + offset)
    )
    return NumberingResult(numbered_df.drop("_task", "_serial"), last_id)
