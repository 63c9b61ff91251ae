"""Global and per-group top-N operators that prune rows in each partition before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a leading 1-based ``position`` column.

    The limit is applied first, so the global window processes at most ``n`` rows.
    """
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, group_col: str, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``position`` within the group.

    Spark pushes the rank filter below the shuffle as a per-partition limit, so large groups are
    pruned before they reach the window.
    """
    position = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def argmax_label(label_col: str, value_col: str) -> Column:
    """Aggregate to the label with the highest value; ties go to the smallest label, nulls first."""
    return F.min(struct(-col(value_col), label_col))[label_col]


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols`` with nulls lowest."""
    other_cols = [name for name in df.columns if name not in (*key_cols, *version_cols)]
    latest = F.max(struct(*version_cols, *other_cols)).alias("latest")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "latest.*")
