"""Tables partitioned by month. Partitions are created on first write, so any date is accepted."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, xxhash64

from tillhouse.functions.dates import weekday_name
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import candidates, lookup
from tillhouse.plans import measures as m
from tillhouse.plans.mart import SourceMart
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import CUSTOMER, LINE, ORDER, PRODUCT, RETURN, Table
from tillhouse.sources.scratch import new_output_path
from tillhouse.sources.store import Store, archive_table_for
from tillhouse.warehouse.monitoring import count_rows


def _define_fact_table(name: str, source: Table, month_of: str) -> Table:
    columns = {column: source.columns[column] for column in source.business_columns}
    columns |= {"customer_id": "string", month_of: "date"}
    return Table(name, source.key, columns, month_of=month_of)


ORDERS = Table("orders", ORDER.key, ORDER.columns, month_of="order_date")
ORDER_LINES = Table(
    "order_lines",
    LINE.key,
    {**LINE.columns, "order_date": "date"},
    month_of="order_date",
)
RETURNS = Table(
    "returns",
    RETURN.key,
    {**RETURN.columns, "return_date": "date"},
    month_of="return_date",
)
# Sales and return facts keyed by their source ids, for date range queries without a warehouse.
SALES = _define_fact_table("fact_sales", LINE, month_of="ship_date")
RETURN_FACTS = _define_fact_table("fact_return", RETURN, month_of="order_date")

# The upstream source tables of each partitioned table.
MADE_FROM = {
    ORDERS: (ORDER,),
    ORDER_LINES: (LINE, ORDER),
    RETURNS: (RETURN, ORDER),
    SALES: (LINE, ORDER, CUSTOMER, PRODUCT),
    RETURN_FACTS: (RETURN, ORDER, CUSTOMER),
}

# Partition name prefix per table, as in ORDER_P_2012_06. Fact tables use the form p_201206.
PARTITION_LABELS = {ORDERS: "ORDER", ORDER_LINES: "ORDER_PRODUCT", RETURNS: "RETURN"}


class RowCountMismatchError(Exception):
    """Raised when a stored table's row count differs from its source's."""


def partition_name(table: Table) -> Column:
    """Return a row's partition name, derived from its directory rather than its date column."""
    pattern = (
        f"{PARTITION_LABELS[table]}_P_%d_%02d"
        if table in PARTITION_LABELS
        else "p_%d%02d"
    )
    return format_string(pattern, "year", "month").alias("partition_name")


def filter_by_months(rows: DataFrame, months: Iterable[date]) -> DataFrame:
    """Filter a monthly table to the given months, pruning all other partitions."""
    return rows.filter(
        _month_number().isin([month.year * 12 + month.month for month in months])
    )


def filter_by_date_range(
    rows: DataFrame, date_column: str, start: date, end: date | None = None
) -> DataFrame:
    """Filter a monthly table to dates from ``start`` to ``end``, inclusive.

    A date filter alone would scan every partition, so the partition columns are filtered too.
    """
    rows = rows.filter(
        (_month_number() >= start.year * 12 + start.month) & (col(date_column) >= start)
    )
    if end is not None:
        rows = rows.filter(
            (_month_number() <= end.year * 12 + end.month) & (col(date_column) <= end)
        )
    return rows


def write_monthly_partitions(
    spark: SparkSession, source_dir: str, store_dir: str | None, tables: Sequence[Table]
) -> Store:
    """Write the tables that are new or whose source tables have changed, in a single commit.

    Every insert, update or delete changes a source table's row count or last-modified timestamps,
    so scanning one column is enough to detect changes.
    """
    store = Store(spark, store_dir or new_output_path(spark, "monthly"))
    source = OrderSystem(spark, source_dir)
    timestamp_checksum = F.sum(xxhash64("tbl_last_dt").cast("decimal(28,0)"))
    fingerprints_df = union_by_name(
        source.read(upstream).agg(
            lit(upstream.name).alias("name"), xxhash64(count("*"), timestamp_checksum)
        )
        for upstream in {upstream for table in tables for upstream in MADE_FROM[table]}
    )
    fingerprints = dict(fingerprints_df.collect())
    upstream_fingerprints = {
        table: [fingerprints[upstream.name] for upstream in MADE_FROM[table]]
        for table in tables
    }
    if stale_tables := [
        table
        for table in tables
        if store.properties.get(table.name) != upstream_fingerprints[table]
    ]:
        with store.transaction() as transaction:
            for table in stale_tables:
                transaction.replace(table, _read_active_rows(source, store, table))
                transaction.properties[table.name] = upstream_fingerprints[table]
    return store


def verify_row_counts(
    source: OrderSystem, store: Store, tables: Sequence[Table]
) -> None:
    """Raise :class:`RowCountMismatchError` unless each table has the expected row count."""
    expected_counts = count_rows(
        {table: _read_active_rows(source, store, table) for table in tables}
    )
    actual_counts = count_rows({table: store.read(table) for table in tables})
    counts = union_by_name(
        [expected_counts.toDF("table", "due"), actual_counts.toDF("table", "stored")]
    )
    for name, expected, actual in (
        counts.groupBy("table").sum("due", "stored").collect()
    ):
        if expected != actual:
            raise RowCountMismatchError(
                f"{name} has {actual} rows instead of {expected}"
            )


def partition_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write orders and returns partitioned by order month, and list each stored row's partition.

    Returns with no matching order have no month and are excluded.
    """
    tables = (ORDERS, RETURNS)
    store = write_monthly_partitions(spark, source_dir, store_dir, tables)
    verify_row_counts(OrderSystem(spark, source_dir), store, tables)
    return union_by_name(
        store.read(table).select(
            lit(PARTITION_LABELS[table]).alias("record_type"),
            col(table.key[0]).alias("record_id"),
            "order_id",
            col(table.month_of).alias("row_date"),
            partition_name(table),
        )
        for table in tables
    )


def partitioned_period_sales(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    start: date = date(2024, 12, 2),
    end: date | None = None,
) -> DataFrame:
    """Report daily sales for a date range, reading only the partitions that overlap it.

    All sales are first written partitioned by ship month, unless the table is already up to date.
    """
    store = write_monthly_partitions(spark, source_dir, store_dir, [SALES])
    return period_sales(store.read(SALES), start, end)


def period_sales(sales: DataFrame, start: date, end: date | None = None) -> DataFrame:
    """Return daily sales and profit for a date range, from any sales table partitioned by month."""
    sales_by_day = filter_by_date_range(sales, "ship_date", start, end).groupBy(
        col("ship_date").alias("full_date")
    )
    totals = sales_by_day.agg(
        count("*").alias("sale_count"), m.total_sales(), m.total_profit()
    )
    weekday = weekday_name("full_date").alias("day_of_week")
    return totals.select(
        "full_date", weekday, "sale_count", "total_sales", "total_profit"
    )


def _month_number() -> Column:
    return col("year") * 12 + col("month")


def _read_active_rows(source: OrderSystem, store: Store, table: Table) -> DataFrame:
    """Read a table's source rows, excluding those that were archived and dropped."""
    key_columns = list(table.key)
    dropped_df = store.read(archive_table_for(table)).join(
        store.read(table), key_columns, "left_anti"
    )
    return _read_source_rows(source, table).join(dropped_df, key_columns, "left_anti")


def _read_source_rows(source: OrderSystem, table: Table) -> DataFrame:
    if table is SALES:
        return SourceMart(source).sales("customer_id")
    if table is RETURN_FACTS:
        return SourceMart(source).return_facts()
    orders = source.read(ORDER)
    if table is ORDERS:
        return orders
    order_dates = orders.select("order_id", col("order_date").alias(table.month_of))
    source_df = source.read(MADE_FROM[table][0])
    if table is RETURNS:
        order_dates = candidates(order_dates, source_df, "order_id")
    return lookup(source_df, order_dates, "order_id")
