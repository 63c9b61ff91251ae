"""Warehouse load jobs that read an order system export and return the data they stored.

Each job updates the warehouse in ``warehouse_dir``. If none is given, it creates a new warehouse
in the cluster's shared directory, which is useful for trial runs.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, zeroifnull

from tillhouse.clock import MERGE_TIME, SNAPSHOT_TIME
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.operators.frames import combine_aggregates, union_by_name
from tillhouse.operators.joins import lookup, shuffled
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import (
    CHANGES,
    CUSTOMER,
    LINE,
    ORDER,
    RETURN,
    SOURCE_TABLES,
    TRANSACTION_TABLES,
    Table,
)
from tillhouse.sources.scratch import new_output_path
from tillhouse.sources.store import Store
from tillhouse.warehouse import phases
from tillhouse.warehouse.change_feed import select_table_changes, row_identity_columns
from tillhouse.warehouse.dimensions import with_audit_columns, build_date_dimension
from tillhouse.warehouse.extract import Inputs, filter_after_watermark
from tillhouse.warehouse.load import LoadFailedError, LoadSafeguards, run_load
from tillhouse.warehouse.monitoring import compare_counts, count_rows, last_watermark
from tillhouse.warehouse.run_log import get_unloaded_tables, next_run
from tillhouse.warehouse.schema import (
    AUDIT_COLUMNS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_RETURN,
    FACT_RETURN,
    FACT_SALES,
    RUN_LOG,
    STAR_TABLES,
)
from tillhouse.warehouse.transform import SOURCE_BY_TARGET

CUSTOMER_DETAILS = (
    "customer_name",
    "country",
    "state",
    "city",
    "postal_code",
    "region",
)


def etl_full_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load the source tables into the star schema and return the denormalized sales."""
    inputs = Inputs(OrderSystem(spark, source_dir))
    warehouse = run_load(inputs, _place(spark, warehouse_dir), run_at)
    return denormalize_sales(warehouse).select(
        *("order_id", "product_id", "sales_key", "date_key", "customer_id", "region"),
        *("product_name", "category_name", "return_id"),
        *("quantity", "sales", "discount", "profit", "shipping_cost"),
    )


def etl_incremental_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = MERGE_TIME,
) -> DataFrame:
    """Load source rows and feed changes since the last successful run and return the sales.

    A new or partially loaded warehouse is first backfilled to the end of the export's load history:
    all customers and products, plus transactions timestamped up to its last successful run.
    """
    source = OrderSystem(spark, source_dir)
    warehouse_dir = _place(spark, warehouse_dir)
    if get_unloaded_tables(Store(spark, warehouse_dir), SOURCE_TABLES):
        watermark = last_watermark(spark, source_dir)
        run_load(Inputs(source, until=watermark), warehouse_dir, run_at)
    warehouse = run_load(
        Inputs(source, feed=source.read(CHANGES)), warehouse_dir, run_at
    )
    return denormalize_sales(warehouse).select(
        *("order_id", "product_id", "sales_key", "date_key", "customer_id", "region"),
        *("product_name", "return_id", "return_status", "quantity", "sales", "profit"),
    )


def etl_restart_after_failure(
    spark: SparkSession, source_dir: str, run_at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Simulate failure recovery on a new warehouse and report its state after each attempt.

    The first attempt fails between the dimension and fact commits. The second completes the load
    using only persisted state. The third finds no new data.
    """

    def inject_failure() -> None:
        raise InterruptedError("stopped on purpose to rehearse a restart")

    inputs = Inputs(OrderSystem(spark, source_dir))
    warehouse_dir = _place(spark, None)
    summaries = []
    for attempt, before_facts in enumerate([inject_failure, None, None], start=1):
        try:
            run_load(
                inputs, warehouse_dir, run_at, LoadSafeguards(before_facts=before_facts)
            )
        except LoadFailedError as error:
            if not isinstance(error.__cause__, InterruptedError):
                raise
        summaries.append(_summarize_attempt(attempt, Store(spark, warehouse_dir)))
    return union_by_name(summaries)


def etl_phased_run(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    stage_dir: str | None = None,
    run_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run extract, transform and load in sequence and return row counts per phase and table."""
    warehouse_dir = _place(spark, warehouse_dir)
    stage_dir = stage_dir or new_output_path(spark, "stage")
    phases.extract_phase(
        Inputs(OrderSystem(spark, source_dir)), warehouse_dir, stage_dir, run_at
    )
    phases.transform_phase(spark, warehouse_dir, stage_dir, run_at)
    phases.load_phase(spark, warehouse_dir, stage_dir)

    extracted, _ = phases.read_stage(spark, stage_dir, "extract")
    transformed, _ = phases.read_stage(spark, stage_dir, "transform")
    warehouse = Store(spark, warehouse_dir)
    outputs_by_phase = {
        "extract": extracted,
        "transform": {
            table: transformed.get(table, table.empty(spark)) for table in STAR_TABLES
        },
        "load": {table: warehouse.read(table) for table in STAR_TABLES},
    }
    return union_by_name(
        count_rows(tables).select(lit(phase).alias("phase"), "*")
        for phase, tables in outputs_by_phase.items()
    )


def cdc_extract(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Save and list the orders, order lines and returns changed since the last successful load."""
    source = OrderSystem(spark, source_dir)
    watermark = last_watermark(spark, source_dir)
    target = Store(spark, target_dir or new_output_path(spark, "changed-rows"))
    with target.transaction() as transaction:
        for table in TRANSACTION_TABLES:
            changed_df = filter_after_watermark(source.read(table), watermark)
            transaction.replace(table, changed_df.hint("rebalance"))
    return union_by_name(
        target.read(table).select(
            *row_identity_columns(table),
            "order_id",
            "tbl_last_dt",
            timestamp_ntz_literal(watermark).alias("watermark"),
        )
        for table in TRANSACTION_TABLES
    )


def build_dim_date(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Extend the date dimension to cover all order and ship dates, and return it."""
    source = OrderSystem(spark, source_dir)
    warehouse = Store(spark, _place(spark, warehouse_dir))
    date_dfs = source.read(ORDER).select("order_date"), source.read(LINE).select(
        "ship_date"
    )
    calendar_df = build_date_dimension(*date_dfs, run_at.date())
    new_dates_df = calendar_df.join(warehouse.read(DIM_DATE), "date_key", "left_anti")
    with warehouse.transaction() as transaction:
        transaction.append(
            DIM_DATE, with_audit_columns(new_dates_df, next_run(warehouse, run_at))
        )
    return warehouse.read(DIM_DATE).drop(*AUDIT_COLUMNS)


def upsert_dim_customer(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    loaded_at: datetime = SNAPSHOT_TIME,
    merged_at: datetime = MERGE_TIME,
) -> DataFrame:
    """Load the customer dimension, then upsert new and updated customers from the change feed."""
    dim_df = _load_and_merge(
        spark, source_dir, warehouse_dir, DIM_CUSTOMER, loaded_at, merged_at
    )
    return _select_with_audit_columns(dim_df, DIM_CUSTOMER, *CUSTOMER_DETAILS)


def upsert_dim_product(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    loaded_at: datetime = SNAPSHOT_TIME,
    merged_at: datetime = MERGE_TIME,
) -> DataFrame:
    """Load the product dimension, then upsert the feed's new, renamed or recategorized products."""
    dim_df = _load_and_merge(
        spark, source_dir, warehouse_dir, DIM_PRODUCT, loaded_at, merged_at
    )
    columns = (
        "product_name",
        "subcategory_id",
        "subcategory_name",
        "category_id",
        "category_name",
    )
    return _select_with_audit_columns(dim_df, DIM_PRODUCT, *columns)


def upsert_dim_return(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    loaded_at: datetime = SNAPSHOT_TIME,
    merged_at: datetime = MERGE_TIME,
) -> DataFrame:
    """Load the return dimension, then upsert the change feed's new returns and status updates."""
    dim_df = _load_and_merge(
        spark, source_dir, warehouse_dir, DIM_RETURN, loaded_at, merged_at
    )
    return _select_with_audit_columns(
        dim_df, DIM_RETURN, "return_status", "return_region", "order_id"
    )


def load_fact_return(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = SNAPSHOT_TIME,
    passes: int = 2,
) -> DataFrame:
    """Load the return fact table and its dimensions, skipping order lines, and return the facts.

    Each additional pass picks up changes made during the previous one and skips existing facts.
    """
    inputs = Inputs(OrderSystem(spark, source_dir), tables=(CUSTOMER, ORDER, RETURN))
    warehouse_dir = _place(spark, warehouse_dir)
    for _ in range(passes):
        run_load(inputs, warehouse_dir, run_at)
    facts_df = Store(spark, warehouse_dir).read(FACT_RETURN)
    customers_df = (
        Store(spark, warehouse_dir)
        .read(DIM_CUSTOMER)
        .select("customer_key", "customer_id")
    )
    return lookup(facts_df, customers_df, "customer_key").select(
        *(
            "return_id",
            "return_key",
            "order_id",
            "order_key",
            "customer_id",
            "customer_key",
        ),
        *("date_key", "return_status", "return_region"),
    )


def reconcile_counts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load the warehouse, then reconcile its row counts with the source to detect missing rows."""
    source = OrderSystem(spark, source_dir)
    return compare_counts(
        source, run_load(Inputs(source), _place(spark, warehouse_dir), run_at)
    )


def denormalize_sales(warehouse: Store) -> DataFrame:
    """Join the sales facts to the main attributes of their customer, product and latest return."""
    sales_df = warehouse.read(FACT_SALES)
    # Most sales have a null return_key, so exclude them from the join to returns.
    join_keys = ["return_key", "order_id"]
    has_return = isnotnull("return_key")
    returns_df = warehouse.read(DIM_RETURN).select(
        *join_keys, "return_id", "return_status"
    )
    returned_sales_df = lookup(
        sales_df.filter(has_return), shuffled(returns_df), join_keys, "left"
    )
    sales_df = union_by_name([returned_sales_df, sales_df.filter(~has_return)])
    columns_by_dimension = {
        DIM_CUSTOMER: ("customer_id", "region"),
        DIM_PRODUCT: ("product_name", "category_name"),
    }
    for dimension, columns in columns_by_dimension.items():
        key = dimension.surrogate_key
        sales_df = lookup(
            sales_df, warehouse.read(dimension).select(key, *columns), key, "left"
        )
    return sales_df


def _place(spark: SparkSession, warehouse_dir: str | None) -> str:
    return warehouse_dir or new_output_path(spark, "warehouse")


def _load_and_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    dimension: Table,
    loaded_at: datetime,
    merged_at: datetime,
) -> DataFrame:
    source = OrderSystem(spark, source_dir)
    warehouse_dir = _place(spark, warehouse_dir)
    run_load(
        Inputs(source, tables=[SOURCE_BY_TARGET[dimension]]), warehouse_dir, loaded_at
    )
    changes = select_table_changes([SOURCE_BY_TARGET[dimension]], source.read(CHANGES))
    warehouse = run_load(
        Inputs(source, tables=[], changes=changes), warehouse_dir, merged_at
    )
    return warehouse.read(dimension)


def _select_with_audit_columns(
    rows: DataFrame, dimension: Table, *columns: str
) -> DataFrame:
    keys = (*dimension.key, dimension.surrogate_key)
    return rows.select(*keys, *columns, "created_at", "updated_at")


def _summarize_attempt(attempt: int, warehouse: Store) -> DataFrame:
    log_df = warehouse.read(RUN_LOG).filter(col("run_id") == attempt)
    revenue = zeroifnull(total("sales")).cast(TOTAL_TYPE)
    return combine_aggregates(
        log_df.select(
            col("run_id").cast("int").alias("attempt"), "status", "records_loaded"
        ),
        warehouse.read(DIM_CUSTOMER).agg(count("*").alias("dim_customer_rows")),
        warehouse.read(FACT_SALES).agg(count("*").alias("fact_sales_rows")),
        warehouse.read(FACT_RETURN).agg(count("*").alias("fact_return_rows")),
        warehouse.read(FACT_SALES).agg(revenue.alias("total_sales")),
    )
