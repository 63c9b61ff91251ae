"""End-to-end ingestion of uploads and forms into the order system and then the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.intake.forms import LineFormLoader, OrderFormLoader, ReturnFormLoader
from tillhouse.intake.uploads import OrderUploadLoader, ReturnUploadLoader
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import candidates, with_match_flag, lookup, shuffled
from tillhouse.sources.order_system import OrderSystem, open_working_copy
from tillhouse.sources.schemas import Table
from tillhouse.sources.scratch import new_output_path
from tillhouse.sources.store import Store
from tillhouse.warehouse.extract import Inputs
from tillhouse.warehouse.load import run_load
from tillhouse.warehouse.schema import DIM_CUSTOMER, FACT_SALES, FACTS

# Each loader sees earlier loaders' writes, so a return can reference an order in the same batch.
INTAKES = (
    OrderUploadLoader,
    ReturnUploadLoader,
    OrderFormLoader,
    LineFormLoader,
    ReturnFormLoader,
)

# Property key for the baseline warehouse version, recorded before the first intake.
BEFORE_INTAKE = "version_before_intake"


def intake_to_warehouse(
    spark: SparkSession,
    source_dir: str,
    copy_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Ingest all uploads and forms, run one incremental load, and aggregate the facts by order.

    The first run starts with a baseline warehouse load from the source. ``new_sales`` and
    ``new_returns`` count facts missing from that baseline, including previously orphaned records
    whose order has since arrived. Reruns on the same directories ingest only new submissions.
    """
    warehouse = Store(spark, warehouse_dir or new_output_path(spark, "warehouse"))
    if BEFORE_INTAKE not in warehouse.properties:
        warehouse = run_load(Inputs(OrderSystem(spark, source_dir)), warehouse.root)
        with warehouse.transaction() as transaction:
            transaction.properties[BEFORE_INTAKE] = warehouse.version

    copy_dir = open_working_copy(spark, source_dir, copy_dir).root
    for loader_cls in INTAKES:
        loader_cls(spark, source_dir, copy_dir).run()
    warehouse = run_load(Inputs(OrderSystem(spark, copy_dir)), warehouse.root)
    earlier = Store(spark, warehouse.root, warehouse.properties[BEFORE_INTAKE])
    return _aggregate_facts_by_order(warehouse, earlier)


def _aggregate_facts_by_order(warehouse: Store, earlier: Store) -> DataFrame:
    facts = union_by_name(
        _flag_existing_facts(fact, warehouse, earlier).withColumn(
            "is_sale", lit(fact is FACT_SALES)
        )
        for fact in FACTS
    )
    is_sale, is_new = col("is_sale"), ~col("old")
    orders = facts.groupBy("order_id", "customer_key").agg(
        count_if(is_sale).alias("sale_count"),
        count_if(is_sale & is_new).alias("new_sales"),
        zeroifnull(total("sales")).cast(TOTAL_TYPE).alias("total_sales"),
        zeroifnull(total("profit")).cast(TOTAL_TYPE).alias("total_profit"),
        count_if(~is_sale).alias("return_count"),
        count_if(~is_sale & is_new).alias("new_returns"),
    )
    customers = shuffled(
        warehouse.read(DIM_CUSTOMER).select("customer_key", "customer_id")
    )
    metric_cols = orders.drop("order_id", "customer_key").columns
    return lookup(orders, customers, "customer_key").select(
        "order_id", "customer_id", *metric_cols
    )


def _flag_existing_facts(fact: Table, warehouse: Store, earlier: Store) -> DataFrame:
    """Flag facts present in ``earlier`` as ``old``. Only folders written since need a lookup."""
    current_folders = set(warehouse.folders(fact))
    earlier_folders = set(earlier.folders(fact))
    unchanged = warehouse.located(
        fact, sorted(current_folders & earlier_folders)
    ).withColumn("old", lit(True))
    newly_written = warehouse.located(fact, sorted(current_folders - earlier_folders))
    existing = shuffled(
        candidates(earlier.read(fact), newly_written, fact.surrogate_key)
    )
    return union_by_name(
        [unchanged, with_match_flag(newly_written, existing, fact.identity, "old")]
    )
