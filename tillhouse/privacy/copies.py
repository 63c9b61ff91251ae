"""Shareable table copies and exports with sensitive columns masked."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.mart import Location, open_mart
from tillhouse.privacy.policy import (
    FINANCIAL_COLUMNS,
    CONTACT_COLUMNS,
    ROLE_MASKS,
    get_default_masks,
    mask_columns,
    mask_for_role,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.csv import read_csv, write_csv
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import CUSTOMER, FORMS, LINE
from tillhouse.sources.scratch import Scratch, new_output_path

NAME_LEVELS = {
    "name_partial": "name",
    "name_full": "name_full",
    "name_show_last": "name_show_last",
}


def role_folder(role: str) -> str:
    """Return a role's export directory name, so that access can be granted per directory."""
    return role.lower().replace(" ", "_")


def masked_customer_export(
    spark: SparkSession, location: Location, export_dir: str | None = None
) -> DataFrame:
    """Export the sales per customer as CSV for each role; return what the files hold."""
    export_dir = export_dir or new_output_path(spark, "customer-export")
    totals = (
        open_mart(spark, location)
        .customer_totals()
        .select(
            *("customer_id", "customer_name", "postal_code", "region"),
            col("lines").alias("sale_count"),
            col("sales").cast(TOTAL_TYPE).alias("total_sales"),
            col("profit").cast(TOTAL_TYPE).alias("total_profit"),
        )
    )
    role_dirs = {role: f"{export_dir}/{role_folder(role)}" for role in ROLE_MASKS}
    with Scratch(spark) as scratch:
        totals = scratch.save(totals)
        export_tasks = {
            role: partial(write_csv, mask_for_role(totals, role), path)
            for role, path in role_dirs.items()
        }
        run_concurrently(spark, export_tasks)
    return union_by_name(
        read_csv(spark, path, totals.schema).select(lit(role).alias("user_role"), "*")
        for role, path in role_dirs.items()
    )


def mask_customer_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers with masked postal codes and names masked at each of the three levels."""
    customers = OrderSystem(spark, source_dir).read(CUSTOMER)
    customers = customers.withColumns(dict.fromkeys(NAME_LEVELS, col("customer_name")))
    masked = mask_columns(customers, get_default_masks(CUSTOMER) | NAME_LEVELS)
    return masked.select("customer_id", *NAME_LEVELS, "postal_code", "city", "region")


def mask_contact_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the masked phone, email, credit card and SSN fields of each order form."""
    forms = (
        OrderSystem(spark, source_dir).read(FORMS).filter(col("form_kind") == "order")
    )
    return (
        mask_columns(forms, get_default_masks(FORMS))
        .select("entry_id", *CONTACT_COLUMNS)
        .distinct()
    )


def mask_line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines with their financial columns masked."""
    lines = OrderSystem(spark, source_dir).read(LINE)
    return mask_columns(lines, get_default_masks(LINE)).select(
        *LINE.key, "quantity", *FINANCIAL_COLUMNS
    )
