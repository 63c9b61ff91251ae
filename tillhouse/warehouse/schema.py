"""Warehouse table definitions: the star schema and its supporting ETL tables."""

from dataclasses import replace

from tillhouse.sources.schemas import LINE, TIMESTAMP_TYPE, Table, string_columns

# The source version of a row. The latest timestamp takes precedence, then the highest change ID.
# Rows read from a source table have no change ID, so ties resolve in favor of the change feed.
VERSION_COLUMNS = {"tbl_last_dt": TIMESTAMP_TYPE, "change_id": "bigint"}
# When the row was created and last updated, and the run that last wrote it.
AUDIT_COLUMNS = {
    "created_at": TIMESTAMP_TYPE,
    "updated_at": TIMESTAMP_TYPE,
    "run_id": "bigint",
}

DIM_DATE = Table(
    "dim_date",
    key=("date_key",),
    columns={
        "date_key": "int",
        "full_date": "date",
        **dict.fromkeys(("year", "quarter", "month", "day", "week"), "int"),
        **string_columns("month_name", "day_of_week"),
        **AUDIT_COLUMNS,
    },
)
DIM_CUSTOMER = Table(
    "dim_customer",
    key=("customer_id",),
    surrogate_key="customer_key",
    columns={
        "customer_key": "bigint",
        **string_columns(
            "customer_id", "customer_name", "country", "state", "city", "postal_code"
        ),
        **string_columns("market", "region", "segment_name"),
        **VERSION_COLUMNS,
        **AUDIT_COLUMNS,
    },
)
DIM_PRODUCT = Table(
    "dim_product",
    key=("product_id",),
    surrogate_key="product_key",
    columns={
        "product_key": "bigint",
        **string_columns(
            "product_id", "product_name", "subcategory_id", "subcategory_name"
        ),
        **string_columns("category_id", "category_name"),
        **VERSION_COLUMNS,
        **AUDIT_COLUMNS,
    },
)
DIM_RETURN = Table(
    "dim_return",
    key=("return_id",),
    surrogate_key="return_key",
    columns={
        "return_key": "bigint",
        **string_columns("return_id", "return_status", "return_region", "order_id"),
        **VERSION_COLUMNS,
        **AUDIT_COLUMNS,
    },
)

# All orders loaded so far, so a changed order line can be joined to an unchanged order.
ORDER_HEADER = Table(
    "order_header",
    key=("order_id",),
    surrogate_key="order_key",
    columns={
        "order_key": "bigint",
        "order_id": "string",
        "order_date": "date",
        **string_columns("order_priority", "customer_id"),
        **VERSION_COLUMNS,
        **AUDIT_COLUMNS,
    },
    month_of="order_date",
)

# One row per order line, dated by ship_date. return_key is the order's latest return, if any.
FACT_SALES = Table(
    "fact_sales",
    key=LINE.key,
    surrogate_key="sales_key",
    columns={
        **dict.fromkeys(
            ("sales_key", "order_key", "customer_key", "product_key"), "bigint"
        ),
        "date_key": "int",
        "return_key": "bigint",
        **{name: LINE.columns[name] for name in LINE.business_columns},
        "order_priority": "string",
        **VERSION_COLUMNS,
        **AUDIT_COLUMNS,
    },
    month_of="ship_date",
)

# One row per return, dated by order_date. Joins to fact_sales on order_key.
FACT_RETURN = Table(
    "fact_return",
    key=("return_id",),
    surrogate_key="return_key",
    columns={
        **dict.fromkeys(("return_key", "order_key", "customer_key"), "bigint"),
        "date_key": "int",
        **string_columns("return_id", "order_id", "return_status", "return_region"),
        "order_date": "date",
        **AUDIT_COLUMNS,
    },
    month_of="order_date",
)

# Orphaned order lines and returns are quarantined with a reason until their parent row arrives.
HELD_LINES, HELD_RETURNS = (
    replace(
        fact, name=name, columns={**fact.columns, "reason": "string"}, month_of=None
    )
    for name, fact in (
        ("quarantine_lines", FACT_SALES),
        ("quarantine_returns", FACT_RETURN),
    )
)

# Changes that violate the order system's constraints. They are stored but never applied.
SKIPPED_CHANGES = Table(
    "quarantine_changes",
    key=("change_id", "table_name"),
    columns={**VERSION_COLUMNS, **string_columns("table_name", "reason", "row_json")},
)

# One row per run. The last three columns form the checkpoint that the next run resumes from.
RUN_LOG = Table(
    "etl_log",
    key=("run_id",),
    columns={
        "run_id": "bigint",
        "run_timestamp": TIMESTAMP_TYPE,
        **string_columns("status", "phase"),
        **dict.fromkeys(
            ("records_extracted", "records_transformed", "records_loaded"), "bigint"
        ),
        "error_message": "string",
        "issues": "map<string,bigint>",
        "read_until": f"map<string,{TIMESTAMP_TYPE}>",
        "last_change_id": "bigint",
        "loaded_tables": "array<string>",
    },
)

DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, DIM_RETURN)
FACTS = (FACT_SALES, FACT_RETURN)
STAR_TABLES = (*DIMENSIONS, *FACTS)
QUARANTINE_BY_FACT = {FACT_SALES: HELD_LINES, FACT_RETURN: HELD_RETURNS}
WAREHOUSE_TABLES = (
    *STAR_TABLES,
    ORDER_HEADER,
    HELD_LINES,
    HELD_RETURNS,
    SKIPPED_CHANGES,
    RUN_LOG,
)
