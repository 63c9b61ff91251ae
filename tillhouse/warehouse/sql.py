"""Reference SQL that computes the results of the warehouse jobs from the source tables.

Queries named ``..._WITHOUT_KEYS`` omit surrogate keys whose values are arbitrary.
"""

from tillhouse.plans.sql import SALES_CTE, cast_money
from tillhouse.sources.schemas import (
    CHANGE_COLUMNS,
    CUSTOMER,
    LINE,
    ORDER,
    PRODUCT,
    RETURN,
    SOURCE_TABLES,
    TRANSACTION_TABLES,
    Table,
)

WATERMARK = """(
    SELECT coalesce(max(run_timestamp), TIMESTAMP '1900-01-01')
    FROM etl_log WHERE status = 'SUCCESS'
)"""


def latest_versions_sql(table: Table, change_filter: str = "true") -> str:
    """Build a subquery for the latest row per key, applying changes matching ``change_filter``."""
    required_columns = [
        name for name in table.business_columns if name not in table.optional
    ]
    key = ", ".join(table.key)
    return f"""(
    SELECT *, bool_or(change_id IS NULL) OVER (PARTITION BY {key}) AS in_source
    FROM (
        SELECT {", ".join(table.business_columns)}, tbl_last_dt, NULL::BIGINT AS change_id
        FROM {table.name}
        UNION ALL
        SELECT unnest({CHANGE_COLUMNS[table]}), tbl_last_dt, change_id
        FROM src_changes WHERE {change_filter}
    )
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in required_columns)}
    QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY tbl_last_dt DESC, change_id DESC NULLS LAST) = 1
)"""


def _latest_returns(returns: str) -> str:
    return f"""(
    FROM {returns}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY tbl_last_dt DESC, return_id DESC) = 1
)"""


def latest_sales_sql(change_filter: str = "true") -> str:
    """Build a FROM clause of sales from the latest row versions and each order's latest return."""
    return f"""{latest_versions_sql(LINE, change_filter)}
JOIN {latest_versions_sql(ORDER, change_filter)} USING (order_id)
JOIN {latest_versions_sql(CUSTOMER, change_filter)} USING (customer_id)
JOIN {latest_versions_sql(PRODUCT, change_filter)} USING (product_id)
LEFT JOIN {_latest_returns(latest_versions_sql(RETURN, change_filter))} USING (order_id)"""


def _dimension_sql(table: Table, key: str, columns: str, joins: str = "") -> str:
    return f"""
SELECT {table.key[0]}, row_number() OVER (ORDER BY NOT in_source, {table.key[0]}) AS {key},
       {columns},
       if(in_source, TIMESTAMP '2025-12-15', TIMESTAMP '2026-01-15') AS created_at,
       if(change_id IS NULL, TIMESTAMP '2025-12-15', TIMESTAMP '2026-01-15') AS updated_at
FROM {latest_versions_sql(table)} {joins}"""


def _date_key(day: str) -> str:
    return f"strftime({day}, '%Y%m%d')::INT AS date_key"


LOADED_SALES_WITHOUT_KEYS = f"""{SALES_CTE}
SELECT order_id, product_id, {_date_key("ship_date")}, customer_id, region, product_name,
       category_name, return_id, quantity, sales, discount, profit, shipping_cost
FROM sale LEFT JOIN {_latest_returns("src_return")} USING (order_id)"""

MERGED_SALES_WITHOUT_KEYS = f"""
SELECT order_id, product_id, {_date_key("ship_date")}, customer_id, region, product_name,
       return_id, return_status, quantity, sales, profit
FROM {latest_sales_sql(f"tbl_last_dt > {WATERMARK}")}"""

RETURN_FACTS_WITHOUT_KEYS = f"""{SALES_CTE}
SELECT return_id, order_id, customer_id, {_date_key("order_date")}, return_status, return_region
FROM return_fact"""

RESTART_ATTEMPTS = f"""{SALES_CTE}
SELECT attempt, if(attempt = 1, 'FAILED', 'SUCCESS') AS status,
       (SELECT count(*) FROM sale WHERE attempt = 2) AS records_loaded,
       (SELECT count(*) FROM src_customer) AS dim_customer_rows,
       (SELECT count(*) FROM sale WHERE attempt > 1) AS fact_sales_rows,
       (SELECT count(*) FROM return_fact WHERE attempt > 1) AS fact_return_rows,
       {cast_money("coalesce((SELECT sum(sales) FROM sale WHERE attempt > 1), 0)")} AS total_sales
FROM (VALUES (1), (2), (3)) attempts(attempt)"""

CALENDAR = f"""
SELECT {_date_key("moment")}, moment::DATE AS full_date, year(moment)::INT AS year,
       quarter(moment)::INT AS quarter, month(moment)::INT AS month, day(moment)::INT AS day,
       week(moment)::INT AS week, monthname(moment) AS month_name, dayname(moment) AS day_of_week
FROM (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS moment
    FROM (
        SELECT order_date AS day FROM src_order
        UNION ALL SELECT ship_date FROM src_order_product WHERE EXISTS (FROM src_order)
        UNION ALL SELECT unnest([DATE '2020-01-01', DATE '2025-12-15'])
                  WHERE NOT EXISTS (FROM src_order)
    )
)"""

RECORD_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {table.name}"
    for table in SOURCE_TABLES
)

PHASE_COUNTS = f"""{SALES_CTE}, star AS (
    SELECT 'dim_date', count(*) FROM ({CALENDAR})
    UNION ALL SELECT 'dim_customer', count(*) FROM src_customer
    UNION ALL SELECT 'dim_product', count(*) FROM src_product
    UNION ALL SELECT 'dim_return', count(*) FROM src_return
    UNION ALL SELECT 'fact_sales', count(*) FROM sale
    UNION ALL SELECT 'fact_return', count(*) FROM return_fact
)
SELECT 'extract' AS phase, * FROM ({RECORD_COUNTS})
UNION ALL SELECT 'transform', * FROM star
UNION ALL SELECT 'load', * FROM star"""

CHANGED_ROWS = f"""
SELECT *, {WATERMARK} AS watermark
FROM (
    SELECT 'src_order' AS table_name, order_id AS record_id, NULL::VARCHAR AS product_id, order_id,
           tbl_last_dt
    FROM src_order
    UNION ALL
    SELECT 'src_order_product', order_id, product_id, order_id, tbl_last_dt FROM src_order_product
    UNION ALL SELECT 'src_return', return_id, NULL, order_id, tbl_last_dt FROM src_return
)
WHERE tbl_last_dt > {WATERMARK}"""

MERGED_CUSTOMERS = _dimension_sql(
    CUSTOMER, "customer_key", "customer_name, country, state, city, postal_code, region"
)
MERGED_PRODUCTS = _dimension_sql(
    PRODUCT,
    "product_key",
    "product_name, subcategory_id, subcategory_name, category_id, category_name",
    "LEFT JOIN src_subcategory USING (subcategory_id) LEFT JOIN src_category USING (category_id)",
)
MERGED_RETURNS = _dimension_sql(
    RETURN, "return_key", "return_status, return_region, order_id"
)

RECONCILED_COUNTS = f"""{SALES_CTE}
SELECT *, source_rows - warehouse_rows AS difference,
       if(difference = 0, 'MATCH', 'MISMATCH') AS verdict
FROM (
    SELECT 'src_customer' AS source_table, 'dim_customer' AS warehouse_table,
           count(*) AS source_rows, count(*) AS warehouse_rows
    FROM src_customer
    UNION ALL SELECT 'src_product', 'dim_product', count(*), count(*) FROM src_product
    UNION ALL SELECT 'src_order_product', 'fact_sales', count(*), (SELECT count(*) FROM sale)
              FROM src_order_product
    UNION ALL SELECT 'src_return', 'fact_return', count(*), (SELECT count(*) FROM return_fact)
              FROM src_return
)"""

CHANGES_LAST_24H = "\nUNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, count(*) AS changed_rows
FROM {table.name} WHERE tbl_last_dt > TIMESTAMP '2025-12-14'"""
    for table in TRANSACTION_TABLES
)

LOAD_STATUS = f"""
SELECT count(*) AS success_count, max(run_timestamp) AS last_success,
       date_sub('hour', last_success, TIMESTAMP '2025-12-15') AS hours_since,
       if(count(*) = 0, 'FULL', 'INCREMENTAL') AS next_load_mode, {WATERMARK} AS watermark
FROM etl_log WHERE status = 'SUCCESS'"""

LATEST_RUNS = """
SELECT run_id, (row_number() OVER (ORDER BY run_timestamp DESC, run_id DESC))::INT AS position,
       run_timestamp, status, records_extracted
FROM etl_log QUALIFY position <= 10"""
