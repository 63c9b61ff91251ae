"""SQL equivalents of the streaming jobs' final results, over the source tables and full feed."""

from tillhouse.plans.sql import cast_money
from tillhouse.sources.schemas import CHANGE_COLUMNS, CUSTOMER, LINE
from tillhouse.warehouse.sql import WATERMARK, latest_versions_sql, latest_sales_sql

LANDED_CHANGES = "\nUNION ".join(
    f"""SELECT change_id, '{table.name}' AS table_name, {column}.{table.key[0]} AS record_id,
       {"line_row.product_id" if table is LINE else "NULL::VARCHAR"} AS product_id, tbl_last_dt
FROM src_changes WHERE {column} IS NOT NULL AND tbl_last_dt > {WATERMARK}"""
    for table, column in CHANGE_COLUMNS.items()
)

CURRENT_CUSTOMERS_WITHOUT_KEYS = f"""
SELECT customer_id, customer_name, country, state, city, postal_code, region, tbl_last_dt, change_id
FROM {latest_versions_sql(CUSTOMER)}"""

SYNCED_MONTHLY_SALES = f"""
SELECT region, year(ship_date)::INT AS year, month(ship_date)::INT AS month, count(*) AS sale_count,
       {cast_money("sum(sales)")} AS total_sales, {cast_money("sum(profit)")} AS total_profit,
       count(return_id) AS returned_sales
FROM {latest_sales_sql()}
GROUP BY ALL"""
