"""Reference SQL for the partition jobs' output, over the source tables. File sizes are omitted."""

from tillhouse.plans.sql import SALES_CTE

PLACED_ROWS = """
SELECT *, record_type || strftime(row_date, '_P_%Y_%m') AS partition_name
FROM (
    SELECT 'ORDER' AS record_type, order_id AS record_id, order_id, order_date AS row_date
    FROM src_order
    UNION ALL
    SELECT 'RETURN', return_id, order_id, order_date FROM src_return JOIN src_order USING (order_id)
)"""

PARTITIONS_WITHOUT_SIZES = """
SELECT table_name || strftime(start_date, '_P_%Y_%m') AS partition_name, table_name, start_date,
       (start_date + INTERVAL 1 MONTH)::DATE AS end_date, start_date = DATE '2026-01-01' AS is_next,
       count(order_id) AS row_count
FROM (
    SELECT table_name, date_trunc('month', order_date)::DATE AS start_date, order_id
    FROM (SELECT 'ORDER' AS table_name, order_id FROM src_order
          UNION ALL SELECT 'ORDER_PRODUCT', order_id FROM src_order_product
          UNION ALL SELECT 'RETURN', order_id FROM src_return)
    JOIN src_order USING (order_id)
    UNION ALL SELECT unnest(['ORDER', 'ORDER_PRODUCT', 'RETURN']), DATE '2026-01-01', NULL
)
GROUP BY table_name, start_date"""

HEALTH_WITHOUT_SIZES = SALES_CTE + "\nUNION ALL ".join(
    f"""
SELECT '{name}' AS table_name, count(*) AS partition_count,
       coalesce(sum(size), 0)::BIGINT AS total_rows,
       coalesce(max(size), 0) AS largest_partition_rows
FROM (SELECT count(*) AS size FROM {from_clause} GROUP BY date_trunc('month', {date_column}))"""
    for name, from_clause, date_column in (
        ("orders", "src_order", "order_date"),
        ("returns", "src_return JOIN src_order USING (order_id)", "order_date"),
        ("fact_sales", "sale", "ship_date"),
        ("fact_return", "return_fact", "order_date"),
    )
)

ORDER_LOCATIONS = """
SELECT order_id, if(order_date < DATE '2014-01-01', 'archive', 'live') AS location,
       strftime(order_date, 'ORDER_P_%Y_%m') AS partition_name, order_date, order_priority,
       customer_id, tbl_last_dt
FROM src_order"""

PERIOD_SALES = f"""{SALES_CTE}
SELECT ship_date AS full_date, dayname(ship_date) AS day_of_week, count(*) AS sale_count,
       sum(sales)::DECIMAL(22,2) AS total_sales, sum(profit)::DECIMAL(22,2) AS total_profit
FROM sale WHERE ship_date >= DATE '2024-12-02' GROUP BY ship_date"""

SALES_HISTORY_LOCATIONS = f"""{SALES_CTE}
SELECT table_name, record_id, product_id,
       if(day < DATE '2014-01-01', 'archive', 'live') AS location,
       printf(pattern, year(day), month(day)) AS partition_name, sales, return_status, return_region
FROM (
    SELECT 'src_order_product' AS table_name, 'ORDER_PRODUCT_P_%d_%02d' AS pattern,
           order_date AS day, order_id AS record_id, product_id, sales, NULL AS return_status,
           NULL AS return_region
    FROM src_order_product JOIN src_order USING (order_id)
    UNION ALL
    SELECT 'src_return', 'RETURN_P_%d_%02d', order_date, return_id, NULL, NULL, return_status,
           return_region
    FROM src_return JOIN src_order USING (order_id)
    UNION ALL
    SELECT 'fact_sales', 'p_%d%02d', ship_date, order_id, product_id, sales, NULL, NULL FROM sale
    UNION ALL
    SELECT 'fact_return', 'p_%d%02d', order_date, return_id, NULL, NULL, return_status,
           return_region
    FROM return_fact
)"""
