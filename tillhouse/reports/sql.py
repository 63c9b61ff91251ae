"""Reference SQL queries that define each report's expected output from the source tables."""

from tillhouse.plans.sql import (
    SALES_CTE,
    masked_name,
    cast_money,
    rounded_divide,
    percentage,
)

_COUNT = "count(*) AS sale_count"
_BUYERS = "count(DISTINCT customer_id) AS unique_customers"
_SALES = f"{cast_money('sum(sales)')} AS total_sales"
_PROFIT = f"{cast_money('sum(profit)')} AS total_profit"
_SHIPPING = f"{cast_money('sum(shipping_cost)')} AS total_shipping"
_UNITS = "sum(quantity)::BIGINT AS total_units"
_MARGIN = f"{rounded_divide('100 * sum(profit)', 'sum(sales)')} AS profit_margin_pct"
_SHORT_MARGIN = (
    f"{rounded_divide('100 * sum(profit)', 'sum(sales)', 1)} AS profit_margin_pct"
)
_RETURN_RATE = f"""count(*) FILTER (returned) AS returned_sales,
       {rounded_divide("100 * count(*) FILTER (returned)", "count(*)")} AS return_rate_pct"""
_CYCLES = """cycles AS (
    SELECT *, 'weekday' AS cycle, isodow(ship_date)::INT AS slot FROM sale
    UNION ALL SELECT *, 'day_of_month', day(ship_date)::INT FROM sale
    UNION ALL SELECT *, 'month', month FROM sale
)"""


def _row_number_sql(order: str, partition_by: str = "") -> str:
    partition_clause = f"PARTITION BY {partition_by} " if partition_by else ""
    return f"(row_number() OVER ({partition_clause}ORDER BY {order}))::INT AS position"


SALES_TOTALS = f"""{SALES_CTE}
SELECT {_SALES}, {_COUNT}, avg(sales) AS avg_sale,
       min(ship_date) AS earliest_date, max(ship_date) AS latest_date,
       count(DISTINCT ship_date) AS days_with_data,
       (max(ship_date) - min(ship_date))::INT AS days_of_data
FROM sale"""

YEAR_COVERAGE = f"""{SALES_CTE}
SELECT year, count(sales) AS sale_count, min(ship_date) AS first_date, max(ship_date) AS last_date,
       {_SALES}, {_UNITS}
FROM sale FULL JOIN (VALUES (2014), (2020), (2025)) asked(year) USING (year)
GROUP BY year"""

WAREHOUSE_OVERVIEW = f"""{SALES_CTE}
SELECT 'Sales Records' AS metric, count(*)::VARCHAR AS metric_value FROM sale
UNION ALL SELECT 'Return Records', count(*)::VARCHAR FROM return_fact
UNION ALL SELECT 'Total Customers', count(DISTINCT customer_id)::VARCHAR FROM sale
UNION ALL SELECT 'Total Products', count(DISTINCT product_id)::VARCHAR FROM sale
UNION ALL SELECT 'Unique Customers', count(*)::VARCHAR FROM src_customer
UNION ALL SELECT 'Unique Products', count(*)::VARCHAR FROM src_product
UNION ALL SELECT 'Date Range', min(ship_date) || ' to ' || max(ship_date) FROM sale"""

DIMENSION_VALUES = """
SELECT 'category' AS dimension, category_name AS member
FROM src_product
LEFT JOIN src_subcategory USING (subcategory_id)
LEFT JOIN src_category USING (category_id)
UNION SELECT 'region', region FROM src_customer"""

REGION_SALES = f"""{SALES_CTE}
SELECT region, {_COUNT}, {_BUYERS}, {_SALES}, {_PROFIT},
       avg(sales) AS avg_sale, avg(profit) AS avg_profit, {_MARGIN}
FROM sale GROUP BY region"""

COUNTRY_SALES = f"""{SALES_CTE}
SELECT country, {_BUYERS}, {_COUNT}, {_SALES}, {_UNITS}, avg(sales) AS avg_sale
FROM sale GROUP BY country"""

STATE_REGION_SALES = f"""{SALES_CTE}
SELECT state, region, {_BUYERS}, {_SALES}, {_UNITS}, {_PROFIT}, {_MARGIN}
FROM sale GROUP BY state, region"""

REGION_COUNTRY_SALES = f"""{SALES_CTE}
SELECT region, country, {_SALES}, {_PROFIT} FROM sale GROUP BY region, country"""

SEGMENT_REGION_SALES = f"""{SALES_CTE}
SELECT segment_name, region, {_BUYERS}, {_COUNT}, {_SALES}, {_PROFIT}, {_SHORT_MARGIN}
FROM sale GROUP BY segment_name, region"""

TOP_CITIES = f"""{SALES_CTE}
SELECT {_row_number_sql("sum(sales) DESC, city, country")}, city, country, {_BUYERS}, {_SALES},
       {_PROFIT}, {rounded_divide("sum(sales)", "count(*)")} AS avg_sale
FROM sale GROUP BY city, country QUALIFY position <= 20"""

CITY_SALES_FOLDED = f"""{SALES_CTE}
SELECT min(city) AS city, min(country) AS country, count(DISTINCT city) AS spellings,
       {_BUYERS}, {_SALES}, {_PROFIT}
FROM sale GROUP BY lower(strip_accents(sale.city)), lower(strip_accents(sale.country))"""

SHIPPING_BY_REGION = f"""{SALES_CTE}
SELECT region, {_COUNT}, {_SALES}, {_SHIPPING}, {_PROFIT}, avg(profit) AS avg_profit,
       {rounded_divide("sum(shipping_cost)", "count(*)")} AS avg_shipping,
       {rounded_divide("100 * sum(shipping_cost)", "sum(sales)")} AS shipping_pct,
       {rounded_divide("100 * sum(profit - shipping_cost)", "sum(sales)")} AS true_margin_pct
FROM sale GROUP BY region"""

REGION_DRILLDOWN = f"""{SALES_CTE}
SELECT category_name, subcategory_name, {_SALES},
       {percentage("sum(sum(sales)) OVER (PARTITION BY category_name)", "sum(sum(sales)) OVER ()")}
           AS category_share_pct,
       {percentage("sum(sum(sales)) OVER ()", "SELECT sum(sales) FROM sale")} AS region_share_pct
FROM sale WHERE region = 'West' GROUP BY category_name, subcategory_name"""

CATEGORY_SALES = f"""{SALES_CTE}
SELECT category_name, {_COUNT}, {_SALES}, {_UNITS}, avg(quantity) AS avg_units,
       {rounded_divide("sum(sales)", "sum(quantity)")} AS avg_price_per_unit
FROM sale GROUP BY category_name"""

SUBCATEGORY_MARGIN = f"""{SALES_CTE}
SELECT subcategory_name, {_SALES}, {_PROFIT}, {_MARGIN} FROM sale GROUP BY subcategory_name"""

SUBCATEGORY_PROFIT = f"""{SALES_CTE}
SELECT category_name, subcategory_name, {_COUNT}, {_UNITS}, {_SALES}, {_PROFIT}, {_MARGIN},
       {rounded_divide("sum(profit)", "count(*)")} AS avg_profit
FROM sale GROUP BY category_name, subcategory_name"""

PRODUCT_PERFORMANCE = f"""{SALES_CTE}
SELECT product_name, {_SALES}, {_PROFIT}, {_UNITS} FROM sale GROUP BY product_name"""

TOP_PRODUCTS = f"""{SALES_CTE}
SELECT {_row_number_sql("sum(sales) DESC, product_name, category_name NULLS FIRST")},
       product_name, category_name, {_SALES}, {_UNITS}, {_PROFIT}
FROM sale GROUP BY product_name, category_name QUALIFY position <= 10"""

PRODUCT_PROFIT_BY_REGION = f"""{SALES_CTE}
SELECT region, product_name, {_PROFIT}, {_SALES}, {_COUNT}
FROM sale GROUP BY region, product_name"""

TOP_PRODUCTS_PER_REGION = f"""{SALES_CTE}
SELECT region, {_row_number_sql("sum(profit) DESC, product_name", "region")}, product_name,
       {_PROFIT}, {_SALES}, {_COUNT}
FROM sale GROUP BY region, product_name QUALIFY position <= 5"""

TOP_MARGIN_COMBINATIONS = f"""{SALES_CTE}, combination AS (
    SELECT category_name, product_name, region, {_SALES}, {_PROFIT}, {_MARGIN}
    FROM sale GROUP BY category_name, product_name, region
)
SELECT {_row_number_sql("profit_margin_pct DESC, category_name NULLS FIRST, product_name, region")}, *
FROM combination QUALIFY position <= 20"""

SHIPPING_BY_CATEGORY = f"""{SALES_CTE}
SELECT category_name, {_COUNT}, {_SHIPPING},
       {rounded_divide("sum(shipping_cost)", "count(*)")} AS avg_shipping, {_SALES}, {_PROFIT},
       {cast_money("sum(profit - shipping_cost)")} AS profit_after_shipping
FROM sale GROUP BY category_name"""

CATEGORY_DRILLDOWN = f"""{SALES_CTE}
SELECT product_name, {_SALES}, {_UNITS}, {_PROFIT}, {_SHORT_MARGIN},
       max(order_priority) AS order_priority
FROM sale WHERE category_name = 'Technology' GROUP BY product_name"""

DISCOUNT_IMPACT = f"""{SALES_CTE}
SELECT CASE WHEN discount >= 0.2 THEN '20%+' WHEN discount >= 0.1 THEN '10-20%'
            WHEN discount <> 0 THEN '0-10%' ELSE 'No Discount' END AS discount_range,
       {_COUNT}, avg(sales) AS avg_sale, avg(profit) AS avg_profit, {_MARGIN}
FROM sale GROUP BY 1"""

DAILY_SALES = f"""{SALES_CTE}
SELECT ship_date AS full_date, {_COUNT}, {_SALES}, {_PROFIT} FROM sale GROUP BY ship_date"""

MONTHLY_TREND = f"""{SALES_CTE}
SELECT year, month, {_BUYERS}, {_COUNT}, {_SALES}, {_UNITS}, {_PROFIT}, avg(sales) AS avg_sale,
       {_MARGIN}
FROM sale GROUP BY year, month"""

CALENDAR_SALES = f"""{SALES_CTE}, {_CYCLES}
SELECT cycle, slot, {_COUNT}, {_SALES}, avg(sales) AS avg_sale FROM cycles GROUP BY cycle, slot"""

DAY_REGION_SALES = f"""{SALES_CTE}, {_CYCLES}
SELECT cycle, slot, region, {_COUNT}, {_SALES}, {_UNITS}, {_PROFIT},
       {rounded_divide("sum(sales)", "count(*)")} AS avg_sale
FROM cycles WHERE cycle <> 'month' GROUP BY cycle, slot, region"""

REGION_PROFIT_GROWTH = f"""{SALES_CTE}, monthly AS (
    SELECT region, year, month, {_PROFIT} FROM sale GROUP BY region, year, month
)
SELECT this.*, prior.total_profit AS previous_profit,
       {cast_money("this.total_profit - prior.total_profit")} AS growth,
       {rounded_divide("100 * growth", "abs(prior.total_profit)")} AS growth_pct
FROM monthly this
LEFT JOIN monthly prior
  ON prior.region = this.region AND prior.year * 12 + prior.month + 1 = this.year * 12 + this.month
"""

RETURN_RATE_BY_REGION = f"""{SALES_CTE}
SELECT region, {_COUNT}, {_RETURN_RATE} FROM sale GROUP BY region"""

RETURN_RATE_BY_CATEGORY = f"""{SALES_CTE}
SELECT category_name, {_COUNT}, {_RETURN_RATE} FROM sale GROUP BY category_name"""


def _return_sale_pairs_sql(group_cols: str) -> str:
    """Build a CTE joining sales to returns by order; ``once`` flags one row per sale and group."""
    return f"""pair AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, product_id, {group_cols}) = 1 AS once
    FROM sale JOIN src_return USING (order_id)
)"""


RETURNS_BY_STATUS = f"""{SALES_CTE}, {_return_sale_pairs_sql("return_status")}
SELECT return_status, count(DISTINCT return_id) AS return_count,
       count(DISTINCT order_id) AS related_orders,
       {cast_money("sum(sales) FILTER (once)")} AS returned_value
FROM pair GROUP BY return_status"""

RETURNS_BY_STATUS_REGION = f"""{SALES_CTE}, {_return_sale_pairs_sql("return_status, return_region")}
SELECT return_status, return_region, count(DISTINCT return_id) AS return_count,
       count(DISTINCT customer_id) AS affected_customers,
       {cast_money("sum(sales) FILTER (once)")} AS returned_value,
       {cast_money("sum(profit) FILTER (once)")} AS lost_profit
FROM pair GROUP BY return_status, return_region"""

MOST_RETURNED_PRODUCTS = f"""{SALES_CTE}, {_return_sale_pairs_sql("product_name")}
SELECT {_row_number_sql("count(DISTINCT return_id) DESC, product_name, category_name NULLS FIRST")},
       product_name, category_name, count(DISTINCT return_id) AS return_count,
       count(DISTINCT order_id) AS related_orders,
       {cast_money("sum(sales) FILTER (once)")} AS returned_value
FROM pair GROUP BY product_name, category_name QUALIFY position <= 10"""

PRODUCT_RETURN_RISK = f"""{SALES_CTE}, {_return_sale_pairs_sql("product_name")}
SELECT product_name, category_name, {_COUNT}, {_RETURN_RATE}, max(returns) AS return_count,
       {rounded_divide("100 * max(returns)", "count(*)")} AS returns_per_100_sales, {_SALES}, {_PROFIT}
FROM (
    SELECT *, (SELECT count(DISTINCT return_id) FROM pair
               WHERE pair.product_name = sale.product_name
                 AND pair.category_name IS NOT DISTINCT FROM sale.category_name) AS returns
    FROM sale
)
GROUP BY product_name, category_name"""

RETURNS_BY_PRODUCT_STATUS = f"""{SALES_CTE}
SELECT product_name, category_name, return_status, count(*) AS return_count,
       {cast_money("sum(sales)")} AS returned_value
FROM sale JOIN src_return USING (order_id) GROUP BY product_name, category_name, return_status"""

YEARLY_LEADERS = f"""{SALES_CTE}, contender AS (
    SELECT year, 'customer' AS leader_type, customer_id AS leader, sales FROM sale
    UNION ALL SELECT year, 'product', product_name, sales FROM sale
)
SELECT year, leader_type, leader, {cast_money("sum(sales)")} AS leader_sales,
       {cast_money("sum(sum(sales)) OVER (PARTITION BY year, leader_type)")} AS year_sales,
       {percentage("leader_sales", "year_sales")} AS share_pct
FROM contender GROUP BY year, leader_type, leader
QUALIFY row_number() OVER (PARTITION BY year, leader_type ORDER BY sum(sales) DESC, leader) = 1"""

TOP_CUSTOMERS_MASKED = f"""{SALES_CTE}, spending AS (
    SELECT customer_id, customer_name AS name, region, category_name, sum(sales) AS sales
    FROM sale GROUP BY ALL
)
SELECT {_row_number_sql("sum(sales) DESC, customer_id")}, customer_id,
       {masked_name("name")} AS customer_name, region, {_SALES},
       {percentage("sum(sales)", "SELECT sum(sales) FROM sale")} AS share_pct,
       first(category_name ORDER BY sales DESC, category_name NULLS FIRST) AS preferred_category
FROM spending GROUP BY customer_id, name, region QUALIFY position <= 5"""

TOP_CUSTOMER_MIX = f"""{SALES_CTE}
SELECT category_name, subcategory_name, customer_id, {_SALES},
       {percentage("sum(sum(sales)) OVER (PARTITION BY category_name)", "sum(sum(sales)) OVER ()")}
           AS category_share_pct
FROM sale
WHERE customer_id = (SELECT customer_id FROM sale GROUP BY 1 ORDER BY sum(sales) DESC, 1 LIMIT 1)
GROUP BY category_name, subcategory_name, customer_id"""

MANAGER_DASHBOARD = f"""{SALES_CTE}, best AS (
    SELECT product_name, sum(sales) AS sales FROM sale GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
), covering AS (
    SELECT count(*) FROM src_return WHERE order_id IN (SELECT order_id FROM sale)
)
SELECT total_sales, return_rate_pct, top_product,
       if(length(top_product) > 15, left(top_product, 15) || '...', top_product)
           AS top_product_label,
       {cast_money("coalesce((SELECT sales FROM best), 0)")} AS top_product_sales,
       (SELECT count(DISTINCT region) FROM src_customer) AS active_stores
FROM (
    SELECT {cast_money("coalesce(sum(sales), 0)")} AS total_sales,
           coalesce({percentage("FROM covering", "count(*)")}, 0) AS return_rate_pct,
           coalesce((SELECT product_name FROM best), 'N/A') AS top_product
    FROM sale
)"""

ASSOCIATE_DASHBOARD = """
SELECT count(*) FILTER (strftime(order_date, '%Y-%m') = '2025-12') AS orders_this_month,
       (SELECT count(*) FROM src_return) AS total_returns,
       (SELECT coalesce(avg(sales), 0) FROM src_order_product) AS avg_line_value,
       100 * (SELECT count(DISTINCT order_id) FROM src_return) / greatest(count(*), 1)
           AS return_rate_pct
FROM src_order"""

RECENT_ORDERS = f"""
SELECT order_id, {_row_number_sql("order_date DESC, order_id")}, customer_name, order_date,
       {cast_money("coalesce(sum(sales), 0)")} AS total_sales
FROM src_order JOIN src_customer USING (customer_id) LEFT JOIN src_order_product USING (order_id)
GROUP BY order_id, customer_name, order_date QUALIFY position <= 15"""

RECENT_RETURNS = f"""{SALES_CTE}
SELECT return_id, {_row_number_sql("return_id DESC")}, order_id, customer_name, return_status,
       return_region
FROM return_fact QUALIFY position <= 15"""

ORDERS_RETURNS_BY_YEAR = """
SELECT year(order_date)::INT AS year, count(DISTINCT order_id) AS order_count,
       count(return_id) AS return_count
FROM src_order LEFT JOIN src_return USING (order_id) GROUP BY 1"""
