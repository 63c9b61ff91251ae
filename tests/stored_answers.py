"""Reference SQL that computes each saved query's expected result directly from the sales data."""

from typing import NamedTuple

from tillhouse.plans.sql import SALES_CTE, rounded_divide

MEASURES = {
    "sale_count": "count(*)",
    "unique_customers": "count(DISTINCT customer_id)",
    "affected_customers": "count(DISTINCT customer_id)",
    "related_orders": "count(DISTINCT order_id)",
    "total_sales": "sum(sales)",
    "returned_value": "sum(sales)",
    "total_profit": "sum(profit)",
    "lost_profit": "sum(profit)",
    "total_units": "sum(quantity)",
    "total_shipping": "sum(shipping_cost)",
    "profit_after_shipping": "sum(profit - shipping_cost)",
    "avg_sale": "avg(sales)",
    "avg_profit": "avg(profit)",
    "avg_units": "avg(quantity)",
    "mean_shipping": "avg(shipping_cost)",
    "~avg_sale": rounded_divide("sum(sales)", "count(*)"),
    "~avg_profit": rounded_divide("sum(profit)", "count(*)"),
    "~avg_shipping": rounded_divide("sum(shipping_cost)", "count(*)"),
    "avg_price_per_unit": rounded_divide("sum(sales)", "sum(quantity)"),
    "profit_margin_pct": rounded_divide("100 * sum(profit)", "sum(sales)"),
    "shipping_pct": rounded_divide("100 * sum(shipping_cost)", "sum(sales)"),
    "true_margin_pct": rounded_divide(
        "100 * sum(profit - shipping_cost)", "sum(sales)"
    ),
    "returned_sales": "count(*) FILTER (returned)",
    "return_rate_pct": rounded_divide("100 * count(*) FILTER (returned)", "count(*)"),
    "return_count": "len(list_distinct(flatten(list(return_ids))))",
    "returns_per_100_sales": rounded_divide("100 * return_count", "count(*)"),
    "earliest_date": "min(ship_date)",
    "first_date": "min(ship_date)",
    "latest_date": "max(ship_date)",
    "last_date": "max(ship_date)",
    "days_with_data": "count(DISTINCT ship_date)",
    "days_of_data": "max(ship_date) - min(ship_date)",
}
DIMENSION_EXPRESSIONS = {
    "full_date": "ship_date",
    "day_of_month": "day(ship_date)",
    "discount_range": """CASE WHEN discount = 0 THEN 'No Discount' WHEN discount >= 0.2 THEN '20%+'
        WHEN discount >= 0.1 THEN '10-20%' ELSE '0-10%' END""",
}


class ExpectedQuery(NamedTuple):
    statement: str
    order: str = ""


def build_grouped_query(columns, order_by="", source="sale", having="true", limit=None):
    """Build a query that aggregates the measures in `columns`, grouped by the remaining columns.

    Measures prefixed with ~ are rounded to cents.
    """
    names = columns.split()
    expressions = MEASURES | DIMENSION_EXPRESSIONS
    select_list = ", ".join(
        f"{expressions.get(name, name)} AS {name.strip('~')}" for name in names
    )
    group_by = ", ".join(name for name in names if name not in MEASURES) or "()"
    top_n_clause = f"ORDER BY {order_by} LIMIT {limit}" if limit else ""
    query = f"SELECT {select_list} FROM {source} GROUP BY {group_by} HAVING {having} {top_n_clause}"
    return ExpectedQuery(f"{SALES_CTE} {query}", order_by)


def build_returns_join(*group_keys, join="JOIN"):
    group_by = ", ".join(["order_id", *group_keys])
    returns_query = f"SELECT {group_by}, list(return_id) AS return_ids FROM src_return GROUP BY {group_by}"
    return f"sale {join} ({returns_query}) USING (order_id)"


def build_labelled_metrics_query(**metrics):
    metrics["Date_Range"] = "min(ship_date) || ' to ' || max(ship_date) FROM sale"
    metric_queries = (
        f"SELECT '{label.replace('_', ' ')}' AS metric, (SELECT {metric_sql})::VARCHAR AS metric_value"
        for label, metric_sql in metrics.items()
    )
    return ExpectedQuery(f"{SALES_CTE} {' UNION ALL '.join(metric_queries)}")


PRODUCT_COLUMNS = "product_name category_name"
MARGIN_COLUMNS = "total_sales total_profit profit_margin_pct"
RETURN_RATE_COLUMNS = "returned_sales sale_count return_rate_pct"
ORDER_BY_SALES = "total_sales DESC"
ORDER_BY_NAME = "product_name, category_name NULLS FIRST"
PRODUCT_HIERARCHY_JOIN = """src_product LEFT JOIN src_subcategory USING (subcategory_id)
    LEFT JOIN src_category USING (category_id)"""

EXPECTED_QUERIES = {
    1: build_grouped_query(
        "category_name", "category_name NULLS FIRST", PRODUCT_HIERARCHY_JOIN
    ),
    2: build_grouped_query("region", "region", "src_customer"),
    3: build_grouped_query("region total_sales sale_count avg_sale", ORDER_BY_SALES),
    4: build_grouped_query(
        "category_name total_sales total_units sale_count", ORDER_BY_SALES
    ),
    5: build_grouped_query(
        f"subcategory_name {MARGIN_COLUMNS}", "profit_margin_pct DESC"
    ),
    6: build_grouped_query(
        f"{PRODUCT_COLUMNS} total_sales total_units total_profit",
        f"{ORDER_BY_SALES}, {ORDER_BY_NAME}",
        limit=10,
    ),
    7: build_grouped_query(
        "full_date total_sales sale_count total_profit", "full_date DESC"
    ),
    8: build_grouped_query(
        "year month total_sales sale_count avg_sale", "year DESC, month DESC"
    ),
    9: build_grouped_query(
        "day_of_month sale_count total_sales avg_sale", ORDER_BY_SALES
    ),
    10: build_grouped_query(f"region {RETURN_RATE_COLUMNS}", "return_rate_pct DESC"),
    11: build_grouped_query(
        "return_status return_count related_orders returned_value",
        "return_count DESC",
        build_returns_join("return_status"),
    ),
    12: build_grouped_query(
        f"{PRODUCT_COLUMNS} return_count related_orders returned_value",
        f"return_count DESC, {ORDER_BY_NAME}",
        build_returns_join(),
        limit=10,
    ),
    13: build_grouped_query(
        f"category_name {RETURN_RATE_COLUMNS}", "return_rate_pct DESC"
    ),
    14: build_grouped_query(
        "region unique_customers total_sales avg_sale total_profit", ORDER_BY_SALES
    ),
    15: build_grouped_query(f"region {MARGIN_COLUMNS}", "profit_margin_pct DESC"),
    16: build_grouped_query(
        "region unique_customers sale_count total_sales", ORDER_BY_SALES
    ),
    17: build_grouped_query(
        "discount_range sale_count avg_sale avg_profit profit_margin_pct",
        "discount_range",
    ),
    18: build_grouped_query(
        "region sale_count mean_shipping total_shipping avg_profit",
        "mean_shipping DESC",
    ),
    19: build_grouped_query(
        "region product_name total_profit total_sales sale_count",
        "region, total_profit DESC, product_name",
    ),
    20: build_grouped_query(
        f"category_name product_name region {MARGIN_COLUMNS}",
        "profit_margin_pct DESC, category_name NULLS FIRST, product_name, region",
        limit=20,
    ),
    21: build_grouped_query(
        f"{PRODUCT_COLUMNS} sale_count total_sales return_count return_rate_pct total_profit",
        "return_rate_pct DESC, total_sales, product_name",
        build_returns_join(join="LEFT JOIN"),
    ),
    22: build_grouped_query(
        "country unique_customers sale_count total_sales total_units avg_sale",
        ORDER_BY_SALES,
    ),
    23: build_grouped_query(
        "city country unique_customers total_sales total_profit ~avg_sale",
        f"{ORDER_BY_SALES}, city, country",
        limit=20,
    ),
    24: build_grouped_query(
        "state region unique_customers total_sales total_units profit_margin_pct",
        ORDER_BY_SALES,
    ),
    25: build_grouped_query(
        "category_name total_units sale_count avg_units total_sales avg_price_per_unit",
        "total_units DESC",
    ),
    26: build_grouped_query(
        f"category_name subcategory_name sale_count total_units {MARGIN_COLUMNS} ~avg_profit",
        "total_profit DESC",
    ),
    27: build_grouped_query(
        "return_status return_region return_count affected_customers returned_value lost_profit",
        "return_count DESC",
        build_returns_join("return_status", "return_region"),
    ),
    28: build_grouped_query(
        f"{PRODUCT_COLUMNS} sale_count return_count returns_per_100_sales total_sales",
        "returns_per_100_sales DESC, product_name",
        build_returns_join(join="LEFT JOIN"),
        having="bool_or(returned)",
    ),
    29: build_grouped_query(
        """region sale_count total_sales total_shipping ~avg_shipping total_profit shipping_pct
        true_margin_pct""",
        "shipping_pct DESC",
    ),
    30: build_grouped_query(
        """category_name sale_count total_shipping ~avg_shipping total_sales total_profit
        profit_after_shipping""",
        "avg_shipping DESC",
    ),
    31: build_grouped_query(
        """year month unique_customers sale_count total_sales total_units total_profit
        profit_margin_pct avg_sale""",
        "year, month",
    ),
    32: build_grouped_query(
        "day_of_month region sale_count total_sales total_units ~avg_sale total_profit",
        f"day_of_month, {ORDER_BY_SALES}",
    ),
    33: build_grouped_query("total_sales"),
    34: build_grouped_query("sale_count"),
    35: build_grouped_query("avg_sale"),
    36: build_grouped_query("earliest_date latest_date days_with_data"),
    37: build_grouped_query("year", "year DESC"),
    38: build_grouped_query("latest_date"),
    39: build_grouped_query("earliest_date latest_date days_of_data"),
    40: build_grouped_query(
        "year month sale_count total_sales", "year DESC, month DESC"
    ),
    41: build_grouped_query("first_date last_date", source="sale WHERE year = 2025"),
    42: build_grouped_query("sale_count", source="sale WHERE year = 2014"),
    43: build_grouped_query("sale_count", source="sale WHERE year = 2020"),
    44: build_grouped_query("sale_count", source="sale WHERE year = 2014"),
    45: build_labelled_metrics_query(
        Total_Orders="count(*) FROM sale",
        Total_Customers="count(DISTINCT customer_id) FROM sale",
        Total_Products="count(DISTINCT product_id) FROM sale",
    ),
    46: build_labelled_metrics_query(
        Sales_Records="count(*) FROM sale",
        Return_Records="count(*) FROM return_fact",
        Unique_Customers="count(*) FROM src_customer",
        Unique_Products="count(*) FROM src_product",
    ),
}
