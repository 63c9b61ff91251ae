"""Stored business questions, each defined as a filter and projection over one report."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.mart import Location
from tillhouse.reports import coverage, geography, products, returns, trends


class StoredQuestion(NamedTuple):
    """A question, the report that answers it, and the SQL clauses applied to that report."""

    text: str
    report: Callable[[SparkSession, Location], DataFrame]
    columns: str = "*"
    order: str | None = None
    where: str = "true"

    def statement(self, table: str) -> str:
        """Build the SQL query that answers the question from a table of the report's rows."""
        order_clause = f" ORDER BY {self.order}" if self.order else ""
        return f"SELECT {self.columns} FROM {table} WHERE {self.where}{order_clause}"

    def answer(self, report_df: DataFrame) -> DataFrame:
        """Run the question's query against its report DataFrame."""
        return report_df.sparkSession.sql(self.statement("{rows}"), rows=report_df)


# The questions use the wording that users know. Routing matches on the keywords of these texts and
# picks the first entry when several have the same keywords, so both wording and order matter.
STORED_QUESTIONS = (
    StoredQuestion(
        "Show all product categories",
        coverage.dimension_values,
        "member AS category_name",
        order="member",
        where="dimension = 'category'",
    ),
    StoredQuestion(
        "What are the different regions?",
        coverage.dimension_values,
        "member AS region",
        order="member",
        where="dimension = 'region'",
    ),
    StoredQuestion(
        "What's the total sales by region?",
        geography.region_sales,
        "region, total_sales, sale_count, avg_sale",
        order="total_sales DESC",
    ),
    StoredQuestion(
        "Show me sales by product category",
        products.category_sales,
        "category_name, total_sales, total_units, sale_count",
        order="total_sales DESC",
    ),
    StoredQuestion(
        "What's the profit margin by subcategory?",
        products.subcategory_margin,
        order="profit_margin_pct DESC",
    ),
    StoredQuestion(
        "Top 10 products by revenue",
        products.top_products,
        "* EXCEPT (position)",
        order="position",
    ),
    StoredQuestion(
        "What are the sales trends over time?",
        trends.daily_sales,
        "full_date, total_sales, sale_count, total_profit",
        order="full_date DESC",
    ),
    StoredQuestion(
        "Compare sales by month",
        trends.monthly_trend,
        "year, month, total_sales, sale_count, avg_sale",
        order="year DESC, month DESC",
    ),
    # This question and its per-region variant have always been answered by day of the month. The
    # underlying reports also provide the actual day of the week, under cycle = 'weekday'.
    StoredQuestion(
        "Which day of the week has the most sales?",
        trends.calendar_sales,
        "slot AS day_of_month, sale_count, total_sales, avg_sale",
        order="total_sales DESC",
        where="cycle = 'day_of_month'",
    ),
    StoredQuestion(
        "What's the return rate by region?",
        returns.return_rate_by_region,
        "region, returned_sales, sale_count, return_rate_pct",
        order="return_rate_pct DESC",
    ),
    StoredQuestion(
        "Show me returns by status",
        returns.returns_by_status,
        order="return_count DESC",
    ),
    StoredQuestion(
        "Which products are being returned most often?",
        returns.most_returned_products,
        "* EXCEPT (position)",
        order="position",
    ),
    StoredQuestion(
        "What's the return rate by product category?",
        returns.return_rate_by_category,
        "category_name, returned_sales, sale_count, return_rate_pct",
        order="return_rate_pct DESC",
    ),
    StoredQuestion(
        "Show me customer spending by region",
        geography.region_sales,
        "region, unique_customers, total_sales, avg_sale, total_profit",
        order="total_sales DESC",
    ),
    StoredQuestion(
        "Which region has the highest profit margin?",
        geography.region_sales,
        "region, total_sales, total_profit, profit_margin_pct",
        order="profit_margin_pct DESC",
    ),
    StoredQuestion(
        "Show geographic sales distribution by region",
        geography.region_sales,
        "region, unique_customers, sale_count, total_sales",
        order="total_sales DESC",
    ),
    StoredQuestion(
        "How do discounts impact profit?",
        products.discount_impact,
        order="discount_range",
    ),
    StoredQuestion(
        "What's the average shipping cost by region?",
        geography.shipping_by_region,
        "region, sale_count, double(total_shipping) / sale_count AS mean_shipping, total_shipping, "
        "avg_profit",
        order="mean_shipping DESC",
    ),
    # The stored answer ranks all products; top_products_per_region returns only the top five.
    StoredQuestion(
        "Show me the top 5 most profitable products by region",
        products.product_profit_by_region,
        order="region, total_profit DESC, product_name",
    ),
    StoredQuestion(
        "Compare profitability: Products vs Categories vs Regions",
        products.top_margin_combinations,
        "* EXCEPT (position)",
        order="position",
    ),
    StoredQuestion(
        "Identify underperforming products (low sales, high returns)",
        returns.product_return_risk,
        "product_name, category_name, sale_count, total_sales, return_count, return_rate_pct, "
        "total_profit",
        order="return_rate_pct DESC, total_sales, product_name",
    ),
    StoredQuestion(
        "Show sales by customer country",
        geography.country_sales,
        order="total_sales DESC",
    ),
    StoredQuestion(
        "Analyze customer spending by city",
        geography.top_cities,
        "* EXCEPT (position)",
        order="position",
    ),
    StoredQuestion(
        "Customer analysis by state and region",
        geography.state_region_sales,
        "* EXCEPT (total_profit)",
        order="total_sales DESC",
    ),
    StoredQuestion(
        "Show quantity sold by product category",
        products.category_sales,
        "category_name, total_units, sale_count, avg_units, total_sales, avg_price_per_unit",
        order="total_units DESC",
    ),
    StoredQuestion(
        "Profit analysis by product and subcategory",
        products.subcategory_profit,
        order="total_profit DESC",
    ),
    StoredQuestion(
        "Return analysis by return status and region",
        returns.returns_by_status_region,
        order="return_count DESC",
    ),
    StoredQuestion(
        "Which products have the highest return rate?",
        returns.product_return_risk,
        "product_name, category_name, sale_count, return_count, returns_per_100_sales, total_sales",
        order="returns_per_100_sales DESC, product_name",
        where="return_count > 0",
    ),
    StoredQuestion(
        "Shipping cost impact on profitability by region",
        geography.shipping_by_region,
        "region, sale_count, total_sales, total_shipping, avg_shipping, total_profit, "
        "shipping_pct, true_margin_pct",
        order="shipping_pct DESC",
    ),
    StoredQuestion(
        "Compare shipping costs across product categories",
        products.shipping_by_category,
        order="avg_shipping DESC",
    ),
    StoredQuestion(
        "Monthly sales and profit trends",
        trends.monthly_trend,
        "* EXCEPT (avg_sale), avg_sale",
        order="year, month",
    ),
    StoredQuestion(
        "Sales performance by day of week across regions",
        trends.day_region_sales,
        "slot AS day_of_month, region, sale_count, total_sales, total_units, avg_sale, "
        "total_profit",
        order="slot, total_sales DESC",
        where="cycle = 'day_of_month'",
    ),
    StoredQuestion("What is our total revenue?", coverage.sales_totals, "total_sales"),
    StoredQuestion(
        "What is the total number of orders?", coverage.sales_totals, "sale_count"
    ),
    StoredQuestion(
        "What is the average order value?", coverage.sales_totals, "avg_sale"
    ),
    StoredQuestion(
        "What date range is our data from?",
        coverage.sales_totals,
        "earliest_date, latest_date, days_with_data",
    ),
    StoredQuestion(
        "What years are available in our database?",
        coverage.year_coverage,
        "year",
        order="year DESC",
        where="sale_count > 0",
    ),
    StoredQuestion(
        "What is the most recent date with sales data?",
        coverage.sales_totals,
        "latest_date",
    ),
    StoredQuestion(
        "What time period does our data cover?",
        coverage.sales_totals,
        "earliest_date, latest_date, days_of_data",
    ),
    StoredQuestion(
        "Show me all months with sales data",
        trends.monthly_trend,
        "year, month, sale_count, total_sales",
        order="year DESC, month DESC",
    ),
    StoredQuestion(
        "What date range do we have 2025 data for?",
        coverage.year_coverage,
        "first_date, last_date",
        where="year = 2025",
    ),
    StoredQuestion(
        "Do we have 2014 data?",
        coverage.year_coverage,
        "sale_count",
        where="year = 2014",
    ),
    StoredQuestion(
        "Do we have 2020 data?",
        coverage.year_coverage,
        "sale_count",
        where="year = 2020",
    ),
    StoredQuestion(
        "Can you show me sales from 2014?",
        coverage.year_coverage,
        "sale_count",
        where="year = 2014",
    ),
    StoredQuestion(
        "What's available in the system?",
        coverage.warehouse_overview,
        "replace(metric, 'Sales Records', 'Total Orders') AS metric, metric_value",
        where="metric IN ('Date Range', 'Sales Records') OR metric LIKE 'Total %'",
    ),
    StoredQuestion(
        "Tell me about our current data in the system",
        coverage.warehouse_overview,
        where="metric NOT LIKE 'Total %'",
    ),
)
