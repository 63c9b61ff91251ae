"""Tests that compare each report with its reference SQL query."""

import pytest

from tests.support import assert_matches_sql, select
from tillhouse.plans.sql import SALES_CTE
from tillhouse.reports import (
    coverage,
    dashboards,
    geography,
    leaders,
    products,
    returns,
    sql,
    trends,
)

SALES_REPORTS = [
    coverage.sales_totals,
    coverage.year_coverage,
    coverage.warehouse_overview,
    coverage.dimension_values,
    geography.region_sales,
    geography.country_sales,
    geography.state_region_sales,
    geography.region_country_sales,
    geography.segment_region_sales,
    geography.top_cities,
    geography.city_sales_folded,
    geography.shipping_by_region,
    geography.region_drilldown,
    products.category_sales,
    products.subcategory_margin,
    products.subcategory_profit,
    products.product_performance,
    products.top_products,
    products.product_profit_by_region,
    products.top_products_per_region,
    products.top_margin_combinations,
    products.shipping_by_category,
    products.category_drilldown,
    products.discount_impact,
    trends.daily_sales,
    trends.monthly_trend,
    trends.calendar_sales,
    trends.day_region_sales,
    trends.region_profit_growth,
    returns.return_rate_by_region,
    returns.return_rate_by_category,
    returns.returns_by_status,
    returns.returns_by_status_region,
    returns.most_returned_products,
    returns.product_return_risk,
    returns.returns_by_product_status,
    leaders.yearly_leaders,
    leaders.top_customers_masked,
    leaders.top_customer_mix,
    dashboards.manager_dashboard,
]
ORDER_SYSTEM_REPORTS = [
    dashboards.associate_dashboard,
    dashboards.recent_orders,
    dashboards.recent_returns,
    dashboards.orders_returns_by_year,
]


def statement(report):
    return getattr(sql, report.__name__.upper())


@pytest.mark.parametrize("report", SALES_REPORTS + ORDER_SYSTEM_REPORTS)
def test_report_on_order_system_matches_reference_sql(spark, any_source, report):
    assert_matches_sql(report(spark, any_source), statement(report), any_source)


@pytest.mark.parametrize("report", SALES_REPORTS)
def test_report_on_warehouse_matches_reference_sql(
    spark, awkward, awkward_warehouse, report
):
    assert_matches_sql(report(spark, awkward_warehouse), statement(report), awkward)


def test_approx_customer_and_product_counts_are_within_tolerance(spark, any_source):
    exact_rows = select(
        any_source,
        f"""{SALES_CTE}
        SELECT region, year, month, count(*), sum(sales),
               count(DISTINCT customer_id), count(DISTINCT product_id)
        FROM sale GROUP BY ALL""",
    )
    report_df = trends.approx_unique_customers(spark, any_source)
    estimates = {row[:5]: row for row in report_df.collect()}
    assert set(estimates) == {row[:5] for row in exact_rows}
    for row in exact_rows:
        assert estimates[row[:5]][5:] == pytest.approx(row[5:], rel=0.05, abs=1)
