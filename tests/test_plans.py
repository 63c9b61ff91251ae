"""Tests for physical plans when tables are too large to broadcast."""

import re

import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tests.support import LARGE_SCALE_CONF, get_executed_plan, settings
from tests.test_reports import ORDER_SYSTEM_REPORTS, SALES_REPORTS
from tillhouse.plans.mart import SourceMart
from tillhouse.reports import dashboards, geography, products, returns, trends
from tillhouse.sources.schemas import CUSTOMER, LINE, ORDER, PRODUCT, RETURN
from tillhouse.warehouse.monitoring import changes_last_24h


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class SkewedTables:
    """Skewed source tables: one order, product and customer each appear in a third of the rows."""

    SIZES = {LINE: 30000, ORDER: 10000, RETURN: 3000, CUSTOMER: 3000, PRODUCT: 3000}

    def __init__(self, spark):
        self.spark = spark

    def read(self, table):
        def make_foreign_key(parent_table, hot_remainder):
            uniform_key = pmod(xxhash64("id"), self.SIZES[parent_table])
            return when(col("id") % 3 == hot_remainder, 0).otherwise(uniform_key)

        columns = dict.fromkeys(table.columns, lit(None))
        columns |= {
            "order_id": make_foreign_key(ORDER, 0),
            "product_id": make_foreign_key(PRODUCT, 1),
        }
        columns |= {
            "customer_id": make_foreign_key(CUSTOMER, 1),
            "sales": xxhash64("id") % 10**9,
        }
        if table is not LINE:
            columns[table.key[0]] = col("id")
        df = self.spark.range(self.SIZES.get(table, 1), numPartitions=8)
        return table.conform(df.withColumns(columns))


def test_reports_do_not_require_nested_loops_broadcasts_or_python_udfs(spark, shop):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for report in SALES_REPORTS + ORDER_SYSTEM_REPORTS:
            plan = get_physical_plan(report(spark, shop))
            assert not re.search("Cartesian|Broadcast|Python", plan), report.__name__


def test_report_prunes_unused_columns(spark, shop):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(geography.region_sales(spark, shop)),
    )
    assert sorted(re.sub(r"#\d+", "", scan) for scan in scans) == [
        "customer_id,region",
        "order_id,customer_id",
        "order_id,product_id,sales,profit",
        "product_id",
    ]


def test_warehouse_report_skips_joins_when_no_dimension_is_needed(
    spark, awkward_warehouse
):
    assert "Join" not in get_physical_plan(
        trends.monthly_trend(spark, awkward_warehouse)
    )


def test_manager_dashboard_scans_order_lines_once(spark, shop):
    plan = get_physical_plan(dashboards.manager_dashboard(spark, shop))
    scans = re.findall(r"FileScan parquet \[.*?\]", plan)
    assert sum("order_id" in scan and "product_id" in scan for scan in scans) == 1


def test_category_drilldown_applies_semi_join_before_other_joins(spark, shop):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(products.category_drilldown(spark, shop))
    plan_above_line_scan = plan[
        : re.search(r"FileScan parquet \[order_id#\d+,product_id", plan).start()
    ]
    assert re.search(
        "product_id.*LeftSemi", re.findall(r"Join .*", plan_above_line_scan)[-1]
    )


def test_timestamp_filters_are_pushed_down(spark, shop):
    assert (
        get_physical_plan(changes_last_24h(spark, shop)).count(
            "GreaterThan(tbl_last_dt"
        )
        == 3
    )


@pytest.mark.parametrize(
    "report", [geography.region_sales, returns.product_return_risk]
)
def test_report_uses_skew_joins_for_order_and_product_keys(spark, report):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(report(spark, SourceMart(SkewedTables(spark))))
    skew_join_keys = re.findall(r"Join\(skew=true\) \[_key_hash#\d+, (\w+)#", plan)
    assert {"order_id", "product_id"} <= set(skew_join_keys)
