"""The integrity checks that every load runs before it writes to the warehouse."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import shuffled
from tillhouse.quality.integrity import incomplete_products, orders_without_customer
from tillhouse.sources.schemas import LINE, ORDER, PRODUCT, RETURN, Table
from tillhouse.sources.store import Store
from tillhouse.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    HELD_LINES,
    HELD_RETURNS,
    ORDER_HEADER,
    QUARANTINE_BY_FACT,
)
from tillhouse.warehouse.transform import Delta


class IntegrityError(Exception):
    """Raised when a batch has too high a share of orphan rows to be loaded."""


@dataclass(frozen=True)
class IntegrityReport:
    """A delta's row counts by warehouse table and violation counts by 'source table: issue'."""

    sizes: Counter[str]
    issues: dict[str, int]


def check_integrity(
    delta: Delta, warehouse: Store, max_quarantine_ratio: float = 1.0
) -> IntegrityReport:
    """Count orphan lines and returns, orders without a customer and incomplete products.

    Orphans are normally quarantined without failing the load. Many of them suggest a broken export,
    so the load fails if more than ``max_quarantine_ratio`` of a fact's rows would be quarantined.
    """
    labeled_dfs = [_label_issues(df, table, "NULL") for table, df in delta.rows.items()]
    counts = (
        union_by_name([*labeled_dfs, *_find_violations(delta, warehouse)])
        .groupBy("name", "issue")
        .count()
        .collect()
    )
    report = IntegrityReport(
        sizes=Counter({name: count for name, issue, count in counts if issue is None}),
        issues={f"{name}: {issue}": count for name, issue, count in counts if issue},
    )
    for fact_table, quarantine_table in QUARANTINE_BY_FACT.items():
        quarantined_count = report.sizes[quarantine_table.name]
        total_count = quarantined_count + report.sizes[fact_table.name]
        if quarantined_count > max_quarantine_ratio * total_count:
            raise IntegrityError(
                f"{quarantined_count} of {total_count} rows for {fact_table.name} lack a parent"
            )
    return report


def _find_violations(delta: Delta, warehouse: Store) -> list[DataFrame]:
    def get_delta_rows(table: Table) -> DataFrame:
        return (
            delta.rows[table] if table in delta.rows else table.empty(warehouse.spark)
        )

    customers_df = union_by_name(
        [warehouse.read(DIM_CUSTOMER), get_delta_rows(DIM_CUSTOMER)]
    )
    orphan_orders_df = orders_without_customer(
        get_delta_rows(ORDER_HEADER), shuffled(customers_df)
    )
    return [
        _label_issues(get_delta_rows(HELD_LINES), LINE, "reason"),
        _label_issues(get_delta_rows(HELD_RETURNS), RETURN, "reason"),
        _label_issues(orphan_orders_df, ORDER, "'unknown_customer'"),
        _label_issues(
            incomplete_products(get_delta_rows(DIM_PRODUCT)), PRODUCT, "'null_values'"
        ),
    ]


def _label_issues(df: DataFrame, table: Table, issue_sql: str) -> DataFrame:
    return df.selectExpr(f"'{table.name}' AS name", f"string({issue_sql}) AS issue")
