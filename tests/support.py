"""Helpers for writing small source exports and comparing job output with reference SQL."""

import math
from collections.abc import Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources import schemas
from tillhouse.sources.schemas import Table

EXPORTED_TABLES = (
    *schemas.SOURCE_TABLES,
    schemas.CHANGES,
    schemas.UPLOADS,
    schemas.FORMS,
    schemas.QUESTIONS,
    schemas.LOAD_HISTORY,
)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
EARLY_TIMESTAMP = datetime(2025, 1, 1)

# Simulate large tables with a few thousand rows: disable broadcasts and lower the skew thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def to_arrow_schema(table: Table) -> pa.Schema:
    structs = {
        column: pa.struct(
            [to_arrow_schema(source).field(name) for name in source.business_columns]
        )
        for source, column in schemas.CHANGE_COLUMNS.items()
        if column in table.columns
    }
    types = {
        name: structs.get(name) or ARROW_TYPES[dtype]
        for name, dtype in table.columns.items()
    }
    return pa.schema(types)


def write_rows(path: Path, table: Table, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    rows_with_ids = [
        {"row_id": row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    pq.write_table(pa.Table.from_pylist(rows_with_ids, to_arrow_schema(table)), path)


def write_source(source_dir: Path, tables: Mapping[Table, Sequence[dict]]) -> str:
    """Write a source export as Parquet files. Omitted tables are written empty."""
    for table in EXPORTED_TABLES:
        write_rows(source_dir / f"{table.name}.parquet", table, tables.get(table, []))
    return str(source_dir)


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for file in Path(source_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def select(source_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(source_dir) as connection:
        return connection.sql(sql).fetchall()


def read_source_rows(source_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table.name}.parquet").to_pylist()


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples. The sort is null-safe and skips floats, which are inexact."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [repr(v) for v in row if not isinstance(v, float)],
    )


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, abs_tol=1e-9)
            )
            assert is_close or a == b, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, sql: str, source_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    with connect_duckdb(source_dir) as connection:
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types)), (df.dtypes, result.types)
        assert_same_rows(df.collect(), result.fetchall())


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


# Row factories for the source tables, with defaults for the columns a test does not set.


def customer(customer_id, **values):
    return {
        "customer_id": customer_id,
        "customer_name": "Ona Pell",
        "country": "Norland",
        "state": "Fell",
        "city": "Velora",
        "postal_code": "12345",
        "market": "Home",
        "region": "West",
        "segment_name": "Consumer",
        "tbl_last_dt": EARLY_TIMESTAMP,
    } | values


def product(product_id, **values):
    defaults = {
        "product_name": f"Name of {product_id}",
        "subcategory_id": "S1",
        "tbl_last_dt": EARLY_TIMESTAMP,
    }
    return {"product_id": product_id, **defaults, **values}


def order(order_id, customer_id, **values):
    defaults = {
        "order_date": date(2025, 1, 1),
        "order_priority": "High",
        "tbl_last_dt": EARLY_TIMESTAMP,
    }
    return {"order_id": order_id, "customer_id": customer_id, **defaults, **values}


def line(order_id, product_id, **values):
    return {
        "order_id": order_id,
        "product_id": product_id,
        "quantity": 1,
        "sales": Decimal("10.00"),
        "discount": Decimal("0.00"),
        "profit": Decimal("2.00"),
        "ship_date": date(2025, 1, 3),
        "ship_mode": "Standard Class",
        "shipping_cost": Decimal("1.00"),
        "tbl_last_dt": EARLY_TIMESTAMP,
    } | values


def order_return(return_id, order_id, **values):
    defaults = {
        "return_status": "Pending",
        "return_region": "West",
        "tbl_last_dt": EARLY_TIMESTAMP,
    }
    return {"return_id": return_id, "order_id": order_id, **defaults, **values}


def change(change_id, changed_at, **structs):
    return {"change_id": change_id, "tbl_last_dt": changed_at, **structs}


def count_exchange_rows(df, exchange: str = "Exchange") -> int:
    """Execute the DataFrame and count shuffled rows, or broadcast rows for 'BroadcastExchange'."""
    metric = "shuffleRecordsWritten" if exchange == "Exchange" else "numOutputRows"

    def count_rows(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_rows(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_rows(node.plan())
        node_rows = node.metrics().apply(metric).value() if name == exchange else 0
        return node_rows + sum(
            count_rows(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return count_rows(df._jdf.queryExecution().executedPlan())
