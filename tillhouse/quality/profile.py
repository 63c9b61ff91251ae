"""Source table profiling: column statistics, schema validation and an audit of stored profit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType, NumericType

from tillhouse.functions import money
from tillhouse.operators.frames import explode_literals, explode_variants, union_by_name
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import (
    CUSTOMER,
    LINE,
    ORDER,
    PRODUCT,
    RETURN,
    SOURCE_TABLES,
    Table,
)

PROFILED_TABLES = (CUSTOMER, PRODUCT, ORDER, LINE, RETURN)

# Each sketch retains 2^14 hashes, which gives a standard error of 0.8%.
SKETCH_BITS = 14

_DESCRIPTION = (
    "table_name string, column_name string, position int, data_type string, is_key boolean, "
    "is_nullable boolean, declared_type string"
)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column: min, max and mean if numeric, otherwise an exact distinct count.

    Null counts as a distinct value. Each column is scanned once: numeric columns in one aggregate,
    the rest as (column, value) pairs that are deduplicated map-side before the shuffle.
    """
    numeric_cols, non_numeric_cols = _split_numeric_columns(rows)

    def mean(name: str) -> Column:
        is_decimal = isinstance(rows.schema[name].dataType, DecimalType)
        return money.ratio(F.sum(name), count(name)) if is_decimal else avg(name)

    aggregations = {"min_value": F.min, "max_value": F.max, "mean_value": mean}
    stats = rows.select(
        explode_variants(
            {
                "column_name": name,
                "row_count": count("*"),
                **{
                    alias: (agg_func(name) if name in numeric_cols else lit(None)).cast(
                        "double"
                    )
                    for alias, agg_func in aggregations.items()
                },
                "distinct_values": lit(None if name in numeric_cols else 0).cast(
                    "bigint"
                ),
            }
            for name in rows.columns
        )
    )
    if not non_numeric_cols:
        return stats
    values = _unpivot_by_type(rows.select(*non_numeric_cols)).distinct()
    distinct_counts = values.groupBy("column_name").agg(
        count("*").alias("distinct_values")
    )
    merge_exprs = (F.max(name).alias(name) for name in stats.columns[1:])
    return (
        union_by_name([stats, distinct_counts]).groupBy("column_name").agg(*merge_exprs)
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the large source tables."""
    source = OrderSystem(spark, source_dir)
    return union_by_name(
        _with_table_name(table, profile_columns(source.read(table)))
        for table in PROFILED_TABLES
    )


def approximate_profile(rows: DataFrame) -> DataFrame:
    """Return the exact null count and approximate distinct count of each non-numeric column.

    Each task emits one Theta sketch per column, regardless of table size. Sketches retain the
    smallest hashes, so estimates are independent of row order and exact at low cardinality.
    """

    def estimate_distinct(name: str) -> Column:
        # Hash values first, because sketches ignore empty strings and do not support dates.
        value_hash = when(isnotnull(name), xxhash64(name))
        return theta_sketch_estimate(theta_sketch_agg(value_hash, SKETCH_BITS))

    _, non_numeric_cols = _split_numeric_columns(rows)
    return rows.select(
        explode_variants(
            {
                "column_name": name,
                "row_count": count("*"),
                "null_rows": count_if(isnull(name)),
                "approx_distinct": estimate_distinct(name),
            }
            for name in non_numeric_cols
        )
    )


def column_profile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct counts for the large source tables' string, date and timestamp columns."""
    source = OrderSystem(spark, source_dir)
    return union_by_name(
        _with_table_name(t, approximate_profile(source.read(t)))
        for t in PROFILED_TABLES
    )


def compare_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Compare the stored and declared schemas, returning one row per column in either.

    On a mismatch, ``problem`` is 'missing', 'extra', 'retyped' or 'nulls' (if non-nullable).
    """
    stored_types = dict(rows.dtypes)
    column_metadata = [
        {
            "table_name": table.name,
            "column_name": name,
            "position": rows.columns.index(name) + 1 if name in stored_types else None,
            "data_type": stored_types.get(name),
            "is_key": name in table.key,
            "is_nullable": name in table.optional,
            "declared_type": table.columns.get(name),
        }
        for name in {**stored_types, **table.columns}
    ]
    null_counts = array(
        *(count_if(isnull(f"`{name}`")) for name in stored_types)
    ).alias("nulls")
    problem = (
        when(isnull("data_type"), "missing")
        .when(isnull("declared_type"), "extra")
        .when(col("data_type") != col("declared_type"), "retyped")
        .when(~col("is_nullable") & (col("null_rows") > 0), "nulls")
    )
    return (
        rows.agg(null_counts)
        .select("nulls", explode_literals(column_metadata, _DESCRIPTION))
        .withColumn("null_rows", get("nulls", col("position") - 1))
        .withColumn("problem", problem)
        .drop("nulls")
    )


def schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the source data dictionary, flagging whether each column conforms to its schema."""
    comparison = _compare_source_schemas(spark, source_dir)
    return comparison.withColumn("conforms", isnull("problem")).drop(
        "declared_type", "problem"
    )


def schema_problems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report missing or extra source columns, type mismatches and nullability violations."""
    problems = _compare_source_schemas(spark, source_dir).filter(isnotnull("problem"))
    return problems.select(
        "table_name", "column_name", "problem", "declared_type", "data_type"
    )


def profit_formula_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the stored profit of all lines with each of the three profit formulas in use."""
    sales, discount, shipping_cost = map(col, ("sales", "discount", "shipping_cost"))
    formulas = {
        "warehouse": money.profit_before_shipping(sales, discount),
        "loader": money.profit_from_rate(sales, discount, shipping_cost),
        "form": money.profit_from_percent(sales, discount, shipping_cost),
    }
    lines = OrderSystem(spark, source_dir).read(LINE)
    lines = lines.withColumns(
        {name: money.round_to_cents(expr) for name, expr in formulas.items()}
    )
    return lines.select(
        explode_variants(
            {
                "formula": name,
                "line_count": count("*"),
                "matching_lines": count_if(col(name) == col("profit")),
                "computed_profit": money.total(name),
                "stored_profit": money.total("profit"),
                "max_gap": F.max(F.abs(col(name) - col("profit"))).cast(
                    money.TOTAL_TYPE
                ),
            }
            for name in formulas
        )
    )


def _split_numeric_columns(rows: DataFrame) -> tuple[list[str], list[str]]:
    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    return numeric_cols, [name for name in rows.columns if name not in numeric_cols]


def _unpivot_by_type(rows: DataFrame) -> DataFrame:
    """Unpivot to one row per value, with a column per data type to avoid casting to string."""
    dtypes = sorted({dtype for _, dtype in rows.dtypes})
    return rows.select(
        explode_variants(
            {"column_name": name}
            | {
                dtype: col(name) if dtype == col_type else lit(None).cast(dtype)
                for dtype in dtypes
            }
            for name, col_type in rows.dtypes
        )
    )


def _with_table_name(table: Table, rows: DataFrame) -> DataFrame:
    return rows.select(lit(table.name).alias("table_name"), "*")


def _compare_source_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    source = OrderSystem(spark, source_dir)
    return union_by_name(
        compare_schema(source.read(t, as_stored=True), t) for t in SOURCE_TABLES
    )
