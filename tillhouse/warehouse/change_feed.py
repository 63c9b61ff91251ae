"""Parse the change feed, where each change holds full row after-images, one struct per table."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.sources.schemas import CHANGE_COLUMNS, LINE, Table
from tillhouse.warehouse.schema import VERSION_COLUMNS


def versioned_table(table: Table) -> Table:
    """Return the table definition for :func:`changed_rows`: business and version columns."""
    columns = {name: table.columns[name] for name in table.business_columns}
    return replace(table, columns=columns | VERSION_COLUMNS)


def row_identity_columns(table: Table) -> list[Column]:
    """Return source row identifiers: ``table_name``, ``record_id`` and a line's ``product_id``."""
    product_id = col("product_id") if table is LINE else lit(None).cast("string")
    return [
        lit(table.name).alias("table_name"),
        col(table.key[0]).alias("record_id"),
        product_id.alias("product_id"),
    ]


def select_table_changes(tables: Collection[Table], changes_df: DataFrame) -> DataFrame:
    """Drop the feed's struct columns for all tables not in ``tables``."""
    return changes_df.drop(
        *(name for table, name in CHANGE_COLUMNS.items() if table not in tables)
    )


def changed_tables(changes_df: DataFrame) -> list[Table]:
    """Return the tables that have a struct column in the feed."""
    return [
        table
        for table, column in CHANGE_COLUMNS.items()
        if column in changes_df.columns
    ]


def changed_rows(changes_df: DataFrame, table: Table) -> DataFrame:
    """Return every version of the table's rows in the feed, with its timestamp and change id."""
    struct_column = CHANGE_COLUMNS[table]
    return changes_df.filter(f"{struct_column} IS NOT NULL").selectExpr(
        f"{struct_column}.*", *VERSION_COLUMNS
    )


def valid_changed_rows(changes_df: DataFrame, table: Table) -> DataFrame:
    """Return the :func:`changed_rows` that have no nulls in required columns."""
    return changed_rows(changes_df, table).dropna(subset=_required_columns(table))


def skipped_changes(changes_df: DataFrame) -> DataFrame:
    """Return the distinct invalid changed rows as JSON, listing their null required columns."""
    quarantine_sql = ", ".join(map(_verdict, changed_tables(changes_df)))
    validation_df = changes_df.selectExpr(
        *VERSION_COLUMNS, f"inline(array({quarantine_sql}))"
    )
    return validation_df.filter("reason IS NOT NULL").distinct()


def _required_columns(table: Table) -> list[str]:
    return [name for name in table.business_columns if name not in table.optional]


def _verdict(table: Table) -> str:
    """Build the SQL for a change struct's quarantine record; null if it is absent or valid."""
    struct_column = CHANGE_COLUMNS[table]
    null_checks = ", ".join(
        f"if({struct_column}.{name} IS NULL, '{name}', NULL)"
        for name in _required_columns(table)
    )
    null_columns = f"concat_ws(', ', {null_checks})"
    return f"""CASE WHEN {struct_column} IS NOT NULL AND {null_columns} <> '' THEN struct(
        '{table.name}' AS table_name, 'null in ' || {null_columns} AS reason, to_json({struct_column}) AS row_json
    ) END"""
