"""Tests for data validation, integrity checks, profiling and cleanup jobs."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    order,
    collect_sorted_rows,
    select,
    read_source_rows,
    write_source,
)
from tillhouse.quality import cleanup, integrity, profile, sql, validation
from tillhouse.sources.order_system import OrderSystem, open_working_copy
from tillhouse.sources.schemas import ORDER, RETURN, TRANSACTION_TABLES
from tillhouse.sources.store import Store, Transaction


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (validation.validate_customers, "CUSTOMER_VERDICTS"),
        (validation.validate_products, "PRODUCT_VERDICTS"),
        (validation.validate_orders, "ORDER_VERDICTS"),
        (validation.validate_returns, "RETURN_VERDICTS"),
        (integrity.missing_parents, "MISSING_PARENTS"),
        (integrity.check_data_integrity, "INTEGRITY_CHECKS"),
        (integrity.data_quality_summary, "QUALITY_SCORES"),
        (cleanup.cleanup_orphans, "DELETED_ORPHANS"),
        (cleanup.purge_test_orders, "DELETED_TRIAL_ORDERS"),
        (profile.column_profile, "COLUMN_PROFILES"),
        (profile.schema_check, "DATA_DICTIONARY"),
        (profile.profit_formula_audit, "PROFIT_AUDIT"),
    ],
)
def test_job_matches_reference_sql(spark, any_source, job, statement):
    assert_matches_sql(job(spark, any_source), getattr(sql, statement), any_source)


def test_check_order_ids_validates_known_and_unknown_ids(spark, awkward):
    order_ids_df = spark.sql(
        "SELECT * FROM VALUES ('O0'), ('nowhere') AS ids(order_id)"
    )
    result_df = validation.check_order_ids(order_ids_df, OrderSystem(spark, awkward))
    known_order_rows = select(
        awkward, f"FROM ({sql.ORDER_VERDICTS}) WHERE order_id = 'O0'"
    )
    assert collect_sorted_rows(result_df) == [
        *known_order_rows,
        ("nowhere", False, "N/A", "N/A", 0, "Order not found"),
    ]


def test_approx_distinct_counts_are_within_tolerance(spark, any_source):
    profiles = profile.column_profile_approx(spark, any_source).collect()
    assert len(profiles) == 29
    for table, column, row_count, null_count, approx_distinct in profiles:
        count_exprs = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        [exact_counts] = select(any_source, f"SELECT {count_exprs} FROM {table}")
        assert (row_count, null_count) == exact_counts[:2]
        assert approx_distinct == pytest.approx(
            exact_counts[2], rel=0.05, abs=2 if exact_counts[2] else 0
        )


def test_schema_drift_is_reported_per_column(spark, tmp_path):
    source_dir = write_source(tmp_path, {})
    drifted_data = {
        "order_id": ["O1", None],
        "order_date": ["2025-01-01"] * 2,
        "coupon.code": [1, None],
    }
    pq.write_table(pa.table(drifted_data), tmp_path / "src_order.parquet")

    assert collect_sorted_rows(
        profile.schema_problems(spark, source_dir), "column_name", "problem"
    ) == [
        ("coupon.code", "extra"),
        ("customer_id", "missing"),
        ("order_date", "retyped"),
        ("order_id", "nulls"),
        ("order_priority", "missing"),
        ("row_id", "missing"),
        ("tbl_last_dt", "missing"),
    ]
    assert profile.schema_check(spark, source_dir).filter("NOT conforms").count() == 7


def test_cleanup_jobs_are_idempotent_and_preserve_other_rows(spark, awkward, tmp_path):
    copy_dir = str(tmp_path)
    for job in (cleanup.cleanup_orphans, cleanup.purge_test_orders):
        assert any(row.deleted_rows for row in job(spark, awkward, copy_dir).collect())
    for job in (cleanup.cleanup_orphans, cleanup.purge_test_orders):
        assert not any(
            row.deleted_rows for row in job(spark, awkward, copy_dir).collect()
        )

    order_ids = {row["order_id"] for row in read_source_rows(awkward, ORDER)}
    retained_ids = {
        None,
        *(order_id for order_id in order_ids if not order_id.startswith("TEST-")),
    }
    for table in TRANSACTION_TABLES:
        expected_rows = [
            row
            for row in read_source_rows(awkward, table)
            if row["order_id"] in retained_ids
        ]
        actual_rows = OrderSystem(spark, copy_dir).read(table).collect()
        assert {tuple(row) for row in actual_rows} == {
            tuple(row.values()) for row in expected_rows
        }


def test_failed_purge_commits_no_changes(spark, awkward, tmp_path, monkeypatch):
    initial_store = open_working_copy(spark, awkward, str(tmp_path))
    original_write = Transaction._write

    def fail_on_returns(transaction, table, df):
        if table.name.startswith(RETURN.name):
            raise OSError("disk full")
        return original_write(transaction, table, df)

    monkeypatch.setattr(Transaction, "_write", fail_on_returns)
    with pytest.raises(OSError):
        cleanup.purge_test_orders(spark, awkward, str(tmp_path))
    assert Store(spark, str(tmp_path)).version == initial_store.version


def test_purge_requires_prefix_and_separate_copy_dir(spark, tmp_path):
    source_dir = write_source(tmp_path, {ORDER: [order("TEST-1", "C1")]})
    with pytest.raises(ValueError, match="empty prefix"):
        cleanup.purge_test_orders(spark, source_dir, prefix="")
    with pytest.raises(ValueError, match="folder of its own"):
        cleanup.purge_test_orders(spark, source_dir, copy_dir=source_dir)
