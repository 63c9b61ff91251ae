"""Tests that compare warehouse job output with the reference SQL."""

import pytest

from tests.support import assert_matches_sql, settings
from tillhouse.warehouse import jobs, monitoring, sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.etl_restart_after_failure, "RESTART_ATTEMPTS"),
        (jobs.etl_phased_run, "PHASE_COUNTS"),
        (jobs.cdc_extract, "CHANGED_ROWS"),
        (jobs.build_dim_date, "CALENDAR"),
        (jobs.upsert_dim_customer, "MERGED_CUSTOMERS"),
        (jobs.upsert_dim_product, "MERGED_PRODUCTS"),
        (jobs.upsert_dim_return, "MERGED_RETURNS"),
        (jobs.reconcile_counts, "RECONCILED_COUNTS"),
        (monitoring.etl_status, "LOAD_STATUS"),
        (monitoring.etl_run_history, "LATEST_RUNS"),
        (monitoring.changes_last_24h, "CHANGES_LAST_24H"),
        (monitoring.record_counts, "RECORD_COUNTS"),
    ],
)
def test_job_matches_sql(spark, any_source, job, statement):
    assert_matches_sql(job(spark, any_source), getattr(sql, statement), any_source)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.etl_full_load, "LOADED_SALES_WITHOUT_KEYS"),
        (jobs.etl_incremental_load, "MERGED_SALES_WITHOUT_KEYS"),
    ],
)
def test_sales_facts_match_sql_with_unique_keys(spark, any_source, job, statement):
    sales_df = job(spark, any_source)
    assert_matches_sql(sales_df.drop("sales_key"), getattr(sql, statement), any_source)
    surrogate_keys = [row.sales_key for row in sales_df.collect()]
    assert len(set(surrogate_keys) - {None}) == len(surrogate_keys)


def test_incremental_load_with_auto_broadcast_disabled(spark, awkward):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sales_df = jobs.etl_incremental_load(spark, awkward)
    assert_matches_sql(
        sales_df.drop("sales_key"), sql.MERGED_SALES_WITHOUT_KEYS, awkward
    )


def test_return_facts_match_sql_with_one_to_one_keys(spark, any_source):
    facts_df = jobs.load_fact_return(spark, any_source)
    entities = ("return", "order", "customer")
    without_keys_df = facts_df.drop(*(f"{entity}_key" for entity in entities))
    assert_matches_sql(without_keys_df, sql.RETURN_FACTS_WITHOUT_KEYS, any_source)
    rows = facts_df.collect()
    for entity in entities:
        key_pairs = {(row[f"{entity}_id"], row[f"{entity}_key"]) for row in rows}
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({key for _, key in key_pairs if key > 0})
        )
