"""Ingest each changed row exactly once, with one landing table per source table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators.frames import union_by_name
from tillhouse.sources.schemas import CHANGE_COLUMNS, Table
from tillhouse.sources.scratch import new_output_path
from tillhouse.sources.store import Store
from tillhouse.streaming.feed import Feed, consume_feed
from tillhouse.warehouse.change_feed import (
    changed_rows,
    row_identity_columns,
    versioned_table,
)
from tillhouse.warehouse.extract import filter_after_watermark
from tillhouse.warehouse.monitoring import last_watermark

LANDED: dict[Table, Table] = {table: versioned_table(table) for table in CHANGE_COLUMNS}


def land(landing_store: Store, changes: DataFrame) -> None:
    """Deduplicate the changes and append the new ones to the landing tables in one commit.

    Deduplication runs against the landing tables, because streaming state would have to either
    grow unbounded or drop late changes. Change ids increase in arrival order, so Parquet statistics
    skip all existing files outside the batch's id range.
    """
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is None:
        return
    with landing_store.transaction() as transaction:
        for table, landing_table in LANDED.items():
            existing_df = landing_store.read(landing_table).filter(
                col("change_id").between(min_id, max_id)
            )
            incoming_df = changed_rows(changes, table).distinct()
            transaction.append(
                landing_table, incoming_df.join(existing_df, "change_id", "left_anti")
            )


def stream_cdc_extract(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Land every row version timestamped after the last successful load, and list the landed rows.

    The watermark is read when the landing store is created and is reused when the stream resumes.
    """
    landing_store = Store(spark, landing_dir or new_output_path(spark, "landing"))
    if not landing_store.version:
        with landing_store.transaction() as transaction:
            transaction.properties["watermark"] = last_watermark(
                spark, source_dir
            ).isoformat()
    watermark = datetime.fromisoformat(landing_store.properties["watermark"])

    def land_batch(batch_df: DataFrame) -> None:
        land(landing_store, filter_after_watermark(batch_df, watermark))

    consume_feed(
        spark, source_dir, feed, f"{landing_store.root}/streams/landing", land_batch
    )
    return union_by_name(
        landing_store.read(landing_table).select(
            "change_id", *row_identity_columns(table), "tbl_last_dt"
        )
        for table, landing_table in LANDED.items()
    )
