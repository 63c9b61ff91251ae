"""Read the change feed in micro-batches with Structured Streaming."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import filesystem
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import CHANGES
from tillhouse.sources.scratch import Scratch

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class Feed:
    """Source directory and trigger settings for a Parquet change feed.

    Attributes:
        folder: directory where change files arrive.
        files_per_batch: maximum files per micro-batch; defaults to all available files.
        interval: processing-time trigger interval, such as '5 minutes'. By default the stream
            processes the available files and stops, which suits scheduled jobs.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None


def replay_changes(
    spark: SparkSession,
    source_dir: str,
    feed_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> Feed:
    """Write an export's change table as a multi-batch feed, unless it was already written."""
    if not filesystem.exists(spark, f"{feed_dir}/_SUCCESS"):
        changes_df = OrderSystem(spark, source_dir).read(CHANGES)
        rows_per_file = ceil(changes_df.count() / num_batches)
        changes_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            feed_dir, mode="append"
        )
    files = filesystem.glob_paths(spark, feed_dir, "*.parquet")
    return Feed(feed_dir, files_per_batch=ceil(len(files) / num_batches))


def consume_feed(
    spark: SparkSession,
    source_dir: str,
    feed: Feed | None,
    state_dir: str,
    batch_handler: Callable[[DataFrame], object],
) -> None:
    """Call ``batch_handler`` on each micro-batch; without a feed, replay the export's changes.

    The checkpoint in ``state_dir`` tracks completed batches. An interrupted batch is reprocessed
    on restart, so ``batch_handler`` must be idempotent.
    """
    feed = feed or replay_changes(spark, source_dir, f"{state_dir}/replayed")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch to move it out of the streaming session, where AQE is disabled.
        with Scratch(spark) as scratch:
            batch_handler(scratch.save(batch_df))

    read_options = (
        {"maxFilesPerTrigger": feed.files_per_batch} if feed.files_per_batch else {}
    )
    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    query = (
        spark.readStream.schema(CHANGES.ddl)
        .options(**read_options)
        .parquet(feed.folder)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
