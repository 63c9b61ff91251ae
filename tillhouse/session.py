"""SparkSession setup and concurrent job execution."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small batch spans many monthly partitions; avoid writing them sequentially in one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Prefer shuffled hash join to sort-merge join when runtime partition sizes fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2000 partitions Spark reports only average block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    # A single load overflows the default codegen cache, and streaming runs the load repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

MAX_CONCURRENT_JOBS = 8

K = TypeVar("K")
V = TypeVar("V")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with ``conf`` overriding ``DEFAULT_SPARK_CONF``.

    If ``master`` is omitted, ``spark-submit`` supplies it.
    """
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark jobs concurrently and return their results by key.

    This lets small jobs use executors that a large job leaves idle. All jobs finish before any
    exception is raised, so no writes are in progress when the caller handles it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(job))
            for key, job in jobs.items()
        }
    return {key: future.result() for key, future in futures.items()}
