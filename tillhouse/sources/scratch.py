"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import ManagedFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

# Compression codec for orders and fact tables. Not used for dimensions, because Spark relies on
# their file size to decide whether to broadcast them.
HIGH_COMPRESSION_CODEC = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs with no explicit output path."""
    return ManagedFolder(spark, shared_folder(spark), prefix).path


class Scratch:
    """A job's temporary directory, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = ManagedFolder(spark, shared_folder(spark), "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder.path}/{uuid4().hex}"

    def save(
        self, rows: DataFrame, split_by: str | None = None, codec: str | None = None
    ) -> DataFrame:
        """Materialize ``rows`` as Parquet and read them back to truncate their lineage.

        This enables column pruning and partition pruning on ``split_by`` downstream, and gives
        Spark accurate size statistics for broadcast join decisions.
        """
        path = self.new_path()
        rows.write.parquet(path, partitionBy=split_by, compression=codec)
        return self.spark.read.schema(rows.schema).parquet(path)
