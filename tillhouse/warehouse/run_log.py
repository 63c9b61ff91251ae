"""Warehouse run log: one row per load, including the checkpoint that the next load resumes from."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from tillhouse.clock import INITIAL_WATERMARK
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.schemas import Table
from tillhouse.sources.store import Store
from tillhouse.warehouse.schema import RUN_LOG

SUCCESS = "SUCCESS"
FAILED = "FAILED"


@dataclass(frozen=True)
class Position:
    """Source checkpoint: the loaded tables, their watermarks and the last change feed ID read.

    A watermark is the maximum timestamp read from its table, not the run timestamp. This avoids
    missing rows that change during a load or between the snapshots of two tables.
    """

    read_until: Mapping[str, datetime] = field(default_factory=dict)
    last_change_id: int | None = None
    loaded_tables: frozenset[str] = frozenset()

    def to_json(self) -> dict:
        """Serialize the checkpoint to a JSON-compatible dict."""
        watermarks = {name: ts.isoformat() for name, ts in self.read_until.items()}
        return {
            "read_until": watermarks,
            "last_change_id": self.last_change_id,
            "loaded_tables": sorted(self.loaded_tables),
        }

    @classmethod
    def from_json(cls, data: Mapping) -> "Position":
        """Deserialize a checkpoint from the output of :meth:`to_json`."""
        watermarks = {
            name: datetime.fromisoformat(ts) for name, ts in data["read_until"].items()
        }
        return cls(watermarks, data["last_change_id"], frozenset(data["loaded_tables"]))


@dataclass(frozen=True)
class Run:
    """An in-progress load, with the ID and checkpoint of the last successful run."""

    id: int
    time: datetime
    last_success_id: int = 0
    position: Position = field(default_factory=Position)


def next_run(warehouse: Store, run_at: datetime) -> Run:
    """Build the next run from the run log. Failed runs do not advance the checkpoint."""
    if not warehouse.has(RUN_LOG):
        return Run(1, run_at)
    successful_run_id = when(col("status") == SUCCESS, col("run_id"))
    last_success = max_by(struct("run_id", *Position().to_json()), successful_run_id)
    last_id, success_row = (
        warehouse.read(RUN_LOG).agg(F.max("run_id"), last_success).first()
    )
    if success_row is None:
        return Run(last_id + 1, run_at)
    loaded_tables = frozenset(success_row.loaded_tables or ())
    position = Position(
        success_row.read_until, success_row.last_change_id, loaded_tables
    )
    return Run(last_id + 1, run_at, success_row.run_id, position)


def get_unloaded_tables(warehouse: Store, tables: Iterable[Table]) -> list[Table]:
    """Return the given source tables that no successful run has read."""
    loaded_tables = next_run(warehouse, INITIAL_WATERMARK).position.loaded_tables
    return [table for table in tables if table.name not in loaded_tables]


def build_log_row(
    spark: SparkSession, run: Run, status: str, **values: object
) -> DataFrame:
    """Build the log row for a run. Optional columns omitted from ``values`` are null."""
    record = {
        "run_id": run.id,
        "run_timestamp": run.time.isoformat(),
        "status": status,
        **values,
    }
    return create_literal_df(spark, [record], RUN_LOG.ddl)
