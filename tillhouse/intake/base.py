"""Base class for intake jobs: validate each submission once and commit all results atomically."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import datetime
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    sha2,
    substring,
    translate,
    when,
    zeroifnull,
)

from tillhouse import clock
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import found_in
from tillhouse.sources.order_system import OrderSystem, open_working_copy
from tillhouse.sources.schemas import Table
from tillhouse.sources.scratch import Scratch

LOADED = "loaded"

# Order system defaults for fields missing from a submission.
DEFAULT_PRIORITY = "Not Specified"
DEFAULT_QUANTITY = 1
DEFAULT_SHIP_MODE = "Standard Class"

# 128 bits: the collision probability across a trillion generated IDs is below 1 in 10^14.
ID_DIGITS = 32


class SubmissionLoader(ABC):
    """Load submissions into a working copy of the order system.

    Each submission gets a receipt, committed in the same transaction as its new rows or its reject
    record. Submissions that already have a receipt are skipped, so reruns are idempotent.
    """

    targets: tuple[Table, ...]
    receipts: Table
    rejects: Table
    accepted: tuple[str, ...] = (LOADED,)

    def __init__(
        self, spark: SparkSession, source_dir: str, copy_dir: str | None = None
    ):
        self.spark = spark
        self.inbox = OrderSystem(spark, source_dir)
        self.store = open_working_copy(spark, source_dir, copy_dir)

    @property
    def tables(self) -> OrderSystem:
        """The current order system tables, including rows added by previous runs."""
        return OrderSystem(self.spark, self.store.root)

    @abstractmethod
    def submissions(self) -> DataFrame:
        """Return all submissions, one row per receipt key."""

    @abstractmethod
    def assess(self, submissions_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Add ``status`` and the values to store. Materialize the result, as it is reused."""

    @abstractmethod
    def new_rows(self, accepted_df: DataFrame) -> Mapping[Table, DataFrame]:
        """Return the rows to append to each target table for the accepted submissions."""

    def summaries(self, receipts_df: DataFrame) -> Mapping[Table, DataFrame]:
        """Return the summary tables to overwrite, computed from all receipts to date."""
        return {}

    def run(self, run_at: datetime | None = None) -> DataFrame:
        """Ingest new submissions and return the receipts from this and all previous runs."""
        run_at = run_at or clock.now()
        existing_receipts_df = self.store.read(self.receipts)
        pending_df = self.submissions().join(
            existing_receipts_df, list(self.receipts.key), "left_anti"
        )
        is_accepted = col("status").isin(*self.accepted)
        detail_columns = set(self.receipts.columns).difference(
            self.receipts.key, ["status"]
        )
        null_if_rejected = {
            name: when(is_accepted, col(name)) for name in detail_columns
        }
        with Scratch(self.spark) as scratch, self.store.transaction() as transaction:
            validated_df = self.assess(pending_df, scratch)
            receipts_df = validated_df.withColumns(null_if_rejected)
            transaction.append(self.receipts, receipts_df)
            rejected_df = validated_df.filter(~is_accepted).withColumnRenamed(
                "status", "reason"
            )
            transaction.append(self.rejects, rejected_df.hint("rebalance"))
            for table, df in self.new_rows(validated_df.filter(is_accepted)).items():
                transaction.append(table, self._stamped(table, df, run_at))
            for table, df in self.summaries(
                union_by_name([existing_receipts_df, receipts_df])
            ).items():
                transaction.replace(table, df)
        return self.store.read(self.receipts)

    def with_new_id(
        self,
        rows: DataFrame,
        table: Table,
        prefix: Column | str,
        *seed: str,
        needed: str = "true",
    ) -> DataFrame:
        """Add the table's ID column, generating unused IDs from ``prefix`` and hex digits.

        The digits are a hash of the ``seed`` columns, so rows with the same seed share an ID and
        reruns and retries are deterministic. Only rows matching the ``needed`` predicate get an ID.
        If any ID collides with an existing one, all IDs are regenerated with a new salt.
        """
        id_column = table.key[0]
        existing_df = self.tables.read(table)

        def generate_ids(attempt: int) -> DataFrame:
            digest = sha2(
                concat_ws(":", lit(f"{self.receipts.name}:{attempt}"), *seed), 256
            )
            hex_digits = translate(substring(digest, 1, ID_DIGITS), "abcdef", "ABCDEF")
            return rows.withColumn(
                id_column, when(expr(needed), concat(lit(prefix), hex_digits))
            )

        return next(
            df
            for df in map(generate_ids, count())
            if found_in(df, existing_df, id_column).isEmpty()
        )

    def _stamped(self, table: Table, rows: DataFrame, run_at: datetime) -> DataFrame:
        """Set the change timestamp so the next warehouse load picks up the rows.

        If the table has a ``row_id`` column, also assign IDs above its current maximum.
        """
        rows = rows.withColumn("tbl_last_dt", timestamp_ntz_literal(run_at))
        if "row_id" not in table.columns:
            return rows
        max_row_id = self.tables.read(table).agg(zeroifnull(F.max("row_id"))).scalar()
        return rows.withColumn("row_id", max_row_id + 1 + monotonically_increasing_id())
