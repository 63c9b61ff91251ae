"""Transform step: compute the rows to upsert for a batch without writing to the warehouse."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import candidates, with_match_flag, picked, shuffled
from tillhouse.operators.numbering import assign_sequential_ids
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import (
    CATEGORY,
    CUSTOMER,
    LINE,
    ORDER,
    PRODUCT,
    RETURN,
    SUBCATEGORY,
    TRANSACTION_TABLES,
    Table,
)
from tillhouse.sources.scratch import HIGH_COMPRESSION_CODEC, Scratch
from tillhouse.sources.store import STORED_IN, Store, archive_table_for
from tillhouse.warehouse.dimensions import (
    with_audit_columns,
    build_date_dimension,
    resolve_product_hierarchy,
    filter_newer_versions,
)
from tillhouse.warehouse.extract import ExtractedBatch
from tillhouse.warehouse.facts import ParentLookups, changed_return_facts, changed_sales
from tillhouse.warehouse.run_log import Position, Run
from tillhouse.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_RETURN,
    FACT_RETURN,
    FACT_SALES,
    HELD_LINES,
    HELD_RETURNS,
    ORDER_HEADER,
    QUARANTINE_BY_FACT,
    SKIPPED_CHANGES,
)

# Warehouse property keys: the highest surrogate key of each table, and whether a load stopped
# between writing the dimensions and the facts.
LAST_KEYS = "last_keys"
FACTS_BEHIND = "facts_behind"

# Warehouse tables whose rows map one-to-one to those of a source table.
SOURCE_BY_TARGET = {
    DIM_CUSTOMER: CUSTOMER,
    DIM_PRODUCT: PRODUCT,
    DIM_RETURN: RETURN,
    ORDER_HEADER: ORDER,
}


@dataclass(frozen=True)
class Delta:
    """The rows to upsert into each warehouse table, and the load metadata to record with them."""

    rows: Mapping[Table, DataFrame]
    last_keys: Mapping[str, int]
    position: Position
    extracted: int


def transform(
    batch: ExtractedBatch, warehouse: Store, run: Run, scratch: Scratch
) -> Delta:
    """Compute the delta between the batch and the warehouse, materializing it in ``scratch``.

    An initial load runs the same merge against empty tables; the optimizer eliminates those joins.
    """
    return _BatchMerger(batch, warehouse, run, scratch).delta()


class _BatchMerger:
    """Computes the delta for one batch: parent tables first, then the affected facts."""

    def __init__(
        self, batch: ExtractedBatch, warehouse: Store, run: Run, scratch: Scratch
    ):
        self.batch = batch
        self.warehouse = warehouse
        self.run = run
        self.scratch = scratch
        self.spark = warehouse.spark
        self.stored_keys = warehouse.properties.get(LAST_KEYS, {})
        self.last_keys = dict(self.stored_keys)
        self.changed: dict[Table, DataFrame] = {}

    def delta(self) -> Delta:
        tasks = {
            table: partial(self._mirror, table)
            for table, source in SOURCE_BY_TARGET.items()
            if source in self.batch.rows
        }
        if SKIPPED_CHANGES in self.batch.rows:
            tasks[SKIPPED_CHANGES] = self._newly_skipped
        self.changed = run_concurrently(self.spark, tasks)

        if self._facts_are_due():
            self.changed |= self._facts()
        return Delta(self.changed, self.last_keys, self.batch.position, self.batch.size)

    def _facts_are_due(self) -> bool:
        """Return whether any fact may change, so that a no-op load never reads the fact tables."""
        if not self.warehouse.has(FACT_SALES):
            return ORDER in self.batch.rows or LINE in self.batch.rows
        if self.warehouse.properties[FACTS_BEHIND]:
            return True
        change_dfs = [*self.changed.values(), self.batch.rows.get(LINE)]
        return any(df is not None and not df.isEmpty() for df in change_dfs)

    def _mirror(self, table: Table) -> DataFrame:
        incoming_df = self.batch.rows[SOURCE_BY_TARGET[table]]
        existing_df = self.warehouse.located(table)
        if SOURCE_BY_TARGET[table] in TRANSACTION_TABLES and self.warehouse.has(table):
            # Pre-filter to avoid a full-table shuffle: the outer join cannot broadcast its small side.
            existing_df = candidates(existing_df, incoming_df, table.key[0])
        changes_df = filter_newer_versions(table, incoming_df, existing_df)
        if table is DIM_PRODUCT:
            hierarchy_dfs = self.batch.rows[SUBCATEGORY], self.batch.rows[CATEGORY]
            changes_df = resolve_product_hierarchy(
                changes_df, existing_df, *hierarchy_dfs
            )
        # Sort dimensions by natural key so rebuilds assign the same surrogate keys; orders skip the sort.
        return self._with_keys(
            table, changes_df, order=() if table is ORDER_HEADER else table.key
        )

    def _newly_skipped(self) -> DataFrame:
        return self._not_stored(SKIPPED_CHANGES, self.batch.rows[SKIPPED_CHANGES])

    def _facts(self) -> dict[Table, DataFrame]:
        lines_df = self.batch.rows.get(LINE, FACT_SALES.empty(self.spark))
        affected_orders_df = (
            self._affected_orders(lines_df) if self.warehouse.has(FACT_SALES) else None
        )
        customer_keys_df = self._key_map(DIM_CUSTOMER)
        product_keys_df = self._key_map(DIM_PRODUCT)
        if affected_orders_df is not None:
            # An incremental batch is cheap to shuffle; a broadcast would collect all keys for every batch.
            customer_keys_df = shuffled(customer_keys_df)
            product_keys_df = shuffled(product_keys_df)
        parents = ParentLookups(
            orders=self._current(ORDER_HEADER, affected_orders_df),
            returns=self._current(DIM_RETURN, affected_orders_df),
            customer_keys=customer_keys_df,
            product_keys=product_keys_df,
        )
        tasks = {
            FACT_SALES: partial(self._sales, lines_df, parents, affected_orders_df),
            FACT_RETURN: partial(self._returns, parents, affected_orders_df),
            DIM_DATE: partial(self._new_days, lines_df),
        }
        changes_by_table = run_concurrently(self.spark, tasks)
        for fact, quarantine in QUARANTINE_BY_FACT.items():
            changes_by_table[quarantine] = changes_by_table[fact].filter(
                col("reason").isNotNull()
            )
            changes_by_table[fact] = changes_by_table[fact].filter(
                col("reason").isNull()
            )
        return changes_by_table

    def _affected_orders(self, lines_df: DataFrame) -> DataFrame:
        """Return the orders whose facts need reprocessing.

        An order is ``revised`` if its header, lines or returns changed. The others are included
        only to retry quarantined rows, whose parent records may have arrived. Returns that a
        failed run wrote to the dimension count as changed, because their facts were never written.
        """
        returns_df = self._changes(DIM_RETURN)
        if self.warehouse.properties[FACTS_BEHIND]:
            is_from_failed_run = col("run_id") > self.run.last_success_id
            returns_df = union_by_name(
                [returns_df, self.warehouse.read(DIM_RETURN).filter(is_from_failed_run)]
            )
        existing_return_facts_df = picked(
            self.warehouse.read(FACT_RETURN), returns_df, RETURN.key
        )
        revised_dfs = [
            self._changes(ORDER_HEADER),
            lines_df,
            returns_df,
            existing_return_facts_df,
        ]
        quarantined_dfs = [
            self.warehouse.read(table) for table in QUARANTINE_BY_FACT.values()
        ]
        orders_df = union_by_name(
            df.select("order_id", lit(is_revised).alias("revised"))
            for is_revised, dfs in ((True, revised_dfs), (False, quarantined_dfs))
            for df in dfs
        )
        return self.scratch.save(
            orders_df.groupBy("order_id").agg(F.max("revised").alias("revised"))
        )

    def _sales(
        self,
        lines_df: DataFrame,
        parents: ParentLookups,
        affected_orders_df: DataFrame | None,
    ) -> DataFrame:
        existing_dfs = [self.warehouse.located(HELD_LINES)]
        if affected_orders_df is not None:
            revised_orders_df = affected_orders_df.filter("revised").select("order_id")
            existing_dfs.append(self.warehouse.matching(FACT_SALES, revised_orders_df))
        return self._with_keys(
            FACT_SALES, changed_sales(lines_df, union_by_name(existing_dfs), parents)
        )

    def _returns(
        self, parents: ParentLookups, affected_orders_df: DataFrame | None
    ) -> DataFrame:
        existing_dfs = [self.warehouse.located(HELD_RETURNS)]
        if affected_orders_df is not None:
            existing_dfs.append(
                picked(
                    self.warehouse.located(FACT_RETURN), affected_orders_df, ORDER.key
                )
            )
        else:
            returned_orders_df = candidates(parents.orders, parents.returns, "order_id")
            parents = parents._replace(orders=returned_orders_df)
        changes_df = changed_return_facts(union_by_name(existing_dfs), parents)
        if self.warehouse.has(archive_table_for(FACT_RETURN)):
            # A missing fact whose return is unchanged was archived and must not be reinserted.
            changed_returns_df = parents.returns.filter(
                col("run_id") > self.run.last_success_id
            )
            changes_df = with_match_flag(
                changes_df, changed_returns_df, "return_key", "is_news"
            )
            changes_df = changes_df.filter(col("is_news") | col(STORED_IN).isNotNull())
        return self.scratch.save(with_audit_columns(changes_df, self.run))

    def _new_days(self, lines_df: DataFrame) -> DataFrame:
        existing_dates_df = self.warehouse.read(DIM_DATE).select("full_date")
        order_dates_df = (
            self._changes(ORDER_HEADER).select("order_date").union(existing_dates_df)
        )
        ship_dates_df = union_by_name(
            [lines_df, self.warehouse.read(HELD_LINES)]
        ).select("ship_date")
        dim_date_df = build_date_dimension(
            order_dates_df, ship_dates_df, self.run.time.date()
        )
        return self._not_stored(DIM_DATE, with_audit_columns(dim_date_df, self.run))

    def _current(self, table: Table, affected_orders_df: DataFrame | None) -> DataFrame:
        """Return the post-upsert table, limited to affected orders and returns with a null order ID."""
        existing_df = self.warehouse.read(table)
        changes_df = self._changes(table)
        if affected_orders_df is not None:
            null_order_id_df = existing_df.filter(col("order_id").isNull())
            existing_df = picked(existing_df, affected_orders_df, ORDER.key)
            if table is DIM_RETURN:
                existing_df = existing_df.unionByName(null_order_id_df)
        merged_df = union_by_name(
            [
                existing_df.join(shuffled(changes_df), list(table.key), "left_anti"),
                changes_df,
            ]
        )
        # Both fact tables use these rows, so materialize them to scan the stored table only once.
        return merged_df if affected_orders_df is None else self.scratch.save(merged_df)

    def _key_map(self, table: Table) -> DataFrame:
        """Return the natural-to-surrogate key lookup. Keys are immutable, so no join is needed."""
        surrogate_key = table.surrogate_key
        new_rows_df = self._changes(table).filter(
            col(surrogate_key) > self.stored_keys.get(table.name, 0)
        )
        return union_by_name(
            df.select(*table.key, surrogate_key)
            for df in (self.warehouse.read(table), new_rows_df)
        )

    def _changes(self, table: Table) -> DataFrame:
        return self.changed[table] if table in self.changed else table.empty(self.spark)

    def _not_stored(self, table: Table, df: DataFrame) -> DataFrame:
        return self.scratch.save(
            df.join(self.warehouse.read(table), [*table.key], "left_anti")
        )

    def _with_keys(
        self, table: Table, df: DataFrame, order: tuple[str, ...] = ()
    ) -> DataFrame:
        max_existing_key = self.stored_keys.get(table.name, 0)
        codec = HIGH_COMPRESSION_CODEC if table.month_of else None
        df, self.last_keys[table.name] = assign_sequential_ids(
            with_audit_columns(df, self.run),
            table.surrogate_key,
            self.scratch,
            max_existing_key,
            order,
            codec,
        )
        return df
