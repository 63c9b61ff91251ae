"""Load phase: write a delta to the warehouse, and orchestrate all three phases as one logged run.

A load commits twice. Dimensions are committed first, which is safe because nothing references
their new rows yet. The facts, quarantined rows and SUCCESS log row with the new watermarks are then
committed atomically. After a failure at any point, the next load therefore re-extracts the same
rows and reuses their surrogate keys, so no fact is lost or duplicated.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from tillhouse import clock
from tillhouse.operators.frames import union_by_name
from tillhouse.sources.schemas import Table
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.store import Store, Transaction
from tillhouse.warehouse.checks import IntegrityReport, check_integrity
from tillhouse.warehouse.extract import Inputs, extract
from tillhouse.warehouse.run_log import FAILED, SUCCESS, Run, build_log_row, next_run
from tillhouse.warehouse.schema import (
    DIMENSIONS,
    FACT_SALES,
    QUARANTINE_BY_FACT,
    RUN_LOG,
    STAR_TABLES,
    WAREHOUSE_TABLES,
)
from tillhouse.warehouse.transform import FACTS_BEHIND, LAST_KEYS, Delta, transform

logger = logging.getLogger(__name__)

# Each load may add a directory to a monthly partition or table. Above this limit, compact them.
MAX_PIECES = 30

# A row belongs to either a fact table or its quarantine; writing to one deletes it from the other.
_COUNTERPART_TABLES = QUARANTINE_BY_FACT | {
    quarantine: fact for fact, quarantine in QUARANTINE_BY_FACT.items()
}


class LoadFailedError(Exception):
    """Raised when a load fails. The run is logged as FAILED and the next load retries its work."""


@dataclass(frozen=True)
class LoadSafeguards:
    """Options that let the caller abort a load.

    Attributes:
        max_held_share: reject a batch if the fraction of orphaned facts exceeds this threshold.
        before_facts: called after the dimensions are committed; if it raises, no facts are written.
    """

    max_held_share: float = 1.0
    before_facts: Callable[[], None] | None = None


def run_load(
    inputs: Inputs,
    warehouse_dir: str,
    run_at: datetime | None = None,
    safeguards: LoadSafeguards = LoadSafeguards(),
) -> Store:
    """Load the inputs and return the warehouse; raise :class:`LoadFailedError` if a phase fails."""
    warehouse = Store(inputs.source.spark, warehouse_dir)
    run = next_run(warehouse, run_at or clock.now())
    with Scratch(warehouse.spark) as scratch:
        with logged_phase("EXTRACT", warehouse, run):
            batch = extract(inputs, run, scratch)
        with logged_phase("TRANSFORM", warehouse, run):
            delta = transform(batch, warehouse, run, scratch)
        with logged_phase("LOAD", warehouse, run):
            load(delta, warehouse, run, safeguards)
    warehouse.compact(WAREHOUSE_TABLES, MAX_PIECES)
    return warehouse


def load(
    delta: Delta,
    warehouse: Store,
    run: Run,
    safeguards: LoadSafeguards = LoadSafeguards(),
) -> None:
    """Validate the delta, upsert the dimensions, then merge the facts and log the run."""
    report = check_integrity(delta, warehouse, safeguards.max_held_share)
    with warehouse.transaction() as transaction:
        _upsert(transaction, warehouse, DIMENSIONS, delta, report)
        transaction.properties |= {LAST_KEYS: dict(delta.last_keys), FACTS_BEHIND: True}
    if safeguards.before_facts:
        safeguards.before_facts()

    log_fields = {
        "phase": "LOAD",
        "records_extracted": delta.extracted,
        "records_transformed": sum(report.sizes[table.name] for table in STAR_TABLES),
        "records_loaded": report.sizes[FACT_SALES.name],
        "issues": report.issues,
        **delta.position.to_json(),
    }
    with warehouse.transaction() as transaction:
        non_dimension_tables = [
            table for table in delta.rows if table not in DIMENSIONS
        ]
        _upsert(transaction, warehouse, non_dimension_tables, delta, report)
        transaction.append(
            RUN_LOG, build_log_row(warehouse.spark, run, SUCCESS, **log_fields)
        )
        transaction.properties[FACTS_BEHIND] = False
    logger.info(
        "run %d wrote %s; issues: %s", run.id, dict(report.sizes), report.issues
    )


@contextmanager
def logged_phase(phase: str, warehouse: Store, run: Run) -> Iterator[None]:
    """If the phase fails, append a FAILED row to the run log and raise :class:`LoadFailedError`."""
    try:
        yield
    except Exception as error:
        message = f"{type(error).__name__}: {error}"
        counts = dict.fromkeys(
            ("records_extracted", "records_transformed", "records_loaded"), 0
        )
        log_df = build_log_row(
            warehouse.spark, run, FAILED, phase=phase, error_message=message, **counts
        )
        with warehouse.transaction() as transaction:
            transaction.append(RUN_LOG, log_df)
        raise LoadFailedError(
            f"run {run.id} failed in phase {phase}: {message}"
        ) from error


def _upsert(
    transaction: Transaction,
    warehouse: Store,
    tables: Iterable[Table],
    delta: Delta,
    report: IntegrityReport,
) -> None:
    """Merge the delta's rows into the given tables, skipping existing tables with no changes."""
    for table in set(tables).intersection(delta.rows):
        related_tables = {table, _COUNTERPART_TABLES.get(table, table)}
        if warehouse.has(table) and not any(
            report.sizes[t.name] for t in related_tables
        ):
            continue
        df = delta.rows[table]
        if table in QUARANTINE_BY_FACT.values():
            df = df.hint("rebalance")
        if table.surrogate_key:
            transaction.upsert(
                table, df, outdated=union_by_name(delta.rows[t] for t in related_tables)
            )
        else:
            transaction.append(table, df)
