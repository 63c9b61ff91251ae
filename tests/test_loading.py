"""Tests for incremental loads: late-arriving data, updates, failures, watermarks and phases."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import (
    EARLY_TIMESTAMP,
    change,
    customer,
    line,
    order,
    order_return,
    product,
    collect_sorted_rows,
    read_source_rows,
    write_source,
)
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import (
    CATEGORY,
    CHANGES,
    CUSTOMER,
    LINE,
    LOAD_HISTORY,
    ORDER,
    PRODUCT,
    RETURN,
    SUBCATEGORY,
)
from tillhouse.sources.store import Store
from tillhouse.warehouse.extract import Inputs
from tillhouse.warehouse.jobs import denormalize_sales, etl_incremental_load
from tillhouse.warehouse.load import LoadFailedError, LoadSafeguards, run_load
from tillhouse.warehouse.monitoring import etl_status
from tillhouse.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_RETURN,
    FACT_SALES,
    FACTS,
    HELD_LINES,
    HELD_RETURNS,
    QUARANTINE_BY_FACT,
    RUN_LOG,
    SKIPPED_CHANGES,
    STAR_TABLES,
)

FEBRUARY, MARCH, APRIL = (datetime(2025, month, 1) for month in (2, 3, 4))
NOW = datetime(2025, 6, 1)
BASE_TABLES = {
    CUSTOMER: [customer("C1"), customer("C2", region="East")],
    PRODUCT: [product("P1")],
    ORDER: [order("O1", "C1"), order("O2", "C2")],
    LINE: [line("O1", "P1"), line("O2", "P1", ship_date=date(2025, 2, 3))],
    RETURN: [order_return("R1", "O1")],
}


@pytest.fixture
def load(spark, tmp_path, tmp_path_factory):
    """Return a function that loads a new source export into the same warehouse on each call."""

    def load_export(rows_by_table, *changes, safeguards=LoadSafeguards(), **options):
        source_dir = write_source(
            tmp_path_factory.mktemp("export"), rows_by_table | {CHANGES: changes}
        )
        source = OrderSystem(spark, source_dir)
        inputs = Inputs(
            source, feed=source.read(CHANGES) if changes else None, **options
        )
        return run_load(inputs, str(tmp_path), NOW, safeguards)

    return load_export


def stop():
    raise OSError("the cluster went away")


def test_row_counts_reconcile_and_dimension_keys_are_valid(
    spark, awkward, awkward_warehouse
):
    warehouse = Store(spark, awkward_warehouse)
    for source_table, fact in ((LINE, FACT_SALES), (RETURN, FACT_RETURN)):
        stored_count = (
            warehouse.read(fact).count()
            + warehouse.read(QUARANTINE_BY_FACT[fact]).count()
        )
        assert stored_count == len(read_source_rows(awkward, source_table))
    for dimension in DIMENSIONS:
        key_column = next(iter(dimension.columns))
        keys = collect_sorted_rows(warehouse.read(dimension), key_column)
        assert len(set(keys)) == len(keys)
        for fact in (fact for fact in FACTS if key_column in fact.columns):
            assert set(collect_sorted_rows(warehouse.read(fact), key_column)) <= {
                (None,),
                *keys,
            }


def test_reloading_unchanged_rows_does_not_rewrite_tables(load):
    first = load(BASE_TABLES)
    second = load(BASE_TABLES, overlap=timedelta(days=1))
    assert [second.folders(t) for t in STAR_TABLES] == [
        first.folders(t) for t in STAR_TABLES
    ]
    assert collect_sorted_rows(second.read(RUN_LOG), "run_id", "records_loaded") == [
        (1, 2),
        (2, 0),
    ]


def test_incremental_load_limits_write_amplification(load, tmp_path):
    def count_stored_rows():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    tables = BASE_TABLES | {
        CUSTOMER: [customer(f"C{n}") for n in range(500)],
        ORDER: [order(f"O{n}", f"C{n}") for n in range(500)],
        LINE: [
            line(f"O{n}", "P1", ship_date=date(2025, 1 + n % 3, 3)) for n in range(500)
        ],
    }
    load(tables)
    initial_count = count_stored_rows()
    updates = {
        "customer_row": customer("C7", city="Osk"),
        "order_row": order("O8", "C8", order_priority="Low"),
        "line_row": line("O9", "P1", sales=Decimal("99.00")),
    }
    warehouse = load(tables, change(1, MARCH, **updates))
    # One customer, one order and two sales, each with a delete record, plus one run log row.
    assert count_stored_rows() - initial_count == 4 * 2 + 1
    assert warehouse.read(FACT_SALES).groupBy().sum("sales").first()[0] == 499 * 10 + 99


def test_stale_change_is_not_applied_on_rerun(spark, tmp_path):
    history = [{"run_id": 1, "run_timestamp": MARCH, "status": "SUCCESS"}]
    changes = [
        change(1, APRIL, line_row=line("O2", "P1", sales=Decimal("20.00"))),
        change(2, FEBRUARY, line_row=line("O1", "P1", sales=Decimal("99.00"))),
    ]
    source_dir = write_source(
        tmp_path / "source", BASE_TABLES | {LOAD_HISTORY: history, CHANGES: changes}
    )
    for _ in range(2):
        sales_df = etl_incremental_load(spark, source_dir, str(tmp_path / "warehouse"))
        assert collect_sorted_rows(sales_df, "order_id", "sales") == [
            ("O1", 10),
            ("O2", 20),
        ]


def test_orphans_are_quarantined_with_reason_until_parent_arrives(load):
    tables_with_orphans = BASE_TABLES | {
        ORDER: [order("O1", "C1"), order("O2", "C9")],
        LINE: [line("O1", "P9"), line("O2", "P1"), line("O9", "P1")],
        RETURN: [
            order_return("R1", None),
            order_return("R2", "O2"),
            order_return("R3", "O9"),
        ],
    }
    warehouse = load(tables_with_orphans)
    assert warehouse.read(RUN_LOG).first().issues == {
        "src_order: unknown_customer": 1,
        **{
            f"src_order_product: unknown_{entity}": 1
            for entity in ("product", "customer", "order")
        },
        "src_return: missing_order": 1,
        **{f"src_return: unknown_{entity}": 1 for entity in ("customer", "order")},
    }
    assert collect_sorted_rows(warehouse.read(HELD_LINES), "order_id", "reason") == [
        ("O1", "unknown_product"),
        ("O2", "unknown_customer"),
        ("O9", "unknown_order"),
    ]

    parent_rows = {"customer_row": customer("C9"), "product_row": product("P9")}
    warehouse = load(
        tables_with_orphans,
        change(1, MARCH, **parent_rows, order_row=order("O9", "C9")),
    )
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "order_id") == [
        ("O1",),
        ("O2",),
        ("O9",),
    ]
    assert collect_sorted_rows(warehouse.read(FACT_RETURN), "return_id") == [
        ("R2",),
        ("R3",),
    ]
    assert warehouse.read(HELD_LINES).isEmpty()
    assert collect_sorted_rows(warehouse.read(HELD_RETURNS), "return_id") == [("R1",)]


def test_surrogate_key_is_stable_across_quarantine_and_partition_change(load):
    initial_warehouse = load(BASE_TABLES)
    initial_keys = collect_sorted_rows(
        initial_warehouse.read(FACT_SALES), "order_id", "sales_key"
    )
    unknown_customer_change = change(1, FEBRUARY, order_row=order("O1", "nobody"))
    warehouse = load(BASE_TABLES, unknown_customer_change)
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "order_id") == [("O2",)]
    assert warehouse.read(FACT_RETURN).isEmpty()

    updated_line = line("O1", "P1", ship_date=date(2025, 5, 5))
    warehouse = load(
        BASE_TABLES,
        unknown_customer_change,
        change(2, MARCH, order_row=order("O1", "C2"), line_row=updated_line),
    )
    assert (
        collect_sorted_rows(warehouse.read(FACT_SALES), "order_id", "sales_key")
        == initial_keys
    )
    warehouse.compact([FACT_SALES])
    assert warehouse.months(FACT_SALES) == [date(2025, 2, 1), date(2025, 5, 1)]
    assert initial_warehouse.folders(FACT_SALES)[1] in warehouse.folders(FACT_SALES)
    assert max(collect_sorted_rows(warehouse.read(DIM_DATE), "date_key")) == (20250505,)


def test_return_update_from_failed_load_is_applied_by_next_load(spark, load, tmp_path):
    load(BASE_TABLES)
    return_change = change(1, MARCH, return_row=order_return("R1", "O2"))
    with pytest.raises(LoadFailedError, match="went away"):
        load(BASE_TABLES, return_change, safeguards=LoadSafeguards(before_facts=stop))
    status = etl_status(spark, str(tmp_path), NOW).first()
    assert (status.success_count, status.watermark) == (1, EARLY_TIMESTAMP)

    warehouse = load(BASE_TABLES)
    sales_df = denormalize_sales(warehouse)
    assert collect_sorted_rows(sales_df, "order_id", "return_id") == [
        ("O1", None),
        ("O2", "R1"),
    ]
    assert collect_sorted_rows(
        warehouse.read(FACT_RETURN), "return_id", "order_id"
    ) == [("R1", "O2")]
    assert collect_sorted_rows(
        warehouse.read(RUN_LOG), "run_id", "status", "records_loaded"
    ) == [
        (1, "SUCCESS", 2),
        (2, "FAILED", 0),
        (3, "SUCCESS", 2),
    ]


def test_watermarks_do_not_skip_out_of_order_changes(load):
    future_dated_line = line("O2", "P1", tbl_last_dt=datetime(2099, 1, 1))
    tables = BASE_TABLES | {LINE: [line("O1", "P1"), future_dated_line]}
    applied_change = change(1, APRIL, customer_row=customer("C1", city="Osk"))
    load(tables, applied_change)

    updated_line = line(
        "O1", "P1", sales=Decimal("99.00"), tbl_last_dt=NOW + timedelta(hours=1)
    )
    tables |= {
        LINE: [updated_line, future_dated_line],
        ORDER: [order("O1", "C2", tbl_last_dt=FEBRUARY), order("O2", "C2")],
    }
    late_change = change(2, MARCH, customer_row=customer("C2", region="North"))
    sales_df = denormalize_sales(load(tables, applied_change, late_change))
    assert collect_sorted_rows(sales_df, "order_id", "region", "sales")[0] == (
        "O1",
        "North",
        Decimal("99.00"),
    )


def test_skipped_change_is_recorded_once_with_reason(load):
    invalid_change = change(
        1, MARCH, customer_row=customer("C1", city=None, region=None, postal_code=None)
    )
    warehouse = load(BASE_TABLES, invalid_change, invalid_change, tables=[CUSTOMER])
    assert collect_sorted_rows(
        warehouse.read(SKIPPED_CHANGES), "change_id", "table_name", "reason"
    ) == [(1, "src_customer", "null in city, region")]


def test_category_rename_propagates_to_unchanged_products(load):
    def make_tables(category_name):
        subcategory = {
            "subcategory_id": "S1",
            "subcategory_name": "Lamps",
            "category_id": "G1",
        }
        category = {"category_id": "G1", "category_name": category_name}
        return BASE_TABLES | {SUBCATEGORY: [subcategory], CATEGORY: [category]}

    load(make_tables("Light"), tables=[PRODUCT])
    warehouse = load(make_tables("Lighting"), tables=[PRODUCT])
    assert collect_sorted_rows(
        warehouse.read(DIM_PRODUCT), "product_key", "category_name"
    ) == [(1, "Lighting")]


def test_repeated_loads_trigger_compaction(load, monkeypatch):
    monkeypatch.setattr("tillhouse.warehouse.load.MAX_PIECES", 2)
    for n in range(3):
        warehouse = load({CUSTOMER: [customer(f"C{n}")]}, tables=[CUSTOMER])
    for table in (DIM_CUSTOMER, RUN_LOG):
        assert (len(warehouse.folders(table)), warehouse.read(table).count()) == (1, 3)


def test_null_profit_is_imputed(load):
    warehouse = load(
        BASE_TABLES | {LINE: [line("O1", "P1", profit=None, discount=Decimal("0.25"))]}
    )
    assert collect_sorted_rows(warehouse.read(FACT_SALES), "profit") == [
        (Decimal("7.50"),)
    ]


def test_exceeding_quarantine_threshold_aborts_load_before_writing(
    spark, load, tmp_path
):
    with pytest.raises(LoadFailedError, match="2 of 2 rows for fact_sales"):
        load(BASE_TABLES | {PRODUCT: []}, safeguards=LoadSafeguards(max_held_share=0.5))
    assert not any(Store(spark, str(tmp_path)).has(table) for table in STAR_TABLES)
