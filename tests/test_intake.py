"""Tests for CSV upload and form ingestion. The CSV lines and forms here are synthetic."""

import json
import os
import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests import one_by_one
from tests.support import (
    EARLY_TIMESTAMP,
    assert_same_rows,
    customer,
    order,
    order_return,
    product,
    collect_sorted_rows,
    select,
    settings,
    read_source_rows,
    write_source,
)
from tillhouse.intake import base, files, forms, uploads
from tillhouse.intake.to_warehouse import intake_to_warehouse
from tillhouse.plans.sql import SALES_CTE
from tillhouse.quality.profile import schema_problems
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import (
    CUSTOMER,
    FORMS,
    LINE,
    ORDER,
    PRODUCT,
    RETURN,
    SOURCE_TABLES,
    UPLOADS,
)

RUN_AT = datetime(2026, 2, 1, 12, 30)
EXISTING_TABLES = {
    CUSTOMER: [customer("C1")],
    PRODUCT: [product("P1"), product("P2")],
    ORDER: [order("O1", "C1")],
}


def upload(file_id, kind, *lines):
    metadata = {"file_id": file_id, "file_kind": kind, "uploaded_at": EARLY_TIMESTAMP}
    return [
        metadata | {"line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines)
    ]


def form(entry_id, kind, **fields):
    return {
        "entry_id": entry_id,
        "form_kind": kind,
        "submitted_at": EARLY_TIMESTAMP,
        **fields,
    }


def read_inserted_rows(spark, copy_dir, table):
    df = OrderSystem(spark, str(copy_dir)).read(table)
    return df.filter(f"tbl_last_dt = TIMESTAMP_NTZ '{RUN_AT}'")


@pytest.mark.parametrize(
    ("kind", "expected", "new_ids"),
    [
        (uploads.OrderUploadLoader, one_by_one.order_uploads, ()),
        (uploads.ReturnUploadLoader, one_by_one.return_uploads, ("return_id",)),
        (forms.OrderFormLoader, one_by_one.order_forms, ("customer_id", "order_id")),
        (forms.LineFormLoader, one_by_one.line_forms, ("product_id",)),
        (forms.ReturnFormLoader, one_by_one.return_forms, ("return_id",)),
    ],
)
def test_bulk_ingestion_matches_row_by_row_reference(
    spark, any_source, tmp_path, kind, expected, new_ids
):
    loader = kind(spark, any_source, str(tmp_path))
    results_df = loader.run(RUN_AT)
    assert_same_rows(results_df.drop(*new_ids).collect(), list(expected(any_source)))

    status_counts = Counter(row.status for row in results_df.collect())
    accepted_count = sum(status_counts.pop(status, 0) for status in kind.accepted)
    assert (
        Counter(row.reason for row in loader.store.read(kind.rejects).collect())
        == status_counts
    )
    assert (
        read_inserted_rows(spark, tmp_path, kind.targets[-1]).count() == accepted_count
    )
    for table in kind.targets:
        keys = collect_sorted_rows(loader.tables.read(table), *table.key)
        assert len(set(keys)) == len(keys)


def test_ingestion_jobs_are_idempotent_on_shared_working_copy(spark, awkward, tmp_path):
    jobs = (uploads.csv_load_orders, uploads.csv_load_returns)
    jobs += (forms.form_order_entry, forms.form_line_entry, forms.form_return_entry)

    def run_all():
        results = [
            collect_sorted_rows(job(spark, awkward, str(tmp_path))) for job in jobs
        ]
        working_copy = OrderSystem(spark, str(tmp_path))
        return results, [
            collect_sorted_rows(working_copy.read(t))
            for t in (CUSTOMER, PRODUCT, ORDER, LINE, RETURN)
        ]

    assert run_all() == run_all()
    assert schema_problems(spark, str(tmp_path)).isEmpty()
    row_ids = collect_sorted_rows(
        OrderSystem(spark, str(tmp_path)).read(LINE), "row_id"
    )
    assert len(set(row_ids)) == len(row_ids)


def test_rejected_line_does_not_create_order(spark, tmp_path):
    upload_rows = upload(
        1,
        "orders",
        "order_id,customer_id,order_date,order_priority,product_id,sales_amount,discount",
        "N1,C1,2025-03-01,Low,nothing,1,0",
        "N1,nobody,2025-03-02,Low,P1,1,0",
        "N1,C1,2025-03-03,High,P2,9999999999,900",
        'N1,C1,2025-03-04,"Say ""when""",P2,1299.99,0.105',
        "N1,nobody,2025-03-05,Low,P1,,",
        "N1,C1,2025-03-06,Low,P2,1,0",
    )
    source = write_source(tmp_path / "source", EXISTING_TABLES | {UPLOADS: upload_rows})
    results_df = uploads.csv_load_orders(spark, source, str(tmp_path / "copy"), RUN_AT)

    statuses = [
        status for _, status in collect_sorted_rows(results_df, "line_no", "status")
    ]
    assert (
        statuses
        == "unknown_product unknown_customer bad_value loaded loaded duplicate".split()
    )
    orders_df = read_inserted_rows(spark, tmp_path / "copy", ORDER)
    expected_order = ("N1", date(2025, 3, 4), 'Say "when"', "C1")
    assert collect_sorted_rows(orders_df, *ORDER.business_columns) == [expected_order]
    assert collect_sorted_rows(
        read_inserted_rows(spark, tmp_path / "copy", LINE),
        "product_id",
        "discount",
        "profit",
    ) == [
        ("P1", Decimal("0.00"), Decimal("0.00")),
        ("P2", Decimal("0.11"), Decimal("1163.49")),
    ]


def test_all_or_nothing_rejects_entire_file_with_invalid_line(spark, tmp_path):
    upload_rows = upload(1, "returns", "return_id", "O1", "O9") + upload(
        2, "returns", "return_id", "O1"
    )
    source = write_source(tmp_path, EXISTING_TABLES | {UPLOADS: upload_rows})
    results_df = uploads.csv_load_returns(spark, source, all_or_nothing=True)
    assert collect_sorted_rows(results_df, "file_id", "status") == [
        (1, "file_rejected"),
        (1, "unknown_order"),
        (2, "loaded"),
    ]


def test_load_report_has_counts_for_every_file(spark, tmp_path):
    header = "order_id,customer_id,order_date,product_id"
    upload_rows = [
        *upload(1, "returns", "return_id", "N1", "N2"),
        *upload(
            2,
            "orders",
            header,
            "N1,C1,2025-03-01,P1",
            "",
            "N1,C1,2025-03-01,P2",
            "junk",
        ),
        *upload(3, "orders", header),
    ]
    report_df = uploads.csv_load_report(
        spark, write_source(tmp_path, EXISTING_TABLES | {UPLOADS: upload_rows})
    )
    assert collect_sorted_rows(report_df) == [
        (1, "returns", 2, 0, 1, 1),
        (2, "orders", 3, 1, 2, 1),
        (3, "orders", 0, 0, 0, 0),
    ]


def test_generated_ids_are_deterministic_and_avoid_collisions(spark, tmp_path):
    tables = EXISTING_TABLES | {FORMS: [form(1, "return", order_id="O1")]}
    source = write_source(tmp_path / "free", tables)
    first_id, rerun_id = (
        forms.form_return_entry(spark, source).first().return_id for _ in range(2)
    )
    colliding_source = write_source(
        tmp_path / "taken", tables | {RETURN: [order_return(first_id, "O1")]}
    )
    fallback_id = forms.form_return_entry(spark, colliding_source).first().return_id
    assert first_id == rerun_id != fallback_id
    assert re.fullmatch("RET-[0-9A-F]+", fallback_id)


def test_forms_deduplicate_new_customers_and_products_by_name(spark, tmp_path):
    sale = {"order_id": " O1 ", "sales": Decimal("80.00"), "discount": Decimal("25.00")}
    overflow_fields = {"sales": Decimal("9999999999.00"), "discount": Decimal("900.00")}
    entries = [
        form(
            1,
            "order",
            customer_name="Bo Lee",
            region="East",
            order_date=date(2026, 1, 2),
        ),
        form(
            2,
            "order",
            customer_name="Bo Lee",
            region="West",
            order_date=date(2026, 1, 3),
        ),
        form(0, "line", product_name="Kite", **sale | overflow_fields),
        form(3, "line", product_name="Kite", **sale),
        form(4, "line", product_name="Kite ", subcategory_id="S2", **sale),
        form(5, "line", product_name="Yo-yo", **sale | {"order_id": "O9"}),
    ]
    source = write_source(tmp_path / "source", EXISTING_TABLES | {FORMS: entries})
    copy_dir = tmp_path / "copy"
    results = forms.form_order_entry(spark, source, str(copy_dir), RUN_AT).collect()
    line_loader = forms.LineFormLoader(spark, source, str(copy_dir))
    line_loader.run(RUN_AT)

    [new_customer] = read_inserted_rows(spark, copy_dir, CUSTOMER).collect()
    assert (new_customer.region, new_customer.market, new_customer.postal_code) == (
        "East",
        "NA",
        "00000",
    )
    assert {row.customer_id for row in results} == {new_customer.customer_id}
    assert sorted(row.order_id[:10] for row in results) == ["EA-2026-BL", "WE-2026-BL"]
    [new_product] = read_inserted_rows(spark, copy_dir, PRODUCT).collect()
    assert collect_sorted_rows(
        read_inserted_rows(spark, copy_dir, LINE),
        "product_id",
        "discount",
        "profit",
        "ship_date",
    ) == [(new_product.product_id, Decimal("0.25"), Decimal("60.00"), date(2025, 1, 1))]
    rejects = dict(
        collect_sorted_rows(
            line_loader.store.read(line_loader.rejects), "reason", "form_json"
        )
    )
    assert json.loads(rejects["duplicate"])["product_name"] == "Kite "


def test_csv_headers_are_validated_against_layouts(spark, any_source):
    rows = read_source_rows(any_source, UPLOADS)
    line_counts = Counter(
        row["file_id"] for row in rows if row["line_no"] and row["line_text"]
    )
    expected = []
    for row in (row for row in rows if row["line_no"] == 0):
        layout = files.LAYOUTS[row["file_kind"]]
        line_count = line_counts[row["file_id"]]
        columns = set(one_by_one.parse_csv_line(row["line_text"]))
        known_columns = set(layout.names)
        status = (
            "bad_header"
            if set(layout.required) - columns
            else "ok" if line_count else "empty"
        )
        differences = (
            ",".join(sorted(known_columns - columns)),
            ",".join(sorted(columns - known_columns)),
        )
        expected.append(
            (row["file_id"], row["file_kind"], *differences, line_count, status)
        )
    assert_same_rows(files.csv_header_check(spark, any_source).collect(), expected)


def test_file_ingestion_preserves_line_order_across_splits(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    copy_dir = str(tmp_path / "copy")
    landing_dir.mkdir()
    contents = {
        "b.csv": [
            "return_id,return_region",
            *(f"O1,depot {n}" for n in range(300)),
            "",
            "O9,West",
        ],
        "a.csv": ["return_id", "O1"],
    }
    for mtime, (name, lines) in enumerate(contents.items()):
        (landing_dir / name).write_text("\r\n".join(lines))
        os.utime(landing_dir / name, (mtime, mtime))
    source = write_source(tmp_path / "source", EXISTING_TABLES)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        for _ in range(2):
            assert (
                files.receive_files(
                    spark, str(landing_dir), "returns", source, copy_dir
                ).count()
                == 2
            )

    stored_rows = (
        OrderSystem(spark, copy_dir)
        .read(UPLOADS)
        .orderBy("file_id", "line_no")
        .collect()
    )
    assert [row.line_text for row in stored_rows] == contents["b.csv"] + contents[
        "a.csv"
    ]
    results_df = uploads.csv_load_returns(spark, copy_dir, copy_dir)
    assert Counter(row.status for row in results_df.collect()) == {
        "loaded": 301,
        "unknown_order": 1,
    }


def test_unknown_order_takes_precedence_over_profit_overflow(spark, tmp_path):
    overflow_fields = {
        "product_name": "Kite",
        "sales": Decimal("9999999999.00"),
        "discount": Decimal("900"),
    }
    entries = [
        form(1, "line", order_id="O9", **overflow_fields),
        form(2, "line", order_id="O1", **overflow_fields),
    ]
    results_df = forms.form_line_entry(
        spark, write_source(tmp_path, EXISTING_TABLES | {FORMS: entries})
    )
    assert collect_sorted_rows(results_df, "entry_id", "status") == [
        (1, "unknown_order"),
        (2, "bad_value"),
    ]


def test_working_copy_tracks_new_exports_and_known_names_skip_id_generation(
    spark, tmp_path, monkeypatch
):
    lookup_keys, original_found_in = [], base.found_in
    monkeypatch.setattr(
        base,
        "found_in",
        lambda *args: lookup_keys.append(args[2]) or original_found_in(*args),
    )
    for run in range(4):
        entries = [
            form(run, "order", customer_name="Bo Lee", order_date=date(2026, 1, 2)),
            form(10 + run, "return", order_id=f"O{run}"),
        ]
        tables = EXISTING_TABLES | {ORDER: [order(f"O{run}", "C1")], FORMS: entries}
        paths = write_source(tmp_path / f"export{run}", tables), str(tmp_path / "copy")
        forms.form_order_entry(spark, *paths)
    assert lookup_keys.count("customer_id") == 4
    assert collect_sorted_rows(forms.form_return_entry(spark, *paths), "status") == [
        ("loaded",)
    ]


def test_ingestion_with_incremental_load_matches_full_recompute(
    spark, any_source, tmp_path
):
    paths = any_source, str(tmp_path / "copy"), str(tmp_path / "warehouse")
    first_rows, rerun_rows = (
        collect_sorted_rows(intake_to_warehouse(spark, *paths)) for _ in range(2)
    )

    working_copy = OrderSystem(spark, paths[1])
    tables = {
        table: working_copy.read(table).toArrow().to_pylist() for table in SOURCE_TABLES
    }
    facts_sql = f"""{SALES_CTE}
        SELECT order_id, customer_id, count(sales), coalesce(sum(sales), 0),
               coalesce(sum(profit), 0), count(return_id)
        FROM (FROM sale UNION ALL BY NAME FROM return_fact) GROUP BY ALL"""
    old_counts = {row[0]: (row[2], row[5]) for row in select(any_source, facts_sql)}
    expected = [
        (*row[:3], row[2] - old_sales, *row[3:], row[5] - old_returns)
        for row in select(write_source(tmp_path / "whole", tables), facts_sql)
        for old_sales, old_returns in [old_counts.get(row[0], (0, 0))]
    ]
    assert_same_rows(first_rows, expected)
    assert rerun_rows == first_rows
