"""Tests that jobs shuffle or broadcast only the rows they change or need."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from tests import support
from tests.support import (
    count_exchange_rows,
    collect_sorted_rows,
    settings,
    write_source,
)
from tillhouse.operators import joins
from tillhouse.operators.numbering import assign_sequential_ids
from tillhouse.partitions import archive, layout
from tillhouse.plans.mart import CachedStarMart
from tillhouse.questions import dialogue, narration
from tillhouse.questions.chat import _read_exported_lines
from tillhouse.reports import geography, products, returns
from tillhouse.sources.order_system import OrderSystem, open_working_copy
from tillhouse.sources.schemas import CUSTOMER, LINE, ORDER, PRODUCT, RETURN
from tillhouse.sources.scratch import Scratch
from tillhouse.sources.store import archive_table_for
from tillhouse.warehouse.extract import Inputs
from tillhouse.warehouse.jobs import denormalize_sales
from tillhouse.warehouse.load import run_load

DATASET_SIZE = 12000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    """Write an export of single-line orders, each with a distinct customer and product."""
    ids = range(DATASET_SIZE)
    tables = {
        CUSTOMER: [support.customer(f"C{n}") for n in ids],
        PRODUCT: [support.product(f"P{n}") for n in ids],
        ORDER: [support.order(f"O{n}", f"C{n}") for n in ids],
        LINE: [support.line(f"O{n}", f"P{n}") for n in ids],
        RETURN: [support.order_return(f"R{n}", f"O{n}") for n in ids[::100]],
    }
    return write_source(tmp_path_factory.mktemp("export"), tables)


def track_intermediate_exchange_rows(monkeypatch, exchange="Exchange") -> list[int]:
    """Patch Scratch.save and return a list that records each call's exchange row count."""
    row_counts, original_save = [], Scratch.save

    def spy_save(self, rows, *args, **kwargs):
        row_counts.append(count_exchange_rows(rows, exchange))
        return original_save(self, rows, *args, **kwargs)

    monkeypatch.setattr(Scratch, "save", spy_save)
    return row_counts


def with_revised_orders(spark, source_dir, copy_dir) -> Inputs:
    """Return load inputs for a working copy with a newer version of every tenth order."""
    orders_df = OrderSystem(spark, source_dir).read(ORDER).filter("order_id LIKE '%7'")
    updates = {
        "order_priority": lit("Low"),
        "tbl_last_dt": expr("tbl_last_dt + INTERVAL 1 DAY"),
    }
    with open_working_copy(
        spark, source_dir, str(copy_dir)
    ).transaction() as transaction:
        transaction.append(ORDER, orders_df.withColumns(updates))
    return Inputs(OrderSystem(spark, str(copy_dir)))


@pytest.mark.parametrize("words", [1, joins.MAX_WORDS])
def test_prefiltered_joins_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "MAX_WORDS", words)
    table_df = spark.range(9000).selectExpr(
        "nullif(id % 4000, 7) AS a", "nullif(id % 3, 2) AS b"
    )
    batch_df = spark.range(3000).selectExpr(
        "nullif(id % 1500, 9) AS a", "nullif(id % 4, 3) AS b"
    )
    for join, how in ((joins.picked, "left_semi"), (joins.without, "left_anti")):
        keys = ["a", "b"]
        assert collect_sorted_rows(
            join(table_df, batch_df, keys)
        ) == collect_sorted_rows(table_df.join(batch_df, keys, how))


def test_reading_working_copy_does_not_shuffle_base_export(spark, export, tmp_path):
    revised_df = OrderSystem(spark, export).read(LINE).filter("order_id LIKE '%7'")
    with open_working_copy(spark, export, str(tmp_path)).transaction() as transaction:
        transaction.append(LINE, revised_df.withColumn("quantity", lit(99)))
    with settings(spark, NO_BROADCAST_CONF):
        lines_df = OrderSystem(spark, str(tmp_path)).read(LINE)
        assert count_exchange_rows(lines_df) < DATASET_SIZE / 2
    assert (lines_df.count(), lines_df.filter("quantity = 99").count()) == (
        DATASET_SIZE,
        DATASET_SIZE / 10,
    )


def test_incremental_load_shuffles_only_affected_sales(
    spark, export, tmp_path, monkeypatch
):
    warehouse_dir = run_load(
        Inputs(OrderSystem(spark, export)), str(tmp_path / "warehouse")
    ).root
    source = with_revised_orders(spark, export, tmp_path / "copy").source
    shuffle_row_counts = track_intermediate_exchange_rows(monkeypatch)
    with settings(spark, NO_BROADCAST_CONF):
        sales_df = denormalize_sales(
            run_load(Inputs(source, tables=[ORDER]), warehouse_dir)
        )
        # Customer keys are shuffled once per fact table, and product keys once.
        assert sum(shuffle_row_counts) < 5 * DATASET_SIZE
        # Customers and products are each shuffled once, and sales once for each of the two joins.
        assert count_exchange_rows(sales_df) < 5 * DATASET_SIZE
    counts_df = sales_df.selectExpr(
        "count(*)", "count_if(order_priority = 'Low')", "count(return_id)"
    )
    assert collect_sorted_rows(counts_df) == [
        (DATASET_SIZE, DATASET_SIZE // 10, DATASET_SIZE // 100)
    ]


def test_incremental_load_does_not_broadcast_dimensions(
    spark, export, tmp_path, monkeypatch
):
    warehouse_dir = run_load(
        Inputs(OrderSystem(spark, export)), str(tmp_path / "warehouse")
    ).root
    inputs = with_revised_orders(spark, export, tmp_path / "copy")
    broadcast_row_counts = track_intermediate_exchange_rows(
        monkeypatch, "BroadcastExchange"
    )
    run_load(inputs, warehouse_dir)
    assert sum(broadcast_row_counts) < DATASET_SIZE / 2


def test_initial_archive_is_written_and_verified_without_join(
    spark, export, tmp_path, monkeypatch
):
    table = layout.ORDER_LINES
    store = layout.write_monthly_partitions(spark, export, str(tmp_path), [table])
    monkeypatch.setattr(
        archive, "_unarchived", lambda *_: pytest.fail("rows were joined")
    )
    archive.archive_months(store, table, store.months(table))
    assert archive.drop_months(store, table, store.months(table), confirm=True)
    assert store.read(archive_table_for(table)).count() == DATASET_SIZE


def test_single_archive_mismatch_prevents_partition_drop(spark, export, tmp_path):
    table = layout.ORDERS
    store = layout.write_monthly_partitions(spark, export, str(tmp_path), [table])
    # Deliberately corrupt the archive by setting one order's customer_id to null.
    corrupted_df = store.read(table).withColumn(
        "customer_id", expr("nullif(customer_id, 'C5')")
    )
    with store.transaction() as transaction:
        transaction.append(archive_table_for(table), corrupted_df)
    with pytest.raises(archive.IncompleteArchiveError):
        archive.drop_months(store, table, store.months(table), confirm=True)


def make_chat_session(spark, num_turns: int):
    """Build a synthetic chat session in which every tenth turn has a rare answer."""
    return spark.range(num_turns).selectExpr(
        *(
            f"id + {2**60} AS question_id",
            "1L AS session_id",
            "id AS asked_at",
            "1L AS row_count",
        ),
        *("'Why?' AS question", "'Executive' AS user_role", "'Fine' AS summary"),
        *("'answered' AS status", "if(id % 10 = 0, 'rare', 'usual') AS answer"),
    )


def test_session_processing_passes_only_required_columns_to_python(spark):
    def process_turn(turn, context):
        previous_id = context[-1]["question_id"] if context else turn["previous_id"]
        return {"summary": " ".join(sorted(turn)), "previous_id": previous_id}

    turns_df = dialogue.with_null_columns(
        make_chat_session(spark, 3), previous_id="bigint"
    )
    output_columns = ["summary", "previous_id"]
    result_df = dialogue.in_turn(
        turns_df, process_turn, ["question_id"], output_columns
    )
    expected_columns = "previous_id question_id row_count session_id status summary"
    rows = result_df.orderBy("asked_at").select(output_columns).collect()
    assert rows == [
        (expected_columns, None),
        (expected_columns, 2**60),
        (expected_columns, 2**60 + 1),
    ]
    assert collect_sorted_rows(result_df.drop(*output_columns)) == collect_sorted_rows(
        turns_df.drop(*output_columns)
    )


def test_exported_lines_are_matched_to_answers_without_regex(spark, tmp_path):
    spark.range(3).write.csv(str(tmp_path / "everyone" / "question_01"))
    turns_df = spark.range(1).selectExpr(
        "'everyone/question_01' AS export", "'id' AS columns"
    )
    lines_df = _read_exported_lines(turns_df, str(tmp_path))
    assert collect_sorted_rows(lines_df, "answer", "line") == [
        ("everyone/question_01", n) for n in "012"
    ]
    assert "regexp" not in support.get_executed_plan(lines_df)


def test_reports_on_shared_aggregates_do_not_broadcast_dimensions(
    spark, export, tmp_path
):
    warehouse = run_load(Inputs(OrderSystem(spark, export)), str(tmp_path))
    mart = CachedStarMart(warehouse, Scratch(spark))
    for report in (
        geography.region_sales,
        products.category_sales,
        returns.most_returned_products,
    ):
        report_df = report(spark, mart)
        assert count_exchange_rows(report_df, "BroadcastExchange") == 0
        assert collect_sorted_rows(report_df) == collect_sorted_rows(
            report(spark, export)
        )


def test_frequent_answers_reach_every_prompt_without_per_turn_copies(
    spark, monkeypatch
):
    non_null_counts = []

    def spy_in_turn(turns_df, *args):
        non_null_counts.append(turns_df.filter("figures IS NOT NULL").count())
        return dialogue.in_turn(turns_df, *args)

    monkeypatch.setattr(narration, "in_turn", spy_in_turn)
    monkeypatch.setattr(narration, "POPULAR_ANSWERS", 1)
    turns_df = make_chat_session(spark, 50)
    figures_df = turns_df.selectExpr("answer", "upper(answer) AS figures").distinct()
    narrated_df = narration.with_commentary(
        turns_df, figures_df, lambda prompt: prompt.splitlines()[-1]
    )
    counts_df = narrated_df.groupBy("answer", "commentary").count()
    assert collect_sorted_rows(counts_df) == [
        ("rare", "RARE", 5),
        ("usual", "USUAL", 45),
    ]
    assert non_null_counts == [5]


@pytest.mark.parametrize("compiled", ["true", "false"])
def test_sequential_ids_are_assigned_without_sorting(spark, compiled):
    class NoSortScratchSpace(Scratch):
        def save(self, rows, **kwargs):
            assert "Sort" not in support.get_executed_plan(rows)
            return super().save(rows, **kwargs)

    df = spark.range(900, numPartitions=4).selectExpr(
        "if(id % 3 = 0, -id, NULL) AS key"
    )
    with settings(spark, {"spark.sql.codegen.wholeStage": compiled}):
        numbered_df = assign_sequential_ids(df, "key", NoSortScratchSpace(spark)).rows
    assert sorted(row.key for row in numbered_df.collect() if row.key > 0) == list(
        range(1, 601)
    )


def test_monthly_partitions_use_zstd_compression(spark, export, tmp_path):
    layout.write_monthly_partitions(spark, export, str(tmp_path), [layout.ORDERS])
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
