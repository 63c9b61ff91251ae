"""Bulk loading of uploaded order and return files, with row-level rejection of invalid lines."""

import decimal
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    udf,
    when,
)

from tillhouse.functions.csv_cells import parse_date, parse_decimal, parse_int
from tillhouse.functions.money import (
    AMOUNT_TYPE,
    RATE_TYPE,
    TOTAL_TYPE,
    profit_from_rate,
)
from tillhouse.intake.base import (
    DEFAULT_PRIORITY,
    DEFAULT_QUANTITY,
    DEFAULT_SHIP_MODE,
    LOADED,
    SubmissionLoader,
)
from tillhouse.intake.files import LAYOUTS, get_data_lines, parse_csv_lines
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import candidates, with_match_flag, lookup, shuffled
from tillhouse.sources.schemas import (
    CUSTOMER,
    LINE,
    ORDER,
    PRODUCT,
    RETURN,
    UPLOADS,
    Table,
    string_columns,
)
from tillhouse.sources.scratch import Scratch

DEFAULT_RETURN_STATUS = "No"

# Maximum decimal places per cell for which profit is exact within Spark's 38-digit precision.
EXACT_PLACES = 11

_LINE_ID = {"file_id": "bigint", "line_no": "int"}
_OF_ORDER = ("customer_id", "order_priority")
_PROFIT_CELLS = {
    name: f"decimal({integer_digits + EXACT_PLACES},{EXACT_PLACES})"
    for name, integer_digits in {
        "sales_amount": 10,
        "discount": 3,
        "shipping_cost": 10,
    }.items()
}


def _define_rejects_table(name: str) -> Table:
    return Table(name, UPLOADS.key, _LINE_ID | string_columns("line_text", "reason"))


def _define_file_report_table(name: str) -> Table:
    count_cols = ("total_rows", "orders_loaded", "rows_loaded", "errors")
    columns = {
        "file_id": "bigint",
        "file_kind": "string",
        **dict.fromkeys(count_cols, "bigint"),
    }
    return Table(name, ("file_id",), columns)


class UploadLoader(SubmissionLoader):
    """Base loader for one kind of uploaded file, with a load report per file."""

    file_kind: str
    file_report: Table

    def submissions(self) -> DataFrame:
        return get_data_lines(self._files())

    def summaries(self, receipts: DataFrame) -> Mapping[Table, DataFrame]:
        """Count total, loaded and rejected rows per file. Header-only files get zero counts."""
        headers = self._files().filter(col("line_no") == 0)
        placeholders = headers.select("file_id", lit(False).alias("creates_order"))
        by_file = union_by_name([receipts, placeholders]).groupBy("file_id")
        report = by_file.agg(
            lit(self.file_kind).alias("file_kind"),
            count("status").alias("total_rows"),
            count_if("creates_order").alias("orders_loaded"),
            count_if(col("status") == LOADED).alias("rows_loaded"),
            count_if(col("status") != LOADED).alias("errors"),
        )
        return {self.file_report: report}

    def _files(self) -> DataFrame:
        return self.inbox.read(UPLOADS).filter(col("file_kind") == self.file_kind)

    def _with_cells(self, lines: DataFrame) -> DataFrame:
        return parse_csv_lines(
            lines, self.inbox.read(UPLOADS), LAYOUTS[self.file_kind].names
        )


class OrderUploadLoader(UploadLoader):
    """Load each row of an order file as an order line, creating the order if it is new.

    Results match sequential processing by file and line number. Ordering only determines which
    line creates a new order and which is the first for each order and product.
    Both are a minimum per key, so all lines are validated at once.
    """

    file_kind = "orders"
    targets = (ORDER, LINE)
    rejects = _define_rejects_table("order_upload_rejects")
    file_report = _define_file_report_table("order_upload_report")
    receipts = Table(
        "order_upload_receipts",
        key=UPLOADS.key,
        columns={
            **_LINE_ID,
            **string_columns("status", "order_id", "product_id"),
            "creates_order": "boolean",
            **string_columns("customer_id", "order_priority"),
            "quantity": "int",
            "ship_date": "date",
            "ship_mode": "string",
            "profit": TOTAL_TYPE,
        },
    )

    def assess(self, submissions: DataFrame, scratch: Scratch) -> DataFrame:
        lines = _parse_order_fields(self._with_cells(submissions))
        lines = _with_profit(
            scratch.save(lines.withColumn("row", monotonically_increasing_id()))
        )
        is_parsed = ~col("malformed") & ~col("bad_value") & col("profit").isNotNull()
        # Validation takes six joins, so select only the columns it needs.
        validation_cols = ("row", *UPLOADS.key, *LINE.key, *_OF_ORDER, "malformed")
        statuses = self._verdicts(
            lines.select(*validation_cols, is_parsed.alias("readable")), scratch
        )
        return scratch.save(lines.drop(*_OF_ORDER).join(shuffled(statuses), "row"))

    def new_rows(self, accepted: DataFrame) -> Mapping[Table, DataFrame]:
        return {ORDER: accepted.filter("creates_order"), LINE: accepted}

    def _verdicts(self, lines: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the status, ``creates_order`` flag and order-level columns for each ``row``."""
        lines = scratch.save(self._with_stored_state(lines))
        is_parsed = col("readable")
        is_eligible = is_parsed & col("product_known") & ~col("pair_stored")
        position = struct(*UPLOADS.key)

        order_header = struct(position.alias("at"), "customer_id", "order_priority")
        new_orders = (
            lines.filter(is_eligible & col("customer_known") & col("stored").isNull())
            .groupBy("order_id")
            .agg(F.min(order_header).alias("founder"))
        )
        lines = lookup(lines, new_orders, "order_id", "left")
        order_created = coalesce(position >= col("founder.at"), lit(False))
        order_exists = col("stored").isNotNull() | order_created

        by_line_key = lines.filter(is_eligible & order_exists).groupBy(*LINE.key)
        lines = lookup(
            lines, by_line_key.agg(F.min(position).alias("first_at")), LINE.key, "left"
        )
        status = (
            when(col("malformed"), "malformed")
            .when(~is_parsed, "bad_value")
            .when(~order_exists & ~col("customer_known"), "unknown_customer")
            .when(~col("product_known"), "unknown_product")
            .when(position == col("first_at"), LOADED)
            .otherwise("duplicate")
        )
        order_cols = {
            name: coalesce(col("stored")[name], col("founder")[name])
            for name in _OF_ORDER
        }
        status_cols = {
            "status": status,
            "creates_order": position.eqNullSafe(col("founder.at")),
        }
        return lines.withColumns(status_cols | order_cols).select(
            "row", *status_cols, *order_cols
        )

    def _with_stored_state(self, lines: DataFrame) -> DataFrame:
        stored_order = struct("customer_id", "order_priority").alias("stored")
        existing = {
            table: shuffled(candidates(self.tables.read(table), lines, table.key[0]))
            for table in (ORDER, CUSTOMER, PRODUCT, LINE)
        }
        lines = lookup(
            lines, existing[ORDER].select("order_id", stored_order), "order_id", "left"
        )
        flags = {
            CUSTOMER: "customer_known",
            PRODUCT: "product_known",
            LINE: "pair_stored",
        }
        for table, flag in flags.items():
            lines = with_match_flag(lines, existing[table], table.key, flag)
        return lines


class ReturnUploadLoader(UploadLoader):
    """Load each row of a return file as a new return. The ``return_id`` cell holds the order id."""

    file_kind = "returns"
    targets = (RETURN,)
    rejects = _define_rejects_table("return_upload_rejects")
    file_report = _define_file_report_table("return_upload_report")
    receipts = Table(
        "return_upload_receipts",
        key=UPLOADS.key,
        columns=_LINE_ID
        | string_columns(
            "status", "return_id", "order_id", "return_status", "return_region"
        ),
    )

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        copy_dir: str | None = None,
        all_or_nothing: bool = False,
    ):
        super().__init__(spark, source_dir, copy_dir)
        self.all_or_nothing = all_or_nothing

    def assess(self, submissions: DataFrame, scratch: Scratch) -> DataFrame:
        cell = col("cell")
        lines = self._with_cells(submissions).select(
            *UPLOADS.key,
            "line_text",
            "malformed",
            cell["return_id"].alias("order_id"),
            coalesce(cell["return_status"], lit(DEFAULT_RETURN_STATUS)).alias(
                "return_status"
            ),
            coalesce(cell["return_region"], lit("")).alias("return_region"),
        )
        status = (
            when(col("malformed"), "malformed")
            .when(~col("order_known"), "unknown_order")
            .otherwise(LOADED)
        )
        lines = with_match_flag(
            lines, self.tables.read(ORDER), "order_id", "order_known"
        )
        lines = scratch.save(lines.withColumn("status", status))
        if self.all_or_nothing:
            lines = scratch.save(_reject_whole_files(lines))
        return self.with_new_id(lines, RETURN, "RET-", *UPLOADS.key)

    def new_rows(self, accepted: DataFrame) -> Mapping[Table, DataFrame]:
        return {RETURN: accepted}


def csv_load_orders(
    spark: SparkSession,
    source_dir: str,
    copy_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load uploaded order files into a working copy, and return the outcome of every line.

    Statuses, in order of precedence, are 'malformed', 'bad_value', 'unknown_customer' (new orders
    only), 'unknown_product', 'duplicate' and 'loaded'. A rejected line creates no order.
    """
    return OrderUploadLoader(spark, source_dir, copy_dir).run(run_at)


def csv_load_returns(
    spark: SparkSession,
    source_dir: str,
    copy_dir: str | None = None,
    run_at: datetime | None = None,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Load uploaded return files into a working copy, and return the outcome of every line.

    The status is 'malformed', 'unknown_order' or 'loaded'. With ``all_or_nothing``, valid lines
    in a file containing any invalid line are marked 'file_rejected'.
    """
    return ReturnUploadLoader(spark, source_dir, copy_dir, all_or_nothing).run(run_at)


def csv_load_report(
    spark: SparkSession,
    source_dir: str,
    copy_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load all uploads, and return the total, loaded and rejected row counts for each file.

    Orders are loaded first, so a return can reference an order in the same batch.
    """
    order_loader = OrderUploadLoader(spark, source_dir, copy_dir)
    order_loader.run(run_at)
    return_loader = ReturnUploadLoader(spark, source_dir, order_loader.store.root)
    return_loader.run(run_at)
    return union_by_name(
        return_loader.store.read(loader.file_report)
        for loader in (order_loader, return_loader)
    )


def _parse_order_fields(lines: DataFrame) -> DataFrame:
    """Apply defaults and parse cells. Set ``bad_value`` if a required one is missing or invalid."""

    def get_cell(name: str, default: object = None) -> Column:
        value = col("cell")[name]
        return (
            value if default is None else coalesce(value, lit(default).cast("string"))
        )

    amounts = {name: get_cell(name, 0) for name in _PROFIT_CELLS}
    required_cols = {
        "order_id": get_cell("order_id"),
        "product_id": get_cell("product_id"),
        "order_date": parse_date(get_cell("order_date")),
        "ship_date": parse_date(get_cell("ship_date", get_cell("order_date"))),
        "quantity": parse_int(get_cell("quantity", DEFAULT_QUANTITY)),
        "sales": parse_decimal(amounts["sales_amount"], AMOUNT_TYPE),
        "discount": parse_decimal(amounts["discount"], RATE_TYPE),
        "shipping_cost": parse_decimal(amounts["shipping_cost"], AMOUNT_TYPE),
    }
    unvalidated_cols = {
        "customer_id": get_cell("customer_id"),
        "order_priority": get_cell("order_priority", DEFAULT_PRIORITY),
        "ship_mode": get_cell("ship_mode", DEFAULT_SHIP_MODE),
        **{f"{name}_text": text for name, text in amounts.items()},
    }
    has_bad_value = expr(" OR ".join(f"{name} IS NULL" for name in required_cols))
    return (
        lines.withColumns(required_cols | unvalidated_cols)
        .drop("cell")
        .withColumn("bad_value", has_bad_value)
    )


def _with_profit(lines: DataFrame) -> DataFrame:
    """Add ``profit``, computed from the unrounded amounts. It is null on overflow.

    Spreadsheets sometimes export values like 0.30000000000000004. Only those lines use a Python UDF
    with arbitrary-precision decimals, and no Python worker starts if there are none.
    """
    raw_amounts = [col(f"{name}_text") for name in _PROFIT_CELLS]
    unrounded = [
        text.try_cast(dtype) for text, dtype in zip(raw_amounts, _PROFIT_CELLS.values())
    ]
    native_result = lines.withColumn(
        "profit", profit_from_rate(*unrounded).try_cast(AMOUNT_TYPE)
    )
    excess_scale_pattern = rf"\.[0-9]{{{EXACT_PLACES + 1}}}"
    needs_udf = ~col("bad_value") & concat_ws(" ", *raw_amounts).rlike(
        excess_scale_pattern
    )
    if lines.filter(needs_udf).isEmpty():
        return native_result

    @udf("string", useArrow=True)
    def compute_exact_profit(*cells: str) -> str:
        with decimal.localcontext(
            prec=decimal.MAX_PREC, rounding=decimal.ROUND_HALF_UP
        ):
            sales, discount, shipping_cost = map(decimal.Decimal, cells)
            return str(round(sales * (1 - discount) - shipping_cost, 2))

    udf_result = lines.filter(needs_udf).withColumn(
        "profit", compute_exact_profit(*raw_amounts).try_cast(AMOUNT_TYPE)
    )
    return native_result.filter(~needs_udf).unionByName(udf_result)


def _reject_whole_files(lines: DataFrame) -> DataFrame:
    is_loaded = col("status") == LOADED
    files_with_errors = lines.filter(~is_loaded).select("file_id").distinct()
    lines = with_match_flag(lines, files_with_errors, "file_id", "spoiled")
    status = when(is_loaded & col("spoiled"), "file_rejected").otherwise(col("status"))
    return lines.withColumn("status", status)
