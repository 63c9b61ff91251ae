"""Batch loading of forms entered by staff. Duplicate submissions are processed once."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    min_by,
    rpad,
    struct,
    substring,
    to_json,
    transform,
    upper,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    percent_to_rate,
    profit_from_percent,
)
from tillhouse.functions.text import is_null_or_empty, strip, words
from tillhouse.intake.base import (
    DEFAULT_PRIORITY,
    DEFAULT_QUANTITY,
    DEFAULT_SHIP_MODE,
    LOADED,
    SubmissionLoader,
)
from tillhouse.operators.joins import candidates, with_match_flag, lookup, shuffled
from tillhouse.sources.schemas import (
    CUSTOMER,
    FORMS,
    LINE,
    ORDER,
    PRODUCT,
    RETURN,
    Table,
    string_columns,
)
from tillhouse.sources.scratch import Scratch

MISSING_FIELD = "missing_field"
UNKNOWN_ORDER = "unknown_order"

# Region codes used in order ids; any other region maps to 'XX'.
REGION_CODES = {"Central": "CE", "East": "EA", "South": "SO", "West": "WE"}
# Placeholder for a required column that is not on the form or was left out.
NOT_AVAILABLE = "NA"
# Default address for customers created from an order form, which has no address fields.
NEW_CUSTOMER_ADDRESS = {
    "country": "United States",
    "state": NOT_AVAILABLE,
    "city": NOT_AVAILABLE,
    "postal_code": "00000",
}


def _define_receipts_table(kind: str, *string_cols: str, **typed_cols: str) -> Table:
    columns = {
        "entry_id": "bigint",
        **string_columns("status", *string_cols),
        **typed_cols,
    }
    return Table(f"{kind}_form_receipts", FORMS.key, columns)


def _define_rejects_table(kind: str) -> Table:
    columns = {"entry_id": "bigint", **string_columns("form_json", "reason")}
    return Table(f"{kind}_form_rejects", FORMS.key, columns)


class FormLoader(SubmissionLoader):
    """Base loader for one kind of form. ``form_json`` keeps the raw input for the rejects table."""

    form_kind: str
    fields: tuple[str, ...]

    def submissions(self) -> DataFrame:
        forms = self.inbox.read(FORMS).filter(col("form_kind") == self.form_kind)
        forms = forms.select("entry_id", "submitted_at", *self.fields).distinct()
        return forms.withColumn("form_json", to_json(struct("*")))

    def _with_known_id(self, forms: DataFrame, table: Table, name: str) -> DataFrame:
        """Add ``known_<id>``: the minimum id in ``table`` that matches exactly on ``name``."""
        id_col = table.key[0]
        ids = (
            self.tables.read(table)
            .groupBy(name)
            .agg(F.min(id_col).alias(f"known_{id_col}"))
        )
        return lookup(forms, shuffled(ids), name, "left")

    def _with_known_or_new_id(
        self, forms: DataFrame, table: Table, prefix: str, name: str
    ) -> DataFrame:
        id_col = table.key[0]
        forms = self.with_new_id(
            forms, table, prefix, name, needed=f"known_{id_col} IS NULL"
        )
        return forms.withColumn(id_col, coalesce(f"known_{id_col}", id_col))


class OrderFormLoader(FormLoader):
    """Load one order per form. Customers are matched by name or created from their first form."""

    form_kind = "order"
    fields = (
        "customer_name",
        "segment_name",
        "market",
        "region",
        "order_priority",
        "order_date",
    )
    targets = (CUSTOMER, ORDER)
    accepted = ("known_customer", "new_customer")
    receipts = _define_receipts_table(
        "order", "known_customer_id", "customer_id", "order_prefix", "order_id"
    )
    rejects = _define_rejects_table("order")

    def assess(self, submissions: DataFrame, scratch: Scratch) -> DataFrame:
        status = (
            when(
                is_null_or_empty(col("customer_name")) | col("order_date").isNull(),
                MISSING_FIELD,
            )
            .when(col("known_customer_id").isNull(), "new_customer")
            .otherwise("known_customer")
        )
        forms = self._with_known_id(submissions, CUSTOMER, "customer_name")
        forms = scratch.save(
            forms.withColumns(
                {"status": status, "order_prefix": _build_order_id_prefix()}
            )
        )
        forms = self._with_known_or_new_id(forms, CUSTOMER, "LP-", "customer_name")
        return self.with_new_id(
            forms, ORDER, concat("order_prefix", lit("-")), "entry_id"
        )

    def new_rows(self, accepted: DataFrame) -> Mapping[Table, DataFrame]:
        new_customer_forms = accepted.filter(col("known_customer_id").isNull())
        customer_cols = ("customer_name", "segment_name", "market", "region")
        customers = (
            _get_earliest_entries(new_customer_forms, "customer_id", *customer_cols)
            .fillna(NOT_AVAILABLE, ["market", "region"])
            .withColumns(
                {name: lit(value) for name, value in NEW_CUSTOMER_ADDRESS.items()}
            )
        )
        return {
            CUSTOMER: customers,
            ORDER: accepted.fillna({"order_priority": DEFAULT_PRIORITY}),
        }


class LineFormLoader(FormLoader):
    """Load one order line per form. Products are matched by name or created if missing."""

    form_kind = "line"
    fields = (
        *(
            "order_id",
            "product_name",
            "subcategory_id",
            "quantity",
            "sales",
            "discount",
        ),
        *("shipping_cost", "ship_mode", "ship_date"),
    )
    targets = (PRODUCT, LINE)
    receipts = _define_receipts_table(
        "line", "order_id", "known_product_id", "product_id", profit=TOTAL_TYPE
    )
    rejects = _define_rejects_table("line")

    def assess(self, submissions: DataFrame, scratch: Scratch) -> DataFrame:
        dedup_keys = ["order_id", "product_name"]
        forms = submissions.withColumns({name: strip(col(name)) for name in dedup_keys})
        is_incomplete = is_null_or_empty(col("order_id")) | is_null_or_empty(
            col("product_name")
        )
        is_incomplete |= zeroifnull("sales") == 0
        amounts = (zeroifnull(name) for name in ("sales", "discount", "shipping_cost"))
        forms = forms.withColumn(
            "profit", profit_from_percent(*amounts).try_cast(AMOUNT_TYPE)
        )
        forms = scratch.save(forms)
        profit_overflows = isnull("profit")
        # Valid forms with the same key pass or fail all other checks alike; only the first can load.
        first_entries = forms.filter(~is_incomplete & ~profit_overflows).groupBy(
            *dedup_keys
        )
        first_entries = first_entries.agg(F.min("entry_id").alias("first_entry"))
        orders = self.tables.read(ORDER).select("order_id", "order_date")
        existing_lines = self.tables.read(LINE).withColumnRenamed(
            "product_id", "known_product_id"
        )
        orders, existing_lines = (
            candidates(df, forms, "order_id") for df in (orders, existing_lines)
        )

        forms = lookup(
            lookup(forms, first_entries, dedup_keys, "left"), orders, "order_id", "left"
        )
        forms = self._with_known_id(forms, PRODUCT, "product_name")
        forms = with_match_flag(
            forms, existing_lines, ["order_id", "known_product_id"], "pair_stored"
        )
        status = (
            when(is_incomplete, MISSING_FIELD)
            .when(col("order_date").isNull(), UNKNOWN_ORDER)
            .when(profit_overflows, "bad_value")
            .when(
                col("pair_stored") | (col("entry_id") > col("first_entry")), "duplicate"
            )
            .otherwise(LOADED)
        )
        forms = scratch.save(forms.withColumn("status", status))
        return self._with_known_or_new_id(forms, PRODUCT, "PR-", "product_name")

    def new_rows(self, accepted: DataFrame) -> Mapping[Table, DataFrame]:
        new_product_forms = accepted.filter(col("known_product_id").isNull())
        products = _get_earliest_entries(
            new_product_forms, "product_id", "product_name", "subcategory_id"
        )
        lines = accepted.fillna(
            {"quantity": DEFAULT_QUANTITY, "ship_mode": DEFAULT_SHIP_MODE}
        )
        normalized_cols = {
            "discount": percent_to_rate(zeroifnull("discount")),
            "shipping_cost": zeroifnull("shipping_cost"),
            "ship_date": coalesce("ship_date", "order_date"),
        }
        return {
            PRODUCT: products.fillna({"subcategory_id": NOT_AVAILABLE}),
            LINE: lines.withColumns(normalized_cols),
        }


class ReturnFormLoader(FormLoader):
    """Load each form as an additional return for an existing order."""

    form_kind = "return"
    fields = ("order_id", "returned", "region")
    targets = (RETURN,)
    receipts = _define_receipts_table(
        "return", "return_id", "order_id", "return_status", "return_region"
    )
    rejects = _define_rejects_table("return")

    def assess(self, submissions: DataFrame, scratch: Scratch) -> DataFrame:
        forms = submissions.withColumn("order_id", strip(col("order_id")))
        forms = forms.withColumnsRenamed(
            {"returned": "return_status", "region": "return_region"}
        )
        forms = with_match_flag(
            forms, self.tables.read(ORDER), "order_id", "order_known"
        )
        status = (
            when(is_null_or_empty(col("order_id")), MISSING_FIELD)
            .when(~col("order_known"), UNKNOWN_ORDER)
            .otherwise(LOADED)
        )
        forms = scratch.save(forms.withColumn("status", status))
        return self.with_new_id(forms, RETURN, "RET-", "entry_id")

    def new_rows(self, accepted: DataFrame) -> Mapping[Table, DataFrame]:
        return {RETURN: accepted}


def form_order_entry(
    spark: SparkSession,
    source_dir: str,
    copy_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load order forms into a working copy, and return each form's customer and order id.

    The status is 'missing_field' without a name or date, else 'known_customer' or 'new_customer'.
    """
    return OrderFormLoader(spark, source_dir, copy_dir).run(run_at)


def form_line_entry(
    spark: SparkSession,
    source_dir: str,
    copy_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load order line forms into a working copy, and return each form's outcome.

    Statuses, in order of precedence, are 'missing_field', 'unknown_order', 'bad_value' (profit
    overflow), 'duplicate' and 'loaded'. Discounts are entered as percentages and stored as
    rates, consistent with all other order lines.
    """
    return LineFormLoader(spark, source_dir, copy_dir).run(run_at)


def form_return_entry(
    spark: SparkSession,
    source_dir: str,
    copy_dir: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load return forms into a working copy, and return each form's outcome and return id.

    The status is 'missing_field' (no order id), 'unknown_order' or 'loaded'.
    """
    return ReturnFormLoader(spark, source_dir, copy_dir).run(run_at)


def _build_order_id_prefix() -> Column:
    """Build the prefix from the region code, year and two customer initials, e.g. 'WE-2025-OP'."""
    codes = (
        when(col("region") == region, code) for region, code in REGION_CODES.items()
    )
    initials = transform(
        words(col("customer_name")), lambda word: substring(word, 1, 1)
    )
    return concat_ws(
        "-",
        coalesce(*codes, lit("XX")),
        year("order_date"),
        rpad(upper(array_join(initials, "")), 2, "X"),
    )


def _get_earliest_entries(forms: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the given columns from the form with the lowest ``entry_id`` for each key."""
    earliest = min_by(struct(*columns), "entry_id").alias("first")
    return forms.groupBy(key).agg(earliest).select(key, "first.*")
