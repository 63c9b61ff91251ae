"""Schema definitions for the order system tables and related feeds."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import AMOUNT_TYPE, RATE_TYPE

TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, key and column types.

    ``optional`` lists the columns that are nullable in the order system. ``month_of`` is the date
    column used to partition the stored table by year and month. ``surrogate_key`` is a numeric
    column that serves as a stable row identifier.
    """

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    month_of: str | None = None
    file_format: str = "parquet"
    surrogate_key: str | None = None

    @property
    def identity(self) -> tuple[str, ...]:
        """The cheapest unique key to compare: the surrogate key if defined, otherwise ``key``."""
        return (self.surrogate_key,) if self.surrogate_key else self.key

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def business_columns(self) -> list[str]:
        """All columns except the metadata columns generated by the order system."""
        return [name for name in self.columns if name not in _METADATA_COLUMNS]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame, built so that the optimizer can eliminate joins with it."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} FROM VALUES (0) WHERE false")


def string_columns(*names: str) -> dict[str, str]:
    """Declare several string columns at once."""
    return dict.fromkeys(names, "string")


# A sequential row ID and the timestamp of the row's last insert or update.
_METADATA_COLUMNS = {"row_id": "bigint", "tbl_last_dt": TIMESTAMP_TYPE}

CATEGORY = Table(
    "src_category",
    key=("category_id",),
    columns=string_columns("category_id", "category_name") | _METADATA_COLUMNS,
)
SUBCATEGORY = Table(
    "src_subcategory",
    key=("subcategory_id",),
    columns=string_columns("subcategory_id", "subcategory_name", "category_id")
    | _METADATA_COLUMNS,
)
PRODUCT = Table(
    "src_product",
    key=("product_id",),
    columns=string_columns("product_id", "product_name", "subcategory_id")
    | _METADATA_COLUMNS,
)
CUSTOMER = Table(
    "src_customer",
    key=("customer_id",),
    columns={
        **string_columns(
            "customer_id", "customer_name", "country", "state", "city", "postal_code"
        ),
        **string_columns("market", "region", "segment_name"),
        **_METADATA_COLUMNS,
    },
    optional=("postal_code", "segment_name"),
)
ORDER = Table(
    "src_order",
    key=("order_id",),
    columns={
        "order_id": "string",
        "order_date": "date",
        "order_priority": "string",
        "customer_id": "string",
        **_METADATA_COLUMNS,
    },
)
LINE = Table(
    "src_order_product",
    key=("order_id", "product_id"),
    columns={
        "order_id": "string",
        "product_id": "string",
        "quantity": "int",
        "sales": AMOUNT_TYPE,
        "discount": RATE_TYPE,
        "profit": AMOUNT_TYPE,
        "ship_date": "date",
        "ship_mode": "string",
        "shipping_cost": AMOUNT_TYPE,
        **_METADATA_COLUMNS,
    },
)
RETURN = Table(
    "src_return",
    key=("return_id",),
    columns={
        **string_columns("return_id", "return_status", "order_id", "return_region"),
        "tbl_last_dt": TIMESTAMP_TYPE,
    },
    optional=("return_status", "order_id", "return_region"),
)

# Each load reads master tables in full and transaction tables incrementally by change timestamp.
MASTER_TABLES = (CATEGORY, SUBCATEGORY, PRODUCT, CUSTOMER)
TRANSACTION_TABLES = (ORDER, LINE, RETURN)
SOURCE_TABLES = (*MASTER_TABLES, *TRANSACTION_TABLES)

# Maps each table to the change feed struct column that holds its new row versions.
CHANGE_COLUMNS = {
    CUSTOMER: "customer_row",
    PRODUCT: "product_row",
    ORDER: "order_row",
    LINE: "line_row",
    RETURN: "return_row",
}


def _row_type(table: Table) -> str:
    fields = (f"{name}:{table.columns[name]}" for name in table.business_columns)
    return f"struct<{','.join(fields)}>"


CHANGES = Table(
    "src_changes",
    key=("change_id",),
    columns={
        "change_id": "bigint",
        "tbl_last_dt": TIMESTAMP_TYPE,
        **{column: _row_type(table) for table, column in CHANGE_COLUMNS.items()},
    },
)
UPLOADS = Table(
    "csv_uploads",
    key=("file_id", "line_no"),
    columns={
        "file_id": "bigint",
        "line_no": "int",
        "file_kind": "string",
        "uploaded_at": TIMESTAMP_TYPE,
        "line_text": "string",
    },
)
FORMS = Table(
    "entry_forms",
    key=("entry_id",),
    columns={
        "entry_id": "bigint",
        "submitted_at": TIMESTAMP_TYPE,
        "form_kind": "string",
        **string_columns(
            "customer_name", "segment_name", "market", "region", "order_priority"
        ),
        "order_date": "date",
        **string_columns("phone", "email", "credit_card", "ssn"),
        **string_columns("order_id", "product_name", "subcategory_id"),
        "quantity": "int",
        "sales": AMOUNT_TYPE,
        "discount": RATE_TYPE,
        "shipping_cost": AMOUNT_TYPE,
        "ship_mode": "string",
        "ship_date": "date",
        "returned": "string",
    },
)
QUESTIONS = Table(
    "chat_questions",
    key=("question_id",),
    columns={
        "question_id": "bigint",
        "asked_at": TIMESTAMP_TYPE,
        "session_id": "bigint",
        **string_columns("user_role", "question", "template"),
    },
)
LOAD_HISTORY = Table(
    "etl_log",
    key=("run_id",),
    columns={
        "run_id": "bigint",
        "run_timestamp": TIMESTAMP_TYPE,
        "status": "string",
        "phase": "string",
        "records_extracted": "int",
        "records_transformed": "int",
        "records_loaded": "int",
        "error_message": "string",
        "created_at": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
    },
)
