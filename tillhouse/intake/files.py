"""Ingest and parse CSV uploads, stored as a table of text lines with each header at line 0."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillhouse.functions.csv_cells import split_csv_fields, unquote
from tillhouse.operators.joins import lookup, anti_join
from tillhouse.operators.numbering import assign_sequential_ids
from tillhouse.sources.order_system import OrderSystem, open_working_copy
from tillhouse.sources.schemas import TIMESTAMP_TYPE, UPLOADS, Table
from tillhouse.sources.scratch import Scratch


class CsvLayout(NamedTuple):
    """The columns of a CSV file: ``required`` are mandatory and ``expected`` have defaults."""

    required: tuple[str, ...]
    expected: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        """The names of all columns that the loader reads."""
        return self.required + self.expected


LAYOUTS = {
    "orders": CsvLayout(
        required=("order_id", "customer_id", "order_date", "product_id"),
        expected=(
            "order_priority",
            "quantity",
            "sales_amount",
            "discount",
            "shipping_cost",
            "ship_date",
            "ship_mode",
        ),
    ),
    "returns": CsvLayout(
        required=("return_id",), expected=("return_status", "return_region")
    ),
}

RECEIVED_FILES = Table(
    "received_files",
    key=("file_id",),
    columns={"file_id": "bigint", "path": "string", "uploaded_at": TIMESTAMP_TYPE},
)


def get_data_lines(uploads_df: DataFrame) -> DataFrame:
    """Return the non-empty lines, excluding headers."""
    return uploads_df.filter((col("line_no") > 0) & (col("line_text") != ""))


def parse_headers(uploads_df: DataFrame) -> DataFrame:
    """Return each file's kind and column ``names``; ``names`` is null for a malformed header."""
    names = transform(split_csv_fields(col("line_text")), unquote).alias("names")
    return uploads_df.filter(col("line_no") == 0).select("file_id", "file_kind", names)


def parse_csv_lines(
    lines_df: DataFrame, uploads_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Parse each line into a ``cell`` struct and a ``malformed`` flag, using its file's header.

    Missing or empty fields are null. A line is malformed if its file has no header, a quote is
    unclosed, or its field count differs from the header's. Lines are not shuffled, so a large file
    is parsed by as many tasks as it has splits.
    """
    field_indexes = [
        (array_position("names", name) - 1).cast("int").alias(name) for name in names
    ]
    layouts_df = parse_headers(uploads_df).select(
        "file_id",
        array_size("names").alias("width"),
        struct(*field_indexes).alias("place"),
    )
    parsed_df = lookup(lines_df, layouts_df, "file_id", "left")
    parsed_df = parsed_df.withColumn("cells", split_csv_fields(col("line_text")))

    def extract_field(name: str) -> Column:
        return nullif(unquote(get("cells", col("place")[name])), lit("")).alias(name)

    fields = struct(*map(extract_field, names))
    is_well_formed = coalesce(array_size("cells") == col("width"), lit(False))
    return parsed_df.select(
        *lines_df.columns, fields.alias("cell"), (~is_well_formed).alias("malformed")
    )


def csv_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each uploaded file's header against the columns that its loader reads.

    The status is 'bad_header' if a required column is missing, 'empty' if there are no data rows
    and 'ok' otherwise.
    """
    uploads_df = OrderSystem(spark, source_dir).read(UPLOADS)
    row_counts_df = (
        get_data_lines(uploads_df).groupBy("file_id").agg(count("*").alias("data_rows"))
    )
    names = coalesce("names", array())
    known_names = _get_layout_fields("names")
    required_names = _get_layout_fields("required")
    status = (
        when(size(array_except(required_names, names)) > 0, "bad_header")
        .when(col("data_rows").isNull(), "empty")
        .otherwise("ok")
    )
    headers_df = parse_headers(uploads_df).filter(col("file_kind").isin(*LAYOUTS))
    return headers_df.join(row_counts_df, "file_id", "left").select(
        "file_id",
        "file_kind",
        array_join(sort_array(array_except(known_names, names)), ",").alias(
            "missing_columns"
        ),
        array_join(sort_array(array_except(names, known_names)), ",").alias(
            "extra_columns"
        ),
        zeroifnull("data_rows").alias("data_rows"),
        status.alias("status"),
    )


def receive_files(
    spark: SparkSession, inbox_dir: str, file_kind: str, source_dir: str, copy_dir: str
) -> DataFrame:
    """Ingest a directory of CSV files into a working copy's uploads and return all received files.

    File IDs are assigned in order of modification time. A file is skipped if the same path and
    modification time were already ingested. Loaders then use ``copy_dir`` as their source.
    """
    if file_kind not in LAYOUTS:
        raise ValueError(
            f"unknown file kind {file_kind!r}; choose one of {sorted(LAYOUTS)}"
        )
    store = open_working_copy(spark, source_dir, copy_dir)
    tables = OrderSystem(spark, store.root)
    existing_df = tables.read(UPLOADS) if tables.has(UPLOADS) else UPLOADS.empty(spark)
    max_file_id = existing_df.agg(zeroifnull(F.max("file_id"))).first()[0]
    file_key = ["path", "uploaded_at"]
    raw_df = spark.read.text(inbox_dir).select(
        col("value").alias("line_text"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_modification_time")
        .cast(TIMESTAMP_TYPE)
        .alias("uploaded_at"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("within_split"),
    )
    with Scratch(spark) as scratch, store.transaction() as transaction:
        raw_df = scratch.save(anti_join(raw_df, store.read(RECEIVED_FILES), file_key))
        files_df = raw_df.select(*file_key).distinct()
        files_df = assign_sequential_ids(
            files_df, "file_id", scratch, max_file_id, ["uploaded_at", "path"]
        ).rows
        lines_df = assign_sequential_ids(
            raw_df, "position", scratch, order=["path", "split", "within_split"]
        ).rows
        offsets_df = lines_df.groupBy(*file_key).agg(F.min("position").alias("start"))
        offsets_df = offsets_df.join(files_df, file_key)
        derived_columns = {
            "line_no": col("position") - col("start"),
            "file_kind": lit(file_kind),
        }
        transaction.append(
            UPLOADS, lookup(lines_df, offsets_df, file_key).withColumns(derived_columns)
        )
        transaction.append(RECEIVED_FILES, files_df)
    return store.read(RECEIVED_FILES)


def _get_layout_fields(attribute: str) -> Column:
    """Return the given :class:`CsvLayout` attribute for each row's ``file_kind`` as an array."""
    cases = (
        when(col("file_kind") == file_kind, lit(list(getattr(layout, attribute))))
        for file_kind, layout in LAYOUTS.items()
    )
    return coalesce(*cases)
