"""Read and write CSV files with a header, using options that round-trip values losslessly."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Nulls are written as empty fields and empty strings as "". Spark reads both as null by default,
# so set nullValue to a sentinel that never appears in the data.
READ_OPTIONS = WRITE_OPTIONS | {
    "multiLine": True,
    "mode": "FAILFAST",
    "nullValue": uuid4().hex,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV to a new directory, failing if the path already exists."""
    # With a single column, a null would produce a blank line that readers skip; write "" instead.
    null_options = {"nullValue": '""'} if len(rows.columns) == 1 else {}
    rows.write.options(**WRITE_OPTIONS, **null_options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export with the given schema, failing on malformed records."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
