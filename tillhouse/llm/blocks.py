"""Arrow UDF helpers that process text in blocks of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# As Python objects, a block's words or tokens use about 20 times this much memory.
BLOCK_BYTES = 4 * 2**20


def blocks(columns: Sequence[pa.Array]) -> Iterator[list[list]]:
    """Split a batch into row blocks by its first column's text size, with one list per column."""
    sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy()
    _, starts = np.unique(
        np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES, return_index=True
    )
    for start, end in pairwise([*starts, len(sizes)]):
        yield [column[start:end].to_pylist() for column in columns]


def apply_block_udf(
    function: Callable[..., Sequence], result_type: str, *columns: Column
) -> Column:
    """Apply ``function`` to :func:`blocks` in an Arrow UDF. It must return one value per row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in blocks(batch if isinstance(batch, tuple) else [batch]):
                yield pa.array(function(*block), arrow_type)

    return process_batches(*columns)


def apply_row_udf(function: Callable, result_type: str, *columns: Column) -> Column:
    """Apply ``function`` per row via :func:`apply_block_udf`. A null first column yields null."""

    def process_block(*block: list) -> list:
        return [None if row[0] is None else function(*row) for row in zip(*block)]

    return apply_block_udf(process_block, result_type, *columns)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index ``i`` and value of each element in the ranges ``starts[i]:ends[i]``."""
    counts = ends - starts
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(counts))[range_indices],
    )


def find_group_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """For each row of the sorted key columns, return the index of the first row with that key."""
    group_starts = np.arange(len(sorted_keys[0]))
    group_starts[1:][
        np.logical_and.reduce([key[1:] == key[:-1] for key in sorted_keys])
    ] = 0
    return np.maximum.accumulate(group_starts)
