"""Process chat sessions sequentially, where each turn depends on the results of previous turns."""

from collections import deque
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

CONTEXT_TURNS = 2

Turn = dict[str, object]


def in_turn(
    turns: DataFrame,
    resolve_turn: Callable[[Turn, Sequence[Turn]], Turn],
    input_cols: Sequence[str] | None = None,
    output_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Update each turn by calling ``resolve_turn`` with it and its session's last answered turns.

    A turn whose ``status`` is still null afterwards blocks the rest of its session. A turn without
    a session is processed independently. Sessions run in parallel on all cores. Within a session,
    turns are streamed in order and only the context is retained, so session length is not limited.

    ``input_cols`` and ``output_cols`` are the columns that ``resolve_turn`` reads and updates, by
    default all. Other columns skip conversion to Python values, which dominates the cost per turn.
    """
    output_cols = list(output_cols or turns.columns)
    required_cols = list(
        {
            "session_id",
            "status",
            "row_count",
            *(input_cols or turns.columns),
            *output_cols,
        }
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        session_id = None
        context = deque(maxlen=CONTEXT_TURNS)
        is_blocked = False
        for batch in batches:
            columns = [_arrow_to_list(batch[name]) for name in required_cols]
            rows = [dict(zip(required_cols, values)) for values in zip(*columns)]
            for turn in rows:
                if session_id is None or turn["session_id"] != session_id:
                    session_id, is_blocked = turn["session_id"], False
                    context.clear()
                if not is_blocked:
                    turn.update(resolve_turn(turn, context))
                    is_blocked = turn["status"] is None
                    if turn["row_count"] is not None:
                        context.append(turn)
            arrays = [
                (
                    pa.array([turn[name] for turn in rows], array.type)
                    if name in output_cols
                    else array
                )
                for name, array in zip(batch.schema.names, batch.columns)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=batch.schema)

    num_partitions = turns.sparkSession.sparkContext.defaultParallelism
    partitioned = turns.repartition(
        num_partitions, coalesce("session_id", "question_id")
    )
    ordered = partitioned.sortWithinPartitions("session_id", "asked_at", "question_id")
    return ordered.mapInArrow(process_partition, turns.schema)


def format_history(context: Sequence[Turn], **field_labels: str) -> list[str]:
    """Format previous turns as labeled prompt lines: the question, then each requested field."""
    labels = {"question": "Earlier question", **field_labels}
    return [
        f"{label}: {turn[name] or ''}"
        for turn in context
        for name, label in labels.items()
    ]


def with_null_columns(turns: DataFrame, **dtypes: str) -> DataFrame:
    """Add null columns of the given types, for :func:`in_turn` to populate."""
    return turns.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in dtypes.items()}
    )


def _arrow_to_list(array: pa.Array) -> list:
    """Convert like ``to_pylist``, but avoid creating an Arrow scalar per string or integer."""
    if pa.types.is_string(array.type):
        return array.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(array.type):
        values = array.fill_null(0).to_numpy().astype(object)
        values[array.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    return array.to_pylist()
