"""Attach the conversation history needed to interpret follow-ups like 'and last year?'."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import found_in, lookup, anti_join
from tillhouse.operators.numbering import assign_sequential_ids
from tillhouse.questions.routing import read_questions
from tillhouse.sources.scratch import Scratch

# Sessions with more turns than this are split into blocks to bound the window partition size.
BLOCK_TURNS = 10_000

_TURN_ORDER = ("asked_at", "question_id")
_LOOK_BACK = {"previous": 1, "earlier": 2}


def with_history(
    turns: DataFrame,
    lag_cols: Sequence[str],
    scratch: Scratch,
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Add ``turn_no`` and two structs holding the ``lag_cols`` of the two preceding turns.

    The structs ``previous`` and ``earlier`` are null where the session has no such turn. A question
    without a session is treated as a single-turn session.
    """
    session_lengths = (
        turns.filter(isnotnull("session_id")).groupBy("session_id").count()
    )
    long_sessions = scratch.save(session_lengths.filter(col("count") > block_turns))
    sessionless_key = when(isnull("session_id"), col("question_id"))
    blocks = anti_join(turns, long_sessions, "session_id").withColumns(
        {
            "block": sessionless_key,
            "turn_no": lit(None).cast("bigint"),
            "lent": lit(False),
        }
    )
    if not long_sessions.isEmpty():
        skewed_turns = found_in(turns, long_sessions, "session_id")
        blocks = union_by_name(
            [blocks, _split_into_blocks(skewed_turns, block_turns, scratch)]
        )

    window = Window.partitionBy("session_id", "block").orderBy(*_TURN_ORDER)
    new_cols = {"turn_no": coalesce("turn_no", row_number().over(window))}
    new_cols |= {
        name: lag(struct(*lag_cols), n).over(window) for name, n in _LOOK_BACK.items()
    }
    return (
        blocks.withColumns(new_cols)
        .filter("NOT lent")
        .select(*turns.columns, *new_cols)
    )


def question_context(
    spark: SparkSession, source_dir: str, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Return each user question with its turn number and its session's two preceding questions."""
    questions, _ = read_questions(spark, source_dir)
    turns = with_history(
        questions, ["question_id", "question"], Scratch(spark), block_turns
    )
    return turns.select(
        *("question_id", "session_id", "turn_no"),
        col("previous.question_id").alias("previous_id"),
        col("previous.question").alias("previous_question"),
        col("earlier.question_id").alias("earlier_id"),
        col("earlier.question").alias("earlier_question"),
    )


def _split_into_blocks(
    turns: DataFrame, block_turns: int, scratch: Scratch
) -> DataFrame:
    """Number turns across partitions; copy each block's last two to the next, flagged ``lent``."""
    numbered = assign_sequential_ids(
        turns, "position", scratch, order=["session_id", *_TURN_ORDER]
    ).rows
    session_starts = numbered.groupBy("session_id").agg(
        F.min("position").alias("start")
    )
    primary_block, *overlap_blocks = (
        expr(f"(position + {n}) div {block_turns}") for n in (0, *_LOOK_BACK.values())
    )
    return (
        lookup(numbered, session_starts, "session_id")
        .withColumn("turn_no", col("position") - col("start") + 1)
        .withColumn(
            "block", explode(array_distinct(array(primary_block, *overlap_blocks)))
        )
        .withColumn("lent", col("block") != primary_block)
    )
