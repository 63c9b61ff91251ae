"""End-to-end analytics chat pipeline, from user questions to commentary on their answers."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    monotonically_increasing_id,
    struct,
    substring_index,
    when,
)

from tillhouse.clock import SNAPSHOT_TIME
from tillhouse.operators.joins import lookup
from tillhouse.questions.catalog import with_stored_answers
from tillhouse.questions.generated_sql import ANSWERED, answer_pending_turns
from tillhouse.questions.language_model import Model
from tillhouse.questions.narration import (
    LINES_PER_PROMPT,
    condense_answers,
    with_commentary,
)
from tillhouse.questions.routing import read_questions
from tillhouse.session import run_concurrently
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.scratch import Scratch, new_output_path
from tillhouse.warehouse.extract import Inputs
from tillhouse.warehouse.load import run_load


def chat_end_to_end(
    spark: SparkSession,
    source_dir: str,
    model: Model,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
    lines_per_prompt: int = LINES_PER_PROMPT,
    run_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Answer, mask, summarize and comment on every chat turn, using previous turns as context.

    A turn's ``route`` is 'stored' if a stored question matches its keywords, otherwise 'model'. Its
    status is 'failed' unless it has a stored answer or the model's query is allowed and succeeds.
    Creates ``export_dir`` with each masked answer as CSV, a ``turns`` table with the full records
    of the answered turns, and a ``failed`` table with the ``problem`` of each remaining turn.
    """
    warehouse_dir = warehouse_dir or new_output_path(spark, "warehouse")
    export_dir = export_dir or new_output_path(spark, "chat")
    warehouse = run_load(Inputs(OrderSystem(spark, source_dir)), warehouse_dir, run_at)
    is_answered = col("status") == ANSWERED
    with Scratch(spark) as scratch:
        questions, _ = read_questions(spark, source_dir)
        turns = with_stored_answers(questions, warehouse, export_dir, scratch)
        turns = answer_pending_turns(turns, model, warehouse_dir, export_dir, scratch)
        lines = _read_exported_lines(turns.filter(col("row_count") > 0), export_dir)
        condensed = condense_answers(lines, model, scratch, lines_per_prompt)
        turns = with_commentary(
            turns.withColumn("answer", col("export")), condensed, model
        )
        turns = scratch.save(turns.drop("answer"))
        filters = {
            f"{export_dir}/turns": is_answered,
            f"{export_dir}/failed": ~is_answered,
        }
        run_concurrently(
            spark,
            {
                path: partial(turns.filter(filters[path]).write.parquet, path)
                for path in filters
            },
        )

    saved_turns = spark.read.schema(turns.schema).parquet(*filters)
    return saved_turns.select(
        *("question_id", "session_id", "user_role"),
        when(isnull("question_no"), "model").otherwise("stored").alias("route"),
        "question_no",
        when(is_answered, ANSWERED).otherwise("failed").alias("status"),
        *("export", "row_count", "summary", "commentary", "previous_id", "earlier_id"),
    )


def _read_exported_lines(turns: DataFrame, export_dir: str) -> DataFrame:
    """Read the turns' exports as text lines, so the model only gets data the users may see."""
    exports = turns.select(
        col("export").alias("answer"), col("columns").alias("heading")
    )
    paths = [] if turns.isEmpty() else [f"{export_dir}/*/*/*.csv"]
    file_path = col("_metadata.file_path")
    block_start = col("_metadata.file_block_start")
    lines = turns.sparkSession.read.text(paths, lineSep="\n").select(
        substring_index(substring_index(file_path, "/", -3), "/", 2).alias("answer"),
        struct(file_path, block_start, monotonically_increasing_id()).alias("place"),
        col("value").alias("line"),
    )
    return lookup(lines, exports.distinct(), "answer")
