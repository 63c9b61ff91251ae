"""Generate language model commentary for answers of any size."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    floor,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.masking import mask_name
from tillhouse.operators.frames import create_literal_df, union_by_name
from tillhouse.operators.joins import found_in, lookup
from tillhouse.operators.numbering import assign_sequential_ids
from tillhouse.privacy.policy import is_masked_role
from tillhouse.questions.answers import unpivot_totals, process_questions
from tillhouse.questions.dialogue import (
    Turn,
    in_turn,
    format_history,
    with_null_columns,
)
from tillhouse.questions.language_model import Model, call_model, with_model_replies
from tillhouse.sources.scratch import Scratch

INSTRUCTIONS = (
    "You advise the managers of a retail business. In a few plain sentences, answer the last "
    "question from the figures below and say what stands out. Use no other figures, and leave "
    "names with asterisks as they are."
)
DIGEST_INSTRUCTIONS = (
    "Below is one part of a long report, as rows or as notes on rows. Condense it into one note of "
    "a few sentences that keeps its extremes and what stands out. Leave asterisks as they are."
)
# Shown to the user when the model fails or returns an empty reply.
FALLBACK_TEXT = "Query returned {} rows. Please review the data table above."

LINES_PER_PROMPT = 200
# Number of most requested answers whose figures are sent once per task instead of with every turn.
POPULAR_ANSWERS = 200


def condense_answers(
    lines: DataFrame,
    model: Model,
    scratch: Scratch,
    lines_per_prompt: int = LINES_PER_PROMPT,
) -> DataFrame:
    """Reduce each ``answer``'s rows (``heading``, ``place``, ``line``) to one ``figures`` string.

    Short answers are concatenated as is. Long answers are split into chunks and summarized by the
    model, repeatedly, until the summaries fit in one prompt. If any call fails, ``figures`` is
    null, so commentary is never based on a partial answer.
    """
    if lines_per_prompt < 2:
        raise ValueError("a prompt must hold at least two lines")
    condensed_dfs = []
    while True:
        numbered = assign_sequential_ids(
            lines, "number", scratch, order=["answer", "place"]
        ).rows
        answer_stats = numbered.groupBy("answer").agg(
            F.min("number").alias("first"), count("*").alias("n")
        )
        chunk_id = floor((col("number") - col("first")) / lines_per_prompt).alias(
            "place"
        )
        text = array_join(sort_array(collect_list(struct("number", "line"))).line, "\n")
        prompt = when(bool_and(isnotnull("line")), concat_ws("\n", "heading", text))
        chunks = scratch.save(
            lookup(numbered, answer_stats, "answer")
            .groupBy(
                "answer",
                "heading",
                chunk_id,
                (col("n") <= lines_per_prompt).alias("fits"),
            )
            .agg(prompt.alias("prompt"))
        )
        condensed_dfs.append(
            chunks.filter("fits").select("answer", col("prompt").alias("figures"))
        )
        if chunks.filter("NOT fits").isEmpty():
            return union_by_name(condensed_dfs)
        summaries = with_model_replies(
            chunks.filter("NOT fits"), DIGEST_INSTRUCTIONS, model, scratch
        )
        lines = summaries.select(
            "answer", "heading", "place", col("reply").alias("line")
        )


def with_commentary(turns: DataFrame, figures: DataFrame, model: Model) -> DataFrame:
    """Add ``commentary`` and ``model_error`` to the turns that have a ``row_count``.

    The prompt contains the session's last two answered turns with their commentary, the question,
    its ``summary`` and the figures of its ``answer``. Every turn gets the ids of its context turns
    as ``previous_id`` and ``earlier_id``. Materialize the result, or each action reruns the model.
    """
    is_answered = isnotnull("row_count")
    answer_counts = turns.filter(is_answered).groupBy("answer").count()
    top_answers = answer_counts.orderBy(desc("count"), "answer").limit(POPULAR_ANSWERS)
    popular = dict(
        found_in(figures, top_answers, "answer").select("answer", "figures").collect()
    )
    remaining_figures = figures.filter(~col("answer").isin(list(popular)))
    answered_turns = lookup(
        turns.filter(is_answered), remaining_figures, "answer", "left"
    )
    turns = union_by_name([answered_turns, turns.filter(~is_answered)])
    output_types = {"commentary": "string", "model_error": "string"}
    output_types |= {"previous_id": "bigint", "earlier_id": "bigint"}
    turns = with_null_columns(turns, **output_types)
    turns = turns.withColumn("shielded", is_masked_role(col("user_role")))
    input_columns = [
        "question_id",
        "question",
        "summary",
        "answer",
        "figures",
        "shielded",
    ]
    commentary_fn = partial(_generate_commentary, model=model, popular=popular)
    return in_turn(turns, commentary_fn, input_columns, list(output_types)).drop(
        "figures", "shielded"
    )


def narrate_results(
    spark: SparkSession,
    source_dir: str,
    model: Model,
    warehouse_dir: str | None = None,
    lines_per_prompt: int = LINES_PER_PROMPT,
) -> DataFrame:
    """Generate model commentary for every question that the catalog can answer.

    The model receives every row of the answer, sorted by descending value and masked for the user's
    role. Each long report is summarized once and reused across questions. ``narrated`` is false
    where the fallback text is used.
    """
    with Scratch(spark) as scratch:
        processed = process_questions(spark, source_dir, warehouse_dir, scratch)
        report_keys = [
            {"template": template, "masked": masked}
            for template, masked in processed.needed
        ]
        reports = create_literal_df(
            spark, report_keys, "template string, masked boolean"
        )
        answer_key = concat_ws(" ", "template", "masked").alias("answer")
        label = when(col("masked"), mask_name(col("member"))).otherwise(col("member"))
        lines = lookup(unpivot_totals(processed.totals), reports, "template").select(
            answer_key,
            concat(lit("Report "), "template", lit(", greatest first:")).alias(
                "heading"
            ),
            struct(-col("value"), "member").alias("place"),
            array_join(array(label, col("value").cast("string")), ": ", "null").alias(
                "line"
            ),
        )
        turns = processed.questions.select(
            "*",
            answer_key,
            col("insight").alias("summary"),
            lit("routed").alias("status"),
        )
        figures = condense_answers(lines, model, scratch, lines_per_prompt)
        return Scratch(spark).save(
            with_commentary(
                turns.filter(isnotnull("row_count")), figures, model
            ).select(
                *("question_id", "template", "row_count", "commentary"),
                isnull("model_error").alias("narrated"),
                "model_error",
            )
        )


def _generate_commentary(
    turn: Turn, context: Sequence[Turn], model: Model, popular: Mapping
) -> Turn:
    context_ids = dict(
        zip(
            ("previous_id", "earlier_id"), (t["question_id"] for t in reversed(context))
        )
    )
    if turn["row_count"] is None:
        return context_ids
    reply = None
    error = "the answer could not be condensed"
    figures = popular.get(turn["answer"], turn["figures"])
    if figures or not turn["row_count"]:
        question_lines = [
            f"Question: {turn['question'] or ''}",
            turn["summary"],
            figures or "",
        ]
        # Commentary generated for an unmasked role may contain names that this user must not see.
        redacted_context = [
            (
                prior | {"commentary": prior["summary"]}
                if turn["shielded"] > prior["shielded"]
                else prior
            )
            for prior in context
        ]
        history = format_history(redacted_context, commentary="Your comment")
        reply, error = call_model(
            model, "\n".join([INSTRUCTIONS, "", *history, *question_lines])
        )
    if commentary := _clean_reply(reply or ""):
        return context_ids | {"commentary": commentary}
    fallback = FALLBACK_TEXT.format(turn["row_count"])
    return context_ids | {
        "commentary": fallback,
        "model_error": error or "the reply is empty",
    }


def _clean_reply(reply: str) -> str:
    """Remove control characters (except newlines and tabs) and trim whitespace from the reply."""
    if reply.isprintable():
        return reply.strip()
    printable = "".join(
        c for c in reply if c in "\n\t" or unicodedata.category(c)[0] != "C"
    )
    return re.sub(r"(?<![ \t])[ \t]++\n", "\n", printable).strip()
