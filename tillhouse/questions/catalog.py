"""Run the stored business questions: individually, for a chat backlog, or all as CSV exports."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tillhouse.clock import SNAPSHOT_TIME
from tillhouse.functions.keywords import extract_distinct_words
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import lookup
from tillhouse.plans.mart import Location, CachedStarMart
from tillhouse.privacy.copies import role_folder
from tillhouse.privacy.policy import (
    DEFAULT_ROLE,
    ROLE_MASKS,
    get_role_masks,
    resolve_role,
    mask_for_role,
)
from tillhouse.questions.insight import summarize
from tillhouse.questions.routing import read_questions, route, count_catalog_hits
from tillhouse.questions.stored import STORED_QUESTIONS, StoredQuestion
from tillhouse.session import run_concurrently
from tillhouse.sources.csv import write_csv
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.scratch import Scratch, new_output_path
from tillhouse.sources.store import Store
from tillhouse.warehouse.extract import Inputs
from tillhouse.warehouse.load import run_load

NUMBERED = dict(enumerate(STORED_QUESTIONS, start=1))

_LISTING = (
    "question_no int, user_role string, question string, export string, row_count bigint, "
    "summary string, columns string, statement string"
)


def ask(
    spark: SparkSession, location: Location, question: str, role: str = DEFAULT_ROLE
) -> DataFrame:
    """Answer an English question by matching a stored one on its words, falling back to keywords.

    An empty keyword set never matches. Raises :class:`LookupError` if there is no match.
    """
    question_df = create_literal_df(spark, [{"question": question}], "question string")
    same_words = extract_distinct_words(col("question")) == extract_distinct_words(
        lit(question)
    )
    match = _build_stored_catalog(spark).filter(same_words).first()
    match = (
        match
        or route(question_df, _build_stored_catalog(spark))
        .filter("keywords <> ''")
        .first()
    )
    if not (number := match and match.catalog_id):
        raise LookupError(f"no stored question has the keywords of {question!r}")
    stored_question = NUMBERED[number]
    return mask_for_role(
        stored_question.answer(stored_question.report(spark, location)), role
    )


def stored_question_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the chat questions routed to each stored question and identify unreachable entries."""
    questions, _ = read_questions(spark, source_dir)
    catalog = _build_stored_catalog(spark).withColumn(
        "stored_question", col("question")
    )
    return count_catalog_hits(questions, catalog, Scratch(spark)).withColumnRenamed(
        "catalog_id", "question_no"
    )


def publish_report_catalog(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
    run_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load the warehouse and export the answer to every stored question as CSV.

    Returns one row per question and role, with the answer's summary and its folder under
    ``export_dir``. Roles share an export unless it has a column that is masked for one of them.
    Each report runs once, even if several questions use it.
    """
    export_dir = export_dir or new_output_path(spark, "report-catalog")
    inputs = Inputs(OrderSystem(spark, source_dir))
    warehouse = run_load(
        inputs, warehouse_dir or new_output_path(spark, "warehouse"), run_at
    )
    return _publish_answers(warehouse, NUMBERED, export_dir).drop(
        "columns", "statement"
    )


def answer_from_stored_questions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
    run_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load the warehouse and map each user question to the export of a stored question.

    Creates ``export_dir`` with the required answers as CSV, an ``answers`` table with each
    question's export, and an ``unanswered`` table with the questions left for the fallback.
    """
    export_dir = export_dir or new_output_path(spark, "stored-answers")
    inputs = Inputs(OrderSystem(spark, source_dir))
    warehouse = run_load(
        inputs, warehouse_dir or new_output_path(spark, "warehouse"), run_at
    )
    with Scratch(spark) as scratch:
        questions, _ = read_questions(spark, source_dir)
        turns = with_stored_answers(questions, warehouse, export_dir, scratch)
        index = turns.select(
            "question_id", "user_role", "question_no", "export", "row_count", "summary"
        )
        index.write.parquet(f"{export_dir}/answers")
        unanswered = turns.filter(isnull("question_no")).select(questions.columns)
        unanswered.write.parquet(f"{export_dir}/unanswered")
    return spark.read.schema(index.schema).parquet(f"{export_dir}/answers")


def with_stored_answers(
    questions: DataFrame, warehouse: Store, export_dir: str, scratch: Scratch
) -> DataFrame:
    """Add ``question_no`` and export metadata of the first stored question with the same keywords.

    Empty keyword sets also match. Only the requested answers are published.
    """
    routed = route(questions, _build_stored_catalog(warehouse.spark))
    routed = routed.withColumnRenamed("catalog_id", "question_no")
    routed = scratch.save(
        routed.withColumn("user_role", resolve_role(col("user_role")))
    )
    question_numbers = [
        row.question_no
        for row in routed.select("question_no").dropna().distinct().collect()
    ]
    listing = _publish_answers(warehouse, question_numbers, export_dir).drop("question")
    return lookup(
        routed.drop("keywords"), listing, ["question_no", "user_role"], "left"
    )


def _publish_answers(
    warehouse: Store, question_numbers: Iterable[int], export_dir: str
) -> DataFrame:
    spark = warehouse.spark
    questions = {number: NUMBERED[number] for number in question_numbers}
    with Scratch(spark) as scratch:
        mart = CachedStarMart(warehouse, scratch)
        report_jobs = {
            question.report: lambda report=question.report: scratch.save(
                report(spark, mart)
            )
            for question in questions.values()
        }
        reports = run_concurrently(spark, report_jobs)
        export_jobs = {
            number: partial(
                _export, number, question, reports[question.report], export_dir
            )
            for number, question in questions.items()
        }
        listings = run_concurrently(spark, export_jobs).values()
    return create_literal_df(
        spark, [entry for listing in listings for entry in listing], _LISTING
    )


def _build_stored_catalog(spark: SparkSession) -> DataFrame:
    entries = [
        {"catalog_id": number, "question": q.text} for number, q in NUMBERED.items()
    ]
    return create_literal_df(spark, entries, "catalog_id int, question string")


def _export(
    number: int, question: StoredQuestion, report: DataFrame, export_dir: str
) -> list[dict]:
    answer = question.answer(report)
    row_count, summary = summarize(answer).first()
    metadata = {
        "row_count": row_count,
        "summary": summary,
        "columns": ", ".join(answer.columns),
        "statement": question.statement(question.report.__name__),
    }
    subdirs = {
        role: role_folder(role) if get_role_masks(role, answer.columns) else "everyone"
        for role in ROLE_MASKS
    }
    folders = {
        role: f"{subdir}/question_{number:02d}" for role, subdir in subdirs.items()
    }
    for folder, role in {folder: role for role, folder in folders.items()}.items():
        write_csv(mask_for_role(answer, role), f"{export_dir}/{folder}")
    return [
        {
            "question_no": number,
            "user_role": role,
            "question": question.text,
            "export": folder,
        }
        | metadata
        for role, folder in folders.items()
    ]
