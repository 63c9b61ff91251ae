"""Text-to-SQL fallback: generate, validate and run queries for questions that no report answers."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from hashlib import sha256
from itertools import islice
from threading import Event, Thread
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillhouse.clock import SNAPSHOT_TIME
from tillhouse.operators.frames import create_literal_df, union_by_name
from tillhouse.operators.joins import found_in, lookup, anti_join
from tillhouse.privacy.copies import role_folder
from tillhouse.privacy.policy import DEFAULT_ROLE, MASKED_ROLE, is_masked_role
from tillhouse.questions.answers import process_questions
from tillhouse.questions.dialogue import (
    Turn,
    in_turn,
    format_history,
    with_null_columns,
)
from tillhouse.questions.guard import (
    VISIBLE_COLUMNS,
    ReadOnlyWarehouse,
    QueryRejectedError,
    short_error_message,
    query_fingerprint,
)
from tillhouse.questions.insight import summarize
from tillhouse.questions.language_model import Model, call_model
from tillhouse.session import run_concurrently
from tillhouse.sources.csv import write_csv
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import Table, string_columns
from tillhouse.sources.scratch import Scratch, new_output_path
from tillhouse.sources.store import Store
from tillhouse.warehouse.extract import Inputs
from tillhouse.warehouse.load import run_load

INSTRUCTIONS = "\n".join(
    [
        "Answer the last question with exactly one Spark SQL SELECT statement in a code block.",
        "Join facts to dimensions on the columns that end in _key, and the two facts on order_key.",
        "A sale's region is its customer's. discount is a rate between 0 and 1. The tables are:",
        *(
            f"{table.name}({', '.join(f'{name} {dtype}' for name, dtype in columns.items())})"
            for table, columns in VISIBLE_COLUMNS.items()
        ),
    ]
)

ANSWERED = "answered"
# Number of distinct statements fetched and run per page.
STATEMENTS_PER_PAGE = 256
# Maximum number of cached outcomes sent to executors, so sessions need not wait for them.
KNOWN_OUTCOMES = 2000
# Statement timeout, needed because even an equi-join can explode the row count.
STATEMENT_SECONDS = 1800

_OUTCOMES = Table(
    "outcomes",
    key=("statement", "role"),
    columns={
        **string_columns("statement", "role", "status", "export"),
        "row_count": "bigint",
        **string_columns("summary", "columns", "problem"),
    },
)
_FINDINGS = [name for name in _OUTCOMES.columns if name not in _OUTCOMES.key]

_FENCED = re.compile(r"```(?:sql\b)?(.*?)(?:```|\Z)", re.I | re.S)
_BARE = re.compile(r"\b((?:WITH\s+\w+\s+AS\s*\(|SELECT\s)[^;]*)", re.I)


def extract_sql(response: str) -> str | None:
    """Return the first code block in a model response, falling back to its first SELECT."""
    match = _FENCED.search(response) or _BARE.search(response)
    return match and match[1].strip().rstrip("; \n") or None


def answer_pending_turns(
    turns: DataFrame,
    model: Model,
    warehouse_dir: str,
    export_dir: str,
    scratch: Scratch,
) -> DataFrame:
    """Use generated queries to answer the turns that have no ``row_count`` yet.

    Populates the existing ``statement``, ``export``, ``row_count``, ``summary`` and ``columns``,
    and adds ``status`` and ``problem``. Each prompt includes the session's last two answered turns,
    generated ones included, so processing is iterative: each session advances until it reaches a
    statement with an unknown outcome, those statements run once per role, and the sessions resume.
    """
    spark = turns.sparkSession
    runner = _QueryRunner(spark, warehouse_dir, export_dir, scratch)
    initial_cols = {
        "role": when(is_masked_role(col("user_role")), MASKED_ROLE).otherwise(
            DEFAULT_ROLE
        ),
        "status": when(isnotnull("row_count"), ANSWERED),
        "thread": struct("session_id", when(isnull("session_id"), col("question_id"))),
    }
    pending = with_null_columns(turns.withColumns(initial_cols), problem="string")
    finished = []
    while True:
        outcome_rows = runner.outcomes().limit(KNOWN_OUTCOMES).collect()
        outcomes = {(row.statement, row.role): row.asDict() for row in outcome_rows}
        resolve_turn = partial(_resolve_turn, model=model, outcomes=outcomes)
        pending = in_turn(
            pending, resolve_turn, ["question", "role"], ["statement", *_FINDINGS]
        )
        pending = scratch.save(pending)
        blocked = pending.filter(isnull("status") & isnotnull("statement"))
        if blocked.isEmpty():
            return union_by_name([*finished, pending]).drop("role", "thread")

        runner.run(blocked.select(*_OUTCOMES.key).distinct())
        finished.append(anti_join(pending, blocked.select("thread"), "thread"))
        results = runner.outcomes().select(
            *_OUTCOMES.key, struct(*_FINDINGS).alias("found")
        )
        pending = found_in(pending, blocked.select("thread"), "thread")
        updates = {name: coalesce(name, f"found.{name}") for name in _FINDINGS}
        pending = (
            lookup(pending, results, _OUTCOMES.key, "left")
            .withColumns(updates)
            .drop("found")
        )


def answer_novel_questions(
    spark: SparkSession,
    source_dir: str,
    model: Model,
    warehouse_dir: str | None = None,
    export_dir: str | None = None,
    run_at: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Load the warehouse and use generated queries to answer questions that match no report.

    Each result is written to a CSV folder under ``export_dir``. A question's status is 'answered',
    'no_statement' (model error or no SQL), 'refused' or 'failed'; ``problem`` holds the reason.
    """
    warehouse_dir = warehouse_dir or new_output_path(spark, "warehouse")
    export_dir = export_dir or new_output_path(spark, "generated-answers")
    run_load(Inputs(OrderSystem(spark, source_dir)), warehouse_dir, run_at)
    with Scratch(spark) as scratch:
        routed = process_questions(spark, source_dir, warehouse_dir, scratch).questions
        is_novel = isnull("row_count")
        report_label = when(~is_novel, concat(lit("the stored report "), "template"))
        turns = with_null_columns(
            routed, export="string", columns="string"
        ).withColumns(
            {"novel": is_novel, "statement": report_label, "summary": col("insight")}
        )
        turns = answer_pending_turns(turns, model, warehouse_dir, export_dir, scratch)
        return Scratch(spark).save(
            turns.filter("novel").select(
                *("question_id", "status", "statement", "export", "row_count"),
                col("summary").alias("insight"),
                "problem",
            )
        )


def _resolve_turn(
    turn: Turn, context: Sequence[Turn], model: Model, outcomes: Mapping
) -> Turn:
    if turn["status"]:
        return {}
    history = format_history(context, summary="Its result", statement="Its query")
    prompt = "\n".join(
        [INSTRUCTIONS, "", *history, f"Question: {turn['question'] or ''}"]
    )
    response, error = call_model(model, prompt)
    if not (statement := extract_sql(response or "")):
        return {
            "status": "no_statement",
            "problem": error or "the reply holds no statement",
        }
    return outcomes.get((statement, turn["role"]), {"statement": statement})


class _QueryRunner:
    """Runs statements as separate Spark jobs; the driver collects their SQL, not their rows."""

    def __init__(
        self, spark: SparkSession, warehouse_dir: str, export_dir: str, scratch: Scratch
    ):
        self.spark = spark
        self.export_dir = export_dir
        self.scratch = scratch
        roles = (DEFAULT_ROLE, MASKED_ROLE)
        self.views = {
            role: ReadOnlyWarehouse(spark, warehouse_dir, role) for role in roles
        }
        self.store = Store(spark, scratch.new_path())
        self.by_plan: dict[tuple, dict] = {}

    def outcomes(self) -> DataFrame:
        return self.store.read(_OUTCOMES)

    def run(self, statements: DataFrame) -> None:
        """Run the statements that have no recorded outcome and append their outcomes."""
        new_statements = anti_join(statements, self.outcomes(), _OUTCOMES.key)
        pending = map(tuple, new_statements.toLocalIterator())
        while page := list(islice(pending, STATEMENTS_PER_PAGE)):
            outcomes = self._run_page(page)
            rows = [outcomes[key] | dict(zip(_OUTCOMES.key, key)) for key in page]
            with self.store.transaction() as transaction:
                transaction.append(
                    _OUTCOMES, create_literal_df(self.spark, rows, _OUTCOMES.ddl)
                )

    def _run_page(self, page: list[tuple[str, str]]) -> dict[tuple[str, str], dict]:
        """Run a page of statements, reusing recent outcomes for the same role and query plan."""
        failures, plan_keys, jobs = {}, {}, {}
        for statement, role in page:
            try:
                result_df = self.views[role].query(statement)
            except (QueryRejectedError, PySparkException, Py4JJavaError) as error:
                failures[statement, role] = _failure_outcome(error)
                continue
            plan_key = plan_keys[statement, role] = role, query_fingerprint(result_df)
            if plan_key not in self.by_plan:
                jobs.setdefault(
                    plan_key, partial(self._answer, result_df, statement, role)
                )
        recent_outcomes = dict(list(self.by_plan.items())[-KNOWN_OUTCOMES:])
        outcomes = self.by_plan | run_concurrently(self.spark, jobs)
        self.by_plan = recent_outcomes | {
            plan_key: outcomes[plan_key] for plan_key in jobs
        }
        return failures | {
            key: outcomes[plan_key] for key, plan_key in plan_keys.items()
        }

    def _answer(self, df: DataFrame, statement: str, role: str) -> dict:
        export_path = f"{role_folder(role)}/{sha256(statement.encode()).hexdigest()}"
        try:
            numbered = df.withColumn("_place", monotonically_increasing_id())
            with _job_timeout(self.spark, STATEMENT_SECONDS):
                answer = self.scratch.save(numbered)
            write_csv(
                answer.orderBy("_place").drop("_place"),
                f"{self.export_dir}/{export_path}",
            )
            row_count, summary = summarize(answer.drop("_place")).first()
        except (PySparkException, Py4JJavaError) as error:
            return _failure_outcome(error)
        metadata = {
            "row_count": row_count,
            "summary": summary,
            "columns": ", ".join(df.columns),
        }
        return {"status": ANSWERED, "export": export_path} | metadata


def _failure_outcome(error: Exception) -> dict:
    status = "refused" if isinstance(error, QueryRejectedError) else "failed"
    return {"status": status, "problem": short_error_message(error)}


@contextmanager
def _job_timeout(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel this thread's jobs after the timeout, repeatedly since a query may launch several."""
    sc = spark.sparkContext
    tag = uuid4().hex
    finished = Event()

    def cancel_on_timeout() -> None:
        finished.wait(seconds)
        while not finished.wait(1):
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        finished.set()
        sc.removeJobTag(tag)
