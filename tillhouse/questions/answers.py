"""Answer a backlog of questions using the reports defined by the catalog's templates.

A valid template has the form ``measure:dimension``: the sum of the measure grouped by the dimension.
Regardless of the number of questions, the sales are scanned at most twice: once for all customer
dimensions and once for all product dimensions.
"""

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    replace,
    when,
    zeroifnull,
)

from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.operators.frames import explode_variants, union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.plans.mart import (
    AMOUNT_COLUMNS,
    PRODUCT_ATTRIBUTES,
    Location,
    Mart,
    open_mart,
)
from tillhouse.privacy.policy import (
    IDENTITY_COLUMNS,
    MASKED_ROLE,
    is_masked_role,
    mask_for_role,
)
from tillhouse.questions.insight import NO_RESULTS, insight
from tillhouse.questions.routing import read_questions, route
from tillhouse.session import run_concurrently
from tillhouse.sources.csv import write_csv
from tillhouse.sources.schemas import Table, string_columns
from tillhouse.sources.scratch import Scratch, new_output_path

CUSTOMER_DIMENSIONS = (
    "region",
    "country",
    "state",
    "city",
    "segment_name",
    "customer_name",
)
TEMPLATES = {
    f"{measure}:{dimension}": (measure, dimension)
    for measure in AMOUNT_COLUMNS
    for dimension in (*CUSTOMER_DIMENSIONS, *PRODUCT_ATTRIBUTES)
}
PERSONAL_TEMPLATES = [
    name for name, (_, dimension) in TEMPLATES.items() if dimension in IDENTITY_COLUMNS
]

_TOTALS = Table(
    "totals",
    key=("dimension", "member"),
    columns=string_columns("dimension", "member")
    | dict.fromkeys(AMOUNT_COLUMNS, TOTAL_TYPE),
)


class QuestionBacklog(NamedTuple):
    """User questions and the reports required to answer them.

    Attributes:
        questions: the questions with ``template``, ``row_count``, ``insight`` and ``masked`` (true
            if the user may only see a masked copy). The summary is null without a valid template.
        totals: the sums of all measures per ``dimension`` and ``member``.
        needed: the distinct pairs of valid template and ``masked``.
    """

    questions: DataFrame
    totals: DataFrame
    needed: list[tuple[str, bool]]


def process_questions(
    spark: SparkSession, source_dir: str, sales: Location | None, scratch: Scratch
) -> QuestionBacklog:
    """Route the source's questions and compute their reports, using ``sales`` if provided."""
    is_answerable = col("template").isin(*TEMPLATES)
    masked = col("template").isin(PERSONAL_TEMPLATES) & is_masked_role(col("user_role"))
    routed = scratch.save(
        route(*read_questions(spark, source_dir)).withColumn("masked", masked)
    )
    required_reports = (
        routed.filter(is_answerable).select("template", "masked").distinct().collect()
    )

    dimensions = {TEMPLATES[template][1] for template, _ in required_reports}
    totals = _compute_totals(spark, open_mart(spark, sales or source_dir), dimensions)
    # A small dimension gets one file, so each of its exports is one task; a large one is split.
    totals = scratch.save(totals.hint("rebalance", "dimension"), split_by="dimension")
    summaries = unpivot_totals(totals).groupBy("template")
    summaries = scratch.save(
        summaries.agg(count("*").alias("row_count"), insight("value"))
    )
    questions = lookup(routed, summaries, "template", "left").withColumns(
        {
            "row_count": when(is_answerable, zeroifnull("row_count")),
            "insight": when(is_answerable, coalesce("insight", lit(NO_RESULTS))),
        }
    )
    return QuestionBacklog(questions, totals, [tuple(row) for row in required_reports])


def unpivot_totals(totals: DataFrame) -> DataFrame:
    """Unpivot a backlog's totals to one ``value`` per ``template`` and ``member``."""
    measures = explode_variants(
        {"template": concat(lit(f"{name}:"), "dimension"), "value": col(name)}
        for name in AMOUNT_COLUMNS
    )
    return totals.select("member", measures)


def answer_questions(
    spark: SparkSession,
    source_dir: str,
    export_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Route each user question to a report, export the reports, and summarize each answer.

    Creates ``export_dir`` with the CSV reports under ``reports``, masked copies for store managers
    of those with customer names under ``masked_reports``, an ``answers`` table mapping each question
    to its export, and an ``unanswered`` table with the questions left for the fallback.
    """
    export_dir = export_dir or new_output_path(spark, "answers")
    with Scratch(spark) as scratch:
        backlog = process_questions(spark, source_dir, warehouse_dir, scratch)
        is_answered = isnotnull("row_count")
        index = backlog.questions.select(
            *("question_id", "template", "row_count", "insight", "user_role"),
            when(is_answered, _export_folder()).alias("export"),
        )
        unanswered = backlog.questions.filter(~is_answered).drop(
            "row_count", "insight", "masked"
        )
        write_jobs = {
            "answers": partial(index.write.parquet, f"{export_dir}/answers"),
            "unanswered": partial(unanswered.write.parquet, f"{export_dir}/unanswered"),
        }
        for report in backlog.needed:
            write_jobs[report] = partial(
                _export_report, backlog.totals, *report, export_dir
            )
        run_concurrently(spark, write_jobs)
    answers = spark.read.schema(index.schema).parquet(f"{export_dir}/answers")
    return answers.drop("user_role", "export")


def _compute_totals(
    spark: SparkSession, mart: Mart, dimensions: Collection[str]
) -> DataFrame:
    def unpivot_dimensions(totals: DataFrame, names: list[str]) -> DataFrame:
        members = explode_variants(
            {"dimension": name, "member": col(name)} for name in names
        )
        return totals.select(members, *AMOUNT_COLUMNS)

    dfs = [_TOTALS.empty(spark)]
    if names := [name for name in CUSTOMER_DIMENSIONS if name in dimensions]:
        dfs.append(unpivot_dimensions(mart.customer_totals(), names))
    if names := [name for name in PRODUCT_ATTRIBUTES if name in dimensions]:
        dfs.append(unpivot_dimensions(mart.product_totals(*names), names))
    return (
        union_by_name(dfs)
        .groupBy(*_TOTALS.key)
        .agg(*(total(name).alias(name) for name in AMOUNT_COLUMNS))
    )


def _export_folder() -> Column:
    subdir = when(col("masked"), "masked_reports/").otherwise("reports/")
    return concat(subdir, replace("template", lit(":"), lit("_by_")))


def _export_report(
    totals: DataFrame, template: str, masked: bool, export_dir: str
) -> None:
    measure, dimension = TEMPLATES[template]
    value = col(measure).cast("bigint" if measure == "quantity" else TOTAL_TYPE)
    dimension_totals = totals.filter(col("dimension") == dimension)
    report = dimension_totals.select(col("member").alias(dimension), value)
    if masked:
        report = mask_for_role(report, MASKED_ROLE)
    subdir = "masked_reports" if masked else "reports"
    write_csv(report, f"{export_dir}/{subdir}/{measure}_by_{dimension}")
