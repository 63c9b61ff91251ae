"""Route user questions to catalog entries by exact keyword match or word similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.keywords import keywords, extract_distinct_words
from tillhouse.functions.money import percent
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.operators.similarity import find_best_matches
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import QUESTIONS
from tillhouse.sources.scratch import Scratch


def read_questions(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the user questions, and the catalog with its ``catalog_id`` and ``template``."""
    df = OrderSystem(spark, source_dir).read(QUESTIONS)
    catalog = df.filter(isnotnull("template")).withColumnRenamed(
        "question_id", "catalog_id"
    )
    questions = df.filter(isnull("template")).drop("template")
    return questions, catalog.select("catalog_id", "question", "template")


def route(questions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``keywords`` and left join the first catalog entry with the same keyword set.

    Empty sets match each other. The catalog is deduplicated by keyword set before the join, so each
    question costs one lookup even when many entries share its keywords.
    """
    entry_columns = [name for name in catalog.columns if name != "question"]
    first_entry = min_by(struct(*entry_columns), "catalog_id").alias("first")
    entries = (
        _with_keywords(catalog)
        .groupBy("keywords")
        .agg(first_entry)
        .select("keywords", "first.*")
    )
    return lookup(_with_keywords(questions), entries, "keywords", "left")


def count_catalog_hits(
    questions: DataFrame, catalog: DataFrame, scratch: Scratch
) -> DataFrame:
    """Count ``hits`` per catalog entry, plus a row with null keys for unmatched questions.

    An entry is unreachable if an earlier one, given in ``shadowed_by``, has the same keywords.
    """
    catalog = _with_keywords(catalog).drop("question")
    is_user_question = isnull("catalog_id")
    keyword_sets = scratch.save(
        union_by_name([catalog, _with_keywords(questions).select("keywords")])
        .groupBy("keywords")
        .agg(
            F.min("catalog_id").alias("first_id"),
            count_if(is_user_question).alias("asked"),
        )
    )
    is_first = col("catalog_id") == col("first_id")
    entries = lookup(
        catalog, keyword_sets.filter(isnotnull("first_id")), "keywords"
    ).withColumns(
        {
            "hits": when(is_first, col("asked")).otherwise(0),
            "shadowed_by": when(~is_first, col("first_id")),
        }
    )
    fallback = keyword_sets.filter(isnull("first_id")).agg(
        zeroifnull(F.sum("asked")).alias("hits")
    )
    share = percent(col("hits"), keyword_sets.agg(F.sum("asked")).scalar()).alias(
        "share_pct"
    )
    entry_columns = catalog.drop("keywords").columns
    return union_by_name([entries, fallback]).select(
        *entry_columns, "hits", share, "shadowed_by"
    )


def route_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each user question to the catalog by its set of business keywords."""
    route_type = (
        when(isnull("catalog_id"), "fallback").otherwise("catalog").alias("route")
    )
    routed = route(*read_questions(spark, source_dir))
    return routed.select(
        "question_id", "keywords", route_type, "catalog_id", "template"
    )


def routing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report hits per catalog entry, unreachable entries and the fallback rate."""
    return count_catalog_hits(*read_questions(spark, source_dir), Scratch(spark))


def similar_question_search(
    spark: SparkSession, source_dir: str, minimum: float = 0.5, tolerance: float = 0.1
) -> DataFrame:
    """Find the most similar catalog entry for each user question, if any meets the threshold.

    A match needs a word-set Jaccard similarity of at least ``minimum``; see
    :func:`tillhouse.operators.similarity.find_best_matches` for how ``tolerance`` affects accuracy.
    Word sets are deduplicated first, so repeated questions add no search cost and get the same match.
    """
    questions, catalog = read_questions(spark, source_dir)
    words = extract_distinct_words(col("question")).alias("words")
    questions = questions.select("question_id", words)
    scratch = Scratch(spark)
    first_entry = F.min(
        struct(coalesce("catalog_id", "question_id").alias("id"), "template")
    )
    word_sets = scratch.save(
        union_by_name([questions, catalog.select("catalog_id", "template", words)])
        .groupBy(isnull("template"), "words")
        .agg(first_entry.alias("first"))
        .select("words", "first.*")
    )
    queries = word_sets.filter(isnull("template"))
    targets = word_sets.filter(isnotnull("template"))

    matches = find_best_matches(
        queries.drop("template"), targets, minimum, tolerance, scratch
    )
    return lookup(questions, matches, "words", "left").select(
        "question_id",
        col("target.id").alias("catalog_id"),
        "target.template",
        "similarity",
    )


def _with_keywords(questions: DataFrame) -> DataFrame:
    return questions.withColumn("keywords", keywords(col("question")))
