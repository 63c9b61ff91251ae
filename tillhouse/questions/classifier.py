"""A router trained on catalog examples, to catch synonyms like 'takings' that keywords miss.

The model is a naive Bayes table with one row per co-occurring word and template. It is trained by
aggregation and applied with a join, so there is no limit on the number of words or labels.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    avg,
    col,
    count,
    exp,
    explode,
    isnull,
    log,
    log1p,
    md5,
    rint,
    struct,
    unhex,
    when,
)

from tillhouse.functions.keywords import extract_distinct_words
from tillhouse.operators.frames import explode_variants
from tillhouse.operators.joins import lookup
from tillhouse.sources.order_system import OrderSystem
from tillhouse.sources.schemas import QUESTIONS
from tillhouse.sources.scratch import Scratch, new_output_path

logger = logging.getLogger(__name__)

# Catalog rows whose id is divisible by this are held out of training to measure accuracy.
HOLD_OUT_EVERY = 5
# Pseudocount added to each word, distributed across templates in proportion to their priors.
SMOOTHING = 5
# Fixed-point scale for scores. Integer sums do not depend on the order of aggregation.
SCORE_UNITS = 10**6
CONFIDENCE_PLACES = 4

# Bias token added to every question to hold each template's base score. No text can contain it.
_ALWAYS = ""


def train_router(examples: DataFrame, scratch: Scratch) -> DataFrame:
    """Train on ``question`` and ``template``, returning a ``score`` per ``word`` and template.

    Each word is weighted by its information about the template, so that polite phrases and names,
    which occur with any template, do not outweigh the few discriminative words. Absence is also
    evidence, e.g. to distinguish 'product' from 'product category': the base score assumes that all
    words are absent, and each word's score cancels its own absence term.
    """
    tokens = examples.select("template", explode(_word_features()).alias("word"))
    counts = scratch.save(tokens.groupBy("word", "template").count())
    template_counts = counts.filter(col("word") == _ALWAYS)
    prior = (col("count") / template_counts.agg(F.sum("count")).scalar()).alias("prior")
    word_totals = counts.groupBy("word").agg(
        (F.sum("count") + SMOOTHING).alias("total")
    )
    templates = template_counts.select("template", prior, col("count").alias("size"))
    pairs = lookup(lookup(counts, templates, "template"), word_totals, "word")

    presence_score = log1p(col("count") / (SMOOTHING * col("prior")))
    log_lift = presence_score + log(SMOOTHING / col("total"))
    information = F.sum(_units(col("count") / col("total") * log_lift)) / SCORE_UNITS
    weights = pairs.groupBy("word").agg(information.alias("weight"))
    absence_score = col("weight") * log1p(-col("count") / (col("size") + 1))
    base_score = when(col("word") == _ALWAYS, log("prior")).otherwise(absence_score)
    scores = explode_variants(
        [
            {
                "word": col("word"),
                "score": _units(col("weight") * presence_score - absence_score),
            },
            {"word": _ALWAYS, "score": _units(base_score)},
        ]
    )
    scored = lookup(pairs, weights, "word").select("template", scores)
    return scored.groupBy("word", "template").agg(F.sum("score").alias("score"))


def predict_templates(
    questions: DataFrame, model: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``predicted_template`` and its ``confidence``; both are null if the model is empty.

    Each distinct set of words is scored once. Ties between templates are broken
    alphabetically.
    """
    features = questions.withColumn("words", _word_features())
    features = features.withColumn("phrasing", unhex(md5(array_join("words", " "))))
    tokens = (
        features.select("phrasing", "words")
        .distinct()
        .withColumn("word", explode("words"))
    )
    max_score = F.max("score").over(Window.partitionBy("phrasing"))
    predictions = (
        lookup(tokens, model, "word")
        .groupBy("phrasing", "template")
        .agg(F.sum("score").alias("score"))
        .withColumn("odds", exp((col("score") - max_score) / SCORE_UNITS))
        .groupBy("phrasing")
        .agg(
            F.min(struct(-col("score"), "template")).template.alias(
                "predicted_template"
            ),
            F.round(1 / F.sum("odds"), CONFIDENCE_PLACES).alias("confidence"),
        )
    )
    predicted = lookup(features, scratch.save(predictions), "phrasing", "left")
    return predicted.select(*questions.columns, "predicted_template", "confidence")


def learn_question_router(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit on the catalog's training split, then predict a template for every chat table row.

    The model is saved to ``<output_dir>/model`` and reloaded for prediction. Its accuracy on the
    held-out catalog rows is logged and saved to ``<output_dir>/accuracy``.
    """
    output_dir = output_dir or new_output_path(spark, "question-router")
    split = (
        when(isnull("template"), "asked")
        .when(col("question_id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    questions = OrderSystem(spark, source_dir).read(QUESTIONS)
    questions = questions.select(
        "question_id", split.alias("split"), "template", "question"
    )
    with Scratch(spark) as scratch:
        trained_model = train_router(questions.filter("split = 'train'"), scratch)
        trained_model.write.parquet(f"{output_dir}/model")

    model = spark.read.parquet(f"{output_dir}/model")
    predictions = predict_templates(questions, model, Scratch(spark)).drop("question")
    _report_accuracy(predictions.filter("split = 'test'"), f"{output_dir}/accuracy")
    return predictions


def _word_features() -> Column:
    return array_append(extract_distinct_words(col("question")), _ALWAYS)


def _units(value: Column) -> Column:
    return rint(value * SCORE_UNITS).cast("bigint")


def _report_accuracy(test_df: DataFrame, path: str) -> None:
    is_correct = (col("predicted_template") == col("template")).cast("int")
    metrics = test_df.agg(
        count("*").alias("test_rows"), avg(is_correct).alias("accuracy")
    )
    metrics.write.json(path)
    row_count, accuracy = (
        test_df.sparkSession.read.schema(metrics.schema).json(path).first()
    )
    logger.info("router accuracy on %d held-out examples: %s", row_count, accuracy)
