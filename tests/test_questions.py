"""Tests for question routing and answering. The questions in this module are synthetic."""

import csv
import json
import os
import random
import re
from functools import partial

import pytest
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from tests.stored_answers import EXPECTED_QUERIES
from tests.support import (
    EARLY_TIMESTAMP,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    select,
    read_source_rows,
    write_source,
)
from tillhouse.operators import similarity
from tillhouse.questions import answers, catalog, classifier, context, routing, sql
from tillhouse.questions.insight import summarize
from tillhouse.questions.stored import STORED_QUESTIONS, StoredQuestion
from tillhouse.reports.geography import region_sales
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import QUESTIONS, SOURCE_TABLES


def make_chat_table(*rows):
    """Build chat table rows from (question, template) pairs."""
    return {
        QUESTIONS: [
            {
                "question_id": question_id,
                "asked_at": EARLY_TIMESTAMP,
                "question": text,
                "template": template,
            }
            for question_id, (text, template) in enumerate(rows, start=1)
        ]
    }


def read_csv_output(output_dir):
    parts = [
        list(csv.reader(file.open(newline="")))
        for file in sorted(output_dir.glob("*.csv"))
    ]
    return parts[0][0], [row for rows in parts for row in rows[1:]]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (routing.route_questions, "ROUTED_QUESTIONS"),
        (routing.routing_report, "CATALOG_TRAFFIC"),
        (answers.answer_questions, "ANSWERS"),
        (context.question_context, "TURN_HISTORY"),
    ],
)
def test_job_matches_reference_sql(spark, any_source, job, statement):
    assert_matches_sql(job(spark, any_source), getattr(sql, statement), any_source)


@pytest.mark.parametrize("block_turns", [1, 2, 5])
def test_session_history_spans_block_boundaries(spark, awkward, block_turns):
    turns_df = context.question_context(spark, awkward, block_turns)
    assert_matches_sql(turns_df, sql.TURN_HISTORY, awkward)


def test_answer_exports_are_indexed_and_masked_for_managers(spark, shop, tmp_path):
    answers.answer_questions(spark, shop, str(tmp_path))
    index_rows = spark.read.parquet(str(tmp_path / "answers")).collect()
    unanswered_ids = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "unanswered")), "question_id"
    )
    assert set(unanswered_ids) == {
        (row.question_id,) for row in index_rows if not row.export
    }

    masked_export_count = 0
    for row in (row for row in index_rows if row.export):
        header, csv_rows = read_csv_output(tmp_path / row.export)
        assert (header[::-1], len(csv_rows)) == (row.template.split(":"), row.row_count)
        if header[0] == "customer_name":
            is_masked = not any(re.search(r"[^\s*]{2}", name) for name, _ in csv_rows)
            assert is_masked == (row.user_role == "Store Manager")
            masked_export_count += is_masked
    assert masked_export_count


@pytest.mark.parametrize(
    ("query", "insight"),
    [
        (
            "VALUES ('a', 1.005), ('b', -2)",
            "Values range: -2.00 to 1.01, avg: -0.50. Total rows: 2",
        ),
        ("VALUES (1e30), (double('NaN'))", "Retrieved 2 rows"),
        ("VALUES ('a'), ('b')", "Retrieved 2 rows"),
        ("SELECT 1 WHERE false", "No results found"),
    ],
)
def test_summarize_returns_expected_insight(spark, query, insight):
    assert summarize(spark.sql(query)).first().insight == insight


@pytest.fixture(scope="module")
def word_soup(tmp_path_factory):
    """Write a source of random questions of about 1 to 60 words, with many near-duplicates."""
    rng = random.Random(3)
    vocabulary = [f"w{n}" for n in range(150)]
    sizes = [1, 2, 5, 9, 14, 23, 26, 60]
    texts = [rng.sample(vocabulary, rng.choice(sizes)) for _ in range(40)]
    for _ in range(600):
        sampled_words = [word for word in rng.choice(texts) if rng.random() > 0.12]
        texts.append(sampled_words + rng.sample(vocabulary, rng.randrange(4)))
    rows = [
        (" ".join(text), rng.choice([None, None, "sales:region"])) for text in texts
    ]
    return write_source(tmp_path_factory.mktemp("soup"), make_chat_table(*rows))


@pytest.mark.parametrize("tolerance", [0.0, 0.1])
@pytest.mark.parametrize("data", ["shop", "awkward", "empty", "word_soup"])
def test_similarity_search_matches_brute_force_within_tolerance(
    spark, request, data, tolerance
):
    source_dir = request.getfixturevalue(data)
    rows_by_id = {
        row["question_id"]: row for row in read_source_rows(source_dir, QUESTIONS)
    }
    tokens = {
        question_id: set(re.findall(r"[^\s?!'.,:;]+", (row["question"] or "").lower()))
        for question_id, row in rows_by_id.items()
    }
    example_ids = [
        question_id
        for question_id, row in rows_by_id.items()
        if row["template"] is not None
    ]

    def jaccard(left_id, right_id):
        return len(tokens[left_id] & tokens[right_id]) / max(
            len(tokens[left_id] | tokens[right_id]), 1
        )

    matches = routing.similar_question_search(
        spark, source_dir, tolerance=tolerance
    ).collect()
    assert sorted(row.question_id for row in matches) == sorted(
        set(rows_by_id) - set(example_ids)
    )
    match_by_tokens = {}
    for question_id, catalog_id, template, score in matches:
        assert (
            match_by_tokens.setdefault(frozenset(tokens[question_id]), catalog_id)
            == catalog_id
        )
        if catalog_id is not None:
            assert score == jaccard(question_id, catalog_id) >= 0.5
            assert template == rows_by_id[catalog_id]["template"]
        best_score = max(
            (jaccard(question_id, example_id) for example_id in example_ids), default=0
        )
        if best_score >= 0.5 + tolerance:
            assert (score or 0) >= best_score - tolerance - 1e-9


@pytest.mark.parametrize("tolerance", [0.0, 0.1])
def test_similarity_search_finds_best_match_among_many_shorter_examples(
    spark, tmp_path, tolerance
):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(30)]
    distractors = [rng.sample(vocabulary, 12) for _ in range(4000)]
    queries = [rng.sample(vocabulary, 20) for _ in range(100)]
    examples = [
        set(tokens) for tokens in distractors + [tokens[:16] for tokens in queries]
    ]
    rows = [(" ".join(tokens), None) for tokens in queries]
    rows += [(" ".join(sorted(tokens)), "sales:region") for tokens in examples]
    source_dir = write_source(tmp_path, make_chat_table(*rows))

    matches = routing.similar_question_search(
        spark, source_dir, tolerance=tolerance
    ).collect()
    assert len(matches) == len(queries)
    for row in matches:
        tokens = set(queries[row.question_id - 1])
        best_score = max(
            len(tokens & example) / len(tokens | example) for example in examples
        )
        assert (row.similarity or 0) >= best_score - tolerance - 1e-9


def test_candidate_count_stays_bounded_as_similar_targets_increase(spark):
    def make_token_sets(count, seed):
        token_hashes = array(
            *(pmod(xxhash64("id", lit(seed + n)), 30) for n in range(9))
        )
        token_sets_df = spark.range(count).withColumn(
            "hashes", array_distinct(token_hashes)
        )
        return token_sets_df.withColumn("size", size("hashes"))

    baseline_count, scaled_count = (
        similarity.find_band_candidates(
            make_token_sets(100, 50), make_token_sets(count, 0)
        ).count()
        for count in (1000, 10_000)
    )
    assert 0 < scaled_count < 1.5 * baseline_count


def test_similarity_search_does_not_truncate_long_questions(spark, tmp_path):
    def make_text(start, end):
        return " ".join(f"w{n}" for n in range(start, end))

    examples = [(make_text(0, 30000), "a"), (make_text(9000, 39000), "b")]
    source_dir = write_source(
        tmp_path, make_chat_table(*examples, (make_text(6000, 36000), None))
    )
    assert collect_sorted_rows(routing.similar_question_search(spark, source_dir)) == [
        (3, 2, "b", 27000 / 33000)
    ]


def test_classifier_is_accurate_on_test_split(spark, tmp_path):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    predictions_df = classifier.learn_question_router(spark, source_dir, str(tmp_path))
    test_df = predictions_df.filter("split = 'test'")
    is_correct = [row.template == row.predicted_template for row in test_df.collect()]
    [metrics] = [
        json.loads(file.read_text()) for file in tmp_path.glob("accuracy/*.json")
    ]
    assert metrics == {
        "test_rows": len(is_correct),
        "accuracy": sum(is_correct) / len(is_correct),
    }
    assert metrics["accuracy"] > 0.95


@pytest.mark.parametrize("others", [600, 12_000])
def test_classifier_learns_rare_tokens_and_labels_regardless_of_catalog_size(
    spark, tmp_path, others
):
    rare_examples = [("freight by region", "shipping_cost:region")] * 20
    rare_examples += [("units by region", "quantity:region")] * 22
    filler_examples = [
        (f"topic{n % 599} please", f"label{n % 599}") for n in range(others)
    ]
    source_dir = write_source(
        tmp_path, make_chat_table(*rare_examples, *filler_examples)
    )
    train_df = classifier.learn_question_router(spark, source_dir).filter(
        "split = 'train'"
    )
    assert all(row.predicted_template == row.template for row in train_df.collect())


def test_predictions_ignore_test_labels_and_row_order(spark, shop, tmp_path):
    rows = read_source_rows(shop, QUESTIONS)[::-1]
    for row in rows:
        if row["template"] and row["question_id"] % 5 == 0:
            row["template"] = "sales:moon"
    predictions = [
        collect_sorted_rows(
            classifier.learn_question_router(spark, source_dir).drop("template")
        )
        for source_dir in (shop, write_source(tmp_path, {QUESTIONS: rows}))
    ]
    assert predictions[0] == predictions[1]


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], (None, None)),
        ([(None, "a")], ("a", 1.0)),
        ([("x", "b"), ("X", "a")], ("a", 0.5)),
    ],
)
def test_classifier_handles_empty_or_minimal_training_data(
    spark, tmp_path, examples, expected
):
    source_dir = write_source(tmp_path, make_chat_table(*examples, ("anything", None)))
    predictions_df = classifier.learn_question_router(spark, source_dir).filter(
        "split = 'asked'"
    )
    assert collect_sorted_rows(predictions_df, "predicted_template", "confidence") == [
        expected
    ]


def test_rephrased_question_returns_stored_answer(spark, awkward):
    answer_rows = catalog.ask(spark, awkward, "By REGION: sales, in total!").collect()
    expected_df = region_sales(spark, awkward).select(
        "region", "total_sales", "sale_count", "avg_sale"
    )
    assert_same_rows(answer_rows, expected_df.collect())
    assert answer_rows == sorted(answer_rows, key=lambda row: -row.total_sales)


def test_ask_does_not_match_on_empty_keyword_set(spark, awkward):
    answer_df = catalog.ask(spark, awkward, "do we have 2014 data")
    assert_matches_sql(answer_df, EXPECTED_QUERIES[42].statement, awkward)
    for question in ("Lowest price per city", "Who are our best buyers?"):
        with pytest.raises(LookupError):
            catalog.ask(spark, awkward, question)


def test_stored_answers_have_expected_columns_rows_and_order(spark, shop):
    def check_answer(question_no):
        question = STORED_QUESTIONS[question_no - 1]
        expected_query = EXPECTED_QUERIES[question_no]
        answer_df = question.answer(question.report(spark, shop))
        actual_rows = answer_df.collect()
        with connect_duckdb(shop) as connection:
            expected_result = connection.sql(expected_query.statement)
            assert answer_df.columns == expected_result.columns, question_no
            assert_same_rows(actual_rows, expected_result.fetchall())
            if expected_query.order:
                sort_keys = [
                    term.split()[0] for term in expected_query.order.split(",")
                ]
                expected_order = (
                    expected_result.order(expected_query.order)
                    .select(*sort_keys)
                    .fetchall()
                )
                for row, expected_values in zip(actual_rows, expected_order):
                    assert_same_rows(
                        [[row[key] for key in sort_keys]], [expected_values]
                    )

    run_concurrently(
        spark,
        {
            question_no: partial(check_answer, question_no)
            for question_no in catalog.NUMBERED
        },
    )


def test_user_questions_are_linked_to_published_answers(spark, tmp_path, awkward):
    tables = {table: read_source_rows(awkward, table) for table in SOURCE_TABLES}
    chat_table = make_chat_table(
        ("REGION: total sales, sales", None), (None, None), ("price", None), ("x", "y")
    )
    chat_table[QUESTIONS][0]["user_role"], chat_table[QUESTIONS][1]["user_role"] = (
        "Executive",
        "executive",
    )
    source_dir = write_source(tmp_path / "source", tables | chat_table)
    export_dir = tmp_path / "exports"
    answers_df = catalog.answer_from_stored_questions(
        spark, source_dir, export_dir=str(export_dir)
    )

    region_count = len(select(source_dir, EXPECTED_QUERIES[3].statement))
    assert collect_sorted_rows(answers_df.drop("export", "summary")) == [
        (1, "Executive", 3, region_count),
        (2, "Sales Associate", 39, 1),
        (3, "Sales Associate", None, None),
    ]
    assert (
        len(
            read_csv_output(
                export_dir / answers_df.orderBy("question_id").first().export
            )[1]
        )
        == region_count
    )
    assert len(list(export_dir.glob("*/question_*"))) == 2
    assert collect_sorted_rows(
        spark.read.parquet(str(export_dir / "unanswered")), "question"
    ) == [("price",)]


def test_stored_questions_with_duplicate_keywords_are_shadowed(spark, shop):
    traffic_df = catalog.stored_question_traffic(spark, shop)
    shadowed_rows = collect_sorted_rows(
        traffic_df.filter(isnotnull("shadowed_by")), "question_no", "shadowed_by"
    )
    assert shadowed_rows == [(41, 36), (42, 39), (43, 39), (44, 7), (45, 39), (46, 39)]
    assert sum(row.share_pct for row in traffic_df.collect()) == pytest.approx(100)


def test_published_answers_mask_names_only_for_managers(
    spark, awkward, tmp_path, monkeypatch
):
    def get_customer_totals(spark, mart):
        return mart.customer_totals()

    question = StoredQuestion("Who buys?", get_customer_totals, "customer_name, lines")
    monkeypatch.setattr(catalog, "NUMBERED", {1: question})
    catalog_df = catalog.publish_report_catalog(
        spark, awkward, export_dir=str(tmp_path)
    )
    for role, export_path in collect_sorted_rows(catalog_df, "user_role", "export"):
        assert ("Pell" in str(read_csv_output(tmp_path / export_path))) == (
            role != "Store Manager"
        )


def test_every_stored_question_is_published(spark, awkward, tmp_path):
    catalog_rows = catalog.publish_report_catalog(
        spark, awkward, export_dir=str(tmp_path)
    ).collect()
    assert len({(row.question_no, row.user_role) for row in catalog_rows}) == 46 * 3

    def check_export(row):
        question = STORED_QUESTIONS[row.question_no - 1]
        expected_df = question.answer(question.report(spark, awkward))
        string_columns = [
            coalesce(col(name).cast("string"), lit("")) for name in expected_df.columns
        ]
        header, csv_rows = read_csv_output(tmp_path / row.export)
        assert (header, len(csv_rows)) == (expected_df.columns, row.row_count)
        assert_same_rows(csv_rows, expected_df.select(string_columns).collect())

    run_concurrently(
        spark, {row.export: partial(check_export, row) for row in catalog_rows}
    )
