"""Tests for the jobs that call a language model. Chat turns and model replies are synthetic."""

import io
import json
import re
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support import (
    EARLY_TIMESTAMP,
    customer,
    line,
    order,
    product,
    collect_sorted_rows,
    write_source,
)
from tillhouse.questions import generated_sql, language_model
from tillhouse.questions.chat import chat_end_to_end
from tillhouse.questions.generated_sql import answer_novel_questions, extract_sql
from tillhouse.questions.guard import ReadOnlyWarehouse, QueryRejectedError
from tillhouse.questions.narration import narrate_results
from tillhouse.sources.schemas import CUSTOMER, LINE, ORDER, PRODUCT, QUESTIONS


def write_chat_source(tmp_path, *turns, buyers=("Ona Pell",)):
    example = {"question": "sales by customer", "template": "sales:customer_name"}
    user_turns = [
        {"session_id": 1, "user_role": role, "question": text} for role, text in turns
    ]
    question_rows = [
        row | {"question_id": i, "asked_at": EARLY_TIMESTAMP + timedelta(minutes=i)}
        for i, row in enumerate([example, *user_turns])
    ]
    ids = range(1, len(buyers) + 1)
    tables = {
        CUSTOMER: [
            customer(f"C{n}", customer_name=name) for n, name in zip(ids, buyers)
        ],
        ORDER: [order(f"O{n}", f"C{n}") for n in ids],
        LINE: [line(f"O{n}", "P1", sales=Decimal(10 * n)) for n in ids],
    }
    return write_source(
        tmp_path / "source",
        tables | {PRODUCT: [product("P1")], QUESTIONS: question_rows},
    )


def test_prompt_contains_masked_answers_and_two_turns_of_history(spark, tmp_path):
    def echo(prompt):
        if "Question: sales by customer, quickly" in prompt:
            raise TimeoutError("too slow")
        return f"\x00 {prompt}  \n"

    source = write_chat_source(
        tmp_path,
        ("Executive", "hello"),
        ("Executive", "customer sales"),
        ("Executive", "thanks"),
        ("Store Manager", "sales per customer"),
        ("Executive", "sales by customer, quickly"),
    )
    rows = {
        row.question_id: row for row in narrate_results(spark, source, echo).collect()
    }

    assert rows.keys() == {2, 4, 5}
    assert rows[2].commentary.startswith("You advise")
    assert rows[2].commentary.endswith("Ona Pell: 10.00")
    assert "O** P***: 10.00" in rows[4].commentary and "Pell" not in rows[4].commentary
    assert (
        "Earlier question: customer sales\nYour comment: Values range"
        in rows[4].commentary
    )
    assert "thanks" not in rows[4].commentary and "hello" not in rows[4].commentary
    fallback_text = "Query returned 1 rows. Please review the data table above."
    assert rows[5][3:] == (fallback_text, False, "TimeoutError: too slow")


def test_every_row_of_large_result_is_sent_to_model(spark, tmp_path):
    def sum_amounts(prompt):
        if "Buyer 500:" in prompt and should_fail:
            raise TimeoutError("too slow")
        amounts = re.findall(r"^(?:Buyer \d+|Together): ([\d.]+)$", prompt, re.M)
        assert len(amounts) <= 20
        return f"Together: {sum(map(Decimal, amounts))}"

    buyers = [f"Buyer {number}" for number in range(1000)]
    source = write_chat_source(tmp_path, ("Executive", "customer sales"), buyers=buyers)
    for should_fail, prefix in (
        (False, "Together: 5005000.00"),
        (True, "Query returned 1000 rows"),
    ):
        commentary = (
            narrate_results(spark, source, sum_amounts, lines_per_prompt=20)
            .first()
            .commentary
        )
        assert commentary.startswith(prefix)


def test_chat_end_to_end_generates_commentary_and_persists_history(spark, tmp_path):
    names_sql = "SELECT customer_name, postal_code FROM dim_customer"

    def fake_model(prompt):
        question = prompt.rpartition("Question: ")[2]
        if prompt.startswith("You advise"):
            return (
                f"{prompt.count('Your comment: ')} before; {question.splitlines()[-1]}"
            )
        if question == "and the price?":
            assert f"Its result: Retrieved 1 rows\nIts query: {names_sql}" in prompt
            assert "Earlier question: total revenue" in prompt
            return "SELECT sales FROM fact_sales WHERE false"
        return {
            "customer names": names_sql,
            "customer wipe": "```DROP VIEW dim_customer```",
        }[question]

    questions = ["total revenue", "customer names", "customer wipe", "and the price?"]
    turns = [
        *(("Store Manager", text) for text in questions),
        ("Chief", "customer names"),
    ]
    export_dir = tmp_path / "exports"
    result_df = chat_end_to_end(
        spark,
        write_chat_source(tmp_path, *turns),
        fake_model,
        export_dir=str(export_dir),
    )

    assert collect_sorted_rows(
        result_df.drop("session_id", "user_role", "export", "summary")
    ) == [
        (1, "stored", 33, "answered", 1, "0 before; 10.00", None, None),
        (2, "model", None, "answered", 1, "1 before; O** P***,123**", 1, None),
        (3, "model", None, "failed", None, None, 2, 1),
        (4, "model", None, "answered", 0, "2 before; No results found", 2, 1),
        (5, "model", None, "answered", 1, "2 before; Ona Pell,12345", 4, 2),
    ]
    saved_turn = (
        spark.read.parquet(str(export_dir / "turns")).filter("question_id = 2").first()
    )
    assert (saved_turn.statement, saved_turn.columns) == (
        names_sql,
        "customer_name, postal_code",
    )
    [failed_turn] = spark.read.parquet(str(export_dir / "failed")).collect()
    assert failed_turn.question == "customer wipe" and failed_turn.problem


def test_empty_chat_returns_no_rows(spark, empty):
    assert chat_end_to_end(spark, empty, str).collect() == []


def test_generated_sql_is_validated_and_executed(spark, tmp_path):
    replies = {
        "names": "```sql\nSELECT upper(customer_name) AS shouted, 1 AS n FROM dim_customer;\n```",
        "wipe": "```\nDROP TABLE fact_sales\n```",
        "crash": "Try SELECT sales / (quantity - 1) AS x FROM fact_sales; it should work.",
        "chat": "I would rather not.",
        "again": "select UPPER(c.customer_name) shouted, 1 n from dim_customer c",
    }
    turns = [
        ("Store Manager", "names"),
        *(("Executive", text) for text in [*replies, "offline"]),
    ]
    result_df = answer_novel_questions(
        spark,
        write_chat_source(tmp_path, *turns),
        lambda prompt: replies[prompt.split()[-1]],
        export_dir=str(tmp_path / "exports"),
    )
    rows = result_df.orderBy("question_id").collect()

    expected_statuses = (
        "answered answered refused failed no_statement answered no_statement".split()
    )
    assert [row.status for row in rows] == expected_statuses
    assert "DIVIDE_BY_ZERO" in rows[3].problem and "KeyError" in rows[6].problem
    assert rows[5].export == rows[1].export
    csv_files = [
        next((tmp_path / "exports" / row.export).glob("*.csv")) for row in rows[:2]
    ]
    contents = [file.read_text() for file in csv_files]
    assert contents == ["shouted,n\nO** P***,1\n", "shouted,n\nONA PELL,1\n"]


def test_query_is_cancelled_on_timeout(spark):
    slow_df = spark.range(10**13, numPartitions=1).selectExpr("max(xxhash64(id))")
    with pytest.raises(Exception, match="cancelled"), generated_sql._job_timeout(
        spark, 0
    ):
        slow_df.collect()


@pytest.fixture(scope="module")
def read_only(spark, awkward_warehouse):
    spark.range(1).write.saveAsTable("salaries")
    return ReadOnlyWarehouse(spark, awkward_warehouse, "Store Manager")


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO dim_date SELECT * FROM dim_date",
        "WITH d AS (SELECT 1) INSERT OVERWRITE DIRECTORY '/nowhere' USING csv SELECT * FROM d",
        "SELECT 1; DROP VIEW dim_date",
        "SELECT 1) ; SET x = (1",
        "SELECT * FROM parquet.`{source}/src_customer.parquet`",
        "SELECT * FROM salaries",
        "SELECT (SELECT max(id) FROM default.salaries) AS top FROM dim_date",
        "SELECT java_method('java.lang.System', 'getenv', 'HOME')",
        "SELECT TRANSFORM(region) USING 'cat' FROM dim_customer",
        "SELECT nothing FROM dim_customer",
        "SELECT 1 FROM dim_date WHERE '' < (SELECT try_reflect('java.lang.System', 'getenv', 'A'))",
        "SELECT count(*) FROM fact_sales a CROSS JOIN fact_sales b",
        "SELECT (SELECT count(*) FROM fact_sales a JOIN fact_sales b ON a.sales < b.sales)",
        "SELECT count(*) FROM range(1000000000000000)",
        "SELECT explode(sequence(1, 1000000000)) FROM fact_sales",
        "WITH RECURSIVE r(n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM r) SELECT * FROM r",
    ],
)
def test_rejects_unsafe_or_invalid_sql(read_only, awkward, statement):
    with pytest.raises(QueryRejectedError):
        read_only.query(statement.format(source=awkward))


def test_allows_subqueries_and_ctes(read_only):
    statement = """WITH big AS (SELECT * FROM fact_sales WHERE sales > (SELECT 100))
        SELECT count(*) > 0 AS found FROM big JOIN dim_product USING (product_key)
        CROSS JOIN (SELECT max(sales) AS most FROM fact_sales)
        WHERE sales <= most AND product_name NOT LIKE '%Map%' -- reflect on any at all"""
    assert collect_sorted_rows(read_only.query(statement)) == [(True,)]


@pytest.mark.parametrize(
    ("reply", "statement"),
    [
        ("First:\n```SQL\nSELECT 1;\n```\nOr:\n```sql\nSELECT 2\n```", "SELECT 1"),
        ("``` SELECT 1", "SELECT 1"),
        (
            "With pleasure: with t as (select 1) from t; Bye",
            "with t as (select 1) from t",
        ),
        ("No idea.", None),
    ],
)
def test_extracts_sql_from_model_reply(reply, statement):
    assert extract_sql(reply) == statement


def test_http_model_posts_prompt(monkeypatch):
    def fake_urlopen(http_request, timeout):
        payload = json.loads(http_request.data)
        reply = {
            "response": f"{http_request.full_url} {payload['model']} {payload['prompt']}"
        }
        return io.StringIO(json.dumps(reply))

    monkeypatch.setattr(language_model.request, "urlopen", fake_urlopen)
    model = language_model.http_model("http://model.example/api/generate", "small")
    assert model("hi") == "http://model.example/api/generate small hi"
