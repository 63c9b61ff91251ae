import random

import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, select, settings
from tillhouse.llm.jobs import repeated_passage_report
from tillhouse.llm.sql import SUBSTRING_DEDUP_SQL
from tillhouse.llm.substring_dedup import DifferenceCover, remove_repeated_passages


def deduplicate_brute_force(rows, window_size):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window_size + 1):
            first_doc_by_window.setdefault(
                tuple(words[start : start + window_size]), doc_id
            )
    for doc_id, words in tokenized:
        removed_positions = {
            pos
            for start in range(len(words) - window_size + 1)
            if doc_id is not None
            and first_doc_by_window[tuple(words[start : start + window_size])] < doc_id
            for pos in range(start, start + window_size)
        }
        yield doc_id, [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ], sorted(removed_positions)


def assert_matches_reference(docs_df, rows, cover=DifferenceCover()):
    actual = []
    for row in remove_repeated_passages(docs_df, cover).collect():
        removed_positions = [pos for span in row.removed for pos in range(*span)]
        assert row.n_removed == len(removed_positions)
        actual.append((row.doc_id, row.text.encode().split(), removed_positions))
    assert_same_rows(actual, deduplicate_brute_force(rows, cover.window))


def test_detects_full_window_at_all_offsets_and_ignores_shorter_passages(spark):
    rows = []
    for left_offset in range(31):
        for right_offset in range(31):
            passage = generate_text(
                f"{left_offset} {right_offset}",
                50 if (left_offset + right_offset) % 9 else 49,
            )
            for offset in (left_offset, right_offset):
                rows.append(
                    (len(rows), f"{generate_text(len(rows), offset)} {passage}")
                )
    assert_matches_reference(create_documents_df(spark, rows), rows)


def test_matches_are_not_limited_to_first_document_containing_anchor(spark):
    shared = generate_text(1, 45)
    prefix = generate_text(2, 5)
    suffix = generate_text(3, 5)
    rows = list(
        enumerate(
            [f"{prefix} {shared}", f"{shared} {suffix}", f"x {shared} {suffix} y"]
        )
    )
    assert [
        len(removed_positions)
        for *_, removed_positions in deduplicate_brute_force(rows, 50)
    ] == [0, 0, 50]
    assert_matches_reference(create_documents_df(spark, rows), rows)


@pytest.mark.parametrize(
    "cover", [DifferenceCover(12, 7, (0, 1, 3)), DifferenceCover(13, 13, (0, 1, 3, 9))]
)
def test_handles_overlapping_matches_with_two_word_vocabulary(spark, cover):
    rng = random.Random(5)
    rows = [
        (
            rng.randrange(-20, 60),
            " ".join(rng.choices("ab", [3, 1], k=rng.randrange(90))),
        )
        for _ in range(150)
    ]
    assert_matches_reference(create_documents_df(spark, rows), rows, cover)


def test_handles_edge_cases_long_texts_and_high_frequency_passage(spark):
    common_passage = generate_text(1, 60)
    long_text = generate_text(2, 120_000)
    rows = [
        (n, f"{generate_text(n, n % 40)} {common_passage if n % 3 == 0 else ''}")
        for n in range(3, 150)
    ]
    rows += [
        (200, long_text),
        (201, long_text[400_000:]),
        (None, common_passage),
        (9007, common_passage),
    ]
    rows += [
        (202, "la " * 3000),
        (203, "la " * 200),
        (204, f"{generate_text(204, 55)} " * 2),
        *make_edge_case_rows(),
    ]
    assert_matches_reference(
        add_conflicting_columns(create_documents_df(spark, rows)), rows
    )


def test_treats_exact_duplicates_as_repeated_passages(spark):
    text = generate_text(1, 90)
    other_text = generate_text(2, 70)
    short_text = generate_text(3, 49)
    rows = [(n, text) for n in (None, 5, 5, 6, 6, *range(20, 60))]
    rows += [
        (6, other_text),
        (7, other_text),
        (7, f"{other_text} {generate_text(4, 60)}"),
        (8, short_text),
        (9, short_text),
    ]
    rows += [(4, " ".join(text.split()[30:])), (70, " ".join(text.split()[:55]))]
    assert_matches_reference(create_documents_df(spark, rows), rows)


def test_whitespace_is_ignored_in_matches_and_preserved_elsewhere(spark):
    passage = generate_text(1, 50)
    rows = [
        (1, passage),
        (2, "First\tline\n" + passage.replace(" ", "\n ") + " last\n\nline"),
    ]
    result = (
        remove_repeated_passages(create_documents_df(spark, rows))
        .filter("doc_id = 2")
        .first()
    )
    assert result.text == "First\tline\nlast\n\nline"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError):
        DifferenceCover(residues=(0, 1, 2, 3, 4, 5))


def test_report_matches_reference_sql_and_reuses_text_shuffle(spark, shop):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = repeated_passage_report(spark, shop)
        assert "ReusedExchange" in get_executed_plan(report_df)
    assert_same_rows(report_df.collect(), select(shop, SUBSTRING_DEDUP_SQL))
