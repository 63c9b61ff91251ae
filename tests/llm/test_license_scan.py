import random
import re
from itertools import pairwise

import pytest

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows
from tillhouse.llm.jobs import Corpus, license_report
from tillhouse.llm.license_scan import (
    GAP,
    MATCH,
    MISMATCH,
    TemplateIndex,
    align,
    scan_licenses,
)
from tillhouse.llm.license_templates import TEMPLATES

TEMPLATE_INDEX = TemplateIndex(TEMPLATES, 0.8)
MIT = max((text for name, text in TEMPLATES if name == "MIT"), key=len).split()


def test_texts_with_common_fifteen_letter_substring_share_a_fingerprint():
    for seed in range(300):
        shared = generate_text(seed, 15).replace(" ", "")[:15]
        first, second = (
            f"{generate_text(seed + n, 9)} {shared} {generate_text(seed - n, 9)}"
            for n in (0.1, 0.2)
        )
        assert set(TEMPLATE_INDEX.winnow(first)[0]) & set(
            TEMPLATE_INDEX.winnow(second.upper())[0]
        )


def test_wide_band_alignment_matches_full_smith_waterman_score():
    rng = random.Random(1)
    for _ in range(100):
        template, text = (rng.choices("abc", k=rng.randrange(15)) for _ in range(2))
        scores = [[0] * (len(text) + 1) for _ in range(len(template) + 1)]
        for i, template_word in enumerate(template):
            for j, text_word in enumerate(text):
                diag = scores[i][j] + (
                    MATCH if template_word == text_word else MISMATCH
                )
                scores[i + 1][j + 1] = max(
                    0, diag, scores[i][j + 1] + GAP, scores[i + 1][j] + GAP
                )
        assert align(template, text, 0, 15)[0] == max(map(max, scores))


@pytest.mark.parametrize("name, wording", TEMPLATES, ids=range(len(TEMPLATES)))
def test_each_template_matches_only_its_license_regardless_of_formatting(name, wording):
    prefix = f"😀 {generate_text(1, 50)} "
    notice = "\n * ".join(wording.upper().split())
    [match] = TEMPLATE_INDEX.matches(f"{prefix}{notice} {generate_text(2, 50)}")
    span = (len(prefix), len(prefix) + len(notice.rstrip(".")))
    assert match == (name, 1, *span, [span])


def test_reports_coverage_and_unchanged_spans_for_edited_notice():
    edited = [*MIT[:20], "and", "also", *MIT[20:40], "altered", *MIT[41:60], *MIT[63:]]
    text = f"{generate_text(1, 30)} {' '.join(edited)} {generate_text(2, 30)}"
    [match] = TEMPLATE_INDEX.matches(text)
    n_words = len(re.findall(r"\w+", " ".join(MIT)))
    assert (match.license, match.coverage) == ("MIT", (n_words - 4) / n_words)
    gaps = [
        text[end:start].strip(" ,(") for (_, end), (start, _) in pairwise(match.spans)
    ]
    assert gaps == ["and also", "altered"]
    assert TEMPLATE_INDEX.matches(" ".join(MIT[:40])) == []


def test_handles_edge_case_rows_repeated_notices_and_long_text(spark):
    rows = [
        (1, f"{generate_text(1, 300_000)} Released under the MIT License."),
        *make_edge_case_rows(),
    ]
    rows += [
        (2, "All rights reserved. " * 500),
        (3, " ".join(MIT * 3)),
        (4, "All rights reversed"),
    ]
    result_df = scan_licenses(add_conflicting_columns(create_documents_df(spark, rows)))
    expected = {1: ["MIT"], 2: ["All-Rights-Reserved"] * 500, 3: ["MIT"] * 3}
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "licenses.license"),
        [(n, expected.get(n, [])) for n, _ in rows],
    )


def test_empty_tables_and_templates(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    assert TemplateIndex([], 0.8).matches("All rights reserved") == []
    with pytest.raises(ValueError):
        TemplateIndex([("Short", "too short")], 0.8)


def test_report_lists_licenses_per_document_without_shuffle(spark, shop):
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by-nc",
        "GPL-3.0": "general public license",
        "MIT": "mit license",
    }
    expected = [
        (
            doc_id,
            ",".join(
                name for name, phrase in phrases.items() if phrase in text.lower()
            ),
        )
        for doc_id, text in collect_sorted_rows(
            Corpus(spark, shop)["documents"], "doc_id", "text"
        )
    ]
    report_df = license_report(spark, shop)
    assert any(names for _, names in expected) and "Exchange" not in get_executed_plan(
        report_df
    )
    assert_same_rows(collect_sorted_rows(report_df, "doc_id", "licenses"), expected)
