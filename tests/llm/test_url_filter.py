import random

import pytest

from tests.llm.corpora import generate_text, add_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows
from tillhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    train_url_classifier,
)

RULES = [
    UrlRule(ALLOW, "org/"),
    UrlRule(BLOCK, "example.org/en/1"),
    UrlRule(ALLOW, "example.org/en/1"),
]


def create_pages_df(spark, rows):
    return spark.createDataFrame(list(rows), "page_id bigint, url string")


def create_labelled_urls_df(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean")


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) pairs, blocking only "casino" in the host or "pills" in the path."""
    rng = random.Random(seed)
    keyword_pairs = [
        ("casino", ""),
        ("", "pills"),
        ("", "casino"),
        ("pills", ""),
        ("", ""),
    ]
    for i in range(count):
        host_prefix, path_suffix = generate_text(rng.random(), 2).split()
        host_keyword, path_keyword = keyword_pairs[i % 5]
        yield f"https://{host_prefix}{host_keyword}.example/{path_keyword}{path_suffix}", i % 5 < 2


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        *generate_labelled_urls(1, 600),
        (None, True),
        ("http://unlabelled.example", None),
    ]
    return train_url_classifier(
        add_conflicting_columns(create_labelled_urls_df(spark, rows * 2)),
        max_examples=400,
    )


def test_parses_host_and_path_and_matches_rules(spark):
    cases = {
        "HTTP://Www.Example.ORG/en/12?x=/a#b": ("www.example.org", "/en/12", RULES[1]),
        "http://example.org/EN/1": ("example.org", "/EN/1", RULES[0]),
        "http://noexample.org/en/1": ("noexample.org", "/en/1", RULES[0]),
        "http://org/#x": ("org", "/", RULES[0]),
        "http://a.org?to=http://b.org/": ("a.org", "", None),
        "http://a.org:80/": ("a.org:80", "/", None),
        "x://Ü.borg/a\nb": ("Ü.borg", "/a\nb", None),
        "a.org/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    expected = [
        (
            page_id,
            host,
            path,
            rule and rule.pattern,
            rule.verdict if rule else ALLOW,
            0.0,
        )
        for page_id, (host, path, rule) in enumerate(cases.values())
    ]
    assert_same_rows(
        filter_urls(create_pages_df(spark, enumerate(cases)), None, RULES).collect(),
        expected,
    )


def test_classifies_held_out_urls_accurately_without_shuffle(spark, classifier):
    urls, labels = zip(*generate_labelled_urls(2, 500))
    result_df = filter_urls(create_pages_df(spark, enumerate(urls)), classifier)
    assert (
        sum(
            (row.verdict == BLOCK) == labels[row.page_id] for row in result_df.collect()
        )
        >= 490
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_rules_override_classifier_and_edge_case_rows_are_preserved(spark, classifier):
    rows = [
        (1, "http://casino.org/pills"),
        (2, "http://casino.example/pills" + "!" * 100_000),
    ]
    rows += [(None, None), (3, ""), (3, "")]
    result_df = filter_urls(
        add_conflicting_columns(create_pages_df(spark, rows)), classifier, RULES
    )
    expected = [(1, ALLOW), (2, BLOCK), (None, ALLOW), (3, ALLOW), (3, ALLOW)]
    assert_same_rows(collect_sorted_rows(result_df, "page_id", "verdict"), expected)


def test_handles_empty_input_and_single_class_labels(spark, classifier):
    assert filter_urls(create_pages_df(spark, []), classifier, RULES).collect() == []
    assert train_url_classifier(create_labelled_urls_df(spark, [])) is None
    assert (
        train_url_classifier(
            create_labelled_urls_df(spark, [("http://a.example", True)])
        )
        is None
    )
