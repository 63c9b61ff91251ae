import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

from pyspark.sql.functions import col, floor, lit, pmod, struct, when, xxhash64

from tests.llm.corpora import (
    collect_and_check_plans,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, select
from tillhouse.llm import quality_rules
from tillhouse.llm.jobs import quality_report
from tillhouse.llm.quality_rules import (
    RULES,
    apply_quality_rules,
    calibrate_cutoffs,
    drop_low_quality,
    compute_max_failures,
)
from tillhouse.llm.sql import BASE_QUALITY_SIGNALS_SQL
from tillhouse.llm.texts import WORD_PATTERN


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def compute_reference_signals(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        len(lines),
    )


def test_signals_match_reference_for_edge_cases_and_long_texts(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "ab", "#", "<😀>", " ", " ", " ", "\n", "\r\n", "\t"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ] + make_edge_case_rows()
    rows += [
        (300, generate_text(1, 100_000)),
        (301, "la " * 50_000),
        (302, f"{generate_text(2, 20_000)}\n" * 2),
    ]
    result_df = apply_quality_rules(
        add_conflicting_columns(create_documents_df(spark, rows)),
        create_labels_df(spark, []),
    )
    assert_same_rows(
        collect_sorted_rows(
            result_df.filter("kept != base_failed"), "document.doc_id", "signals.*"
        ),
        [(doc_id, *compute_reference_signals(text or "")) for doc_id, text in rows],
    )


def test_max_failures_match_exact_binomial_cdf(spark):
    rate = Fraction(1, 20)
    alpha = Fraction(1, 80)
    expected = []
    sample_sizes = [1, 85, 86, 125, 126, 127, 700, 3000]
    for n in sample_sizes:
        pmf = (comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n // 20 + 1))
        if n_passing := sum(cdf <= alpha for cdf in accumulate(pmf)):
            expected.append((n, n_passing - 1))
    trials_df = spark.createDataFrame([(n,) for n in sample_sizes], "n bigint")
    assert_same_rows(
        compute_max_failures(trials_df, float(rate), float(alpha)).collect(), expected
    )


def test_false_rejection_rate_is_within_bound_for_every_stratum(spark, monkeypatch):
    """The classes overlap so much that the proposed cutoffs would reject half the good documents."""
    monkeypatch.setattr(quality_rules, "FALSE_REJECTION_COST", 1)
    is_good = col("id") % 2 == 0
    noise = pmod(xxhash64("id", lit(1)), lit(1000))
    n_symbols = when(is_good, noise).otherwise(500 + floor(noise / 2))
    signals = struct(
        lit(1000).alias("n_words"),
        n_symbols.alias("n_symbols"),
        lit(0).alias("n_repeat_words"),
    )
    labelled_df = spark.range(60_000).select(
        col("id").alias("doc_id"),
        floor(col("id") / 2000).alias("stratum"),
        is_good.cast("int").alias("quality"),
        signals.alias("signals"),
    )
    cutoff_rows = calibrate_cutoffs(
        labelled_df, labelled_df, RULES[:1], max_false_rejection=0.1, confidence=0.95
    ).collect()
    true_rates = [1 - row.cutoffs["symbols"] / 100 for row in cutoff_rows]
    assert len(true_rates) == 30 and 0.03 <= min(true_rates) and max(true_rates) <= 0.1


def test_drops_low_quality_only_in_strata_with_enough_labels(spark):
    # The low-quality documents are prose that was deliberately corrupted for this test.
    rows = [
        (n, generate_text(n, 80).replace(" ", " " if n % 5 else " | "))
        for n in range(1500)
    ]
    stratum = when(col("doc_id") < 700, "en").when(col("doc_id") >= 1440, "rare")
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_rows())
    ).withColumn("lang", stratum)
    labels = [(n, int(n % 5 > 0)) for n in range(0, 1500, 2)]
    labels += [(None, 0), (1, None), (2, 0), (2, 1)]
    filtered_df = drop_low_quality(
        docs_df, add_conflicting_columns(create_labels_df(spark, labels))
    )
    assert filtered_df.dtypes == docs_df.dtypes
    expected = (
        [(n,) for n in range(1500) if n % 5 or n >= 1440] + [(9007,)] * 3 + [(None,)]
    )
    assert_same_rows(collect_sorted_rows(filtered_df, "doc_id"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_low_quality(
            create_documents_df(spark, []), create_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )


def test_report_matches_reference_sql_without_python_udfs(spark, shop):
    actual = collect_and_check_plans(quality_report, spark, shop)
    assert_same_rows(
        [row[:7] for row in actual], select(shop, BASE_QUALITY_SIGNALS_SQL)
    )
