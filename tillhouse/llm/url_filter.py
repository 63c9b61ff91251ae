"""Allow or block pages by URL using rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path. It
generalizes from a few labelled URLs to unlisted hosts. Filtering requires no shuffle.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    translate,
    upper,
    when,
    xxhash64,
)

from tillhouse.sources.scratch import Scratch

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
FEATURE_COUNT = 2**18

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow/block rule for a host, its subdomains and a path prefix: ``example.org/en/``."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given lowercase host and path."""
        domain, slash, prefix = self.pattern.partition("/")
        host_matches = concat(lit("."), host).endswith(f".{domain.lower()}")
        return host_matches & path.startswith(slash + prefix)


def train_url_classifier(
    labelled_df: DataFrame, max_examples: int = 100_000, reg_param: float = 0.01
) -> LogisticRegressionModel | None:
    """Fit the classifier on a DataFrame with ``url`` and boolean ``blocked`` columns.

    Trains on at most ``max_examples`` distinct rows, sampled by hash. Rows containing nulls are
    dropped. Returns None unless the sample contains both classes.
    """
    valid_df = labelled_df.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna()
    sample_df = (
        valid_df.distinct().orderBy(xxhash64("url", "label")).limit(max_examples)
    )
    with Scratch(labelled_df.sparkSession) as scratch:
        train_df = scratch.save(sample_df)
        if train_df.select("label").distinct().count() < 2:
            return None
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-4
        )
        return estimator.fit(
            _with_features(train_df.withColumns(split_url(col("url"))))
        )


def filter_urls(
    pages_df: DataFrame,
    classifier: LogisticRegressionModel | None,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    a page is blocked when its score (the classifier's probability) exceeds the threshold. Without a
    classifier all scores are 0. A null URL, or one without ``://``, has an empty host and path and
    scores 0.
    """
    if unknown_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown_verdicts)}")
    urls_df = pages_df.select("page_id", "url").withColumns(split_url(col("url")))
    host = col("host")
    path = col("path")
    score = lit(0.0)
    if classifier is not None:
        urls_df = classifier.transform(_with_features(urls_df))
        score = when(concat(host, path) == "", 0.0).otherwise(
            vector_to_array("probability")[1]
        )

    rule_matches = (
        when(rule.fits(host, path), lit(list(rule)))
        for rule in sorted(rules, key=lambda rule: -len(rule.pattern))
    )
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    verdict = coalesce(
        longest_match[0], when(score > threshold, BLOCK).otherwise(ALLOW)
    )
    return urls_df.select(
        *("page_id", "host", "path"),
        longest_match[1].alias("rule"),
        verdict.alias("verdict"),
        score.alias("block_score"),
    )


def split_url(url: Column) -> dict[str, Column]:
    """Extract the ``host`` after the first ``://`` (A-Z lowercased) and the following ``path``."""
    url_or_empty = coalesce(url.cast("string"), lit(""))
    host, path = (
        regexp_extract(url_or_empty, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def _with_features(urls_df: DataFrame) -> DataFrame:
    """Add n-gram features, uppercasing hosts and lowercasing paths to weight them separately."""
    ngrams = (
        regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))"), 1)
        for text in (upper(concat(lit("."), "host", lit("."))), lower("path"))
        for length in NGRAM_LENGTHS
    )
    hasher = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=FEATURE_COUNT, binary=True
    )
    return hasher.transform(urls_df.withColumn("grams", concat(*ngrams)))
