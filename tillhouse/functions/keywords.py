"""Tokenization and business keyword extraction for English questions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
)

from tillhouse.functions.text import WHITE_SPACE

# Word delimiters in addition to whitespace.
PUNCTUATION = "?!'.,:;"

# Business vocabulary. Metrics and dimensions match by prefix without stemming, so 'regions' is a
# separate keyword from 'region'. Operations must match exactly.
METRICS = "sales profit revenue quantity discount shipping cost price margin rate return".split()
DIMENSIONS = (
    "region category product customer date country state city month year day subcategory segment"
).split()
OPERATIONS = (
    "total sum average avg count top highest lowest trend analysis compare performance "
    "distribution breakdown"
).split()

_WORD_CHAR_PATTERN = f"[^{WHITE_SPACE}{PUNCTUATION}]"
_KEYWORD_PATTERN = (
    f"(?<!{_WORD_CHAR_PATTERN})(?:(?:{'|'.join(METRICS + DIMENSIONS)}){_WORD_CHAR_PATTERN}*+"
    f"|(?:{'|'.join(OPERATIONS)})(?!{_WORD_CHAR_PATTERN}))"
)


def extract_distinct_words(question: Column) -> Column:
    """Return the distinct lowercase words as a sorted array, which is empty for null input."""
    return _extract_distinct_matches(question, f"{_WORD_CHAR_PATTERN}+")


def keywords(question: Column) -> Column:
    """Return distinct keywords, sorted and space-separated, so equal sets give equal strings."""
    return array_join(_extract_distinct_matches(question, _KEYWORD_PATTERN), " ")


def _extract_distinct_matches(question: Column, pattern: str) -> Column:
    text = lower(coalesce(question, lit("")))
    return sort_array(array_distinct(regexp_extract_all(text, lit(pattern), 0)))
