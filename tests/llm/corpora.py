"""Helpers for building small test corpora. All prose is generated from random syllables."""

import random
import re
from unittest.mock import patch

from pyspark.sql.functions import lit

from tillhouse.sources.scratch import Scratch

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """key words hash count signals stratum cutoffs document fingerprint root first
    start length piece ids rank offset part size language licenses secrets marks kept""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 345 !!",
    "no\u00a0break\u2003space \x1c \x85 Ǆ İ ß ſ 😀 e\u0301 \u0301 \0 日本語のテキスト",
    "x" * 5000,
]


def generate_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) pairs, filling in the remaining corpus columns."""
    records = [
        (doc_id, text, "en", "web", text and len(text) or None) for doc_id, text in rows
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return spark.createDataFrame(records, schema).coalesce(3)


def make_edge_case_rows(first_id=9000):
    """Return edge-case texts, then a duplicate row, one id with two texts, and null-id rows."""
    dup_text, alt_text, null_id_text = (generate_text(f"odd {n}", 70) for n in range(3))
    dup_id = first_id + len(EDGE_CASE_TEXTS)
    id_cases = [
        (dup_id, dup_text),
        (dup_id, dup_text),
        (dup_id, alt_text),
        (None, null_id_text),
        (None, None),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *id_cases]


def add_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_and_check_plans(job, *args):
    """Collect the job's rows, asserting that no physical plan runs Python or an all-pairs join."""
    with patch.object(
        Scratch, "save", autospec=True, side_effect=Scratch.save
    ) as save_spy:
        result_df = job(*args)
    for df in [result_df, *(call.args[1] for call in save_spy.call_args_list)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plan)
    return result_df.collect()
