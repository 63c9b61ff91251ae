import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm.jobs import COUNTING_TOKENIZER, Corpus, token_report
from tillhouse.llm.token_counts import count_tokens

FRAGMENTS = [
    *" \n\t'.7é😀🫠日▁\u0301",
    "  ",
    "'re",
    "<s>",
    "<|endoftext|>",
    "the ",
    "ab",
    "=" * 45,
]


def compute_reference_counts(tokenizer_file, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    if tokenizer_file.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(
            [text or "" for _, text in rows]
        )
    else:
        encoded = map(
            Tokenizer.from_file(path).encode, [text or "" for _, text in rows]
        )
    return [
        (doc_id, len((text or "").encode()), len(tokens))
        for (doc_id, text), tokens in zip(rows, encoded)
    ]


@pytest.mark.parametrize(
    "file", [COUNTING_TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_with_small_chunks_match_unchunked_counts(spark, file):
    rng = random.Random(file)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(400))) for _ in range(150)]
    texts += ["b" + fragment * 900 for fragment in ("a", " ", "ab", "\n", "🫠")]
    texts += [generate_text(1, 100)[:length] for length in range(130, 240)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    counts_df = count_tokens(
        add_conflicting_columns(create_documents_df(spark, rows)), file, 101, 32
    )
    assert_same_rows(
        collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens"),
        compute_reference_counts(file, rows),
    )


def test_overlap_widens_only_for_documents_with_misaligned_chunks(spark):
    plain_text = generate_text(1, 2000)[:10_000]
    rows = [(1, plain_text), (2, plain_text[:5000] + "=" * 230 + plain_text[5230:])]
    counts_df = count_tokens(
        create_documents_df(spark, rows), COUNTING_TOKENIZER, 101, 32
    )
    assert_same_rows(
        collect_sorted_rows(counts_df.drop("n_chunks")),
        compute_reference_counts(COUNTING_TOKENIZER, rows),
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_chunks") == [(1, 99), (2, 39)]


def test_counts_long_text_across_multiple_chunks(spark):
    rows = [(1, generate_text(1, 200_000))]
    counts = count_tokens(create_documents_df(spark, rows), COUNTING_TOKENIZER).first()
    assert [counts[:3]] == compute_reference_counts(
        COUNTING_TOKENIZER, rows
    ) and counts.n_chunks > 30


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(create_documents_df(spark, []), COUNTING_TOKENIZER).collect() == []
    )


def test_report_matches_reference_counts(spark, shop):
    rows = collect_sorted_rows(Corpus(spark, shop)["documents"], "doc_id", "text")
    expected = [
        (*row, row[2] > 4096)
        for row in compute_reference_counts(COUNTING_TOKENIZER, rows)
    ]
    assert_same_rows(
        collect_sorted_rows(token_report(spark, shop).drop("n_chunks")), expected
    )
