import math
import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm.jobs import PACKING_TOKENIZER, Corpus, packing_layout
from tillhouse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tillhouse.llm.packing_plan import (
    pack_best_fit_decreasing,
    fit_pattern_counts,
    enumerate_full_patterns,
    plan_sequences,
    allocate_patterns,
)
from tillhouse.llm.word_encoder import WordEncoder, serialize_token_ids


def load(file):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def compute_reference_pieces(file, rows, capacity):
    tokenizer = load(file)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def collect_and_check_sequences(packed_rows, capacity):
    """Group pieces by sequence in offset order, asserting they are contiguous and fit capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(piece.length for piece in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def test_fitted_pattern_counts_satisfy_kkt_conditions():
    counts = np.random.default_rng(1).integers(0, 50, 33) * np.linspace(0, 3, 33)
    patterns = enumerate_full_patterns(32)
    weights = np.sqrt(np.arange(33) / 32)
    solution = fit_pattern_counts(patterns, counts, weights)
    matrix = np.array([np.bincount(pattern, minlength=33) for pattern in patterns]).T
    neg_grad = matrix.T @ (weights**2 * (counts - matrix @ solution))
    assert (
        solution.min() >= 0
        and neg_grad.max() < 1e-4
        and abs(neg_grad[solution > 0]).max() < 1e-4
    )


@settings(deadline=None, max_examples=150, database=None)
@given(st.integers(1, 60), st.dictionaries(st.integers(1, 60), st.integers(1, 10**12)))
def test_plan_packs_every_piece_exactly_once(capacity, counts):
    histogram = {
        length: count for length, count in counts.items() if length <= capacity
    }
    packed_counts = Counter()
    for lengths, n_sequences in plan_sequences(histogram, capacity).items():
        assert 0 < sum(lengths) <= capacity and n_sequences > 0
        for length in lengths:
            packed_counts[length] += n_sequences
    assert packed_counts == histogram


def test_patterns_cover_most_tokens_and_plan_is_near_lower_bound():
    lengths = (
        np.random.default_rng(2).lognormal(6.6, 0.9, 300_000).astype(int) % 2047 + 1
    )
    histogram = Counter(lengths.tolist())
    lower_bound = lengths.sum() / 2048
    pattern_plan = allocate_patterns(histogram.copy(), 2048)
    assert pattern_plan.total() > 0.9 * lower_bound and set(map(sum, pattern_plan)) == {
        2048
    }
    assert plan_sequences(histogram, 2048).total() < 1.0005 * lower_bound


def test_patterns_outperform_best_fit_without_short_pieces():
    histogram = Counter(np.random.default_rng(3).integers(400, 1000, 50_000).tolist())
    best_fit_plan = pack_best_fit_decreasing(Counter(), histogram, 2048)
    assert plan_sequences(histogram, 2048).total() < 0.97 * best_fit_plan.total()


def test_word_encoder_matches_tokenizer_ids(monkeypatch):
    monkeypatch.setattr("tillhouse.llm.word_encoder.REMEMBERED_WORDS", 1000)
    tokenizer = load(PACKING_TOKENIZER)
    encoder = WordEncoder(tokenizer)
    rng = random.Random(1)
    common = [*"aeiJnsT .,!'=\n\u030c\u0338Σ", "<|endoftext|>", "<|ENDOFTEXT|>"]
    alphabet = [*map(chr, range(0x310)), *common * 100]
    for _ in range(30_000):
        text = "".join(rng.choices(alphabet, k=rng.randrange(9)))
        assert encoder.encode(text.encode()) == serialize_token_ids(
            tokenizer.encode(text).ids
        )
    assert len(encoder) <= 1000
    with pytest.raises(ValueError):
        WordEncoder(load("byte_bpe_50k.json"))


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError):
        plan_sequences({9: 1}, 8)


@pytest.mark.parametrize(
    "file, by_word", [(PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_through_packing(spark, file, by_word):
    texts = [
        "a " * 63,
        "a " * 64,
        "It's<|endoftext|>ΟΔΟΣ ΟΔΟΣ. 'll ' s",
        generate_text(1, 20_000),
    ]
    rows = [*enumerate(texts + ["same length"] * 200), *make_edge_case_rows()]
    pieces_df = tokenize_and_split(
        add_conflicting_columns(create_documents_df(spark, rows)),
        file,
        64,
        word_by_word=by_word,
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"rank": pieces_df.piece, "offset": pieces_df.piece}), 64
    )
    packed_rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in packed_rows], compute_reference_pieces(file, rows, 64)
    )
    assert_same_rows(
        assemble_sequences(packed_df).collect(),
        [
            (
                sequence_id,
                b"".join(piece.ids for piece in pieces),
                [piece.offset for piece in pieces],
            )
            for sequence_id, pieces in collect_and_check_sequences(
                packed_rows, 64
            ).items()
        ],
    )


def test_empty_table(spark):
    assert (
        pack_pieces(
            tokenize_and_split(create_documents_df(spark, []), PACKING_TOKENIZER)
        ).collect()
        == []
    )


def test_layout_is_complete_and_near_optimal(spark, shop):
    rows = collect_sorted_rows(Corpus(spark, shop)["documents"], "doc_id", "text")
    expected = [
        (*row[:4], crc32(row[4]))
        for row in compute_reference_pieces(PACKING_TOKENIZER, rows, 2048)
    ]
    packed_rows = packing_layout(spark, shop).collect()
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert (
        len(collect_and_check_sequences(packed_rows, 2048))
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )
