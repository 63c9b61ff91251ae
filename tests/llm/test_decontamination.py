import random
import re
from unittest.mock import patch

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    collect_and_check_plans,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    FINGERPRINT_BITS,
    SearchConfig,
    drop_contaminated,
    find_contamination,
)
from tillhouse.llm.jobs import Corpus, contamination_report
from tillhouse.sources.scratch import Scratch


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


def test_hamming_blocks_are_disjoint_and_cover_radius():
    for radius in range(16):
        for n_blocks in (3, 4, 6):
            blocks = list(SearchConfig(radius=radius, hamming_blocks=n_blocks).blocks())
            bits = [bit for low, width, _ in blocks for bit in range(low, low + width)]
            assert len(set(bits)) == len(bits) and max(bits) < FINGERPRINT_BITS
            assert sum(flips + 1 for *_, flips in blocks) == radius + 1


@pytest.mark.parametrize("shortest", [2, 6, 12])
def test_window_fingerprints_match_reference_simhash(spark, shortest):
    # The repeated word maxes out the bit counters, and the text spans more than one tile.
    words = [
        *re.findall(r"\w+", generate_text(1, 1000).lower()),
        *["same"] * 70,
        *["of", "it"] * 20,
    ]
    hashes = [xxh64_intdigest(word.encode(), 42) for word in words[:-1]]
    for pos, (word, next_word) in enumerate(zip(words, words[1:])):
        if len(word.encode()) <= decontamination.SHORT_WORD_BYTES:
            hashes[pos] = xxh64_intdigest(next_word.encode(), hashes[pos])

    def compute_simhash(word_hashes):
        votes = (
            sum(h >> bit & 1 for h in word_hashes) for bit in range(FINGERPRINT_BITS)
        )
        return sum(
            1 << bit for bit, count in enumerate(votes) if 2 * count > len(word_hashes)
        )

    window_specs = decontamination._WindowSpecs(
        range(shortest, decontamination.PART_WORDS + 1)
    )
    expected = [
        (kind, start, compute_simhash(hashes[start : start + size]))
        for kind, (size, stride) in enumerate(window_specs.kinds)
        for start in range(0, len(hashes) - size + 1, stride)
    ]
    windows_df = decontamination._build_document_windows(
        create_documents_df(spark, [(1, " ".join(words))]), window_specs
    )
    assert_same_rows(
        [
            (row.kind, row.tile_start + row.start, row.fingerprint)
            for row in windows_df.collect()
        ],
        expected,
    )


def test_finds_exact_copies_of_any_length_and_offset_with_radius_zero(spark):
    items = {
        length: generate_text(f"item {length}", length) for length in range(11, 129, 3)
    }
    offsets = [*range(17), *range(290, 330, 3), 640, 999, 1021, 1024]
    cases = [(length, offset) for length in items for offset in offsets]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, offset)} {items[length]} {generate_text(-doc_id - 0.5, doc_id % 3 * 20)}",
        )
        for doc_id, (length, offset) in enumerate(cases)
    ]
    matches_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items.items()),
        SearchConfig(radius=0),
    )
    matches_by_doc = {row.key.doc_id: row for row in matches_df.collect()}
    assert len(matches_by_doc) == len(cases)
    for doc_id, (length, offset) in enumerate(cases):
        match = matches_by_doc[doc_id]
        assert (match.item_id, match.similarity) == (length, 1)
        assert (match.start_word, match.end_word) == (offset, offset + length)


def test_finds_edited_copies_but_not_shuffled_or_truncated_ones(spark):
    rng = random.Random(3)
    items = [generate_text(f"item {n}", rng.randint(30, 60)) for n in range(100)]
    rows = []
    for item_id, item in enumerate(items):
        words = item.split()
        pos = rng.randrange(len(words))
        variants = [
            [*words[:pos], "changed", *words[pos + 1 :]],
            [*words[:pos], "inserted", *words[pos:]],
            [*words[:pos], *words[pos + 1 :]],
            [f"{word.upper()},\n" for word in words],
            rng.sample(words, len(words)),
            words[: len(words) // 2],
        ]
        for kind, variant in enumerate(variants):
            text = f"{generate_text(len(rows), rng.randrange(80))} {' '.join(variant)} {generate_text(pos, 30)}"
            rows.append((1000 * kind + item_id, text))
    matches = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, enumerate(items))
    ).collect()
    assert all(row.key.doc_id % 1000 == row.item_id for row in matches)
    match_counts = [
        sum(row.key.doc_id // 1000 == kind for row in matches) for kind in range(6)
    ]
    assert min(match_counts[:3]) >= 95 and match_counts[3:] == [100, 0, 0], match_counts


def compute_shingle_containment(item, words):
    item_shingles, doc_shingles = (
        {tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (item, words)
    )
    return len(item_shingles & doc_shingles) / len(item_shingles)


def test_match_covers_full_copy_regardless_of_insertion_length(spark):
    # Synthetic copies, each split in two by inserted words; some cross a tile boundary.
    item = generate_text("item", 63).split()
    cases = [(offset, gap) for offset in (0, 990) for gap in (*range(5, 16), 70, 3000)]
    rows, expected = [], []
    for doc_id, (offset, gap) in enumerate(cases):
        edited = [*item[:50], *generate_text("gap", gap).split(), *item[50:]]
        rows.append(
            (
                doc_id,
                f"{generate_text('lead', offset)} {' '.join(edited)} {generate_text('rest', 30)}",
            )
        )
        expected.append(
            (
                doc_id,
                compute_shingle_containment(item, edited),
                offset,
                offset + len(edited),
            )
        )
    # With multiple copies in a document, the span of the first complete one is reported.
    rows.append((99, " ".join([*item[:30], "and", *item, "and", *item])))
    expected.append((99, 1.0, 31, 94))
    matches_df = find_contamination(
        create_documents_df(spark, rows * 2),
        create_benchmark_df(spark, [(1, " ".join(item))]),
    )
    assert_same_rows(
        collect_sorted_rows(
            matches_df, "key.doc_id", "similarity", "start_word", "end_word"
        ),
        expected,
    )


@pytest.mark.parametrize("search", [SearchConfig(), SearchConfig(radius=0)])
def test_multi_word_edits_match_brute_force_shingle_search(spark, search):
    # Synthetic copies with deliberate multi-word edits.
    rng = random.Random(4)
    items = [generate_text(f"item {n}", rng.randint(30, 63)) for n in range(150)]
    rows, expected = [], []
    for item_id, item in enumerate(map(str.split, items)):
        for n_removed, n_added in [(3, 3), (0, 4), (0, 10), (4, 0), (8, 8)]:
            pos = rng.randrange(len(item) - n_removed)
            doc_id = len(rows)
            edited = [
                *item[:pos],
                *generate_text(f"edit {doc_id}", n_added).split(),
                *item[pos + n_removed :],
            ]
            text = f"{generate_text(doc_id, rng.randrange(80))} {' '.join(edited)} {generate_text(pos, 30)}"
            rows.append((doc_id, text))
            if (
                similarity := compute_shingle_containment(item, text.split())
            ) >= search.min_similarity:
                expected.append((doc_id, item_id, similarity))
    matches_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, enumerate(items)),
        search,
    )
    assert 0 < len(expected) < len(rows)
    assert_same_rows(
        collect_sorted_rows(matches_df, "key.doc_id", "item_id", "similarity"), expected
    )


def test_downweights_template_shared_by_all_items(spark):
    template = generate_text("template", 50)
    items = [(n, f"{template} {generate_text(n, 5)}") for n in range(60)]
    rows = [(1, f"{template} {generate_text('other', 5)}"), (2, items[7][1])]
    matches_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(matches_df, "key.doc_id", "item_id") == [(2, 7)]


def test_handles_edge_case_rows_and_items_across_multiple_passes(spark):
    item = generate_text("item", 30)
    short_item = generate_text("short", 5)
    long_item = generate_text("long", 700)
    items = [(1, item), (1, item), (2, item), (None, short_item), (4, long_item)]
    items += [(5, None), (6, ""), (7, "one")]
    contaminated_rows = [
        (1, f"{generate_text(1, 60_000)} {item}"),
        (2, f"so {short_item}!"),
        (3, long_item[900:2900]),
    ]
    contaminated_rows += [(None, item), (9007, item), (9007, item)]
    docs = add_conflicting_columns(
        create_documents_df(spark, contaminated_rows + make_edge_case_rows())
    )
    search = SearchConfig(index_rows_per_pass=15_000)
    clean_df = drop_contaminated(
        docs, add_conflicting_columns(create_benchmark_df(spark, items)), search
    )
    assert clean_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_sorted_rows(clean_df, "doc_id", "text"), make_edge_case_rows()
    )


def test_each_pass_runs_as_separate_job_within_index_row_limit(spark):
    items = [(n, generate_text(f"item {n}", 20 + n)) for n in range(6)]
    search = SearchConfig(index_rows_per_pass=3_000)
    within_radius = decontamination._within_radius
    with (
        patch.object(
            decontamination, "_within_radius", wraps=within_radius
        ) as radius_spy,
        patch.object(
            Scratch, "save", autospec=True, side_effect=Scratch.save
        ) as save_spy,
    ):
        matches_df = find_contamination(
            create_documents_df(spark, items), create_benchmark_df(spark, items), search
        )
    assert collect_sorted_rows(matches_df, "key.doc_id", "item_id") == [
        (n, n) for n, _ in items
    ]

    index_sizes = [
        call.args[1].count() * len(search.flips()) for call in radius_spy.call_args_list
    ]
    assert len(index_sizes) > 1 and max(index_sizes) <= search.index_rows_per_pass
    plans = [
        call.args[1]._jdf.queryExecution().analyzed().toString()
        for call in save_spy.mock_calls
    ]
    indexes_per_plan = [plan.count("AS candidates#") for plan in plans]
    assert max(indexes_per_plan) == 1 and sum(indexes_per_plan) == len(index_sizes)


@pytest.mark.parametrize("settings", [{"radius": -1}, {"index_rows_per_pass": 10}])
def test_rejects_invalid_search_config(settings):
    with pytest.raises(ValueError):
        SearchConfig(**settings)


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 40))]
    assert (
        drop_contaminated(
            create_documents_df(spark, rows), create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).count()
        == 0
    )


def test_report_flags_contaminated_documents_without_python_udfs(spark, shop):
    def load_normalized_texts(table, id_col):
        rows = collect_sorted_rows(Corpus(spark, shop)[table], id_col, "text")
        return [
            (row_id, " ".join(re.findall(r"\w+", text.lower())))
            for row_id, text in rows
        ]

    items = load_normalized_texts("benchmark", "item_id")
    docs = load_normalized_texts("documents", "doc_id")
    report_rows = collect_and_check_plans(contamination_report, spark, shop)
    expected = [
        (doc_id, sum(item in text for _, item in items)) for doc_id, text in docs
    ]
    assert any(count for _, count in expected)
    assert_same_rows([(row.doc_id, row.n_items) for row in report_rows], expected)
