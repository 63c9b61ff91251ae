import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm import simhash_dedup
from tillhouse.llm.components import connected_components, contract_edges
from tillhouse.llm.jobs import Corpus, near_duplicate_groups
from tillhouse.llm.simhash_dedup import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    group_near_duplicates,
)
from tillhouse.sources.scratch import Scratch


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_brute_force(fingerprints, radius):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]
    return compute_reference_components(fingerprints, edges)


def compute_expected_groups(rows):
    fingerprints = [(doc_id, compute_reference_simhash(text)) for doc_id, text in rows]
    components = cluster_brute_force([simhash for _, simhash in fingerprints], 4)
    for doc_id, simhash in fingerprints:
        member_ids = [
            other_id
            for other_id, other_hash in fingerprints
            if other_hash in components[simhash] and other_id is not None
        ]
        yield doc_id, simhash, min(member_ids, default=None)


@pytest.mark.parametrize(
    "radius, cell_bits", [(0, 6), (3, 6), (4, 6), (4, 13), (4, 27)]
)
def test_edges_produce_same_components_as_brute_force(
    spark, monkeypatch, radius, cell_bits
):
    monkeypatch.setattr(simhash_dedup, "MIN_CELL_BITS", cell_bits)
    rng, fingerprints = random.Random(radius), set()
    for _ in range(40):
        simhash = rng.getrandbits(64)
        for _ in range(12):
            simhash ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            fingerprints.add(simhash - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(simhash,) for simhash in fingerprints], "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(fingerprints_df, radius).collect()
    assert compute_reference_components(fingerprints, edges) == cluster_brute_force(
        fingerprints, radius
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(200, 900) if leaf != 500),
    ]
    expected = [(n, 0) for n in range(1, 100)] + [(n, 200) for n in range(201, 900)]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], ["node", "root"]
    )
    assert_same_rows(connected_components(edges_df, Scratch(spark)).collect(), expected)
    assert np.column_stack(contract_edges(*np.array(edges).T)).tolist() == list(
        map(list, expected)
    )


def test_deduplicates_exact_duplicates_near_duplicates_and_edge_cases(spark):
    original = generate_text(1, 900)
    rows = [(n, original) for n in range(40, 70)] + [
        (7, original.upper()),
        (8, generate_text(2, 70_000)),
    ]
    rows += [
        (100 + n, f"{original} {generate_text(n, n)}") for n in range(1, 50)
    ] + make_edge_case_rows()
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    expected = list(compute_expected_groups(rows))

    actual = (
        group_near_duplicates(docs_df)
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    assert_same_rows(
        [
            (doc_id, simhash % 2**64, component_id)
            for doc_id, simhash, component_id in actual
        ],
        expected,
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    components = cluster_brute_force([simhash for _, simhash, _ in expected], 4)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        [
            (row.doc_id, min(components[compute_reference_simhash(row.text)]))
            for row in deduplicated_df.collect()
        ],
        {
            (component_id, min(components[simhash]))
            for _, simhash, component_id in expected
        },
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, shop):
    expected = compute_expected_groups(
        collect_sorted_rows(Corpus(spark, shop)["documents"], "doc_id", "text")
    )
    assert_same_rows(
        near_duplicate_groups(spark, shop).collect(),
        [
            (doc_id, f"{simhash:016x}", component_id)
            for doc_id, simhash, component_id in expected
        ],
    )
