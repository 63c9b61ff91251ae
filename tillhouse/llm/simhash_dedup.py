"""SimHash near-duplicate detection using a meet-in-the-middle search.

Two fingerprints within the Hamming radius share a variant that is within half the radius of each.
Every distinct fingerprint therefore emits all such variants, equal variants are shuffled to the
same partition, and the colliding pairs are deduplicated and verified.

A variant's shuffle key is its *cell*, computed by XOR-folding its bits. Flipping one bit of a
fingerprint flips one bit of its cell, so its 2,081 variants at radius 4 map to a few dozen to a few
hundred cells. Only one row per fingerprint and cell is shuffled, and the receiving task expands it
into variants.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.blocks import expand_ranges, apply_row_udf, find_group_starts
from tillhouse.llm.components import connected_components, contract_edges
from tillhouse.llm.hamming import generate_flip_masks
from tillhouse.llm.texts import row_key, text_or_empty, semi_join_by_key
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Scratch

BITS = 64
HASH_SEED = 42

# Batch and partition sizing. These bound memory usage and do not affect the result.
SHINGLES_AT_ONCE = 2**16
VARIANTS_PER_CELL = 2**21
CELLS_PER_TASK = 16
MIN_CELL_BITS = 6


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: ``key``, ``doc_id``, ``fingerprint``, ``component_id`` and
    ``is_first``.

    Fingerprints within Hamming distance ``radius`` are connected. A component's id is its smallest
    ``doc_id``, or null if it has none. ``is_first`` flags the document with that id, including its
    duplicate rows; if several texts share the id, the lowest hash breaks the tie. Texts with no
    words, including nulls, have fingerprint zero and so belong to the same component.
    """
    scratch = Scratch(docs.sparkSession)
    fingerprint = apply_row_udf(
        partial(simhash, shingle_words=shingle_words),
        "bigint",
        text_or_empty().cast("binary"),
    )
    hashed_docs = scratch.save(
        docs.select(row_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    nodes = scratch.save(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        find_near_duplicate_edges(nodes.select("fingerprint"), radius), scratch
    )
    members = lookup(
        nodes, components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    members = members.withColumn("root", coalesce("root", "fingerprint"))
    canonical_keys = members.groupBy("root").agg(F.min("first").key.alias("first"))
    return lookup(
        hashed_docs,
        lookup(members.drop("first"), canonical_keys, "root"),
        "fingerprint",
    ).select(
        *("key", "key.doc_id", "fingerprint"),
        col("first.doc_id").alias("component_id"),
        (col("key") == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row, with all columns, per :func:`group_near_duplicates` component.

    Ties between rows with the same id and text are broken arbitrarily. Only those rows are shuffled
    to break the tie.
    """
    scratch = Scratch(docs.sparkSession)
    groups = group_near_duplicates(docs, shingle_words, radius)
    canonical_keys = scratch.save(groups.filter("is_first").groupBy("key").count())
    duplicates = semi_join_by_key(
        docs, scratch.save(canonical_keys.filter("count > 1"))
    )
    keyed = duplicates.select(row_key().alias("key"), struct("*").alias("document"))
    deduplicated = keyed.dropDuplicates(["key"]).select("document.*")
    return semi_join_by_key(docs, canonical_keys.filter("count = 1")).union(
        deduplicated
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    ASCII letters are lowercased first. Text shorter than ``shingle_words`` forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    votes = np.zeros(BITS, np.int64)
    while (batch := np.fromiter(islice(hashes, SHINGLES_AT_ONCE), np.uint64)).size:
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        votes += 2 * bit_counts - batch.size
    return np.packbits(votes > 0).view(np.int64).item()


def find_near_duplicate_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return (node, root) edges between distinct, near-duplicate fingerprints.

    The edges yield the same connected components as all pairs within ``radius``. The cell count is
    chosen so that each cell fits in memory. Every fingerprint bit affects the cell, so even a very
    large cluster of near duplicates is spread across many cells.
    """
    half_radius = math.ceil(radius / 2)
    flips = np.array(generate_flip_masks(BITS, half_radius), np.uint64)
    n_cells = max(fingerprints.count() * len(flips) / VARIANTS_PER_CELL, 1)
    cell_bits = max(math.ceil(math.log2(n_cells)), MIN_CELL_BITS)
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_partitions = math.ceil(max(n_cells / CELLS_PER_TASK, min(n_cells, parallelism)))

    source_cell = _xor_fold_column(col("fingerprint"), cell_bits)
    partitioned = (
        fingerprints.repartition(n_partitions, "fingerprint")
        .withColumn("route", explode(lit(generate_flip_masks(cell_bits, half_radius))))
        .select(source_cell.bitwiseXOR(col("route")).alias("cell"), "fingerprint")
        .repartition(n_partitions, "cell")
        .sortWithinPartitions("cell", "fingerprint")
        .withColumn("route", source_cell.bitwiseXOR(col("cell")))
    )
    find_edges = partial(
        _link_colliding_fingerprints, flips=flips, cell_bits=cell_bits, radius=radius
    )
    return partitioned.mapInArrow(find_edges, "node bigint, root bigint")


def _xor_fold_column(bits: Column, width: int) -> Column:
    shifted = (shiftrightunsigned(bits, shift) for shift in range(0, BITS, width))
    return reduce(Column.bitwiseXOR, shifted).bitwiseAND(2**width - 1)


def _xor_fold_array(bits: np.ndarray, width: int) -> np.ndarray:
    shifted = [bits >> shift for shift in range(0, BITS, width)]
    return (np.bitwise_xor.reduce(shifted) & (2**width - 1)).astype(np.int64)


def _link_colliding_fingerprints(
    batches: Iterator[pa.RecordBatch], flips: np.ndarray, cell_bits: int, radius: int
) -> Iterator[pa.RecordBatch]:
    """Expand each row into variants and connect fingerprints within ``radius`` that share one."""
    flips = flips[np.argsort(_xor_fold_array(flips, cell_bits))]
    flip_routes = _xor_fold_array(flips, cell_bits)
    for _, fingerprints, routes in _rebatch_by_cell(batches):
        rows, flip_indices = expand_ranges(
            *(np.searchsorted(flip_routes, routes + n) for n in (0, 1))
        )
        variants = fingerprints[rows] ^ flips.view(np.int64)[flip_indices]
        left, right = _find_colliding_pairs(fingerprints, rows, variants)
        in_radius = _hamming_distance(left, right) <= radius
        yield pa.record_batch(
            list(contract_edges(left[in_radius], right[in_radius])),
            names=["node", "root"],
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield column arrays, rebatched so that no cell is split. Input must be sorted by cell."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        complete_cells, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete_cells
    yield buffer


def _find_colliding_pairs(
    fingerprints: np.ndarray, rows: np.ndarray, variants: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair fingerprints that share a variant with the one nearest to it, and deduplicate the pairs.

    This preserves connectivity without generating all pairs. Two fingerprints within the radius
    share a variant within floor(radius / 2) of one and ceil(radius / 2) of the other, so the
    fingerprint nearest to that variant is within the radius of both.
    """
    order = np.argsort(variants)
    equals_next = np.diff(variants[order]) == 0
    collisions = np.union1d(order[1:][equals_next], order[:-1][equals_next])
    rows = rows[collisions]
    variants = variants[collisions]
    order = np.lexsort((_hamming_distance(fingerprints[rows], variants), variants))
    rows, nearest = rows[order], rows[order][find_group_starts(variants[order])]
    left, right = np.divmod(np.unique(rows << 32 | nearest), 2**32)
    return fingerprints[left], fingerprints[right]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
