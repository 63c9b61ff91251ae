"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period such that every residue is the difference of
two of them. Two copies of a passage therefore align on cover positions within one period, whatever
their offsets. Hashing a shorter *anchor* at cover positions only (a fifth of all positions) is thus
enough to find every shared window. Shared anchors are then expanded to the full windows containing
them, and only those are compared, by 128-bit hash. Documents are never compared pairwise.

Among exact duplicates, anchors are generated only for the first document. Before the anchor and
window shuffles, each block resolves its duplicates locally and partitions only one row per hash by
that hash, so even a passage in a third of all documents causes no skew. Rows stay in text order
with their varying columns adjacent, so the remaining columns compress to almost nothing.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    unhex,
    when,
)
from xxhash import xxh3_128_digest

from tillhouse.llm.blocks import blocks, apply_row_udf, find_group_starts
from tillhouse.llm.texts import text_or_empty
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Scratch

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_SPANS_SCHEMA = "array<struct<start_word bigint, end_word bigint>>"
# A marker with this start offset matches every window of the text.
_ALL_WINDOWS_SENTINEL = 2**32 - 1


@dataclass(frozen=True)
class DifferenceCover:
    """The window length in words and the difference cover that determines anchor positions."""

    window: int = 50
    period: int = 31
    residues: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) < self.period or self.period > self.window:
            raise ValueError(
                "need a difference cover whose period is no longer than the window"
            )

    @property
    def anchor(self) -> int:
        """The maximum anchor length that fits in a window at any offset within one period."""
        return self.window - self.period + 1

    def anchor_starts(self, n_words: int) -> np.ndarray:
        """Return the cover positions at which a full anchor fits in the text."""
        residues = np.mod(self.residues, self.period)
        starts = np.add.outer(np.arange(0, n_words, self.period), residues).ravel()
        return starts[
            starts <= (n_words - self.anchor if n_words >= self.window else -1)
        ]

    def windows_around(self, anchors: Sequence[int], n_words: int) -> np.ndarray:
        """Return the start offsets of all windows that contain one of the anchors."""
        earliest_starts = np.array(anchors) - self.period + 1
        return np.flatnonzero(
            _build_coverage_mask(
                earliest_starts, self.period, max(n_words - self.window + 1, 0)
            )
        )


def remove_repeated_passages(
    docs_df: DataFrame, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``text`` (the remaining text with its original
    whitespace; empty for null input), ``n_removed`` and ``removed`` (the removed spans of input
    words). Windows are matched against the original input. Duplicates within a document, or
    between rows with the same id, are kept. A row with a null id is not ordered relative to other
    rows: nothing is removed from it, and it causes no removals elsewhere.
    """
    texts_df = docs_df.select(
        text_or_empty().cast("binary").alias("text"), col("doc_id").cast("bigint")
    )

    def with_collected_set(output_col: str, values_df: DataFrame) -> DataFrame:
        # Left joins over the same columns reuse a single shuffle of the texts.
        grouped = values_df.toDF("doc_id", "number").groupBy("doc_id")
        sorted_values = sort_array(collect_set("number")).alias(output_col)
        return lookup(texts_df, grouped.agg(sorted_values), "doc_id", "left")

    duplicates_df = _find_exact_duplicates(texts_df)
    anchors_df = _find_shared_anchors(
        with_collected_set("copies", duplicates_df), cover
    )
    marked_df = with_collected_set(
        "marks",
        _find_repeated_windows(with_collected_set("anchors", anchors_df), cover).union(
            duplicates_df
        ),
    )
    removal_result = apply_row_udf(
        partial(_remove_marked_windows, window=cover.window),
        f"text binary, n_removed bigint, removed {_SPANS_SCHEMA}",
        when(col("marks").isNotNull(), col("text")),
        col("marks"),
    )
    return marked_df.withColumn("cut", removal_result).select(
        "doc_id",
        coalesce("cut.text", "text").cast("string").alias("text"),
        coalesce("cut.n_removed", lit(0)).alias("n_removed"),
        coalesce("cut.removed", array()).alias("removed"),
    )


def _find_exact_duplicates(texts_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and an all-windows marker for each text also found under a smaller id."""
    digest = unhex(sha2("text", 256)).alias("digest")
    digests_df = Scratch(texts_df.sparkSession).save(
        texts_df.select(digest, "doc_id", _all_windows_marker())
    )
    first_ids_df = digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    duplicates_df = lookup(digests_df, first_ids_df.filter("n > 1"), "digest")
    return duplicates_df.filter("first < doc_id").select("doc_id", "mark")


def _find_shared_anchors(texts_df: DataFrame, cover: DifferenceCover) -> DataFrame:
    """Return ``doc_id`` and ``start`` of repeated anchors, skipping exact-duplicate documents."""
    is_duplicate = array_contains("copies", _all_windows_marker()).eqNullSafe(True)
    originals_df = texts_df.select(
        when(~is_duplicate, col("text")).alias("text"), "doc_id"
    )
    hashed_df = _order_deterministically(originals_df).mapInArrow(
        partial(_hash_anchors, cover=cover),
        "hash bigint, start int, doc_id bigint, settled boolean",
    )
    occurrences = count("*").over(Window.partitionBy("hash"))
    shared_df = hashed_df.withColumn("occurrences", occurrences).filter(
        "settled OR occurrences > 1"
    )
    return shared_df.select("doc_id", "start")


def _find_repeated_windows(anchored_df: DataFrame, cover: DifferenceCover) -> DataFrame:
    """Return ``doc_id`` and ``mark`` at least once per window also found under a smaller id."""
    candidate_text = when(col("anchors").isNotNull(), col("text"))
    hashed_df = _order_deterministically(
        anchored_df.select(candidate_text.alias("text"), "doc_id", "anchors")
    ).mapInArrow(
        partial(_hash_windows, cover=cover),
        "high bigint, low bigint, mark bigint, doc_id bigint, settled boolean",
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
    repeated_df = hashed_df.withColumn("first", min_doc_id).filter(
        "settled OR first < doc_id"
    )
    return repeated_df.select("doc_id", "mark")


def _order_deterministically(texts_df: DataFrame) -> DataFrame:
    """Sort each partition so task retries build the same blocks, which determine shuffle keys."""
    return texts_df.sortWithinPartitions("doc_id", "text")


def _hash_anchors(
    batches: Iterator[pa.RecordBatch], cover: DifferenceCover
) -> Iterator[pa.RecordBatch]:
    """Hash anchors, flagging in-block duplicates ``settled`` and keying all but the first by id."""
    for block in (
        block for batch in batches for block in blocks(batch.drop_null().columns)
    ):
        doc_arrays = []
        for text, doc_id in zip(*block):
            words = _WordBuffer(text)
            starts = cover.anchor_starts(len(words))
            doc_arrays.append(
                (
                    words.hashes(starts, cover.anchor),
                    np.full_like(starts, doc_id),
                    starts,
                )
            )
        hashes, ids, starts = map(np.concatenate, zip(*doc_arrays))
        order = np.lexsort((starts, ids, hashes[:, 0]))
        hashes = hashes[order, 0]
        ids = ids[order]
        starts = starts[order]
        group_starts = find_group_starts(hashes)
        yield pa.record_batch(
            {
                "hash": np.where(
                    group_starts == np.arange(len(group_starts)), hashes, ids
                ),
                "start": starts.astype(np.int32),
                "doc_id": ids,
                "settled": np.bincount(group_starts)[group_starts] > 1,
            }
        ).take(np.argsort(order))


def _hash_windows(
    batches: Iterator[pa.RecordBatch], cover: DifferenceCover
) -> Iterator[pa.RecordBatch]:
    """Hash the candidate windows around each document's shared anchors.

    A window that also occurs under a smaller id in the same block is flagged ``settled`` and keyed
    by id instead of by hash. If the document with the smallest id contains a window several times,
    only its first occurrence is emitted.
    """
    for block in (
        block for batch in batches for block in blocks(batch.drop_null().columns)
    ):
        doc_arrays = []
        for text, doc_id, anchors in zip(*block):
            words = _WordBuffer(text)
            starts = cover.windows_around(anchors, len(words))
            hashes = words.hashes(starts, cover.window)
            doc_arrays.append(
                (
                    hashes,
                    np.full_like(starts, doc_id),
                    _compute_text_version(text) << 32 | starts,
                )
            )
        hashes, ids, marks = map(np.concatenate, zip(*doc_arrays))
        order = np.lexsort((marks, ids, hashes[:, 0]))
        (high, low), ids, marks = hashes[order].T, ids[order], marks[order]
        is_local_duplicate = ids > ids[find_group_starts(high, low)]
        first_indices = np.flatnonzero(
            find_group_starts(high, low, ids, marks >> 32) == np.arange(len(ids))
        )
        yield pa.record_batch(
            {
                "high": np.where(is_local_duplicate, ids, high),
                "low": np.where(is_local_duplicate, 0, low),
                "mark": marks,
                "doc_id": ids,
                "settled": is_local_duplicate,
            }
        ).take(first_indices[np.argsort(order[first_indices])])


def _remove_marked_windows(
    text: bytes, marks: list[int], window: int
) -> tuple[bytes, int, list[tuple[int, int]]]:
    """Remove the marked windows and any identical windows elsewhere in the text."""
    words = _WordBuffer(text)
    versions, marked_starts = np.divmod(marks, 2**32)
    starts = np.arange(max(len(words) - window + 1, 0))
    matching_starts = marked_starts[versions == _compute_text_version(text)]
    marked_starts = (
        starts
        if _ALL_WINDOWS_SENTINEL in matching_starts
        else np.intersect1d(matching_starts, starts)
    )
    if 0 < len(marked_starts) < len(starts):
        hashes = words.hashes(starts, window).view("V16").ravel().tolist()
        duplicate_hashes = {hashes[start] for start in marked_starts.tolist()}
        marked_starts = np.flatnonzero(
            [digest in duplicate_hashes for digest in hashes]
        )
    removal_mask = _build_coverage_mask(marked_starts, window, len(words))
    span_bounds = _find_run_boundaries(removal_mask)
    word_offsets = np.append(
        _find_run_boundaries(_IS_WORD_BYTE[np.frombuffer(text, np.uint8)])[::2],
        len(text),
    )
    slice_bounds = [0, *word_offsets[span_bounds], len(text)]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(slice_bounds[::2], slice_bounds[1::2])
    )
    return (
        remaining_text,
        int(removal_mask.sum()),
        list(zip(span_bounds[::2].tolist(), span_bounds[1::2].tolist())),
    )


class _WordBuffer:
    """A buffer of words, each followed by one space, so any word n-gram is a contiguous slice."""

    def __init__(self, text: bytes):
        self._joined = b" ".join([*text.split(), b""])
        space_offsets = np.flatnonzero(
            np.frombuffer(self._joined, np.uint8) == ord(" ")
        )
        self._offsets = np.append(0, space_offsets + 1)

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the 128-bit hash of the ``length`` words at each start, as two int64 values."""
        slices = map(
            slice,
            self._offsets[starts].tolist(),
            self._offsets[starts + length].tolist(),
        )
        digests = b"".join(map(xxh3_128_digest, map(self._joined.__getitem__, slices)))
        return np.frombuffer(digests, np.int64).reshape(-1, 2)


def _compute_text_version(text: bytes) -> int:
    """Return the checksum stored in a marker's high bits to distinguish texts that share an id."""
    return crc32(text) >> 1


def _all_windows_marker() -> Column:
    """Build the marker for all windows of ``text``; must match :func:`_compute_text_version`."""
    version = shiftright(F.crc32("text"), 1)
    return shiftleft(version, 32).bitwiseOR(_ALL_WINDOWS_SENTINEL).alias("mark")


def _build_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of ``size`` positions that is true within any ``[start, start + length)``."""
    bounds = np.clip([starts, starts + length], 0, size)
    start_counts, end_counts = (
        np.bincount(offsets, minlength=size + 1) for offsets in bounds
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _find_run_boundaries(mask: np.ndarray) -> np.ndarray:
    """Return the alternating start and exclusive end indices of the runs of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False))
