"""Detect benchmark contamination in documents using only DataFrame expressions.

Each document is scanned with sliding windows roughly the length of a benchmark item, and each
window gets a SimHash fingerprint of its words. Multi-index hashing (Norouzi et al. 2012) retrieves
every item window within the Hamming radius. Edits can push a fingerprint outside any radius, so a
document is also a candidate if it contains one of an item's anchors: enough of its rarest shingles
that every match must include at least one. Candidates are then verified exactly against the full
document using weighted word shingles. The corpus is never shuffled; only hits and benchmark
shingles are.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_count,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    inline_outer,
    isnull,
    lead,
    least,
    lit,
    log1p,
    lower,
    octet_length,
    regexp_extract_all,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.hamming import generate_flip_masks
from tillhouse.llm.texts import (
    index_range,
    evaluate_once,
    row_key,
    text_or_empty,
    anti_join_by_key,
)
from tillhouse.operators.frames import explode_literals, union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.operators.numbering import assign_sequential_ids
from tillhouse.sources.scratch import Scratch

# Matching ignores case, punctuation and whitespace. Listing a-z first avoids most Unicode lookups.
PLAIN_WORD = r"[a-z\p{L}\p{M}\p{N}]+"
# Words up to this size are hashed with the next word; otherwise "the" makes all windows similar.
SHORT_WORD_BYTES = 3

# One counter per fingerprint bit. Counters are packed into longs (lanes), so one add updates many.
FINGERPRINT_BITS = 60
# Runs of up to this many words use 4-bit counters; a window sums its runs in 8-bit counters.
RUN_WORDS = 8
EACH_NIBBLE = sum(1 << bit for bit in range(0, FINGERPRINT_BITS, 4))
EACH_BYTE = sum(1 << bit for bit in range(0, FINGERPRINT_BITS, 8))
LANES = [f"lane{number}" for number in range(4)]
# Window counters are biased so that a majority carries into this bit.
MAJORITY_BIT = 5
# Longer items are split into parts so that no counter carries past the majority bit.
PART_WORDS = 2 ** (MAJORITY_BIT + 1)
# Longer documents are split into overlapping tiles to bound the row size.
TILE_WORDS = 16 * PART_WORDS
# Approximate memory cost of one broadcast shingle hash, in fingerprint index rows.
INDEX_ROWS_PER_SHINGLE = 8


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Documents are scanned once per ``index_rows_per_pass`` rows of each index.

    A larger ``radius`` allows more differing fingerprint bits but does not affect the result. More
    ``hamming_blocks`` make the fingerprint index smaller but less selective. Items with fewer than
    ``shingle_words`` words never match.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 9
    hamming_blocks: int = 4
    index_rows_per_pass: int = 4_000_000

    def __post_init__(self) -> None:
        if not 0 < len(self.flips()) <= self.index_rows_per_pass:
            raise ValueError(
                "need a radius of 0 or more, and room in a pass to index one window"
            )

    def blocks(self) -> Iterator[tuple[int, int, int]]:
        """Yield the bit offset, width and maximum number of bit flips for each block.

        Fingerprints that exceed the maximum in every block differ in more than ``radius`` bits.
        """
        num_blocks = self.hamming_blocks
        width = FINGERPRINT_BITS // num_blocks
        for block in range(min(num_blocks, self.radius + 1)):
            yield block * width, width, (self.radius - block) // num_blocks

    def flips(self) -> list[dict[str, int]]:
        """Return every allowed bit-flip ``mask`` for each ``block``."""
        return [
            {"block": block, "mask": mask}
            for block, (_, width, max_flips) in enumerate(self.blocks())
            for mask in generate_flip_masks(width, max_flips)
        ]

    def slot(self) -> Column:
        """Build the index key from a window's ``kind`` and one ``block`` of its ``fingerprint``.

        Keys are consecutive integers, which lets Spark store the index as a dense array.
        """
        width = FINGERPRINT_BITS // self.hamming_blocks
        table_id = col("kind").cast("bigint") * self.hamming_blocks + col("block")
        bits = call_function("shiftright", col("fingerprint"), col("block") * width)
        return shiftleft(table_id, width).bitwiseOR(bits.bitwiseAND(2**width - 1))


class _WindowSpecs:
    """Sliding window kinds, as (size, stride) pairs, for the given part lengths.

    Each part uses the longest kind that guarantees a window falls entirely within any occurrence
    of the part. Windows are at most five strides long and strides are powers of two, so there are
    few kinds regardless of the number of lengths. A part's last word is excluded from all windows
    because its hash may depend on the word that follows it in the document.
    """

    def __init__(self, part_lengths: Iterable[int]):
        part_lengths = list(part_lengths) or [PART_WORDS]
        self.step = next(
            step for step in (4, 2, 1) if step == 1 or 3 * step <= min(part_lengths)
        )
        shapes = {length: self._shape(length) for length in part_lengths}
        self.kinds = sorted(set(shapes.values()))
        self.kind_of = {
            length: self.kinds.index(shape) for length, shape in shapes.items()
        }
        self.longest_run = max(min(stride, RUN_WORDS) for _, stride in self.kinds)
        self.most_runs = max(
            size // min(stride, RUN_WORDS) for size, stride in self.kinds
        )

    def layout(self, kind: int) -> dict[str, int]:
        """Return the layout of a window kind: ``n_runs`` runs of ``step << level`` words."""
        size, stride = self.kinds[kind]
        run_length = min(stride, RUN_WORDS)
        level = (run_length // self.step).bit_length() - 1
        return {
            "kind": kind,
            "size": size,
            "run": run_length,
            "level": level,
            "n_runs": size // run_length,
        }

    def _shape(self, length: int) -> tuple[int, int]:
        stride = self.step
        while 8 * stride <= length:
            stride *= 2
        return min(length // stride - 1, 5) * stride, stride


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row for each document and ``benchmark`` item (item_id, text) it contains.

    Output columns are ``key``, ``item_id``, ``similarity``, ``start_word`` and ``end_word``.
    Similarity is the weighted fraction of the item's shingles found anywhere in the document.
    Shingles common to many items, such as prompt templates, are down-weighted. The span is the
    shortest one covering all matched shingles, with ties going to the earliest. Items over 64 words
    are split into equal parts; a match on any part counts, and the span covers all matched parts.

    Every document that reaches ``min_similarity`` is found, regardless of edits. Null texts never
    match, and duplicate rows in either input are counted once.
    """
    scratch = Scratch(docs.sparkSession)
    items = scratch.save(
        _split_benchmark_items(benchmark).filter(
            F.size("words") >= max(search.shingle_words, 2)
        )
    )
    parts = items.select("part", "words").distinct()
    counts_by_length = dict(parts.groupBy(F.size("words")).count().collect())
    window_specs = _WindowSpecs(counts_by_length)

    windows_per_pass = search.index_rows_per_pass // len(search.flips())
    batches = _split_into_passes(
        _build_benchmark_windows(parts, window_specs), windows_per_pass, scratch
    )
    probes = _build_document_windows(docs, window_specs)
    # Materialize each pass separately; a single job would broadcast all the indexes at once.
    hits = [
        scratch.save(_get_candidate_pairs(_within_radius(probes, batch, search)))
        for batch in batches
    ]

    shingles = scratch.save(
        _build_idf_weighted_shingles(
            parts, sum(counts_by_length.values()), search.shingle_words
        )
    )
    positions = _find_shingle_positions(docs, shingles, search, scratch)
    hits.append(
        _get_candidate_pairs(
            lookup(positions, _select_anchor_shingles(shingles, search), "text")
        )
    )
    matches = lookup(
        _verify_candidate_pairs(
            _get_candidate_pairs(union_by_name(hits)), shingles, positions, search
        ),
        items,
        "part",
    )
    return scratch.save(
        matches.groupBy("key", "item_id").agg(
            F.max("similarity").alias("similarity"),
            F.min("start_word").alias("start_word"),
            F.max("end_word").alias("end_word"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    return anti_join_by_key(docs, find_contamination(docs, benchmark, search))


def _extract_normalized_words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(PLAIN_WORD), 0)


def _split_benchmark_items(benchmark: DataFrame) -> DataFrame:
    num_words = F.size("words").cast("bigint")
    num_parts = ceil(num_words / PART_WORDS)
    start, end = (
        floor(num_words * (col("number") + offset) / num_parts).cast("int")
        for offset in (0, 1)
    )
    return (
        benchmark.select("item_id", _extract_normalized_words().alias("words"))
        .withColumn("number", explode(index_range(num_parts)))
        .select("item_id", F.slice("words", start + 1, end - start).alias("words"))
        .distinct()
        .withColumn("part", xxhash64("words"))
    )


def _hash_words(words: Column) -> Column:
    """Hash each word, combining short words with the word that follows."""

    def hash_word(word: Column, index: Column) -> Column:
        next_word = get(words, index + 1)
        return xxhash64(word, when(octet_length(word) <= SHORT_WORD_BYTES, next_word))

    return transform(words, hash_word)


def _chunk_array(values: Column, length: int) -> Column:
    """Split an array into chunks of ``length`` elements, dropping any incomplete final chunk."""

    def build_chunks(array: Column) -> Column:
        starts = index_range(F.size(array) - (length - 1), length)
        return transform(starts, lambda start: F.slice(array, start + 1, length))

    return evaluate_once(values, build_chunks)


def _compute_bit_counts(hashes: Column, window_specs: _WindowSpecs) -> Column:
    """Compute per-bit counts for the runs at each level. Each level sums pairs from the last."""

    def count_bits(run: Column) -> Column:
        def sum_lane(lane_index: int) -> Column:
            bits = (
                run[i].bitwiseAND(EACH_NIBBLE << lane_index)
                for i in range(window_specs.step)
            )
            return reduce(add, bits).alias(LANES[lane_index])

        return struct(*map(sum_lane, range(len(LANES))))

    def sum_pair(pair: Column) -> Column:
        return struct(*((pair[0][lane] + pair[1][lane]).alias(lane) for lane in LANES))

    def build_levels(runs: Column, length: int) -> Column:
        def append_higher_levels(level: Column) -> Column:
            return concat(
                F.array(level),
                build_levels(transform(_chunk_array(level, 2), sum_pair), 2 * length),
            )

        return (
            F.array(runs)
            if length == window_specs.longest_run
            else evaluate_once(runs, append_higher_levels)
        )

    return build_levels(
        transform(_chunk_array(hashes, window_specs.step), count_bits),
        window_specs.step,
    )


def _compute_simhash(first: Column, window_specs: _WindowSpecs) -> Column:
    """Compute the bitwise majority over ``size`` words: ``n_runs`` of ``runs``, from ``first``.

    Avoids higher-order functions so Spark uses codegen instead of interpreting it for every window.
    """
    bias = (2**MAJORITY_BIT - 1 - shiftright("size", 1)).cast("bigint") * EACH_BYTE

    def get_run_counts(lane: str, i: int) -> Column:
        return when(col("n_runs") > i, get("runs", first + i)[lane]).otherwise(0)

    lane_counts = [
        [get_run_counts(lane, i) for i in range(window_specs.most_runs)]
        for lane in LANES
    ]

    def compute_majority(bit: int) -> Column:
        nibbles = (shiftright(run, bit) for run in lane_counts[bit % len(LANES)])
        total = reduce(
            add, (packed.bitwiseAND(0xF * EACH_BYTE) for packed in nibbles), bias
        )
        return shiftleft(shiftright(total, MAJORITY_BIT).bitwiseAND(EACH_BYTE), bit)

    fingerprint = reduce(lambda a, b: a.bitwiseOR(b), map(compute_majority, range(8)))
    # Make the column non-nullable so the optimizer does not recompute it for a null filter.
    return coalesce(fingerprint, lit(0)).alias("fingerprint")


def _build_benchmark_windows(parts: DataFrame, window_specs: _WindowSpecs) -> DataFrame:
    """Fingerprint each part at every offset, since a document window may align with any of them."""
    layouts = [
        {"length": length} | window_specs.layout(kind)
        for length, kind in window_specs.kind_of.items()
    ]
    hashes = F.slice(_hash_words(col("words")), col("offset") + 1, col("size"))
    return (
        parts.select("*", _int_rows_literal(layouts))
        .filter(col("length") == F.size("words"))
        .withColumn("offset", explode(index_range(col("length") - col("size"))))
        .withColumn(
            "runs", get(_compute_bit_counts(hashes, window_specs), col("level"))
        )
        .select("part", "kind", _compute_simhash(lit(0), window_specs))
    )


def _split_into_passes(
    rows: DataFrame, rows_per_pass: int, scratch: Scratch
) -> list[DataFrame]:
    """Split rows round-robin into the fewest batches of at most ``rows_per_pass`` rows."""
    numbered, row_count = assign_sequential_ids(rows, "number", scratch, 0)
    num_passes = max(math.ceil(row_count / rows_per_pass), 1)
    return [numbered.filter(col("number") % num_passes == i) for i in range(num_passes)]


def _int_rows_literal(rows: list[dict[str, int]]) -> Column:
    return explode_literals(rows, ", ".join(f"{name} int" for name in rows[0]))


def _split_into_tiles(docs: DataFrame, overlap: int) -> DataFrame:
    """Split documents into overlapping tiles; each ``tile`` begins at word ``tile_start``."""

    def build_tiles(words: Column) -> Column:
        def build_tile(first: Column) -> Column:
            tile_words = F.slice(words, first + 1, TILE_WORDS + overlap)
            return struct(tile_words.alias("tile"), first.alias("tile_start"))

        return transform(index_range(F.size(words), TILE_WORDS), build_tile)

    tiled = docs.select(
        row_key().alias("key"),
        evaluate_once(_extract_normalized_words(), build_tiles).alias("tiles"),
    )
    return tiled.select("key", inline_outer("tiles"))


def _build_document_windows(docs: DataFrame, window_specs: _WindowSpecs) -> DataFrame:
    """Return one fingerprint row per window, with ``start`` as its word offset in the tile.

    Hashes and bit counts are computed once per tile and reused across overlapping windows.
    """
    hashes = F.slice(_hash_words(col("tile")), 1, array_size("tile") - 1)
    layouts = [
        window_specs.layout(kind) | {"hop": math.ceil(stride / RUN_WORDS)}
        for kind, (_, stride) in enumerate(window_specs.kinds)
    ]
    num_valid_starts = zeroifnull(array_size("runs")) - col("n_runs") + 1
    start_runs = index_range(
        least(num_valid_starts, TILE_WORDS / col("run")), col("hop")
    )
    return (
        _split_into_tiles(docs, max(size for size, _ in window_specs.kinds))
        .withColumn("tallies", _compute_bit_counts(hashes, window_specs))
        .select("*", _int_rows_literal(layouts))
        .withColumn("runs", get("tallies", col("level")))
        .withColumn("first", explode(start_runs))
        .select(
            *("key", "tile_start", "kind"),
            (col("first") * col("run")).alias("start"),
            _compute_simhash(col("first"), window_specs),
        )
    )


def _within_radius(
    probes: DataFrame, item_windows: DataFrame, search: SearchConfig
) -> DataFrame:
    """Join probes to item windows of the same kind within the Hamming radius. Pairs may repeat.

    Each fingerprint is indexed under every allowed variant of each block, so a probe needs only one
    lookup per block. Lookups are memory-bound, so a slot's candidates are stored contiguously.
    Both broadcasts are bounded by ``index_rows_per_pass``.
    """
    index = (
        item_windows.select("kind", "fingerprint")
        .distinct()
        .select("*", _int_rows_literal(search.flips()))
        .groupBy(search.slot().bitwiseXOR(col("mask")).alias("slot"))
        .agg(collect_list("fingerprint").alias("candidates"))
        .sortWithinPartitions("slot")
    )
    part_lookup = item_windows.withColumnRenamed("fingerprint", "wanted")
    return (
        probes.withColumn(
            "block", explode(lit([i for i, _ in enumerate(search.blocks())]))
        )
        .withColumn("slot", search.slot())
        .join(broadcast(index), "slot")
        .withColumn("wanted", explode("candidates"))
        .filter(
            bit_count(col("fingerprint").bitwiseXOR(col("wanted"))) <= search.radius
        )
        .join(broadcast(part_lookup), ["kind", "wanted"])
    )


def _get_candidate_pairs(hits: DataFrame) -> DataFrame:
    return hits.select("key", "part").distinct()


def _extract_shingle(words_col: str, shingle_words: int) -> tuple[Column, Column]:
    """Return the ``text`` and ``hash`` columns for the shingle at word offset ``start``."""
    words = [get(words_col, col("start") + offset) for offset in range(shingle_words)]
    return concat_ws(" ", *words).alias("text"), xxhash64(*words).alias("hash")


def _build_idf_weighted_shingles(
    parts: DataFrame, part_count: int, shingle_words: int
) -> DataFrame:
    """Return each part's distinct shingles, weighted by inverse document frequency over parts."""
    starts = parts.withColumn(
        "start", explode(index_range(F.size("words") - shingle_words + 1))
    )
    shingles = starts.select(
        "part", *_extract_shingle("words", shingle_words)
    ).distinct()
    # Use integer weights so that sums do not depend on aggregation order.
    weight = ceil(1000 * log1p(part_count / count("*")))
    weighted = lookup(
        shingles, shingles.groupBy("text").agg(weight.alias("weight")), "text"
    )
    return weighted.withColumn(
        "total", F.sum("weight").over(Window.partitionBy("part"))
    )


def _select_anchor_shingles(shingles: DataFrame, search: SearchConfig) -> DataFrame:
    """Select each part's top-weighted shingles until the rest cannot reach ``min_similarity``."""
    weight_window = Window.partitionBy("part").orderBy("weight", "text")
    cumulative_fraction = F.sum("weight").over(weight_window) / col("total")
    anchors = shingles.withColumn("reach", cumulative_fraction).filter(
        col("reach") >= search.min_similarity
    )
    return anchors.select("part", "text")


def _find_shingle_positions(
    docs: DataFrame, shingles: DataFrame, search: SearchConfig, scratch: Scratch
) -> DataFrame:
    """Return the offset (``place``) and ``text`` of document shingles matching a benchmark hash."""
    overlap = search.shingle_words - 1
    shingle_text, shingle_hash = _extract_shingle("tile", search.shingle_words)
    starts = explode(index_range(F.size("tile") - overlap))
    probes = (
        _split_into_tiles(docs, overlap)
        .withColumn("start", starts)
        .select("*", shingle_hash)
    )
    position = (col("tile_start") + col("start")).alias("place")

    hashes_per_pass = math.ceil(search.index_rows_per_pass / INDEX_ROWS_PER_SHINGLE)
    batches = _split_into_passes(
        shingles.select("hash").distinct(), hashes_per_pass, scratch
    )
    matched_dfs = (
        probes.join(broadcast(batch), "hash", "left_semi") for batch in batches
    )
    return union_by_name(
        scratch.save(df.select("key", shingle_text, position)) for df in matched_dfs
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingles: DataFrame, places: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return pairs meeting ``min_similarity``, with the shortest span over all shared shingles."""
    pair_window = Window.partitionBy("key", "part")
    shingle_window = Window.partitionBy("key", "part", "text").orderBy("place")
    shared_shingles = lookup(
        lookup(pairs, shingles, "part"), places, ["key", "text"]
    ).withColumns(
        {
            "first": F.min("place").over(shingle_window),
            "next": lead("place").over(shingle_window),
        }
    )
    start, is_last = col("place"), isnull("next")
    # A span that starts after one occurrence of a shingle must include its next occurrence.
    preceding_window = pair_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    end = (
        greatest(F.max("first").over(pair_window), F.max("next").over(preceding_window))
        + search.shingle_words
    )
    covers_all_shingles = start <= F.min(when(is_last, start)).over(pair_window)
    span = struct(
        (end - start).alias("length"), start.alias("start_word"), end.alias("end_word")
    )
    matched_weight = F.sum(when(is_last, col("weight")))
    return (
        shared_shingles.withColumn("span", when(covers_all_shingles, span))
        .groupBy("key", "part")
        .agg(
            (matched_weight / F.max("total")).alias("similarity"),
            F.min("span").alias("span"),
        )
        .filter(col("similarity") >= search.min_similarity)
        .select("key", "part", "similarity", "span.start_word", "span.end_word")
    )
