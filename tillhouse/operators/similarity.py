"""Find the most similar target for each probe word set, by Jaccard similarity.

Short texts share a few common words with a large fraction of all other texts, so comparing every
pair of sets with a word in common would be quadratic. Three stages limit the comparisons:

1. *Deletion signatures.* Each set is indexed by the full set and by its subsets with one or two
   words removed. Among targets with the same signature, the smallest is the most similar to any
   probe with exactly that overlap, so each signature keeps one target and the join is many-to-one.
   This finds the best near neighbour and gives an upper bound on the similarity of other targets.
2. *MinHash bands* of several widths (an LSH forest, Bawa et al. 2005) generate cheap candidates for
   probes whose upper bound allows a significantly better match. This may miss the best match; it
   only raises the threshold for the last stage, which shortens or skips that search.
3. *Prefix filtering* (Xiao et al., "Efficient similarity joins for near duplicate detection") is an
   exact search of all targets, run for every probe that is still unresolved. Short sets that differ
   only in rare words, such as one phrase with many names, are deduplicated for this search.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import found_in, lookup
from tillhouse.sources.scratch import Scratch

# Larger sets get at most one deletion, which keeps the signature count linear in the set size.
MAX_WORDS_FOR_TWO_DELETIONS = 24
# A set's bands are its first few words under each of several random permutations.
WORD_ORDERS = 32
BAND_WIDTHS = (2, 3, 5, 8)
# Larger probes skip the suffix search, as total suffix length is quadratic in the set size.
MAX_WORDS_FOR_SUFFIXES = 50
# Each word's candidates are salted into blocks of about this size to reduce join skew.
BLOCK_SIZE = 500
_EPSILON = 1e-9


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the intersection size divided by the union size, or 0 if both sets are empty."""
    overlap = size(array_intersect(left, right))
    return overlap / greatest(size(left) + size(right) - overlap, lit(1))


def find_best_matches(
    probes: DataFrame,
    targets: DataFrame,
    threshold: float,
    tolerance: float,
    scratch: Scratch,
) -> DataFrame:
    """Return the matched probes, with the matching row as a ``target`` struct and ``similarity``.

    Both DataFrames need a unique ``id`` and a ``words`` array without duplicates. A match has a
    similarity of at least ``threshold``. Every probe whose best similarity reaches
    ``threshold + tolerance`` gets a match within ``tolerance`` of its best. With zero tolerance the
    search is exact, but slower.
    """
    encoded_probes, encoded_targets = _encode_word_sets(probes, targets, scratch)
    deletion_matches = scratch.save(
        _nearest_by_deletion(encoded_probes, encoded_targets)
    )
    required_similarity = greatest("similarity", lit(threshold)) + (
        tolerance - _EPSILON
    )

    def get_unresolved_probes(matches: DataFrame) -> DataFrame:
        joined = encoded_probes.join(matches, "id", "left").withColumn(
            "wanted", required_similarity
        )
        improvable = joined.filter(_similarity_upper_bound() >= col("wanted"))
        return scratch.save(improvable.drop("target_id", "similarity"))

    lsh_matches = _score_band_candidates(
        get_unresolved_probes(deletion_matches), encoded_targets
    )
    initial_matches = scratch.save(
        _best_match_per_key(union_by_name([deletion_matches, lsh_matches]), "id")
    )
    match_dfs = [initial_matches]
    unresolved = get_unresolved_probes(initial_matches)
    is_short = col("size") <= MAX_WORDS_FOR_SUFFIXES
    search_threshold = threshold + tolerance - _EPSILON
    for search, condition in (
        (_search_short_probes, is_short),
        (_search_long_probes, ~is_short),
    ):
        if not unresolved.filter(condition).isEmpty():
            match_dfs.append(
                search(unresolved.filter(condition), encoded_targets, search_threshold)
            )
    best_matches = _best_match_per_key(union_by_name(match_dfs), "id")

    target_structs = targets.select(
        col("id").alias("target_id"), struct("*").alias("target")
    )
    pairs = lookup(
        probes.join(best_matches.drop("similarity"), "id"), target_structs, "target_id"
    )
    pairs = pairs.withColumn(
        "similarity", jaccard_similarity(col("words"), col("target.words"))
    )
    return pairs.filter(col("similarity") >= threshold).drop("target_id")


def find_band_candidates(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return distinct pairs of a probe and the smallest ``target`` in each of its LSH bands."""

    def explode_bands(word_sets: DataFrame) -> DataFrame:
        permuted = sort_array(
            transform("hashes", lambda word_hash: xxhash64("order", word_hash))
        )
        band_keys = (xxhash64(F.slice("shuffled", 1, width)) for width in BAND_WIDTHS)
        return (
            word_sets.withColumn("order", explode(lit(list(range(WORD_ORDERS)))))
            .withColumn("shuffled", permuted)
            .select("id", "size", explode(array(*band_keys)).alias("band"))
        )

    smallest_targets = (
        explode_bands(targets)
        .groupBy("band")
        .agg(F.min(struct("size", "id")).alias("target"))
    )
    return (
        lookup(explode_bands(probes), smallest_targets, "band")
        .select("id", "target")
        .distinct()
    )


def _encode_word_sets(
    probes: DataFrame, targets: DataFrame, scratch: Scratch
) -> list[DataFrame]:
    """Encode each set as its ``size`` and the ``hashes`` of words both sides use, rarest first."""
    word_sets = [
        df.select("id", "words", lit(is_target).alias("is_target"))
        for df, is_target in ((probes, False), (targets, True))
    ]
    tokens = union_by_name(word_sets).select(
        "id", "is_target", size("words").alias("size"), explode("words").alias("word")
    )
    tokens = tokens.withColumn("hash", xxhash64("word")).drop("word")
    shared_vocabulary = (
        tokens.groupBy("hash")
        .agg(count_if("is_target").alias("targets"), count("*").alias("sets"))
        .filter("targets > 0 AND targets < sets")
    )
    rarest_first = sort_array(collect_list(struct("targets", "hash")))
    encoded = lookup(tokens, shared_vocabulary, "hash").groupBy(
        "is_target", "id", "size"
    )
    encoded = scratch.save(encoded.agg(rarest_first["hash"].alias("hashes")))
    return [
        encoded.filter(col("is_target") == is_target).drop("is_target")
        for is_target in (False, True)
    ]


def _deletion_signatures(word_sets: DataFrame) -> DataFrame:
    """Return one signature per way to delete up to two words: the XOR of the remaining hashes."""
    hash_count = size("hashes")
    full_signature = aggregate(
        "hashes", lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    # The deleted words are at positions second < first, where -1 means no deletion.
    first, second = col("first"), col("second")
    max_second = when(
        (hash_count <= MAX_WORDS_FOR_TWO_DELETIONS) & (first > 0), first - 1
    )
    deleted_hashes = [
        zeroifnull(get("hashes", position)) for position in (first, second)
    ]
    return (
        word_sets.withColumn("whole", full_signature)
        .withColumn("first", explode(sequence(lit(-1), hash_count - 1)))
        .withColumn("second", explode(sequence(lit(-1), max_second.otherwise(-1))))
        .select(
            *("id", "size"),
            col("whole")
            .bitwiseXOR(deleted_hashes[0])
            .bitwiseXOR(deleted_hashes[1])
            .alias("signature"),
            (hash_count - (first >= 0).cast("int") - (second >= 0).cast("int")).alias(
                "kept"
            ),
        )
        .filter("kept > 0")
    )


def _nearest_by_deletion(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each probe's best deletion-signature match, with a lower bound on its similarity."""
    smallest_targets = _deletion_signatures(targets).groupBy("signature")
    smallest_targets = smallest_targets.agg(F.min(struct("size", "id")).alias("target"))
    pairs = lookup(_deletion_signatures(probes), smallest_targets, "signature")
    return _best_match_per_key(_score_pairs(pairs, col("kept")), "id")


def _similarity_upper_bound() -> Column:
    """Return an upper bound on a probe's similarity to targets sharing none of its signatures."""
    hash_count = size("hashes")
    max_deletions = when(hash_count + 2 <= MAX_WORDS_FOR_TWO_DELETIONS, 2).otherwise(1)
    return hash_count / (col("size") + max_deletions + 1)


def _score_band_candidates(probes: DataFrame, targets: DataFrame) -> DataFrame:
    target_hashes = targets.select(
        struct("size", "id").alias("target"), col("hashes").alias("theirs")
    )
    pairs = lookup(
        lookup(find_band_candidates(probes, targets), probes, "id"),
        target_hashes,
        "target",
    )
    overlap = size(array_intersect("hashes", "theirs"))
    return _score_pairs(pairs, overlap).select("id", "target_id", "similarity")


def _search_short_probes(
    probes: DataFrame, targets: DataFrame, lowest: float
) -> DataFrame:
    """Return scored pairs that include each probe's best match if it reaches ``wanted``.

    Requires ``wanted`` >= ``lowest``. The intersection of two sets lies in their *suffixes*
    starting at the rarest shared word, so distinct suffixes with the same first word are compared.
    Each target suffix represents the smallest target that has it.
    """
    suffix = F.slice("hashes", col("place") + 1, size("hashes"))
    probe_suffixes = _explode_prefix_words(probes, col("wanted")).withColumn(
        "tail", suffix
    )
    distinct_probe_suffixes = probe_suffixes.groupBy("word", "tail", "size").agg(
        F.min("wanted").alias("wanted")
    )
    targets = targets.filter(col("size") * lowest <= MAX_WORDS_FOR_SUFFIXES)
    target_suffixes = (
        found_in(
            _explode_prefix_words(targets, lowest),
            probe_suffixes.select("word").distinct(),
            "word",
        )
        .groupBy("word", suffix.alias("theirs"))
        .agg(F.min(struct("size", "id")).alias("target"))
    )
    overlap = size(array_intersect("tail", "theirs"))
    is_long_enough = least(size("tail"), size("theirs")) >= _min_overlap()
    pairs = _salted_join_on_word(distinct_probe_suffixes, target_suffixes).filter(
        when(is_long_enough, overlap >= _min_overlap())
    )
    best_matches = _best_match_per_key(_score_pairs(pairs, overlap), "tail", "size")
    return lookup(probe_suffixes, best_matches, ["tail", "size"]).select(
        "id", "target_id", "similarity"
    )


def _search_long_probes(
    probes: DataFrame, targets: DataFrame, lowest: float
) -> DataFrame:
    """Like :func:`_search_short_probes`, but pair ids first, then score each distinct pair once."""
    suffix_length = size("hashes") - col("place")
    probe_prefixes = _explode_prefix_words(probes, col("wanted"))
    probe_prefixes = probe_prefixes.select(
        "word", "id", "size", "wanted", suffix_length.alias("left")
    )
    targets = targets.filter(col("size") >= MAX_WORDS_FOR_SUFFIXES * lowest)
    target_prefixes = _explode_prefix_words(targets, lowest).select(
        "word", struct("size", "id").alias("target"), suffix_length.alias("their_left")
    )
    pairs = _salted_join_on_word(probe_prefixes, target_prefixes).filter(
        least("left", "their_left") >= _min_overlap()
    )
    pairs = pairs.select("id", "target", col("target.id").alias("target_id")).distinct()
    target_hashes = targets.select("id", "hashes").toDF("target_id", "theirs")
    pairs = lookup(lookup(pairs, probes, "id"), target_hashes, "target_id")
    overlap = size(array_intersect("hashes", "theirs"))
    return _score_pairs(pairs, overlap).select("id", "target_id", "similarity")


def _explode_prefix_words(word_sets: DataFrame, threshold: Column | float) -> DataFrame:
    """Return one row per ``word`` whose suffix from ``place`` is long enough for the threshold."""
    words = word_sets.select("*", posexplode("hashes").alias("place", "word"))
    return words.filter(size("hashes") - col("place") >= threshold * col("size"))


def _salted_join_on_word(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join on ``word``, salting frequent words' targets and replicating probes to every block."""
    block_counts = targets.groupBy("word").agg(
        ceil(count("*") / BLOCK_SIZE).alias("blocks")
    )
    all_salts = explode(sequence(lit(0), col("blocks") - 1))
    target_salt = pmod(xxhash64("target"), col("blocks"))
    probes = lookup(probes, block_counts, "word").withColumn("block", all_salts)
    targets = lookup(targets, block_counts, "word").withColumn("block", target_salt)
    return probes.join(targets.drop("blocks"), ["word", "block"])


def _min_overlap() -> Column:
    """Return how many words a pair must share to reach the probe's ``wanted`` similarity."""
    return (col("size") + col("target.size")) * col("wanted") / (1 + col("wanted"))


def _score_pairs(pairs: DataFrame, overlap: Column) -> DataFrame:
    similarity = overlap / (col("size") + col("target.size") - overlap)
    return pairs.withColumns({"target_id": col("target.id"), "similarity": similarity})


def _best_match_per_key(pairs: DataFrame, *keys: str) -> DataFrame:
    best_target_id = F.min(struct(-col("similarity"), "target_id"))["target_id"].alias(
        "target_id"
    )
    return pairs.groupBy(*keys).agg(
        best_target_id, F.max("similarity").alias("similarity")
    )
