"""Quality rules with cutoffs calibrated to bound the false rejection rate.

The labelled documents in each stratum are split into a training set and a holdout set. The training
set proposes a cutoff for each useful rule. The holdout set validates all cutoffs jointly with an
exact binomial test, relaxing them until it passes ("learn then test", Angelopoulos et al. 2021).
Looser cutoffs reject a subset of what stricter ones do, so fixed-sequence testing needs no
multiple-testing correction; a Bonferroni correction is applied across strata. All logic is
implemented as DataFrame expressions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    desc,
    exp,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lead,
    least,
    length,
    lit,
    log,
    map_from_entries,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.texts import (
    WORD_PATTERN,
    index_range,
    evaluate_once,
    text_or_empty,
    words,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Scratch

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL = "[#*$%&|<>]"

# Cutoffs are discretized to a grid so calibration only needs a histogram of the labelled documents.
GRID_STEPS = 100
# Cost of rejecting a good document relative to accepting a bad one, used when proposing cutoffs.
FALSE_REJECTION_COST = 10
# One in N labelled documents goes to the training set; the rest form the holdout set.
PROPOSING_ONE_IN = 3


class QualityRule(NamedTuple):
    """A rule on the ratio of two signals, with its strictest and loosest allowed cutoffs."""

    name: str
    numerator: str
    denominator: str
    strictest: float
    loosest: float

    def level(self) -> Column:
        """Return the loosest grid step that rejects the document, or -1 if none does."""
        ratio = try_divide(
            col("signals")[self.numerator], col("signals")[self.denominator]
        )
        step = floor(
            (ratio - self.strictest) / (self.loosest - self.strictest) * GRID_STEPS
        )
        return least(greatest(step, lit(-1)), lit(GRID_STEPS))


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0, 1),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0, 1),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0, 1),
    QualityRule("long_words", "word_chars", "n_words", 4, 24),
    QualityRule("short_words", "word_chars", "n_words", 6, 1),
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Evaluate the rules on each document, with cutoffs calibrated on ``labels`` (doc_id, quality).

    Returns one row per input row: ``document`` (a struct of the ``carry`` columns), ``signals``,
    ``base_failed``, ``failed_rules`` and ``kept``. With probability ``confidence``, jointly across
    strata, the rules reject at most ``max_false_rejection`` of the good documents that pass the
    base rules. A stratum with too few labels for this guarantee uses only the base rules.

    Null or empty text has no words and fails the base rules. Null is treated as its own stratum.
    Null ids and null labels count as unlabelled, and an id with multiple labels is good if any of
    them is positive.
    """
    scratch = Scratch(docs.sparkSession)
    doc_signals = scratch.save(
        docs.select(
            "doc_id",
            struct(*(docs[f"`{name}`"] for name in carry)).alias("document"),
            struct(stratum).alias("stratum"),
            signals(text_or_empty()).alias("signals"),
        )
    )
    cutoffs = scratch.save(
        calibrate_cutoffs(doc_signals, labels, rules, max_false_rejection, confidence)
    )
    with_cutoffs = lookup(
        doc_signals, cutoffs.select("stratum", "cutoffs"), "stratum", "left"
    )
    failures = [when(_excess_over_cutoff(rule) >= 0, rule.name) for rule in rules]
    return with_cutoffs.select(
        "document",
        "signals",
        _fails_base_rules().alias("base_failed"),
        array_compact(array(*failures)).alias("failed_rules"),
    ).withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))


def drop_low_quality(docs: DataFrame, labels: DataFrame, **kwargs) -> DataFrame:
    """Return the documents that pass :func:`apply_quality_rules`, preserving all columns."""
    evaluated = apply_quality_rules(docs, labels, carry=docs.columns, **kwargs)
    return evaluated.filter("kept").select("document.*")


def signals(text: Column) -> Column:
    """Return a struct of the counts used by the rules. Lines without words are ignored."""

    def build_counts(all_words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(all_words),
            "word_chars": length(array_join(all_words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(all_words),
            "n_lines": size(lines),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        words(text),
        lambda all_words: evaluate_once(
            nonblank_lines, lambda lines: build_counts(all_words, lines)
        ),
    )


def calibrate_cutoffs(
    doc_signals: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Return ``cutoffs`` (rule name to grid step) for each stratum that can meet the guarantee."""
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("good")).dropna()
    )
    labelled = lookup(doc_signals.filter(~_fails_base_rules()), doc_labels, "doc_id")
    is_train = pmod(xxhash64("doc_id"), lit(PROPOSING_ONE_IN)) == 0
    proposed = Scratch(doc_signals.sparkSession).save(
        _propose_cutoffs(labelled.filter(is_train), rules)
    )

    holdout = lookup(labelled.filter(~is_train & col("good")), proposed, "stratum")
    excess = greatest(lit(-1), *map(_excess_over_cutoff, rules)).alias("excess")
    by_stratum = Window.partitionBy("stratum")
    false_rejections = (
        holdout.groupBy("stratum", excess)
        .count()
        .withColumn("lost", F.sum("count").over(by_stratum.orderBy(desc("excess"))))
        .groupBy("stratum")
        .agg(
            F.sum("count").alias("n"),
            collect_list(struct("excess", "lost")).alias("losses"),
        )
    )
    alpha = (1 - confidence) / max(proposed.count(), 1)
    with_tolerance = lookup(
        false_rejections,
        compute_max_failures(false_rejections, max_false_rejection, alpha),
        "n",
    )

    too_strict = F.filter("losses", lambda loss: loss.lost > col("tolerated"))
    slack = coalesce(array_max(too_strict).excess + 1, lit(0))
    relaxed_cutoffs = transform_values("cutoffs", lambda _, step: step + slack)
    return lookup(with_tolerance, proposed, "stratum").select(
        "stratum",
        relaxed_cutoffs.alias("cutoffs"),
        col("n").alias("holdout_size"),
        "tolerated",
    )


def compute_max_failures(trials: DataFrame, rate: float, alpha: float) -> DataFrame:
    """Return the critical value of a lower-tailed binomial test for each sample size ``n``.

    This is the largest k with P(Binomial(n, rate) <= k) <= alpha; an n with no such k is omitted.
    The PMF is computed from the ratio of consecutive terms. By Hoeffding's inequality, the mass
    more than 5 * sqrt(n) from the mean is below double precision, so it is skipped.
    """
    if not (0 < rate < 1 and 0 < alpha < 1):
        raise ValueError(
            "the rejection rate and the confidence must lie between 0 and 1"
        )
    n = col("n")
    k = col("k")
    by_n = Window.partitionBy("n")
    min_k = greatest(floor(n * rate - 5 * sqrt(n)), lit(0))
    max_k = least(ceil(n * rate + 5 * sqrt(n)), n)
    log_ratio = when(k > min_k, log((n - k + 1) / k * rate / (1 - rate))).otherwise(0.0)
    return (
        trials.select("n")
        .distinct()
        .withColumn("k", explode(sequence(min_k, max_k)))
        .withColumn("log_mass", F.sum(log_ratio).over(by_n.orderBy(k)))
        .withColumn("mass", exp(col("log_mass") - F.max("log_mass").over(by_n)))
        .withColumn("p", F.sum("mass").over(by_n.orderBy(k)) / F.sum("mass").over(by_n))
        .filter(col("p") <= alpha)
        .groupBy("n")
        .agg(F.max(k).alias("tolerated"))
    )


def _propose_cutoffs(labelled: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Select the cutoff that maximizes each rule's gain, midway between adjacent observed levels.

    A rule with no gain on the documents that pass higher-gain rules could only hurt and is dropped.
    """
    gain = F.sum(when(col("good"), -FALSE_REJECTION_COST).otherwise(1)).alias("gain")
    levels = create_map(
        *(part for rule in rules for part in (lit(rule.name), rule.level()))
    )
    by_level_desc = Window.partitionBy("stratum", "rule").orderBy(desc("level"))
    gap = col("level") - lead("level").over(by_level_desc)
    candidates = (
        labelled.select("stratum", "good", explode(levels).alias("rule", "level"))
        .groupBy("stratum", "rule", "level")
        .agg(gain)
        .withColumns({"gain": F.sum("gain").over(by_level_desc), "gap": gap})
        .filter("gain > 0 AND gap IS NOT NULL")
        .withColumn("step", col("level") - floor(col("gap") / 2))
        .groupBy("stratum", "rule")
        .agg(F.max(struct("gain", "gap", "step", "rule")).alias("cut"))
        .groupBy("stratum")
        .agg(collect_list("cut").alias("cuts"))
    )
    best_cutoff = array_max(
        F.filter("cuts", lambda cutoff: levels[cutoff.rule] >= cutoff.step)
    )
    cutoffs = map_from_entries(collect_list(struct("cut.rule", "cut.step")))
    return (
        lookup(labelled, candidates, "stratum")
        .groupBy("stratum", best_cutoff.alias("cut"))
        .agg(gain)
        .filter("gain > 0 AND cut IS NOT NULL")
        .groupBy("stratum")
        .agg(cutoffs.alias("cutoffs"))
    )


def _excess_over_cutoff(rule: QualityRule) -> Column:
    """Return level minus cutoff: non-negative if the rule rejects, null if it has no cutoff."""
    return rule.level() - col("cutoffs")[rule.name]


def _fails_base_rules() -> Column:
    n_words = col("signals.n_words")
    n_repeated = col("signals.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)


def _count_words_in_repeated_ngrams(all_words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Candidates are found by sorting integer hashes; only those are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [all_words[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    hashed = transform(
        index_range(size(all_words) - REPEAT_WINDOW + 1), pack_hash_and_start
    )
    candidates = _find_duplicates_by_key(hashed, lambda packed: shiftright(packed, 32))
    duplicates = _find_duplicates_by_key(
        transform(candidates, unpack_ngram), lambda ngram: ngram.text
    )
    positions = transform(
        duplicates.start, lambda start: sequence(start, start + REPEAT_WINDOW - 1)
    )
    return size(array_distinct(flatten(positions)))


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return evaluate_once(sort_array(items), keep_adjacent_duplicates)
