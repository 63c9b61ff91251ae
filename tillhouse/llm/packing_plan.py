"""Build a sequence packing plan from a histogram of piece lengths.

A pattern is a combination of up to three pieces that fills a sequence. Non-negative least squares
(NNLS) fits the count of each pattern to match the histogram (Krell et al. 2021). The counts are
rounded, and the remaining pieces are packed with best-fit decreasing. Runtime depends on the
sequence length, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import product

import numpy as np

# Lengths are bucketed into size classes because the pattern count is quadratic in distinct sizes.
SIZE_CLASSES = 512

# Maps the lengths in a sequence, longest first, to the number of such sequences.
PackingPlan = Counter[tuple[int, ...]]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Return a plan that packs every piece, given counts by length from 1 to ``capacity``."""
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    remaining = Counter(histogram)
    plan = Counter({(capacity,): remaining.pop(capacity, 0)}) + allocate_patterns(
        remaining, capacity
    )
    return pack_best_fit_decreasing(plan, +remaining, capacity)


def allocate_patterns(remaining: Counter[int], capacity: int) -> PackingPlan:
    """Allocate available pieces to each fitted pattern, up to its rounded count.

    Each allocation picks lengths from the pattern's size classes that fill the sequence exactly,
    preferring those with the most pieces available. Decrements ``remaining`` in place.
    """
    scaled_capacity = min(capacity, SIZE_CLASSES)
    buckets = defaultdict(list)
    for length in sorted(remaining):
        buckets[round(length * scaled_capacity / capacity)].append(length)
    sizes = range(scaled_capacity + 1)
    counts = np.array(
        [sum(remaining[length] for length in buckets[size]) for size in sizes], float
    )

    patterns = enumerate_full_patterns(scaled_capacity)
    patterns = patterns[((counts[patterns] > 0) | (patterns == 0)).all(axis=1)]
    # Weight residuals of long pieces more heavily, since short ones are easy to pack afterwards.
    repeats = fit_pattern_counts(
        patterns, counts, np.sqrt(np.arange(scaled_capacity + 1) / scaled_capacity)
    )

    def max_sequences(lengths: tuple[int, ...]) -> int:
        return min(remaining[length] // lengths.count(length) for length in lengths)

    plan = Counter()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        candidates = product(*(buckets[size] for size in patterns[index] if size))
        exact_fits = [lengths for lengths in candidates if sum(lengths) == capacity]
        n_needed = round(repeats[index])
        while (
            n_needed
            and exact_fits
            and max_sequences(lengths := max(exact_fits, key=max_sequences))
        ):
            n_sequences = min(n_needed, (max_sequences(lengths) + 1) // 2)
            for length in lengths:
                remaining[length] -= n_sequences
            plan[lengths] += n_sequences
            n_needed -= n_sequences
    return plan


def enumerate_full_patterns(capacity: int) -> np.ndarray:
    """Return all non-increasing size triples that sum to ``capacity``. Size 0 means no piece."""
    third, second = np.triu_indices(capacity // 2 + 1)
    patterns = np.column_stack([capacity - second - third, second, third])
    return patterns[patterns[:, 0] >= patterns[:, 1]]


def fit_pattern_counts(
    patterns: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit non-negative pattern repeats that minimize the weighted squared error against ``counts``.

    Uses the Lawson-Hanson active-set method, which selects no more patterns than there are sizes
    and so keeps the rounding error small. The inverse Gram matrix of the active patterns is
    updated incrementally as a pattern enters or leaves the active set.
    """

    def weighted_dot(subset: np.ndarray, size_counts: np.ndarray) -> np.ndarray:
        return (weights**2 * size_counts)[subset.T].sum(axis=0)

    def count_pieces(subset: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        return np.bincount(
            subset.ravel(), np.repeat(repeats, subset.shape[1]), len(counts)
        )

    active, repeats, gram_inv = np.empty(0, int), np.empty(0), np.empty((0, 0))
    for _ in range(10 * len(counts) if len(patterns) else 0):
        neg_gradient = weighted_dot(
            patterns, counts - count_pieces(patterns[active], repeats)
        )
        neg_gradient[active] = 0
        entering = neg_gradient.argmax()
        column = count_pieces(patterns[[entering]], np.ones(1))
        gram_column = weighted_dot(patterns[active], column)
        direction = np.append(gram_inv @ gram_column, -1)
        schur_complement = (
            weighted_dot(patterns[[entering]], column)[0] - gram_column @ direction[:-1]
        )
        if neg_gradient[entering] <= 1e-7 * counts.max() or schur_complement <= 1e-12:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        active, repeats = np.append(active, entering), np.append(repeats, 0)

        while True:
            step = gram_inv @ weighted_dot(
                patterns[active], counts - count_pieces(patterns[active], repeats)
            )
            infeasible = np.flatnonzero(repeats + step < 0)
            if not len(infeasible):
                break
            leaving = infeasible[np.argmin(repeats[infeasible] / -step[infeasible])]
            repeats = np.maximum(repeats - step * repeats[leaving] / step[leaving], 0)
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            keep_mask = np.arange(len(active)) != leaving
            active, repeats = active[keep_mask], repeats[keep_mask]
            gram_inv = gram_inv[np.ix_(keep_mask, keep_mask)]
        repeats += step
    return np.bincount(active, repeats, len(patterns))


def pack_best_fit_decreasing(
    plan: PackingPlan, remaining: Mapping[int, int], capacity: int
) -> PackingPlan:
    """Pack pieces, longest first, into the fullest sequences they fit, adding more as needed."""
    bins_by_space: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(lengths: tuple[int, ...], n_sequences: int) -> None:
        free_space = capacity - sum(lengths)
        if n_sequences and not bins_by_space[free_space]:
            insort(free_spaces, free_space)
        if n_sequences:
            bins_by_space[free_space].append((lengths, n_sequences))

    for lengths, n_sequences in sorted({**plan, (): sum(remaining.values())}.items()):
        add_bins(lengths, n_sequences)
    for length, n_remaining in sorted(remaining.items(), reverse=True):
        while n_remaining:
            free_space = free_spaces[bisect_left(free_spaces, length)]
            lengths, n_sequences = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                free_spaces.remove(free_space)
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            add_bins(lengths, n_sequences - n_filled)
            add_bins(lengths + (length,) * per_sequence, n_filled)
            n_remaining -= n_filled * per_sequence

    result = Counter()
    for lengths, n_sequences in (
        entry for entries in bins_by_space.values() for entry in entries
    ):
        if lengths:
            result[tuple(sorted(lengths, reverse=True))] += n_sequences
    return result
