"""Detect license notices in documents, tolerating line wrapping, comment markers and minor edits.

Texts are normalized to letters and digits, then fingerprinted by winnowing (Schleimer et al. 2003),
which keeps the minimum k-gram hash in each sliding window. An inverted index of template
fingerprints yields candidate templates and positions. A banded local alignment of the words around
each position then gives the template coverage and matched spans. No shuffle is required.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.llm.blocks import expand_ranges, apply_row_udf
from tillhouse.llm.license_templates import TEMPLATES
from tillhouse.llm.texts import text_or_empty

# Character 8-grams in windows of 8: texts sharing 15 consecutive characters share a fingerprint.
DOUBLING_STEPS = (1, 2, 4)
MIN_TEMPLATE_LENGTH = 2 * sum(DOUBLING_STEPS) + 1
# A template is aligned only where at least this fraction of its fingerprints match.
MIN_CANDIDATE_OVERLAP = 0.25
# Shorter templates must match every word, since a single word may distinguish two licenses.
MIN_FUZZY_MATCH_LENGTH = 10
MAX_ALIGNMENT_BAND = 24
MATCH, MISMATCH, GAP = 2, -2, -1

MATCHES_SCHEMA = """array<struct<
    license string, coverage double, start bigint, end bigint,
    spans array<struct<start bigint, end bigint>>
>>"""

_WORD_PATTERN = re.compile(r"[^\W_]+")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LicenseMatch(NamedTuple):
    """A license notice from ``start`` to ``end`` in code points; ``spans`` match the template."""

    license: str
    coverage: float
    start: int
    end: int
    spans: list[tuple[int, int]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column listing every :class:`LicenseMatch` in text order.

    Templates are (license, text) pairs. Coverage is the fraction of template words matched. When
    matches overlap, the highest alignment score wins, with ties going to the earlier template. Null
    or empty texts have no matches. Only the template index is broadcast.
    """
    index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_coverage)
    )
    return docs.withColumn(
        "licenses",
        apply_row_udf(
            lambda text: index.value.matches(text), MATCHES_SCHEMA, text_or_empty()
        ),
    )


class TemplateIndex:
    """Sorted inverted index mapping each fingerprint to its template and starting word offset."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        self.min_coverage = min_coverage
        self.folded = np.array(
            [ord(char.lower()[0]) * char.isalnum() for char in map(chr, range(2**16))],
            np.uint32,
        )
        self.licenses = [name for name, _ in templates]
        self.templates = [_Wording(text) for _, text in templates]
        postings = []
        for template_id, (name, text) in enumerate(templates):
            hashes, offsets = self.winnow(text)
            if not len(hashes):
                raise ValueError(
                    f"a template of {name} has under {MIN_TEMPLATE_LENGTH} letters"
                )
            postings += zip(
                hashes,
                [template_id] * len(hashes),
                self.templates[template_id].word_at(offsets),
            )
        self.hashes, self.owners, self.words = (
            np.array(sorted(postings), np.int64).reshape(-1, 3).T
        )
        self.needed = np.ceil(MIN_CANDIDATE_OVERLAP * np.bincount(self.owners))

    def winnow(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's winnowed fingerprints and their start offsets."""
        code_points = self.folded.take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
        )
        offsets = np.flatnonzero(code_points)
        hashes = code_points[offsets]
        for step in DOUBLING_STEPS:
            mixed = hashes[:-step] * _HASH_MULTIPLIER
            hashes = (mixed ^ (mixed >> 15)) + hashes[step:]
        window_minima = (hashes * _HASH_MULTIPLIER).astype(np.int64) << 31 | offsets[
            : len(hashes)
        ]
        for step in DOUBLING_STEPS:
            window_minima = np.minimum(window_minima[:-step], window_minima[step:])
        unique_minima = window_minima[np.diff(window_minima, prepend=-1) != 0]
        return unique_minima >> 31, unique_minima & (2**31 - 1)

    def matches(self, text: str) -> list[LicenseMatch]:
        """Return the license matches in the text, resolving overlaps by alignment score."""
        hashes, offsets = self.winnow(text)
        hits, postings = expand_ranges(
            *(np.searchsorted(self.hashes, hashes + n) for n in (0, 1))
        )
        hit_counts = np.bincount(
            self.owners[np.unique(postings)], minlength=len(self.needed)
        )
        candidates = np.flatnonzero(hit_counts >= self.needed)
        if not len(candidates):
            return []

        tokenized, alignments = _Wording(text), []
        diagonals = tokenized.word_at(offsets[hits]) - self.words[postings]
        for template_id in candidates:
            template_diagonals = np.sort(
                diagonals[self.owners[postings] == template_id]
            )
            alignments += [
                (-score, template_id, indices)
                for score, indices in self._alignments(
                    template_id, tokenized, template_diagonals
                )
            ]
        is_covered = np.zeros(len(tokenized.words), bool)
        matches = []
        for _, template_id, positions in sorted(alignments):
            if not is_covered[positions[0] : positions[-1] + 1].any():
                is_covered[positions[0] : positions[-1] + 1] = True
                name = self.licenses[template_id]
                spans = tokenized.spans(positions)
                coverage = len(positions) / len(self.templates[template_id].words)
                matches.append(
                    LicenseMatch(name, coverage, spans[0][0], spans[-1][1], spans)
                )
        return sorted(matches, key=lambda match: match.start)

    def _alignments(
        self, template_id: int, text: "_Wording", diagonals: np.ndarray
    ) -> Iterator[tuple[int, list[int]]]:
        """Align a template at each start offset that has enough fingerprint hits within the band."""
        template = self.templates[template_id].words
        band = min(max(len(template) // 3, 1), MAX_ALIGNMENT_BAND)
        required_coverage = (
            self.min_coverage if len(template) >= MIN_FUZZY_MATCH_LENGTH else 1
        )
        visited = set()
        for diagonal, _ in Counter(diagonals.tolist()).most_common():
            low, high = np.searchsorted(
                diagonals, [diagonal - band, diagonal + band + 1]
            )
            if diagonal not in visited and high - low >= self.needed[template_id]:
                visited.update(range(diagonal - band // 2, diagonal + band // 2 + 1))
                score, positions = align(template, text.words, diagonal, band)
                if positions and len(positions) / len(template) >= required_coverage:
                    yield score, positions


def align(
    template: list[str], text: list[str], diagonal: int, band: int
) -> tuple[int, list[int]]:
    """Find the best local alignment with template word i within ``band`` of text word i + diagonal.

    Returns the alignment score and the positions of the matched words in the text.
    """
    empty_cell = (0, ())
    best, previous_row = empty_cell, {}
    for i, word in enumerate(template):
        current_row, band_center = {}, i + diagonal
        for position in range(
            max(band_center - band, 0), min(band_center + band + 1, len(text))
        ):
            score, path = previous_row.get(position - 1, empty_cell)
            if text[position] == word:
                cell = (score + MATCH, (position, path))
            else:
                cell = (score + MISMATCH, path)
            for score, path in (
                previous_row.get(position, empty_cell),
                current_row.get(position - 1, empty_cell),
            ):
                if score + GAP > cell[0]:
                    cell = (score + GAP, path)
            if cell[0] > 0:
                current_row[position] = cell
                best = cell if cell[0] > best[0] else best
        previous_row = current_row
    positions, path = [], best[1]
    while path:
        position, path = path
        positions.append(position)
    return best[0], positions[::-1]


class _Wording:
    """Text tokenized into lowercase words with their character offsets."""

    def __init__(self, text: str):
        word_spans = [match.span() for match in _WORD_PATTERN.finditer(text)]
        self.words = [text[start:end].lower() for start, end in word_spans]
        self._starts, self._ends = np.array(word_spans, np.int64).reshape(-1, 2).T

    def word_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, offsets, side="right") - 1

    def spans(self, positions: list[int]) -> list[tuple[int, int]]:
        runs = np.split(positions, np.flatnonzero(np.diff(positions) > 1) + 1)
        return [(int(self._starts[run[0]]), int(self._ends[run[-1]])) for run in runs]
