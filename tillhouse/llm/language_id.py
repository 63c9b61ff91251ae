"""Word-based language identification with backoff to character n-grams.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word
gets the mean score of its known n-grams, at the longest length with any (Jauhiainen et al. 2016).
The predicted language is the one with the highest total score over all words in the text.
"""

from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    concat,
    explode,
    format_string,
    lit,
    log,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.llm.blocks import expand_ranges, apply_block_udf, apply_row_udf
from tillhouse.llm.texts import text_or_empty
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Scratch

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
# Sentinel ``length`` value for whole-word features.
WHOLE_WORD = 0
# A feature unseen in a language is scored as if it had this count in the largest sample.
SMOOTHING_PSEUDOCOUNT = 0.1

_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def train_language_model(
    labelled_docs: DataFrame, sample_bytes: int = 16 * 2**20
) -> DataFrame:
    """Train on ``text`` and ``lang``, returning a model table of (length, feature, lang, gain).

    The gain is a feature's log frequency relative to an unseen feature. The ``sample_bytes`` budget
    is split equally across languages. Distinct texts are sampled whole, in hash order, until each
    language's quota is filled, and all their words are kept. This bounds the model size regardless
    of corpus size. Rows with no language label or no letters are skipped.
    """
    scratch = Scratch(labelled_docs.sparkSession)
    word_col = explode(
        apply_row_udf(_extract_words, "array<string>", col("text"))
    ).alias("feature")
    sample = _sample_per_language(labelled_docs, sample_bytes, scratch)
    word_counts = scratch.save(
        sample.select("lang", word_col).groupBy("lang", "feature").count()
    )

    padded = concat(lit(" "), "feature", lit(" "))
    pattern = format_string("(?=(.{%d})).", "length")
    ngram_counts = (
        word_counts.withColumn(
            "length", explode(sequence(lit(1), lit(MAX_NGRAM_LENGTH)))
        )
        .withColumn("feature", explode(regexp_extract_all(padded, pattern, 1)))
        .where(col("feature") != " ")
        .groupBy("lang", "length", "feature")
        .agg(F.sum("count").alias("count"))
    )
    counts = scratch.save(
        union_by_name([word_counts.withColumn("length", lit(WHOLE_WORD)), ngram_counts])
    )
    totals = counts.groupBy("lang", "length").agg(F.sum("count").alias("total"))
    totals = totals.withColumn(
        "largest", F.max("total").over(Window.partitionBy("length"))
    )
    gain = log(col("count") / col("total") / (SMOOTHING_PSEUDOCOUNT / col("largest")))
    return lookup(counts, totals, ["lang", "length"]).select(
        "length", "feature", "lang", gain.cast("float").alias("gain")
    )


def identify_language(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``language`` struct of ``lang`` and ``score`` (0 to 1), predicted from the text alone.

    The score is the language's probability, temperature-scaled because words are not independent.
    Ties go to the language that sorts first. If the text is null or has no letters, or the model is
    empty, the result is ``und`` with score 0.
    """
    scorer = docs.sparkSession.sparkContext.broadcast(_LanguageScorer(model.toArrow()))
    language = apply_block_udf(
        lambda texts: scorer.value(texts), "lang string, score double", text_or_empty()
    )
    return docs.withColumn("language", language)


def _extract_words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _sample_per_language(
    labelled_docs: DataFrame, sample_bytes: int, scratch: Scratch
) -> DataFrame:
    """Downsample each language to about twice its quota before shuffling, then trim to quota."""
    hash_fraction = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    valid_docs = (
        labelled_docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
        .where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .withColumns({"draw": hash_fraction, "bytes": octet_length("text")})
    )
    language_stats = scratch.save(
        valid_docs.groupBy("lang").agg(
            approx_count_distinct("draw").alias("texts"),
            avg("bytes").alias("mean_bytes"),
        )
    )
    quota_bytes = sample_bytes / max(language_stats.count(), 1)
    # Oversample by a fixed margin so a language with a few very large texts is not missed by chance.
    sampling_rate = (2 * quota_bytes / col("mean_bytes") + 30) / col("texts")
    sampled = lookup(valid_docs, language_stats, "lang").where(
        col("draw") < sampling_rate
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("lang").orderBy("draw"))
    deduplicated = (
        sampled.select(*valid_docs.columns)
        .distinct()
        .withColumn("so_far", cumulative_bytes)
    )
    return deduplicated.where(col("so_far") - col("bytes") < quota_bytes)


class _LanguageScorer:
    """Scorer that stores the model as a sparse feature-by-language matrix."""

    def __init__(self, model: pa.Table):
        model = model.sort_by(
            [(name, "ascending") for name in ("length", "feature", "lang")]
        )
        self.languages = sorted(model["lang"].unique().to_pylist())
        self.columns = pc.index_in(
            model["lang"], pa.array(self.languages, pa.string())
        ).to_numpy()
        self.gains = model["gain"].to_numpy()
        groups = model.group_by(["length", "feature"]).aggregate([("gain", "count")])
        self.features = groups.sort_by(
            [("length", "ascending"), ("feature", "ascending")]
        )
        self.row_starts = np.append(
            0, np.cumsum(self.features["gain_count"].to_numpy())
        )

    @cached_property
    def _rows(self) -> list[dict[str, int]]:
        rows = [{} for _ in range(MAX_NGRAM_LENGTH + 1)]
        keys = zip(
            self.features["length"].to_pylist(), self.features["feature"].to_pylist()
        )
        for row, (length, feature) in enumerate(keys):
            rows[length][feature] = row
        return rows

    def __call__(self, texts: list[str]) -> list[tuple[str, float]]:
        words_by_text = [_extract_words(text) for text in texts]
        word_ids, unique_words = pd.factorize(
            np.fromiter(chain.from_iterable(words_by_text), object)
        )
        word_scores = self._score(unique_words)
        end_offsets = np.cumsum([len(words) for words in words_by_text])
        return [
            self._verdict(word_scores, ids)
            for ids in np.split(word_ids, end_offsets[:-1])
        ]

    def _verdict(
        self, word_scores: np.ndarray, word_ids: np.ndarray
    ) -> tuple[str, float]:
        if not len(word_ids) or not self.languages:
            return UNDETERMINED, 0.0
        logits = word_scores[word_ids].sum(axis=0) / np.sqrt(len(word_ids))
        return self.languages[logits.argmax()], float(
            1 / np.exp(logits - logits.max()).sum()
        )

    def _score(self, words: np.ndarray) -> np.ndarray:
        """Return the mean feature gain for each word and language."""
        feature_rows = [self._back_off(word) for word in words]
        counts = np.fromiter(map(len, feature_rows), np.int64)
        rows = np.fromiter(chain.from_iterable(feature_rows), np.int64)
        feature_indices, entry_indices = expand_ranges(
            self.row_starts[rows], self.row_starts[rows + 1]
        )
        word_ids = np.repeat(np.arange(len(words)), counts)[feature_indices]
        scores = np.zeros((len(words), len(self.languages)))
        np.add.at(
            scores,
            (word_ids, self.columns[entry_indices]),
            self.gains[entry_indices] / counts[word_ids],
        )
        return scores

    def _back_off(self, word: str) -> list[int]:
        """Return the word's matrix row, falling back to the rows of its longest known n-grams."""
        if word in self._rows[WHOLE_WORD]:
            return [self._rows[WHOLE_WORD][word]]
        padded = f" {word} "
        for length in range(MAX_NGRAM_LENGTH, 0, -1):
            vocabulary = self._rows[length]
            ngrams = [
                padded[start : start + length]
                for start in range(len(padded) - length + 1)
            ]
            if rows := [vocabulary[ngram] for ngram in ngrams if ngram in vocabulary]:
                return rows
        return []
