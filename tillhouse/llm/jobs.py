"""Jobs that run each operator on a full table in a corpus folder and return auditable results.

The folder contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and, for jobs that
need them, ``labels.parquet`` (doc_id, quality), ``benchmark.parquet`` (item_id, text) and
``pages.parquet`` (page_id, url).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tillhouse.llm.decontamination import SearchConfig, find_contamination
from tillhouse.llm.language_id import identify_language, train_language_model
from tillhouse.llm.license_scan import scan_licenses
from tillhouse.llm.packing import (
    DEFAULT_SEQUENCE_LENGTH,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.secret_scan import BASE_PATTERNS, scan_secrets
from tillhouse.llm.simhash_dedup import group_near_duplicates
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.texts import row_key, words
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.url_filter import filter_urls, train_url_classifier
from tillhouse.operators.joins import lookup

COUNTING_TOKENIZER = "piece_bpe_32k.model"
# This tokenizer splits on whitespace and discards it, so words can be encoded independently.
PACKING_TOKENIZER = "word_bpe_49k.json"


class Corpus:
    """Reader for the Parquet tables in a corpus folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def __getitem__(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, corpus_dir: str, labelled_urls: str) -> DataFrame:
    """Classify pages as allowed or blocked, training on a Parquet table of (url, blocked)."""
    classifier = train_url_classifier(spark.read.parquet(labelled_urls))
    return filter_urls(Corpus(spark, corpus_dir)["pages"], classifier)


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter from training to measure accuracy."""
    docs = Corpus(spark, corpus_dir)["documents"]
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    return identify_language(
        docs, train_language_model(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )


def license_report(
    spark: SparkSession, corpus_dir: str, min_coverage: float = 0.8
) -> DataFrame:
    """Report the licenses detected in each document, with the highest coverage and match spans."""
    scanned = scan_licenses(
        Corpus(spark, corpus_dir)["documents"], min_coverage=min_coverage
    )
    return scanned.select(
        "doc_id",
        size("licenses").cast("bigint").alias("n_notices"),
        array_join(sort_array(array_distinct("licenses.license")), ",").alias(
            "licenses"
        ),
        array_max("licenses.coverage").alias("coverage"),
        _format_spans(col("licenses"), "license").alias("spans"),
    )


def repeated_passage_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    deduplicated = remove_repeated_passages(Corpus(spark, corpus_dir)["documents"])
    return deduplicated.withColumn("kept", words(col("text"))).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def secret_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    return scan_secrets(Corpus(spark, corpus_dir)["documents"]).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        sha2(_format_spans(filter_by_kind(*BASE_PATTERNS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind").alias("spans"),
    )


def near_duplicate_groups(
    spark: SparkSession, corpus_dir: str, radius: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = group_near_duplicates(
        Corpus(spark, corpus_dir)["documents"], radius=radius
    )
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def token_report(
    spark: SparkSession,
    corpus_dir: str,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(Corpus(spark, corpus_dir)["documents"], tokenizer)
    is_over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", is_over_limit, "n_chunks")


def contamination_report(
    spark: SparkSession,
    corpus_dir: str,
    min_similarity: float = SearchConfig.min_similarity,
) -> DataFrame:
    """Report whether each document contains benchmark items, with the span of the best match."""
    corpus = Corpus(spark, corpus_dir)
    docs = corpus["documents"]
    matches = find_contamination(
        docs, corpus["benchmark"], SearchConfig(min_similarity=min_similarity)
    )
    match = struct(
        (-col("similarity")).alias("loss"), "item_id", "start_word", "end_word"
    )
    match_summary = matches.groupBy("key").agg(
        count("*").alias("n_items"), F.min(match).alias("best")
    )
    return lookup(
        docs.select(row_key().alias("key")), match_summary, "key", "left"
    ).select(
        "key.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce(-col("best.loss"), lit(0.0)).alias("similarity"),
        *("best.item_id", "best.start_word", "best.end_word"),
    )


def packing_layout(
    spark: SparkSession, corpus_dir: str, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each document piece a position in a training sequence."""
    return build_packing_layout(Corpus(spark, corpus_dir)["documents"], capacity)


def training_sequences(
    spark: SparkSession, corpus_dir: str, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Pack documents into training sequences and return the token ids of each sequence."""
    return assemble_sequences(
        pack_pieces(
            _tokenize_for_packing(Corpus(spark, corpus_dir)["documents"], capacity),
            capacity,
        )
    )


def quality_report(
    spark: SparkSession,
    corpus_dir: str,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
) -> DataFrame:
    """Report each document's quality signals and whether it passes the calibrated rules."""
    corpus = Corpus(spark, corpus_dir)
    evaluated = apply_quality_rules(
        corpus["documents"],
        corpus["labels"],
        stratum=stratum,
        max_false_rejection=max_false_rejection,
    )
    signal_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "document.doc_id",
        *(f"signals.{name}" for name in signal_names),
        *("base_failed", "kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def build_packing_layout(
    docs: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Return the packed document pieces, with token ids replaced by a checksum."""
    pieces = _tokenize_for_packing(docs, capacity).withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(pieces.drop("ids"), capacity)


def _tokenize_for_packing(docs: DataFrame, capacity: int) -> DataFrame:
    return tokenize_and_split(docs, PACKING_TOKENIZER, capacity, word_by_word=True)


def _format_spans(findings: Column, label_field: str) -> Column:
    """Format findings as comma-separated ``label:start:end`` entries."""
    spans = transform(
        findings,
        lambda finding: concat_ws(
            ":", finding[label_field], finding.start, finding.end
        ),
    )
    return array_join(spans, ",")
