"""Exact token counts, including for documents too large to encode in a single call.

Oversized documents are split into overlapping chunks, which are encoded with offsets across the
cluster. Near its boundaries a chunk may tokenize differently from the full text, but adjacent
chunks quickly realign, which a shared unit confirms (see
:class:`~tillhouse.llm.vocabulary.Vocabulary`). Their counts are merged at that unit. If any overlap
has no shared unit, the document is retried with wider overlaps.
"""

from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_and,
    col,
    count,
    get,
    lead,
    length,
    lit,
    map_keys,
    octet_length,
    posexplode_outer,
    shiftright,
    size,
    when,
)

from tillhouse.llm.blocks import apply_row_udf
from tillhouse.llm.texts import row_key, text_or_empty
from tillhouse.llm.vocabulary import broadcast_vocabulary
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import found_in, lookup
from tillhouse.sources.scratch import Scratch

WIDENING_FACTOR = 8
# An overlap must not fall entirely inside a special token such as <|endoftext|>.
MIN_OVERLAP = 32


def count_tokens(
    docs_df: DataFrame,
    tokenizer: str,
    chunk_chars: int = 2**15,
    overlap_chars: int = 2**8,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each input row.

    The count matches the tokenizer library's result for the full text, regardless of chunk size.
    Null or empty text has zero bytes and zero tokens. Null and duplicate ids are supported.
    """
    if not MIN_OVERLAP <= overlap_chars <= chunk_chars:
        raise ValueError(
            f"the overlap must be between {MIN_OVERLAP} and the size of a chunk"
        )
    vocabulary = broadcast_vocabulary(docs_df.sparkSession, tokenizer)
    scratch = Scratch(docs_df.sparkSession)
    text = text_or_empty()
    is_oversized = length(text) > chunk_chars + overlap_chars
    token_count = apply_row_udf(
        lambda full_text: len(vocabulary.value.ids(full_text)),
        "bigint",
        when(~is_oversized, text),
    )
    staged_df = scratch.save(
        docs_df.select(
            row_key().alias("key"),
            octet_length(text).cast("bigint").alias("n_bytes"),
            token_count.alias("n_tokens"),
            when(is_oversized, text).alias("text"),
        )
    )
    result_dfs = [
        staged_df.filter("n_tokens IS NOT NULL").withColumn(
            "n_chunks", lit(1).cast("bigint")
        )
    ]
    pending_df = oversized_df = staged_df.filter("n_tokens IS NULL").drop("n_tokens")
    while not pending_df.isEmpty():
        merged_df = scratch.save(
            _merge_chunk_counts(
                _encode_document_chunks(
                    pending_df, vocabulary, chunk_chars, overlap_chars
                )
            )
        )
        result_dfs.append(lookup(oversized_df, merged_df.filter("aligned"), "key"))
        pending_df = found_in(oversized_df, merged_df.filter("NOT aligned"), "key")
        overlap_chars *= WIDENING_FACTOR
        chunk_chars = max(chunk_chars, overlap_chars)
    return union_by_name(
        df.select("key.doc_id", "n_bytes", "n_tokens", "n_chunks") for df in result_dfs
    )


def _encode_document_chunks(
    docs_df: DataFrame, vocabulary: Broadcast, step: int, overlap: int
) -> DataFrame:
    """Return one encoded row per chunk. Deduplicating chunks also distributes them across tasks."""

    def split_into_chunks(text: str) -> list[str]:
        starts = range(0, max(len(text) - overlap, 1), step)
        return [text[start : start + step + overlap] for start in starts]

    exploded_chunks = posexplode_outer(
        apply_row_udf(split_into_chunks, "array<string>", col("text"))
    )
    chunks_df = docs_df.select(
        "key", exploded_chunks.alias("number", "chunk")
    ).distinct()
    encoded = apply_row_udf(
        partial(_encode_chunk, vocabulary=vocabulary, step=step, overlap=overlap),
        "n_tokens bigint, head map<bigint, bigint>, tail map<bigint, bigint>",
        col("chunk"),
    )
    return chunks_df.withColumn("encoded", encoded).select("key", "number", "encoded.*")


def _encode_chunk(
    chunk: str, vocabulary: Broadcast, step: int, overlap: int
) -> tuple[int, dict[int, int], dict[int, int]]:
    """Return the token count and, per overlap, a map of relative unit spans to token offsets."""
    n_tokens, head, tail = 0, {}, {}
    for start, end, n_unit_tokens in vocabulary.value.units(chunk):
        if 0 < start < end < overlap:
            head[start << 32 | end] = n_tokens
        elif step < start < end < step + overlap:
            tail[(start - step) << 32 | (end - step)] = n_tokens
        n_tokens += n_unit_tokens
    return n_tokens, head, tail


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Aggregate ``n_tokens`` per document; the count is valid only if all chunks are ``aligned``.

    Each overlap contributes the left chunk's token count before the shared unit, minus the right
    chunk's count before it. The last chunk contributes its full token count.
    """
    next_head = lead("head").over(Window.partitionBy("key").orderBy("number"))
    shared_units = array_intersect(map_keys("tail"), map_keys("following"))
    merge_unit = get(shared_units, shiftright(size(shared_units), 1))
    contribution = when(col("following").isNull(), col("n_tokens")).otherwise(
        col("tail")[merge_unit] - col("following")[merge_unit]
    )
    contributions_df = chunks_df.withColumn("following", next_head).select(
        "key", contribution.alias("share")
    )
    return contributions_df.groupBy("key").agg(
        bool_and(col("share").isNotNull()).alias("aligned"),
        F.sum("share").alias("n_tokens"),
        count("*").alias("n_chunks"),
    )
