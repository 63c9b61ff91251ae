"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.blocks import apply_row_udf
from tillhouse.llm.packing_plan import PackingPlan, plan_sequences
from tillhouse.llm.texts import text_or_empty
from tillhouse.llm.vocabulary import broadcast_vocabulary
from tillhouse.llm.word_encoder import serialize_token_ids
from tillhouse.operators.numbering import assign_sequential_ids
from tillhouse.sources.scratch import Scratch

DEFAULT_SEQUENCE_LENGTH = 2048
TOKEN_ID_BYTES = 4

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "each",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split every ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``
    (little-endian uint32). Null or empty text yields a single piece holding only the EOS token.
    Every row is processed independently, even if its id is null or duplicated.

    Set ``word_by_word`` for a .json tokenizer that splits on whitespace and discards it. This
    produces the same token ids several times faster.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer)

    def encode_pieces(text: bytes) -> list[bytes]:
        if word_by_word:
            ids = vocabulary.value.by_words.encode(text)
        else:
            ids = serialize_token_ids(vocabulary.value.ids(text.decode()))
        ids += serialize_token_ids([eos_token_id])
        max_bytes = capacity * TOKEN_ID_BYTES
        return [
            ids[start : start + max_bytes] for start in range(0, len(ids), max_bytes)
        ]

    pieces = posexplode_outer(
        apply_row_udf(encode_pieces, "array<binary>", text_or_empty().cast("binary"))
    )
    return docs.select("doc_id", pieces.alias("piece", "ids")).select(
        *("doc_id", "piece"),
        (col("piece").cast("bigint") * capacity).alias("start"),
        floor(octet_length("ids") / TOKEN_ID_BYTES).alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Add a zero-based, gapless ``sequence_id`` and ``offset`` to pieces with a ``length`` column.

    Only the length histogram is collected to the driver, and only the resulting plan is broadcast;
    both are bounded by the capacity. Pieces are ranked by length and then content using range
    partitioning, which avoids skew by spreading a frequent length across many tasks. Ties between
    identical pieces are broken arbitrarily.
    """
    spark = pieces.sparkSession
    scratch = Scratch(pieces.sparkSession)
    staged = scratch.save(pieces)
    staged = staged.select(col("length").cast("bigint"), struct("*").alias("piece"))
    plan = plan_sequences(dict(staged.groupBy("length").count().collect()), capacity)
    schema = pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    slots = spark.createDataFrame(
        pa.Table.from_pylist(list(_iter_plan_slots(plan)), schema)
    )

    hashed = staged.withColumn("content", xxhash64("piece"))
    with_row_id = hashed.withColumn("copy", monotonically_increasing_id())
    ranked = assign_sequential_ids(
        with_row_id, "rank", scratch, -1, order=("length", "content", "copy")
    ).rows
    rank_in_slot = col("rank") - col("first_rank")
    per_sequence = col("each")
    return (
        ranked.join(broadcast(slots), "length")
        .filter((rank_in_slot >= 0) & (rank_in_slot < col("n_pieces")))
        .select(
            col("piece")
            .withField(
                "sequence_id",
                col("first_sequence") + floor(rank_in_slot / per_sequence),
            )
            .withField(
                "offset",
                col("first_offset") + rank_in_slot % per_sequence * col("length"),
            )
            .alias("piece")
        )
        .select("piece.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and piece start ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.withColumns({"ids": ids, "offsets": col("pieces.offset")}).drop(
        "pieces"
    )


def _iter_plan_slots(plan: PackingPlan) -> Iterator[dict[str, int]]:
    """Yield slots that map a range of piece ranks to a range of sequences.

    A slot holds ``n_pieces`` pieces of the same length, with ``each`` pieces per sequence.
    """
    slots, sequence_id = [], 0
    for lengths, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            slots.append(
                (length, n_sequences * per_sequence, per_sequence, sequence_id, offset)
            )
            offset += length * per_sequence
        sequence_id += n_sequences
    rank = 0
    for length, n_pieces, *placement in sorted(slots):
        yield dict(zip(_SLOT_COLUMNS, (length, rank, n_pieces, *placement)))
        rank += n_pieces
