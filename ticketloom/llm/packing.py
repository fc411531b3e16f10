"""Pack tokenized documents into fixed-length training sequences with little padding and no unnecessary splits."""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ticketloom.llm.documents import map_batches, texts
from ticketloom.llm.packing_plan import Pattern, plan_sequences
from ticketloom.llm.tokenizing import ID_BYTES, TokenizerFile
from ticketloom.sources.tables import create_local_df
from ticketloom.sources.workspace import materialize

PIECES_PER_SHARD = 256
MAX_SHARDS = 4096
PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)
SLOT_TYPES = dict.fromkeys(
    ["slot_length", "first_rank", "repeats", "first_sequence", "offset"], "bigint"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Assign each document piece to a position in a sequence of at most ``capacity`` tokens.

    Each document is tokenized and terminated with ``eos_token_id``. Only documents that exceed the capacity are split,
    into full-length pieces and a remainder. Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``
    per piece, with contiguous offsets. ``with_ids`` adds the token ``ids`` required by ``assemble_sequences``.

    Only the length histogram is collected to the driver. ``plan_sequences`` turns it into patterns with repeat counts,
    and the n-th piece of a given length is assigned to the n-th slot of that length. Pieces of equal length are
    ordered by their identifiers, so the result does not depend on partitioning.

    A null or empty text yields one piece containing only ``eos_token_id``, and empty input returns no rows. Rows with
    a null id are dropped, repeated ids are deduplicated, and other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile(spark, tokenizer_file)
    pieces = materialize(
        _split_into_pieces(texts(docs), tokenizer, capacity, eos_token_id, with_ids),
        "pieces",
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    fitted_patterns, residual_patterns = plan_sequences(histogram)

    repeat_index = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("slot_length"))
        & (repeat_index >= 0)
        & (repeat_index < col("repeats"))
    )
    packed_pieces = _rank_within_length(pieces, histogram).join(
        broadcast(_slots(spark, fitted_patterns + residual_patterns)), join_condition
    )
    sequence_id = (col("first_sequence") + repeat_index).alias("sequence_id")
    return packed_pieces.select(
        *PIECE_SCHEMA.names, sequence_id, "offset", *["ids"] * with_ids
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build unpadded ``sequence_id, input_ids, doc_ids, offsets`` rows from pieces packed with ``with_ids=True``.

    The offsets tell a trainer where to reset attention masks and position ids.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS input_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _split_into_pieces(
    text_df: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int,
    eos_token_id: int,
    with_ids: bool,
) -> DataFrame:
    schema = (
        PIECE_SCHEMA.append(pa.field("ids", pa.list_(pa.int32())))
        if with_ids
        else PIECE_SCHEMA
    )
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode, rows = encode or tokenizer.open(), []
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"]).to_pylist()
            ):
                token_ids = np.frombuffer(encoded + eos_bytes, "<i4")
                for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
                    piece_tokens = token_ids[start : start + capacity]
                    rows.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_tokens),
                            zlib.crc32(piece_tokens),
                            piece_tokens,
                        )
                    )
            yield pa.record_batch(list(zip(*rows))[: len(schema)], schema=schema)

    return map_batches(text_df, tokenize_and_split, from_arrow_schema(schema))


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank pieces of each length from 0. Frequent lengths are ranked per shard and offset by cumulative shard sizes."""
    shards_per_length = np.minimum(
        histogram // PIECES_PER_SHARD + 1, MAX_SHARDS
    ).tolist()
    shard_counts = create_local_df(
        pieces.sparkSession,
        enumerate(shards_per_length),
        {"length": "bigint", "shards": "bigint"},
    )
    sharded = pieces.join(broadcast(shard_counts), "length")
    sharded = sharded.withColumn(
        "shard", pmod(xxhash64("doc_id", "piece"), col("shards"))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", preceding_count.alias("before"))
    )
    rank_in_shard = (
        row_number().over(
            Window.partitionBy("length", "shard").orderBy("doc_id", "piece")
        )
        - 1
    )
    return sharded.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", col("before") + rank_in_shard
    )


def _slots(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Return one row per pattern slot with its range of piece ranks. The row count is bounded by the capacity alone."""
    rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for lengths, repeats in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, next_rank[length], repeats, next_sequence_id, offset))
            next_rank[length] += repeats
            offset += length
        next_sequence_id += repeats
    return create_local_df(spark, rows, SLOT_TYPES)
