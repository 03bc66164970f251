"""Pack tokenized documents into training sequences, splitting only those that exceed capacity."""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from waybill.llm.arrays import split_bytes, sizes_to_offsets, concat_ranges
from waybill.llm.corpus import select_document_texts, sanitize_utf8
from waybill.llm.packing_plan import Pattern, plan_sequences
from waybill.llm.tasks import Columns, map_slices
from waybill.llm.token_ids import Encoder
from waybill.scratch import materialize
from waybill.session import get_shuffle_partitions

SEQUENCE_CAPACITY = 1024

_SALT_BUCKETS_PER_TASK = 2
_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("of_length", "first", "end", "each", "sequence", "after")
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenize each document, append eos_id, and split it only if it exceeds capacity.

    Returns doc_id, the zero-based ``piece`` index, its start and length in tokens, and the token
    ``ids`` as little-endian 32-bit integers. Only a document's first piece can be shorter than
    capacity.

    Null or empty text produces only eos_id, and long texts are not truncated. Rows with a null
    doc_id are dropped, and duplicate doc_ids resolve to the maximum text. Other columns are
    ignored, and empty input returns an empty result.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))

    def tokenize(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        rows = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = token_counts[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
        lengths = np.minimum(ends, capacity)
        id_bytes = split_bytes(
            ids.astype("<u4", copy=False).view(np.uint8), 4 * sizes_to_offsets(lengths)
        )
        return (
            batch["doc_id"].take(rows),
            piece_indices,
            ends - lengths,
            lengths,
            id_bytes,
        )

    texts = select_document_texts(docs).withColumn("text", sanitize_utf8("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(texts, tokenize, schema)


def _generate_slots(patterns: Sequence[Pattern]) -> Iterator[tuple]:
    """Yield _SLOT_SCHEMA rows that map a piece length and rank range to sequence positions."""
    sequence_id, next_rank = 0, Counter()
    for lengths, copies in patterns:
        offset = 0
        for length, group in groupby(lengths):
            count = len(list(group))
            yield length, next_rank[length], next_rank[
                length
            ] + count * copies, count, sequence_id, offset
            next_rank[length] += count * copies
            offset += count * length
        sequence_id += copies


def _rank_pieces(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, salting the partition key to avoid skew."""
    num_salts = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(pieces.sparkSession)
    pieces = pieces.withColumn(
        "lane", pmod(xxhash64("row.doc_id", "row.piece"), lit(num_salts))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        pieces.groupBy("length", "lane").count().withColumn("earlier", rank_offset)
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    # Apply the window first so the join reuses its partitioning and pieces are shuffled only once.
    numbered = pieces.withColumn("place", row_number().over(bucket_window))
    ranked = numbered.join(bucket_offsets, ["length", "lane"])
    return ranked.selectExpr("row", "length", "earlier + place - 1 AS rank")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a zero-based sequence_id and an ``offset``, with no gaps between pieces.

    ``pieces`` must have doc_id, piece and length columns. Only the length histogram is collected
    to the driver. Pieces of equal length are ordered deterministically based on doc_id and piece.

    Both new columns are null if length is null, below 1 or above capacity. Duplicate rows are
    packed separately, other columns pass through, and empty input returns an empty result.
    """
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    wrapped = materialize(pieces).select(
        struct("*").alias("row"), length.alias("length")
    )
    counts = dict(wrapped.filter("length > 0").groupBy("length").count().collect())
    slots = [
        dict(zip(_SLOT_SCHEMA.names, slot))
        for slot in _generate_slots(plan_sequences(counts, capacity))
    ]
    # Safe to broadcast: each pattern nearly exhausts one length, so capacity bounds the plan size.
    plan = broadcast(
        pieces.sparkSession.createDataFrame(pa.Table.from_pylist(slots, _SLOT_SCHEMA))
    )
    join_condition = expr("length = of_length AND rank >= first AND rank < end")
    row = col("row").withField(
        "sequence_id", expr("sequence + (rank - first) DIV each")
    )
    row = row.withField("offset", expr("after + (rank - first) % each * length"))
    return (
        _rank_pieces(wrapped)
        .join(plan, join_condition, "left")
        .select(inline(array(row)))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``ids``, doc_ids and offsets."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
