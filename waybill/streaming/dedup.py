"""Streaming deduplication of redelivered messages."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    isnull,
    spark_partition_id,
)
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.times import format_interval
from waybill.operators.messages import flatten_messages
from waybill.schemas import INT, RECORD_KEY, TEXT, build_schema
from waybill.storage.tables import BatchTable
from waybill.streaming.runner import EVERY_FIVE_MINUTES, Interval, for_each_update

SEEN_KEYS_SCHEMA = build_schema(
    order_id=TEXT, order_item_id=INT, payment_sequential=INT, ack_id=TEXT
)
# Number of salt buckets that a key's duplicates are spread over in the first deduplication pass.
NUM_SALT_BUCKETS = 64


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], within_watermark: bool = False
) -> DataFrame:
    """Keep the first row per key, retaining state indefinitely or only within the watermark.

    Streaming deduplication has no map-side combine, so rows are first deduplicated on a salted key.
    At most NUM_SALT_BUCKETS rows per key ever reach the task that owns that key.
    """

    def drop_duplicates(df: DataFrame, columns: list[str]) -> DataFrame:
        dedup_fn = (
            df.dropDuplicatesWithinWatermark if within_watermark else df.dropDuplicates
        )
        return dedup_fn(columns)

    salted_df = stream_df.withColumn("_salt", spark_partition_id() % NUM_SALT_BUCKETS)
    return drop_duplicates(
        drop_duplicates(salted_df, [*keys, "_salt"]).drop("_salt"), list(keys)
    )


def extract_message_keys(envelopes: DataFrame) -> DataFrame:
    """Return the record key, ack_id and publish_time of each message with a parseable key."""
    valid_df = flatten_messages(envelopes, RECORD_KEY).filter(isnull("reason"))
    return valid_df.select(*RECORD_KEY, "ack_id", "publish_time")


def start_dedup_query(
    envelopes: DataFrame,
    output_table: BatchTable,
    checkpoint: str,
    interval: Interval = EVERY_FIVE_MINUTES,
) -> StreamingQuery:
    """Append each record key to ``output_table`` when first seen, however late duplicates arrive.

    Keys are never evicted, so each is stored only once, in the state of an aggregation that
    combines duplicates before the shuffle. A key is new if all its messages are from one
    micro-batch.
    """
    batch_time = col("batch_time")
    keys_df = (
        extract_message_keys(envelopes)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*RECORD_KEY)
        .agg(
            F.min("ack_id").alias("ack_id"),
            (F.min(batch_time) == F.max(batch_time)).alias("new"),
        )
    )
    return for_each_update(
        keys_df.filter("new"), output_table.append, checkpoint, interval
    )


def dedup_within(
    envelopes: DataFrame, span: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return a stream of record keys, deduplicated within a publish-time watermark of ``span``.

    State is bounded to about two spans of keys. The trade-off is that a message is dropped if it
    has no publish time or arrives more than ``span`` late, and a duplicate published after the
    span may be emitted again.
    """
    keys_df = extract_message_keys(envelopes).filter(isnotnull("publish_time"))
    watermarked_df = keys_df.withWatermark("publish_time", format_interval(span))
    return deduplicate_stream(watermarked_df, RECORD_KEY, within_watermark=True)
