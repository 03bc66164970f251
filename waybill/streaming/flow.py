"""The order pipeline as three streams: log to topic, topic to landing, landing to curated store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waybill.folder import Folder
from waybill.jobs.land import Landing, append_landing
from waybill.operators.curation import curate_orders
from waybill.operators.messages import log_sort_order, flatten_messages
from waybill.operators.rejects import split_invalid
from waybill.schemas import RECORD_KEY
from waybill.scratch import cached
from waybill.sources.topic import BrokerTopic, Topic
from waybill.storage.sinks import AppendOnlyStore, CuratedStore
from waybill.storage.tables import BatchTable
from waybill.streaming.runner import (
    AVAILABLE_NOW,
    EVERY_FIVE_MINUTES,
    Interval,
    for_each_batch,
)


def stream_to_topic(
    log_df: DataFrame,
    topic: Topic | BrokerTopic,
    rejects_table: BatchTable,
    checkpoint: str,
    interval: Interval = EVERY_FIVE_MINUTES,
    colocate_by: Sequence[str] = (),
) -> StreamingQuery:
    """Publish valid log records and append invalid ones, with their errors, to ``rejects_table``."""

    def publish_batch(batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df):
            valid_df, invalid_df = split_invalid(batch_df)
            if not invalid_df.isEmpty():
                rejects_table.append(invalid_df, batch)
            if not valid_df.isEmpty():
                topic.publish_messages(valid_df, batch, together=colocate_by)

    return for_each_batch(log_df, publish_batch, checkpoint, interval)


def stream_from_topic(
    envelopes: DataFrame,
    landing: Landing,
    checkpoint: str,
    interval: Interval = EVERY_FIVE_MINUTES,
) -> StreamingQuery:
    """Stream envelopes into landing, keeping the earliest logged record per key in each pull."""
    sort_order = log_sort_order()

    def land_batch(messages_df: DataFrame, _batch: int) -> None:
        append_landing(messages_df, landing, prefer=sort_order)

    return for_each_batch(flatten_messages(envelopes), land_batch, checkpoint, interval)


def stream_to_landing(
    log_df: DataFrame,
    topic: Topic | BrokerTopic,
    landing: Landing,
    rejects_table: BatchTable,
    checkpoint: str,
    interval: Interval = EVERY_FIVE_MINUTES,
    max_files: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the publisher and consumer queries that load a log stream into the landing table.

    ``max_files`` limits the files per pull, or the messages per pull on a broker. A limited pull
    may read only part of a published batch, so when it is set, messages with the same key are
    published together to keep the limit from affecting which one lands.
    """
    colocate_by = () if max_files is None else RECORD_KEY
    publisher = stream_to_topic(
        log_df, topic, rejects_table, f"{checkpoint}/publisher", interval, colocate_by
    )
    if interval is AVAILABLE_NOW:
        publisher.awaitTermination()
    envelopes = topic.read_messages(max_files)
    return publisher, stream_from_topic(
        envelopes, landing, f"{checkpoint}/consumer", interval
    )


def stream_curate(
    landing_df: DataFrame,
    store: CuratedStore | AppendOnlyStore,
    checkpoint: str,
    interval: Interval = EVERY_FIVE_MINUTES,
) -> StreamingQuery:
    """Curate landing rows as they arrive. A trigger with no new rows writes nothing.

    The store identifies batches by ID, so it rejects batches from any other checkpoint.
    """

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        query_id = Folder(batch_df.sparkSession, checkpoint).read_json("metadata")["id"]
        store.write_fanout(batch_df, batch, f"the stream {query_id}")

    curated_df = curate_orders(landing_df)
    store.declare(curated_df)
    return for_each_batch(curated_df, write_batch, checkpoint, interval)
