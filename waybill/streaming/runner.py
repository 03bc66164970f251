"""Helpers for starting streaming queries with a processing-time or available-now trigger."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waybill.functions.times import format_interval
from waybill.scratch import materialize, scratch_scope
from waybill.session import setting

# Trigger interval. With None, the query processes all available data and then stops.
Interval = timedelta | None
EVERY_FIVE_MINUTES = timedelta(minutes=5)
AVAILABLE_NOW = None

BatchHandler = Callable[[DataFrame, int], None]


def use_state_partitions(
    spark: SparkSession, num_partitions: int | None = None
) -> AbstractContextManager:
    """Set the state partition count of queries started in this context. It cannot change later.

    Defaults to ``spark.sql.shuffle.partitions`` if set, otherwise to one partition per core.
    """
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = (
        num_partitions
        or spark.conf.get(conf_key, None)
        or spark.sparkContext.defaultParallelism
    )
    return setting(spark, conf_key, str(num_partitions))


def _build_stream_writer(
    stream_df: DataFrame, checkpoint: str, interval: Interval
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", str(checkpoint))
    if interval is AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=format_interval(interval))


def append_to_folder(
    stream_df: DataFrame, path: str, checkpoint: str, interval: Interval
) -> StreamingQuery:
    """Append each row exactly once to a Parquet folder."""
    return (
        _build_stream_writer(stream_df, checkpoint, interval)
        .format("parquet")
        .start(str(path))
    )


def for_each_batch(
    stream_df: DataFrame, handler: BatchHandler, checkpoint: str, interval: Interval
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch. It must be idempotent, as batches can be replayed."""
    return (
        _build_stream_writer(stream_df, checkpoint, interval)
        .foreachBatch(handler)
        .start()
    )


def for_each_update(
    aggregated_df: DataFrame, handler: BatchHandler, checkpoint: str, interval: Interval
) -> StreamingQuery:
    """Like for_each_batch, but pass only the aggregate rows updated by each micro-batch.

    The updates are materialized first. This advances the aggregation state exactly once, regardless
    of what the handler reads. It also lets the handler run in the caller's session, since the
    stream's own session disables adaptive query execution and therefore skew join optimization.
    """

    def materialize_and_handle(updates_df: DataFrame, batch: int) -> None:
        with scratch_scope():
            handler(materialize(updates_df, aggregated_df.sparkSession), batch)

    writer = _build_stream_writer(aggregated_df, checkpoint, interval).outputMode(
        "update"
    )
    return writer.foreachBatch(materialize_and_handle).start()
