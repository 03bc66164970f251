"""Streaming jobs that run against replays of the stored tables.

Each table is replayed in consecutive time periods. For each period, the job starts, processes the
available data and stops, so every period after the first resumes the query from its checkpoint.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from waybill.functions.times import Instant
from waybill.jobs.land import Landing
from waybill.operators.curation import get_curated_columns
from waybill.operators.increments import filter_time_range
from waybill.plans.common import AS_OF, Workspace
from waybill.schemas import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    RECORD,
    RECORD_KEY,
    REJECTED_RECORD_SCHEMA,
)
from waybill.sources.marketplace import Marketplace
from waybill.sources.replay import PERIODS, replay_as_stream
from waybill.sources.topic import Topic
from waybill.storage.cursor import INITIAL_CURSOR
from waybill.streaming import alerts, dedup, flow, views
from waybill.streaming.runner import (
    AVAILABLE_NOW,
    append_to_folder,
    use_state_partitions,
)


def _replay_messages(
    marketplace: Marketplace, workspace: Workspace
) -> Iterator[DataFrame]:
    return replay_as_stream(
        marketplace.messages,
        "message.publish_time",
        workspace.path("replayed_messages"),
    )


def _replay_landing(
    marketplace: Marketplace, workspace: Workspace, *columns: str
) -> Iterator[DataFrame]:
    return replay_as_stream(
        marketplace.landing.select(*columns),
        "load_timestamp",
        workspace.path("replayed_landing"),
    )


def _run_streams_to_table(
    workspace: Workspace, streams: Iterable[DataFrame]
) -> DataFrame:
    """Append the available data from each stream to one table and return its contents."""
    output_path = workspace.path("emitted")
    for stream in streams:
        append_to_folder(
            stream, output_path, workspace.path("checkpoint"), AVAILABLE_NOW
        ).awaitTermination()
    return workspace.spark.read.schema(stream.schema).parquet(output_path)


def _run_streams_to_view(
    marketplace: Marketplace, view: views.LiveView, streams: Iterable[DataFrame]
) -> DataFrame:
    """Update the view with the available data from each landing stream and return the final result."""
    for stream in streams:
        with use_state_partitions(marketplace.spark):
            query = view.start(stream, AVAILABLE_NOW)
        query.awaitTermination()
    return view.read()


def stream_to_landing(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    now: Instant = AS_OF,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the log through the topic into a copy of the landing table and return the new rows."""
    marketplace = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    topic = Topic(spark, workspace.path("topic"))
    rejects = workspace.batches("rejects", REJECTED_RECORD_SCHEMA)
    landing = Landing.at(
        spark, workspace.path("landing"), start_with=marketplace.landing
    )
    log_records = filter_time_range(marketplace.log, INITIAL_CURSOR, now)
    for log in replay_as_stream(
        log_records, "log_time", workspace.path("replayed_log")
    ):
        _, consumer = flow.stream_to_landing(
            log,
            topic,
            landing,
            rejects,
            workspace.path("checkpoint"),
            AVAILABLE_NOW,
            max_files,
        )
        consumer.awaitTermination()
    return landing.added_since_start().select(*RECORD.names)


def stream_curate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Curate the landing stream, write it to both sinks and return the warehouse rows."""
    marketplace = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    store = workspace.curated_store()
    for landing in _replay_landing(marketplace, workspace, "*"):
        flow.stream_curate(
            landing, store, workspace.path("checkpoint"), AVAILABLE_NOW
        ).awaitTermination()
    return store.warehouse_rows()


def stream_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the message stream, emitting each record key exactly once."""
    marketplace = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    seen_keys = workspace.batches("passed_keys", dedup.SEEN_KEYS_SCHEMA)
    checkpoint = workspace.path("checkpoint")
    with use_state_partitions(spark):
        for envelopes in _replay_messages(marketplace, workspace):
            dedup.start_dedup_query(
                envelopes, seen_keys, checkpoint, AVAILABLE_NOW
            ).awaitTermination()
    return seen_keys.read()


def stream_dedup_bounded_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate messages by record key, retaining state for only one day of publish time."""
    marketplace = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    with use_state_partitions(spark):
        return _run_streams_to_table(
            workspace, map(dedup.dedup_within, _replay_messages(marketplace, workspace))
        )


def stream_arrival_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count incoming records by five-minute publish-time window and order status."""
    marketplace = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    view = views.ArrivalWindows(spark, workspace.path("view"))
    columns = (
        "load_timestamp",
        "publish_time",
        "order_status",
        DELIVERED_AT,
        "payment_value",
    )
    return _run_streams_to_view(
        marketplace, view, _replay_landing(marketplace, workspace, *columns)
    )


def stream_collector_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize collector activity. Gaps between sessions indicate outages."""
    marketplace = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    view = views.CollectorSessions(spark, workspace.path("view"))
    return _run_streams_to_view(
        marketplace,
        view,
        _replay_landing(marketplace, workspace, "load_timestamp", "log_time"),
    )


def stream_stalled_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return open orders that have had no updates for two days."""
    marketplace = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    view = views.StalledOrders(spark, workspace.path("view"))
    columns = ("id", "load_timestamp", "log_time", "order_id", "order_status")
    return _run_streams_to_view(
        marketplace, view, _replay_landing(marketplace, workspace, *columns)
    )


def stream_state_scorecard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a live regional scorecard, counting each order once despite duplicates and corrections."""
    marketplace = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    view = views.LiveScorecard(
        spark, workspace.path("view"), marketplace.sellers, marketplace.reviews
    )
    return _run_streams_to_view(
        marketplace,
        view,
        _replay_landing(
            marketplace, workspace, "id", *get_curated_columns(marketplace.landing)
        ),
    )


def stream_landing_lag_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flag log records that do not reach the landing table within five minutes."""
    marketplace = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    key_cols = ("log_time", *RECORD_KEY)
    log_streams = replay_as_stream(
        marketplace.log.select(*key_cols), "log_time", workspace.path("replayed_log")
    )
    landing_streams = _replay_landing(
        marketplace, workspace, "load_timestamp", *key_cols
    )
    final_tick = marketplace.log.agg(
        (F.max("log_time") + lit(timedelta(hours=1))).alias("tick")
    )
    ticks = workspace.batches("ticks", final_tick.schema)

    def generate_alert_streams() -> Iterator[DataFrame]:
        for period, (log, landing) in enumerate(
            zip(log_streams, landing_streams, strict=True), start=1
        ):
            if period == PERIODS:
                ticks.append(final_tick, batch=0)
            yield alerts.detect_landing_lag(log, landing, ticks.stream())

    with use_state_partitions(spark):
        return _run_streams_to_table(workspace, generate_alert_streams())


def stream_late_review_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flag low-scoring reviews of orders delivered after the estimated delivery date."""
    marketplace = Marketplace(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    scores = marketplace.reviews.drop("review_comment")
    review_streams = replay_as_stream(
        scores, "review_time", workspace.path("replayed_reviews")
    )
    landing_streams = _replay_landing(
        marketplace,
        workspace,
        "load_timestamp",
        "order_id",
        DELIVERED_AT,
        ESTIMATED_DELIVERY,
    )
    with use_state_partitions(spark):
        return _run_streams_to_table(
            workspace, map(alerts.late_review_alerts, review_streams, landing_streams)
        )
