"""Streaming tests for late, out-of-order and duplicate rows, and for recovery after failures."""

import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, connect, collect_sorted_rows
from tests.rows import at, encoded, make_envelope, create_df, landed, record, stopped_at
from waybill import schemas
from waybill.folder import Folder
from waybill.jobs.land import Landing
from waybill.operators.curation import curate_orders
from waybill.plans import streams
from waybill.plans.catalog import with_shared_views
from waybill.scratch import create_scratch_dir
from waybill.session import setting
from waybill.sources.topic import Topic
from waybill.storage.tables import BatchTable
from waybill.streaming import alerts, dedup, flow
from waybill.streaming.runner import AVAILABLE_NOW, append_to_folder


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield


def create_source_table(spark, schema) -> BatchTable:
    return BatchTable(spark, create_scratch_dir(spark, "inbox"), schema)


def append_batch(table: BatchTable, *rows) -> None:
    table.append(create_df(table.spark, table.schema, rows))


def emitted(stream_df, output_dir):
    """Process all available input and return every row the stream has written so far."""
    append_to_folder(
        stream_df, output_dir / "rows", output_dir / "checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        str(output_dir / "rows")
    )


def test_curation_resumes_after_failure_between_sink_writes(spark, tmp_path, store):
    rows = [landed(1, "2024-03-02"), landed(2, "2024-03-01"), landed(3, "2024-03-02")]
    source = create_source_table(spark, schemas.LANDING_SCHEMA)

    def run_stream():
        flow.stream_curate(
            source.stream(), store, tmp_path / "checkpoint", AVAILABLE_NOW
        ).awaitTermination()

    append_batch(source, rows[0])
    run_stream()
    append_batch(source, *rows[1:])
    with stopped_at(store.folder, "append"):
        run_stream()
    run_stream()
    files_before = sorted(store.folder.read().inputFiles())
    run_stream()
    assert sorted(store.folder.read().inputFiles()) == files_before
    for sink_df in (store.warehouse_rows(), store.folder_rows()):
        assert_rows_equal(
            sink_df, curate_orders(create_df(spark, schemas.LANDING_SCHEMA, rows))
        )


def test_stream_skips_uncommitted_batch_and_store_rejects_second_checkpoint(
    spark, tmp_path, store
):
    source = create_source_table(spark, schemas.LANDING_SCHEMA)

    def run_stream(checkpoint):
        flow.stream_curate(
            source.stream(), store, checkpoint, AVAILABLE_NOW
        ).awaitTermination()

    with stopped_at(Folder, "write_json"):
        append_batch(source, landed(1), landed(2))
    run_stream(tmp_path / "first")
    append_batch(source, landed(1), landed(2))
    run_stream(tmp_path / "first")
    with pytest.raises(Exception, match="one cursor or checkpoint"):
        run_stream(tmp_path / "second")
    assert store.warehouse_rows().count() == store.folder_rows().count() == 2


def test_curation_runs_with_processing_time_trigger(spark, tmp_path, store):
    landing = Landing.at(spark, f"{tmp_path}/landing").records
    interval = timedelta(seconds=0.2)
    query = flow.stream_curate(
        landing.stream(), store, tmp_path / "checkpoint", interval
    )
    try:
        time.sleep(1)
        assert store.warehouse_rows().isEmpty()
        landing.append(create_df(spark, schemas.LANDING_SCHEMA, [landed(1)]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.folder_rows().count() == 1


def test_rate_limit_and_restart_do_not_change_landed_records(spark, tmp_path):
    source = create_source_table(spark, schemas.RECORD)
    topic = Topic(spark, f"{tmp_path}/topic")
    landing = Landing.at(spark, f"{tmp_path}/landing")
    rejects = BatchTable(spark, f"{tmp_path}/invalid", schemas.REJECTED_RECORD_SCHEMA)
    log_records = [
        record(order_id=o, log_time=at(f"2024-03-0{day}"))
        for day in (3, 1, 2)
        for o in "abcd"
    ]
    append_batch(source, *log_records, record(price=None))

    def run_stream():
        _, consumer = flow.stream_to_landing(
            source.stream(),
            topic,
            landing,
            rejects,
            f"{tmp_path}/checkpoint",
            AVAILABLE_NOW,
            max_files=1,
        )
        consumer.awaitTermination()

    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        with stopped_at(landing.records, "append"):
            run_stream()
        run_stream()
    assert len(landing.records.batches()) > 1
    landing_df = landing.records.read().dropna(
        subset=["ack_id", "publish_time", "load_timestamp"]
    )
    assert_rows_equal(
        landing_df.select("order_id", F.day("log_time")),
        [(order, 1) for order in "abcd"],
    )
    assert_rows_equal(rejects.read().select("errors"), [("price",)])


def test_dedup_emits_each_parseable_key_once(spark, rough_dir):
    deliveries = with_shared_views(r"""
        SELECT nullif(order_id, ''), try_cast(order_item_id AS INT),
               try_cast(payment_sequential AS INT), ack_id
        FROM message_texts
        WHERE body IS NOT NULL AND len([
            x FOR x IN [order_item_id, payment_sequential]
            IF x <> '' AND try_cast(regexp_extract(x, '^[+-]?\d+$') AS INT) IS NULL
        ]) = 0
    """)
    deliveries = set(connect(rough_dir).sql(deliveries).fetchall())
    deduped_df = streams.stream_dedup(spark, rough_dir)
    assert set(collect_sorted_rows(deduped_df)) <= deliveries
    assert_rows_equal(
        deduped_df.drop("ack_id"), {delivery[:3] for delivery in deliveries}
    )


def test_bounded_dedup_evicts_expired_keys_and_drops_late_messages(spark, tmp_path):
    def make_message(order_id, publish_time):
        return make_envelope(
            f"{order_id}{publish_time}", encoded({"order_id": order_id}), publish_time
        )

    source = create_source_table(spark, schemas.ENVELOPE_SCHEMA)
    deduped_df = dedup.dedup_within(source.stream(), timedelta(hours=1))
    batches = [
        [make_message("a", "2024-03-01 10:00")] * 20 + [make_message("untimed", None)],
        [make_message("a", "2024-03-01 10:30"), make_message("b", "2024-03-02 10:00")],
        [
            make_message("late", "2024-03-01 11:00"),
            make_message("a", "2024-03-02 10:10"),
        ],
    ]
    for batch in batches:
        append_batch(source, *batch)
        result_df = emitted(deduped_df, tmp_path)
    assert_rows_equal(
        result_df.select("order_id", F.day("publish_time")),
        [("a", 1), ("b", 2), ("a", 2)],
    )


def test_bounded_dedup_preserves_all_keys_for_in_order_messages(spark, shop, rough_dir):
    deduped_df = streams.stream_dedup_bounded_state(spark, rough_dir)
    timestamped_df = dedup.extract_message_keys(shop.messages).filter(
        "publish_time IS NOT NULL"
    )
    key_cols = schemas.RECORD_KEY
    assert_rows_equal(
        deduped_df.select(*key_cols).distinct(),
        timestamped_df.select(*key_cols).distinct(),
    )
    assert (
        deduped_df.count()
        == deduped_df.select("ack_id").distinct().count()
        < timestamped_df.distinct().count()
    )


def test_lag_alert_waits_for_deadline_and_fires_when_sources_are_idle(spark, tmp_path):
    log = create_source_table(spark, schemas.RECORD)
    landing = create_source_table(spark, schemas.LANDING_SCHEMA)
    heartbeats = create_source_table(
        spark, alerts.create_heartbeat_stream(spark).schema
    )
    alerts_df = alerts.detect_landing_lag(
        log.stream(), landing.stream(), heartbeats.stream()
    )

    append_batch(
        log,
        *[record(order_id=f"o{n}") for n in (1, 2, 3, 3)],
        record(log_time=at("2024-03-09")),
    )
    assert emitted(alerts_df, tmp_path).isEmpty()
    append_batch(
        landing,
        landed(1, "2024-03-01 10:05:00"),
        landed(2, "2024-03-01 10:05:00.000001"),
    )
    append_batch(heartbeats, (at("2024-03-01 10:07"),))
    due_at = at("2024-03-01 10:05")
    assert_rows_equal(
        emitted(alerts_df, tmp_path).select("order_id", "due_at"),
        [("o2", due_at), ("o3", due_at)],
    )


def test_lag_monitor_alerts_once_per_overdue_record(spark, tmp_path):
    log = create_source_table(spark, schemas.RECORD)
    landing = Landing.at(spark, f"{tmp_path}/in").records
    monitor = alerts.LagMonitor(landing, f"{tmp_path}/alerts", f"{tmp_path}/state")
    append_batch(landing, landed(1))
    recent_record = record(
        order_id="not yet due", log_time=datetime.now(UTC).replace(tzinfo=None)
    )
    for batch in (
        [recent_record],
        [record(), record(order_id="lost")],
        [record(order_id="lost")],
    ):
        append_batch(log, *batch)
        monitor.start(log.stream(), AVAILABLE_NOW).awaitTermination()
    alerts_df = spark.read.parquet(f"{tmp_path}/alerts").select("order_id", "due_at")
    assert_rows_equal(alerts_df, [("lost", at("2024-03-01 10:05"))])


def test_review_alert_fires_once_regardless_of_arrival_order(spark, tmp_path):
    reviews = create_source_table(spark, schemas.REVIEW_SCHEMA)
    landing = create_source_table(spark, schemas.LANDING_SCHEMA)
    alerts_df = alerts.late_review_alerts(reviews.stream(), landing.stream())
    late_deliveries = [
        landed(n, order_delivered_customer_date=at("2023-05-11")) for n in (1, 2)
    ]
    low_score_reviews = [(n, f"o{n}", 2, None, None) for n in (1, 2, 3)]

    append_batch(reviews, low_score_reviews[0])
    append_batch(landing, late_deliveries[1])
    assert emitted(alerts_df, tmp_path).isEmpty()
    append_batch(reviews, *low_score_reviews, (4, "o1", 3, None, None))
    append_batch(
        landing,
        *late_deliveries,
        landed(3, order_delivered_customer_date=at("2023-05-10 23:59")),
    )
    assert_rows_equal(emitted(alerts_df, tmp_path), [(1, 1, "o1", 2), (2, 1, "o2", 2)])
