"""Tests for load, backfill, repair and compaction of the two sinks, including crash recovery."""

from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql.functions import col, day, lit

from tests.compare import assert_rows_equal
from tests.rows import (
    at,
    make_extract_file,
    make_extract_line,
    create_df,
    landed,
    stopped_at,
)
from waybill.folder import Folder
from waybill.functions.times import to_utc
from waybill.jobs.flow import OrderPipeline
from waybill.jobs.load import backfill_range, run_incremental_load, load_increment
from waybill.jobs.upkeep import compact_by_month, repair_sinks
from waybill.operators.curation import curate_orders
from waybill.schemas import LANDING_SCHEMA, LINE_SCHEMA
from waybill.storage.cursor import INITIAL_CURSOR, Cursor
from waybill.storage.sinks import AppendOnlyStore, ConnectorSink, FolderSink
from waybill.storage.tables import SnapshotTable

ROWS = [
    landed(1, "2024-03-01 08:00:00"),
    landed(2, "2024-03-02 08:00:00", publish_time=at("2024-03-09")),
    landed(3, "2024-03-02 09:00:00"),
    landed(4, "2024-03-03 08:00:00"),
    landed(5, "2024-03-04 08:00:00.123456", price=None),
]


@pytest.fixture
def landing(spark):
    return create_df(spark, LANDING_SCHEMA, ROWS)


@pytest.fixture
def cursor(spark, tmp_path):
    return Cursor(spark, f"{tmp_path}/cursor")


def assert_sinks_match(store, landing):
    assert_rows_equal(store.warehouse_rows(), curate_orders(landing))
    assert_rows_equal(store.folder_rows(), curate_orders(landing))


def test_incremental_loads_match_full_load(landing, store, cursor):
    assert load_increment(landing.limit(0), store, cursor) is None
    assert_sinks_match(store, landing.limit(0))
    assert load_increment(landing.filter("id <= 2"), store, cursor).run_no == 1
    assert load_increment(landing, store, cursor).run_no == 2
    assert load_increment(landing, store, cursor) is None
    assert cursor.position() == to_utc("2024-03-04 08:00:00.123456")
    assert_sinks_match(store, landing)


@pytest.mark.parametrize("stop", ["before_warehouse", "between_sinks", "before_commit"])
def test_next_run_completes_interrupted_load(landing, store, cursor, stop):
    target, method = {
        "before_warehouse": (store.warehouse, "append"),
        "between_sinks": (store.folder, "append"),
        "before_commit": (cursor, "commit"),
    }[stop]
    load_increment(landing.filter("id <= 2"), store, cursor)
    with stopped_at(target, method):
        load_increment(landing.filter("id <= 3"), store, cursor)
    assert cursor.position() == to_utc("2024-03-02 08:00:00")
    load_increment(landing, store, cursor)
    assert_sinks_match(store, landing.filter("id <= 3"))


def test_file_arriving_between_writes_is_excluded_from_both_sinks(
    spark, tmp_path, landing, store
):
    source_path = f"{tmp_path}/source"
    landing.write.parquet(source_path)
    original_append = store.folder.append

    def add_source_files_then_append(df):
        landing.write.mode("append").parquet(source_path)
        original_append(df)

    with mock.patch.object(store.folder, "append", add_source_files_then_append):
        store.write_fanout(curate_orders(spark.read.parquet(source_path)), 1)
    assert_sinks_match(store, landing)


def test_full_load_overwrites_existing_data(landing, store):
    with stopped_at(store.folder, "append"):
        store.replace_all(curate_orders(landing))
    store.replace_all(curate_orders(landing.filter("id > 2")))
    assert_sinks_match(store, landing.filter("id > 2"))


def test_warehouse_data_persists_after_catalog_entry_is_dropped(
    spark, landing, store, cursor
):
    load_increment(landing.filter("id <= 2"), store, cursor)
    spark.sql(f"DROP TABLE {store.warehouse.name}")
    load_increment(landing, store, cursor)
    assert_sinks_match(store, landing)


def test_schema_evolution_adds_and_retains_column_in_both_sinks(landing, store, cursor):
    load_increment(landing.filter("id <= 1"), store, cursor)
    load_increment(
        landing.filter("id <= 2").withColumn("cover", lit(Decimal("1.25"))),
        store,
        cursor,
    )
    load_increment(landing.filter("id <= 3"), store, cursor)
    for sink in (store.warehouse, store.folder):
        assert_rows_equal(
            sink.read().select("order_id", "cover"),
            [("o1", None), ("o2", 1.25), ("o3", None)],
        )


@pytest.mark.parametrize("stop", [ConnectorSink, FolderSink])
def test_external_warehouse_receives_rows_exactly_once_after_crash(
    spark, tmp_path, cursor, stop
):
    landing_df = create_df(spark, LANDING_SCHEMA, [ROWS[0], *ROWS])
    external_sink = ConnectorSink("orc", {"path": f"{tmp_path}/outside"})
    store = AppendOnlyStore(
        external_sink, FolderSink(spark, f"{tmp_path}/folder"), str(tmp_path)
    )
    with stopped_at(stop, "append"):
        load_increment(landing_df.filter("id <= 2"), store, cursor)
    assert run_incremental_load(landing_df, store, cursor).run_no == 2
    files = spark.read.orc(f"{tmp_path}/outside").inputFiles()
    assert run_incremental_load(landing_df, store, cursor) is None
    assert sorted(spark.read.orc(f"{tmp_path}/outside").inputFiles()) == sorted(files)
    for stored_df in (spark.read.orc(f"{tmp_path}/outside"), store.folder.read()):
        assert_rows_equal(
            stored_df.drop("batch_id", "load_date"), curate_orders(landing_df)
        )


def test_store_rejects_batches_from_another_cursor(
    spark, tmp_path, landing, store, cursor
):
    load_increment(landing.filter("id = 1"), store, cursor)
    new_cursor = Cursor(spark, f"{tmp_path}/fresh")
    with pytest.raises(ValueError, match="one cursor or checkpoint"):
        load_increment(landing, store, new_cursor)
    assert new_cursor.position() == INITIAL_CURSOR


def test_loads_after_backfill_do_not_duplicate_or_skip_rows(landing, store, cursor):
    load_increment(landing.filter("id <= 1"), store, cursor)
    backfill_range(landing, store, "2024-03-02", "2024-03-08")
    assert_sinks_match(store, landing.filter("id != 2"))
    for available_df in (landing.filter("id <= 3"), landing):
        load_increment(available_df, store, cursor)
        assert_sinks_match(store, landing)


def test_backfill_overwrites_only_its_range(landing, store, cursor):
    load_increment(landing, store, cursor)
    repriced_df = landing.filter("id != 4").withColumn("price", col("price") * 2)
    for _ in range(2):
        backfill_range(repriced_df, store, "2024-03-01 08:00:00", "2024-03-03 08:00:00")
    assert_sinks_match(
        store, landing.filter("id <= 2").union(repriced_df.filter("id = 3"))
    )
    assert load_increment(landing, store, cursor) is None


def test_backfill_retry_after_failed_overwrite_preserves_rows_outside_range(
    landing, store, cursor
):
    load_increment(landing, store, cursor)
    single_row_range = ("2024-03-02 08:30:00", "2024-03-02 23:00:00", "load_timestamp")
    with stopped_at(store.warehouse, "replace_days"):
        backfill_range(landing, store, *single_row_range)
    # Simulate the worst-case crash: old partition files are deleted, new ones not yet written.
    store.warehouse.replace_days(store.folder.read().limit(0), emptied=["2024-03-02"])
    assert store.warehouse_rows().count() == 2
    backfill_range(landing, store, *single_row_range)
    assert_sinks_match(store, landing)


def test_backfill_can_defer_rows_past_cursor_to_incremental_load(
    landing, store, cursor
):
    load_increment(landing.filter("id <= 1"), store, cursor)
    backfill_range(
        landing, store, INITIAL_CURSOR, "2024-04-01", loaded_until=cursor.position()
    )
    load_increment(landing, store, cursor)
    assert_sinks_match(store, landing)


def test_backfill_requires_stored_timestamp_column(landing, store):
    with pytest.raises(ValueError, match="clock"):
        backfill_range(landing, store, "2024-03-01", "2024-03-02", "order_approved_at")


def test_repair_fixes_missing_duplicate_modified_and_unexpected_rows(
    spark, landing, store
):
    unexpected_row = landed(9, "2024-03-20 08:00:00")
    corrupted_rows = [
        ROWS[0] | {"product_id": ["p1", None]},
        ROWS[1],
        ROWS[1],
        ROWS[3],
        unexpected_row,
    ]
    store.write_fanout(
        curate_orders(create_df(spark, LANDING_SCHEMA, corrupted_rows)), 1
    )
    unaffected_files = {
        path for path in store.folder.read().inputFiles() if "2024-03-03" in path
    }

    report_df = repair_sinks(curate_orders(landing), store)
    expected_daily_counts = [
        (1, 1, 1, 1, 1),
        (2, 2, 1, 1, 2),
        (3, 1, 0, 0, 1),
        (20, 0, 0, 1, 0),
    ]
    assert_rows_equal(
        report_df.withColumn("load_date", day("load_date")),
        [
            (sink, *counts)
            for sink in ("warehouse", "folder")
            for counts in expected_daily_counts
        ],
    )
    assert_sinks_match(store, landing)
    assert unaffected_files < set(store.folder.read().inputFiles())
    rerun_report_df = repair_sinks(curate_orders(landing), store)
    assert rerun_report_df.filter("missing_rows + surplus_rows > 0").isEmpty()


def test_compaction_preserves_rows_and_commits_atomically(spark, tmp_path, shop):
    curated_df = curate_orders(shop.landing).repartition(5)
    target = SnapshotTable(spark, str(tmp_path))
    compact_by_month(curated_df, target)
    with stopped_at(Folder, "write_json"):
        compact_by_month(curated_df.limit(1), target)
    compacted_df = target.read()
    assert_rows_equal(compacted_df.drop("purchase_month"), curated_df)
    assert (
        len(compacted_df.inputFiles())
        == compacted_df.select("purchase_month").distinct().count()
    )
    june_df = spark.read.parquet(f"{target.location(0)}/purchase_month=2023-06-01")
    assert_rows_equal(
        june_df,
        curated_df.filter("trunc(order_purchase_timestamp, 'month') = '2023-06-01'"),
    )


def test_pipeline_resumes_after_crash_at_each_stage(spark, tmp_path, table_name):
    extract = make_extract_file(
        make_extract_line(price="9"),
        make_extract_line(price="10"),
        make_extract_line(order_id="o2", order_purchase_timestamp=""),
        make_extract_line(order_id="o3", price="?"),
    )
    lines_df = create_df(spark, LINE_SCHEMA, extract)
    pipeline = OrderPipeline(spark, str(tmp_path), table_name)
    failure_points = [
        (pipeline.log.records, "append"),
        (pipeline.collector_cursor, "commit"),
        (pipeline.landing.records, "append"),
        (pipeline.store.folder, "append"),
    ]
    for target, method in failure_points:
        with stopped_at(target, method):
            pipeline.run(lines_df, "2024-03-15")
    assert pipeline.run(lines_df, "2024-03-15").run_no == 1
    assert pipeline.run(lines_df, "2024-03-15") is None

    assert_rows_equal(
        pipeline.store.warehouse_rows().select("order_id", "price"), [("o1", 9.0)]
    )
    assert_sinks_match(pipeline.store, pipeline.landing.records.read())
    tables = (pipeline.log.records, pipeline.log.rejects, pipeline.invalid_records)
    assert [table.read().count() for table in tables] == [3, 1, 1]
    assert pipeline.topic.published().count() == 2
