"""Tests for order tables in a SQLite file shared across processes, using synthetic orders."""

import sqlite3
from contextlib import closing
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql.functions import day, lit, spark_partition_id

from tests.compare import assert_rows_equal
from tests.rows import at, create_df, landed, record
from waybill.cli import main
from waybill.jobs.database import DatabaseLanding
from waybill.schemas import LANDING_SCHEMA, RECORD
from waybill.sources.database import DatabaseTable, read_jdbc_increment


@pytest.fixture
def table(tmp_path) -> DatabaseTable:
    return DatabaseTable(f"sqlite:{tmp_path}/orders.db", "order_landing")


def run_sql(table: DatabaseTable, statement: str) -> list[tuple]:
    """Execute a SQL statement from the test process, which is separate from Spark's workers."""
    with closing(sqlite3.connect(table.url.removeprefix("sqlite:"))) as conn, conn:
        return conn.execute(statement).fetchall()


def test_incremental_read_pushes_down_filter_and_partitions_without_data_loss(
    spark, table
):
    load_times = ["2024-03-07", "2024-03-07 00:00:00.000001", *["2024-03-08"] * 9]
    edge_values = {
        "order_status": " é😀\0" * 20_000,
        "payment_type": "",
        "customer_id": "007",
        "product_id": ["b", None, ""],
        "price": Decimal("-99999999.9999"),
        "freight_value": None,
        "order_approved_at": at("1500-01-01 00:00:00.000001"),
    }
    rows = [landed(n, ts, **edge_values) for n, ts in enumerate(load_times)]
    extra_rows = [
        rows[5],
        landed(11, "2024-03-08 00:00:00.000001"),
        landed(12, "2024-03-08", id=None),
    ]
    rows = create_df(spark, LANDING_SCHEMA, rows + extra_rows)
    table.append(rows.repartition(4), lists_as_json=True)
    assert run_sql(table, "SELECT COUNT(*) FROM order_landing") == [(14,)]
    run_sql(table, "ALTER TABLE order_landing ADD channel VARCHAR(9) DEFAULT 'web'")

    expected_df = rows.filter("id BETWEEN 1 AND 10 OR id IS NULL").withColumn(
        "channel", lit("web")
    )
    for connections in (1, 4, 20):
        actual_df = read_jdbc_increment(
            spark, table, "2024-03-07", "2024-03-08", connections=connections
        )
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows_equal(actual_df, expected_df)
    raw_df = table.sqlite.read_range(
        spark, "load_timestamp", "2024-03-07", "2024-03-08", 4
    )
    partition_ids = [
        partition_id
        for (partition_id,) in raw_df.select(spark_partition_id()).collect()
    ]
    assert (len(partition_ids), set(partition_ids)) == (12, {0, 1, 2, 3})
    assert read_jdbc_increment(spark, table, "2025-01-01").isEmpty()


def test_types_without_native_sqlite_support_round_trip(spark, table):
    source_df = spark.sql("""
        SELECT TIMESTAMP '2024-03-08' AS load_timestamp, DATE '2024-02-29' AS `due.on`,
               1234567890123456789012345678.0000000001 AS large, 0.0000000001 AS small,
               double('NaN') AS score, 0.1D + 0.2D AS share, false AS gift, X'00FF' AS seal,
               9007199254740993 AS serial
    """)
    table.append(source_df)
    actual_df = read_jdbc_increment(spark, table, "2024-03-07")
    assert actual_df.dtypes == source_df.dtypes
    assert actual_df.toJSON().collect() == source_df.toJSON().collect()


def test_incremental_read_rejects_non_timestamp_cursor_column(spark, table):
    run_sql(table, "CREATE TABLE order_landing (id INTEGER, load_timestamp TEXT)")
    with pytest.raises(TypeError, match="load_timestamp"):
        read_jdbc_increment(spark, table, "2024-03-07")


def test_failed_task_rolls_back_its_inserts(spark, table):
    table.append(create_df(spark, "id long", [(1,)]))
    run_sql(table, "CREATE UNIQUE INDEX ids ON order_landing (id)")
    with pytest.raises(Exception, match="UNIQUE"):
        table.append(create_df(spark, "id long", [(2,), (1,), (3,)]).coalesce(1))
    assert run_sql(table, "SELECT id FROM order_landing") == [(1,)]


def test_collector_resumes_after_partial_insert_without_duplicate_keys(
    spark, table, tmp_path
):
    status_update = {
        "log_time": at("2024-03-03 00:00:00.000001"),
        "order_status": "shipped",
    }
    log_records = [
        *(record(order_id=order) for order in ("o1", "o2", "o2")),
        record(order_id="unpriced", price=None),
        *(record(order_id=order, **status_update) for order in ("o1", "O1", "o1 ")),
        record(order_id="ahead", log_time=at("2024-03-09")),
    ]
    DatabaseTable(table.url, "order_log").append(
        create_df(spark, RECORD, log_records), lists_as_json=True
    )
    command = f"collect --database {table.url} --topic {tmp_path}/t --state {tmp_path}/s --now"
    original_add = DatabaseLanding.add

    def fail_after_partial_insert(landing, df):
        original_add(landing, df.filter("order_id = 'o2'"))
        raise InterruptedError

    with mock.patch.object(
        DatabaseLanding, "add", fail_after_partial_insert
    ), pytest.raises(InterruptedError):
        main([*command.split(), "2024-03-02"])
    assert run_sql(table, "SELECT order_id FROM order_landing") == [("o2",)]
    for now in ("2024-03-02", "2024-03-04", "2024-03-04"):
        main([*command.split(), now])

    landing_df = read_jdbc_increment(spark, table, "2000-01-01")
    first_batch = [("o1", "delivered", 2), ("o2", "delivered", 2)]
    second_batch = [("O1", "shipped", 4), ("o1 ", "shipped", 4)]
    assert_rows_equal(
        landing_df.select("order_id", "order_status", day("load_timestamp")),
        first_batch + second_batch,
    )
    counts_sql = "SELECT COUNT(DISTINCT id), COUNT(ack_id), COUNT(publish_time) FROM order_landing"
    assert run_sql(table, counts_sql) == [(4, 4, 4)]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/s/rejects").select("order_id"), [("unpriced",)]
    )
