"""Tests for the CLI commands, run in sequence as a scheduler would. The orders are synthetic."""

import os
from unittest import mock

import pytest

from tests.compare import assert_rows_equal
from tests.rows import (
    make_extract_file,
    make_extract_line,
    create_df,
    landed,
    record,
    stopped_at,
)
from waybill.cli import main
from waybill.jobs.database import DatabaseLanding
from waybill.schemas import LANDING_SCHEMA, RECORD
from waybill.sources.database import DatabaseTable
from waybill.storage.cursor import Cursor


@pytest.fixture
def run(spark, tmp_path, table_name, capsys):
    """Run a command and return its stdout, expanding @ to tmp_path and STORE to the store options."""
    store_args = f"--warehouse {table_name} --warehouse-location @/table --folder @/folder --state @/job"

    def run_command(command: str) -> str:
        args = command.replace("STORE", store_args).split()
        main([arg.replace("@", str(tmp_path)) for arg in args])
        return capsys.readouterr().out

    lines = make_extract_file(
        make_extract_line(), make_extract_line(order_id="o2"), "short"
    )
    (tmp_path / "orders.csv").write_text(
        "".join(f"{line['line_text']}\n" for line in lines)
    )
    return run_command


def test_batch_commands_end_to_end(spark, run, table_name):
    output = run("load-extract --source @/orders.csv --log @/log --log-time 1710460800")
    assert output == "2 lines accepted, 1 rejected, 1 skipped\n"
    assert "up to 2024-03-15 00:00:00" in run(
        "publish --log @/log --topic @/topic --state @/collector"
    )
    assert run("land --topic @/topic --landing @/landing") == "pulls landed: 1\n"
    with pytest.raises(SystemExit, match="no load has finished"):
        run("repair --landing @/landing STORE")
    with stopped_at(Cursor, "commit"):
        run("load --landing @/landing STORE")
    with pytest.raises(SystemExit, match="interrupted"):
        run("repair --landing @/landing STORE")
    assert run("load --landing @/landing STORE").startswith("run 1")
    assert run("load --landing @/landing STORE") == "nothing new\n"
    run("backfill --landing @/landing STORE --since 2024-01-01 --until 2999-01-01")
    assert "folder" not in run("repair --landing @/landing STORE")
    compacted_df = spark.read.parquet(
        run("compact --folder @/folder --target @/months").strip()
    )
    assert compacted_df.count() == spark.table(table_name).count() == 2


def test_recovers_late_extract_with_relative_paths(spark, run, tmp_path, table_name):
    root = os.path.relpath(tmp_path / "flow")
    flow_command = f"run-flow --root {root} --warehouse {table_name} --source @/orders.csv --log-time"
    assert run(f"{flow_command} 2024-03-15").startswith("run 1")
    (tmp_path / "orders.csv").write_text(
        f"header\n{make_extract_line(order_id='late')}\n"
    )
    assert run(f"{flow_command} 2024-03-14") == "nothing new\n"
    recover_command = (
        f"recover --log {root}/log --landing {root}/landing --state {root}/collector"
    )
    assert run(recover_command) == "rows recovered: 1\n"
    assert run(f"{flow_command} 2024-03-14").startswith("run 2")
    assert_rows_equal(
        spark.table(table_name).select("order_id"), [("o1",), ("o2",), ("late",)]
    )


def test_streaming_commands_end_to_end(spark, run, table_name):
    run("load-extract --source @/orders.csv --log @/log")
    run(
        "stream-land --log @/log --topic @/topic --landing @/landing --state @/relay --once"
    )
    run("stream-curate --landing @/landing STORE --once")
    assert_rows_equal(spark.table(table_name).select("order_id"), [("o1",), ("o2",)])
    assert "delivered|        2|" in run(
        "watch --view arrivals --landing @/landing --target @/v --once"
    )
    with pytest.raises(SystemExit, match="either load or stream-curate"):
        run("load --landing @/landing STORE")


def test_loads_from_database_with_custom_load_timestamp_column(
    spark, run, table_name, database_url
):
    landing_df = create_df(spark, LANDING_SCHEMA, [landed(1)]).withColumnRenamed(
        "load_timestamp", "timestamp"
    )
    DatabaseTable(database_url, "order_landing").append(landing_df, lists_as_json=True)
    command = f"load --landing {database_url} --load-column timestamp STORE"
    assert run(command).startswith("run 1")
    assert run(command) == "nothing new\n"
    assert_rows_equal(
        spark.table(table_name).select("product_id", "delivery_time"), [(["p1"], 48)]
    )


def test_loads_multiline_extract_into_external_warehouse_in_small_batches(
    spark, run, tmp_path
):
    lines = ["header", make_extract_line(), make_extract_line(order_id="o2")]
    text = "\n".join(lines).replace("voucher", '"gift\r\n\ncard"', 1)
    (tmp_path / "orders.csv").write_bytes(text.encode())
    assert run("load-extract --source @/orders.csv --log @/log --multiline").startswith(
        "2 lines"
    )
    run("publish --log @/log --topic @/topic --state @/collector --chunk-size 1")
    run(
        "stream-land --log @/no --topic @/topic --landing @/in --state @/r --once --max-files 1"
    )
    for job, command in (("load", "load"), ("stream", "stream-curate --once")):
        warehouse_args = (
            f"--warehouse-format orc --warehouse-option path=@/{job}/outside"
        )
        run(
            f"{command} --landing @/in --folder @/{job}/folder --state @/{job} {warehouse_args}"
        )
        stored_df = spark.read.orc(f"{tmp_path}/{job}/outside")
        assert_rows_equal(
            stored_df.select("payment_type"), [("gift\r\n\ncard",), ("voucher",)]
        )
    run("archive --landing @/in --state @/load --until 2999-01-01")
    assert len(list(tmp_path.glob("in/records/_archive/*"))) == 2


def test_database_collector_resumes_after_partial_insert(spark, run, database_url):
    log_rows = [
        record(order_id=order_id, seller_ids=["b", "a"])
        for order_id in ("o1", "o2", "o2")
    ]
    log_table = DatabaseTable(database_url, "order_log")
    log_table.append(
        create_df(spark, RECORD, [*log_rows, record(price=None)]), lists_as_json=True
    )
    command = f"collect --database {database_url} --topic @/t --state @/s"
    original_add = DatabaseLanding.add

    def add_subset_then_fail(landing, df):
        original_add(landing, df.filter("order_id = 'o2'"))
        raise InterruptedError

    with mock.patch.object(DatabaseLanding, "add", add_subset_then_fail), pytest.raises(
        InterruptedError
    ):
        run(command)
    assert run(command) == "nothing new\n"
    stored_df = (
        log_table.reader(spark)
        .load(dbtable="order_landing")
        .select("order_id", "seller_ids")
    )
    assert_rows_equal(stored_df, [("o1", '["b", "a"]'), ("o2", '["b", "a"]')])


def test_publishes_and_consumes_via_connector_with_kafka_schema(spark, run, tmp_path):
    bus_args = "--topic orders --bus parquet --bus-option path=@/broker"
    run("load-extract --source @/orders.csv --log @/log")
    run(f"publish --log @/log --state @/collector {bus_args}")
    run(
        f"stream-land --log @/log --landing @/in --state @/relay --once --max-files 9 {bus_args}"
    )
    assert spark.read.parquet(f"{tmp_path}/broker").count() == 4
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/in/records").select("order_id"),
        [("o1",), ("o2",)],
    )


def test_missing_source_path_raises(run):
    with pytest.raises(FileNotFoundError):
        run("load --landing @/nowhere STORE")


def test_query_and_static_data_commands(spark, run, rough_dir, tmp_path):
    assert "state_scorecard" in run("list")
    run(f"query order_kpis --data {rough_dir} --output @/kpis")
    assert spark.read.parquet(f"{tmp_path}/kpis").count() == 1
    assert "false" in run(
        f"query has_new_rows --data {rough_dir} --set since=2999-01-01"
    )
    with pytest.raises(SystemExit, match="takes no work_dir"):
        run(f"query order_kpis --data {rough_dir} --work-dir @/work")
    run(f"export-static --data {rough_dir} --target @/static")
    assert {path.name for path in (tmp_path / "static").iterdir()} == {
        "buyers",
        "geo_points",
    }
    (tmp_path / "names.csv").write_text("name,english\nvelas,candles\n")
    assert "added" in run(
        "refresh-dictionary --source @/names.csv --target @/dictionary"
    )
    assert "kept" in run(
        "refresh-dictionary --source @/names.csv --target @/dictionary"
    )
