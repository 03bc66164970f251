"""Tests for table storage, scratch directories, dimension files and database sources."""

import json
import shutil
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.compare import assert_rows_equal, get_query_plan
from tests.rows import at, create_df, landed
from waybill import schemas
from waybill.folder import Folder
from waybill.jobs.static_data import refresh_dimension
from waybill.scratch import create_scratch_dir, scratch_scope
from waybill.sources.csv_files import read_dimension, write_dimension
from waybill.sources.database import DatabaseTable, read_jdbc_increment
from waybill.storage.journal import WriteAheadLog
from waybill.storage.tables import BatchTable, KeyedTable, SnapshotTable

KEY_VALUE_SCHEMA = schemas.build_schema(key=schemas.TEXT, value=schemas.INT)


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    create_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]).write.options(
        **no_success_marker
    ).parquet(f"{tmp_path}/batch_id=1")
    assert_rows_equal(table.read(), [("a", 1)])
    assert table.append(create_df(spark, KEY_VALUE_SCHEMA, [("c", 3)])) == 1
    table.append(create_df(spark, KEY_VALUE_SCHEMA, [("d", 4)]), 1)
    assert_rows_equal(table.read(), [("a", 1), ("c", 3)])


def test_incremental_read_prunes_older_batches(spark, tmp_path):
    schema = schemas.build_schema(time=schemas.TIME)
    table = BatchTable(spark, str(tmp_path), schema, tracked=["time"])
    table.append(create_df(spark, schema, [(at("2024-03-01"),)]))
    first_commit = json.loads((tmp_path / "_commits/1.json").read_text())
    for batch_id in range(1, 500):
        shutil.copytree(
            tmp_path / "batches/batch_id=0", tmp_path / f"batches/batch_id={batch_id}"
        )
        commit = first_commit | {
            "batch": batch_id,
            "so_far": first_commit["so_far"] | {"batch_id": batch_id},
        }
        (tmp_path / f"_commits/{batch_id + 1}.json").write_text(json.dumps(commit))
    for rows in ([(at("2024-03-03"),)], [], [(at("2024-02-01"),)]):
        table.append(create_df(spark, schema, rows))

    with (
        mock.patch.object(Folder, "numbers", side_effect=AssertionError),
        mock.patch.object(
            Folder, "exists", autospec=True, side_effect=Folder.exists
        ) as exists_spy,
    ):
        increment_df = table.read_after("time", "2024-03-01")
    assert_rows_equal(increment_df, [(at("2024-03-03"),)])
    assert all("batch_id=500/" in path for path in increment_df.inputFiles())
    assert exists_spy.call_count < 30 and table.next_batch() == 502


def test_snapshot_can_be_rebuilt_from_itself_with_bounded_storage(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [("a", 0)]))
    for _ in range(4):
        table.replace(table.read().withColumn("value", col("value") + 1))
    assert_rows_equal(table.read(), [("a", 4)])
    assert len(list(tmp_path.glob("slot=*"))) == table.slots


@pytest.mark.parametrize("copies", [1, 2])
def test_keyed_table_upserts_across_compactions(spark, tmp_path, copies):
    table = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        unique=copies == 1,
        full_every=2,
    )
    assert table.read().isEmpty()
    first_batch = [("a", 9), (None, 9), ("b", 9)]
    for batch in (
        first_batch,
        [("a", 8)],
        [],
        [(None, 3)],
        [("a", 2)],
        [("c", 4), ("a", 1)],
    ):
        table.merge(create_df(spark, KEY_VALUE_SCHEMA, batch * copies))
    assert_rows_equal(table.read(), [("a", 1), (None, 3), ("b", 9), ("c", 4)] * copies)
    assert_rows_equal(
        table.read(create_df(spark, KEY_VALUE_SCHEMA, [("a", 0)]), before=5),
        [("a", 2)] * copies,
    )
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
    assert len(list(tmp_path.glob("slot=*"))) == 4


def test_write_ahead_log_rejects_duplicate_step(spark, tmp_path):
    WriteAheadLog(spark, str(tmp_path)).begin(1, "mine")
    with pytest.raises(FileExistsError):
        WriteAheadLog(spark, str(tmp_path)).begin(1, "theirs")
    assert WriteAheadLog(spark, str(tmp_path)).plan(1) == "mine"


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_dir = Path(urlparse(create_scratch_dir(spark, "outer")).path)
    with scratch_scope():
        inner_dir = Path(urlparse(create_scratch_dir(spark, "inner")).path)
        assert inner_dir.is_dir()
    assert outer_dir.is_dir() and not inner_dir.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(mock_spark, "rows")


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    edge_values = [
        None,
        "",
        " ",
        "007",
        '"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "x\r",
        "\\N",
        "#x",
        "é😀" * 9000,
    ]
    buyers_df = create_df(
        spark, schemas.BUYER_SCHEMA, [(value,) * 4 for value in edge_values]
    )
    write_dimension(buyers_df.union(buyers_df), str(tmp_path))
    write_dimension(buyers_df, str(tmp_path))
    assert_rows_equal(
        read_dimension(spark, str(tmp_path), schemas.BUYER_SCHEMA), buyers_df
    )


def test_csv_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_dimension(create_df(spark, KEY_VALUE_SCHEMA, []), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_dimension_handles_bom_and_crlf(spark, tmp_path):
    (tmp_path / "names.csv").write_bytes(
        '\ufeffname,english\r\nx,"a, ""b"""\r\ny,\r\n'.encode()
    )
    dictionary_df = read_dimension(
        spark, str(tmp_path), schemas.CATEGORY_DICTIONARY_SCHEMA
    )
    assert_rows_equal(dictionary_df, [("x", 'a, "b"'), ("y", None)])


def test_dimension_is_republished_only_when_changed(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    rows = [("a", 1), (None, None)]
    refresh_dimension(create_df(spark, KEY_VALUE_SCHEMA, rows), table)
    refresh_dimension(create_df(spark, KEY_VALUE_SCHEMA, rows[::-1]), table)
    assert table.version() == 0
    changes_df = refresh_dimension(
        create_df(spark, KEY_VALUE_SCHEMA, [*rows, ("a", 1)]), table
    )
    assert_rows_equal(
        changes_df, [("a", 1, 1, 2, "recounted"), (None, None, 1, 1, "kept")]
    )
    assert_rows_equal(table.read(), [*rows, ("a", 1)])


def test_jdbc_read_pushes_down_filter_and_partitions_without_data_loss(
    spark, database_url
):
    load_times = [
        "2024-03-07",
        "2024-03-07 00:00:00.000001",
        *["2024-03-08"] * 9,
        "2024-03-08 00:00:01",
    ]
    edge_values = {
        "order_status": " é😀" * 20_000,
        "payment_type": "",
        "product_id": ["b", None, ""],
    }
    source_df = create_df(
        spark,
        schemas.LANDING_SCHEMA,
        [landed(n, ts, **edge_values) for n, ts in enumerate(load_times)],
    )
    source_df = source_df.withColumn("channel", lit("web"))
    table = DatabaseTable(database_url, "landing")
    table.append(source_df, lists_as_json=True)

    for connections in (1, 4):
        actual_df = read_jdbc_increment(
            spark, table, "2024-03-07", "2024-03-08", connections=connections
        )
        assert_rows_equal(actual_df, source_df.filter("id BETWEEN 1 AND 10"))
        assert actual_df.select(spark_partition_id()).distinct().count() == connections
    assert "*GreaterThan(load_timestamp" in get_query_plan(actual_df)
    assert read_jdbc_increment(spark, table, "2025-01-01").isEmpty()
