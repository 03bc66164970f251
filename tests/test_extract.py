"""Tests for reading order extracts. The malformed lines are synthetic test data."""

import csv
import random
from decimal import Decimal
from itertools import pairwise

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.rows import (
    RECORD,
    at,
    make_extract_file,
    make_extract_line,
    create_df,
    stopped_at,
)
from waybill import schemas
from waybill.jobs.extract import OrderLog, ExtractLineCounts, append_order_log
from waybill.operators.csv_lines import join_quoted_lines
from waybill.operators.extract import parse_order_fields, cast_order_fields
from waybill.session import setting
from waybill.sources.csv_files import read_lines, read_order_csv

VALID_CASES = [
    ("order_status", 'x"y,z', 'x"y,z'),
    ("order_status", "", ""),
    ("payment_type", " ", " "),
    ("order_id", "😀" * 32, "😀" * 32),
    ("order_approved_at", "\t ", None),
    ("order_approved_at", "2023-05-01T10:20:30.5", at("2023-05-01 10:20:30.5")),
    ("order_approved_at", "2024-02-29 10:20", at("2024-02-29 10:20:00")),
    ("payment_sequential", " +7 ", 7),
    ("payment_sequential", "-2147483648", -(2**31)),
    ("price", "1.005", Decimal("1.01")),
    ("price", "-1.005", Decimal("-1.01")),
    ("price", " .5 ", Decimal("0.50")),
    ("price", "99999999.994", Decimal("99999999.99")),
    ("seller_ids", "{a, b\t}", ["a", "b"]),
    ("seller_ids", "{ }", []),
    ("seller_ids", "a,b", []),
    ("seller_ids", "{", []),
    ("seller_ids", '{"a",, ,NULL,}', ['"a"', "", "", "NULL", ""]),
    ("product_id", '{"a", NULL,"NULL"}', ["a", None, "NULL"]),
    ("product_id", "{}", []),
]
INVALID_CASES = [
    ("order_id", "x" * 33),
    ("customer_id", "x" * 32 + " "),
    ("order_purchase_timestamp", "2023-02-29 00:00:00"),
    ("order_approved_at", "2023-05-01 24:00:00"),
    ("order_approved_at", "2023"),
    ("shipping_limit_date", "now"),
    ("payment_sequential", ""),
    ("payment_sequential", "1.0"),
    ("order_item_id", "2147483648"),
    ("payment_value", "1,5"),
    ("price", "99999999.995"),
    ("price", "NaN"),
    ("freight_value", ""),
    ("product_id", "a"),
]


def collect_parsed_lines(spark, *lines) -> list[dict]:
    typed_df = cast_order_fields(
        parse_order_fields(
            create_df(spark, schemas.LINE_SCHEMA, make_extract_file(*lines))
        )
    )
    rows = [
        dict(zip(typed_df.columns, row, strict=True))
        for row in collect_sorted_rows(typed_df)
    ]
    return sorted(rows, key=lambda row: row["line_no"])


def test_casts_valid_fields_to_expected_types(spark):
    rows = collect_parsed_lines(
        spark, *[make_extract_line(**{name: text}) for name, text, _ in VALID_CASES]
    )
    actual = [
        (case[0], case[1], row[case[0]])
        for case, row in zip(VALID_CASES, rows, strict=True)
    ]
    assert actual == VALID_CASES
    assert {row["reason"] for row in rows} == {None}


def test_reject_reason_names_invalid_field(spark):
    rows = collect_parsed_lines(
        spark, *[make_extract_line(**{name: text}) for name, text in INVALID_CASES]
    )
    assert [row["reason"] for row in rows] == [name for name, _ in INVALID_CASES]


def test_reports_first_invalid_field_and_validates_field_count(spark):
    commas_in_quotes = make_extract_line(order_status="a,b,c").rsplit(",", 1)[0]
    rows = collect_parsed_lines(
        spark,
        make_extract_line(price="?", order_item_id="?"),
        commas_in_quotes,
        " ",
        make_extract_line() + ",more,fields",
        make_extract_line() + "\r",
    )
    reasons = [row["reason"] for row in rows]
    assert reasons == ["order_item_id", "too_few_fields", "too_few_fields", None, None]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name}{'x' * (n % 40)}\r" * (n % 7 > 0) for n in range(500)]
        for name in "ab"
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("".join(f"{text}\n" for text in lines).encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        lines_df = read_lines(spark, str(tmp_path))
        assert_rows_equal(
            lines_df.selectExpr("right(file_name, 1)", "line_no", "line_text"),
            [
                (name, line_no, text)
                for name in lines_by_file
                for line_no, text in enumerate(lines_by_file[name], start=1)
            ],
        )


def test_reads_file_with_byte_order_mark_and_crlf(spark, tmp_path):
    header = "\ufeff" + ",".join(schemas.EXTRACT_SCHEMA.names)
    (tmp_path / "a.csv").write_bytes(
        f"{header}\r\n\r\n{make_extract_line()}\r\n".encode()
    )
    parsed_df = read_order_csv(spark, str(tmp_path))
    assert_rows_equal(
        parsed_df.select("line_no", "order_id", "freight_value"), [(3, "o1", "2.50")]
    )


def test_load_counts_every_line_and_is_idempotent_after_crash(spark, tmp_path):
    valid_line = make_extract_line()
    invalid_line = make_extract_line(price="?")
    lines_df = create_df(
        spark,
        schemas.LINE_SCHEMA,
        make_extract_file(valid_line, "", valid_line, invalid_line),
    )
    log = OrderLog.at(spark, str(tmp_path))
    with stopped_at(log.records, "append"):
        append_order_log(lines_df, log, "2024-03-01 10:00:00.7")
    for _ in range(2):
        assert append_order_log(
            lines_df, log, "2024-03-01 10:00:00.7"
        ) == ExtractLineCounts(2, 1, 2)
    assert_rows_equal(log.records.read(), [RECORD.values()] * 2)
    assert_rows_equal(
        log.rejects.read(), [("orders/made_up.csv", 5, "price", invalid_line)]
    )

    append_order_log(lines_df, log, "2024-03-02")
    assert log.records.read().count() == 4
    with pytest.raises(ValueError, match="another extract"):
        append_order_log(lines_df.filter("line_no < 5"), log, "2024-03-02")


def test_multiline_records_match_stdlib_csv_reader(spark):
    rng, rows, expected = random.Random(1), [], []
    for name in "abc":
        lines = ["".join(rng.choices('"",,a', k=rng.randrange(6))) for _ in range(300)]
        rows += [(name, line_no, text) for line_no, text in enumerate(lines, 1)]
        reader = csv.reader(f"{text}\n" for text in lines)
        for start, end in pairwise([0, *(reader.line_num for _ in reader)]):
            expected.append((name, start + 1, "\n".join(lines[start:end])))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert_rows_equal(
            join_quoted_lines(create_df(spark, schemas.LINE_SCHEMA, rows)), expected
        )
