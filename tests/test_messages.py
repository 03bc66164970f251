"""Tests for message encoding, decoding, publishing and landing. Corrupt messages are synthetic."""

import base64
import json
from datetime import timedelta
from decimal import Decimal
from unittest import mock

import pytest

from tests.compare import assert_rows_equal, connect, sort_rows, collect_sorted_rows
from tests.rows import at, encoded, make_envelope, create_df, landed, record, stopped_at
from waybill import schemas
from waybill.functions.times import to_utc
from waybill.jobs import land
from waybill.jobs.collect import fetch_orders, publish_new_orders
from waybill.jobs.drain import TopicConsumer
from waybill.jobs.land import Landing, archive_landing, land_messages, land_topic
from waybill.operators.enrichment import parse_seller_ids
from waybill.operators.messages import flatten_messages
from waybill.plans import intake, steps
from waybill.plans.catalog import with_shared_views
from waybill.reports.data_quality import payload_key_audit
from waybill.sources.topic import OrderedTopic, Topic, envelopes_from_kafka
from waybill.storage.cursor import Cursor
from waybill.storage.tables import BatchTable

REJECT_CASES = [
    (None, "no_data"),
    ("", "no_data"),
    ("%%e30=", "base64"),
    ("e30", "base64"),
    ("e3\r\n0=\r\n", "base64"),
    ("e30 ", "base64"),
    ("e30=e30=", "base64"),
    ("====", "base64"),
    (encoded(b'{"a": "\xff"}'), "utf8"),
    (encoded(b'{"a": "\xed\xa0\x80"}'), "utf8"),
    (encoded(" "), "json"),
    (encoded("{bad"), "json"),
    (encoded("null"), "json"),
    (encoded("[{}]"), "json"),
    (encoded('""'), "json"),
    (encoded("{'a': 1}"), "json"),
    (encoded('{"a": NaN}'), "json"),
    (encoded("{} more"), "json"),
    (encoded("{},{}"), "json"),
    (encoded("{}]}"), "json"),
    (encoded('{"order_id":"x"}],"z":[1'), "json"),
    (encoded('{"order_id":"x"},{}],"z":[1'), "json"),
    (encoded('{"order_id":"x"}],"closed":true}'), "json"),
    (encoded('{"price": "n/a"}'), "field"),
    (encoded('{"price": " "}'), "field"),
    (encoded('{"price": 100000000}'), "field"),
    (encoded('{"order_item_id": 1.0}'), "field"),
    (encoded('{"order_item_id": true}'), "field"),
    (encoded('{"log_time": 1700000000}'), "field"),
    (encoded('{"product_id": "[\\"a\\"]"}'), "field"),
    (encoded(" {}\n"), None),
    (encoded('{"Price": "n/a", "seller_ids": 7}'), None),
    (encoded('{"price": "n/a", "price": 1}'), None),
    (encoded('{"seller_ids":{"a":1,"a":2}}'), None),
]


def decode_payload(data: str) -> tuple:
    """Decode a message payload into a record tuple without using Spark."""
    payload = json.loads(base64.b64decode(data, validate=True), parse_float=Decimal)
    assert list(payload) == schemas.RECORD.names
    column_types = schemas.get_column_types(schemas.RECORD)
    return tuple(
        at(v) if v and column_types[name] == schemas.TIME else v
        for name, v in payload.items()
    )


def test_reject_reason_identifies_failed_decoding_stage(spark):
    envelopes = [
        make_envelope(str(n), data) for n, (data, _) in enumerate(REJECT_CASES)
    ]
    messages = flatten_messages(create_df(spark, schemas.ENVELOPE_SCHEMA, envelopes))
    assert_rows_equal(messages.select("data", "reason"), REJECT_CASES)


@pytest.mark.parametrize(
    ("name", "sent_and_landed"),
    [
        ("payment_type", [("", None), (" ", " ")]),
        (
            "price",
            [
                ("1.00005", Decimal("1.0001")),
                (-1.00005, Decimal("-1.0001")),
                ("", None),
            ],
        ),
        (
            "log_time",
            [
                (f"2023-05-01T{t}", at("2023-05-01 10:20"))
                for t in ("10:20Z", "12:20+02")
            ],
        ),
        ("product_id", [(["", None], ["", None]), ("", None), ([], [])]),
        (
            "seller_ids",
            [(s, json.dumps(s)) for s in (None, [], ["a", 'b",c\\'], {"a": [1, 2]})],
        ),
    ],
)
def test_payload_values_are_cast_to_landing_types(spark, name, sent_and_landed):
    envelopes = [
        make_envelope("a", encoded({name: sent})) for sent, _ in sent_and_landed
    ]
    messages = flatten_messages(
        create_df(spark, schemas.ENVELOPE_SCHEMA, envelopes), [name]
    )
    assert_rows_equal(
        messages.select(name, "reason"), [(value, None) for _, value in sent_and_landed]
    )


def test_unquoted_amount_is_rounded_from_full_precision(spark):
    envelopes = [make_envelope("a", encoded('{"price": 1.00004999999999999999}'))]
    assert (
        flatten_messages(create_df(spark, schemas.ENVELOPE_SCHEMA, envelopes))
        .first()
        .price
        == 1
    )


def test_parse_seller_ids_keeps_only_strings_from_valid_json_arrays(spark):
    cases = [
        (
            '[7, true, {"a": 1, "a": "s"}, null, ["s"], "s1", "", "\\"7"]',
            ["s1", "", '"7'],
        ),
        (' [ "end" ] ', ["end"]),
        ("[]", []),
        *[
            (text, None)
            for text in ('["s1"] junk', '["s"],["end"]]', '["s"]]', '"s"', "null", "")
        ],
    ]
    df = create_df(spark, "seller_ids string", [(text,) for text, _ in cases])
    assert_rows_equal(df.select("*", parse_seller_ids()), cases)


def test_large_message_is_not_truncated(spark):
    sellers = [f"seller {n}" for n in range(20_000)] + ["\\" * 20_000]
    envelopes = create_df(
        spark,
        schemas.ENVELOPE_SCHEMA,
        [make_envelope("a", encoded(record(seller_ids=sellers)))],
    )
    assert flatten_messages(envelopes).first().seller_ids == json.dumps(sellers)


def test_encode_decode_round_trip(spark, shop, rough_dir):
    encoded_rows = steps.encode_orders(spark, rough_dir).collect()
    assert_rows_equal(shop.log, [decode_payload(row.data) for row in encoded_rows])


def test_published_messages_match_valid_records(spark, rough_dir):
    messages = collect_sorted_rows(intake.publish_order_messages(spark, rough_dir))
    valid_sql = with_shared_views(
        "SELECT * FROM valid_log WHERE log_time <= '2024-03-15'"
    )
    records = [decode_payload(message[-1]) for message in messages]
    assert sort_rows(records) == sort_rows(connect(rough_dir).sql(valid_sql).fetchall())
    assert [m[:5] for m in messages] == [
        (r[1], r[13], r[10], r[0], None) for r in records
    ]


@pytest.mark.parametrize(
    ("step", "empty"), [(steps.decode_messages, ""), (steps.empty_to_null, None)]
)
def test_decoded_fields_match_python_json_parser(spark, shop, rough_dir, step, empty):
    payloads = []
    for ack_id, data in shop.messages.select("ack_id", "message.data").collect():
        try:
            payloads.append(
                (
                    ack_id,
                    dict(**json.loads(base64.b64decode(data, validate=True).decode())),
                )
            )
        except (TypeError, ValueError):
            continue
    rows = sorted(step(spark, rough_dir).collect(), key=lambda row: row.ack_id)
    for row, (ack_id, payload) in zip(
        rows, sorted(payloads, key=lambda pair: pair[0]), strict=True
    ):
        assert row.ack_id == ack_id
        for name in schemas.RECORD.names:
            expected = empty if payload.get(name) == "" else payload.get(name)
            is_verbatim = (
                expected is None
                or isinstance(expected, str)
                and name not in schemas.LIST_COLUMNS
            )
            assert (row[name] if is_verbatim else json.loads(row[name])) == expected


def test_payload_audit_uses_last_value_of_duplicate_key(spark):
    payloads = [
        '{"note": null, "note": ""}',
        '{"note": "", "x": 1, "note": null}',
        "{}",
    ]
    envelopes = create_df(
        spark,
        schemas.ENVELOPE_SCHEMA,
        [make_envelope(payload, encoded(payload)) for payload in payloads] * 2,
    )
    assert_rows_equal(
        payload_key_audit(envelopes).filter("key_name = 'note'"),
        [("note", False, 2, 1, 1, 1)],
    )


def test_kafka_records_are_converted_to_envelopes(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    value = json.dumps({"order_id": "o" * 100}).encode()
    records = create_df(
        spark, schema, [(None, value, "orders", 3, 17, at("2024-03-01"))]
    )
    messages = flatten_messages(envelopes_from_kafka(records), ["order_id"])
    assert_rows_equal(
        messages.select("ack_id", "order_id", "reason"),
        [("orders-3-17", "o" * 100, None)],
    )


def test_fetch_orders_accepts_string_datetime_or_epoch_cursor(spark):
    times = [
        "2024-03-01 00:00:00",
        "2024-03-01 00:00:00.000001",
        "2024-03-02",
        "2024-03-03",
    ]
    log = create_df(
        spark, schemas.RECORD, [record(log_time=at(time)) for time in times]
    )
    for since in (times[0], "2024-03-01T09:00:00+09:00", at(times[0]), 1709251200):
        valid, _ = fetch_orders(log, since, times[2])
        assert_rows_equal(valid.select("log_time"), [(at(times[1]),), (at(times[2]),)])


def test_publish_new_orders_is_idempotent(spark, tmp_path):
    watermark = at("2024-03-01 11:00:00.123456")
    rows = [
        record(),
        record(log_time=watermark, price=None),
        record(log_time=at("2024-03-09")),
    ]
    log = create_df(spark, schemas.RECORD, rows)
    topic = Topic(spark, f"{tmp_path}/topic")
    cursor = Cursor(spark, f"{tmp_path}/cursor")
    rejects = BatchTable(spark, f"{tmp_path}/invalid", schemas.REJECTED_RECORD_SCHEMA)

    assert publish_new_orders(log, topic, rejects, cursor, "2024-02-01") is None
    assert not list(topic.pulls())
    with stopped_at(cursor, "commit"):
        publish_new_orders(log, topic, rejects, cursor, "2024-03-02")
    publish_new_orders(log, topic, rejects, cursor, "2024-03-02")
    assert publish_new_orders(log, topic, rejects, cursor, "2024-03-02") is None
    assert cursor.position() == to_utc(watermark)
    assert topic.published().count() == 1
    assert_rows_equal(rejects.read().select("errors"), [("price",)])

    publish_new_orders(log, topic, rejects, cursor, "2024-03-09")
    assert topic.published().select("ack_id").distinct().count() == 2


def test_landing_deduplicates_by_record_key(spark, tmp_path):
    existing = create_df(spark, schemas.LANDING_SCHEMA, [landed(41, order_id="old")])
    landing = Landing.at(spark, str(tmp_path), start_with=existing)
    pull = create_df(
        spark,
        schemas.ENVELOPE_SCHEMA,
        [
            make_envelope("a", encoded(record()), published=None),
            make_envelope("c", encoded(record())),
            make_envelope("d", encoded(record())),
            make_envelope("b", encoded({})),
            make_envelope("e", encoded(record(order_id="old"))),
            *[make_envelope("f", "%")] * 2,
        ],
    )
    assert_rows_equal(
        land_messages(pull, landing).select("id", "ack_id"), [(42, "b"), (43, "c")]
    )
    assert land_messages(pull, landing).isEmpty()
    assert landing.records.batches() == [0, 1]
    assert_rows_equal(landing.records.read().filter("id = 41"), existing)
    assert landing.records.read().count() == 3
    assert_rows_equal(
        landing.rejects.read().select("ack_id", "reason"), [("f", "base64")]
    )


def test_lookback_expires_old_keys_without_reusing_ids(spark, tmp_path):
    existing = create_df(
        spark,
        schemas.LANDING_SCHEMA,
        [landed(7, "2024-03-01"), landed(2, "2024-03-09")],
    )
    landing = Landing.at(spark, str(tmp_path), existing, look_back=timedelta(days=7))
    landing.records.append(existing.limit(0))
    redelivered = [
        make_envelope(order, encoded(record(order_id=order))) for order in ("o7", "o2")
    ]
    inserted = land_messages(
        create_df(spark, schemas.ENVELOPE_SCHEMA, redelivered), landing, "2024-03-10"
    )
    assert_rows_equal(inserted.select("id", "order_id"), [(8, "o7")])


def test_pull_is_acknowledged_only_after_landing(spark, tmp_path):
    topic = Topic(spark, f"{tmp_path}/topic")
    landing = Landing.at(spark, f"{tmp_path}/landing")
    # Null sorts before the empty string in the log, although both land as null.
    duplicates = [
        record(payment_type=""),
        record(payment_type=None, payment_installments=9),
    ]
    topic.publish_messages(create_df(spark, schemas.RECORD, duplicates))
    with stopped_at(landing.records, "append"):
        land_topic(topic, landing)
    assert [land_topic(topic, landing), land_topic(topic, landing)] == [1, 0]
    assert_rows_equal(landing.records.read().select("payment_installments"), [(9,)])


def make_envelopes_df(spark, *orders):
    envelopes = [
        make_envelope(f"for {order}", encoded(record(order_id=order)))
        for order in orders
    ]
    return create_df(spark, schemas.ENVELOPE_SCHEMA, envelopes)


def test_archived_and_compacted_keys_are_still_deduplicated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(land, "PULLS_PER_KEY_TABLE", 2)
    landing = Landing.at(spark, f"{tmp_path}/landing")
    for batch in (
        [landed(1, "2024-03-01")],
        [landed(2, "2024-03-02"), landed(3, "2024-03-03")],
    ):
        landing.records.append(create_df(spark, schemas.LANDING_SCHEMA, batch))
    cursor = Cursor(spark, f"{tmp_path}/cursor", starts_at="2024-03-02")
    with stopped_at(BatchTable, "archive"):
        archive_landing(landing, cursor, "2024-03-09")
    for cutoff in ("2024-03-09", "2024-01-01"):
        assert archive_landing(landing, cursor, cutoff) == to_utc("2024-03-02")
    land_messages(make_envelopes_df(spark, "o1", "o2", "o3", "o4"), landing)

    assert_rows_equal(landing.archived().select("order_id"), [("o1",), ("o2",)])
    assert_rows_equal(landing.live().select("order_id"), [("o3",), ("o4",)])
    assert not (tmp_path / "landing/records/batches/batch_id=0").exists()
    existing_keys = landing.held_keys(schemas.RECORD_KEY, to_utc("2024-03-09"))
    assert existing_keys.count() == 4
    assert all(
        "/keys/" in path or "batch_id=2/" in path for path in existing_keys.inputFiles()
    )


def test_consumer_writes_one_receipt_per_message_after_restart(spark, tmp_path):
    topic = OrderedTopic(spark, f"{tmp_path}/topic", chunk_size=2, file_format="json")
    malformed = create_df(
        spark, schemas.ENVELOPE_SCHEMA, [make_envelope("broken", "%")]
    )
    topic.forward(make_envelopes_df(spark, "b").union(malformed), ["ack_id"])
    topic.publish_messages(
        create_df(spark, schemas.RECORD, [record(order_id=o) for o in "baa"])
    )
    landing = Landing.at(spark, f"{tmp_path}/landing")
    consumer = TopicConsumer(spark, f"{tmp_path}/drain")
    with stopped_at(consumer.receipts, "append"):
        consumer.run(topic, landing, pull_size=4)
    for _ in range(2):
        consumer.run(topic, landing, pull_size=4)
    assert_rows_equal(
        consumer.receipts.read().select(
            "position", "chunk_no", "pull_no", "order_id", "outcome"
        ),
        [
            (1, None, 1, None, "rejected"),
            (2, None, 1, "b", "landed"),
            (3, 1, 1, "a", "landed"),
            (4, 1, 1, "a", "repeat"),
            (5, 2, 2, "b", "repeat"),
        ],
    )
    assert landing.records.read().count() == 2


def create_backlog_topic(spark, path, orders):
    """Create a topic with one message per character and descending ack IDs; ``%`` is malformed."""
    payloads = [
        order if order == "%" else encoded(record(order_id=order)) for order in orders
    ]
    envelopes = [
        make_envelope(str(99 - n), payload) for n, payload in enumerate(payloads)
    ]
    topic = OrderedTopic(spark, f"{path}/topic")
    backlog = create_df(spark, schemas.ENVELOPE_SCHEMA, envelopes)
    topic.forward(backlog, [backlog.ack_id.desc()])
    return topic


def test_spark_job_count_does_not_scale_with_pull_count(spark, tmp_path):
    topic = create_backlog_topic(spark, tmp_path, "abcdefgh")
    sc = spark.sparkContext
    job_counts = {}
    for num_pulls in (1, 8):
        path = f"{tmp_path}/{num_pulls}"
        landing = Landing.at(spark, f"{path}/landing")
        consumer = TopicConsumer(spark, f"{path}/drain")
        sc.setLocalProperty("spark.jobGroup.id", path)
        try:
            consumer.run(topic, landing, pull_size=8 // num_pulls)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert landing.records.read().count() == 8
        assert (
            consumer.receipts.batches()
            == landing.records.batches()
            == [*range(1, num_pulls + 1)]
        )
        job_counts[num_pulls] = len(sc.statusTracker().getJobIdsForGroup(path))
    assert 0 < job_counts[8] < 1.5 * job_counts[1]


@pytest.mark.parametrize("step", ["begin", "append", "finish"])
def test_consumer_with_read_ahead_resumes_after_last_committed_pull(
    spark, tmp_path, step
):
    topic = create_backlog_topic(spark, tmp_path, "abc%daxbedf")
    existing = create_df(spark, schemas.LANDING_SCHEMA, [landed(10, order_id="x")])
    landing = Landing.at(spark, f"{tmp_path}/landing", start_with=existing)
    consumer = TopicConsumer(spark, f"{tmp_path}/drain")
    target = consumer.receipts if step == "append" else consumer._pulls
    original_method = getattr(target, step)

    def fail_on_third_pull(*args):
        if args[-1 if step == "append" else 0] == 3:
            raise InterruptedError
        return original_method(*args)

    with mock.patch.object(target, step, fail_on_third_pull), pytest.raises(
        InterruptedError
    ):
        consumer.run(topic, landing, pull_size=2)
    assert consumer.receipts.batches() == ([1, 2, 3] if step == "finish" else [1, 2])
    assert landing.last_id() == (13 if step == "begin" else 14)

    consumer.run(topic, landing, pull_size=2, read_ahead=2)
    skipped_outcomes = {
        4: "rejected",
        6: "repeat",
        7: "repeat",
        8: "repeat",
        10: "repeat",
    }
    assert_rows_equal(
        consumer.receipts.read().select("position", "pull_no", "outcome"),
        [(n, (n + 1) // 2, skipped_outcomes.get(n, "landed")) for n in range(1, 12)],
    )
    assert_rows_equal(
        landing.records.read().select("id", "order_id"), enumerate("xbacdef", 10)
    )
    assert_rows_equal(
        landing.rejects.read().select("data", "reason"), [("%", "base64")]
    )
    assert landing.records.batches() == [0, 1, 2, 3, 4, 5]
    load_times = [
        landing.records.read([batch]).first().load_timestamp for batch in range(6)
    ]
    assert load_times == sorted(set(load_times))
    assert not list(tmp_path.glob("**/_drafts/*"))


def test_topic_files_do_not_exceed_chunk_size(spark, tmp_path):
    topic = Topic(spark, str(tmp_path), chunk_size=2)
    topic.forward(make_envelopes_df(spark, *"abcde").coalesce(1))
    rows_per_file = topic.published().groupBy("_metadata.file_name").count()
    assert_rows_equal(rows_per_file.select("count"), [(2,), (2,), (1,)])
