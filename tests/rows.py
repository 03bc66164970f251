"""Test data builders. All orders, people and places in the tests are synthetic."""

import base64
import csv
import io
import json
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill import schemas

at = datetime.fromisoformat

RECORD = {
    "log_time": at("2024-03-01 10:00:00"),
    "order_id": "o1",
    "customer_id": "c1",
    "order_status": "delivered",
    "order_purchase_timestamp": at("2023-05-01 00:00:00"),
    "order_approved_at": at("2023-05-01 01:00:00"),
    "order_delivered_carrier_date": at("2023-05-02 00:00:00"),
    "order_delivered_customer_date": at("2023-05-03 00:00:00"),
    "order_estimated_delivery_date": at("2023-05-10 00:00:00"),
    "payment_type": "voucher",
    "payment_sequential": 1,
    "payment_installments": 1,
    "payment_value": Decimal("12.50"),
    "order_item_id": 1,
    "product_id": ["p1"],
    "seller_ids": ["s1"],
    "shipping_limit_date": at("2023-05-05 00:00:00"),
    "price": Decimal("10.00"),
    "freight_value": Decimal("2.50"),
}


def record(**overrides) -> dict:
    """Build an order log row with a default delivery time of 48 hours."""
    return RECORD | overrides


def landed(
    row_id: int, load_timestamp: str = "2024-03-01 10:01:00", **overrides
) -> dict:
    """Build a landing row that passes curation. By default, each row ID gets its own order ID."""
    landing_fields = {
        "id": row_id,
        "ack_id": f"a{row_id}",
        "order_id": f"o{row_id}",
        "load_timestamp": at(load_timestamp),
        "publish_time": at(load_timestamp),
        "seller_ids": '["s1"]',
    }
    return RECORD | landing_fields | overrides


def as_json(fields: dict) -> str:
    def serialize_value(value):
        return float(value) if isinstance(value, Decimal) else value.isoformat()

    return json.dumps(fields, default=serialize_value, ensure_ascii=False)


def encoded(body: dict | str | bytes) -> str:
    body = as_json(body) if isinstance(body, dict) else body
    return base64.b64encode(body.encode() if isinstance(body, str) else body).decode()


def make_envelope(
    ack_id: str, data: str | None, published: str | None = "2024-03-01 10:00:30"
) -> dict:
    message = {
        "data": data,
        "publish_time": published and at(published),
        "ordering_key": None,
    }
    return {"ack_id": ack_id, "message": message}


def make_extract_line(**overrides) -> str:
    """Build one CSV line of an order extract. String values are written as given."""

    def format_field(value) -> str:
        return "{" + ",".join(value) + "}" if isinstance(value, list) else str(value)

    fields = RECORD | overrides
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        format_field(fields[name]) for name in schemas.EXTRACT_SCHEMA.names
    )
    return buffer.getvalue()


def make_extract_file(*lines: str, name: str = "orders/made_up.csv") -> list[dict]:
    numbered_lines = enumerate(
        [",".join(schemas.EXTRACT_SCHEMA.names), *lines], start=1
    )
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples, treating naive datetimes as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


@contextmanager
def stopped_at(target, method: str):
    """Simulate a job crash by patching a method to raise, and assert that the block fails there."""
    with (
        mock.patch.object(target, method, side_effect=RuntimeError("job stopped")),
        pytest.raises(Exception, match="job stopped"),
    ):
        yield
