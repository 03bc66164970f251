"""Report tests on a synthetic six-order marketplace with hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.compare import assert_rows_equal
from tests.rows import at, create_df, landed
from waybill import schemas
from waybill.plans.catalog import discover_queries
from waybill.schemas import DELIVERED_AT, ESTIMATED_DELIVERY, PURCHASED_AT

JAN, FEB, APR = (date(2023, month, 1) for month in (1, 2, 4))
# The scores per order and state are 5, 5, 3, 4 and 1, with a mean of 3.6 and a variance of 2.24.
SINGLE_ORDER_MARGIN = 1.96 * 2.24**0.5


def make_order(
    order_number: int, sellers: str, month: date, days: int, load_time: str, **overrides
) -> dict:
    """Build a landing record with an estimated delivery date two days after purchase."""
    purchased_at = at(f"{month} 09:00")
    day_offsets = {PURCHASED_AT: 0, ESTIMATED_DELIVERY: 2, DELIVERED_AT: days}
    timestamps = {
        column: purchased_at + timedelta(offset)
        for column, offset in day_offsets.items()
    }
    return landed(
        order_number,
        f"2024-03-01 {load_time}",
        seller_ids=sellers,
        **timestamps,
        **overrides,
    )


def header(
    order_id: str,
    status: str | None,
    purchase_day: int,
    delivery_day: int | None,
    buyer="c1",
) -> dict:
    timestamps = {
        PURCHASED_AT: at(f"2023-05-0{purchase_day}"),
        DELIVERED_AT: delivery_day and at(f"2023-05-0{delivery_day}"),
    }
    return {
        "order_id": order_id,
        "customer_id": buyer,
        "order_status": status,
        **timestamps,
    }


SECOND_PAYMENT = {
    "order_id": "o1",
    "payment_sequential": 2,
    "payment_value": Decimal("1.005"),
}
LANDING = [
    make_order(1, '["s1", "s3"]', JAN, 1, "10:00:00"),
    make_order(7, '["s1", "s3"]', JAN, 1, "10:00:59", **SECOND_PAYMENT),
    make_order(2, '["s1"]', FEB, 2, "10:04:59.999999"),
    make_order(3, '["s2"]', APR, 2, "10:05:00"),
    make_order(4, '["s2"]', APR, 1, "10:20:00"),
    make_order(5, '["s1", "s2"]', APR, 9, "10:20:00"),
    make_order(6, '["s4"]', APR, 3, "10:20:00"),
]
STATES = {"s1": "AA", "s2": "AA", "s3": "BB", "s4": None}
SCORES = {1: 5, 2: 3, 4: 4, 5: 1}
GEO_POINTS = [
    ("01", 1.0, 10.0, " Rio ", "AA", "south_east"),
    ("01", 2.0, 20.0, "RIO", "AA", "south"),
    ("01", 91.0, 0.0, "astray", None, None),
]
HEADERS = [
    header("h1", "delivered", 1, 3),
    header("h2", None, 3, None),
    header("h3", "canceled", 1, None),
    header("h4", "delivered", 3, 2),
    header("h5", "delivered", 1, 1, buyer="unknown"),
]
PAYMENTS = [
    *[("h1", 1, "voucher", 1, Decimal(10))] * 2,
    ("h1", 2, "voucher", 3, Decimal(5)),
    ("h3", 1, "", None, None),
    ("no header", 1, "voucher", 1, Decimal(99)),
]
TABLES = {
    "order_landing": (schemas.LANDING_SCHEMA, LANDING),
    "sellers": (
        schemas.SELLER_SCHEMA,
        [(seller, None, None, state) for seller, state in STATES.items()],
    ),
    "buyers": (schemas.BUYER_SCHEMA, [("c1", None, None, "AA")]),
    "order_reviews": (
        schemas.REVIEW_SCHEMA,
        [(n, f"o{n}", s, None, None) for n, s in SCORES.items()],
    ),
    "geo_points": (schemas.GEO_POINT_SCHEMA, GEO_POINTS),
    "order_headers": (schemas.ORDER_HEADER_SCHEMA, HEADERS),
    "order_payments": (schemas.PAYMENT_SCHEMA, PAYMENTS),
}

EXPECTED = {
    "delivery_by_state": [
        ("AA", 5, 3.0, 1.0, 2.0, 9.0, 9.0),
        ("BB", 1, 1.0, 1.0, 1.0, 1.0, 1.0),
    ],
    "delivery_outliers": [("o5", "AA", 216, 120)],
    "extreme_states": [
        ("lowest_rated", "AA", 3.25),
        ("slowest", "AA", 3.0),
        ("fastest", "BB", 1.0),
    ],
    "region_rollup": [
        ("state", "south", "AA", 5, 3.0, 3.25),
        ("state", "unknown", "BB", 1, 1.0, 5.0),
        ("region", "south", None, 5, 3.0, 3.25),
        ("region", "unknown", None, 1, 1.0, 5.0),
        ("all", None, None, 5, 16 / 6, 3.6),
    ],
    "monthly_state_trend": [
        ("AA", JAN, 1, 1.0, 5.0, None, 1.0),
        ("AA", FEB, 1, 2.0, 3.0, 1.0, 1.5),
        ("AA", APR, 3, 4.0, 2.5, None, 3.5),
        ("BB", JAN, 1, 1.0, 5.0, None, 1.0),
    ],
    "seller_scorecard": [
        ("s1", "AA", 3, 4.0, 3.0, 1),
        ("s2", "AA", 3, 4.0, 2.5, 1),
        ("s3", "BB", 1, 1.0, 5.0, 1),
        ("s4", None, 1, 3.0, None, 1),
    ],
    "state_score_margins": [
        ("AA", 4, 3.25, 3.6, SINGLE_ORDER_MARGIN / 2, "unclear"),
        ("BB", 1, 5.0, 3.6, SINGLE_ORDER_MARGIN, "unclear"),
    ],
    "promise_by_lane": [("AA", "AA", 5, 2.0, 0.2, 9), ("BB", "AA", 1, 2.0, 0.0, 1)],
    "monthly_revenue": [
        (JAN, 1, 2, 10, Decimal("2.50"), Decimal("13.51")),
        (FEB, 1, 1, 10, Decimal("2.50"), Decimal("12.50")),
        (APR, 4, 4, 40, 10, 50),
    ],
    "load_throughput": [
        (at("2024-03-01 10:00"), 3, 2, False, 0, 3),
        (at("2024-03-01 10:05"), 1, 1, False, 0, 4),
        (at("2024-03-01 10:20"), 3, 3, False, 2, 7),
    ],
    "open_order_backlog": [
        ("AA", date(2023, 5, 1), 1, 0, 1),
        ("AA", date(2023, 5, 3), 1, 1, 1),
        (None, date(2023, 5, 1), 1, 1, 0),
    ],
    "payment_mix": [
        ("AA", "voucher", 2, 1, 15, 2.0, 2 / 3),
        ("AA", None, 1, 1, None, None, 1 / 3),
    ],
    "build_geo_dimension": [("01", 3, 1.5, 15.0, "rio", "AA", "south")],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("worked")
    for name, (schema, rows) in TABLES.items():
        create_df(spark, schema, rows).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, name):
    assert_rows_equal(discover_queries()[name](spark, data_dir), EXPECTED[name])


def test_dashboard_cube_counts_each_order_once_per_cell(spark, data_dir):
    cube_df = discover_queries()["dashboard_cube"](spark, data_dir)
    cells_df = cube_df.filter("omitted IN (3, 7)").drop(
        "customer_state", "purchase_month"
    )
    expected_by_state = [
        (3, "AA", 5, 3.0, 3.25),
        (3, "BB", 1, 1.0, 5.0),
        (3, None, 1, 3.0, None),
    ]
    assert_rows_equal(cells_df, [*expected_by_state, (7, None, 6, 3.0, 3.25)])
