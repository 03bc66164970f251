"""Sample tables extended with edge-case rows.

The added rows, including the malformed ones, are synthetic test data. They use low-cardinality
values, so ties, duplicate keys and boundary timestamps are common, and one order ID is a hot key.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.rows import at, encoded, make_envelope, make_extract_file, make_extract_line
from waybill import schemas

TICK = timedelta(microseconds=1)
ORDERS = [f"o{n}" for n in range(60)] + ["hot"] * 30 + ["", "O1", "é" * 32, "x" * 33]
SELLERS = [f"s{n}" for n in range(12)]
BUYERS = [f"c{n}" for n in range(12)]
PRODUCTS = [f"p{n}" for n in range(12)]
STATES = ["AA", "AA", "BB", "aa", "", "ÉÉ", None]
PREFIXES = ["00001", "00002", "00003", "", "99999x", None]
ORDER_STATUSES = ["delivered"] * 4 + [
    "shipped",
    "canceled",
    "unavailable",
    "Delivered",
    "",
]
BOUNDARY_DATES = [f"2024-03-{day:02}" for day in (4, 5, 6, 7, 8, 9, 11, 13, 15)]
EDGE_CASE_TEXTS = [
    "",
    " ",
    " padded ",
    'a "b", c',
    "two\nlines",
    "cr\r\nlf",
    "\\N",
    "NULL",
    "é😀",
    None,
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def some(self, values: list) -> list:
        return self.random.choices(values, k=self.pick([0, 1, 1, 1, 2, 3, 5]))

    def holed(self, row: dict, *required: str) -> dict:
        return {
            k: v if k in required or self.random.random() > 0.02 else None
            for k, v in row.items()
        }

    def near(self, timestamp):
        return timestamp + self.pick([-1, 0, 0, 1]) * TICK

    def amount(self) -> Decimal:
        return Decimal(self.pick(["0.00", "10.00", "19.99", "-5.25"]))

    def record(self) -> dict:
        purchased_at = at("2023-06-01") + timedelta(
            days=self.pick([-400, -30, 0, 2, 30, 32, 182])
        )
        offsets = [timedelta(hours=hours) for hours in (-0.5, 0, 1, 48, 48, 72, 900)]
        timestamps = {
            name: self.near(purchased_at + self.pick(offsets))
            for name in schemas.ORDER_HEADER_SCHEMA.names[4:]
        }
        row = {
            "log_time": self.near(at(self.pick(BOUNDARY_DATES))),
            "order_id": self.pick(ORDERS),
            "customer_id": self.pick([*BUYERS, "stranger", ""]),
            "order_status": self.pick(ORDER_STATUSES),
            "order_purchase_timestamp": self.near(purchased_at),
            **timestamps,
            "payment_type": self.pick(["voucher", "credit_card", "", " ", "cartão"]),
            "payment_sequential": self.pick([1, 2, 3, 4]),
            "payment_installments": self.pick([0, 1, 10]),
            "payment_value": self.amount(),
            "order_item_id": self.pick([1, 2, 3, 4]),
            "product_id": self.some([*PRODUCTS, "unlisted", "", None]),
            "seller_ids": self.some([*SELLERS, "unlisted", "", None]),
            "shipping_limit_date": self.near(purchased_at + self.pick(offsets)),
            "price": self.amount(),
            "freight_value": self.amount(),
        }
        return self.holed(row, "log_time")

    def variants(self, row: dict) -> list[dict]:
        """Return the row plus up to three near-duplicates, each differing in at most one field."""
        changed_fields = self.random.sample(sorted(row), self.pick([0, 1, 3]))
        return [row, *[row | {name: self.record()[name]} for name in changed_fields]]

    def landed(self, index: int, row: dict) -> dict:
        lag = timedelta(minutes=self.pick([0, 5, 35, 65, 3000]))
        non_array_json = self.pick([None] * 20 + ['"s1"', '{"s1": "s2"}', "7"])
        landing_fields = {
            "id": 10**9 + index,
            "ack_id": f"a{self.random.randrange(300)}",
            "load_timestamp": self.near(row["log_time"] + lag),
            "publish_time": row["log_time"] + timedelta(seconds=self.pick([0, 0, 300])),
            "seller_ids": non_array_json or json.dumps(row["seller_ids"]),
            "price": Decimal(self.pick(["1.005", "-1.005", "2.0049", "99999999.9950"])),
            "ordering_key": self.pick([None, ""]),
        }
        return self.holed(row | landing_fields, "id", "load_timestamp", "seller_ids")

    def message(self, index: int, row: dict) -> dict:
        edge_cases = [
            {"price": "12.34565"},
            {"price": "n/a"},
            {"payment_value": 1e9},
            {"order_item_id": "2"},
            {"order_item_id": 1.5},
            {"payment_sequential": 2**31},
            {"log_time": "2024-03-13 00:00:00"},
            {"order_approved_at": "2023-02-30T00:00:00"},
            {"order_approved_at": "", "price": "", "product_id": "", "seller_ids": ""},
            {"product_id": '["p1"]'},
            {"seller_ids": "s1"},
            {"seller_ids": ['a "b", c', "d:e"]},
            {"Order_Id": "shouted", "gift": {"order_id": "nested"}, "note": ""},
        ]
        body = encoded(row | self.pick(edge_cases + [{}] * 20))
        malformed_bodies = [
            None,
            "",
            "%%",
            body[:-1],
            *map(encoded, [b"\xff{}", "{bad", "null", "[{}]", "{}"]),
        ]
        publish_time = self.pick([*BOUNDARY_DATES, None])
        return make_envelope(
            f"m{index}", self.pick([body] * 50 + malformed_bodies), publish_time
        )

    def line(self) -> str:
        edge_cases = {
            "order_id": ["o1", "o2", "o3", "", "x" * 33],
            "order_status": ['on "hold", sorry', "", " "],
            "order_purchase_timestamp": [
                "",
                "2023-05-01T01:02:03.5",
                "2023-02-29 00:00:00",
            ],
            "order_delivered_customer_date": ["\t ", "soon"],
            "payment_type": ["", "cartão"],
            "payment_sequential": [" +2 ", "1.0", "", "2147483648"],
            "product_id": ["{}", '{"p1", NULL}', "p1", "{ p2 ,p1}"],
            "seller_ids": ["{ }", "s1", "{s1,,s2}", '{"s1"}'],
            "price": ["1.005", "-1.005", " 3 ", "99999999.995", "NaN"],
            "freight_value": [""],
        }
        line = make_extract_line(
            **{
                name: self.pick(edge_cases[name])
                for name in self.some(sorted(edge_cases))
            }
        )
        truncated = line.rsplit(",", 1)[0]
        return self.pick(
            [line] * 10
            + [f"{line}\r", f"{line},extra", f"{line},", truncated, "", "\r"]
        )


def _generate_extra_rows(seed: int) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    pick = generator.pick
    records = [
        variant
        for _ in range(300)
        for variant in generator.variants(generator.record())
    ]
    messages = [
        generator.message(n, row)
        for n, row in enumerate(generator.random.sample(records, 300))
    ]
    items = [
        row
        | {"product_id": pick([*PRODUCTS, None]), "seller_id": pick([*SELLERS, None])}
        for row in generator.random.sample(records, 200)
        if row["order_id"] is not None
    ]
    payments = [
        row
        for row in generator.random.sample(records, 120)
        if row["order_id"] is not None
    ]
    coordinates = [-91.0, -0.5, 0.0, 0.25, 10.5, 90.0, 200.0, float("nan"), None]
    return {
        "order_log": records[:500] + records[:30],
        "order_landing": [
            generator.landed(n, row)
            for n, row in enumerate(records[350:] + records[-40:])
        ],
        "order_messages": [
            *messages,
            *messages[:30],
            {"ack_id": "bare", "message": None},
        ],
        "csv_lines": make_extract_file(*[generator.line() for _ in range(300)]),
        "order_headers": [
            generator.record() | {"order_id": order_id}
            for order_id in sorted(set(ORDERS[5:]))
        ],
        "order_items": items + items[:20],
        "order_payments": payments + payments[:20],
        "order_reviews": 2
        * [
            {
                "review_id": 10**9 + n,
                "order_id": pick([*ORDERS, None]),
                "review_score": pick([1, 2, 3, 4, 5, None]),
                "review_comment": pick(EDGE_CASE_TEXTS),
                "review_time": pick([at("2022-01-01"), at("2024-04-01"), None]),
            }
            for n in range(150)
        ],
        "sellers": [
            dict(
                zip(
                    schemas.SELLER_SCHEMA.names,
                    (seller_id, pick(PREFIXES), None, pick(STATES)),
                    strict=True,
                )
            )
            for seller_id in SELLERS
        ],
        "buyers": [
            dict(
                zip(
                    schemas.BUYER_SCHEMA.names,
                    (customer_id, pick(PREFIXES), city, pick(STATES)),
                    strict=True,
                )
            )
            for customer_id, city in zip(BUYERS, EDGE_CASE_TEXTS * 2, strict=False)
        ],
        "products": [
            {
                "product_id": product_id,
                "product_category_name": pick(["odds", "", None]),
            }
            for product_id in PRODUCTS
        ],
        "geo_points": [
            {
                "zip_prefix": pick(PREFIXES),
                "lat": pick(coordinates),
                "lng": pick(coordinates),
                "geo_city": pick(["Ärk", "ärk ", " bo", "BO", "", None]),
                "geo_state": pick(STATES[:3] + [None]),
                "macro_region": pick(["north", "south", None]),
            }
            for _ in range(50)
        ],
    }


def write_edge_case_tables(source_dir: Path, target_dir: Path, seed: int = 0) -> None:
    for name, rows in _generate_extra_rows(seed).items():
        sample = pq.read_table(source_dir / f"{name}.parquet")
        combined = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(combined, target_dir / f"{name}.parquet")
    arrivals_file = "message_arrivals.parquet"
    pq.write_table(
        pq.read_table(source_dir / arrivals_file), target_dir / arrivals_file
    )
