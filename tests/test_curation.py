"""Tests for curating landing rows."""

from decimal import Decimal

from pyspark.sql.functions import expr

from tests.compare import assert_rows_equal
from tests.rows import at, create_df, landed
from waybill.operators.curation import curate_orders
from waybill.schemas import DELIVERED_AT, LANDING_SCHEMA, PURCHASED_AT


def test_delivery_hours_are_floored_after_truncating_to_seconds(spark):
    cases = [
        ("01:00:00", "01:59:59", 0),
        ("01:00:00", "02:00:00", 1),
        ("01:00:00", "00:30:00", -1),
        ("00:00:00.9", "01:00:00.1", 1),
    ]
    rows = [
        landed(
            n,
            **{
                PURCHASED_AT: at(f"2023-05-01 {start}"),
                DELIVERED_AT: at(f"2023-05-01 {end}"),
            },
        )
        for n, (start, end, _) in enumerate(cases)
    ]
    curated_df = curate_orders(create_df(spark, LANDING_SCHEMA, rows)).select(
        "order_id", "delivery_time"
    )
    assert_rows_equal(curated_df, [(f"o{n}", case[2]) for n, case in enumerate(cases)])


def test_amounts_round_half_away_from_zero(spark):
    row = landed(1, price=Decimal("1.005"), payment_value=Decimal("-1.005"))
    curated_row = curate_orders(create_df(spark, LANDING_SCHEMA, [row])).first()
    assert (curated_row.price, curated_row.payment_value) == (1.01, -1.01)


def test_drops_rows_only_for_nulls_in_retained_columns(spark):
    rows = [
        landed(1, order_approved_at=None, order_status="canceled"),
        landed(2, payment_type="", seller_ids="null", product_id=[None]),
        landed(3, order_delivered_customer_date=None),
        landed(4, product_id=None),
    ]
    assert_rows_equal(
        curate_orders(create_df(spark, LANDING_SCHEMA, rows)).select("order_id"),
        [("o1",), ("o2",)],
    )


def test_unknown_columns_pass_through_and_must_not_be_null_or_nan(spark):
    extra_columns = {
        "insured value.eur": expr("CAST(if(id = 2, NULL, 1.0055) AS decimal(12, 4))"),
        "ratio": expr("if(id = 3, double('NaN'), 0.5D)"),
    }
    landing_df = create_df(
        spark, LANDING_SCHEMA, [landed(n) for n in (1, 2, 3)]
    ).withColumns(extra_columns)
    curated_df = curate_orders(landing_df).select(
        "order_id", "`insured value.eur`", "ratio"
    )
    assert_rows_equal(curated_df, [("o1", 1.0055, 0.5)])


def test_parses_string_timestamps(spark):
    timestamp_text = expr("if(id = 1, '2023-05-02 00:00:00', 'unknown')")
    landing_df = create_df(spark, LANDING_SCHEMA, [landed(1), landed(2)]).withColumn(
        DELIVERED_AT, timestamp_text
    )
    assert_rows_equal(
        curate_orders(landing_df).select("order_id", "delivery_time"), [("o1", 24)]
    )


def test_empty_input_produces_curated_schema(spark):
    curated_df = curate_orders(create_df(spark, LANDING_SCHEMA, []))
    assert curated_df.isEmpty()
    assert (len(curated_df.columns), curated_df.columns[-1]) == (20, "delivery_time")
