"""Clean landing records for the warehouse.

Every step is a projection or a filter, so the same code works for batch and streaming without a
shuffle. Unrecognized columns pass through.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from waybill.functions.times import hours_between
from waybill.schemas import AMOUNT_COLUMNS, DELIVERED_AT, PURCHASED_AT

# Landing columns that are not loaded into the warehouse.
UNUSED_COLUMNS = (
    "id",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_estimated_delivery_date",
    "ordering_key",
    "delivery_attempt",
)


def get_curated_columns(landing: DataFrame) -> list[str]:
    """Return the landing columns loaded into the warehouse, all of which must be non-null."""
    return [name for name in landing.columns if name not in UNUSED_COLUMNS]


def round_money(
    rows: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS, scale: int = 2
) -> DataFrame:
    """Round amounts half away from zero."""
    return rows.withColumns({name: F.round(name, scale) for name in columns})


def parse_order_times(
    rows: DataFrame, columns: Sequence[str] = (PURCHASED_AT, DELIVERED_AT)
) -> DataFrame:
    """Cast columns that may arrive as strings to timestamps. Malformed values become null."""
    return rows.withColumns({name: col(name).try_cast("timestamp") for name in columns})


def with_delivery_hours(rows: DataFrame) -> DataFrame:
    """Add delivery_time, the whole hours from purchase to delivery. It may be negative."""
    return rows.withColumn("delivery_time", hours_between(PURCHASED_AT, DELIVERED_AT))


def drop_unused(rows: DataFrame) -> DataFrame:
    """Drop the unused columns. They are often null, so this must run before drop_incomplete."""
    return rows.drop(*UNUSED_COLUMNS)


def decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast every decimal column to double to match the warehouse's numeric type."""
    decimal_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns(
        {name: col(f"`{name}`").cast("double") for name in decimal_cols}
    )


def drop_incomplete(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns (all columns by default).

    Unlike ``dropna``, IS NOT NULL predicates are pushed down to Parquet and to databases.
    """
    fields = [rows.schema[name] for name in columns or rows.columns]
    float_fields = [
        field for field in fields if isinstance(field.dataType, DoubleType | FloatType)
    ]
    not_null_checks = [f"`{field.name}` IS NOT NULL" for field in fields]
    not_nan_checks = [f"NOT isnan(`{field.name}`)" for field in float_fields]
    return rows.filter(" AND ".join(not_null_checks + not_nan_checks))


def curate_orders(landing: DataFrame) -> DataFrame:
    """Build warehouse rows: drop incomplete records, round amounts and add delivery hours.

    Undelivered orders have no delivery timestamp, so they are filtered out.
    """
    return (
        landing.transform(drop_unused)
        .transform(parse_order_times)
        .transform(drop_incomplete)
        .transform(round_money)
        .transform(decimals_to_double)
        .transform(with_delivery_hours)
    )
