"""Parse the lines of an order extract into typed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_trunc,
    isnotnull,
    isnull,
    length,
    regexp_replace,
    struct,
    transform,
    when,
)

from waybill.functions.parsing import (
    parse_braced_list,
    first_failed_check,
    is_non_blank,
    is_parseable_type,
    parse_as,
)
from waybill.functions.times import Instant, instant, to_utc_or_now
from waybill.operators.csv_lines import parse_lines
from waybill.operators.row_work import spread
from waybill.schemas import (
    EXTRACT_SCHEMA,
    ID_COLUMNS,
    MAX_ID_LENGTH,
    TIME,
    get_column_types,
)

_PARSED_COLUMN_TYPES = {
    name: dtype
    for name, dtype in get_column_types(EXTRACT_SCHEMA).items()
    if is_parseable_type(dtype)
}
TIME_COLUMNS = tuple(
    name for name, dtype in _PARSED_COLUMN_TYPES.items() if dtype == TIME
)


def parse_order_fields(lines_df: DataFrame) -> DataFrame:
    """Split each order line into its 18 raw string fields, keeping the original line."""
    return parse_lines(spread(lines_df), EXTRACT_SCHEMA).fillna(
        "", EXTRACT_SCHEMA.names
    )


def blank_times_to_null(
    rows: DataFrame, columns: Sequence[str] = TIME_COLUMNS
) -> DataFrame:
    """Convert empty or whitespace-only timestamps, which mark pending order steps, to null."""
    return rows.withColumns(
        {name: when(is_non_blank(rows[name]), rows[name]) for name in columns}
    )


def split_seller_lists(rows: DataFrame, column: str = "seller_ids") -> DataFrame:
    """Parse ``{a, b}`` as an array, without quote handling. Unbraced text gives an empty array."""
    return rows.withColumn(column, coalesce(parse_braced_list(col(column)), array()))


def split_product_lists(rows: DataFrame, column: str = "product_id") -> DataFrame:
    """Parse a SQL array literal such as ``{"a",NULL}``. Unbraced text gives null."""
    items = transform(
        parse_braced_list(col(column)),
        lambda item: when(item != "NULL", regexp_replace(item, r'(?s)^"(.*)"\z', "$1")),
    )
    return rows.withColumn(column, items)


def cast_order_fields(fields_df: DataFrame) -> DataFrame:
    """Cast string fields to their types and add ``reason``: the first failed check, or null."""
    text_df = blank_times_to_null(fields_df).withColumn("_text", struct(*TIME_COLUMNS))
    typed_df = (
        text_df.withColumns(
            {
                name: parse_as(col(name), dtype)
                for name, dtype in _PARSED_COLUMN_TYPES.items()
            }
        )
        .transform(split_product_lists)
        .transform(split_seller_lists)
    )
    failures = {name: isnull(name) for name in (*_PARSED_COLUMN_TYPES, "product_id")}
    for name in TIME_COLUMNS:
        failures[name] &= isnotnull(f"_text.{name}")
    for name in ID_COLUMNS:
        failures[name] = length(name) > MAX_ID_LENGTH
    ordered_failures = {
        name: failures[name] for name in EXTRACT_SCHEMA.names if name in failures
    }
    reason = first_failed_check(
        {"too_few_fields": col("too_few_fields"), **ordered_failures}
    )
    return typed_df.withColumn("reason", reason).drop("_text", "too_few_fields")


def with_arrival_timestamp(
    rows: DataFrame,
    column: str,
    arrived_at: Instant | None = None,
    unit: str = "microsecond",
) -> DataFrame:
    """Add a constant arrival timestamp (default: now), truncated to ``unit``."""
    return rows.withColumn(column, date_trunc(unit, instant(to_utc_or_now(arrived_at))))
