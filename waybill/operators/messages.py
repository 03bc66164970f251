"""Encode and decode message bus records: base64-encoded UTF-8 JSON objects inside envelopes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    try_to_binary,
    try_validate_utf8,
    uuid,
    when,
)
from pyspark.sql.types import DataType, VariantType

from waybill.functions.json_text import (
    unwrap_json_object,
    parse_json_array,
    parse_wrapped_json,
    add_separator_spaces,
    quote_high_precision_numbers,
)
from waybill.functions.parsing import (
    first_failed_check,
    is_parseable_type,
    is_standard_base64,
    parse_as,
    to_base64,
)
from waybill.functions.times import Instant, instant, to_utc_or_now
from waybill.operators.keys import SortOrder
from waybill.operators.row_work import spread, with_parsed
from waybill.schemas import (
    AMOUNT_COLUMNS,
    LANDED_RECORD_SCHEMA,
    LIST_COLUMNS,
    RECORD,
    TEXT,
    TIME,
    build_schema,
    get_column_types,
)

RECORD_FIELDS = tuple(RECORD.names)
_TEXT_FIELDS = tuple(
    name for name, dtype in get_column_types(RECORD).items() if dtype == TEXT
)


def encode_orders(records_df: DataFrame) -> DataFrame:
    """Encode each record into ``data``, with explicit nulls and timezone-naive ISO timestamps."""
    fields = [
        expr(f"replace(string({name}), ' ', 'T') AS {name}") if dtype == TIME else name
        for name, dtype in get_column_types(RECORD).items()
    ]
    body = to_json(struct(*fields), {"ignoreNullFields": "false"})
    return records_df.withColumn("data", to_base64(body))


def to_envelopes(
    records_df: DataFrame, published_at: Instant | None = None, *extra_columns: str
) -> DataFrame:
    """Wrap each record in an envelope with a unique ``ack_id``, passing extra columns through."""
    message = struct(
        "data",
        instant(to_utc_or_now(published_at)).alias("publish_time"),
        lit(None).cast(TEXT).alias("ordering_key"),
    )
    return encode_orders(records_df).select(
        uuid().alias("ack_id"), message.alias("message"), *extra_columns
    )


def unwrap_envelopes(envelopes_df: DataFrame, payload_type: DataType) -> DataFrame:
    """Unwrap envelopes and parse each body into a ``payload`` column of the given type.

    On failure, ``reason`` identifies the stage: ``no_data``, ``base64``, ``utf8`` or ``json``.
    """
    extra_columns = [
        name for name in envelopes_df.columns if name not in ("ack_id", "message")
    ]
    messages_df = spread(envelopes_df.select("ack_id", "message.*", *extra_columns))
    messages_df = with_parsed(
        messages_df, "_bytes", try_to_binary("data", lit("base64"))
    )
    body = quote_high_precision_numbers(try_validate_utf8("_bytes"), AMOUNT_COLUMNS)
    messages_df = with_parsed(
        messages_df, "_frame", parse_wrapped_json(body, payload_type)
    )
    payload = unwrap_json_object(col("_frame"), payload_type)
    reason = first_failed_check(
        {
            "no_data": expr("data IS NULL OR data = ''"),
            "base64": ~is_standard_base64("data", "_bytes"),
            "utf8": isnull("_frame"),
            "json": payload.isNull(),
        }
    )
    return messages_df.withColumns({"payload": payload, "reason": reason}).drop(
        "_bytes", "_frame"
    )


def decode_messages(
    envelopes_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Extract the requested message fields as strings, with the two list fields as JSON.

    Keys are case-sensitive. Unknown keys are ignored, and missing keys give null.
    """
    field_types = {
        name: VariantType() if name in LIST_COLUMNS else TEXT for name in fields
    }
    messages_df = unwrap_envelopes(envelopes_df, build_schema(**field_types))
    field_exprs = [
        (
            f"nullif(to_json(payload.{name}), 'null') AS {name}"
            if name in LIST_COLUMNS
            else f"payload.{name}"
        )
        for name in fields
    ]
    return messages_df.selectExpr("* EXCEPT (payload)", *field_exprs)


def empty_to_null(
    decoded_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Convert empty strings to null, leaving whitespace and list elements unchanged."""
    empty_values = {name: '""' if name in LIST_COLUMNS else "" for name in fields}
    return decoded_df.withColumns(
        {name: expr(f"nullif({name}, '{empty_values[name]}')") for name in fields}
    )


def sellers_to_json(df: DataFrame, column: str = "seller_ids") -> DataFrame:
    """Convert an array or compact JSON to landing format: ``["a", "b"]``, or ``null`` if null."""
    compact_json = (
        col(column) if df.schema[column].dataType == TEXT else to_json(column)
    )
    return df.withColumn(
        column, coalesce(add_separator_spaces(compact_json), lit("null"))
    )


def flatten_messages(
    envelopes_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Return one row per envelope with the requested fields cast to their landing types.

    ``reason`` is null for a valid message, and ``field`` if a value cannot be cast.
    ``sent_empty`` lists the string fields that were empty before being converted to null.
    """
    empty_field_exprs = [
        f"if({name} = '', '{name}', NULL)" for name in fields if name in _TEXT_FIELDS
    ]
    decoded_df = decode_messages(envelopes_df, fields)
    decoded_df = decoded_df.withColumn(
        "sent_empty", concat_ws(",", *map(expr, empty_field_exprs))
    )
    text_df = empty_to_null(decoded_df, fields)
    return _with_landing_types(
        sellers_to_json(text_df) if "seller_ids" in fields else text_df
    )


def _parse_field(text: Column, dtype: DataType) -> Column:
    return parse_as(text, dtype) if is_parseable_type(dtype) else parse_json_array(text)


def _with_landing_types(text_df: DataFrame) -> DataFrame:
    dtypes = get_column_types(LANDED_RECORD_SCHEMA)
    raw_columns = {
        name: f"_text_{name}"
        for name in text_df.columns
        if dtypes.get(name, TEXT) != TEXT
    }
    if not raw_columns:
        return text_df
    values = [
        _parse_field(col(raw), dtypes[name]).alias(name)
        for name, raw in raw_columns.items()
    ]
    # As in with_parsed, a generator prevents downstream filters from reparsing the values.
    typed_df = text_df.withColumnsRenamed(raw_columns).select(
        "*", inline(array(struct(*values)))
    )
    cast_failed = " OR ".join(
        f"{raw} IS NOT NULL AND {name} IS NULL" for name, raw in raw_columns.items()
    )
    reason = coalesce("reason", when(expr(cast_failed), "field"))
    return typed_df.withColumn("reason", reason).select(*text_df.columns)


def log_sort_order() -> SortOrder:
    """Return sort keys that order flattened messages like their log records, field by field.

    Unlike publish times and ack IDs, this order is independent of message delivery.
    """
    sort_keys = []
    for name in RECORD_FIELDS:
        sort_keys.append(parse_json_array(name) if name == "seller_ids" else name)
        if name in _TEXT_FIELDS:
            sort_keys.append(col("sent_empty").contains(name))
    return sort_keys
