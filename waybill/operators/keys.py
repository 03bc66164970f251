"""Deduplicate rows by key.

Deduplication uses an aggregate rather than a window, so rows are partially aggregated before the
shuffle and hot keys do not cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, struct

from waybill.operators.joins import prefiltered_semi_join, anti_join
from waybill.schemas import RECORD, RECORD_KEY

SortOrder = Sequence[Column | str]


def nulls_last(*columns: str) -> list[Column | str]:
    """Return an ascending sort order on the columns, with nulls last."""
    return [sort_key for column in columns for sort_key in (isnull(column), column)]


def publish_sort_order() -> list[Column | str]:
    """Return sort keys for the order in which the message bus accepted messages."""
    return nulls_last("publish_time", "ack_id")


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    agg_func: Callable[[Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    fields = {}
    for index, sort_key in enumerate([*order_by, *df.columns]):
        if not isinstance(sort_key, str):
            fields[index] = sort_key.alias(f"_term{index}")
        elif sort_key not in keys:
            fields[sort_key] = sort_key
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*fields.values())).alias("_row"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return deduplicated_df.select(*columns, *aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, **aggregates: Column
) -> DataFrame:
    """Return the first row per key in sort order, plus any aggregates over all rows of the key.

    Nulls sort first and the remaining columns break ties, so the result is deterministic.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min, aggregates)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, **aggregates: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the last row per key in sort order."""
    return _deduplicate_by_key(df, keys, order_by, F.max, aggregates)


def deduplicate_orders(log_df: DataFrame) -> DataFrame:
    """Return the earliest logged record per order, breaking ties by first item and payment."""
    valid_df = log_df.filter(isnotnull("order_id"))
    return first_per_key(valid_df, ["order_id"], ["log_time", *RECORD_KEY])


def drop_redeliveries(landing_df: DataFrame) -> DataFrame:
    """Keep the first published copy of each record, adding its copy count and last load time."""
    return first_per_key(
        landing_df,
        RECORD.names,
        [*publish_sort_order(), "id"],
        copies=count("*"),
        last_loaded_at=F.max("load_timestamp"),
    )


def filter_new_rows(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Return batch rows with no null-safe key match in the existing table.

    The batch should have one row per key. The existing table is filtered to the batch's keys
    during the scan, so it is never shuffled in full.
    """
    matched_keys_df = prefiltered_semi_join(
        existing_df.select(*keys), batch_df, keys
    ).distinct()
    return anti_join(batch_df, matched_keys_df, keys)
