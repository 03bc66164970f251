"""Distributed row numbers and running totals.

A window function processes each window partition in a single task. These operators instead
range-partition the rows evenly, compute within each partition, and add a per-partition offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_first,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from waybill.operators.joins import null_safe_join
from waybill.operators.keys import SortOrder
from waybill.schemas import RECORD_KEY
from waybill.scratch import materialize


def _range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort rows, adding a partition ID (``_range``) and consecutive IDs within it (``_place``).

    The result is materialized because a sort resamples its range bounds each time it is planned.
    """
    position_columns = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_columns))


def _preceding_ranges_window(*keys: str):
    return (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_row_number(df: DataFrame, order_by: SortOrder, name: str) -> DataFrame:
    """Add consecutive row numbers starting at 1. The sort order must have no ties."""
    sorted_df = _range_partition(df, order_by)
    sizes_df = sorted_df.groupBy("_range").agg(
        count("*").alias("size"), F.min("_place").alias("first")
    )
    # Safe to collect: there is one offset per shuffle partition, regardless of the row count.
    offsets, next_row_number = [0], 1
    for partition_id, size, first_id in sorted(sizes_df.collect()):
        offsets[partition_id:] = [0] * (partition_id - len(offsets)) + [
            next_row_number - first_id
        ]
        next_row_number += size
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
    return sorted_df.select(*df.columns, (col("_place") + offset).alias(name))


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, totals: Mapping[str, str]
) -> DataFrame:
    """Add per-key running totals of non-null columns, including the current row.

    ``totals`` maps each output column to its source column. The sort order must break any ties
    within a key that would affect the result.
    """
    sorted_df = _range_partition(df, [*keys, *order_by])
    subtotals_df = sorted_df.groupBy(*keys, "_range").agg(
        *[F.sum(column).alias(name) for name, column in totals.items()]
    )
    offset_columns = {name: f"_carried_{name}" for name in totals}
    offsets_df = subtotals_df.select(
        *keys,
        "_range",
        *[
            F.sum(name)
            .over(_preceding_ranges_window(*keys))
            .alias(offset_columns[name])
            for name in totals
        ],
    )
    # Only a partition's first key can continue from an earlier partition, so at most one offset
    # row per shuffle partition is broadcast.
    offsets_df = broadcast(offsets_df.dropna(subset=list(offset_columns.values())))
    partition_window = Window.partitionBy("_range", *keys).orderBy("_place")
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return null_safe_join(sorted_df, offsets_df, [*keys, "_range"], "left").select(
        *df.columns,
        *[
            (
                F.sum(column).over(running_window) + zeroifnull(offset_columns[name])
            ).alias(name)
            for name, column in totals.items()
        ],
    )


def get_latest_order(log_df: DataFrame) -> DataFrame:
    """Return the latest logged record, breaking ties by ascending key, then remaining columns."""
    other_columns = [
        name for name in log_df.columns if name not in ("log_time", *RECORD_KEY)
    ]
    return log_df.orderBy(desc("log_time"), *RECORD_KEY, *other_columns).limit(1)


def rank_by_recency(landing_df: DataFrame) -> DataFrame:
    """Add ``row_no`` to landing rows by descending publish time, with nulls first."""
    return with_row_number(
        landing_df, [desc_nulls_first("publish_time"), "ack_id", "id"], "row_no"
    )
