"""Build order-level datasets from records.

The landing table has a row for every version, item, payment and redelivery of an order. Reports
count each order once, so they start from the operators here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, ceil, collect_set, count, expr, sort_array

from waybill.operators.curation import (
    drop_incomplete,
    get_curated_columns,
    with_delivery_hours,
)
from waybill.operators.joins import lookup_join, row_position_hash
from waybill.operators.keys import latest_per_key
from waybill.schemas import EXTRACT_SCHEMA
from waybill.scratch import materialize
from waybill.session import get_shuffle_partitions

# Columns that sort an order's landing rows from oldest to newest.
VERSION_COLUMNS = ("log_time", "id")
# Target number of rows per side in each tile of an order's item-payment join.
TILE_ROWS = 256


def get_delivered_versions(
    landing: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Return rows that pass curation, with version, ``delivery_time`` and requested columns."""
    complete_df = with_delivery_hours(
        drop_incomplete(landing, get_curated_columns(landing))
    )
    extra_columns = [
        *columns,
        *[column.alias(name) for name, column in derived.items()],
    ]
    return complete_df.select(
        "order_id", *VERSION_COLUMNS, "delivery_time", *extra_columns
    )


def delivered_orders(landing: DataFrame, *columns: str, **derived: Column) -> DataFrame:
    """Return the latest version of each delivered order.

    The result has ``order_id``, ``delivery_time`` and the requested and derived columns. Unused
    landing columns are pruned before the shuffle.
    """
    versions_df = get_delivered_versions(landing, *columns, **derived)
    return latest_per_key(versions_df, ["order_id"], VERSION_COLUMNS).drop(
        *VERSION_COLUMNS
    )


def aggregate_review_scores(reviews_df: DataFrame) -> DataFrame:
    """Return the mean ``review_score`` per reviewed order, after deduplicating reviews."""
    scored_df = reviews_df.filter("order_id IS NOT NULL AND review_score IS NOT NULL")
    deduplicated_df = scored_df.select(
        "order_id", "review_id", "review_score"
    ).distinct()
    return deduplicated_df.groupBy("order_id").agg(
        avg("review_score").alias("review_score")
    )


def with_reviews(orders_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    """Add ``review_score``, or null for orders without one.

    Directly after ``delivered_orders``, both sides are unique on and partitioned by ``order_id``,
    so this join needs no shuffle and cannot be skewed.
    """
    return orders_df.join(aggregate_review_scores(reviews_df), "order_id", "left")


def get_orders_with_reviews(
    landing: DataFrame, reviews_df: DataFrame, *columns: str, **derived: Column
) -> DataFrame:
    """Return delivered orders with their ``review_score``, if any."""
    return with_reviews(delivered_orders(landing, *columns, **derived), reviews_df)


def scored_orders(
    landing: DataFrame, reviews_df: DataFrame, *columns: str
) -> DataFrame:
    """Return only the delivered orders that have a ``review_score``."""
    return delivered_orders(landing, *columns).join(
        aggregate_review_scores(reviews_df), "order_id"
    )


def collect_order_members(items_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Collect each order's distinct products and sellers as sorted arrays, plus any aggregates."""
    return items_df.groupBy("order_id").agg(
        sort_array(collect_set("product_id")).alias("product_id"),
        sort_array(collect_set("seller_id")).alias("seller_ids"),
        *aggregates,
    )


def build_order_view(
    headers_df: DataFrame, payments_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Join the order tables into the extract schema, with one row per item-payment pair.

    Each order is a cross join of its items and payments, so large orders are salted across a 2D
    grid of tiles. Each item is replicated across one grid row, and each payment across one column.
    """
    num_tiles = ceil(count("*") / TILE_ROWS)
    orders_df = headers_df.join(
        collect_order_members(items_df, num_tiles.alias("rows")), "order_id"
    )
    orders_df = orders_df.join(
        payments_df.groupBy("order_id").agg(num_tiles.alias("columns")), "order_id"
    )
    orders_df = materialize(orders_df)
    grids_df = materialize(
        orders_df.select("order_id", "rows", "columns").filter("rows * columns > 1")
    )

    def replicate_along(df: DataFrame, axis: str) -> DataFrame:
        return df.withColumn(
            axis, expr(f"explode(sequence(0, coalesce({axis}s, 1) - 1))")
        )

    def assign_tiles(df: DataFrame, salt_axis: str, replication_axis: str) -> DataFrame:
        with_grid_df = lookup_join(
            df.withColumn("lot", row_position_hash()), grids_df, "order_id"
        )
        salted_df = with_grid_df.withColumn(
            salt_axis, expr(f"pmod(lot, coalesce({salt_axis}s, 1))")
        )
        return replicate_along(salted_df, replication_axis).drop(
            "lot", "rows", "columns"
        )

    join_keys = ["order_id", "row", "column"]
    # Tiles are small but fan out in the join, so pin the partition count to prevent AQE coalescing.
    return (
        assign_tiles(items_df.drop("product_id", "seller_id"), "row", "column")
        .repartition(get_shuffle_partitions(items_df.sparkSession), *join_keys)
        .join(replicate_along(replicate_along(orders_df, "row"), "column"), join_keys)
        .join(assign_tiles(payments_df, "column", "row"), join_keys)
        .select(*EXTRACT_SCHEMA.names)
    )
