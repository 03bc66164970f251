"""Enrich orders with seller, buyer and product attributes.

Input rows must be distinct, normally one per order. Other input columns are preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    isnotnull,
)

from waybill.functions.geo import great_circle_km
from waybill.functions.json_text import extract_string_items
from waybill.operators.geography import with_position, with_region, zip_positions
from waybill.operators.joins import lookup_join
from waybill.scratch import materialize


def parse_seller_ids() -> Column:
    """Parse distinct IDs from the seller_ids JSON string. Non-array values yield no IDs."""
    return array_distinct(extract_string_items("seller_ids"))


def explode_sellers(orders: DataFrame, keep_unlisted: bool = False) -> DataFrame:
    """Explode to one row per order and seller_id. keep_unlisted emits a null if there are none."""
    explode = explode_outer if keep_unlisted else F.explode
    return orders.withColumn("seller_id", explode(parse_seller_ids())).drop(
        "seller_ids"
    )


def explode_products(orders: DataFrame, keep_unlisted: bool = False) -> DataFrame:
    """Explode to one row per order and product_id. keep_unlisted emits a null if there are none."""
    explode = explode_outer if keep_unlisted else F.explode
    return orders.withColumn("product_id", explode(array_distinct("product_id")))


def _columns_except(df: DataFrame, excluded_col: str) -> list[str]:
    return [name for name in df.columns if name != excluded_col]


def with_seller_region(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return one row per order and known seller_state, with its seller_count in that state."""
    seller_states = sellers.select("seller_id", "seller_state").filter(
        isnotnull("seller_state")
    )
    joined = lookup_join(explode_sellers(orders), seller_states, "seller_id", "inner")
    per_state = joined.groupBy(*_columns_except(orders, "seller_ids"), "seller_state")
    return per_state.agg(count("*").alias("seller_count"))


def with_seller_states(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return one row per order with its distinct seller_states, bounded by its seller count."""
    seller_states = sellers.select("seller_id", "seller_state")
    joined = lookup_join(
        explode_sellers(orders, keep_unlisted=True), seller_states, "seller_id"
    )
    per_order = joined.groupBy(*_columns_except(orders, "seller_ids"))
    return per_order.agg(collect_set("seller_state").alias("seller_states"))


def with_customer_state(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Add the buyer's customer_state, or null if the buyer is unknown."""
    return lookup_join(
        orders, buyers.select("customer_id", "customer_state"), "customer_id"
    )


def with_buyer_position(
    orders: DataFrame, buyers: DataFrame, geo_points: DataFrame
) -> DataFrame:
    """Add the buyer's columns, lat and lng without dropping or duplicating orders."""
    geocoded_buyers = with_position(
        buyers, zip_positions(geo_points), "customer_zip_prefix"
    )
    return lookup_join(orders, geocoded_buyers, "customer_id")


def with_customer_geo(
    orders: DataFrame, buyers: DataFrame, geo_points: DataFrame
) -> DataFrame:
    """Add the columns from with_buyer_position plus the macro_region of the buyer's state."""
    buyers_with_region = with_region(buyers, geo_points, "customer_state")
    return with_buyer_position(orders, buyers_with_region, geo_points)


def explode_routes(
    orders: DataFrame, sellers: DataFrame, buyers: DataFrame, geo_points: DataFrame
) -> DataFrame:
    """Return one row per order and seller, with origin, destination and distance in km.

    Every order produces at least one row. Unknown attributes are null.
    """
    origins = with_position(sellers, zip_positions(geo_points), "seller_zip_prefix")
    origins = origins.withColumnsRenamed({"lat": "seller_lat", "lng": "seller_lng"})
    order_sellers = explode_sellers(
        with_buyer_position(orders, buyers, geo_points), keep_unlisted=True
    )
    routes = lookup_join(order_sellers, origins, "seller_id")
    return routes.withColumn(
        "km", great_circle_km("seller_lat", "seller_lng", "lat", "lng")
    )


def resolve_product_categories(
    products: DataFrame, category_lookup: DataFrame
) -> DataFrame:
    """Resolve each product's category to its English name, falling back to the original name."""
    english_name = col("product_category_name_english")
    translations = (
        category_lookup.filter(english_name != "")
        .groupBy("product_category_name")
        .agg(F.min(english_name).alias("translation"))
    )
    return lookup_join(
        products, materialize(translations), "product_category_name"
    ).select(
        "product_id",
        "product_category_name",
        coalesce("translation", "product_category_name").alias("category"),
        isnotnull("translation").alias("translated"),
    )


def translate_categories(
    orders: DataFrame, products: DataFrame, category_lookup: DataFrame
) -> DataFrame:
    """Return one row per order and known product, with the product's category."""
    categories = resolve_product_categories(products, category_lookup)
    return lookup_join(explode_products(orders), categories, "product_id", "inner")
