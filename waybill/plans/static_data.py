"""Queries for dimension tables (buyers, geography, categories) and order enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from waybill.jobs.static_data import refresh_dimension
from waybill.operators import enrichment
from waybill.operators.geography import geo_dimension
from waybill.operators.joins import lookup_join
from waybill.operators.orders import delivered_orders
from waybill.plans.common import Workspace
from waybill.schemas import BUYER_SCHEMA, GEO_POINT_SCHEMA
from waybill.sources.csv_files import read_dimension, write_dimension
from waybill.sources.marketplace import PREVIOUS_DICTIONARY, Marketplace


def refresh_category_dictionary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replace the published category dictionary with the new version and report the changes."""
    source = Marketplace(spark, data_dir)
    dictionary_table = Workspace(spark, work_dir).snapshot("dictionary")
    dictionary_table.replace(source.category_dictionary(PREVIOUS_DICTIONARY), version=0)
    return refresh_dimension(source.category_dictionary(), dictionary_table)


def export_static_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export buyers and geo points to CSV, read them back and count geo_rows per buyer."""
    source = Marketplace(spark, data_dir)
    output_dir = Workspace(spark, work_dir).root
    write_dimension(source.buyers, f"{output_dir}/buyers")
    write_dimension(source.geo_points, f"{output_dir}/geo_points")

    buyers_df = read_dimension(spark, f"{output_dir}/buyers", BUYER_SCHEMA)
    geo_points_df = read_dimension(spark, f"{output_dir}/geo_points", GEO_POINT_SCHEMA)
    points_by_prefix = geo_points_df.groupBy(
        col("zip_prefix").alias("customer_zip_prefix")
    )
    counts_df = points_by_prefix.agg(count("*").alias("geo_rows"))
    return lookup_join(buyers_df, counts_df, "customer_zip_prefix").fillna(
        {"geo_rows": 0}
    )


def build_geo_dimension(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the geography dimension, with one cleaned row per zip prefix."""
    geo_df = geo_dimension(Marketplace(spark, data_dir).geo_points)
    return Workspace(spark, work_dir).stored("geo_dimension", geo_df)


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known products in each delivered order, with their English category names."""
    source = Marketplace(spark, data_dir)
    orders_df = delivered_orders(source.landing, "product_id").drop("delivery_time")
    return enrichment.translate_categories(
        orders_df, source.products, source.category_dictionary()
    )


def orders_with_customer_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each delivered order with its buyer's address, macro-region and coordinates."""
    source = Marketplace(spark, data_dir)
    orders_df = delivered_orders(source.landing, "customer_id").drop("delivery_time")
    return enrichment.with_customer_geo(orders_df, source.buyers, source.geo_points)
