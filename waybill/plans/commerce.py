"""Queries for product categories, revenue, payments and repeat purchases."""

from pyspark.sql import DataFrame, SparkSession

from waybill.reports import sales
from waybill.sources.marketplace import Marketplace


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, delivery days and review score per English product category."""
    source = Marketplace(spark, data_dir)
    return sales.category_scorecard(
        source.landing, source.reviews, source.products, source.category_dictionary()
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, freight and payments, counting each item and payment once."""
    return sales.monthly_revenue(Marketplace(spark, data_dir).landing)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment methods, amounts and installments per buyer state."""
    source = Marketplace(spark, data_dir)
    return sales.payment_mix(source.payments, source.headers, source.buyers)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment total differs from item prices plus freight."""
    source = Marketplace(spark, data_dir)
    return sales.payment_reconciliation(source.items, source.payments)


def repeat_purchase_by_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat purchase rates by the delivery time of each buyer's first order."""
    return sales.repeat_purchase_by_first_delivery(Marketplace(spark, data_dir).landing)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in more than one order, with their lift."""
    return sales.products_bought_together(Marketplace(spark, data_dir).items)
