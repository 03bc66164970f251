"""Quarantine invalid rows with a reason instead of failing the load or silently dropping them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, isnotnull, isnull, length

from waybill.functions.parsing import all_failed_checks
from waybill.schemas import ID_COLUMNS, LIST_COLUMNS, MAX_ID_LENGTH, RECORD

# Fields that must be non-null for a logged record to be served.
REQUIRED_FIELDS = (
    "log_time",
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "payment_sequential",
    "payment_installments",
    "payment_value",
    "order_item_id",
    "price",
    "freight_value",
)


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows (null ``reason``) and rejected rows (all others)."""
    return df.filter(isnull("reason")).drop("reason"), df.filter(isnotnull("reason"))


def validate_orders(records_df: DataFrame) -> DataFrame:
    """Add ``errors``, listing the fields that violate the order schema, and ``is_valid``."""
    failures = {name: isnull(name) for name in REQUIRED_FIELDS}
    for name in ID_COLUMNS:
        failures[name] |= length(name) > MAX_ID_LENGTH
    for name in LIST_COLUMNS:
        failures[name] = exists(name, isnull)
    errors = all_failed_checks(
        {name: failures[name] for name in RECORD.names if name in failures}
    )
    return records_df.withColumn("errors", errors).withColumn(
        "is_valid", col("errors") == ""
    )


def split_invalid(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid records unchanged, and the invalid records with their ``errors``."""
    validated_df = validate_orders(records_df)
    valid_df = validated_df.filter("is_valid").drop("errors", "is_valid")
    return valid_df, validated_df.filter("NOT is_valid").drop("is_valid")
