"""Data quality checks for order data issues that would silently distort the reports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    split,
    to_date,
    zeroifnull,
)
from pyspark.sql.types import MapType

from waybill.functions.parsing import all_failed_checks
from waybill.operators.curation import get_curated_columns
from waybill.operators.messages import RECORD_FIELDS, unwrap_envelopes
from waybill.schemas import APPROVED_AT, DELIVERED_AT, SHIPPED_AT, PURCHASED_AT, TEXT
from waybill.scratch import materialize

ANOMALY_RULES = {
    "approved_before_purchase": f"{APPROVED_AT} < {PURCHASED_AT}",
    "carrier_before_approved": f"{SHIPPED_AT} < {APPROVED_AT}",
    "delivery_before_carrier": f"{DELIVERED_AT} < {SHIPPED_AT}",
    "delivery_before_purchase": f"{DELIVERED_AT} < {PURCHASED_AT}",
    "delivered_without_date": f"order_status = 'delivered' AND {DELIVERED_AT} IS NULL",
    "date_without_delivered": (
        f"{DELIVERED_AT} IS NOT NULL AND order_status IS DISTINCT FROM 'delivered'"
    ),
}


def timeline_anomalies(landing: DataFrame) -> DataFrame:
    """Return one row per landing row and violated timestamp or status consistency rule."""
    violations = all_failed_checks(
        {name: expr(condition) for name, condition in ANOMALY_RULES.items()}
    )
    anomalous_rows = landing.filter(
        " OR ".join(f"({condition})" for condition in ANOMALY_RULES.values())
    )
    return anomalous_rows.select(
        "id", explode(split(violations, ",")).alias("anomaly"), "order_id"
    )


def curation_loss_report(landing: DataFrame) -> DataFrame:
    """Report which null columns cause curation to drop rows, by load date and order status.

    Rows are pre-aggregated by null pattern, since there are few distinct patterns.
    """
    null_pattern = all_failed_checks(
        {name: isnull(name) for name in get_curated_columns(landing)}
    )
    pattern_counts = landing.groupBy(
        to_date("load_timestamp").alias("load_date"),
        "order_status",
        null_pattern.alias("nulls"),
    ).count()
    group_window = Window.partitionBy("load_date", "order_status")
    counts_with_totals = pattern_counts.withColumns(
        {
            "group_rows": F.sum("count").over(group_window),
            "dropped_rows": F.sum(expr("if(nulls = '', 0, count)")).over(group_window),
        }
    )
    return (
        counts_with_totals.filter("nulls != ''")
        .withColumn("column_name", explode(split("nulls", ",")))
        .groupBy(
            "load_date", "order_status", "column_name", "group_rows", "dropped_rows"
        )
        .agg(
            F.sum("count").alias("null_rows"),
            expr("sum(if(nulls = column_name, count, 0)) AS sole_cause_rows"),
        )
    )


def payload_key_audit(envelopes: DataFrame) -> DataFrame:
    """Count how often each expected or observed payload key is present, null or empty.

    Messages are pre-aggregated by payload shape (the keys and which values are null or empty),
    so only the distinct shapes are exploded.
    """
    payloads = unwrap_envelopes(envelopes, MapType(TEXT, TEXT)).filter(isnull("reason"))
    payload_shapes = payloads.selectExpr(
        "ack_id",
        "map_keys(payload) AS keys",
        "transform(map_values(payload), value -> value = '') AS empties",
    )
    shape_counts = materialize(
        payload_shapes.distinct().groupBy("keys", "empties").count()
    )

    # If a payload has duplicate keys, use the last value.
    position_from_end = "int(array_position(reverse(keys), key_name))"
    observed_keys = shape_counts.withColumn(
        "key_name", explode(array_distinct("keys"))
    ).selectExpr(
        "key_name", "count", f"element_at(empties, -{position_from_end}) AS is_empty"
    )
    expected_keys = envelopes.sparkSession.tvf.explode(lit(list(RECORD_FIELDS))).toDF(
        "key_name"
    )
    all_keys = observed_keys.unionByName(
        expected_keys.withColumn("count", lit(0)), allowMissingColumns=True
    )
    key_stats = all_keys.groupBy("key_name").agg(
        F.sum("count").alias("present"),
        expr("sum(if(is_empty IS NULL, count, 0)) AS null_values"),
        expr("sum(if(is_empty, count, 0)) AS empty_values"),
    )
    message_count = shape_counts.agg(zeroifnull(F.sum("count"))).scalar()
    return key_stats.select(
        "key_name",
        col("key_name").isin(*RECORD_FIELDS).alias("known"),
        "present",
        (message_count - col("present")).alias("absent"),
        "null_values",
        "empty_values",
    )


def _count_orphans(
    relationship: str, foreign_keys: DataFrame, parent: DataFrame
) -> DataFrame:
    ref_counts = (
        foreign_keys.toDF("value").filter(isnotnull("value")).groupBy("value").count()
    )
    parent_keys = parent.select(col(parent.columns[0]).alias("known")).distinct()
    return ref_counts.join(parent_keys, col("value") == col("known"), "left").select(
        lit(relationship).alias("link"),
        expr("zeroifnull(sum(count)) AS refs"),
        expr("zeroifnull(sum(count) FILTER (WHERE known IS NULL)) AS orphan_refs"),
        expr("count_if(known IS NULL) AS orphan_values"),
    )


def orphan_references(
    relationships: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Count foreign keys missing from the parent table's first column, per named relationship.

    Each relationship pairs a single-column DataFrame of foreign keys with its parent table.
    Keys are aggregated before the join, so a hot key is joined only once.
    """
    return reduce(
        DataFrame.union,
        [_count_orphans(name, *tables) for name, tables in relationships.items()],
    )
