"""Aggregate static geolocation points, several per zip prefix, into lookup tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    lower,
    min_by,
    nullif,
    struct,
    trim,
    when,
)

from waybill.functions.geo import is_valid_coordinate
from waybill.operators.joins import lookup_join
from waybill.operators.quantiles import compute_medians

LABEL_COLUMNS = ("geo_city", "geo_state", "macro_region")


def zip_positions(geo_points_df: DataFrame) -> DataFrame:
    """Return ``lat`` and ``lng`` per ``zip_prefix``, using medians for robustness to outliers."""
    valid_df = geo_points_df.filter(
        isnotnull("zip_prefix") & is_valid_coordinate("lat", "lng")
    )
    return compute_medians(valid_df, ["zip_prefix"], ["lat", "lng"])


def with_position(df: DataFrame, positions_df: DataFrame, zip_column: str) -> DataFrame:
    """Add ``lat`` and ``lng`` from the ``zip_positions`` lookup, or null for unmatched prefixes."""
    return lookup_join(
        df, positions_df.withColumnRenamed("zip_prefix", zip_column), zip_column
    )


def with_region(
    df: DataFrame, geo_points_df: DataFrame, state_column: str
) -> DataFrame:
    """Add the state's ``macro_region``, or null if the geolocation data has none."""
    by_state = geo_points_df.groupBy(col("geo_state").alias(state_column))
    return lookup_join(
        df, by_state.agg(F.min("macro_region").alias("macro_region")), state_column
    )


def _most_frequent(kind: str) -> Column:
    """Return the most frequent label of the given kind, breaking ties by the smallest label."""
    is_candidate = (col("kind") == kind) & isnotnull("label")
    return min_by("label", when(is_candidate, struct(-col("count"), "label"))).alias(
        kind
    )


def geo_dimension(geo_points_df: DataFrame) -> DataFrame:
    """Build one row per zip prefix: its coordinates and most frequent city, state and region."""
    normalized_city = nullif(lower(trim("geo_city")), lit(""))
    points_df = geo_points_df.filter(isnotnull("zip_prefix")).withColumn(
        "geo_city", normalized_city
    )
    unpivoted_df = points_df.unpivot("zip_prefix", list(LABEL_COLUMNS), "kind", "label")
    labels_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy("zip_prefix")
        .agg(
            expr(f"sum(count) DIV {len(LABEL_COLUMNS)} AS points"),
            *map(_most_frequent, LABEL_COLUMNS),
        )
    )
    dimension_df = labels_df.join(zip_positions(geo_points_df), "zip_prefix", "left")
    return dimension_df.select("zip_prefix", "points", "lat", "lng", *LABEL_COLUMNS)
