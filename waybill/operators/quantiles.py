"""Compute exact quantiles without collecting a large group's rows in a single task.

Uses the nearest-rank method: quantile p of n ascending values is the one at rank ``ceil(p * n)``.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, shiftright, when

from waybill.operators.joins import lookup_join
from waybill.operators.ordering import with_running_totals
from waybill.scratch import materialize

BUCKET_BITS = 20


def with_cumulative_counts(
    counts_df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Add the cumulative (``places_so_far``) and total (``places``) sum of ``weight`` per key.

    One task processes all distinct values of a key, so they should have low cardinality, such as
    the hours in a few years. ``compute_bucketed_quantiles`` has no such limit.
    """
    key_window = Window.partitionBy(*keys)
    weight_sum = F.sum("weight")
    return counts_df.withColumns(
        {
            "places_so_far": weight_sum.over(key_window.orderBy(column)),
            "places": weight_sum.over(key_window),
        }
    )


def build_histogram(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count rows per key and value, then apply ``with_cumulative_counts``."""
    return with_cumulative_counts(
        df.groupBy(*keys, column).agg(count("*").alias("weight")), keys, column
    )


def _reaches_quantile(rank: Column, fraction: Fraction) -> Column:
    return rank * fraction.denominator >= col("places") * fraction.numerator


def quantile(column: str, fraction: Fraction) -> Column:
    """Return an aggregate expression that computes a quantile from histogram rows."""
    return F.min(when(_reaches_quantile(col("places_so_far"), fraction), col(column)))


def compute_bucketed_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, fractions: Mapping[str, Fraction]
) -> DataFrame:
    """Compute the named quantiles per key for integers of any range, such as microseconds.

    The first pass counts values in coarse buckets and finds the buckets containing a target rank.
    The second pass counts individual values within those buckets only.
    """
    bucketed_df = df.select(
        *keys, column, shiftright(column, BUCKET_BITS).alias("band")
    )
    histogram_df = build_histogram(bucketed_df, keys, "band").withColumn(
        "places_before", col("places_so_far") - col("weight")
    )
    contains_quantile = lit(False)
    for fraction in fractions.values():
        already_reached = _reaches_quantile(col("places_before"), fraction)
        contains_quantile |= (
            _reaches_quantile(col("places_so_far"), fraction) & ~already_reached
        )
    target_buckets_df = histogram_df.filter(contains_quantile).select(
        *keys, "band", "places_before", "places"
    )

    candidates_df = lookup_join(
        bucketed_df,
        materialize(target_buckets_df),
        [*keys, "band"],
        "inner",
        nulls_match=True,
    )
    counts_df = candidates_df.groupBy(*candidates_df.columns).count()
    rank_in_bucket = F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy(column)
    )
    return (
        counts_df.withColumn("places_so_far", col("places_before") + rank_in_bucket)
        .groupBy(*keys)
        .agg(
            *[
                quantile(column, fraction).alias(name)
                for name, fraction in fractions.items()
            ]
        )
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute per-key medians of non-null columns, averaging the middle two for even counts.

    Uses running totals because Spark's built-in median holds all of a key's values in a single
    task's memory.
    """
    group_keys = [*keys, "name"]
    unpivoted_df = df.unpivot(list(keys), list(columns), "name", "value")
    counts_df = unpivoted_df.groupBy(*group_keys, "value").count()
    cumulative_df = with_running_totals(
        counts_df, group_keys, ["value"], {"places_so_far": "count"}
    )
    totals_df = counts_df.groupBy(*group_keys).agg(F.sum("count").alias("places"))

    def build_median_expr(name: str) -> Column:
        lower, upper = (
            expr(
                f"min(value) FILTER (WHERE name = '{name}' AND 2 * places_so_far {op} places)"
            )
            for op in (">=", ">")
        )
        return ((lower + upper) / 2).alias(name)

    histogram_df = lookup_join(cumulative_df, totals_df, group_keys, nulls_match=True)
    return histogram_df.groupBy(*keys).agg(*map(build_median_expr, columns))
