"""Find a column's frequent items (heavy hitters) in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, spark_partition_id

# Number of intermediate sketches in the two-stage merge of per-task sketches.
SKETCH_SHARDS = 256


def find_frequent_items(df: DataFrame, min_share: float) -> DataFrame:
    """Return ``item``, ``count`` and ``total`` for values with at least ``min_share`` of the rows.

    ``df`` must have a single column. Only fixed-size sketches are shuffled. They overestimate a
    share by less than ``min_share / 10`` and never underestimate, so there are no false negatives.
    """
    top_k = round(2 / min_share)
    max_tracked = round(50 / min_share)
    shards = df.toDF("item").groupBy(
        (spark_partition_id() % SKETCH_SHARDS).alias("lane")
    )
    sketches_df = shards.agg(
        expr(f"approx_top_k_accumulate(item, {max_tracked}) AS sketch"),
        expr("count(*) AS total"),
    )
    # Group by a constant: a global aggregate would try to merge sketches even on empty input.
    merged_df = sketches_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        expr("sum(total) AS total"),
    )
    items_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "total"
    )
    return items_df.filter(col("count") / col("total") >= min_share)
