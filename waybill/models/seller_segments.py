"""Segment sellers by order volume, delivery time and review score."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    expr,
    lit,
    stddev_pop,
    when,
)

from waybill.functions.measures import (
    mean_delivery_days,
    mean_review_score,
    scored_order_count,
    has_variance,
)
from waybill.models.clustering import fit_best_kmeans
from waybill.operators.enrichment import explode_sellers
from waybill.operators.orders import scored_orders
from waybill.scratch import materialize

SEGMENT_FEATURES = ("ln(scored_orders)", "avg_delivery_days", "avg_review_score")
_DELIVERY_DAYS_INDEX = SEGMENT_FEATURES.index("avg_delivery_days")


def build_seller_profiles(
    landing: DataFrame, sellers: DataFrame, reviews: DataFrame, min_orders: int = 5
) -> DataFrame:
    """Compute metrics for each known seller with at least min_orders scored orders."""
    seller_orders = explode_sellers(scored_orders(landing, reviews, "seller_ids"))
    profiles = seller_orders.groupBy("seller_id").agg(
        scored_order_count(), mean_delivery_days(), mean_review_score()
    )
    eligible_profiles = profiles.filter(F.col("scored_orders") >= min_orders)
    return eligible_profiles.join(sellers, "seller_id", "left_semi")


def segment_sellers(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add segment using k-means on standardized features, numbered from 1, fastest delivery first."""
    profiles = materialize(profiles)
    feature_cols = [expr(sql) for sql in SEGMENT_FEATURES]
    stats = [
        array(avg(col), when(has_variance(col), stddev_pop(col)))
        for col in feature_cols
    ]
    stats = profiles.agg(*stats).first()
    if not any(stddev for _, stddev in stats):
        return profiles.withColumn("segment", lit(1))

    scaled_cols = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(feature_cols, stats, strict=True)
    ]
    features = profiles.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = fit_best_kmeans(features, num_segments)

    centroid_days = [
        centroid[_DELIVERY_DAYS_INDEX] for centroid in model.clusterCenters()
    ]
    sorted_cluster_ids = sorted(
        range(len(centroid_days)), key=centroid_days.__getitem__
    )
    segment = array_position(lit(sorted_cluster_ids), F.col("prediction")).cast("int")
    return model.transform(features).select(*profiles.columns, segment.alias("segment"))
