"""Choose distribution hub locations using demand-weighted k-means."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from waybill.functions.measures import order_count
from waybill.operators.geography import with_position, zip_positions
from waybill.operators.orders import delivered_orders
from waybill.scratch import materialize


def demand_by_prefix(
    landing: DataFrame, buyers: DataFrame, geo_points: DataFrame
) -> DataFrame:
    """Return the delivered order count, lat and lng for each zip_prefix with known coordinates."""
    customer_counts = (
        delivered_orders(landing, "customer_id")
        .groupBy("customer_id")
        .agg(order_count())
    )
    prefix_counts = (
        customer_counts.join(buyers, "customer_id")
        .groupBy(col("customer_zip_prefix").alias("zip_prefix"))
        .agg(F.sum("orders").alias("orders"))
    )
    return with_position(prefix_counts, zip_positions(geo_points), "zip_prefix").filter(
        "lat IS NOT NULL"
    )


def place_hubs(
    demand: DataFrame, num_hubs: int = 8, max_iterations: int = 10
) -> DataFrame:
    """Locate hubs with weighted k-means, initialized at the zip prefixes with the most orders.

    Spark ML's k-means does not accept initial centroids, so its result would depend on random
    initialization. Only the hub centroids are collected to the driver.
    """
    demand = materialize(demand)
    top_prefixes = demand.orderBy(desc("orders"), "zip_prefix").take(num_hubs)
    centroids = [(prefix.lat, prefix.lng, 0) for prefix in top_prefixes]
    for _ in range(max_iterations if centroids else 0):
        centroids_by_hub = _compute_hub_centroids(demand, centroids)
        new_centroids = [
            centroids_by_hub.get(hub, (lat, lng, 0))
            for hub, (lat, lng, _) in enumerate(centroids)
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    centroid_array = lit([list(map(float, hub)) for hub in centroids]).cast(
        "array<array<double>>"
    )
    return demand.sparkSession.tvf.posexplode(centroid_array).selectExpr(
        "pos + 1 AS hub_no",
        "col[0] AS lat",
        "col[1] AS lng",
        "bigint(col[2]) AS orders",
    )


def _compute_hub_centroids(
    demand: DataFrame, centroids: list[tuple]
) -> dict[int, tuple]:
    """Assign orders to the nearest hub and return each non-empty hub's centroid and order count."""
    distances = [
        f"struct(pow(lat - {lat!r}D, 2) + pow(lng - {lng!r}D, 2) AS distance, {hub} AS hub)"
        for hub, (lat, lng, _) in enumerate(centroids)
    ]
    nearest_hub = expr(f"array_min(array({', '.join(distances)})).hub AS hub")
    means = [expr(f"sum({axis} * orders) / sum(orders)") for axis in ("lat", "lng")]
    hub_rows = demand.groupBy(nearest_hub).agg(*means, F.sum("orders")).collect()
    return {hub: tuple(stats) for hub, *stats in hub_rows}
