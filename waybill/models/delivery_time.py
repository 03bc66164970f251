"""Predict an order's delivery time from features available at purchase time.

The model is a ridge regression on log delivery days, so predictions are close to the median and
are not inflated by outliers such as lost parcels.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, least, lit, ln, month

from waybill.functions.measures import delivery_days
from waybill.models.offsets import OffsetModel, compute_shrunk_offsets
from waybill.operators.enrichment import explode_products, explode_routes
from waybill.operators.joins import lookup_join
from waybill.operators.keys import latest_per_key
from waybill.schemas import ESTIMATED_DELIVERY, PURCHASED_AT

# Required order columns. All are known at purchase time, which prevents target leakage.
PURCHASE_INPUT_COLUMNS = (
    "customer_id",
    "seller_ids",
    "product_id",
    "payment_type",
    "freight_value",
    PURCHASED_AT,
    ESTIMATED_DELIVERY,
)
NUMERIC_FEATURES = {
    "log_promised_days": f"ln(greatest(datediff({ESTIMATED_DELIVERY}, {PURCHASED_AT}), 1))",
    "no_promise": f"{ESTIMATED_DELIVERY} IS NULL",
    "thousand_km": "zeroifnull(km) / 1000",
    "log_km": "ln(1 + zeroifnull(km))",
    "no_distance": "km IS NULL",
    "log_sellers": "ln(seller_count)",
    "log_weight": "ln(greatest(weight_g, 1))",
    "log_freight": "ln(greatest(freight_value, 1))",
}
CATEGORICAL_FEATURES = (
    "seller_state",
    "customer_state",
    "payment_type",
    "purchase_month",
)
CATEGORY_HASH_BUCKETS = 512
SELLER_PRIOR_ORDERS = 8
# Delivery time of a synthetic order that is always added, so fitting works on empty input.
PRIOR_DAYS = 10
# Round predictions because distributed floating-point sums vary slightly between runs.
PREDICTION_DECIMALS = 3


def _with_numeric_features(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"double({sql}) AS {name}" for name, sql in NUMERIC_FEATURES.items()]
    )


def build_purchase_features(
    orders: DataFrame,
    sellers: DataFrame,
    buyers: DataFrame,
    products: DataFrame,
    geo_points: DataFrame,
) -> DataFrame:
    """Return one row per order with its farthest seller, distance and maximum product weight."""
    weights = products.select("product_id", "product_weight_g")
    orders_with_weight = (
        lookup_join(explode_products(orders, keep_unlisted=True), weights, "product_id")
        .groupBy(*[name for name in orders.columns if name != "product_id"])
        .agg(F.max("product_weight_g").alias("weight_g"))
    )
    routes = explode_routes(orders_with_weight, sellers, buyers, geo_points).select(
        *[
            name
            for name in orders_with_weight.columns
            if name not in ("seller_ids", "customer_id")
        ],
        "km",
        "seller_id",
        "seller_state",
        "customer_state",
        month(PURCHASED_AT).cast("string").alias("purchase_month"),
    )
    return latest_per_key(
        routes, ["order_id"], ["km", "seller_id"], seller_count=count("*")
    )


def fit_delivery_model(features: DataFrame) -> OffsetModel:
    """Fit the model on the output of build_purchase_features for delivered orders."""
    training_df = features.filter("delivery_time > 0").withColumn(
        "label", ln(delivery_days())
    )
    prior = features.sparkSession.sql(
        f"SELECT ln({PRIOR_DAYS}) AS label, 1 AS seller_count"
    )
    training_df = _with_numeric_features(
        training_df.unionByName(prior, allowMissingColumns=True)
    )
    max_label = training_df.agg(F.max("label")).first()[0]
    stages = [
        FeatureHasher(
            inputCols=list(CATEGORICAL_FEATURES),
            outputCol="kinds",
            numFeatures=CATEGORY_HASH_BUCKETS,
        ),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "kinds"], outputCol="features"),
        LinearRegression(predictionCol="baseline", solver="normal", regParam=0.005),
        SQLTransformer(
            statement=f"SELECT *, double({max_label}) AS longest_seen FROM __THIS__"
        ),
    ]
    pipeline = Pipeline(stages=stages).fit(training_df)
    residual = col("label") - col("baseline")
    predictions = pipeline.transform(training_df)
    offsets = compute_shrunk_offsets(
        predictions, "seller_id", residual, lit(1), SELLER_PRIOR_ORDERS
    )
    return OffsetModel(pipeline, offsets)


def predict_delivery_days(model: OffsetModel, features: DataFrame) -> DataFrame:
    """Add predicted_days, capped at the longest delivery time seen in training."""
    days = exp(least("score", "longest_seen"))
    scored = model.score(_with_numeric_features(features), "longest_seen")
    predicted_days = F.round(days, PREDICTION_DECIMALS).alias("predicted_days")
    return scored.select(*features.columns, predicted_days)
