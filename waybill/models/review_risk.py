"""Estimate, at delivery, the probability that an order receives a low review score.

The model is a logistic regression on delivery time and delay against the estimated delivery date.
Per-state offsets account for buyers rating some seller states more leniently than others.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, datediff, exp, isnotnull

from waybill.models.offsets import OffsetModel, compute_shrunk_offsets
from waybill.operators.enrichment import with_customer_state, with_seller_states
from waybill.schemas import DELIVERED_AT, ESTIMATED_DELIVERY

DELIVERY_INPUT_COLUMNS = ("customer_id", "seller_ids", DELIVERED_AT, ESTIMATED_DELIVERY)
# Review scores below this threshold are labeled low.
FAIR_SCORE = 4
NUMERIC_FEATURES = {
    "root_days": "sqrt(greatest(delivery_time / 24, 0))",
    "log_days": "ln(greatest(delivery_time / 24, 1))",
    "is_late": "zeroifnull(days_late) > 0",
    "log_days_late": "ln(1 + greatest(days_late, 0))",
    "no_promise": "days_late IS NULL",
    "is_local": "(seller_state = customer_state) IS TRUE",
}
STATE_PRIOR_WEIGHT = 10
# Digits beyond this precision depend on task completion order.
RISK_DECIMALS = 5


def is_low() -> Column:
    """Return whether review_score is below FAIR_SCORE, or null if the order has no score."""
    return (col("review_score") < FAIR_SCORE).alias("is_low")


def _with_numeric_features(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"double({sql}) AS {name}" for name, sql in NUMERIC_FEATURES.items()]
    )


def build_delivery_features(
    orders: DataFrame, sellers: DataFrame, buyers: DataFrame
) -> DataFrame:
    """Return one row per order with days_late, customer_state and one of its sellers' states."""
    orders_with_states = with_customer_state(
        with_seller_states(orders, sellers), buyers
    )
    derived_cols = {
        "days_late": datediff(DELIVERED_AT, ESTIMATED_DELIVERY),
        "seller_state": array_min("seller_states"),
    }
    return orders_with_states.withColumns(derived_cols).drop(
        "seller_states", *DELIVERY_INPUT_COLUMNS
    )


def fit_review_model(features: DataFrame) -> OffsetModel:
    """Fit the model on the output of build_delivery_features for orders with a review_score."""
    training_df = features.withColumn("label", is_low().cast("double")).filter(
        isnotnull("label")
    )
    # Add one synthetic example per class so the log-odds are finite for any training data.
    prior = features.sparkSession.sql("SELECT explode(array(0D, 1D)) AS label")
    training_df = _with_numeric_features(
        training_df.unionByName(prior, allowMissingColumns=True)
    )
    stages = [
        VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial", linkPredictionCol="baseline", regParam=1e-3
        ),
    ]
    pipeline = Pipeline(stages=stages).fit(training_df)
    probability = col("prediction")
    offsets = compute_shrunk_offsets(
        pipeline.transform(training_df),
        "seller_state",
        residual=col("label") - probability,
        weight=probability * (1 - probability),
        prior_weight=STATE_PRIOR_WEIGHT,
    )
    return OffsetModel(pipeline, offsets)


def predict_low_review(model: OffsetModel, features: DataFrame) -> DataFrame:
    """Add risk, the probability of a low review score, to the output of build_delivery_features."""
    risk = F.round(1 / (1 + exp(-col("score"))), RISK_DECIMALS)
    return model.score(_with_numeric_features(features)).select(
        *features.columns, risk.alias("risk")
    )
