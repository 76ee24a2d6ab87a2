"""Predict the probability that an order includes a topping, so staff know when to offer one.

Products, stores and hours are target-encoded using their topping rates in earlier orders, and the
encodings are used as logistic regression features. Neither model size nor task size grows with the
number of stores or products.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import latest_date
from tillbook.functions.lines import is_basket_line
from tillbook.scratch import materialize

# Weight of the prior, in orders, when smoothing a rate towards the chain-wide rate.
PRIOR_ORDERS = 10

_ORDER_KEY_COLUMNS = ["store", "date", "order_number"]
_FEATURES = ("mean_item_lift", "best_item_lift", "store_lift", "hour_lift", "size")


def _log_odds(rate: Column) -> Column:
    return F.ln(rate / (1 - rate))


def _orders(basket_lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate lines into orders with at least one item. Toppings only affect ``has_topping``."""
    return (
        basket_lines.groupBy(*_ORDER_KEY_COLUMNS)
        .agg(
            F.bool_or("is_topping").alias("has_topping"),
            F.count("item").alias("item_count"),
            F.hour(F.min(F.when(~F.col("is_topping"), F.col("datetime")))).alias(
                "hour"
            ),
            *aggregates,
        )
        .filter(F.col("item_count") > 0)
    )


def _compute_lifts(training_lines: DataFrame) -> dict[str, DataFrame]:
    """Compute the lift in topping log-odds over the chain baseline per item, store and hour.

    Item rates use only orders with one distinct item, where topping attribution is unambiguous.
    """
    keys = ("item", "store", "hour")
    single_item = F.when(F.min("item") == F.max("item"), F.min("item")).alias("item")
    counts = materialize(
        _orders(training_lines, single_item)
        .groupingSets([[key] for key in keys], *keys)
        .agg(F.count_if("has_topping").alias("topped"), F.count("*").alias("orders"))
    )

    def compute_lift_by(key: str) -> DataFrame:
        key_counts = counts.filter(F.col(key).isNotNull())
        chain_rate = key_counts.agg(
            (F.sum("topped") + 1) / (F.sum("orders") + 2)
        ).scalar()
        prior = F.col("chain_rate")
        smoothed_rate = (F.col("topped") + PRIOR_ORDERS * prior) / (
            F.col("orders") + PRIOR_ORDERS
        )
        lift = (_log_odds(smoothed_rate) - _log_odds(prior)).alias(f"{key}_lift")
        return key_counts.withColumn("chain_rate", chain_rate).select(key, lift)

    return {key: compute_lift_by(key) for key in keys}


def _fit(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its log-odds as a column expression.

    Orders with identical features and labels are aggregated into one weighted training example.
    """
    label = F.col("has_topping").cast("double").alias("label")
    weighted_examples = examples.groupBy(*_FEATURES, label).count()
    # One all-zero example per class keeps the fit defined on single-class or empty training data.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.0) for _ in _FEATURES), F.col("id").cast("double"), F.lit(1)
    )
    training_data = materialize(weighted_examples.union(pseudo_examples))
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5).fit(
        training_data.withColumn("features", array_to_vector(F.array(*_FEATURES)))
    )
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(_FEATURES, model.coefficients)
    ]
    return sum(terms, F.lit(model.intercept))


def predict_topping_propensity(lines: DataFrame, scored_days: int = 28) -> DataFrame:
    """Score in-store orders from the last ``scored_days`` days with a model fit on earlier orders."""
    cutoff = latest_date(lines) - timedelta(days=scored_days - 1)
    is_training = F.col("date") < cutoff
    basket_lines = lines.filter(is_basket_line()).withColumns(
        {
            "store": F.col("store_name"),
            "item": F.when(~F.col("is_topping"), F.xxhash64("product")),
        }
    )
    lifts = _compute_lifts(basket_lines.filter(is_training))

    # Join on the product hash to avoid skew: ``item`` is null for every topping line.
    item_lifts = lifts["item"].withColumnRenamed("item", "product_hash")
    lines_with_lift = basket_lines.join(
        item_lifts, F.xxhash64("product") == F.col("product_hash"), "left"
    )
    lift = F.when(~F.col("is_topping"), F.zeroifnull("item_lift"))
    order_features = materialize(
        _orders(
            lines_with_lift,
            F.avg(lift).alias("mean_item_lift"),
            F.max(lift).alias("best_item_lift"),
        )
        .join(lifts["store"], "store", "left")
        .join(lifts["hour"], "hour", "left")
        .fillna(0.0, ["store_lift", "hour_lift"])
        .withColumn("size", 1 - 1 / F.col("item_count"))
        .select(*_ORDER_KEY_COLUMNS, "has_topping", *_FEATURES)
    )
    probability = 1 / (1 + F.exp(-_fit(order_features.filter(is_training))))
    orders_to_score = order_features.filter(~is_training)
    return orders_to_score.select(
        *_ORDER_KEY_COLUMNS, "has_topping", probability.alias("probability")
    )
