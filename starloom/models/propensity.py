"""Propensity models for repeat purchases and late shipments."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.rows import drop_null_keys
from starloom.plans.star import Star
from starloom.scratch import pin

# Half-lives, in days, of the exponentially decayed order-day counts; one feature each.
_HALF_LIVES = (60, 180, 540)
_NUM_HASH_FEATURES = 2**13


def repeat_purchase_scores(
    sales: DataFrame, cutoff: date, horizon_days: int = 180
) -> DataFrame:
    """Return each prior buyer's probability of ordering within `horizon_days` from `cutoff`, and the actual outcome.

    The model is trained on a snapshot from one horizon earlier, so all training labels are known by the cutoff.
    """
    order_days = (
        drop_null_keys(sales, ["sls_cust_id", "sls_order_dt"])
        .select("sls_cust_id", "sls_order_dt")
        .distinct()
    )
    order_days = pin(order_days.toDF("customer_id", "day"), "visits")
    training_df = _build_buyer_features(
        order_days.filter(F.col("day") < cutoff),
        cutoff - timedelta(horizon_days),
        horizon_days,
    )
    examples = pin(
        training_df.select("features", "bought_again", F.lit(1).alias("weight")),
        "examples",
    )
    scored = _with_score(
        examples,
        _build_buyer_features(order_days, cutoff, horizon_days),
        "bought_again",
    )
    return scored.select("customer_id", "bought_again", "score")


def late_shipment_scores(star: Star, cutoff: date) -> DataFrame:
    """Return the probability that any line ships late, and the actual outcome, for each order on or after `cutoff`.

    Features are limited to what is known at order time: promised lead time, month, customer country, product
    categories and order size.
    """
    order_date = F.min("order_date")
    promised_days = F.min(F.datediff("due_date", "order_date"))
    features = {
        "promised": promised_days,
        # Bucket by magnitude to generalize to lead times not seen in training.
        "promised_about": F.round(F.asinh(promised_days)),
        "month": F.month(order_date),
        "country": F.min("country"),
        "lines": F.floor(F.log2(F.count("*"))),
        "quantity": F.floor(F.log2(F.max("quantity"))),
    }
    # The set size is bounded by the number of categories, regardless of the order's line count.
    categories = F.sort_array(F.collect_set(_tag("category", F.col("category"))))
    orders = (
        drop_null_keys(
            star.lines("country", "category"),
            ["order_number", "order_date", "ship_date", "due_date"],
        )
        .groupBy("order_number")
        .agg(
            order_date.alias("order_date"),
            F.bool_or(F.col("ship_date") > F.col("due_date")).alias("is_late"),
            F.concat(
                F.array(*[_tag(name, value) for name, value in features.items()]),
                categories,
            ).alias("tags"),
        )
    )
    orders = pin(orders, "orders")
    is_training = F.col("order_date") < cutoff

    # Collapse orders with the same tags and label into one weighted example to bound the training set size.
    examples = pin(
        orders.filter(is_training)
        .groupBy("tags", "is_late")
        .agg(F.count("*").alias("weight")),
        "examples",
    )
    hashing_tf = HashingTF(
        inputCol="tags",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    scored = _with_score(
        hashing_tf.transform(examples),
        hashing_tf.transform(orders.filter(~is_training)),
        "is_late",
    )
    return scored.select("order_number", "order_date", "is_late", "score")


def _build_buyer_features(
    order_days: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build order history `features` and the `bought_again` label for customers who ordered before `as_of`."""
    days_ago = F.datediff(F.lit(as_of), "day")
    age = F.when(days_ago > 0, days_ago)
    decayed_counts = [F.sum(F.pow(0.5, age / half_life)) for half_life in _HALF_LIVES]
    features = [
        F.log1p(value)
        for value in (F.min(age), F.max(age), F.count(age), *decayed_counts)
    ]
    buyers = order_days.groupBy("customer_id").agg(
        F.count(age).alias("past_days"),
        F.array(*features).alias("history"),
        F.bool_or(days_ago.between(1 - horizon_days, 0)).alias("bought_again"),
    )
    return buyers.filter("past_days > 0").withColumn(
        "features", array_to_vector("history")
    )


def _tag(name: str, value: Column) -> Column:
    return F.concat_ws("=", F.lit(name), value)


def _with_score(
    examples: DataFrame, scoring_df: DataFrame, label_col: str
) -> DataFrame:
    """Add a `score` from a logistic regression on weighted `examples`, or a smoothed constant if a class is missing."""
    examples = examples.withColumn("label", F.col(label_col).cast("int"))
    total_weight, positive_weight = examples.agg(
        total("weight"), total(F.col("weight") * F.col("label"))
    ).first()
    if positive_weight in (0, total_weight):
        return scoring_df.withColumn(
            "score", F.lit((positive_weight + 1) / (total_weight + 2))
        )
    model = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=40, tol=1e-4
    ).fit(examples)
    return model.transform(scoring_df).withColumn(
        "score", vector_to_array("probability")[1]
    )
