"""Predict a product's category from its name."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import default_if_null

_NUM_HASH_FEATURES = 2**16


def predict_product_category(products: DataFrame, cutoff: date) -> DataFrame:
    """Predict a category for each product dimension row that has none or didn't start before `cutoff`.

    A naive Bayes classifier is trained on the name tokens of the remaining rows. Tokens are hashed, so model size
    depends on the number of categories rather than the number of products.
    """
    tokens = F.regexp_extract_all(
        F.lower(default_if_null(F.col("product_name"), "")), F.lit(r"\p{L}+"), 0
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    products = hashing_tf.transform(products.withColumn("words", tokens))
    is_training = F.isnotnull("category") & default_if_null(
        F.col("start_date") < cutoff, False
    )
    training_df = products.filter(is_training)
    scoring_df = products.filter(~is_training)

    categories = sorted(
        category for (category,) in training_df.select("category").distinct().collect()
    )
    category_names = F.lit(categories).cast("array<string>")
    if categories:
        labelled_df = training_df.withColumn(
            "label", F.array_position(category_names, F.col("category")) - 1
        )
        scoring_df = NaiveBayes(smoothing=0.01).fit(labelled_df).transform(scoring_df)
    else:
        scoring_df = scoring_df.withColumn("prediction", F.lit(None))
    predicted = F.get(category_names, F.col("prediction").cast("int")).alias(
        "predicted_category"
    )
    return scoring_df.select("product_key", "product_number", "category", predicted)
