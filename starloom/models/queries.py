"""Train and apply the models on a directory of extracts. The default cutoffs hold out later data for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.clock import TODAY
from starloom.models import (
    anomalies,
    categories,
    evaluation,
    forecast,
    propensity,
    recommendations,
    segments,
)
from starloom.operators.rows import union_all
from starloom.plans.extracts import build_silver_sales, build_star_schema

_RECOMMENDATION_CUTOFF = date(2024, 7, 1)
_FORECAST_CUTOFF = date(2025, 1, 6)


def customer_segments(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Assign each buyer to one of five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(build_silver_sales(spark, data_dir), today)


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Return each prior buyer's probability of ordering within 180 days of the cutoff, and the actual outcome."""
    return propensity.repeat_purchase_scores(
        build_silver_sales(spark, data_dir), cutoff
    )


def late_shipment_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Return the late shipment probability and actual outcome for each order on or after the cutoff."""
    return propensity.late_shipment_scores(build_star_schema(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = _RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Recommend ten products per buyer, excluding those they purchased before the cutoff."""
    return recommendations.product_recommendations(
        build_silver_sales(spark, data_dir), cutoff
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = _FORECAST_CUTOFF
) -> DataFrame:
    """Return forecast and actual weekly units per category for the quarter starting at the cutoff."""
    return forecast.demand_forecast(build_star_schema(spark, data_dir), cutoff)


def predict_product_category(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict categories for uncategorized products and for recent products held out for evaluation."""
    return categories.predict_product_category(
        build_star_schema(spark, data_dir).dim_products, cutoff
    )


def sales_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders by how anomalous their combination of customer, products, quantities and prices is."""
    sales = build_silver_sales(spark, data_dir)
    star = build_star_schema(spark, data_dir)
    return anomalies.sales_anomaly_scores(
        sales, star.product_attributes(), star.customer_attributes()
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each predictive model on its holdout data and report whether it beats a naive baseline."""
    sales = build_silver_sales(spark, data_dir)
    model_metrics = {
        "repeat_purchase_scores": evaluation.evaluate_scores(
            repeat_purchase_scores(spark, data_dir), "bought_again"
        ),
        "late_shipment_scores": evaluation.evaluate_scores(
            late_shipment_scores(spark, data_dir), "is_late"
        ),
        "product_recommendations": evaluation.evaluate_recommendations(
            product_recommendations(spark, data_dir),
            recommendations.recommend_best_sellers(sales, _RECOMMENDATION_CUTOFF),
            sales.filter(F.col("sls_order_dt") >= _RECOMMENDATION_CUTOFF),
        ),
        "demand_forecast": evaluation.evaluate_forecast(
            demand_forecast(spark, data_dir),
            build_star_schema(spark, data_dir),
            _FORECAST_CUTOFF,
        ),
        "predict_product_category": evaluation.evaluate_categories(
            predict_product_category(spark, data_dir)
        ),
    }
    return union_all(
        [
            metrics.select(F.lit(model).alias("model"), "*")
            for model, metrics in model_metrics.items()
        ]
    )
