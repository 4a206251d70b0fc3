"""Evaluate each model against a naive baseline on holdout data from after its cutoff.

Every evaluator returns one row per `metric` with the model's `value`, the `baseline` value and a `beats_baseline`
flag. Ratio and error metrics are null for empty input.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.numbering import running_totals
from starloom.operators.rows import drop_null_keys, union_all
from starloom.plans.star import Star


def evaluate_scores(scored: DataFrame, label_col: str) -> DataFrame:
    """Compare the exact ROC AUC and mean squared error of `score` with those of the best constant predictor."""
    score = F.col("score")
    positives = F.col("hits")
    negatives = F.col("misses")
    by_score = scored.groupBy(score).agg(
        F.count_if(label_col).alias("hits"),
        F.count_if(~F.col(label_col)).alias("misses"),
    )
    ranked = running_totals(by_score, [], ["score"], {"misses_so_far": negatives})

    row_count = F.sum(positives + negatives)
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    concordant_pairs = F.sum(positives * (F.col("misses_so_far") - negatives / 2))
    squared_error = F.sum(positives * (1 - score) ** 2 + negatives * score**2)
    return _aggregate_metrics(
        ranked,
        _metric_struct(
            "area_under_curve",
            F.try_divide(concordant_pairs, pair_count),
            F.lit(0.5),
            higher_is_better=True,
        ),
        _metric_struct(
            "mean_squared_error",
            squared_error / row_count,
            pair_count / row_count**2,
            higher_is_better=False,
        ),
    )


def evaluate_recommendations(
    recommendations: DataFrame, best_sellers: DataFrame, holdout_sales: DataFrame
) -> DataFrame:
    """Count the recommendations that customers later purchased, against a best-seller baseline."""
    purchases = (
        holdout_sales.select("sls_cust_id", "sls_prd_key")
        .distinct()
        .toDF("customer_id", "product_number")
    )
    combined = union_all(
        [
            recommendations.withColumn("is_model", F.lit(True)),
            best_sellers.withColumn("is_model", F.lit(False)),
        ]
    )
    hits = _metric_struct(
        "hits",
        F.count_if("is_model"),
        F.count_if(~F.col("is_model")),
        higher_is_better=True,
    )
    return _aggregate_metrics(
        combined.join(purchases, purchases.columns, "left_semi"), hits
    )


def evaluate_forecast(
    forecast: DataFrame, star: Star, cutoff: date, weeks: int = 13
) -> DataFrame:
    """Compute a demand forecast's absolute error. The baseline is the mean of the `weeks` weeks before the cutoff."""
    recent_lines = star.lines(
        "category", during=(cutoff - timedelta(weeks=weeks), cutoff - timedelta(days=1))
    )
    baseline = recent_lines.groupBy("category").agg(
        (total("quantity") / weeks).alias("flat_units")
    )
    errors = [
        F.sum(F.abs(F.zeroifnull(units) - F.col("actual_units")))
        for units in ("forecast_units", "flat_units")
    ]
    return _aggregate_metrics(
        forecast.join(baseline, "category", "left"),
        _metric_struct("absolute_error", *errors, higher_is_better=False),
    )


def evaluate_categories(predictions: DataFrame) -> DataFrame:
    """Compute accuracy on products with a known category, against a majority-class baseline."""
    is_correct = F.col("predicted_category") == F.col("category")
    by_category = drop_null_keys(predictions, ["category"]).groupBy("category")
    accuracies = [F.sum("right") / F.sum("rows"), F.max("rows") / F.sum("rows")]
    counts = by_category.agg(
        F.count("*").alias("rows"), F.count_if(is_correct).alias("right")
    )
    return _aggregate_metrics(
        counts, _metric_struct("accuracy", *accuracies, higher_is_better=True)
    )


def _metric_struct(
    name: str, value: Column, baseline: Column, *, higher_is_better: bool
) -> Column:
    return F.struct(
        F.lit(name).alias("metric"),
        value.cast("double").alias("value"),
        baseline.cast("double").alias("baseline"),
        (value > baseline if higher_is_better else value < baseline).alias(
            "beats_baseline"
        ),
    )


def _aggregate_metrics(df: DataFrame, *metrics: Column) -> DataFrame:
    return df.agg(F.array(*metrics).alias("metrics")).select(F.inline("metrics"))
