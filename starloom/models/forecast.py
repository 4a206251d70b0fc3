"""Forecast weekly demand per product category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.measures import total
from starloom.operators.rows import drop_null_keys
from starloom.plans.star import Star

_WEEKS_PER_YEAR = 52
# Lookback window before the cutoff, used to estimate the demand level.
_BASE_WEEKS = 26
# Pseudo-count of units that shrinks each category's seasonal ratio toward the pooled ratio.
_SHRINKAGE_UNITS = 1_000


def demand_forecast(star: Star, cutoff: date, weeks: int = 13) -> DataFrame:
    """Return forecast and actual units per category for the `weeks` weeks starting at `cutoff`.

    A category's forecast is its recent level times a seasonal ratio. The ratio is demand after the same point in
    prior years divided by the level before it, so it also captures trend. The distribution of demand across weeks
    is pooled over all categories. Without a usable prior year, the forecast is flat.
    """
    if not 0 < weeks <= _WEEKS_PER_YEAR:
        raise ValueError(f"A forecast covers 1 to {_WEEKS_PER_YEAR} weeks, not {weeks}")
    # Aggregate to one row per category and week. Week 0 starts at the cutoff.
    weekly = (
        drop_null_keys(star.lines("category"), ["category", "order_date"])
        .groupBy(
            "category",
            F.floor(F.datediff("order_date", F.lit(cutoff)) / 7).alias("week"),
        )
        .agg(total("quantity").alias("units"))
    )
    week = F.col("week")
    global_window = Window.partitionBy()
    week_of_year = F.pmod(week, _WEEKS_PER_YEAR)
    weekly = weekly.withColumn("first_week", F.min(week).over(global_window))

    def sum_units(condition: Column) -> Column:
        return total(F.when(condition, F.greatest("units", F.lit(0))))

    def is_usable(prior_cutoff: Column) -> Column:
        return (prior_cutoff < 0) & (prior_cutoff - _BASE_WEEKS > F.col("first_week"))

    cycle_start = week - week_of_year
    in_base_period = week_of_year >= _WEEKS_PER_YEAR - _BASE_WEEKS
    by_week = [
        F.struct(
            total(F.when(week == offset, F.col("units"))).alias("actual_units"),
            sum_units((week_of_year == offset) & is_usable(cycle_start)).alias(
                "followed"
            ),
        )
        for offset in range(weeks)
    ]
    category_stats = weekly.groupBy("category").agg(
        F.min(week).alias("since"),
        sum_units(week.between(-_BASE_WEEKS, -1)).alias("level"),
        F.least(-F.min("first_week"), F.lit(_BASE_WEEKS)).alias("level_weeks"),
        sum_units(in_base_period & is_usable(cycle_start + _WEEKS_PER_YEAR)).alias(
            "preceded"
        ),
        F.array(*by_week).alias("by_week"),
    )
    category_weeks = category_stats.filter("since < 0").select(
        "*", F.posexplode("by_week").alias("offset", "of_week")
    )

    horizon_units = F.col("of_week.followed")
    base_units = F.col("preceded")
    total_horizon_units = F.sum(horizon_units).over(global_window)
    pooled_ratio = F.try_divide(
        total_horizon_units, F.sum(base_units).over(Window.partitionBy("offset"))
    )
    category_horizon_units = F.sum(horizon_units).over(Window.partitionBy("category"))
    ratio = (category_horizon_units + _SHRINKAGE_UNITS * pooled_ratio) / (
        base_units + _SHRINKAGE_UNITS
    )
    week_share = F.try_divide(
        F.sum(horizon_units).over(Window.partitionBy("offset")), total_horizon_units
    )
    return category_weeks.select(
        "category",
        F.date_add(F.lit(cutoff), F.col("offset") * 7).alias("week_start"),
        "of_week.actual_units",
        F.coalesce(
            F.col("level") * ratio * week_share, F.try_divide("level", "level_weeks")
        ).alias("forecast_units"),
    )
