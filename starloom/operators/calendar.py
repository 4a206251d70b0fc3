"""Build gap-filled daily or monthly time series."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_calendar(
    totals: DataFrame, period_col: str, step: Literal["day", "month"]
) -> DataFrame:
    """Add a zero-filled row for each missing period between the first and the last.

    `totals` must have at most one row per period, which keeps it small enough to sort in a single partition.
    """
    next_period = F.lead(period_col).over(Window.orderBy(period_col))
    fill_end = F.coalesce(F.date_sub(next_period, 1), F.col(period_col))
    periods = F.posexplode(
        F.sequence(period_col, "_until", F.expr(f"interval 1 {step}"))
    ).alias("_offset", "_period")
    measures = [name for name in totals.columns if name != period_col]
    return (
        totals.withColumn("_until", fill_end)
        .select(periods, *measures)
        .select(
            F.col("_period").alias(period_col),
            *[
                F.when(F.col("_offset") == 0, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ],
        )
    )


def daily_levels(
    rows: DataFrame, day: Column, **spans: tuple[Column, Column, Column]
) -> DataFrame:
    """Sum the weights of the intervals active on each `calendar_date` from the first `day` to the last.

    Each keyword names an output column and defines a row's interval as (inclusive start, exclusive end, weight).
    Intervals with a null start or with end <= start are ignored; a null end is open-ended. An interval must not start
    before its row's `day`. Each is encoded as two delta events rather than exploded into daily rows, so its cost is
    independent of its length.
    """
    zero = F.lit(0).cast("bigint")

    def build_event(
        event_date: Column, name: str | None = None, delta: Column = zero
    ) -> Column:
        deltas = [
            (delta.cast("bigint") if output_col == name else zero).alias(output_col)
            for output_col in spans
        ]
        return F.struct(
            event_date.alias("calendar_date"),
            F.lit(name is None).alias("_in_range"),
            *deltas,
        )

    events = [build_event(day)]
    for name, (start, end, weight) in spans.items():
        is_valid = start.isNotNull() & (end.isNull() | (end > start))
        events += [
            build_event(F.when(is_valid, start), name, weight),
            build_event(F.when(is_valid, end), name, -weight),
        ]

    daily_deltas = (
        rows.select(F.inline(F.array(*events)))
        .filter(F.isnotnull("calendar_date"))
        .groupBy("calendar_date")
        .agg(
            F.max("_in_range").alias("_in_range"),
            *[F.sum(name).alias(name) for name in spans],
        )
        .withColumn(
            "_in_range",
            F.max("_in_range").over(Window.orderBy(F.desc("calendar_date"))),
        )
        .filter("_in_range")
        .drop("_in_range")
    )
    days = fill_calendar(daily_deltas, "calendar_date", "day")
    return days.withColumns(
        {name: F.sum(name).over(Window.orderBy("calendar_date")) for name in spans}
    )
