"""Forecast daily orders from weekly seasonality and trend to help detect missing or inflated loads."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sqrt,
    try_divide,
    when,
)

from lakegate.functions.dates import day_literal

# Fraction of the fitted trend to extrapolate, since a short history often overestimates it.
TREND_DAMPING = 0.6

# Daily counts are clipped to the weekday median +/- (this fraction of it + three Poisson standard deviations).
CLIP_FRACTION = 0.15


def forecast_daily_orders(
    gold_df: DataFrame, start: date, days: int = 28, history_weeks: int = 12
) -> DataFrame:
    """Return daily ``actual_orders`` and ``forecast_orders`` from ``start``, fitted on the preceding weeks.

    Days without orders count as 0. Outliers such as promotions and outages are clipped, a mean is computed per
    weekday, and a linear trend is fitted to the residuals. The windows stay small, with one row per calendar day.
    """
    first_day = day_literal(start)
    offset = col("offset")
    orders = col("actual_orders")
    calendar_df = gold_df.sparkSession.range(
        -7 * history_weeks, days, numPartitions=1
    ).select(
        date_add(first_day, col("id").cast("int")).alias("order_day"),
        col("id").alias("offset"),
    )
    weekday_window = Window.partitionBy(pmod(offset, 7))
    global_window = Window.partitionBy()
    past_orders = when(offset < 0, orders)
    weekday_median = col("usual")
    level = col("level")
    margin = weekday_median * CLIP_FRACTION + 3 * sqrt(weekday_median + 1)
    clipped = when(
        offset < 0,
        least(greatest(orders, weekday_median - margin), weekday_median + margin),
    )

    centred_offset = offset - col("middle")
    slope = try_divide(
        F.sum((clipped - level) * centred_offset).over(global_window),
        F.sum(when(offset < 0, level * centred_offset**2)).over(global_window),
    )
    forecast = level * (1 + TREND_DAMPING * coalesce(slope, lit(0.0)) * centred_offset)
    return (
        calendar_df.join(gold_df, "order_day", "left")
        .select(
            "order_day", offset, coalesce("total_orders", lit(0)).alias("actual_orders")
        )
        .repartition(1)
        .withColumn("usual", percentile(past_orders, 0.5).over(weekday_window))
        .withColumns(
            {
                "level": avg(clipped).over(weekday_window),
                "middle": avg(when(offset < 0, offset)).over(weekday_window),
            }
        )
        .withColumn("forecast_orders", greatest(forecast, lit(0.0)))
        .filter(offset >= 0)
        .select("order_day", orders, "forecast_orders")
    )
