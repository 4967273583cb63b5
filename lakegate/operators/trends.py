"""Time-series metrics: monthly totals, growth, date range summaries and late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    date_format,
    datediff,
    lit,
    when,
)

from lakegate.functions.dates import month_start, readable_time, run_day
from lakegate.functions.numbers import percent, rounded_percent, sum_or_zero
from lakegate.operators.gold import in_date_range
from lakegate.operators.ordering import get_latest_periods


def monthly_orders(gold_df: DataFrame) -> DataFrame:
    """Count orders and active days for each calendar month that has orders."""
    return gold_df.groupBy(month_start(col("order_day")).alias("month_start")).agg(
        F.sum("total_orders").alias("total_orders"), count("*").alias("active_days")
    )


def monthly_growth(gold_df: DataFrame, num_months: int = 3) -> DataFrame:
    """Return the latest months with their growth over the previous month that has orders, plus display labels."""
    orders = col("total_orders")
    previous_orders = col("previous")
    delta = orders - previous_orders
    # The unpartitioned window processes only one row per month.
    monthly_df = monthly_orders(gold_df).withColumn(
        "previous", F.lag(orders).over(Window.orderBy("month_start"))
    )
    abs_growth_pct = rounded_percent(F.abs(delta), previous_orders, 1).cast("string")
    growth_text = concat(when(delta >= 0, "+").otherwise("-"), abs_growth_pct, lit("%"))
    return get_latest_periods(monthly_df, num_months, "month_start").select(
        "month_start",
        date_format("month_start", "MMM yyyy").alias("month_label"),
        orders,
        (delta * 100.0 / previous_orders).alias("growth_pct"),
        coalesce(growth_text, lit("")).alias("growth_text"),
        when(delta >= 0, "up")
        .when(delta < 0, "down")
        .otherwise("unknown")
        .alias("trend"),
    )


def range_summary(
    gold_df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return Gold's overall date span, plus the order count and percentage of days within a date range."""
    is_in_range = in_date_range(col("order_day"), start, end)
    return gold_df.select(
        F.min("order_day").alias("first_day"),
        F.max("order_day").alias("last_day"),
        count("*").alias("total_days"),
        count_if(is_in_range).alias("days_in_range"),
        sum_or_zero(when(is_in_range, col("total_orders"))).alias("orders_in_range"),
        percent(count_if(is_in_range), count("*")).alias("days_pct"),
    )


def late_arrivals(df: DataFrame) -> DataFrame:
    """For each order day, count rows that missed the next morning's run and compute p95 and max ingestion lag in days.

    The percentile is exact. It is computed from a lag histogram, so the window processes one row per lag value
    rather than one per order.
    """
    day = col("order_day")
    ingested_at = col("ingestion_timestamp")
    lag = col("lag")
    row_count = col("rows")
    lag_histogram_df = (
        df.select(
            readable_time(col("order_date")).cast("date").alias("order_day"),
            ingested_at,
        )
        .groupBy(day, datediff(ingested_at.cast("date"), day).alias("lag"))
        .agg(
            count(day).alias("rows"),
            count_if(run_day(ingested_at) > date_add(day, 1)).alias("late"),
        )
        .filter(row_count > 0)
    )
    day_window = Window.partitionBy(day)
    reaches_p95 = (
        F.sum(row_count).over(day_window.orderBy(lag)) * 100
        >= F.sum(row_count).over(day_window) * 95
    )
    return (
        lag_histogram_df.withColumn("covers_most", reaches_p95)
        .groupBy(day)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum("late").alias("late_rows"),
            F.min(when(col("covers_most"), lag)).alias("p95_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )
