"""Queries that fit statistical and machine learning models to the input tables."""

from pyspark.sql import DataFrame, SparkSession

from lakegate.columns import ARRIVAL_ORDER_COLUMNS
from lakegate.models import failure_causes, forecast, price_limits, unusual_files
from lakegate.models.prices import PriceModel
from lakegate.operators import free_dates
from lakegate.queries.gold import gold_daily_counts
from lakegate.queries.period import FORECAST_FROM, TRAINING_CUTOFF, split_loads
from lakegate.sources.datasets import load


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable order date with its parsed timestamp and how it was inferred."""
    orders_df = load(spark, data_dir, "wide_orders").select(
        *ARRIVAL_ORDER_COLUMNS, "order_id", "order_date"
    )
    return free_dates.parse_free_form_dates(orders_df)


def parse_partner_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse partner order dates, inferring each sender's day/month order from all of its files."""
    orders_df = load(spark, data_dir, "partner_orders").select(
        *ARRIVAL_ORDER_COLUMNS, "sender", "order_id", "order_date"
    )
    return free_dates.parse_free_form_dates(orders_df, sender="sender")


def price_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price outlier thresholds for each product."""
    return price_limits.compute_price_limits(load(spark, data_dir, "wide_orders"))


def impute_price_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on rows ingested before the training cutoff, then predict each row's price and impute missing prices."""
    orders_df = load(spark, data_dir, "wide_orders")
    model = PriceModel.fit(split_loads(orders_df, TRAINING_CUTOFF)[0])
    return model.fill(orders_df).select(
        *ARRIVAL_ORDER_COLUMNS, "was_filled", "predicted_price", "filled_price"
    )


def forecast_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily orders alongside the actual counts."""
    return forecast.forecast_daily_orders(
        gold_daily_counts(spark, data_dir), FORECAST_FROM
    )


def classify_failure_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failure's recorded cause and the cause predicted from its log."""
    events_df = load(spark, data_dir, "run_events")
    log_lines_df = load(spark, data_dir, "task_log_lines")
    return failure_causes.classify_failures(events_df, log_lines_df, TRAINING_CUTOFF)


def score_unusual_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each ingested file."""
    return unusual_files.score_files(load(spark, data_dir, "narrow_orders"))


def score_branch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each file in ``branch_orders``, where files normally vary little."""
    return unusual_files.score_files(load(spark, data_dir, "branch_orders"))
