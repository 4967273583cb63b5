"""Queries that read a table as a stream, process all available data, and return the stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lakegate.columns import ARRIVAL_ORDER_COLUMNS, RUN_KEYS, WIDE_COLUMNS
from lakegate.operators.validation import REASON_COLUMN
from lakegate.plans.daily_gold import IncrementalGold
from lakegate.plans.live import BronzeJob
from lakegate.plans.validation import ValidationJob
from lakegate.queries import shared_sql as sql
from lakegate.queries.period import AS_OF
from lakegate.sources.datasets import load_stream
from lakegate.storage.workspace import new_work_folder_path
from lakegate.streaming import monitors, orders
from lakegate.streaming.landing import stream_files


def stream_validate_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate files as they arrive and return the final ledger."""
    output_dir = new_work_folder_path(spark, "validation-stream")
    stream_files(
        load_stream(spark, data_dir, "landing_files"), ValidationJob, output_dir
    ).awaitTermination()
    ledger = ValidationJob(spark, output_dir).ledger()
    return ledger.select(
        "file_name", "disposition", "reason", "row_count", "quarantined_rows"
    )


def stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they arrive and return the final typed Bronze table."""
    output_dir = new_work_folder_path(spark, "bronze-stream")
    stream_files(
        load_stream(spark, data_dir, "landing_files"), BronzeJob, output_dir
    ).awaitTermination()
    return (
        BronzeJob(spark, output_dir)
        .bronze()
        .select(*ARRIVAL_ORDER_COLUMNS, *WIDE_COLUMNS, "revenue")
    )


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into Validated and Quarantine, and return row counts by source file and outcome."""
    output_dir = new_work_folder_path(spark, "split-stream")
    orders.stream_split(
        load_stream(spark, data_dir, "wide_orders"), output_dir
    ).awaitTermination()
    validated = (
        orders.layer(spark, output_dir, "validated")
        .read()
        .select("source_file", lit("validated"))
    )
    quarantined = (
        orders.layer(spark, output_dir, "quarantine")
        .read()
        .select("source_file", REASON_COLUMN)
    )
    outcomes = validated.union(quarantined).toDF("source_file", "outcome")
    return outcomes.groupBy("source_file", "outcome").agg(count("*").alias("row_count"))


OUTCOMES_PER_FILE_SQL = f"""
SELECT source_file, coalesce(rejection_reason, 'validated') AS outcome, count(*) AS row_count
FROM {sql.ORDERS_WITH_REJECTION_REASON} GROUP BY 1, 2
"""


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream and return the final Silver table."""
    output_dir = new_work_folder_path(spark, "silver-stream")
    orders.stream_silver(
        load_stream(spark, data_dir, "wide_orders"), output_dir
    ).awaitTermination()
    return (
        orders.layer(spark, output_dir, "silver")
        .read()
        .select(*ARRIVAL_ORDER_COLUMNS, *WIDE_COLUMNS)
    )


def stream_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order stream into daily counts and return the final Gold table."""
    output_dir = new_work_folder_path(spark, "gold-stream")
    orders.stream_gold(
        load_stream(spark, data_dir, "wide_orders"), output_dir
    ).awaitTermination()
    return IncrementalGold(spark, output_dir).read()


def stream_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the live checks incrementally from the order stream and return the final results."""
    output_dir = new_work_folder_path(spark, "checks-stream")
    order_stream = load_stream(spark, data_dir, "narrow_orders").select(
        "order_id", "order_date", "revenue"
    )
    monitors.stream_checks(order_stream, output_dir, as_of=AS_OF).awaitTermination()
    return monitors.read_current_checks(spark, output_dir).select(
        "check_name", "status", "observed"
    )


RUNNING_CHECKS_SQL = f"""
WITH seen AS (
    SELECT *, {sql.PARSED_TIME} AS order_time, count(*) OVER (PARTITION BY order_id) AS copies FROM narrow_orders),
tallies AS (
    SELECT count(*) AS "Row Count", count(*) FILTER (copies > 1) AS "No Duplicate Order IDs",
        count(*) FILTER (regexp_full_match(coalesce(order_id, ''), '{sql.WHITE_SPACE}*'))
            + count(*) FILTER (regexp_full_match(coalesce(order_date, ''), '{sql.WHITE_SPACE}*'))
            AS "No Null Critical Fields",
        count(*) FILTER (revenue < 0) AS "No Negative Numeric Values",
        count(*) FILTER (order_time IS NULL) AS "Valid Date Format",
        count(*) FILTER (order_time > TIMESTAMP '{AS_OF}' + INTERVAL 1 DAY) AS "No Future Dates"
    FROM seen)
SELECT check_name,
    CASE WHEN (observed = 0) <> (check_name = 'Row Count') THEN 'PASS'
         WHEN check_name IN ('Row Count', 'No Null Critical Fields') THEN 'CRITICAL' ELSE 'WARNING' END AS status,
    observed
FROM (UNPIVOT tallies ON COLUMNS(*) INTO NAME check_name VALUE observed)
"""


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's latest status from a stream of run events and return the final status table."""
    output_dir = new_work_folder_path(spark, "status-stream")
    monitors.stream_run_status(
        load_stream(spark, data_dir, "run_events"), output_dir
    ).awaitTermination()
    status = monitors.read_current_run_status(spark, output_dir)
    return status.select(
        *RUN_KEYS,
        "event_id",
        "status",
        "task_id",
        "try_number",
        "message",
        "recorded_at",
    )


CURRENT_RUN_STATUS_SQL = """
SELECT dag_id, run_id, event_id, status, task_id, try_number, message, recorded_at FROM run_events
QUALIFY row_number() OVER (PARTITION BY dag_id, run_id ORDER BY recorded_at DESC, event_id DESC) = 1
"""
