"""Derive the outcomes of scheduled runs from status records that may be late, duplicated or missing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    concat,
    count,
    count_if,
    floor,
    format_string,
    lit,
    some,
    struct,
    when,
)

from lakegate.columns import RUN_KEYS
from lakegate.functions.dates import seconds_between

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
ERROR = "ERROR"

# Timestamps have one-second precision, so the event id is the tiebreaker.
WRITE_ORDER_COLUMNS = ("recorded_at", "event_id")


def get_latest_records(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record per key, regardless of status. Also supports streaming DataFrames."""
    value_cols = [
        name for name in events.columns if name not in (*keys, *WRITE_ORDER_COLUMNS)
    ]
    latest_df = events.groupBy(*keys).agg(
        F.max(struct(*WRITE_ORDER_COLUMNS, *value_cols)).alias("last")
    )
    return latest_df.select(*keys, "last.*")


def format_duration(seconds: Column) -> Column:
    """Format a decimal number of seconds as ``2m 22s``, or as ``12.5s`` if under a minute."""
    whole_seconds = floor(seconds).cast("bigint")
    long_form = format_string("%dm %ds", floor(whole_seconds / 60), whole_seconds % 60)
    return when(seconds >= 60, long_form).otherwise(
        concat(bround(seconds, 1).cast("string"), lit("s"))
    )


def _get_task_outcomes(events: DataFrame) -> DataFrame:
    """Return one row per run and task, with its attempt counts and whether its latest record is an error."""
    status = col("status")
    attempts = events.groupBy(*RUN_KEYS, "task_id", "try_number").agg(
        F.min("recorded_at").alias("started_at"),
        F.max(struct(*WRITE_ORDER_COLUMNS, status)).alias("last"),
        some(status == ERROR).alias("failed"),
        some(status == SUCCESS).alias("succeeded"),
    )
    return attempts.groupBy(*RUN_KEYS, "task_id").agg(
        count("*").alias("attempts"),
        count_if("failed").alias("failed_attempts"),
        some("succeeded").alias("succeeded"),
        F.min("started_at").alias("started_at"),
        F.max("last")["recorded_at"].alias("ended_at"),
        (F.max("last")["status"] == ERROR).alias("ended_in_error"),
    )


def summarise_runs(events: DataFrame) -> DataFrame:
    """Return each run's overall outcome, task count, attempt count and duration.

    The final task records SUCCESS even if another task has failed permanently; such runs are reported as ERROR.
    """
    seconds = seconds_between(F.min("started_at"), F.max("ended_at"))
    outcome = (
        when(some("ended_in_error"), ERROR)
        .when(some("succeeded"), SUCCESS)
        .otherwise(RUNNING)
    )
    return (
        _get_task_outcomes(events)
        .groupBy(*RUN_KEYS)
        .agg(
            outcome.alias("outcome"),
            count("*").alias("task_count"),
            F.sum("attempts").alias("attempts"),
            F.min("started_at").alias("started_at"),
            seconds.cast("double").alias("duration_seconds"),
            format_duration(seconds).alias("duration_text"),
        )
    )


def compute_task_failure_rates(events: DataFrame) -> DataFrame:
    """Compute the attempt failure rate and the number of runs recovered by a retry, per DAG and task."""
    ended_in_error = col("ended_in_error")
    return (
        _get_task_outcomes(events)
        .groupBy("dag_id", "task_id")
        .agg(
            count("*").alias("runs"),
            F.sum("attempts").alias("attempts"),
            F.sum("failed_attempts").alias("failed_attempts"),
            (F.sum("failed_attempts") / F.sum("attempts")).alias("failure_rate"),
            count_if(ended_in_error).alias("failed_runs"),
            count_if((col("failed_attempts") > 0) & ~ended_in_error).alias(
                "recovered_runs"
            ),
        )
    )
