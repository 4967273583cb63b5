"""Incrementally update the live quality checks and run statuses. A micro-batch's cost scales with its own size."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, when
from pyspark.sql.streaming import StreamingQuery

from lakegate.columns import RUN_KEYS
from lakegate.monitoring.runs import get_latest_records
from lakegate.quality.checks import evaluate_checks, build_observations, tally
from lakegate.quality.live import ROW_CHECKS, ROW_COUNT_CHECK, row_violation_counts
from lakegate.storage.batches import BATCH_COLUMN, BatchTable
from lakegate.streaming.runner import KEY_TOTAL, start, with_running_totals

_CHECKS = (ROW_COUNT_CHECK, *ROW_CHECKS)


def _check_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, f"{output}/checks")


def _status_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, f"{output}/run_status")


def stream_checks(
    rows: DataFrame,
    output: str,
    every: str | None = None,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Write cumulative live check results after each micro-batch by adding its counts to the previous totals."""

    def count_duplicate_rows(key_count: Column) -> Column:
        return when(key_count > 1, key_count).otherwise(0)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _check_table(batch_df.sparkSession, output)
        key_total = col(KEY_TOTAL)
        row_counters = {"row_count": lit(1), **row_violation_counts(batch_df, as_of)}
        counters = {
            name: when(key_total.isNull(), counter)
            for name, counter in row_counters.items()
        }
        id_counts = tally(
            batch_df, {**counters, KEY_TOTAL: key_total}, by=["order_id"], key=None
        )
        duplicate_delta = count_duplicate_rows(key_total) - count_duplicate_rows(
            key_total - col("row_count")
        )
        totals = tally(
            id_counts,
            {
                **{name: col(name) for name in counters},
                "repeated_rows": duplicate_delta,
            },
            key=None,
        )
        if batch_id > 0:
            previous = dict(
                table.read([batch_id - 1]).select("check_name", "observed").collect()
            )
            totals = totals.withColumns(
                {
                    check.tally: col(check.tally) + previous[check.name]
                    for check in _CHECKS
                }
            )
        table.write_once(
            evaluate_checks(
                totals.select("row_count", inline(build_observations(_CHECKS)))
            ),
            batch_id,
        )

    return start(
        with_running_totals(rows, ["order_id"]),
        process_batch,
        f"{output}/checkpoints/checks",
        every,
        "update",
    )


def read_current_checks(spark: SparkSession, output: str) -> DataFrame:
    """Read the check results as of the last completed micro-batch of ``stream_checks``."""
    return _check_table(spark, output).read_last()


def stream_run_status(
    events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Write the latest record for each run in a micro-batch. An older record never replaces a newer one."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _status_table(batch_df.sparkSession, output)
        table.write_once(
            batch_df, batch_id, reduction=lambda df: get_latest_records(df, RUN_KEYS)
        )

    latest_events = get_latest_records(events.drop("exception_text"), RUN_KEYS)
    return start(
        latest_events,
        process_batch,
        f"{output}/checkpoints/run_status",
        every,
        "update",
    )


def read_current_run_status(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per run, as of the last completed micro-batch of ``stream_run_status``."""
    return get_latest_records(
        _status_table(spark, output).read().drop(BATCH_COLUMN), RUN_KEYS
    )
