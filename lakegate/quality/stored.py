"""Data quality audit of the tables written by a pipeline run, scanning each table once."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, when

from lakegate.functions.dates import iso_time, timestamp_literal
from lakegate.functions.text import is_null_or_spaces
from lakegate.operators.cleaning import coerce_to_timestamp
from lakegate.operators.validation import REASON_COLUMN, is_not_positive
from lakegate.quality.checks import (
    CRITICAL,
    FAIL,
    PASS,
    WARN,
    SeverityPolicy,
    evaluate_checks,
    missing_value_status,
    tally,
)
from lakegate.session import run_concurrently
from lakegate.storage import files
from lakegate.storage.tables import read_table

# The columns that each layer must have.
REQUIRED_COLUMNS = {
    "bronze": ("order_id", "order_date", "ingestion_timestamp", "source_file"),
    "quarantine": ("order_id", "order_date", "rejection_reason"),
    "validated": ("order_id", "order_date", "ingestion_timestamp", "source_file"),
    "silver": ("order_id", "order_date", "processing_timestamp"),
    "gold": ("order_date", "total_orders_per_day"),
}

MAX_ERROR_CHARS = 200

_FINDINGS_SCHEMA = pa.schema(
    {
        "layer_no": pa.int32(),
        "layer": pa.string(),
        "columns": pa.list_(pa.string()),
        "row_count": pa.int64(),
        "check_no": pa.int32(),
        "check_name": pa.string(),
        "observed": pa.int64(),
        "policy": pa.string(),
        "subject": pa.string(),
        "note": pa.string(),
    }
)


class _CheckResult(NamedTuple):
    """The result of a single check. If set, ``note`` overrides the default message."""

    check_name: str
    observed: int
    policy: SeverityPolicy = SeverityPolicy.FAIL_IF_ANY
    subject: str = ""
    note: str | None = None


class _LayerResult(NamedTuple):
    findings: list[_CheckResult]
    row_count: int = 0
    columns: Sequence[str] = ()


@dataclass(frozen=True)
class RowCheck:
    """A check that counts rows whose ``column`` matches the ``offends`` predicate. Skipped if the column is absent."""

    name: str
    column: str
    offends: Callable[[Column], Column]
    policy: SeverityPolicy
    subject: str
    only_in: str | None = None


NULL_CHECKS = tuple(
    RowCheck(
        f"null_check_{name}",
        name,
        is_null_or_spaces,
        SeverityPolicy.FAIL_IF_MANY,
        f"Rows without {name}",
    )
    for name in ("order_id", "order_date", "customer_id")
)

RANGE_CHECKS = tuple(
    RowCheck(
        f"range_{name}",
        name,
        is_not_positive,
        SeverityPolicy.WARN_IF_ANY,
        f"Rows with {name} at or below 0",
    )
    for name in ("unit_price", "quantity")
)

REASON_CHECKS = (
    RowCheck(
        "rejection_reason_completeness",
        REASON_COLUMN,
        lambda reason: reason.isNull() | (reason == ""),
        SeverityPolicy.FAIL_IF_ANY,
        "Quarantined rows without a reason",
        only_in="quarantine",
    ),
    RowCheck(
        "clean_validation",
        REASON_COLUMN,
        lambda reason: reason != "",
        SeverityPolicy.FAIL_IF_ANY,
        "Validated rows that carry a rejection reason",
        only_in="validated",
    ),
)


def _build_date_checks(df: DataFrame, reference_date: Column) -> list[RowCheck]:
    date_col = next(
        (name for name in ("order_date", "event_timestamp") if name in df.columns), None
    )
    if date_col is None:
        return []
    parsed_date = coerce_to_timestamp(df, date_col, iso_time).cast("date")
    return [
        RowCheck(
            "date_validity",
            date_col,
            lambda _: parsed_date.isNull(),
            SeverityPolicy.FAIL_IF_ANY,
            f"Rows without a valid {date_col}",
        ),
        RowCheck(
            "future_dates",
            date_col,
            lambda _: parsed_date > reference_date,
            SeverityPolicy.WARN_IF_ANY,
            "Rows dated in the future",
        ),
    ]


def _get_applicable_row_checks(
    df: DataFrame,
    layer: str,
    reference_date: Column,
    extra_checks: Sequence[RowCheck] = (),
    structure_only: bool = False,
) -> list[RowCheck]:
    value_checks = (
        []
        if structure_only
        else [*NULL_CHECKS, *RANGE_CHECKS, *_build_date_checks(df, reference_date)]
    )
    checks = [*value_checks, *REASON_CHECKS, *extra_checks]
    return [
        check
        for check in checks
        if check.column in df.columns and check.only_in in (None, layer)
    ]


class SharedScan:
    """Collects a layer's audit metrics during deduplication, which already scans and groups the same rows.

    Write the output of ``written`` to this layer and the output of ``deduplicated`` to the next, each exactly once.
    """

    def __init__(self, layer: str, as_of: datetime) -> None:
        self._layer = layer
        self._today = timestamp_literal(as_of).cast("date")
        self._written = Observation()
        self._read = Observation()
        self._kept = Observation()

    def written(self, df: DataFrame) -> DataFrame:
        """Attach an observation that counts the layer's rows as they are written."""
        return _observe_metrics(df, self._written)

    def deduplicated(
        self, stored_df: DataFrame, dedup_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``dedup_fn``, which must keep one row per ID, while observing violations and row counts."""
        conditions = _violation_conditions(
            _get_applicable_row_checks(stored_df, self._layer, self._today)
        )
        # Spark evaluates observed expressions without codegen, so precompute the checks as columns.
        flags = {f"_{name}": condition for name, condition in conditions.items()}
        violation_counts = (count_if(f"_{name}").alias(name) for name in conditions)
        observed_df = _observe_metrics(
            stored_df.withColumns(flags), self._read, *violation_counts
        ).drop(*flags)
        return _observe_metrics(dedup_fn(observed_df), self._kept)

    def counts(self) -> Row | None:
        """Return the observed counts, or None if they are unreliable.

        Observations upstream of a shuffle double-count retried tasks and report nothing for empty input. Write
        tasks count each row exactly once, so the written row count is used to detect both cases.
        """
        written_count = self._written.get["row_count"]
        if not written_count or self._read.get["row_count"] != written_count:
            return None
        return Row(
            **self._read.get, surplus_rows=written_count - self._kept.get["row_count"]
        )


def _observe_metrics(
    df: DataFrame, observation: Observation, *metrics: Column
) -> DataFrame:
    return df.observe(observation, count("*").alias("row_count"), *metrics)


def _audit_layer(
    df: DataFrame,
    layer: str,
    checks: Sequence[RowCheck],
    structure_only: bool,
    counts: Row | None,
) -> _LayerResult:
    """Audit a readable layer using precomputed ``counts``, falling back to one single-row aggregation."""
    check_duplicates = "order_id" in df.columns and not structure_only
    counts = (
        counts
        or tally(
            df,
            _violation_conditions(checks),
            key="order_id" if check_duplicates else None,
        ).first()
    )

    findings = (
        []
        if structure_only
        else [
            _CheckResult(
                "row_count", counts.row_count, SeverityPolicy.FAIL_IF_NONE, "Rows"
            )
        ]
    )
    findings += [
        _CheckResult(check.name, counts[check.name], check.policy, check.subject)
        for check in checks
    ]
    if check_duplicates:
        policy = (
            SeverityPolicy.FAIL_IF_ANY
            if layer in ("silver", "gold")
            else SeverityPolicy.WARN_IF_ANY
        )
        findings.append(
            _CheckResult(
                "duplicate_order_ids",
                counts.surplus_rows,
                policy,
                "Surplus rows of repeated ids",
            )
        )
    missing_columns = [
        name for name in REQUIRED_COLUMNS.get(layer, ()) if name not in df.columns
    ]
    findings.append(
        _CheckResult(
            "schema_check",
            len(missing_columns),
            note=f"Missing columns: {', '.join(missing_columns) or 'none'}",
        )
    )
    if layer == "silver" and counts.row_count and not structure_only:
        findings.append(
            _CheckResult(
                "silver_row_sanity",
                counts.row_count,
                SeverityPolicy.INFORM,
                "Rows after deduplication",
            )
        )
    return _LayerResult(findings, counts.row_count, df.columns)


def _violation_conditions(checks: Sequence[RowCheck]) -> dict[str, Column]:
    return {check.name: check.offends(col(check.column)) for check in checks}


def _failed_layer_result(check_name: str, note: str) -> _LayerResult:
    return _LayerResult(
        [_CheckResult(check_name, 1, note=" ".join(note.split())[:MAX_ERROR_CHARS])]
    )


def _unreadable_layer_result(error: Exception) -> _LayerResult:
    cause = (
        error.java_exception.getMessage() if isinstance(error, Py4JJavaError) else error
    )
    return _failed_layer_result("table_read", f"Unreadable table: {cause}")


def audit_layers(
    spark: SparkSession,
    paths: Mapping[str, str],
    as_of: datetime | None = None,
    *,
    table_format: str = "parquet",
    extra_checks: Sequence[RowCheck] = (),
    structure_only: bool = False,
    counted: Mapping[str, Row | None] | None = None,
) -> DataFrame:
    """Return one result row per layer and check. A missing or unreadable layer yields a single CRITICAL result.

    ``paths`` maps each layer to its directory. ``structure_only`` checks only required columns and rejection reasons.
    ``counted`` maps layers to their ``SharedScan`` counts, which avoid a rescan unless ``extra_checks`` are given.
    """
    reference_date = timestamp_literal(as_of).cast("date")

    def audit(layer: str, path: str) -> _LayerResult:
        if not files.exists(spark, path):
            return _failed_layer_result("path_exists", f"No folder at {path}")
        try:
            df = read_table(spark, path, table_format)
        except (PySparkException, Py4JJavaError) as error:
            return _unreadable_layer_result(error)
        checks = _get_applicable_row_checks(
            df, layer, reference_date, extra_checks, structure_only
        )
        counts = counted.get(layer) if counted and not extra_checks else None
        try:
            return _audit_layer(df, layer, checks, structure_only, counts)
        except (PySparkException, Py4JJavaError) as error:
            # Re-raise errors from faulty checks or cluster failures, as they are not data quality issues.
            if "FAILED_READ_FILE" not in str(error):
                raise
            return _unreadable_layer_result(error)

    layer_results = run_concurrently(
        spark, *(partial(audit, layer, path) for layer, path in paths.items())
    )
    findings = [
        {
            "layer_no": layer_no,
            "layer": layer,
            "check_no": check_no,
            **layer_result._asdict(),
            **finding._asdict(),
        }
        for layer_no, (layer, layer_result) in enumerate(
            zip(paths, layer_results, strict=True)
        )
        for check_no, finding in enumerate(layer_result.findings, 1)
    ]
    results_df = evaluate_checks(
        spark.createDataFrame(pa.Table.from_pylist(findings, _FINDINGS_SCHEMA))
    )
    return results_df.withColumn("message", coalesce("note", "message")).drop("note")


def daily_trend(df: DataFrame) -> DataFrame:
    """Evaluate the Bronze checks per ingestion date to show when data quality degraded."""
    metric_aliases = {
        "null_check_order_id": "missing_ids",
        "null_check_order_date": "missing_dates",
        "null_check_customer_id": "missing_customers",
        "surplus_rows": "surplus_ids",
        "range_unit_price": "bad_prices",
        "range_quantity": "bad_quantities",
        "date_validity": "invalid_dates",
        "future_dates": "future_dates",
    }
    loads_df = df.withColumn("load_day", col("ingestion_timestamp").cast("date"))
    checks = [*NULL_CHECKS, *RANGE_CHECKS, *_build_date_checks(df, col("load_day"))]
    daily_counts_df = tally(loads_df, _violation_conditions(checks), by=["load_day"])
    max_missing_count = greatest("missing_ids", "missing_dates", "missing_customers")
    has_failure = (col("null_status") == CRITICAL) | (col("invalid_dates") > 0)
    return (
        daily_counts_df.select(
            "load_day",
            "row_count",
            *(col(name).alias(alias) for name, alias in metric_aliases.items()),
        )
        .withColumn(
            "null_status", missing_value_status(max_missing_count, col("row_count"))
        )
        .withColumn(
            "status",
            when(has_failure, FAIL)
            .when(greatest(*metric_aliases.values()) > 0, WARN)
            .otherwise(PASS),
        )
    )
