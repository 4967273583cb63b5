"""Live quality profile: check the landing directory, live Bronze and live Silver directly from the source files.

It is stricter than the stored profile on missing fields, and more lenient on zeros, date formats and next-day dates.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from lakegate.columns import ARRIVAL_ORDER_COLUMNS, REQUIRED_COLUMNS
from lakegate.functions.dates import timestamp_literal, readable_time
from lakegate.functions.numbers import as_number
from lakegate.functions.text import is_blank
from lakegate.operators.duplicates import sample_duplicate_keys
from lakegate.operators.ingest import issue_reason, build_live_silver
from lakegate.quality.checks import (
    Check,
    SeverityPolicy,
    evaluate_checks,
    build_observations,
    tally,
)

LAYERS = ("input", "bronze", "silver")

# Columns checked for negative values.
NUMERIC_COLUMNS = ("unit_price", "quantity", "revenue")

# Check definitions, with the display names used in the report.
FILE_CHECKS = (
    Check(
        "File Formats",
        "unsupported_files",
        SeverityPolicy.WARN_IF_ANY,
        "Files of an unsupported format",
    ),
    Check(
        "Data Integrity",
        "corrupted_files",
        SeverityPolicy.FAIL_IF_ANY,
        "Corrupted files",
    ),
)
ROW_COUNT_CHECK = Check("Row Count", "row_count", SeverityPolicy.FAIL_IF_NONE, "Rows")
REQUIRED_COLUMNS_CHECK = Check(
    "Required Columns Present",
    "missing_columns",
    SeverityPolicy.FAIL_IF_ANY,
    "Missing columns",
)
DUPLICATE_IDS_CHECK = Check(
    "No Duplicate Order IDs",
    "repeated_rows",
    SeverityPolicy.WARN_IF_ANY,
    "Rows that share their order id",
)
ROW_CHECKS = (
    DUPLICATE_IDS_CHECK,
    Check(
        "No Null Critical Fields",
        "blank_cells",
        SeverityPolicy.FAIL_IF_ANY,
        "Null or blank ids and dates",
    ),
    Check(
        "No Negative Numeric Values",
        "negative_cells",
        SeverityPolicy.WARN_IF_ANY,
        "Negative numbers",
    ),
    Check(
        "Valid Date Format",
        "bad_dates",
        SeverityPolicy.WARN_IF_ANY,
        "Rows without a readable date",
    ),
    Check(
        "No Future Dates",
        "future_dates",
        SeverityPolicy.WARN_IF_ANY,
        "Rows dated more than a day ahead",
    ),
)
DEDUPLICATION_CHECK = Check(
    "Deduplication Applied",
    "removed_rows",
    SeverityPolicy.INFORM,
    "Duplicate rows removed",
)


def is_negative(df: DataFrame, column_name: str) -> Column:
    """Return whether a numeric or numeric string column is negative."""
    value = col(column_name)
    if dict(df.dtypes)[column_name] == "string":
        value = when(value.contains("-"), as_number(value))
    return coalesce(value < 0, lit(False))


def is_future(timestamp: Column, as_of: datetime | None) -> Column:
    """Return whether a timestamp is more than a day ahead. The tolerance allows for sources in other time zones."""
    return timestamp > timestamp_literal(as_of) + expr("INTERVAL 1 DAY")


def row_violation_counts(df: DataFrame, as_of: datetime | None) -> dict[str, Column]:
    """Return violation count expressions for the ``ROW_CHECKS`` that can be evaluated on a single row."""
    order_timestamp = readable_time(col("order_date"))
    negative_flags = [
        is_negative(df, name).cast("int")
        for name in NUMERIC_COLUMNS
        if name in df.columns
    ]
    return {
        "blank_cells": sum(
            is_blank(col(name)).cast("int") for name in REQUIRED_COLUMNS
        ),
        "negative_cells": sum(negative_flags, lit(0)),
        "bad_dates": order_timestamp.isNull().cast("int"),
        "future_dates": coalesce(is_future(order_timestamp, as_of).cast("int"), lit(0)),
    }


def _compute_layer_metrics(df: DataFrame, as_of: datetime | None) -> DataFrame:
    """Compute metrics for all non-empty layers in a single scan.

    Silver keeps one row per (ID, date) key, so rows are pre-aggregated by that key. Each group then represents
    all of its rows in Bronze and only its first row in Silver.
    """
    violation_counts = row_violation_counts(df, as_of)
    rows_per_key = col("copies")
    issue_code = col("issue_code")
    weight = col("weight")
    grouped_df = (
        df.withColumn("negatives", violation_counts.pop("negative_cells"))
        .groupBy(issue_code, *REQUIRED_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.sum("negatives").alias("in_all"),
            F.min(struct(*ARRIVAL_ORDER_COLUMNS, "negatives"))["negatives"].alias(
                "in_first"
            ),
        )
    )
    is_silver = col("layer") == "silver"
    weighted_df = grouped_df.withColumn(
        "layer",
        explode(
            when(issue_code.isNull(), lit(["bronze", "silver"])).otherwise(
                lit(["input"])
            )
        ),
    ).withColumn("weight", when(is_silver, 1).otherwise(rows_per_key))
    counters = {
        **{name: count * weight for name, count in violation_counts.items()},
        "row_count": weight,
        "negative_cells": when(is_silver, col("in_first")).otherwise(col("in_all")),
        "removed_rows": rows_per_key - weight,
        "unsupported_files": when(issue_code == "N/A", weight),
        "corrupted_files": when(issue_reason().startswith("Corrupted"), weight),
    }
    return tally(weighted_df, counters, by=["layer"])


def run_live_checks(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return one result row per layer and check for the output of ``read_bronze_with_issues``.

    Empty Bronze and Silver layers also fail the required columns check and skip the remaining checks.
    """
    layer = col("layer")
    is_empty = col("row_count") == 0
    layers_df = df.sparkSession.tvf.posexplode(lit(list(LAYERS))).toDF(
        "layer_no", "layer"
    )
    table_checks = [
        ROW_COUNT_CHECK,
        REQUIRED_COLUMNS_CHECK,
        *ROW_CHECKS,
        DEDUPLICATION_CHECK,
    ]
    check_count = (
        when(is_empty, 2)
        .when(layer == "bronze", len(table_checks) - 1)
        .otherwise(len(table_checks))
    )
    table_observations = F.slice(build_observations(table_checks), 1, check_count)
    observations = when(layer == "input", build_observations(FILE_CHECKS)).otherwise(
        table_observations
    )
    return evaluate_checks(
        layers_df.join(_compute_layer_metrics(df, as_of), "layer", "left")
        .fillna(0)
        .withColumn(
            "missing_columns",
            when(is_empty, len(REQUIRED_COLUMNS)).otherwise(0).cast("bigint"),
        )
        .select("layer_no", layer, "row_count", inline(observations))
    )


def with_duplicate_samples(checks_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Append the first duplicate IDs to the duplicate check messages. This rescans ``source_df``."""
    keys_df = source_df.filter(isnull("issue_code")).select(
        *ARRIVAL_ORDER_COLUMNS, *REQUIRED_COLUMNS
    )
    message = col("message")
    for layer, layer_keys_df in (
        ("bronze", keys_df),
        ("silver", build_live_silver(keys_df)),
    ):
        if sample := sorted(sample_duplicate_keys(layer_keys_df).collect()):
            ids_text = ", ".join(
                "(null)" if row.order_id is None else row.order_id for row in sample
            )
            suffix = f" and {sample[0].more_ids:,} more" if sample[0].more_ids else ""
            is_target_check = (col("layer") == layer) & (
                col("check_name") == DUPLICATE_IDS_CHECK.name
            )
            message = concat_ws(
                "; ids ", message, when(is_target_check, ids_text + suffix)
            )
    return checks_df.withColumn("message", message)
