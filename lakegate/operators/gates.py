"""File-level quality gates that accept or reject each file as a whole. All files are validated in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    size,
    when,
)

from lakegate.columns import COLUMN_ALIASES, NARROW_COLUMNS, REQUIRED_COLUMNS
from lakegate.operators.conform import select_existing_columns
from lakegate.operators.skew import arrival_salt, lookup_join
from lakegate.sources.blocks import INACCESSIBLE, READABLE, read_blocks
from lakegate.sources.landing import UNSUPPORTED
from lakegate.sources.records import has_columns, resolve_column_names, read_columns
from lakegate.sources.scans import NARROW_SCHEMA, lineage_columns, typed_columns

# A file is rejected when more than this fraction of its rows are duplicates, or are missing a required field.
MAX_RATIO = 0.5

PROCESSED, REJECTED = "processed", "rejected"

# Columns that identify a row's source file.
SOURCE_FILE_COLUMNS = ("source_file", "arrived_at", "size_bytes")


def check_file_quality(
    df: DataFrame,
    payload_columns: Sequence[str] = NARROW_COLUMNS,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
    limit: float = MAX_RATIO,
    file: Sequence[str] = ("source_file",),
) -> DataFrame:
    """Compute ``row_count``, ``null_rows``, ``dup_ratio``, ``null_ratio`` and ``accepted`` per ``file``.

    The first shuffle is keyed on both the file and the row values, so a large file is distributed across all tasks.
    """
    occurrences = col("count")
    row_count = F.sum("count")
    is_incomplete = greatest(lit(False), *map(isnull, required_columns))
    null_rows = F.sum(when(is_incomplete, occurrences).otherwise(0))
    metrics_df = (
        df.groupBy(*file, *dict.fromkeys([*payload_columns, *required_columns]))
        .count()
        .groupBy(*file)
        .agg(
            row_count.alias("row_count"),
            null_rows.alias("null_rows"),
            ((row_count - count("*")) / row_count).alias("dup_ratio"),
            (null_rows / row_count).alias("null_ratio"),
        )
    )
    return metrics_df.withColumn(
        "accepted", greatest("dup_ratio", "null_ratio") <= limit
    )


def filter_accepted_rows(
    df: DataFrame, file_results_df: DataFrame, *, stored: bool = False
) -> DataFrame:
    """Keep rows from accepted files by anti-joining against the small set of files that were not accepted."""
    rejected_df = select_existing_columns(
        file_results_df.filter(~col("accepted")), SOURCE_FILE_COLUMNS
    )
    return lookup_join(
        df, rejected_df, rejected_df.columns, arrival_salt(), "left_anti", stored=stored
    )


def read_orders(files_df: DataFrame) -> DataFrame:
    """Read landing files into the four-column order schema, treating a CSV's first record as its header.

    Each file also emits a metadata row with ``row_seq`` 0. If the file yields no data rows, ``fault`` gives the reason.
    """
    state = col("state")
    failure_reason = (
        when(state == UNSUPPORTED, "unsupported_format")
        .when(state == INACCESSIBLE, INACCESSIBLE)
        .when(state != READABLE, "unreadable")
        .when((size("columns") > 0) & ~has_columns(REQUIRED_COLUMNS), "missing_columns")
        .when(col("data_records") == 0, "empty_file")
    )
    blocks_df = resolve_column_names(
        read_blocks(files_df), aliases=COLUMN_ALIASES
    ).withColumn("fault", failure_reason)
    records_df = read_columns(
        blocks_df, NARROW_COLUMNS, col("fault").isNull(), about_file=col("fault")
    )
    return records_df.select(
        *lineage_columns(),
        *typed_columns(col("row"), NARROW_SCHEMA),
        *SOURCE_FILE_COLUMNS[1:],
        "fault"
    )


def classify_files(orders_df: DataFrame, limit: float = MAX_RATIO) -> DataFrame:
    """Classify each file from ``read_orders`` as processed, rejected or unsupported, with the reason."""
    is_data_row = col("row_seq") > 0
    reason = col("reason")
    disposition = when(reason.isNull(), PROCESSED).when(
        reason == "unsupported_format", UNSUPPORTED
    )
    return (
        orders_df.filter(~is_data_row)
        .select(*SOURCE_FILE_COLUMNS, "fault")
        .join(
            check_file_quality(
                orders_df.filter(is_data_row), limit=limit, file=SOURCE_FILE_COLUMNS
            ),
            list(SOURCE_FILE_COLUMNS),
            "left",
        )
        .withColumn(
            "reason", coalesce("fault", when(~col("accepted"), "threshold_exceeded"))
        )
        .withColumns(
            {
                "accepted": reason.isNull(),
                "disposition": disposition.otherwise(REJECTED),
                "quarantined_rows": when(reason.isNull(), col("null_rows")).otherwise(
                    0
                ),
            }
        )
        .drop("fault", "null_rows")
    )
