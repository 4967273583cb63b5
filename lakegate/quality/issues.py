"""Issue log with one row per data quality issue in the landing directory. Records are flagged, never dropped."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from lakegate.columns import ARRIVAL_ORDER_COLUMNS, REQUIRED_COLUMNS
from lakegate.functions.dates import readable_time
from lakegate.operators.ingest import issue_reason
from lakegate.quality.live import is_future, is_negative

# Record-level issue reasons.
DUPLICATE_REASON = "Duplicate Error"
MISSING_FIELD_REASON = "Validation Failed"
NEGATIVE_VALUE_REASON = "Quality Alert"
FUTURE_DATE_REASON = "Temporal Error"

# Columns checked for negative values.
NUMERIC_COLUMNS = ("quantity", "unit_price", "revenue", "price")


def _issue_struct(condition: Column, reason: Column | str, column_name: str) -> Column:
    return when(
        condition,
        struct(lit(reason).alias("reason"), lit(column_name).alias("checked_column")),
    )


def issue_log(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Find bad files, duplicate IDs, missing fields, negative values and future dates in one scan and one shuffle.

    ``df`` is the output of ``read_bronze_with_issues``. Every row with an ID is a duplicate candidate. Candidates are
    grouped by ID, and groups with multiple rows are reported on their first row. Other issues are reported individually.
    """
    is_record = col("row_seq") > 0
    reason = col("reason")
    candidate_issues = array(
        _issue_struct(~is_record, issue_reason(), "file"),
        _issue_struct(col("order_id").isNotNull(), DUPLICATE_REASON, "order_id"),
        *(
            _issue_struct(
                is_record & (isnull(name) | col(name).isin("", "nan")),
                MISSING_FIELD_REASON,
                name,
            )
            for name in REQUIRED_COLUMNS
        ),
        *(
            _issue_struct(is_negative(df, name), NEGATIVE_VALUE_REASON, name)
            for name in NUMERIC_COLUMNS
        ),
        _issue_struct(
            is_future(readable_time(col("order_date")), as_of),
            FUTURE_DATE_REASON,
            "order_date",
        ),
    )
    return (
        df.select(
            *ARRIVAL_ORDER_COLUMNS,
            "order_id",
            "product",
            "order_date",
            inline(candidate_issues),
        )
        .filter(reason.isNotNull())
        .groupBy(
            "order_id",
            reason,
            "checked_column",
            when(reason != DUPLICATE_REASON, struct(*ARRIVAL_ORDER_COLUMNS)),
        )
        .agg(
            F.min(struct(*ARRIVAL_ORDER_COLUMNS, "product", "order_date")).alias(
                "first"
            ),
            count("*").alias("occurrences"),
        )
        .filter((reason != DUPLICATE_REASON) | (col("occurrences") > 1))
        .select(
            "first.source_file",
            "first.row_seq",
            reason,
            "checked_column",
            "order_id",
            "first.product",
            "first.order_date",
            "occurrences",
        )
    )


def with_messages(issues_df: DataFrame) -> DataFrame:
    """Add a human-readable ``message`` to each issue to help users fix the source files."""
    reason = col("reason")
    checked_column = col("checked_column")
    occurrences = col("occurrences")
    detail = (
        when(checked_column == "file", "no row of this file was ingested")
        .when(
            reason == DUPLICATE_REASON,
            format_string(
                "%d records have this id, %d too many", occurrences, occurrences - 1
            ),
        )
        .when(
            reason == MISSING_FIELD_REASON, concat(checked_column, lit(" is missing"))
        )
        .when(
            reason == NEGATIVE_VALUE_REASON, concat(checked_column, lit(" is negative"))
        )
        .otherwise(concat(checked_column, lit(" lies in the future")))
    )
    return issues_df.withColumn("message", concat_ws(": ", reason, detail))


def issue_summary(issues_df: DataFrame) -> DataFrame:
    """Return the total, duplicate and other issue counts for an issue log."""
    is_duplicate = col("reason") == DUPLICATE_REASON
    return issues_df.select(
        count("*").alias("total_issues"),
        count_if(is_duplicate).alias("duplicate_issues"),
        count_if(~is_duplicate).alias("other_issues"),
    )
