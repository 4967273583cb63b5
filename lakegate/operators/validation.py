"""Row-level validation: split rows into Validated and Quarantine, with exactly one reason per rejected row."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    row_number,
    when,
)

from lakegate.functions.dates import iso_time
from lakegate.functions.text import is_null_or_spaces

REASON_COLUMN = "rejection_reason"
INVALID_DATE = "invalid_order_date"


@dataclass(frozen=True)
class ValidationRule:
    """A rule that rejects a row with ``reason`` when ``fails`` is true for ``column``. Skipped if the column is absent."""

    reason: str
    column: str
    fails: Callable[[Column], Column]


def is_not_positive(value: Column) -> Column:
    """Check whether a value is zero or negative. Null, NaN and non-numeric strings do not match."""
    return value.try_cast("double") <= 0


# Listed in order of precedence. Duplicates and future dates are not validation failures.
ORDER_RULES = (
    ValidationRule("non_positive_quantity", "quantity", is_not_positive),
    ValidationRule("non_positive_unit_price", "unit_price", is_not_positive),
    ValidationRule(
        INVALID_DATE, "order_date", lambda date: iso_time(date.cast("string")).isNull()
    ),
    ValidationRule("missing_customer_id", "customer_id", isnull),
    ValidationRule("missing_order_id", "order_id", is_null_or_spaces),
)


def build_not_null_rules(columns: Sequence[str]) -> list[ValidationRule]:
    """Build rules that reject a row as ``missing_<column>`` for the first null in ``columns``. Blank strings pass."""
    return [ValidationRule(f"missing_{name}", name, isnull) for name in columns]


def with_rejection_reason(
    df: DataFrame, rules: Sequence[ValidationRule] = ORDER_RULES
) -> DataFrame:
    """Set ``rejection_reason`` from the first rule that each row fails, or to null if it passes them all."""
    failure_reasons = [
        when(rule.fails(col(rule.column)), rule.reason)
        for rule in rules
        if rule.column in df.columns
    ]
    return df.withColumn(
        REASON_COLUMN, coalesce(*failure_reasons, lit(None).cast("string"))
    )


def split(
    df: DataFrame, rules: Sequence[ValidationRule] = ORDER_RULES
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows and the rejected rows with their reason. Each row appears in exactly one output."""
    flagged_df = with_rejection_reason(df, rules)
    reason = col(REASON_COLUMN)
    return flagged_df.filter(reason.isNull()).drop(REASON_COLUMN), flagged_df.filter(
        reason.isNotNull()
    )


def rejection_breakdown(flagged_df: DataFrame) -> DataFrame:
    """Count rows per rejection reason, ranked by descending frequency, and add overall Quarantine totals."""
    reason_counts_df = (
        flagged_df.groupBy(REASON_COLUMN)
        .agg(count(REASON_COLUMN).alias("row_count"))
        .filter(col("row_count") > 0)
    )
    # The unpartitioned window processes only one row per rule.
    rank_window = Window.orderBy(desc("row_count"), REASON_COLUMN)
    totals_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return reason_counts_df.withColumns(
        {
            "reason_no": row_number().over(rank_window),
            "quarantined_rows": F.sum("row_count").over(totals_window),
            "distinct_reasons": count("*").over(totals_window),
        }
    )
