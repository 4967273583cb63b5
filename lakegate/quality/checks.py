"""Shared logic for both quality profiles: count violations in one scan, evaluate checks and aggregate the results."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    format_number,
    lit,
    some,
    struct,
    when,
)

from lakegate.functions.numbers import rounded_percent, sum_or_zero

PASS = "PASS"
WARNING = "WARNING"
CRITICAL = "CRITICAL"
WARN, FAIL = "WARN", "FAIL"
OVERALL = "overall"

# Missing values are critical when they exceed this percentage of the rows.
MAX_MISSING_PERCENT = 5


class SeverityPolicy(StrEnum):
    """Rule that maps a check's observed count to a status."""

    WARN_IF_ANY = "warn_if_any"
    FAIL_IF_ANY = "fail_if_any"
    FAIL_IF_MANY = "fail_if_many"
    FAIL_IF_NONE = "fail_if_none"
    INFORM = "inform"


@dataclass(frozen=True)
class Check:
    """A named quality check. ``tally`` is the metric column to evaluate, and ``subject`` describes what it counts."""

    name: str
    tally: str
    policy: SeverityPolicy
    subject: str


def tally(
    df: DataFrame,
    counters: Mapping[str, Column],
    by: Sequence[str] = (),
    key: str | None = "order_id",
) -> DataFrame:
    """Sum per-row counters over each ``by`` group in one scan. The ``row_count`` counter defaults to 1.

    If ``key`` is set, also return ``surplus_rows`` (rows minus distinct keys) and ``repeated_rows`` (all rows with a
    duplicated key). Nulls count as a single key. Rows are pre-aggregated by key before the shuffle.
    """
    counters = {"row_count": lit(1), **counters}
    agg_exprs = [
        sum_or_zero(counter.cast("bigint")).alias(name)
        for name, counter in counters.items()
    ]
    if key is None:
        return df.groupBy(*by).agg(*agg_exprs)
    rows_per_key = col("row_count")
    return (
        df.groupBy(*by, key)
        .agg(*agg_exprs)
        .groupBy(*by)
        .agg(
            *(sum_or_zero(name).alias(name) for name in counters),
            sum_or_zero(rows_per_key - 1).alias("surplus_rows"),
            sum_or_zero(when(rows_per_key > 1, rows_per_key)).alias("repeated_rows"),
        )
    )


def build_observations(checks: Sequence[Check]) -> Column:
    """Build an array with one observation struct per check from a row of aggregated metrics."""
    return array(
        *(
            struct(
                lit(check_no).alias("check_no"),
                lit(check.name).alias("check_name"),
                col(check.tally).alias("observed"),
                lit(check.policy.value).alias("policy"),
                lit(check.subject).alias("subject"),
            )
            for check_no, check in enumerate(checks, 1)
        )
    )


def missing_value_status(missing_count: Column, row_count: Column) -> Column:
    """Return PASS if no values are missing, CRITICAL if the rounded percentage exceeds the threshold, else WARNING."""
    exceeds_threshold = (
        rounded_percent(missing_count, row_count, 2) > MAX_MISSING_PERCENT
    )
    return (
        when(missing_count == 0, PASS)
        .when(exceeds_threshold, CRITICAL)
        .otherwise(WARNING)
    )


def evaluate_checks(observations_df: DataFrame) -> DataFrame:
    """Derive ``status`` and ``message`` from ``observed``, ``row_count``, ``policy`` and ``subject``."""
    observed = col("observed")
    policy = col("policy")
    status = (
        when(
            policy == SeverityPolicy.FAIL_IF_NONE.value,
            when(observed == 0, CRITICAL).otherwise(PASS),
        )
        .when((policy == SeverityPolicy.INFORM.value) | (observed == 0), PASS)
        .when(
            policy == SeverityPolicy.FAIL_IF_MANY.value,
            missing_value_status(observed, col("row_count")),
        )
        .when(policy == SeverityPolicy.FAIL_IF_ANY.value, CRITICAL)
        .otherwise(WARNING)
    )
    percent_text = concat(
        lit(" ("),
        rounded_percent(observed, col("row_count"), 2).cast("string"),
        lit("% of rows)"),
    )
    count_text = concat("subject", lit(": "), format_number(observed, 0))
    message = concat_ws("", count_text, when(col("status") != PASS, percent_text))
    return (
        observations_df.withColumn("status", status)
        .withColumn("message", message)
        .drop("policy", "subject")
    )


def build_scorecard(
    checks_df: DataFrame, gating: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate check results per layer and ``overall``, with a status of PASS, WARN or FAIL.

    Only a critical check in one of the ``gating`` layers (default: all) sets the overall status to FAIL.
    """
    status, scope = col("status"), col("scope")
    can_fail = (
        lit(True)
        if gating is None
        else (scope != OVERALL) | col("layer").isin(list(gating))
    )
    is_critical = status == CRITICAL
    issue_count = count_if(status != PASS)
    return (
        checks_df.withColumn("scope", explode(array("layer", lit(OVERALL))))
        .groupBy(scope)
        .agg(
            sum_or_zero(when(col("check_no") == 1, col("row_count"))).alias(
                "row_count"
            ),
            count("*").alias("checks_run"),
            count_if(status == PASS).alias("passing"),
            count_if(is_critical).alias("critical_failures"),
            count_if(status == WARNING).alias("warnings"),
            issue_count.alias("issues_found"),
            when(some(is_critical & can_fail), FAIL)
            .when(issue_count > 0, WARN)
            .otherwise(PASS)
            .alias("status"),
        )
        .withColumnRenamed("scope", "layer")
    )
