"""Profile duplicate orders before deduplication: counts, affected rows and conflicting values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, greatest, lit, struct, when

from lakegate.columns import ARRIVAL_ORDER_COLUMNS, WIDE_COLUMNS
from lakegate.functions.dates import readable_time
from lakegate.functions.numbers import sum_or_zero
from lakegate.operators.ordering import preview
from lakegate.operators.skew import arrival_salt, with_group_aggregates


def find_duplicate_keys(
    df: DataFrame, key: str = "order_id", example: Sequence[str] = ()
) -> DataFrame:
    """Return each duplicate key, including null, with its ``occurrences`` and its first row's ``example`` columns."""
    first_row = F.min(struct(*ARRIVAL_ORDER_COLUMNS, *example))
    counts_df = df.groupBy(key).agg(
        F.count("*").alias("occurrences"), first_row.alias("first")
    )
    return counts_df.filter(col("occurrences") > 1).select(
        key, "occurrences", "first.*"
    )


def count_duplicate_keys(
    df: DataFrame, key: str = "order_id", example: Sequence[str] = ()
) -> DataFrame:
    """Run ``find_duplicate_keys`` on non-null keys and add ``surplus_rows``, the count deduplication would remove."""
    duplicates_df = find_duplicate_keys(df.filter(col(key).isNotNull()), key, example)
    return duplicates_df.select(
        key,
        "occurrences",
        (col("occurrences") - 1).alias("surplus_rows"),
        *ARRIVAL_ORDER_COLUMNS,
        *example
    )


def find_rows_with_duplicate_keys(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Return all rows with a duplicate non-null key, adding the key's row count as ``occurrences``."""
    duplicates_df = with_group_aggregates(
        df,
        [key],
        [F.count("*").alias("occurrences")],
        arrival_salt(),
        having=col("occurrences") > 1,
    )
    return duplicates_df.select(*df.columns, "occurrences")


def sample_duplicate_keys(
    df: DataFrame, key: str = "order_id", sample_size: int = 5
) -> DataFrame:
    """Return the first duplicate keys in arrival order, with counts of the remaining keys and all duplicate rows."""
    duplicates_df = find_duplicate_keys(df, key)
    # Counting an arrival column keeps both aggregation plans identical, so Spark reuses the shuffle.
    totals_df = duplicates_df.select(
        struct(F.count("row_seq").alias("keys"), F.sum("occurrences").alias("rows"))
    )
    return (
        preview(duplicates_df, sample_size, ARRIVAL_ORDER_COLUMNS, "sample_no")
        .withColumn("totals", totals_df.scalar())
        .select(
            "sample_no",
            key,
            "occurrences",
            greatest(col("totals.keys") - sample_size, lit(0)).alias("more_ids"),
            col("totals.rows").alias("duplicate_rows"),
        )
    )


def find_conflicting_duplicates(
    df: DataFrame, key: str = "order_id", columns: Sequence[str] = WIDE_COLUMNS[1:]
) -> DataFrame:
    """Return non-null keys with conflicting rows, where it matters which row is kept, and the columns that differ."""
    version_count = F.count("*")

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(
            1, version_count - 1
        )

    return (
        df.filter(col(key).isNotNull())
        .groupBy(key, *columns)
        .count()
        .groupBy(key)
        .agg(
            F.sum("count").alias("row_count"),
            version_count.alias("version_count"),
            concat_ws(",", *(when(has_conflict(name), name) for name in columns)).alias(
                "differing_columns"
            ),
        )
        .filter(col("version_count") > 1)
    )


def compare_dedup_rules(
    df: DataFrame, payload_columns: Sequence[str] = WIDE_COLUMNS
) -> DataFrame:
    """Count the rows each of the four rules would keep in a single scan, rolling up each aggregation into the next."""
    row_counts_df = df.groupBy(*payload_columns).agg(F.count("*").alias("rows"))
    id_date_counts_df = row_counts_df.groupBy("order_id", "order_date").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("versions")
    )
    id_counts_df = id_date_counts_df.groupBy("order_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("versions").alias("versions"),
        F.count("*").alias("dates"),
        F.count(readable_time(col("order_date"))).alias("readable_dates"),
    )
    counts_by_rule = {
        "whole_row": sum_or_zero("versions"),
        "by_id": F.count("*"),
        "first_per_id_and_date": sum_or_zero("dates"),
        "latest_per_id": count_if(col("readable_dates") > 0),
    }
    return (
        id_counts_df.select(
            sum_or_zero("rows").alias("rows"),
            *(count.alias(rule) for rule, count in counts_by_rule.items())
        )
        .unpivot("rows", list(counts_by_rule), "dedup_rule", "rows_kept")
        .select(
            "dedup_rule",
            "rows_kept",
            (col("rows") - col("rows_kept")).alias("rows_removed"),
        )
    )
