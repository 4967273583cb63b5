"""Row numbering and top-N selection without sorting a whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from lakegate.storage.workspace import materialize

RANGE_ID_COLUMN = "_range"


def partition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition the rows evenly by ``order_by`` and add the partition ID as ``RANGE_ID_COLUMN``.

    Range boundaries are fixed before the shuffle, so a retried task assigns every row to the same partition.
    They are resampled for every action, however, so materialize the result before reusing it.
    """
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    return partitioned_df.withColumn(RANGE_ID_COLUMN, spark_partition_id())


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers per group or across the whole table. The ``within`` columns must not be null.

    Each range partition is numbered independently, then offset by the group's row count in earlier partitions.
    """
    partitioned_df = materialize(partition_by_range(df, [*within, *order_by]))
    row_count = col("count")
    offset = (
        F.sum(row_count).over(Window.partitionBy(*within).orderBy(RANGE_ID_COLUMN))
        - row_count
    )
    offsets_df = (
        partitioned_df.groupBy(*within, RANGE_ID_COLUMN)
        .count()
        .select(*within, RANGE_ID_COLUMN, offset.alias("_before"))
    )
    row_number = col("_before") + F.row_number().over(
        Window.partitionBy(*within, RANGE_ID_COLUMN).orderBy(*order_by)
    )
    return (
        partitioned_df.join(offsets_df, [*within, RANGE_ID_COLUMN])
        .withColumn(output_col, row_number)
        .select(*df.columns, output_col)
    )


def preview(
    df: DataFrame,
    num_rows: int,
    order_by: Sequence[Column | str],
    output_col: str = "preview_no",
) -> DataFrame:
    """Return the first ``num_rows`` rows, numbered from 1. Each task emits only its local top ``num_rows``."""
    return (
        df.orderBy(*order_by)
        .limit(num_rows)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def get_latest_periods(df: DataFrame, num_periods: int, period_col: str) -> DataFrame:
    """Return the latest ``num_periods`` periods in chronological order."""
    return df.orderBy(desc(period_col)).limit(num_periods).orderBy(period_col)
