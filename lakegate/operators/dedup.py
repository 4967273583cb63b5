"""The four deduplication rules. All of them treat null keys as equal.

Rows are selected by aggregation rather than a window function: partial aggregation reduces each task's rows to
one per key, so a heavily duplicated key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by, struct
from pyspark.sql.types import MapType

from lakegate.columns import ARRIVAL_ORDER_COLUMNS, quoted
from lakegate.functions.dates import descending_time_key, readable_time


def select_distinct(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the distinct combinations of ``columns`` (all columns by default), dropping other columns."""
    return df.select(*map(quoted, columns or df.columns)).distinct()


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER_COLUMNS
) -> DataFrame:
    """Keep the first row per key, sorted by ``order``. The other columns break ties, so retries are deterministic."""
    value_columns = [
        name for name in dict.fromkeys([*order, *df.columns]) if name not in keys
    ]
    if not value_columns:
        return df.distinct()
    sortable_columns = [
        name
        for name in value_columns
        if not isinstance(df.schema[name].dataType, MapType)
    ]
    sort_key = struct(*map(quoted, sortable_columns))
    first_row = (
        F.min(sort_key)
        if sortable_columns == value_columns
        else min_by(struct(*map(quoted, value_columns)), sort_key)
    )
    deduped_df = df.groupBy(*map(quoted, keys)).agg(first_row.alias("_survivor"))
    return deduped_df.select(
        *(
            quoted(name) if name in keys else f"_survivor.{quoted(name)}"
            for name in df.columns
        )
    )


def keep_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deterministically keep one full row per key, for data without an arrival order."""
    return keep_first(df, keys, order=())


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    ties: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
) -> DataFrame:
    """Keep the latest row per key by ``time_column``, then the first by ``ties``. Drop rows with a null timestamp."""
    # Sort null timestamps last and filter afterwards; filtering first would evaluate a derived timestamp twice.
    sort_columns = {
        "_untimed": isnull(time_column),
        "_age": descending_time_key(col(time_column)),
    }
    return (
        keep_first(df.withColumns(sort_columns), keys, [*sort_columns, *ties])
        .filter(~col("_untimed"))
        .drop(*sort_columns)
    )


def get_latest_orders(df: DataFrame) -> DataFrame:
    """Return the latest version of each order by its parsed ``order_date``, which is added as ``order_time``."""
    parsed_df = df.withColumn("order_time", readable_time(col("order_date")))
    return keep_latest(parsed_df, ["order_id"], "order_time")
