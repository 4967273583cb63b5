"""Daily aggregates for the Gold layer.

*Live* Gold counts each order once, on its latest parseable date. *Stored* Gold counts Silver rows and sums their
revenue. Both can concatenate a day's order ids into a single string.

The output always has one row per day. Spark limits a value to 2 GB (roughly 200 million ids), so a larger day fails
the job with a descriptive error. At that scale, omit the id lists and use ``paginate_order_ids``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    format_string,
    lit,
    octet_length,
    raise_error,
    sort_array,
    struct,
    when,
)

from lakegate.functions.dates import (
    day_literal,
    iso_time,
    descending_time_key,
    format_timestamp,
)
from lakegate.functions.numbers import (
    as_integer,
    as_number,
    finite_or_null,
    sum_or_zero,
)
from lakegate.functions.text import MAX_VALUE_BYTES
from lakegate.operators.cleaning import coerce_to_timestamp
from lakegate.operators.ordering import (
    RANGE_ID_COLUMN,
    partition_by_range,
    add_row_numbers,
)

ID_SEPARATOR = ", "

# Maps standard Gold column names to their names in the stored table.
OUTPUT_COLUMN_NAMES = {
    "date": "order_date",
    "total_orders": "total_orders_per_day",
    "total_revenue": "total_revenue_per_day",
}

_ID_LIST_TOO_LONG_MESSAGE = (
    "The order ids of %s take %d bytes, more than Spark can hold in one cell. "
    "Build Gold with list_ids=False, and get the ids from gold_order_id_pages."
)


def order_day() -> Column:
    """Return the calendar date of ``order_time``."""
    return col("order_time").cast("date").alias("order_day")


def line_revenue() -> Column:
    """Return unit price times quantity, or null if the result is not a finite number."""
    return finite_or_null(
        col("unit_price").try_cast("double") * col("quantity").try_cast("double")
    )


def get_latest_order_times(df: DataFrame) -> DataFrame:
    """Return the latest ``order_time`` for each ``order_id`` with a parseable date. Null ids form one group."""
    latest_df = df.groupBy("order_id").agg(
        F.max(coerce_to_timestamp(df, "order_date")).alias("order_time")
    )
    return latest_df.filter(col("order_time").isNotNull())


def count_daily_orders(orders_df: DataFrame) -> DataFrame:
    """Build live Gold without id lists from the output of ``get_latest_order_times``."""
    last_processed = format_timestamp(F.max("order_time")).alias("last_processed")
    return orders_df.groupBy(order_day()).agg(
        count("*").alias("total_orders"), last_processed
    )


def _recency_sort_key() -> Column:
    return descending_time_key(col("order_time")).alias("age")


def _concat_sorted(column: str, sort_key: Column | str) -> Column:
    """Concatenate a group's non-null ``column`` values, sorted by ``sort_key`` and then by value."""
    return concat_ws(
        ID_SEPARATOR, sort_array(collect_list(struct(sort_key, column)))[column]
    )


def _aggregate_daily_with_ids(orders_df: DataFrame) -> DataFrame:
    """Aggregate ``order_ids`` (newest first), ``orders``, ``revenue`` and the ``last`` timestamp per day.

    Ids are sorted and concatenated within evenly sized range partitions, so a high-volume day is distributed across
    many tasks. The final per-day aggregation only concatenates a few partial results.
    """
    partials_df = (
        partition_by_range(orders_df, [desc("order_time"), "order_id"])
        .groupBy(order_day(), RANGE_ID_COLUMN)
        .agg(
            when(
                count("order_id") > 0, _concat_sorted("order_id", _recency_sort_key())
            ).alias("piece"),
            count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.max("order_time").alias("last"),
        )
    )
    size_bytes = F.sum(octet_length("piece") + len(ID_SEPARATOR)).over(
        Window.partitionBy("order_day")
    )
    size_error = raise_error(
        format_string(
            _ID_LIST_TOO_LONG_MESSAGE, col("order_day").cast("string"), size_bytes
        )
    )
    validated_df = partials_df.withColumn(
        "piece", when(size_bytes > MAX_VALUE_BYTES, size_error).otherwise(col("piece"))
    )
    return validated_df.groupBy("order_day").agg(
        _concat_sorted("piece", RANGE_ID_COLUMN).alias("order_ids"),
        F.sum("orders").alias("orders"),
        sum_or_zero("revenue").alias("revenue"),
        F.max("last").alias("last"),
    )


def aggregate_daily_orders(orders_df: DataFrame) -> DataFrame:
    """Build live Gold with each day's non-null ids from the output of ``get_latest_order_times``."""
    return _aggregate_daily_with_ids(orders_df.withColumn("revenue", lit(0.0))).select(
        "order_day",
        "order_ids",
        col("orders").alias("total_orders"),
        format_timestamp(col("last")).alias("last_processed"),
    )


def paginate_order_ids(orders_df: DataFrame, page_size: int = 10_000) -> DataFrame:
    """Split each day's ids into pages of ``page_size``. Concatenating the pages in order gives ``order_ids``."""
    ids_df = orders_df.filter(col("order_id").isNotNull()).select(
        order_day(), _recency_sort_key(), "order_id"
    )
    numbered_df = add_row_numbers(
        ids_df, "place", [col("age"), col("order_id")], within=["order_day"]
    )
    return numbered_df.groupBy(
        "order_day", ceil(col("place") / page_size).alias("page_no")
    ).agg(
        count("*").alias("id_count"),
        _concat_sorted("order_id", "place").alias("order_ids"),
    )


def build_gold_table(silver_df: DataFrame, *, list_ids: bool = True) -> DataFrame:
    """Build stored Gold from Silver. Order revenue is unit price times quantity, falling back to ``revenue``."""
    revenue = (
        finite_or_null(col("revenue").try_cast("double"))
        if "revenue" in silver_df.columns
        else lit(0.0)
    )
    if {"unit_price", "quantity"} <= set(silver_df.columns):
        revenue = coalesce(line_revenue(), revenue)
    orders_df = silver_df.select(
        col("order_id").cast("string"),
        coerce_to_timestamp(silver_df, "order_date", iso_time).alias("order_time"),
        revenue.alias("revenue"),
    )
    if list_ids:
        daily_df = _aggregate_daily_with_ids(orders_df).drop("last")
    else:
        daily_df = orders_df.groupBy(order_day()).agg(
            count("*").alias("orders"), sum_or_zero("revenue").alias("revenue")
        )
    return daily_df.withColumnsRenamed(
        dict(
            zip(
                ("order_day", "orders", "revenue"),
                OUTPUT_COLUMN_NAMES.values(),
                strict=True,
            )
        )
    )


def aggregate_daily_revenue(df: DataFrame, id_column: str = "order_id") -> DataFrame:
    """Count non-null ids and sum finite revenue per day, dropping rows with unparseable dates."""
    order_date = coerce_to_timestamp(df, "order_date").cast("date").alias("order_date")
    daily_df = df.groupBy(order_date).agg(
        count(id_column).alias("total_orders_per_day"),
        sum_or_zero(finite_or_null(col("revenue").try_cast("double"))).alias(
            "total_revenue_per_day"
        ),
    )
    return daily_df.filter(col("order_date").isNotNull())


def normalize_gold(gold_df: DataFrame) -> DataFrame:
    """Normalize a loosely typed Gold table with stored or standard column names, dropping unparseable dates.

    Missing, null or non-numeric measures default to 0.
    """

    def resolve_column(name: str) -> str | None:
        return next(
            (
                column
                for column in (OUTPUT_COLUMN_NAMES[name], name)
                if column in gold_df.columns
            ),
            None,
        )

    def as_string(name: str) -> Column:
        return (col(resolve_column(name)) if resolve_column(name) else lit(None)).cast(
            "string"
        )

    raw_count = as_string("total_orders")
    order_time = (
        coerce_to_timestamp(gold_df, resolve_column("date"))
        if resolve_column("date")
        else lit(None).cast("timestamp_ntz")
    )
    return gold_df.select(
        as_string("date").alias("stored_date"),
        order_time.alias("order_time"),
        coalesce(
            as_integer(raw_count), as_number(raw_count).try_cast("bigint"), lit(0)
        ).alias("total_orders"),
        coalesce(as_number(as_string("total_revenue")), lit(0.0)).alias(
            "total_revenue"
        ),
    ).filter(col("order_time").isNotNull())


def in_date_range(
    date_column: Column, start: date | None = None, end: date | None = None
) -> Column:
    """Check whether a date is in an inclusive range. A single bound matches only that day; no bounds match all days."""
    if start is None and end is None:
        return lit(True)
    return date_column.between(day_literal(start or end), day_literal(end or start))
