"""Approximate profiling for very large Bronze tables. Only fixed-size sketches are shuffled, never IDs or values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from lakegate.functions.dates import month_start, format_month
from lakegate.functions.numbers import finite_or_null, sum_or_zero

# 2^16 HyperLogLog registers give a standard error of 0.4% in 64 kB.
_REGISTER_BITS = 16

_MERGE_FAN_IN = 500


def _merge_group() -> Column:
    """Bucket input partitions for tree aggregation, so a single task does not have to merge every sketch."""
    return floor(spark_partition_id() / _MERGE_FAN_IN)


def approx_duplicates(rows: DataFrame, key: str = "order_id") -> DataFrame:
    """Return exact row counts and approximate distinct key counts per ingestion month, plus a merged ``all`` row."""
    # Hash the key first, because sketches ignore nulls and empty strings.
    sketch = hll_sketch_agg(xxhash64(key), _REGISTER_BITS)
    merge_exprs = sum_or_zero("row_count").alias("row_count"), hll_union_agg(
        "sketch"
    ).alias("sketch")
    monthly_df = (
        rows.groupBy(
            month_start(col("ingestion_timestamp")).alias("month"), _merge_group()
        )
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
        .groupBy(format_month(col("month")).alias("period"))
        .agg(*merge_exprs)
    )
    # An empty table has no monthly rows but still needs an "all" row.
    placeholder_df = rows.sparkSession.range(1).select(
        lit("all"), lit(0), lit(None).cast("binary")
    )
    return (
        monthly_df.withColumn("period", explode(array("period", lit("all"))))
        .union(placeholder_df)
        .groupBy("period")
        .agg(*merge_exprs)
        .select(
            "period",
            "row_count",
            least(hll_sketch_estimate("sketch"), "row_count").alias("distinct_ids"),
        )
        .withColumn("surplus_rows", col("row_count") - col("distinct_ids"))
    )


def frequent_keys(
    rows: DataFrame, key: str = "order_id", min_support: float = 0.0005
) -> DataFrame:
    """Return all non-null keys with a relative frequency of at least ``min_support``, and none below half of it.

    A frequent-items sketch overcounts by at most 3.5 * n / sketch size, here under a quarter of the threshold.
    """
    max_items_tracked = lit(math.ceil(14 / min_support))
    top_k = lit(math.ceil(2 / min_support))
    sketch = call_function("approx_top_k_accumulate", col(key), max_items_tracked)
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    return (
        rows.filter(col(key).isNotNull())
        .groupBy(_merge_group())
        .agg(count("*").alias("total"), sketch.alias("sketch"))
        .groupBy(lit(True))
        .agg(F.sum("total").alias("total"), merged_sketch.alias("sketch"))
        .select(
            "total",
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
        )
        .filter(col("count") / col("total") >= min_support)
        .select(col("item").alias(key), col("count").alias("estimated_rows"))
    )


def value_quantiles(
    rows: DataFrame,
    columns: Sequence[str] = ("unit_price", "quantity"),
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate percentiles of finite values per ingestion month and column, with rank error up to 1 / ``accuracy``."""
    month = month_start(col("ingestion_timestamp")).alias("month_start")
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), estimates)
    return (
        rows.select(
            month,
            *(finite_or_null(col(name).cast("double")).alias(name) for name in columns),
        )
        .unpivot("month_start", list(columns), "column_name", "value")
        .groupBy("month_start", "column_name")
        .agg(
            count("value").alias("value_count"), estimates_by_percentile.alias("found")
        )
        .select(
            "month_start",
            "column_name",
            explode("found").alias("percentile", "estimate"),
            "value_count",
        )
        .select("month_start", "column_name", "percentile", "value_count", "estimate")
    )
