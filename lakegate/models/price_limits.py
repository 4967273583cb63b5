"""Compute each product's plausible price range by iterative sigma clipping.

Each iteration removes prices more than three sample standard deviations, plus half a cent, from the current mean,
until no outliers remain. Rows are first aggregated into a price histogram. Products with few distinct prices run
all iterations in a single expression; the rest use distributed aggregations. Both methods are exact.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from lakegate.functions.numbers import finite_or_null
from lakegate.operators.skew import lookup_join, salt
from lakegate.storage.workspace import materialize_as_work_table, discard, materialize

MAX_STDDEVS = 3
TOLERANCE = 0.005
MAX_PRICES_PER_ROW = 10_000


def _max_deviation(row_count: Column, sum_squares: Column) -> Column:
    """Return the maximum allowed distance from the mean, given the sum of squared deviations."""
    return MAX_STDDEVS * sqrt(sum_squares / greatest(row_count - 1, lit(1))) + TOLERANCE


def _compute_moments(
    prices: Column, finish: Callable[[Column], Column] | None = None
) -> Column:
    """Compute a histogram's ``rows``, ``mean`` and ``squares`` using Welford's numerically stable algorithm."""

    def merge_bin(acc: Column, price_bin: Column) -> Column:
        row_count = acc["rows"] + price_bin["rows"]
        delta = price_bin["price"] - acc["mean"]
        shift = delta * (price_bin["rows"] / row_count)
        sum_squares = acc["squares"] + acc["rows"] * shift * delta
        return struct(
            row_count.alias("rows"),
            (acc["mean"] + shift).alias("mean"),
            sum_squares.alias("squares"),
        )

    return aggregate(
        prices,
        expr("named_struct('rows', 0L, 'mean', 0D, 'squares', 0D)"),
        merge_bin,
        finish,
    )


def _trim_within_row(histogram: DataFrame) -> DataFrame:
    """Collect each product's histogram into one row and trim outliers until convergence."""

    def trim_once(state: Column, _: Column) -> Column:
        bins = state["left"]

        def filter_inliers(moments: Column) -> Column:
            max_deviation = _max_deviation(moments["rows"], moments["squares"])
            return F.filter(
                bins,
                lambda price_bin: F.abs(price_bin["price"] - moments["mean"])
                <= max_deviation,
            )

        next_state = struct(
            _compute_moments(bins, filter_inliers).alias("left"),
            size(bins).alias("before"),
            (state["rounds"] + 1).alias("rounds"),
        )
        return when(size(bins) == state["before"], state).otherwise(next_state)

    # Every iteration except the last removes a price, so the number of prices bounds the number of iterations.
    initial_state = struct(
        col("prices").alias("left"), lit(0).alias("before"), lit(-1).alias("rounds")
    )
    return (
        histogram.groupBy("product")
        .agg(
            sort_array(collect_list(struct("price", "rows"))).alias("prices"),
            F.sum("rows").alias("all_rows"),
        )
        .withColumn("end", aggregate("prices", initial_state, trim_once))
        .withColumn("kept", _compute_moments(col("end.left")))
        .select(
            "product",
            "end.rounds",
            col("kept.rows").alias("kept_rows"),
            (col("all_rows") - col("kept.rows")).alias("outlier_rows"),
            array_min("end.left.price").alias("low_price"),
            array_max("end.left.price").alias("high_price"),
            col("kept.mean").alias("mean_price"),
        )
    )


def _trim_by_aggregation(histogram: DataFrame) -> DataFrame:
    """Trim outliers with distributed aggregations, excluding converged products from later iterations."""
    price = col("price")
    row_count = col("rows")
    mean = col("mean_price")
    remaining_df, result_df = histogram, None
    for iteration in count():
        means = remaining_df.groupBy("product").agg(
            (F.sum(price * row_count) / F.sum(row_count)).alias("mean_price")
        )
        with_mean_df = lookup_join(
            remaining_df, means, ["product"], salt(price), "inner"
        )
        max_deviation = _max_deviation(
            F.sum(row_count), F.sum(row_count * (price - mean) ** 2)
        )
        stats = materialize(
            with_mean_df.groupBy("product", mean).agg(
                lit(iteration).alias("rounds"),
                F.sum(row_count).alias("kept_rows"),
                F.min(price).alias("low_price"),
                F.max(price).alias("high_price"),
                max_deviation.alias("reach"),
                (F.max(F.abs(price - mean)) <= max_deviation).alias("settled"),
            )
        )
        converged_df = stats.filter("settled")
        unconverged_df = stats.filter("not settled").select("product", "reach")
        result_df = converged_df if result_df is None else result_df.union(converged_df)
        if unconverged_df.isEmpty():
            break
        with_threshold_df = lookup_join(
            with_mean_df, unconverged_df, ["product"], salt(price), "inner", stored=True
        )
        inliers = with_threshold_df.filter(F.abs(price - mean) <= col("reach")).select(
            "product", price, row_count
        )
        previous_df = remaining_df
        remaining_df = materialize_as_work_table(inliers)
        discard(previous_df)
    totals = histogram.groupBy("product").agg(F.sum(row_count).alias("all_rows"))
    return result_df.join(totals, "product").withColumn(
        "outlier_rows", col("all_rows") - col("kept_rows")
    )


def compute_price_limits(
    df: DataFrame, max_prices_in_a_row: int = MAX_PRICES_PER_ROW
) -> DataFrame:
    """Return each product's price range and mean after outlier removal, and the number of trimming ``rounds``."""
    price = finite_or_null(col("unit_price"))
    valid_df = df.filter(col("product").isNotNull() & (price > 0))
    histogram = materialize(
        valid_df.groupBy("product", price.alias("price")).agg(
            F.count("*").alias("rows")
        )
    )
    skewed_keys = (
        histogram.groupBy("product")
        .count()
        .filter(col("count") > max_prices_in_a_row)
        .select("product")
    )
    if skewed_keys.isEmpty():
        return _trim_within_row(histogram)

    skewed_keys = materialize(skewed_keys)
    low_cardinality_df, high_cardinality_df = (
        lookup_join(
            histogram, skewed_keys, ["product"], salt("price"), how, stored=True
        )
        for how in ("left_anti", "left_semi")
    )
    limits = _trim_within_row(low_cardinality_df)
    return limits.union(
        _trim_by_aggregation(materialize(high_cardinality_df)).select(*limits.columns)
    )
