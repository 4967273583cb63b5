"""Generate a duplicate-heavy order feed of any size, for load tests of the validation job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get, lit, pmod, xxhash64

PRODUCTS = ("Desk Lamp", "Garden Hose", "Kitchen Scale", "Travel Mug", "Wool Scarf")
ROWS_PER_FILE = 1_000_000

_FIRST_ORDER_NO = 1000
_MIN_CENTS, _MAX_CENTS = 5_000, 50_000


def generate_orders(
    spark: SparkSession,
    num_rows: int,
    pool_size: int | None = None,
    *,
    seed: int = 0,
    order_date: str = "2024-03-14",
) -> DataFrame:
    """Sample ``num_rows`` orders with replacement from a pool, which defaults to a fifth of that size.

    The pool is never materialized: each row number is hashed to an order, and each order to a product and a
    revenue. This avoids a shuffle, and a given seed produces the same rows and files on any cluster.
    """
    pool_size = pool_size or max(-(-num_rows // 5), 1)
    num_partitions = max(-(-num_rows // ROWS_PER_FILE), 1)

    def hash_to_bucket(salt: str, key: Column, num_buckets: int) -> Column:
        return pmod(xxhash64(lit(seed), lit(salt), key), lit(num_buckets))

    order_index = hash_to_bucket("order", col("id"), pool_size)
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).select(
        col("id").alias("draw_no"),
        concat(lit("J"), (order_index + _FIRST_ORDER_NO).cast("string")).alias(
            "order_id"
        ),
        lit(order_date).alias("order_date"),
        get(
            lit(list(PRODUCTS)),
            hash_to_bucket("product", order_index, len(PRODUCTS)).cast("int"),
        ).alias("product"),
        (
            (
                hash_to_bucket("revenue", order_index, _MAX_CENTS - _MIN_CENTS + 1)
                + _MIN_CENTS
            )
            / 100
        ).alias("revenue"),
    )


def write_landing_files(orders_df: DataFrame, landing_dir: str) -> None:
    """Append generated orders to a landing directory as JSON Lines files, without a ``_SUCCESS`` marker."""
    orders_df.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).json(landing_dir)
