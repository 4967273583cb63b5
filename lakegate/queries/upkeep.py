"""Maintenance queries for stored layers: load rollback and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, unix_date

from lakegate.columns import ARRIVAL_ORDER_COLUMNS, NARROW_COLUMNS
from lakegate.functions.dates import EPOCH, iso_time
from lakegate.plans.medallion import write_layers
from lakegate.plans.withdrawal import RESTORED, WITHDRAWN, withdraw_files
from lakegate.queries import shared_sql as sql
from lakegate.queries.period import AS_OF, BAD_LOAD_RANGE, NEW_LOAD_FROM, split_loads
from lakegate.sources.datasets import load
from lakegate.storage.batches import BATCH_COLUMN, BatchTable
from lakegate.storage.tables import Warehouse
from lakegate.storage.workspace import materialize, new_work_folder_path


def withdraw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the layers, roll back the files from the bad load, and return the impact on Gold per day."""
    warehouse = Warehouse(spark, new_work_folder_path(spark, "warehouse"))
    orders = load(spark, data_dir, "wide_orders")
    write_layers(orders, warehouse, AS_OF, list_ids=False)
    order_count = col("total_orders_per_day")
    gold_before = materialize(
        warehouse.read("gold").select("order_date", order_count.alias("orders_before"))
    )

    bad_load_rows = split_loads(
        split_loads(orders, BAD_LOAD_RANGE[0])[1], BAD_LOAD_RANGE[1]
    )[0]
    changed_rows = withdraw_files(warehouse, bad_load_rows, AS_OF, list_ids=False)
    daily_changes = changed_rows.groupBy(
        iso_time(col("order_date")).cast("date").alias("order_date")
    ).agg(
        *(
            count_if(col("change") == change_type).alias(f"{change_type}_orders")
            for change_type in (WITHDRAWN, RESTORED)
        )
    )
    revenue = col("total_revenue_per_day").alias("revenue_after")
    gold_after = warehouse.read("gold").select(
        "order_date", order_count.alias("orders_after"), revenue
    )
    return (
        gold_before.join(daily_changes, "order_date", "full")
        .join(gold_after, "order_date", "full")
        .fillna(0)
    )


WITHDRAWAL_BY_DAY_SQL = f"""
WITH marked AS (
    SELECT *, bool_or(ingestion_timestamp >= '{BAD_LOAD_RANGE[0]}' AND ingestion_timestamp < '{BAD_LOAD_RANGE[1]}')
        OVER (PARTITION BY source_file) AS is_bad
    FROM {sql.ORDERS_WITH_REJECTION_REASON}),
placed AS (
    SELECT valid_time::DATE AS day, line_revenue,
        row_number() OVER (PARTITION BY order_id ORDER BY source_file, row_seq) = 1 AS was_first,
        row_number() OVER (PARTITION BY order_id, is_bad ORDER BY source_file, row_seq) = 1 AND NOT is_bad AS is_first
    FROM marked WHERE rejection_reason IS NULL)
SELECT day AS order_date, count(*) FILTER (was_first) AS orders_before,
    count(*) FILTER (NOT is_first) AS withdrawn_orders, count(*) FILTER (NOT was_first) AS restored_orders,
    count(*) FILTER (is_first) AS orders_after, coalesce(sum(line_revenue) FILTER (is_first), 0) AS revenue_after
FROM placed WHERE was_first OR is_first GROUP BY day
"""


def compact_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one Bronze batch per load day, compact older batches, retry the last compacted one, and return Bronze."""
    bronze = BatchTable(spark, new_work_folder_path(spark, "daily-bronze"))
    load_day = col("ingestion_timestamp").cast("date").alias("load_day")
    orders = load(spark, data_dir, "narrow_orders").select(
        *ARRIVAL_ORDER_COLUMNS, *NARROW_COLUMNS, "ingestion_timestamp", load_day
    )
    bronze.backfill(orders.withColumn(BATCH_COLUMN, unix_date("load_day")))
    batch_ids = bronze.batches()
    if older_batch_ids := [
        batch_id for batch_id in batch_ids if batch_id < (NEW_LOAD_FROM - EPOCH).days
    ]:
        bronze.compact(older_batch_ids[-1])
        bronze.write(
            orders.filter(unix_date("load_day") == older_batch_ids[-1]),
            older_batch_ids[-1],
        )
    return bronze.read().drop(BATCH_COLUMN) if batch_ids else orders
