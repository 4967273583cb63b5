"""Queries that remove, count and inspect duplicate orders."""

from pyspark.sql import DataFrame, SparkSession

from lakegate.columns import ARRIVAL_ORDER_COLUMNS, REQUIRED_COLUMNS, WIDE_COLUMNS
from lakegate.operators import dedup, duplicates, overlaps
from lakegate.plans.current_orders import CurrentOrders
from lakegate.queries import shared_sql as sql
from lakegate.queries.period import NEW_LOAD_FROM, split_loads
from lakegate.sources.datasets import load
from lakegate.storage.workspace import new_work_folder_path


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "wide_orders").select(
        *ARRIVAL_ORDER_COLUMNS, *WIDE_COLUMNS
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct order rows, ignoring lineage columns."""
    return dedup.select_distinct(_orders(spark, data_dir), WIDE_COLUMNS)


DEDUP_ROWS_SQL = f"SELECT DISTINCT {sql.WIDE} FROM wide_orders"


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order ID."""
    return dedup.keep_any(_orders(spark, data_dir), ["order_id"])


DEDUP_BY_KEY_SQL = f"""
SELECT source_file, row_seq, {sql.WIDE} FROM wide_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file, row_seq) = 1
"""


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by order ID and raw date, keeping the first record to arrive."""
    return dedup.keep_first(_orders(spark, data_dir), REQUIRED_COLUMNS)


DEDUP_KEEP_FIRST_SQL = f"SELECT source_file, row_seq, {sql.WIDE} FROM {sql.LIVE_SILVER}"


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order by order time."""
    return dedup.get_latest_orders(_orders(spark, data_dir))


DEDUP_KEEP_LATEST_SQL = f"""
SELECT source_file, row_seq, {sql.WIDE}, order_time FROM {sql.ORDERS_WITH_REJECTION_REASON} WHERE order_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_time DESC, source_file, row_seq) = 1
"""


def silver_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current orders table from the initial load, upsert the incremental load and return the result."""
    table = CurrentOrders(spark, new_work_folder_path(spark, "current-orders"))
    for batch_df in split_loads(load(spark, data_dir, "wide_orders")):
        table.merge(batch_df)
    return table.read().select(
        *WIDE_COLUMNS, "order_time", *ARRIVAL_ORDER_COLUMNS, "merge_action"
    )


SILVER_UPSERT_LATEST_SQL = f"""
WITH versions AS (
    SELECT *, ingestion_timestamp >= TIMESTAMP '{NEW_LOAD_FROM}' AS is_new
    FROM {sql.ORDERS_WITH_REJECTION_REASON} WHERE order_id IS NOT NULL AND order_time IS NOT NULL)
SELECT {sql.WIDE}, order_time, source_file, row_seq,
    CASE WHEN NOT is_new THEN 'unchanged'
         WHEN bool_and(is_new) OVER (PARTITION BY order_id) THEN 'inserted' ELSE 'updated' END AS merge_action
FROM versions
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_time DESC, is_new, source_file, row_seq) = 1
"""


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each duplicate order ID, with its first row as an example."""
    return duplicates.count_duplicate_keys(
        _orders(spark, data_dir), example=["product", "order_date"]
    )


_DUPLICATE_IDS_SQL = """(
SELECT *, count(*) OVER (PARTITION BY order_id) AS occurrences FROM wide_orders
QUALIFY occurrences > 1 AND row_number() OVER (PARTITION BY order_id ORDER BY source_file, row_seq) = 1)"""

DUPLICATE_KEY_COUNTS_SQL = f"""
SELECT order_id, occurrences, occurrences - 1 AS surplus_rows, source_file, row_seq, product, order_date
FROM {_DUPLICATE_IDS_SQL} WHERE order_id IS NOT NULL
"""


def rows_with_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows that share an order ID with another row."""
    return duplicates.find_rows_with_duplicate_keys(_orders(spark, data_dir))


ROWS_WITH_DUPLICATE_KEYS_SQL = f"""
SELECT source_file, row_seq, {sql.WIDE}, count(*) OVER (PARTITION BY order_id) AS occurrences
FROM wide_orders WHERE order_id IS NOT NULL QUALIFY occurrences > 1
"""


def sample_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five duplicate order IDs and a count of the remaining ones."""
    return duplicates.sample_duplicate_keys(_orders(spark, data_dir))


SAMPLE_DUPLICATE_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY source_file, row_seq)::INT AS sample_no, order_id, occurrences,
    greatest(count(*) OVER () - 5, 0) AS more_ids, (sum(occurrences) OVER ())::BIGINT AS duplicate_rows
FROM {_DUPLICATE_IDS_SQL} QUALIFY sample_no <= 5
"""


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs whose duplicates have conflicting values, and list the columns that differ."""
    return duplicates.find_conflicting_duplicates(_orders(spark, data_dir))


_CONFLICTING_COLUMNS_SQL = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in WIDE_COLUMNS[1:]
)

CONFLICTING_DUPLICATES_SQL = f"""
SELECT order_id, count(*) AS row_count, count(DISTINCT ({sql.WIDE})) AS version_count,
    concat_ws(',', {_CONFLICTING_COLUMNS_SQL}) AS differing_columns
FROM wide_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING version_count > 1
"""


def dedup_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many rows each of the four deduplication rules would keep."""
    return duplicates.compare_dedup_rules(_orders(spark, data_dir))


DEDUP_RULE_COMPARISON_SQL = f"""
SELECT dedup_rule, rows_kept, (SELECT count(*) FROM wide_orders) - rows_kept AS rows_removed
FROM (
    SELECT 'whole_row' AS dedup_rule, count(*) AS rows_kept FROM ({DEDUP_ROWS_SQL})
    UNION ALL SELECT 'by_id', count(*) FROM ({DEDUP_BY_KEY_SQL})
    UNION ALL SELECT 'first_per_id_and_date', count(*) FROM ({DEDUP_KEEP_FIRST_SQL})
    UNION ALL SELECT 'latest_per_id', count(*) FROM ({DEDUP_KEEP_LATEST_SQL}))
"""


def overlapping_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ingested files that share rows, directly or transitively (connected components)."""
    return overlaps.find_overlapping_file_groups(load(spark, data_dir, "narrow_orders"))


OVERLAPPING_FILE_GROUPS_SQL = """
WITH RECURSIVE
spokes AS (
    SELECT DISTINCT source_file AS a, min(source_file) OVER (PARTITION BY order_id, order_date, product, revenue) AS b
    FROM narrow_orders WHERE order_id IS NOT NULL AND order_date IS NOT NULL),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
sizes AS (SELECT source_file, count(*) AS file_rows FROM narrow_orders GROUP BY source_file),
reached(source_file, origin) AS (
    SELECT source_file, source_file FROM sizes
    UNION SELECT b, origin FROM reached JOIN links ON a = source_file WHERE origin < b),
grouped AS (SELECT source_file, min(origin) AS group_file FROM reached GROUP BY source_file)
SELECT source_file, group_file, count(*) OVER (PARTITION BY group_file) AS group_files,
    (sum(file_rows) OVER (PARTITION BY group_file))::BIGINT AS group_rows
FROM grouped JOIN sizes USING (source_file)
"""
