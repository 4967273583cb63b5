"""Queries that reconcile rows across layers."""

from pyspark.sql import DataFrame, SparkSession

from lakegate.columns import ARRIVAL_ORDER_COLUMNS, WIDE_COLUMNS
from lakegate.operators import reconciliation
from lakegate.queries import shared_sql as sql
from lakegate.sources.datasets import load


def layer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze, live Silver and rejected row counts, each with its percentage of Bronze."""
    return reconciliation.layer_funnel(load(spark, data_dir, "wide_orders"))


LAYER_FUNNEL_SQL = f"""
WITH sizes AS (SELECT (SELECT count(*) FROM wide_orders) AS bronze, (SELECT count(*) FROM {sql.LIVE_SILVER}) AS silver),
stages AS (
    SELECT unnest(['Bronze', 'Silver', 'Rejected']) AS stage, unnest([bronze, silver, bronze - silver]) AS row_count,
        bronze
    FROM sizes)
SELECT stage, row_count, CASE WHEN bronze = 0 THEN 0 ELSE 100 * row_count / bronze END AS pct_of_bronze FROM stages
"""


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of Bronze, live Silver and Quarantine."""
    return reconciliation.layer_preview(
        load(spark, data_dir, "wide_orders").select(
            *ARRIVAL_ORDER_COLUMNS, *WIDE_COLUMNS
        )
    )


LAYER_PREVIEW_SQL = f"""
SELECT layer, row_number() OVER (PARTITION BY layer ORDER BY source_file, row_seq)::INT AS preview_no,
    source_file, row_seq, {sql.WIDE}
FROM (
    SELECT 'bronze' AS layer, * FROM wide_orders
    UNION ALL BY NAME SELECT 'silver' AS layer, * FROM {sql.LIVE_SILVER}
    UNION ALL BY NAME SELECT 'quarantine' AS layer, * FROM {sql.ORDERS_WITH_REJECTION_REASON} WHERE rejection_reason IS NOT NULL)
QUALIFY preview_no <= if(layer = 'quarantine', 50, 1000)
"""


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each ingested file's row count into quarantined, duplicate and Silver rows."""
    return reconciliation.file_reconciliation(load(spark, data_dir, "wide_orders"))


FILE_RECONCILIATION_SQL = f"""
WITH placed AS (
    SELECT *, CASE WHEN rejection_reason IS NULL
        THEN row_number() OVER (PARTITION BY order_id, rejection_reason ORDER BY source_file, row_seq) END AS copy_no
    FROM {sql.ORDERS_WITH_REJECTION_REASON})
SELECT source_file, count(*) AS bronze_rows, count(rejection_reason) AS quarantined_rows,
    count(*) FILTER (copy_no > 1) AS duplicate_rows, count(*) FILTER (copy_no = 1) AS silver_rows,
    coalesce(sum(line_revenue) FILTER (copy_no = 1), 0) AS silver_revenue
FROM placed GROUP BY source_file
"""


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily order counts between stored and live Gold."""
    return reconciliation.gold_reconciliation(load(spark, data_dir, "wide_orders"))


GOLD_RECONCILIATION_SQL = f"""
WITH stored AS (SELECT order_id, valid_time::DATE AS day FROM {sql.STORED_SILVER}),
live AS (SELECT order_id, order_time::DATE AS day FROM {sql.ORDER_TIMES})
SELECT coalesce(stored.day, live.day) AS order_day, count(stored.day) AS stored_orders, count(live.day) AS live_orders,
    count(*) FILTER (live.day IS NULL) AS stored_only, count(*) FILTER (stored.day IS NULL) AS live_only
FROM stored FULL JOIN live ON stored.order_id = live.order_id AND stored.day = live.day GROUP BY 1
"""
