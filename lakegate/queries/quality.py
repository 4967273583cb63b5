"""Queries that run data quality checks on the layers and report their issues."""

from pyspark.sql import DataFrame, SparkSession

from lakegate.operators.ingest import read_bronze_with_issues
from lakegate.plans.medallion import run_medallion
from lakegate.quality import issues, live, sketches, stored
from lakegate.quality.checks import build_scorecard
from lakegate.queries import shared_sql as sql
from lakegate.queries.period import AS_OF
from lakegate.sources.datasets import load
from lakegate.storage.tables import Warehouse
from lakegate.storage.workspace import new_work_folder_path

CHECK_COLUMNS = ("layer", "check_name", "status", "observed", "message")


def _run_stored_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, new_work_folder_path(spark, "warehouse"))
    return run_medallion(
        load(spark, data_dir, "wide_orders"), warehouse, AS_OF, list_ids=False
    ).checks


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and audit the five layers, write the quality report, and return the check results."""
    return _run_stored_checks(spark, data_dir).select(*CHECK_COLUMNS)


STORED_CHECKS_SQL = f"""
WITH layers AS (
    SELECT 'bronze' AS layer, * FROM {sql.ORDERS_WITH_REJECTION_REASON}
    UNION ALL SELECT if(rejection_reason IS NULL, 'validated', 'quarantine'), * FROM {sql.ORDERS_WITH_REJECTION_REASON}
    UNION ALL SELECT 'silver', * FROM {sql.STORED_SILVER}
    UNION ALL (SELECT DISTINCT ON (valid_time::DATE) 'gold', * FROM {sql.STORED_SILVER})),
tallies AS (
    SELECT layer, count(row_seq) AS layer_rows, count(row_seq) AS row_count,
        count(row_seq) FILTER (coalesce(trim(order_id, ' '), '') = '') AS null_check_order_id,
        count(row_seq) FILTER (coalesce(trim(order_date, ' '), '') = '') AS null_check_order_date,
        count(row_seq) FILTER (customer_id IS NULL) AS null_check_customer_id,
        count(row_seq) - count(DISTINCT [order_id]) FILTER (row_seq IS NOT NULL) AS duplicate_order_ids,
        count(row_seq) FILTER (unit_price <= 0) AS range_unit_price,
        count(row_seq) FILTER (quantity <= 0) AS range_quantity,
        count(row_seq) FILTER (valid_time IS NULL) AS date_validity,
        count(row_seq) FILTER (valid_time::DATE > DATE '{AS_OF.date()}') AS future_dates,
        0::BIGINT AS schema_check,
        CASE WHEN layer = 'quarantine' THEN 0::BIGINT END AS rejection_reason_completeness,
        CASE WHEN layer = 'silver' THEN nullif(count(row_seq), 0) END AS silver_row_sanity
    FROM (SELECT unnest(['bronze', 'quarantine', 'validated', 'silver', 'gold']) AS layer)
    LEFT JOIN layers USING (layer) GROUP BY layer)
SELECT layer, check_name,
    CASE WHEN check_name = 'row_count' THEN if(observed = 0, 'CRITICAL', 'PASS')
         WHEN observed = 0 OR check_name = 'silver_row_sanity' THEN 'PASS'
         WHEN check_name LIKE 'null_check%' AND observed * 100000 > layer_rows * 5005 THEN 'CRITICAL'
         WHEN check_name = 'date_validity' THEN 'CRITICAL' ELSE 'WARNING' END AS status,
    observed
FROM (UNPIVOT tallies ON COLUMNS(* EXCLUDE (layer, layer_rows)) INTO NAME check_name VALUE observed)
WHERE layer <> 'gold'
    OR check_name IN ('row_count', 'null_check_order_date', 'date_validity', 'future_dates', 'schema_check')
"""


def layer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored-layer checks into a status per layer and overall."""
    return build_scorecard(_run_stored_checks(spark, data_dir)).drop(
        "passing", "issues_found"
    )


LAYER_STATUS_SQL = f"""
WITH counted AS (
    SELECT coalesce(layer, 'overall') AS layer, (sum(observed) FILTER (check_name = 'row_count'))::BIGINT AS row_count,
        count(*) AS checks_run, count(*) FILTER (status = 'CRITICAL') AS critical_failures,
        count(*) FILTER (status = 'WARNING') AS warnings
    FROM ({STORED_CHECKS_SQL}) GROUP BY ROLLUP (layer))
SELECT *, CASE WHEN critical_failures > 0 THEN 'FAIL' WHEN warnings > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM counted
"""


def quality_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each daily load against the Bronze quality rules."""
    return stored.daily_trend(load(spark, data_dir, "wide_orders"))


QUALITY_TREND_DAILY_SQL = f"""
WITH days AS (
    SELECT ingestion_timestamp::DATE AS load_day, count(*) AS row_count,
        count(*) FILTER (coalesce(trim(order_id, ' '), '') = '') AS missing_ids,
        count(*) FILTER (coalesce(trim(order_date, ' '), '') = '') AS missing_dates,
        count(*) FILTER (customer_id IS NULL) AS missing_customers,
        count(*) - count(DISTINCT [order_id]) AS surplus_ids,
        count(*) FILTER (unit_price <= 0) AS bad_prices, count(*) FILTER (quantity <= 0) AS bad_quantities,
        count(*) FILTER (valid_time IS NULL) AS invalid_dates,
        count(*) FILTER (valid_time::DATE > ingestion_timestamp::DATE) AS future_dates
    FROM {sql.ORDERS_WITH_REJECTION_REASON} GROUP BY 1)
SELECT *,
    CASE WHEN missing_ids + missing_dates + missing_customers = 0 THEN 'PASS'
         WHEN greatest(missing_ids, missing_dates, missing_customers) * 100000 > row_count * 5005 THEN 'CRITICAL'
         ELSE 'WARNING' END AS null_status,
    CASE WHEN null_status = 'CRITICAL' OR invalid_dates > 0 THEN 'FAIL'
         WHEN null_status = 'WARNING' OR surplus_ids + bad_prices + bad_quantities + future_dates > 0 THEN 'WARN'
         ELSE 'PASS' END AS status
FROM days
"""


def _load_bronze_with_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bronze_with_issues(load(spark, data_dir, "landing_files"))


def live_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live checks on the landing files, live Bronze and live Silver."""
    return live.run_live_checks(
        _load_bronze_with_issues(spark, data_dir), AS_OF
    ).select(*CHECK_COLUMNS)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the live check results per layer and overall."""
    checks = live.run_live_checks(_load_bronze_with_issues(spark, data_dir), AS_OF)
    return build_scorecard(checks).withColumnRenamed("row_count", "rows_checked")


def issue_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per data quality issue in the landing files."""
    return issues.issue_log(_load_bronze_with_issues(spark, data_dir), AS_OF)


def issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the issues in the landing files, split into duplicates and other issues."""
    return issues.issue_summary(issue_log(spark, data_dir))


def approx_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of duplicate order IDs per load month and overall."""
    return sketches.approx_duplicates(load(spark, data_dir, "wide_orders"))


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs that account for a large share of rows, such as default or placeholder values."""
    return sketches.frequent_keys(load(spark, data_dir, "wide_orders"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price and quantity quantiles per load month."""
    return sketches.value_quantiles(load(spark, data_dir, "wide_orders"))
