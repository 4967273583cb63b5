"""Queries that build, refresh and analyse the Gold layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakegate.operators import gold, trends
from lakegate.plans import daily_gold, medallion, refresh
from lakegate.queries import shared_sql as sql
from lakegate.queries.period import AS_OF, NEW_LOAD_FROM, REPORT_RANGE, split_loads
from lakegate.sources.datasets import load
from lakegate.storage.tables import Warehouse, read_table
from lakegate.storage.workspace import materialize, new_work_folder_path

_IN_RANGE = f"order_day BETWEEN DATE '{REPORT_RANGE[0]}' AND DATE '{REPORT_RANGE[1]}'"


def _load_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.get_latest_order_times(load(spark, data_dir, "wide_orders"))


def gold_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live Gold's daily order counts, omitting the ID lists to scale to any order volume."""
    return gold.count_daily_orders(_load_order_times(spark, data_dir))


DAILY_COUNTS_SQL = f"SELECT * FROM {sql.LIVE_GOLD}"


def gold_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order count and order IDs for each day."""
    return gold.aggregate_daily_orders(_load_order_times(spark, data_dir))


GOLD_DAILY_ORDERS_SQL = f"""
SELECT order_time::DATE AS order_day,
    coalesce(string_agg(order_id, ', ' ORDER BY order_time DESC, order_id), '') AS order_ids,
    count(*) AS total_orders, strftime(max(order_time), '%Y-%m-%d %H:%M:%S') AS last_processed
FROM {sql.ORDER_TIMES} GROUP BY 1
"""


def gold_order_id_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each day's order IDs, 200 per page, to handle lists too large for a single cell."""
    return gold.paginate_order_ids(_load_order_times(spark, data_dir), page_size=200)


GOLD_ORDER_ID_PAGES_SQL = f"""
WITH placed AS (
    SELECT order_id, order_time::DATE AS order_day,
        row_number() OVER (PARTITION BY order_time::DATE ORDER BY order_time DESC, order_id) AS place
    FROM {sql.ORDER_TIMES} WHERE order_id IS NOT NULL)
SELECT order_day, (place - 1) // 200 + 1 AS page_no, count(*) AS id_count,
    string_agg(order_id, ', ' ORDER BY place) AS order_ids
FROM placed GROUP BY 1, 2
"""


def medallion_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and audit all five layers, then return the stored Gold table."""
    warehouse = Warehouse(spark, new_work_folder_path(spark, "warehouse"))
    medallion.run_medallion(load(spark, data_dir, "wide_orders"), warehouse, AS_OF)
    return warehouse.read("gold")


STORED_GOLD_SQL = f"""
SELECT valid_time::DATE AS order_date, string_agg(order_id, ', ' ORDER BY valid_time DESC, order_id) AS order_ids,
    count(*) AS total_orders_per_day, coalesce(sum(line_revenue), 0) AS total_revenue_per_day
FROM {sql.STORED_SILVER} GROUP BY 1
"""


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily revenue table from ``narrow_orders`` and return it."""
    output_path = new_work_folder_path(spark, "gold")
    refresh.refresh_gold(
        load(spark, data_dir, "narrow_orders"), output_path, as_of=AS_OF
    )
    return read_table(spark, output_path)


DAILY_REVENUE_SQL = f"""
WITH kept AS (SELECT DISTINCT order_id, order_date, product, revenue FROM narrow_orders),
dated AS (SELECT order_id, revenue, ({sql.PARSED_TIME})::DATE AS day FROM kept)
SELECT day AS order_date, count(order_id) AS total_orders_per_day,
    coalesce(sum(revenue) FILTER (isfinite(revenue)), 0) AS total_revenue_per_day
FROM dated WHERE day IS NOT NULL GROUP BY day
"""


def gold_refresh_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Gold from ``people`` and return it, using defaults for the missing date and revenue columns."""
    output_path = new_work_folder_path(spark, "gold")
    refresh.refresh_gold(
        load(spark, data_dir, "people"), output_path, "person_id", AS_OF
    )
    return read_table(spark, output_path)


DEFAULTED_REVENUE_SQL = f"""
SELECT DATE '{AS_OF.date()}' AS order_date, count(person_id) AS total_orders_per_day, 0::DOUBLE AS total_revenue_per_day
FROM (SELECT DISTINCT * FROM people) HAVING count(*) > 0
"""


def gold_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold partitioned by month and read back the report date range."""
    output_path = new_work_folder_path(spark, "gold-by-month")
    daily_gold.write_gold(gold_daily_counts(spark, data_dir), output_path)
    return daily_gold.read_gold(spark, output_path, *REPORT_RANGE)


GOLD_DATE_RANGE_SQL = f"SELECT * FROM {sql.LIVE_GOLD} WHERE {_IN_RANGE}"


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from the initial load, apply the incremental load and return daily counts before and after."""
    table = daily_gold.IncrementalGold(
        spark, new_work_folder_path(spark, "incremental-gold")
    )
    initial_df, incremental_df = split_loads(load(spark, data_dir, "wide_orders"))
    table.apply(initial_df, 1)
    before_df = materialize(
        table.read().select("order_day", col("total_orders").alias("orders_before"))
    )
    table.apply(incremental_df, 2)
    after_df = table.read().select(
        "order_day", col("total_orders").alias("orders_after")
    )
    return before_df.join(after_df, "order_day", "full").fillna(0)


GOLD_BEFORE_AND_AFTER_SQL = f"""
WITH days AS (
    SELECT (max(order_time) FILTER (ingestion_timestamp < TIMESTAMP '{NEW_LOAD_FROM}'))::DATE AS day_before,
        max(order_time)::DATE AS day_after
    FROM {sql.ORDERS_WITH_REJECTION_REASON} GROUP BY order_id),
counted AS (SELECT day_before AS order_day, true AS is_before FROM days UNION ALL SELECT day_after, false FROM days)
SELECT order_day, count(*) FILTER (is_before) AS orders_before, count(*) FILTER (NOT is_before) AS orders_after
FROM counted WHERE order_day IS NOT NULL GROUP BY order_day
"""


def range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise Gold's date coverage and the days and orders within the report range."""
    return trends.range_summary(gold_daily_counts(spark, data_dir), *REPORT_RANGE)


RANGE_SUMMARY_SQL = f"""
SELECT min(order_day) AS first_day, max(order_day) AS last_day, count(*) AS total_days,
    count(*) FILTER ({_IN_RANGE}) AS days_in_range,
    coalesce(sum(total_orders) FILTER ({_IN_RANGE}), 0)::BIGINT AS orders_in_range,
    CASE WHEN total_days = 0 THEN 0 ELSE 100 * days_in_range / total_days END AS days_pct
FROM {sql.LIVE_GOLD}
"""


def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per calendar month."""
    return trends.monthly_orders(gold_daily_counts(spark, data_dir))


MONTHLY_ORDERS_SQL = f"""
SELECT date_trunc('month', order_day)::DATE AS month_start, sum(total_orders)::BIGINT AS total_orders,
    count(*) AS active_days
FROM {sql.LIVE_GOLD} GROUP BY 1
"""


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-on-month order growth for the last three months."""
    return trends.monthly_growth(gold_daily_counts(spark, data_dir))


MONTHLY_GROWTH_SQL = f"""
WITH compared AS (
    SELECT *, lag(total_orders) OVER (ORDER BY month_start) AS previous, total_orders - previous AS change
    FROM ({MONTHLY_ORDERS_SQL}))
SELECT month_start, strftime(month_start, '%b %Y') AS month_label, total_orders, 100 * change / previous AS growth_pct,
    coalesce(if(change >= 0, '+', '-') || printf('%.1f%%', round_even(1000 * abs(change) / previous, 0) / 10), '')
        AS growth_text,
    CASE WHEN change >= 0 THEN 'up' WHEN change < 0 THEN 'down' ELSE 'unknown' END AS trend
FROM compared ORDER BY month_start DESC LIMIT 3
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag per order date and count rows that arrived after the next morning's run."""
    return trends.late_arrivals(load(spark, data_dir, "wide_orders"))


LATE_ARRIVALS_SQL = f"""
WITH lags AS (
    SELECT order_time::DATE AS order_day, (ingestion_timestamp::DATE - order_day)::INT AS lag_days,
        ingestion_timestamp > order_day + INTERVAL 29 HOUR AS is_late
    FROM {sql.ORDERS_WITH_REJECTION_REASON} WHERE order_time IS NOT NULL)
SELECT order_day, count(*) AS row_count, count(*) FILTER (is_late) AS late_rows,
    list(lag_days ORDER BY lag_days)[(count(*) * 95 + 99) // 100] AS p95_lag_days, max(lag_days) AS max_lag_days
FROM lags GROUP BY order_day
"""
