"""Test that each query with reference SQL returns the same result as that SQL."""

import pytest

from lakegate.queries import (
    drops,
    duplicates,
    gold,
    layers,
    monitoring,
    quality,
    streams,
    upkeep,
    validation,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    drops.file_manifest: drops.FILE_MANIFEST_SQL,
    drops.resent_files: drops.RESENT_FILES_SQL,
    validation.file_quality_gate: validation.FILE_QUALITY_GATE_SQL,
    validation.quarantine_with_reason: validation.QUARANTINE_WITH_REASON_SQL,
    validation.rejection_breakdown: validation.REJECTION_BREAKDOWN_SQL,
    validation.quarantine_replay: validation.QUARANTINE_REPLAY_SQL,
    validation.validate_people: validation.VALIDATE_PEOPLE_SQL,
    validation.clean_dataset: validation.CLEAN_DATASET_SQL,
    duplicates.dedup_rows: duplicates.DEDUP_ROWS_SQL,
    duplicates.dedup_by_key: duplicates.DEDUP_BY_KEY_SQL,
    duplicates.dedup_keep_first: duplicates.DEDUP_KEEP_FIRST_SQL,
    duplicates.dedup_keep_latest: duplicates.DEDUP_KEEP_LATEST_SQL,
    duplicates.silver_upsert_latest: duplicates.SILVER_UPSERT_LATEST_SQL,
    duplicates.duplicate_key_counts: duplicates.DUPLICATE_KEY_COUNTS_SQL,
    duplicates.rows_with_duplicate_keys: duplicates.ROWS_WITH_DUPLICATE_KEYS_SQL,
    duplicates.sample_duplicate_ids: duplicates.SAMPLE_DUPLICATE_IDS_SQL,
    duplicates.conflicting_duplicates: duplicates.CONFLICTING_DUPLICATES_SQL,
    duplicates.dedup_rule_comparison: duplicates.DEDUP_RULE_COMPARISON_SQL,
    duplicates.overlapping_file_groups: duplicates.OVERLAPPING_FILE_GROUPS_SQL,
    gold.gold_daily_counts: gold.DAILY_COUNTS_SQL,
    gold.gold_daily_orders: gold.GOLD_DAILY_ORDERS_SQL,
    gold.gold_order_id_pages: gold.GOLD_ORDER_ID_PAGES_SQL,
    gold.medallion_full: gold.STORED_GOLD_SQL,
    gold.gold_refresh: gold.DAILY_REVENUE_SQL,
    gold.gold_refresh_defaults: gold.DEFAULTED_REVENUE_SQL,
    gold.gold_date_range: gold.GOLD_DATE_RANGE_SQL,
    gold.gold_incremental_refresh: gold.GOLD_BEFORE_AND_AFTER_SQL,
    gold.range_summary: gold.RANGE_SUMMARY_SQL,
    gold.monthly_orders: gold.MONTHLY_ORDERS_SQL,
    gold.monthly_growth: gold.MONTHLY_GROWTH_SQL,
    gold.late_arrivals: gold.LATE_ARRIVALS_SQL,
    layers.layer_funnel: layers.LAYER_FUNNEL_SQL,
    layers.layer_preview: layers.LAYER_PREVIEW_SQL,
    layers.file_reconciliation: layers.FILE_RECONCILIATION_SQL,
    layers.gold_reconciliation: layers.GOLD_RECONCILIATION_SQL,
    quality.quality_report: quality.STORED_CHECKS_SQL,
    quality.layer_status: quality.LAYER_STATUS_SQL,
    quality.quality_trend_daily: quality.QUALITY_TREND_DAILY_SQL,
    monitoring.latest_run_status: monitoring.LATEST_RUN_STATUS_SQL,
    monitoring.run_summary: monitoring.RUN_SUMMARY_SQL,
    monitoring.task_failure_rates: monitoring.TASK_FAILURE_RATES_SQL,
    monitoring.log_digest: monitoring.LOG_DIGEST_SQL,
    monitoring.failure_report: monitoring.FAILURE_REPORT_SQL,
    monitoring.log_error_patterns: monitoring.LOG_ERROR_PATTERNS_SQL,
    upkeep.withdraw_load: upkeep.WITHDRAWAL_BY_DAY_SQL,
    streams.stream_quarantine: streams.OUTCOMES_PER_FILE_SQL,
    streams.stream_gold_daily: gold.DAILY_COUNTS_SQL,
    streams.stream_quality_checks: streams.RUNNING_CHECKS_SQL,
    streams.stream_run_status: streams.CURRENT_RUN_STATUS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    result_df = query(spark, data_dir)
    if query is quality.quality_report:
        result_df = result_df.drop("message")
    assert_matches_sql(result_df, data_dir, SQL_BY_QUERY[query])
