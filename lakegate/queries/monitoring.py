"""Queries over run status records, task logs and commit logs."""

from pyspark.sql import DataFrame, SparkSession

from lakegate.monitoring import history, logs, runs
from lakegate.operators.ingest import has_usable_rows
from lakegate.queries.shared_sql import WHITE_SPACE
from lakegate.sources.datasets import load

_ATTEMPT_KEY_COLUMNS = "dag_id, run_id, task_id, try_number"
_STRIPPED_LOG_TEXT = (
    f"regexp_replace(log_text, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"
)
_HAS_KEYWORD = f"regexp_matches(upper(log_text), '{'|'.join(logs.KEYWORDS)}')"

_TASK_STATS_SQL = """(
SELECT dag_id, run_id, task_id, count(DISTINCT try_number) AS tries,
    count(DISTINCT try_number) FILTER (status = 'ERROR') AS failed_tries, bool_or(status = 'SUCCESS') AS succeeded,
    last(status ORDER BY recorded_at, event_id) = 'ERROR' AS gave_up,
    min(recorded_at) AS first_at, max(recorded_at) AS last_at
FROM run_events GROUP BY dag_id, run_id, task_id)"""


def latest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status record for each DAG."""
    latest_df = runs.get_latest_records(load(spark, data_dir, "run_events"), ["dag_id"])
    return latest_df.select(
        "dag_id",
        "event_id",
        "status",
        "task_id",
        "run_id",
        "message",
        "exception_text",
        "try_number",
        "recorded_at",
    )


LATEST_RUN_STATUS_SQL = """
SELECT dag_id, event_id, status, task_id, run_id, message, exception_text, try_number, recorded_at FROM run_events
QUALIFY row_number() OVER (PARTITION BY dag_id ORDER BY recorded_at DESC, event_id DESC) = 1
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's overall outcome, task count, attempts and duration."""
    return runs.summarise_runs(load(spark, data_dir, "run_events"))


RUN_SUMMARY_SQL = f"""
SELECT dag_id, run_id,
    CASE WHEN bool_or(gave_up) THEN 'ERROR' WHEN bool_or(succeeded) THEN 'SUCCESS' ELSE 'RUNNING' END AS outcome,
    count(*) AS task_count, sum(tries)::BIGINT AS attempts, min(first_at) AS started_at,
    date_diff('microsecond', min(first_at), max(last_at)) / 1e6 AS duration_seconds,
    CASE WHEN duration_seconds >= 60
        THEN printf('%dm %ds', floor(duration_seconds)::BIGINT // 60, floor(duration_seconds)::BIGINT % 60)
        ELSE printf('%.1fs', round_even(date_diff('microsecond', min(first_at), max(last_at)) / 1e5, 0) / 10)
    END AS duration_text
FROM {_TASK_STATS_SQL} GROUP BY dag_id, run_id
"""


def task_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attempt failure rate and the number of runs recovered by a retry, per DAG and task."""
    return runs.compute_task_failure_rates(load(spark, data_dir, "run_events"))


TASK_FAILURE_RATES_SQL = f"""
SELECT dag_id, task_id, count(*) AS runs, sum(tries)::BIGINT AS attempts, sum(failed_tries)::BIGINT AS failed_attempts,
    failed_attempts / attempts AS failure_rate, count(*) FILTER (gave_up) AS failed_runs,
    count(*) FILTER (failed_tries > 0 AND NOT gave_up) AS recovered_runs
FROM {_TASK_STATS_SQL} GROUP BY dag_id, task_id
"""


def log_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highlighted lines and the tail of each task log."""
    return logs.summarise_logs(load(spark, data_dir, "task_log_lines"))


LOG_DIGEST_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {_ATTEMPT_KEY_COLUMNS} ORDER BY line_no DESC) AS from_end
    FROM (SELECT DISTINCT * FROM task_log_lines))
SELECT {_ATTEMPT_KEY_COLUMNS}, 'tail' AS section, line_no, log_text FROM numbered WHERE from_end <= 40
UNION ALL
SELECT {_ATTEMPT_KEY_COLUMNS}, 'highlight', line_no, {_STRIPPED_LOG_TEXT} FROM numbered WHERE from_end <= 500 AND {_HAS_KEYWORD}
QUALIFY row_number() OVER (PARTITION BY {_ATTEMPT_KEY_COLUMNS} ORDER BY line_no DESC) <= 15
"""


def failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert content for each task failure."""
    return logs.build_failure_report(
        load(spark, data_dir, "run_events"), load(spark, data_dir, "task_log_lines")
    )


FAILURE_REPORT_SQL = f"""
WITH digests AS (
    SELECT {_ATTEMPT_KEY_COLUMNS},
        coalesce(string_agg(log_text, chr(10) ORDER BY line_no) FILTER (section = 'highlight'), '') AS highlights,
        string_agg(log_text, chr(10) ORDER BY line_no) FILTER (section = 'tail') AS log_tail
    FROM ({LOG_DIGEST_SQL}) GROUP BY ALL)
SELECT DISTINCT event_id, {_ATTEMPT_KEY_COLUMNS}, try_number >= 3 AS is_last_try, exception_text, highlights, log_tail
FROM run_events LEFT JOIN digests USING ({_ATTEMPT_KEY_COLUMNS}) WHERE status = 'ERROR'
"""


def log_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recurring patterns in highlighted log lines and the failed attempts each one appears in."""
    return logs.count_error_patterns(
        load(spark, data_dir, "task_log_lines"), load(spark, data_dir, "run_events")
    )


LOG_ERROR_PATTERNS_SQL = f"""
SELECT regexp_replace({_STRIPPED_LOG_TEXT}, '[0-9]+', '#', 'g') AS pattern, count(*) AS line_count,
    count(DISTINCT ({_ATTEMPT_KEY_COLUMNS})) AS attempts, count(DISTINCT ({_ATTEMPT_KEY_COLUMNS})) FILTER (failed) AS failed_attempts
FROM (SELECT DISTINCT * FROM task_log_lines)
LEFT JOIN (SELECT DISTINCT {_ATTEMPT_KEY_COLUMNS}, true AS failed FROM run_events WHERE status = 'ERROR') USING ({_ATTEMPT_KEY_COLUMNS})
WHERE {_HAS_KEYWORD} GROUP BY 1
"""


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit history of each stored layer table."""
    return history.build_table_history(load(spark, data_dir, "commit_files"))


def history_with_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze and Silver commit histories, prepending a pending version if landing files have usable rows."""
    has_pending_rows = has_usable_rows(load(spark, data_dir, "landing_files"))
    return history.build_history_with_pending(
        load(spark, data_dir, "commit_files"), has_pending_rows
    )
