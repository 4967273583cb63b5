"""Summarise task logs for on-call engineers: highlights, tails, failure alerts and recurring patterns."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    floor,
    inline,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    upper,
    when,
)

from lakegate.columns import ATTEMPT_KEYS
from lakegate.functions.text import contains_any, strip
from lakegate.monitoring.runs import ERROR
from lakegate.operators.skew import ROWS_PER_SALT, lookup_join, salt, salted_join

# Case-insensitive keywords that mark a log line as a highlight.
KEYWORDS = ("ERROR", "CRITICAL", "EXCEPTION", "SPARK", "FAILED", "JAVA", "PYTHON")

MAX_SEARCH_LINES = 500
HIGHLIGHT_LINES = 15
TAIL_LINES = 40
MAX_TRIES = 3


def has_keyword() -> Column:
    """Return whether ``log_text`` contains any of the ``KEYWORDS`` as a substring."""
    # Filters get no subexpression elimination, so use a lambda to uppercase each line only once.
    return exists(array(upper("log_text")), lambda text: contains_any(text, KEYWORDS))


def _reverse_line_window() -> WindowSpec:
    return Window.partitionBy(*ATTEMPT_KEYS).orderBy(desc("line_no"))


def get_failures(events: DataFrame) -> DataFrame:
    """Return the deduplicated ERROR records."""
    errors = events.filter(col("status") == ERROR)
    return errors.select(
        "event_id", *ATTEMPT_KEYS, "exception_text", "recorded_at"
    ).distinct()


def filter_lines_by_attempts(lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the log lines that belong to the given attempts."""
    line_salt = salt(floor(col("line_no") / ROWS_PER_SALT))
    return lookup_join(
        lines,
        attempts.select(*ATTEMPT_KEYS).distinct(),
        ATTEMPT_KEYS,
        line_salt,
        "left_semi",
    )


def get_last_lines(lines: DataFrame, num_lines: int) -> DataFrame:
    """Return the last ``num_lines`` distinct lines of each log, numbered in ``from_end`` (1 is the last line).

    For ``num_lines`` up to 1000, Spark applies the limit in every task before the shuffle (``WindowGroupLimit``),
    so a very large log is never shuffled in full to a single task.
    """
    deduped_df = lines.select(*ATTEMPT_KEYS, "line_no", "log_text").distinct()
    return deduped_df.withColumn(
        "from_end", row_number().over(_reverse_line_window())
    ).filter(col("from_end") <= num_lines)


def summarise_logs(lines: DataFrame) -> DataFrame:
    """Return each log's ``highlight`` section (last keyword matches, stripped) and ``tail`` section (unchanged)."""
    reverse_window = _reverse_line_window().rowsBetween(Window.unboundedPreceding, 0)
    is_match = col("notable")
    text = col("log_text")

    def build_section(name: str, condition: Column, display_text: Column) -> Column:
        return when(
            condition,
            struct(
                lit(name).alias("section"), "line_no", display_text.alias("log_text")
            ),
        )

    sections = array(
        build_section(
            "highlight",
            is_match & (col("notable_since") <= HIGHLIGHT_LINES),
            strip(text),
        ),
        build_section("tail", col("from_end") <= TAIL_LINES, text),
    )
    return (
        get_last_lines(lines, MAX_SEARCH_LINES)
        .withColumn("notable", has_keyword())
        .withColumn("notable_since", count_if(is_match).over(reverse_window))
        .select(*ATTEMPT_KEYS, inline(sections))
        .filter(col("section").isNotNull())
    )


def build_failure_report(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the alert content for each failure. Only the logs of failed attempts are summarised."""
    failures = get_failures(events)

    def concat_section(section: str) -> Column:
        section_line = when(col("section") == section, struct("line_no", "log_text"))
        return array_join(sort_array(collect_list(section_line))["log_text"], "\n")

    summaries = (
        summarise_logs(filter_lines_by_attempts(lines, failures))
        .groupBy(*ATTEMPT_KEYS)
        .agg(
            concat_section("highlight").alias("highlights"),
            concat_section("tail").alias("log_tail"),
        )
    )
    is_last_try = (col("try_number") >= MAX_TRIES).alias("is_last_try")
    return salted_join(
        failures, summaries, ATTEMPT_KEYS, salt("event_id"), "left"
    ).select(
        "event_id",
        *ATTEMPT_KEYS,
        is_last_try,
        "exception_text",
        "highlights",
        "log_tail"
    )


def count_error_patterns(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Group keyword lines by their text with numbers masked, and count lines, attempts and failed attempts for each."""
    pattern = regexp_replace(strip(col("log_text")), "[0-9]+", "#").alias("pattern")
    pattern_counts = (
        lines.filter(has_keyword())
        .groupBy(*ATTEMPT_KEYS, pattern)
        .agg(count_distinct("line_no").alias("line_count"))
    )
    failures = (
        events.filter(col("status") == ERROR)
        .select(*ATTEMPT_KEYS, lit(True).alias("failed"))
        .distinct()
    )
    return (
        lookup_join(pattern_counts, failures, ATTEMPT_KEYS, salt("pattern"))
        .groupBy("pattern")
        .agg(
            F.sum("line_count").alias("line_count"),
            count("*").alias("attempts"),
            count("failed").alias("failed_attempts"),
        )
    )
