"""Boundary-value tests for reports, using small inputs and hand-calculated expected results."""

from datetime import date, datetime, timedelta

from lakegate.monitoring.logs import count_error_patterns, summarise_logs
from lakegate.monitoring.runs import compute_task_failure_rates
from lakegate.operators import reconciliation, trends, validation
from lakegate.operators.duplicates import find_conflicting_duplicates
from lakegate.operators.gold import paginate_order_ids
from tests.support import assert_rows, make_df

NOON = datetime(2025, 3, 1, 12)


def order(
    order_id,
    order_date="2025-03-01",
    *,
    quantity=2,
    product="Mug",
    loaded=NOON,
    source="a.csv",
):
    return order_id, 1, product, 2.5, quantity, order_date, None, loaded, source


def orders(spark, *rows):
    return make_df(
        spark, [(*row, row_seq) for row_seq, row in enumerate(rows, 1)], "wide_orders"
    )


def make_events_df(spark, *rows):
    """Build events for one task from (run, attempt, status) tuples, with one timestamp and a duplicate first event."""
    events = [
        (i, status, "daily", "load", run, "", "", attempt, NOON)
        for i, (run, attempt, status) in enumerate(rows)
    ]
    return make_df(spark, events + events[:1], "run_events")


def make_log_lines_df(spark, *rows):
    return make_df(
        spark,
        [("daily", run, "load", 1, line_no, text) for run, line_no, text in rows],
        "task_log_lines",
    )


def test_row_is_late_strictly_after_5am_next_day(spark):
    cutoff = datetime(2025, 3, 2, 5)
    df = orders(
        spark,
        order("1", loaded=cutoff),
        order("2", "03/01/2025", loaded=cutoff + timedelta(microseconds=1)),
    )
    assert_rows(trends.late_arrivals(df), [(date(2025, 3, 1), 2, 1, 1, 1)])


def test_p95_delay_excludes_one_late_row_in_20_but_not_one_in_19(spark):
    late_timestamp = NOON + timedelta(days=9)
    twenty_rows = [order("1")] * 19 + [order("2", loaded=late_timestamp)]
    nineteen_rows = [order("1", "2025-03-02")] * 18 + [
        order("2", "2025-03-02", loaded=late_timestamp)
    ]
    result_df = trends.late_arrivals(
        orders(spark, *twenty_rows, *nineteen_rows, order("3", "soon"))
    )
    assert_rows(
        result_df, [(date(2025, 3, 1), 20, 1, 0, 9), (date(2025, 3, 2), 19, 1, 8, 8)]
    )


def test_reconciliation_accounts_for_all_rows_and_gold_discrepancies(spark):
    df = orders(
        spark,
        order("same"),
        order("amended"),
        order("rejected", quantity=0),
        order("amended", "2025-03-02", source="b.csv"),
        order("slashes", "03/02/2025", source="b.csv"),
    )
    assert_rows(
        reconciliation.file_reconciliation(df),
        [("a.csv", 3, 1, 0, 2, 10.0), ("b.csv", 2, 1, 1, 0, 0.0)],
    )
    expected_by_day = [(date(2025, 3, 1), 2, 2, 1, 1), (date(2025, 3, 2), 0, 2, 0, 2)]
    assert_rows(reconciliation.gold_reconciliation(df), expected_by_day)


def test_only_duplicates_with_differing_values_conflict(spark):
    rows = (
        [order("exact")] * 2 + [order("1")] * 2 + [order("1", product=None, quantity=3)]
    )
    result_df = find_conflicting_duplicates(
        orders(spark, *rows, order(None), order(None, quantity=3))
    )
    assert_rows(result_df, [("1", 3, 2, "product,quantity")])


def test_rejection_breakdown_counts_first_failed_rule_and_breaks_ties_by_name(spark):
    df = orders(
        spark,
        order("1"),
        order(None, "soon", quantity=0),
        order(None, "soon"),
        order(" "),
        order(None),
    )
    assert_rows(
        validation.rejection_breakdown(validation.with_rejection_reason(df)),
        [
            ("missing_order_id", 2, 1, 4, 3),
            ("invalid_order_date", 1, 2, 4, 3),
            ("non_positive_quantity", 1, 3, 4, 3),
        ],
    )


def test_layer_previews_respect_row_limits(spark):
    df = orders(spark, *(order(str(i // 4), quantity=i % 2) for i in range(4004)))
    result_df = (
        reconciliation.layer_preview(df).groupBy("layer").max("preview_no", "row_seq")
    )
    assert_rows(
        result_df,
        [("bronze", 1000, 1000), ("silver", 1000, 3997), ("quarantine", 50, 99)],
    )


def test_range_summary_bounds_are_inclusive(spark):
    df = make_df(
        spark,
        [(date(2025, 3, day), 10**day) for day in (1, 2, 4, 5)],
        "order_day date, total_orders bigint",
    )
    result_df = trends.range_summary(df, date(2025, 3, 2), date(2025, 3, 4))
    assert_rows(result_df, [(date(2025, 3, 1), date(2025, 3, 5), 4, 2, 10_100, 50.0)])


def test_pagination_sorts_latest_first_and_excludes_null_ids(spark):
    rows = [
        ("b", NOON),
        ("a", NOON),
        (None, NOON),
        ("z", NOON + timedelta(seconds=1)),
        ("y", NOON + timedelta(days=1)),
    ]
    pages_df = paginate_order_ids(
        make_df(spark, rows, "order_id string, order_time timestamp_ntz"), page_size=2
    )
    assert_rows(
        pages_df,
        [
            (date(2025, 3, 1), 1, 2, "z, a"),
            (date(2025, 3, 1), 2, 1, "b"),
            (date(2025, 3, 2), 1, 1, "y"),
        ],
    )


def test_run_counts_as_recovered_only_if_final_attempt_has_no_error(spark):
    recovered_events = [("a", 1, "ERROR"), ("a", 2, "RUNNING")]
    failed_events = [
        ("b", 1, "RUNNING"),
        ("b", 1, "ERROR"),
        ("b", 2, "RUNNING"),
        ("b", 2, "ERROR"),
    ]
    result_df = compute_task_failure_rates(
        make_events_df(spark, *recovered_events, *failed_events, ("c", 1, "RUNNING"))
    )
    assert_rows(result_df, [("daily", "load", 3, 5, 3, 0.6, 1, 1)])


def test_log_summary_scans_last_500_lines_and_keeps_15_highlights_and_40_tail_lines(
    spark,
):
    long_log = [("long", 2 * i, " an Error " if i <= 2 else "") for i in range(1, 502)]
    noisy_log = [("noisy", i, "failed") for i in range(1, 17)]
    result_df = summarise_logs(
        make_log_lines_df(spark, *long_log, long_log[-1], *noisy_log)
    ).select("run_id", "section", "line_no", "log_text")
    assert_rows(
        result_df,
        [
            ("long", "highlight", 4, "an Error"),
            *(("long", "tail", 2 * i, "") for i in range(462, 502)),
            *(("noisy", "highlight", i, "failed") for i in range(2, 17)),
            *(("noisy", "tail", i, "failed") for i in range(1, 17)),
        ],
    )


def test_error_patterns_mask_numbers_and_preserve_case(spark):
    error_lines = [("a", 1, "Error 404 ")] * 2 + [("a", 2, "Error 5")]
    logs_df = make_log_lines_df(
        spark, *error_lines, ("b", 1, "Error 6"), ("b", 2, "error 6"), ("b", 3, "ok")
    )
    result_df = count_error_patterns(
        logs_df, make_events_df(spark, ("a", 1, "ERROR"), ("b", 2, "ERROR"))
    )
    assert_rows(result_df, [("Error #", 3, 2, 1), ("error #", 1, 1, 0)])
