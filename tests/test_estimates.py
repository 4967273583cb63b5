"""Test sketch error bounds, model accuracy on holdout data, and queries with more than one valid result."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from lakegate.models import failure_causes
from lakegate.models.forecast import forecast_daily_orders
from lakegate.models.price_limits import compute_price_limits
from lakegate.models.prices import PriceModel
from lakegate.models.unusual_files import score_files
from lakegate.queries import drops, gold, models, quality, validation
from lakegate.queries.period import FORECAST_FROM, NEW_LOAD_FROM, TRAINING_CUTOFF
from lakegate.sources.generator import generate_orders
from tests import plain_python as plain
from tests.support import assert_rows, make_df, run_sql, read_table_rows


def is_valid_price(price):
    return price is not None and 0 < price < math.inf


def test_approx_distinct_count_is_within_three_percent(spark, data_dir):
    ids_by_period = defaultdict(list, all=[])
    for row in read_table_rows(data_dir, "wide_orders"):
        for period in ("all", f"{row['ingestion_timestamp']:%Y-%m}"):
            ids_by_period[period].append(row["order_id"])
    result = quality.approx_duplicate_check(spark, data_dir).collect()
    assert sorted((row.period, row.row_count) for row in result) == sorted(
        (period, len(ids)) for period, ids in ids_by_period.items()
    )
    for row in result:
        exact_count = len(set(ids_by_period[row.period]))
        assert abs(row.distinct_ids - exact_count) <= max(0.03 * exact_count, 2)
        assert 0 <= row.surplus_rows == row.row_count - row.distinct_ids


def assert_frequent_ids(spark, data_dir):
    counts = Counter(
        row["order_id"]
        for row in read_table_rows(data_dir, "wide_orders")
        if row["order_id"] is not None
    )
    actual = dict(quality.approx_frequent_ids(spark, data_dir).collect())
    tolerance = 0.00025 * counts.total()
    assert {key for key, count in counts.items() if count >= 2 * tolerance} <= set(
        actual
    )
    assert all(
        counts[key] >= tolerance and abs(estimate - counts[key]) <= tolerance
        for key, estimate in actual.items()
    )


def test_frequent_ids(spark, data_dir):
    assert_frequent_ids(spark, data_dir)


def test_frequent_ids_when_cardinality_exceeds_sketch_capacity(spark, test_data):
    assert_frequent_ids(spark, str(test_data / "sf0.1"))


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    values = defaultdict(list)
    for row in read_table_rows(data_dir, "wide_orders"):
        for column in ("unit_price", "quantity"):
            if row[column] is not None and math.isfinite(row[column]):
                values[row["ingestion_timestamp"].date().replace(day=1), column].append(
                    row[column]
                )
    result = quality.approx_value_quantiles(spark, data_dir).collect()
    assert len(result) == 5 * len(values)
    for month, column, percentile, count, estimate in result:
        sorted_values = sorted(values[month, column])
        tolerance = 0.002 * count + 1
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def trim_outliers(products_and_prices):
    prices_by_product = defaultdict(list)
    for product, price in products_and_prices:
        if product is not None and is_valid_price(price):
            prices_by_product[product].append(price)
    for product, prices in prices_by_product.items():
        inliers = prices
        for iteration in range(len(prices)):
            mean, stddev = statistics.fmean(inliers), (
                statistics.stdev(inliers) if len(inliers) > 1 else 0
            )
            remaining = [
                price for price in inliers if abs(price - mean) <= 3 * stddev + 0.005
            ]
            if remaining == inliers:
                yield product, iteration, len(inliers), len(prices) - len(inliers), min(
                    inliers
                ), max(inliers), mean
                break
            inliers = remaining


def test_price_limits(spark, data_dir):
    expected = trim_outliers(
        (row["product"], row["unit_price"])
        for row in read_table_rows(data_dir, "wide_orders")
    )
    assert_rows(models.price_outlier_limits(spark, data_dir), expected)


def test_price_limits_for_products_exceeding_max_prices_per_row(spark):
    rng = random.Random(4)
    rows = [
        (name, round(rng.gauss(20, 1), 2))
        for name, count in (("many", 400), ("more", 900), ("few", 30))
        for _ in range(count)
    ]
    rows += [
        (name, price) for name in ("many", "few") for price in (2000.0, 90.0, 30.0)
    ]
    assert_rows(
        compute_price_limits(
            make_df(spark, rows, "product string, unit_price double"),
            max_prices_in_a_row=50,
        ),
        trim_outliers(rows),
    )


def test_price_model_is_no_worse_than_product_median_baseline(spark, data_dir):
    rows = read_table_rows(data_dir, "wide_orders")
    result = {
        (row.source_file, row.row_seq): row
        for row in models.impute_price_learned(spark, data_dir).collect()
    }
    assert len(result) == len(rows)
    prediction_by_features = {}
    training = defaultdict(list)
    holdout = []
    for row in rows:
        imputed, price = result[row["source_file"], row["row_seq"]], row["unit_price"]
        features = row["product"], row["discount_code"], row["quantity"]
        assert is_valid_price(imputed.predicted_price)
        assert (
            prediction_by_features.setdefault(features, imputed.predicted_price)
            == imputed.predicted_price
        )
        assert repr((imputed.was_filled, imputed.filled_price)) == repr(
            (True, imputed.predicted_price) if price is None else (False, price)
        )
        if is_valid_price(price) and row["ingestion_timestamp"] < TRAINING_CUTOFF:
            training[row["product"]].append(price)
        elif is_valid_price(price):
            holdout.append((row["product"], price, imputed.predicted_price))
    if len(holdout) >= 5000:
        global_median = statistics.median(
            price for prices in training.values() for price in prices
        )
        medians = {
            product: statistics.median(prices)
            for product, prices in training.items()
            if product is not None
        }
        baseline = statistics.median(
            abs(medians.get(product, global_median) - price)
            for product, price, _ in holdout
        )
        assert (
            statistics.median(abs(predicted - price) for _, price, predicted in holdout)
            <= baseline
        )


def test_price_model_predicts_regular_prices_to_the_cent(spark):
    schema = "product string, discount_code string, quantity int, unit_price double, source_file string, row_seq int"
    pricing_cases = (
        [(None, 1, 1.0)] * 12
        + [("HALF", 1, 0.5)] * 5
        + [(None, 60, 0.8)] * 5
        + [(None, 1, 100.0)]
    )
    training_rows = [
        (name, code, quantity, price * factor, "f", 0)
        for name, price in (("Mug", 12.5), ("Desk", 480.0))
        for code, quantity, factor in pricing_cases
    ]
    unpriced_df = make_df(
        spark,
        [
            ("MUG ", "half", 1, None, "f", 1),
            ("Desk", "NEW", 60, None, "f", 2),
            ("Desk", None, 70, None, "f", 3),
        ],
        schema,
    )
    assert_rows(
        PriceModel.fit(make_df(spark, training_rows, schema))
        .fill(unpriced_df)
        .select("row_seq", "filled_price"),
        [(1, 6.25), (2, 480.0), (3, 384.0)],
    )
    assert_rows(
        PriceModel.fit(unpriced_df).fill(unpriced_df).select("predicted_price"),
        [(None,)] * 3,
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(
    spark, test_data, scale
):
    data_dir = str(test_data / scale)
    counts = Counter(
        {row[0]: row[1] for row in run_sql(data_dir, gold.DAILY_COUNTS_SQL).fetchall()}
    )
    result = sorted(models.forecast_daily_orders(spark, data_dir).collect())
    days = [FORECAST_FROM + timedelta(offset) for offset in range(28)]
    assert [(row.order_day, row.actual_orders) for row in result] == [
        (day, counts[day]) for day in days
    ]
    weekday_means = [
        statistics.fmean(
            counts[days[offset % 7] - timedelta(weeks=week)] for week in range(1, 9)
        )
        for offset in range(28)
    ]
    baseline_mae = statistics.fmean(
        abs(mean - counts[day]) for mean, day in zip(weekday_means, days, strict=True)
    )
    assert (
        statistics.fmean(abs(row.forecast_orders - row.actual_orders) for row in result)
        <= 1 + 1.25 * baseline_mae
    )


def test_forecast_ignores_promotion_spike_and_future_data(spark):
    start = date(2025, 6, 2)
    counts = {
        start + timedelta(offset): 1000 for offset in range(-100, 0) if offset % 7 < 5
    }
    counts |= {start - timedelta(3): 50_000, start: 99_999}
    forecast = forecast_daily_orders(
        make_df(spark, counts.items(), "order_day date, total_orders bigint"), start
    ).collect()
    assert all(
        row.forecast_orders
        == pytest.approx(1000 * (row.order_day.weekday() < 5), rel=0.05)
        for row in forecast
    )


def test_every_failure_is_assigned_a_training_label(spark, data_dir):
    recorded_causes, training_labels = {}, set()
    for event in read_table_rows(data_dir, "run_events"):
        if event["status"] == "ERROR":
            last_line = ["", *filter(None, event["exception_text"].split("\n"))][-1]
            recorded_causes[event["event_id"]] = (
                last_line.split(":")[0] if ":" in last_line else None
            )
            if ":" in last_line and event["recorded_at"] < TRAINING_CUTOFF:
                training_labels.add(last_line.split(":")[0])
    result = models.classify_failure_cause(spark, data_dir).collect()
    assert_rows([row[:2] for row in result], recorded_causes.items())
    assert {row.predicted_cause for row in result} <= training_labels


def test_classifier_accuracy_on_holdout_logs(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    holdout_ids = {
        event["event_id"]
        for event in read_table_rows(data_dir, "run_events")
        if event["recorded_at"] >= TRAINING_CUTOFF
    }
    result = [
        row
        for row in models.classify_failure_cause(spark, data_dir).collect()
        if row.event_id in holdout_ids and row.recorded_cause
    ]
    assert (
        statistics.fmean(row.predicted_cause == row.recorded_cause for row in result)
        >= 0.75
    )


def test_classifier_distinguishes_hundreds_of_causes(spark):
    # Synthetic failures whose logs differ by a single token.
    events, log_lines, expected = [], [], []
    for token in map("".join, product("abcdefg", repeat=3)):
        for recorded_at in (TRAINING_CUTOFF - timedelta(1), TRAINING_CUTOFF):
            event_id = len(events)
            events.append(
                (
                    event_id,
                    "ERROR",
                    "dag",
                    "task",
                    f"run {event_id}",
                    "",
                    f"{token}Error: x",
                    1,
                    recorded_at,
                )
            )
            log_lines.append(
                (
                    "dag",
                    f"run {event_id}",
                    "task",
                    1,
                    1,
                    f"the task has failed in {token}",
                )
            )
            expected.append((event_id, f"{token}Error", f"{token}Error"))
    tables = make_df(spark, events, "run_events"), make_df(
        spark, log_lines, "task_log_lines"
    )
    assert_rows(failure_causes.classify_failures(*tables, TRAINING_CUTOFF), expected)


def test_classifier_predicts_rare_cause_despite_lower_token_counts(spark):
    # Synthetic failures. Forty causes each have higher counts for the rare cause's tokens, diluted by many others.
    shared_text = "disk quota hit on node"
    filler_text = " ".join(map("".join, product("abcdefg", repeat=2)))
    logs = [
        (f"Common{i}", f"{shared_text} {filler_text}", 1)
        for i in range(40)
        for _ in range(3)
    ]
    logs += [
        ("Rare", shared_text, 1),
        ("Rare", shared_text, 1),
        ("Rare", shared_text, 0),
    ]
    events, log_lines = [], []
    for event_id, (cause, text, age_days) in enumerate(logs):
        recorded_at = TRAINING_CUTOFF - timedelta(age_days)
        events.append(
            (
                event_id,
                "ERROR",
                "dag",
                "task",
                f"run {event_id}",
                "",
                f"{cause}: x",
                1,
                recorded_at,
            )
        )
        log_lines.append(("dag", f"run {event_id}", "task", 1, 1, text))
    tables = make_df(spark, events, "run_events"), make_df(
        spark, log_lines, "task_log_lines"
    )
    expected = [
        (i, cause, "Rare" if cause == "Rare" else "Common9")
        for i, (cause, *_) in enumerate(logs)
    ]
    assert_rows(failure_causes.classify_failures(*tables, TRAINING_CUTOFF), expected)


def test_classifier_scores_causes_with_no_matching_tokens_and_avoids_python_udfs(spark):
    # Synthetic failures. The cause with empty logs is not the majority class and has no training tokens in the last two logs.
    filler_text = " ".join(map("".join, product("abcdefg", repeat=2)))
    logs = (
        [("Common", filler_text, 1)] * 6
        + [("Silent", "", 1)] * 5
        + [("Disk", "disk full", 1), ("Silent", "disk", 0)]
    )
    events, log_lines = [], []
    for event_id, (cause, text, age_days) in enumerate(logs):
        recorded_at = TRAINING_CUTOFF - timedelta(age_days)
        events.append(
            (
                event_id,
                "ERROR",
                "dag",
                "task",
                f"run {event_id}",
                "",
                f"{cause}: x",
                1,
                recorded_at,
            )
        )
        log_lines.append(("dag", f"run {event_id}", "task", 1, 1, text))
    tables = make_df(spark, events, "run_events"), make_df(
        spark, log_lines, "task_log_lines"
    )
    result_df = failure_causes.classify_failures(*tables, TRAINING_CUTOFF)
    expected_causes = ["Common"] * 11 + ["Silent"] * 2
    assert_rows(
        result_df,
        [(i, cause, expected_causes[i]) for i, (cause, *_) in enumerate(logs)],
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_sparse_weights_cover_every_observed_feature_cause_pair(spark):
    counts = [(1, cause, cause + 0.5) for cause in range(50)] + [(2, 3, 7.0)]
    weights_df = failure_causes.compute_sparse_weights(
        make_df(spark, counts, "feature int, cause_no int, seen double")
    )
    actual = {
        (feature, cause): math.exp(lift)
        for feature, lifts in weights_df.collect()
        for cause, lift in lifts
    }
    assert actual == pytest.approx(
        {(feature, cause): 1 + count for feature, cause, count in counts}
    )


def test_injected_anomalies_are_flagged_with_expected_feature(spark):
    rng = random.Random(6)
    ingested_at = datetime(2025, 6, 2)

    def make_file_rows(name, size=40, day="2025-06-01", scale=1):
        row_seqs = range(rng.randint(size, 2 * size))
        return [
            (
                f"{name}-{seq}",
                day,
                "Mug",
                rng.uniform(10, 90) * scale,
                ingested_at,
                name,
                seq,
            )
            for seq in row_seqs
        ]

    rows = [row for i in range(60) for row in make_file_rows(f"normal {i}")]
    rows += (
        make_file_rows("log_revenue", scale=100)
        + make_file_rows("log_rows", size=3000)
        + make_file_rows("log_lag_days", day="2020-01-01")
    )
    rows += make_file_rows("bad_date_ratio", day="soon") + make_file_rows(
        "held back by the gate", day=None
    )
    anomalies_df = (
        score_files(make_df(spark, rows, "narrow_orders"))
        .filter("is_unusual")
        .select("source_file", "oddest_feature")
    )
    assert_rows(
        anomalies_df,
        [
            (name, name)
            for name in ("log_revenue", "log_rows", "log_lag_days", "bad_date_ratio")
        ],
    )


def test_every_file_gets_a_finite_score(spark, data_dir):
    result = models.score_unusual_files(spark, data_dir).collect()
    assert sorted(row.source_file for row in result) == sorted(
        {row["source_file"] for row in read_table_rows(data_dir, "narrow_orders")}
    )
    assert all(0 <= row.score < math.inf for row in result)
    assert sum(row.is_unusual for row in result) <= 0.15 * len(result)


def test_free_form_dates_match_strict_parser(spark, data_dir):
    parsed_times = {
        (row.source_file, row.row_seq): row.order_time
        for row in models.parse_free_form_dates(spark, data_dir).collect()
    }
    for row in read_table_rows(data_dir, "wide_orders"):
        if expected := plain.parse_timestamp(row["order_date"]):
            assert parsed_times[row["source_file"], row["row_seq"]] == expected


def test_silver_append_keeps_each_order_from_its_first_load(spark, data_dir):
    candidates = {
        (
            row["order_id"],
            1 + (row.pop("ingestion_timestamp") >= NEW_LOAD_FROM),
            *list(row.values())[1:],
        )
        for row in read_table_rows(data_dir, "narrow_orders")
        if None not in (row["order_id"], row["order_date"])
    }
    result = validation.silver_append_restart(spark, data_dir).collect()
    assert {repr(tuple(row)) for row in result} <= set(map(repr, candidates))
    assert_rows(
        [row[:2] for row in result],
        dict(sorted((row[:2] for row in candidates), reverse=True)).items(),
    )


def test_verify_output_profiles_stored_people_table(spark, data_dir):
    people = {tuple(row.values()) for row in read_table_rows(data_dir, "people")}
    null_counts = [
        sum(row[0] is None for row in people),
        sum(row[1] is None for row in people),
        0,
        0,
    ]
    columns = ["person_id", "person_name", "age", "processed_time"]
    expected = [
        (column, index + 1, len(people), null_counts[index])
        for index, column in enumerate(columns)
    ]
    assert_rows(validation.verify_output(spark, data_dir).drop("data_type"), expected)


def test_generated_orders_are_sampled_from_fixed_pool(spark, data_dir):
    size = len(read_table_rows(data_dir, "narrow_orders"))
    rows = drops.generate_orders(spark, data_dir).collect()
    id_pool = {f"J{1000 + i}" for i in range(math.ceil(size / 5))}
    id_counts = Counter(row.order_id for row in rows)
    assert sorted(row.draw_no for row in rows) == list(range(1, size + 1))
    assert set(id_counts) <= id_pool and len({row[1:] for row in rows}) == len(
        id_counts
    )
    assert all(
        50 <= row.revenue <= 500 and round(row.revenue, 2) == row.revenue
        for row in rows
    )
    if size >= 1000:
        assert (
            len(id_counts) >= 0.95 * len(id_pool) and len(set(id_counts.values())) > 1
        )
        assert len({row.product for row in rows}) == 5
    assert_rows(rows, generate_orders(spark, size))


def test_branch_files_with_file_level_anomalies_are_flagged(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    rows_by_file = defaultdict(list)
    for row in read_table_rows(data_dir, "branch_orders"):
        rows_by_file[row["source_file"]].append(tuple(row.values())[:4])
    baseline = statistics.median(
        row[3] for rows in rows_by_file.values() for row in rows if row[3]
    )

    def is_anomalous(rows):
        duplicates = len(rows) - len(set(rows))
        nulls = sum(None in row[:2] for row in rows)
        revenue = statistics.median(row[3] for row in rows if row[3])
        dotted_dates = sum("." in (row[1] or "") for row in rows)
        return (
            max(duplicates, nulls, dotted_dates) > len(rows) / 3
            or not baseline / 20 < revenue < baseline * 20
        )

    anomalous = {name for name, rows in rows_by_file.items() if is_anomalous(rows)}
    flagged = {
        row.source_file
        for row in models.score_branch_files(spark, data_dir)
        .filter("is_unusual")
        .collect()
    }
    assert len(anomalous & flagged) >= 0.9 * len(anomalous) > 0 and len(
        flagged
    ) < 0.07 * len(rows_by_file)
