"""Test the operators on hand-written edge cases."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lakegate.operators import cleaning, conform, dedup, gold, trends, validation
from lakegate.operators.free_dates import parse_free_form_dates
from lakegate.operators.overlaps import connected_components
from lakegate.sources.blocks import read_blocks
from lakegate.sources.records import resolve_column_names, names_header_word
from tests.support import make_arrow_table, assert_rows, make_landing_df, make_df


def test_headers_are_normalized_and_aliased(spark):
    df = spark.sql("SELECT 1, 2, 3, 4, 5, 6").toDF(
        " ID", "Event_Timestamp", "date", "Order_ID ", "order_id", "a.b"
    )
    conformed_df = conform.apply_aliases(conform.normalize_headers(df))
    assert conformed_df.first().asDict() == {"order_date": 2, "order_id": 4, "a.b": 6}
    assert conform.select_existing_columns(
        conformed_df, ["a.b", "absent", "order_id"]
    ).columns == ["a.b", "order_id"]


def test_canonical_columns_fall_back_to_first_column_and_value_inference(spark):
    df = make_df(
        spark,
        [("1", "5", None), ("2", "6", "on 2025-01-01")],
        "ref string, total string, booked string",
    )
    assert conform.resolve_canonical_columns(df).columns == [
        "order_id",
        "revenue",
        "order_date",
    ]
    assert conform.resolve_canonical_columns(df.select("booked", "ref")).columns == [
        "order_date",
        "ref",
    ]
    assert conform.detect_date_column(df.drop("booked")) is None


def test_union_casts_conflicting_types_to_string(spark):
    numeric_df = make_df(spark, [(1, 2.5)], "id bigint, price double")
    string_df = make_df(spark, [("x", "J1")], "note string, id string")
    assert_rows(
        conform.union_with_schema_evolution([numeric_df, string_df]),
        [("1", 2.5, None), ("J1", None, "x")],
    )


def test_exact_match_header_detection_ignores_substring_in_product_name(spark):
    blocks_df = read_blocks(make_landing_df(spark, {"a.csv": "1,2025-01-01,Pan Lid\n"}))
    column_names = lit(["order_id", "order_date", "product"])
    assert resolve_column_names(blocks_df, column_names).first().data_records == 0
    assert (
        resolve_column_names(blocks_df, column_names, is_header=names_header_word)
        .first()
        .data_records
        == 1
    )


@pytest.mark.parametrize(
    ("ages", "filled"), [([2, 3], 2), ([3, 4], 4), ([-2, -3], -2), ([], 0)]
)
def test_impute_mean_rounds_half_to_even(spark, ages, filled):
    df = make_df(spark, [(age,) for age in [*ages, None]], "age int")
    assert_rows(cleaning.impute_mean(df, "age"), [(age,) for age in [*ages, filled]])


def test_fills_skip_missing_columns_and_defaults_skip_existing_columns(spark):
    df = make_df(spark, [(None, None)], "age int, revenue double")
    assert_rows(cleaning.fill_constants(df, {"age": 0, "absent": 1}), [(0, None)])
    assert_rows(
        cleaning.add_default_columns(df, datetime(2026, 1, 1, 23)),
        [(None, None, date(2026, 1, 1))],
    )


def test_adds_lineage_to_parquet_rows(spark, tmp_path):
    pq.write_table(
        make_arrow_table([("x",), ("y",)], "order_id string"),
        tmp_path / "a b+c.parquet",
    )
    as_of = datetime(2026, 1, 1)
    df = cleaning.add_lineage(spark.read.parquet(str(tmp_path)), as_of)
    assert_rows(
        cleaning.add_lineage(df),
        [("x", "a b+c.parquet", 1, as_of), ("y", "a b+c.parquet", 2, as_of)],
    )


def test_rejection_reason_uses_first_failed_rule_and_skips_missing_columns(spark):
    schema = "order_id string, customer_id bigint, unit_price double, quantity bigint, order_date string"
    df = make_df(spark, [(" ", None, -50.0, 0, "someday")], schema)
    for rule in validation.ORDER_RULES:
        assert (
            validation.with_rejection_reason(df).first().rejection_reason == rule.reason
        )
        df = df.drop(rule.column)
    assert validation.with_rejection_reason(df).first().rejection_reason is None


def test_dedup_strategies_for_same_id_with_different_dates(spark):
    df = make_df(
        spark,
        [
            ("a", "2025-01-01", "f", 1),
            ("a", "01/02/2025", "f", 3),
            ("a", "2025-01-02", "f", 2),
            ("a", "2025-01-01", "f", 4),
        ],
        "order_id string, order_date string, source_file string, row_seq bigint",
    )
    assert dedup.select_distinct(df, ["order_id", "order_date"]).count() == 3
    assert_rows(
        dedup.keep_first(df, ["order_id", "order_date"]).select("row_seq"),
        [(1,), (2,), (3,)],
    )
    assert_rows(dedup.get_latest_orders(df).select("row_seq"), [(2,)])
    assert_rows(
        dedup.keep_any(df, ["order_id"]),
        dedup.keep_any(df.repartition(3), ["order_id"]),
    )


def test_growth_skips_months_without_orders(spark):
    counts = {1: 10, 2: 20, 4: 16, 5: 16, 6: 17}
    daily_df = make_df(
        spark,
        [(date(2025, month, 9), count) for month, count in counts.items()],
        "order_day date, total_orders bigint",
    )
    growth_df = trends.monthly_growth(daily_df, 5).select(
        "month_label", "growth_text", "trend"
    )
    assert growth_df.collect() == [
        ("Jan 2025", "", "unknown"),
        ("Feb 2025", "+100.0%", "up"),
        ("Apr 2025", "-20.0%", "down"),
        ("May 2025", "+0.0%", "up"),
        ("Jun 2025", "+6.2%", "up"),
    ]


def test_gold_table_sums_revenue_across_both_order_schemas(spark):
    schema = "order_id string, order_date string, unit_price double, quantity bigint, revenue double"
    silver_df = make_df(
        spark,
        [
            ("a", "2025-01-01", 2.5, 2, None),
            ("b", "2025-01-01 08:00:00", None, None, 4.0),
        ],
        schema,
    )
    assert_rows(gold.build_gold_table(silver_df), [(date(2025, 1, 1), "b, a", 2, 9.0)])


def test_normalize_gold_accepts_stored_and_standard_column_names(spark):
    stored_df = make_df(
        spark,
        [("03/14/2025", "3.0", "n/a"), ("soon", "1", "1")],
        "order_date string, total_orders_per_day string, total_revenue_per_day string",
    )
    standard_df = make_df(
        spark, [(date(2025, 3, 14), 2.5e7)], "date date, total_revenue double"
    )
    assert_rows(
        gold.normalize_gold(stored_df), [("03/14/2025", datetime(2025, 3, 14), 3, 0.0)]
    )
    assert_rows(
        gold.normalize_gold(standard_df),
        [("2025-03-14", datetime(2025, 3, 14), 0, 2.5e7)],
    )
    assert gold.normalize_gold(standard_df.drop("date")).isEmpty()


def parse_file_dates(spark, dates_by_file):
    rows = [
        (name, row_seq, text)
        for name, texts in dates_by_file.items()
        for row_seq, text in enumerate(texts)
    ]
    return parse_free_form_dates(
        make_df(spark, rows, "source_file string, row_seq bigint, order_date string")
    )


def test_parses_free_form_dates(spark):
    day = datetime(2025, 3, 14)
    afternoon = datetime(2025, 3, 14, 15, 9)
    date_strings = [
        "2025-03-14",
        " 2025/3/14\n",
        "20250314",
        "3/14/25",
        "14.03.2025",
        "14-Mar-2025",
        "Friday, March 14th, 2025",
    ]
    timestamp_strings = [
        "2025-03-14T15:09:00",
        "03/14/2025 3:09 PM",
        "2025-03-14T17:09:00+02:00",
        "Fri, 14 Mar 2025 15:09:00 GMT",
    ]
    edge_cases = {
        "3/14/2025 12:00 am": day,
        "2025-03-14 15:09:00.5000001Z": afternoon.replace(microsecond=500_000),
    }
    invalid = [
        None,
        "",
        "pending",
        "45731.5",
        "2025",
        "2025-02-30",
        "13/13/2025",
        "3/14/2025 25:00",
        "1.2.3",
        "0000-01-01",
    ]
    expected = {
        **dict.fromkeys(date_strings, day),
        **dict.fromkeys(timestamp_strings, afternoon),
        **edge_cases,
    }
    assert_rows(
        parse_file_dates(spark, {"f": [*expected, *invalid]}).select(
            "order_date", "order_time"
        ),
        expected.items(),
    )


def test_ambiguous_date_format_is_inferred_from_unambiguous_dates_in_same_file(spark):
    parsed_df = parse_file_dates(
        spark,
        {
            "day first": ["03/04/2025", "25/03/2025", "26/03/2025"],
            "one stray": ["03/04/2025", "25/03/2025"],
            "dotted": ["03.04.2025", "03/25/2025", "03/26/2025"],
        },
    )
    inferred_df = parsed_df.filter("was_guessed").select(
        "source_file", F.month("order_time"), "date_layout"
    )
    assert_rows(
        inferred_df,
        [
            ("day first", 4, "day_first"),
            ("one stray", 3, "month_first"),
            ("dotted", 4, "day_first"),
        ],
    )


@pytest.mark.parametrize("window_links", [0, 10_000], ids=["salted", "windowed"])
def test_connected_components_of_shuffled_path_star_and_cycle(spark, window_links):
    path_nodes = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((399, leaf) for leaf in range(300, 399)),
        (500, 501),
        (501, 502),
        (502, 500),
    ]
    edges_df = make_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node int, parent int"
    )
    expected = [
        (node, root)
        for root, end in ((0, 200), (300, 400), (500, 503))
        for node in range(root + 1, end)
    ]
    assert_rows(connected_components(edges_df, window_links), expected)
