"""Test column expressions on boundary values and text parsers on random input."""

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql.functions import arrays_zip, col, lit, regexp_replace, transform

from lakegate.functions import csv_text, dates, json_text, numbers, text
from lakegate.monitoring.runs import format_duration
from lakegate.sources.blocks import read_blocks
from tests import plain_python as plain
from tests.awkward_tables import OTHER_DATES, VALID_DATES, random_json
from tests.support import make_landing_df, make_df


def apply(spark, function, values, data_type="string"):
    df = make_df(spark, enumerate(values), f"place int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("place", function(col("value"))).collect())
    ]


def test_as_number_accepts_only_finite_decimal_strings(spark):
    valid = {"-3": -3.0, " 12.50 ": 12.5, "1.2e+02": 120.0, ".5": 0.5, "+5.": 5.0}
    invalid = [
        "12,50",
        "$4",
        "nan",
        "Infinity",
        "1d",
        "0x1p3",
        "1e999",
        "\t1",
        "1\n",
        "1_0",
        "\u0663",
        ".",
        "",
        None,
    ]
    assert apply(spark, numbers.as_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_as_integer_accepts_only_64_bit_integers(spark):
    values = [" +007 ", str(-(2**63)), str(2**63), "1.0", "1e3"]
    assert apply(spark, numbers.as_integer, values) == [7, -(2**63), None, None, None]


def test_percentages_round_half_to_even(spark):
    actual = apply(
        spark,
        lambda numerator: numbers.rounded_percent(numerator, lit(2000), 1),
        [125, 127, 1],
        "bigint",
    )
    assert actual == [Decimal("6.2"), Decimal("6.4"), Decimal("0.0")]


def test_date_parsing_requires_exact_format_and_valid_date(spark):
    texts = VALID_DATES + OTHER_DATES
    assert apply(spark, dates.readable_time, texts) == [
        plain.parse_timestamp(value) for value in texts
    ]
    assert not any(apply(spark, dates.iso_time, OTHER_DATES))


def test_run_day_cutoff_is_inclusive(spark):
    cutoff = datetime(2025, 6, 1, 5)
    actual = apply(
        spark,
        dates.run_day,
        [cutoff, cutoff + timedelta(microseconds=1)],
        "timestamp_ntz",
    )
    assert actual == [date(2025, 6, 1), date(2025, 6, 2)]


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    noon = datetime(2025, 6, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(dates.timestamp_literal(noon)).first()[0] == datetime(
        2025, 6, 1, 10
    )


def test_blank_checks_distinguish_spaces_from_other_whitespace(spark):
    values = [None, "", " ", "\t", "\u00a0\u3000", " a "]
    assert apply(spark, text.is_blank, values) == [True, True, True, True, True, False]
    assert apply(spark, text.is_null_or_spaces, values) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_strip_removes_exactly_unicode_whitespace(spark):
    unicode_chars = "".join(map(chr, range(0xD800)))
    assert apply(
        spark,
        lambda value: regexp_replace(value, r"\P{IsWhite_Space}", ""),
        [unicode_chars],
    ) == [text.WHITE_SPACE]


def test_strip_takes_linear_time_on_long_inner_whitespace(spark):
    inner = "a" + " " * 500_000 + "b"
    assert apply(spark, text.strip, [plain.WHITESPACE + inner + plain.WHITESPACE]) == [
        inner
    ]


def test_format_duration(spark):
    actual = apply(
        spark,
        lambda value: format_duration(value.cast("decimal(18,6)")),
        ["12", "12.25", "60", "142.9", "7200"],
    )
    assert actual == ["12.0s", "12.2s", "1m 0s", "2m 22s", "120m 0s"]


def parse_csv(value):
    return transform(csv_text.records(value), csv_text.cells)


def test_csv_matches_reference_parser_on_random_text(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('"",,\n\r aé\\', k=rng.randrange(24))) for _ in range(5000)
    ]
    assert apply(spark, parse_csv, texts) == [
        plain.parse_csv_records(value) for value in texts
    ]


def test_csv_parses_very_wide_records_and_very_long_fields(spark):
    wide_record = ",".join(['"a"'] * 50_000)
    long_field = '"' + 'x""\n' * 100_000
    assert apply(spark, parse_csv, [wide_record, long_field]) == [
        [["a"] * 50_000],
        [['x"\n' * 100_000]],
    ]


def test_json_matches_standard_parser_on_random_text(spark):
    rng = random.Random(2)
    texts = {f"{i}.json": random_json(rng) for i in range(5000)}
    records = transform(
        "records",
        lambda record: arrays_zip(
            json_text.keys(record), json_text.extract_raw_values(record)
        ),
    )
    for name, shape, actual in (
        read_blocks(make_landing_df(spark, texts))
        .select("file_name", "shape", records)
        .collect()
    ):
        parsed = [dict(map(tuple, pairs)) for pairs in actual] if shape else None
        assert (shape, parsed) == plain.parse_json_records(texts[name]), texts[name]


def test_json_decodes_long_escaped_strings_and_unpaired_surrogates(spark):
    long_string = "\N{GRINNING FACE}\0x" * 20_000
    assert apply(spark, json_text.value_text, [json.dumps(long_string)]) == [
        long_string
    ]
    # Synthetic malformed escape sequences.
    unpaired_surrogates = ['"a\\ud83d"', '"\\ud83da"', '"\\ude00a"']
    assert apply(spark, json_text.value_text, unpaired_surrogates) == ["a?", "?a", "?a"]


def test_is_object_validates_deeply_nested_json(spark):
    texts = ['{"a":' + "[" * depth + "]" * depth + "}" for depth in (100, 101, 100_000)]
    # Synthetic malformed JSON.
    malformed = [
        texts[-1][:-2] + "}",
        texts[-1].replace("[]", "[,]"),
        texts[-1].replace("[]", "[NaN]"),
    ]
    assert (
        apply(spark, json_text.is_object, texts + malformed) == [True] * 3 + [False] * 3
    )


def test_is_object_rejects_trailing_content_and_invalid_objects(spark):
    # Synthetic invalid inputs.
    invalid = [
        "{}]",
        "{},0]",
        "{},{}",
        "{} {}",
        "{}}",
        "[{}]",
        "{'a': 1}",
        '{"a": "\t"}',
        "1",
        "",
    ]
    assert apply(spark, json_text.is_object, [' {"a": [1, {}]}\r', *invalid]) == [
        True
    ] + [False] * len(invalid)
