"""Tests for parsing the date and time formats used by source systems."""

import random
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql.functions import avg, col, datediff

from lakegate.queries import models
from tests.support import assert_rows, read_table_rows
from tests.test_operators import parse_file_dates

DATE_FORMATS = [
    "%Y-%-m-%-d",
    "%Y/%m/%d",
    "%Y%m%d",
    "%-d/%-m/%Y",
    "%m-%d-%Y",
    "%d.%m.%Y",
    "%d%b%Y",
    "%d-%b-%Y",
    "%-d %B %Y",
]
DATE_FORMATS += ["%-dth of %B %Y", "%b %-d, %Y", "%d%B%Y"]
HOUR, MINUTE, SECOND = (
    dict.fromkeys(fields, 0) for fields in (("minute", "second"), ("second",), ())
)
TIME_FORMAT_PRECISIONS = {
    "%H": HOUR,
    "%-H:%M": MINUTE,
    "%H:%M:%SZ": SECOND,
    "%-I%p": HOUR,
    "%I:%M %p": MINUTE,
    "%-I:%M:%S%p": SECOND,
}
DATETIME_FORMATS = ["%Y%m%d%H%M%S", "%Y%m%dT%H%M%S", "%a %b %-d %H:%M:%S %Y"]


def test_all_date_and_time_format_combinations_round_trip(spark):
    rng, expected = random.Random(4), {}
    for month in range(1, 13):
        timestamp = datetime(rng.choice([1999, 2025, 2198]), month, rng.randint(13, 28))
        timestamp += timedelta(hours=2 * (month - 1), seconds=rng.randrange(3600))
        expected |= {timestamp.strftime(fmt): timestamp for fmt in DATETIME_FORMATS}
        for date_fmt, (time_fmt, zeroed_fields), separator in product(
            DATE_FORMATS, TIME_FORMAT_PRECISIONS.items(), " T"
        ):
            expected[timestamp.strftime(date_fmt).upper()] = timestamp.replace(
                hour=0, **HOUR
            )
            expected[timestamp.strftime(date_fmt + separator + time_fmt)] = (
                timestamp.replace(**zeroed_fields)
            )
            expected[timestamp.strftime(f"{date_fmt}{separator}%H:%M:%S.25-05:30")] = (
                timestamp + timedelta(hours=5.5, seconds=0.25)
            )
    assert_rows(
        parse_file_dates(spark, {"f": list(expected)}).select(
            "order_date", "order_time"
        ),
        expected.items(),
    )


def test_invalid_dates_are_dropped(spark):
    invalid_dates = [
        "20250230",
        "20250314250000",
        "31Feb2025",
        "2025-03-14 13pm",
        "2025-03-14 0am",
        "2025-03-14T24",
    ]
    invalid_dates += [
        "2025031415",
        "1741964940",
        "14th of Never 2025",
        "Fri Mar 14 15:09:00",
        "2025-03-14 15:60",
        "Mar2025",
    ]
    assert parse_file_dates(spark, {"f": invalid_dates}).collect() == []


def test_inferred_partner_dates_mostly_fall_shortly_before_ingestion(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    parsed_df = models.parse_partner_dates(spark, data_dir)
    assert parsed_df.count() > 0.96 * len(read_table_rows(data_dir, "partner_orders"))
    # Date inference does not use the ingestion timestamp, so it serves as an independent accuracy check.
    joined_df = parsed_df.join(
        spark.read.parquet(f"{data_dir}/partner_orders.parquet"),
        ["source_file", "row_seq"],
    )
    is_recent = datediff(
        col("ingestion_timestamp").cast("date"), col("order_time").cast("date")
    ).between(-1, 14)
    recent_ratios = dict(
        joined_df.groupBy("was_guessed").agg(avg(is_recent.cast("int"))).collect()
    )
    assert recent_ratios[True] > 0.9 * recent_ratios[False]
