"""Parse free-form order dates whose format varies by source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    format_string,
    get,
    inline,
    isnull,
    length,
    lit,
    lower,
    make_dt_interval,
    regexp_replace,
    split,
    struct,
    when,
)

from lakegate.functions.dates import iso_time
from lakegate.functions.text import strip
from lakegate.operators.skew import arrival_salt, lookup_join

YEAR_FIRST = "year_first"
MONTH_FIRST = "month_first"
DAY_FIRST = "day_first"

# Net votes needed from a sender's unambiguous dates to override the default day/month order for its ambiguous
# ones. Each distinct date votes once, so a repeated placeholder cannot decide the result.
MIN_VOTES = 2

_MONTHS = "january february march april may june july august september october november december".split()
_MONTH_NAME = "|".join([*_MONTHS, "sept", *(name[:3] for name in _MONTHS)])

# Fields a, b and c are resolved to year, month and day later. _GROUP_NAMES lists the capture groups in order.
_WEEKDAY = r"(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*,? +"
_FIELD = rf"([0-9]{{4}}|[0-9]{{1,2}}|{_MONTH_NAME})(?:(?:st|nd|rd|th)(?: of)?)?"
# No separator is required between digits and a month name.
_DIGIT_LETTER_BOUNDARY = r"(?<=[0-9])(?=[a-z])|(?<=[a-z])(?=[0-9])"
_DATE = rf"{_FIELD}([-/. ]|{_DIGIT_LETTER_BOUNDARY}) *{_FIELD}(?:[-/., ]+|{_DIGIT_LETTER_BOUNDARY}){_FIELD}"
_SECONDS = r":([0-5][0-9](?:\.[0-9]+)?)"
_TIME = rf"[ t,]+([0-9]{{1,2}})(?::([0-9]{{2}})(?:{_SECONDS})?)? ?([ap]m)?"
_TIMEZONE = r"z|utc|gmt|([+-])([01][0-9]):?([0-5][0-9])?"
_FREE_FORM = rf"\A(?:{_WEEKDAY})?{_DATE}(?:{_TIME} ?(?:{_TIMEZONE})?)?\z"
_GROUP_NAMES = (
    "a",
    "separator",
    "b",
    "c",
    "hour",
    "minute",
    "second",
    "half",
    "sign",
    "zone_hours",
    "zone_minutes",
)

# Normalize other formats to match _FREE_FORM: a compact time, a compact date, and a year after the time.
_REWRITES = {
    r"\A([0-9]{8})t?([0-9]{2})([0-9]{2})([0-9]{2})(?![0-9])": "$1 $2:$3:$4",
    r"\A([0-9]{4})([0-9]{2})([0-9]{2})(?![0-9])": "$1-$2-$3",
    r"\A([a-z]+ +[a-z]+ +[0-9]{1,2})( [0-9]{1,2}:[0-9:]+(?: utc| gmt)?)( [0-9]{4})\z": "$1$3$2",
}

# Two-digit years at or above this value map to the 1900s.
_CENTURY_PIVOT = 69


def _get_group(name: str) -> Column:
    return get("_groups", _GROUP_NAMES.index(name))


def _get_numeric_group(name: str, dtype: str = "int") -> Column:
    """Return a capture group as a number: 0 if it is empty, null if it is not numeric."""
    return concat(lit("0"), _get_group(name)).try_cast(dtype)


def _try_make_date(year_group: str, month_group: str, day_group: str) -> Column:
    """Build a date from the given capture groups, returning null if it is invalid."""
    year_length = length(_get_group(year_group))
    raw_year = _get_numeric_group(year_group)
    century = when(raw_year < _CENTURY_PIVOT, 2000).otherwise(1900)
    full_year = when(year_length == 2, century + raw_year).when(
        (year_length == 4) & (raw_year > 0), raw_year
    )
    month_from_name = array_position(
        lit([name[:3] for name in _MONTHS]), _get_group(month_group).substr(1, 3)
    )
    date_str = format_string(
        "%04d-%d-%d",
        full_year,
        coalesce(_get_numeric_group(month_group), month_from_name),
        _get_numeric_group(day_group),
    )
    return when(col("_groups").isNotNull(), date_str.try_cast("date"))


def _time_since_midnight() -> Column:
    """Return the time of day as an interval, adjusted to UTC if an offset is given, or null if it is invalid."""
    hour = _get_numeric_group("hour")
    minute = _get_numeric_group("minute")
    am_pm = _get_group("half")
    pm_offset = when(am_pm == "pm", 12).otherwise(0)
    hour = when((am_pm == "") & (hour < 24), hour).when(
        hour.between(1, 12), hour % 12 + pm_offset
    )
    utc_offset = (
        _get_numeric_group("zone_hours") * 60 + _get_numeric_group("zone_minutes")
    ) * when(_get_group("sign") == "-", -1).otherwise(1)
    return when(
        minute < 60,
        make_dt_interval(
            lit(0),
            hour,
            minute - utc_offset,
            _get_numeric_group("second", "decimal(18,6)"),
        ),
    )


def _add_parse_candidates(df: DataFrame, column: str) -> DataFrame:
    """Add a candidate date for each field order. Plain ISO dates, the vast majority, skip the free-form regexes."""
    raw_text = col(column)
    normalized_text = col("_loose")
    groups = regexp_replace(
        normalized_text,
        _FREE_FORM,
        ";".join(f"${index}" for index in range(1, len(_GROUP_NAMES) + 1)),
    )
    rewritten = lower(strip(raw_text))
    for pattern, replacement in _REWRITES.items():
        rewritten = regexp_replace(rewritten, pattern, replacement)
    return (
        df.withColumn("_iso", iso_time(raw_text))
        .withColumn("_loose", when(isnull("_iso"), rewritten))
        .withColumn(
            "_groups", when(normalized_text.rlike(_FREE_FORM), split(groups, ";"))
        )
        .withColumns(
            {
                "_separator": _get_group("separator"),
                YEAR_FIRST: when(
                    length(_get_group("a")) == 4, _try_make_date("a", "b", "c")
                ),
                MONTH_FIRST: _try_make_date("c", "a", "b"),
                DAY_FIRST: _try_make_date("c", "b", "a"),
            }
        )
    )


def parse_free_form_dates(
    df: DataFrame, column: str = "order_date", sender: str = "source_file"
) -> DataFrame:
    """Parse ``column`` into ``order_time``, adding ``date_layout`` and ``was_guessed``. Drop unparseable rows.

    Supports year-, month- and day-first dates, month names, compact dates, 12-hour times and time zones. An
    ambiguous date such as ``03/04/2025`` is parsed day-first if dot-separated and month-first otherwise, unless
    the unambiguous dates with the same separator and ``sender`` (the file by default) use the opposite order.
    """
    candidates_df = _add_parse_candidates(df, column)
    month_first = col(MONTH_FIRST)
    day_first = col(DAY_FIRST)
    is_dotted = col("_separator") == "."
    day_first_vote = day_first.isNotNull().cast("int") - month_first.isNotNull().cast(
        "int"
    )
    overrides_df = (
        candidates_df.select(sender, "_separator", month_first, day_first)
        .distinct()
        .groupBy(sender, "_separator")
        .agg(
            (
                F.sum(when(is_dotted, -day_first_vote).otherwise(day_first_vote))
                >= MIN_VOTES
            ).alias("_contrary")
        )
        .filter("_contrary")
    )
    prefers_day_first = is_dotted != col("_contrary").isNotNull()
    layout = (
        when(
            day_first.isNotNull() & (month_first.isNull() | prefers_day_first),
            DAY_FIRST,
        )
        .when(month_first.isNotNull(), MONTH_FIRST)
        .otherwise(YEAR_FIRST)
    )
    parsed_date = when(layout == DAY_FIRST, day_first).otherwise(
        coalesce(month_first, YEAR_FIRST)
    )
    parse_result = struct(
        coalesce(
            "_iso", parsed_date.cast("timestamp_ntz") + _time_since_midnight()
        ).alias("order_time"),
        layout.alias("date_layout"),
        coalesce(month_first != day_first, lit(False)).alias("was_guessed"),
    )
    # The inline generator blocks predicate pushdown, so the filter does not evaluate the timestamp a second time.
    return (
        lookup_join(candidates_df, overrides_df, [sender, "_separator"], arrival_salt())
        .select(*df.columns, inline(array(parse_result)))
        .filter(col("order_time").isNotNull())
    )
