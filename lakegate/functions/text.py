"""Text helpers. "Whitespace" means Unicode whitespace; "spaces" means U+0020 only."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, trim

# Characters with the Unicode White_Space property. Excludes four separator controls that ``isspace`` also accepts.
WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)

# Maximum size of a single Spark value, set by the JVM's array size limit.
MAX_VALUE_BYTES = 2**31 - 16


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace; Spark's ``trim`` removes spaces only."""
    return btrim(text, lit(WHITE_SPACE))


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | (strip(text) == "")


def is_null_or_spaces(value: Column) -> Column:
    """Check whether the value is null, empty or only spaces; a tab counts as content."""
    return value.isNull() | (trim(value.cast("string")) == "")


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, ignoring word boundaries."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def normal_name(name: Column) -> Column:
    """Normalize a column name for comparison: strip it, lowercase it and replace null with an empty string."""
    return lower(strip(coalesce(name, lit(""))))
