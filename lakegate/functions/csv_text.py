"""Split CSV text with an unknown number of columns into records and fields.

Spark's CSV reader applies one schema to all files and hides each record's field count, but input files vary in
column count and ragged records must be detected. The dialect: commas separate fields, LF or CRLF ends a record
and empty lines are skipped. A double quote at the start of a field escapes commas and line breaks up to its
closing quote or the end of the text, and a doubled quote inside is an escaped quote. Other quotes are literal.

Every repeated group in the patterns is possessive, so matching takes linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
    zip_with,
)

_QUOTED_CONTENT = r'(?:[^"]+|"")*+'
RECORD_PATTERN = rf'(?:[^"\r\n]+|(?<![^,\n])"{_QUOTED_CONTENT}"?|"|\r(?!\n))++'
_FIELD_PATTERN = rf',(?:"({_QUOTED_CONTENT})"?)?([^,]*)'


def records(text: Column) -> Column:
    """Split CSV text into an array of raw records."""
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def cells(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields; empty fields become null."""
    delimited = concat(lit(","), record)
    pattern = lit(_FIELD_PATTERN)
    unquoted = zip_with(
        regexp_extract_all(delimited, pattern, 1),
        regexp_extract_all(delimited, pattern, 2),
        lambda quoted_part, rest: concat(
            replace(quoted_part, lit('""'), lit('"')), rest
        ),
    )
    fields = when(record.contains('"'), unquoted).otherwise(split(record, ","))
    return transform(fields, lambda field: when(field != "", field))
