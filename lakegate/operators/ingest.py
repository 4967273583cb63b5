"""Fault-tolerant ingestion: load valid files into one Bronze table and report one issue code per invalid file."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    count_if,
    create_map,
    format_string,
    get,
    inline_outer,
    isnull,
    lit,
    map_filter,
    size,
    struct,
    transform,
    when,
)

from lakegate.columns import (
    COLUMN_ALIASES,
    ARRIVAL_ORDER_COLUMNS,
    FILE_METADATA_COLUMNS,
    NARROW_COLUMNS,
    REQUIRED_COLUMNS,
)
from lakegate.functions.dates import timestamp_literal
from lakegate.operators.dedup import keep_first
from lakegate.operators.ordering import add_row_numbers
from lakegate.sources.blocks import (
    INACCESSIBLE,
    READABLE,
    UNREADABLE,
    error_struct,
    read_blocks,
)
from lakegate.sources.landing import CSV, UNSUPPORTED, file_extension
from lakegate.sources.records import (
    data_records,
    has_columns,
    resolve_column_names,
    record_fields,
    read_columns,
)
from lakegate.sources.scans import TYPE_PARSERS, lineage_columns
from lakegate.storage.workspace import work_table

# Columns always present in Bronze, with their types in the typed Bronze table.
BRONZE_TYPES = {
    "order_id": "string",
    "order_date": "string",
    "product": "string",
    "customer_id": "integer",
    "unit_price": "double",
    "quantity": "integer",
    "revenue": "double",
    "price": "double",
    "discount_code": "string",
}
BRONZE_COLUMNS = tuple(BRONZE_TYPES)

ACCESS_ERROR = "IO_ERROR"

# File issue codes and the reasons reported for them.
ISSUE_REASONS = {
    "N/A": "Unsupported File Format",
    "CRITICAL": "Corrupted JSON",
    "EMPTY": "Corrupted Data",
    "PARSE_ERROR": "Corrupted CSV",
    "SCHEMA_ERROR": "Validation Failed",
    ACCESS_ERROR: "Access Error",
}
FAILURE_DETAIL_COLUMNS = (
    "issue_code",
    "cause",
    "extension",
    "bad_byte_offset",
    "missing_columns",
    "detail",
)

# One occurrence of a column in a file, either in the header or in a data record.
_COLUMN_OCCURRENCE_SCHEMA = "struct<place: int, key: string, column_place: int, column_name: string, filled: boolean>"


def validate_blocks(blocks_df: DataFrame) -> DataFrame:
    """Resolve block columns to their Bronze names and add the file's ``issue_code``, which is null for valid files."""
    state = col("state")
    is_csv = col("route") == CSV
    issue_code = (
        when(state == UNSUPPORTED, "N/A")
        .when(state == INACCESSIBLE, ACCESS_ERROR)
        .when(state == UNREADABLE, when(is_csv, "PARSE_ERROR").otherwise("CRITICAL"))
        .when(is_csv & (col("record_count") == 0), "EMPTY")
        .when(col("headerless") & (size("header") == 1), "PARSE_ERROR")
        .when(
            (col("data_records") > 0) & ~has_columns(REQUIRED_COLUMNS), "SCHEMA_ERROR"
        )
    )
    return resolve_column_names(
        blocks_df, lit(list(NARROW_COLUMNS)), COLUMN_ALIASES
    ).withColumn("issue_code", issue_code)


def issue_reason() -> Column:
    """Look up the reason for ``issue_code``."""
    return create_map(*(lit(text) for pair in ISSUE_REASONS.items() for text in pair))[
        col("issue_code")
    ]


def _failure_details() -> Column:
    """Build the ``FAILURE_DETAIL_COLUMNS`` struct for a validated block read with ``explain``; null for valid files."""
    issue_code = col("issue_code")
    extension = file_extension()
    missing_columns = array_join(
        array_except(lit(list(REQUIRED_COLUMNS)), "columns"), ", "
    )
    extension_label = when(extension == "", "no extension").otherwise(
        format_string("the extension %s", extension)
    )
    error = (
        when(
            issue_code == "N/A",
            error_struct(
                "unsupported_extension",
                format_string("it has %s, not .csv or .json", extension_label),
            ),
        )
        .when(col("state") != READABLE, col("fault"))
        .when(
            issue_code == "EMPTY",
            error_struct("no_content", "the file is empty: it has no record at all"),
        )
        .when(
            issue_code == "PARSE_ERROR",
            error_struct(
                "one_column",
                f"expected {len(NARROW_COLUMNS)} cells between commas, found 1",
            ),
        )
        .otherwise(
            error_struct(
                "missing_columns",
                format_string("required columns are missing: %s", missing_columns),
            )
        )
    )
    fields = (
        issue_code,
        error["cause"],
        extension,
        error["offset"],
        when(issue_code == "SCHEMA_ERROR", missing_columns),
        error["detail"],
    )
    return when(
        issue_code.isNotNull(),
        struct(
            *(field.alias(name) for field, name in zip(fields, FAILURE_DETAIL_COLUMNS))
        ),
    )


def _find_invalid_files(files_df: DataFrame, *, explain: bool) -> DataFrame:
    validated_df = validate_blocks(read_blocks(files_df, spread=False, explain=explain))
    return validated_df.filter(col("is_first") & col("issue_code").isNotNull())


def file_issues(files_df: DataFrame) -> DataFrame:
    """Return one row per invalid file with ``source_file``, ``issue_code`` and ``reason``."""
    source_file = col("file_name").alias("source_file")
    return _find_invalid_files(files_df, explain=False).select(
        source_file, "issue_code", issue_reason().alias("reason")
    )


def explain_failures(files_df: DataFrame) -> DataFrame:
    """Return ``source_file`` and ``FAILURE_DETAIL_COLUMNS`` for each file in ``file_issues``, so its sender can fix it.

    ``bad_byte_offset`` is the zero-based offset of the first invalid UTF-8 byte.
    """
    failures_df = _find_invalid_files(files_df, explain=True).select(
        "file_name", _failure_details().alias("explanation")
    )
    return failures_df.select(col("file_name").alias("source_file"), "explanation.*")


def has_usable_rows(files_df: DataFrame) -> bool:
    """Check whether ``bronze`` would return any rows, stopping at the first valid file with data."""
    has_valid_data = col("issue_code").isNull() & (col("data_records") > 0)
    return (
        not validate_blocks(read_blocks(files_df, spread=False))
        .filter(has_valid_data)
        .isEmpty()
    )


def _bronze_columns(as_of: datetime | None) -> list[Column | str]:
    return [
        *lineage_columns(),
        "row.*",
        col("others").alias("extra_columns"),
        timestamp_literal(as_of).alias("ingestion_timestamp"),
    ]


def bronze(files_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Read all data records from valid files as strings, with lineage columns.

    Columns outside ``BRONZE_COLUMNS`` are merged by name into the ``extra_columns`` map, so the table schema stays
    fixed under schema drift. ``promote_extra_columns`` turns them into top-level columns.
    """
    records_df = read_columns(
        validate_blocks(read_blocks(files_df)),
        BRONZE_COLUMNS,
        isnull("issue_code"),
        others=True,
    )
    return records_df.select(_bronze_columns(as_of))


@contextmanager
def parsed_once(
    files_df: DataFrame, as_of: datetime | None = None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse the files once and yield the ``bronze`` rows and a per-file report, both valid only within the context.

    The report contains ``FILE_METADATA_COLUMNS`` and ``FAILURE_DETAIL_COLUMNS`` for every file.
    """
    validated_df = validate_blocks(read_blocks(files_df, explain=True))
    records_df = read_columns(
        validated_df,
        BRONZE_COLUMNS,
        isnull("issue_code"),
        about_file=_failure_details(),
        others=True,
    )
    with work_table(
        records_df.select(*_bronze_columns(as_of), *FILE_METADATA_COLUMNS, "file")
    ) as staged_df:
        is_data_row = col("row_seq") > 0
        yield staged_df.filter(is_data_row).drop("file_name", "file"), staged_df.filter(
            ~is_data_row
        ).select(*FILE_METADATA_COLUMNS, "file.*")


def read_bronze_with_issues(files_df: DataFrame) -> DataFrame:
    """Return Bronze rows plus one row per invalid file, with ``issue_code`` and ``row_seq`` 0, in a single scan."""
    issue_code = col("issue_code")
    records_df = read_columns(
        validate_blocks(read_blocks(files_df)),
        BRONZE_COLUMNS,
        issue_code.isNull(),
        about_file=issue_code,
    )
    return records_df.filter((col("row_seq") > 0) | issue_code.isNotNull()).select(
        *lineage_columns(), "row.*", issue_code
    )


def cast_bronze_types(df: DataFrame) -> DataFrame:
    """Cast Bronze's numeric columns to their types. Unparseable values become null and the row is kept."""
    return df.withColumns(
        {name: TYPE_PARSERS[dtype](col(name)) for name, dtype in BRONZE_TYPES.items()}
    )


def promote_extra_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Promote the named ``extra_columns`` to top-level columns. Use ``detect_schema_drift`` to list available names."""
    extra_columns = col("extra_columns")
    promoted_names = [name for name in names if name not in df.columns]
    wide_df = df.select(
        "*", *(extra_columns[name].alias(name) for name in promoted_names)
    )
    return wide_df.withColumn(
        "extra_columns",
        map_filter(extra_columns, lambda name, _: ~name.isin(promoted_names)),
    )


def build_live_silver(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Deduplicate on raw ``order_id`` and ``order_date``, keeping the first row to arrive. No other rows are removed."""
    return keep_first(df, REQUIRED_COLUMNS, ARRIVAL_ORDER_COLUMNS).withColumn(
        "processing_timestamp", timestamp_literal(as_of)
    )


def detect_schema_drift(files_df: DataFrame) -> DataFrame:
    """List every column found in valid files, in first-seen order, with arrival times and occurrence counts."""
    column_position = col("column_place")
    column_name = col("column_name")
    is_csv = col("route") == CSV

    def build_occurrence(
        position: Column, key: Column, *other_fields: Column | None
    ) -> Column:
        return struct(position, key, *map(lit, other_fields)).cast(
            _COLUMN_OCCURRENCE_SCHEMA
        )

    def build_header_occurrence(name: Column, index: Column) -> Column:
        return build_occurrence(
            when(is_csv, index), when(~is_csv, get("header", index)), index, name, None
        )

    def build_record_occurrence(field: Column) -> Column:
        return build_occurrence(
            field["place"], field["key"], None, None, field["text"].isNotNull()
        )

    # Column names are emitted once per file; each record emits only its own fields.
    has_valid_data = isnull("issue_code") & (col("data_records") > 0)
    header_occurrences = when(
        has_valid_data, transform("columns", build_header_occurrence)
    )
    records_df = data_records(
        validate_blocks(read_blocks(files_df)),
        has_valid_data,
        about_file=header_occurrences,
    )
    occurrences = when(
        col("row_seq") > 0, transform(record_fields(), build_record_occurrence)
    ).otherwise(col("file"))
    file_columns = ("file_name", "arrived_at", "headerless", "data_records")
    file_stats_df = (
        records_df.select(*file_columns, inline_outer(occurrences))
        .groupBy(*file_columns, "place", "key", column_position, column_name)
        .agg(count("filled").alias("cells"), count_if("filled").alias("values"))
        .groupBy(*file_columns, "place", "key")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("column_place", "column_name", "cells", "values")
            )
        )
        # For a headerless file, count default columns only up to the width of its widest record.
        .filter((column_name != "") & ((col("cells") > 0) | ~col("headerless")))
    )
    column_stats_df = file_stats_df.groupBy(column_name).agg(
        F.min(struct("file_name", column_position)).alias("first"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        count("*").alias("file_count"),
        F.sum("data_records").alias("record_count"),
        F.sum("values").alias("value_count"),
    )
    # Data records mistaken for headers can produce an unbounded number of names, so assign row numbers in parallel.
    return add_row_numbers(column_stats_df, "column_no", [col("first")]).select(
        column_name,
        col("column_no").cast("int"),
        col("first.file_name").alias("first_file"),
        "first_arrival",
        "last_arrival",
        "file_count",
        "record_count",
        "value_count",
    )
