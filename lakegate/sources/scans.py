"""Read CSV and JSON landing files as raw cells or typed rows. A bad file yields no rows and does not fail the job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    format_string,
    get,
    lit,
    lower,
    posexplode,
    size,
    transform,
    when,
)

from lakegate.functions import csv_text, json_text
from lakegate.functions.dates import iso_day, iso_time
from lakegate.functions.numbers import as_integer, as_number
from lakegate.sources.blocks import read_blocks
from lakegate.sources.landing import CSV, JSON
from lakegate.sources.records import (
    SIX_COLUMN_LAYOUT,
    data_records,
    resolve_column_names,
    read_columns,
)

NARROW_SCHEMA = {
    "order_id": "string",
    "order_date": "string",
    "product": "string",
    "revenue": "double",
}

# String parsers for each type, ordered from narrowest to widest. Unparsable values become null.
TYPE_PARSERS = {
    "integer": as_integer,
    "double": as_number,
    "date": iso_day,
    "timestamp": iso_time,
    "boolean": lambda text: when(
        lower(text).isin("true", "false"), text.try_cast("boolean")
    ),
    "string": lambda text: text,
}


def typed_columns(row: Column, schema: Mapping[str, str]) -> list[Column]:
    """Parse the string fields of a struct into the types declared in ``schema``."""
    return [
        TYPE_PARSERS[dtype](row[name]).alias(name) for name, dtype in schema.items()
    ]


def lineage_columns() -> list[Column]:
    """Return the ``source_file`` and ``row_seq`` lineage columns of a data record."""
    return [col("file_name").alias("source_file"), col("row_seq")]


def _explode_records(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per raw ``record`` with its ``record_no``, including any CSV header."""
    exploded_df = blocks_df.select("*", posexplode("records").alias("place", "record"))
    return exploded_df.withColumn("record_no", col("records_before") + col("place") + 1)


def csv_records(files_df: DataFrame) -> DataFrame:
    """Return one row per CSV record: ``file_name``, the file's ``header``, ``record_no`` and ``cells``."""
    records_df = _explode_records(read_blocks(files_df, CSV))
    return records_df.select(
        "file_name", "header", "record_no", csv_text.cells(col("record")).alias("cells")
    )


def csv_cells(files_df: DataFrame) -> DataFrame:
    """Return one row per CSV cell, including empty cells. Records may be ragged and of any width."""
    cells_df = csv_records(files_df).select(
        "file_name", "record_no", posexplode("cells").alias("place", "cell_text")
    )
    return cells_df.select(
        "file_name", "record_no", (col("place") + 1).alias("cell_no"), "cell_text"
    )


def json_fields(files_df: DataFrame) -> DataFrame:
    """Return one row per JSON record and top-level key, with the value's type and, for scalars, its text."""
    record, raw_value = col("record"), col("raw")
    records_df = _explode_records(read_blocks(files_df, JSON)).withColumns(
        {"keys": json_text.keys(record), "values": json_text.extract_raw_values(record)}
    )
    fields = json_text.members_to_map(col("keys"), col("values"))
    is_scalar = col("field_type").isin("string", "number", "boolean")
    return (
        records_df.select(
            "file_name",
            "record_no",
            "shape",
            explode(fields).alias("field_name", "raw"),
        )
        .withColumn("field_type", json_text.value_type(raw_value))
        .withColumn("field_text", when(is_scalar, json_text.value_text(raw_value)))
        .select(
            "file_name", "record_no", "field_name", "shape", "field_type", "field_text"
        )
    )


def scan_csv_typed(
    files_df: DataFrame, schema: Mapping[str, str] = NARROW_SCHEMA
) -> DataFrame:
    """Read CSV files with a fixed schema applied by position, skipping each file's first record.

    ``is_malformed`` flags records with the wrong number of cells, or with a cell that cannot be parsed as its type.
    """
    cells = col("cells")
    raw_values = {name: get(cells, index) for index, name in enumerate(schema)}
    typed_df = data_records(resolve_column_names(read_blocks(files_df, CSV))).select(
        *lineage_columns(),
        cells,
        *(
            TYPE_PARSERS[dtype](raw_values[name]).alias(name)
            for name, dtype in schema.items()
        )
    )
    is_malformed = size(cells) != len(schema)
    for name, dtype in schema.items():
        if dtype != "string":
            is_malformed |= raw_values[name].isNotNull() & col(name).isNull()
    return typed_df.withColumn("is_malformed", is_malformed).drop("cells")


def scan_json_typed(
    files_df: DataFrame, schema: Mapping[str, str] = NARROW_SCHEMA
) -> DataFrame:
    """Apply a fixed schema to JSON files of any shape by exact key. Missing keys and unparsable values become null."""
    resolved_df = resolve_column_names(read_blocks(files_df, JSON)).withColumn(
        "columns", col("header")
    )
    return read_columns(resolved_df, list(schema)).select(
        *lineage_columns(), *typed_columns(col("row"), schema)
    )


def scan_csv_sniffed(
    files_df: DataFrame,
    columns: Sequence[str],
    layout: Sequence[str] = SIX_COLUMN_LAYOUT,
    *,
    skip_long: bool = False
) -> DataFrame:
    """Read the given columns as strings from CSV files, detecting whether each file has a header.

    A headerless file takes its column names from ``layout``, then ``extra_col_1`` and so on. Short records are padded
    with nulls. Records longer than the file's first are truncated, or dropped if ``skip_long`` is set.
    """
    extra_cells = F.slice("header", len(layout) + 1, size("header"))
    extra_names = transform(
        extra_cells, lambda _, index: format_string("extra_col_%d", index + 1)
    )
    resolved_df = resolve_column_names(
        read_blocks(files_df, CSV), concat(lit(list(layout)), extra_names)
    )
    records_df = read_columns(resolved_df, columns)
    if skip_long:
        records_df = records_df.filter(size("cells") <= size("header"))
    return records_df.select(*lineage_columns(), "row.*")
