"""Profile landing files: catalog headers, infer column types and detect duplicate files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from lakegate.functions.text import normal_name
from lakegate.operators.skew import salt, with_group_aggregates
from lakegate.sources.fetch import compute_content_digests
from lakegate.sources.records import mentions_header_word, names_header_word
from lakegate.sources.scans import TYPE_PARSERS, csv_records


def header_catalog(files: DataFrame) -> DataFrame:
    """Return each CSV file's first record, both header detection results, and counts of long and short records.

    If ``has_header`` is true but ``has_named_header`` is not, a data record was probably misdetected as a header.
    """
    field_count = size("cells")
    header_field_count = size("header")
    first_record = col("first")
    # The header is constant within a file, so use it as a grouping key to keep this a hash aggregation.
    mismatch_counts = (
        csv_records(files)
        .select(
            "file_name",
            col("header").alias("first"),
            (field_count - header_field_count).alias("surplus"),
        )
        .groupBy("file_name", "first")
        .agg(
            count_if(col("surplus") > 0).alias("long_records"),
            count_if(col("surplus") < 0).alias("short_records"),
        )
    )
    return mismatch_counts.select(
        "file_name",
        mentions_header_word(first_record).alias("has_header"),
        names_header_word(first_record).alias("has_named_header"),
        size(first_record).alias("column_count"),
        array_join(transform(first_record, normal_name), "|").alias("first_record"),
        "long_records",
        "short_records",
    )


def infer_csv_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values for each column of each CSV file."""
    text, seen_types = col("text"), col("seen")
    type_bits = {type_name: 1 << index for index, type_name in enumerate(TYPE_PARSERS)}
    value_type_bit = coalesce(
        *(
            when(parse(text).isNotNull(), type_bits[type_name])
            for type_name, parse in TYPE_PARSERS.items()
        )
    )
    column_stats = (
        csv_records(files)
        .select(
            "file_name",
            "record_no",
            "cells",
            posexplode_outer("header").alias("place", "column_name"),
        )
        .withColumn("text", when(col("record_no") > 1, get("cells", col("place"))))
        .groupBy("file_name", (col("place") + 1).alias("column_no"), "column_name")
        .agg(bit_or(value_type_bit).alias("seen"), count(text).alias("value_count"))
    )
    inferred_type = coalesce(
        *(when(seen_types == bit, type_name) for type_name, bit in type_bits.items()),
        when(seen_types == type_bits["integer"] + type_bits["double"], "double"),
        when(seen_types == type_bits["date"] + type_bits["timestamp"], "timestamp"),
        lit("string"),
    )
    return column_stats.select(
        "file_name",
        "column_no",
        "column_name",
        inferred_type.alias("inferred_type"),
        "value_count",
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find non-empty files that are byte-identical to an earlier one. Shuffles only SHA-256 digests, not content."""
    original_file = F.min(struct("arrived_at", "file_name"))["file_name"]
    duplicate_groups = with_group_aggregates(
        compute_content_digests(files),
        ["digest", "size_bytes"],
        [original_file.alias("original_file"), count("*").alias("set_size")],
        salt("file_name"),
        having=(col("set_size") > 1) & (col("size_bytes") > 0),
    )
    duplicates = duplicate_groups.filter(col("file_name") != col("original_file"))
    return duplicates.select("file_name", "original_file", "size_bytes", "set_size")
