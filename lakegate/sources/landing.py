"""Represent the landing zone as a DataFrame with one row per file.

Every landing file reader takes such a *files* DataFrame. It has ``file_name`` and ``arrived_at``, plus either the
content in ``file_bytes`` or, for a directory listing, ``path`` and ``size_bytes``. Filter or anti-join it
like any DataFrame: content is fetched only for the files that remain.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lower,
    regexp_extract,
    substring_index,
    when,
)

from lakegate.functions.dates import from_epoch_millis
from lakegate.storage.files import list_file_statuses

CSV = "csv"
JSON = "json"
UNSUPPORTED = "unsupported"


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """List a directory non-recursively, or a single file, using the modification time as ``arrived_at``.

    Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, but every
    landed file has to be accounted for.
    """
    return list_file_statuses(spark, path).select(
        substring_index("path", "/", -1).alias("file_name"),
        from_epoch_millis(col("modified")).alias("arrived_at"),
        "size_bytes",
        "path",
    )


def is_listing(files_df: DataFrame) -> bool:
    """Return whether the DataFrame is a directory listing with no file content."""
    return "file_bytes" not in files_df.columns


def file_extension() -> Column:
    """Return the lowercase extension of ``file_name``, including the dot, or an empty string if it has none."""
    return lower(regexp_extract("file_name", r"\.[^.]*+\z", 0))


def reader_format() -> Column:
    """Return the reader format for a file's extension: ``csv``, ``json`` or ``unsupported``."""
    extension = file_extension()
    return (
        when(extension == ".csv", CSV)
        .when(extension == ".json", JSON)
        .otherwise(UNSUPPORTED)
    )


def with_sizes(files_df: DataFrame) -> DataFrame:
    """Add ``size_bytes``, unless the input is a listing, which already has it."""
    return (
        files_df
        if is_listing(files_df)
        else files_df.withColumn("size_bytes", length("file_bytes").cast("bigint"))
    )


def build_manifest(files_df: DataFrame) -> DataFrame:
    """Return the name, extension, size, arrival time and reader format of every file."""
    return with_sizes(files_df).select(
        "file_name",
        file_extension().alias("extension"),
        "size_bytes",
        "arrived_at",
        reader_format().alias("route"),
    )
