"""Fill missing values and add lineage and processing timestamp columns."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, bround, coalesce, col, lit, replace, url_decode
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from lakegate.functions.dates import timestamp_literal, readable_time


def add_processing_timestamp(
    df: DataFrame, column: str, as_of: datetime | None = None
) -> DataFrame:
    """Add a processing timestamp column. It is a literal, so a retried task writes the same value."""
    return df.withColumn(column, timestamp_literal(as_of))


def add_lineage(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add ``source_file``, ``row_seq`` and ``ingestion_timestamp``, if missing, to a DataFrame read from Parquet."""
    lineage = {
        "source_file": url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))),
        "row_seq": col("_metadata.row_index") + 1,
        "ingestion_timestamp": timestamp_literal(as_of),
    }
    return df.withColumns(
        {name: value for name, value in lineage.items() if name not in df.columns}
    )


def coerce_to_timestamp(
    df: DataFrame, column: str, parser: Callable[[Column], Column] = readable_time
) -> Column:
    """Cast a date or timestamp column to ``timestamp_ntz``; parse any other type as a string with ``parser``."""
    if isinstance(
        df.schema[column].dataType, DateType | TimestampType | TimestampNTZType
    ):
        return col(column).cast("timestamp_ntz")
    return parser(col(column).cast("string"))


def impute_mean(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls with the column mean, rounded half to even to a whole number, or with 0 if all values are null."""
    dtype = dict(df.dtypes)[column]
    if dtype == "string":
        # Schema inference types an all-null column as string.
        df = df.withColumn(column, col(column).try_cast("double"))
        dtype = "double"
    mean_df = df.select(coalesce(bround(avg(column)), lit(0)).cast(dtype))
    return df.withColumn(column, coalesce(col(column), mean_df.scalar()))


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls with a constant per column, ignoring columns that are not in the DataFrame."""
    fill_values = {name: value for name, value in values.items() if name in df.columns}
    return df.fillna(fill_values) if fill_values else df


def add_default_columns(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add missing columns with defaults: the ingestion date for ``order_date`` and 0 for ``revenue``."""
    defaults = {
        "order_date": timestamp_literal(as_of).cast("date"),
        "revenue": lit(0.0),
    }
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )
