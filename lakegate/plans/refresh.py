"""Full refresh jobs that build the daily revenue table or a cleaned dataset from a single raw table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from lakegate.columns import ARRIVAL_ORDER_COLUMNS, quoted
from lakegate.functions.numbers import as_number
from lakegate.operators.cleaning import (
    add_default_columns,
    impute_mean,
    add_processing_timestamp,
    coerce_to_timestamp,
)
from lakegate.operators.conform import normalize_headers
from lakegate.operators.dedup import select_distinct
from lakegate.operators.gold import aggregate_daily_revenue
from lakegate.sources.csv_file import read_csv
from lakegate.storage import files
from lakegate.storage.tables import overwrite_table, read_table
from lakegate.storage.workspace import work_table

_LINEAGE_COLUMNS = (*ARRIVAL_ORDER_COLUMNS, "ingestion_timestamp")


def refresh_gold(
    rows: DataFrame,
    output: str,
    id_column: str = "order_id",
    as_of: datetime | None = None,
    *,
    strict: bool = False,
    table_format: str = "parquet",
) -> None:
    """Deduplicate the input, ignoring lineage columns, and rebuild the daily revenue table.

    Rows with unparseable dates are dropped. In ``strict`` mode, they raise ``ValueError`` before Gold is modified.
    """
    prepared_df = add_default_columns(
        select_distinct(rows.drop(*_LINEAGE_COLUMNS)), as_of
    )
    if strict:
        is_invalid_date = (
            col("order_date").isNotNull()
            & coerce_to_timestamp(prepared_df, "order_date").isNull()
        )
        if (
            invalid_row := prepared_df.filter(is_invalid_date)
            .select("order_date")
            .first()
        ):
            raise ValueError(f"Unreadable order_date: {invalid_row.order_date!r}")
    overwrite_table(
        aggregate_daily_revenue(prepared_df, id_column), output, table_format
    )


def refresh_gold_from_csv(
    spark: SparkSession, csv_path: str, output: str, **options
) -> None:
    """Run ``refresh_gold`` on a CSV file with a header row and an ``order_id`` or ``id`` column."""
    orders_df = normalize_headers(read_csv(spark, csv_path))
    if "revenue" in orders_df.columns:
        orders_df = orders_df.withColumn("revenue", as_number(col("revenue")))
    refresh_gold(
        orders_df,
        output,
        "order_id" if "order_id" in orders_df.columns else "id",
        **options,
    )


def clean_dataset(
    rows: DataFrame,
    output: str,
    fill: str = "age",
    as_of: datetime | None = None,
    *,
    single_file: bool = False,
) -> None:
    """Deduplicate the input, impute nulls in the ``fill`` column with its mean and overwrite ``output``."""
    with work_table(select_distinct(rows)) as distinct_df:
        overwrite_table(
            add_processing_timestamp(
                impute_mean(distinct_df, fill), "processed_time", as_of
            ),
            output,
            single_file=single_file,
        )


def clean_csv(spark: SparkSession, csv_path: str, output: str, **options) -> None:
    """Run ``clean_dataset`` on a CSV file with a header row, inferring its schema."""
    clean_dataset(read_csv(spark, csv_path, infer_types=True), output, **options)


def describe_output(spark: SparkSession, path: str) -> DataFrame:
    """Profile a Parquet table in one scan, returning one row per column with its data type, row count and null count.

    Raises ``FileNotFoundError`` if the directory is missing. Spark's error propagates if it has no readable table.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No output at {path}")
    output_df = read_table(spark, path)
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(quoted(name))).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(output_df.dtypes, 1)
    ]
    return output_df.select(array(*column_stats).alias("columns")).select(
        inline("columns")
    )
