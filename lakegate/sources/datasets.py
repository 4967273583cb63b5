"""Raw input tables of the order warehouse, stored in one directory as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_LINEAGE_SCHEMA = (
    "ingestion_timestamp timestamp_ntz, source_file string, row_seq bigint"
)

SCHEMAS = {
    "landing_files": "file_name string, arrived_at timestamp_ntz, file_bytes binary",
    "wide_orders": (
        "order_id string, customer_id bigint, product string, unit_price double, quantity bigint, "
        f"order_date string, discount_code string, {_LINEAGE_SCHEMA}"
    ),
    "narrow_orders": f"order_id string, order_date string, product string, revenue double, {_LINEAGE_SCHEMA}",
    "branch_orders": f"order_id string, order_date string, product string, revenue double, {_LINEAGE_SCHEMA}",
    "partner_orders": f"order_id string, order_date string, sender string, {_LINEAGE_SCHEMA}",
    "people": "person_id bigint, person_name string, age int",
    "run_events": (
        "event_id bigint, status string, dag_id string, task_id string, run_id string, message string, "
        "exception_text string, try_number int, recorded_at timestamp_ntz"
    ),
    "task_log_lines": "dag_id string, run_id string, task_id string, try_number int, line_no bigint, log_text string",
    "commit_files": "table_path string, layer string, file_name string, file_text string",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet directory. Overrides ``maxFileAge``, whose default skips files a week old on arrival."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def load_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read one input table as a stream."""
    # The file stream source rejects a single file path, but accepts a glob that matches a file or a directory.
    return read_stream(
        spark,
        f"{data_dir}/{{{table_name}.parquet}}",
        SCHEMAS[table_name],
        files_per_batch,
    )
