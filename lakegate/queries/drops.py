"""Queries that read, profile and ingest landing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer

from lakegate.columns import ARRIVAL_ORDER_COLUMNS, NARROW_COLUMNS
from lakegate.operators import ingest, reconciliation, roles
from lakegate.plans.live import build_gold_from_files
from lakegate.queries.period import AS_OF
from lakegate.sources import catalog, generator, landing, scans
from lakegate.sources.datasets import load
from lakegate.sources.records import SIX_COLUMN_LAYOUT
from lakegate.storage.tables import overwrite_table, read_table
from lakegate.storage.workspace import new_work_folder_path


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landing file and its ingestion route, based on the file extension."""
    return landing.build_manifest(load(spark, data_dir, "landing_files"))


FILE_MANIFEST_SQL = r"""
SELECT file_name, lower(regexp_extract(file_name, '\.[^.]*$')) AS extension,
    octet_length(file_bytes) AS size_bytes, arrived_at,
    CASE extension WHEN '.csv' THEN 'csv' WHEN '.json' THEN 'json' ELSE 'unsupported' END AS route
FROM landing_files
"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that are byte-for-byte duplicates of an earlier file."""
    return catalog.find_duplicate_files(load(spark, data_dir, "landing_files"))


RESENT_FILES_SQL = """
WITH contents AS (SELECT file_name, arrived_at, hex(file_bytes) AS content FROM landing_files)
SELECT file_name, first_value(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS original_file,
    length(content) // 2 AS size_bytes, count(*) OVER (PARTITION BY content) AS set_size
FROM contents WHERE content <> '' QUALIFY file_name <> original_file
"""


def read_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cells from the readable CSV landing files."""
    return scans.csv_cells(load(spark, data_dir, "landing_files"))


def read_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all top-level fields from the readable JSON landing files."""
    return scans.json_fields(load(spark, data_dir, "landing_files"))


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files with the four-column order schema, matching columns by position."""
    return scans.scan_csv_typed(load(spark, data_dir, "landing_files"))


def scan_json_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read JSON files in all three layouts with the four-column order schema, matching fields by exact name."""
    return scans.scan_json_typed(load(spark, data_dir, "landing_files"))


def scan_csv_sniffed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files, truncating records with too many fields. Headerless files use the four-column layout."""
    return scans.scan_csv_sniffed(
        load(spark, data_dir, "landing_files"), NARROW_COLUMNS, layout=NARROW_COLUMNS
    )


def scan_csv_skip_ragged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files, skipping records with too many fields. Headerless files use the six-column layout."""
    columns = [
        *SIX_COLUMN_LAYOUT[:3],
        "product_name",
        *SIX_COLUMN_LAYOUT[3:],
        "extra_col_1",
    ]
    return scans.scan_csv_sniffed(
        load(spark, data_dir, "landing_files"), columns, skip_long=True
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file from all of its values."""
    return catalog.infer_csv_types(load(spark, data_dir, "landing_files"))


def header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record of each CSV file and whether it is detected as a header."""
    return catalog.header_catalog(load(spark, data_dir, "landing_files"))


def resolve_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the order ID, date and revenue columns of each landing file."""
    return roles.infer_column_roles(load(spark, data_dir, "landing_files"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged Bronze schema, showing when and how often each column appeared."""
    return ingest.detect_schema_drift(load(spark, data_dir, "landing_files"))


def live_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the usable landing files, with canonical column names."""
    return ingest.bronze(load(spark, data_dir, "landing_files"), AS_OF).select(
        *ARRIVAL_ORDER_COLUMNS, *ingest.BRONZE_COLUMNS
    )


def bronze_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-null value in source columns outside the Bronze schema."""
    bronze_df = ingest.bronze(load(spark, data_dir, "landing_files"), AS_OF)
    fields_df = bronze_df.select(
        *ARRIVAL_ORDER_COLUMNS,
        explode_outer("extra_columns").alias("column_name", "value")
    )
    return fields_df.filter(col("value").isNotNull())


def live_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate live Bronze by order ID and date, keeping the first record to arrive."""
    bronze_df = live_bronze(spark, data_dir)
    return ingest.build_live_silver(bronze_df, AS_OF).select(*bronze_df.columns)


def live_file_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing files that permissive ingestion rejects, with one issue code per file."""
    return ingest.file_issues(load(spark, data_dir, "landing_files"))


def explain_file_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report for senders explaining why each rejected file could not be ingested."""
    output_path = new_work_folder_path(spark, "file-issues")
    overwrite_table(
        ingest.explain_failures(load(spark, data_dir, "landing_files")), output_path
    )
    return read_table(spark, output_path)


def gold_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order counts and ID lists directly from the landing files."""
    return build_gold_from_files(load(spark, data_dir, "landing_files"))


def landing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of landing files, raw and unique records, removed duplicates and orders."""
    return reconciliation.landing_summary(load(spark, data_dir, "landing_files"))


def generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a duplicate-heavy feed the size of ``narrow_orders``, write it as JSON files and read it back."""
    output_path = new_work_folder_path(spark, "generated-drops")
    orders_df = generator.generate_orders(
        spark, load(spark, data_dir, "narrow_orders").count()
    )
    generator.write_landing_files(orders_df, output_path)
    return spark.read.schema(orders_df.schema).json(output_path)
