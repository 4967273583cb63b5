"""Jobs that read directly from a live landing folder of mixed files, accepting every usable file."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakegate.operators import ingest
from lakegate.operators.gold import count_daily_orders, aggregate_daily_orders
from lakegate.operators.incremental import find_unprocessed_files
from lakegate.operators.roles import preaggregate_orders, latest_times
from lakegate.quality.issues import issue_log, with_messages
from lakegate.quality.live import run_live_checks, with_duplicate_samples
from lakegate.quality.report import write_report
from lakegate.session import run_concurrently
from lakegate.sources.blocks import read_blocks
from lakegate.sources.landing import list_folder
from lakegate.storage.batches import BatchTable
from lakegate.storage.tables import Warehouse
from lakegate.storage.workspace import materialize


def _get_file_failures(files_df: DataFrame) -> DataFrame:
    failed_files_df = files_df.filter(col("issue_code").isNotNull()).withColumnRenamed(
        "file_name", "source_file"
    )
    return failed_files_df.withColumn("reason", ingest.issue_reason())


def ingest_folder(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    as_of: datetime | None = None,
    extra_cols: Sequence[str] = (),
) -> Warehouse:
    """Write live ``bronze`` and ``silver``, ``file_issues`` with reasons, and ``issue_log`` under ``output_path``.

    Extra source columns listed in ``extra_cols`` are promoted to top-level columns.
    """
    warehouse = Warehouse(spark, output_path)
    with ingest.parsed_once(list_folder(spark, landing_path), as_of) as (
        records_df,
        files_df,
    ):
        run_concurrently(
            spark,
            lambda: warehouse.overwrite(
                "bronze", ingest.promote_extra_columns(records_df, extra_cols)
            ),
            lambda: warehouse.overwrite("file_issues", _get_file_failures(files_df)),
        )
    bronze_df = warehouse.read("bronze")
    failed_files_df = warehouse.read("file_issues").select(
        "source_file", "issue_code", lit(0).alias("row_seq")
    )
    issues_df = issue_log(
        bronze_df.unionByName(failed_files_df, allowMissingColumns=True), as_of
    )
    run_concurrently(
        spark,
        lambda: warehouse.overwrite(
            "silver", ingest.build_live_silver(bronze_df, as_of)
        ),
        lambda: warehouse.overwrite("issue_log", with_messages(issues_df)),
    )
    return warehouse


def build_gold_from_files(files_df: DataFrame, *, list_ids: bool = True) -> DataFrame:
    """Build live Gold directly from source files, bypassing Silver. Bad files are skipped."""
    orders_df = latest_times(preaggregate_orders(read_blocks(files_df)))
    return (
        aggregate_daily_orders(orders_df) if list_ids else count_daily_orders(orders_df)
    )


def build_gold_from_folder(
    spark: SparkSession, landing_path: str, *, list_ids: bool = True
) -> DataFrame:
    """Run ``build_gold_from_files`` on the files in a landing folder."""
    return build_gold_from_files(list_folder(spark, landing_path), list_ids=list_ids)


def audit_folder(
    spark: SparkSession,
    landing_path: str,
    report_path: str,
    as_of: datetime | None = None,
) -> dict:
    """Run the live quality checks on a landing folder and write a report with per-layer and overall status."""
    bronze_df = materialize(
        ingest.read_bronze_with_issues(list_folder(spark, landing_path))
    )
    return write_report(
        with_duplicate_samples(run_live_checks(bronze_df, as_of), bronze_df),
        report_path,
        as_of=as_of,
    )


@dataclass(frozen=True)
class BronzeJob:
    """Append each delivered file exactly once to a typed Bronze table. The log of files and issues is written last."""

    spark: SparkSession
    output: str

    @property
    def _rows(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.output}/bronze")

    @property
    def _handled(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.output}/ingested_files")

    def run(self, files_df: DataFrame, as_of: datetime | None = None) -> None:
        """Ingest newly delivered files and retry those that previously failed with an access error."""
        batch_no = self._handled.next_batch()
        file_log_df = self._handled.read_others(batch_no)
        processed_df = (
            None
            if file_log_df is None
            else file_log_df.filter(~col("issue_code").eqNullSafe(ingest.ACCESS_ERROR))
        )
        if (pending_df := find_unprocessed_files(files_df, processed_df)) is None:
            return
        with ingest.parsed_once(pending_df, as_of) as (records_df, log_entries_df):
            self._rows.write(ingest.cast_bronze_types(records_df), batch_no)
            self._handled.write(log_entries_df, batch_no)
        self._rows.tidy(batch_no)
        self._handled.tidy(batch_no, cluster_by=["arrived_at"])

    def bronze(self) -> DataFrame:
        """Return the Bronze rows from all completed runs."""
        return self._rows.read(self._handled.batches())

    def file_issues(self) -> DataFrame:
        """Return every file that failed ingestion, with the run's ``batch_no`` and the failure reason."""
        return _get_file_failures(self._handled.read())
