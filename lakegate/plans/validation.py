"""Scheduled job that validates landing files, loads Silver and Quarantine, and records each file in a ledger.

Landing files are never moved. The ledger identifies processed files by name, arrival time and size, so a new file that
reuses a name is still processed. Inaccessible files are recorded with that reason and retried. Each run stages its
parsed rows first and writes the ledger last. If it is interrupted in between, the next run resumes from the staged
rows with the same batch number, overwriting any partial output.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from lakegate.columns import FILE_METADATA_COLUMNS, NARROW_COLUMNS
from lakegate.functions.dates import day_literal, run_day
from lakegate.functions.numbers import sum_or_zero
from lakegate.monitoring.status_log import StatusLog
from lakegate.operators.gates import (
    MAX_RATIO,
    PROCESSED,
    REJECTED,
    SOURCE_FILE_COLUMNS,
    filter_accepted_rows,
    classify_files,
    read_orders,
)
from lakegate.operators.incremental import find_unprocessed_files
from lakegate.plans.loads import LoadRules, SilverStore
from lakegate.sources.blocks import INACCESSIBLE
from lakegate.sources.landing import UNSUPPORTED, list_folder
from lakegate.storage.batches import BATCH_COLUMN, BatchTable
from lakegate.storage.workspace import materialize

DAILY_SCHEDULE = "daily_validation"

_VALIDATION_RESULT_COLUMNS = (
    "disposition",
    "reason",
    "row_count",
    "dup_ratio",
    "null_ratio",
    "quarantined_rows",
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationJob:
    """Validation job that manages its tables under ``output``. Run only one instance per output directory at a time."""

    spark: SparkSession
    output: str
    limit: float = MAX_RATIO
    table_format: str = "parquet"

    @property
    def _store(self) -> SilverStore:
        rules = LoadRules(order=("arrived_at", "source_file", "size_bytes", "row_seq"))
        return SilverStore(self.spark, self.output, rules, self.table_format)

    @property
    def _ledger(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.output}/ledger")

    @property
    def status_log(self) -> StatusLog:
        return StatusLog(self.spark, f"{self.output}/status")

    @property
    def _staged(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.output}/staged")

    def _pending(self, files: DataFrame) -> DataFrame | None:
        ledger_df = self._ledger.read_others(self._ledger.next_batch())
        processed_df = (
            None
            if ledger_df is None
            else ledger_df.filter(~col("reason").eqNullSafe(INACCESSIBLE))
        )
        return find_unprocessed_files(files, processed_df)

    def run(self, files: DataFrame, as_of: datetime | None = None) -> None:
        """Resume any interrupted run, then process files not yet in the ledger. Each file is parsed once."""
        if (batch_no := self._ledger.next_batch()) in self._staged.batches():
            self._store_batch(batch_no, as_of)
            batch_no += 1
        if (pending_df := self._pending(files)) is None:
            _log.debug("No new files for %s", self.output)
            return
        self._staged.write(read_orders(pending_df), batch_no)
        self._store_batch(batch_no, as_of)

    def _store_batch(self, batch_no: int, as_of: datetime | None) -> None:
        """Validate the staged files, append rows from the accepted files, then commit the batch to the ledger."""
        orders_df = self._staged.read([batch_no])
        store = self._store
        run_day_col = run_day(col("arrived_at")).alias("run_day")
        file_results_df = materialize(classify_files(orders_df, self.limit))
        records_df = orders_df.filter(col("row_seq") > 0).select(
            *NARROW_COLUMNS, *SOURCE_FILE_COLUMNS, "row_seq", run_day_col
        )
        store.write(
            filter_accepted_rows(records_df, file_results_df, stored=True),
            batch_no,
            as_of,
        )
        entries_df = file_results_df.withColumnRenamed(
            "source_file", "file_name"
        ).select(*FILE_METADATA_COLUMNS, *_VALIDATION_RESULT_COLUMNS, run_day_col)
        self._ledger.write(entries_df, batch_no)
        self._staged.remove_own(batch_no)
        _log.info("Finished validation batch %d in %s", batch_no, self.output)
        store.tidy(batch_no)
        self._ledger.tidy(batch_no, cluster_by=["arrived_at"])

    def run_folder(self, landing: str, as_of: datetime | None = None) -> None:
        """List a landing directory and process its new files."""
        self.run(list_folder(self.spark, landing), as_of)

    def catch_up(
        self,
        files: DataFrame,
        through: date | None = None,
        as_of: datetime | None = None,
        *,
        days_per_batch: int | None = None,
    ) -> None:
        """Backfill daily runs up to and including ``through`` (default: all days with files) and log the status.

        All days are processed in one batch by default. Each order is loaded into Silver from its earliest run day,
        as in sequential runs. For a large backlog, ``days_per_batch`` limits the work lost on failure.
        """
        run_day_col = run_day(col("arrived_at"))
        eligible_df = (
            files.filter(run_day_col <= day_literal(through)) if through else files
        )
        with self.status_log.attempt(
            DAILY_SCHEDULE, f"catch_up__{through or 'all'}", "validate_landing"
        ):
            if (
                days_per_batch
                and (pending_df := self._pending(eligible_df)) is not None
            ):
                pending_days = sorted(
                    row[0]
                    for row in pending_df.select(run_day_col).distinct().collect()
                )
                for next_batch_start in pending_days[days_per_batch::days_per_batch]:
                    self.run(
                        eligible_df.filter(run_day_col < day_literal(next_batch_start)),
                        as_of,
                    )
            self.run(eligible_df, as_of)

    def ledger(self) -> DataFrame:
        """Return one row per recorded file delivery, with its disposition and validation metrics."""
        return self._ledger.read()

    def silver(self) -> DataFrame:
        """Return one row per order from committed batches."""
        return self._store.silver.read(self._ledger.batches())

    def quarantine(self) -> DataFrame:
        """Return rows missing a required field from accepted files in committed batches."""
        return self._store.quarantine.read(self._ledger.batches())

    def deliveries(self) -> DataFrame:
        """Return the ledger with ``new_orders``, the number of orders each file delivery added to Silver."""
        order_counts_df = (
            self.silver()
            .groupBy(*SOURCE_FILE_COLUMNS, BATCH_COLUMN)
            .count()
            .toDF(*FILE_METADATA_COLUMNS, BATCH_COLUMN, "new_orders")
        )
        return (
            self.ledger()
            .join(order_counts_df, [*FILE_METADATA_COLUMNS, BATCH_COLUMN], "left")
            .fillna(0, ["new_orders"])
        )

    def daily_runs(self) -> DataFrame:
        """Return file counts by disposition and quarantined, appended and duplicate row counts for each run day."""
        disposition = col("disposition")
        valid_row_count = when(
            disposition == PROCESSED, col("row_count") - col("quarantined_rows")
        )
        daily_stats_df = (
            self.ledger()
            .groupBy("run_day")
            .agg(
                *(
                    count_if(disposition == name).alias(f"{name}_files")
                    for name in (PROCESSED, REJECTED, UNSUPPORTED)
                ),
                F.sum("quarantined_rows").alias("quarantined_rows"),
                sum_or_zero(valid_row_count).alias("passed_rows"),
            )
        )
        return (
            daily_stats_df.join(
                self.silver().groupBy("run_day").agg(count("*").alias("appended_rows")),
                "run_day",
                "left",
            )
            .fillna(0, ["appended_rows"])
            .withColumn("duplicate_rows", col("passed_rows") - col("appended_rows"))
            .drop("passed_rows")
        )
