"""Append loads to Silver and Quarantine idempotently, so that a load interrupted at any point can be rerun."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakegate.columns import ARRIVAL_ORDER_COLUMNS, REQUIRED_COLUMNS
from lakegate.operators.cleaning import fill_constants, add_processing_timestamp
from lakegate.operators.dedup import keep_first
from lakegate.operators.gates import filter_accepted_rows, check_file_quality
from lakegate.operators.incremental import filter_new_rows
from lakegate.operators.validation import build_not_null_rules, split
from lakegate.session import run_concurrently
from lakegate.storage.batches import BatchTable
from lakegate.storage.tables import overwrite_table
from lakegate.storage.workspace import materialize

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadRules:
    """Required columns, deduplication keys and ordering, and defaults for missing values in other columns."""

    required: Sequence[str] = REQUIRED_COLUMNS
    keys: Sequence[str] = ("order_id",)
    order: Sequence[str] = ARRIVAL_ORDER_COLUMNS
    fills: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class SilverStore:
    """An append-only Silver table with one row per key, and its associated Quarantine table."""

    spark: SparkSession
    root: str
    rules: LoadRules = field(default_factory=LoadRules)
    table_format: str = "parquet"

    @property
    def silver(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.root}/silver", table_format=self.table_format
        )

    @property
    def quarantine(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.root}/quarantine", table_format=self.table_format
        )

    def append(
        self, df: DataFrame, load_no: int, as_of: datetime | None = None
    ) -> None:
        """Append a numbered load, unless both tables already contain it."""
        if load_no in self.silver.batches() and load_no in self.quarantine.batches():
            _log.warning(
                "Load %d is in %s already; its rows are not read again",
                load_no,
                self.root,
            )
        else:
            self.write(df, load_no, as_of)
            self.tidy(load_no)

    def tidy(self, load_no: int) -> None:
        """Periodically compact the batches up to the completed load ``load_no``."""
        self.silver.tidy(load_no, cluster_by=self.rules.keys)
        self.quarantine.tidy(load_no)

    def write(self, df: DataFrame, load_no: int, as_of: datetime | None = None) -> None:
        """Quarantine incomplete rows and insert one row per key absent from other loads, replacing any prior attempt."""
        rules = self.rules
        valid_df, rejected_df = split(df, build_not_null_rules(rules.required))

        def write_silver() -> None:
            deduplicated_df = keep_first(valid_df, rules.keys, rules.order)
            new_df = filter_new_rows(
                deduplicated_df, self.silver.read_others(load_no), rules.keys
            )
            self.silver.write(
                add_processing_timestamp(
                    fill_constants(new_df, rules.fills), "processing_timestamp", as_of
                ),
                load_no,
            )

        run_concurrently(
            self.spark,
            write_silver,
            lambda: self.quarantine.write(rejected_df, load_no),
        )


def load_accepted_files(df: DataFrame, output_path: str) -> DataFrame:
    """Run quality checks per source file, write the rows from accepted files, and return the check results."""
    check_results_df = materialize(check_file_quality(df))
    overwrite_table(
        filter_accepted_rows(df, check_results_df, stored=True).select(*df.columns),
        output_path,
    )
    return check_results_df
