"""End-to-end medallion pipeline: write Bronze, quarantine invalid rows, deduplicate into Silver, build Gold and audit.

Every layer is derived from the input and overwritten, so an interrupted run can safely be rerun.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from lakegate.functions.dates import utc_now
from lakegate.operators.cleaning import add_lineage, add_processing_timestamp
from lakegate.operators.dedup import keep_first
from lakegate.operators.gold import build_gold_table
from lakegate.operators.validation import split
from lakegate.quality.report import write_report
from lakegate.quality.stored import SharedScan, audit_layers
from lakegate.session import run_concurrently
from lakegate.storage.tables import Warehouse
from lakegate.storage.workspace import materialize

REPORT_NAME = "quality_report.json"


class AuditResult(NamedTuple):
    """Quality check results and the report generated from them."""

    checks: DataFrame
    report: dict


def silver_rows(validated: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the first valid row for each order, with a processing timestamp."""
    return add_processing_timestamp(
        keep_first(validated, ["order_id"]), "processing_timestamp", as_of
    )


def write_validated_and_quarantine(
    bronze_df: DataFrame, warehouse: Warehouse, scan: SharedScan | None = None
) -> None:
    """Overwrite Validated with rows that pass order validation and Quarantine with rows that fail."""
    validated_df, quarantine_df = split(bronze_df)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(
            "validated", scan.written(validated_df) if scan else validated_df
        ),
        lambda: warehouse.overwrite("quarantine", quarantine_df),
    )


def write_gold(warehouse: Warehouse, *, list_ids: bool = True) -> None:
    """Rebuild Gold from Silver. ID lists are materialized first, so an oversized list leaves existing Gold intact."""
    gold_df = build_gold_table(warehouse.read("silver"), list_ids=list_ids)
    warehouse.overwrite("gold", materialize(gold_df) if list_ids else gold_df)


def write_layers(
    source_df: DataFrame | None,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    *,
    list_ids: bool = True,
    scan: SharedScan | None = None,
) -> None:
    """Overwrite Bronze with ``source_df`` unless it is None, then rebuild the downstream layers from stored Bronze.

    If ``scan`` is given, audit metrics for the stored Validated table are collected while building Silver.
    """
    as_of = as_of or utc_now()
    if source_df is not None:
        warehouse.overwrite("bronze", add_lineage(source_df, as_of))
    write_validated_and_quarantine(warehouse.read("bronze"), warehouse, scan)
    validated_df = warehouse.read("validated")
    to_silver = partial(silver_rows, as_of=as_of)
    warehouse.overwrite(
        "silver",
        scan.deduplicated(validated_df, to_silver) if scan else to_silver(validated_df),
    )
    write_gold(warehouse, list_ids=list_ids)


def run_audit(
    spark: SparkSession,
    paths: Mapping[str, str],
    report_path: str,
    as_of: datetime | None = None,
    *,
    gating: Sequence[str] | None = None,
    table_format: str = "parquet",
    counted: Mapping[str, Row | None] | None = None,
) -> AuditResult:
    """Audit the layers at ``paths`` and write the report. Only ``gating`` layers (default: all) can fail the audit."""
    checks_df = audit_layers(
        spark, paths, as_of, table_format=table_format, counted=counted
    )
    return AuditResult(
        checks_df,
        write_report(checks_df, report_path, as_of=as_of, gating=gating, paths=paths),
    )


def run_medallion(
    source_df: DataFrame | None,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    *,
    gating: Sequence[str] | None = None,
    list_ids: bool = True,
) -> AuditResult:
    """Write and audit all five layers, then save the quality report in the warehouse."""
    as_of = as_of or utc_now()
    scan = SharedScan("validated", as_of)
    write_layers(source_df, warehouse, as_of, list_ids=list_ids, scan=scan)
    paths = warehouse.layer_paths()
    report_path = warehouse.path(REPORT_NAME)
    options = {
        "gating": gating,
        "table_format": warehouse.table_format,
        "counted": {"validated": scan.counts()},
    }
    return run_audit(warehouse.spark, paths, report_path, as_of, **options)
