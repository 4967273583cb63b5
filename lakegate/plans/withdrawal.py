"""Roll back a bad load from the stored layers and restore the order versions it superseded.

Plain tables do not support in-place updates. Validated is rebuilt from Bronze first and then contains most of the new
Bronze, so only the rejected rows and the new Silver are staged. The other layers are overwritten from these three.
Staged data is stored in a hidden directory under Validated, so the next full run removes it. A withdrawal interrupted
after staging is completed by the next one; one interrupted earlier has only modified Validated and must be rerun.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, lit

from lakegate.operators.skew import arrival_salt, fits_broadcast, lookup_join
from lakegate.operators.validation import REASON_COLUMN, split, with_rejection_reason
from lakegate.plans.medallion import silver_rows, write_gold
from lakegate.session import run_concurrently
from lakegate.storage import files
from lakegate.storage.tables import Warehouse
from lakegate.storage.workspace import materialize

WITHDRAWN, RESTORED = "withdrawn", "restored"

_STAGED, _PUBLISHED = "staged", "published"
_AFFECTED_COLUMN = "_lost"

_log = logging.getLogger(__name__)


def _get_staging_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.path("validated/_withdrawal"))


def _get_rejected_and_candidate_rows(
    remaining_df: DataFrame, withdrawn_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return rejected rows with their reason, plus valid rows (null reason) for orders withdrawn from Silver."""
    checked_df = with_rejection_reason(remaining_df)
    withdrawn_ids_df = withdrawn_df.select("order_id")
    if fits_broadcast(withdrawn_ids_df):
        return checked_df.filter(
            isnotnull(REASON_COLUMN) | col("order_id").isin(broadcast(withdrawn_ids_df))
        )
    # Only orders with another valid row can be restored. Finding them by ID alone can avoid shuffling full rows.
    restorable_ids_df = (
        warehouse.read("validated")
        .select("order_id")
        .distinct()
        .join(withdrawn_ids_df, "order_id", "left_semi")
    )
    flagged_df = lookup_join(
        checked_df,
        restorable_ids_df.withColumn(_AFFECTED_COLUMN, lit(True)),
        ["order_id"],
        arrival_salt(),
    )
    return flagged_df.filter(isnotnull(REASON_COLUMN) | col(_AFFECTED_COLUMN)).select(
        checked_df.columns
    )


def _publish(warehouse: Warehouse, staged_df: DataFrame, list_ids: bool) -> None:
    spark = warehouse.spark
    staging = _get_staging_warehouse(warehouse)
    quarantine_df = staged_df.filter(isnotnull(REASON_COLUMN))
    if files.exists(spark, staging.path("bronze")):
        bronze_df = staging.read("bronze")
    else:
        bronze_df = warehouse.read("validated").unionByName(
            quarantine_df.drop(REASON_COLUMN)
        )

    def write_silver_and_gold() -> None:
        warehouse.overwrite("silver", staging.read("silver"))
        write_gold(warehouse, list_ids=list_ids)

    run_concurrently(
        spark,
        lambda: warehouse.overwrite("bronze", bronze_df),
        lambda: warehouse.overwrite("quarantine", quarantine_df),
        write_silver_and_gold,
    )
    files.write_text(spark, staging.path("state"), _PUBLISHED)
    files.remove_own(spark, staging.root)


def withdraw_files(
    warehouse: Warehouse,
    files_df: DataFrame,
    as_of: datetime | None = None,
    *,
    list_ids: bool = True
) -> DataFrame:
    """Update the layers to match a full run that excludes every ``source_file`` in ``files_df``.

    Only orders whose Silver row is removed are deduplicated again. Returns the removed and added Silver rows,
    with ``change`` set to ``withdrawn`` or ``restored``. The operation is idempotent.
    """
    spark = warehouse.spark
    staging = _get_staging_warehouse(warehouse)
    files_df = materialize(files_df.select("source_file").distinct())
    if (
        files.exists(spark, staging.path("state"))
        and files.read_text(spark, staging.path("state")) == _STAGED
    ):
        _log.warning("Finishing a stopped withdrawal from %s", warehouse.root)
        _publish(warehouse, staging.read("set_aside"), list_ids)

    def filter_by_source_file(df: DataFrame, join_type: str) -> DataFrame:
        return lookup_join(
            df, files_df, ["source_file"], arrival_salt(), join_type, stored=True
        ).select(df.columns)

    remaining_df = filter_by_source_file(warehouse.read("bronze"), "left_anti")
    silver_df = warehouse.read("silver")
    withdrawn_df = materialize(filter_by_source_file(silver_df, "left_semi"))
    warehouse.overwrite("validated", split(remaining_df)[0])

    files.register_owned_folder(spark, staging.root)
    if REASON_COLUMN in map(str.lower, remaining_df.columns):
        # split() overwrites an existing reason column, so Bronze cannot be rebuilt from Validated and Quarantine.
        staging.overwrite("bronze", remaining_df)
    staging.overwrite(
        "set_aside",
        _get_rejected_and_candidate_rows(remaining_df, withdrawn_df, warehouse),
    )
    staged_df = staging.read("set_aside")
    restored_df = materialize(
        silver_rows(staged_df.filter(isnull(REASON_COLUMN)).drop(REASON_COLUMN), as_of)
    )
    staging.overwrite(
        "silver", filter_by_source_file(silver_df, "left_anti").unionByName(restored_df)
    )
    files.write_text(spark, staging.path("state"), _STAGED)
    _publish(warehouse, staged_df, list_ids)
    return withdrawn_df.withColumn("change", lit(WITHDRAWN)).unionByName(
        restored_df.withColumn("change", lit(RESTORED))
    )
