"""Reprocess rows quarantined for invalid dates using additional date formats."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from lakegate.columns import ARRIVAL_ORDER_COLUMNS
from lakegate.functions.dates import parse_us_date
from lakegate.operators.cleaning import add_processing_timestamp
from lakegate.operators.dedup import keep_first
from lakegate.operators.incremental import filter_new_rows
from lakegate.operators.validation import (
    INVALID_DATE,
    REASON_COLUMN,
    with_rejection_reason,
)
from lakegate.session import run_concurrently
from lakegate.storage.batches import BATCH_COLUMN, BatchTable
from lakegate.storage.tables import Warehouse

RELEASED, DUPLICATE = "released", "duplicate"

_REPLAY_COLUMNS = ("repaired_date", "outcome")

_log = logging.getLogger(__name__)


def revalidate_quarantine(quarantine_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Add ``repaired_date`` and ``outcome`` to rows quarantined for invalid dates; both are null for other rows.

    The outcome is a new rejection reason, ``released`` for the first valid row of an order not yet in Silver, or
    ``duplicate``.
    """
    is_retryable = col(REASON_COLUMN) == INVALID_DATE
    repaired_df = quarantine_df.withColumn(
        "repaired_date",
        when(is_retryable, parse_us_date(col("order_date")).cast("string")),
    )
    revalidated_df = with_rejection_reason(
        repaired_df.withColumns(
            {"stored": struct("*"), "order_date": col("repaired_date")}
        )
    )
    valid_df = revalidated_df.filter(isnull(REASON_COLUMN)).select(
        "order_id", *ARRIVAL_ORDER_COLUMNS
    )
    released_df = filter_new_rows(
        keep_first(valid_df, ["order_id"]), silver_df, ["order_id"]
    )
    outcome = coalesce(REASON_COLUMN, "release", lit(DUPLICATE))
    return revalidated_df.join(
        released_df.select(*ARRIVAL_ORDER_COLUMNS, lit(RELEASED).alias("release")),
        list(ARRIVAL_ORDER_COLUMNS),
        "left",
    ).select(
        "stored.*",
        when(col("stored")[REASON_COLUMN] == INVALID_DATE, outcome).alias("outcome"),
    )


def replay_quarantine(warehouse: Warehouse, as_of: datetime | None = None) -> DataFrame:
    """Move repaired rows to Silver, keep invalid rows quarantined with updated reasons and return the retried rows.

    Quarantine is both source and target, so revalidated rows are staged first. A replay interrupted after staging
    resumes from that copy. It is stored in a hidden directory under Silver, so the next full run removes it.
    """
    spark = warehouse.spark
    replay_table = BatchTable(spark, warehouse.path("silver/_replays"))
    unfinished_batches = replay_table.unfinished()
    batch_no = (
        unfinished_batches[0] if unfinished_batches else replay_table.next_batch()
    )
    silver_df = warehouse.read("silver")
    if unfinished_batches:
        _log.warning("Finishing the stopped replay %d of %s", batch_no, warehouse.root)
    else:
        replay_table.write(
            revalidate_quarantine(warehouse.read("quarantine"), silver_df), batch_no
        )

    revalidated_df = replay_table.read([batch_no]).drop(BATCH_COLUMN)
    outcome = col("outcome")
    repaired_df = revalidated_df.withColumn(
        "order_date", coalesce("repaired_date", "order_date")
    )
    released_df = add_processing_timestamp(
        repaired_df.filter(outcome == RELEASED), "processing_timestamp", as_of
    ).select(*silver_df.columns)
    if unfinished_batches:
        released_df = filter_new_rows(released_df, silver_df, ["order_id"])
    quarantine_df = repaired_df.filter(
        outcome.isNull() | ~outcome.isin(RELEASED, DUPLICATE)
    )
    quarantine_df = quarantine_df.withColumn(
        REASON_COLUMN, coalesce(outcome, REASON_COLUMN)
    ).drop(*_REPLAY_COLUMNS)
    run_concurrently(
        spark,
        lambda: warehouse.append("silver", released_df),
        lambda: warehouse.overwrite("quarantine", quarantine_df),
    )
    replay_table.finish(batch_no)
    return revalidated_df.filter(outcome.isNotNull())
