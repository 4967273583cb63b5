"""Incrementally update Validated, Quarantine, Silver and Gold from a stream of order rows.

None of these streams has a watermark: orders arrive months late, and a watermark would drop them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from lakegate.columns import ARRIVAL_ORDER_COLUMNS, REQUIRED_COLUMNS
from lakegate.operators.cleaning import add_processing_timestamp, coerce_to_timestamp
from lakegate.operators.validation import split
from lakegate.plans.daily_gold import IncrementalGold
from lakegate.session import run_concurrently
from lakegate.storage.batches import BatchTable
from lakegate.streaming.runner import (
    KEY_TOTAL,
    get_increased_maxima,
    start,
    with_running_totals,
)


def layer(spark: SparkSession, output: str, name: str) -> BatchTable:
    """Return a stream's ``validated``, ``quarantine`` or ``silver`` table under ``output``."""
    return BatchTable(spark, f"{output}/{name}")


def stream_split(
    rows: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each row exactly once, either to Validated or to Quarantine with its rejection reason."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        validated_df, quarantine_df = split(batch_df)
        run_concurrently(
            spark,
            lambda: layer(spark, output, "validated").write_once(
                validated_df, batch_id
            ),
            lambda: layer(spark, output, "quarantine").write_once(
                quarantine_df, batch_id
            ),
        )

    return start(rows, process_batch, f"{output}/checkpoints/split", every)


def stream_silver(
    rows: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate by order ID and date into Silver, keeping each key's earliest arrival in its first micro-batch.

    ``dropDuplicates`` would shuffle all duplicates of a key to one task and could keep a different row on retry.
    """
    payload_columns = [
        name
        for name in rows.columns
        if name not in (*REQUIRED_COLUMNS, *ARRIVAL_ORDER_COLUMNS)
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_data_row = isnull(KEY_TOTAL)
        deduplicated_df = batch_df.groupBy(*REQUIRED_COLUMNS).agg(
            F.min(
                when(is_data_row, struct(*ARRIVAL_ORDER_COLUMNS, *payload_columns))
            ).alias("first"),
            (F.max(KEY_TOTAL) == count_if(is_data_row)).alias("is_new"),
        )
        new_df = (
            deduplicated_df.filter("is_new")
            .select(*REQUIRED_COLUMNS, "first.*")
            .select(*rows.columns)
        )
        layer(batch_df.sparkSession, output, "silver").write_once(
            add_processing_timestamp(new_df, "processing_timestamp"), batch_id
        )

    return start(
        with_running_totals(rows, REQUIRED_COLUMNS),
        process_batch,
        f"{output}/checkpoints/silver",
        every,
        "update",
    )


def stream_gold(
    rows: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Update ``IncrementalGold``, moving each amended order from its previous date to its new one.

    Each order's latest timestamp is kept in the state store, so a micro-batch never rereads earlier batches' orders.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        IncrementalGold(batch_df.sparkSession, output).apply_moves(batch_df, batch_id)

    order_times = rows.select(
        "order_id", coerce_to_timestamp(rows, "order_date").alias("order_time")
    )
    order_updates = get_increased_maxima(
        order_times, ["order_id"], "order_time", "previous_time"
    )
    return start(
        order_updates, process_batch, f"{output}/checkpoints/gold", every, "update"
    )
