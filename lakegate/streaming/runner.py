"""Shared helpers for starting streaming queries and tracking per-key state across micro-batches."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

KEY_TOTAL = "key_total"

_BATCH_BITS = range(31)


def with_running_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the input rows plus one row per key in each micro-batch, with its running row count in ``KEY_TOTAL``.

    Subtracting a key's rows in the batch from its total gives its previous count. Counts are kept in the state store,
    where a batch accesses only its own keys. Partial aggregation before the shuffle prevents skew from hot keys.
    Run the query in ``update`` mode.
    """
    return df.unionByName(
        df.groupBy(*keys).agg(count("*").alias(KEY_TOTAL)), allowMissingColumns=True
    )


def _batch_id() -> Column:
    """Return a column with each row's micro-batch ID."""

    @arrow_udf("int")
    def get_batch_id(placeholder: pa.Array) -> pa.Array:
        batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
        return pa.repeat(pa.scalar(batch_id, pa.int32()), len(placeholder))

    return get_batch_id.asNondeterministic()(lit(True))


def get_increased_maxima(
    df: DataFrame, keys: Sequence[str], value_col: str, previous_col: str
) -> DataFrame:
    """Emit the new maximum of ``value_col`` for keys where a micro-batch raised it, and the old in ``previous_col``.

    The state store exposes a key only after the update. To recover the old maximum, one maximum is kept per bit of
    the batch ID, over the batches in which that bit is clear. Every earlier batch ID has a clear bit that is set in
    the current ID, so the maxima for the set bits cover exactly the earlier batches. As with ``with_running_totals``,
    a batch accesses only its own keys, rows are partially aggregated before the shuffle, and the query must run in
    ``update`` mode. Null values are ignored.
    """
    is_set = {
        f"_bit_{bit}": col("_batch").bitwiseAND(1 << bit) > 0 for bit in _BATCH_BITS
    }
    bit_maxima = [
        F.max(when(~is_set[name], col(value_col))).alias(name) for name in is_set
    ]
    with_batch_id = df.select(*keys, value_col, _batch_id().alias("_batch"))
    # Spark generates one method for everything after the aggregation, and the JVM won't JIT-compile it above 8,000
    # bytes. To keep it small, make the batch ID non-nullable and avoid recomputing ``previous_max`` in the filter.
    batch_id = coalesce(F.max("_batch"), lit(0))
    state = with_batch_id.groupBy(*keys).agg(
        F.max(value_col).alias(value_col), batch_id.alias("_batch"), *bit_maxima
    )
    is_unchanged = reduce(
        or_, (is_set[name] & col(name).eqNullSafe(col(value_col)) for name in is_set)
    )
    previous_max = greatest(*(when(is_set[name], col(name)) for name in is_set))
    return state.filter(isnotnull(value_col) & ~is_unchanged).select(
        *keys, value_col, previous_max.alias(previous_col)
    )


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``process_batch`` must be idempotent, as a restart may replay a micro-batch.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped; otherwise it processes the
    available data and ends. Keep the checkpoint with the output, on storage that outlives the cluster.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
