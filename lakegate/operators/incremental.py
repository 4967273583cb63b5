"""Compare an incoming batch with a much larger target table. Assumes few rows per key; key matching is null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

from lakegate.columns import FILE_METADATA_COLUMNS
from lakegate.functions.dates import timestamp_literal
from lakegate.operators.skew import broadcast_if_small, fits_broadcast
from lakegate.sources.landing import with_sizes
from lakegate.storage.workspace import materialize

_KEY = "_key"


def _prepare_join_inputs(
    batch_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a null-safe join key to both sides. Broadcast a small batch to prefilter the target, avoiding its shuffle."""
    batch_df = materialize(batch_df).withColumn(_KEY, struct(*keys))
    target_df = target_df.withColumn(_KEY, struct(*keys))
    if fits_broadcast(batch_df.select(*keys)):
        target_df = target_df.join(broadcast(batch_df.select(_KEY)), _KEY, "left_semi")
    return batch_df, target_df


def filter_new_rows(
    batch_df: DataFrame, target_df: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target table."""
    if target_df is None:
        return batch_df
    batch_df, target_df = _prepare_join_inputs(batch_df, target_df, keys)
    return batch_df.join(target_df.select(_KEY), _KEY, "left_anti").drop(_KEY)


def filter_new_or_updated_rows(
    batch_df: DataFrame,
    target_df: DataFrame | None,
    keys: Sequence[str],
    time_column: str,
) -> DataFrame:
    """Return batch rows that are new or later than their key's latest target timestamp, added as ``previous_time``."""
    if target_df is None:
        return batch_df.withColumn("previous_time", lit(None).cast("timestamp_ntz"))
    batch_df, target_df = _prepare_join_inputs(batch_df, target_df, keys)
    previous_time = col("previous_time")
    joined_df = batch_df.join(
        target_df.groupBy(_KEY).agg(F.max(time_column).alias("previous_time")),
        _KEY,
        "left",
    )
    return joined_df.filter(
        previous_time.isNull() | (col(time_column) > previous_time)
    ).drop(_KEY)


def find_unprocessed_files(
    files_df: DataFrame, ledger_df: DataFrame | None
) -> DataFrame | None:
    """Return the files that are not in the ledger, or None if it lists them all.

    Files are matched on ``FILE_METADATA_COLUMNS``, so a new file that reuses a name counts as unprocessed. Metadata is
    compared first, so selecting a few new files does not shuffle file contents, and the ledger is read only from the
    earliest arrival time among the input files.
    """
    if ledger_df is None:
        return files_df
    files_df = with_sizes(files_df)
    metadata_df = materialize(files_df.select(*FILE_METADATA_COLUMNS))
    recent_ledger_df = ledger_df.filter(
        col("arrived_at")
        >= timestamp_literal(metadata_df.select(F.min("arrived_at")).first()[0])
    )
    unprocessed_df = materialize(
        filter_new_rows(metadata_df, recent_ledger_df, FILE_METADATA_COLUMNS)
    )
    if unprocessed_df.isEmpty():
        return None
    return files_df.join(
        broadcast_if_small(unprocessed_df), list(FILE_METADATA_COLUMNS), "left_semi"
    )
