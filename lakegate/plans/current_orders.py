"""A table of each order's current version, maintained by upserting new loads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from lakegate.operators.dedup import keep_latest, get_latest_orders
from lakegate.operators.incremental import filter_new_or_updated_rows
from lakegate.operators.skew import broadcast_if_small
from lakegate.storage.batches import BATCH_COLUMN, BatchTable

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class CurrentOrders:
    """A merge-on-read table: the first batch is the base snapshot, and later batches hold only changed rows.

    A merge's write volume is therefore proportional to its load, and an interrupted merge leaves the table intact.
    """

    spark: SparkSession
    path: str

    @property
    def _table(self) -> BatchTable:
        return BatchTable(self.spark, self.path)

    def merge(self, df: DataFrame) -> None:
        """Upsert orders, updating only those with a strictly later version. Rows need an ID and a parseable date."""
        batch_no = self._table.next_batch()
        incoming_df = get_latest_orders(df.filter(col("order_id").isNotNull()))
        changes_df = filter_new_or_updated_rows(
            incoming_df, self._table.read_others(batch_no), ["order_id"], "order_time"
        )
        action = when(isnull("previous_time"), INSERTED).otherwise(UPDATED)
        self._table.write(
            changes_df.withColumn("merge_action", action).drop("previous_time"),
            batch_no,
        )

    def read(self) -> DataFrame:
        """Return the current row for each order, with the outcome of the latest merge in ``merge_action``."""
        batches = self._table.batches()
        current_df = self._table.read(batches[:1])
        if batches[1:]:
            changes_df = self._table.read(batches[1:])
            unchanged_df = current_df.join(
                broadcast_if_small(changes_df.select("order_id")),
                "order_id",
                "left_anti",
            )
            current_df = unchanged_df.unionByName(
                keep_latest(changes_df, ["order_id"], "order_time")
            )
        action = when(col(BATCH_COLUMN) == batches[-1], col("merge_action")).otherwise(
            UNCHANGED
        )
        return current_df.withColumn("merge_action", action).drop(BATCH_COLUMN)

    def compact(self, path: str) -> "CurrentOrders":
        """Write the current snapshot to a new table at ``path``. Use once many change batches have accumulated."""
        compacted = CurrentOrders(self.spark, path)
        if compacted._table.batches():
            raise FileExistsError(f"{path} holds a table already")
        compacted._table.write(self.read(), 1)
        return compacted
