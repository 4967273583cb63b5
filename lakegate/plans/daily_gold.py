"""Live Gold, partitioned by month, queried by date range and updated incrementally with each load."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, when

from lakegate.functions.dates import day_literal, month_start, format_timestamp
from lakegate.operators.dedup import keep_latest
from lakegate.operators.gold import in_date_range, order_day, get_latest_order_times
from lakegate.operators.incremental import filter_new_or_updated_rows
from lakegate.storage.batches import BATCH_COLUMN, BatchTable
from lakegate.storage.tables import overwrite_partitions, overwrite_table
from lakegate.storage.workspace import materialize

MONTH_COLUMN = "order_month"

_GOLD_SCHEMA = (
    f"order_day date, total_orders bigint, last_processed string, {MONTH_COLUMN} date"
)
_ORDER_UPDATES_SCHEMA = (
    "order_id string, order_time timestamp_ntz, previous_time timestamp_ntz"
)
_DELTAS_SCHEMA = f"order_time timestamp_ntz, change bigint, {MONTH_COLUMN} date"

_log = logging.getLogger(__name__)


def _rebalance_by_month(rows: DataFrame, time_col: str = "order_day") -> DataFrame:
    return rows.withColumn(MONTH_COLUMN, month_start(col(time_col))).hint(
        "rebalance", MONTH_COLUMN
    )


def write_gold(days: DataFrame, path: str) -> None:
    """Overwrite a Gold table with the output of ``count_daily_orders``."""
    overwrite_table(_rebalance_by_month(days), path, partition_by=[MONTH_COLUMN])


def read_gold(
    spark: SparkSession, path: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Read a date range with partition pruning by month. A single date selects that day; no dates select all days."""
    month_bounds = [day and day.replace(day=1) for day in (start, end)]
    gold_df = spark.read.schema(_GOLD_SCHEMA).parquet(path)
    return gold_df.filter(
        in_date_range(col(MONTH_COLUMN), *month_bounds)
        & in_date_range(col("order_day"), start, end)
    ).drop(MONTH_COLUMN)


@dataclass(frozen=True)
class IncrementalGold:
    """A Gold table maintained incrementally from two state tables, each with one batch per load.

    ``order_moves`` records each order whose timestamp the load advanced, along with its previous timestamp.
    ``time_changes`` holds the net deltas per second, partitioned by month, so its size does not depend on the
    number of orders. Each month is recomputed from its own deltas, so reapplying a completed or interrupted
    load is idempotent.
    """

    spark: SparkSession
    root: str

    @property
    def path(self) -> str:
        return f"{self.root}/gold"

    @property
    def _moves(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/order_moves", _ORDER_UPDATES_SCHEMA)

    @property
    def _changes(self) -> BatchTable:
        return BatchTable(
            self.spark,
            f"{self.root}/time_changes",
            _DELTAS_SCHEMA,
            partition_by=(MONTH_COLUMN,),
        )

    def apply(self, rows: DataFrame, load_no: int) -> None:
        """Apply a numbered load of order rows, rewriting only the month partitions that gain or lose orders.

        An interrupted load must be reapplied before the next one.
        """
        if interrupted_loads := [
            batch_no for batch_no in self._moves.unfinished() if batch_no != load_no
        ]:
            raise RuntimeError(
                f"Load {interrupted_loads[0]} of {self.root} was stopped; apply it again first"
            )
        if set(self._changes.batches()).difference(self._moves.batches()):
            raise RuntimeError(
                f"{self.root} is kept by a stream; deliver the load to that stream"
            )
        self._record(rows, load_no)
        self._publish(load_no)
        self._moves.finish(load_no)
        self._moves.tidy(
            load_no, cluster_by=["order_id"], reduction=_get_latest_updates
        )
        self._changes.tidy(load_no, reduction=_merge_deltas)

    def apply_moves(self, moves: DataFrame, batch_no: int) -> None:
        """Apply a micro-batch from a stream that tracks each updated order's ``order_time`` and ``previous_time``.

        No per-order state is stored or looked up here, so a ``root`` must be maintained by either this method
        or ``apply``, never both.
        """
        if self._moves.batches():
            raise RuntimeError(
                f"{self.root} is kept load by load; give the stream a folder of its own"
            )
        self._changes.write_streamed(
            _rebalance_by_month(_compute_net_deltas(moves), "order_time"), batch_no
        )
        self._publish(batch_no)
        self._changes.tidy(batch_no, reduction=_merge_deltas)

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the stored daily counts for a date range. See ``read_gold``."""
        return read_gold(self.spark, self.path, start, end)

    def _record(self, rows: DataFrame, load_no: int) -> None:
        updates_table = self._moves
        if load_no in updates_table.batches():
            _log.warning(
                "Load %d is in %s already; only its months are counted again",
                load_no,
                self.root,
            )
        else:
            orders_df = get_latest_order_times(
                rows.withColumn("order_id", col("order_id").cast("string"))
            )
            updates_table.write(
                filter_new_or_updated_rows(
                    orders_df,
                    updates_table.read_others(load_no),
                    ["order_id"],
                    "order_time",
                ),
                load_no,
            )
        if load_no not in self._changes.batches():
            self._changes.write(
                _rebalance_by_month(
                    _compute_net_deltas(updates_table.read([load_no])), "order_time"
                ),
                load_no,
            )

    def _publish(self, load_no: int) -> None:
        affected_months = _collect_distinct_months(
            self._changes.read([load_no]), "order_time"
        )
        self._recount(affected_months)
        _log.info(
            "Load %d rewrote %d months of %s", load_no, len(affected_months), self.path
        )

    def _changes_of(self, months: set[date]) -> DataFrame:
        return self._changes.read().filter(
            col(MONTH_COLUMN).isin(list(map(day_literal, months)))
        )

    def _recount(self, months: set[date]) -> None:
        deltas_df = self._changes_of(months)
        # Sum deltas by timestamp, not by day, so that a day's latest timestamp is retracted when its order is updated.
        timestamp_counts_df = (
            deltas_df.groupBy("order_time")
            .agg(F.sum("change").alias("orders"))
            .filter(col("orders") > 0)
        )
        last_processed = format_timestamp(F.max("order_time")).alias("last_processed")
        daily_df = materialize(
            timestamp_counts_df.groupBy(order_day()).agg(
                F.sum("orders").alias("total_orders"), last_processed
            )
        )
        overwrite_partitions(
            _rebalance_by_month(daily_df),
            self.path,
            MONTH_COLUMN,
            emptied=months - _collect_distinct_months(daily_df, "order_day"),
        )


def _compute_net_deltas(moves: DataFrame) -> DataFrame:
    """Compute the net ``change`` in order count per ``order_time``: additions minus retractions."""
    timestamps_df = moves.select(
        posexplode(array("order_time", "previous_time")).alias("is_old", "order_time")
    )
    net_delta = F.sum(when(col("is_old") == 1, -1).otherwise(1)).alias("change")
    return (
        timestamps_df.filter(col("order_time").isNotNull())
        .groupBy("order_time")
        .agg(net_delta)
    )


def _get_latest_updates(moves: DataFrame) -> DataFrame:
    """Return the latest update for each order, the only one that later loads compare against."""
    return keep_latest(moves, ["order_id"], "order_time", ties=())


def _merge_deltas(deltas_df: DataFrame) -> DataFrame:
    """Merge the deltas from multiple loads, dropping those that sum to zero."""
    totals_df = deltas_df.groupBy("order_time", MONTH_COLUMN).agg(
        F.sum("change").alias("change"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
    )
    return totals_df.filter(col("change") != 0)


def _collect_distinct_months(rows: DataFrame, time_col: str) -> set[date]:
    """Collect the distinct calendar months in ``time_col`` to the driver."""
    return {
        row.month
        for row in rows.select(month_start(col(time_col)).alias("month"))
        .distinct()
        .collect()
    }
