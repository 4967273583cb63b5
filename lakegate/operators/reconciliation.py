"""Reconcile row counts across layers and explain discrepancies between order counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from lakegate.columns import ARRIVAL_ORDER_COLUMNS, REQUIRED_COLUMNS
from lakegate.functions.dates import readable_time
from lakegate.functions.numbers import percent, sum_or_zero
from lakegate.operators.conform import union_with_schema_evolution
from lakegate.operators.dedup import keep_first
from lakegate.operators.gold import line_revenue
from lakegate.operators.ingest import validate_blocks
from lakegate.operators.ordering import preview
from lakegate.operators.roles import preaggregate_orders, latest_times
from lakegate.operators.validation import REASON_COLUMN, split, with_rejection_reason
from lakegate.sources.blocks import read_blocks
from lakegate.sources.landing import CSV, reader_format
from lakegate.sources.records import address, column_positions, text_at
from lakegate.storage.workspace import materialize

# Maximum number of preview rows per layer.
PREVIEW_ROWS = {"bronze": 1000, "silver": 1000, "quarantine": 50}


def _count_live_layers(key_counts_df: DataFrame) -> DataFrame:
    """Compute ``Bronze``, live ``Silver`` and ``Rejected`` row counts from the ``count`` per order ID and date."""
    layer_counts_df = key_counts_df.select(
        sum_or_zero("count").alias("Bronze"), count("*").alias("Silver")
    )
    return layer_counts_df.withColumn("Rejected", col("Bronze") - col("Silver"))


def layer_funnel(df: DataFrame) -> DataFrame:
    """Count the ingested rows that reach live Silver and those dropped as duplicates."""
    layer_counts_df = _count_live_layers(df.groupBy(*REQUIRED_COLUMNS).count())
    stages_df = layer_counts_df.withColumn("total", col("Bronze")).unpivot(
        "total", layer_counts_df.columns, "stage", "row_count"
    )
    return stages_df.select(
        "stage",
        "row_count",
        percent(col("row_count"), col("total")).alias("pct_of_bronze"),
    )


def layer_preview(df: DataFrame, head_rows: int = 3000) -> DataFrame:
    """Return the first rows of Bronze, live Silver and Quarantine in arrival order.

    Whether a row is a duplicate depends only on earlier rows, so the full table is deduplicated only if its
    first ``head_rows`` rows have too few distinct keys to fill the Silver preview.
    """
    head_df = materialize(
        df.orderBy(*ARRIVAL_ORDER_COLUMNS).limit(max(head_rows, PREVIEW_ROWS["bronze"]))
    )
    has_enough_keys = (
        head_df.select(*REQUIRED_COLUMNS).distinct().count() >= PREVIEW_ROWS["silver"]
    )
    silver_df = keep_first(head_df if has_enough_keys else df, REQUIRED_COLUMNS)
    layers = {"bronze": head_df, "silver": silver_df, "quarantine": split(df)[1]}
    return union_with_schema_evolution(
        [
            preview(layer_df, PREVIEW_ROWS[name], ARRIVAL_ORDER_COLUMNS).select(
                lit(name).alias("layer"), "preview_no", *df.columns
            )
            for name, layer_df in layers.items()
        ]
    )


def landing_summary(files_df: DataFrame) -> DataFrame:
    """Compute the summary report metrics: landed CSV files, raw and deduplicated records, and total orders.

    Bronze and Gold resolve a file's columns by different rules. Both mappings are applied in a single parse.
    """
    blocks_df = read_blocks(files_df)
    bronze_key_addresses = when(
        isnull("issue_code"), transform(column_positions(REQUIRED_COLUMNS), address)
    )
    resolved_df = validate_blocks(blocks_df).select(
        *blocks_df.columns, bronze_key_addresses.alias("in_bronze")
    )
    preaggregated_df = preaggregate_orders(
        resolved_df, transform("in_bronze", text_at).alias("pair")
    )
    key_counts_df = (
        preaggregated_df.filter(col("pair").isNotNull())
        .groupBy("pair")
        .agg(F.sum("records").alias("count"))
    )
    return _count_live_layers(key_counts_df).select(
        files_df.select(count_if(reader_format() == CSV)).scalar().alias("csv_files"),
        col("Bronze").alias("raw_records"),
        col("Silver").alias("silver_records"),
        col("Rejected").alias("duplicates_filtered"),
        latest_times(preaggregated_df)
        .select(count("*"))
        .scalar()
        .alias("total_orders"),
    )


def file_reconciliation(df: DataFrame) -> DataFrame:
    """Count each file's rows that were quarantined, dropped as duplicates or kept in Silver."""
    flagged_df = with_rejection_reason(df)
    bronze_counts_df = flagged_df.groupBy("source_file").agg(
        count("*").alias("bronze_rows"), count(REASON_COLUMN).alias("quarantined_rows")
    )
    valid_df = flagged_df.filter(col(REASON_COLUMN).isNull()).select(
        "order_id", *ARRIVAL_ORDER_COLUMNS, line_revenue().alias("revenue")
    )
    silver_totals_df = (
        keep_first(valid_df, ["order_id"])
        .groupBy("source_file")
        .agg(count("*").alias("silver_rows"), F.sum("revenue").alias("silver_revenue"))
    )
    duplicate_count = col("bronze_rows") - col("quarantined_rows") - col("silver_rows")
    return (
        bronze_counts_df.join(silver_totals_df, "source_file", "left")
        .fillna(0, ["silver_rows", "silver_revenue"])
        .select(
            *bronze_counts_df.columns,
            duplicate_count.alias("duplicate_rows"),
            "silver_rows",
            "silver_revenue"
        )
    )


def gold_reconciliation(df: DataFrame) -> DataFrame:
    """Compare daily order counts in stored and live Gold, including orders that only one side counts on that day.

    Stored Gold uses the date of an order's first valid row, while live Gold uses its latest parseable date.
    """
    day = col("order_day")
    stored_day = col("stored")
    live_day = col("live")
    orders_df = (
        with_rejection_reason(df)
        .withColumn("order_day", readable_time(col("order_date")).cast("date"))
        .groupBy("order_id")
        .agg(
            F.min(
                when(col(REASON_COLUMN).isNull(), struct(*ARRIVAL_ORDER_COLUMNS, day))
            )["order_day"].alias("stored"),
            F.max(day).alias("live"),
        )
    )
    unpivoted_df = orders_df.select(
        stored_day.eqNullSafe(live_day).alias("agree"),
        posexplode(array(stored_day, live_day)).alias("side", "order_day"),
    )

    def count_orders(side: int, mismatched_only: bool) -> Column:
        on_side = col("side") == side
        return count_if(on_side & ~col("agree") if mismatched_only else on_side)

    return (
        unpivoted_df.filter(day.isNotNull())
        .groupBy(day)
        .agg(
            count_orders(0, mismatched_only=False).alias("stored_orders"),
            count_orders(1, mismatched_only=False).alias("live_orders"),
            count_orders(0, mismatched_only=True).alias("stored_only"),
            count_orders(1, mismatched_only=True).alias("live_only"),
        )
    )
