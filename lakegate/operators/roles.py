"""Infer which columns of a source file hold the order ID, date and revenue, however they are named."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    flatten,
    get,
    isnull,
    lit,
    map_filter,
    map_keys,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from lakegate.columns import DATE_PATTERN, COLUMN_CANDIDATES
from lakegate.functions import json_text
from lakegate.functions.dates import readable_time
from lakegate.operators.gold import get_latest_order_times
from lakegate.operators.skew import arrival_salt, with_group_aggregates
from lakegate.sources.blocks import read_blocks
from lakegate.sources.landing import CSV
from lakegate.sources.records import (
    SIX_COLUMN_LAYOUT,
    address,
    cells_of,
    data_records,
    resolve_column_names,
    column_positions,
    text_at,
)
from lakegate.sources.scans import lineage_columns
from lakegate.storage.workspace import materialize

_LAYOUT_DATE_POSITION = SIX_COLUMN_LAYOUT.index("order_date") + 1

# Sentinel ``evidence`` for a headerless record that includes the layout's date column. Outranks any real position.
_LAYOUT_FALLBACK = 0


def _find_role_position(role: str) -> Column:
    return get(array_remove(column_positions(COLUMN_CANDIDATES[role]), 0), 0)


def _infer_date_position() -> Column:
    """Return the position of the leftmost named column with a date-like value in any of the block's data records."""

    def find_csv_date_position(cells: Column) -> Column:
        date_positions = transform(
            cells,
            lambda text, idx: when(text.rlike(DATE_PATTERN) & is_named(idx), idx + 1),
        )
        return when(
            col("headerless") & (size(cells) >= _LAYOUT_DATE_POSITION), _LAYOUT_FALLBACK
        ).otherwise(array_min(date_positions))

    def find_json_date_keys(record: Column, cells: Column) -> Column:
        fields = json_text.let(
            json_text.keys(record), lambda keys: json_text.members_to_map(keys, cells)
        )
        return map_keys(map_filter(fields, lambda _, text: text.rlike(DATE_PATTERN)))

    def is_named(idx: Column) -> Column:
        return get("columns", idx).isNotNull()

    records = F.filter(
        "records", lambda _, idx: col("records_before") + idx >= col("header_records")
    )
    date_keys = flatten(
        zip_with("records", transform("records", cells_of), find_json_date_keys)
    )
    first_date_key = get(
        array_intersect(F.filter("header", lambda _, idx: is_named(idx)), date_keys), 0
    )
    csv_position = array_min(
        transform(transform(records, cells_of), find_csv_date_position)
    )
    return when(col("route") == CSV, csv_position).otherwise(
        array_position("header", first_date_key).cast("int")
    )


def _with_role_positions(blocks_df: DataFrame) -> DataFrame:
    """Resolve each block's column names and add the positions ``id_at``, ``revenue_at`` and ``date_at``.

    If the date column cannot be matched by name, ``evidence`` holds the position inferred from this block alone.
    The minimum across a file's blocks determines the final position.
    """
    too_few_columns = col("headerless") & (size("header") < _LAYOUT_DATE_POSITION)
    inferred_position = col("evidence")
    date_position = col("date_at")
    role_positions = {
        "id_at": coalesce(_find_role_position("order_id"), lit(1)),
        "revenue_at": _find_role_position("revenue"),
        "date_at": when(~too_few_columns, _find_role_position("order_date")),
    }
    return (
        resolve_column_names(blocks_df, lit(list(SIX_COLUMN_LAYOUT)))
        .withColumns(role_positions)
        .withColumn("evidence", when(date_position.isNull(), _infer_date_position()))
        .withColumns(
            {
                "date_named": date_position.isNotNull(),
                "date_at": coalesce(
                    date_position,
                    when(
                        inferred_position == _LAYOUT_FALLBACK, _LAYOUT_DATE_POSITION
                    ).otherwise(inferred_position),
                ),
            }
        )
    )


def infer_column_roles(files_df: DataFrame) -> DataFrame:
    """Return the ID, date and revenue column names for each readable file with at least one data record.

    The ID column is null if it coincides with the date column. Records are parsed only for files whose date
    column cannot be matched by name.
    """
    inferred_position = col("evidence")
    id_position = col("id_at")
    date_position = col("date_at")
    roles = struct(
        when(
            ~date_position.eqNullSafe(id_position), get("columns", id_position - 1)
        ).alias("id_column"),
        get("columns", date_position - 1).alias("date_column"),
        get("columns", col("revenue_at") - 1).alias("revenue_column"),
        (inferred_position.isNotNull() & (inferred_position != _LAYOUT_FALLBACK)).alias(
            "date_detected"
        ),
    )
    best_match = F.min(
        struct(inferred_position.isNull(), inferred_position, roles.alias("roles"))
    ).alias("best")
    file_roles_df = (
        _with_role_positions(read_blocks(files_df))
        .filter(col("data_records") > 0)
        .groupBy("file_name")
        .agg(best_match)
    )
    return file_roles_df.select("file_name", "best.roles.*")


def _order_id_and_date_columns() -> list[Column]:
    id_address = col("id_at")
    date_address = col("date_at")
    order_id = when(
        ~date_address["place"].eqNullSafe(id_address["place"]), text_at(id_address)
    )
    return [
        order_id.alias("order_id"),
        readable_time(text_at(date_address)).alias("order_date"),
    ]


def preaggregate_orders(blocks_df: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Eagerly parse the blocks and compute the ``records`` count and latest ``order_date`` per ``order_id``.

    Records from multi-block files with no date column matched by name cannot be resolved yet. They are kept in
    the ``unsettled`` column for ``latest_times`` to resolve.
    """
    is_whole_file = size("records") == col("record_count")
    addresses = {name: address(col(name)) for name in ("id_at", "date_at")}
    mapped_blocks_df = _with_role_positions(blocks_df).withColumns(
        addresses | {"settled": col("date_named") | is_whole_file}
    )
    unresolved_record = when(
        ~col("settled"),
        struct(*lineage_columns(), "id_at", "date_at", "evidence", "keys", "cells"),
    )
    records_df = data_records(mapped_blocks_df).select(
        *_order_id_and_date_columns(),
        unresolved_record.alias("unsettled"),
        *extra_group_cols
    )
    grouped = records_df.groupBy(
        *(name for name in records_df.columns if name != "order_date")
    )
    return materialize(
        grouped.agg(
            F.max("order_date").alias("order_date"), count("*").alias("records")
        )
    )


def latest_times(preaggregated_df: DataFrame) -> DataFrame:
    """Return each order's latest timestamp from the output of ``preaggregate_orders``.

    Applies ``get_latest_order_times`` to the same columns that ``infer_column_roles`` selects.
    """
    is_resolved = isnull("unsettled")
    inferred_position = col("evidence")
    best_date_address = F.min(
        struct(inferred_position.isNull(), inferred_position, "date_at")
    )["date_at"].alias("best")
    unresolved_df = preaggregated_df.filter(~is_resolved).select("unsettled.*")
    inferred_df = with_group_aggregates(
        unresolved_df, ["source_file"], [best_date_address], arrival_salt()
    ).withColumn("date_at", col("best"))
    resolved_df = preaggregated_df.filter(is_resolved).select("order_id", "order_date")
    return get_latest_order_times(
        resolved_df.union(inferred_df.select(_order_id_and_date_columns()))
    )
