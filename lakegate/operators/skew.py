"""Joins and group aggregations that stay balanced under data skew.

A window or a plain join sends all rows for a key to one task. Here each row gets a salt, hashed from columns
that vary within a key, and the other side is replicated only for the salts that occur for that key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
)

from lakegate.storage.workspace import materialize

NUM_SALT_BUCKETS = 16_384
ROWS_PER_SALT = 50_000
BROADCAST_BYTES = 32 << 20

_SALT = "_salt"


def salt(*cols: Column | str) -> Column:
    """Return a deterministic salt, so that a retried task sends each row to the same partition."""
    return pmod(F.hash(*cols), lit(NUM_SALT_BUCKETS))


def arrival_salt() -> Column:
    """Return a salt shared by consecutive rows of a file. A typical file gets one salt; a very large file gets many."""
    return salt("source_file", floor(col("row_seq") / ROWS_PER_SALT))


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    salt_expr: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, like a window partitioned by ``keys``.

    Rows with a null key and groups that fail ``having`` are dropped. ``rows`` is scanned twice.
    """
    salted_df = rows.withColumn(_SALT, salt_expr)
    aggregated_df = salted_df.groupBy(*keys).agg(
        *aggregates, collect_set(_SALT).alias(_SALT)
    )
    if having is not None:
        aggregated_df = aggregated_df.filter(having)
    replicated_df = aggregated_df.withColumn(_SALT, explode(_SALT))
    return salted_df.join(replicated_df, [*keys, _SALT]).drop(_SALT)


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table to estimate its size and return whether it is within the broadcast threshold."""
    size_bytes = table.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bytes <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough. Intended for joins where neither side has a hot key."""
    return broadcast(table) if fits_broadcast(table) else table


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_expr: Column, how: str
) -> DataFrame:
    """Join potentially skewed rows to a table of any size with few rows per join key."""
    salted_df = rows.withColumn(_SALT, salt_expr)
    replicated_df = salted_df.select(*keys, _SALT).distinct().join(table, list(keys))
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_expr: Column,
    how: str = "left",
    *,
    stored: bool = False,
) -> DataFrame:
    """Join rows to a lookup table, broadcasting it if it is small enough and using ``salted_join`` otherwise.

    The table is materialized eagerly unless it is already ``stored``. ``how`` must be an inner or left join.
    """
    table = table if stored else materialize(table)
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, salt_expr, how)
