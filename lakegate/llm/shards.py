"""Store a corpus once in shards of bounded size, so that later passes never shuffle its texts.

The shards form a bucketed table in the shared folder. The results of a pass are shuffled to the shards they refer
to and joined with the texts there.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_get,
    bitmap_construct_agg,
    col,
    collect_list,
    conv,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
    substring,
    try_element_at,
)

from lakegate.llm.arrays import lengths_to_offsets
from lakegate.llm.corpus import ship_package, get_shuffle_partitions
from lakegate.storage import files
from lakegate.storage.workspace import new_work_folder_path

_ROW_OVERHEAD_BYTES = 128
_SHARDS_PER_SPLIT = 4
# Spark's limit on the number of buckets in a table.
_MAX_BUCKETS = 100_000
# A Spark bitmap holds 2 ** 15 bits.
_PAGE_BITS = 15


def _get_split_bytes(spark: SparkSession) -> int:
    setting = (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        .strip()
        .lower()
        .removesuffix("b")
    )
    return (
        int(setting)
        if setting.isdigit()
        else int(setting[:-1]) << 10 * ("kmgtp".index(setting[-1]) + 1)
    )


def _assign_shard_id(n_bytes: Column, shard_bytes: int) -> Column:
    @arrow_udf("long")
    def compute_shard_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        base_id = TaskContext.get().partitionId() << 32
        cumulative_bytes = 0
        for sizes in batches:
            offsets = cumulative_bytes + lengths_to_offsets(
                np.asarray(sizes, np.int64) + _ROW_OVERHEAD_BYTES
            )
            cumulative_bytes = offsets[-1]
            yield pa.array(base_id + offsets[:-1] // shard_bytes)

    return compute_shard_ids.asNondeterministic()(n_bytes)


@dataclass(frozen=True)
class Shards:
    """A sharded corpus. ``table`` holds the rows with their ``shard``, a unique ``row_no`` and the text's ``n_bytes``.

    Mapped functions receive one whole shard at a time, sorted by ``row_no``. Shard ids and row numbers are persisted,
    so every pass and every retry sees the same shards.
    """

    table: DataFrame
    total_bytes: int

    @classmethod
    def store(cls, df: DataFrame, shard_bytes: int | None = None) -> "Shards":
        """Write a DataFrame with a ``text`` column as shards, which are deleted when the process exits.

        A shard exceeds ``shard_bytes`` (default: a quarter of the session's input split size) by at most its last row.
        """
        spark = df.sparkSession
        ship_package(spark)
        n_bytes = octet_length("text").cast("long")
        shard_id = _assign_shard_id(
            n_bytes, shard_bytes or _get_split_bytes(spark) // _SHARDS_PER_SPLIT
        )
        sharded_df = df.withColumns(
            {
                "n_bytes": n_bytes,
                "shard": shard_id,
                "row_no": monotonically_increasing_id(),
            }
        )
        table_name = f"shards_{uuid.uuid4().hex}"
        folder = new_work_folder_path(spark, "shards")
        files.register_owned_folder(spark, folder)
        writer = sharded_df.write.bucketBy(
            min(get_shuffle_partitions(spark), _MAX_BUCKETS), "shard"
        )
        writer.saveAsTable(table_name, "parquet", path=folder, compression="zstd")
        files.remove_at_exit(spark, folder)
        try:
            table = spark.table(table_name)
        finally:
            # The catalog entry was only needed for the bucketing metadata. Dropping it keeps the files.
            spark.sql(f"DROP TABLE {table_name}")
        return cls(table, table.select(F.sum("n_bytes")).first()[0] or 0)

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return ``table`` without the given (``shard``, ``row_no``) keys, which are sent to each shard as a bitmap."""
        page = shiftright("row_no", _PAGE_BITS)
        bit = (col("row_no") % (1 << _PAGE_BITS)).cast("int")
        pages = excluded_df.groupBy("shard", page.alias("page")).agg(
            bitmap_construct_agg(bit).alias("bits")
        )
        bitmaps = pages.groupBy("shard").agg(
            map_from_entries(collect_list(struct("page", "bits"))).alias("marks")
        )
        byte = substring(try_element_at("marks", page), shiftright(bit, 3) + 1, lit(1))
        is_excluded = bit_get(
            conv(F.hex(byte), 16, 10).cast("int"), bit % 8
        ).eqNullSafe(1)
        return (
            self.table.join(bitmaps, "shard", "left").filter(~is_excluded).drop("marks")
        )

    def _grouped(self):
        columns = [
            name
            for name in ("shard", "row_no", "doc_id", "text")
            if name in self.table.columns
        ]
        return self.table.select(*columns).groupBy("shard")

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply a function to every shard."""
        return self._grouped().applyInArrow(
            lambda shard: func(shard.sort_by("row_no")), schema
        )

    def map_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the shards with ``other_df`` on ``shard`` and apply a function to each pair of groups."""
        cogrouped = self._grouped().cogroup(other_df.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda shard, other_rows: func(shard.sort_by("row_no"), other_rows), schema
        )
