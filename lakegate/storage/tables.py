"""Path-based tables, each stored in its own folder as Parquet or any other format installed on the cluster."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakegate.storage import files

LAYERS = ("bronze", "quarantine", "validated", "silver", "gold")

# Matches names that are not hidden and do not start with "part-".
_NON_SPARK_FILES_GLOB = "{[!._p],p[!a],pa[!r],par[!t],part[!-]}*"


def read_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Read the table stored at ``path``."""
    return spark.read.format(table_format).load(path)


def append_table(df: DataFrame, path: str, table_format: str = "parquet") -> None:
    """Append rows to a table. Use a ``BatchTable`` if the write must be idempotent."""
    df.write.format(table_format).mode("append").save(path)


def overwrite_table(
    df: DataFrame,
    path: str,
    table_format: str = "parquet",
    *,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> None:
    """Overwrite an entire table. ``single_file`` writes all rows in one task, so use it only for small tables.

    Spark clears the whole folder first, so this raises ``FileExistsError`` if the folder contains the input or
    anything that is not part of a table.
    """
    if files.reads_from(df, path):
        raise FileExistsError(
            f"Not overwriting {path}, as the new rows are read from it"
        )
    for entry_path in files.glob_paths(df.sparkSession, path, _NON_SPARK_FILES_GLOB):
        if "=" not in entry_path.rpartition("/")[2]:
            raise FileExistsError(
                f"Not overwriting {path}, as {entry_path} is no part of a table"
            )
    writer = (df.repartition(1) if single_file else df).write.format(table_format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").save(path)


def overwrite_partitions(
    df: DataFrame, path: str, column: str, emptied: Iterable[object] = ()
) -> None:
    """Overwrite the Parquet partitions present in ``df`` and truncate those listed in ``emptied``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        column
    ).parquet(path)
    for partition_value in emptied:
        overwrite_table(df.drop(column).limit(0), f"{path}/{column}={partition_value}")


@dataclass(frozen=True)
class Warehouse:
    """The five layers of a full pipeline run, each stored in its own folder under ``root``."""

    spark: SparkSession
    root: str
    table_format: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def layer_paths(self) -> dict[str, str]:
        return {layer: self.path(layer) for layer in LAYERS}

    def read(self, layer: str) -> DataFrame:
        return read_table(self.spark, self.path(layer), self.table_format)

    def append(self, layer: str, df: DataFrame) -> None:
        append_table(df, self.path(layer), self.table_format)

    def overwrite(self, layer: str, df: DataFrame) -> None:
        overwrite_table(df, self.path(layer), self.table_format)
