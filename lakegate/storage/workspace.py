"""Working storage that outlives a lost executor: the shared folder named in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lakegate.storage import files

_work_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder. Falls back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakegate-"))
    return sc.getCheckpointDir()


def new_work_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the shared root."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage with a reliable checkpoint."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(df.sparkSession))
    return df.checkpoint()


def materialize_as_work_table(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write the rows to the shared folder as Parquet and read them back.

    This enables column pruning downstream and gives the planner the actual size. A checkpoint keeps the estimated
    size, which compounds with every join in a loop. The table is deleted by ``discard`` or on process exit.
    """
    spark = df.sparkSession
    folder = new_work_folder_path(spark, "step")
    files.register_owned_folder(spark, folder)
    df.write.parquet(folder)
    files.remove_at_exit(spark, folder)
    table = spark.read.schema(df.schema).parquet(folder)
    _work_table_folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete work tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _work_table_folders.pop(table, None):
            files.remove_own(table.sparkSession, folder)


@contextmanager
def work_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` as a work table and delete it when the context exits."""
    table = materialize_as_work_table(df)
    try:
        yield table
    finally:
        discard(table)
