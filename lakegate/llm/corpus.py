"""Shared Spark helpers for corpus operators: document projection, row keys and partition counts."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, pmod, sha2, substring, unhex

from lakegate.storage import files
from lakegate.storage.workspace import new_work_folder_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the session's Python workers, unless it was already loaded from an archive."""
    package_dir = Path(__file__).parent.parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    folder = new_work_folder_path(spark, "code")
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    files.register_owned_folder(spark, folder)
    files.write_bytes(
        spark,
        path := f"{folder}/{package_dir.name}-{uuid.uuid4().hex}.zip",
        buffer.getvalue(),
    )
    files.remove_at_exit(spark, folder)
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(docs["text"], lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid name collisions with intermediate columns."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).alias("text")
    )


def prepare_worker_input(docs: DataFrame) -> DataFrame:
    """Ship the package and apply ``select_id_and_text``, for operators that run Python on the workers."""
    ship_package(docs.sparkSession)
    return select_id_and_text(docs)


def row_key(identifier: Column, text: Column) -> Column:
    """Return a 128-bit key that distinguishes rows even with null or duplicate ids. Duplicate rows share a key."""
    hash_input = concat(coalesce(identifier.cast("string"), lit("")), lit(":"), text)
    return unhex(substring(sha2(hash_input, 256), 1, 32))


def deterministic_salt(*columns: Column | str) -> Column:
    """Return a deterministic salt that spreads the rows of a hot key across up to 1024 tasks."""
    return pmod(F.hash(*columns), lit(1024))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
