"""File utilities built on the session's Hadoop FileSystem API, so paths resolve the same way as in Spark."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit, regexp_extract_all

_STATUSES_PER_TASK = 10_000
# Matches the output of Hadoop's FileStatus.toString().
_FILE_STATUS_PATTERN = r"(?s)\{path=(.*?); isDirectory=(true|false)(?:; length=([0-9]+))?.*?; modification_time=(-?[0-9]+)"

# Folders created by this process. Only these are ever deleted.
_owned_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, adding the scheme and resolving it against the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, or an empty list if the folder is missing."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_file_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path``, ``size_bytes`` and ``modified`` (epoch milliseconds) for each file in a folder.

    As with Spark's file index, the statuses are held in the JVM, and tasks parse them into rows. The result has no
    size statistics, so the planner does not assume that data read from the files is as small as the listing.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"Nothing at {folder}")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs, hadoop_path = _resolve_hadoop_path(
        spark, fs.resolvePath(hadoop_path).toString()
    )
    statuses = spark._jvm.scala.collection.mutable.ArraySeq.make(
        fs.listStatus(hadoop_path)
    )
    chunks = statuses.grouped(_STATUSES_PER_TASK)
    serialized_chunks = spark._jvm.java.util.ArrayList()
    while chunks.hasNext():
        if not re.search(
            _FILE_STATUS_PATTERN, chunk_text := chunks.next().mkString(" ")
        ):
            raise RuntimeError(f"Cannot read the file statuses of {folder}")
        serialized_chunks.add(chunk_text)
    chunks_rdd = spark._jsc.parallelize(
        serialized_chunks, max(len(serialized_chunks), 1)
    ).rdd()
    dataset = spark._jsparkSession.createDataset(
        chunks_rdd, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    fields = arrays_zip(
        *(
            regexp_extract_all("value", lit(_FILE_STATUS_PATTERN), group)
            for group in range(1, 5)
        )
    )
    entries = (
        DataFrame(dataset.toDF(), spark)
        .select(inline(fields))
        .toDF("path", "folder", "size_bytes", "modified")
    )
    numeric_columns = (col(name).cast("bigint") for name in ("size_bytes", "modified"))
    return entries.filter(col("folder") == "false").select("path", *numeric_columns)


def register_owned_folder(spark: SparkSession, folder: str) -> None:
    """Register a folder that this process is about to create, unless it already exists."""
    if not exists(spark, folder):
        register_created_folder(folder)


def register_created_folder(folder: str) -> None:
    """Register a newly created folder as owned by this process."""
    _owned_folders.add(folder)


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Schedule a folder for deletion on exit if this process owns it."""
    if folder in _owned_folders:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(hadoop_path)


def remove_own(spark: SparkSession, folder: str) -> bool:
    """Delete a folder and return True if this process owns it; otherwise return False."""
    if folder not in _owned_folders:
        return False
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)
    _owned_folders.discard(folder)
    return True


def reads_from(df: DataFrame, folder: str) -> bool:
    """Return whether a DataFrame scans any file under a folder."""
    prefix = qualify_path(df.sparkSession, folder).rstrip("/") + "/"
    return any(
        unquote(uri).replace(":///", ":/", 1).startswith(prefix)
        for uri in df.inputFiles()
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for a DataFrame. For a scan, this is the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
