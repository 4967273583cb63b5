"""Fetch the content of listed files on the executors, in *parts*: byte ranges from ``start`` to ``end``."""

import codecs
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
)

from lakegate.functions.text import MAX_VALUE_BYTES
from lakegate.sources.landing import CSV, JSON, UNSUPPORTED, is_listing, with_sizes
from lakegate.storage.workspace import materialize

PART_BYTES = 16 << 20
READ_CHUNK_BYTES = 64 << 10

# Target bytes per task. A fixed cost is added to each file's size to account for the time it takes to open.
_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 128 << 10


class OversizedRecordError(OSError):
    """A stretch without any record boundary is more than Spark can hold in one value."""


# These errors affect a single file and are reported per file. Any other error, such as a broken connection, fails
# the task so that Spark retries it.
FILE_READ_ERRORS = (FileNotFoundError, PermissionError, OversizedRecordError)


@cache
def _get_file_system(scheme: str, authority: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{authority}/")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, given its fully qualified Hadoop path."""
    scheme, _, rest = uri.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    fs, root = _get_file_system(scheme, authority)
    return fs.open_input_file(f"{root.rstrip('/')}/{path}")


def read_range(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read the bytes from ``start`` (inclusive) to ``end`` (exclusive)."""
    if end - start > MAX_VALUE_BYTES:
        raise OversizedRecordError(
            f"no record ends in {end - start} bytes, more than Spark can hold; is a quote open?"
        )
    return file.read_at(end - start, start)


def starts_with_bracket(file: pa.NativeFile) -> bool:
    """Return whether a JSON file starts with ``[``, ignoring a BOM and any amount of leading whitespace."""
    start = (
        len(codecs.BOM_UTF8)
        if file.read_at(len(codecs.BOM_UTF8), 0) == codecs.BOM_UTF8
        else 0
    )
    chunks = (
        file.read_at(READ_CHUNK_BYTES, offset).lstrip()
        for offset in range(start, file.size(), READ_CHUNK_BYTES)
    )
    return next(filter(None, chunks), b"").startswith(b"[")


def iter_ranges(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the ``path``, ``route``, ``start`` and ``end`` of each row."""
    return zip(
        *(batch[name].to_pylist() for name in ("path", "route", "start", "end")),
        strict=True,
    )


def _read_part(
    uri: str, file_format: str, start: int, end: int | None
) -> tuple[bytes | None, int, str | None]:
    """Read a part and return its bytes, their offset in the file and the read error, if any.

    A part of a JSON array becomes a standalone array: brackets replace the commas at its split points.
    """
    if file_format == UNSUPPORTED:
        return b"", start, None
    try:
        with open_file(uri) as file:
            data = read_range(file, start, file.size() if end is None else end)
            if file_format == JSON and (start or end) and starts_with_bracket(file):
                return (
                    (b"[" if start else b"")
                    + (data if end is None else data[:-1] + b"]"),
                    max(start - 1, 0),
                    None,
                )
            return data, start, None
    except FILE_READ_ERRORS as error:
        return None, start, f"{type(error).__name__}: {error}"


def as_single_parts(listing_df: DataFrame) -> DataFrame:
    """Treat each file as a single part. A null ``end`` means the end of the file."""
    return listing_df.withColumns(
        {"start": lit(0).cast("bigint"), "end": lit(None).cast("bigint")}
    )


def estimate_workload(listing_df: DataFrame, size: Column) -> tuple[int, int]:
    """Return the number of tasks to use for fetching the files, and the largest file size."""
    total_cost, max_size = listing_df.select(
        F.sum(size + _OPEN_COST_BYTES), F.max(size)
    ).first()
    return (
        max(
            listing_df.sparkSession.sparkContext.defaultParallelism,
            (total_cost or 0) // _TASK_BYTES,
        ),
        max_size or 0,
    )


def fetch_parts(parts_df: DataFrame, part_bytes: int, num_partitions: int) -> DataFrame:
    """Add each part's content as ``file_bytes`` and its ``offset``, or the ``error`` if the file cannot be read.

    Each task flushes its buffer once it reaches ``part_bytes``, which bounds memory use.
    """
    result_type = pa.struct(
        {"file_bytes": pa.binary(), "offset": pa.int64(), "error": pa.string()}
    )

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for rows_read, row in enumerate(iter_ranges(batch), 1):
                buffer.append(_read_part(*row))
                buffered_bytes += len(buffer[-1][0] or b"")
                if buffered_bytes >= part_bytes or rows_read == batch.num_rows:
                    columns = (
                        batch[rows_read - len(buffer) : rows_read].columns
                        + pa.array(buffer, result_type).flatten()
                    )
                    yield pa.record_batch(
                        columns, batch.schema.names + result_type.names
                    )
                    buffer, buffered_bytes = [], 0

    repartitioned_df = parts_df.repartition(num_partitions, "file_name", "start")
    return repartitioned_df.mapInArrow(
        fetch_batches,
        f"{parts_df.schema.toDDL()}, file_bytes binary, offset bigint, error string",
    )


def compute_content_digests(
    files_df: DataFrame, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return ``file_name``, ``arrived_at``, ``size_bytes`` and a SHA-256 ``digest`` per file, reading each file once.

    For a listing, byte ranges are hashed in parallel, and the file digest is the hash of the range digests.
    """
    digest = sha2("file_bytes", 256).alias("digest")
    if not is_listing(files_df):
        return materialize(
            with_sizes(files_df).select("file_name", "arrived_at", "size_bytes", digest)
        )

    start, size = col("start"), col("size_bytes")
    ranges_df = files_df.withColumn(
        "start", explode(sequence(lit(0).cast("bigint"), size, lit(part_bytes)))
    )
    # Fetch every file as CSV so that its bytes are returned unmodified.
    ranges_df = ranges_df.withColumns(
        {"end": least(start + part_bytes, size), "route": lit(CSV)}
    )
    fetched_df = fetch_parts(
        ranges_df, part_bytes, estimate_workload(files_df, size)[0]
    )
    ordered_digests = sort_array(collect_list(struct(start, digest)))["digest"]
    file_digest = when(
        count("file_bytes") == count("*"), sha2(array_join(ordered_digests, ""), 256)
    )
    return materialize(
        fetched_df.groupBy("file_name", "arrived_at", "size_bytes").agg(
            file_digest.alias("digest")
        )
    )
