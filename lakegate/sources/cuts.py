"""Find split points that divide a large file into independently parsable parts.

Spark cannot split a multiline CSV file or a JSON array, because a task cannot know whether its byte range starts
inside quotes. Each range is therefore scanned under both assumptions. Window functions over the small scan results
then resolve the actual quote state at the start of each range, which gives one safe split point.
"""

import codecs
import re
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    get,
    last,
    lead,
    lit,
    sequence,
    when,
)

from lakegate.functions.csv_text import RECORD_PATTERN
from lakegate.sources import fetch
from lakegate.sources.landing import CSV

_DELIMITER = re.compile(rb"[,\n]")
_CSV_FIRST_RECORD = re.compile(rb"(?:%b)?+\r?\n" % RECORD_PATTERN.encode())
_CSV_QUOTES_CLOSED = re.compile(rb'(?:[^"]++|(?<=[^,\n])"|"(?:[^"]++|"")*+")*+')


class _ScanResult(NamedTuple):
    """The result of scanning a byte range with an assumed initial quote state.

    ``ends_quoted`` is 1 if the range ends inside quotes, and ``deepens`` is its net change in nesting depth. ``cut``
    is the offset just after its first record boundary, valid only if the range starts at depth ``cut_depth``.
    """

    ends_quoted: int
    deepens: int = 0
    cut: int | None = None
    cut_depth: int = 0


_SCANS_ARROW_TYPE = pa.list_(pa.struct(dict.fromkeys(_ScanResult._fields, pa.int64())))
_SCANS_SPARK_TYPE = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _ScanResult._fields)}>>"
)


def _scan_csv(data: bytes, start: int, starts_quoted: int) -> _ScanResult:
    text = b'"' * starts_quoted + data
    first_record = _CSV_FIRST_RECORD.match(text)
    return _ScanResult(
        int(not _CSV_QUOTES_CLOSED.fullmatch(text)),
        cut=start + first_record.end() - starts_quoted if first_record else None,
    )


def _scan_json(
    data: bytes, start: int, starts_quoted: int, is_array: bool
) -> _ScanResult:
    """Scan a JSON byte range for its quote state, depth change and candidate split point.

    Records are separated by commas at depth 1 in an array, and by line feeds at depth 0 otherwise. A separator
    cannot occur at a lower depth, so only those at the minimum depth in the range are candidates.
    """
    separator, record_depth = (",", 1) if is_array else ("\n", 0)
    unescaped = np.frombuffer(
        data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    token_offsets = np.flatnonzero(np.isin(unescaped, list(b'"[]{},\n')))
    tokens = unescaped[token_offsets]

    is_quote = tokens == ord('"')
    is_unquoted = (np.cumsum(is_quote) + starts_quoted) % 2 == 0
    depth_deltas = (
        np.isin(tokens, list(b"[{")).astype(np.int64) - np.isin(tokens, list(b"]}"))
    ) * is_unquoted
    scan = _ScanResult(int(is_quote.sum() + starts_quoted) % 2, int(depth_deltas.sum()))

    candidates = np.flatnonzero(is_unquoted & (tokens == ord(separator)))
    if not candidates.size:
        return scan
    depths = np.cumsum(depth_deltas)[candidates]
    separator_offset = int(token_offsets[candidates[depths.argmin()]])
    return scan._replace(
        cut=start + separator_offset + 1, cut_depth=record_depth - int(depths.min())
    )


def _align_to_delimiter(file: pa.NativeFile, offset: int) -> int:
    """Advance a range boundary past the next comma or line feed, so it cannot split an escape or doubled quote."""
    while 0 < offset < file.size():
        if match := _DELIMITER.search(file.read_at(fetch.READ_CHUNK_BYTES, offset)):
            return offset + match.end()
        offset += fetch.READ_CHUNK_BYTES
    return min(offset, file.size())


def _scan_range(
    uri: str, file_format: str, start: int, end: int
) -> list[_ScanResult] | None:
    """Scan a range assuming it starts outside quotes, then inside quotes. Return None if it cannot be read."""
    with suppress(*fetch.FILE_READ_ERRORS), fetch.open_file(uri) as file:
        start, end = _align_to_delimiter(file, start), _align_to_delimiter(file, end)
        data = fetch.read_range(file, start, end)
        if start == 0 and data.startswith(codecs.BOM_UTF8):
            start, data = len(codecs.BOM_UTF8), data.removeprefix(codecs.BOM_UTF8)
        if file_format == CSV:
            return [_scan_csv(data, start, starts_quoted) for starts_quoted in (0, 1)]
        is_array = fetch.starts_with_bracket(file)
        return [
            _scan_json(data, start, starts_quoted, is_array) for starts_quoted in (0, 1)
        ]
    return None


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scans = [_scan_range(*row) for row in fetch.iter_ranges(batch)]
        yield batch.append_column("scans", pa.array(scans, _SCANS_ARROW_TYPE))


def split_into_parts(
    listing_df: DataFrame, part_bytes: int, num_partitions: int
) -> DataFrame:
    """Return one row per part of about ``part_bytes``, from ``start`` to ``end``. The last part's ``end`` is null."""
    start, scans = col("start"), col("scans")
    start_offsets = sequence(
        lit(0).cast("bigint"), col("size_bytes") - 1, lit(part_bytes)
    )
    ranges_df = listing_df.withColumn("start", explode(start_offsets)).withColumn(
        "end", start + part_bytes
    )
    scanned_df = ranges_df.repartition(num_partitions, "file_name", start).mapInArrow(
        _scan_batches, f"{ranges_df.schema.toDDL()}, scans {_SCANS_SPARK_TYPE}"
    )

    # A range preserves the quote state, toggles it, or resets it to a fixed value. The state at the start of a range
    # is therefore the state after the last reset, toggled once for each toggling range since.
    file_window = Window.partitionBy("file_name").orderBy(start)
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_state_if_unquoted = scans[0]["ends_quoted"]
    end_state_if_quoted = scans[1]["ends_quoted"]
    last_reset = last(
        when(
            end_state_if_unquoted == end_state_if_quoted,
            end_state_if_unquoted + col("flips"),
        ),
        ignorenulls=True,
    )
    resolved_df = (
        scanned_df.withColumn(
            "flips",
            count_if(end_state_if_unquoted > end_state_if_quoted).over(
                preceding_window
            ),
        )
        .withColumn(
            "quoted",
            (coalesce(last_reset.over(preceding_window), lit(0)) + col("flips")) % 2,
        )
        .withColumn("scan", get(scans, col("quoted").cast("int")))
        .withColumn(
            "depth", coalesce(F.sum("scan.deepens").over(preceding_window), lit(0))
        )
        .withColumn("state_known", count_if(scans.isNull()).over(preceding_window) == 0)
    )
    is_boundary = col("state_known") & (col("depth") == col("scan.cut_depth"))
    split_offset = when(start == 0, 0).when(is_boundary, col("scan.cut"))
    parts_df = resolved_df.select(
        *listing_df.columns, split_offset.alias("start")
    ).filter(start < col("size_bytes"))
    return parts_df.withColumn("end", lead(start).over(file_window))
