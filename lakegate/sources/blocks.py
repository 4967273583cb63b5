"""Split landing files into *blocks*: bounded chunks of raw records with their file's metadata attached.

Blocks are self-contained, so readers never join rows back to file metadata, and a large file can be parsed
by many tasks in parallel. Every file has at least one block, even if it has no records. The columns are:

``file_name``, ``arrived_at``, ``size_bytes``, ``route``
    same as in the manifest.
``state``
    ``readable``, ``unreadable`` (invalid UTF-8 or JSON), ``inaccessible`` or ``unsupported``.
``fault``
    optional error for an unreadable or inaccessible file: ``cause``, the ``offset`` of an invalid byte, and ``detail``.
``shape``
    ``array``, ``object`` or ``lines`` for JSON.
``header``
    the fields of a CSV file's first record, or a JSON file's keys in order of first appearance.
``record_count``
    the total number of records in the file, including any CSV header.
``is_first``, ``records_before``, ``records``
    the block's position in its file, and the raw text of its records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    decode,
    every,
    flatten,
    forall,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_validate_utf8,
    when,
)

from lakegate.columns import FILE_METADATA_COLUMNS
from lakegate.functions import csv_text, json_text
from lakegate.functions.text import strip
from lakegate.operators.skew import lookup_join, salt
from lakegate.sources import fetch
from lakegate.sources.cuts import split_into_parts
from lakegate.sources.landing import (
    CSV,
    JSON,
    UNSUPPORTED,
    is_listing,
    reader_format,
    with_sizes,
)
from lakegate.storage.files import estimated_bytes
from lakegate.storage.workspace import materialize

READABLE = "readable"
UNREADABLE = "unreadable"
INACCESSIBLE = "inaccessible"

BLOCK_RECORDS = 10_000

_BOM = "\N{BYTE ORDER MARK}"
_MIN_SPLIT_BYTES = 4 << 20
_REBALANCE_THRESHOLD_BYTES = 1 << 30
_FILE_KEY_COLUMNS = (*FILE_METADATA_COLUMNS, "route")

_ERROR_SCHEMA = "struct<cause: string, offset: bigint, detail: string>"
_EXCERPT_CHARACTERS = 120
_INVALID_JSON_SHAPE_MESSAGE = "the JSON is neither one complete array of objects, nor one object, nor one object on each line"
# Matches well-formed UTF-8 sequences as defined by the Unicode standard. Apply to bytes decoded as Latin-1.
_VALID_UTF8 = (
    r"\A(?:[\x00-\x7F]+|[\xC2-\xDF][\x80-\xBF]|(?:\xE0[\xA0-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:[\xE1-\xEC\xEE\xEF]|\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2})*+"
)


def read_blocks(
    files: DataFrame,
    only: str | None = None,
    *,
    spread: bool = True,
    explain: bool = False,
    block_records: int = BLOCK_RECORDS,
    part_bytes: int = fetch.PART_BYTES,
) -> DataFrame:
    """Read files as blocks, optionally filtered to the reader format given by ``only``.

    Disable ``spread`` to skip rebalancing blocks when no records will be read. Enable ``explain`` to populate ``fault``.
    """
    files_with_format = with_sizes(files).withColumn("route", reader_format())
    if only:
        files_with_format = files_with_format.filter(col("route") == only)
    if is_listing(files):
        return _split_into_blocks(
            _read_folder_parts(files_with_format, part_bytes, explain), block_records
        )

    # A file stored in a table column is at most 2 GB. If every core reads about that much, no file can cause a
    # straggler, so skip the shuffle. For smaller tables, rebalance the blocks; for tiny ones, the files as well.
    bytes_per_core = (
        estimated_bytes(files) // files.sparkSession.sparkContext.defaultParallelism
    )
    if bytes_per_core < _MIN_SPLIT_BYTES:
        files_with_format = files_with_format.hint(
            "rebalance", "file_name", "arrived_at"
        )
    parts = fetch.as_single_parts(files_with_format).withColumns(
        {"offset": lit(0), "error": lit(None).cast("string")}
    )
    blocks = _split_into_blocks(
        _with_single_part_file_stats(_parse_parts(parts, explain)), block_records
    )
    if spread and bytes_per_core < _REBALANCE_THRESHOLD_BYTES:
        return blocks.hint("rebalance", "file_name", "arrived_at", "records_before")
    return blocks


def _read_folder_parts(listing: DataFrame, part_bytes: int, explain: bool) -> DataFrame:
    """Fetch and parse the files in a folder listing, reading small files whole and splitting large ones into parts."""
    fetch_bytes = when(col("route") != UNSUPPORTED, col("size_bytes")).otherwise(0)
    num_tasks, max_file_bytes = fetch.estimate_workload(listing, fetch_bytes)

    small_file_parts = fetch.as_single_parts(listing.filter(fetch_bytes <= part_bytes))
    parts = _with_single_part_file_stats(
        _parse_parts(
            fetch.fetch_parts(small_file_parts, part_bytes, num_tasks), explain
        )
    )
    if max_file_bytes > part_bytes:
        large_file_parts = split_into_parts(
            listing.filter(fetch_bytes > part_bytes), part_bytes, num_tasks
        )
        parts = parts.unionByName(
            _with_multipart_file_stats(
                _parse_parts(
                    fetch.fetch_parts(large_file_parts, part_bytes, num_tasks), explain
                )
            )
        )
    return parts


def error_struct(
    cause: str, detail: Column | str, offset: Column | None = None
) -> Column:
    """Build the error struct for a file or part. A file reports the minimum of its part errors, by cause and offset."""
    return struct(lit(cause), lit(offset), lit(detail)).cast(_ERROR_SCHEMA)


def _part_error() -> Column:
    """Build the error struct for a malformed or inaccessible part."""
    valid_prefix_length = length(
        regexp_extract(decode("file_bytes", "ISO-8859-1"), _VALID_UTF8, 0)
    )
    offset = col("offset") + valid_prefix_length
    invalid_byte = F.hex(substring("file_bytes", valid_prefix_length + 1, lit(1)))
    invalid_record = get(
        F.filter("records", lambda _, index: get("keys", index).isNull()), 0
    )
    unparsed_text = regexp_replace("outline", r"\A\s*+\[?(?:\s*+\{\}\s*+,?)*+", "")
    syntax_message = (
        when(
            invalid_record.isNotNull(),
            format_string(
                "this record is not valid JSON: %s", _excerpt(invalid_record)
            ),
        )
        .when(
            unparsed_text.rlike(r"\A\s*+\{"),
            format_string("this record never closes: %s", _excerpt(unparsed_text)),
        )
        .when(
            unparsed_text.rlike(r"[^\s\]]"),
            format_string("a JSON object was expected at: %s", _excerpt(unparsed_text)),
        )
        .otherwise(_INVALID_JSON_SHAPE_MESSAGE)
    )
    encoding_message = format_string(
        "the byte 0x%s at offset %d is not valid UTF-8", invalid_byte, offset
    )
    return (
        when(
            isnull("file_bytes"),
            error_struct(
                INACCESSIBLE, coalesce("error", lit("the content is missing"))
            ),
        )
        .when(
            isnull("text"), error_struct("invalid_encoding", encoding_message, offset)
        )
        .otherwise(error_struct("invalid_json", syntax_message))
    )


def _excerpt(text: Column) -> Column:
    return strip(substring(text, 1, _EXCERPT_CHARACTERS))


def _parse_parts(parts: DataFrame, explain: bool) -> DataFrame:
    """Decode each part, extract its records and header, and check whether it is well-formed on its own."""
    is_csv = col("route") == CSV
    is_json = col("route") == JSON
    content = col("file_bytes").cast("string")
    text = col("text")
    records = col("records")
    without_bom = when(
        (col("start") == 0) & content.startswith(_BOM), substr(content, lit(2))
    )
    is_valid_json = col("shape").isNotNull() & forall(
        "keys", lambda keys: keys.isNotNull()
    )
    is_well_formed = when(is_csv, records.isNotNull()).otherwise(is_valid_json)
    header = when(is_csv, csv_text.cells(get(records, 0))).otherwise(
        array_distinct(flatten("keys"))
    )
    return (
        parts.withColumn(
            "text",
            when(is_csv | is_json, try_validate_utf8(without_bom.otherwise(content))),
        )
        .withColumn("frames", when(is_json, json_text.find_object_boundaries(text)))
        .withColumns(
            {
                "records": when(is_csv, csv_text.records(text)).otherwise(
                    json_text.objects(col("frames"))
                ),
                "outline": json_text.collapse_objects(col("frames")),
            }
        )
        .withColumns(
            {
                "shape": json_text.shape(col("outline"), records),
                "keys": when(is_json, transform(records, json_text.keys)),
            }
        )
        .select(
            *_FILE_KEY_COLUMNS,
            "start",
            "shape",
            "records",
            col("file_bytes").isNotNull().alias("accessible"),
            is_well_formed.alias("well_formed"),
            (
                when(~is_well_formed, _part_error())
                if explain
                else lit(None).cast(_ERROR_SCHEMA)
            ).alias("fault"),
            header.alias("header"),
        )
    )


def _with_single_part_file_stats(parts: DataFrame) -> DataFrame:
    """Add file-level statistics to parts that each contain a whole file."""
    return parts.withColumns(
        {"record_count": _record_count(), "records_before": lit(0).cast("bigint")}
    )


def _with_multipart_file_stats(parts: DataFrame) -> DataFrame:
    """Add file-level statistics to each part. Only one metadata row per part is aggregated, never the record text."""
    parts = materialize(parts)
    shape = col("shape")
    part_record_count = col("own_records")
    file_window = Window.partitionBy("file_name")
    file_shape = (
        when(count("*").over(file_window) == 1, shape)
        .when(
            every((shape == "array") & (part_record_count > 0)).over(file_window),
            "array",
        )
        .when(
            every((shape != "array") & ~col("spans_lines")).over(file_window), "lines"
        )
    )
    parts_with_stats = parts.withColumns(
        {
            "own_records": _record_count(),
            "spans_lines": json_text.has_multiline_object(col("records")),
        }
    )
    part_metadata = materialize(
        parts_with_stats.select(
            "file_name",
            "route",
            "start",
            "header",
            part_record_count,
            file_shape.alias("shape"),
            every("accessible").over(file_window).alias("accessible"),
            every("well_formed").over(file_window).alias("well_formed"),
            F.min("fault").over(file_window).alias("fault"),
            F.sum(part_record_count).over(file_window).alias("record_count"),
            (
                F.sum(part_record_count).over(file_window.orderBy("start"))
                - part_record_count
            ).alias("records_before"),
        )
    )
    metadata_lookup = part_metadata.drop("route", "header", "own_records").join(
        _merge_part_headers(part_metadata), "file_name", "left"
    )
    return lookup_join(
        parts.select(*_FILE_KEY_COLUMNS, "start", "records"),
        metadata_lookup,
        ["file_name", "start"],
        salt("start"),
        "inner",
    )


def _merge_part_headers(part_metadata: DataFrame) -> DataFrame:
    """Return one header per file: the first non-empty part's for CSV, or the distinct keys of all parts for JSON."""
    is_csv = col("route") == CSV
    header_parts = part_metadata.filter(
        (col("own_records") > 0) & (~is_csv | (col("records_before") == 0))
    )
    distinct_headers = header_parts.groupBy("file_name", "route", "header").agg(
        F.min("start").alias("start")
    )
    column_names = flatten(
        sort_array(collect_list(struct("start", "header")))["header"]
    )
    header = when(is_csv, column_names).otherwise(array_distinct(column_names))
    return (
        distinct_headers.groupBy("file_name", "route")
        .agg(header.alias("header"))
        .drop("route")
    )


def _record_count() -> Column:
    return coalesce(array_size("records"), lit(0)).cast("bigint")


def _split_into_blocks(parts: DataFrame, block_records: int) -> DataFrame:
    """Determine each file's state and split its parts into blocks.

    All derived columns are emitted by the generator. This prevents predicate pushdown of downstream filters
    on those columns, which would parse the text a second time.
    """
    shape = col("shape")
    empty_array = array().cast("array<string>")
    is_complete = (
        (col("route") == CSV)
        | (shape == "array")
        | (shape.isNotNull() & (col("record_count") > 0))
    )
    state = (
        when(col("route") == UNSUPPORTED, UNSUPPORTED)
        .when(~col("accessible"), INACCESSIBLE)
        .when(col("well_formed") & is_complete, READABLE)
        .otherwise(UNREADABLE)
    )
    is_readable = col("state") == READABLE

    def build_block(offset: Column) -> Column:
        return struct(
            "state",
            when(is_readable, shape).alias("shape"),
            coalesce(when(is_readable, col("header")), empty_array).alias("header"),
            when(is_readable, col("record_count")).otherwise(0).alias("record_count"),
            (col("start") + offset == 0).alias("is_first"),
            (col("records_before") + offset).alias("records_before"),
            when(is_readable, F.slice("records", offset + 1, block_records))
            .otherwise(empty_array)
            .alias("records"),
        )

    last_index = greatest(when(is_readable, size("records") - 1), lit(0))
    offsets = sequence(lit(0), last_index, lit(block_records))
    empty_file_error = error_struct(
        "no_content", lit("the file is empty or only white space")
    )
    shape_error = when(col("record_count") == 0, empty_file_error).otherwise(
        error_struct("invalid_json", lit(_INVALID_JSON_SHAPE_MESSAGE))
    )
    file_error = when(col("well_formed") & ~is_complete, shape_error).otherwise(
        col("fault")
    )
    parts_with_state = parts.withColumns({"state": state, "fault": file_error})
    return parts_with_state.select(
        *_FILE_KEY_COLUMNS, "fault", inline(transform(offsets, build_block))
    )
