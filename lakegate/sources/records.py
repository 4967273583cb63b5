"""Resolve each block's column names and read its records by name.

Headers vary between files, so names are resolved to positions once per block, and each record is then read
by position. A single scan handles all files, regardless of the number of layouts.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    exists,
    get,
    isnull,
    lit,
    lower,
    map_entries,
    map_filter,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    transform_keys,
    when,
    zip_with,
)

from lakegate.functions import csv_text, json_text
from lakegate.functions.text import contains_any, normal_name
from lakegate.sources.landing import CSV

# Keywords that identify a CSV's first record as a header.
HEADER_KEYWORDS = ("id", "order", "date", "revenue", "product", "amount")

# The columns of a headerless file with a price and a quantity.
SIX_COLUMN_LAYOUT = (
    "order_id",
    "customer_id",
    "product",
    "unit_price",
    "quantity",
    "order_date",
)


def mentions_header_word(cells: Column) -> Column:
    """Return whether any cell contains a header keyword. Data such as ``Pan Lid`` causes a false positive."""
    return contains_any(lower(concat_ws(",", cells)), HEADER_KEYWORDS)


def names_header_word(cells: Column) -> Column:
    """Return whether any normalized cell equals a header keyword, ``order_id`` or ``order_date``."""
    return exists(
        cells,
        lambda cell: normal_name(cell).isin(*HEADER_KEYWORDS, "order_id", "order_date"),
    )


def resolve_column_names(
    blocks_df: DataFrame,
    layout: Column | None = None,
    aliases: Mapping[str, str] | None = None,
    is_header: Callable[[Column], Column] = mentions_header_word,
) -> DataFrame:
    """Add ``columns``, ``headerless``, ``header_records`` and ``data_records`` to every block.

    A CSV's first record is its header, unless a ``layout`` for headerless files is given and the record fails
    ``is_header``. ``columns`` holds the trimmed, lowercased and aliased name at each position. When names collide,
    an unaliased column takes precedence, then the leftmost; the other names are set to null.
    """
    is_csv = col("route") == CSV
    header = col("header")
    headerless = col("headerless")
    lacks_header = lit(False) if layout is None else is_csv & ~is_header(header)
    header_names = transform(header, normal_name)
    names, targets, sorted_targets, duplicates = map(
        col, ("_names", "_targets", "_ordered", "_repeated")
    )

    def deduplicate_name(target: Column, index: Column) -> Column:
        candidates = when(array_contains(names, target), names).otherwise(targets)
        return when(
            ~array_contains(duplicates, target)
            | (array_position(candidates, target) == index + 1),
            target,
        )

    return (
        blocks_df.withColumn("headerless", lacks_header)
        .withColumns(
            {
                "_names": (
                    header_names
                    if layout is None
                    else when(headerless, layout).otherwise(header_names)
                ),
                "header_records": (
                    is_csv & ~headerless & (col("record_count") > 0)
                ).cast("int"),
            }
        )
        .withColumn(
            "_targets",
            (
                transform(names, lambda name: _resolve_alias(name, aliases))
                if aliases
                else names
            ),
        )
        .withColumn("_ordered", sort_array(targets))
        .withColumn(
            "_repeated",
            array_distinct(
                F.filter(
                    sorted_targets, lambda name, i: name == get(sorted_targets, i + 1)
                )
            ),
        )
        .withColumns(
            {
                "columns": when(size(duplicates) == 0, targets).otherwise(
                    transform(targets, deduplicate_name)
                ),
                "data_records": col("record_count") - col("header_records"),
            }
        )
        .drop("_names", "_targets", "_ordered", "_repeated")
    )


def _resolve_alias(name: Column, aliases: Mapping[str, str]) -> Column:
    return coalesce(
        create_map(*(lit(text) for pair in aliases.items() for text in pair))[name],
        name,
    )


def has_columns(names: Sequence[str]) -> Column:
    """Return whether a block's resolved columns include all of ``names``."""
    return size(array_except(lit(list(names)), "columns")) == 0


def column_positions(names: Sequence[str]) -> Column:
    """Return the 1-based position of each name in a block's resolved columns, or 0 if it is missing."""
    return transform(
        lit(list(names)), lambda name: array_position("columns", name).cast("int")
    )


def data_records(
    resolved_df: DataFrame,
    is_usable: Column | None = None,
    *,
    about_file: Column | None = None,
) -> DataFrame:
    """Explode the blocks that satisfy ``is_usable`` into data records, adding ``row_seq``, ``cells`` and ``keys``.

    ``keys`` holds a JSON record's field names and is null for CSV; the functions below handle both formats. If
    ``about_file`` is given, each file also produces one metadata row with no cells and a ``row_seq`` of 0. Only that
    row has the value in its ``file`` column, so files and records can be validated in the same scan.

    Do not read ``header`` or ``columns`` from the result: a JSON file may have as many keys as records, and all of
    them would be copied to every row.
    """
    raw_records = (
        col("records")
        if is_usable is None
        else when(is_usable, col("records")).otherwise(array())
    )
    position = col("_place")
    record = col("_entry")
    row_seq = col("records_before") + position - col("header_records")
    row_filter = (position > 0) & (row_seq > 0)
    entries = concat(array(lit(None).cast("string")), raw_records)
    new_columns = {}
    if about_file is not None:
        row_filter |= (position == 0) & col("is_first")
        entries = arrays_zip(
            entries.alias("record"),
            array(when(col("is_first"), about_file)).alias("file"),
        )
        record, new_columns = record["record"], {"file": record["file"]}

    is_csv = col("route") == CSV
    new_columns["row_seq"] = when(position > 0, row_seq).otherwise(0)
    new_columns["cells"], new_columns["keys"] = cells_of(record), when(
        ~is_csv, json_text.keys(record)
    )
    exploded_df = resolved_df.select("*", posexplode(entries).alias("_place", "_entry"))
    return (
        exploded_df.filter(row_filter)
        .withColumns(new_columns)
        .drop("records", "_place", "_entry")
    )


def cells_of(record: Column) -> Column:
    """Parse a raw record into an array of strings: CSV cells, or JSON object values in key order."""
    json_cells = transform(json_text.extract_raw_values(record), json_text.value_text)
    return when(col("route") == CSV, csv_text.cells(record)).otherwise(json_cells)


def address(position: Column) -> Column:
    """Convert a 1-based column position to a field address: a CSV index (``place``) or a JSON ``key``."""
    key = when(col("route") != CSV, get("header", position - 1))
    return struct((position - 1).cast("int").alias("place"), key.alias("key"))


def _get_json_value(key: Column) -> Column:
    return when(key.isNotNull(), json_text.get_value(col("keys"), col("cells"), key))


def text_at(found: Column) -> Column:
    """Return a data record's string value at an ``address``, or null if the field is missing."""
    return when(isnull("keys"), get("cells", found["place"])).otherwise(
        _get_json_value(found["key"])
    )


def record_fields() -> Column:
    """Return a data record's fields, each with its ``text`` and its CSV index (``place``) or JSON ``key``."""

    def build_field(index: Column | None, key: Column | None, text: Column) -> Column:
        return struct(lit(index), lit(key), text).cast(
            "struct<place: int, key: string, text: string>"
        )

    members = map_entries(json_text.members_to_map(col("keys"), col("cells")))
    json_fields = transform(
        members, lambda member: build_field(None, member["key"], member["value"])
    )
    return when(
        isnull("keys"), transform("cells", lambda text, i: build_field(i, None, text))
    ).otherwise(json_fields)


def read_columns(
    resolved_df: DataFrame,
    names: Sequence[str],
    is_usable: Column | None = None,
    *,
    about_file: Column | None = None,
    others: bool = False,
) -> DataFrame:
    """Return ``data_records`` with a ``row`` struct of the requested columns as strings, null where missing.

    If ``others`` is set, add an ``others`` map of the record's non-null values in the file's remaining named columns,
    which must not be aliased. The cost of a JSON record depends on its own key count, not on that of the whole file.
    """
    is_csv = col("route") == CSV
    positions = column_positions(names)
    bindings = {
        "_wanted_keys": when(
            ~is_csv, transform(positions, lambda position: get("header", position - 1))
        ),
        "_positions": when(is_csv, positions).otherwise(
            sequence(lit(1), lit(len(names)))
        ),
    }
    new_columns = {
        "_texts": when(is_csv, col("cells")).otherwise(
            transform("_wanted_keys", _get_json_value)
        )
    }
    if others:
        extra_names = transform(
            "columns", lambda name: when(~name.isin("", *names), name)
        )
        excluded_keys = zip_with(
            "header", extra_names, lambda key, name: when(name.isNull(), key)
        )
        bindings |= {
            "_further": when(is_csv, extra_names),
            "_spoken_for": when(~is_csv, array_compact(excluded_keys)),
        }
        new_columns["others"] = _extra_fields()
    row = struct(
        *(
            get("_texts", col("_positions")[index] - 1).alias(name)
            for index, name in enumerate(names)
        )
    )
    records_df = data_records(
        resolved_df.withColumns(bindings), is_usable, about_file=about_file
    )
    return (
        records_df.withColumns(new_columns)
        .withColumn("row", row)
        .drop(*bindings, "_texts")
    )


def _extra_fields() -> Column:
    pairs = arrays_zip(col("_further").alias("name"), col("cells").alias("text"))
    csv_extras = map_from_entries(
        F.filter(
            pairs, lambda pair: pair["name"].isNotNull() & pair["text"].isNotNull()
        )
    )
    members = json_text.members_to_map(col("keys"), col("cells"))
    json_extras = map_filter(
        members,
        lambda key, text: text.isNotNull() & ~array_contains("_spoken_for", key),
    )
    return when(isnull("keys"), csv_extras).otherwise(
        transform_keys(json_extras, lambda key, _: normal_name(key))
    )
