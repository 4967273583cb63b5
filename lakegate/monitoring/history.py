"""Build table commit histories from the JSON files in their transaction logs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    desc,
    floor,
    forall,
    get,
    isnull,
    lit,
    regexp_extract,
    some,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lakegate.functions import json_text
from lakegate.functions.dates import from_epoch_millis, format_timestamp
from lakegate.functions.numbers import as_integer
from lakegate.functions.text import is_blank
from lakegate.operators.ordering import add_row_numbers
from lakegate.operators.skew import (
    ROWS_PER_SALT,
    salt,
    salted_join,
    with_group_aggregates,
)
from lakegate.sources import fetch
from lakegate.sources.datasets import SCHEMAS
from lakegate.sources.landing import list_folder, reader_format
from lakegate.storage import files
from lakegate.storage.workspace import materialize

# Operation shown for each layer's pending commit of live rows.
PENDING_OPERATIONS = {"bronze": "INGESTION", "silver": "CLEAN/DEDUP"}


def read_commit_files(
    spark: SparkSession, tables: Mapping[str, str], log_folder: str = "_delta_log"
) -> DataFrame:
    """Read the transaction log files of ``tables``, a mapping of layer to path. Tables without a log are skipped."""
    commit_files = spark.createDataFrame([], SCHEMAS["commit_files"])
    for layer, path in tables.items():
        if files.exists(spark, f"{path}/{log_folder}"):
            listing = fetch.as_single_parts(
                list_folder(spark, f"{path}/{log_folder}").withColumn(
                    "route", reader_format()
                )
            )
            fetched_df = fetch.fetch_parts(
                listing, fetch.PART_BYTES, spark.sparkContext.defaultParallelism
            )
            text = col("file_bytes").cast("string")
            commit_files = commit_files.union(
                fetched_df.select(lit(path), lit(layer), "file_name", text)
            )
    return commit_files


def _version_salt() -> Column:
    return salt(floor(col("version") / ROWS_PER_SALT))


def _parse_json_object(raw_json: Column) -> Column:
    """Parse a JSON object into a struct of ``keys`` and raw ``values``. Return null for non-objects."""
    members = struct(
        json_text.keys(raw_json).alias("keys"),
        json_text.extract_raw_values(raw_json).alias("values"),
    )
    return when(raw_json.startswith("{"), members)


def _get_json_field(object_col: str, key: Column | str) -> Column:
    return json_text.get_value(
        col(f"{object_col}.keys"), col(f"{object_col}.values"), key
    )


def _parse_commits(commit_files: DataFrame) -> DataFrame:
    """Return one row per commit, with ``damaged`` set if its file is unreadable or a line is not a JSON object."""
    version = regexp_extract("file_name", r"\A([0-9]{20})\.json\z", 1).try_cast(
        "bigint"
    )
    non_blank_lines = F.filter(split("file_text", "\n"), lambda line: ~is_blank(line))
    lines = transform(non_blank_lines, lambda line: btrim(line, lit(" \t\r")))
    # The key must appear literally or contain Unicode escapes, so this prefilter avoids parsing most lines.
    candidates = F.filter(
        "lines", lambda line: line.contains("commitInfo") | line.contains("\\u")
    )
    commit_info_lines = F.filter(
        candidates, lambda line: array_contains(json_text.keys(line), "commitInfo")
    )
    parameters = transform(
        sort_array(array_distinct("parameters.keys")),
        lambda key: concat(
            key, lit("="), json_text.string_value(_get_json_field("parameters", key))
        ),
    )
    blind_append = _get_json_field("info", "isBlindAppend")
    return (
        commit_files.filter(version.isNotNull())
        .withColumn("lines", lines)
        .withColumn("line", get(commit_info_lines, 0))
        .withColumn("action", _parse_json_object(col("line")))
        .withColumn("info", _parse_json_object(_get_json_field("action", "commitInfo")))
        .withColumn(
            "parameters",
            _parse_json_object(_get_json_field("info", "operationParameters")),
        )
        .select(
            "table_path",
            version.alias("version"),
            format_timestamp(
                from_epoch_millis(as_integer(_get_json_field("info", "timestamp")))
            ).alias("committed_at"),
            json_text.string_value(_get_json_field("info", "operation")).alias(
                "operation"
            ),
            array_join(parameters, "; ").alias("operation_parameters"),
            json_text.string_value(_get_json_field("info", "userName")).alias(
                "user_name"
            ),
            when(blind_append.isin("true", "false"), blind_append == "true").alias(
                "is_blind_append"
            ),
            json_text.string_value(_get_json_field("info", "engineInfo")).alias(
                "engine_info"
            ),
            (isnull("file_text") | ~forall("lines", json_text.is_object)).alias(
                "damaged"
            ),
        )
    )


def build_table_history(commit_files: DataFrame) -> DataFrame:
    """Return one row per table commit. Tables with a corrupt commit are excluded without affecting the others."""
    commits = materialize(_parse_commits(commit_files))
    valid_commits = with_group_aggregates(
        commits,
        ["table_path"],
        [some("damaged").alias("spoilt")],
        _version_salt(),
        having=~col("spoilt"),
    )
    return valid_commits.drop("damaged", "spoilt")


def build_history_with_pending(
    commit_files: DataFrame, has_pending_rows: bool
) -> DataFrame:
    """Return Bronze and Silver histories numbered newest first, prepending a pending entry if ``has_pending_rows``."""
    layer = col("layer")
    tables = (
        commit_files.filter(layer.isin(*PENDING_OPERATIONS))
        .select("table_path", layer)
        .distinct()
    )
    commits = salted_join(
        build_table_history(commit_files),
        tables,
        ["table_path"],
        _version_salt(),
        "inner",
    )
    display_cols = ["committed_at", "operation", "user_name", "is_blind_append"]
    entries = commits.select(*tables.columns, "version", *display_cols)
    numbered_df = add_row_numbers(
        entries, "place", [desc("version")], within=tables.columns
    )
    history = numbered_df.select(
        *tables.columns,
        (col("place") + int(has_pending_rows)).alias("entry_no"),
        col("version").cast("string"),
        *display_cols,
    )
    if not has_pending_rows:
        return history
    operation = coalesce(
        *(when(layer == name, label) for name, label in PENDING_OPERATIONS.items())
    )
    pending_entry = {
        "entry_no": lit(1),
        "version": lit("Pending"),
        "committed_at": lit("Real-time"),
        "operation": operation,
        "user_name": lit("System"),
        "is_blind_append": lit(True),
    }
    return history.unionByName(tables.withColumns(pending_entry))
