"""Test helpers for building small tables and comparing results regardless of row order."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lakegate.sources.datasets import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = {
        name: ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_landing_rows(
    contents: Mapping[str, str | bytes], start_time: datetime = datetime(2025, 3, 1)
) -> list[tuple]:
    """Build landing table rows with arrival times one hour apart."""
    return [
        (
            name,
            start_time + timedelta(hours=index),
            content.encode() if isinstance(content, str) else content,
        )
        for index, (name, content) in enumerate(contents.items())
    ]


def make_landing_df(
    spark: SparkSession, contents: Mapping[str, str | bytes]
) -> DataFrame:
    return make_df(spark, make_landing_rows(contents), "landing_files")


def write_landing_files(folder: Path, contents: Mapping[str, str | bytes]) -> str:
    """Write files to a landing folder on disk and return its path."""
    folder.mkdir(exist_ok=True, parents=True)
    for name, _, content in make_landing_rows(contents):
        (folder / name).write_bytes(content)
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection.execute(query)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(status_store.lastStageAttempt(stage).inputRecords() for stage in stages)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"
    counts = len(actual_rows), len(expected_rows)
    assert (
        counts[0] == counts[1]
    ), f"first unmatched row: {max(actual_rows, expected_rows, key=len)[min(counts)]}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the column names, types and rows match the result of a DuckDB query."""
    result = run_sql(data_dir, query)
    assert [
        (name, SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in actual_df.dtypes
    ] == [(column[0], str(column[1])) for column in result.description]
    assert_rows(actual_df, result.fetchall())
