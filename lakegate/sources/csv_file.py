"""Read a single CSV file into a DataFrame, using its header for column names.

Spark's CSV reader cannot split a file when multiline fields are enabled. Reading the file as
blocks supports both, and also assigns row numbers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from lakegate.sources.blocks import READABLE, read_blocks
from lakegate.sources.catalog import infer_csv_types
from lakegate.sources.landing import CSV, list_folder
from lakegate.sources.records import data_records, resolve_column_names
from lakegate.sources.scans import TYPE_PARSERS, lineage_columns


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    infer_types: bool = False,
    with_lineage: bool = False,
) -> DataFrame:
    """Read a CSV file with string or inferred column types, optionally prepending lineage columns.

    Unnamed columns become ``column_N``. Raises ``ValueError`` if the file is unreadable or empty.
    """
    listing = list_folder(spark, path)
    blocks = read_blocks(listing, CSV)
    first_block = blocks.select("state", "header").first()
    if first_block is None or first_block.state != READABLE or not first_block.header:
        raise ValueError(f"{path} is not a readable .csv file with a header")

    column_types = (
        dict(infer_csv_types(listing).select("column_no", "inferred_type").collect())
        if infer_types
        else {}
    )
    columns = [
        TYPE_PARSERS[column_types.get(column_no, "string")](
            get("cells", column_no - 1)
        ).alias(name or f"column_{column_no}")
        for column_no, name in enumerate(first_block.header, 1)
    ]
    return data_records(resolve_column_names(blocks)).select(
        *(lineage_columns() if with_lineage else ()), *columns
    )
