"""Reporting dates and cutoffs for the built-in queries. Jobs and operators take these as parameters."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakegate.functions.dates import timestamp_literal

AS_OF = datetime(2026, 1, 1)
BAD_LOAD_RANGE = (datetime(2025, 11, 1), datetime(2025, 12, 1))
NEW_LOAD_FROM = datetime(2025, 12, 1)
TRAINING_CUTOFF = datetime(2025, 10, 1)
FORECAST_FROM = date(2025, 12, 4)
REPORT_RANGE = (date(2025, 11, 15), date(2025, 12, 14))


def split_loads(
    df: DataFrame, cutoff: datetime = NEW_LOAD_FROM
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those ingested before ``cutoff`` and those ingested at or after it."""
    is_before_cutoff = col("ingestion_timestamp") < timestamp_literal(cutoff)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)
