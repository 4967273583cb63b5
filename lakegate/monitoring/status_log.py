"""Log job status events in the format that ``lakegate.monitoring.runs`` analyses."""

import time
import traceback
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakegate.functions.dates import timestamp_literal
from lakegate.monitoring.runs import ERROR, RUNNING, SUCCESS
from lakegate.sources.datasets import SCHEMAS
from lakegate.storage import files
from lakegate.storage.tables import append_table


@dataclass(frozen=True)
class StatusLog:
    """An append-only Parquet table of run events."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["run_events"]).parquet(self.path)

    @contextmanager
    def attempt(self, dag_id: str, run_id: str, task_id: str) -> Iterator[None]:
        """Log RUNNING on entry and SUCCESS on exit. On an exception, log ERROR with the traceback and re-raise."""
        task_key = {"dag_id": dag_id, "task_id": task_id, "run_id": run_id}
        attempt_key = {**task_key, "try_number": self._last_try(task_key) + 1}
        self._record(attempt_key, RUNNING, f"Started {task_id}")
        try:
            yield
        except Exception:
            self._record(
                attempt_key, ERROR, f"Failed in {task_id}", traceback.format_exc()
            )
            raise
        self._record(attempt_key, SUCCESS, f"Finished {task_id}")

    def _last_try(self, task_key: dict[str, str]) -> int:
        if not files.exists(self.spark, self.path):
            return 0
        events_df = self.read()
        for name, value in task_key.items():
            events_df = events_df.filter(col(name) == value)
        return events_df.select(F.max("try_number")).first()[0] or 0

    def _record(
        self, attempt_key: dict, status: str, message: str, exception_text: str = ""
    ) -> None:
        event = {
            "event_id": time.time_ns(),
            "status": status,
            "message": message,
            "exception_text": exception_text,
        }
        fields = [
            lit(value).alias(name) for name, value in {**event, **attempt_key}.items()
        ]
        append_table(
            self.spark.range(1, numPartitions=1).select(
                *fields, timestamp_literal().alias("recorded_at")
            ),
            self.path,
        )
