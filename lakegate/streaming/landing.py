"""Process landing files as they arrive, exactly once, even across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakegate.plans.live import BronzeJob
from lakegate.plans.validation import ValidationJob
from lakegate.sources.landing import list_folder
from lakegate.streaming.runner import start

FileJob = Callable[[SparkSession, str], ValidationJob | BronzeJob]


def stream_files(
    files: DataFrame, job: FileJob, output: str, every: str | None = None
) -> StreamingQuery:
    """Run ``ValidationJob`` or ``BronzeJob`` on each micro-batch of a stream of whole files.

    The job's ledger prevents a file from being processed twice, whether Spark replays it or it is redelivered.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        job(batch_df.sparkSession, output).run(batch_df)

    return start(files, process_batch, f"{output}/checkpoints/files", every)


def watch_folder(
    spark: SparkSession, landing_dir: str, job: FileJob, output: str, every: str
) -> StreamingQuery:
    """Poll a landing folder and run a job on new files. Producers must move files in only once fully written.

    The stream is only a timer, and each micro-batch lists the folder, because Spark's file source skips empty
    files and files whose names start with an underscore.
    """

    def poll_folder(tick_df: DataFrame, _: int) -> None:
        job(tick_df.sparkSession, output).run(
            list_folder(tick_df.sparkSession, landing_dir)
        )

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(rate_stream, poll_folder, f"{output}/checkpoints/folder", every)
