"""Queries that validate files, quarantine invalid rows and load Silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakegate.columns import ARRIVAL_ORDER_COLUMNS, NARROW_COLUMNS, WIDE_COLUMNS
from lakegate.operators import validation
from lakegate.operators.validation import REASON_COLUMN
from lakegate.plans import loads, medallion, refresh
from lakegate.plans.replay import replay_quarantine
from lakegate.plans.validation import ValidationJob
from lakegate.queries import shared_sql as sql
from lakegate.queries.period import AS_OF, split_loads
from lakegate.session import run_concurrently
from lakegate.sources.datasets import load
from lakegate.storage.batches import BATCH_COLUMN
from lakegate.storage.tables import Warehouse, read_table
from lakegate.storage.workspace import new_work_folder_path


def _run_validation_job(spark: SparkSession, data_dir: str) -> ValidationJob:
    job = ValidationJob(spark, new_work_folder_path(spark, "validation"))
    job.run(load(spark, data_dir, "landing_files"), AS_OF)
    return job


def validate_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job and return its ledger of file dispositions."""
    ledger = _run_validation_job(spark, data_dir).ledger()
    return ledger.select(
        "file_name", "disposition", "reason", "row_count", "dup_ratio", "null_ratio"
    )


def validate_landing_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job and return its Silver table."""
    return (
        _run_validation_job(spark, data_dir)
        .silver()
        .select(*NARROW_COLUMNS, "source_file")
    )


def validate_landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job and return its Quarantine table."""
    return (
        _run_validation_job(spark, data_dir)
        .quarantine()
        .select(*ARRIVAL_ORDER_COLUMNS, *NARROW_COLUMNS, REASON_COLUMN)
    )


def daily_validation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily validation runs over the full history and return a summary of each run."""
    job = ValidationJob(spark, new_work_folder_path(spark, "daily-validation"))
    job.catch_up(load(spark, data_dir, "landing_files"), as_of=AS_OF)
    return job.daily_runs()


def file_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files that are within the duplicate and null ratio thresholds, and return each file's result."""
    orders = load(spark, data_dir, "narrow_orders")
    return loads.load_accepted_files(
        orders, new_work_folder_path(spark, "accepted-rows")
    ).drop("null_rows")


FILE_QUALITY_GATE_SQL = """
SELECT source_file, count(*) AS row_count,
    (count(*) - count(DISTINCT (order_id, order_date, product, revenue))) / count(*) AS dup_ratio,
    count(*) FILTER (order_id IS NULL OR order_date IS NULL) / count(*) AS null_ratio,
    dup_ratio <= 0.5 AND null_ratio <= 0.5 AS accepted
FROM narrow_orders GROUP BY source_file
"""


def quarantine_with_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Validated and Quarantine tables, and return the quarantined rows with their rejection reasons."""
    warehouse = Warehouse(spark, new_work_folder_path(spark, "split"))
    medallion.write_validated_and_quarantine(
        load(spark, data_dir, "wide_orders"), warehouse
    )
    return warehouse.read("quarantine").select(
        *ARRIVAL_ORDER_COLUMNS, *WIDE_COLUMNS, REASON_COLUMN
    )


QUARANTINE_WITH_REASON_SQL = f"""
SELECT source_file, row_seq, {sql.WIDE}, rejection_reason FROM {sql.ORDERS_WITH_REJECTION_REASON} WHERE rejection_reason IS NOT NULL
"""


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by rejection reason, most frequent first."""
    return validation.rejection_breakdown(
        validation.with_rejection_reason(load(spark, data_dir, "wide_orders"))
    )


REJECTION_BREAKDOWN_SQL = f"""
SELECT rejection_reason, count(*) AS row_count,
    row_number() OVER (ORDER BY count(*) DESC, rejection_reason)::INT AS reason_no,
    (sum(count(*)) OVER ())::BIGINT AS quarantined_rows, count(*) OVER () AS distinct_reasons
FROM {sql.ORDERS_WITH_REJECTION_REASON} WHERE rejection_reason IS NOT NULL GROUP BY rejection_reason
"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Quarantine and Silver, replay the rows rejected for an invalid date, and return each row's outcome."""
    warehouse = Warehouse(spark, new_work_folder_path(spark, "replay"))
    validated, quarantine = validation.split(load(spark, data_dir, "wide_orders"))
    run_concurrently(
        spark,
        lambda: warehouse.overwrite("silver", medallion.silver_rows(validated, AS_OF)),
        lambda: warehouse.overwrite("quarantine", quarantine),
    )
    return replay_quarantine(warehouse, AS_OF).select(
        *ARRIVAL_ORDER_COLUMNS, "order_id", "order_date", "repaired_date", "outcome"
    )


QUARANTINE_REPLAY_SQL = f"""
WITH retried AS (
    SELECT source_file, row_seq, order_id, order_date, strftime(order_time, '%Y-%m-%d') AS repaired_date,
        CASE WHEN order_time IS NULL THEN 'invalid_order_date'
             WHEN customer_id IS NULL THEN 'missing_customer_id'
             WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'missing_order_id' END AS new_reason
    FROM {sql.ORDERS_WITH_REJECTION_REASON} WHERE rejection_reason = 'invalid_order_date')
SELECT source_file, row_seq, order_id, order_date, repaired_date,
    CASE WHEN new_reason IS NOT NULL THEN new_reason
         WHEN order_id NOT IN (SELECT order_id FROM {sql.STORED_SILVER})
            AND row_number() OVER (PARTITION BY order_id, new_reason ORDER BY source_file, row_seq) = 1 THEN 'released'
         ELSE 'duplicate' END AS outcome
FROM retried
"""


def silver_append_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two loads sequentially and return the final Silver table."""
    store = loads.SilverStore(spark, new_work_folder_path(spark, "silver-loads"))
    for load_no, orders in enumerate(
        split_loads(load(spark, data_dir, "narrow_orders")), 1
    ):
        store.append(orders, load_no, AS_OF)
    return store.silver.read().select(
        "order_id",
        col(BATCH_COLUMN).alias("load_no"),
        *NARROW_COLUMNS[1:],
        *ARRIVAL_ORDER_COLUMNS,
    )


def validate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incomplete people records and return Silver, deduplicated by ID with null ages set to 0."""
    people = load(spark, data_dir, "people")
    rules = loads.LoadRules(
        required=("person_id", "person_name"),
        keys=("person_id",),
        order=(),
        fills={"age": 0},
    )
    store = loads.SilverStore(spark, new_work_folder_path(spark, "people"), rules)
    store.append(people, 1, AS_OF)
    return store.silver.read().select(*people.columns)


VALIDATE_PEOPLE_SQL = """
SELECT person_id, person_name, coalesce(age, 0) AS age FROM people
WHERE person_id IS NOT NULL AND person_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY person_name, people.age NULLS FIRST) = 1
"""


def _write_cleaned_people(spark: SparkSession, data_dir: str) -> str:
    output_dir = new_work_folder_path(spark, "cleaned")
    refresh.clean_dataset(load(spark, data_dir, "people"), output_dir, as_of=AS_OF)
    return output_dir


def clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the people dataset, impute null ages with the mean, then write and return the result."""
    return read_table(spark, _write_cleaned_people(spark, data_dir)).drop(
        "processed_time"
    )


CLEAN_DATASET_SQL = """
WITH kept AS (SELECT DISTINCT * FROM people)
SELECT person_id, person_name, coalesce(age, (SELECT round_even(avg(age), 0) FROM kept), 0)::INT AS age FROM kept
"""


def verify_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned people dataset, then read it back and describe its columns."""
    return refresh.describe_output(spark, _write_cleaned_people(spark, data_dir))
