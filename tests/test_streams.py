"""Tests that streaming results match batch results regardless of micro-batch boundaries, input order and restarts."""

import os
import random
import re
import time
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce, count, lit

from lakegate.columns import REQUIRED_COLUMNS
from lakegate.plans.daily_gold import IncrementalGold
from lakegate.plans.live import BronzeJob
from lakegate.plans.validation import ValidationJob
from lakegate.queries import gold, streams
from lakegate.queries.period import AS_OF
from lakegate.sources.datasets import load, load_stream, read_stream
from lakegate.storage import batches
from lakegate.streaming import monitors, orders, runner
from lakegate.streaming.landing import stream_files, watch_folder
from tests import plain_python as plain
from tests.awkward_tables import HEADER, write_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    write_landing_files,
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture
def deliver(spark, tables, tmp_path):
    """Return a function that streams a table's rows in random order over three micro-batches.

    Two of the input files have very old modification times. The second batch's commit is deleted to simulate a
    crash, and the query then restarts from its checkpoint.
    """

    def run_stream(table_name, start_query):
        table = pq.read_table(f"{tables}/{table_name}.parquet")
        source_dir = tmp_path / f"{table_name}.parquet"
        output_dir = tmp_path / "out"
        shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
        source_dir.mkdir()
        for batch_ids in ([0, 1], [2]):
            for commit_file in output_dir.glob("checkpoints/*/commits/*1*"):
                commit_file.unlink()
            for batch_id in batch_ids:
                pq.write_table(
                    table.take(shuffled_indices[batch_id::3]),
                    source_dir / f"{batch_id}.parquet",
                )
            os.utime(source_dir / f"{batch_ids[0]}.parquet", (1, 1))
            query = start_query(
                load_stream(spark, str(tmp_path), table_name, files_per_batch=1),
                output=str(output_dir),
            )
            query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]
        return str(output_dir)

    return run_stream


def test_validation_stream_matches_batch(spark, tables, deliver):
    job = ValidationJob(
        spark, deliver("landing_files", partial(stream_files, job=ValidationJob))
    )
    rows = plain.expected_accepted_orders(tables)
    assert_rows(
        job.ledger().select("file_name", "reason"),
        [(file.name, file.verdict()[1]) for file in plain.drops(tables)],
    )
    assert_rows(
        job.silver().select("order_id"),
        {(row[2],) for row in rows if None not in row[2:4]},
    )
    assert_rows(
        job.quarantine().select("source_file", "row_seq"),
        [row[:2] for row in rows if None in row[2:4]],
    )


def test_bronze_stream_matches_batch(spark, tables, deliver):
    bronze_df = BronzeJob(
        spark, deliver("landing_files", partial(stream_files, job=BronzeJob))
    ).bronze()
    assert_rows(
        bronze_df.select("source_file", "row_seq"),
        [(row["source_file"], row["row_seq"]) for row in plain.bronze(tables)],
    )


def test_split_stream_routes_each_row_to_validated_or_quarantine(
    spark, tables, deliver
):
    output_dir = deliver("wide_orders", orders.stream_split)
    valid_df, quarantine_df = (
        orders.layer(spark, output_dir, name).read()
        for name in ("validated", "quarantine")
    )
    union_df = valid_df.unionByName(quarantine_df, allowMissingColumns=True)
    source_df = load(spark, tables, "wide_orders")
    assert_rows(union_df.select(*source_df.columns), source_df)
    outcomes = union_df.groupBy(
        "source_file", coalesce("rejection_reason", lit("validated")).alias("outcome")
    )
    assert_matches_sql(
        outcomes.agg(count("*").alias("row_count")),
        tables,
        streams.OUTCOMES_PER_FILE_SQL,
    )


def assert_one_source_row_per_pair(silver_df, source_df):
    assert_rows(
        silver_df.select(*REQUIRED_COLUMNS),
        source_df.select(*REQUIRED_COLUMNS).distinct(),
    )
    assert silver_df.exceptAll(source_df.select(*silver_df.columns)).isEmpty()


def test_silver_stream_deduplicates_orders(spark, tables, deliver):
    silver_df = orders.layer(
        spark, deliver("wide_orders", orders.stream_silver), "silver"
    ).read()
    assert silver_df.filter("processing_timestamp IS NULL").isEmpty()
    assert_one_source_row_per_pair(
        silver_df.drop("processing_timestamp", "batch_no"),
        load(spark, tables, "wide_orders"),
    )


def test_silver_query_deduplicates_orders(spark, data_dir):
    assert_one_source_row_per_pair(
        streams.stream_silver_dedup(spark, data_dir),
        load(spark, data_dir, "wide_orders"),
    )


@pytest.mark.parametrize("tidy_every", [1, batches.TIDY_EVERY])
def test_gold_stream_matches_batch(spark, tables, deliver, monkeypatch, tidy_every):
    monkeypatch.setattr(batches, "TIDY_EVERY", tidy_every)
    gold_table = IncrementalGold(spark, deliver("wide_orders", orders.stream_gold))
    assert_matches_sql(gold_table.read(), tables, gold.DAILY_COUNTS_SQL)
    assert sorted(os.listdir(gold_table.root)) == [
        "checkpoints",
        "gold",
        "time_changes",
    ]
    with pytest.raises(RuntimeError, match="kept by a stream"):
        gold_table.apply(load(spark, tables, "wide_orders"), 3)


def test_micro_batch_emits_increased_maxima_and_updates_state_only_for_its_keys(
    spark, tmp_path
):
    rng = random.Random(3)
    maxima = {}
    expected = []
    expected_update_counts = []
    actual = []
    (tmp_path / "in").mkdir()
    for batch_id in range(9):
        keys = rng.choices([None, *range(12)], k=10)
        values = [None, *(rng.randint(0, 5 + batch_id) for _ in keys[1:])]
        pq.write_table(
            pa.table({"key": keys, "value": values}),
            path := tmp_path / "in" / f"{batch_id}.parquet",
        )
        os.utime(path, (batch_id + 1, batch_id + 1))
        previous = dict(maxima)
        for key, value in zip(keys[1:], values[1:]):
            maxima[key] = max(value, maxima.get(key, value))
        expected.append(
            {
                (key, value, previous.get(key))
                for key, value in maxima.items()
                if value != previous.get(key)
            }
        )
        expected_update_counts.append(len(set(keys)))
    df = (
        spark.readStream.schema("key long, value long")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/in")
    )
    updates_df = runner.get_increased_maxima(df, ["key"], "value", "previous")
    query = runner.start(
        updates_df,
        lambda batch, _: actual.append(set(map(tuple, batch.collect()))),
        f"{tmp_path}/state",
        None,
        "update",
    )
    query.awaitTermination()
    assert actual == expected
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == expected_update_counts


def test_gold_stream_codegen_stays_within_jit_method_size_limit(
    spark, tables, tmp_path
):
    query = orders.stream_gold(load_stream(spark, tables, "wide_orders"), str(tmp_path))
    query.awaitTermination()
    codegen_output = spark._jvm.PythonSQLUtils.explainString(
        query._jsq.streamingQuery().lastExecution(), "codegen"
    )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:([0-9]+)", codegen_output)))
        <= 8000
    )


def test_gold_does_not_double_count_null_id_redelivered_or_undated_orders(
    spark, tmp_path
):
    schema = "order_id string, order_date string"
    source_dir = tmp_path / "in"
    loads = [
        [
            (None, "2025-01-01"),
            ("resent", "2025-01-02"),
            ("dated later", None),
            ("never dated", "soon"),
        ],
        [
            (None, None),
            ("resent", "01/02/2025"),
            ("resent", "2025-01-02"),
            ("never dated", None),
        ],
        [],
        [
            (None, "2025-02-01T10:00:00"),
            (None, "2025-01-05"),
            ("resent", "2024-12-31"),
            ("dated later", "2025-01-02"),
        ],
    ]
    source_dir.mkdir()
    for load_no, rows in enumerate(loads, 1):
        pq.write_table(
            make_arrow_table(rows, schema), path := source_dir / f"{load_no}.parquet"
        )
        os.utime(path, (load_no, load_no))
    orders.stream_gold(
        read_stream(spark, str(source_dir), schema, 1), str(tmp_path / "out")
    ).awaitTermination()
    expected = [
        (date(2025, 1, 2), 2, "2025-01-02 00:00:00"),
        (date(2025, 2, 1), 1, "2025-02-01 10:00:00"),
    ]
    assert_rows(IncrementalGold(spark, str(tmp_path / "out")).read(), expected)


def test_quality_check_stream_matches_batch(spark, tables, deliver):
    checks_df = monitors.read_current_checks(
        spark, deliver("narrow_orders", partial(monitors.stream_checks, as_of=AS_OF))
    )
    assert_matches_sql(
        checks_df.select("check_name", "status", "observed"),
        tables,
        streams.RUNNING_CHECKS_SQL,
    )


def test_run_status_stream_matches_batch(spark, tables, deliver):
    status_df = monitors.read_current_run_status(
        spark, deliver("run_events", monitors.stream_run_status)
    )
    columns = [
        "dag_id",
        "run_id",
        "event_id",
        "status",
        "task_id",
        "try_number",
        "message",
        "recorded_at",
    ]
    assert_matches_sql(
        status_df.select(*columns), tables, streams.CURRENT_RUN_STATUS_SQL
    )


def test_watch_folder_detects_empty_and_underscore_prefixed_files(spark, tmp_path):
    landing_dir = write_landing_files(tmp_path / "in", {"_a.csv": HEADER + "1,d\n"})
    output_dir = tmp_path / "out"

    def await_batch(batch_no):
        deadline = time.monotonic() + 120
        while not Path(f"{output_dir}/ledger/batch_no={batch_no}/_SUCCESS").exists():
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline

    for batch_no, file_name in enumerate(["empty.csv", "after a restart.txt"], 1):
        query = watch_folder(
            spark, landing_dir, ValidationJob, str(output_dir), "1 second"
        )
        try:
            await_batch(batch_no)
            write_landing_files(tmp_path / "in", {file_name: ""})
            await_batch(batch_no + 1)
        finally:
            query.stop()
    ledger_df = ValidationJob(spark, str(output_dir)).ledger()
    expected = {
        "_a.csv": None,
        "empty.csv": "empty_file",
        "after a restart.txt": "unsupported_format",
    }
    assert_rows(ledger_df.select("file_name", "reason"), expected.items())
