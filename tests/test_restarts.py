"""Tests that interrupted or rerun jobs neither lose nor duplicate rows."""

from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pytest

from lakegate.monitoring.runs import summarise_runs
from lakegate.plans import daily_gold, refresh
from lakegate.plans.current_orders import CurrentOrders
from lakegate.plans.live import BronzeJob
from lakegate.plans.loads import SilverStore, load_accepted_files
from lakegate.plans.medallion import write_layers
from lakegate.plans.replay import replay_quarantine
from lakegate.plans.validation import ValidationJob
from lakegate.storage import files
from lakegate.storage.batches import BatchTable
from lakegate.storage.tables import LAYERS, Warehouse
from tests.awkward_tables import HEADER
from tests.support import assert_rows, make_landing_df, make_df, write_landing_files

AS_OF = datetime(2026, 1, 1)


class Stopped(Exception):
    pass


@contextmanager
def stopped_at(target, attribute, predicate=lambda *args: True):
    """Interrupt the job by raising Stopped in place of a call whose positional arguments match the predicate."""
    original = getattr(target, attribute)

    def interrupt(*args, **kwargs):
        if predicate(*args):
            raise Stopped
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(target, attribute, interrupt)
        yield


def interrupt_at_table_write(table_name):
    return stopped_at(
        BatchTable, "write", lambda table, *_: table.path.endswith(table_name)
    )


def orders(spark, *ids_and_dates, source="a.csv"):
    rows = [
        (order_id, 1, "Mug", 2.5, 1, day, None, AS_OF, source, seq)
        for seq, (order_id, day) in enumerate(ids_and_dates)
    ]
    return make_df(spark, rows, "wide_orders")


def written(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@pytest.mark.parametrize("table", ["quarantine", "silver", "ledger"])
def test_validation_resumes_and_picks_up_new_files(spark, tmp_path, table):
    job = ValidationJob(spark, str(tmp_path / "out"))
    landing_dir = write_landing_files(
        tmp_path / "in", {"m.csv": HEADER + "1,d\n2,d\n,d\n"}
    )
    job.run_folder(landing_dir)
    write_landing_files(tmp_path / "in", {"b.csv": HEADER + "2,e\n3,e\n4,\n"})
    with interrupt_at_table_write(table):
        job.run_folder(landing_dir)
    assert job.silver().count() == 2

    write_landing_files(
        tmp_path / "in", {"_c.json": '{"id": 5, "date": "f"}', "d.txt": ""}
    )
    job.run_folder(landing_dir)
    assert_rows(
        job.silver().select("order_id", "order_date"),
        [("1", "d"), ("2", "d"), ("3", "e"), ("5", "f")],
    )
    assert_rows(
        job.quarantine().select("rejection_reason"),
        [("missing_order_id",), ("missing_order_date",)],
    )
    assert job.ledger().count() == 4
    assert job.silver().filter("processing_timestamp IS NULL").isEmpty()

    mtimes_before = written(job.output)
    job.run_folder(landing_dir)
    assert written(job.output) == mtimes_before


def test_catch_up_logs_each_attempt_and_skips_completed_days(spark, tmp_path):
    arrivals = {"z.csv": datetime(2025, 1, 1, 5), "a.csv": datetime(2025, 1, 1, 6)}
    landing_df = make_df(
        spark,
        [
            (name, ts, f"{HEADER}1,d\n{name},d\n".encode())
            for name, ts in arrivals.items()
        ],
        "landing_files",
    )
    job = ValidationJob(spark, str(tmp_path))
    job.catch_up(landing_df, date(2025, 1, 1))
    first_day_mtimes = written(tmp_path)
    with interrupt_at_table_write("ledger"):
        job.catch_up(landing_df, date(2025, 1, 2))
    job.catch_up(landing_df, date(2025, 1, 2))

    assert first_day_mtimes.items() <= written(tmp_path).items()
    assert_rows(
        job.daily_runs(),
        [(date(2025, 1, 1), 1, 0, 0, 0, 2, 0), (date(2025, 1, 2), 1, 0, 0, 0, 1, 1)],
    )
    events = job.status_log.read().orderBy("event_id").collect()
    assert [(event.status, event.try_number) for event in events[2:]] == [
        ("RUNNING", 1),
        ("ERROR", 1),
        ("RUNNING", 2),
        ("SUCCESS", 2),
    ]
    assert "Stopped" in events[3].exception_text
    assert_rows(
        summarise_runs(job.status_log.read()).select("outcome", "attempts"),
        [("SUCCESS", 1), ("SUCCESS", 2)],
    )


def test_batched_catch_up_keeps_batches_committed_before_failure(spark, tmp_path):
    rows = [
        (f"{day}.csv", datetime(2025, 1, day), f"{HEADER}0,d\n{day},d\n".encode())
        for day in (1, 2, 9)
    ]
    landing_df = make_df(spark, rows, "landing_files")
    job = ValidationJob(spark, str(tmp_path))
    with stopped_at(BatchTable, "write", lambda _, __, batch_no: batch_no == 2):
        job.catch_up(landing_df, days_per_batch=2)
    assert job.ledger().count() == 2
    job.catch_up(landing_df, days_per_batch=2)
    assert_rows(
        job.silver().select("order_id", "batch_no"),
        [("0", 1), ("1", 1), ("2", 1), ("9", 2)],
    )


def test_bronze_append_is_idempotent(spark, tmp_path):
    job = BronzeJob(spark, str(tmp_path))
    contents = {"a.csv": HEADER + "1,d,Mug,2\n"}
    with interrupt_at_table_write("ingested_files"):
        job.run(make_landing_df(spark, contents))
    job.run(make_landing_df(spark, contents), AS_OF)
    job.run(
        make_landing_df(spark, {**contents, "b.csv": HEADER + "1,d,Mug,x\n"}), AS_OF
    )
    assert_rows(
        job.bronze().select("source_file", "revenue", "ingestion_timestamp"),
        [("a.csv", 2.0, AS_OF), ("b.csv", None, AS_OF)],
    )


@pytest.mark.parametrize("table", ["quarantine", "silver"])
def test_load_interrupted_between_writes_can_be_rerun(spark, tmp_path, table):
    store = SilverStore(spark, str(tmp_path))
    first = orders(spark, ("1", "old"))
    second = orders(spark, ("1", "new"), ("2", "new"), ("2", "newer"), ("3", None))
    store.append(first, 1)
    with interrupt_at_table_write(table):
        store.append(second, 2)
    for load_df, load_no in ((second, 2), (second, 2), (first, 1)):
        store.append(load_df, load_no)
    assert_rows(
        store.silver.read().select("order_id", "order_date", "batch_no"),
        [("1", "old", 1), ("2", "new", 2)],
    )
    assert store.quarantine.read().count() == 1


def test_uncommitted_merge_preserves_previous_snapshot(spark, tmp_path):
    table = CurrentOrders(spark, str(tmp_path / "orders"))
    table.merge(orders(spark, ("1", "2025-01-02"), ("2", "2025-01-02")))
    previous_rows = table.read().collect()
    updates_df = orders(
        spark,
        ("1", "01/02/2025"),
        ("2", "2025-01-03"),
        ("3", "2025-01-01"),
        source="0.csv",
    )
    table.merge(updates_df)
    (tmp_path / "orders" / "batch_no=2" / "_SUCCESS").unlink()
    assert_rows(table.read(), previous_rows)

    table.merge(updates_df)
    merged_rows = table.read().drop("merge_action").collect()
    assert_rows(
        table.read().select("order_id", "merge_action"),
        [("1", "unchanged"), ("2", "updated"), ("3", "inserted")],
    )
    table.merge(updates_df)
    assert_rows(table.read().drop("merge_action"), merged_rows)
    assert_rows(
        table.compact(str(tmp_path / "compact")).read().drop("merge_action"),
        merged_rows,
    )


def test_gold_overwrites_only_affected_partitions_and_clears_stale_ones(
    spark, tmp_path
):
    table = daily_gold.IncrementalGold(spark, str(tmp_path))
    table.apply(
        orders(
            spark,
            ("1", "2025-01-05"),
            (None, "2025-02-05"),
            ("3", "2025-03-05 10:00:00"),
            ("4", "2025-03-05"),
        ),
        1,
    )
    january_mtimes = written(tmp_path / "gold" / "order_month=2025-01-01")
    load_df = orders(
        spark, ("1", "2024-12-31"), (None, "2025-04-01"), ("3", "2025-04-01")
    )
    with stopped_at(daily_gold, "overwrite_partitions"):
        table.apply(load_df, 2)
    with pytest.raises(RuntimeError, match="Load 2"):
        table.apply(load_df, 3)

    expected = [
        (day, count, f"{day} 00:00:00")
        for day, count in (
            (date(2025, 1, 5), 1),
            (date(2025, 3, 5), 1),
            (date(2025, 4, 1), 2),
        )
    ]
    for load_no in (2, 2, 3):
        table.apply(load_df, load_no)
        assert_rows(table.read(), expected)
    assert (
        january_mtimes and january_mtimes.items() <= written(tmp_path / "gold").items()
    )
    assert_rows(table.read(date(2025, 3, 5)), expected[1:2])


def test_interrupted_medallion_run_produces_same_tables_on_rerun(spark, tmp_path):
    orders_df = orders(spark, ("1", "2025-01-01"), ("1", "2025-01-02"))
    warehouse = Warehouse(spark, str(tmp_path))
    write_layers(orders_df, warehouse, AS_OF)
    rows_before = {layer: warehouse.read(layer).collect() for layer in LAYERS}
    with stopped_at(Warehouse, "overwrite", lambda _, layer, __: layer == "gold"):
        write_layers(orders_df, warehouse, AS_OF)
    write_layers(orders_df, warehouse, AS_OF)
    for layer in LAYERS:
        assert_rows(warehouse.read(layer), rows_before[layer])
    assert (
        not rows_before["quarantine"]
        and "rejection_reason" in warehouse.read("quarantine").columns
    )


@pytest.mark.parametrize(
    ("owner", "step"),
    [(Warehouse, "append"), (Warehouse, "overwrite"), (files, "write_text")],
)
def test_interrupted_replay_resumes_and_is_idempotent(spark, tmp_path, owner, step):
    orders_df = orders(
        spark,
        ("1", "2025-01-01"),
        ("1", "01/02/2025"),
        ("2", "01/03/2025"),
        ("3", "soon"),
        (None, "01/04/2025"),
    )
    warehouse = Warehouse(spark, str(tmp_path))
    write_layers(orders_df, warehouse, list_ids=False)
    with stopped_at(owner, step):
        replay_quarantine(warehouse)

    assert replay_quarantine(warehouse).count() == 4
    assert_rows(
        replay_quarantine(warehouse).select("outcome"), [("invalid_order_date",)]
    )
    assert_rows(
        warehouse.read("silver").select("order_id", "order_date"),
        [("1", "2025-01-01"), ("2", "2025-01-03")],
    )
    quarantine_df = warehouse.read("quarantine").select("order_id", "rejection_reason")
    assert_rows(
        quarantine_df, [("3", "invalid_order_date"), (None, "missing_order_id")]
    )


def test_full_run_discards_interrupted_replay(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    write_layers(orders(spark, ("old", "soon")), warehouse, list_ids=False)
    with stopped_at(Warehouse, "overwrite"):
        replay_quarantine(warehouse)
    write_layers(orders(spark, ("new", "soon")), warehouse, list_ids=False)
    assert_rows(replay_quarantine(warehouse).select("order_id"), [("new",)])


@pytest.mark.parametrize("name", ["notes.txt", "people.csv", "partners.csv"])
def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path, name):
    with pytest.raises(FileExistsError, match=name):
        refresh.refresh_gold(
            orders(spark), write_landing_files(tmp_path, {name: "keep"})
        )
    assert (tmp_path / name).read_text() == "keep"


def test_refresh_removes_stale_days_and_strict_failure_preserves_gold(spark, tmp_path):
    refresh.refresh_gold(orders(spark, ("1", "2025-01-01")), str(tmp_path))
    refresh.refresh_gold(
        orders(spark, (None, "2025-01-02"), ("2", None)), str(tmp_path), strict=True
    )
    with pytest.raises(ValueError, match="soon"):
        refresh.refresh_gold(orders(spark, ("1", "soon")), str(tmp_path), strict=True)
    assert_rows(spark.read.parquet(str(tmp_path)), [(date(2025, 1, 2), 0, 0.0)])


def test_loads_only_rows_from_accepted_files(spark, tmp_path):
    rows = [
        ("1", "d", None, None, AS_OF, file_name, row_seq)
        for file_name, row_count in (("half", 2), ("more", 3))
        for row_seq in range(row_count)
    ]
    load_accepted_files(make_df(spark, rows, "narrow_orders"), str(tmp_path))
    assert_rows(spark.read.parquet(str(tmp_path)), rows[:2])
