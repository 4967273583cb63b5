"""Tests that compaction and file withdrawal neither lose nor duplicate rows, even when interrupted or rerun."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from lakegate.cli import main
from lakegate.operators import skew
from lakegate.plans.daily_gold import IncrementalGold
from lakegate.plans.loads import SilverStore
from lakegate.plans.medallion import write_layers
from lakegate.plans.replay import replay_quarantine
from lakegate.plans.validation import ValidationJob
from lakegate.plans.withdrawal import withdraw_files
from lakegate.queries import upkeep
from lakegate.sources.datasets import load
from lakegate.storage import batches, files
from lakegate.storage.batches import BatchTable
from lakegate.storage.tables import LAYERS, Warehouse
from tests.awkward_tables import HEADER
from tests.support import assert_rows, make_landing_df, make_df, count_rows_read
from tests.test_restarts import AS_OF, orders, stopped_at


def make_numbered_table(spark, path, batch_numbers):
    table = BatchTable(spark, str(path))
    table.backfill(
        make_df(
            spark,
            [("same", batch_no) for batch_no in batch_numbers],
            "value string, batch_no int",
        )
    )
    return table


def list_subfolders(path):
    return sorted(entry.name for entry in path.iterdir() if entry.is_dir())


def test_write_skips_compacted_batches_and_accepts_missing_ones(spark, tmp_path):
    table = make_numbered_table(spark, tmp_path, [1, 2, 4, 5])
    batch_df = make_df(spark, [("again",)], "value string")
    assert table.compact(4) == table.compact(4) == []
    assert (
        list_subfolders(tmp_path) == ["batch_no=5", "compacted=1"]
        and len(table.read().inputFiles()) == 2
    )
    for batch_no in (4, 3, 6):
        table.write(batch_df, batch_no)
    assert_rows(table.read([2, 3, 4]), [("same", 2), ("again", 3), ("same", 4)])
    table.compact(5, cluster_by=["value"])
    assert list_subfolders(tmp_path) == ["batch_no=6", "compacted=2"]
    assert_rows(
        table.read().select("batch_no"), [(batch_no,) for batch_no in table.batches()]
    )
    assert table.next_batch() == 7


@pytest.mark.parametrize(
    "step, last",
    [("write_text", "_BATCHES"), ("write_text", "_FINISHED"), ("remove_own", "=2")],
)
def test_interrupted_compaction_keeps_each_row_exactly_once(
    spark, tmp_path, step, last
):
    table = make_numbered_table(spark, tmp_path, [1, 2, 3])
    expected = table.read().collect()
    with stopped_at(files, step, lambda _, path, *args: path.endswith(last)):
        table.compact(3)
    assert_rows(table.read(), expected)
    table.compact(3)
    assert_rows(table.read(), expected)
    assert list_subfolders(tmp_path) == ["compacted=1"]


def test_compaction_reports_and_keeps_directories_from_other_runs(
    spark, tmp_path, capsys
):
    for batch_no in (1, 2):
        spark.range(1).write.parquet(str(tmp_path / f"batch_no={batch_no}"))
    assert main(["compact", str(tmp_path), "--last-batch", "2"]) == 0
    assert capsys.readouterr().out.split() == [
        f"{tmp_path}/batch_no=1",
        f"{tmp_path}/batch_no=2",
    ]
    assert (
        len(list_subfolders(tmp_path)) == 3
        and BatchTable(spark, str(tmp_path)).read().count() == 2
    )


def test_auto_compaction_limits_directory_count_for_streaming_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "TIDY_EVERY", 2)
    table = BatchTable(spark, str(tmp_path))
    for batch_no in range(15):
        table.write_once(spark.range(1, numPartitions=1), batch_no)
    assert len(list_subfolders(tmp_path)) <= 3
    assert_rows(table.read(), [(0, batch_no) for batch_no in range(15)])


def test_incremental_jobs_stay_idempotent_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "TIDY_EVERY", 2)
    store = SilverStore(spark, str(tmp_path / "loads"))
    gold_table = IncrementalGold(spark, str(tmp_path / "gold"))
    job = ValidationJob(spark, str(tmp_path / "validated"))
    landing_files = {}
    for load_no in (1, 2, 2, 3, 1):
        load_df = orders(
            spark, ("moves", f"2025-0{load_no}-01"), (str(load_no), "2025-01-01")
        )
        store.append(load_df, load_no)
        gold_table.apply(load_df, load_no)
        landing_files[f"{load_no}.csv"] = f"{HEADER}moves,d\n{load_no},d\n"
        job.run(make_landing_df(spark, landing_files))

    for silver_df in (store.silver.read(), job.silver()):
        assert_rows(
            silver_df.select("order_id", "batch_no"),
            [("moves", 1), ("1", 1), ("2", 2), ("3", 3)],
        )
    assert job.ledger().count() == 3
    assert_rows(
        gold_table.read().drop("last_processed"),
        [(date(2025, 1, 1), 3), (date(2025, 3, 1), 1)],
    )
    for table_path in (
        "loads/silver",
        "gold/order_moves",
        "gold/time_changes",
        "validated/ledger",
    ):
        assert list_subfolders(tmp_path / table_path) == ["batch_no=3", "compacted=1"]


def test_compacted_layer_preserves_all_input_rows(spark, data_dir):
    result_df = upkeep.compact_layer(spark, data_dir)
    source_df = load(spark, data_dir, "narrow_orders")
    assert_rows(
        result_df,
        source_df.withColumn(
            "load_day", col("ingestion_timestamp").cast("date")
        ).select(result_df.columns),
    )
    assert len(result_df.inputFiles()) <= 31 + 4


@pytest.mark.parametrize("layer", ["bronze", "gold", "validated"])
def test_resumed_withdrawal_matches_run_without_withdrawn_files(spark, tmp_path, layer):
    bad_df = orders(
        spark, ("1", "2025-01-01"), ("2", "2025-01-02"), ("3", "soon"), source="a.csv"
    )
    good_df = orders(
        spark,
        ("1", "later"),
        ("1", "2025-01-03"),
        ("1", "2025-01-04"),
        ("4", "2025-01-02"),
        source="b.csv",
    )
    warehouse, expected = (
        Warehouse(spark, str(tmp_path / name)) for name in ("mended", "expected")
    )
    write_layers(bad_df.union(good_df), warehouse, AS_OF)
    write_layers(good_df, expected, AS_OF)

    with stopped_at(
        Warehouse,
        "overwrite",
        lambda instance, name, _: (instance, name) == (warehouse, layer),
    ):
        withdraw_files(warehouse, bad_df, AS_OF)
    # Simulate an interrupted overwrite, which would already have deleted the existing files.
    for part_file in (tmp_path / "mended" / layer).glob("part-*"):
        part_file.unlink()
    assert (
        main(["withdraw", warehouse.root, "a.csv", "--as-of", AS_OF.isoformat()]) == 0
    )
    for name in LAYERS:
        assert_rows(warehouse.read(name), expected.read(name))


def test_withdrawal_scans_bronze_twice_and_validated_once(spark, tmp_path):
    row_count = 2000
    warehouse = Warehouse(spark, str(tmp_path))
    bad_df = orders(spark, ("1", "2025-01-01"), source="a.csv")
    good_df = orders(
        spark, ("1", "2025-01-02"), *[("2", "2025-01-02")] * row_count, source="b.csv"
    )
    write_layers(bad_df.union(good_df), warehouse, list_ids=False)
    assert (
        count_rows_read(
            spark, lambda: withdraw_files(warehouse, bad_df, list_ids=False)
        )
        // row_count
        == 3
    )
    assert list_subfolders(tmp_path / "validated") == []


def make_edge_case_loads(spark):
    """Return a load to withdraw and one to retain, each with null, blank and duplicate IDs and every row duplicated."""
    edge_cases = [
        (None, "2025-01-01"),
        (" ", "2025-01-01"),
        ("1", None),
        ("1", "2025-01-01"),
        ("2", "01/02/2025"),
    ]
    bad_df = orders(
        spark,
        *edge_cases,
        *((str(i), "2025-01-02") for i in range(2, 30)),
        source="a.csv",
    )
    good_df = orders(
        spark, *edge_cases, ("1", "2025-01-03"), ("kept", "2025-01-02"), source="b.csv"
    )
    good_df = good_df.union(
        orders(spark, ("no file", "2025-01-04"), (None, None), source=None)
    )
    return bad_df.union(bad_df), good_df.union(good_df)


@pytest.mark.parametrize(
    ("broadcast_bytes", "shuffles_rows"),
    [(skew.BROADCAST_BYTES, False), (100, False), (-1, True)],
    ids=["few withdrawn", "few restored", "many of both"],
)
def test_withdrawal_keeps_edge_case_rows_at_any_size(
    spark, tmp_path, monkeypatch, broadcast_bytes, shuffles_rows
):
    bad_df, good_df = make_edge_case_loads(spark)
    warehouse, expected = (
        Warehouse(spark, str(tmp_path / name)) for name in ("mended", "expected")
    )
    write_layers(bad_df.union(good_df), warehouse, AS_OF, list_ids=False)
    write_layers(good_df, expected, AS_OF, list_ids=False)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "salted_join", Mock(wraps=skew.salted_join))

    for changes in ([("withdrawn", 29), ("restored", 1)], []):
        assert_rows(
            withdraw_files(warehouse, bad_df, AS_OF, list_ids=False)
            .groupBy("change")
            .count(),
            changes,
        )
        for name in LAYERS:
            assert_rows(warehouse.read(name), expected.read(name))
    assert skew.salted_join.called == shuffles_rows


def test_withdrawal_preserves_rejection_reasons_from_source(spark, tmp_path):
    bad_df, good_df = (
        df.withColumn("rejection_reason", lit("the sender's own"))
        for df in make_edge_case_loads(spark)
    )
    warehouse = Warehouse(spark, str(tmp_path))
    write_layers(bad_df.union(good_df), warehouse, list_ids=False)
    withdraw_files(warehouse, bad_df, list_ids=False)
    assert_rows(warehouse.read("bronze"), good_df)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_replays_before_and_after_interrupted_withdrawal_preserve_bronze_rows(
    spark, tmp_path, table_format
):
    bad_df, good_df = make_edge_case_loads(spark)
    warehouse = Warehouse(spark, str(tmp_path), table_format)
    write_layers(bad_df.union(good_df), warehouse, list_ids=False)
    replay_quarantine(warehouse)
    with stopped_at(Warehouse, "overwrite", lambda _, name, __: name == "bronze"):
        withdraw_files(warehouse, bad_df, list_ids=False)
    replay_quarantine(warehouse)
    withdraw_files(warehouse, bad_df, list_ids=False)
    assert_rows(warehouse.read("bronze"), good_df)


def test_withdrawal_interrupted_during_staging_does_not_affect_next_withdrawal(
    spark, tmp_path
):
    bad_df, good_df = make_edge_case_loads(spark)
    warehouse, expected = (
        Warehouse(spark, str(tmp_path / name)) for name in ("mended", "expected")
    )
    write_layers(bad_df.union(good_df), warehouse, AS_OF, list_ids=False)
    write_layers(good_df, expected, AS_OF, list_ids=False)
    with stopped_at(files, "write_text"):
        withdraw_files(warehouse, good_df, AS_OF, list_ids=False)
    withdraw_files(warehouse, bad_df, AS_OF, list_ids=False)
    for name in LAYERS:
        assert_rows(warehouse.read(name), expected.read(name))
