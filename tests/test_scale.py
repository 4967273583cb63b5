"""Tests for query plan properties that matter at scale and code paths that only large inputs trigger."""

import json
import re
import time
import uuid
from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    spark_partition_id,
    when,
)

from lakegate.functions.dates import timestamp_literal
from lakegate.operators import dedup, ingest, skew
from lakegate.operators.duplicates import find_rows_with_duplicate_keys
from lakegate.operators.gold import aggregate_daily_orders
from lakegate.operators.ordering import RANGE_ID_COLUMN, partition_by_range
from lakegate.operators.overlaps import connected_components
from lakegate.operators.reconciliation import landing_summary
from lakegate.operators.roles import (
    infer_column_roles,
    preaggregate_orders,
    latest_times,
)
from lakegate.plans.daily_gold import IncrementalGold, read_gold, write_gold
from lakegate.plans.medallion import write_layers
from lakegate.plans.validation import ValidationJob
from lakegate.quality import sketches
from lakegate.queries import (
    drops,
    duplicates,
    gold,
    models,
    monitoring,
    quality,
    validation,
)
from lakegate.sources import blocks
from lakegate.sources.datasets import load
from lakegate.sources.landing import list_folder
from lakegate.storage import workspace
from lakegate.storage.files import estimated_bytes, glob_paths
from lakegate.storage.tables import Warehouse
from tests.awkward_tables import HEADER, write_tables
from tests.support import assert_rows, make_landing_df, make_df, write_landing_files


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture
def large(spark):
    """Return a session that simulates large-table planning by disabling auto-broadcast and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    return session


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_df(spark):
    """Build 60,000 rows across 600 source files, with a third of the rows sharing one hot key."""
    return spark.range(60_000, numPartitions=6).select(
        when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 6)).alias("order_id"),
        floor(col("id") / 100).alias("source_file"),
        col("id").alias("row_seq"),
    )


def largest_group_fraction(df, group_key):
    group_sizes = [row["count"] for row in df.groupBy(group_key).count().collect()]
    return max(group_sizes) / sum(group_sizes)


@pytest.mark.parametrize(
    "query",
    [
        drops.schema_drift,
        duplicates.silver_upsert_latest,
        gold.gold_daily_orders,
        gold.gold_order_id_pages,
        gold.gold_incremental_refresh,
        models.classify_failure_cause,
        models.impute_price_learned,
        models.parse_free_form_dates,
        monitoring.failure_report,
        monitoring.history_with_pending,
        monitoring.log_error_patterns,
        validation.quarantine_replay,
        validation.validate_landing_silver,
    ],
    ids=lambda query: query.__name__,
)
def test_results_match_with_broadcast_disabled(
    spark, large, tables, monkeypatch, query
):
    expected = query(spark, tables).collect()
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    result_df = query(large, tables)
    assert "Broadcast" not in get_executed_plan(result_df)
    assert_rows(result_df, expected)


def simulate_shuffle_output_loss(spark):
    """Unregister the first map output of every shuffle to simulate a lost executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split():
        status = tracker.shuffleStatuses().get(int(shuffle_id))
        # The shuffle of an empty table has no map tasks.
        if status.isDefined() and len(status.get().mapStatuses()) > 0:
            status.get().removeMapOutput(0, spark_env.blockManager().shuffleServerId())


@pytest.mark.parametrize(
    "query",
    [
        gold.gold_daily_orders,
        gold.gold_order_id_pages,
        duplicates.rows_with_duplicate_keys,
        drops.live_silver,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_deterministic_after_shuffle_output_loss(large, tables, query):
    result_df = query(large, tables)
    expected = result_df.collect()
    simulate_shuffle_output_loss(large)
    assert_rows(result_df, expected)


def test_join_spreads_hot_key_across_partitions(large):
    assert (
        largest_group_fraction(
            find_rows_with_duplicate_keys(make_skewed_df(large)), spark_partition_id()
        )
        < 0.15
    )


def test_sort_spreads_hot_key_across_range_partitions(large):
    assert (
        largest_group_fraction(
            partition_by_range(make_skewed_df(large), ["order_id", "row_seq"]),
            RANGE_ID_COLUMN,
        )
        < 0.15
    )


def test_day_spanning_range_partitions_yields_one_row_with_ordered_ids(large):
    ids = [f"{i:04}" for i in range(2000)]
    rows = [
        (
            order_id,
            datetime(2025, 1, 1 if order_id < "1400" else 2, int(order_id >= "0700")),
        )
        for order_id in ids
    ]
    daily_df = aggregate_daily_orders(
        make_df(large, rows, "order_id string, order_time timestamp_ntz")
    )
    assert_rows(
        daily_df,
        [
            (
                date(2025, 1, 1),
                ", ".join(ids[700:1400] + ids[:700]),
                1400,
                "2025-01-01 01:00:00",
            ),
            (date(2025, 1, 2), ", ".join(ids[1400:]), 600, "2025-01-02 01:00:00"),
        ],
    )


def test_oversized_id_list_fails_before_gold_is_overwritten(
    spark, tables, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    write_layers(load(spark, tables, "wide_orders"), warehouse, list_ids=False)
    rows_before = warehouse.read("gold").collect()
    monkeypatch.setattr("lakegate.operators.gold.MAX_VALUE_BYTES", 5)
    with pytest.raises(
        SparkRuntimeException, match="list_ids=False.*gold_order_id_pages"
    ):
        write_layers(None, warehouse)
    assert_rows(warehouse.read("gold"), rows_before)


def test_json_with_unique_key_per_record_is_processed_in_linear_time(spark):
    size = 50_000
    dated = [{"id": i, "date": "2025-01-01", f"K{i}": "x"} for i in range(size)]
    undated = [{"ref": i, f"k{i}": "x"} for i in range(size)] + [
        {"ref": 1, "when": "2025-01-02"}
    ]
    df = make_landing_df(
        spark,
        {
            "a.json": json.dumps([*dated, {"k7": "loses"}]),
            "b.json": json.dumps(undated),
        },
    )
    start_time = time.monotonic()
    drift_df = (
        ingest.detect_schema_drift(df).groupBy("record_count", "value_count").count()
    )
    assert_rows(drift_df, [(size + 1, size, 2), (size + 1, 1, size)])
    assert_rows(
        ingest.bronze(df).select(explode("extra_columns")).groupBy("value").count(),
        [("x", size)],
    )
    assert_rows(
        infer_column_roles(df),
        [("a.json", "id", "date", None, False), ("b.json", "ref", "when", None, True)],
    )
    assert_rows(landing_summary(df), [(0, size + 1, size + 1, 0, size)])
    assert time.monotonic() - start_time < 90


def test_summary_parses_landing_table_once(spark, tables, monkeypatch):
    plans, materialize = [], workspace.materialize
    monkeypatch.setattr(
        "lakegate.operators.roles.materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    plan_text = get_executed_plan(drops.landing_summary(spark, tables)) + "".join(plans)
    assert len(re.findall(r"FileScan parquet \S*file_bytes", plan_text)) == 1


def test_incremental_gold_prunes_changes_to_affected_months(spark, tables, tmp_path):
    table = IncrementalGold(spark, str(tmp_path))
    table.apply(load(spark, tables, "wide_orders"), 1)
    assert re.search(
        r"PartitionFilters: \[[^\]]*order_month",
        get_executed_plan(table._changes_of({date(2025, 3, 1)})),
    )


def test_connected_components_keeps_only_last_intermediate_table(spark):
    def list_step_paths():
        return set(glob_paths(spark, workspace.get_shared_root(spark), "step-*"))

    before = list_step_paths()
    edges_df = spark.range(1, 40).select(
        col("id").alias("node"), (col("id") - 1).alias("parent")
    )
    assert connected_components(edges_df, window_links=0).count() == 39
    assert len(list_step_paths() - before) == 1


def test_tree_merged_sketches_stay_within_error_bounds(large, monkeypatch):
    monkeypatch.setattr(sketches, "_MERGE_FAN_IN", 3)
    row_count, row_id = 1_000_000, col("id")
    key_conditions = {
        "hot": row_id % 4 == 0,
        "on the line": row_id % 2000 == 1,
        "too rare": row_id % 5000 == 2,
    }
    order_id = coalesce(
        *(when(condition, key) for key, condition in key_conditions.items()),
        row_id.cast("string"),
    )
    df = large.range(row_count, numPartitions=14).select(
        order_id.alias("order_id"),
        timestamp_literal(datetime(2025, 1, 1)).alias("ingestion_timestamp"),
    )
    assert dict(sketches.frequent_keys(df).collect()) == pytest.approx(
        {"hot": 250_000, "on the line": 500}, abs=250
    )
    estimates = dict(
        sketches.approx_duplicates(df).select("period", "distinct_ids").collect()
    )
    assert estimates == pytest.approx({"2025-01": 749_303, "all": 749_303}, rel=0.03)


def test_deduplication_partially_aggregates_before_single_shuffle(large):
    _, map_side_plan = get_executed_plan(
        dedup.keep_first(make_skewed_df(large), ["order_id"])
    ).split("Exchange")
    assert "partial_min" in map_side_plan


def test_log_tail_limit_is_applied_before_shuffle(spark, tables):
    assert re.search(
        r"WindowGroupLimit .* 500, Partial",
        get_executed_plan(monitoring.log_digest(spark, tables)),
    )


def test_large_landing_table_is_parsed_in_jvm_without_shuffle(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(blocks, "estimated_bytes", lambda _: 100 << 40)
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(drops.live_bronze(spark, tables))
    )


@pytest.mark.parametrize(
    "query",
    [
        quality.issue_log,
        quality.live_quality_report,
        quality.approx_duplicate_check,
        duplicates.dedup_rule_comparison,
    ],
    ids=lambda query: query.__name__,
)
def test_metrics_are_computed_in_single_scan(spark, tables, query):
    assert get_executed_plan(query(spark, tables)).count("FileScan") == 1


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (gold.gold_daily_counts, "order_id:string,order_date:string"),
        (quality.approx_frequent_ids, "order_id:string"),
        (
            quality.approx_duplicate_check,
            "order_id:string,ingestion_timestamp:timestamp_ntz",
        ),
    ],
)
def test_scans_prune_unused_columns(spark, tables, query, columns):
    assert f"ReadSchema: struct<{columns}>" in get_executed_plan(query(spark, tables))


def test_file_contents_are_not_broadcast_based_on_listing_size(
    spark, tmp_path, monkeypatch
):
    # With explicit size-based broadcasts disabled, any remaining broadcast comes from the planner's estimate.
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    listing_df = list_folder(
        spark, write_landing_files(tmp_path, {"a.csv": HEADER * 9})
    )
    blocks_df = blocks.read_blocks(listing_df, part_bytes=50)
    assert "Broadcast" not in get_executed_plan(blocks_df) + get_executed_plan(
        latest_times(preaggregate_orders(blocks_df))
    )


def test_size_estimates_do_not_compound_across_iterations(spark):
    edges_df = spark.range(1, 9).select(
        col("id").alias("node"), (col("id") - 1).alias("parent")
    )
    assert estimated_bytes(connected_components(edges_df, window_links=0)) < 1 << 20


def test_date_range_read_prunes_other_month_partitions(spark, tmp_path):
    rows = [(date(2025, month, 9), month, "") for month in (1, 2, 3)]
    write_gold(
        make_df(
            spark, rows, "order_day date, total_orders bigint, last_processed string"
        ),
        str(tmp_path),
    )
    assert_rows(read_gold(spark, str(tmp_path)), rows)
    # Add a deliberately corrupt file so the read fails unless this partition is pruned.
    (tmp_path / "order_month=2025-01-01" / "broken.parquet").write_text("junk")
    assert_rows(
        read_gold(spark, str(tmp_path), date(2025, 2, 9), date(2025, 3, 8)), rows[1:2]
    )


def test_spark_job_count_is_independent_of_file_count(large, tmp_path):
    def count_jobs(file_count):
        job_group = uuid.uuid4().hex
        context = large.sparkContext
        landing_df = make_landing_df(
            large, {f"{i}.csv": f"{HEADER}{i},d\n,d\n" for i in range(file_count)}
        )
        context.setLocalProperty("spark.jobGroup.id", job_group)
        ValidationJob(large, str(tmp_path / job_group)).run(landing_df)
        context.setLocalProperty("spark.jobGroup.id", None)
        return len(context.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(3) == count_jobs(300) > 0


def test_workspace_falls_back_to_temp_directory_only_in_local_mode():
    def make_mock_session(master, checkpoint_dir=None):
        context = Mock(master=master, **{"getCheckpointDir.return_value": None})
        return Mock(sparkContext=context, **{"conf.get.return_value": checkpoint_dir})

    assert (
        workspace.get_shared_root(make_mock_session("yarn", "hdfs:///work"))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(make_mock_session("yarn"))
    local_session = make_mock_session("local[2]")
    workspace.get_shared_root(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()
