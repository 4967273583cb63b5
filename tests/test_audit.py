"""Tests for the stored-layer audit, covering corrupt layers and edge cases."""

import json
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, length, lit, when

from lakegate.operators.ingest import read_bronze_with_issues
from lakegate.plans.live import audit_folder, ingest_folder
from lakegate.plans.medallion import run_audit, run_medallion, silver_rows
from lakegate.quality.checks import SeverityPolicy, build_scorecard
from lakegate.quality.issues import issue_log
from lakegate.quality.live import run_live_checks
from lakegate.quality.stored import RowCheck, SharedScan, audit_layers
from lakegate.sources.datasets import load
from lakegate.sources.landing import list_folder
from lakegate.storage.tables import Warehouse
from tests.awkward_tables import LANDING_FILES, HEADER
from tests.support import (
    assert_rows,
    make_landing_df,
    make_df,
    write_landing_files,
    count_rows_read,
)
from tests.test_restarts import orders

AS_OF = datetime(2026, 1, 1)


def store(folder, **layers):
    for name, df in layers.items():
        df.write.parquet(str(folder / name))
    return {name: str(folder / name) for name in layers}


def run_checks_on_csv(spark, csv_text):
    return run_live_checks(
        read_bronze_with_issues(make_landing_df(spark, {"a.csv": csv_text})), AS_OF
    )


def collect_check_results(checks_df):
    return {
        (row.layer, row.check_name): (row.status, row.observed)
        for row in checks_df.collect()
    }


@pytest.mark.parametrize(
    ("missing", "status"),
    [(0, "PASS"), (1000, "WARNING"), (1001, "WARNING"), (1002, "CRITICAL")],
)
def test_null_check_is_critical_when_rounded_rate_exceeds_five_percent(
    spark, tmp_path, missing, status
):
    df = spark.range(20_000).select(
        when(col("id") >= missing, col("id")).alias("customer_id")
    )
    assert collect_check_results(audit_layers(spark, store(tmp_path, other=df)))[
        "other", "null_check_customer_id"
    ] == (status, missing)


def test_stored_and_live_checks_differ_on_same_rows(spark, tmp_path):
    rows = [
        ("a", "2026-01-02", 0),
        ("a", "01/01/2026", 1),
        ("a", "2026-01-01", 1),
        ("\t", "2026-01-01", 1),
    ]
    df = make_df(spark, rows, "order_id string, order_date string, quantity bigint")
    stored_results = collect_check_results(
        audit_layers(spark, store(tmp_path, bronze=df, silver=df), AS_OF)
    )
    csv_text = "id,date,quantity\n" + "\n".join(",".join(map(str, row)) for row in rows)
    live_results = collect_check_results(run_checks_on_csv(spark, csv_text))

    assert stored_results["bronze", "duplicate_order_ids"] == ("WARNING", 2)
    assert stored_results["silver", "duplicate_order_ids"] == ("CRITICAL", 2)
    assert live_results["bronze", "No Duplicate Order IDs"] == ("WARNING", 3)
    for stored_name, live_name, expected_counts in [
        ("range_quantity", "No Negative Numeric Values", (1, 0)),
        ("future_dates", "No Future Dates", (1, 0)),
        ("date_validity", "Valid Date Format", (1, 0)),
        ("null_check_order_id", "No Null Critical Fields", (0, 1)),
    ]:
        assert (
            stored_results["bronze", stored_name][1],
            live_results["bronze", live_name][1],
        ) == expected_counts


def test_valid_files_pass_all_live_checks(spark):
    checks_df = run_checks_on_csv(spark, HEADER + "1,2025-01-01,Mug,5\n")
    assert {row.status for row in build_scorecard(checks_df).collect()} == {"PASS"}


def test_messages_list_duplicate_ids(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "in",
        {
            "a.csv": HEADER
            + "".join(f"{order_id},x\n" * 2 for order_id in "gfedcba")
            + "a,y,,-1\n"
        },
    )
    report = audit_folder(spark, landing_dir, str(tmp_path / "report.json"))
    messages = [
        layer["checks"][2]["message"].split("; ids ")[1]
        for layer in report["layers"][1:]
    ]
    assert messages == ["g, f, e, d, c and 2 more", "a"]
    issues_df = (
        ingest_folder(spark, landing_dir, str(tmp_path / "out"))
        .read("issue_log")
        .select("message")
        .distinct()
    )
    assert_rows(
        issues_df,
        [
            ("Duplicate Error: 2 records have this id, 1 too many",),
            ("Duplicate Error: 3 records have this id, 2 too many",),
            ("Quality Alert: revenue is negative",),
        ],
    )


def test_stored_issue_log_matches_log_built_from_landing_files(spark, tmp_path):
    landing_dir = write_landing_files(tmp_path / "in", LANDING_FILES)
    stored_df = ingest_folder(spark, landing_dir, str(tmp_path / "out"), AS_OF).read(
        "issue_log"
    )
    assert_rows(
        stored_df.drop("message"),
        issue_log(read_bronze_with_issues(list_folder(spark, landing_dir)), AS_OF),
    )


def test_missing_and_unreadable_layers_report_one_check_without_aborting_audit(
    spark, tmp_path
):
    df = spark.range(10).select(
        col("id").alias("order_id"), lit("").alias("rejection_reason")
    )
    paths = {
        "silver": str(tmp_path / "absent"),
        **store(tmp_path, bronze=df, quarantine=df),
    }
    # Synthetic corrupt files: one is the only file in its folder, the other sorts after valid files.
    paths["gold"] = write_landing_files(tmp_path / "gold", {"part.parquet": "junk"})
    write_landing_files(tmp_path / "bronze", {"zz.parquet": "junk" * 10})

    checks_df = audit_layers(spark, paths)
    unreadable_df = checks_df.filter("layer != 'quarantine'").select(
        "layer", "check_name", "status", length("message") <= 200
    )
    expected = {"silver": "path_exists", "gold": "table_read", "bronze": "table_read"}
    assert_rows(
        unreadable_df,
        [(layer, name, "CRITICAL", True) for layer, name in expected.items()],
    )
    assert collect_check_results(checks_df)[
        "quarantine", "rejection_reason_completeness"
    ] == ("CRITICAL", 10)
    assert collect_check_results(checks_df)["quarantine", "schema_check"] == (
        "CRITICAL",
        1,
    )


def test_custom_checks_run_and_their_errors_propagate(spark, tmp_path):
    paths = store(tmp_path, other=spark.range(10))
    odd_id_check = RowCheck(
        "odd_ids",
        "id",
        lambda value: value % 2 == 1,
        SeverityPolicy.WARN_IF_ANY,
        "Odd ids",
    )
    assert collect_check_results(
        audit_layers(spark, paths, extra_checks=[odd_id_check])
    )["other", "odd_ids"] == ("WARNING", 5)
    invalid_check = RowCheck(
        "mistaken", "id", lambda _: col("absent"), SeverityPolicy.WARN_IF_ANY, ""
    )
    with pytest.raises(AnalysisException):
        audit_layers(spark, paths, extra_checks=[invalid_check])


@pytest.mark.parametrize(("gating", "overall"), [(None, "FAIL"), (["gold"], "WARN")])
def test_only_gating_layers_fail_the_report(spark, tmp_path, gating, overall):
    gold_df = make_df(
        spark, [("2025-01-01", 1)], "order_date string, total_orders_per_day bigint"
    )
    paths = store(tmp_path, quarantine=gold_df.limit(0), gold=gold_df)
    result = run_audit(
        spark, paths, str(tmp_path / "report.json"), AS_OF, gating=gating
    )

    report = json.loads((tmp_path / "report.json").read_text())
    assert report == result.report
    assert (report["generated_at"], report["overall_status"]) == (
        "2026-01-01T00:00:00Z",
        overall,
    )
    assert [(layer["layer"], layer["status"]) for layer in report["layers"]] == [
        ("quarantine", "FAIL"),
        ("gold", "PASS"),
    ]
    assert report["layers"][1]["checks"][0] == {
        "name": "row_count",
        "status": "PASS",
        "observed": 1,
        "message": "Rows: 1",
    }
    statuses_df = build_scorecard(result.checks, gating).select("layer", "status")
    assert_rows(
        statuses_df, [("quarantine", "FAIL"), ("gold", "PASS"), ("overall", overall)]
    )


def test_rejection_reason_set_in_validated_or_missing_in_quarantine_is_critical(
    spark, tmp_path
):
    reasons_df = make_df(
        spark, [(None,), ("",), ("missing_order_id",)], "rejection_reason string"
    )
    paths = store(tmp_path, validated=reasons_df, quarantine=reasons_df) | {
        "silver": str(tmp_path / "gone")
    }
    paths["gold"] = write_landing_files(tmp_path / "gold", {"_started": ""})
    results = collect_check_results(audit_layers(spark, paths, structure_only=True))
    assert results["validated", "clean_validation"] == ("CRITICAL", 1)
    assert results["quarantine", "rejection_reason_completeness"] == ("CRITICAL", 2)
    assert (
        results["silver", "path_exists"]
        == results["gold", "table_read"]
        == ("CRITICAL", 1)
    )


def test_medallion_report_matches_standalone_audit(spark, data_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    report = run_medallion(
        load(spark, data_dir, "wide_orders"), warehouse, AS_OF, list_ids=False
    ).report
    assert (
        report
        == run_audit(
            spark, warehouse.layer_paths(), str(tmp_path / "separate.json"), AS_OF
        ).report
    )


def test_medallion_run_scans_bronze_three_times_and_validated_once(spark, tmp_path):
    row_count = 2000
    warehouse = Warehouse(spark, str(tmp_path))
    orders_df = orders(spark, *[("1", "2025-01-02")] * row_count)
    assert (
        count_rows_read(spark, lambda: run_medallion(orders_df, warehouse)) // row_count
        == 4
    )


@pytest.mark.parametrize("read_twice", [False, True])
def test_shared_scan_counts_each_violation_once(spark, tmp_path, read_twice):
    edge_cases = [
        (None, None),
        (None, "soon"),
        (" ", " "),
        ("1", "2025-01-01"),
        ("1", "2030-01-01"),
    ]
    df = orders(spark, *edge_cases).withColumns(
        {"quantity": col("row_seq"), "rejection_reason": col("order_id")}
    )
    warehouse = Warehouse(spark, str(tmp_path))
    scan = SharedScan("validated", AS_OF)

    def deduplicate(validated_df):
        # Sampling for range partition bounds makes the scan tasks run twice, simulating executor loss.
        return silver_rows(
            validated_df.repartitionByRange(2, "row_seq")
            if read_twice
            else validated_df
        )

    warehouse.overwrite("validated", scan.written(df))
    warehouse.overwrite(
        "silver", scan.deduplicated(warehouse.read("validated"), deduplicate)
    )
    assert (scan.counts() is None) == read_twice
    paths = {"validated": warehouse.path("validated")}
    shared_scan_checks_df = audit_layers(
        spark, paths, AS_OF, counted={"validated": scan.counts()}
    )
    assert_rows(shared_scan_checks_df, audit_layers(spark, paths, AS_OF))
