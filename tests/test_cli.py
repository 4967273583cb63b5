"""End-to-end tests for the CLI commands using files on disk."""

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from lakegate.cli import main
from tests.awkward_tables import LANDING_FILES, HEADER
from tests.support import assert_rows, write_landing_files


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_generated_files_are_readable_and_exceed_duplicate_threshold(
    spark, run, tmp_path
):
    run("generate", tmp_path / "in", "--rows", 1000)
    assert run("validate", tmp_path / "in", tmp_path / "out") == 0
    ledger_df = spark.read.parquet(str(tmp_path / "out" / "ledger")).filter(
        "file_name LIKE '%.json'"
    )
    assert_rows(
        ledger_df.groupBy("reason").sum("row_count"), [("threshold_exceeded", 1000)]
    )


def test_jobs_process_mixed_landing_files(spark, run, tmp_path):
    landing_dir = write_landing_files(tmp_path / "in", LANDING_FILES)
    run("ingest", landing_dir, tmp_path / "live")
    run("gold-from-raw", landing_dir, tmp_path / "gold", "--no-id-lists")
    run("catch-up", landing_dir, tmp_path / "daily")
    run("watch", landing_dir, tmp_path / "typed", "--job", "bronze")
    assert run("live-audit", landing_dir, tmp_path / "report.json") == 1

    def count_rows(table):
        return spark.read.parquet(str(tmp_path / table)).count()

    row_counts = [
        layer["row_count"]
        for layer in json.loads((tmp_path / "report.json").read_text())["layers"]
    ]
    assert row_counts == [
        count_rows("live/file_issues"),
        count_rows("live/bronze"),
        count_rows("live/silver"),
    ]
    assert (count_rows("daily/ledger"), count_rows("typed/bronze")) == (
        len(LANDING_FILES),
        row_counts[1],
    )
    assert count_rows("gold") > 0 and count_rows("live/issue_log") > row_counts[0]


def test_medallion_handles_csv_schema_drift(spark, run, tmp_path):
    header = "Order_ID,customer_id,product_name,unit_price,quantity,order_date"
    write_landing_files(
        tmp_path,
        {
            "a.csv": f"{header}\n07,1,Mug,2.5,2,2025-01-01\n8,,Mug,-1,0,x\n",
            "b c.csv": f"{header},code\n7,1,Cup,1,1,2025-01-01,X\n",
        },
    )
    output_dir = tmp_path / "out"
    assert (
        run(
            "medallion",
            tmp_path / "a.csv",
            tmp_path / "b c.csv",
            output_dir,
            "--gate",
            "silver",
            "gold",
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(str(output_dir / "gold")),
        [(date(2025, 1, 1), "07, 7", 2, 6.0)],
    )
    assert_rows(
        spark.read.parquet(str(output_dir / "silver")).select("source_file", "code"),
        [("a.csv", None), ("b c.csv", "X")],
    )
    assert run("replay", output_dir) == run("history", output_dir) == 0
    assert run("audit", output_dir) == 1
    assert (
        json.loads((output_dir / "quality_report.json").read_text())["overall_status"]
        == "FAIL"
    )


def test_medallion_rebuilds_from_bronze_without_overwriting_input(spark, run, tmp_path):
    write_landing_files(tmp_path, {"a.csv": HEADER + "1,2025-01-01,Mug,2.5\n"})
    output_dir = tmp_path / "the warehouse"
    run("medallion", tmp_path / "a.csv", output_dir)
    assert run("medallion", output_dir / "bronze", output_dir) == 2
    assert run("medallion", output_dir, "--no-id-lists", "--gate", "gold") == 0
    assert_rows(
        spark.read.parquet(str(output_dir / "gold")), [(date(2025, 1, 1), 1, 2.5)]
    )


def test_clean_deduplicates_csv_and_fills_nulls(spark, run, tmp_path):
    write_landing_files(
        tmp_path,
        {
            "people.csv": 'id,name,age\n1,"Kim ""K""",2\n1,"Kim ""K""",2\n2,Lee,3\n3,Sam,\n'
        },
    )
    run("clean", tmp_path / "people.csv", tmp_path / "out", "--single-file")
    assert len(list((tmp_path / "out").glob("*.parquet"))) == 1
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")).drop("processed_time"),
        [(1, 'Kim "K"', 2), (2, "Lee", 3), (3, "Sam", 2)],
    )
    assert run("verify", tmp_path / "out") == 0
    assert run("verify", tmp_path / "absent") == 2
    with pytest.raises(AnalysisException):
        run("verify", write_landing_files(tmp_path / "no table", {}))


def test_gold_refresh_aggregates_csv_file(spark, run, tmp_path):
    write_landing_files(
        tmp_path,
        {
            "raw.csv": HEADER.replace("order_id", "id")
            + "1,2025-01-01,Mug,2.5\n1,2025-01-01,Mug,2.50\n,01/01/2025,Cup,1\n"
        },
    )
    run("gold-refresh", tmp_path / "raw.csv", tmp_path / "gold", "--strict")
    assert_rows(
        spark.read.parquet(str(tmp_path / "gold")), [(date(2025, 1, 1), 1, 3.5)]
    )


def test_loads_and_streams_from_a_parquet_table(
    spark, run, tmp_path, test_data, capsys
):
    source_dir = tmp_path / "rows"
    spark.read.parquet(
        str(test_data / "sf0.001" / "wide_orders.parquet")
    ).write.parquet(str(source_dir))
    run("append", source_dir, tmp_path / "appended", "--load-no", 1)
    run("merge", source_dir, tmp_path / "merged")
    run("gold-update", source_dir, tmp_path / "updated", "--load-no", 1)
    run("stream", "gold", source_dir, tmp_path / "streamed")
    assert_rows(
        *(
            spark.read.parquet(str(tmp_path / name / "gold"))
            for name in ("updated", "streamed")
        )
    )
    run("gold-range", tmp_path / "updated", "--start", "2025-11-28")
    assert "2025-11-28" in capsys.readouterr().out


def test_predefined_query_prints_or_saves_result(
    spark, run, tmp_path, test_data, capsys
):
    run("query", "layer_funnel", test_data / "sf0.001")
    assert "Rejected" in capsys.readouterr().out
    run("query", "layer_funnel", test_data / "sf0.001", "--save", tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 3
