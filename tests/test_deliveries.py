"""Tests that no landing file is lost and every failure reports its cause. Corrupt files are synthetic."""

import os
from datetime import datetime

import pytest

from lakegate.monitoring.history import build_table_history
from lakegate.operators import ingest
from lakegate.operators.roles import preaggregate_orders, latest_times
from lakegate.plans import validation
from lakegate.plans.live import BronzeJob, ingest_folder
from lakegate.plans.validation import ValidationJob
from lakegate.queries import drops
from lakegate.sources.blocks import read_blocks
from lakegate.sources.datasets import load
from lakegate.sources.landing import list_folder
from lakegate.sources.scans import json_fields
from tests import plain_python as plain
from tests.awkward_tables import HEADER
from tests.support import (
    assert_rows,
    make_landing_df,
    make_df,
    write_landing_files,
    read_table_rows,
)
from tests.test_restarts import interrupt_at_table_write

LARGE_MEMBERS = {
    "depth 101": ("extra", "[" * 101 + "]" * 101),
    "depth 5000": ("extra", '{"a": [' * 2500 + '"]}"' + "]}" * 2500),
    "long number": ("extra", "1" * 1001),
    "long key": ("k" * 50_001, "1"),
}


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_each_version_of_overwritten_file_is_processed_once(
    spark, tmp_path, table_format
):
    job = ValidationJob(spark, str(tmp_path / "out"), table_format=table_format)
    for day, content in enumerate(
        ["order_id\n1\n", HEADER + "1,d\n,d\n", HEADER + "1,e\n2,e\n"], 1
    ):
        landing_dir = write_landing_files(tmp_path / "in", {"orders.csv": content})
        os.utime(f"{landing_dir}/orders.csv", (day * 86_400,) * 2)
        job.run_folder(landing_dir)
    job.run_folder(landing_dir)

    ledger_df = job.deliveries().select(
        "batch_no", "reason", "quarantined_rows", "new_orders"
    )
    assert_rows(
        ledger_df, [(1, "missing_columns", 0, 0), (2, None, 1, 1), (3, None, 0, 1)]
    )
    silver_df = job.silver().select("order_id", "order_date", "arrived_at")
    assert_rows(
        silver_df, [("1", "d", datetime(1970, 1, 3)), ("2", "e", datetime(1970, 1, 4))]
    )
    assert all(
        path.endswith(table_format)
        for path in job.silver().inputFiles() + job.quarantine().inputFiles()
    )


def test_inaccessible_file_is_reported_and_retried(spark, tmp_path):
    bronze_job = BronzeJob(spark, str(tmp_path / "bronze"))
    validation_job = ValidationJob(spark, str(tmp_path / "validated"))
    files_df = list_folder(
        spark, write_landing_files(tmp_path / "in", {"a.csv": HEADER + "1,d\n"})
    )
    (tmp_path / "in" / "a.csv").unlink()
    for _ in range(3):
        bronze_job.run(files_df)
        validation_job.run(files_df)
        write_landing_files(tmp_path / "in", {"a.csv": HEADER + "1,d\n"})

    (issue,) = bronze_job.file_issues().collect()
    assert (issue.source_file, issue.issue_code, issue.batch_no) == (
        "a.csv",
        "IO_ERROR",
        1,
    )
    assert issue.detail.startswith("FileNotFoundError")
    assert bronze_job.bronze().count() == validation_job.silver().count() == 1
    assert_rows(
        validation_job.ledger().select("batch_no", "reason"),
        [(1, "inaccessible"), (2, None)],
    )


def test_retry_does_not_reparse_files(spark, tmp_path, monkeypatch):
    job = ValidationJob(spark, str(tmp_path))
    files_df = make_landing_df(spark, {"a.csv": HEADER + "1,d\n"})
    with interrupt_at_table_write("silver"):
        job.run(files_df)
    monkeypatch.delattr(validation, "read_orders")
    job.run(files_df)
    assert job.silver().count() == 1 and not list(tmp_path.glob("staged/*"))


def test_parses_large_json_and_rejects_truncated_json(spark, tmp_path):
    records = {
        name: f'{{"{key}": {value}, "id": "{name}", "date": "d"}}'
        for name, (key, value) in LARGE_MEMBERS.items()
    }
    contents = {
        f"{name}.json": f'[{record}, {{"id": 2, "date": "e"}}]'
        for name, record in records.items()
    }
    files_df = make_landing_df(
        spark, contents | {f"cut {name}": text[:-40] for name, text in contents.items()}
    )

    ids = [(name,) for name in LARGE_MEMBERS]
    assert_rows(ingest.bronze(files_df).select("order_id"), ids + [("2",)] * len(ids))
    extra_columns_df = (
        ingest.bronze(files_df)
        .filter("row_seq = 1")
        .select("order_id", "extra_columns")
    )
    assert_rows(
        extra_columns_df,
        [(name, {key: value}) for name, (key, value) in LARGE_MEMBERS.items()],
    )
    assert_rows(
        json_fields(files_df).groupBy("file_name").count(),
        [(name, 5) for name in contents],
    )
    job = ValidationJob(spark, str(tmp_path))
    job.run(files_df)
    assert_rows(
        job.ledger().groupBy("reason").count(),
        [(None, len(ids)), ("unreadable", len(ids))],
    )

    commits = [
        (
            name,
            "gold",
            f"{0:020}.json",
            f'{record}\n{{"commitInfo": {record[:-1]}, "operation": "WRITE"}}}}',
        )
        for name, record in records.items()
    ]
    history_df = build_table_history(make_df(spark, commits, "commit_files"))
    assert_rows(
        history_df.select("table_path", "operation"),
        [(name, "WRITE") for name in records],
    )


def test_stored_file_issues_include_cause_and_detail(spark, tmp_path):
    cases = {
        "a.XLSX": (b"", "unsupported_extension", "the extension .xlsx"),
        "README": (b"", "unsupported_extension", "no extension"),
        "latin.csv": (b"\xef\xbb\xbfid,\xe9\n", "invalid_encoding", "0xE9 at offset 6"),
        "empty.csv": (b"\n", "no_content", "empty"),
        "blank.json": (b" \n", "no_content", "white space"),
        "cut.json": (b'[{"id": 1}, {"id": 2', "invalid_json", 'never closes: {"id": 2'),
        "comma.json": (
            b'[{"id": 1}, {"id": 2,}]',
            "invalid_json",
            'not valid JSON: {"id": 2,}',
        ),
        "numbers.json": (b"[1, 2]", "invalid_json", "object was expected at: 1, 2]"),
        "open.json": (b'[{"id": 1}', "invalid_json", "complete array"),
        "semicolons.csv": (
            b"1;x\n",
            "one_column",
            "expected 4 cells between commas, found 1",
        ),
        "undated.csv": (b"id,x\n1,2\n", "missing_columns", "missing: order_date"),
    }
    landing_dir = write_landing_files(
        tmp_path / "in", {name: case[0] for name, case in cases.items()}
    )
    issues = (
        ingest_folder(spark, landing_dir, str(tmp_path / "out"))
        .read("file_issues")
        .collect()
    )
    assert {issue.source_file: issue.cause for issue in issues} == {
        name: case[1] for name, case in cases.items()
    }
    for issue in issues:
        assert cases[issue.source_file][2] in issue.detail


@pytest.mark.parametrize("part_bytes", [16, 1 << 20])
def test_reports_first_invalid_byte_offset_regardless_of_part_size(
    spark, tmp_path, part_bytes
):
    invalid_utf8 = [
        b"\xc0\x80",
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
        b"\xe2\x82",
        b"\x80",
        b"\xe0\x9f\xbf",
    ]
    prefixes = {
        "csv": "é,\U0001f600,€\n".encode() * 9,
        "json": b"[" + '{"a": "é"}, '.encode() * 9 + b'{"a": "',
    }
    suffixes = [(sequence + b'"},\n{"a": "') * 5 for sequence in invalid_utf8]
    contents = {
        f"{i}.{fmt}": prefix + suffix
        for fmt, prefix in prefixes.items()
        for i, suffix in enumerate(suffixes)
    }
    blocks_df = read_blocks(
        list_folder(spark, write_landing_files(tmp_path, contents)),
        explain=True,
        part_bytes=part_bytes,
    )
    assert_rows(
        blocks_df.select("route", "fault.offset").distinct(),
        [(fmt, len(prefix)) for fmt, prefix in prefixes.items()],
    )


def test_explain_file_failures_matches_reference(spark, data_dir):
    expected = []
    contents = {
        row["file_name"]: row["file_bytes"]
        for row in read_table_rows(data_dir, "landing_files")
    }
    for file in plain.drops(data_dir):
        if not file.issue():
            continue
        issue_code = file.issue()[0]
        offset = None
        text = "?"
        try:
            text = contents[file.name].decode().removeprefix("\N{BYTE ORDER MARK}")
        except UnicodeDecodeError as error:
            offset = None if issue_code == "N/A" else error.start
        causes = {
            "unsupported_extension": issue_code == "N/A",
            "invalid_encoding": offset is not None,
            "no_content": issue_code == "EMPTY"
            or (file.kind == "json" and not text.strip(plain.WHITESPACE)),
            "invalid_json": issue_code == "CRITICAL",
            "one_column": issue_code == "PARSE_ERROR",
            "missing_columns": True,
        }
        missing_columns = ", ".join(
            name
            for name in plain.NARROW_ORDER_COLUMNS[:2]
            if name not in file.table(plain.NARROW_ORDER_COLUMNS, aliases=True)[0]
        )
        extension = (
            file.name[file.name.rindex(".") :].lower() if "." in file.name else ""
        )
        cause = next(cause for cause, applies in causes.items() if applies)
        expected.append(
            (
                file.name,
                issue_code,
                cause,
                extension,
                offset,
                missing_columns if issue_code == "SCHEMA_ERROR" else None,
            )
        )
    actual = drops.explain_file_failures(spark, data_dir).collect()
    assert_rows([row[:-1] for row in actual], expected)
    assert all(row.detail for row in actual)


def test_date_column_is_detected_across_file_blocks(spark, data_dir):
    files_df = load(spark, data_dir, "landing_files")
    assert_rows(
        *(
            latest_times(preaggregate_orders(read_blocks(files_df, block_records=size)))
            for size in (2, 10_000)
        )
    )
