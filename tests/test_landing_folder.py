"""Test on-disk landing folders and split reads of large files. The corrupt files are synthetic."""

import json
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from lakegate.monitoring.history import read_commit_files, build_table_history
from lakegate.operators import ingest
from lakegate.sources import fetch
from lakegate.sources.blocks import read_blocks
from lakegate.sources.catalog import find_duplicate_files
from lakegate.sources.fetch import compute_content_digests
from lakegate.sources.landing import list_folder, build_manifest
from tests.awkward_tables import COMMITS, LANDING_FILES, HEADER, random_json
from tests.support import assert_rows, make_landing_df, write_landing_files


def merge_blocks_by_file(blocks_df):
    """Return each file's metadata and indexed records, asserting that all its blocks have the same metadata."""
    metadata_by_file = {}
    records = defaultdict(dict)
    first_block_counts = defaultdict(int)
    for block in blocks_df.collect():
        metadata = block.state, block.shape, block.header, block.record_count
        assert metadata_by_file.setdefault(block.file_name, metadata) == metadata
        records[block.file_name].update(enumerate(block.records, block.records_before))
        first_block_counts[block.file_name] += block.is_first
    assert set(first_block_counts.values()) == {1}
    return {
        name: (*metadata, records[name]) for name, metadata in metadata_by_file.items()
    }


def test_listing_includes_empty_and_underscore_files_but_not_subfolders(
    spark, tmp_path
):
    folder = write_landing_files(
        tmp_path / "in [1] 100%",
        {"_a b.CSV": "x", "empty.json": "", "c:d#e?.txt": "yz"},
    )
    write_landing_files(Path(folder) / "processed", {"old.csv": "x"})
    manifest_df = build_manifest(list_folder(spark, folder)).drop("arrived_at")
    assert_rows(
        manifest_df,
        [
            ("_a b.CSV", ".csv", 1, "csv"),
            ("empty.json", ".json", 0, "json"),
            ("c:d#e?.txt", ".txt", 2, "unsupported"),
        ],
    )


def test_folder_is_resolved_using_session_hadoop_config(spark, tmp_path):
    folder = write_landing_files(tmp_path, {"_a.csv": HEADER + "1,d\n"})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.drops.link./landing", f"file://{folder}"
    )
    bronze_df = ingest.bronze(list_folder(spark, "viewfs://drops/landing"))
    assert_rows(bronze_df.select("source_file", "order_id"), [("_a.csv", "1")])


def test_json_array_with_long_leading_whitespace_is_split_as_array(spark, tmp_path):
    text = "\n" * 200_000 + json.dumps(
        [{"id": i, "date": "d"} for i in range(9000)], indent=1
    )
    blocks_df = read_blocks(
        list_folder(spark, write_landing_files(tmp_path, {"a.json": text})),
        part_bytes=100_000,
    )
    sizes = [size for (size,) in blocks_df.select(F.size("records")).collect()]
    assert sum(sizes) == 9000 and len(sizes) > 2


def test_split_exceeding_spark_size_limit_returns_error(tmp_path):
    content, _, error = fetch._read_part(
        f"file:{write_landing_files(tmp_path, {'a.csv': ''})}/a.csv", "csv", 0, 1 << 31
    )
    assert content is None and "2147483648 bytes, more than Spark can hold" in error


def test_empty_folder_produces_empty_tables(spark, tmp_path):
    files_df = list_folder(spark, str(tmp_path))
    assert ingest.bronze(files_df).isEmpty() and ingest.file_issues(files_df).isEmpty()


@pytest.mark.parametrize("part_bytes", [5, 23, 1 << 20])
def test_split_reads_match_whole_file_reads(spark, tmp_path, part_bytes):
    rng = random.Random(part_bytes)
    contents = {
        **LANDING_FILES,
        **{f"{i}.csv": "".join(rng.choices('",,\n\r aé', k=120)) for i in range(150)},
        **{f"{i}.json": random_json(rng) for i in range(300)},
        "trailing_comma.json": '[{"a": 1}, {"a": 2}, ]',
        "two_arrays.json": '[{"a": 1}, {"a": 2}], [{"a": 3}, {"a": 4}]',
        "late_array.json": " " * 70 + '[{"a": 1},\n{"a": 2}]',
        "late_mark.csv": "a,b,c\n\ufeffd,e,f\n\ufeffg,h,i\n",
    }
    actual = merge_blocks_by_file(
        read_blocks(
            list_folder(spark, write_landing_files(tmp_path, contents)),
            part_bytes=part_bytes,
        )
    )
    for name, expected in merge_blocks_by_file(
        read_blocks(make_landing_df(spark, contents), block_records=2)
    ).items():
        assert actual[name] == expected, contents[name]


@pytest.mark.parametrize(
    "name", ["quoted.csv", "indented.json", "one_line.json", "lines.json"]
)
def test_splits_do_not_greatly_exceed_target_size(spark, tmp_path, name):
    records = [
        {"order_id": i, "note": 'a "},\n{" b', "parts": [{"x": 1}, {"x": 2}]}
        for i in range(500)
    ]
    contents = {
        "quoted.csv": "".join(f'{i},"a\n""b"",\nc"\n' for i in range(500)),
        "indented.json": json.dumps(records, indent=2),
        "one_line.json": json.dumps(records),
        "lines.json": "\n".join(map(json.dumps, records)),
    }
    blocks = read_blocks(
        list_folder(spark, write_landing_files(tmp_path, {name: contents[name]})),
        part_bytes=1000,
    ).collect()
    assert sum(len(block.records) for block in blocks) == 500
    assert max(sum(map(len, block.records)) for block in blocks) < 1300


@pytest.mark.parametrize("part_bytes", [16, 1 << 20])
def test_deleted_file_is_marked_inaccessible_without_failing_job(
    spark, tmp_path, part_bytes
):
    files_df = list_folder(
        spark,
        write_landing_files(
            tmp_path, dict.fromkeys(["kept.csv", "gone.csv"], HEADER + "1,2025-01-01\n")
        ),
    )
    (tmp_path / "gone.csv").unlink()
    states_df = (
        read_blocks(files_df, part_bytes=part_bytes)
        .select("file_name", "state")
        .distinct()
    )
    assert_rows(states_df, [("gone.csv", "inaccessible"), ("kept.csv", "readable")])
    assert_rows(
        ingest.file_issues(files_df), [("gone.csv", "IO_ERROR", "Access Error")]
    )


def test_transient_storage_error_fails_task_instead_of_rejecting_file(spark, tmp_path):
    files_df = list_folder(spark, write_landing_files(tmp_path, {"a.csv": HEADER}))
    # Opening a directory raises an error other than "file not found" or "permission denied".
    with pytest.raises(PythonException, match="OSError"):
        ingest.file_issues(
            files_df.withColumn("path", lit(f"file:{tmp_path}"))
        ).collect()


def test_finds_duplicate_files_in_folder(spark, tmp_path):
    files_df = list_folder(
        spark,
        write_landing_files(
            tmp_path,
            {
                "a.json": "[1,2,3]",
                "b.txt": "[1,2,3]",
                "c.json": "[1,2,4]",
                "d": "",
                "e": "",
            },
        ),
    )
    assert_rows(find_duplicate_files(files_df), [("b.txt", "a.json", 7, 2)])
    digests = {
        row.file_name: row.digest
        for row in compute_content_digests(files_df, part_bytes=3).collect()
    }
    assert digests["a.json"] == digests["b.txt"] != digests["c.json"]


def test_extra_columns_are_merged_by_name(spark):
    contents = {
        "a.csv": "id,date,Channel,a.b,source_file\n1,x,web,z,own\n",
        "b.json": '{"channel ": "app", "id": 2, "date": "y"}',
    }
    wide_df = ingest.promote_extra_columns(
        ingest.bronze(make_landing_df(spark, contents)), ["channel", "source_file"]
    )
    expected = [("1", "web", {"a.b": "z", "source_file": "own"}), ("2", "app", {})]
    assert (
        sorted(
            map(tuple, wide_df.select("order_id", "channel", "extra_columns").collect())
        )
        == expected
    )


def test_builds_table_history_from_delta_log_folders(spark, tmp_path):
    write_landing_files(
        tmp_path / "gold" / "_delta_log",
        {f"{7:020}.json": COMMITS[0], "_last_checkpoint": "x"},
    )
    write_landing_files(
        tmp_path / "silver" / "_delta_log",
        {f"{0:020}.json": COMMITS[0], f"{1:020}.json": "{"},
    )
    tables = {layer: str(tmp_path / layer) for layer in ("bronze", "silver", "gold")}
    history_df = build_table_history(read_commit_files(spark, tables)).select(
        "table_path", "version", "committed_at"
    )
    assert_rows(history_df, [(tables["gold"], 7, "2025-03-09 10:30:00")])
