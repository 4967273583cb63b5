"""Test the built-in queries and the corpus pipeline end to end."""

import re

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lakegate.llm import queries
from lakegate.llm.__main__ import main
from lakegate.storage.workspace import materialize_as_work_table
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df
from tests.support import make_arrow_table, assert_rows
from tests.test_scale import simulate_shuffle_output_loss

COLUMNS = {
    queries.packing: "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    queries.licence_scan: "licence string, licences array<string>, canonical_sha256 string",
    queries.suffix_dedup: "n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    queries.jaccard_join: "n_shingles long, component_id long",
    queries.pii: "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string",
    queries.token_counts: "n_bytes long, n_tokens long, over_limit boolean",
    queries.substring_dedup: "n_words long, n_removed long, kept_sha256 string",
    queries.exact_dedup: "keep_id long, group_size long, kept boolean, text_sha256 string",
    queries.quality_classifier: "quality_score double, keep boolean",
    queries.decontamination: "contaminated boolean, n_items long, item_id long, coverage double",
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    pq.write_table(
        make_arrow_table([], "doc_id bigint, text string"),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table([], "item_id bigint, text string"),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


@pytest.mark.parametrize("query", COLUMNS)
def test_empty_corpus_returns_empty_result_with_expected_schema(
    spark, empty_dir, query
):
    result_df = query(spark, empty_dir)
    assert (
        ", ".join(map(" ".join, result_df.dtypes)).replace("bigint", "long")
        == f"doc_id long, {COLUMNS[query]}"
    )
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_dedup, queries.EXACT_DUPLICATES_SQL),
        (queries.substring_dedup, queries.REPEATED_WORDS_SQL),
    ],
    ids=["exact_dedup", "substring_dedup"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, sql):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{sample_dir}/documents.parquet'"
    )
    assert_rows(query(spark, sample_dir), connection.execute(sql).fetchall())


def test_substring_dedup_does_not_shuffle_text_column(spark, small_dir):
    query_execution = queries.substring_dedup(spark, small_dir)._jdf.queryExecution()
    plan = spark._jvm.PythonSQLUtils.explainString(query_execution, "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )


@pytest.mark.parametrize(
    "query",
    [queries.packing, queries.suffix_dedup, queries.substring_dedup, queries.pii],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, query):
    result_df = query(spark, small_dir)
    expected = result_df.collect()
    simulate_shuffle_output_loss(spark)
    assert_rows(result_df, expected)


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, sample_dir, sample_rows
):
    docs_df, rows_by_stage = (
        make_docs_df(
            spark,
            EDGE_CASE_ROWS + [(100 + doc_id, text) for doc_id, text in sample_rows],
        ),
        {},
    )
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize_as_work_table(
            stage(spark, docs_df, sample_dir)
        )
        assert (
            docs_df.dtypes == expected_dtypes
            and docs_df.exceptAll(input_df).isEmpty()
            and docs_df.count() < input_df.count()
        )
        rows_by_stage[name] = [
            tuple(row) for row in docs_df.select("doc_id", "text").collect()
        ]

    def get_doc_ids(rows) -> list[tuple]:
        return [row[:1] for row in rows]

    assert_rows(
        get_doc_ids(rows_by_stage["exact_dedup"]),
        get_doc_ids(
            row
            for row in brute_force.exact_duplicate_groups(
                rows_by_stage["quality_classifier"]
            )
            if row[3]
        ),
    )
    groups = brute_force.near_duplicate_groups(rows_by_stage["exact_dedup"], 5, 0.8)
    assert_rows(
        get_doc_ids(rows_by_stage["jaccard_join"]),
        get_doc_ids(row for row in groups if row[0] == row[2]),
    )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir)
    assert_rows(
        pieces_df.filter("start = 0").select("doc_id"),
        get_doc_ids(rows_by_stage["decontamination"]),
    )


def test_pipeline_handles_empty_corpus(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []


def test_cli_builds_padded_sequences_from_documents(spark, small_dir, tmp_path):
    clean_path, pieces_path, sequences_path = (
        str(tmp_path / name) for name in ("clean", "pieces", "sequences")
    )
    main(
        [
            "drop-leaks",
            f"{small_dir}/documents.parquet",
            clean_path,
            "--benchmark",
            f"{small_dir}/benchmark.parquet",
        ]
    )
    main(["pack-documents", clean_path, pieces_path])
    main(["assemble-sequences", pieces_path, sequences_path])
    sequences_by_id = {
        row.sequence_id: row.token_ids
        for row in spark.read.parquet(sequences_path).collect()
    }
    for piece in spark.read.parquet(pieces_path).collect():
        assert sequences_by_id[piece.sequence_id][4 * piece.offset :].startswith(
            piece.token_ids
        )
