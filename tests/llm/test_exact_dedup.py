import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, inline, size

from lakegate.llm import queries
from lakegate.llm.exact_dedup import (
    build_index,
    drop_copies,
    find_copies,
    grow_directory,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df
from tests.support import assert_rows, make_df

SKEWED_ROWS = [
    (100 + n, "the hot\ttext" if n % 3 == 0 else f"text {n % 200}") for n in range(900)
]


@pytest.mark.parametrize("key_bits", [63, 3])
def test_groups_exact_duplicates_despite_hash_collisions(spark, key_bits):
    rows = (
        EDGE_CASE_ROWS
        + SKEWED_ROWS
        + [(10, " one"), (11, "y" * 300_000), (12, "y" * 300_000)]
    )
    assert_rows(
        find_copies(make_docs_df(spark, rows), key_bits=key_bits),
        brute_force.exact_duplicate_groups(rows),
    )


def test_directory_doubling_splits_only_buckets_over_capacity(spark):
    loads_df = make_df(
        spark,
        [(0b0000, 6), (0b0010, 6), (0b0100, 1), (0b1000, 4), (0b1111, 4)],
        "key bigint, load bigint",
    )
    directory = grow_directory(loads_df, capacity=10, depth=0, key_bits=4)
    assert directory.depth == 3
    assert_rows(directory.slots, enumerate([3, 3, 2, 2, 1, 1, 1, 1]))
    assert_rows(directory.buckets(), enumerate([0, 1, 2, 2, 4, 4, 4, 4]))


def test_resolves_hash_collisions_by_chaining(spark):
    index = build_index(
        make_docs_df(spark, [(n, f"text {n % 200}") for n in range(400)]), key_bits=4
    )
    assert index.chains.select(F.max(size("chain"))).first()[0] > 1
    assert index.groups().select(
        count_distinct("key"), count("*"), F.min("group_size")
    ).first() == (16, 200, 2)


def test_distributes_hot_key_across_overflow_pages(spark):
    index = build_index(make_docs_df(spark, SKEWED_ROWS), owner_bytes=4096)
    assert (
        index.chains.select(inline("chain")).select(F.max("group_size")).first()[0] < 40
    )
    assert index.groups().select(F.max("group_size"), F.sum("group_size")).first() == (
        300,
        900,
    )


@pytest.mark.parametrize("key_bits", [63, 7, 3])
def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark, key_bits):
    docs_df = make_docs_df(spark, EDGE_CASE_ROWS + SKEWED_ROWS)
    deduped_df = drop_copies(docs_df, key_bits=key_bits)
    assert (
        deduped_df.dtypes == docs_df.dtypes and deduped_df.exceptAll(docs_df).isEmpty()
    )
    assert_rows(
        deduped_df.select("doc_id"),
        [
            row[:1]
            for row in brute_force.exact_duplicate_groups(EDGE_CASE_ROWS + SKEWED_ROWS)
            if row[3]
        ],
    )


def test_exact_dedup_matches_brute_force_on_sample(spark, sample_dir, sample_rows):
    assert_rows(
        queries.exact_dedup(spark, sample_dir),
        brute_force.exact_duplicate_groups(sample_rows),
    )
