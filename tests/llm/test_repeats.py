"""Test word- and byte-level substring deduplication against brute-force n-gram counts."""

import os
import random
import re
from itertools import compress, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakegate.llm import bwt, queries
from lakegate.llm.substring_dedup import difference_cover, remove_repeated_words
from lakegate.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_docs_df,
    apply_random_edits,
    generate_overlapping_docs,
    random_words,
)
from tests.support import assert_rows, read_table_rows

SHARDS = st.lists(
    st.lists(st.text("ab\x00", max_size=40).map(str.encode), max_size=4),
    min_size=1,
    max_size=3,
)


def without_repeated_words(rows: list[tuple], window: int) -> list[tuple]:
    texts = [tuple(brute_force.words(text)) for _, text in rows]
    return [
        (
            doc_id,
            len(words),
            sum(mask),
            " ".join(compress(words, (not removed for removed in mask))),
        )
        for (doc_id, _), words, mask in zip(
            rows, texts, brute_force.repeated_masks(texts, window)
        )
    ]


def without_repeated_bytes(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    return [
        (
            doc_id,
            len(data),
            sum(mask),
            [run.span() for run in re.finditer(b"\x01+", bytes(mask))],
            bytes(compress(data, (not removed for removed in mask))),
        )
        for (doc_id, _), data, mask in zip(
            rows, texts, brute_force.repeated_masks(texts, min_length)
        )
    ]


def assert_bytes_removed(spark, rows: list[tuple], min_length: int, **options) -> None:
    result_rows = remove_repeated_bytes(
        make_docs_df(spark, rows), min_length, **options
    ).collect()
    actual = [
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in result_rows
    ]
    assert_rows(actual, without_repeated_bytes(rows, min_length))


@pytest.mark.parametrize("period", [1, 2, 7, 13, 21, 31, 32, 50, 64, 97])
def test_difference_cover_generates_all_residues_within_size_bound(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 1


@pytest.mark.parametrize("window, period", [(35, 21), (35, 35), (8, 7), (1, 21)])
def test_word_dedup_matches_brute_force(spark, window, period):
    rows = EDGE_CASE_ROWS + generate_overlapping_docs(window)
    deduped_df = remove_repeated_words(
        make_docs_df(spark, rows), window, period, shard_bytes=4000
    )
    assert_rows(deduped_df, without_repeated_words(rows, window))


def test_removes_only_full_window_repeats_at_every_offset_pair(spark):
    rows = []
    for pair_id, (a, b) in enumerate((a, b) for a in range(21) for b in range(21)):
        for length in (34, 35):
            passage = [f"p{pair_id}_{length}_{pos}" for pos in range(length)]
            rows += [
                (length, " ".join([pad_word] * offset + passage))
                for pad_word, offset in (("a", a), ("b", b))
            ]
    deduped_df = remove_repeated_words(make_docs_df(spark, rows), shard_bytes=50_000)
    assert_rows(
        deduped_df.groupBy("doc_id", "n_removed").count(), [(34, 0, 882), (35, 35, 882)]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(SHARDS, st.integers(1, 20))
def test_bwt_merge_returns_suffix_order_and_lcp_bounds(shards, depth):
    prefixes, transforms = [], []
    for strings in shards:
        text = bwt.encode_symbols(strings)
        suffix_array = bwt.build_suffix_array(text)
        assert suffix_array.tolist() == sorted(
            range(len(text)), key=lambda pos: text[pos:].tolist()
        )
        prefixes += [
            np.resize(np.roll(text, -pos), depth).tolist() for pos in suffix_array
        ]
        transforms.append(text[suffix_array - 1])
    interleave, lcp_bounds = bwt.merge_transforms(transforms, depth)
    assert interleave.tolist() == sorted(range(len(prefixes)), key=prefixes.__getitem__)
    exact_lcps = [
        len(os.path.commonprefix(pair)) for pair in pairwise(sorted(prefixes))
    ]
    assert lcp_bounds[1:].tolist() == [
        lcp if lcp == depth else (1 << lcp.bit_length()) // 2 for lcp in exact_lcps
    ]


@pytest.mark.parametrize("length", [400, 37, 2, 1])
def test_byte_dedup_matches_brute_force(spark, length):
    assert_bytes_removed(
        spark,
        EDGE_CASE_ROWS + generate_overlapping_docs(length),
        length,
        shard_bytes=4000,
    )


def test_min_length_is_inclusive_and_matches_respect_document_boundaries(spark):
    rng = random.Random(5)
    first, second, third = (rng.randbytes(200).hex() for _ in range(3))
    texts = [
        f"<{first}>",
        f"[{first}]",
        f"<{second[1:]}>",
        f"[{second[1:]}]",
        third,
        third[:200],
        third[200:],
    ]
    rows = list(enumerate([*texts, "z" * 400, "q" * 401]))
    deduped_df = remove_repeated_bytes(make_docs_df(spark, rows, partitions=1))
    assert_rows(
        deduped_df.select("doc_id", "n_removed"),
        enumerate([400, 400, 0, 0, 0, 0, 0, 0, 401]),
    )


def test_retries_high_frequency_anchors_with_longer_anchors(spark):
    rng = random.Random(6)
    base_words = random_words(rng, 40)
    rows = [
        (n, " ".join(apply_random_edits(rng, base_words, n % 5))) for n in range(150)
    ]
    assert_bytes_removed(spark, rows, 60, max_excerpts=4)


def test_removes_distant_repeats_within_long_document(spark):
    words = random_words(random.Random(7), 30_000)
    rows = [(1, " ".join(words + words[9_400:10_600]))]
    assert_bytes_removed(spark, rows, 400, shard_bytes=1000)
    assert_rows(
        remove_repeated_words(make_docs_df(spark, rows), shard_bytes=1000),
        without_repeated_words(rows, 35),
    )


def test_suffix_dedup_matches_brute_force_on_sample(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    expected = [
        (*row[:3], len(row[3]), brute_force.sha256(row[4]))
        for row in without_repeated_bytes(rows, 400)
    ]
    assert_rows(queries.suffix_dedup(spark, small_dir), expected)
