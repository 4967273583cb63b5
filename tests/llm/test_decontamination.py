import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakegate.llm import decontamination, queries
from lakegate.llm.decontamination import drop_leaks, find_leaks
from lakegate.llm.tiling import find_greedy_tiles
from lakegate.operators import skew
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, PASSAGE, make_docs_df, random_words
from tests.support import assert_rows, make_df, read_table_rows

TOKENS = st.lists(st.integers(-1, 1), max_size=40)


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, "item_id bigint, text string")


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


@settings(max_examples=500, deadline=None, database=None)
@given(TOKENS, TOKENS, st.integers(1, 5))
def test_greedy_tiling_matches_brute_force(pattern, text, min_match):
    assert find_greedy_tiles(pattern, text, min_match) == brute_force.tiles(
        pattern, text, min_match
    )


def test_coverage_includes_reordered_passages_and_counts_each_token_once(spark):
    rows = [
        (1, "I, J, K, L! Then e f g h and A b c d."),
        (2, "a b c d e f"),
        (3, "a b c d e and again a b c d e"),
        (4, "a b c x d e f x g h i x j k l"),
        (5, "m n o p q m n o p"),
        (6, "m n o p"),
    ]
    items = [(7, "a b c d e f g h i j k l"), (8, "m n o p m n o p m n o p")]
    actual = find_leaks(
        make_docs_df(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    assert_rows(
        [(*row[:5], list(map(tuple, row.tiles))) for row in actual],
        [
            (1, True, 1, 7, 1.0, [(0, 4), (4, 4), (8, 4)]),
            (2, True, 1, 7, 0.5, [(0, 6)]),
            (5, True, 1, 8, 8 / 12, [(0, 4), (4, 4)]),
            *((doc_id, False, 0, None, 0.0, []) for doc_id in (3, 4, 6)),
        ],
    )


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_find_leaks_matches_all_pairs_tiling(spark, monkeypatch, large_benchmark):
    if large_benchmark:
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "MAX_FILTER_BYTES", 8)
    rng = random.Random(11)
    shared_prefix = "which of the following is true".split()
    items = [
        (n, " ".join(shared_prefix + random_words(rng, rng.randrange(25))))
        for n in range(40)
    ]
    rows = list(EDGE_CASE_ROWS)
    for i in range(50):
        words = rng.choice(items)[1].split()
        chunks = [
            words[start : start + rng.randrange(3, 9)] + ["x"]
            for start in range(0, len(words), 7)
        ]
        rows.append(
            (
                100 + i,
                " ".join(
                    word for chunk in rng.sample(chunks, len(chunks)) for word in chunk
                ),
            )
        )
    items += [
        (50, PASSAGE),
        (50, PASSAGE),
        (51, PASSAGE),
        (52, None),
        (53, "one"),
        (None, "ab " * 10),
    ]

    expected = []
    for doc_id, text in rows:
        scores = [
            (
                -sum(
                    tile[2]
                    for tile in brute_force.tiles(tokenize(item), tokenize(text), 4)
                )
                / len(tokenize(item)),
                item_id,
            )
            for item_id, item in set(items)
            if item
        ]
        leaks = sorted(score for score in scores if score[0] <= -0.5)
        expected.append(
            (
                doc_id,
                bool(leaks),
                len(leaks),
                *((leaks[0][1], -leaks[0][0]) if leaks else (None, 0.0)),
            )
        )
    assert_rows(
        find_leaks(make_docs_df(spark, rows), make_benchmark_df(spark, items)).drop(
            "tiles"
        ),
        expected,
    )


@pytest.mark.parametrize("items", [[(1, PASSAGE)], []])
def test_drop_leaks_keeps_clean_rows_and_preserves_schema(spark, items):
    docs_df = make_docs_df(spark, EDGE_CASE_ROWS)
    clean_df = drop_leaks(docs_df, make_benchmark_df(spark, items))
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if not items or "word7" not in (row[1] or "")],
    )


def test_flags_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_rows
):
    items = [
        " ".join(tokenize(row["text"]))
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    texts = [(doc_id, " ".join(tokenize(text))) for doc_id, text in sample_rows]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert_rows(
        queries.decontamination(spark, sample_dir).select("doc_id", "contaminated"),
        expected,
    )
