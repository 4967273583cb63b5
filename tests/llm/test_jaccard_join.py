"""Test the metric-space similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakegate.llm import metric_space, queries
from lakegate.llm.jaccard_join import drop_near_copies, similar_groups
from lakegate.llm.regions import RegionJoin
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_docs_df,
    apply_random_edits,
    random_words,
)
from tests.support import assert_rows, make_df


def make_points(
    shingle_sets: list[set], threshold: Fraction
) -> metric_space.ShingleSets:
    return metric_space.ShingleSets(
        [np.array(sorted(shingles), "<u8").tobytes() for shingles in shingle_sets],
        threshold,
    )


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate near-duplicates above and below the thresholds, plus a similarity chain with disjoint endpoints."""
    rng, texts = random.Random(seed), []
    for size in (8, 30, 60, 120, 400):
        base_words = random_words(rng, size)
        texts += [
            apply_random_edits(rng, base_words, rng.randrange(size // 20 + 2))
            for _ in range(14)
        ]
    source_words = random_words(rng, 400)
    texts += [source_words[start : start + 100] for start in range(0, 300, 4)]
    rng.shuffle(texts)
    return [(100 + i, " ".join(words)) for i, words in enumerate(texts)]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]),
)
def test_partitioning_preserves_edges_and_connected_components(seed, threshold):
    rng = random.Random(seed)
    starts = [
        rng.randrange(rng.choice((60, 400))) for _ in range(rng.randrange(8, 150))
    ]
    shingle_sets = [
        set(range(start, start + rng.randrange(50, 70))) for start in starts
    ]
    points = make_points(shingle_sets, threshold)
    point_ids = np.arange(len(shingle_sets))
    cells = metric_space.assign_overlapping_cells(
        points.compare_all(range(8), point_ids)[0], threshold
    )
    adjacency = points.compare_all(point_ids, point_ids)[1]
    assert all(
        (cells[:, a] & cells[:, b]).any()
        for a, b in combinations(point_ids, 2)
        if adjacency[a, b]
    )
    assert metric_space.find_connected_components(
        points
    ).tolist() == brute_force.connected_components(shingle_sets, threshold)


def test_near_duplicate_cluster_avoids_all_pairs_comparison(monkeypatch):
    points = make_points(
        [{*range(100), 1000 + i} for i in range(1000)], Fraction(9, 10)
    )
    comparison_counts = []
    original_compare = points.compare
    monkeypatch.setattr(
        points,
        "compare",
        lambda pivot, others: comparison_counts.append(len(others))
        or original_compare(pivot, others),
    )
    assert not metric_space.find_connected_components(points).any()
    assert sum(comparison_counts) <= metric_space.NUM_PIVOTS * 1000


@pytest.mark.parametrize("size, threshold", [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(
    spark, size, threshold
):
    rows = EDGE_CASE_ROWS + generate_near_duplicates(size)
    groups_df = similar_groups(
        make_docs_df(spark, rows), size, threshold, shard_bytes=8000
    )
    assert_rows(groups_df, brute_force.near_duplicate_groups(rows, size, threshold))


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "A b c d e f g h i"),
        (3, "k l m n o p q r s"),
        (4, "k l m n o p q r"),
    ]
    assert_rows(
        similar_groups(make_docs_df(spark, rows), 1, 0.9),
        [(1, 10, 1), (2, 9, 1), (3, 9, 3), (4, 8, 4)],
    )


def test_joins_oversized_regions_across_tasks(spark):
    rng = random.Random(8)
    base_words = random_words(rng, 150)
    rows = generate_near_duplicates(9) + [
        (1000 + n, " ".join(apply_random_edits(rng, base_words, 1 + n % 4)))
        for n in range(120)
    ]
    groups_df = similar_groups(
        make_docs_df(spark, rows), 3, 0.9, region_shingles=16 << 11
    )
    assert_rows(groups_df, brute_force.near_duplicate_groups(rows, 3, 0.9))


def test_joins_documents_that_each_exceed_task_capacity(spark):
    source_words = [f"w{i}" for i in range(12_000)]
    rows = [
        (start, " ".join(source_words[start : start + 8000]))
        for start in (0, 300, 600, 900, 1200, 2000)
    ]
    groups_df = similar_groups(make_docs_df(spark, rows), 3, 0.9, region_shingles=3000)
    assert_rows(groups_df, brute_force.near_duplicate_groups(rows, 3, 0.9))


def spread_out(rng: random.Random) -> set:
    start = rng.randrange(500)
    return set(range(start, start + 150))


def near_the_threshold(rng: random.Random) -> set:
    starts = rng.sample(range(0, 120, 3), rng.randint(1, 4))
    added_shingles = {
        1000 + rng.randrange(2000) for _ in range(rng.randint(1, 4) * len(starts))
    }
    return (
        set(range(120)) - {start + offset for start in starts for offset in range(3)}
        | added_shingles
    )


@pytest.mark.parametrize("draw, size", [(spread_out, 160), (near_the_threshold, 500)])
def test_partitions_large_region_recursively(spark, monkeypatch, draw, size):
    rng = random.Random(10)
    threshold = Fraction(9, 10)
    shingle_sets = [draw(rng) for _ in range(size)]
    rows = [
        (0, node, 0, 1, np.array(sorted(shingles), "<u8").tobytes())
        for node, shingles in enumerate(shingle_sets)
    ]
    members_df = make_df(
        spark,
        rows,
        "region bigint, node bigint, n_unique bigint, weight bigint, shingles binary",
    )
    levels, original_divide = [], RegionJoin._divide
    monkeypatch.setattr(
        RegionJoin,
        "_divide",
        lambda *args: levels.append(original_divide(*args)) or levels[-1],
    )

    edges = list(
        map(tuple, RegionJoin(threshold, capacity=16).links(members_df).collect())
    )
    endpoint_sets = [
        {node} | {min(edge) for edge in edges if node in edge} for node in range(size)
    ]
    assert brute_force.connected_components(
        endpoint_sets, Fraction(0)
    ) == brute_force.connected_components(shingle_sets, threshold)
    next_level_df, tiles_df, _ = levels[0]
    # A tiled join would replicate every member once per block of eight.
    assert (
        len(levels) > 1
        and tiles_df.isEmpty()
        and next_level_df.count() < size * (size / 8) / 4
    )


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = make_docs_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_copies(docs_df)
    assert (
        deduped_df.dtypes == docs_df.dtypes and deduped_df.exceptAll(docs_df).isEmpty()
    )
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [EDGE_CASE_ROWS[i] for i in (0, 1, 2, 3, 5, 8, 10, 12, 13, 14, 15)],
    )


def test_jaccard_join_matches_brute_force_on_sample(spark, sample_dir, sample_rows):
    assert_rows(
        queries.jaccard_join(spark, sample_dir),
        brute_force.near_duplicate_groups(sample_rows, 3, 0.9),
    )
