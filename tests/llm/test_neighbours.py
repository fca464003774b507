import math
from collections import defaultdict

import numpy as np
import pytest

from sparekeep.llm.neighbours import (
    CollisionIndexConfig,
    CollisionIndex,
    find_nearest_neighbours,
)
from tests.llm.corpora import docs_frame, in_order, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("spread_of_norms", [0, 1])
def test_recall_against_brute_force(spark, spread_of_norms):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 48))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix *= rng.lognormal(0, spread_of_norms, (3000, 1))
    vectors_df = docs_frame(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    config = CollisionIndexConfig(block_rows=900)
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id < 950"), vectors_df, 20, config
    )
    neighbours_by_query = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        neighbours_by_query[row.query_id].append(row)

    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    true_positives = 0
    for query_id, rows in neighbours_by_query.items():
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, 21))
        assert [row.score for row in rows] == pytest.approx(
            sorted(scores[query_id, ids])[::-1]
        )
        true_positives += len({*ids} & {*np.argsort(-scores[query_id])[:20]})
    assert len(neighbours_by_query) == 950 and true_positives >= 0.9 * 950 * 20


@pytest.mark.parametrize("dimension", [384, 1536])
def test_recall_on_high_dimensional_vectors(dimension):
    matrix = np.random.default_rng(5).normal(size=(3000, dimension))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(3000), matrix, CollisionIndexConfig())
    radius, true_positives = index.first_radius(20), 0
    for query_id, scores in enumerate(matrix[:150] @ matrix.T):
        ids, _ = index.search(query_id, matrix[query_id], 20, radius)
        true_positives += len({*ids} & {*np.argsort(-scores)[1:21]})
    assert true_positives >= 0.94 * 150 * 20


@pytest.mark.parametrize("dimension", [3, 16, 64, 384])
@pytest.mark.parametrize("miss_chance", [0.01, 0.05])
def test_false_negative_rate_at_search_radius_is_within_configured_bound(
    dimension, miss_chance
):
    config = CollisionIndexConfig(miss_chance=miss_chance)
    index = CollisionIndex(np.arange(1), np.ones((1, dimension)), config)
    offsets = np.random.default_rng(6).normal(size=(20_000, dimension + 1))
    offsets /= np.linalg.norm(offsets, axis=1, keepdims=True)
    collisions = (np.abs(offsets @ index.directions.T) < config.reach).sum(axis=1)
    assert np.mean(collisions < index.threshold) <= miss_chance + 0.005


def test_verifies_few_candidates_on_clustered_data():
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(100, 32)), 40, axis=0)
    matrix += rng.normal(0, 0.2, matrix.shape)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(4000), matrix, CollisionIndexConfig())
    for query_id in range(0, 4000, 80):
        ids, _ = index.search(query_id, matrix[query_id], 10, index.first_radius(10))
        assert set(ids // 40) == {query_id // 40}
    assert index.verified <= 50 * 40


def test_breaks_ties_by_id_and_skips_invalid_rows(spark):
    rows = [
        (0, [1, 0]),
        (5, [2, 1]),
        (3, [2, -1]),
        (3, [2, -1]),
        (4, [-1, 0]),
        (6, None),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [math.nan, 1]),
        (10, [math.inf, 1]),
        (11, []),
        (12, [1, 2, 3]),
        (None, [9, 9]),
    ]
    vectors_df = with_conflicting_columns(docs_frame(spark, rows, VECTORS_SCHEMA))
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id NOT IN (3, 4, 5)"), vectors_df, 20
    )
    assert in_order(neighbours_df.collect()) == [
        (0, 1, 3, 2),
        (0, 2, 5, 2),
        (0, 3, 4, -1),
    ]


def test_ranks_identical_vectors_by_id(spark):
    vectors_df = docs_frame(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)], VECTORS_SCHEMA
    )
    config = CollisionIndexConfig(block_rows=64)
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id = 1"), vectors_df, 3, config
    )
    assert [row.vec_id for row in sorted(neighbours_df.collect())] == [0, 2, 3]


def test_returns_empty_result_without_candidates(spark):
    empty_df, single_row_df = (
        docs_frame(spark, rows, VECTORS_SCHEMA) for rows in ([], [(1, [1.0])])
    )
    for queries_df, vectors_df in [
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert find_nearest_neighbours(queries_df, vectors_df, 5).isEmpty()


def test_deduplicates_id_pairs_keeping_highest_score(spark):
    rows = [
        (1, [1, 0]),
        (1, [0, 3]),
        (1, [1, 1, 1]),
        (2, [2, 1]),
        (2, [1, 1, 2]),
        (3, [5, 1]),
    ]
    vectors_df = docs_frame(spark, rows, VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id = 1"), vectors_df, 20
    )
    assert in_order(neighbours_df.collect()) == [(1, 1, 3, 5), (1, 2, 2, 4)]


def test_uses_partial_top_k_and_is_independent_of_row_order(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(1500, 24)).tolist()))

    def search(rows):
        vectors_df = docs_frame(spark, rows, VECTORS_SCHEMA)
        config = CollisionIndexConfig(block_rows=500)
        return find_nearest_neighbours(
            vectors_df.filter("vec_id < 200"), vectors_df, 5, config
        )

    neighbours_df = search(rows)
    assert "5, Partial" in neighbours_df._jdf.queryExecution().executedPlan().toString()
    assert in_order(neighbours_df.collect()) == in_order(search(rows[::-1]).collect())


@pytest.mark.parametrize("rows", [255, 256, 1000])
def test_collision_counts_match_brute_force_after_small_and_large_window_expansions(
    rows,
):
    matrix = np.random.default_rng(4).normal(size=(rows, 16))
    index = CollisionIndex(np.arange(rows), matrix, CollisionIndexConfig())
    centres = index.directions[:, 0]
    distances = np.abs(index.points @ index.directions.T - centres)
    collisions = np.zeros(rows, np.uint8)
    windows = index.windows(centres, 0)
    for half_width in (0.01, 0.02, 0.9, 0.91, 2, 99):
        expanded_windows = index.windows(centres, half_width)
        collisions = index.widened(collisions, windows, expanded_windows)
        windows = expanded_windows
        assert collisions.tolist() == (distances < half_width).sum(axis=1).tolist()
