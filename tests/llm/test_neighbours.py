"""Tests for approximate nearest neighbour search against a brute-force baseline."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows
from tests.llm.texts import read_sample_column, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.neighbours import build_index, estimate_leaves_for_recall, search


def make_vectors_df(spark, rows):
    ids, vectors = zip(*rows)
    embeddings = pa.array(vectors, pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": embeddings}))


def compute_recall(
    neighbours_df, matrix: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate the ranks and scores in `neighbours_df` and return recall@k."""
    neighbours_by_query = defaultdict(list)
    for row in neighbours_df.orderBy("rank").collect():
        assert row.score == pytest.approx(
            matrix[row.query_id] @ matrix[row.vec_id], abs=1e-9
        )
        neighbours_by_query[row.query_id].append((-row.score, row.vec_id))
        assert row.rank == len(neighbours_by_query[row.query_id])
    assert sorted(neighbours_by_query) == list(query_ids)
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        assert len(set(neighbours)) == k and neighbours == sorted(neighbours)
        ground_truth = [
            vec_id
            for vec_id in np.argsort(-matrix @ matrix[query_id])[: k + 1]
            if vec_id != query_id
        ][:k]
        hits += len({vec_id for _, vec_id in neighbours} & set(ground_truth))
    return hits / (k * len(neighbours_by_query))


def test_recall_on_sample_data(spark, sample_data):
    vectors = read_sample_column(sample_data, "embeddings", "vec_id", "embedding")
    matrix = np.array([vectors[vec_id] for vec_id in range(len(vectors))])
    neighbours_df = queries.nearest_vectors(spark, sample_data)
    assert compute_recall(neighbours_df, matrix, range(0, len(matrix), 20), 20) >= 0.9


def test_clustered_vectors_with_varying_norms_need_few_leaves(spark):
    rng = np.random.default_rng(8)
    matrix = rng.normal(size=(60, 24))[rng.integers(60, size=6_000)]
    matrix = (matrix + rng.normal(0, 0.2, matrix.shape)) * rng.uniform(
        0.7, 1.4, (6_000, 1)
    )
    vectors_df = make_vectors_df(spark, enumerate(matrix))
    index = build_index(vectors_df, sample_rows=2_000)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    num_leaves = estimate_leaves_for_recall(index, queries_df, k=10)
    assert index.rows.count() == 6_000 and num_leaves <= 12
    assert (
        compute_recall(
            search(index, queries_df, 10, num_leaves), matrix, range(0, 6_000, 10), 10
        )
        >= 0.9
    )


def test_search_probes_more_leaves_until_k_neighbours_are_found(spark):
    matrix = np.random.default_rng(10).normal(size=(200, 8))
    vectors_df = make_vectors_df(spark, enumerate(matrix))
    assert (
        compute_recall(
            search(build_index(vectors_df), vectors_df, 60, leaves=1),
            matrix,
            range(200),
            60,
        )
        > 0.5
    )


def test_search_returns_exact_top_k_of_visited_leaves_for_any_block_size(spark):
    matrix = np.random.default_rng(11).normal(size=(40_000, 4))
    vectors_df = make_vectors_df(spark, enumerate(matrix))
    index = build_index(vectors_df, trees=3, sample_rows=2_000)
    expected = []
    assert index.directory.homes.shape[1] > 1
    leaf_assignments = index.forest.leaves_of(matrix)
    for query_id in range(0, len(matrix), 400):
        visited_leaves = index.forest.visit(matrix[query_id], 4, 6)
        assert len(index.directory.blocks_of_leaves(visited_leaves, 500)) < 40
        candidate_ids = set(
            np.flatnonzero(
                np.isin(leaf_assignments, visited_leaves).any(axis=1)
            ).tolist()
        ) - {query_id}
        top_ids = sorted(candidate_ids, key=(-matrix @ matrix[query_id]).__getitem__)[
            :5
        ]
        expected += [
            (query_id, rank, neighbour_id)
            for rank, neighbour_id in enumerate(top_ids, start=1)
        ]
    for block_rows in (500, None):
        neighbours_df = search(
            index, vectors_df.filter("vec_id % 400 = 0"), 5, 4, block_rows
        )
        assert_rows(neighbours_df.drop("score"), *expected)


def test_neighbours_are_deduplicated_by_id(spark):
    rows = [(1, [1, 0]), *((2, [x, 1]) for x in range(5, 9)), (3, [2, 0]), (4, [1, 1])]
    vectors_df = make_vectors_df(spark, rows)
    neighbours_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 1"), k=2
    )
    assert_rows(neighbours_df, (1, 1, 2, 8.0), (1, 2, 3, 2.0))


def test_duplicate_vectors_across_blocks_break_ties_by_smallest_id(spark):
    matrix = np.random.default_rng(9).normal(size=(600, 33))
    matrix[::3] = 3 * matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix))
    neighbours_df = search(
        build_index(vectors_df, trees=3),
        vectors_df.filter("vec_id % 6 = 0"),
        3,
        block_rows=40,
    )
    assert_rows(
        neighbours_df.drop("score"),
        *(
            (query_id, rank, neighbour_id)
            for query_id in range(0, 600, 6)
            for rank, neighbour_id in zip(
                (1, 2, 3), (vec_id for vec_id in (0, 3, 6, 9) if vec_id != query_id)
            )
        ),
    )


def test_search_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, np.nan],
        [-np.inf, 1],
        [np.inf, 1],
        [1, 2, 3],
    ]
    rows = [
        (1, [1, 0]),
        (2, [-2, 0]),
        (3, [0, 5]),
        (3, [0, 5]),
        (4, [0, -1]),
        (None, [9, 9]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, start=10)])
    vectors_df = with_conflicting_columns(
        vectors_df, "leaves", "leaf", "score", "length"
    )
    assert_rows(
        search(build_index(vectors_df), vectors_df.filter("vec_id NOT IN (2, 4)")),
        *[(1, 1, 3, 0.0), (1, 2, 4, 0.0), (1, 3, 2, -2.0)],
        *[(3, 1, 1, 0.0), (3, 2, 2, 0.0), (3, 3, 4, -5.0)],
    )
