"""Test top-k inner product search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.texts import table, with_conflicting_columns
from waybill.llm import queries
from waybill.llm.metric_tree import MetricTree, Query
from waybill.llm.top_k import quantize_embeddings, top_inner_products

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors: dict, query_id: int, k: int = 10) -> list[tuple]:
    scores = {
        vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
        for vec_id, vector in vectors.items()
    }
    ranked_ids = sorted(
        scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
    )
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(ranked_ids[:k], 1)
    ]


@pytest.mark.parametrize(
    "spread, most_scored", [(0, 0.2), (2, 0.2), (30, 0.2), (2000, 1.2)]
)
def test_metric_tree_is_exact_and_prunes_distant_clusters(spread, most_scored):
    rng = np.random.default_rng(10)
    centroids = rng.integers(-1000, 1000, (30, 8))
    vectors = centroids[rng.integers(30, size=3000)] + rng.integers(
        -spread, spread + 1, (3000, 8)
    )
    max_squared_norm = float(np.square(vectors).sum(axis=1).max())
    tree = MetricTree(np.arange(3000), vectors, max_squared_norm, page_size=16)
    vectors_by_id = dict(enumerate(vectors.tolist()))
    for query_id in range(20):
        neighbors = tree.search(
            Query(vectors[query_id], max_squared_norm), 10, query_id
        )
        assert list(zip(*neighbors)) == [
            row[2:] for row in brute_force_top_k(vectors_by_id, query_id)
        ]
    assert tree.scored < most_scored * 20 * 3000


def test_search_across_many_cells_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = [(n, list(rng.normal(size=4) * rng.uniform(0.1, 2))) for n in range(400)]
    rows += [(n, [0.5, -0.5, 0.25, 3.0]) for n in range(400, 600)]
    rows += [
        (-10, [0.0] * 4),
        (600, []),
        (610, [9.0, -0.0001]),
        (620, [1.0] * 4),
        (620, [1.0] * 4),
    ]
    invalid_embeddings = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
        [1e30],
    ]
    edge_case_rows = [
        *enumerate(invalid_embeddings, 700),
        (None, [5.0] * 4),
        (620, [0.0] * 4),
    ]
    vectors_df = quantize_embeddings(
        with_conflicting_columns(table(spark, rows + edge_case_rows, EMBEDDING_SCHEMA))
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, task_bytes=1000
    )
    vectors_by_id = {n: [math.floor(1024 * x) for x in vector] for n, vector in rows}
    assert_rows_equal(
        result_df,
        [
            row
            for n in vectors_by_id
            if n % 5 == 0
            for row in brute_force_top_k(vectors_by_id, n)
        ],
    )


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([(1, [1.0]), (2, [-1.0])], [(1, 1, 2, -(2**20)), (2, 1, 1, -(2**20))])],
)
def test_fewer_than_k_candidates(spark, rows, expected):
    vectors_df = quantize_embeddings(table(spark, rows, EMBEDDING_SCHEMA))
    assert_rows_equal(top_inner_products(vectors_df, vectors_df), expected)


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert_matches_sql(result_df, queries.NEAREST_VECTORS_SQL, sample_dir)
