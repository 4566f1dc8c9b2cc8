"""Check M-tree search results against brute-force search."""

import math

import numpy as np
import pytest

from moorline.llm.metric_tree import Search, build_tree
from moorline.llm.vector_search import build_index, quantize, top_k
from tests.comparing import assert_same_rows
from tests.llm.conftest import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def top_k_by_brute_force(rows, k):
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and abs(x) < 1e9 for x in vector)
    }
    for query_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], v))
            for n, v in vectors.items()
        }
        ranked = sorted(set(scores) - {query_id}, key=lambda n: (-scores[n], n))
        yield from (
            (query_id, rank, n, scores[n]) for rank, n in enumerate(ranked[:k], 1)
        )


def build_edge_case_vectors():
    rng = np.random.default_rng(0)
    vectors = (
        (rng.normal(size=(300, 6)) * rng.lognormal(size=(300, 1))).astype("f4").tolist()
    )
    vectors += [vectors[0]] * 100 + [[0.0] * 6, [], [1.0], [1.0] * 9, None]
    vectors += [
        [None, 1.0],
        [math.nan],
        [math.inf],
        [2.0**100],
        [2.0**22, 1.0],
        [2.0**22, 3.0],
    ]
    return [*enumerate(vectors), (5, vectors[5]), (None, [9.0])]


@pytest.mark.parametrize(
    "rows", [build_edge_case_vectors(), [(0, [1.0]), (1, [-0.001])], [(0, [1.0])], []]
)
def test_top_k_matches_brute_force(spark, rows):
    vectors_df = quantize(
        with_conflicting_columns(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    )
    index = build_index(vectors_df, shard_rows=150, page_entries=4)
    actual_df = top_k(index, vectors_df.filter("vec_id % 5 = 0"), 5, block_rows=30)
    assert_same_rows(actual_df, top_k_by_brute_force(rows, 5))


def test_pruning_skips_most_dot_products_for_clustered_vectors():
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(40, 16)).repeat(100, axis=0)
        + rng.normal(size=(4_000, 16)) / 30
    )
    vectors = (10_000 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.int64
    )
    ids = np.arange(len(vectors))
    pages = {page.number: page for page in build_tree(ids, vectors, 16)}
    result = Search(ids[::50], vectors[::50], 5).run(pages)
    scores = vectors[::50] @ vectors.T
    scores[np.arange(80), ids[::50]] = -(10**12)
    assert np.array_equal(result.ids, np.argsort(-scores, kind="stable")[:, :5])
    assert result.computed < 0.25 * scores.size
