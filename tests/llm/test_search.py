"""Tests for top-k vector search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from fillscope.llm import search
from fillscope.llm.search import quantize, segment_statistics, top_k
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.samples import table
from tests.samples import make_dataframe

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def _brute_force_top_k(queries, vectors, k, metric, skip_own_id) -> list[tuple]:
    def filter_and_pad(rows):
        valid_rows = (row for row in rows if None not in row and None not in row[1])
        return [
            (key, (*vector, *[0] * (21 - len(vector)))) for key, vector in valid_rows
        ]

    def score(left, right):
        terms = (
            -((a - b) ** 2) if metric == "euclidean" else a * b
            for a, b in zip(left, right)
        )
        return min(max(sum(terms), 1 - 2**63), 2**63 - 1)

    expected, vectors = [], filter_and_pad(vectors)
    for query_id, query in set(filter_and_pad(queries)):
        candidates = (
            row for row in vectors if not (skip_own_id and row[0] == query_id)
        )
        top_matches = sorted(
            (-score(query, vector), key) for key, vector in candidates
        )[:k]
        expected += [
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(top_matches, 1)
        ]
    return expected


@pytest.mark.parametrize(
    ("metric", "k", "skip_own_id", "block_values"),
    [
        ("inner_product", 7, True, 2**21),
        ("euclidean", 3, False, 9000),
        ("euclidean", 5, True, 2**21),
    ],
)
def test_top_k_matches_brute_force(spark, metric, k, skip_own_id, block_values):
    rng = np.random.default_rng(0)
    smooth = rng.integers(-3, 4, (1500, 21)).cumsum(axis=1).tolist()
    ternary = rng.integers(-1, 2, (700, 21)).tolist()
    edge_cases = [
        None,
        [1, None],
        [],
        [5, -5],
        [10**8] * 21,
        [2**62, -(2**62)],
        *[smooth[0]] * 30,
    ]
    values = edge_cases + smooth + ternary
    vectors = list(zip(rng.permutation(len(values)).tolist(), values))
    vectors += [(None, smooth[1]), vectors[50]]
    queries = vectors[:8] + vectors[50::200] + vectors[-2:]
    input_dfs = table(spark, queries, VECTORS_SCHEMA), table(
        spark, vectors, VECTORS_SCHEMA
    )
    actual = top_k(*input_dfs, k, metric, skip_own_id, block_values)
    assert_same_rows(
        actual, _brute_force_top_k(queries, vectors, k, metric, skip_own_id)
    )


def test_handles_fewer_than_k_vectors_and_empty_input(spark):
    df = table(spark, [(1, [1]), (2, [-2])], VECTORS_SCHEMA)
    assert_same_rows(top_k(df, df, 9, skip_own_id=True), [(1, 1, 2, -2), (2, 1, 1, -2)])
    assert top_k(df, df.limit(0), 9).isEmpty() and top_k(df.limit(0), df, 9).isEmpty()


def test_distance_lower_bounds_tighten_from_coarse_to_fine():
    matrix = np.random.default_rng(0).integers(-99, 99, (200, 60))
    levels = [*(segment_statistics(matrix, length) for length in (64, 16, 4)), matrix]
    distances = [((level[1:] - level[0]) ** 2).sum(axis=1) for level in levels]
    assert (np.diff(distances, axis=0) > -1e-6).all()


def test_prunes_most_smooth_vectors_before_exact_scoring(monkeypatch):
    random_walks = (
        np.random.default_rng(0).integers(-9, 10, (20_000, 64)).cumsum(axis=1)
    )
    ids = range(len(random_walks))
    vectors = pa.table({"vec_id": ids, "vector": list(random_walks), "query_hash": ids})
    score_batches = []
    exact_scores = search._exact_scores

    def spy_exact_scores(*args):
        score_batches.append(exact_scores(*args))
        return score_batches[-1]

    monkeypatch.setattr(search, "_exact_scores", spy_exact_scores)
    search._search_block(vectors[:50], vectors, 5, "euclidean", True)
    assert sum(map(len, score_batches)) < 0.02 * 50 * 20_000


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.99, -0.01], [float("nan")], [float("-inf")], [None], None]
    df = make_dataframe(spark, [(vector,) for vector in vectors], "vector array<float>")
    assert collect_rows(df.select(quantize("vector", 64))) == [
        ([63, -1],),
        *[(None,)] * 4,
    ]
