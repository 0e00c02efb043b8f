import math

import numpy as np
import pytest

from earshot.llm.topk import BlockIndex, quantize_vectors, top_k
from tests.helpers import rows, table


def make_vectors_df(pairs):
    return table("vec_id long, vector array<long>", *pairs)


@pytest.mark.parametrize("spread", [1, 40, 2**30])
def test_top_k_matches_brute_force_across_tiles_and_ties(spark, spread):
    corpus = dict(
        enumerate(
            np.random.default_rng(0).integers(-spread, spread + 1, (300, 5)).tolist(),
            -7,
        )
    )
    queries = {vec_id: vector for vec_id, vector in corpus.items() if vec_id % 9 == 0}
    expected = []
    for query_id, query in queries.items():
        candidates = [
            (-math.sumprod(query, v), vec_id)
            for vec_id, v in corpus.items()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:7], 1)
        ]
    sizes = {"block_size": 4, "shard_size": 90, "queries_per_tile": 5}
    assert (
        rows(
            top_k(
                make_vectors_df(queries.items()),
                make_vectors_df(corpus.items()),
                7,
                **sizes,
            )
        )
        == expected
    )


@pytest.fixture(scope="module")
def topics() -> np.ndarray:
    """Return 50 topic clusters of 32 consecutive vectors each."""
    noise = np.random.default_rng(0).integers(0, 3, (1600, 50))
    return np.repeat(np.eye(50) * 100, 32, axis=0) + noise


def test_prunes_blocks_with_low_upper_bound(topics):
    index = BlockIndex(np.arange(1600), topics, block_size=16)
    _, neighbour_ids, _ = index.search(np.array([40]), topics[[40]], 10)
    assert set(neighbour_ids) <= set(range(32, 64))
    assert index.blocks_scored == 2


def test_score_floor_prunes_shard_of_unrelated_topics(topics):
    baseline_index, pruned_index = (
        BlockIndex(np.arange(800, 1600), topics[800:], 16) for _ in range(2)
    )
    baseline_index.search(np.array([40]), topics[[40]], 10)
    pruned_index.search(np.array([40]), topics[[40]], 10, floors=[10_000])
    assert (baseline_index.blocks_scored > 10, pruned_index.blocks_scored) == (True, 0)


def test_home_shard_smaller_than_k_sets_no_score_floor(spark):
    corpus_df = make_vectors_df([(vec_id, [10 - vec_id]) for vec_id in range(8)])
    result_df = top_k(
        corpus_df.filter("vec_id = 0"), corpus_df, 7, block_size=2, shard_size=2
    )
    assert rows(result_df, "rank", "vec_id") == [(rank, rank) for rank in range(1, 8)]


def test_handles_edge_case_vectors(spark):
    raw_df = table(
        "vec_id long, embedding array<float>, score string, vector string",
        *[
            (vec_id, embedding, "extra", "extra")
            for vec_id, embedding in [
                (0, [1.0, -0.01]),
                (1, None),
                (2, [None, 1.0]),
                (3, [math.nan, 1.0]),
                (4, [-math.inf, 1.0]),
                (5, []),
                (6, [0.5]),
                (6, [0.5]),
                (7, [3e38, 0.0, 9.0]),
                (None, [1.0, 1.0]),
            ]
        ],
    )
    quantized_df = quantize_vectors(raw_df, 64)
    result_df = top_k(quantized_df.filter("vec_id = 0"), quantized_df, 20)
    assert rows(result_df) == [(0, 1, 7, 2**63 - 1), (0, 2, 6, 64 * 32), (0, 3, 5, 0)]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = make_vectors_df([(0, [1])])
    empty_df = make_vectors_df([])
    assert (
        rows(top_k(single_df, single_df, 3))
        == rows(top_k(single_df, empty_df, 3))
        == rows(top_k(empty_df, empty_df, 3))
        == []
    )
