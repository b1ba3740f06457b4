import math

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from pixelvet.llm.top_k import SortedCandidateIndex, quantize, top_k_search
from pixelvet.runtime import create_literal_df

small_vectors = st.lists(
    st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=60
)


def vectors(spark, rows):
    return create_literal_df(
        spark,
        [(*row, "clash") for row in rows],
        "vec_id BIGINT, vector ARRAY<BIGINT>, score STRING",
    )


@given(small_vectors, small_vectors, st.integers(1, 7))
def test_threshold_algorithm_matches_brute_force(candidates, queries, k):
    indices, scores = SortedCandidateIndex(np.array(candidates, float)).best(
        np.array(queries, float), k
    )
    for top_indices, top_scores, dot_products in zip(
        indices, scores, np.array(queries) @ np.array(candidates).T
    ):
        assert (
            sorted(zip(-top_scores, top_indices))
            == sorted((-score, i) for i, score in enumerate(dot_products))[:k]
        )


def test_score_bound_allows_early_termination():
    rng = np.random.default_rng(0)
    index = SortedCandidateIndex(np.round(100 * rng.normal(size=(5_000, 3))))
    index.best(np.round(100 * rng.normal(size=(20, 3))), 5)
    assert index.scores_computed < 0.5 * 5_000 * 20


def test_search_handles_multiple_blocks_ties_and_edge_case_rows(spark):
    rng = np.random.default_rng(1)
    valid_vectors = {
        vec_id: rng.integers(-4, 5, 4).tolist() for vec_id in range(-5, 40)
    }
    valid_vectors |= dict.fromkeys(range(40, 70), [4, 4, 4, 4])
    valid_vectors |= {70: [], 71: [9], 72: [2**30 + 1, 1, 0, 0, 7], 73: [2**30 + 1]}
    vectors_df = vectors(
        spark,
        [
            *valid_vectors.items(),
            (40, [4, 4, 4, 4]),
            (71, [10]),
            (None, [9]),
            (80, None),
            (81, [9, None]),
        ],
    )
    expected = []
    for query_id, query in valid_vectors.items():
        neighbors = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in valid_vectors.items()
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbors[:3], 1)
        ]
    assert sorted(
        map(tuple, top_k_search(vectors_df, vectors_df, k=3, block_rows=25).collect())
    ) == sorted(expected)


def test_search_handles_few_candidates_empty_input_and_score_overflow(spark):
    pair_df = vectors(spark, [(1, [2**62]), (2, [-(2**62)])])
    empty_df = vectors(spark, [])
    assert sorted(map(tuple, top_k_search(pair_df, pair_df).collect())) == [
        (1, 1, 2, -(2**63)),
        (2, 1, 1, -(2**63)),
    ]
    assert (
        top_k_search(pair_df, empty_df).collect()
        == top_k_search(empty_df, pair_df).collect()
        == []
    )


def test_only_finite_vectors_are_quantized(spark):
    rows = [
        ([0.5, -0.001],),
        ([math.nan],),
        ([1.0, -math.inf],),
        ([None, 1.0],),
        (None,),
    ]
    actual = (
        create_literal_df(spark, rows, "embedding ARRAY<FLOAT>")
        .select(quantize("embedding"))
        .collect()
    )
    assert [row[0] for row in actual] == [[128, -1], None, None, None, None]
