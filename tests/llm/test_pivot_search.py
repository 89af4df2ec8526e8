from math import floor, inf, isfinite, nan

import numpy as np

from tallystar.llm.pivot_search import PivotTable, tile_shape, top_k_inner_products
from tallystar.operators.sizing import create_local_dataframe
from tests.llm.corpora import with_clashing_columns
from tests.support import collect_rows


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_top_k(rows, k):
    quantized_rows = [
        (vec_id, tuple(floor(1024 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and isfinite(x) and abs(x) < 1e6 for x in vector)
    ]
    for query_id, query in set(quantized_rows):
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in quantized_rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def test_blockwise_search_matches_brute_force_with_ties_and_edge_cases(spark):
    coarse_vectors = np.random.default_rng(0).integers(-2, 3, (150, 4)) / 3
    rows = [
        *enumerate(coarse_vectors.tolist()),
        *(
            (200, None),
            (201, [1.0, None]),
            (202, [nan, 1.0]),
            (203, [-inf]),
            (None, [9.0] * 4),
        ),
        *(
            (204, []),
            (205, [0.0] * 4),
            (206, [5.0]),
            (207, [0.5] * 9),
            (208, [1e30] * 4),
        ),
        *((209, [2.0] * 4), (209, [2.0] * 4), (209, [-2.0] * 4), (210, [-0.0001] * 4)),
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    result_df = top_k_inner_products(
        embeddings_df, embeddings_df, 5, query_block_rows=60, candidate_block_rows=40
    )
    assert sorted(collect_rows(result_df)) == sorted(brute_force_top_k(rows, 5))


def test_fewer_than_k_candidates_and_empty_input(spark):
    two_row_df = make_embeddings_df(spark, [(0, [1.0]), (1, [-1.0])])
    empty_df = make_embeddings_df(spark, [])
    assert sorted(collect_rows(top_k_inner_products(two_row_df, two_row_df, 10))) == [
        (0, 1, 1, -(2**20)),
        (1, 1, 0, -(2**20)),
    ]
    assert top_k_inner_products(two_row_df, empty_df, 10).isEmpty()
    assert top_k_inner_products(empty_df, two_row_df, 10).isEmpty()


def test_upper_bounds_hold_and_prune_most_clustered_candidates():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-500, 500, (20, 16)).repeat(100, axis=0)
    vectors += rng.integers(-9, 9, vectors.shape)
    table = PivotTable(np.arange(2000), vectors, pivots=32)
    for query in vectors[::100]:
        assert (table.score_bounds(query) >= vectors @ query).all()
        assert (
            table.top(query, 10, -1)[1].tolist()
            == sorted(vectors @ query, reverse=True)[:10]
        )
    assert table.scored < 0.1 * 20 * 2000


def test_tile_size_scales_with_input_up_to_memory_limit():
    assert tile_shape(pairs=0, width=0, tasks=8) == (1024, 4096)
    assert tile_shape(pairs=10**10, width=64, tasks=100) == (10_000, 10_000)
    assert tile_shape(pairs=10**14, width=64, tasks=100) == (32_768, 32_768)
    assert tile_shape(pairs=10**14, width=4096, tasks=100) == (512, 512)
