from math import inf, nan

import numpy as np
import pytest

from tallystar.llm import embedding_dedup
from tallystar.llm.embedding_dedup import near_duplicate_embeddings
from tallystar.llm.quantizer import ProductQuantizer
from tallystar.operators.sizing import create_local_dataframe
from tests.llm.corpora import (
    assert_columns_untouched,
    find_connected_components,
    with_clashing_columns,
)
from tests.support import collect_rows

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings_df(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_clashing_columns(create_local_dataframe(spark, rows, schema))


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_distance_estimates_are_within_quantization_error():
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(1500, 20)))
    index = ProductQuantizer.fit(vectors[:600], lists=4)
    list_ids, codes, errors = index.encode(vectors)
    in_list = list_ids == 2
    exact_distances = np.linalg.norm(vectors[:50, None] - vectors[in_list], axis=2)
    estimated_distances = index.distances(vectors[:50], 2, codes[in_list])
    assert (
        np.abs(estimated_distances - exact_distances) <= errors[in_list] + 1e-3
    ).all()
    assert codes.shape == (1500, 3) and errors.mean() < 0.6
    assert index.probes(vectors, 0)[np.arange(1500), list_ids].all()


def test_recall_against_brute_force_with_skew_and_borderline_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 100)
    monkeypatch.setattr("tallystar.llm.vectors.BLOCK_COMPONENTS", 64 * 100)
    rng = np.random.default_rng(1)
    cluster_ids = np.r_[np.zeros(400, int), np.arange(400).repeat(2)]
    vectors = normalize_vectors(rng.normal(size=(400, 64)))[cluster_ids] + rng.normal(
        0, 0.0175, (1200, 64)
    )
    vectors[:50] = vectors[0]
    vectors[50:] *= rng.uniform(0.1, 9, (1150, 1))
    labels = np.where(rng.random(1200) < 0.1, 2, cluster_ids % 2)
    df = make_embeddings_df(
        spark, list(zip(range(1200), vectors.tolist(), labels.tolist()))
    )
    result = near_duplicate_embeddings(df, max_training_rows=500)
    ids, degrees, components, is_kept = np.array(
        sorted(collect_rows(result, *RESULT_COLUMNS))
    ).T

    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    expected_degrees = adjacency.sum(axis=1) - 1
    expected_components = np.array(
        list(
            find_connected_components(
                range(1200), np.argwhere(adjacency).tolist()
            ).values()
        )
    )
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.99 * expected_degrees.sum()
    assert degrees[400:].sum() >= 0.99 * expected_degrees[400:].sum() > 200
    assert (expected_components[components] == expected_components).all() and np.mean(
        components == expected_components
    ) >= 0.99
    assert (is_kept == (ids == components)).all()


@pytest.mark.parametrize("side, step", [(50, 50), (50, 16), (225, 16)])
def test_pairs_across_inverted_lists_are_counted_once(spark, monkeypatch, side, step):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", step)
    monkeypatch.setattr("tallystar.llm.vectors.BLOCK_COMPONENTS", 3 * side)
    vectors = np.random.default_rng(2).normal(size=(900, 3))
    df = make_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    actual = sorted(
        collect_rows(near_duplicate_embeddings(df), "vec_id", "n_links", "component_id")
    )

    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98
    expected_components = find_connected_components(
        range(900), np.argwhere(adjacency).tolist()
    )
    assert actual == [
        (vec_id, adjacency[vec_id].sum() - 1, expected_components[vec_id])
        for vec_id in range(900)
    ]


def test_invalid_rows_are_singletons_and_duplicates_are_linked(spark):
    invalid_vectors = [None, [0.0, 0.0], [], [1.0, None], [nan, 1.0], [inf, 1.0]]
    rows = [
        *((vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)),
        *((20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 0)),
        *(
            (30, [1.0, 1.0], 0),
            (30, [1.0, 1.0], 0),
            (31, [2.0, 2.1], 0),
            (31, [-1.0, 0.0], 0),
        ),
        (None, [1.0, 1.0], 0),
    ]
    results = near_duplicate_embeddings(make_embeddings_df(spark, rows)).collect()
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, 22, 31, None)
    ]
    expected = [*singletons, (30, 2, 30, True), (30, 2, 30, True), (31, 2, 30, False)]
    actual = [tuple(row[name] for name in RESULT_COLUMNS) for row in results]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert_columns_untouched(results)


def test_signed_zeros_are_treated_as_equal(spark):
    df = make_embeddings_df(
        spark, [(1, [0.0, 1.0], 0), (2, [-0.0, 1.0], 0), (3, [0.01, 1.0], 0)]
    )
    actual = sorted(collect_rows(near_duplicate_embeddings(df), *RESULT_COLUMNS))
    assert actual == [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]


def test_empty_input(spark):
    assert near_duplicate_embeddings(make_embeddings_df(spark, [])).isEmpty()
