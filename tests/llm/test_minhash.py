import random
from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pytest

from tallystar.llm import census, minhash
from tallystar.llm.components import connected_components
from tallystar.llm.hashing import mix64
from tallystar.llm.minhash import drop_near_duplicates, near_duplicate_classes
from tallystar.llm.shingles import WeightedSampler
from tallystar.operators.sizing import create_local_dataframe
from tallystar.sources.scratch import Workspace
from tests.llm.corpora import (
    assert_columns_untouched,
    make_documents_df,
    mutate_text,
    generate_edge_case_rows,
    generate_text,
    find_connected_components,
)
from tests.support import collect_rows


def brute_force_dedup(rows):
    shingle_counts = {}
    for doc_id, text in rows:
        if doc_id is not None and (words := (text or "").lower().split()):
            starts = range(max(len(words) - 4, 1))
            shingle_counts[doc_id, text] = Counter(
                " ".join(words[start : start + 5]) for start in starts
            )
    num_docs = len(
        {(doc_id, text or "") for doc_id, text in rows if doc_id is not None}
    )
    doc_frequencies = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        shingle: 1 + log((1 + num_docs) / (1 + count))
        for shingle, count in doc_frequencies.items()
    }
    weights = {
        doc: {
            shingle: (1 + log(count)) * idf[shingle] ** 0.5
            for shingle, count in counts.items()
        }
        for doc, counts in shingle_counts.items()
    }
    weight_sums = {
        doc: sum(doc_weights.values()) for doc, doc_weights in weights.items()
    }

    def is_near_duplicate(a, b):
        common_shingles = weights[a].keys() & weights[b].keys()
        intersection = sum(
            min(weights[a][shingle], weights[b][shingle]) for shingle in common_shingles
        )
        return intersection / (weight_sums[a] + weight_sums[b] - intersection) >= 0.8

    edges = (pair for pair in combinations(weights, 2) if is_near_duplicate(*pair))
    representatives = find_connected_components(weights, edges)
    return [
        (*row, representatives.get(row, row)[0], representatives.get(row, row) == row)
        for row in rows
    ]


def test_sample_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    sampler = WeightedSampler(bands=4000, rows=1)
    shingles = mix64(np.arange(400))
    weights_a, weights_b = rng.uniform(0.5, 12, (2, 400))
    weights_a[300:], weights_b[:50] = 0, 0
    samples = [
        sampler.samples(shingles[weights > 0], weights[weights > 0])
        for weights in (weights_a, weights_b)
    ]
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(samples[0] == samples[1]) == pytest.approx(similarity, abs=0.025)


def test_near_duplicate_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(census, "BLOCK_BYTES", 100_000)
    monkeypatch.setattr(census, "BUCKET_KEYS", 30_000)
    monkeypatch.setattr(minhash, "TILE_SHINGLES", 6_000)
    rng = random.Random(9)
    base_text, borderline_text, chained_text = (
        generate_text(rng, 200) for _ in range(3)
    )
    texts = (
        [base_text] * 70
        + [mutate_text(rng, base_text, 1) for _ in range(30)]
        + [base_text.upper()]
    )
    for _ in range(12):
        variant = mutate_text(rng, borderline_text, rng.randint(2, 7))
        texts += [variant, mutate_text(rng, variant, 1), mutate_text(rng, variant, 3)]
    for _ in range(25):
        texts.append(chained_text := mutate_text(rng, chained_text, 2))
    texts += [generate_text(rng, 50) for _ in range(30)] + [
        "two words",
        "Two\twords ",
        "two more",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *generate_edge_case_rows(rng)]

    results = near_duplicate_classes(make_documents_df(spark, rows)).collect()
    actual = [(row.doc_id, row.text, row.class_id, row.kept) for row in results]
    assert Counter(actual) == Counter(brute_force_dedup(rows))
    assert_columns_untouched(results)


def test_keeps_one_row_per_duplicate_class(spark):
    rows = [(3, "a b c"), (2, "a b c"), (2, "a b c"), (4, "other"), (5, None)]
    deduplicated = drop_near_duplicates(make_documents_df(spark, rows))
    assert sorted(collect_rows(deduplicated, "doc_id", "text")) == rows[2:]


def test_empty_input(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).isEmpty()


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    chain = random.Random(1).sample(range(200), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 600)),
        (7, 7),
        (900, 901),
    ]
    with Workspace(spark) as workspace:
        edges_df = create_local_dataframe(spark, edges, "node long, other long")
        actual = sorted(collect_rows(connected_components(edges_df, workspace)))
    expected_components = find_connected_components(range(1000), edges)
    assert actual == [
        (node, root) for node, root in expected_components.items() if node != root
    ]
