import random
from collections import Counter
from math import comb

import numpy as np
import pytest

from tallystar.llm.sharding import (
    sample_hypergeometric,
    sample_transfer_counts,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import (
    assert_columns_untouched,
    make_documents_df,
    generate_edge_case_rows,
)
from tests.support import get_executed_plan, collect_rows


def test_separately_sampled_transfer_counts_have_exact_marginals():
    source_sizes = np.array([5 * 10**10, 0, 7, 10**10, 2])
    target_sizes = np.array([2 * 10**10 + 3] * 3)
    matrix = np.array(
        [
            sample_transfer_counts(source, source_sizes, target_sizes, seed=1)
            for source in range(5)
        ]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([3, 2, 4])
    trials = 6000
    frequencies = Counter(
        tuple(sample_hypergeometric(rng, population, 4)) for _ in range(trials)
    )
    assert len(frequencies) == 11
    for counts, observed in frequencies.items():
        expected = trials * np.prod(list(map(comb, population, counts))) / comb(9, 4)
        assert abs(observed - expected) < 4 * expected**0.5


@pytest.mark.parametrize("copies, shards", [(300, 7), (0, 24)])
def test_shards_have_exact_sizes_and_contiguous_slots(spark, copies, shards):
    rows = generate_edge_case_rows(random.Random(6)) + [(1, "the same row")] * copies
    results = shuffle_into_shards(
        make_documents_df(spark, rows), shards, section_rows=10
    ).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    positions = sorted((row.slot, row.shard) for row in results)
    assert positions == [divmod(index, shards) for index in range(len(rows))]
    assert_columns_untouched(results)


def test_shuffle_is_uniform_and_reproducible_with_one_exchange(spark, target):
    def shuffle_with_seed(seed):
        return shuffle_into_shards(
            spark.range(0, 8000, 1, 5), 4, seed=seed, section_rows=500
        )

    shuffled_df = shuffle_with_seed(1)
    assert get_executed_plan(shuffled_df).count("Exchange") == 1
    ids, shards, slots = np.array(sorted(collect_rows(shuffled_df))).T
    histogram = np.histogram2d(ids, shards * 2000 + slots, bins=20)[0]
    assert 280 < ((histogram - 20) ** 2 / 20).sum() < 450
    assert (
        set(collect_rows(shuffled_df))
        == set(collect_rows(shuffle_with_seed(1)))
        != set(collect_rows(shuffle_with_seed(2)))
    )
    write_shards(shuffled_df, target)
    assert set(collect_rows(spark.read.parquet(target), "id", "shard", "slot")) == set(
        collect_rows(shuffled_df)
    )


def test_empty_input(spark):
    assert shuffle_into_shards(make_documents_df(spark, []), 3).isEmpty()
