import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallystar.llm.bin_search import best_fit, improve_by_swaps, pack_lengths
from tallystar.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tallystar.llm.tokens import resolve_tokenizer_file
from tests.llm.corpora import (
    assert_columns_untouched,
    make_documents_df,
    generate_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

TOKENIZER = "word_bpe_49k.json"


def test_swaps_use_fewer_bins_than_best_fit():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    assert best_fit(lengths, 10).max() == 2
    assert np.bincount(pack_lengths(lengths, 10), lengths).tolist() == [10, 10]


def test_swaps_two_for_one_when_no_single_swap_helps():
    lengths = np.array([9, 5, 5, 11, 4, 4, 2])
    bins = np.array([0, 0, 0, 1, 1, 1, 2])
    bin_loads = np.bincount(improve_by_swaps(lengths, bins, 20), lengths)
    assert bin_loads[bin_loads > 0].tolist() == [20, 20]


def test_swaps_reduce_excess_bins_on_hard_best_fit_input():
    lengths = np.random.default_rng(0).integers(250, 500, 600)
    lower_bound = lengths.sum() / 1000
    excess = best_fit(lengths, 1000).max() - lower_bound
    assert pack_lengths(lengths, 1000).max() - lower_bound < 0.8 * excess


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=40).map(np.array))
def test_packing_never_exceeds_capacity_or_best_fit_bin_count(lengths):
    bins = pack_lengths(lengths, 30)
    assert (
        np.bincount(bins, lengths).max() <= 30
        and bins.max() <= best_fit(lengths, 30).max()
    )


def test_sequences_contain_every_token_once_without_gaps(spark):
    rng, capacity = random.Random(5), 256
    rows = [
        (doc_id, generate_text(rng, rng.randrange(120))) for doc_id in range(300)
    ] + generate_edge_case_rows(rng)
    rows += [(400, "a " * (capacity - 1)), (401, "a " * capacity)]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows),
        resolve_tokenizer_file(TOKENIZER),
        capacity,
        end_id=1,
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df), capacity, group_size=300)
    results = packed_df.collect()

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(TOKENIZER)))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            expected[
                doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()
            ] += 1
    assert Counter((*row[:4], bytes(row.ids)) for row in results) == expected
    assert_columns_untouched(results)

    sequences = defaultdict(list)
    for row in sorted(results, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= capacity
    assert len(sequences) <= 1.02 * sum(row.length for row in results) / capacity
    for sequence in assemble_sequences(packed_df).collect():
        assert sequence.ids == b"".join(
            row.ids for row in sequences[sequence.sequence_id]
        )


def test_empty_input(spark):
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, []), resolve_tokenizer_file(TOKENIZER), 16, end_id=1
    )
    assert pack_pieces(pieces_df, 16).isEmpty()


def test_null_length_counts_as_zero_and_oversized_length_raises(spark):
    lengths_df = spark.sql("SELECT explode(array(NULL, 3, 5)) AS length")
    assert {row.sequence_id for row in pack_pieces(lengths_df, 8).collect()} == {0}
    with pytest.raises(PythonException, match="between 0 and 4"):
        pack_pieces(lengths_df, 4).collect()
