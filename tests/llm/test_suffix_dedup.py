import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import anchors, census, suffix_dedup
from tallystar.llm.suffix_dedup import remove_repeated_substrings
from tallystar.llm.suffix_sort import BASES, sort_suffixes
from tests.llm.corpora import (
    assert_columns_untouched,
    make_documents_df,
    mutate_text,
    generate_edge_case_rows,
    generate_text,
)


def brute_force_substring_dedup(rows, length):
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_substring = {}
    for doc_id, content in sorted(row for row in contents if row[0] is not None):
        for start in range(len(content) - length + 1):
            first_doc_by_substring.setdefault(content[start : start + length], doc_id)
    for (doc_id, text), (_, content) in zip(rows, contents):
        mask = bytearray(b"k" * len(content))
        for start in range(len(content) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_substring[content[start : start + length]] < doc_id
            ):
                mask[start : start + length] = b"r" * length
        spans = tuple(match.span() for match in re.finditer(b"r+", mask))
        kept_segments = [
            content[slice(*match.span())] for match in re.finditer(b"k+", mask)
        ]
        deduped_text = text and "".join(
            segment.decode(errors="ignore") for segment in kept_segments
        )
        yield doc_id, deduped_text, spans, b"".join(kept_segments)


def assert_equals_brute_force(spark, rows, length):
    results = remove_repeated_substrings(
        make_documents_df(spark, rows), length
    ).collect()
    actual = [
        (r.doc_id, r.text, tuple(map(tuple, r.spans)), bytes(r.kept_bytes))
        for r in results
    ]
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, length))
    assert_columns_untouched(results)


def assert_sorted(content, depth, bases=BASES):
    starts = np.arange(len(content) - depth + 1)
    order, run_bounds = sort_suffixes(
        np.frombuffer(content, np.uint8), starts, depth, bases
    )
    substrings = [content[start : start + depth] for start in order]
    assert sorted(order) == starts.tolist() and substrings == sorted(substrings)
    assert np.diff(run_bounds).tolist() == list(Counter(substrings).values())


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a" * 9, b"ab", b"\x00", b"\xff"]), max_size=90),
    st.integers(1, 70),
)
def test_sorts_suffixes_in_byte_order(parts, depth):
    assert_sorted(b"".join(parts), depth)


def test_sort_detects_hash_collisions_and_retries():
    # With base 1 the hash is the sum of the bytes, so all permutations collide.
    content = b"".join(
        random.Random(0).choices([b"a" * 8 + b"bc", b"a" * 8 + b"cb"], k=60)
    )
    with pytest.raises(RuntimeError, match="collide"):
        assert_sorted(content, 30, bases=(1,))
    assert_sorted(content, 30, bases=(1, BASES[0]))


@pytest.mark.parametrize("length", [50, 7])
def test_matches_brute_force_with_many_blocks_and_edge_cases(
    spark, monkeypatch, length
):
    monkeypatch.setattr(census, "BLOCK_BYTES", 50_000)
    monkeypatch.setattr(census, "BUCKET_KEYS", 10_000)
    monkeypatch.setattr(suffix_dedup, "SORT_BYTES", 8_000)
    rng = random.Random(3)
    base_text = generate_text(rng, 200)
    exact = "".join(rng.choices("ABCDEFGH", k=length))
    rows = [
        *((n, mutate_text(rng, base_text, n)) for n in range(12)),
        *((20, exact), (21, f"<{exact}>"), (22, exact[:-1])),
        *((23, exact * 2), (24, exact[1:] + "!")),
        *(
            (30, f"é{exact[::-1]}é"),
            (31, f"©{exact[::-1]}è"),
            (32, generate_text(rng, 40) * 3),
        ),
        *((40, "a" * 70_000), (41, "a" * 300)),
        *((42, "ab" * 3000), (43, "ba" * 40), (44, "\x00" * 99)),
        *generate_edge_case_rows(rng),
    ]
    assert_equals_brute_force(spark, rows, length)


def test_deduplicates_hot_passage_across_salted_keys(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SORT_BYTES", 30_000)
    rng = random.Random(4)
    hot_passage = generate_text(rng, 11)
    frequent_passage = generate_text(rng, 14)
    contexts = [generate_text(rng, 4) for _ in range(60)]
    passages = [hot_passage] * (anchors.HOT_ANCHOR_THRESHOLD + 50) + [
        frequent_passage
    ] * (anchors.FREQUENT_ANCHOR_THRESHOLD + 50)
    texts = [
        f"{rng.choice(contexts)} {passage} {rng.choice(contexts)}"
        for passage in passages
    ]
    texts += [
        f"{context}{'So it goes. ' * 700}{context}{'So it goes. ' * 9}"
        for context in contexts
    ]
    assert_equals_brute_force(spark, list(enumerate(texts)), 50)


@pytest.mark.parametrize("rows", [[], [(1, "short"), (2, "short"), (3, None)]])
def test_empty_input_and_texts_below_min_length(spark, rows):
    assert_equals_brute_force(spark, rows, 50)
