import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, length, xxhash64

from tallystar.llm import line_chunks as module
from tallystar.llm.line_chunks import split_line_chunks, remove_repeated_chunks
from tests.llm.corpora import (
    assert_columns_untouched,
    make_documents_df,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import capture_write_plans, collect_rows

_rng = random.Random(2)
PASSAGE = [generate_text(_rng, 5) for _ in range(40)]
ROWS = [
    *(
        (
            doc_id,
            "\n".join(
                [
                    *(generate_text(_rng, 4) for _ in range(doc_id)),
                    *PASSAGE,
                    generate_text(_rng, 3),
                ]
            ),
        )
        for doc_id in range(8)
    ),
    (20, "\n".join([generate_text(_rng, 6) for _ in range(30)] * 2)),
    (21, "one line"),
    (22, "one line"),
    *generate_edge_case_rows(_rng),
]


@pytest.fixture(scope="module")
def chunked(spark):
    docs = make_documents_df(spark, ROWS)
    return collect_rows(
        docs.select("doc_id", xxhash64("text"), "text", split_line_chunks(col("text")))
    )


def brute_force_chunk_dedup(chunked_rows):
    seen, deduplicated = set(), {}
    chunks_by_doc = {row[:3]: row[3] for row in chunked_rows if None not in row}
    for (doc_id, _, text), chunks in sorted(chunks_by_doc.items()):
        retained_chunks, duplicate_chunks = [], []
        for chunk in chunks:
            (
                duplicate_chunks
                if chunk in seen and "\n" in chunk and chunk.strip()
                else retained_chunks
            ).append(chunk)
            seen.add(chunk)
        num_lines_removed = sum(chunk.count("\n") + 1 for chunk in duplicate_chunks)
        deduplicated[doc_id, text] = (
            "\n".join(retained_chunks),
            len(duplicate_chunks),
            num_lines_removed,
        )
    return [
        (doc_id, *deduplicated.get((doc_id, text), (text, 0, 0)))
        for doc_id, text in ROWS
    ]


def test_chunks_reconstruct_text_and_span_multiple_lines(chunked):
    for _, _, text, chunks in (row for row in chunked if row[2] is not None):
        assert "\n".join(chunks) == text
        assert "\n" not in text or all("\n" in chunk for chunk in chunks)


def test_chunk_boundaries_are_shift_resistant(chunked):
    common_chunks = set.intersection(
        *(set(row[3]) for row in chunked if row[0] in range(8))
    )
    assert sum(chunk.count("\n") + 1 for chunk in common_chunks) >= len(PASSAGE) - 12


@pytest.mark.parametrize("colliding", [False, True])
def test_removes_only_exact_duplicates_after_first_occurrence(
    spark, chunked, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(module, "chunk_hash", lambda chunk: length(chunk) % 2)
    with capture_write_plans() as plans:
        results = remove_repeated_chunks(make_documents_df(spark, ROWS)).collect()
    actual = [
        (row.doc_id, row.text, row.n_chunks_removed, row.n_lines_removed)
        for row in results
    ]
    assert Counter(actual) == Counter(brute_force_chunk_dedup(chunked))
    assert {row.doc_id for row in results if row.n_lines_removed > 15} == {
        *range(1, 8),
        20,
        9003,
    }
    assert_columns_untouched(results)
    assert plans and not any(
        keyword in plan for plan in plans for keyword in ("Python", "InArrow")
    )


def test_removes_duplicates_within_run_of_identical_lines(spark):
    texts = [
        "\n".join(
            [
                *[f"head {n}"] * (n % 2),
                *[f"again {n}"] * (500 + n),
                *[f"tail {n}"] * (n % 3),
            ]
        )
        for n in range(24)
    ]
    for row in remove_repeated_chunks(
        make_documents_df(spark, list(enumerate(texts)))
    ).collect():
        input_lines = texts[row.doc_id].split("\n")
        output_lines = row.text.split("\n")
        assert output_lines.count(f"again {row.doc_id}") <= 9
        assert list(dict.fromkeys(output_lines)) == list(dict.fromkeys(input_lines))
        assert len(output_lines) + row.n_lines_removed == len(input_lines)


def test_repeated_runs_of_any_length_split_into_short_multiline_chunks(spark):
    texts = [
        "\n".join(([f"again {n}"] * (n % 8 + 1) + ["break"]) * 30) for n in range(80)
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    for text, chunks in collect_rows(
        docs.select("text", split_line_chunks(col("text")))
    ):
        assert "\n".join(chunks) == text
        assert all(1 <= chunk.count("\n") < 10 for chunk in chunks)


def test_empty_input(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).isEmpty()
