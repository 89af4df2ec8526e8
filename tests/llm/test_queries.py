"""Test the queries on the sample tables and the pipeline on a corpus with injected test cases."""

import random
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import concat, length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tallystar.llm import queries, sql
from tallystar.llm.packing import assemble_sequences
from tallystar.llm.tokens import resolve_tokenizer_file
from tallystar.operators.sizing import create_local_dataframe
from tests.llm.corpora import (
    assert_columns_untouched,
    make_documents_df,
    mutate_text,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import data_folder, collect_rows


def query_table(folder, table, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.sql(query)
        return result.columns, sorted(result.fetchall())


@pytest.mark.parametrize(
    "query, statement, table",
    [
        (queries.top_k_search, sql.TOP_K_SEARCH, "embeddings"),
        (queries.suffix_dedup, sql.SUFFIX_DEDUP, "documents"),
    ],
    ids=["top_k_search", "suffix_dedup"],
)
def test_result_matches_sql(spark, query, statement, table):
    folder = data_folder("sf0.001")
    result_df = query(spark, folder)
    assert (result_df.columns, sorted(collect_rows(result_df))) == query_table(
        folder, table, statement
    )


def test_checksums_match_full_document_text(spark):
    folder = data_folder("sf0.001")
    _, texts = query_table(
        folder, "documents", "SELECT doc_id, encode(text) FROM documents"
    )
    records = collect_rows(
        queries.uniform_sharding(spark, folder), "doc_id", "size", "text_crc32"
    )
    assert sorted(records) == [
        (doc_id, len(text) + 8, crc32(text)) for doc_id, text in texts
    ]
    decoded = collect_rows(
        queries.byte_bpe_round_trip(spark, folder), "doc_id", "decoded_sha256"
    )
    assert sorted(decoded) == [
        (doc_id, sha256(text).hexdigest()) for doc_id, text in texts
    ]


def test_shard_checksums_are_computed_after_shuffle(spark, monkeypatch):
    original_shuffle = queries.shuffle_into_shards

    def shuffle_and_append_marker(df, shards):
        return original_shuffle(df, shards).withColumn("text", concat("text", lit("!")))

    monkeypatch.setattr(queries, "shuffle_into_shards", shuffle_and_append_marker)
    folder = data_folder("sf0.001")
    _, texts = query_table(
        folder, "documents", "SELECT doc_id, encode(text || '!') FROM documents"
    )
    records = collect_rows(
        queries.uniform_sharding(spark, folder), "doc_id", "size", "text_crc32"
    )
    assert sorted(records) == [
        (doc_id, len(text) + 8, crc32(text)) for doc_id, text in texts
    ]


def test_packing_stage_preserves_all_tokens(spark):
    folder = data_folder("sf0.001")
    docs_df = queries.read_table(spark, folder, "documents")
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    sequences = dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    tokens_by_doc = {}
    for piece in sorted(packed_df.collect(), key=lambda row: row.piece):
        ids = np.frombuffer(sequences[piece.sequence_id], "<i4")[piece.offset :][
            : piece.length
        ]
        tokens_by_doc.setdefault(piece.doc_id, []).extend(ids.tolist())
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_file("word_bpe_49k.json", None))
    )
    assert tokens_by_doc == {
        doc_id: [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            queries.END_OF_DOCUMENT,
        ]
        for doc_id, text in collect_rows(docs_df, "doc_id", "text")
    }


def test_piece_checksums_are_computed_after_packing(spark, monkeypatch):
    def fake_pack_pieces(pieces_df, capacity):
        return pieces_df.withColumn("ids", lit(b"packed"))

    monkeypatch.setattr(queries, "pack_pieces", fake_pack_pieces)
    result_df = queries.sequence_packing(spark, data_folder("sf0.001"))
    assert "ids" not in result_df.columns
    assert {row.ids_crc32 for row in result_df.collect()} == {crc32(b"packed")}


def test_toxicity_precision_and_recall_on_held_out_labels(spark):
    folder = data_folder("sf0.1")
    scores = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in scores
    )
    labels = dict(query_table(folder, "labels", "SELECT doc_id, toxic FROM labels")[1])
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    predicted, toxic = np.array(
        [(row.predicted, labels[row.doc_id]) for row in held_out_rows], bool
    ).T
    assert predicted[toxic].mean() >= 0.9 and toxic[predicted].mean() >= 0.9


def write_corpus(spark, folder, rows, labels):
    docs_df = make_documents_df(spark, rows).withColumns(
        {"n_chars": length("text"), "spans": lit(7), "score": lit(None).cast("string")}
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return docs_df


def test_each_stage_removes_only_its_injected_cases(spark, target, monkeypatch):
    rng = random.Random(11)
    clean = {doc_id: generate_text(rng, 150) for doc_id in range(100)}
    toxic = {
        doc_id: f"{generate_text(rng, 70)} you moron {generate_text(rng, 70)}"
        for doc_id in range(100, 140)
    }
    footer = "\n".join(generate_text(rng, 2) for _ in range(40))
    passage = generate_text(rng, 60)
    duplicates = {
        200: f"{generate_text(rng, 99)}\n{footer}",
        201: f"{generate_text(rng, 99)}\n{footer}",
        202: clean[0],
        203: mutate_text(rng, clean[1], 1),
        204: f"{generate_text(rng, 99)} {passage}",
        205: f"{passage} {generate_text(rng, 99)}",
    }
    rows = [*(clean | toxic | duplicates).items(), *generate_edge_case_rows(rng)]
    docs_df = write_corpus(
        spark, target, rows, [(n, int(n in toxic)) for n in range(10, 130)]
    )
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, input_df, folder):
            assert input_df.dtypes == docs_df.dtypes
            stage_inputs.append(input_df.collect())
            return stage(spark, input_df, folder)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, target).collect()

    raw, non_toxic, line_deduped, doc_deduped, final = (
        {r.doc_id: r.text for r in rows} for rows in stage_inputs
    )
    assert raw.keys() - non_toxic.keys() == toxic.keys()
    assert (
        non_toxic.keys() - line_deduped.keys() == {9001, 2**63 - 1}
        and line_deduped[201].count("\n") < 10
    )
    assert line_deduped.keys() - doc_deduped.keys() == {202, 203}
    assert passage in doc_deduped[205] and passage[-50:] not in final[205]
    assert all(
        final[doc_id] == raw[doc_id] for doc_id in (*clean, 200, 204, 9002, -5, -3)
    )
    assert all(
        row.n_chars == len(row.text) for row in stage_inputs[-1] if row.text is not None
    )
    assert_columns_untouched(stage_inputs[-1])
    packed_doc_counts = Counter(row.doc_id for row in pieces if row.piece == 0)
    assert packed_doc_counts == Counter(row.doc_id for row in stage_inputs[-1])


def test_pipeline_handles_empty_corpus(spark, target):
    write_corpus(spark, target, [], [])
    assert corpus_pipeline.run(spark, target).isEmpty()
