"""Corpus operators with production settings, each run over a full table in a source directory.

A source contains `documents.parquet` (doc_id, text), `embeddings.parquet` (vec_id, embedding,
label) and `labels.parquet` (doc_id, toxic), each either a file or a directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    try_element_at,
)

from tallystar.llm import byte_bpe
from tallystar.llm.embedding_dedup import near_duplicate_embeddings
from tallystar.llm.licenses import scan_licenses
from tallystar.llm.line_chunks import remove_repeated_chunks
from tallystar.llm.minhash import near_duplicate_classes
from tallystar.llm.packing import tokenize_into_pieces, pack_pieces
from tallystar.llm.pivot_search import top_k_inner_products
from tallystar.llm.sharding import shuffle_into_shards
from tallystar.llm.suffix_dedup import remove_repeated_substrings
from tallystar.llm.tokens import resolve_tokenizer_file
from tallystar.llm.toxicity import ToxicityModel, fit_toxicity

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
SHARDS = 24
RECORD_HEADER_BYTES = 8


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def top_k_search(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each vec_id divisible by 100."""
    embeddings = read_table(spark, source, "embeddings")
    return top_k_inner_products(embeddings.filter("vec_id % 100 = 0"), embeddings, k=10)


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus from each document."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs)


def suffix_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return per-document stats after removing 50-byte substrings shared with a smaller doc_id."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    n_removed = expr(
        "aggregate(spans, 0L, (bytes, span) -> bytes + span.end - span.start)"
    )
    return remove_repeated_substrings(docs, min_bytes=50).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses detected in each document and the matching sentences."""
    scanned = scan_licenses(read_table(spark, source, "documents"))
    return scanned.select(
        "doc_id", "license", "license_category", "licenses", "license_sentences"
    )


def sequence_packing(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    packed = packed_pieces(read_table(spark, source, "documents"), tokenizer_dir)
    return packed.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the pieces of `docs` with token ids and positions, ready for `assemble_sequences`."""
    tokenizer_path = resolve_tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def uniform_sharding(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's size, checksum and slot in 24 shuffled shards of equal row count."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its ids and decoded bytes, and last offset."""
    ranks_path = resolve_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    docs = read_table(spark, source, "documents")
    return byte_bpe.round_trip(docs, byte_bpe.Vocabulary.from_ranks(ranks_path)).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        coalesce(try_element_at("token_ends", lit(-1)), lit(0)).alias(
            "n_chars_covered"
        ),
    )


def embedding_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.98 into connected components."""
    linked = near_duplicate_embeddings(
        read_table(spark, source, "embeddings"), threshold=0.98
    )
    return linked.select("vec_id", "n_links", "component_id", "kept")


def minhash_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate class (five-word shingles, similarity >= 0.8)."""
    classes = near_duplicate_classes(read_table(spark, source, "documents"))
    return classes.select("doc_id", "class_id", "kept")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout's labels."""
    docs = read_table(spark, source, "documents")
    scored = toxicity_model(docs, source).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def toxicity_model(docs: DataFrame, source: str) -> ToxicityModel:
    """Fit a toxicity model on `docs` using the source's labels, excluding the holdout set."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, source, "labels").filter(~held_out())
    )


def held_out() -> Column:
    """Return a predicate matching the 20% of doc_ids held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
