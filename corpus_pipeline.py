"""Corpus pipeline from raw documents to packed training sequences, built on `tallystar.llm`.

Each stage takes a session, the previous stage's output and the source directory. All but the last
preserve their input columns. See each operator's docstring for how it handles nulls, empty and long
texts, duplicate rows and empty tables. Extra columns pass through unchanged, regardless of their
names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, octet_length

from tallystar.llm.frames import pack_rows, unpack_rows
from tallystar.llm.line_chunks import remove_repeated_chunks
from tallystar.llm.minhash import drop_near_duplicates
from tallystar.llm.queries import packed_pieces, read_table, toxicity_model
from tallystar.llm.suffix_dedup import remove_repeated_substrings
from tallystar.sources.scratch import Workspace, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the source's labels."""
    return toxicity_model(docs, sf_dir).keep_clean(docs)


def drop_duplicate_line_chunks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents left empty."""
    return _apply_text_removal(docs, remove_repeated_chunks)


def drop_near_duplicate_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest doc_id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 50 bytes or more, and drop documents left empty."""
    return _apply_text_removal(docs, remove_repeated_substrings)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their pieces, including ids, into 4096-token sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_duplicate_line_chunks),
    ("minhash_dedup", drop_near_duplicate_docs),
    ("suffix_dedup", drop_duplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing to Parquet between stages."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _apply_text_removal(
    docs: DataFrame, remove_text: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `remove_text`, drop the documents it empties, and recompute `n_chars` if present."""
    had_text = (octet_length("text") > 0).eqNullSafe(True).alias("had_text")
    packed = pack_rows(docs, col("doc_id"), col("text"), had_text)
    # Leave an empty placeholder in the struct to avoid shuffling the text twice.
    packed = packed.withColumn("row", col("row").withField("text", lit("")))
    cleaned = remove_text(packed).filter("NOT had_text OR text != ''")
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = length("text").cast(
            docs.schema["n_chars"].dataType
        )
    return unpack_rows(cleaned, updated_columns)
