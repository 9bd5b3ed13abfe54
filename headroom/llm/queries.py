"""Queries that run each corpus operator with its production settings on a full table in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from headroom.llm.bpe import Tokenizer, encode
from headroom.llm.chat import render_perspectives
from headroom.llm.compression_quality import (
    CompressionClassifier,
    fit_quality_classifier,
    score_quality,
)
from headroom.llm.embedding_dedup import find_embedding_components
from headroom.llm.expressions import remove_byte_spans, text_bytes
from headroom.llm.language import fit_language_model, identify_language
from headroom.llm.line_quality import (
    apply_quality_rules,
    fit_line_model,
    derive_weak_line_labels,
)
from headroom.llm.mixing import mix, with_tokens_and_topic
from headroom.llm.near_dedup import find_near_duplicate_clusters
from headroom.llm.passage_dedup import deduplicate_passages
from headroom.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from headroom.llm.vocabulary import read_ranks
from headroom.llm.warc import ArchiveLayout, read_archive, write_archive
from headroom.sources.scratch import materialize, create_scratch_folder

# Target shares are proportional to token counts raised to these exponents, flattening sources most and topics least.
MIX_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.9}
MIX_TOKEN_SHARE = 0.6

# Sized so that one task reads a file in about a second.
ARCHIVE_LAYOUT = ArchiveLayout(file_bytes=8 << 20, range_bytes=16 << 20)

# A long passage has at least 400 bytes or more than 50 words, since that many short words can total under 400 bytes.
LONG_PASSAGE_CONFIG = SubstringDedupConfig(min_bytes=400, min_words=51)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, and return its token count and the SHA-256 of its ids and decoded bytes."""
    encoded = encode(
        read_table(spark, folder, "documents"),
        Tokenizer(read_ranks()),
        ["packed_ids", "decoded"],
    )
    return encoded.selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base counts, its fraction of content lines, and whether it passes the quality rules."""
    documents = read_table(spark, folder, "documents")
    model = fit_line_model(
        derive_weak_line_labels(documents, read_table(spark, folder, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return apply_quality_rules(documents, model).select(
        "doc_id", *count_columns, "base_failed", "kept", "content_share"
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with loss masks."""
    return render_perspectives(read_table(spark, folder, "conversations"))


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's stratum, its inclusion probability in the balanced sample, and whether it was sampled."""
    annotated = with_tokens_and_topic(read_table(spark, folder, "documents"))
    profile = materialize(
        annotated.select("doc_id", *MIX_TARGETS, "n_tokens"), "profile"
    )
    return mix(profile, MIX_TARGETS, MIX_TOKEN_SHARE)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive in scratch space, read it back, and return each page's record metadata."""
    archive_path = create_scratch_folder(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), archive_path, ARCHIVE_LAYOUT)
    records = read_archive(spark, archive_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a compression classifier trained with 20% of the labels held out."""
    documents = read_table(spark, folder, "documents")
    scored = score_quality(
        documents, quality_classifier(documents, read_table(spark, folder, "labels"))
    )
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def repeat_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes, and return removal counts and the remaining text's SHA-256.

    The last two columns also account for duplicates of more than 50 words that are under 400 bytes:
    ``n_passage_bytes`` is the total removed under both thresholds, and ``text`` is the remaining text.
    """
    deduplicated = remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        LONG_PASSAGE_CONFIG,
    )
    n_bytes = length(text_bytes()).cast("long")
    return deduplicated.withColumn(
        "rest", remove_byte_spans(text_bytes(), "byte_spans")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("rest")).alias("n_removed"),
        size("byte_spans").cast("long").alias("n_spans"),
        sha2("rest", 256).alias("kept_sha256"),
        (n_bytes - length("kept_bytes")).alias("n_passage_bytes"),
        col("kept_text").alias("text"),
    )


def first_occurrence_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of at least 20 words, and return each document's word counts, remaining text and digest."""
    return deduplicate_passages(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        "sha2(kept_text, 256) AS kept_sha256",
        "kept_text AS text",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model trained with 25% of the documents held out."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_language(
        documents, fit_language_model(documents.filter(~held_out), read_ranks())
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the cluster's representative."""
    return find_near_duplicate_clusters(read_table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, its connected component, and whether it is the representative."""
    return find_embedding_components(read_table(spark, folder, "embeddings"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_classifier(
    documents: DataFrame, labels: DataFrame
) -> CompressionClassifier:
    """Fit the quality classifier on the labels that are not held out."""
    return fit_quality_classifier(documents, labels.filter(~_is_quality_holdout()))


def _is_quality_holdout() -> Column:
    return _in_fold(0, of=5)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
