"""Pipeline stages that transform raw documents into training tokens.

Each stage takes a Spark session, the previous stage's output and the source table directory. Columns outside the
``documents`` schema pass through every stage except the last, regardless of their names. All stages process full
texts of any length and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from headroom.llm.bpe import Tokenizer, encode
from headroom.llm.compression_quality import score_quality
from headroom.llm.mixing import existing_metadata_columns, mix, with_tokens_and_topic
from headroom.llm.near_dedup import drop_near_duplicates
from headroom.llm.queries import (
    LONG_PASSAGE_CONFIG,
    MIX_TARGETS,
    MIX_TOKEN_SHARE,
    quality_classifier,
    read_table,
)
from headroom.llm.substring_dedup import remove_duplicate_substrings
from headroom.llm.vocabulary import read_ranks

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _preserve_columns(stage: Stage) -> Stage:
    """Wrap a stage to return exactly its input columns, temporarily aliasing unknown ones to avoid name collisions."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        known_columns = {*DOCUMENT_COLUMNS, *existing_metadata_columns(docs)}
        aliases = [
            name if name in known_columns else f"extra_{index}"
            for index, name in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the compression-based quality classifier.

    Null texts are scored as empty strings, and duplicate rows get the same prediction.
    """
    classifier = quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, classifier).filter("predicted = 1")


@_preserve_columns
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


@_preserve_columns
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of long duplicate passages, and drop documents that this leaves with no words.

    Documents with no duplicate passage, including null and empty texts, are unchanged.
    """
    deduplicated = remove_duplicate_substrings(docs, LONG_PASSAGE_CONFIG)
    is_unchanged = size("spans") == 0
    updates = {"text": col("kept_text")} | (
        {"n_chars": length("kept_text")} if "n_chars" in docs.columns else {}
    )
    return deduplicated.filter(
        is_unchanged | col("kept_text").rlike(r"\S")
    ).withColumns(
        {
            name: when(is_unchanged, col(name)).otherwise(new_value)
            for name, new_value in updates.items()
        }
    )


@_preserve_columns
def sample_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token mix by source, language and topic.

    A null source or language is its own category. Existing ``topic`` and ``n_tokens`` columns are used if present.
    """
    return mix(with_tokens_and_topic(docs), MIX_TARGETS, MIX_TOKEN_SHARE).filter(
        "selected"
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id, language, source, ``token_ids`` and ``n_tokens``. A null text has no tokens."""
    encoded = encode(
        docs.select("doc_id", "lang", "source", "text"), Tokenizer(read_ranks())
    )
    return encoded.drop("text").withColumn("n_tokens", size("token_ids").cast("long"))
