"""Topic clustering for unlabeled corpora, using spherical k-means on hashed TF-IDF (Dhillon and Modha, 2001).

Clustering all texts together would only separate them by language, so each language has its own IDF weights and
centroids. Topics are numbered by descending size: ``topic 1`` is the largest cluster in that language.

Texts are hashed once and staged in shared storage. Each iteration scans all of them and shuffles only partial sums.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, desc, lit

from headroom.errors import InputError
from headroom.llm.expressions import deterministic_uniform, text_bytes
from headroom.llm.tasks import Columns, map_batches, with_arrow_columns
from headroom.operators.ranking import top_n_per_group
from headroom.sources.scratch import staged

# Vectors are scaled to this norm and rounded to integers, so their sums and products are exact in any order.
QUANTIZATION_SCALE = 1 << 11

TEXTS_PER_BATCH = 512

# Number of texts sampled per language to choose the initial centroids.
INIT_SAMPLE_SIZE = 256


@dataclass(frozen=True)
class ClusteringConfig:
    """The maximum number of topics per language, the number of hash buckets and the number of k-means iterations.

    The ``max_languages`` most frequent values of ``lang`` are clustered separately, and all others as one group.
    """

    n_topics: int = 8
    n_buckets: int = 1024
    passes: int = 4
    max_languages: int = 32

    def __post_init__(self) -> None:
        if min(self.n_topics, self.n_buckets, self.passes) < 1:
            raise InputError("n_topics, n_buckets and passes must be at least 1")


@dataclass(frozen=True)
class TopicModel:
    """IDF weights and centroids per language group. Group 0 covers unlisted languages, followed by ``languages``."""

    languages: Sequence[str]
    weights: np.ndarray
    centres: np.ndarray

    def place(
        self, groups: np.ndarray, levels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Assign texts with words to the nearest centroid, yielding batches of ``(group, rows, vectors, topics)``."""
        has_words = levels.any(axis=1)
        for group in np.unique(groups[has_words]):
            group_rows = np.flatnonzero(has_words & (groups == group))
            for rows in np.split(
                group_rows, range(TEXTS_PER_BATCH, len(group_rows), TEXTS_PER_BATCH)
            ):
                vectors = _normalize_and_quantize(levels[rows] * self.weights[group])
                yield group, rows, vectors, (vectors @ self.centres[group].T).argmax(
                    axis=1
                )


def fit_topics(
    documents: DataFrame, config: ClusteringConfig = ClusteringConfig()
) -> TopicModel:
    """Fit a topic model on the full ``text`` of every document, per ``lang`` if that column exists.

    The result does not depend on partitioning. Texts with no words are skipped, duplicate rows count once per
    occurrence, and other columns are ignored.
    """
    language_counts = (
        documents.groupBy(_language_column(documents).alias("lang")).count().dropna()
    )
    languages = [
        row.lang
        for row in language_counts.orderBy(desc("count"), "lang").take(
            config.max_languages
        )
    ]
    n_groups = len(languages) + 1
    n_buckets = config.n_buckets

    def hash_words(texts: pa.Array) -> Columns:
        return {"levels": list(map(bytes, _log_term_frequencies(texts, n_buckets)))}

    grouped = documents.select(_group(documents, languages).alias("group"), "text")
    hashed = with_arrow_columns(
        grouped, [text_bytes()], hash_words, "levels binary"
    ).drop("text")
    with staged(documents.sparkSession, hashed, "terms") as features:
        doc_freqs, n_texts = np.split(
            _total(
                features, _accumulate_document_frequencies, (n_groups, n_buckets + 1)
            ),
            [-1],
            axis=1,
        )
        idf = np.log((n_texts + 1) / np.maximum(doc_freqs, 1))
        model = TopicModel(
            languages,
            idf,
            _init_centroids(features, n_texts.ravel(), idf, config.n_topics),
        )
        for _ in range(config.passes):
            sums = _total(
                features,
                partial(_accumulate_cluster_sums, model),
                (n_groups, config.n_topics, n_buckets + 1),
            )
            size_order = np.argsort(-sums[..., -1:], axis=1, kind="stable")
            model = replace(
                model,
                centres=_normalize_and_quantize(
                    np.take_along_axis(sums[..., :-1], size_order, axis=1)
                ),
            )
    return model


def with_topic(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Add or replace ``topic`` with the cluster nearest to the full ``text``, or null if the text has no words.

    Ties go to the larger cluster. Rows are processed independently without a shuffle, so duplicate rows are kept,
    other columns pass through and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def assign_topics(groups: pa.Array, texts: pa.Array) -> Columns:
        labels = np.full(len(texts), None)
        levels = _log_term_frequencies(texts, broadcast_model.value.weights.shape[1])
        for _, rows, _, topics in broadcast_model.value.place(
            groups.to_numpy(), levels
        ):
            labels[rows] = [f"topic {topic + 1}" for topic in topics]
        return {"topic": labels}

    return with_arrow_columns(
        documents,
        [_group(documents, model.languages), text_bytes()],
        assign_topics,
        "topic string",
    )


def _language_column(documents: DataFrame) -> Column:
    return (col("lang") if "lang" in documents.columns else lit(None)).cast("string")


def _group(documents: DataFrame, languages: Sequence[str]) -> Column:
    return coalesce(
        array_position(
            lit(list(languages)).cast("array<string>"), _language_column(documents)
        ),
        lit(0),
    )


def _log_term_frequencies(texts: pa.Array, n_buckets: int) -> np.ndarray:
    """Return log-scaled term frequencies (``levels``), quantized to one byte per text and hash bucket."""
    levels = np.zeros((len(texts), n_buckets), np.uint8)
    for row, text in zip(levels, texts.to_pylist()):
        buckets = (
            np.fromiter(map(zlib.crc32, text.lower().split()), np.int64) % n_buckets
        )
        row[:] = 8 * np.log2(1 + np.bincount(buckets, minlength=n_buckets))
    return levels


def _normalize_and_quantize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.rint(
        vectors * (QUANTIZATION_SCALE / np.where(norms > 0, norms, 1))
    ).astype(np.float32)


def _unpack_term_frequencies(
    batch: pa.RecordBatch | pa.Table, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    levels = np.frombuffer(b"".join(batch["levels"].to_pylist()), np.uint8)
    return batch["group"].to_numpy(), levels.reshape(-1, n_buckets)


def _total(
    features: DataFrame, accumulate: Callable[..., None], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the per-batch arrays filled by ``accumulate``. The last axis holds the buckets, then a text count."""

    def aggregate_batch(batch: pa.RecordBatch) -> Columns:
        sums = np.zeros(shape)
        accumulate(sums, *_unpack_term_frequencies(batch, shape[-1] - 1))
        return {"cell": np.flatnonzero(sums), "total": sums[sums != 0]}

    cell_totals = (
        map_batches(features, aggregate_batch, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    sums = np.zeros(shape)
    sums.put(*(column.to_numpy() for column in cell_totals.toArrow().columns))
    return sums


def _accumulate_document_frequencies(
    sums: np.ndarray, groups: np.ndarray, levels: np.ndarray
) -> None:
    for group in np.unique(groups):
        present = levels[groups == group] > 0
        sums[group] += np.append(present.sum(axis=0), present.any(axis=1).sum())


def _accumulate_cluster_sums(
    model: TopicModel, sums: np.ndarray, groups: np.ndarray, levels: np.ndarray
) -> None:
    for group, _, vectors, topics in model.place(groups, levels):
        membership = np.eye(sums.shape[1], dtype=np.float32)[:, topics]
        sums[group] += np.column_stack([membership @ vectors, membership.sum(axis=1)])


def _init_centroids(
    features: DataFrame, n_texts: np.ndarray, idf: np.ndarray, n_topics: int
) -> np.ndarray:
    """Greedily pick centroids from a sample of each group, maximizing total similarity to the nearest centroid."""
    randomized = features.withColumn(
        "draw", deterministic_uniform("topic seeds", "levels")
    )
    sampled = randomized.filter(
        col("draw") * lit(n_texts.tolist())[col("group")] < 2 * INIT_SAMPLE_SIZE
    )
    groups, levels = _unpack_term_frequencies(
        top_n_per_group(
            sampled, ["group"], "draw", INIT_SAMPLE_SIZE, "place"
        ).toArrow(),
        idf.shape[1],
    )
    centroids = np.zeros((len(idf), n_topics, idf.shape[1]), np.float32)
    for group in np.unique(groups):
        vectors = _normalize_and_quantize(levels[groups == group] * idf[group]).astype(
            float
        )
        similarity = vectors @ vectors.T
        max_similarity = np.zeros(len(vectors))
        for topic in range(n_topics):
            best = np.maximum(similarity, max_similarity).sum(axis=1).argmax()
            centroids[group, topic], max_similarity = vectors[best], np.maximum(
                similarity[best], max_similarity
            )
    return centroids
