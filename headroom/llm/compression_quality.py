"""A text quality classifier based on Zstandard dictionary compression.

One dictionary is trained on good texts and one on bad texts. The difference in compressed size, per byte of text, is
converted to a probability with Platt scaling (Platt, 1999). Calibration requires held-out texts, so training uses
two-fold cross-fitting: each fold trains a pair of dictionaries that is calibrated on the other fold, and the log odds
of the two pairs are averaged.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from headroom.llm.expressions import text_bytes
from headroom.llm.sampling import sample_per_class
from headroom.llm.tasks import Columns, with_arrow_columns

BAD, GOOD = 0, 1

COMPRESSION_LEVEL = 3
# Maximum chunk size. Without chunking, a long text would compress mostly against itself instead of the dictionary.
CHUNK_BYTES = 1024
# Dictionary training parameters: the segment size (k) and the length of the substrings used to score segments (d).
SEGMENT_BYTES, SUBSTRING_BYTES = 1000, 8
# Added to the length of each chunk, because a one-byte difference is mostly noise in a very short text.
SMOOTHING_BYTES = 32
# Texts shorter than this barely compress, regardless of content.
SHORT_TEXT_BYTES = 128


@dataclass(frozen=True)
class DictionaryPair:
    """The bad and good dictionaries, and the coefficients that map their `compression_features` to log odds."""

    dictionaries: tuple[bytes, bytes]
    coefficients: np.ndarray


@dataclass(frozen=True)
class CompressionClassifier:
    """An ensemble of calibrated dictionary pairs."""

    pairs: Sequence[DictionaryPair]

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's probability of being good."""
        log_odds = [
            compression_features(pair.dictionaries, texts) @ pair.coefficients
            for pair in self.pairs
        ]
        return _sigmoid(np.mean(log_odds, axis=0))


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 2500,
    max_bytes: int = 6 << 20,
    dictionary_bytes: int = 256 << 10,
) -> CompressionClassifier:
    """Fit on ``documents(doc_id, text)`` and ``labels(doc_id, quality)``, where 1 is good and any other value bad.

    Collects at most ``max_documents`` distinct texts and ``max_bytes`` bytes per class. Calibration reweights the
    sample to the true class proportions. Null labels and null or empty texts are excluded from training.
    If only one class has texts, the classifier always predicts that class; if neither has, it always predicts good.
    """
    binary_labels = labels.select(
        "doc_id", (col("quality") == 1).cast("int").alias("label")
    )
    sample = sample_per_class(
        documents, binary_labels, max_documents, max_bytes
    ).withColumn("text", text_bytes())
    rows = sorted(
        sample.toArrow().to_pylist(),
        key=lambda row: (row["label"], zlib.crc32(row["text"]), row["text"]),
    )
    texts = np.array([row["text"] for row in rows], object)
    classes = np.array([row["label"] for row in rows], int)
    if len(set(classes)) < 2:
        return CompressionClassifier(
            [
                DictionaryPair(
                    (b"", b""), np.array([0, 0, 0, -3 if BAD in classes else 3])
                )
            ]
        )
    weights = (
        np.array([row["class_size"] for row in rows]) / np.bincount(classes)[classes]
    )

    def fit_pair(is_train: np.ndarray) -> DictionaryPair:
        bad, good = (
            _train_dictionary(texts[is_train & (classes == label)], dictionary_bytes)
            for label in (BAD, GOOD)
        )
        holdout_features = compression_features((bad, good), texts[~is_train])
        return DictionaryPair(
            (bad, good),
            _fit_platt_scaling(
                holdout_features, classes[~is_train], weights[~is_train]
            ),
        )

    return CompressionClassifier(
        [fit_pair(np.arange(len(texts)) % 2 == fold) for fold in (0, 1)]
    )


def score_quality(
    documents: DataFrame, classifier: CompressionClassifier, threshold: float = 0.3
) -> DataFrame:
    """Add or replace ``score``, the probability that the whole ``text`` is good, and ``predicted``, 1 or 0.

    The threshold is inclusive. A null text is treated as empty and scores like any text too short to classify.
    Long texts are scored in chunks, without truncation. Rows are scored independently with no shuffle, so duplicate
    rows are preserved and empty input gives empty output.
    """
    broadcast_classifier = documents.sparkSession.sparkContext.broadcast(classifier)

    def score_batch(texts: pa.Array) -> Columns:
        return {"score": broadcast_classifier.value.probabilities(texts.to_pylist())}

    scored = with_arrow_columns(documents, [text_bytes()], score_batch, "score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def compression_features(
    dictionaries: tuple[bytes, bytes], texts: Sequence[bytes]
) -> np.ndarray:
    """Return four features per text: the difference and sum of its compression ratios, its shortness, and an intercept.

    The dictionaries are not equally effective. The sum lets calibration correct the difference for the advantage that
    one dictionary has on any text, regardless of quality.
    """
    chunked_texts = [_pieces(text) for text in texts]
    compressors = map(_make_compressor, dictionaries)
    bad, good = (
        np.array(
            [
                sum(len(cctx.compress(chunk)) for chunk in chunks)
                for chunks in chunked_texts
            ]
        )
        for cctx in compressors
    )
    lengths = np.array([len(text) for text in texts])
    smoothed = lengths + SMOOTHING_BYTES * np.array(
        [len(chunks) for chunks in chunked_texts]
    )
    shortness = np.maximum(1 - lengths / SHORT_TEXT_BYTES, 0)
    return np.column_stack(
        [
            (bad - good) / smoothed,
            (bad + good) / smoothed,
            shortness,
            np.ones(len(texts)),
        ]
    )


def _pieces(text: bytes) -> list[bytes]:
    n_chunks = max(math.ceil(len(text) / CHUNK_BYTES), 1)
    return [
        text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    ]


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _pieces(text)]
    try:
        trained = zstandard.train_dictionary(
            size, chunks, k=SEGMENT_BYTES, d=SUBSTRING_BYTES, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Too few samples to train on, so use the texts as a raw-content dictionary. The leading newline prevents it
        # from being parsed as a trained dictionary.
        return b"\n".join([b"", *texts])[:size]
    return trained.as_bytes()


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _fit_platt_scaling(
    features: np.ndarray, classes: np.ndarray, weights: np.ndarray, n_steps: int = 50
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps. Platt's smoothed targets keep it finite on separable data."""
    n_bad, n_good = np.bincount(classes, minlength=2)
    targets = np.where(classes == GOOD, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    coefficients = np.zeros(features.shape[1])
    for _ in range(n_steps):
        fitted = _sigmoid(features @ coefficients)
        hessian = (features.T * (weights * fitted * (1 - fitted))) @ features
        coefficients += (
            0.5
            * np.linalg.lstsq(
                hessian, features.T @ (weights * (targets - fitted)), rcond=1e-10
            )[0]
        )
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
