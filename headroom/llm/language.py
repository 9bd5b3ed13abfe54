"""Language identification using unigram models over a fixed, shared vocabulary.

Each language has its own subword piece probabilities. A text's likelihood is summed over all its segmentations,
so each language can tokenize it differently. Pieces never cross word boundaries, so the sum factorizes over words.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from headroom.llm.expressions import valid_utf8_text
from headroom.llm.sampling import MAX_CLASSES, sample_per_class
from headroom.llm.segmentations import (
    CHUNK_BYTES,
    Lattice,
    PieceTrie,
    word_log_likelihoods,
)
from headroom.llm.tasks import Columns, flatten, map_groups, with_arrow_columns

UNDETERMINED_LANGUAGE = "und"

# Size budget for one lattice, measured as word bytes times number of languages.
LATTICE_CELLS = 2 << 20
EM_ITERATIONS = 5
PSEUDO_COUNT = 0.01

_NON_LETTERS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
# Matches up to CHUNK_BYTES bytes, extended to the next UTF-8 character boundary.
_TRAINING_CHUNK_PATTERN = re.compile(rb".{1,%d}[\x80-\xbf]*" % CHUNK_BYTES)


@dataclass
class LanguageModel:
    """Piece log probabilities (one row per piece, one column per language) and per-language log priors."""

    pieces: list[bytes]
    languages: list[str]
    log_probabilities: np.ndarray
    log_priors: np.ndarray

    @cached_property
    def _finder(self) -> PieceTrie:
        return PieceTrie(self.pieces)

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the posterior probability of each language for each text."""
        words, word_indices, text_indices = _words(texts)
        lattice_bytes = LATTICE_CELLS // len(self.languages)
        word_scores = word_log_likelihoods(
            words, self._finder, self.log_probabilities, lattice_bytes
        )
        text_scores = [
            np.bincount(text_indices, column.take(word_indices), len(texts))
            for column in word_scores.T
        ]
        log_joint = np.column_stack(text_scores) + self.log_priors
        unnormalized = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        return unnormalized / unnormalized.sum(axis=1, keepdims=True)


def fit_language_model(
    documents: DataFrame,
    vocabulary: Iterable[bytes],
    max_documents: int = 1000,
    max_bytes: int = 2 << 20,
    max_languages: int = MAX_CLASSES,
) -> LanguageModel:
    """Fit piece probabilities on ``documents(doc_id, text, lang)`` by expectation maximization, one task per language.

    Each language is trained on at most ``max_documents`` distinct texts totalling at most ``max_bytes``, and its prior
    is its share of all labelled rows. Rows with a null id, a null language or no text are excluded from training. The
    vocabulary must contain every single byte. During training only, very long words are split at character boundaries.
    Input with more than ``max_languages`` languages is rejected, since the model stores one column per language.
    """
    pieces = sorted(vocabulary)
    broadcast_pieces = documents.sparkSession.sparkContext.broadcast(pieces)

    def fit_language(sample: pa.Table) -> Columns:
        words, word_indices, _ = _words(sample["text"].combine_chunks().sort())
        word_chunks = [_TRAINING_CHUNK_PATTERN.findall(word) for word in words]
        lattice = Lattice(
            list(chain.from_iterable(word_chunks)), PieceTrie(broadcast_pieces.value)
        )
        frequencies = np.bincount(word_indices).repeat(
            np.fromiter(map(len, word_chunks), np.int64)
        )
        counts = np.ones(len(broadcast_pieces.value))
        for _ in range(EM_ITERATIONS):
            counts = (
                lattice.expected_counts(np.log(counts / counts.sum()), frequencies)
                + PSEUDO_COUNT
            )
        return {
            **sample.select(["label", "class_size"])[:1].to_pydict(),
            "fit": [np.log(counts / counts.sum())],
        }

    labels = documents.select("doc_id", col("lang").cast("string").alias("label"))
    sample = sample_per_class(
        documents, labels, max_documents, max_bytes, max_languages
    )
    sample = sample.withColumns({"text": valid_utf8_text(), "group": xxhash64("label")})
    fits = map_groups(
        sample,
        ["group"],
        fit_language,
        "label string, class_size long, fit array<double>",
    )
    fits = fits.toArrow().sort_by("label")
    by_language = flatten(fits["fit"])[0].reshape(len(fits), len(pieces))
    log_probabilities = np.ascontiguousarray(by_language.T, np.float32)
    return LanguageModel(
        pieces,
        fits["label"].to_pylist(),
        log_probabilities,
        np.log(fits["class_size"].to_numpy()),
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, the most likely language of ``text``, and ``score``, its probability.

    Matching is case-insensitive, and ASCII digits and punctuation only act as word separators. Null texts and texts
    without letters get ``und`` with a score of 0, as do all texts if the model has no languages. Ties go to the first
    language in sort order. Long texts and words are never truncated. Rows are scored independently without a shuffle,
    so duplicate rows are preserved and empty input gives empty output.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": lit(UNDETERMINED_LANGUAGE), "score": lit(0.0)}
        )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(replace(model))

    def predict_batch(texts: pa.Array) -> Columns:
        posteriors = broadcast_model.value.posteriors(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pc.take(
            broadcast_model.value.languages, posteriors.argmax(axis=1)
        )
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED_LANGUAGE),
            "score": pc.if_else(has_letter, posteriors.max(axis=1), 0.0),
        }

    # Each distinct word is scored once per batch, so larger batches reduce repeated work.
    schema = "lang_pred string, score double"
    return with_arrow_columns(
        documents, [valid_utf8_text()], predict_batch, schema, portion_bytes=12 << 20
    )


def _words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the distinct words, each prefixed with a space, and the word index and text index of each occurrence."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary())
    tokenized = (
        text.as_py().translate(_NON_LETTERS_TO_SPACES).split() for text in lowercased
    )
    word_lists = pa.array(tokenized, pa.list_(pa.binary()), size=len(texts))
    encoded = word_lists.flatten().dictionary_encode()
    words = [b" " + word for word in encoded.dictionary.to_numpy(zero_copy_only=False)]
    return (
        words,
        encoded.indices.to_numpy(),
        word_lists.value_parent_indices().to_numpy(),
    )
