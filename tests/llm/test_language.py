"""Lattice likelihoods match exhaustive enumeration of segmentations, and held-out texts get the correct language."""

from __future__ import annotations

import re

import numpy as np
import pytest

from headroom.errors import InputError
from headroom.llm.language import LanguageModel, fit_language_model, identify_language
from headroom.llm.queries import language_predictions, read_table
from headroom.llm.segmentations import Lattice, PieceTrie, word_log_likelihoods
from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)

PIECES = [b"a", b"b", b"ab", b"ba", b"aab", b"bbbb"]


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES[piece_id]) :])
    ]


def compute_reference_forward(
    word: bytes, pieces: list[bytes], log_probabilities: np.ndarray
) -> np.ndarray:
    piece_log_probs = dict(zip(pieces, log_probabilities))
    max_piece_length = max(map(len, pieces))
    forward = [0.0]
    for end in range(1, len(word) + 1):
        starts = [
            start
            for start in range(max(end - max_piece_length, 0), end)
            if word[start:end] in piece_log_probs
        ]
        forward.append(
            np.logaddexp.reduce(
                [forward[start] + piece_log_probs[word[start:end]] for start in starts]
            )
        )
    return forward[-1]


def test_long_word_likelihoods_include_segmentations_across_chunk_boundaries():
    rng = np.random.default_rng(2)
    log_probs = np.log(rng.dirichlet(np.ones(len(PIECES)), size=3).T)
    words = [
        bytes(rng.choice(list(b"ab"), size).tolist())
        for size in (3, 512, 513, 515, 1024, 1025, 5000)
    ]
    words.append(b"b" * 2000)
    expected = [compute_reference_forward(word, PIECES, log_probs) for word in words]
    assert np.allclose(
        word_log_likelihoods(words, PieceTrie(PIECES), log_probs, 3000),
        expected,
        rtol=1e-12,
    )


def test_scores_match_unchunked_forward_pass_and_ties_pick_first_language(spark):
    rng = np.random.default_rng(3)
    pieces = sorted(
        {
            *(bytes([byte]) for byte in range(256)),
            *(piece.encode() for piece in [*SYLLABLES["east"], "к", "о"]),
        }
    )
    # Use similar models so the posterior does not saturate, even on long texts. The last two are identical.
    log_probs = np.log(rng.dirichlet(np.full(len(pieces), 1e5), size=2).T)[:, [0, 1, 1]]
    model = LanguageModel(pieces, ["one", "twin a", "twin b"], log_probs, np.zeros(3))
    texts = [
        re.sub(r"\W", "", generate_prose(seed, 420, "east")) for seed in range(3)
    ] + [generate_prose(seed, 9) for seed in range(8)]
    rows = identify_language(
        create_documents_df(spark, texts * 2, ids=[0] * 22), model
    ).collect()
    assert (
        len(texts[0].encode()) > 5000
        and len(rows) == 22
        and {row.lang_pred for row in rows} == {"one", "twin a"}
    )
    for row in rows:
        log_joint = sum(
            compute_reference_forward(f" {word}".encode(), pieces, log_probs)
            for word in re.findall(r"\w+", row.text)
        )
        assert row.lang_pred == model.languages[log_joint.argmax()]
        assert row.score == pytest.approx(
            np.exp(log_joint.max() - np.logaddexp.reduce(log_joint))
        )


def test_fit_handles_malformed_unspaced_text_and_rejects_too_many_languages(
    spark, ranks
):
    # Synthetic text that deliberately contains invalid UTF-8.
    text_expr = "concat(string(X'FF61'), repeat(IF(id = 0, 'ко', 'th'), 2000)) AS text"
    documents_df = spark.range(2).selectExpr(
        "id AS doc_id", text_expr, "string(id) AS lang"
    )
    predictions_df = identify_language(
        documents_df, fit_language_model(documents_df, ranks)
    )
    assert predictions_df.filter("lang_pred = lang").count() == 2
    with pytest.raises(InputError, match="more than 1 classes"):
        fit_language_model(documents_df, ranks, max_languages=1)


def test_forward_backward_matches_exhaustive_enumeration():
    words = [b"a", b"aabab", b"bbbbba", b"baab"]
    frequencies = np.array([1, 2, 3, 4])
    piece_probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), size=2).T
    likelihoods, counts = [], np.zeros(len(PIECES))
    for word, frequency in zip(words, frequencies):
        path_probs = np.array(
            [piece_probs[path].prod(axis=0) for path in enumerate_segmentations(word)]
        )
        likelihoods.append(path_probs.sum(axis=0))
        for path, path_prob in zip(enumerate_segmentations(word), path_probs[:, 0]):
            np.add.at(counts, path, frequency * path_prob / path_probs[:, 0].sum())
    lattice = Lattice(words, PieceTrie(PIECES))
    assert np.allclose(
        lattice.log_likelihoods(np.log(piece_probs)), np.log(likelihoods)
    )
    assert np.allclose(
        lattice.expected_counts(np.log(piece_probs[:, 0]), frequencies), counts
    )


def test_identifies_unseen_and_edge_case_texts(spark, ranks):
    languages = list(SYLLABLES) * 10
    rows = [
        (doc_id, generate_prose(doc_id, 100, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    rows += [
        (90, None, "north"),
        (91, "no label", None),
        (None, "no id", "west"),
        (92, "123", "digits"),
        rows[0],
    ]
    model = fit_language_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), ranks
    )
    assert model.languages == ["digits", "east", "north", "south"]

    mixed_language_text = (
        generate_prose(200, 3000, "north") + " " + generate_prose(201, 30_000, "south")
    )
    cases = {
        generate_prose(100, 8, "north"): "north",
        generate_prose(101, 8, "south").upper(): "south",
        generate_prose(102, 5000, "east")
        .replace(" ", "")
        .replace(".", "")
        .replace("\n", ""): "east",
        mixed_language_text: "south",
        None: "und",
        "": "und",
        "12 — 😀!": "und",
    }
    actual = collect_by_id(
        identify_language(
            with_conflicting_columns(
                create_documents_df(spark, cases), "lang_pred", "score"
            ),
            model,
        )
    )
    assert [actual[doc_id].lang_pred for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert [actual[doc_id].score for doc_id in range(len(cases))] == pytest.approx(
        [1, 1, 1, 1, 0, 0, 0]
    )
    assert identify_language(create_documents_df(spark, []), model).count() == 0


def test_empty_training_set_predicts_undetermined(spark, ranks):
    model = fit_language_model(create_documents_df(spark, []), ranks)
    assert identify_language(create_documents_df(spark, ["words"]), model).select(
        "lang_pred", "score"
    ).first() == ("und", 0)


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    held_out_df = language_predictions(spark, sample_dir).filter("held_out")
    held_out_df = held_out_df.join(read_table(spark, sample_dir, "documents"), "doc_id")
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))"
    ).first()
    assert 200 < count < 300 and accuracy > 0.98
