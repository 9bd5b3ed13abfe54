"""Tests that clustering recovers synthetic subjects as topics, numbered by size within each language."""

from __future__ import annotations

import random

import pytest

from headroom.llm.topics import ClusteringConfig, fit_topics, with_topic

SIZES = {
    ("en", "sport"): 400,
    ("en", "law"): 200,
    ("en", "food"): 100,
    (None, "food"): 60,
    (None, "sport"): 30,
    (None, "law"): 10,
}
THREE_TOPICS = ClusteringConfig(n_topics=3, passes=2)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return synthetic texts in which half the words are language-specific and half are subject-specific."""
    rng = random.Random(1)
    rows = [
        (
            lang,
            subject,
            " ".join(f"{lang}{stem}{rng.randrange(40)}" for stem in ["", subject] * 40),
        )
        for (lang, subject), size in SIZES.items()
        for _ in range(size)
    ]
    return spark.createDataFrame(
        [*rows, ("en", "", None), ("de", "", " ")],
        "lang string, subject string, text string",
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_topics(corpus, THREE_TOPICS)


def test_assigns_one_topic_per_language_and_subject(corpus, model):
    actual_df = with_topic(corpus, model).select("lang", "subject", "topic").distinct()
    expected = {
        (*lang_subject, f"topic {index % 3 + 1}")
        for index, lang_subject in enumerate(SIZES)
    }
    assert set(actual_df.collect()) == expected | {("en", "", None), ("de", "", None)}


def test_model_is_independent_of_partitioning(corpus, model):
    refitted_model = fit_topics(corpus.repartition(3), THREE_TOPICS)
    assert (refitted_model.centres == model.centres).all() and (
        refitted_model.weights == model.weights
    ).all()
