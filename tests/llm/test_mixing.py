"""Raked sampling probabilities satisfy all target marginals simultaneously, and the sample approximates them."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from headroom.llm.mixing import RakingConfig, mix, with_tokens_and_topic
from headroom.llm.queries import MIX_TARGETS, MIX_TOKEN_SHARE, mixture_sample
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"
TARGETS = {
    "source": {"big": 2, "mid": 1, None: 1},
    "lang": {"en": 0.5, "de": 0.5},
    "topic": 1.0,
}


def sum_tokens_by(rows, group_column: str, weight_column: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[group_column]] += row.n_tokens * row[weight_column]
    return totals


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    sources = rng.choices(["big", "mid", None], [6, 2, 2], k=20_000)
    languages = [
        rng.choices(["en", "de"], [4 if source == "big" else 1, 1])[0]
        for source in sources
    ]
    rows = [
        (doc_id, *cell, rng.choice("xxy"), rng.randint(1, 99))
        for doc_id, cell in enumerate(zip(sources, languages))
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_satisfies_all_target_marginals(corpus):
    rows = mix(corpus, TARGETS, 0.25).collect()
    budget = 0.25 * sum(row.n_tokens for row in rows)
    topic_x_share = (
        sum(row.n_tokens for row in rows if row.topic == "x") * 0.25 / budget
    )
    shares = {
        "source": {"big": 0.5, "mid": 0.25, None: 0.25},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {"x": topic_x_share, "y": 1 - topic_x_share},
    }
    for column, expected_shares in shares.items():
        expected_tokens = {
            value: share * budget for value, share in expected_shares.items()
        }
        assert sum_tokens_by(rows, column, "probability") == pytest.approx(
            expected_tokens, rel=1e-3
        )
        assert sum_tokens_by(rows, column, "selected") == pytest.approx(
            expected_tokens, rel=0.08
        )


def test_distributed_raking_matches_in_memory_raking(corpus):
    in_memory = collect_by_id(
        mix(corpus, TARGETS, 0.25, raking=RakingConfig(tolerance=0.02))
    )
    distributed = collect_by_id(
        mix(
            corpus.repartition(3),
            TARGETS,
            0.25,
            raking=RakingConfig(tolerance=0.02, max_local_cells=0),
        )
    )
    assert all(
        row.selected == distributed[doc_id].selected
        for doc_id, row in in_memory.items()
    )
    assert (
        max(
            abs(row.probability - distributed[doc_id].probability)
            for doc_id, row in in_memory.items()
        )
        < 1e-12
    )


def test_scarce_source_is_fully_sampled_and_unlisted_source_is_excluded(spark):
    rows = [
        (0, "rare", "en", "x", 10),
        (1, "big", "en", "x", 890),
        (2, "unnamed", "en", "x", 100),
    ]
    actual = collect_by_id(
        mix(
            spark.createDataFrame(rows, SCHEMA),
            {"source": {"rare": 1, "big": 1, "absent": 1}},
            0.455,
        )
    )
    assert [actual[doc_id].probability for doc_id in range(3)] == pytest.approx(
        [1, 0.5, 0]
    )


def test_warns_on_conflicting_targets(spark):
    df = spark.createDataFrame(
        [(0, "a", "en", "x", 100), (1, "b", "de", "x", 100)], SCHEMA
    )
    with pytest.warns(UserWarning, match="conflict"):
        mix(df, {"source": {"a": 3, "b": 1}, "lang": {"en": 1, "de": 3}}, 0.5)


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "All Rights Reserved",
        "write to me @ home",
        "word " * 100_000,
        "twin",
        "twin",
        "nameless",
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, texts, [0, 1, 2, 3, 4, 5, 5, None]),
        "rate",
        "cell",
        "selected",
    )
    df = df.withColumns({"topic": array(lit("clash")), "n_tokens": lit("clash")})
    rows = (
        mix(with_tokens_and_topic(df), {"lang": 0.5, "topic": 1.0}, 0.5)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_tokens for row in rows[1:6]] == [0, 0, 3, 5, 100_000]
    assert [row.topic for row in (*rows[1:3], *rows[-2:])] == [
        None,
        None,
        "topic 1",
        "topic 1",
    ]
    assert {row.topic for row in (rows[0], *rows[3:6])} == {
        f"topic {i}" for i in range(2, 6)
    }
    assert [row.probability for row in rows] == pytest.approx([0.5] * len(texts))
    assert rows[-1] == rows[-2] and {(row.rate, row.cell) for row in rows} == {
        ("clash", "clash")
    }
    assert mix(with_tokens_and_topic(df.limit(0)), TARGETS, 0.5).count() == 0


def test_reduces_english_share_of_sample_corpus(spark, sample_dir):
    rows = mixture_sample(spark, sample_dir).selectExpr("*", "1 AS whole").collect()
    before = sum_tokens_by(rows, "lang", "whole")
    after = sum_tokens_by(rows, "lang", "probability")
    assert after.total() == pytest.approx(MIX_TOKEN_SHARE * before.total(), rel=1e-3)
    assert after["en"] / after["de"] == pytest.approx(
        (before["en"] / before["de"]) ** 0.7, rel=1e-3
    )


def test_preserves_existing_topics_and_token_counts(spark):
    documents_df = create_documents_df(spark, ["secret words"])
    for existing, expected in (
        ({"topic": "medicine"}, ("medicine", 2)),
        ({"n_tokens": 77}, ("topic 1", 77)),
    ):
        enriched_df = with_tokens_and_topic(
            documents_df.withColumns(
                {name: lit(value) for name, value in existing.items()}
            )
        )
        assert enriched_df.select("topic", "n_tokens").first() == expected


def test_query_matches_dense_raking_reference(spark, sample_dir):
    pdf = mixture_sample(spark, sample_dir).toPandas()
    cell_indices = tuple(pdf[name].factorize()[0] for name in MIX_TARGETS)
    tokens = np.zeros([codes.max() + 1 for codes in cell_indices])
    np.add.at(tokens, cell_indices, pdf.n_tokens)
    budget = MIX_TOKEN_SHARE * tokens.sum()
    rates = np.full(tokens.shape, MIX_TOKEN_SHARE)
    targets = {}
    for axis, exponent in enumerate(MIX_TARGETS.values()):
        other_axes = tuple({0, 1, 2} - {axis})
        marginal = tokens.sum(other_axes, keepdims=True)
        scale = 1.0
        for _ in range(1000):
            targets[other_axes] = np.minimum(marginal, scale * marginal**exponent)
            scale *= budget / targets[other_axes].sum()
    for _ in range(5000):
        for other_axes, target in targets.items():
            rates *= target / (tokens * np.minimum(rates, 1)).sum(
                other_axes, keepdims=True
            )
    assert pdf.probability.to_numpy() == pytest.approx(
        np.minimum(rates, 1)[cell_indices], abs=1e-3
    )
