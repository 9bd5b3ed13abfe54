"""Base counts match the reference SQL, Viterbi matches brute force, and the line model separates content from junk."""

from __future__ import annotations

from itertools import product

import duckdb
import numpy as np
import pytest

from headroom.llm.chain_crf import ChainCrf
from headroom.llm.line_quality import (
    BASE_COUNTS_SQL,
    apply_quality_rules,
    fit_line_model,
    derive_weak_line_labels,
)
from headroom.llm.queries import quality_verdicts, read_table
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
MENU = "Home About Contact"


def assert_base_counts(result_df, documents_df):
    with duckdb.connect() as conn:
        conn.register("documents", documents_df.toArrow())
        expected = conn.sql(BASE_COUNTS_SQL).fetchall()
    assert sorted(
        map(tuple, result_df.select(*BASE_COLUMNS).collect()), key=str
    ) == sorted(expected, key=str)


@pytest.fixture(scope="module")
def model(spark):
    texts = [f"{MENU}\n{generate_prose(seed, 120)}" for seed in range(40)] + [
        generate_junk_text(seed, 120) for seed in range(40, 60)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 40)) for doc_id in range(60)], "doc_id long, quality int"
    )
    return fit_line_model(
        derive_weak_line_labels(create_documents_df(spark, texts), labels_df)
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    crf = ChainCrf(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    lengths = np.array([3, 0, 1, 6, 2])
    features = rng.normal(size=(lengths.sum(), 4))
    best_labels, marginals = [], []
    for scores in filter(len, np.split(features @ crf.emission, np.cumsum(lengths))):
        paths = np.array(list(product(range(3), repeat=len(scores))))
        path_scores = scores[np.arange(len(scores)), paths].sum(1) + crf.transition[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        best_labels += paths[path_scores.argmax()].tolist()
        marginals += [
            np.bincount(labels, np.exp(path_scores)) / np.exp(path_scores).sum()
            for labels in paths.T
        ]
    assert crf.viterbi(features, lengths).tolist() == best_labels
    assert np.allclose(crf.expectations(features, lengths)[0], marginals)


def test_labels_each_line_of_unseen_texts(spark, model):
    mostly_junk = f"{generate_prose(103, 30)}\n{generate_junk_text(105, 200)}"
    texts = [
        f"{MENU}\n{generate_prose(100, 80)}",
        generate_junk_text(101, 80),
        mostly_junk,
    ]
    rows = collect_by_id(apply_quality_rules(create_documents_df(spark, texts), model))
    assert rows[0].is_content == [False, True, True]
    assert [rows[doc_id].kept for doc_id in range(3)] == [True, False, False]
    assert not any(row.base_failed for row in rows.values())


def test_base_counts_match_reference_on_edge_case_rows(spark, model):
    text_at_repeat_limit = "a b c d e " + generate_prose(1, 40) + " a b c d e"
    texts = [
        None,
        "",
        " \n\t",
        "x\x0by\xa0z #|",
        "a\n\na\n \n \na\r\n",
        "go " * 6,
        "é😀 " * 30_000,
    ]
    texts.append(text_at_repeat_limit)
    documents_df = create_documents_df(
        spark, [*texts, "twin", "twin", "nameless"], [*range(len(texts)), 50, 50, None]
    )
    result_df = apply_quality_rules(
        with_conflicting_columns(documents_df, "kept", "n_words", "lines"), model
    )
    assert_base_counts(result_df, documents_df)
    assert result_df.filter("doc_id = 7").select(
        "n_repeat_words", "base_failed"
    ).first() == (10, False)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_empty_training_set_labels_every_line_as_content(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_line_model(
        derive_weak_line_labels(empty_df, empty_df.selectExpr("doc_id", "1 AS quality"))
    )
    assert apply_quality_rules(empty_df, model).count() == 0
    assert (
        apply_quality_rules(
            create_documents_df(spark, [generate_junk_text(1, 50)]), model
        )
        .first()
        .content_share
        == 1
    )


def test_base_counts_and_accuracy_on_sample_corpus(spark, sample_dir):
    result_df = quality_verdicts(spark, sample_dir)
    assert_base_counts(result_df, read_table(spark, sample_dir, "documents"))
    base_passed_df = result_df.filter("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert base_passed_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.97
