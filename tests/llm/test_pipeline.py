"""Tests that each pipeline stage removes the defects injected for it and leaves clean documents unchanged."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, cut_repeated_passages, run
from headroom.llm.bpe import Tokenizer, decode
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    create_documents_df,
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
)

CLEAN, JUNK = range(90), range(90, 120)
EXACT_COPY = 120
NEAR_COPY = 121
QUOTING = (122, 123)
PASSAGE = generate_prose(1000, 80)


def write_corpus(corpus_dir, documents_df) -> str:
    documents_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = documents_df.filter(f"doc_id < {JUNK.stop}").selectExpr(
        "doc_id", f"int(doc_id < {CLEAN.stop}) AS quality"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each stage."""
    texts = [generate_prose(doc_id, 150) for doc_id in CLEAN] + [
        generate_junk_text(doc_id, 150) for doc_id in JUNK
    ]
    texts += [
        texts[0],
        texts[1] + " Postscript.",
        *(f"{generate_prose(doc_id, 150)}{doc_id % 2}{PASSAGE}" for doc_id in QUOTING),
    ]
    edge_case_rows = [
        (None, generate_prose(200, 150), None, None, None),
        (200, None, None, None, None),
        (201, "", "north", "web", 0),
    ]
    documents_df = create_documents_df(spark, texts).union(
        spark.createDataFrame(edge_case_rows * 2, DOCUMENT_SCHEMA)
    )
    documents_df = with_conflicting_columns(
        documents_df,
        "score",
        "predicted",
        "spans",
        "topic",
        "n_tokens",
        "selected",
        "extra_5",
    )
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), documents_df)
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for name, stage in STAGES:
        stage(spark, stage_dfs[-1], corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{corpus_dir}/{name}"))
    return stage_dfs


def test_stages_preserve_input_columns(results):
    for df in results[1:-1]:
        assert df.dtypes == results[0].dtypes
        assert df.select(df.columns[5:]).distinct().collect() == [("clash",) * 7]


def test_filters_junk_then_removes_duplicates(results):
    filtered_ids, deduplicated_ids = (
        {row.doc_id for row in df.filter("doc_id < 200").collect()}
        for df in results[1:3]
    )
    assert filtered_ids == {*CLEAN, EXACT_COPY, NEAR_COPY, *QUOTING}
    assert deduplicated_ids == {*CLEAN, *QUOTING}


def test_removes_only_the_shared_passage(results):
    before = collect_by_id(results[2])
    after = collect_by_id(results[3])
    for doc_id in QUOTING:
        trimmed_row = after.pop(doc_id)
        assert trimmed_row.text == before.pop(doc_id).text.removesuffix(
            PASSAGE
        ) and trimmed_row.n_chars == len(trimmed_row.text)
    assert after == before


def test_removes_short_word_passages_of_at_least_51_words(spark):
    passage_50, passage_51 = (
        " ".join(f"{letter}{index}" for index in range(size))
        for letter, size in (("a", 50), ("b", 51))
    )
    texts = [
        f"one {passage_50} two",
        f"three {passage_50} four",
        f"five {passage_51} six",
        f"seven {passage_51}",
        passage_51,
    ]
    rows_by_id = collect_by_id(
        cut_repeated_passages(spark, create_documents_df(spark, texts), "")
    )
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == {
        0: texts[0],
        1: texts[1],
        2: "five  six",
        3: "seven ",
    }


def test_long_text_passes_all_stages_intact_without_n_chars_column(
    spark, tmp_path, ranks
):
    texts = [
        generate_prose(1, 60_000),
        *(generate_prose(doc_id, 100) for doc_id in range(2, 8)),
    ]
    documents_df = create_documents_df(spark, texts, ids=range(1, 8)).drop("n_chars")
    corpus_dir = write_corpus(tmp_path, documents_df)
    for name, stage in STAGES:
        result_df = stage(spark, documents_df, corpus_dir)
        if name == "bpe_encoding":
            result_df = decode(result_df, Tokenizer(ranks)).selectExpr(
                "string(decoded) AS text"
            )
        output_texts = {row.text for row in result_df.collect()}
        assert (
            output_texts <= set(texts)
            if name == "source_mixing"
            else output_texts == set(texts)
        )


def test_encodes_exactly_the_sampled_documents(results, ranks):
    sample = collect_by_id(results[4])
    assert 0.4 < len(sample) / results[3].count() < 0.8
    decoded = {
        doc_id: row.decoded.decode()
        for doc_id, row in collect_by_id(decode(results[5], Tokenizer(ranks))).items()
    }
    assert decoded == {doc_id: row.text or "" for doc_id, row in sample.items()}


def test_empty_corpus_passes_all_stages(spark, tmp_path):
    assert (
        run(spark, write_corpus(tmp_path, create_documents_df(spark, []))).count() == 0
    )
