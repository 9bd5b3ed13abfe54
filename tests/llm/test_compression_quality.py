"""The compression-based quality classifier generalizes to unseen texts and scores every input."""

from __future__ import annotations

import math
import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length

from headroom.llm.compression_quality import (
    _make_compressor,
    fit_quality_classifier,
    score_quality,
)
from headroom.llm.queries import quality_classifier, quality_scores, read_table
from headroom.llm.sampling import sample_per_class
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        generate_prose(seed, 150) if seed % 3 else generate_junk_text(seed, 150)
        for seed in range(120)
    ] + [None, ""]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(len(texts))] + [
        (1, 1),
        (2, None),
        (None, 0),
    ]
    return create_documents_df(spark, texts), spark.createDataFrame(
        labels, "doc_id long, quality int"
    )


def test_scores_unseen_and_edge_case_texts(spark, training):
    classifier = fit_quality_classifier(*training)
    texts = [
        generate_prose(500, 100),
        generate_prose(501, 100_000),
        generate_junk_text(502, 100),
        generate_junk_text(503, 100),
        None,
        "",
        "中\0",
        generate_prose(500, 100),
    ]
    rows = collect_by_id(
        score_quality(
            with_conflicting_columns(
                create_documents_df(spark, texts), "score", "predicted"
            ),
            classifier,
        )
    )
    assert [rows[doc_id].predicted for doc_id in range(4)] == [1, 1, 0, 0]
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert rows[4].score == rows[5].score and rows[0].score == rows[7].score
    assert score_quality(create_documents_df(spark, []), classifier).count() == 0


@pytest.mark.parametrize(
    "condition, predicted", [("false", 1), ("quality = 1", 1), ("quality = 0", 0)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(
    training, condition, predicted
):
    documents_df, labels_df = training
    scored_df = score_quality(
        documents_df, fit_quality_classifier(documents_df, labels_df.filter(condition))
    )
    assert scored_df.select("predicted").distinct().collect() == [(predicted,)]


def test_fits_with_one_example_per_class(training):
    documents_df, labels_df = training
    scores = fit_quality_classifier(
        documents_df, labels_df.filter("doc_id < 2")
    ).probabilities([b"", b"some text"])
    assert ((0 <= scores) & (scores <= 1)).all()


def test_sampling_respects_limits_and_is_independent_of_partitioning(training):
    documents_df = training[0]
    labels_df = training[1].withColumnRenamed("quality", "label")
    count_limited_df = sample_per_class(
        documents_df, labels_df, max_documents=10, max_bytes=10**6
    )
    assert dict(count_limited_df.groupBy("label").count().collect()) == {0: 10, 1: 10}
    assert sorted(count_limited_df.collect()) == sorted(
        sample_per_class(documents_df.repartition(3), labels_df, 10, 10**6).collect()
    )
    byte_limited_df = sample_per_class(
        documents_df, labels_df, max_documents=100, max_bytes=5000
    )
    assert all(
        3000 < size <= 5000
        for _, size in byte_limited_df.groupBy("label")
        .agg(F.sum(octet_length("text")))
        .collect()
    )


def test_held_out_labels_do_not_leak_into_training(training):
    documents_df, labels_df = training
    held_out_ids = [
        doc_id for doc_id in range(122) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    flipped_df = labels_df.withColumn(
        "quality", F.abs(col("quality") - col("doc_id").isin(held_out_ids).cast("int"))
    )
    for first, second in zip(
        quality_classifier(documents_df, labels_df).pairs,
        quality_classifier(documents_df, flipped_df).pairs,
    ):
        assert (
            first.dictionaries == second.dictionaries
            and (first.coefficients == second.coefficients).all()
        )


def test_held_out_recall_on_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    held_out_df = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    recall = dict(
        held_out_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recall[1] > 0.99 and recall[0] > 0.9


def test_score_matches_reference_and_threshold_is_inclusive(spark, training):
    classifier = fit_quality_classifier(*training)
    text = f"{generate_prose(7, 60)} {generate_junk_text(7, 20)}"
    log_odds = []
    for pair in classifier.pairs:
        bad_size, good_size = (
            len(_make_compressor(dictionary).compress(text.encode()))
            for dictionary in pair.dictionaries
        )
        log_odds.append(
            pair.coefficients
            @ [
                (bad_size - good_size) / (len(text) + 32),
                (bad_size + good_size) / (len(text) + 32),
                0,
                1,
            ]
        )
    score = score_quality(create_documents_df(spark, [text]), classifier).first().score
    assert score == pytest.approx(1 / (1 + math.exp(-sum(log_odds) / 2)))
    for threshold, predicted in ((score, 1), (math.nextafter(score, 2), 0)):
        assert (
            score_quality(create_documents_df(spark, [text]), classifier, threshold)
            .first()
            .predicted
            == predicted
        )
