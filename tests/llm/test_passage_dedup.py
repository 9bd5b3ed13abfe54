"""Tests that FM-index passage deduplication matches a brute-force, set-based reference."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from headroom.errors import InputError
from headroom.llm.passage_dedup import (
    FIRST_OCCURRENCES_SQL,
    PassageDedupConfig,
    deduplicate_passages,
)
from headroom.llm.passage_routing import plan_routes
from headroom.llm.queries import first_occurrence_digests, read_table
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def dedup_words_brute_force(
    texts: list[str | None], window_size: int = 20
) -> list[tuple[int, list[str]]]:
    """Return the word count and retained words of each text. Texts must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        words, removed = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        results.append(
            (
                len(words),
                [word for index, word in enumerate(words) if index not in removed],
            )
        )
    return results


def assert_equals_brute_force(
    spark, texts: list[str | None], config: PassageDedupConfig
) -> None:
    rows_by_id = collect_by_id(
        deduplicate_passages(create_documents_df(spark, texts).repartition(5), config)
    )
    for doc_id, (n_words, kept_words) in enumerate(
        dedup_words_brute_force(texts, config.min_words)
    ):
        row = rows_by_id[doc_id]
        assert (row.n_words, row.n_removed, row.kept_text) == (
            n_words,
            n_words - len(kept_words),
            " ".join(kept_words),
        )
        assert sum(span.end - span.start for span in row.spans) == row.n_removed


def test_query_matches_brute_force_and_reference_sql_on_sample(spark, sample_dir):
    documents = read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    rows_by_id = collect_by_id(first_occurrence_digests(spark, sample_dir))
    assert len(rows_by_id) == len(documents)
    for document, (n_words, kept_words) in zip(
        documents, dedup_words_brute_force([row.text for row in documents])
    ):
        digest = hashlib.sha256(" ".join(kept_words).encode()).hexdigest()
        assert rows_by_id[document.doc_id][1:4] == (
            n_words,
            n_words - len(kept_words),
            digest,
        )
    assert 50 < sum(row.n_removed > 0 for row in rows_by_id.values()) < 500
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        assert sorted(conn.sql(FIRST_OCCURRENCES_SQL).fetchall()) == sorted(
            rows_by_id.values()
        )


def test_window_boundaries_and_edge_case_texts(spark):
    words = generate_prose(1, 60).split()
    texts = [
        " ".join(words),
        "other " + "\t\n".join(words[5:24]) + " words",
        "other " + "\x0b\x0c\r ".join(words[30:50]) + " words",
        " ".join(words),
        " ".join(words).upper(),
        None,
        "",
        " \n ",
        "la " * 20,
        "na " * 21,
        "one two three " * 3000,
        generate_prose(2, 100_000) + " " + generate_prose(2, 700),
    ]
    assert [
        n_words - len(kept_words)
        for n_words, kept_words in dedup_words_brute_force(texts)
    ][:10] == [0, 0, 20, 0, 0, 0, 0, 0, 0, 20]
    assert_equals_brute_force(spark, texts, PassageDedupConfig())


@pytest.mark.parametrize("width", [1, 6])
def test_small_shards_and_heavy_salting_do_not_change_results(spark, width):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(60)]
    assert_equals_brute_force(
        spark, texts, PassageDedupConfig(min_words=width, shard_words=500, crowd=8)
    )


def test_skewed_passage_is_spread_across_salt_buckets(spark):
    texts = [
        f"{generate_prose(seed, 15)} {generate_prose(-1, 40)} {generate_prose(seed + 1000, 15)}"
        for seed in range(2, 402)
    ]
    keyed_texts_df = create_documents_df(spark, texts).selectExpr(
        "doc_id AS doc", "0L AS variant", "binary(text) AS text"
    )
    routes_df = plan_routes(keyed_texts_df, 20, crowd=16).selectExpr(
        "doc", "inline(routes)"
    )
    assert (
        routes_df.groupBy("home", "heat")
        .agg(count_distinct("doc").alias("texts"))
        .filter("texts > 32")
        .isEmpty()
    )
    assert_equals_brute_force(spark, texts, PassageDedupConfig(crowd=16))


def test_handles_duplicate_rows_duplicate_ids_null_ids_and_conflicting_columns(spark):
    text = generate_prose(1, 30)
    shared_prefix = generate_prose(2, 30)
    first, second = sorted(
        [f"{shared_prefix} a", f"{shared_prefix} b"],
        key=lambda x: zlib.crc32(x.encode()),
    )
    documents_df = create_documents_df(
        spark, [text, text, text, first, second], ids=[None, 7, 7, 9, 9]
    )
    conflicting_df = with_conflicting_columns(
        documents_df, "doc", "variant", "repeats", "spans", "_word", "a.b"
    )
    rows = deduplicate_passages(conflicting_df).collect()
    actual = sorted((row.doc_id or 0, row.n_removed, row.text) for row in rows)
    assert actual == [
        (0, 30, text),
        (7, 0, text),
        (7, 0, text),
        (9, 0, first),
        (9, 30, second),
    ]
    assert {
        row[name]
        for row in rows
        for name in ("doc", "variant", "repeats", "_word", "a.b")
    } == {"clash"}


def test_preserves_invalid_utf8_bytes(spark):
    # Synthetic text with deliberately invalid UTF-8.
    documents_df = spark.range(2).selectExpr(
        "id AS doc_id", "string(X'FF20C3206120') AS text"
    )
    deduplicated_df = deduplicate_passages(
        documents_df, PassageDedupConfig(min_words=2)
    ).orderBy("doc_id")
    assert [row[0] for row in deduplicated_df.select(F.hex("kept_text")).collect()] == [
        "FF20C32061",
        "",
    ]


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert deduplicate_passages(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(InputError):
        PassageDedupConfig(crowd=1)
