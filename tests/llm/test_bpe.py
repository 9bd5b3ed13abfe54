"""Test that BPE encoding by prefix dynamic programming matches tiktoken, including after incremental edits."""

from __future__ import annotations

import hashlib
import struct
import weakref

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat_ws, lit, repeat

from headroom.llm.bpe import Tokenizer, decode, encode, reencode
from headroom.llm.prefix_codec import PrefixCodec
from headroom.llm.queries import token_digests
from headroom.llm.vocabulary import SPLIT_PATTERN
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)

TEXTS = st.text(st.sampled_from(list("aelst' \n\t1.!é中😀\0\xa0\x1c")), max_size=40)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  we'll\n\n x",
    "<|endoftext|>",
    "中文😀 é\0",
    "a" * 20_000,
    "same",
    "same",
]


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def expected(ranks):
    return make_tiktoken_encoder(ranks)


@pytest.fixture(scope="module")
def codec(ranks):
    return PrefixCodec(ranks, SPLIT_PATTERN)


@settings(deadline=None, max_examples=300)
@given(text=TEXTS)
def test_encode_matches_tiktoken(codec, expected, text):
    assert codec.encode(text) == pack_token_ids(expected(text))


@settings(deadline=None, max_examples=60)
@given(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    text=st.text("ab", min_size=9),
)
def test_encode_supports_arbitrary_merge_ranks(tokens, text):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert PrefixCodec(ranks, SPLIT_PATTERN).encode(text) == pack_token_ids(
        make_tiktoken_encoder(ranks)(text)
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    encoder = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    ids_match = PrefixCodec(byte_ranks, kind).encode(all_chars) == pack_token_ids(
        encoder.encode_ordinary(all_chars)
    )
    assert (
        ids_match
    ), "the Unicode version of a library has changed: update LATER_ALPHANUMERICS"


def test_newly_assigned_unicode_letters_are_split_like_punctuation(codec, expected):
    text = "it\U000323b0's 1\U00011de02 \ua7ce't"
    assert codec.encode(text) == pack_token_ids(expected(text))


def test_prefix_table_contains_last_token_of_each_prefix(codec, expected):
    word = "unthinkablenesses"
    assert codec.table(word) == [
        expected(word[:end])[-1] for end in range(1, len(word) + 1)
    ]


@settings(deadline=None, max_examples=300)
@given(prefix=TEXTS, old=TEXTS, new=TEXTS, suffix=TEXTS)
def test_incremental_table_update_matches_full_recompute(
    codec, prefix, old, new, suffix
):
    before = prefix + old + suffix
    after = prefix + new + suffix
    assert codec.table(after, before, codec.table(before)) == codec.table(after)


def test_edit_recomputes_only_nearby_entries(codec):
    before = "one two threefold four five"
    sentinel_table = [
        token + 100_000 if not 7 <= i < 17 else token
        for i, token in enumerate(codec.table(before))
    ]
    table = codec.table("one two threescore four five", before, sentinel_table)
    assert table[:7] == sentinel_table[:7] and table[-10:] == sentinel_table[-10:]
    assert table[7:-10] == codec.table(" threescore")


def test_deleted_codec_frees_caches_immediately(ranks):
    codec = PrefixCodec(ranks, SPLIT_PATTERN)
    codec.encode("something to remember")
    codec_ref = weakref.ref(codec)
    del codec
    assert codec_ref() is None


def test_edge_case_rows_round_trip(spark, ranks, expected):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 50_000)]
    tokenizer = Tokenizer(ranks)
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts), "token_ids", "decoded"
    )
    rows = collect_by_id(decode(encode(documents_df, tokenizer), tokenizer))
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].token_ids == expected(text or "")
        assert rows[doc_id].decoded == (text or "").encode()
    assert encode(documents_df.limit(0), tokenizer).count() == 0


def test_reencode_after_append_matches_tiktoken(spark, ranks, expected):
    tokenizer = Tokenizer(ranks)
    encoded_df = encode(
        create_documents_df(spark, EDGE_CASE_TEXTS), tokenizer, ["last_tokens"]
    )
    rows = collect_by_id(
        reencode(encoded_df, concat_ws("", "text", lit("ness'll do")), tokenizer)
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert rows[doc_id].text == (text or "") + "ness'll do"
        assert rows[doc_id].token_ids == expected(rows[doc_id].text)


def test_invalid_utf8_is_replaced_without_error(spark, ranks):
    # The text deliberately contains an invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        encode(invalid_df, Tokenizer(ranks), ["decoded"]).select("decoded").first()[0]
        == "a\ufffdb".encode()
    )
    encoded_df = encode(invalid_df, Tokenizer(ranks), ["last_tokens"])
    assert (
        reencode(encoded_df, repeat("text", 2), Tokenizer(ranks)).first().text
        == "a\ufffdb" * 2
    )


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [[ranks[b"a"]], None, [-1], [10**6], [None]]
    rows = collect_by_id(
        decode(
            spark.createDataFrame(
                enumerate(id_lists), "doc_id long, token_ids array<int>"
            ),
            Tokenizer(ranks),
        )
    )
    assert [rows[doc_id].decoded for doc_id in range(5)] == [
        b"a",
        b"",
        None,
        None,
        None,
    ]


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir, expected):
    rows = collect_by_id(token_digests(spark, sample_dir))
    for document in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = expected(document["text"])
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (pack_token_ids(ids), document["text"].encode())
        )
        assert rows[document["doc_id"]][1:] == (len(ids), *digests)
