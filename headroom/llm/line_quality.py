"""Quality filtering: count-based heuristics reject the worst texts, and a line-level CRF scores the rest.

A word is a run of characters other than ASCII whitespace. Lines are split on ``\\n``, and blank lines are ignored.
"""

from __future__ import annotations

import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    octet_length,
    posexplode,
    split,
    struct,
    transform,
    xxhash64,
)

from headroom.llm.chain_crf import ChainCrf, fit_chain_crf
from headroom.llm.expressions import text_bytes
from headroom.llm.sampling import sample_per_class
from headroom.llm.tasks import (
    Columns,
    records_to_columns,
    to_list_array,
    flatten,
    with_arrow_columns,
)
from headroom.operators.joins import lookup_join
from headroom.sources.scratch import materialize

CONTENT, BOILERPLATE = 0, 1

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

SENTENCE_TERMINATORS = tuple(mark.encode() for mark in ".!?\"'”»…。！？।؟")
FEATURES = (
    "bias",
    "log_bytes",
    "is_short",
    "share_of_text",
    "is_longest",
    "is_first",
    "is_last",
    "ends_sentence",
    "seen_before",
    "punctuation_share",
    "digit_share",
    "capital_share",
    "symbols_per_word",
    "distinct_word_share",
    "stutter_share",
)

# DuckDB SQL equivalent of the base counts, used to cross-check the job on a second engine.
BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_id, place, string_agg(word, ' ') OVER five AS phrase FROM numbered
    WINDOW five AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
), repeated AS (
    SELECT row_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + step) AS n_covered FROM repeated, range(5) AS steps(step) GROUP BY row_id
), lined AS (
    SELECT *, list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts LEFT JOIN covered USING (row_id)
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       len(words) < 10 OR 100 * coalesce(n_covered, 0) > 20 * len(words) AS base_failed
FROM lined
"""

_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.punctuation + string.digits + string.ascii_uppercase).encode(),
    b"." * len(string.punctuation)
    + b"0" * len(string.digits)
    + b"A" * len(string.ascii_uppercase),
)


def apply_quality_rules(
    documents: DataFrame, model: ChainCrf, min_content_share: float = 0.4
) -> DataFrame:
    """Score each full ``text`` in a single pass without a shuffle, adding or replacing these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in `SYMBOLS`);
    - ``n_dup_lines``: lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text;
    - ``is_content``: for each line, whether Viterbi decoding labels it content rather than boilerplate;
    - ``content_share``: the fraction of line bytes labelled content;
    - ``base_failed``: the text has fewer than ten words, or more than 20% of them are repeated;
    - ``kept``: not ``base_failed``, and ``content_share`` is at least ``min_content_share``.

    A null or blank text has no words and a content share of 0, and is not kept. Decoding ties resolve to content.
    Even very long texts are decoded as a single sequence, in linear memory. Rows are scored independently, so
    duplicate rows are preserved and empty input gives empty output.
    """

    def score_batch(column: pa.Array) -> Columns:
        texts = column.to_pylist()
        lines = [_non_blank_lines(text) for text in texts]
        line_counts = np.array([len(doc_lines) for doc_lines in lines])
        is_content = model.viterbi(extract_line_features(lines), line_counts) == CONTENT
        sizes = np.array([len(line) for doc_lines in lines for line in doc_lines])
        text_indices = np.repeat(np.arange(len(texts)), line_counts)
        content_bytes, total_bytes = (
            np.bincount(text_indices, weights, len(texts))
            for weights in (sizes * is_content, sizes)
        )
        return {
            **records_to_columns(
                "n_words word_chars n_symbols n_dup_lines n_repeat_words",
                map(_compute_base_counts, texts, lines),
            ),
            "is_content": to_list_array(is_content, line_counts),
            "content_share": content_bytes / np.maximum(total_bytes, 1),
        }

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " is_content array<boolean>, content_share double"
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return with_arrow_columns(
        documents, [text_bytes()], score_batch, schema
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("content_share") >= min_content_share),
        }
    )


def derive_weak_line_labels(
    documents: DataFrame,
    labels: DataFrame,
    min_texts: int = 10,
    max_documents: int = 1500,
    max_bytes: int = 4 << 20,
) -> DataFrame:
    """Derive weak line labels for `fit_line_model` from document-level ``labels(doc_id, quality)``.

    A line is content if its document has quality 1, unless it occurs in at least ``min_texts`` distinct texts across
    the corpus. Texts are distinguished by their longest line, so a heavily duplicated article is not mistaken for
    boilerplate. At most ``max_documents`` texts totalling at most ``max_bytes`` are labelled per quality class.
    """
    binary_labels = labels.select("doc_id", (col("quality") == 1).alias("label"))
    sample = sample_per_class(documents, binary_labels, max_documents, max_bytes)
    lines = sample.select(
        xxhash64("label", "text").alias("example"),
        "label",
        posexplode(_non_blank_lines_column()).alias("place", "line"),
    )
    lines = materialize(lines.withColumn("line_hash", xxhash64("line")), "sample-lines")

    sizes_and_hashes = transform(
        split("text", "\n"), lambda line: array(octet_length(line), xxhash64(line))
    )
    corpus_lines = (
        documents.select(sizes_and_hashes.alias("lines"))
        .selectExpr(
            "array_max(lines)[1] AS longest",
            "transform(lines, line -> line[1]) AS hashes",
        )
        .selectExpr("longest", "explode_outer(hashes) AS line_hash")
    )
    doc_frequencies = (
        corpus_lines.join(
            broadcast(lines.select("line_hash")), "line_hash", "left_semi"
        )
        .groupBy("line_hash")
        .agg(count_distinct("longest").alias("n_texts"))
    )
    labelled_line = struct(
        "place",
        "line",
        (col("label") & (col("n_texts") < min_texts)).alias("is_content"),
    )
    sorted_lines = array_sort(collect_list(labelled_line))
    examples = (
        lookup_join(lines, doc_frequencies, ["line_hash"])
        .groupBy("example")
        .agg(sorted_lines.alias("it"))
    )
    return examples.selectExpr("it.line AS lines", "it.is_content")


def fit_line_model(
    examples: DataFrame, max_sequences: int = 4000, sequence_lines: int = 64
) -> ChainCrf:
    """Fit the line-labelling CRF on rows of ``lines`` and their ``is_content`` flags.

    Long examples are split into sequences of ``sequence_lines`` lines, and the features of at most ``max_sequences``
    sequences are collected to the driver. Rows with nulls or mismatched array lengths are ignored. With no examples,
    the model labels every line as content.
    """

    def featurize_batch(column: pa.Array) -> Columns:
        lines = column.to_pylist()
        return {
            "features": to_list_array(
                extract_line_features(lines).ravel(),
                [len(doc_lines) * len(FEATURES) for doc_lines in lines],
            )
        }

    valid_examples = examples.select("lines", "is_content").filter(
        "size(lines) > 0 AND size(lines) = size(is_content)"
        " AND lines = array_compact(lines) AND is_content = array_compact(is_content)"
    )
    featurized = with_arrow_columns(
        valid_examples,
        [col("lines").cast("array<binary>")],
        featurize_batch,
        "features array<double>",
    )
    starts = explode(expr(f"sequence(0, size(is_content) - 1, {sequence_lines})"))
    sequences = featurized.withColumn("start", starts).selectExpr(
        f"slice(features, start * {len(FEATURES)} + 1, {sequence_lines * len(FEATURES)}) AS features",
        f"transform(slice(is_content, start + 1, {sequence_lines}), it -> IF(it, {CONTENT}, {BOILERPLATE})) AS labels",
    )
    sample = (
        sequences.orderBy(xxhash64("features", "labels")).limit(max_sequences).toArrow()
    )
    (features, _), (labels, lengths) = flatten(sample["features"]), flatten(
        sample["labels"]
    )
    return fit_chain_crf(
        features.reshape(-1, len(FEATURES)), labels, lengths, n_labels=2
    )


def extract_line_features(texts: list[list[bytes]]) -> np.ndarray:
    """Return one row of `FEATURES` per line of each text, with values scaled to roughly [0, 1]."""
    rows = []
    for lines in texts:
        total_bytes = max(sum(map(len, lines)), 1)
        max_size = max(map(len, lines), default=0)
        seen = set()
        for position, line in enumerate(lines):
            words = line.split() or [line]
            char_classes = line.translate(_CHAR_CLASS_TABLE)
            size = max(len(line), 1)
            rows.append(
                (
                    1,
                    size.bit_length() / 10,
                    len(words) < MIN_WORDS,
                    size / total_bytes,
                    size == max_size,
                    position == 0,
                    position == len(lines) - 1,
                    words[-1].endswith(SENTENCE_TERMINATORS),
                    line in seen,
                    char_classes.count(b".") / size,
                    char_classes.count(b"0") / size,
                    char_classes.count(b"A") / size,
                    min(_count_symbols(line) / len(words), 1),
                    len(set(words)) / len(words),
                    sum(map(operator.eq, words, words[1:])) / len(words),
                )
            )
            seen.add(line)
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _non_blank_lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip()]


def _non_blank_lines_column() -> Column:
    return F.filter(split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _compute_base_counts(
    text: bytes, lines: list[bytes]
) -> tuple[int, int, int, int, int]:
    words = text.split()
    return (
        len(words),
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        _count_symbols(text),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_symbols(text: bytes) -> int:
    return len(text) - len(text.translate(None, SYMBOLS))


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())
