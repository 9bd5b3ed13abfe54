"""Exact deduplication of repeated passages, using one FM-index per shard.

1. `headroom.llm.passage_routing` extracts candidate passages and routes identical windows to the same shard.
2. Each shard indexes its passages in corpus order and queries the index with them. A window is a duplicate if its
   matching statistic against the earlier passages is at least the window length.
3. Hot keys are salted across several buckets (``heat``). First occurrences within each bucket are repartitioned by a
   hash of the full window and searched again, with fewer buckets each round, until only one bucket remains.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, expr, lit, pmod, xxhash64

from headroom.errors import InputError
from headroom.llm.expressions import id_or_surrogate_key, text_bytes, text_or_empty
from headroom.llm.fm_index import SEPARATOR, FmIndex
from headroom.llm.grouping import left_join_annotations
from headroom.llm.passage_routing import (
    DOCUMENT_KEY_COLUMNS,
    extract_passages,
    plan_routes,
)
from headroom.llm.ranges import merged, slices_outside_ranges
from headroom.llm.tasks import (
    Columns,
    records_to_columns,
    to_list_array,
    map_groups,
    with_arrow_columns,
)
from headroom.operators.frames import unique_column_name
from headroom.operators.joins import union_all
from headroom.sources.scratch import materialize

# DuckDB reference query that computes each document's deduplicated text under the default settings.
FIRST_OCCURRENCES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, if(count(*) OVER ahead = 20, string_agg(word, ' ') OVER ahead, NULL) AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), kept AS (
    SELECT * FROM judged QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
), remains AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - ifnull(n_kept, 0) AS n_removed,
       sha256(ifnull(rest, '')) AS kept_sha256, ifnull(rest, '') AS text
FROM split LEFT JOIN remains USING (doc_id)
"""

# Each row is a duplicate word interval or, if ``end`` is null, a window's first occurrence within its salt bucket.
_MATCH_SCHEMA = "doc long, variant long, start int, end int, n_heats long, heat long, passage binary"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Minimum duplicate length in words, plus partitioning settings that do not affect the result.

    Each index holds about ``shard_words`` words. Keys shared by more than ``crowd`` segments are salted.
    """

    min_words: int = 20
    shard_words: int = 400_000
    crowd: int = 256

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.shard_words < 1 or self.crowd < 2:
            raise InputError(
                "min_words and shard_words must be at least 1, and crowd at least 2"
            )


def deduplicate_passages(
    documents: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove repeated passages of at least ``config.min_words`` words from ``documents(doc_id, text)``.

    The first occurrence is kept, ordered by id and then by start position. Occurrences within a text may overlap.
    Words are split on ASCII whitespace and compared byte for byte. Matches never span documents and are evaluated
    against the original input. The following columns are added or replaced:

    - ``n_words`` and ``n_removed``;
    - ``spans``: the maximal removed spans, as half-open word ranges;
    - ``kept_text``: the remaining words, joined by single spaces.

    Null or blank texts have no words. Rows with the same id and text count as one document and get the same result.
    Different texts with the same id are ordered by CRC-32, and null ids sort last. Texts of any length are searched
    in full, in bounded-length passages, using memory linear in the text length. Other columns pass through regardless
    of their names, and empty input produces empty output.
    """
    texts = documents.select(*_document_key_columns(), text_bytes()).toDF(
        *DOCUMENT_KEY_COLUMNS, "text"
    )
    repeats = _find_repeated_intervals(texts, config).groupBy(*DOCUMENT_KEY_COLUMNS)
    repeats = materialize(
        repeats.agg(expr("sort_array(collect_list(struct(start, end))) AS repeats")),
        "repeats",
    )

    *join_keys, repeats_column = (
        unique_column_name(name, documents) for name in repeats.columns
    )
    annotated = left_join_annotations(
        documents.withColumns(dict(zip(join_keys, _document_key_columns()))),
        repeats.toDF(*join_keys, repeats_column),
        join_keys,
    )
    schema = "n_words long, n_removed long, spans array<struct<start: int, end: int>>, kept_text binary"
    deduplicated = with_arrow_columns(
        annotated, [text_bytes(), repeats_column], _remove_intervals, schema
    ).drop(*join_keys, repeats_column)
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))


def _document_key_columns() -> list[Column]:
    return [id_or_surrogate_key("doc_id", text_or_empty()), crc32(text_bytes())]


def _find_repeated_intervals(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return the word intervals ``[start, end)`` that duplicate earlier text. Intervals may overlap."""
    width = config.min_words
    routes = plan_routes(texts, width, config.crowd)
    n_words = (
        routes.selectExpr("inline(routes)")
        .selectExpr(f"coalesce(sum(n_windows + {width}), 0)")
        .first()[0]
    )
    passages = extract_passages(texts, routes, width)
    intervals = []
    while True:
        matches = materialize(_search_shards(passages, n_words, config), "findings")
        intervals.append(
            matches.filter("end IS NOT NULL").select(
                *DOCUMENT_KEY_COLUMNS, "start", "end"
            )
        )
        passages = matches.filter("end IS NULL").withColumns(
            {
                "home": xxhash64("passage"),
                "n_heats": expr(f"(n_heats - 1) DIV {config.crowd} + 1"),
                "heat": expr(f"heat DIV {config.crowd}"),
            }
        )
        if not (n_words := passages.count() * (width + 1)):
            return union_all(intervals)


def _search_shards(
    passages: DataFrame, n_words: int, config: PassageDedupConfig
) -> DataFrame:
    n_shards = max(
        n_words // config.shard_words + 1,
        passages.sparkSession.sparkContext.defaultParallelism,
    )
    shard = pmod(xxhash64("home", "heat"), lit(n_shards)).cast("int").alias("shard")
    sharded = passages.select(
        shard, *DOCUMENT_KEY_COLUMNS, "start", "n_heats", "heat", "passage"
    )
    return map_groups(
        sharded,
        ["shard"],
        partial(_search_shard, config.min_words),
        _MATCH_SCHEMA,
        n_shards,
    )


def _search_shard(width: int, shard: pa.Table) -> Columns:
    sort_keys = np.column_stack(
        [shard[name] for name in (*DOCUMENT_KEY_COLUMNS, "start")]
    )
    passages = (
        shard.take(np.unique(sort_keys, axis=0, return_index=True)[1])
        .combine_chunks()
        .to_batches()[0]
    )
    words = pc.split_pattern(passages["passage"], b" ")
    lengths = words.value_lengths().to_numpy()
    words = words.flatten()
    word_ids = np.insert(
        words.dictionary_encode().indices.to_numpy() + 1, np.cumsum(lengths), SEPARATOR
    )

    is_duplicate = FmIndex(word_ids).earlier_matches(word_ids) >= width

    ends = np.flatnonzero(word_ids == SEPARATOR)
    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    last_candidate_start = np.where(
        passages["n_heats"].to_numpy() > 1, ends - width, -1
    )
    candidate_starts = np.flatnonzero(
        ~is_duplicate
        & (np.arange(len(word_ids)) <= np.repeat(last_candidate_start, lengths + 1))
    )

    offsets = np.append(run_starts, candidate_starts)
    rows = ends.searchsorted(offsets)
    is_run = np.arange(len(offsets)) < len(run_starts)
    starts = passages["start"].to_numpy()[rows] + offsets - (ends - lengths)[rows]
    window_words = words.take(
        ((offsets - rows)[~is_run, None] + np.arange(width)).ravel()
    )
    return {
        **{
            name: passages[name].take(rows)
            for name in (*DOCUMENT_KEY_COLUMNS, "n_heats", "heat")
        },
        "start": starts,
        "end": pa.array(
            starts
            + np.pad(run_stops - run_starts, (0, len(candidate_starts)))
            + width
            - 1,
            mask=~is_run,
        ),
        "passage": pc.binary_join(to_list_array(window_words, width * ~is_run), b" "),
    }


def _remove_intervals(texts: pa.Array, intervals: pa.ListArray) -> Columns:
    results = []
    for text, repeats in zip(texts.to_pylist(), intervals.to_pylist()):
        words = text.split()
        spans = merged((repeat["start"], repeat["end"]) for repeat in repeats or ())
        kept_words = list(chain.from_iterable(slices_outside_ranges(words, spans)))
        results.append(
            (len(words), len(words) - len(kept_words), spans, b" ".join(kept_words))
        )
    return records_to_columns("n_words n_removed spans kept_text", results)
