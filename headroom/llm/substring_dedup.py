"""Exact substring deduplication using a sharded sparse suffix array.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer position, which depends only on
its content, so equal windows have the same anchor offset. Adjacent windows usually share an anchor, and those that do
form a *segment*. Only the suffixes at anchors need sorting, about three per window length:

1. Anchors are keyed by a hash of the bytes that follow. An anchor with a unique key has no duplicate windows.
2. The remaining segments are sharded by key. Each shard sorts the suffixes that start at its anchors and the
   reversed prefixes that end there. Two windows are equal if both common prefixes are long enough to cover them.
3. Skewed keys are split beforehand by hashing more of the bytes around the anchor.

Hashes only select and partition candidates. Duplicates are always confirmed by comparing bytes.
Word-level matches are found in a second encoding of each text, its `word_codes`; the ``spelling`` column identifies
the encoding. Segments of both encodings share the same scans and shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from headroom.errors import InputError
from headroom.llm.deep_shallow import sort_suffixes
from headroom.llm.expressions import text_bytes, text_or_empty
from headroom.llm.grouping import left_join_annotations
from headroom.llm.ranges import merged, slices_outside_ranges
from headroom.llm.tasks import (
    Columns,
    records_to_columns,
    map_groups,
    map_batches,
    with_arrow_columns,
)
from headroom.llm.word_codes import CODE_BYTES, code_spans_to_byte_spans, word_codes
from headroom.operators.frames import unique_column_name
from headroom.operators.joins import bloom_prefilter, lookup_join, union_all
from headroom.sources.scratch import materialize, staged

# Segments with skewed keys are split into runs of this many windows, then into single windows if still skewed.
SKEW_SPLIT_SIZES = (16, 1)
WINDOWS_PER_BATCH = 1 << 20
MIN_WINDOW_BYTES = 24

# Encodings that convert a text into the bytes to search.
IN_BYTES, IN_CODES = 0, 1
_ENCODERS = {IN_BYTES: bytes, IN_CODES: word_codes}

_LOCATION_SCHEMA = "owner struct<doc_id: long, variant: long>, spelling int, start int"
_SEGMENT_SCHEMA = f"{_LOCATION_SCHEMA}, key long, lead int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Minimum duplicate length and partitioning settings. Partitioning does not affect the result.

    If ``min_words`` is set, duplicate sequences of that many words are also removed, regardless of byte length or
    whitespace. This roughly doubles the number of anchors.

    Each shard sorts about ``shard_segments`` segments. A key with more than ``crowd`` segments is split as skewed.
    """

    min_bytes: int = 400
    shard_segments: int = 10_000
    crowd: int = 10_000
    min_words: int | None = None

    def __post_init__(self) -> None:
        if self.min_bytes < MIN_WINDOW_BYTES:
            raise InputError(f"repeats must be at least {MIN_WINDOW_BYTES} bytes long")
        if (
            self.min_words is not None
            and self.min_words * CODE_BYTES < MIN_WINDOW_BYTES
        ):
            raise InputError(
                f"repeats must be at least {MIN_WINDOW_BYTES // CODE_BYTES} words long"
            )

    @property
    def widths(self) -> dict[int, int]:
        """The window width in bytes for each enabled encoding."""
        return {IN_BYTES: self.min_bytes} | (
            {IN_CODES: self.min_words * CODE_BYTES} if self.min_words else {}
        )


def remove_duplicate_substrings(
    documents: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every long substring that occurs more than once in ``documents(doc_id, text)``.

    All occurrences are removed, including overlapping ones and those within a single text. Matches never span texts
    and are computed on the original input. These columns are added or replaced:

    - ``spans``: the maximal removed spans, as half-open UTF-8 byte ranges;
    - ``byte_spans``: the same, excluding ranges that only match at the word level;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining bytes as a string, with partial characters dropped.

    Null texts are treated as empty. Every row counts as an occurrence regardless of id, so duplicate rows match each
    other. Memory is linear in text length, even for periodic texts. Other columns pass through regardless of their
    names, and empty input produces empty output.
    """
    texts = documents.select(_document_key().alias("owner"), text_bytes().alias("text"))
    spans = _find_repeated_spans(texts, search)
    join_key, *span_columns = (
        unique_column_name(name, documents) for name in spans.columns
    )
    annotated = left_join_annotations(
        documents.withColumn(join_key, _document_key()),
        spans.toDF(join_key, *span_columns),
        [join_key],
    )
    schema = f"spans {_SPANS_TYPE}, byte_spans {_SPANS_TYPE}, kept_bytes binary, kept_text string"
    return with_arrow_columns(
        annotated, [text_bytes(), *span_columns], _remove_spans, schema
    ).drop(join_key, *span_columns)


def _document_key() -> Column:
    """Build a composite key that identifies a text even when ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("variant"),
    )


def _find_repeated_spans(texts: DataFrame, search: SubstringDedupConfig) -> DataFrame:
    """Materialize one row per ``owner`` with duplicates, holding its possibly overlapping spans in each encoding."""
    candidates, periodic_spans = _find_candidate_segments(texts, search)
    candidate_texts = bloom_prefilter(texts, candidates, ["owner"]).join(
        candidates, "owner"
    )
    segments = map_batches(
        candidate_texts,
        partial(_extract_segments, search),
        f"{_SEGMENT_SCHEMA}, crowded boolean, bytes binary",
    )
    with staged(texts.sparkSession, segments, "segments") as segments:
        unskewed, duplicate_spans = _split_skewed_keys(segments, search)
        shard = pmod("key", lit(unskewed.count() // search.shard_segments + 1)).alias(
            "shard"
        )
        shards = unskewed.select(shard, "owner", "spelling", "start", "lead", "bytes")
        matches = map_groups(
            shards,
            ["shard", "spelling"],
            partial(_search_shard, search),
            f"{_LOCATION_SCHEMA}, end int",
        )
        span_aggs = (
            collect_set(when(col("spelling") == encoding, array("start", "end")))
            for encoding in _ENCODERS
        )
        by_document = (
            union_all([matches, periodic_spans, *duplicate_spans])
            .groupBy("owner")
            .agg(*span_aggs)
        )
        return materialize(by_document.toDF("owner", "in_bytes", "in_codes"), "spans")


def _find_candidate_segments(
    texts: DataFrame, search: SubstringDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Materialize each text's segments with non-unique keys (``wanted``) and the spans of its periodic regions."""
    metadata = map_batches(
        texts,
        partial(_compute_segment_metadata, search),
        f"{_SEGMENT_SCHEMA}, n_windows int, copies int",
    )
    with staged(texts.sparkSession, metadata, "anchors") as metadata:
        duplicate_keys = (
            metadata.groupBy("key")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        agg_expr = f"collect_set(struct(spelling, key, start, lead, n_windows, holders > {search.crowd} AS crowded))"
        candidates = (
            lookup_join(metadata, duplicate_keys, ["key"])
            .groupBy("owner")
            .agg(expr(agg_expr).alias("wanted"))
        )
        periodic_spans = _with_window_width(
            metadata.filter("copies > 1"), search
        ).selectExpr(
            "owner",
            "spelling",
            "start",
            "start + copies * n_windows + width - 1 AS end",
        )
        return materialize(candidates, "wanted"), materialize(
            periodic_spans, "periodic"
        )


def _with_window_width(segments: DataFrame, search: SubstringDedupConfig) -> DataFrame:
    return segments.withColumn(
        "width", lit(list(search.widths.values()))[col("spelling")]
    )


def _compute_segment_metadata(
    search: SubstringDedupConfig, texts: pa.RecordBatch
) -> Columns:
    contents = texts["text"].to_pylist()
    records = (
        (row, encoding, *segment)
        for encoding, width in search.widths.items()
        for row, text in enumerate(contents)
        for segment in _find_segments(_ENCODERS[encoding](text), width)
    )
    columns = records_to_columns(
        "row spelling key start lead n_windows copies", records
    )
    return {
        **columns,
        "owner": texts["owner"].take(pa.array(columns["row"], pa.int32())),
    }


def _find_segments(text: bytes, width: int) -> list[list[int]]:
    """Return each segment's key, start, anchor offset from the start (``lead``), window count and copy count.

    The key hashes a third of a window. A periodic region produces one identical segment per period, and these are
    counted as copies of the first.
    """
    segments = []
    previous = None
    key_bytes = width // 3
    for start, stop, anchor in _minimizer_runs(text, width, key_bytes):
        content = text[start : stop + width - 1]
        if content == previous:
            segments[-1][-1] += 1
        else:
            key = xxhash.xxh3_64_intdigest(text[anchor : anchor + key_bytes]) >> 1
            segments.append([key, start, anchor - start, stop - start, 1])
            previous = content
    return segments


def _minimizer_runs(
    text: bytes, width: int, key_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, stop, anchor)`` for each run of windows that share a minimizer.

    The minimizer is the leftmost position whose next eight bytes have the lowest hash. Only positions with at least
    ``key_bytes`` remaining in the window are candidates.
    """
    n_windows = len(text) - width + 1
    n_candidates = width - key_bytes + 1
    for batch_start in range(0, n_windows, WINDOWS_PER_BATCH):
        batch_stop = min(batch_start + WINDOWS_PER_BATCH, n_windows)
        positions = np.arange(
            batch_start, batch_stop + n_candidates - 1, dtype=np.uint64
        )
        ngrams = np.ndarray(
            len(positions), "<u8", text, offset=batch_start, strides=(1,)
        )
        minima = ngrams * _HASH_MULTIPLIER & ~_LOW_32_BITS_MASK | positions
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        starts = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
        bounds = [*(starts + batch_start).tolist(), batch_stop]
        yield from zip(
            bounds, bounds[1:], (minima[starts] & _LOW_32_BITS_MASK).tolist()
        )


def _extract_segments(search: SubstringDedupConfig, texts: pa.RecordBatch) -> Columns:
    candidates = texts["wanted"].flatten()
    contents = texts["text"].to_pylist()
    widths = search.widths
    rows = np.repeat(np.arange(len(texts)), texts["wanted"].value_lengths())
    encodings, starts, counts = (
        candidates.field(name).to_numpy() for name in ("spelling", "start", "n_windows")
    )
    to_encode = set(zip(rows.tolist(), encodings.tolist()))
    encoded = {
        (row, encoding): _ENCODERS[encoding](contents[row])
        for row, encoding in to_encode
    }
    # Sort by text position so that overlapping segments are adjacent and compress well.
    order = np.lexsort([starts, rows, encodings])
    locations = np.column_stack([rows, encodings, starts, starts + counts - 1])[
        order
    ].tolist()
    return {
        **{
            name: candidates.field(name).take(order)
            for name in ("spelling", "key", "start", "lead", "crowded")
        },
        "owner": texts["owner"].take(rows[order]),
        "bytes": [
            encoded[row, encoding][first : last + widths[encoding]]
            for row, encoding, first, last in locations
        ],
    }


def _split_skewed_keys(
    segments: DataFrame, search: SubstringDedupConfig
) -> tuple[DataFrame, list[DataFrame]]:
    """Return segments with no skewed keys, and the spans of skewed segments that have an exact duplicate.

    Identical segments match in full, so only one representative is needed. The distinct segments are split into
    shorter runs, whose windows share more bytes to build a key from. A single window is keyed by its full content.
    """
    unskewed, duplicate_spans = [], []
    for split_size in (*SKEW_SPLIT_SIZES, None):
        unskewed.append(segments.filter("NOT crowded"))
        skewed = segments.filter("crowded")
        if skewed.isEmpty():
            break
        aggregates = expr("count(*) AS twins"), expr("min(struct(owner, start)) AS at")
        content_keys = ["spelling", "bytes"]
        distinct_segments = materialize(
            skewed.groupBy(*content_keys, "lead").agg(*aggregates), "crowds"
        )
        duplicates = lookup_join(
            skewed,
            distinct_segments.filter("twins > 1").select(content_keys),
            content_keys,
        )
        duplicate_spans.append(
            duplicates.selectExpr(
                "owner", "spelling", "start", "start + length(bytes) AS end"
            )
        )
        if split_size:
            subsegments = _split_segments(
                _with_window_width(
                    distinct_segments.select("at.*", "lead", *content_keys), search
                ),
                split_size,
            )
            skew_flags = subsegments.groupBy("key").agg(
                expr(f"count(*) > {search.crowd} AS crowded")
            )
            segments = materialize(
                lookup_join(subsegments, skew_flags, ["key"]), "segments"
            )
    return union_all(unskewed), duplicate_spans


def _split_segments(segments: DataFrame, split_size: int) -> DataFrame:
    """Split segments where the anchor offset crosses a multiple of ``split_size``, so equal windows share a key."""
    with_min_offset = segments.withColumn(
        "least_lead", expr("lead - length(bytes) + width")
    )
    runs = with_min_offset.withColumn(
        "near",
        expr(
            f"explode(sequence(least_lead - least_lead % {split_size}, lead, {split_size}))"
        ),
    )
    return runs.withColumn(
        "far", expr(f"least(lead, near + {split_size - 1})")
    ).selectExpr(
        "owner",
        "spelling",
        f"xxhash64(near, substr(bytes, lead - near + 1, width - {split_size - 1})) AS key",
        "start + lead - far AS start",
        "substr(bytes, lead - far + 1, far - greatest(near, least_lead) + width) AS bytes",
        "far AS lead",
    )


def _search_shard(search: SubstringDedupConfig, shard: pa.Table) -> Columns:
    """Return the span covered by each segment's duplicate windows. All contain the anchor, so it is contiguous."""
    contents = shard["bytes"].to_pylist()
    offsets = shard["lead"].to_numpy()
    width = search.widths[shard["spelling"][0].as_py()]
    suffixes = _SuffixArray(
        [content[offset:] for content, offset in zip(contents, offsets.tolist())]
    )
    prefixes = _SuffixArray(
        [content[:offset][::-1] for content, offset in zip(contents, offsets.tolist())]
    )
    min_offsets = offsets - np.array([len(content) for content in contents]) + width
    farthest = np.full(len(shard), -1)
    nearest = np.full(len(shard), width)
    for offset in range(offsets.max() + 1):
        windows = np.flatnonzero((min_offsets <= offset) & (offset <= offsets))
        class_ids = prefixes.classes(windows, offset) * (
            len(shard) + 1
        ) + suffixes.classes(windows, width - offset)
        dense_ids = pa.array(class_ids).dictionary_encode().indices.to_numpy()
        duplicates = windows[np.bincount(dense_ids)[dense_ids] > 1]
        farthest[duplicates], nearest[duplicates] = offset, np.minimum(
            nearest[duplicates], offset
        )
    matched = np.flatnonzero(farthest >= 0)
    anchors = (shard["start"].to_numpy() + offsets)[matched]
    return {
        **{
            name: shard[name].combine_chunks().take(matched)
            for name in ("owner", "spelling")
        },
        "start": anchors - farthest[matched],
        "end": anchors - nearest[matched] + width,
    }


class _SuffixArray:
    """A suffix array, stored as suffix ranks and the longest common prefix (LCP) array."""

    def __init__(self, suffixes: list[bytes]) -> None:
        order, lcp = sort_suffixes(suffixes)
        self._ranks = np.argsort(order)
        self._common = np.array(lcp)

    def classes(self, indices: np.ndarray, depth: int) -> np.ndarray:
        """Return class ids for the given suffixes, equal if and only if their first ``depth`` bytes match."""
        return np.cumsum(self._common < depth)[self._ranks[indices]]


def _iter_span_lists(spans: pa.ListArray) -> Iterator[list[list[int]]]:
    """Yield each row's spans, or an empty list for a null row."""
    bounds = iter(spans.flatten().flatten().to_numpy().reshape(-1, 2).tolist())
    return (
        list(islice(bounds, count))
        for count in spans.value_lengths().fill_null(0).to_pylist()
    )


def _remove_spans(
    texts: pa.Array, in_bytes: pa.ListArray, in_codes: pa.ListArray
) -> Columns:
    results = []
    for text, byte_spans, code_spans in zip(
        texts.to_pylist(), _iter_span_lists(in_bytes), _iter_span_lists(in_codes)
    ):
        merged_byte_spans = merged(byte_spans)
        spans = merged(
            [
                *merged_byte_spans,
                *map(tuple, code_spans_to_byte_spans(text, code_spans)),
            ]
        )
        kept_bytes = b"".join(slices_outside_ranges(text, spans))
        results.append(
            (spans, merged_byte_spans, kept_bytes, kept_bytes.decode(errors="ignore"))
        )
    return records_to_columns("spans byte_spans kept_bytes kept_text", results)
