"""Partitioning of corpus passages so that identical word windows are co-located in the same index.

Each window is keyed by its *minimizer*: the lowest hash among its word n-grams, which depends only on its content.
Adjacent windows usually share a minimizer, and those that do form a *segment*. Segments with a unique key cannot be
duplicates, so their text is never shuffled. Segments that share a key get the same routing key (``home``), derived
from the text block containing one of them. The segments of a copied text therefore share routing keys and are
shuffled as long passages rather than as overlapping fragments.

Hot keys are salted across several buckets (``heat``), each routed separately. Hashes only determine co-location, so
collisions cost time but do not affect the result.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from headroom.llm.tasks import Columns, to_list_array, map_batches
from headroom.operators.joins import bloom_prefilter
from headroom.sources.scratch import materialize, staged

# Columns that identify a document and define its sort order.
DOCUMENT_KEY_COLUMNS = ["doc", "variant"]

# Together with the number of segments per salt bucket, this bounds the data sent to one routing key.
BLOCK_WORDS = 256

_SEGMENT_SCHEMA = "doc long, variant long, start int, n_windows int, key long"
_ROUTES_SCHEMA = "doc long, variant long, routes array<struct<start int, n_windows int, home long, n_heats long, heat long>>"
_PASSAGE_SCHEMA = "doc long, variant long, start int, home long, n_heats long, heat long, passage binary"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def plan_routes(texts: DataFrame, width: int, crowd: int) -> DataFrame:
    """Return the ``routes`` (candidate passages and their destinations) of each text that may share a window.

    A route covers ``n_windows`` windows from word offset ``start``. It has a routing key (``home``) and a salt bucket
    (``heat``, out of ``n_heats``). Each bucket holds at most about ``crowd`` segments per key.
    """
    spark = texts.sparkSession
    block_hash = f"xxhash64(doc, variant, start DIV {BLOCK_WORDS})"
    with staged(
        spark,
        map_batches(texts, partial(_find_segments, width), _SEGMENT_SCHEMA),
        "segments",
    ) as segments:
        key_stats = segments.groupBy("key").agg(
            F.count("*").alias("holders"), expr(f"min({block_hash}) AS home")
        )
        # Round up to a power of two so keys of similar frequency get the same bucket count and passages stay intact.
        n_buckets_expr = (
            f"shiftleft(1L, int(ceil(log2(ceil(holders / {crowd}))))) AS n_heats"
        )
        with staged(
            spark,
            key_stats.filter("holders > 1").selectExpr("key", "home", n_buckets_expr),
            "keys",
        ) as shared_keys:
            route_expr = f"struct(start, n_windows, home, n_heats, pmod({block_hash}, n_heats) AS heat)"
            by_document = segments.join(shared_keys, "key").groupBy(
                *DOCUMENT_KEY_COLUMNS
            )
            segment_routes = by_document.agg(
                expr(f"sort_array(collect_set({route_expr})) AS stops")
            )
            return materialize(
                map_batches(segment_routes, _merge_adjacent_segments, _ROUTES_SCHEMA),
                "routes",
            )


def extract_passages(texts: DataFrame, routes: DataFrame, width: int) -> DataFrame:
    """Return each route with its space-joined ``passage``. Texts without routes are prefiltered before the shuffle."""
    routed = bloom_prefilter(texts, routes, DOCUMENT_KEY_COLUMNS).join(
        routes, DOCUMENT_KEY_COLUMNS
    )
    return map_batches(routed, partial(_extract_passage_batch, width), _PASSAGE_SCHEMA)


def _find_segments(width: int, texts: pa.RecordBatch) -> Columns:
    """Find the segments of all texts in a batch in one vectorized pass over their concatenated words."""
    words = [text.split() for text in texts["text"].to_pylist()]
    lengths = np.array([len(doc_words) for doc_words in words])
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain(*words, [b""] * width)), np.uint64
    )
    ngram_hashes, minimizer_positions = _find_minimizers(hashes, width)

    ends = np.cumsum(lengths)
    rows = np.repeat(np.arange(len(words)), lengths)
    windows = np.flatnonzero(np.arange(len(rows)) + width <= ends[rows])
    segment_offsets = np.flatnonzero(np.diff(minimizer_positions[windows], prepend=-1))
    starts = windows[segment_offsets]
    return {
        **{name: texts[name].to_numpy()[rows[starts]] for name in DOCUMENT_KEY_COLUMNS},
        "start": starts - (ends - lengths)[rows[starts]],
        "n_windows": np.diff(segment_offsets, append=len(windows)),
        "key": ngram_hashes[minimizer_positions[starts]].view(np.int64),
    }


def _find_minimizers(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word n-gram hashes (n is about ``width / 3``) and the position of each window's leftmost minimizer."""
    ngram_size = width // 3 + 1
    ngram_hashes = hashes * _HASH_MULTIPLIER
    for offset in range(1, ngram_size):
        ngram_hashes = (ngram_hashes[:-1] + hashes[offset:]) * _HASH_MULTIPLIER
    minima = ngram_hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    covered = 1
    ngrams_per_window = width - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return ngram_hashes, (minima & _LOW_32_BITS_MASK).astype(np.int64)


def _merge_adjacent_segments(texts: pa.RecordBatch) -> Columns:
    """Merge adjacent segments in each text's sorted ``stops`` array if they share a block and a destination."""
    segments = texts["stops"].flatten()
    rows = np.repeat(np.arange(len(texts)), texts["stops"].value_lengths())
    starts, counts, routing_keys, n_buckets, buckets = (
        field.to_numpy() for field in segments.flatten()
    )
    merge_keys = np.column_stack([rows, starts // BLOCK_WORDS, routing_keys, n_buckets])
    extends_previous = (starts[1:] == (starts + counts)[:-1]) & (
        merge_keys[1:] == merge_keys[:-1]
    ).all(axis=1)
    route_offsets = np.flatnonzero(np.append(True, ~extends_previous))
    n_windows = np.add.reduceat(counts, route_offsets, dtype=np.int32)
    fields = [
        starts[route_offsets],
        n_windows,
        routing_keys[route_offsets],
        n_buckets[route_offsets],
        buckets[route_offsets],
    ]
    routes = pa.StructArray.from_arrays(fields, [field.name for field in segments.type])
    return {
        **{name: texts[name] for name in DOCUMENT_KEY_COLUMNS},
        "routes": to_list_array(routes, np.bincount(rows[route_offsets])),
    }


def _extract_passage_batch(width: int, texts: pa.RecordBatch) -> Columns:
    _, unique_indices = np.unique(
        np.column_stack([texts[name] for name in DOCUMENT_KEY_COLUMNS]),
        axis=0,
        return_index=True,
    )
    texts = texts.take(unique_indices)
    routes = texts["routes"].flatten()
    rows = texts["routes"].value_parent_indices()
    words = [text.split() for text in texts["text"].to_pylist()]
    spans = zip(
        rows.to_pylist(),
        routes.field("start").to_pylist(),
        routes.field("n_windows").to_pylist(),
    )
    return {
        **{name: texts[name].take(rows) for name in DOCUMENT_KEY_COLUMNS},
        **{name: routes.field(name) for name in ("start", "home", "n_heats", "heat")},
        "passage": [
            b" ".join(words[row][start : start + count + width - 1])
            for row, start, count in spans
        ],
    }
