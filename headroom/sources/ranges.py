"""Range-partition a warehouse relation by row count to balance reads across JDBC connections.

Equal-width ranges are skewed by gaps in ids, bulk backfills and outlier dates. Instead, quantiles are estimated in the
warehouse by iteratively refining a histogram with a few plain SQL queries.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date, datetime
from itertools import accumulate, pairwise
from typing import Any, NamedTuple

# Runs a query in the warehouse and returns its rows.
QueryRunner = Callable[[str], Sequence[Sequence[Any]]]

# Each pass splits a quantile's bin into CELLS_PER_QUANTILE bins, until it holds at most TOLERANCE of one range's rows.
CELLS_PER_QUANTILE = 8
TOLERANCE = 0.2
MOST_HISTOGRAMS = 8


class _HistogramBin(NamedTuple):
    low: Any
    high: Any
    n_rows: int


def build_range_predicates(
    run_query: QueryRunner, relation: str, column: str, n_ranges: int
) -> list[str]:
    """Return up to ``n_ranges`` predicates on a numeric, date or timestamp column. Each row matches exactly one.

    Equal values fall in the same range, and nulls fall in the first.
    """
    bounds = [
        to_jdbc_literal(quantile)
        for quantile in _estimate_quantiles(run_query, relation, column, n_ranges)
    ]
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(bounds)
    ]
    return [
        f"({column} < {bounds[0]} OR {column} IS NULL)",
        *inner_predicates,
        f"{column} >= {bounds[-1]}",
    ]


def to_jdbc_literal(value: object) -> str:
    """Format a number, date or timestamp as a portable SQL literal using JDBC escape syntax."""
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ')}'}}"
    return f"{{d '{value}'}}" if isinstance(value, date) else str(value)


def _estimate_quantiles(
    run_query: QueryRunner, relation: str, column: str, n_ranges: int
) -> list:
    select_stats = (
        f"SELECT min({column}) AS low, max({column}) AS high, count({column}) AS n_rows"
    )
    bins = [_HistogramBin(*row) for row in run_query(f"{select_stats} FROM {relation}")]
    if not (rows_per_range := bins[0].n_rows / n_ranges):
        return []
    target_ranks = [rows_per_range * i for i in range(1, n_ranges)]
    for _ in range(MOST_HISTOGRAMS):
        end_ranks = list(accumulate(b.n_rows for b in bins))
        quantiles_per_bin = Counter(
            bins[bisect_right(end_ranks, rank)] for rank in target_ranks
        )
        coarse_bins = [
            b
            for b in quantiles_per_bin
            if b.n_rows > TOLERANCE * rows_per_range and b.low < b.high
        ]
        if not coarse_bins:
            break
        edges = sorted(
            {
                edge
                for b in coarse_bins
                for edge in _compute_bin_edges(
                    b, quantiles_per_bin[b] * CELLS_PER_QUANTILE
                )
            }
        )
        when_clauses = " ".join(
            f"WHEN {column} < {to_jdbc_literal(edge)} THEN {i}"
            for i, edge in enumerate(edges)
        )
        bin_filter = " OR ".join(
            f"{column} BETWEEN {to_jdbc_literal(b.low)} AND {to_jdbc_literal(b.high)}"
            for b in coarse_bins
        )
        binning_query = f"SELECT {column}, CASE {when_clauses} ELSE -1 END AS cell_no FROM {relation} WHERE {bin_filter}"
        refined_bins = (
            _HistogramBin(*row)
            for row in run_query(
                f"{select_stats} FROM ({binning_query}) numbered GROUP BY cell_no"
            )
        )
        bins = sorted([*set(bins).difference(coarse_bins), *refined_bins])

    start_ranks = [0, *accumulate(b.n_rows for b in bins[:-1])]
    nearest_indices = {
        min(range(len(bins)), key=lambda i: abs(start_ranks[i] - rank))
        for rank in target_ranks
    }
    return [bins[i].low for i in sorted(nearest_indices - {0})]


def _compute_bin_edges(parent_bin: _HistogramBin, n_bins: int) -> list:
    return [
        *(
            parent_bin.low + (parent_bin.high - parent_bin.low) * i // n_bins
            for i in range(n_bins)
        ),
        parent_bin.high,
    ]
