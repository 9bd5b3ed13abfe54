"""Utilities for half-open ranges within a single text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


def merged(ranges: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    merged_ranges: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1] = merged_ranges[-1][0], max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append((start, end))
    return merged_ranges


def slices_outside_ranges(
    items: Sequence, ranges: Sequence[tuple[int, int]]
) -> Iterator[Sequence]:
    """Yield the slices of ``items`` outside ``ranges``, which must be sorted and disjoint, as returned by `merged`."""
    boundaries = [0, *(boundary for span in ranges for boundary in span), len(items)]
    return (items[start:end] for start, end in zip(boundaries[::2], boundaries[1::2]))
