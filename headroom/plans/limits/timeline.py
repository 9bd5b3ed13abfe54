"""Convert limit changes to validity intervals. Both interval bounds are inclusive."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.functions.dates import OPEN_END_TIMESTAMP, ONE_MICROSECOND
from headroom.operators.joins import lookup_join
from headroom.operators.neighbours import (
    HistorySpec,
    with_lag_lead,
    resolve_timestamp_ties,
)
from headroom.operators.ranking import first_per_group
from headroom.plans.limits.history import (
    EFFECTIVE_LIMIT,
    LIMIT_TABLES,
    get_legacy_before_cutover,
    explode_instruments,
    get_primary_changes,
    unify_history,
)
from headroom.sources.catalog import Sources

AMOUNTS = ("max_amount_cents", "user_amount_cents", "potential_amount_cents")

_HISTORY_SPEC = HistorySpec(
    ["user_id"], "rev_timestamp", values=["rev_timestamp", "limit_cents"], tie="seq"
)

# A legacy row whose end is null or precedes its start never takes effect, but still closes the previous interval.
_IS_EFFECTIVE = "(origin = 'primary' OR end_timestamp >= rev_timestamp)"


def build_limit_timeline(sources: Sources, users: DataFrame | None = None) -> DataFrame:
    """Return the unified history as intervals, with ``limit_cents`` and ``previous_limit_cents``.

    A primary row is valid until just before the next row, so only the last row per timestamp is kept. A
    legacy row is valid until its own end or the next row's start, whichever is earlier.

    ``users`` (one row per user) restricts the result to those users; its other columns are passed through.
    """
    intervals = _build_effective_intervals(sources, _HISTORY_SPEC, users)
    base_columns = (
        "user_id",
        *_passthrough_columns(users),
        "origin",
        "seq",
        "rev_timestamp",
        "end_timestamp",
    )
    return intervals.select(
        *base_columns, "enabled", *AMOUNTS, "limit_cents", "previous_limit_cents"
    )


def to_scaled_intervals(timeline: DataFrame, primary_scale: int) -> DataFrame:
    """Project a timeline to the published interval schema, scaling primary-system amounts."""
    scaled_amounts = (
        f"{name} * IF(origin = 'primary', {primary_scale:d}, 1) AS {name}"
        for name in AMOUNTS
    )
    return timeline.selectExpr(
        "user_id", "rev_timestamp", "end_timestamp", "enabled", *scaled_amounts
    )


def build_instrument_limits(timeline: DataFrame, bank_users: DataFrame) -> DataFrame:
    """Return the intervals per instrument, with the limit in euros.

    A change applies to all of a user's instruments at the same timestamp, so the last instrument supersedes
    the others: their primary rows are dropped, and their legacy rows are valid only at that timestamp.
    """
    return (
        explode_instruments(timeline, bank_users)
        .filter("is_last_instrument OR origin = 'legacy'")
        .selectExpr(
            "user_id",
            "instrument_id",
            "seq",
            "rev_timestamp",
            "IF(is_last_instrument, end_timestamp, rev_timestamp) AS end_timestamp",
            "enabled",
            "limit_cents / 100 AS limit_amount",
        )
    )


def find_overdraft_openings(sources: Sources) -> DataFrame:
    """Return the start of the first enabled interval per user and instrument as ``creation_date``."""
    enabled_intervals = build_instrument_limits(
        build_limit_timeline(sources), sources["bank_users"]
    ).filter("enabled = 1")
    return enabled_intervals.groupBy("user_id", "instrument_id").agg(
        expr("min(rev_timestamp) AS creation_date")
    )


def build_booked_limits(sources: Sources, *extra_columns: str) -> DataFrame:
    """Return ``limit_cents`` as non-overlapping intervals from ``valid_from`` to ``valid_to``.

    A legacy interval may share a boundary timestamp with the next one; the later row takes precedence.
    ``extra_columns`` lists additional columns to select.
    """
    intervals = _build_effective_intervals(
        sources, replace(_HISTORY_SPEC, values=["rev_timestamp", "valid_from"])
    )
    valid_to = f"least(end_timestamp, next_valid_from - {ONE_MICROSECOND}) AS valid_to"
    return intervals.selectExpr(
        "user_id", "valid_from", valid_to, "limit_cents", *extra_columns
    ).filter("valid_from <= valid_to")


def get_end_of_day_limits(sources: Sources, day: date) -> DataFrame:
    """Return ``enabled`` and ``limit_cents`` for each user whose history covers the end of ``day``.

    A point-in-time lookup does not need intervals: only the latest row that has started by then can match.
    """
    end_of_day = f"TIMESTAMP_NTZ '{day} 23:59:59.999999'"
    started_changes = unify_history(sources).filter(
        f"rev_timestamp < {end_of_day} OR (rev_timestamp = {end_of_day} AND {_IS_EFFECTIVE})"
    )
    return (
        first_per_group(started_changes, ["user_id"], "rev_timestamp DESC, seq DESC")
        .filter(
            f"IF(origin = 'primary', {OPEN_END_TIMESTAMP}, end_timestamp) >= {end_of_day}"
        )
        .selectExpr("user_id", "enabled", f"{EFFECTIVE_LIMIT} AS limit_cents")
    )


def find_primary_increases(primary_changes: DataFrame) -> DataFrame:
    """Return the primary-system changes that increase the limit, with the old and new limits."""
    limits = _deduplicate_by_timestamp(primary_changes).selectExpr(
        "*", f"{EFFECTIVE_LIMIT} AS limit_cents"
    )
    return (
        with_lag_lead(limits, replace(_HISTORY_SPEC, values=["limit_cents"]))
        .filter("limit_cents > previous_limit_cents")
        .selectExpr(
            "user_id",
            "rev_timestamp AS increase_date",
            "previous_limit_cents AS old_limit_cents",
            "limit_cents AS new_limit_cents",
        )
    )


def _build_effective_intervals(
    sources: Sources, spec: HistorySpec, users: DataFrame | None = None
) -> DataFrame:
    """Return the rows that take effect, with their end timestamp and lag/lead values."""
    sources.require(*LIMIT_TABLES)
    primary_changes = get_primary_changes(sources["limit_history"])
    if users is not None:
        primary_changes = lookup_join(primary_changes, users, ["user_id"])
    effective_exprs = (
        f"IF({_IS_EFFECTIVE}, {EFFECTIVE_LIMIT}, NULL) AS limit_cents",
        f"IF({_IS_EFFECTIVE}, rev_timestamp, NULL) AS valid_from",
    )
    legacy_changes = resolve_timestamp_ties(
        get_legacy_before_cutover(
            sources, primary_changes, _passthrough_columns(users)
        ).selectExpr("*", *effective_exprs),
        spec,
    )
    changes = legacy_changes.unionByName(
        _deduplicate_by_timestamp(primary_changes).selectExpr("*", *effective_exprs),
        allowMissingColumns=True,
    )
    end_expr = f"""IF(origin = 'primary', coalesce(next_rev_timestamp - {ONE_MICROSECOND}, {OPEN_END_TIMESTAMP}),
                 least(end_timestamp, next_rev_timestamp))"""
    intervals = with_lag_lead(changes, spec).withColumn("end_timestamp", expr(end_expr))
    return intervals.filter(
        "limit_cents IS NOT NULL AND end_timestamp >= rev_timestamp"
    )


def _passthrough_columns(users: DataFrame | None) -> list[str]:
    return (
        []
        if users is None
        else [column for column in users.columns if column != "user_id"]
    )


def _deduplicate_by_timestamp(df: DataFrame) -> DataFrame:
    return first_per_group(df, ["user_id", "rev_timestamp"], "seq DESC")
