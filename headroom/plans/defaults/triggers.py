"""Default triggers: the events that put a borrower in default.

An event counts if it falls in the borrower's observation window: from the day their overdraft was first enabled
through the policy's cutoff. Triggers do not apply the window themselves. `compute_trigger_dates` applies it to
the union of their events, so the borrowers are joined once rather than once per trigger.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.config import Policy
from headroom.operators.joins import union_all
from headroom.plans.arrears.periods import build_arrears_periods
from headroom.plans.bureau.evidence import (
    find_double_evidence_days,
    find_worst_rating_days,
)
from headroom.plans.defaults.write_offs import (
    get_overdraft_bookings,
    find_written_off_loans,
)
from headroom.plans.dunning.actions import STAGES, get_stage_events
from headroom.sources.catalog import Sources

# Message template that notifies a user that their instalment loan has been cancelled.
CANCELLATION_TEMPLATE = (
    "TRANSACTION_BASED_INSTALMENT_LOAN_COLLECTION_PROCESS_ACTION_FOUR"
)


@dataclass(frozen=True)
class Trigger:
    """A trigger's events and the aggregations that derive its dates within a borrower's observation window.

    Attributes:
        events: One row per event, in the schema produced by `_to_events`.
        dates: Maps each date column to a SQL aggregate expression over the borrower's events and user columns.
    """

    events: DataFrame
    dates: Mapping[str, str]


def compute_trigger_dates(
    triggers: Sequence[Trigger], borrowers: DataFrame, policy: Policy, *aggs: str
) -> DataFrame:
    """Return the trigger date columns, plus any extra ``aggs``, for borrowers with at least one trigger date.

    Events are pre-aggregated to one row per user, signal and day before the join with borrowers. This limits
    skew: the rows that a pooled user (a hot key) sends to one task are bounded by the number of days.
    """
    date_exprs = {
        column: expr for trigger in triggers for column, expr in trigger.dates.items()
    }
    return (
        union_all(trigger.events for trigger in triggers)
        .filter(f"day <= DATE '{policy.cutoff}'")
        .groupBy("user_id", "signal", "day")
        .agg(F.expr("max(began) AS began"), F.expr("sum(amount) AS amount"))
        .join(borrowers, "user_id")
        .filter("began >= date(creation_date)")
        .groupBy("user_id")
        .agg(
            *(F.expr(f"{expr} AS {column}") for column, expr in date_exprs.items()),
            *map(F.expr, aggs),
        )
        .filter(f"coalesce({', '.join(date_exprs)}) IS NOT NULL")
    )


def build_dunning_trigger(sources: Sources) -> Trigger:
    """Build the trigger for the second reminder, downgrade and closure stages across all three dunning systems."""
    events = _to_events(get_stage_events(sources), signal="stage", day="date(created)")
    return Trigger(events, {stage: _first(stage) for stage in STAGES})


def build_write_off_trigger(sources: Sources, policy: Policy) -> Trigger:
    """Build the trigger for a loan's last write-off, or the last booking on a closed overdraft with a net loss."""
    loans = _to_events(
        find_written_off_loans(sources, policy),
        signal="'loan'",
        day="date(write_off_dt)",
    )
    bookings = _to_events(
        get_overdraft_bookings(sources["ledger_txn"]),
        signal="'booking'",
        amount="eur_value",
    )
    closed_filter = "FILTER (WHERE signal = 'booking' AND closed_at IS NOT NULL)"
    overdraft_date = (
        f"IF(sum(amount) {closed_filter} > 0, max(day) {closed_filter}, NULL)"
    )
    return Trigger(
        loans.union(bookings),
        {"write_off_date": f"least({_first('loan')}, {overdraft_date})"},
    )


def build_past_due_trigger(
    sources: Sources, policy: Policy, thresholds: Mapping[str, int] | None = None
) -> Trigger:
    """Build the trigger for the day an arrears period reaches the policy's threshold, or each of ``thresholds``.

    That day is computed from the period's start date, so periods do not need to be exploded into daily rows.
    """
    thresholds = thresholds or {"dpd_90_date": policy.dpd_threshold}
    stack_args = ", ".join(
        f"'{column}', began + {dpd - 1}" for column, dpd in thresholds.items()
    )
    breaches = (
        build_arrears_periods(sources["arrears"], policy)
        .selectExpr("*", f"stack({len(thresholds)}, {stack_args}) AS (threshold, day)")
        .filter("day BETWEEN first_day AND last_day")
    )
    return Trigger(
        _to_events(breaches, signal="threshold"),
        {column: _first(column) for column in thresholds},
    )


def build_insolvency_trigger(sources: Sources, policy: Policy) -> Trigger:
    """Build the trigger for insolvency cases whose origin date and respondent record are both in the window."""
    respondents = (
        sources["insolvency"]
        .selectExpr("origin_date", "inline(parties) AS (user_id, party_type, created)")
        .filter(
            f"party_type = 'RESPONDENT' AND date(created) <= DATE '{policy.cutoff}'"
        )
    )
    cases = _to_events(
        respondents,
        signal="'case'",
        day="date(origin_date)",
        began="date(least(origin_date, created))",
    )
    return Trigger(cases, {"insolvency_date": _first("case")})


def build_cancellation_trigger(sources: Sources, policy: Policy) -> Trigger:
    """Build the trigger for instalment loan cancellation notices sent to eligible users."""
    templates = sources["code_book"].filter(
        f"kind = 'template' AND code_name = '{CANCELLATION_TEMPLATE}'"
    )
    notices = (
        sources["collection_log"]
        .filter(f"feed = 'notice' AND created >= TIMESTAMP_NTZ '{policy.notices_from}'")
        .join(templates, "code_id", "left_semi")
    )
    date_expr = "min(day) FILTER (WHERE signal = 'notice' AND is_eligible)"
    return Trigger(
        _to_events(notices, signal="'notice'", day="date(created)"),
        {"notice_date": date_expr},
    )


def build_double_evidence_trigger(sources: Sources) -> Trigger:
    """Build the trigger for a bad score and a hard negative feature from bureau 1 on the same day."""
    return build_trigger_from_days(
        find_double_evidence_days(sources["bureau_log"]), "bureau1_date"
    )


def build_worst_rating_trigger(sources: Sources) -> Trigger:
    """Build the trigger for bureau 2's worst rating."""
    return build_trigger_from_days(
        find_worst_rating_days(sources["bureau_log"]), "bureau2_date"
    )


def build_trigger_from_days(event_days: DataFrame, column: str) -> Trigger:
    """Build a trigger from ``user_id`` and ``day`` rows that sets ``column`` to the earliest day in the window."""
    return Trigger(
        _to_events(event_days, signal=f"'{column}'"), {column: _first(column)}
    )


def _to_events(
    df: DataFrame, signal: str, day: str = "day", began: str = "", amount: str = "NULL"
) -> DataFrame:
    """Project ``df`` to the common event schema. For events with several dates, pass the earliest as ``began``."""
    return df.selectExpr(
        "user_id",
        f"{signal} AS signal",
        f"{day} AS day",
        f"{began or day} AS began",
        f"CAST({amount} AS DECIMAL(18,2)) AS amount",
    )


def _first(signal: str) -> str:
    return f"min(day) FILTER (WHERE signal = '{signal}')"
