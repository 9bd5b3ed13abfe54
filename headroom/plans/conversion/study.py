"""Build the modelling dataset from defaults: reference dates, limits, exposures and conversion factors."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.config import Policy
from headroom.functions.credit import conversion_factor
from headroom.functions.dates import OPEN_END_TIMESTAMP
from headroom.operators.joins import lookup_join, union_all
from headroom.operators.ranking import first_per_group, with_row_number
from headroom.plans.defaults.snapshot import DEFAULT_TABLES, materialize_defaults
from headroom.plans.limits.timeline import build_limit_timeline
from headroom.plans.positions.daily import BALANCE_CENTS
from headroom.plans.positions.lookup import PositionLookup, open_lookup
from headroom.plans.repayment.agreements import (
    LOAN_BACKED_PLANS,
    PLAIN_OVERDRAFT,
    PLANS,
    get_plan_loans,
    get_plan_records,
    tag_products,
)
from headroom.plans.repayment.balances import join_revision_debts, build_revision_spans
from headroom.plans.repayment.tracker import filter_valid_rows, parse_tracker
from headroom.sources.catalog import Sources
from headroom.sources.scratch import materialize

CONVERSION_TABLES = (*DEFAULT_TABLES, "daily_overdraft", "plan_tracker")

_DEFAULT_EVENT_COLUMNS = ("user_id", "default_date", "default_reason")

# If the plan was created after the default, the product held at default is a plain overdraft.
_PRODUCT_AT_DEFAULT = f"IF(rp_creation_date > default_date OR product IS NULL, '{PLAIN_OVERDRAFT}', product)"

# The overdraft is frozen once a plan starts, so the reference date must not be later than the plan's start.
_OBSERVED_BEFORE_PLAN = (
    f"reference_date <= coalesce(rp_creation_date, {OPEN_END_TIMESTAMP})"
)

# Sort order for deduplicating plan and limit combinations to one row per user; the first row is kept.
_DEDUP_ORDER = "is_preferred DESC, rp_creation_date DESC NULLS FIRST, rev_timestamp DESC, product, limit_cents DESC"

# The leading keys of the same sort order, with the plan's creation time truncated to the day.
_DEDUP_ORDER_BY_DAY = "struct(NOT is_preferred, -unix_date(date(rp_creation_date)))"


class ConversionStudy:
    """The conversion study pipeline for one set of defaults. Amounts stay in integer cents until the output.

    All inputs are filtered to the defaulted users, and the daily snapshots to three days per user, before
    any sort or aggregation.

    Args:
        sources: The source tables.
        defaults: A materialized DataFrame with one row per defaulted user, ``default_date`` and ``default_reason``.
        tracker: The published manual repayment plans.
        policy: The look-back period, the near-limit share and the calendar.
        by_user: A directory for storing the positions bucketed by user, to avoid shuffling the snapshots.
    """

    def __init__(
        self,
        sources: Sources,
        defaults: DataFrame,
        tracker: DataFrame,
        policy: Policy,
        by_user: str | None = None,
    ) -> None:
        self.sources = sources
        self.defaults = defaults.selectExpr(*_DEFAULT_EVENT_COLUMNS)
        self.tracker = tracker
        self.policy = policy
        self.by_user = by_user

    @classmethod
    def from_sources(
        cls, sources: Sources, policy: Policy, by_user: str | None = None
    ) -> ConversionStudy:
        """Create a study that derives defaults and manual plans from the source tables without publishing them."""
        sources.require(*CONVERSION_TABLES)
        tracker = filter_valid_rows(parse_tracker(sources["plan_tracker"]))
        return cls(
            sources, materialize_defaults(sources, policy), tracker, policy, by_user
        )

    @cached_property
    def positions(self) -> PositionLookup:
        """The lookup for daily balances and reported limits."""
        return open_lookup(self.sources, self.by_user)

    @cached_property
    def timeline(self) -> DataFrame:
        """The limit intervals of the defaulted users, with their default date and reason."""
        timeline = build_limit_timeline(self.sources, self.defaults).selectExpr(
            *_DEFAULT_EVENT_COLUMNS,
            "rev_timestamp",
            "end_timestamp",
            "enabled",
            "limit_cents",
            "previous_limit_cents",
        )
        return materialize(timeline, "timeline")

    @cached_property
    def references(self) -> DataFrame:
        """One row per defaulted user who has an enabled interval, with their ``reference_date``.

        The reference date is the latest of the look-back start, the first enabled limit and the last
        increase, so that the observed limit is the one on which the user later defaulted.
        """
        enabled_users = find_reference_candidates(self.timeline, self.policy).filter(
            "creation_date IS NOT NULL"
        )
        reference_date = (
            "greatest(lookback_start, creation_date, increase_date) AS reference_date"
        )
        return materialize(
            enabled_users.selectExpr(*_DEFAULT_EVENT_COLUMNS, reference_date),
            "references",
        )

    @cached_property
    def observations(self) -> DataFrame:
        """The `references`, enriched with each user's amounts at the reference date and at default, and overrides.

        The sources are unioned and aggregated by user, which takes one shuffle instead of one join per source.
        """
        dates_expr = "explode(array_distinct(array(date(reference_date), default_date, default_date - 1)))"
        lookup_keys = self.references.selectExpr("*", f"{dates_expr} AS position_date")
        plan_spans = build_revision_spans(get_plan_loans(self.sources), self.policy)
        overrides = self.sources["bank_users"].filter(
            "is_excluded OR preferred_limit IS NOT NULL"
        )
        inputs = [
            self.references,
            self.positions.on(lookup_keys).selectExpr(
                "*", f"{BALANCE_CENTS} AS balance"
            ),
            join_revision_debts(plan_spans, self.references, "default_date").select(
                "user_id", "debt"
            ),
            overrides.select("user_id", "is_excluded", "preferred_limit"),
        ]
        at_reference = "FILTER (WHERE position_date = date(reference_date) AND od_enabled_flag = 1)"
        at_default = "FILTER (WHERE position_date IN (default_date, default_date - 1) AND balance IS NOT NULL)"
        agg_exprs = (
            *(f"max({name}) AS {name}" for name in self.references.columns[1:]),
            f"coalesce(max(max_amount_cents) {at_reference}, 0) AS reported_limit_cents",
            f"coalesce(max(balance) {at_reference}, 0) AS balance_cents",
            f"coalesce(max_by(balance, position_date) {at_default}, 0) AS overdraft_debt_cents",
            "coalesce(bigint(sum(debt) * 100), 0) AS plan_debt_cents",
            "bigint(max(preferred_limit) * 100) AS preferred_cents",
            "bool_or(is_excluded) IS TRUE AS is_excluded",
        )
        return (
            union_all(inputs)
            .groupBy("user_id")
            .agg(*map(expr, agg_exprs))
            .filter("reference_date IS NOT NULL")
        )

    @cached_property
    def limits(self) -> DataFrame:
        """The `observations`, joined to each limit interval that covers the reference date.

        A limit of 0 in the history falls back to the limit reported in that day's snapshot.
        """
        intervals = self.timeline.selectExpr(
            "user_id", "rev_timestamp", "end_timestamp", "limit_cents"
        )
        limit_expr = "IF(limit_cents = 0, reported_limit_cents, limit_cents)"
        return (
            lookup_join(intervals, self.observations, ["user_id"])
            .filter("reference_date BETWEEN rev_timestamp AND end_timestamp")
            .selectExpr(
                *self.observations.columns,
                "rev_timestamp",
                f"{limit_expr} AS limit_cents",
                f"{limit_expr} <=> preferred_cents AS is_preferred",
            )
        )

    @cached_property
    def plans(self) -> DataFrame:
        """All repayment plan records."""
        return get_plan_records(self.sources, self.tracker)

    def products(self) -> DataFrame:
        """Return the `references` with one row per user and plan, and the product held at default."""
        columns = (
            *self.references.columns,
            "rp_creation_date",
            f"{_PRODUCT_AT_DEFAULT} AS product",
        )
        return tag_products(self.references, self.plans).selectExpr(*columns).distinct()

    def exposures(self) -> DataFrame:
        """Return the exposure at default, ``ead``, for each product that a user held at default."""
        user_products = self._with_deciding_plans(self.observations)
        return user_products.selectExpr(
            "user_id", "product", "default_date", "ead_cents / 100 AS ead"
        ).distinct()

    def dataset(self) -> DataFrame:
        """Return the modelling dataset: the top-ranked plan and limit combination for each eligible user."""
        candidates = self._with_deciding_plans(self._eligible_limits()).filter(
            _OBSERVED_BEFORE_PLAN
        )
        return self._in_euros(first_per_group(candidates, ["user_id"], _DEDUP_ORDER))

    def runners_up(self) -> DataFrame:
        """Return the plan and limit combinations dropped by deduplication, with their rank ``rn`` starting at 2."""
        products = (
            self.products()
            .filter(_OBSERVED_BEFORE_PLAN)
            .select("user_id", "rp_creation_date", "product")
        )
        combinations = _with_exposure(
            lookup_join(products, self._eligible_limits().distinct(), ["user_id"])
        )
        candidates = materialize(combinations, "candidates")
        duplicates = with_row_number(
            candidates, ["user_id"], _DEDUP_ORDER, _DEDUP_ORDER_BY_DAY, "rn"
        ).filter("rn > 1")
        chosen = self._in_euros(first_per_group(candidates, ["user_id"], _DEDUP_ORDER))
        chosen = chosen.selectExpr("user_id", "conversion_factor AS chosen_factor")
        return lookup_join(
            self._in_euros(duplicates, "rn"), chosen, ["user_id"]
        ).selectExpr(
            "user_id",
            "int(rn) AS rn",
            "product",
            "rp_creation_date",
            "limit_amount",
            "ead",
            "conversion_factor",
            "chosen_factor",
        )

    def attrition(self) -> DataFrame:
        """Return the first rule that excludes each defaulted user from the dataset, or ``kept`` if none does."""
        eligibility_flags = (
            self._with_deciding_plans(self.limits)
            .groupBy("user_id")
            .agg(
                expr("bool_or(limit_cents != 0) AS has_limit"),
                expr(f"bool_or({_OBSERVED_BEFORE_PLAN}) AS in_time"),
                expr("bool_or(is_excluded) AS is_excluded"),
            )
        )
        outcome = """CASE WHEN reference_date IS NULL THEN 'never_enabled'
                          WHEN has_limit IS NULL THEN 'no_interval'
                          WHEN NOT has_limit THEN 'zero_limit'
                          WHEN NOT in_time THEN 'plan_before_reference'
                          WHEN is_excluded THEN 'excluded'
                          ELSE 'kept' END AS outcome"""
        return (
            self.defaults.join(
                self.references.select("user_id", "reference_date"), "user_id", "left"
            )
            .join(eligibility_flags, "user_id", "left")
            .selectExpr("user_id", "default_date", outcome)
        )

    def _eligible_limits(self) -> DataFrame:
        return self.limits.filter("limit_cents != 0 AND NOT is_excluded")

    def _with_deciding_plans(self, observations: DataFrame) -> DataFrame:
        """Join observations to only the plans that can affect the result, which bounds the fan-out per user.

        For each plan type these are the earliest plan, which determines whether the type was held at default,
        the latest, which outranks the other dated plans, and one with a null creation date.
        """
        candidate_exprs = ", ".join(
            f"IF(bool_or(product = '{plan}' AND creation_date {null_check}), struct('{plan}' AS kind, {date_expr} AS day), NULL)"
            for plan in PLANS
            for null_check, date_expr in (
                (
                    "IS NOT NULL",
                    f"min(creation_date) FILTER (WHERE product = '{plan}')",
                ),
                (
                    "IS NOT NULL",
                    f"max(creation_date) FILTER (WHERE product = '{plan}')",
                ),
                ("IS NULL", "CAST(NULL AS TIMESTAMP_NTZ)"),
            )
        )
        candidate_plans = (
            self.plans.groupBy("user_id")
            .agg(
                expr(
                    f"array_distinct(array_compact(array({candidate_exprs}))) AS plans"
                )
            )
            .selectExpr("user_id", "inline(plans) AS (product, rp_creation_date)")
        )
        user_products = observations.join(
            candidate_plans, "user_id", "left"
        ).withColumn("product", expr(_PRODUCT_AT_DEFAULT))
        return _with_exposure(user_products)

    def _in_euros(self, candidates: DataFrame, *extra_columns: str) -> DataFrame:
        factor = conversion_factor(
            "limit_cents", "balance_cents", "ead_cents", self.policy.near_limit_share
        )
        return candidates.withColumn("conversion_factor", factor).selectExpr(
            *_DEFAULT_EVENT_COLUMNS,
            "reference_date",
            "rp_creation_date",
            "product",
            "limit_cents / 100 AS limit_amount",
            "balance_cents / 100 AS balance",
            "ead_cents / 100 AS ead",
            "balance_cents / limit_cents AS avg_utilization_0m",
            "conversion_factor",
            *extra_columns,
        )


def find_reference_candidates(timeline: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate each defaulted user's limit intervals into candidate reference dates.

    These are ``lookback_start``, ``creation_date`` of the first enabled interval, and ``increase_date`` of the
    last increase between the look-back start and 00:00 on the default date, inclusive.
    """
    lookback_start = f"CAST(default_date - {policy.lookback_days:d} AS TIMESTAMP_NTZ)"
    in_lookback = f"rev_timestamp BETWEEN {lookback_start} AND CAST(default_date AS TIMESTAMP_NTZ)"
    increase_filter = (
        f"FILTER (WHERE limit_cents > previous_limit_cents AND {in_lookback})"
    )
    return timeline.groupBy(*_DEFAULT_EVENT_COLUMNS).agg(
        expr(f"{lookback_start} AS lookback_start"),
        expr("min(rev_timestamp) FILTER (WHERE enabled = 1) AS creation_date"),
        expr(f"max(rev_timestamp) {increase_filter} AS increase_date"),
    )


def _with_exposure(user_products: DataFrame) -> DataFrame:
    exposure_expr = f"IF(product IN {LOAN_BACKED_PLANS}, plan_debt_cents, overdraft_debt_cents) AS ead_cents"
    return user_products.selectExpr("*", exposure_expr)
