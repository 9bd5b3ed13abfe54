"""Point-in-time behavioural features per user. Only data from before the observation date is used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from headroom.config import Policy
from headroom.operators.joins import lookup_join, union_all
from headroom.operators.ranking import first_per_group
from headroom.plans.arrears.periods import build_arrears_periods
from headroom.plans.bureau.ratings import LATEST_FIRST, filter_valid_scores
from headroom.plans.dunning.actions import unify_actions
from headroom.plans.positions.daily import usable_positions
from headroom.plans.positions.lookup import PositionLookup
from headroom.sources.catalog import Sources

_KEY = ("run_mode", "user_id", "observed_on")
_YEAR_START = "observed_on - 365"
_QUARTER_START = "observed_on - 90"
_EVE = "observed_on - 1"


def with_behaviour_features(
    sources: Sources, positions: PositionLookup, observations: DataFrame, policy: Policy
) -> DataFrame:
    """Add historical utilization, arrears, dunning and rating features to each observation.

    ``observations`` must be materialized and hold distinct rows of ``run_mode``, ``user_id`` and ``observed_on``.
    """
    feature_dfs = [
        observations,
        _utilization_features(positions, observations),
        _arrears_features(
            build_arrears_periods(sources["arrears"], policy), observations
        ),
        _dunning_features(unify_actions(sources), observations),
        _rating_features(filter_valid_scores(sources["bureau_log"]), observations),
    ]
    count_columns = ("over_limit_days", "arrears_days", "max_dpd", "dunning_processes")
    return (
        union_all(feature_dfs)
        .groupBy(*_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("avg_utilization_3m", "avg_utilization_12m")
            ),
            *(expr(f"coalesce(max({name}), 0) AS {name}") for name in count_columns),
            F.max("rating").alias("rating"),
        )
    )


def _utilization_features(
    positions: PositionLookup, observations: DataFrame
) -> DataFrame:
    def build_utilization_sql(start_date: str) -> str:
        date_filter = f"FILTER (WHERE position_date >= {start_date})"
        return f"sum(double(balance_cents)) {date_filter} / sum(double(max_amount_cents)) {date_filter}"

    return (
        usable_positions(positions.between(observations, _YEAR_START, _EVE))
        .groupBy(*_KEY)
        .agg(
            expr(f"{build_utilization_sql(_QUARTER_START)} AS avg_utilization_3m"),
            expr(f"{build_utilization_sql(_YEAR_START)} AS avg_utilization_12m"),
            expr("int(count_if(balance_cents > max_amount_cents)) AS over_limit_days"),
        )
    )


def _arrears_features(periods: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the distinct days in arrears and the maximum days past due over the prior year.

    Periods are pre-aggregated to one row per start date, so each window partition sorts at most 365 rows.
    """
    clipped = lookup_join(periods, observations, ["user_id"]).withColumns(
        {
            "first_day": expr(f"greatest(first_day, {_YEAR_START})"),
            "last_day": expr(f"least(last_day, {_EVE})"),
        }
    )
    preceding_window = f"PARTITION BY {', '.join(_KEY)} ORDER BY first_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        clipped.filter("first_day <= last_day")
        .groupBy(*_KEY, "first_day")
        .agg(
            expr("max(last_day) AS last_day"),
            expr("max(datediff(last_day, began) + 1) AS dpd"),
        )
        .selectExpr(
            "*",
            f"greatest(first_day - 1, max(last_day) OVER ({preceding_window})) AS counted_to",
        )
        .groupBy(*_KEY)
        .agg(
            expr(
                "int(sum(greatest(datediff(last_day, counted_to), 0))) AS arrears_days"
            ),
            expr("max(dpd) AS max_dpd"),
        )
    )


def _dunning_features(actions: DataFrame, observations: DataFrame) -> DataFrame:
    recent_actions = lookup_join(actions, observations, ["user_id"]).filter(
        f"date(created_at) BETWEEN {_YEAR_START} AND {_EVE}"
    )
    return recent_actions.groupBy(*_KEY).agg(
        expr("count(DISTINCT dunning_process_id) AS dunning_processes")
    )


def _rating_features(scores: DataFrame, observations: DataFrame) -> DataFrame:
    prior_scores = lookup_join(scores, observations, ["user_id"]).filter(
        "date(requested_on) < observed_on"
    )
    return first_per_group(prior_scores, _KEY, LATEST_FIRST).select(*_KEY, "rating")
