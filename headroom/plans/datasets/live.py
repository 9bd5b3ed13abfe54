"""The live portfolio at the as-of date, which is scored by models trained on historical defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.config import Policy
from headroom.functions.credit import TOP_BAND, utilization_band
from headroom.plans.bureau.ratings import get_latest_ratings
from headroom.plans.defaults.snapshot import DEFAULT_TABLES
from headroom.plans.limits.history import find_borrowers
from headroom.plans.limits.timeline import get_end_of_day_limits
from headroom.plans.positions.daily import BALANCE_CENTS, get_positions_for_day
from headroom.sources.catalog import Sources

LIVE_TABLES = (*DEFAULT_TABLES, "daily_overdraft")

# These expressions and `is_live` expect a row with the booked limit and one day's position, if that is enabled.
LIMIT_CENTS = "IF(limit_cents = 0, max_amount_cents, limit_cents)"
DRAWN_CENTS = f"coalesce({BALANCE_CENTS}, 0)"


def is_live(day: str) -> str:
    """Return a SQL predicate for overdrafts that are enabled, not excluded and not in default at the end of ``day``."""
    return f"enabled = 1 AND {LIMIT_CENTS} > 0 AND is_excluded IS NOT TRUE AND (default_date <= {day}) IS NOT TRUE"


def build_live_overdrafts(
    sources: Sources, defaults: DataFrame, policy: Policy, positions: str | None = None
) -> DataFrame:
    """Return one row per overdraft that is enabled and not in default at the end of the as-of date.

    ``defaults`` must have one row per user. The last column, ``defaulted``, flags users who go on to default
    by the cutoff. It is the label and must not be used as a feature. ``positions`` optionally names a persisted
    daily positions table.
    """
    as_of = policy.as_of
    return (
        get_end_of_day_limits(sources, as_of)
        .join(find_borrowers(sources), "user_id")
        .join(
            get_positions_for_day(sources, as_of, positions).filter(
                "od_enabled_flag = 1"
            ),
            "user_id",
            "left",
        )
        .join(defaults, "user_id", "left")
        .join(get_latest_ratings(sources["bureau_log"], as_of), "user_id", "left")
        .filter(is_live(f"DATE '{as_of}'"))
        .selectExpr(
            "user_id",
            f"{LIMIT_CENTS} / 100 AS limit_amount",
            f"{DRAWN_CENTS} / 100 AS balance",
            f"{DRAWN_CENTS} / {LIMIT_CENTS} AS avg_utilization_0m",
            f"datediff(DATE '{as_of}', date(creation_date)) AS days_on_book",
            "rating",
            "default_date IS NOT NULL AS defaulted",
        )
    )


def compute_default_rates(live_df: DataFrame) -> DataFrame:
    """Compute the default rate of live overdrafts per rating, both by count and weighted by limit."""
    return live_df.groupBy(expr("coalesce(rating, 'UNRATED') AS rating")).agg(
        expr("count(*) AS user_count"),
        expr("count_if(defaulted) AS default_count"),
        expr("count_if(defaulted) / count(*) AS default_rate"),
        expr(
            "sum(IF(defaulted, limit_amount, 0)) / sum(limit_amount) AS limit_weighted_rate"
        ),
    )


def compute_stability_index(training_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) between the two populations over the utilization bands.

    Additive smoothing of 0.5 per band keeps the PSI term finite for empty bands.
    """
    band = utilization_band("balance", "limit_amount").alias("band")
    union_df = training_df.select(band, expr("true AS past")).union(
        live_df.select(band, expr("false AS past"))
    )

    def band_stats_sql(prefix: str, predicate: str, band_no: int) -> str:
        count = f"count_if({predicate} AND band = {band_no})"
        return f"{count} AS {prefix}_count, ({count} + 0.5D) / (count_if({predicate}) + {TOP_BAND / 2}D) AS {prefix}_share"

    band_structs = ", ".join(
        f"struct({i} AS band, {band_stats_sql('training', 'past', i)}, {band_stats_sql('inference', 'NOT past', i)})"
        for i in range(1, TOP_BAND + 1)
    )
    psi_term = "(b.inference_share - b.training_share) * ln(b.inference_share / b.training_share)"
    return (
        union_df.selectExpr(f"array({band_structs}) AS bands")
        .selectExpr(
            "explode(bands) AS b",
            f"aggregate(bands, 0D, (psi, b) -> psi + {psi_term}) AS psi",
        )
        .selectExpr(
            "b.band",
            "b.training_count",
            "b.inference_count",
            "b.training_share",
            "b.inference_share",
            f"{psi_term} AS psi_term",
            "psi",
        )
    )
