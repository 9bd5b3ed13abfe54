"""Exposure modelling formulas. Amounts are integer cents, so all comparisons are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Exclusive upper bounds of utilization bands 2 to 5. Band 1 is undrawn, and band 6 is near or over the limit.
BAND_EDGES_PERCENT = (25, 50, 75, 95)
TOP_BAND = len(BAND_EDGES_PERCENT) + 2

# Conversion factors above this value are outliers: they are excluded from charts and capped in models.
FACTOR_CAP = 2.0

# Utilization is capped before it is used as a feature, since balances can be far over the limit.
UTILIZATION_CAP = 2.0


def conversion_factor(
    limit: str, balance: str, exposure: str, near_limit_share: float
) -> Column:
    """Return the credit conversion factor: the share of the undrawn limit drawn between reference date and default.

    The factor is 0 if the debt did not grow. Near the limit the undrawn amount is too small to divide by, so
    the exposure is divided by the full limit instead. The result is not clipped and may exceed 1.
    """
    return expr(f"""
        CASE WHEN {exposure} <= {balance} THEN 0D
             WHEN {near_limit_sql(limit, balance, near_limit_share)} THEN {exposure} / {limit}
             ELSE ({exposure} - {balance}) / ({limit} - {balance}) END""")


def near_limit_sql(limit: str, balance: str, share: float) -> str:
    """Return a SQL predicate that is true when the undrawn amount is zero or at most ``share`` of the limit."""
    return f"({limit} = {balance} OR {limit} - {balance} <= {share}BD * {limit})"


def utilization_band(balance_eur: str, limit_eur: str) -> Column:
    """Return the utilization band (1 to 6) of a balance. The limit must be non-zero."""
    drawn_cents = f"bigint(round({balance_eur} * 100) * sign({limit_eur}))"
    limit_cents = f"bigint(round(abs({limit_eur}) * 100))"
    when_clauses = " ".join(
        f"WHEN 100BD * {drawn_cents} < {percent}BD * {limit_cents} THEN {band}"
        for band, percent in enumerate(BAND_EDGES_PERCENT, start=2)
    )
    return expr(
        f"CASE WHEN {drawn_cents} <= 0 THEN 1 {when_clauses} ELSE {TOP_BAND} END"
    )


def clip_sql(value: str, cap: float) -> str:
    """Return a SQL expression that clips a non-null value to the range from 0 to ``cap``."""
    return f"least(greatest({value}, 0D), {cap}D)"
