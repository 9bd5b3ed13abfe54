"""Rules for which bureau responses count as evidence that a user is unlikely to pay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

IS_FIRST_BUREAU = "startswith(provider, 'BUREAU1')"
IS_SECOND_BUREAU = "provider = 'BUREAU2'"

# The first bureau's ratings for financially distressed users, and its codes for enforcement and insolvency entries.
BAD_RATINGS = ("N", "O", "P")
HARD_FEATURE_CODES = ("EV", "HB", "IA", "IE", "IS", "RA", "RV", "S1", "S2", "S3")

# A feature counts as withdrawn if it has a follow-up note that mentions deletion or contains a settlement marker.
FOLLOW_UP_KEYWORD = "nachmeldegrund"
WITHDRAWAL_KEYWORDS = ("lösch", "erledigungsvermerk")


def find_double_evidence_days(bureau_log: DataFrame) -> DataFrame:
    """Return each ``user_id`` and ``day`` with both a bad score and a hard feature that is not withdrawn.

    A single aggregation avoids joining scores to features. It also works on a streaming DataFrame,
    where the state is two flags per user and day.
    """
    has_withdrawal_keyword = " OR ".join(
        f"contains(feature_json, '{keyword}')" for keyword in WITHDRAWAL_KEYWORDS
    )
    is_withdrawn = (
        f"contains(feature_json, '{FOLLOW_UP_KEYWORD}') AND ({has_withdrawal_keyword})"
    )
    is_bad_score = f"kind = 'score' AND rating IN {BAD_RATINGS} AND {IS_FIRST_BUREAU}"
    is_hard_feature = f"kind = 'feature' AND feature_code IN {HARD_FEATURE_CODES} AND NOT ({is_withdrawn})"
    return (
        bureau_log.filter(
            f"user_id IS NOT NULL AND requested_on IS NOT NULL AND ({is_bad_score} OR {is_hard_feature})"
        )
        .groupBy("user_id", expr("date(requested_on) AS day"))
        .agg(expr("bool_or(kind = 'score') AND bool_or(kind = 'feature') AS has_both"))
        .filter("has_both")
        .drop("has_both")
    )


def find_worst_rating_days(bureau_log: DataFrame) -> DataFrame:
    """Return the ``user_id`` and ``day`` of every score record with the second bureau's worst rating."""
    worst_scores = bureau_log.filter(
        f"kind = 'score' AND rating = 'P' AND {IS_SECOND_BUREAU}"
    )
    return worst_scores.selectExpr("user_id", "date(requested_on) AS day")
