"""Write-audit-publish for the modelling dataset: release it only if it passes its data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation

from headroom.errors import InputError
from headroom.plans.conversion.profile import CHECKS, observe_checks
from headroom.sources.outputs import ParquetOutput

logger = logging.getLogger(__name__)

# A violation of these checks means the job is broken. A strict release also fails on rows that are only suspicious.
BLOCKING_CHECKS = ("zero_limit", "repeated_user")
STRICT_CHECKS = (
    *BLOCKING_CHECKS,
    "high_factor",
    "manual_plan_zero_ead",
    "reference_after_default",
    "zero_ead_with_balance",
)


@dataclass(frozen=True)
class ValidationResult:
    """A release candidate's row count, plus each check's violation count and the maximum factor among those rows."""

    row_count: int
    hit_counts: dict[str, int]
    max_factors: dict[str, float | None]
    blocking: list[str]

    @property
    def failures(self) -> dict[str, int]:
        """Violation counts of the failed blocking checks, by name. The candidate is released if this is empty."""
        return {
            name: self.hit_counts[name]
            for name in self.blocking
            if self.hit_counts[name]
        }


def release(
    candidate_df: DataFrame,
    target: ParquetOutput,
    blocking: Collection[str] = BLOCKING_CHECKS,
    **note: Any,
) -> ValidationResult:
    """Write a candidate to a staging location and promote it to ``target`` if all blocking checks pass.

    Check metrics are observed during the write, so they need no second pass and always match the written rows.
    They are saved in the candidate's metadata under ``inspection``. A rejected candidate is quarantined for review.
    """
    validate_check_names(blocking)
    observation = Observation()

    def get_validation_result() -> ValidationResult:
        metrics = observation.get
        hits, factors = (
            {name: metrics[f"{name}_{metric}"] for name in CHECKS}
            for metric in ("hits", "max_factor")
        )
        return ValidationResult(
            metrics["row_count"], hits, factors, sorted(set(blocking))
        )

    staged = target.draft(
        observe_checks(candidate_df, observation),
        lambda: {**note, "inspection": asdict(get_validation_result())},
    )
    result = get_validation_result()
    if result.failures:
        logger.warning(
            "a candidate fails %s and is kept at %s",
            result.failures,
            target.set_aside(staged),
        )
    else:
        target.promote(staged)
    return result


def validate_check_names(checks: Collection[str]) -> None:
    """Raise on unknown check names, since a misspelt check would otherwise never block a release."""
    if unknown := sorted(set(checks) - set(CHECKS)):
        raise InputError(f"the checks are {list(CHECKS)}, not {unknown}")
