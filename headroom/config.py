"""Risk policy parameters and deployment settings, including input and output paths."""

from __future__ import annotations

import calendar
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from pathlib import Path

from headroom.errors import InputError


@dataclass(frozen=True)
class Policy:
    """The dates and thresholds that define a default and its conversion factor.

    Attributes:
        as_of: Observation date of the live portfolio.
        outcome_years: Length of the outcome period after ``as_of`` in which defaults are collected.
        grace_days: Extra days for events that are booked after the outcome period.
        dpd_threshold: Number of days past due that triggers a default.
        notices_from: First date on which cancellation notices are reliable.
        lookback_days: Maximum number of days between a reference date and its default.
        near_limit_share: An overdraft is near its limit when at most this share of it is undrawn.
        primary_scale: Scale factor applied to the primary system's amounts in the interval history.
        calendar_start: Start date of every daily series.
        calendar_end: Minimum end date of daily series and open periods.
    """

    as_of: date = date(2024, 9, 30)
    outcome_years: int = 1
    grace_days: int = 3
    dpd_threshold: int = 90
    notices_from: date = date(2020, 11, 29)
    lookback_days: int = 365
    near_limit_share: float = 0.05
    primary_scale: int = 100
    calendar_start: date = date(2017, 1, 1)
    calendar_end: date = date(2025, 12, 31)

    def __post_init__(self) -> None:
        for name in ("as_of", "notices_from", "calendar_start", "calendar_end"):
            if type(getattr(self, name)) is not date:
                raise InputError(f"{name} must be a date, got {getattr(self, name)!r}")
        for name in ("outcome_years", "grace_days", "lookback_days"):
            if getattr(self, name) < 0:
                raise InputError(f"{name} must not be negative")
        if self.dpd_threshold < 1:
            raise InputError("dpd_threshold must be at least 1")
        if not 0 <= self.near_limit_share <= 1:
            raise InputError("near_limit_share must lie between 0 and 1")
        if self.calendar_end < self.calendar_start:
            raise InputError("calendar_end must not be before calendar_start")

    def but(self, **overrides: object) -> Policy:
        """Return a copy of this policy with the given overrides applied. None values are ignored."""
        return replace(
            self,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    @property
    def cutoff(self) -> date:
        """The last day on which an event can trigger a default."""
        year = self.as_of.year + self.outcome_years
        month = self.as_of.month
        day = min(self.as_of.day, calendar.monthrange(year, month)[1])
        return date(year, month, day) + timedelta(days=self.grace_days)

    @property
    def last_day(self) -> date:
        """The later of ``calendar_end`` and ``cutoff``, so that advancing the as-of date does not drop defaults."""
        return max(self.calendar_end, self.cutoff)


DEFAULT_POLICY = Policy()


@dataclass(frozen=True)
class Mode:
    """A set of queries that are run together and joined into one dataset.

    Attributes:
        queries: Query names, in join order.
        raw: Output directory for the individual query results.
        processed: Output directory for the joined result.
        sql: Local directory of ``<name>.sql`` query files. Those not listed in ``queries`` are appended in name order.
    """

    queries: tuple[str, ...]
    raw: str
    processed: str
    sql: str | None = None


def _default_modes() -> dict[str, Mode]:
    return {
        "training": Mode(
            ("conversion_dataset", "limit_intervals"),
            "training/raw",
            "training/processed",
        ),
        "inference": Mode(
            ("inference_dataset",), "inference/raw", "inference/processed"
        ),
    }


@dataclass(frozen=True)
class Settings:
    """Configuration for a deployment.

    Attributes:
        sources: Directory containing the source tables.
        output: Root directory for results.
        policy: Risk policy parameters.
        modes: Query sets that can be run and collected, keyed by name.
        tracker_sheet: CSV file of manual repayment plans to read instead of the source table.
        snapshot_table: SQL table name of the stored default snapshot.
        positions_by_user: Directory for a copy of the positions organized by user, for lookups without a shuffle.
        blocking_checks: Data quality checks that prevent a modelling dataset from being written when they fail.
    """

    sources: str
    output: str
    policy: Policy = DEFAULT_POLICY
    modes: Mapping[str, Mode] = field(default_factory=_default_modes)
    tracker_sheet: str | None = None
    snapshot_table: str = "default_snapshot"
    positions_by_user: str | None = None
    blocking_checks: tuple[str, ...] = ()

    def resolve(self, path: str) -> str:
        """Resolve a relative path against the output directory. Absolute paths and URIs are returned unchanged."""
        return path if path.startswith("/") or ":/" in path else f"{self.output}/{path}"


def load_settings(path: str | Path) -> Settings:
    """Load settings from a TOML file. Unknown keys raise an error, so a typo cannot silently fall back to a default."""
    try:
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        config["policy"] = Policy(**config.get("policy", {}))
        config["blocking_checks"] = tuple(config.get("blocking_checks", ()))
        for name, mode in config.get("modes", {}).items():
            config["modes"][name] = Mode(
                **{**mode, "queries": tuple(mode.get("queries", ()))}
            )
        return Settings(**config)
    except (tomllib.TOMLDecodeError, TypeError) as error:
        raise InputError(f"{path}: {error}") from error
