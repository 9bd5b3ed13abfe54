"""Date arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Sentinel end timestamp that the source systems use for periods that are still open.
OPEN_END_TIMESTAMP = "TIMESTAMP_NTZ '2100-01-01 00:00:00'"

ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"

# Captures day, month and year, followed by optional hours and minutes, and optional seconds.
_DAY_FIRST_PATTERN = r"\A *(\d{1,2})[/.-](\d{1,2})[/.-]((?!0000)\d{4})(?: (\d{1,2}):(\d\d)(?::([0-5]\d))?)? *\z"


def first_full_day_from(timestamp: str) -> Column:
    """Return the first day that starts at or after ``timestamp``."""
    return expr(f"date(({timestamp}) - {ONE_MICROSECOND}) + 1")


def last_full_day_until(timestamp: str) -> Column:
    """Return the last day whose final microsecond is at or before ``timestamp``."""
    return expr(f"date(({timestamp}) + {ONE_MICROSECOND}) - 1")


def month_start(timestamp: str) -> Column:
    """Return the first day of the month, aliased as ``month_start``."""
    return expr(f"trunc(date({timestamp}), 'MM') AS month_start")


def parse_day_first(text: str) -> Column:
    """Parse day-first dates such as ``7/3/2021`` or ``07.03.2021 9:05``. Other formats and invalid dates yield null."""
    day, month, year, hour, minute, second = (
        f"int(nullif(regexp_extract({text}, r'{_DAY_FIRST_PATTERN}', {group}), ''))"
        for group in range(1, 7)
    )
    time_args = ", ".join(f"coalesce({part}, 0)" for part in (hour, minute, second))
    return expr(f"try_make_timestamp_ntz({year}, {month}, {day}, {time_args})")
