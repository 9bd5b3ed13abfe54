"""Point-in-time join: match each probe row to the interval of its key that contains its timestamp.

Joining on the key alone would compare each probe of a hot key with all of that key's intervals, so a time bin is
added to the join key. Overnight intervals, which include the end of a day, use bins of `BIN_SIZE_DAYS` days, and a
bin holds at most about that many of them per key. Intraday intervals use one-minute bins; end-of-day probes, the
common case, skip the intraday join entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.functions.dates import ONE_MICROSECOND

BIN_SIZE_DAYS = 64

_CROSSES_MIDNIGHT = f"date(valid_to + {ONE_MICROSECOND}) > date(valid_from)"


def point_in_time_join(
    probes: DataFrame, intervals: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` to each probe from the interval of its key that contains ``time_col``, or null if none does.

    ``intervals`` has the key, the value and the inclusive bounds ``valid_from`` and ``valid_to``; a key's intervals
    must not overlap. An initial scan collects the few bins that contain probes, so an open-ended interval is not
    exploded into decades of bins and a nightly batch is joined only to the intervals in its own weeks.
    """
    is_end_of_day = f"date({time_col} + {ONE_MICROSECOND}) > date({time_col})"
    probe_bins = (
        probes.filter(f"{time_col} IS NOT NULL")
        .selectExpr(_day_bin(time_col), is_end_of_day)
        .distinct()
        .collect()
    )

    def join_on_bins(
        df: DataFrame,
        candidates: DataFrame,
        interval_bins: str,
        probe_bin: str,
        output_col: str,
    ) -> DataFrame:
        binned = candidates.selectExpr(
            f"{key} AS _key",
            "valid_from",
            "valid_to",
            f"{value_col} AS {output_col}",
            f"explode({interval_bins}) AS _cell",
        )
        condition = expr(
            f"{key} = _key AND _probed = _cell AND {time_col} BETWEEN valid_from AND valid_to"
        )
        return (
            df.selectExpr("*", f"{probe_bin} AS _probed")
            .join(binned, condition, "left")
            .selectExpr(*df.columns, output_col)
        )

    def join_overnight_intervals(df: DataFrame, output_col: str) -> DataFrame:
        probe_bins_array = f"CAST(array({', '.join(str(bin_id) for bin_id in sorted(dict(probe_bins)))}) AS ARRAY<BIGINT>)"
        interval_bins = (
            f"filter({probe_bins_array}, cell -> cell BETWEEN _first AND _last)"
        )
        candidates = intervals.filter(_CROSSES_MIDNIGHT).selectExpr(
            "*",
            f"{_day_bin('valid_from')} AS _first",
            f"{_day_bin('valid_to')} AS _last",
        )
        return join_on_bins(
            df, candidates, interval_bins, _day_bin(time_col), output_col
        )

    if all(at_day_end for _, at_day_end in probe_bins):
        return join_overnight_intervals(probes, value_col)

    minute_bins = f"sequence({_minute_bin('valid_from')}, {_minute_bin('valid_to')})"
    intraday_df = join_overnight_intervals(
        probes.filter(f"({is_end_of_day}) IS NOT TRUE"), "_overnight"
    )
    intraday_df = join_on_bins(
        intraday_df,
        intervals.filter(f"NOT {_CROSSES_MIDNIGHT}"),
        minute_bins,
        _minute_bin(time_col),
        "_intraday",
    )
    return join_overnight_intervals(
        probes.filter(is_end_of_day), value_col
    ).unionByName(
        intraday_df.selectExpr(
            *probes.columns, f"coalesce(_overnight, _intraday) AS {value_col}"
        )
    )


def _day_bin(time_col: str) -> str:
    return f"floor(unix_date(date({time_col})) / {BIN_SIZE_DAYS})"


def _minute_bin(time_col: str) -> str:
    return f"(bigint(unix_date(date({time_col}))) * 24 + hour({time_col})) * 60 + minute({time_col})"
