"""Per-user lookups on precomputed results. Lookups never read source tables or recompute results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from headroom.errors import UnknownQueryError
from headroom.operators.frames import create_local_df
from headroom.operators.joins import build_key_filter, union_all
from headroom.operators.ranking import with_row_number
from headroom.plans.datasets.collector import MERGED_TABLE, DatasetCollector
from headroom.plans.defaults.snapshot import TRIGGER_DATES
from headroom.plans.limits.timeline import build_instrument_limits, build_limit_timeline
from headroom.plans.positions.daily import build_positions_sorted_by_user
from headroom.session import run_in_parallel

# A sequence of user IDs, or a DataFrame with a ``user_id`` column.
Users = Sequence[str] | DataFrame

# Timeline events emitted per row of each result table, as event name -> (time column, amount column).
EVENTS = {
    "enabled_limits": {"limit": ("rev_timestamp", "limit_amount")},
    "daily_positions": {"balance": ("position_date", "outstanding_balance_eur")},
    "default_snapshot": {
        "default": ("default_date", "NULL"),
        **{name: (name, "NULL") for name in TRIGGER_DATES},
    },
    "conversion_dataset": {
        "reference_limit": ("reference_date", "limit_amount"),
        "reference_balance": ("reference_date", "balance"),
        "ead": ("default_date", "ead"),
        "conversion_factor": ("default_date", "conversion_factor"),
    },
}


class CaseFileReader:
    """Look up individual users in a deployment's stored results.

    The files are sorted by user and have Parquet Bloom filters, so a lookup of up to a thousand users decodes only
    the row groups that contain them.
    """

    def __init__(self, collector: DatasetCollector) -> None:
        self._collector = collector
        self._results = {
            name: collector.output(f"case_files/{name}") for name in EVENTS
        }

    def exist(self) -> bool:
        """Return whether all tables written by `store` exist."""
        return all(table.exists() for table in self._results.values())

    def store(self) -> None:
        """Build and write the tables that timelines are read from, for all users."""
        collector = self._collector
        sources = self._collector.sources
        builders = {
            "enabled_limits": lambda: build_instrument_limits(
                build_limit_timeline(sources), sources["bank_users"]
            ),
            "daily_positions": lambda: build_positions_sorted_by_user(
                sources["daily_overdraft"]
            ),
            "default_snapshot": collector.current_snapshot,
            "conversion_dataset": collector.conversion_dataset,
        }
        run_in_parallel(
            collector.spark,
            lambda name: self._results[name].replace(builders[name]()),
            EVENTS,
        )

    def rows(
        self, users: Users, table_name: str = MERGED_TABLE, mode: str = "training"
    ) -> DataFrame:
        """Return the users' rows from a mode's merged table, one of its raw tables, or a table written by `store`."""
        tables = {
            name: self._collector.raw_table(mode, name)
            for name in self._collector.query_names(mode)
        }
        tables |= {
            name: table
            for name, table in self._results.items()
            if name not in tables or table.exists()
        }
        tables[MERGED_TABLE] = self._collector.merged_table(mode)
        if table_name not in tables:
            raise UnknownQueryError(
                f"the stored results are {sorted(tables)}, not {table_name!r}"
            )
        return self._only(users)(tables[table_name].read())

    def timeline(self, users: Users) -> DataFrame:
        """Return the users' distinct `EVENTS`, numbered by time, event and amount. Dates are cast to midnight."""
        filter_users = self._only(users)
        entries = union_all(
            _unpivot_events(filter_users(self._results[name].read()), events)
            for name, events in EVENTS.items()
        )
        # Row numbering references the entries twice, and its join would infer this not-null filter on only one
        # branch. Filtering both up front lets them reuse the same scan and shuffle.
        event_date = "date(event_time)"
        deduplicated = entries.filter(f"{event_date} IS NOT NULL").distinct()
        numbered = with_row_number(
            deduplicated,
            ["user_id"],
            "event_time, event, amount",
            event_date,
            "entry_no",
        )
        return numbered.selectExpr(
            "user_id", "int(entry_no) AS entry_no", "event_time", "event", "amount"
        )

    def _only(self, users: Users) -> Callable[[DataFrame], DataFrame]:
        if not isinstance(users, DataFrame):
            users = create_local_df(self._collector.spark, "user_id string", zip(users))
        return build_key_filter(users, "user_id")


def _unpivot_events(df: DataFrame, events: dict[str, tuple[str, str]]) -> DataFrame:
    stack_args = (
        f"CAST({time_col} AS TIMESTAMP_NTZ), '{event}', double({amount_col})"
        for event, (time_col, amount_col) in events.items()
    )
    return df.selectExpr(
        "user_id",
        f"stack({len(events)}, {', '.join(stack_args)}) AS (event_time, event, amount)",
    )
