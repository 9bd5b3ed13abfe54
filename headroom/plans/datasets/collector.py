"""Run a deployment's queries by mode and name, and merge their results into one dataset."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from headroom.config import Mode, Settings
from headroom.errors import (
    InputError,
    ReleaseRefusedError,
    UnknownModeError,
    UnknownQueryError,
)
from headroom.operators.joins import validate_merge_args, merge_frames
from headroom.plans.conversion.study import CONVERSION_TABLES, ConversionStudy
from headroom.plans.datasets.live import LIVE_TABLES, build_live_overdrafts
from headroom.plans.datasets.release import release
from headroom.plans.defaults.snapshot import (
    DEFAULT_TABLES,
    validate_snapshot,
    save_snapshot,
)
from headroom.plans.limits.timeline import build_limit_timeline, to_scaled_intervals
from headroom.plans.repayment.tracker import parse_tracker, publish_tracker
from headroom.session import run_in_parallel
from headroom.sources.catalog import Sources
from headroom.sources.files import fingerprint
from headroom.sources.named import CatalogTable
from headroom.sources.outputs import ParquetOutput
from headroom.sources.sheet import read_sheet

MERGED_TABLE = "merged_data"


class DatasetCollector:
    """Manage the persisted tables and named queries of one deployment.

    Datasets read defaults from the persisted snapshot and manual plans from the published tracker. Each of these
    is built first if it is missing, or if a collector built it with different settings or source files.
    Tables written by their own entry point are never overwritten implicitly, but a stale snapshot raises an error.
    ``positions`` optionally names a persisted daily positions table, from which the live portfolio reads a single day.
    Results are laid out to support point lookups by user without a full scan.
    """

    def __init__(
        self, spark: SparkSession, settings: Settings, positions: str | None = None
    ) -> None:
        self.spark = spark
        self.positions = positions
        self.settings = settings
        self.policy = settings.policy
        self.sources = Sources(spark, settings.sources)
        self.snapshot = CatalogTable(spark, settings.resolve("default_snapshot"))
        self.tracker = ParquetOutput(spark, settings.resolve("plan_tracker/published"))
        self.quarantine = ParquetOutput(
            spark, settings.resolve("plan_tracker/quarantine")
        )
        self._snapshot_lock = Lock()
        self._tracker_lock = Lock()
        self._built_in: dict[str, Callable[[], DataFrame]] = {
            "conversion_dataset": self.conversion_dataset,
            "limit_intervals": self.limit_intervals,
            "inference_dataset": self.inference_dataset,
        }

    def rebuild_snapshot(self, **metadata: object) -> None:
        """Rebuild and overwrite the default snapshot."""
        save_snapshot(
            self.snapshot,
            self.sources,
            self.policy,
            basis=repr(self.policy),
            **metadata,
        )

    def current_snapshot(self) -> DataFrame:
        """Return the default snapshot, building it first if it is missing, or stale and written by a collector."""
        with self._snapshot_lock:
            if not self.snapshot.exists():
                self.rebuild_snapshot()
            else:
                metadata = self.snapshot.note()
                source_fingerprint = self.sources.fingerprint(*DEFAULT_TABLES)
                if "basis" not in metadata:
                    validate_snapshot(self.snapshot, source_fingerprint, self.policy)
                elif (metadata["basis"], metadata.get("files")) != (
                    repr(self.policy),
                    source_fingerprint,
                ):
                    self.rebuild_snapshot()
        return self.snapshot.read()

    def register_tables(self) -> None:
        """Register the source tables and `current_snapshot` so that SQL in this session can query them by name."""
        self.sources.create_views()
        self._register_snapshot()

    def ingest_tracker(self, sheet: str | None = None, **metadata: object) -> None:
        """Overwrite the published manual plans from a CSV file if one is specified, otherwise from the sources."""
        if sheet is None:
            sheet = self.settings.tracker_sheet
            metadata = {"files": self._tracker_files(), **metadata}
        raw_df = (
            read_sheet(self.spark, sheet) if sheet else self.sources["plan_tracker"]
        )
        publish_tracker(
            parse_tracker(raw_df), self.tracker, self.quarantine, **metadata
        )

    def conversion_dataset(self) -> DataFrame:
        """Return the modelling dataset of defaulted users."""
        self.sources.require(*CONVERSION_TABLES)
        defaults, tracker = run_in_parallel(
            self.spark, lambda read: read(), (self._defaults, self._manual_plans)
        )
        bucketed_path = self.settings.positions_by_user and self.settings.resolve(
            self.settings.positions_by_user
        )
        return ConversionStudy(
            self.sources, defaults, tracker, self.policy, bucketed_path
        ).dataset()

    def limit_intervals(self) -> DataFrame:
        """Return every user's limit history as intervals."""
        return to_scaled_intervals(
            build_limit_timeline(self.sources), self.policy.primary_scale
        )

    def inference_dataset(self) -> DataFrame:
        """Return the model inputs for every overdraft that is live at the as-of date."""
        self.sources.require(*LIVE_TABLES)
        return build_live_overdrafts(
            self.sources, self._defaults(), self.policy, self.positions
        ).drop("defaulted")

    def query_names(self, mode: str) -> list[str]:
        """List a mode's queries in merge order: declared queries first, then the remaining SQL files by name."""
        declared = self.mode(mode).queries
        return [
            *declared,
            *(name for name in self._sql_files(mode) if name not in declared),
        ]

    def find_query(self, mode: str, name: str) -> Callable[[], DataFrame]:
        """Resolve a query name to its function without reading any data. Raise if the query is unknown."""
        if name not in (available := self.query_names(mode)):
            raise UnknownQueryError(f"mode {mode!r} offers {available}, not {name!r}")
        if file := self._sql_files(mode).get(name):
            return lambda: self._run_sql(file.read_text(encoding="utf-8"))
        if name not in self._built_in:
            raise UnknownQueryError(
                f"{name!r} is not built in, and mode {mode!r} has no {name}.sql"
            )
        return self._built_in[name]

    def run_query(self, mode: str, name: str) -> DataFrame:
        """Run one of a mode's queries and return its full result."""
        return self.find_query(mode, name)()

    def store_query(self, mode: str, name: str, **metadata: object) -> DataFrame:
        """Overwrite a query's result in the mode's raw folder and return the persisted data.

        A modelling dataset that fails a configured blocking check is not published and aborts the run.
        """
        df = self.run_query(mode, name)
        table = self.raw_table(mode, name)
        if name != "conversion_dataset" or not self.settings.blocking_checks:
            table.replace(df, **metadata)
        elif failures := release(
            df, table, self.settings.blocking_checks, **metadata
        ).failures:
            raise ReleaseRefusedError(table.path, failures)
        return table.read()

    def store_merge(
        self,
        mode: str,
        names: Sequence[str],
        on: str | Sequence[str],
        how: str,
        null_keys_match: bool = False,
        **metadata: object,
    ) -> DataFrame:
        """Join the persisted raw results in the given order and write the output to the mode's processed folder."""
        raw_dfs = [self.raw_table(mode, name).read() for name in names]
        table = self.merged_table(mode)
        table.replace(
            merge_frames(
                raw_dfs, on, how, hot_keys=True, null_keys_match=null_keys_match
            ),
            **metadata,
        )
        return table.read()

    def collect(
        self,
        mode: str = "training",
        on: str | Sequence[str] = "user_id",
        how: str = "inner",
        names: Sequence[str] | None = None,
        null_keys_match: bool = False,
    ) -> DataFrame:
        """Run and persist a mode's queries, or only those in ``names``, then join them and persist the result."""
        names = self.query_names(mode) if names is None else names
        validate_merge_args(names, how)
        for name in names:
            self.find_query(mode, name)
        run_in_parallel(
            self.spark, lambda name: self.store_query(mode, name), dict.fromkeys(names)
        )
        return self.store_merge(mode, names, on, how, null_keys_match)

    def mode(self, name: str) -> Mode:
        """Look up a configured mode by name."""
        if name not in self.settings.modes:
            raise UnknownModeError(
                f"the modes are {list(self.settings.modes)}, not {name!r}"
            )
        return self.settings.modes[name]

    def raw_table(self, mode: str, name: str) -> ParquetOutput:
        """Return the Parquet output for one query's result."""
        return self.output(f"{self.mode(mode).raw}/{name}")

    def merged_table(self, mode: str) -> ParquetOutput:
        """Return the Parquet output for a mode's merged dataset."""
        return self.output(f"{self.mode(mode).processed}/{MERGED_TABLE}")

    def output(self, path: str) -> ParquetOutput:
        """Return the deployment's Parquet output at ``path``, with ``user_id`` as its lookup key."""
        return ParquetOutput(
            self.spark, self.settings.resolve(path), lookup_key="user_id"
        )

    def _sql_files(self, mode: str) -> dict[str, Path]:
        if (folder := self.mode(mode).sql) is None:
            return {}
        if not (
            files := sorted(
                file for file in Path(folder).glob("*.sql") if file.is_file()
            )
        ):
            raise InputError(f"the folder {folder} of mode {mode!r} holds no SQL file")
        return {file.stem: file for file in files}

    def _run_sql(self, query: str) -> DataFrame:
        if re.search(
            rf"\b{self.settings.snapshot_table.rpartition('.')[2]}\b",
            query,
            re.IGNORECASE,
        ):
            self._register_snapshot()
        return self.sources.sql(query)

    def _register_snapshot(self) -> None:
        self.current_snapshot()
        with self._snapshot_lock:
            self.snapshot.register(self.settings.snapshot_table)

    def _defaults(self) -> DataFrame:
        return (
            self.current_snapshot()
            .select("user_id", "default_date", "default_reason")
            .distinct()
        )

    def _manual_plans(self) -> DataFrame:
        with self._tracker_lock:
            metadata = self.tracker.note()
            if not self.tracker.exists() or (
                "files" in metadata and metadata["files"] != self._tracker_files()
            ):
                self.ingest_tracker()
        return self.tracker.read()

    def _tracker_files(self) -> int:
        sheet = self.settings.tracker_sheet
        return (
            fingerprint(self.spark, sheet)
            if sheet
            else self.sources.fingerprint("plan_tracker")
        )
