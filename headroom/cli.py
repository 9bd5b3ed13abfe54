"""Command-line interface with one subcommand per job. Paths and policy are read from a settings file."""

from __future__ import annotations

import inspect
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from headroom.config import load_settings
from headroom.errors import InputError, ReleaseRefusedError
from headroom.operators.joins import MERGE_JOIN_TYPES
from headroom.plans.conversion.profile import CHECKS
from headroom.plans.datasets.cases import CaseFileReader
from headroom.plans.datasets.collector import MERGED_TABLE, DatasetCollector
from headroom.plans.datasets.queries import user_lookup
from headroom.plans.datasets.refresh import refresh
from headroom.plans.datasets.release import BLOCKING_CHECKS, release
from headroom.registry import entry_points
from headroom.session import build_session
from headroom.sources.increments import WATERMARK_COLUMNS, extract_increments
from headroom.sources.outputs import publish
from headroom.sources.schemas import SCHEMAS
from headroom.sources.warehouse import open_warehouse, extract_warehouse

# Names of the entry point parameters that take a storage path for tables, models or checkpoints.
_PATH_PARAMETERS = ("target", "folder", "output", "quarantine")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand, print the first rows of its result, and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        print(
            "\n".join(
                f"{name:30}{job.__doc__.splitlines()[0]}"
                for name, job in entry_points().items()
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("headroom").setLevel(logging.INFO)
    try:
        settings = load_settings(arguments.config)
        arguments.run(
            DatasetCollector(spark or build_session(), settings), arguments
        ).show(arguments.show, truncate=40)
    except (FileNotFoundError, InputError) as error:
        print(f"headroom: {error}", file=sys.stderr)
        return 2
    return 0


def _extract(collector: DatasetCollector, arguments: Namespace) -> DataFrame:
    """Extract tables and SQL file results from the warehouse into a new directory."""
    tables = arguments.table or ([] if arguments.sql else list(SCHEMAS))
    target_dir = arguments.into or collector.settings.sources
    return extract_warehouse(
        collector.spark,
        arguments.warehouse,
        target_dir,
        tables,
        arguments.sql,
        arguments.by_month,
    )


def _catch_up(collector: DatasetCollector, arguments: Namespace) -> DataFrame:
    """Incrementally load the rows added to the warehouse's log tables since the last run."""
    watermark_columns = {
        name: WATERMARK_COLUMNS[name] for name in arguments.table or WATERMARK_COLUMNS
    }
    target_dir = arguments.into or collector.settings.sources
    return extract_increments(
        open_warehouse(collector.spark, arguments.warehouse),
        target_dir,
        watermark_columns,
        arguments.by_month,
    )


def _tracker(collector: DatasetCollector, arguments: Namespace) -> DataFrame:
    """Publish the manual repayment plans and show the quarantined records."""
    collector.ingest_tracker(arguments.sheet)
    return collector.quarantine.read()


def _snapshot(collector: DatasetCollector, arguments: Namespace) -> DataFrame:
    """Rebuild the default snapshot table and register it in the catalog."""
    collector.rebuild_snapshot()
    return collector.snapshot.register(collector.settings.snapshot_table)


def _sql(collector: DatasetCollector, arguments: Namespace) -> DataFrame:
    """Run a Spark SQL query over the source tables and the default snapshot."""
    collector.register_tables()
    return collector.spark.sql(arguments.query)


def _query(collector: DatasetCollector, arguments: Namespace) -> DataFrame:
    """Run one of a mode's queries and write its result to the mode's raw directory."""
    return collector.store_query(arguments.mode, arguments.name)


def _collect(collector: DatasetCollector, arguments: Namespace) -> DataFrame:
    """Run all of a mode's queries and join their results."""
    return collector.collect(
        arguments.mode,
        arguments.on,
        arguments.how,
        null_keys_match=arguments.null_keys_match,
    )


def _refresh(collector: DatasetCollector, arguments: Namespace) -> DataFrame:
    """Rebuild all stages up to the training set, or resume an interrupted refresh."""
    return refresh(collector, arguments.stop_after, arguments.restart)


def _release(collector: DatasetCollector, arguments: Namespace) -> DataFrame:
    """Release the modelling dataset unless a blocking check fails."""
    target = collector.output(arguments.to)
    blocking_checks = (
        arguments.block or collector.settings.blocking_checks or BLOCKING_CHECKS
    )
    if failures := release(
        collector.conversion_dataset(), target, blocking_checks
    ).failures:
        raise ReleaseRefusedError(target.path, failures)
    return target.read()


def _lookup(collector: DatasetCollector, arguments: Namespace) -> DataFrame:
    """Look up the given users in a stored result, or compute their training rows from the sources."""
    if arguments.from_sources:
        return user_lookup(
            collector.spark,
            collector.settings.sources,
            collector.policy,
            user_ids=arguments.user_id,
        )
    return CaseFileReader(collector).rows(
        arguments.user_id, arguments.result, arguments.mode
    )


def _case(collector: DatasetCollector, arguments: Namespace) -> DataFrame:
    """Show the given users' timelines from the stored case files."""
    reader = CaseFileReader(collector)
    if arguments.store:
        reader.store()
    return reader.timeline(arguments.user_id).orderBy("user_id", "entry_no")


def _run(collector: DatasetCollector, arguments: Namespace) -> DataFrame:
    """Run any job shown by "list" and write its result under jobs/<name> in the output directory."""
    job = entry_points()[arguments.name]
    job_dir = collector.settings.resolve(f"jobs/{arguments.name}")
    available_kwargs = {
        "policy": collector.policy,
        **dict.fromkeys(_PATH_PARAMETERS, f"{job_dir}/kept"),
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    return publish(
        job(collector.spark, collector.settings.sources, **job_kwargs),
        f"{job_dir}/result",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="headroom",
        description="Overdraft default, exposure and conversion jobs on Spark.",
    )
    parser.add_argument(
        "--config",
        default="headroom.toml",
        help="the settings file (default: %(default)s)",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to print (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe every job.")

    def add_command(
        name: str, handler: Callable[[DatasetCollector, Namespace], DataFrame]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    extract_parser = add_command("extract", _extract)
    catch_up_parser = add_command("catch-up", _catch_up)
    for command_parser, tables in (
        (extract_parser, SCHEMAS),
        (catch_up_parser, WATERMARK_COLUMNS),
    ):
        command_parser.add_argument(
            "--warehouse",
            default=os.environ.get("WAREHOUSE_URL"),
            required="WAREHOUSE_URL" not in os.environ,
            help="a jdbc: URL, or a folder of unloaded Parquet tables (default: $WAREHOUSE_URL)",
        )
        command_parser.add_argument(
            "--into", help="the folder of the copies (default: the configured sources)"
        )
        command_parser.add_argument(
            "--table",
            action="append",
            choices=tables,
            help="a table to pull (default: all)",
        )
        command_parser.add_argument(
            "--by-month",
            action="store_true",
            help="partition the daily snapshots by month",
        )
    extract_parser.add_argument(
        "--sql", action="append", default=[], metavar="FILE", help="a query to pull"
    )

    add_command("tracker", _tracker).add_argument(
        "--sheet", help="a CSV file to read instead of the source table"
    )
    add_command("snapshot", _snapshot)

    query_parser = add_command("query", _query)
    query_parser.add_argument("mode")
    query_parser.add_argument("name")

    collect_parser = add_command("collect", _collect)
    collect_parser.add_argument("--mode", default="training")
    collect_parser.add_argument(
        "--on", nargs="+", default=["user_id"], metavar="COLUMN"
    )
    collect_parser.add_argument("--how", choices=MERGE_JOIN_TYPES, default="inner")
    collect_parser.add_argument(
        "--null-keys-match",
        action="store_true",
        help="let a null key match other null keys",
    )

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "--restart",
        action="store_true",
        help="start afresh even if the last refresh is unfinished",
    )
    refresh_parser.add_argument("--stop-after", metavar="STAGE")

    release_parser = add_command("release", _release)
    release_parser.add_argument(
        "--to",
        default="released/conversion_dataset",
        help="the target folder (default: %(default)s)",
    )
    release_parser.add_argument(
        "--block",
        action="append",
        choices=CHECKS,
        help="a check whose hits refuse the release",
    )

    lookup_parser = add_command("lookup", _lookup)
    lookup_parser.add_argument("user_id", nargs="+")
    lookup_parser.add_argument(
        "--result",
        default=MERGED_TABLE,
        help="the stored result (default: %(default)s)",
    )
    lookup_parser.add_argument("--mode", default="training")
    lookup_parser.add_argument(
        "--from-sources", action="store_true", help="read no stored result"
    )

    case_parser = add_command("case", _case)
    case_parser.add_argument("user_id", nargs="*")
    case_parser.add_argument(
        "--store", action="store_true", help="first build the case files of all users"
    )

    add_command("sql", _sql).add_argument("query")
    add_command("run", _run).add_argument(
        "name", choices=entry_points(), metavar="name"
    )
    return parser
