"""Entry points for the published datasets. They write to a scratch folder unless ``output`` is given."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from headroom.config import DEFAULT_POLICY, Mode, Policy, Settings
from headroom.errors import UnknownModeError, UnknownQueryError
from headroom.operators.frames import create_local_df
from headroom.operators.joins import (
    lookup_join,
    build_key_filter,
    merge_frames,
    union_all,
)
from headroom.plans.conversion.study import CONVERSION_TABLES, ConversionStudy
from headroom.plans.datasets.behaviour import with_behaviour_features
from headroom.plans.datasets.cases import CaseFileReader, Users
from headroom.plans.datasets.collector import DatasetCollector
from headroom.plans.datasets.live import (
    LIVE_TABLES,
    compute_default_rates,
    build_live_overdrafts,
    compute_stability_index,
)
from headroom.plans.datasets.panel import build_panel, month_ends
from headroom.plans.datasets.refresh import refresh
from headroom.plans.datasets.release import BLOCKING_CHECKS, STRICT_CHECKS, release
from headroom.plans.datasets.screening import screen_drivers
from headroom.plans.defaults.snapshot import find_defaults
from headroom.plans.limits.timeline import build_limit_timeline, to_scaled_intervals
from headroom.session import run_in_parallel
from headroom.sources.catalog import Sources
from headroom.sources.outputs import ParquetOutput, publish
from headroom.sources.scratch import materialize, create_scratch_folder
from headroom.sources.warehouse import extract

EXAMPLE_SQL_FOLDER = str(Path(__file__).with_name("training"))

# (as-of date, blocking checks) per attempt: last year's release, then this year's with strict and standard checks.
RELEASE_ATTEMPTS = (
    (date(2023, 9, 30), BLOCKING_CHECKS),
    (None, STRICT_CHECKS),
    (None, BLOCKING_CHECKS),
)

# Deployment smoke test: every available query, plus one unknown query and one unknown mode.
SMOKE_REQUESTS = (
    ("training", "conversion_dataset"),
    ("training", "limit_intervals"),
    ("inference", "inference_dataset"),
    ("inference", "limit_intervals"),
    ("scoring", "limit_intervals"),
)

# Source tables keyed by user_id, and partly keyed tables mapped to a predicate for the rows that lack that key.
_KEYED_BY_USER = (
    "bank_users",
    "limit_history",
    "daily_overdraft",
    "arrears",
    "bureau_log",
)
_PARTLY_KEYED_BY_USER = {
    "collection_log": "feed <=> 'action_v2'",
    "ledger_txn": "book <=> 'loan'",
}


def conversion_dataset(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    lookback_days: int | None = None,
    near_limit_share: float | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build the modelling dataset: each defaulted user's limit, balance, exposure and conversion factor.

    Reads the default snapshot and manual plans persisted under ``output``. ``lookback_days`` and
    ``near_limit_share`` override the policy values, which default to 365 and 0.05.
    """
    policy = policy.but(lookback_days=lookback_days, near_limit_share=near_limit_share)
    return _collector(spark, data_dir, policy, output).conversion_dataset()


def conversion_dataset_by_user(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    output: str | None = None,
) -> DataFrame:
    """Build the modelling dataset from a positions table bucketed and sorted by user under ``output``.

    The table is built once per extract. Later studies reuse it under any policy without shuffling the daily snapshots.
    """
    return _collector(
        spark, data_dir, policy, output, positions_by_user="positions_by_user"
    ).conversion_dataset()


def conversion_dataset_by_month(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    copy_to: str | None = None,
) -> DataFrame:
    """Write a copy of the daily snapshots partitioned by month, and build the modelling dataset from it.

    Partition pruning limits the scan to the months the study needs. This applies to any extract written ``by_month``.
    """
    sources = Sources(spark, data_dir)
    partitioned = Sources(spark, copy_to or create_scratch_folder(spark, "months"))
    extract(sources, partitioned.folder, ["daily_overdraft"], by_month=True)
    return ConversionStudy.from_sources(
        sources.replacing(daily_overdraft=partitioned["daily_overdraft"]), policy
    ).dataset()


def cohort_panel(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    first_month_end: date | None = None,
    last_month_end: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write one row per live overdraft and month end, with its one-year outcome and realized conversion factor.

    The date range defaults to the policy's calendar start through its as-of date. Later months are rejected because
    their outcomes are not known yet. Overwrites ``cohort_panel`` in the training mode's processed folder.
    """
    cohort_dates = month_ends(
        first_month_end or policy.calendar_start,
        last_month_end or policy.as_of,
        policy.as_of,
    )
    collector = _collector(spark, data_dir, policy, output)
    panel = build_panel(
        ConversionStudy.from_sources(collector.sources, policy), cohort_dates
    )
    return publish(
        panel,
        collector.settings.resolve(
            f"{collector.mode('training').processed}/cohort_panel"
        ),
    )


def inference_dataset(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    as_of: date | None = None,
    output: str | None = None,
    positions: str | None = None,
) -> DataFrame:
    """Write the limit, balance, utilization, age and rating of every live overdraft to the inference folder.

    ``positions`` optionally names the table written by ``daily_positions``, to avoid scanning all years of snapshots.
    """
    collector = _collector(spark, data_dir, policy.but(as_of=as_of), output, positions)
    return collector.store_query("inference", "inference_dataset")


def risk_drivers(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    output: str | None = None,
    by_user: str | None = None,
) -> DataFrame:
    """Write each training and live user's rating and trailing-year utilization, arrears and dunning features.

    Training users are observed on their reference date and live users on the as-of date. Both get the same
    point-in-time features, computed from earlier events only and written to ``risk_drivers`` in their mode's
    processed folder. ``by_user`` optionally names a folder for the positions table bucketed by user.
    """
    settings = Settings(
        data_dir, output or create_scratch_folder(spark, "features"), policy
    )
    study = _create_study(spark, data_dir, policy, by_user)
    training_df, live_df = _build_training_and_live(study)
    keys_df = _training_observation_keys(training_df).union(
        live_df.selectExpr("'inference'", "user_id", f"DATE '{policy.as_of}'")
    )
    features = with_behaviour_features(
        study.sources, study.positions, materialize(keys_df, "observed"), policy
    )
    features = materialize(features, "features")
    folders = {
        mode: settings.resolve(f"{settings.modes[mode].processed}/risk_drivers")
        for mode in settings.modes
    }
    return union_all(
        publish(features.filter(f"run_mode = '{mode}'"), folder)
        for mode, folder in folders.items()
    )


def risk_driver_screening(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    by_user: str | None = None,
) -> DataFrame:
    """Report each candidate risk driver's completeness and univariate rank correlation with the conversion factor."""
    study = _create_study(spark, data_dir, policy, by_user)
    dataset = materialize(study.dataset(), "dataset")
    features = with_behaviour_features(
        study.sources, study.positions, _training_observation_keys(dataset), policy
    )
    return screen_drivers(materialize(dataset.join(features, "user_id"), "features"))


def training_set_inner(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    on: str = "user_id",
    how: str = "inner",
    output: str | None = None,
) -> DataFrame:
    """Build the training set of defaulted users by joining the modelling dataset to their limit intervals."""
    return _collector(spark, data_dir, policy, output).collect("training", on, how)


def training_set_left(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    on: str = "user_id",
    how: str = "left",
    output: str | None = None,
) -> DataFrame:
    """Build the training set of all users by left-joining the limit intervals to the modelling dataset."""
    names = ("limit_intervals", "conversion_dataset")
    return _collector(spark, data_dir, policy, output).collect(
        "training", on, how, names
    )


def sql_folder_training_set(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    sql_folder: str = EXAMPLE_SQL_FOLDER,
    on: str | Sequence[str] = "user_id",
    how: str = "left",
    output: str | None = None,
) -> DataFrame:
    """Build a training set by running every SQL file in a local folder and joining the results in file name order.

    These files, and any later SQL in the session, can query the sources and ``default_snapshot`` by name.
    """
    modes = {"training": Mode((), "training/raw", "training/processed", sql_folder)}
    collector = _collector(spark, data_dir, policy, output, modes=modes)
    merged_df = collector.collect("training", on, how)
    collector.register_tables()
    return merged_df


def gated_dataset_release(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    attempts: Sequence[tuple[date | None, Collection[str]]] = RELEASE_ATTEMPTS,
    target: str | None = None,
) -> DataFrame:
    """Try to release the modelling dataset to ``target``, and report the version readers see after each attempt.

    Each attempt is a pair of an as-of date (``None`` uses the policy's) and its blocking checks.
    """
    target_table = _resolve_release_target(spark, target)
    report_rows = []
    build_candidate = cache(
        lambda as_of: _create_study(spark, data_dir, policy.but(as_of=as_of)).dataset()
    )
    for attempt_no, (as_of, blocking) in enumerate(attempts, start=1):
        result = release(
            build_candidate(as_of), target_table, blocking, attempt_no=attempt_no
        )
        check_summary = (
            sum(result.failures.values()),
            ",".join(result.failures) or None,
            not result.failures,
        )
        published = (
            (target_table.note().get("attempt_no"), target_table.read().count())
            if target_table.exists()
            else (None, None)
        )
        report_rows.append((attempt_no, result.row_count, *check_summary, *published))
    schema = """attempt_no int, candidate_rows long, blocking_hits long, failed_checks string, released boolean,
                visible_attempt int, visible_rows long"""
    return create_local_df(spark, schema, report_rows)


def release_checks(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    as_of: date | None = None,
    target: str | None = None,
    blocking: Collection[str] = BLOCKING_CHECKS,
) -> DataFrame:
    """Release the modelling dataset to ``target`` if all blocking checks pass, and report the result of every check.

    The metrics match those of ``anomaly_checks``, but are collected by the write job itself.
    """
    dataset = _create_study(spark, data_dir, policy.but(as_of=as_of)).dataset()
    result = release(dataset, _resolve_release_target(spark, target), blocking)
    report_rows = (
        (name, hits, result.max_factors[name], name in blocking)
        for name, hits in result.hit_counts.items()
    )
    return create_local_df(
        spark,
        "check_name string, hit_count long, max_factor double, is_blocking boolean",
        report_rows,
    )


def named_query_run(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    requests: Sequence[tuple[str, str]] = SMOKE_REQUESTS,
    output: str | None = None,
) -> DataFrame:
    """Run queries by mode and name, and report each one's row and user counts or the reason it was rejected."""
    collector = _collector(spark, data_dir, policy, output)
    return union_all(
        run_in_parallel(
            spark, lambda request: _run_named_query(collector, *request), requests
        )
    )


def full_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    pause_after: str = "default_snapshot",
    output: str | None = None,
) -> DataFrame:
    """Run a full refresh with a pause after one stage (e.g. for snapshot sign-off), and report on each stage."""
    output = output or create_scratch_folder(spark, "refresh")
    refresh(_collector(spark, data_dir, policy, output), stop_after=pause_after)
    return refresh(_collector(spark, data_dir, policy, output))


def user_lookup(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    user_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return the training rows for ``user_ids``, defaulting to the users on the analysts' watch list.

    The user filter is pushed down to the source tables. Rows linked to a user only through an account or a loan
    are kept here and filtered out by downstream joins.
    """
    sources = Sources(spark, data_dir)
    sources.require(*CONVERSION_TABLES)
    if user_ids is None:
        users = sources["bank_users"].filter("is_watched")
    else:
        users = spark.range(1).select(
            explode(lit(list(user_ids)).cast("array<string>")).alias("user_id")
        )
    filter_users = build_key_filter(users, "user_id")
    filtered_dfs = {name: filter_users(sources[name]) for name in _KEYED_BY_USER}
    for name, is_unkeyed in _PARTLY_KEYED_BY_USER.items():
        filtered_dfs[name] = filter_users(
            sources[name].filter(f"NOT {is_unkeyed}")
        ).union(sources[name].filter(is_unkeyed))
    sources = sources.replacing(**filtered_dfs)
    intervals = to_scaled_intervals(build_limit_timeline(sources), policy.primary_scale)
    return lookup_join(
        intervals,
        ConversionStudy.from_sources(sources, policy).dataset(),
        ["user_id"],
        "left",
    )


def stored_user_lookup(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    user_ids: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Look up ``user_ids`` (default: the watch list) in the merged training set persisted under ``output``.

    An existing training set is never rebuilt. If there is none, it is first built for all users.
    """
    collector = _collector(spark, data_dir, policy, output)
    if not collector.merged_table("training").exists():
        training_set_left(spark, data_dir, policy, output=collector.settings.output)
    return CaseFileReader(collector).rows(_resolve_users(collector.sources, user_ids))


def user_case_file(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    user_ids: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return a timeline of limits, balances, default triggers and conversion factor for each of ``user_ids``.

    Defaults to the watch list. Reads the results persisted under ``output``, building them only if they are missing.
    """
    collector = _collector(spark, data_dir, policy, output)
    reader = CaseFileReader(collector)
    if not reader.exist():
        reader.store()
    return reader.timeline(_resolve_users(collector.sources, user_ids))


def dataset_outer_merge(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Full outer join the modelling dataset and the live portfolio on ``user_id``, suffixing overlapping columns."""
    return merge_frames(
        _build_training_and_live(_create_study(spark, data_dir, policy)),
        "user_id",
        "outer",
    )


def population_stability(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Measure utilization drift between the modelling dataset and the live portfolio.

    Returns one row per utilization band. Factors estimated on one population generalize poorly to a very different one.
    """
    return compute_stability_index(
        *_build_training_and_live(_create_study(spark, data_dir, policy))
    )


def default_rate_by_rating(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report the default rate by bureau rating for overdrafts that were live at the as-of date.

    Users without a rating are grouped under ``UNRATED``.
    """
    sources = Sources(spark, data_dir)
    sources.require(*LIVE_TABLES)
    return compute_default_rates(
        build_live_overdrafts(sources, find_defaults(sources, policy), policy)
    )


def _collector(
    spark: SparkSession,
    data_dir: str,
    policy: Policy,
    output: str | None,
    positions: str | None = None,
    **kwargs: Any,
) -> DatasetCollector:
    return DatasetCollector(
        spark,
        Settings(
            data_dir,
            output or create_scratch_folder(spark, "datasets"),
            policy,
            **kwargs,
        ),
        positions,
    )


def _create_study(
    spark: SparkSession, data_dir: str, policy: Policy, by_user: str | None = None
) -> ConversionStudy:
    return ConversionStudy.from_sources(Sources(spark, data_dir), policy, by_user)


def _resolve_release_target(spark: SparkSession, target: str | None) -> ParquetOutput:
    return ParquetOutput(
        spark, target or f"{create_scratch_folder(spark, 'release')}/conversion_dataset"
    )


def _resolve_users(sources: Sources, user_ids: Sequence[str] | None) -> Users:
    return sources["bank_users"].filter("is_watched") if user_ids is None else user_ids


def _training_observation_keys(dataset: DataFrame) -> DataFrame:
    return dataset.selectExpr(
        "'training' AS run_mode", "user_id", "date(reference_date) AS observed_on"
    )


def _run_named_query(collector: DatasetCollector, mode: str, name: str) -> DataFrame:
    try:
        summary_df = collector.run_query(mode, name).selectExpr(
            "'ok' AS outcome",
            "count(*) AS row_count",
            "count(DISTINCT user_id) AS user_count",
        )
    except (UnknownModeError, UnknownQueryError) as error:
        summary_df = collector.spark.sql(
            "SELECT :outcome AS outcome, bigint(NULL) AS row_count, bigint(NULL) AS user_count",
            {
                "outcome": (
                    "unknown_mode"
                    if isinstance(error, UnknownModeError)
                    else "unknown_query"
                )
            },
        )
    return summary_df.select(
        lit(mode).alias("run_mode"), lit(name).alias("query_name"), "*"
    )


def _build_training_and_live(study: ConversionStudy) -> list[DataFrame]:
    return [
        study.dataset(),
        build_live_overdrafts(study.sources, study.defaults, study.policy).drop(
            "defaulted"
        ),
    ]
