"""Resumable full refresh of the pipeline, from the source tables to the merged training set."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from headroom.errors import InputError
from headroom.operators.joins import union_all
from headroom.plans.conversion.study import CONVERSION_TABLES
from headroom.plans.datasets.collector import DatasetCollector
from headroom.sources.outputs import ParquetOutput
from headroom.sources.tables import VersionedTable

logger = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A refresh stage: its output table and a function that overwrites it, saving its keyword arguments as metadata."""

    name: str
    table: VersionedTable | ParquetOutput
    build: Callable[..., object]


def refresh(
    collector: DatasetCollector, stop_after: str | None = None, restart: bool = False
) -> DataFrame:
    """Run all stages in order, or resume an incomplete refresh that used the same settings and source files.

    A stage's completion is committed in the same write that publishes its table, so a partially written stage
    counts as incomplete and is rerun. ``restart`` ignores the progress of an incomplete refresh.

    Returns one row per stage reached, with the number of the run that wrote it and its row and user counts.
    """
    stages = _build_stages(collector)
    stage_names = [stage.name for stage in stages]
    if stop_after is not None and stop_after not in stage_names:
        raise InputError(f"the stages are {stage_names}, not {stop_after!r}")

    input_signature = repr(
        (collector.settings, collector.sources.fingerprint(*CONVERSION_TABLES))
    )
    completed = _get_completed_stage_metadata(stages, input_signature)
    if restart or len(completed) == len(stages):
        completed = []
    run_no = completed[-1]["run_no"] + 1 if completed else 1

    selected_stages = (
        stages[: stage_names.index(stop_after) + 1] if stop_after else stages
    )
    for stage in selected_stages[len(completed) :]:
        metadata = {
            "id": uuid.uuid4().hex,
            "follows": completed[-1]["id"] if completed else input_signature,
            "run_no": run_no,
        }
        logger.info("refresh run %d: building %s", run_no, stage.name)
        stage.build(**metadata)
        completed.append(metadata)
    return union_all(
        _summarize_stage(stage, metadata["run_no"])
        for stage, metadata in zip(selected_stages, completed)
    )


def _get_completed_stage_metadata(
    stages: list[Stage], input_signature: str
) -> list[dict]:
    """Return the metadata of the leading stages, stopping at the first one not built on its current upstream input."""
    completed: list[dict] = []
    for stage in stages:
        metadata = stage.table.note()
        if metadata.get("follows") != (
            completed[-1]["id"] if completed else input_signature
        ):
            break
        completed.append(metadata)
    return completed


def _build_stages(collector: DatasetCollector) -> list[Stage]:
    queries = collector.query_names("training")
    merge = partial(collector.store_merge, "training", queries, "user_id", "inner")
    return [
        Stage("plan_tracker_ingest", collector.tracker, collector.ingest_tracker),
        Stage("default_snapshot", collector.snapshot, collector.rebuild_snapshot),
        *(
            Stage(
                name,
                collector.raw_table("training", name),
                partial(collector.store_query, "training", name),
            )
            for name in queries
        ),
        Stage("training_set_inner", collector.merged_table("training"), merge),
    ]


def _summarize_stage(stage: Stage, run_no: int) -> DataFrame:
    return stage.table.read().selectExpr(
        f"'{stage.name}' AS stage",
        f"{run_no} AS run_no",
        "count(*) AS row_count",
        "count(DISTINCT user_id) AS user_count",
    )
