"""Published results are plain Parquet, hold only the last run, and never rest on a stale snapshot."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from headroom.errors import InputError
from headroom.plans.datasets.queries import (
    inference_dataset,
    training_set_inner,
    training_set_left,
)
from headroom.plans.defaults.queries import default_snapshot, default_snapshot_as_text
from headroom.plans.models.queries import exposure_forecast
from headroom.plans.repayment.queries import plan_tracker_ingest
from headroom.session import run_in_parallel
from headroom.sources.outputs import ParquetOutput
from tests.support import (
    make_limit_change,
    on,
    to_sorted_rows,
    make_worst_rating,
    write_tables,
)

# For each job: the parameter that names its folder, the result's path in there, and its users in the second run.
PUBLISHERS = {
    training_set_inner: ("output", "training/processed/merged_data", ["b", "c"]),
    training_set_left: ("output", "training/raw/limit_intervals", ["b", "c", "d"]),
    inference_dataset: ("output", "inference/raw/inference_dataset", ["d"]),
    default_snapshot_as_text: ("target", "", ["b", "c"]),
    plan_tracker_ingest: ("folder", "published", ["d"]),
    exposure_forecast: ("folder", "inference/processed/exposure_forecast", ["d"]),
}


def write_lender_tables(folder, defaulted: str, live: str) -> str:
    """Write a made-up lender whose users are single letters."""
    return write_tables(
        folder,
        limit_history=[
            make_limit_change(seq, user, "2021-06-01", 100000)
            for seq, user in enumerate(defaulted + live)
        ],
        bureau_log=[
            make_worst_rating(number, user, "2023-06-01")
            for number, user in enumerate(defaulted)
        ],
        plan_tracker=[(1, f"0,Running,{live},,1.5.2023")],
    )


def test_a_second_run_on_changed_sources_replaces_the_first(spark, tmp_path):
    def run(job):
        job(
            spark,
            str(tmp_path / "sources"),
            **{PUBLISHERS[job][0]: str(tmp_path / job.__name__)},
        )

    for defaulted, live in (("a", "b"), ("bc", "d")):
        write_lender_tables(tmp_path / "sources", defaulted, live)
        run_in_parallel(spark, run, PUBLISHERS)
    for job, (_, result, users) in PUBLISHERS.items():
        path = str(tmp_path / job.__name__ / result)
        assert sorted(pd.read_parquet(path).user_id) == users
        assert (
            sorted(row.user_id for row in spark.read.parquet(path).collect()) == users
        )


def test_a_failed_write_leaves_the_earlier_result(spark, tmp_path):
    output = ParquetOutput(spark, str(tmp_path / "result"))
    output.replace(spark.range(2), run=1)
    with pytest.raises(PySparkException):
        output.replace(
            spark.range(1).selectExpr("bigint(raise_error('stopped')) AS id"), run=2
        )
    assert (to_sorted_rows(spark.read.parquet(output.path)), output.note()) == (
        [(0,), (1,)],
        {"run": 1},
    )


def test_a_folder_with_other_files_is_left_alone(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(InputError, match="not an earlier result"):
        ParquetOutput(spark, str(tmp_path)).replace(spark.range(1))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_a_snapshot_that_ends_too_early_or_predates_the_sources_is_refused(
    spark, tmp_path
):
    sources = write_lender_tables(tmp_path / "sources", "a", "b")
    default_snapshot(
        spark, sources, as_of=on("2021-09-30"), target=f"{tmp_path}/default_snapshot"
    )
    with pytest.raises(InputError, match="ends on 2022-10-03"):
        inference_dataset(spark, sources, output=str(tmp_path))
    write_lender_tables(tmp_path / "sources", "ab", "c")
    with pytest.raises(InputError, match="have changed"):
        inference_dataset(spark, sources, as_of=on("2021-09-30"), output=str(tmp_path))
