"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from headroom.sources.files import TemporaryFolder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder of our own under ``spark.checkpoint.dir``; it lasts as long as the application."""
    return TemporaryFolder(spark, _get_checkpoint_root(spark), f"headroom-{label}").path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This computes a shared result once and truncates its lineage. Unlike a checkpoint, the files also give the
    planner accurate size statistics, so the result is broadcast only if it is small.
    """
    return _write_and_read(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession, label)
    )


@contextmanager
def staged(
    spark: SparkSession, rows: DataFrame, label: str, **options: int | str
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the block exits, so that long-running jobs do not accumulate them.

    ``options`` are passed to the Parquet writer.
    """
    folder = TemporaryFolder(spark, _get_checkpoint_root(spark), f"headroom-{label}")
    try:
        yield _write_and_read(spark, rows, folder.path, **options)
    finally:
        folder.discard()


def _write_and_read(
    spark: SparkSession, rows: DataFrame, folder: str, **options: int | str
) -> DataFrame:
    rows.write.options(**options).parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the system temp folder in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"
