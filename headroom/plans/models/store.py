"""Versioned model persistence on shared storage. As with stored tables, new versions are published atomically."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from headroom.sources.tables import VersionLog


class ModelStore:
    """Store model parameters as human-readable JSON, alongside an optional Spark ML model."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._versions = VersionLog(spark, path)

    def save(
        self, parameters: Mapping[str, Any], spark_model: MLWritable | None = None
    ) -> None:
        """Save a fitted model and publish it as the latest version."""
        folder = self._versions.new_folder() if spark_model else None
        if spark_model:
            spark_model.save(f"{self.path}/{folder}")
        self._versions.publish(
            self._versions.latest(), parameters=parameters, folder=folder
        )

    def load(self) -> tuple[dict[str, Any], str | None]:
        """Return the latest version's parameters and the path to its Spark ML model, if any."""
        version = self._versions.latest()
        if not version:
            raise FileNotFoundError(f"no model has been stored at {self.path}")
        return (
            version["parameters"],
            version["folder"] and f"{self.path}/{version['folder']}",
        )
