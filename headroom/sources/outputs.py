"""Job outputs, published as plain Parquet folders that Spark, pandas or any other reader can open by path."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from headroom.errors import InputError
from headroom.sources.files import SharedPath

# Parquet readers skip names that begin with an underscore.
METADATA_FILE = "_record.json"
REPLACED, REFUSED = "_replaced", "_refused"

# A lookup decodes whole row groups, so outputs optimized for lookups use small row groups.
LOOKUP_ROW_GROUP_BYTES = 8 << 20


class ParquetOutput:
    """A Parquet folder that is fully overwritten on each run.

    Data is written to a sibling staging folder and renamed once complete, so a failed job leaves the previous output
    intact. The previous output is archived under ``_replaced`` in the parent folder rather than deleted. Keyword
    arguments to a write are stored as metadata and returned by `note`. Concurrent writers are not supported.

    If the data has the ``lookup_key`` column, each file is sorted by it, which needs no shuffle. When filtering on a
    few keys, Parquet statistics then prune most of a file's row groups, and Bloom filters prune the other non-matches.
    """

    def __init__(
        self, spark: SparkSession, path: str, lookup_key: str | None = None
    ) -> None:
        self.spark = spark
        self.lookup_key = lookup_key
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return self._at(f"{self.path}/{METADATA_FILE}").exists()

    def note(self) -> dict[str, Any]:
        """Return the metadata of the last completed write, or an empty dict if there is none."""
        return self._record()["note"] if self.exists() else {}

    def read(self) -> DataFrame:
        """Read the output. The returned DataFrame is valid until the next write."""
        if not self.exists():
            raise FileNotFoundError(f"no result has been published at {self.path}")
        return self.spark.read.schema(
            StructType.fromJson(self._record()["schema"])
        ).parquet(self.path)

    def replace(self, df: DataFrame, **note: Any) -> None:
        """Overwrite the output with ``df``. Raise `InputError` if the folder is non-empty and not a previous output."""
        self.promote(self.draft(df, lambda: note))

    def draft(
        self,
        df: DataFrame,
        note: Callable[[], dict[str, Any]],
        partition_by: str | None = None,
    ) -> SharedPath:
        """Write ``df`` to a hidden staging folder and return it. ``note`` is called for metadata after the write."""
        if self._at(self.path).names() and not self.exists():
            raise InputError(
                f"{self.path} holds files that are not an earlier result; choose another folder"
            )
        staging_dir = self._at(self._beside("_draft-"))
        self._writer(df).parquet(staging_dir.path, partitionBy=partition_by)
        self._at(f"{staging_dir.path}/{METADATA_FILE}").publish_text(
            json.dumps({"note": note(), "schema": df.schema.jsonValue()})
        )
        return staging_dir

    def promote(self, staging_dir: SharedPath) -> None:
        """Archive any previous output and rename the staging folder from `draft` to the output path."""
        if (previous_output := self._at(self.path)).exists():
            previous_output.rename(self._beside(f"{REPLACED}/"))
        staging_dir.rename(self.path)

    def set_aside(self, staging_dir: SharedPath) -> str:
        """Quarantine a rejected `draft` under ``_refused`` in the parent folder and return its new path."""
        path = self._beside(f"{REFUSED}/")
        staging_dir.rename(path)
        return path

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.lookup_key not in df.columns:
            return df.write
        options = {
            "parquet.block.size": LOOKUP_ROW_GROUP_BYTES,
            f"parquet.bloom.filter.enabled#{self.lookup_key}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
            # Parquet omits the Bloom filter for fully dictionary-encoded columns, and a dictionary costs more to read.
            f"parquet.enable.dictionary#{self.lookup_key}": False,
        }
        return df.sortWithinPartitions(self.lookup_key).write.options(**options)

    def _beside(self, prefix: str) -> str:
        """Return a unique path in the parent folder, replacing ``=`` so that Spark does not treat it as a partition."""
        parent, _, name = self._at(self.path).qualified.rpartition("/")
        return f"{parent}/{prefix}{name.replace('=', '-')}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def _record(self) -> dict[str, Any]:
        return json.loads(self._at(f"{self.path}/{METADATA_FILE}").read_text())

    def _at(self, path: str) -> SharedPath:
        return SharedPath(self.spark, path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet folder at ``path`` with ``df`` and read it back."""
    output = ParquetOutput(df.sparkSession, path)
    output.replace(df)
    return output.read()
