"""Spark catalog integration for versioned tables: named tables for SQL and bucketed tables for joins.

Catalog entries are external tables pointing at one version's folder, so Spark never moves or deletes their files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headroom.errors import InputError
from headroom.operators.frames import sql_literal
from headroom.sources.files import SharedPath
from headroom.sources.tables import VersionedTable

# Table property holding the path of the versioned table that backs a catalog entry.
STORE_PROPERTY = "headroom.store"

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+)?", re.ASCII)


class CatalogTable(VersionedTable):
    """A versioned table that can be registered in the session catalog or metastore and queried by name.

    A rebuild writes a new folder and then atomically updates the catalog entry's location, so readers always see a
    complete version, even during a rebuild or after a failed one. Registered names are stored with the table. A table
    that was never registered does not access the catalog.
    """

    def replace(self, df: DataFrame, **note: Any) -> None:
        """Overwrite the table with ``df`` and update the catalog entries that still point to it."""
        super().replace(df, **note)
        for name in filter(
            _TABLE_NAME_PATTERN.fullmatch,
            SharedPath(self.spark, f"{self.path}/names").names(),
        ):
            if self.spark.catalog.tableExists(name) and self._store_of(
                name
            ) == self._qualified(self.path):
                self.register(name)

    def register(self, name: str) -> DataFrame:
        """Register the current version as ``name`` and return it. Never replaces a table not created by headroom."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise InputError(
                f"{name!r} is not the name of a table, or of a database and a table"
            )
        (folder,), schema = self.folders(), self.read().schema
        location = f"LOCATION {sql_literal(self._qualified(folder))}"
        properties = f"TBLPROPERTIES ('{STORE_PROPERTY}' = {sql_literal(self._qualified(self.path))})"
        if not (
            marker_file := SharedPath(self.spark, f"{self.path}/names/{name}")
        ).exists():
            marker_file.publish_text("")
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {location} {properties}"
            )
        elif self._store_of(name) is None or self.spark.table(name).schema != schema:
            raise InputError(
                f"the catalog has another table or view called {name}; drop it or choose a new name"
            )
        else:
            self.spark.sql(f"ALTER TABLE {name} SET {location}")
            self.spark.sql(f"ALTER TABLE {name} SET {properties}")
            self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def _store_of(self, name: str) -> str | None:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            STORE_PROPERTY
        )

    def _qualified(self, path: str) -> str:
        return SharedPath(self.spark, path).qualified


class BucketedTable(VersionedTable):
    """A versioned table bucketed by ``keys``, with one sorted file per bucket. Joins on the keys do not shuffle it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        then_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, SharedPath(spark, path).qualified)
        self.keys = list(keys)
        self.order = [*keys, *then_by]

    def replace(self, df: DataFrame, n_buckets: int | None = None, **note: Any) -> None:
        """Overwrite the table with ``df``. ``n_buckets`` defaults to ``spark.sql.shuffle.partitions``."""
        n_buckets = n_buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._write_buckets(df.repartition(n_buckets, *self.keys), n_buckets, note)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame], **note: Any) -> None:
        """Overwrite the table with the result of a bucket-preserving ``transform``, such as a join on the keys."""
        self._write_buckets(transform(self.read()), self.n_buckets(), note)

    def n_buckets(self) -> int:
        """Return the number of buckets, or 0 before the first write."""
        return self._versions.latest().get("buckets", 0)

    def read(self) -> DataFrame:
        """Read the current version, exposing its bucketing to Spark's planner."""
        version = self._current()
        with self._passing_name() as name:
            self.spark.sql(
                f"""
                CREATE TABLE {name} ({StructType.fromJson(version["schema"]).toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({", ".join(self.keys)}) SORTED BY ({", ".join(self.order)})
                INTO {version["buckets"]} BUCKETS LOCATION {sql_literal(self.path + "/" + version["folders"][0])}"""
            )
            return self.spark.table(name)

    def _write_buckets(
        self, df: DataFrame, n_buckets: int, note: dict[str, Any]
    ) -> None:
        folder = self._versions.new_folder()
        writer = df.write.bucketBy(n_buckets, self.keys).sortBy(self.order)
        with self._passing_name() as name:
            writer.saveAsTable(name, "parquet", path=f"{self.path}/{folder}")
        self._publish(self._versions.latest(), df, [folder], note, buckets=n_buckets)

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit. Bucketed I/O briefly needs a catalog entry."""
        name = f"headroom_buckets_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
