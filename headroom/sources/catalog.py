"""Access to the source tables of one extract."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from headroom.session import run_in_parallel
from headroom.sources.files import SharedPath, fingerprint
from headroom.sources.footers import validate_file_schemas
from headroom.sources.schemas import DAY_PARTITION_EXPRS, SCHEMAS

# Sorting narrow rows takes about 20x their Parquet size, so Spark's default 128 MB splits would need gigabytes.
SMALL_SPLIT_BYTES = 16 << 20


class Sources:
    """Lazily load the tables at ``<folder>/<name>.parquet``, accessed as ``sources["<name>"]``.

    Each table is read with its declared schema, which every file is validated against. DataFrames passed as keyword
    arguments override the files and are listed in `given`. Use them to run a job on catalog tables or a single batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.given = frozenset(tables)
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def in_small_splits(self, name: str) -> DataFrame:
        """Read a table with `SMALL_SPLIT_BYTES` (or one row group) per task, for jobs that sort their input."""
        df = self[name]
        if name in self.given:
            return df
        # Split size comes from the session that created the scan. Use a new one to leave the caller's config intact.
        scan_session = self.spark.newSession()
        for key, value in (
            self.spark.conf.getAll.items() - scan_session.conf.getAll.items()
        ):
            scan_session.conf.set(key, value)
        scan_session.conf.set("spark.sql.files.maxPartitionBytes", SMALL_SPLIT_BYTES)
        small_split_df = scan_session.read.schema(SCHEMAS[name]).parquet(
            self.path(name)
        )
        validate_file_schemas(
            self.spark,
            name,
            sorted(set(small_split_df.inputFiles()) - set(df.inputFiles())),
        )
        # A union inherits the session of its left side, so the rest of the job runs in the caller's session.
        return df.limit(0).union(small_split_df.select(df.columns))

    def beyond(self, name: str, column: str, watermark: object) -> DataFrame:
        """Return rows where ``column`` exceeds a numeric or timestamp watermark. Numeric filters prune row groups."""
        df = self[name]
        return df.filter(
            col(column) > lit(str(watermark)).cast(df.schema[column].dataType)
        )

    def path(self, name: str) -> str:
        """Return the path of a table's file or folder."""
        if name not in SCHEMAS or self.folder is None:
            raise KeyError(f"no source table {name!r}")
        return f"{self.folder}/{name}.parquet"

    def require(self, *names: str) -> None:
        """Load and validate tables in parallel, so that a job fails fast on a schema mismatch."""
        run_in_parallel(
            self.spark, self.__getitem__, sorted(set(names) - set(self._tables))
        )

    def fingerprint(self, *names: str) -> int:
        """Return a hash of the tables' file metadata, used to detect stale results."""
        self.require(*names)
        return fingerprint(self.spark, *map(self.path, names))

    def replacing(self, **tables: DataFrame) -> Sources:
        """Return a copy of these sources with some tables overridden by the given DataFrames."""
        overridden = Sources(self.spark, self.folder, **{**self._tables, **tables})
        overridden.given = self.given.union(tables)
        return overridden

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query that references source tables by name, without leaving temp views behind."""
        table_names = [
            name for name in SCHEMAS if re.search(rf"\b{name}\b", query, re.IGNORECASE)
        ]
        if not table_names:
            return self.spark.sql(query)
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in table_names
        )
        escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
        return self.spark.sql(
            f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)",
            **{n: self[n] for n in table_names},
        )

    def create_views(self) -> None:
        """Register a temp view for each table that exists in the folder or was passed in."""
        if self.folder is not None:
            self.require(
                *(
                    name
                    for name in SCHEMAS
                    if SharedPath(self.spark, self.path(name)).exists()
                )
            )
        for name, df in self._tables.items():
            df.createOrReplaceTempView(name)

    def _open(self, name: str) -> DataFrame:
        path = self.path(name)
        schema = StructType.fromDDL(SCHEMAS[name])
        if not SharedPath(self.spark, path).exists():
            raise FileNotFoundError(f"there is no source table at {path}")
        df = self.spark.read.schema(schema).parquet(path)
        if not (files := df.inputFiles()):
            raise FileNotFoundError(f"the source table at {path} has no files")
        validate_file_schemas(self.spark, name, files)
        extra_partition_cols = set(df.columns) - {*schema.names, *DAY_PARTITION_EXPRS}
        return df.drop(*extra_partition_cols) if extra_partition_cols else df
