"""Small-file I/O and file listings on any file system the Spark session is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession


class SharedPath:
    """A path on HDFS, an object store or a mounted disk, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def last_match(self) -> str | None:
        """Expand this path as a glob pattern and return the last match in name order, if any."""
        matches = self._fs.globStatus(self._path)
        return matches[-1].getPath().toString() if matches else None

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file. See `publish_bytes`."""
        self.publish_bytes(text.encode("utf-8"))

    def publish_bytes(self, content: bytes) -> None:
        """Atomically create a small file. Raise `FileExistsError` if it already exists."""
        temp_file = SharedPath(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename(self.path)

    def rename(self, path: str) -> None:
        """Move the file or folder to ``path``, which must not already exist."""
        target = SharedPath(self._spark, path)
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"{path} was written by another job")


class TemporaryFolder(SharedPath):
    """A uniquely named folder under ``parent``, deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list the ``path``, ``length`` and ``modified`` time of data files without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS modified"
    )


def fingerprint(spark: SparkSession, *paths: str) -> int:
    """Return a hash that changes when a data file under ``paths`` is added, removed or rewritten."""
    return summarize_files(list_data_files(spark, *paths)).fingerprint


def summarize_files(files_df: DataFrame) -> Row:
    """Aggregate `list_data_files` output into a ``fingerprint``, total ``n_bytes`` and ``newest`` modification time."""
    agg_exprs = (
        "coalesce(bit_xor(xxhash64(*)), 0) AS fingerprint",
        "sum(length) AS n_bytes",
        "max(modified) AS newest",
    )
    return files_df.selectExpr(*agg_exprs).first()
