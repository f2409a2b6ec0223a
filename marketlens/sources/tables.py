"""Versioned Parquet tables in a shared folder.

Without a transactional table format, a job must never overwrite the files its
own plan is reading. ``TableStore`` therefore never rewrites in place: every
write commits a new numbered version folder under the table's folder.

* ``overwrite`` writes the whole table as version ``n + 1``;
* ``append`` writes only the new rows as version ``n + 1`` and marks it as an
  append segment, so appending never copies old rows;
* reading version ``v`` takes the last full write at or before ``v`` plus the
  append segments after it, in one scan however many they are;
* ``replace_partitions`` writes some partitions anew as version ``n + 1``; each
  partition is read from the newest version that holds it.

Old versions stay until their owner deletes them. The writes of one table must all use
the same partition column, or none.

A version counts only once Spark's commit protocol has written its
``_SUCCESS`` marker, so a job killed mid-write leaves no half version behind.
Listing goes through Hadoop's ``FileSystem``, so the same code works on HDFS,
object stores and local disks.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A partition column to Spark, so that one scan can read several versions.
_VERSION = "table_version"
_VERSION_DIR = re.compile(_VERSION + r"=(\d+)\.(full|append|part)")

PARTITION_ROW_GROUP = 8 * 1024 * 1024


class TableStore:
    """Named, versioned tables under ``root`` (a folder on the cluster's shared storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    # -- layout -----------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _version_path(self, name: str, version: int, kind: str) -> str:
        return f"{self.table_path(name)}/{_VERSION}={version:08d}.{kind}"

    def _folders(self, name: str) -> list[tuple[int, str, bool]]:
        """Every version folder of a table, oldest first: version, kind, whether it is complete."""
        p = self._Path(self.table_path(name))
        if not self._fs.exists(p):
            return []
        found = []
        for status in self._fs.listStatus(p):
            m = _VERSION_DIR.fullmatch(status.getPath().getName())
            if m:
                complete = self._fs.exists(self._Path(status.getPath(), "_SUCCESS"))
                found.append((int(m.group(1)), m.group(2), complete))
        return sorted(found)

    def versions(self, name: str) -> list[tuple[int, str]]:
        """Committed versions of a table, oldest first, as ``(version, kind)``."""
        return [(version, kind) for version, kind, complete in self._folders(name) if complete]

    def latest_version(self, name: str) -> int:
        v = self.versions(name)
        return v[-1][0] if v else 0

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    # -- reads ------------------------------------------------------------
    def read(self, name: str, version: int | None = None,
             schema: T.StructType | None = None) -> DataFrame:
        """The table as of ``version`` (default: the latest).

        A table never written reads as empty with ``schema`` when one is given.
        """
        chosen = [(v, k) for v, k in self.versions(name) if version is None or v <= version]
        if not chosen:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} has no version <= {version}")
            return self.spark.createDataFrame([], schema)
        start = max(i for i, (_, k) in enumerate(chosen) if k == "full") \
            if any(k == "full" for _, k in chosen) else 0
        return self._scan(name, [self._version_path(name, v, k) for v, k in chosen[start:]], schema)

    def _scan(self, name: str, paths: list[str], schema: T.StructType | None) -> DataFrame:
        """All ``paths`` of a table; columns that later ones added are null in earlier ones."""
        reader = self.spark.read.option("basePath", self.table_path(name)).option("mergeSchema", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths).drop(_VERSION)

    # -- writes -----------------------------------------------------------
    def _write(self, name: str, df: DataFrame, kind: str, partition_by: str | None) -> int:
        # A job that died may have left an incomplete folder, so its number is taken too.
        version = max((v for v, _, _ in self._folders(name)), default=0) + 1
        # Ids are hashes in hex, which Spark's default codec can't shorten.
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            # A task may write many partitions at once, and each buffers a row group.
            writer = writer.partitionBy(partition_by).option("parquet.block.size", PARTITION_ROW_GROUP)
        writer.parquet(self._version_path(name, version, kind))
        return version

    def overwrite(self, name: str, df: DataFrame, partition_by: str | None = None) -> int:
        """Commit ``df`` as the table's next full version; returns the version."""
        return self._write(name, df, "full", partition_by)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> int:
        """Commit ``df``'s rows as an append segment; returns the version.

        ``partition_by`` lays the segment out by a column, so reads filtering on
        it skip whole folders.
        """
        return self._write(name, df, "append", partition_by)

    def rollback(self, name: str, version: int) -> int:
        """Make the table as of ``version`` the newest version again (a new full write)."""
        return self.overwrite(name, self.read(name, version))

    # -- date-partitioned tables ------------------------------------------
    # Keyed tables whose key holds a date (bronze prices by snapshot date,
    # bronze companies by run date) are stored partitioned by that date. A merge
    # then reads and rewrites only the dates a batch touches instead of the
    # whole table.

    def read_partitioned(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The whole partitioned table (empty with ``schema`` before its first write)."""
        newest = {}
        for version, kind in self.versions(name):
            for status in self._fs.listStatus(self._Path(self._version_path(name, version, kind))):
                if status.isDirectory():
                    newest[status.getPath().getName()] = status.getPath().toString()
        if newest:
            return self._scan(name, list(newest.values()), schema)
        if schema is None:
            raise FileNotFoundError(f"table {name!r} has no partitions yet")
        return self.spark.createDataFrame([], schema)

    def replace_partitions(self, name: str, df: DataFrame, by: str) -> int:
        """Replace exactly the ``by`` partitions present in ``df`` with its rows.

        ``df`` may read the table itself. Until the new version is complete, readers see the
        old partitions, so a job that dies on the way loses nothing.
        """
        return self._write(name, df, "part", by)
