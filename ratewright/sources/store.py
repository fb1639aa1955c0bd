"""Parquet tables with atomic, idempotent writes.

Data is never overwritten or deleted. A table supports one writer at a time and, like Spark's
streaming checkpoints, requires a file system with atomic directory renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewright.operators.skew import among
from ratewright.runtime.frames import local_frame


class AppendTable:
    """An append-only table of named partitions, each committed atomically and only once.

    On disk it is ordinary Parquet, partitioned by ``part``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def location(self, part: object) -> str:
        """Return the directory of a partition."""
        return f"{self.path}/part={part}"

    def parts(self) -> list[str]:
        """Return the names of the committed partitions."""
        root = self._hadoop_path(self.path)
        if not self._files.exists(root):
            return []
        names = (status.getPath().getName() for status in self._files.listStatus(root))
        return sorted(
            name.removeprefix("part=") for name in names if name.startswith("part=")
        )

    def numbers(self) -> list[int]:
        """Return the committed partition numbers in ascending order. Names must be integers."""
        return sorted(map(int, self.parts()))

    def next_number(self) -> int:
        """Return the highest committed partition number plus one, or 0 if there is none."""
        return max(self.numbers(), default=-1) + 1

    def __contains__(self, part: object) -> bool:
        return self._files.exists(self._hadoop_path(self.location(part)))

    def add(self, part: object, df: DataFrame) -> None:
        """Write ``df`` as a partition, unless that partition already exists."""
        if part in self:
            return
        # Readers skip dot-prefixed paths, so uncommitted writes are not visible.
        staging_path = f"{self.path}/.writing-{uuid.uuid4().hex}"
        df.to(self.schema).write.parquet(staging_path)
        final_path = self.location(part)
        if not self._files.rename(
            self._hadoop_path(staging_path), self._hadoop_path(final_path)
        ):
            raise OSError(f"could not publish {staging_path} as {final_path}")

    def read(self, parts: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions, or all currently committed partitions by default."""
        paths = [
            self.location(part) for part in (self.parts() if parts is None else parts)
        ]
        if not paths:
            return local_frame(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table with one current row per key; upserts write only the changed rows.

    Each row carries the ``version`` that last wrote it. Reads merge the latest snapshot with
    subsequent changes. A new snapshot is written every ``snapshot_every`` versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 32,
    ):
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self._changes = AppendTable(
            spark, f"{path}/changes", f"{schema}, version bigint"
        )
        self._snapshots = AppendTable(
            spark, f"{path}/snapshots", f"{schema}, version bigint"
        )

    def __contains__(self, version: int) -> bool:
        return version in self._changes

    def upsert(self, df: DataFrame, version: int | None = None) -> int:
        """Upsert ``df``, which must have unique keys, and return its version.

        Passing ``version`` makes the call idempotent: each version is written only once.
        """
        version = self._changes.next_number() if version is None else version
        self._changes.add(version, df.withColumn("version", F.lit(version)))
        _, change_versions = self._needed()
        if len(change_versions) >= self.snapshot_every:
            self._snapshots.add(change_versions[-1], self.read())
        return version

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table as it was just before version ``before``."""
        snapshot_versions, change_versions = self._needed(before)
        if snapshot_versions:
            base = self._snapshots.read(snapshot_versions)
        else:
            base, change_versions = (
                self._changes.read(change_versions[:1]),
                change_versions[1:],
            )
        if not change_versions:
            return base
        updates = self._changes.read(change_versions)
        if len(change_versions) > 1:
            updates = self._newest(updates)
        join_condition = [base[name].eqNullSafe(updates[name]) for name in self.key]
        return base.join(updates, join_condition, "left_anti").unionByName(updates)

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Look up the current rows for the keys in ``batch``.

        For a small batch, only the matching rows are shuffled.
        """
        snapshot_versions, change_versions = self._needed()
        stored = self._snapshots.read(snapshot_versions).unionByName(
            self._changes.read(change_versions)
        )
        return (
            self._newest(among(stored, batch, self.key))
            if snapshot_versions or change_versions
            else stored
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("version"))
        )
        return df.withColumn("_age", row_number).filter("_age = 1").drop("_age")

    def _needed(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the change versions that follow it."""
        end = float("inf") if before is None else before
        snapshot_versions = [
            version for version in self._snapshots.numbers() if version < end
        ][-1:]
        start = max(snapshot_versions, default=-1)
        return snapshot_versions, [
            version for version in self._changes.numbers() if start < version < end
        ]
